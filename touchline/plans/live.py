"""Views of the live feed: the latest documents, their tables and the
per-gameweek statistics of finished gameweeks."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.plan import broadcast_if_small, materialize
from touchline.operators.reshape import parse_nested, stats_long
from touchline.sources import live
from touchline.sources.tables import Feeds


def latest_snapshot(feeds: Feeds) -> DataFrame:
    """Parsed latest snapshot per competition: ``comp_id, fetched_at, s``."""
    return feeds.once("latest_snapshot", lambda: live.parse_snapshot(live.latest_docs(feeds.live_docs, "snapshot")))


def snapshot_players(feeds: Feeds) -> DataFrame:
    """Players of each competition's latest snapshot, typed, with ``full_name``."""
    p = live.snapshot_players(latest_snapshot(feeds))
    return p.select("comp_id", "id", "code", "first_name", "second_name", "full_name", "web_name", "photo",
                    "team", "element_type", "now_cost", "selected_by_percent", "transfers_in", "transfers_out")


def snapshot_teams(feeds: Feeds) -> DataFrame:
    """Clubs of each competition's latest snapshot."""
    return live.snapshot_teams(latest_snapshot(feeds))


def snapshot_gameweeks(feeds: Feeds) -> DataFrame:
    """Gameweek calendar of each competition's latest snapshot with its gameweek key."""
    return live.snapshot_events(latest_snapshot(feeds), feeds.live_year)


def live_fixture_rows(feeds: Feeds) -> DataFrame:
    """One row per fixture of each competition's latest fixtures document."""
    return feeds.once("live_fixture_rows", lambda: live.fixture_rows(live.latest_docs(feeds.live_docs, "fixtures")))


def landed_by_snapshot(feeds: Feeds) -> Iterator[dict[str, DataFrame]]:
    """For the first, second, ... snapshot of every competition that has as many:
    the live documents and statistics fetched before its next snapshot."""
    fetched = feeds.live_docs.where("kind = 'snapshot'").select("comp_id", "fetched_at").distinct()
    in_turn = Window.partitionBy("comp_id").orderBy("fetched_at")  # a competition's snapshots: one for each run of the refresh
    runs = materialize(fetched.select("comp_id", F.row_number().over(in_turn).alias("run"), F.lead("fetched_at").over(in_turn).alias("next_at")))
    for run in range(1, (runs.agg(F.max("run")).first()[0] or 0) + 1):
        until = broadcast_if_small(runs.where(F.col("run") == run).drop("run"), 1_000_000)
        yield {name: feeds.table(name).join(until, "comp_id").where(F.col("next_at").isNull() | (F.col("fetched_at") < F.col("next_at"))).drop("next_at")
               for name in ("live_docs", "live_gw_stats")}


def latest_snapshot_docs(feeds: Feeds) -> DataFrame:
    """Per (competition, kind), the latest landed document and the fetch count."""
    d = feeds.live_docs
    return d.groupBy("comp_id", "kind").agg(
        F.max(F.struct("fetched_at", "body")).alias("_d"), F.count("*").alias("fetches")
    ).select("comp_id", "kind", F.col("_d.fetched_at").alias("fetched_at"), "fetches",
             F.col("_d.body").alias("body"))


def finished_events(feeds: Feeds) -> DataFrame:
    """``comp_id, event`` of the gameweeks the latest snapshot marks finished."""
    g = snapshot_gameweeks(feeds)
    return g.where(F.col("finished")).select("comp_id", F.col("id").alias("event"))


def finished_gameweek_stats(feeds: Feeds, decimals_as_double: bool = False) -> DataFrame:
    """Latest statistics record per (competition, gameweek, element) of
    finished gameweeks. The finished-gameweek filter is a semi join, and the
    latest record is chosen by a grouped ``max``."""
    recs = feeds.live_gw_stats.join(finished_events(feeds), ["comp_id", "event"], "left_semi")
    latest = live.latest_records(recs.select("comp_id", "event", "element", "fetched_at", "stats"),
                                 ["comp_id", "event", "element"])
    return live.flatten_stats(latest, decimals_as_double).drop("fetched_at")


def team_fixture_sides(feeds: Feeds) -> DataFrame:
    """Each live fixture as two rows, one per club, with its side."""
    f = live_fixture_rows(feeds)
    sides = f.select("comp_id", F.col("id").alias("fixture"), "event", "kickoff_time",
                     "team_h_difficulty", "team_a_difficulty", "finished", F.inline(F.array(
                         F.struct(F.col("team_h").alias("team"), F.lit(True).alias("is_home"),
                                  F.col("team_a").alias("opponent"), F.col("team_h_score").alias("goals_for"),
                                  F.col("team_a_score").alias("goals_against")),
                         F.struct(F.col("team_a").alias("team"), F.lit(False).alias("is_home"),
                                  F.col("team_h").alias("opponent"), F.col("team_a_score").alias("goals_for"),
                                  F.col("team_h_score").alias("goals_against")),
                     )))
    return sides


def player_rows_with_fixture(feeds: Feeds) -> DataFrame:
    """Live player-gameweek rows joined to their club's fixtures of that gameweek."""
    rows = finished_gameweek_stats(feeds).select("comp_id", "event", "element")
    club = snapshot_players(feeds).select("comp_id", F.col("id").alias("element"), "team")
    sides = team_fixture_sides(feeds).select("comp_id", "event", "team", "fixture",
                                             F.col("is_home").alias("was_home"))
    return (
        rows.join(club, ["comp_id", "element"], "left")
        .join(sides, ["comp_id", "event", "team"], "left")
        .select("comp_id", "event", "element", "team", "fixture", "was_home")
    )


def upcoming_fixture_difficulty(feeds: Feeds, horizon: int = 5) -> DataFrame:
    """Each club's next ``horizon`` unplayed fixtures and their difficulty."""
    s = team_fixture_sides(feeds).where(~F.coalesce(F.col("finished"), F.lit(False)) & F.col("event").isNotNull())
    s = s.withColumn("difficulty", F.when(F.col("is_home"), F.col("team_h_difficulty"))
                     .otherwise(F.col("team_a_difficulty")))
    w = Window.partitionBy("comp_id", "team").orderBy("event", F.col("kickoff_time").asc_nulls_last(), "fixture")
    top = s.withColumn("n", F.row_number().over(w).cast("bigint")).where(F.col("n") <= horizon)
    avg = Window.partitionBy("comp_id", "team")
    return top.select("comp_id", "team", "n", "fixture", "event", "opponent", "is_home", "difficulty",
                      F.avg("difficulty").over(avg).alias("avg_difficulty"))


def fixture_stats_long(feeds: Feeds) -> DataFrame:
    """Nested statistics of archive and live fixtures as one row per player entry."""
    arch = feeds.archive_fixtures.select("pulse_id", "comp_id", parse_nested(F.col("stats")).alias("entries"))
    lv = live_fixture_rows(feeds).select(
        "pulse_id", "comp_id",
        F.filter(F.coalesce(F.col("stats"), F.array().cast(live.STAT_ENTRY)),
                 lambda e: e.isNotNull() & e["identifier"].isNotNull()).alias("entries"))
    return stats_long(arch.unionByName(lv), "entries", ["pulse_id", "comp_id"])


def snapshot_price_changes(feeds: Feeds) -> DataFrame:
    """Cost and net-transfer change of each player between consecutive snapshots."""
    snaps = live.parse_snapshot(feeds.live_docs.where(F.col("kind") == "snapshot"))
    p = live.snapshot_players(snaps).where(F.col("element_type").between(1, 4))
    p = p.withColumn("_net", F.col("transfers_in") - F.col("transfers_out"))
    # consecutive fetches of a competition (a small per-competition table)
    fetches = snaps.select("comp_id", "fetched_at").distinct()
    fw = Window.partitionBy("comp_id").orderBy("fetched_at")
    pairs = fetches.select("comp_id", F.col("fetched_at").alias("to_fetched_at"),
                           F.lag("fetched_at").over(fw).alias("from_fetched_at")).where("from_fetched_at IS NOT NULL")
    later = p.select("comp_id", F.col("id").alias("element"), F.col("fetched_at").alias("to_fetched_at"),
                     F.col("now_cost").alias("_c2"), F.col("_net").alias("_n2"))
    earlier = p.select("comp_id", F.col("id").alias("element"), F.col("fetched_at").alias("from_fetched_at"),
                       F.col("now_cost").alias("_c1"), F.col("_net").alias("_n1"))
    return (
        later.join(pairs, ["comp_id", "to_fetched_at"])
        .join(earlier, ["comp_id", "element", "from_fetched_at"])
        .select("comp_id", "element", "from_fetched_at", "to_fetched_at",
                (F.col("_c2") - F.col("_c1")).alias("cost_change"),
                (F.col("_n2") - F.col("_n1")).alias("net_transfers"))
    )


def snapshot_element_upsert(feeds: Feeds) -> DataFrame:
    """Apply every snapshot's players, in fetch order, as upserts to a keyed table.

    Replaying ordered batches where a newer row replaces the whole older one
    equals keeping, per key, the row of the newest batch (and within a batch
    the last in array order): one grouped ``max`` over (fetched_at, position).
    """
    snaps = live.parse_snapshot(feeds.live_docs.where(F.col("kind") == "snapshot"))
    p = live.snapshot_players(snaps)
    fields = ["first_name", "second_name", "web_name", "team", "now_cost", "transfers_in"]
    best = p.groupBy("comp_id", "id").agg(F.max(F.struct("fetched_at", "pos", *fields)).alias("_r"))
    return best.select("comp_id", "id", *[F.col("_r." + c).alias(c) for c in fields],
                       F.col("_r.fetched_at").alias("last_fetched_at"))
