"""End-to-end jobs that write the warehouse: the historical build, the live
refresh, the loads of match facts and the CSV export of every table.

Dimensions are written before facts, and the tables of a run count only once
all of them are complete. Every job can be run again, also after a stop at any
point, and leaves the same tables.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import text as tx
from touchline.operators.upsert import upsert
from touchline.plans import backup, detail, dimensions, history, live, refresh, team_stats
from touchline.sources import live as live_source
from touchline.sources import store
from touchline.sources.tables import Feeds

FACTS = {
    "gameweek_fact": ("gw_id", ["comp_id", "gw_id", "player_id"]),
    "fixture_fact": ("match_id", ["comp_id", "match_id"]),
    "player_match_fact": ("gw_id", ["comp_id", "match_id", "player_id"]),
    "team_match_fact": ("match_id", ["comp_id", "match_id"]),
}
DIMENSIONS = {
    "player_dim": ["comp_id", "player_id"],
    "team_dim": ["comp_id", "team_id"],
    "position_dim": ["position_id"],
    "season_dim": ["comp_id", "gw_id"],
    "fixture_dim": ["comp_id", "match_id"],
}
# Tables stored by season, and the key that tells a row's season.
SEASON_KEYS = {name: key for name, (key, _) in FACTS.items()} | {"fixture_dim": "match_id"}


def position_dim(spark: SparkSession) -> DataFrame:
    """The four playing positions of the game."""
    rows = sorted(tx.POSITION_NAMES.items())
    return spark.createDataFrame(rows, "position_id BIGINT, position STRING")


def live_fixture_dim(feeds: Feeds) -> DataFrame:
    """Live-season fixtures keyed by match_id with kickoff and both clubs."""
    f = live.live_fixture_rows(feeds)
    ids = refresh.live_team_ids(feeds)
    teams = dimensions.merge_team_dimension(feeds).select("comp_id", "team_id", "team")
    h = ids.select("comp_id", F.col("live_team").alias("team_h"), F.col("team_id").alias("home_team_id"))
    a = ids.select("comp_id", F.col("live_team").alias("team_a"), F.col("team_id").alias("away_team_id"))
    ht = teams.select("comp_id", F.col("team_id").alias("home_team_id"), F.col("team").alias("home_team"))
    at = teams.select("comp_id", F.col("team_id").alias("away_team_id"), F.col("team").alias("away_team"))
    out = (f.join(h, ["comp_id", "team_h"], "left").join(a, ["comp_id", "team_a"], "left")
           .join(ht, ["comp_id", "home_team_id"], "left").join(at, ["comp_id", "away_team_id"], "left"))
    return out.select(
        "comp_id", tx.match_key(F.lit(feeds.live_year), "home_team_id", "away_team_id").alias("match_id"),
        tx.period_key(F.lit(feeds.live_year), F.col("event")).alias("gw_id"), "kickoff_time",
        "home_team_id", "away_team_id", "home_team", "away_team").where("match_id IS NOT NULL")


def live_fixture_fact(feeds: Feeds) -> DataFrame:
    """Live-season fixtures with persistent keys and their nested statistics
    pivoted to home and away columns (as for the archive)."""
    from touchline.operators.reshape import stats_pivot

    f = live.live_fixture_rows(feeds)
    ids = refresh.live_team_ids(feeds)
    h = ids.select("comp_id", F.col("live_team").alias("team_h"), F.col("team_id").alias("home_team_id"))
    a = ids.select("comp_id", F.col("live_team").alias("team_a"), F.col("team_id").alias("away_team_id"))
    rows = f.join(h, ["comp_id", "team_h"], "left").join(a, ["comp_id", "team_a"], "left").withColumn(
        "entries", F.filter(F.coalesce(F.col("stats"), F.array().cast(live_source.STAT_ENTRY)),
                            lambda e: e.isNotNull() & e["identifier"].isNotNull()))
    piv = stats_pivot(rows, "entries")
    return piv.select(
        "comp_id", tx.match_key(F.lit(feeds.live_year), "home_team_id", "away_team_id").alias("match_id"),
        tx.period_key(F.lit(feeds.live_year), F.col("event")).alias("gw_id"), "home_team_id", "away_team_id",
        "team_h_score", "team_a_score", "team_h_difficulty", "team_a_difficulty",
        *[c for c in piv.columns if c.startswith("home_") or c.startswith("away_")
          if c not in ("home_team_id", "away_team_id")]).where("match_id IS NOT NULL")


def fixture_dim(feeds: Feeds) -> DataFrame:
    """Fixture dimension of archive and live fixtures keyed by match_id."""
    return history.fixture_dim(feeds).unionByName(live_fixture_dim(feeds))


def fixture_fact(feeds: Feeds) -> DataFrame:
    """Fixture fact of archive and live fixtures: keys, scores, difficulties
    and the ten statistics per side."""
    return history.fixture_fact(feeds).drop("season").unionByName(live_fixture_fact(feeds))


def fill(old: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """Rows of both tables, one per key: each value is the new one where it is
    not null, else the old one."""
    o, n = old.alias("o"), new.alias("n")
    both = o.join(n, [o[k] == n[k] for k in key], "full")
    return both.select(*[
        F.coalesce(*[t[c] for t in (n, o) if c in t.columns]).alias(c)
        for c in dict.fromkeys([*old.columns, *new.columns])])


def team_match_fact(feeds: Feeds) -> DataFrame:
    """Team-match fact of the live season: the team-stats feed over the detail feed, value by value."""
    return fill(detail.load_team_matches(feeds).drop("home_score", "away_score", "detail_match_id"),
                team_stats.load_team_matches_backup(feeds), ["comp_id", "match_id"])


def warehouse_tables(feeds: Feeds) -> dict[str, DataFrame]:
    """Every warehouse table as the jobs produce it."""
    return {
        "player_dim": dimensions.merge_player_dimension(feeds),
        "team_dim": dimensions.merge_team_dimension(feeds),
        "position_dim": position_dim(feeds.spark),
        "season_dim": history.season_calendar(feeds, live.live_fixture_rows(feeds)),
        "fixture_dim": fixture_dim(feeds),
        "gameweek_fact": refresh.refresh_season(feeds),
        "fixture_fact": fixture_fact(feeds),
        "player_match_fact": backup.reconcile_player_matches(feeds),
        "team_match_fact": team_match_fact(feeds),
    }


def open_warehouse(spark: SparkSession, root: str) -> store.TableSet:
    """The warehouse in ``root`` for one run of reads and writes."""
    return store.TableSet(spark, root, dict.fromkeys(SEASON_KEYS, "season_year"))


def stored_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """A table of the warehouse in ``root``, or None before its first complete
    write. Tables kept by season carry their partition column ``season_year``."""
    return open_warehouse(spark, root).read(name)


def _write_seasons(tables: store.TableSet, name: str, rows: DataFrame) -> None:
    tables.write(name, store.with_season(rows, SEASON_KEYS[name]))


def _upsert_season(feeds: Feeds, tables: store.TableSet, name: str, rows: DataFrame,
                   seed: Callable[[], DataFrame] | None = None) -> None:
    stored = tables.read(name)
    if stored is None:
        _write_seasons(tables, name, seed() if seed else rows)
        return
    season = stored.where(F.col("season_year") == feeds.live_year).drop("season_year")
    keys = FACTS[name][1] if name in FACTS else DIMENSIONS[name]
    _write_seasons(tables, name, upsert(season, rows, keys))


def upsert_season(feeds: Feeds, root: str, name: str, rows: DataFrame,
                  seed: Callable[[], DataFrame] | None = None) -> None:
    """Upsert live-season ``rows`` into a stored table; only that season is
    written again. Before the first complete write ``seed`` gives the whole
    table (by default ``rows`` alone)."""
    tables = open_warehouse(feeds.spark, root)
    _upsert_season(feeds, tables, name, rows, seed)
    tables.commit()


def store_history(feeds: Feeds, root: str) -> None:
    """Write the archive seasons: five dimensions, then the fixture fact and
    the gameweek fact by season."""
    tables = open_warehouse(feeds.spark, root)
    tables.write("player_dim", history.history_player_dim(feeds))
    tables.write("team_dim", history.history_team_dim(feeds))
    tables.write("position_dim", position_dim(feeds.spark))
    tables.write("season_dim", history.season_calendar(feeds))
    _write_seasons(tables, "fixture_dim", history.fixture_dim(feeds))
    _write_seasons(tables, "fixture_fact", history.fixture_fact(feeds).drop("season"))
    _write_seasons(tables, "gameweek_fact", history.build_history(feeds))
    tables.commit()


def _store_season(feeds: Feeds, tables: store.TableSet) -> Feeds:
    stored = {name: tables.read(name) for name in ("player_dim", "team_dim")}
    feeds = feeds.over({name: rows for name, rows in stored.items() if rows is not None})
    tables.write("player_dim", dimensions.merge_player_dimension(feeds))
    tables.write("team_dim", dimensions.merge_team_dimension(feeds))
    tables.write("position_dim", position_dim(feeds.spark))
    tables.write("season_dim", history.season_calendar(feeds, live.live_fixture_rows(feeds)))
    _upsert_season(feeds, tables, "fixture_dim", live_fixture_dim(feeds), lambda: fixture_dim(feeds))
    _upsert_season(feeds, tables, "fixture_fact", live_fixture_fact(feeds), lambda: fixture_fact(feeds))
    _upsert_season(feeds, tables, "gameweek_fact", refresh.live_season_fact(feeds), lambda: refresh.refresh_season(feeds))
    return feeds


def store_season(feeds: Feeds, root: str) -> None:
    """Write the live season's dimensions, fixtures and gameweek fact.

    Players and clubs are merged into the stored dimensions, or into those of
    the archive before the first complete write, so an id that was issued
    once stays.
    """
    tables = open_warehouse(feeds.spark, root)
    _store_season(feeds, tables)
    tables.commit()


def store_warehouse(feeds: Feeds, root: str) -> None:
    """Write or refresh all nine tables: dimensions, then the four facts by
    season. Readers see the tables of the last run until all are complete."""
    tables = open_warehouse(feeds.spark, root)
    feeds = _store_season(feeds, tables)
    _upsert_season(feeds, tables, "player_match_fact", backup.reconcile_player_matches(feeds))
    _upsert_season(feeds, tables, "team_match_fact", team_match_fact(feeds))
    tables.commit()


def store_player_matches(feeds: Feeds, root: str) -> None:
    """Upsert the reconciled player matches of the live season, and beside them
    what a reader needs to judge them: the profile of the measures before any
    row is dropped, pages that could not be parsed, and page players and
    schedule clubs without an id. All count from the same moment."""
    tables = open_warehouse(feeds.spark, root)
    tables.write("player_match_profile", detail.null_zero_profile(feeds))
    tables.write("page_parse_errors", backup.page_parse_errors(feeds))
    tables.write("unmapped_team_names", backup.unmapped_team_names(feeds))
    _upsert_season(feeds, tables, "player_match_fact", backup.reconcile_player_matches(feeds))
    tables.write("unmatched_page_players", backup.unmatched_page_players(feeds))
    tables.commit()


def replay_refreshes(feeds: Feeds, root: str) -> None:
    """Refresh the warehouse in ``root`` once for every landed snapshot, oldest
    first, over the history, which is stored first if nothing is.

    Each run sees only what had landed before its competition's next snapshot;
    competitions with fewer snapshots sit out the later runs.
    """
    if stored_table(feeds.spark, root, "gameweek_fact") is None:
        store_history(feeds, root)
    for landed in live.landed_by_snapshot(feeds):
        store_season(feeds.with_landed(landed), root)


def audit(spark: SparkSession, root: str) -> DataFrame:
    """What is stored: ``table_name, season, rows, repeated_keys, orphans``.

    ``repeated_keys`` counts the rows beyond one for each key; ``orphans`` those
    with an id that its dimension lacks in the same competition. The season is
    that of the gameweek, else of the match, else ``none``.
    """
    tables = open_warehouse(spark, root)
    known = {name: tables.read(name) for name in DIMENSIONS}
    homes = {"player_id": "player_dim", "team_id": "team_dim", "home_team_id": "team_dim", "away_team_id": "team_dim",
             "position_id": "position_dim", "gw_id": "season_dim", "match_id": "fixture_dim"}
    found = []
    for name, keys in {**DIMENSIONS, **{n: k for n, (_, k) in FACTS.items()}}.items():
        rows = known.get(name) if name in known else tables.read(name)
        if rows is None:
            continue
        ids = [c for c in homes if c in rows.columns]
        years = [F.floor(F.col(c) / per) for c, per in (("gw_id", 100), ("match_id", 10_000)) if c in rows.columns]
        season = F.coalesce(tx.season_label(F.coalesce(*years)), F.lit("none")) if years else F.lit("none")
        rows = rows.select(*dict.fromkeys([*keys, *ids]), season.alias("season"))
        lost = F.lit(False)
        for c in ids:
            at = [k for k in ("comp_id",) if homes[c] != "position_dim"]
            own = DIMENSIONS[homes[c]][-1]
            dim = known[homes[c]].select(*at, F.col(own).alias(c)).distinct().withColumn(f"has_{c}", F.lit(True))
            rows = rows.join(dim, [*at, c], "left")
            lost = lost | (F.col(c).isNotNull() & F.col(f"has_{c}").isNull())
        by_key = rows.groupBy("season", *keys).agg(F.count("*").alias("n"), F.count_if(lost).alias("lost"))
        found.append(by_key.groupBy("season").agg(
            F.sum("n").alias("rows"), (F.sum("n") - F.count("*")).alias("repeated_keys"), F.sum("lost").alias("orphans")).select(
            F.lit(name).alias("table_name"), "season", "rows", "repeated_keys", "orphans"))
    return reduce(DataFrame.unionByName, found)


def export_csv(feeds: Feeds, out: str) -> DataFrame:
    """Write every warehouse table as a CSV folder; one row per table with
    the number of rows written."""
    counts = []
    for name, df in warehouse_tables(feeds).items():
        counts.append((name, store.write_csv(df, f"{out}/{name}")))
    return feeds.spark.createDataFrame(counts, "table_name STRING, rows BIGINT")
