"""The live feed: landed JSON documents and per-gameweek statistics records.

Documents are parsed with ``from_json`` against declared schemas (no schema
inference pass over the data) and unnested with ``inline``/``posexplode``, so
parsing stays JVM-side and each document is read once per plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.text import full_name, to_double

SNAPSHOT_SCHEMA = (
    "elements ARRAY<STRUCT<id: BIGINT, code: BIGINT, photo: STRING, first_name: STRING, "
    "second_name: STRING, web_name: STRING, team: BIGINT, element_type: BIGINT, now_cost: BIGINT, "
    "selected_by_percent: STRING, transfers_in: BIGINT, transfers_out: BIGINT>>, "
    "teams ARRAY<STRUCT<id: BIGINT, code: BIGINT, name: STRING, short_name: STRING>>, "
    "element_types ARRAY<STRUCT<id: BIGINT, singular_name: STRING>>, "
    "events ARRAY<STRUCT<id: BIGINT, name: STRING, deadline_time: STRING, average_entry_score: BIGINT, "
    "highest_score: BIGINT, finished: BOOLEAN>>"
)

STAT_ENTRY = "ARRAY<STRUCT<identifier: STRING, h: ARRAY<STRUCT<value: BIGINT, element: BIGINT>>, " \
             "a: ARRAY<STRUCT<value: BIGINT, element: BIGINT>>>>"

FIXTURE_SCHEMA = (
    "ARRAY<STRUCT<id: BIGINT, event: BIGINT, team_h: BIGINT, team_a: BIGINT, kickoff_time: STRING, "
    "team_h_score: BIGINT, team_a_score: BIGINT, team_h_difficulty: BIGINT, team_a_difficulty: BIGINT, "
    "finished: BOOLEAN, pulse_id: BIGINT, stats: " + STAT_ENTRY + ">>"
)

# Integer and decimal-text fields of a live gameweek statistics record.
LIVE_LONG_STATS = [
    "minutes", "goals_scored", "assists", "clean_sheets", "goals_conceded", "own_goals",
    "penalties_saved", "penalties_missed", "yellow_cards", "red_cards", "saves", "bonus", "bps",
    "starts", "total_points", "clearances_blocks_interceptions", "recoveries", "tackles",
    "defensive_contribution",
]
LIVE_TEXT_STATS = [
    "influence", "creativity", "threat", "ict_index", "expected_goals", "expected_assists",
    "expected_goal_involvements", "expected_goals_conceded",
]


def parse_time(c):
    """ISO-8601 text (``2025-08-13T22:00:00Z``) as a UTC wall-clock timestamp."""
    return F.to_timestamp_ntz(F.regexp_replace(c, r"(Z|[+-]00:?00)$", ""))


def latest_docs(docs: DataFrame, kind: str) -> DataFrame:
    """Per competition, the document of ``kind`` with the greatest fetched_at.

    A grouped ``max`` over (fetched_at, body) is reduced map-side, so a
    competition with many fetches never gathers them in one task.
    """
    latest = (
        docs.where(F.col("kind") == kind)
        .groupBy("comp_id")
        .agg(F.max(F.struct("fetched_at", "body")).alias("d"))
    )
    return latest.select("comp_id", F.col("d.fetched_at").alias("fetched_at"), F.col("d.body").alias("body"))


def parse_snapshot(docs: DataFrame) -> DataFrame:
    """``comp_id, fetched_at, s`` with ``s`` the parsed snapshot struct."""
    return docs.select("comp_id", "fetched_at", F.from_json("body", SNAPSHOT_SCHEMA).alias("s"))


def snapshot_players(snapshots: DataFrame) -> DataFrame:
    """One typed row per element of each parsed snapshot (with ``pos`` = array order)."""
    e = snapshots.select("comp_id", "fetched_at", F.posexplode("s.elements").alias("pos", "e"))
    return e.select(
        "comp_id", "fetched_at", "pos",
        F.col("e.id").alias("id"), F.col("e.code").alias("code"),
        F.col("e.first_name").alias("first_name"), F.col("e.second_name").alias("second_name"),
        full_name("e.first_name", "e.second_name").alias("full_name"),
        F.col("e.web_name").alias("web_name"), F.col("e.photo").alias("photo"),
        F.col("e.team").alias("team"), F.col("e.element_type").alias("element_type"),
        F.col("e.now_cost").alias("now_cost"),
        to_double("e.selected_by_percent").alias("selected_by_percent"),
        F.col("e.transfers_in").alias("transfers_in"), F.col("e.transfers_out").alias("transfers_out"),
    )


def snapshot_teams(snapshots: DataFrame) -> DataFrame:
    """One row per club of each parsed snapshot."""
    t = snapshots.select("comp_id", F.inline("s.teams"))
    return t.select("comp_id", "id", "code", "name")


def snapshot_events(snapshots: DataFrame, year: int) -> DataFrame:
    """Gameweeks of each snapshot; ``gw_id`` = year * 100 + id."""
    e = snapshots.select("comp_id", F.inline("s.events"))
    return e.select(
        "comp_id", "id", (F.lit(year * 100) + F.col("id")).alias("gw_id"), "name",
        parse_time(F.col("deadline_time")).alias("deadline_time"),
        "average_entry_score", "highest_score", "finished",
    )


def fixture_rows(fixture_docs: DataFrame) -> DataFrame:
    """One row per fixture of each fixtures document, nested stats kept."""
    f = fixture_docs.select("comp_id", F.posexplode(F.from_json("body", FIXTURE_SCHEMA)).alias("pos", "f"))
    return f.select(
        "comp_id", F.col("f.id").alias("id"), F.col("f.event").alias("event"),
        F.col("f.team_h").alias("team_h"), F.col("f.team_a").alias("team_a"),
        parse_time(F.col("f.kickoff_time")).alias("kickoff_time"),
        F.col("f.team_h_score").alias("team_h_score"), F.col("f.team_a_score").alias("team_a_score"),
        F.col("f.team_h_difficulty").alias("team_h_difficulty"),
        F.col("f.team_a_difficulty").alias("team_a_difficulty"),
        F.col("f.finished").alias("finished"), F.col("f.pulse_id").alias("pulse_id"),
        F.when(F.col("f.stats").isNull(), F.lit(0)).otherwise(F.size("f.stats")).cast("bigint").alias("stat_entries"),
        F.col("f.stats").alias("stats"),
    )


def flatten_stats(records: DataFrame, decimals_as_double: bool = False) -> DataFrame:
    """Lift ``stats.*`` of live gameweek records to columns."""
    cols = [F.col("stats." + c).alias(c) for c in LIVE_LONG_STATS]
    if decimals_as_double:
        cols += [to_double("stats." + c).alias(c) for c in LIVE_TEXT_STATS]
    else:
        cols += [F.col("stats." + c).alias(c) for c in LIVE_TEXT_STATS]
    keep = [c for c in records.columns if c != "stats"]
    return records.select(*keep, *cols)


def latest_records(records: DataFrame, keys: list[str], order: str = "fetched_at") -> DataFrame:
    """Per key, the record with the greatest ``order`` value.

    Exact repeats collapse. Records are dealt out by key first: Spark sorts
    them by key to find the greatest struct, and a task that reads a file
    would sort all of its part, which unpacks to many times its size.
    """
    rest = [c for c in records.columns if c not in keys]
    agg = records.repartition(*keys).groupBy(*keys).agg(F.max(F.struct(order, *[c for c in rest if c != order])).alias("_r"))
    return agg.select(*keys, *[F.col("_r." + c).alias(c) for c in rest])
