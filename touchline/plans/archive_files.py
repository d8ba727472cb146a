"""Loading the archive from its season and gameweek CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.upsert import keep_last
from touchline.sources.csv_files import exact_long, read_columns

# Columns of the archive's files by type, in output order; the files head some of them in other words.
COLUMNS = {
    "gw": "bigint", "element": "bigint", "fixture": "bigint", "name": "string", "position": "string", "team": "string",
    "opponent_team": "bigint", "was_home": "boolean", "kickoff_time": "timestamp_ntz", "team_h_score": "bigint",
    "team_a_score": "bigint", "xP": "double", "value": "bigint", "selected": "bigint", "transfers_balance": "bigint",
    "minutes": "bigint", "goals_scored": "bigint", "assists": "bigint", "clean_sheets": "bigint", "goals_conceded": "bigint",
    "own_goals": "bigint", "penalties_saved": "bigint", "penalties_missed": "bigint", "yellow_cards": "bigint",
    "red_cards": "bigint", "saves": "bigint", "bonus": "bigint", "bps": "bigint", "total_points": "bigint",
    "influence": "double", "creativity": "double", "threat": "double", "ict_index": "double", "starts": "bigint",
    "expected_goals": "double", "expected_assists": "double", "expected_goal_involvements": "double",
    "expected_goals_conceded": "double",
}
OTHER_NAMES = {"gw": ["round", "gameweek", "event"], "name": ["player", "player_name"], "team": ["club", "team_name"]}
REQUIRED = ["element", "fixture", "name", "team", "opponent_team", "was_home", "minutes", "total_points"]
KEY = ["comp_id", "season", "element", "fixture"]


def _typed(name: str, kind: str):
    text = F.col(name)
    return exact_long(text) if kind == "bigint" else text.cast(kind)


def load_archive_files(spark: SparkSession, folder: str, teams: DataFrame) -> DataFrame:
    """All player rows of the CSV files below ``folder``, one per competition,
    season, player and fixture.

    The path names the competition (``comp_id=<n>``), the season (``2020-21``)
    and, in a file ``gw<n>.csv``, the gameweek that its rows have if they name
    none. Assistant managers are left out and ``GKP`` becomes ``GK``; every other
    value stays as it is in the file, and one that its column's type can't hold
    fails the load, as does a file without a required column. ``teams``
    (``comp_id, season, id, name``) names the opponents.
    """
    rows = read_columns(spark, folder, {c: [c, *OTHER_NAMES.get(c, [])] for c in COLUMNS}, REQUIRED)
    # a folder named after the file has the slashes in its name escaped
    path = F.url_decode(F.replace("_file", F.lit("+"), F.lit("%2B")))
    found = lambda pattern: F.nullif(F.regexp_extract(path, pattern, 1), F.lit(""))
    typed = rows.select(
        found(r"/comp_id=(\d+)/").cast("bigint").alias("comp_id"), found(r"[/=](\d{4}-\d{2})/").alias("season"),
        found(r"[/=]gw(\d+)\.csv(?:/|$)").cast("bigint").alias("file_gw"), *[_typed(c, k).alias(c) for c, k in COLUMNS.items()])
    kept = typed.where(~F.col("position").eqNullSafe("AM")).withColumns({
        "gw": F.coalesce("gw", "file_gw"), "position": F.when(F.col("position") == "GKP", "GK").otherwise(F.col("position"))})
    single = keep_last(kept.drop("file_gw"), KEY, [])
    names = teams.groupBy("comp_id", "season", F.col("id").alias("opponent_team")).agg(F.min("name").alias("opp_team_name"))
    named = single.join(names, ["comp_id", "season", "opponent_team"], "left")
    columns = list(COLUMNS)
    after = columns.index("opponent_team") + 1
    return named.select("comp_id", "season", *columns[:after], "opp_team_name", *columns[after:])
