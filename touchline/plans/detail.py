"""The detail feed: finished fixtures to the team-match fact and player
statistics to the 42-column player-match fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import text as tx
from touchline.operators.upsert import keep_last, project
from touchline.plans import dimensions
from touchline.sources.tables import Feeds

# Team-match fact columns: keys, then home/away pairs of the measures.
TEAM_MATCH_MEASURES = [
    "team_elo", "possession", "expected_goals_xg", "total_shots", "shots_on_target", "big_chances",
    "big_chances_missed", "accurate_passes", "fouls_committed", "corners", "xg_open_play", "xg_set_play",
    "non_penalty_xg", "xg_on_target_xgot", "shots_off_target", "blocked_shots", "hit_woodwork",
    "shots_inside_box", "shots_outside_box", "passes", "own_half", "opposition_half", "accurate_long_balls",
    "accurate_crosses", "throws", "touches_in_opposition_box", "offsides", "yellow_cards", "red_cards",
    "tackles_won", "interceptions", "blocks", "clearances", "keeper_saves", "duels_won", "ground_duels_won",
    "aerial_duels_won", "successful_dribbles",
]
TEAM_MATCH_COLUMNS = ["match_id", "gw_id", "home_team_id", "away_team_id"] + [
    f"{side}_{m}" for m in TEAM_MATCH_MEASURES for side in ("home", "away")]

# Player-match fact columns in output order.
PLAYER_MATCH_MEASURES = [
    "total_shots", "shots_on_target", "successful_dribbles", "big_chances_missed", "touches_opposition_box",
    "touches", "accurate_passes", "chances_created", "final_third_passes", "accurate_crosses",
    "accurate_long_balls", "interceptions", "recoveries", "blocks", "clearances", "headed_clearances",
    "dribbled_past", "duels_won", "duels_lost", "ground_duels_won", "aerial_duels_won", "was_fouled",
    "fouls_committed", "saves", "xgot_faced", "goals_prevented", "sweeper_actions", "gk_accurate_passes",
    "gk_accurate_long_balls", "high_claim", "offsides", "xgot", "start_min", "finish_min",
    "team_goals_conceded", "penalties_scored",
]
PLAYER_MATCH_COLUMNS = ["comp_id", "match_id", "player_id", "team_id", "position_id", "gw_id",
                        "was_home"] + PLAYER_MATCH_MEASURES
PLAYER_MATCH_KEY = ["comp_id", "match_id", "player_id"]
DETAIL_KEYS = ["match_id", "comp_id", "gw", "finished"]
MAX_NULL_SHARE = 0.1


def finished_detail_fixtures(feeds: Feeds) -> DataFrame:
    """Detail fixtures whose finished flag reads 'true' once trimmed and lower-cased."""
    d = feeds.detail_fixtures
    return d.where(tx.is_true_text("finished")).select(
        "match_id", "comp_id", "gw", "home_team", "away_team", "home_score", "away_score")


def _first_gap(present: DataFrame) -> DataFrame:
    """``comp_id, gap``: the smallest positive gameweek absent per competition."""
    cands = present.select("comp_id", (F.col("gw") + 1).alias("gw")).unionByName(
        present.select("comp_id").distinct().withColumn("gw", F.lit(1).cast("bigint")))
    missing = cands.join(present, ["comp_id", "gw"], "left_anti")
    return missing.groupBy("comp_id").agg(F.min("gw").alias("gap"))


def detail_gameweeks_until_gap(feeds: Feeds) -> DataFrame:
    """Per-gameweek fixture counts read in order up to the first missing week."""
    d = feeds.detail_fixtures.where(F.col("gw") >= 1)
    per = d.groupBy("comp_id", "gw").agg(F.count("*").alias("fixtures"),
                                         F.count_if(tx.is_true_text("finished")).alias("finished"))
    gap = F.broadcast(_first_gap(per.select("comp_id", "gw")))
    return per.join(gap, "comp_id").where(F.col("gw") < F.col("gap")).select("comp_id", "gw", "fixtures", "finished")


def detail_team_crosswalk(feeds: Feeds) -> DataFrame:
    """Detail club codes to persistent team ids through normalised club names."""
    t = feeds.detail_teams.withColumn("name_norm", tx.club_name("name"))
    dim = dimensions.merge_team_dimension(feeds).select("comp_id", F.col("team").alias("name_norm"), "team_id")
    dim = keep_last(dim, ["comp_id", "name_norm"], ["team_id"])
    return t.join(dim, ["comp_id", "name_norm"], "left").select("code", "comp_id", "name", "name_norm", "team_id")


def team_match_input(feeds: Feeds) -> DataFrame:
    """Finished detail fixtures of the gameweeks before the first gap, with
    persistent team ids, match key and gameweek key."""
    d = feeds.detail_fixtures
    # one row per competition, broadcast so no competition lands in one task
    gap = F.broadcast(_first_gap(d.where(F.col("gw") >= 1).select("comp_id", "gw").distinct()))
    rows = d.join(gap, "comp_id").where((F.col("gw") >= 1) & (F.col("gw") < F.col("gap"))).drop("gap")
    rows = rows.where(tx.is_true_text("finished"))
    cw = detail_team_crosswalk(feeds).select("comp_id", "code", "team_id")
    h = cw.select("comp_id", F.col("code").alias("home_team"), F.col("team_id").alias("home_team_id"))
    a = cw.select("comp_id", F.col("code").alias("away_team"), F.col("team_id").alias("away_team_id"))
    return (
        rows.join(h, ["comp_id", "home_team"], "left").join(a, ["comp_id", "away_team"], "left")
        .withColumn("detail_match_id", F.col("match_id"))
        .withColumn("match_id", tx.match_key(F.lit(feeds.live_year), "home_team_id", "away_team_id"))
        .withColumn("gw_id", tx.period_key(F.lit(feeds.live_year), F.col("gw")))
    )


def _measure_columns(df: DataFrame) -> list[str]:
    skip = set(DETAIL_KEYS) | {"home_team", "away_team"}
    return [c for c in df.columns if c not in skip]


def column_profile(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Null and zero shares, all-null, all-zero and pruning decision per column,
    from a single aggregation pass."""
    numeric = {f.name for f in rows.schema.fields
               if f.dataType.typeName() in ("long", "integer", "double", "float", "short", "decimal")}
    aggs = [F.count("*").alias("_rows")]
    for i, c in enumerate(columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        zero = (F.col(c) == 0) if c in numeric else F.lit(False)
        aggs.append(F.count_if(F.coalesce(zero, F.lit(False))).alias(f"_z{i}"))
    one = rows.agg(*aggs)
    entries = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"), F.col(f"_z{i}").alias("zeros"),
                 F.lit(c in numeric).alias("numeric"))
        for i, c in enumerate(columns)]))
    e = one.select("_rows", entries.alias("e")).select("_rows", "e.*")
    share = F.when(F.col("_rows") > 0, F.col("nulls") / F.col("_rows"))
    pct = F.col("column_name").contains("pct")
    return e.select(
        "column_name", share.alias("null_share"), F.when(F.col("_rows") > 0, F.col("zeros") / F.col("_rows")).alias("zero_share"), (F.col("nulls") == F.col("_rows")).alias("all_null"),
        (F.col("numeric") & (F.col("zeros") == F.col("_rows"))).alias("all_zero"), pct.alias("pct"),
        (~pct & F.coalesce(share <= MAX_NULL_SHARE, F.lit(False))).alias("kept"))


def detail_fixture_column_profile(feeds: Feeds) -> DataFrame:
    """Per detail team-match column: null share, all-null, all-zero, pct name and whether pruning
    keeps it.
    """
    d = feeds.detail_fixtures.where(tx.is_true_text("finished"))
    cols = [c for c in feeds.detail_fixtures.columns if c not in DETAIL_KEYS]
    return column_profile(d, cols).drop("zero_share")


def load_team_matches(feeds: Feeds) -> DataFrame:
    """Detail fixtures to the team-match fact: ``*pct*`` columns and columns
    more than 10% null are pruned, then the fixed column list is enforced
    (pruned columns become null). Only the per-column decision (one row of
    counts) reaches the driver."""
    def build():
        rows = team_match_input(feeds)
        measures = [c for c in _measure_columns(feeds.detail_fixtures) if c not in ("home_score", "away_score")]
        prof = column_profile(rows, measures).select("column_name", "kept").collect()
        kept = {r["column_name"] for r in prof if r["kept"]}
        pruned = rows.select("comp_id", "match_id", "gw_id", "home_team_id", "away_team_id",
                             "home_score", "away_score", "detail_match_id", *sorted(kept))
        types = {f.name: f.dataType.simpleString() for f in feeds.detail_fixtures.schema.fields}
        types.update({"match_id": "bigint", "gw_id": "bigint", "home_team_id": "bigint", "away_team_id": "bigint"})
        return project(pruned, ["comp_id"] + TEAM_MATCH_COLUMNS + ["home_score", "away_score", "detail_match_id"],
                       "null", types)
    return feeds.once("load_team_matches", build)


def _player_rows_all(feeds: Feeds) -> DataFrame:
    """Player statistics of kept fixtures with every id resolved (or null)."""
    fx = team_match_input(feeds).select(
        "comp_id", F.col("detail_match_id").alias("detail_match"), "match_id", "gw_id", "home_team_id",
        "away_team_id", "home_score", "away_score")
    stats = feeds.detail_player_stats.dropDuplicates()
    roster = feeds.detail_roster.select(
        "comp_id", "player_id", "team_code", "position",
        tx.full_name("first_name", "second_name").alias("_name"))
    dim = dimensions.merge_player_dimension(feeds).select(
        "comp_id", F.col("full_name").alias("_name"), F.col("player_id").alias("_pid"))
    dim = dim.groupBy("comp_id", "_name").agg(F.max("_pid").alias("_pid"))
    cw = detail_team_crosswalk(feeds).select("comp_id", F.col("code").alias("team_code"), "team_id")
    joined = (
        stats.withColumnRenamed("match_id", "detail_match")
        .join(fx, ["comp_id", "detail_match"])
        .join(roster, ["comp_id", "player_id"], "left")
        .join(dim, ["comp_id", "_name"], "left")
        .join(cw, ["comp_id", "team_code"], "left")
    )
    home = F.col("team_id") == F.col("home_team_id")
    away = F.col("team_id") == F.col("away_team_id")
    return (
        joined.drop("player_id").withColumnRenamed("_pid", "player_id")
        .withColumn("position_id", tx.recode("position", tx.DETAIL_POSITION_IDS).cast("bigint"))
        .withColumn("was_home", F.when(home, F.lit(1)).when(away, F.lit(0)).cast("int"))
        .withColumn("team_goals_conceded", F.when(home, F.col("away_score")).when(away, F.col("home_score")))
    )


def key_null_audit(feeds: Feeds) -> DataFrame:
    """Null count and share per id column of the player-match rows before unresolved rows are set
    aside.
    """
    rows = _player_rows_all(feeds)
    ids = ["match_id", "player_id", "team_id", "position_id"]
    one = rows.agg(F.count("*").alias("rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in ids])
    e = one.select("rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in ids])).alias("e"))
    return e.select("e.column_name", "e.nulls", "rows",
                    F.when(F.col("rows") > 0, F.col("e.nulls") / F.col("rows")).alias("share"))


def load_player_matches(feeds: Feeds) -> DataFrame:
    """Player-match fact of the live season; rows with an unresolved id are set aside."""
    def build():
        rows = _player_rows_all(feeds).where(
            F.col("player_id").isNotNull() & F.col("team_id").isNotNull() & F.col("match_id").isNotNull())
        rows = rows.select(*PLAYER_MATCH_COLUMNS, F.col("detail_match"))
        return keep_last(rows, PLAYER_MATCH_KEY, ["detail_match", "team_id", "position_id"]).drop("detail_match")
    return feeds.once("load_player_matches", build)


def null_zero_profile(feeds: Feeds) -> DataFrame:
    """Null and zero shares (rounded half to even to 3 places) of every player-match measure,
    flagged when unusable.
    """
    rows = feeds.detail_player_stats
    cols = [c for c in rows.columns if c not in ("comp_id", "gw", "match_id", "player_id")]
    ns = F.bround("null_share", 3)
    zs = F.bround("zero_share", 3)
    return column_profile(rows, cols).select("column_name", ns.alias("null_share"), zs.alias("zero_share"),
                      ((ns > 0) | (zs > 0.95)).alias("flagged"))
