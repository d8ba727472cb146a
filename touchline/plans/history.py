"""Historical build: the archive feed to dimensions with persistent ids and
the per-gameweek player fact.

Work is per competition throughout: every key (names, clubs, fixtures) is
qualified by ``comp_id``, and ids are only unique within it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import text as tx
from touchline.operators.keys import consecutive_rank, dense_keys
from touchline.operators.matching import canonicalize, similarity_pairs
from touchline.operators.plan import broadcast_if_small, materialize, staged
from touchline.operators.reshape import parse_nested, stats_pivot
from touchline.functions.similarity import PROCESSED
from touchline.sources.tables import Feeds

# Per-gameweek measures of the player fact, in output order.
GW_MEASURES = [
    "minutes", "goals_scored", "assists", "clean_sheets", "goals_conceded", "own_goals",
    "penalties_saved", "penalties_missed", "yellow_cards", "red_cards", "saves", "bonus", "bps",
    "total_points", "influence", "creativity", "threat", "ict_index", "starts", "expected_goals",
    "expected_assists", "expected_goal_involvements", "expected_goals_conceded",
]
FACT_KEYS = ["comp_id", "match_id", "gw_id", "player_id", "team_id", "position_id"]
HISTORY_FACT_COLUMNS = FACT_KEYS + GW_MEASURES + ["now_cost"]

CANONICAL_THRESHOLD = 93
# Largest dimension (rows) joined by broadcast after a row count.
DIMENSION_BROADCAST_ROWS = 2_000_000


def resolved_gw(df: DataFrame) -> F.Column:
    """Gameweek column, else the n of a source file named ``gw<n>.csv``."""
    from_file = F.regexp_extract(F.col("source_file"), r"(?:^|/)gw(\d+)\.csv$", 1)
    return F.coalesce(F.col("gw"), F.nullif(from_file, F.lit("")).cast("bigint"))


def archive_weekly_rows(feeds: Feeds) -> DataFrame:
    """The stacked weekly and merged archive files, gameweek resolved, repeats kept."""
    a = feeds.gw_archive
    return a.select(
        "comp_id", "season", resolved_gw(a).alias("gw"), "element", "fixture", "name", "team",
        "position", "minutes", "total_points",
    )


def rows_per_gameweek(feeds: Feeds) -> DataFrame:
    """Rows, distinct players and fixtures per competition, season and gameweek."""
    w = archive_weekly_rows(feeds)
    key = ["comp_id", "season", "gw"]
    # two-level counts: each level is reduced map-side, where a distinct
    # aggregate would shuffle every row once per distinct column
    per_player = w.groupBy(*key, "element").agg(F.count("*").alias("_n")).groupBy(*key).agg(
        F.sum("_n").alias("rows"), F.count("element").alias("players"))
    per_fixture = w.groupBy(*key, "fixture").agg(F.count("*").alias("_n")).groupBy(*key).agg(
        F.count("fixture").alias("fixtures"))
    a, b = per_player.alias("_a"), per_fixture.alias("_b")
    cond = [F.col("_a." + c).eqNullSafe(F.col("_b." + c)) for c in key]
    return a.join(b, cond).select(*[F.col("_a." + c) for c in key], "rows", "players", "fixtures")


def _player_rows(feeds: Feeds) -> DataFrame:
    """Archive rows without assistant managers, gameweek resolved, names cleaned."""
    a = feeds.gw_archive
    return (
        a.where(~F.col("position").eqNullSafe("AM"))
        .withColumn("gw", resolved_gw(a))
        .withColumn("clean", tx.clean_name("name"))
    )


def _clubs(feeds: Feeds) -> DataFrame:
    """``comp_id, team, club``: every spelling of a club in the archive and its full name."""
    def build():
        spelled = _player_rows(feeds).select("comp_id", "team").distinct()
        return materialize(spelled.withColumn("club", tx.club_name("team")))
    return feeds.once("archive_clubs", build)


def name_order(feeds: Feeds) -> DataFrame:
    """``comp_id, name, ord``: distinct cleaned names by first appearance."""
    rows = _player_rows(feeds)
    first = rows.groupBy("comp_id", F.col("clean").alias("name")).agg(
        F.min(F.struct(
            F.col("season"),
            F.col("gw").isNull(), F.col("gw"),
            F.col("kickoff_time").isNull(), F.col("kickoff_time"),
            F.col("fixture"), F.col("element"),
        )).alias("_first"))
    return consecutive_rank(first, ["comp_id"], ["_first"], "ord").drop("_first")


def canonical_names(feeds: Feeds) -> DataFrame:
    """``comp_id, name, ord, canonical``: one-hop fuzzy canonical spelling."""
    def build():
        names = name_order(feeds)
        return materialize(canonicalize(names, "name", "ord", ["comp_id"], CANONICAL_THRESHOLD, PROCESSED))
    return feeds.once("canonical_names", build)


def name_similarity_pairs(feeds: Feeds, threshold: float = CANONICAL_THRESHOLD) -> DataFrame:
    """Pairs of cleaned archive names of a competition scoring >= threshold."""
    names = feeds.gw_archive.select("comp_id", tx.clean_name("name").alias("name"))
    return similarity_pairs(names, "name", ["comp_id"], threshold, PROCESSED)


def dense_player_ids(feeds: Feeds) -> DataFrame:
    """``comp_id, canonical, player_id``: canonical names numbered in code-point order."""
    def build():
        return materialize(dense_keys(canonical_names(feeds), ["comp_id"], "canonical", "player_id"))
    return feeds.once("dense_player_ids", build)


def history_team_dim(feeds: Feeds) -> DataFrame:
    """``comp_id, team_id, team, code``: archive clubs numbered by name."""
    def build():
        clubs = _clubs(feeds).select("comp_id", F.col("club").alias("team"))
        keyed = dense_keys(clubs, ["comp_id"], "team", "team_id").where(F.col("team").isNotNull())
        return materialize(keyed.select("comp_id", "team_id", "team", F.lit(None).cast("bigint").alias("code")))
    return feeds.once("history_team_dim", build)


def _archive_teams(feeds: Feeds) -> DataFrame:
    return feeds.archive_teams.dropDuplicates(["comp_id", "season", "id"])


def fixture_teams(feeds: Feeds) -> DataFrame:
    """Archive fixtures with club names and persistent team ids of both sides."""
    fx = feeds.archive_fixtures
    teams = _archive_teams(feeds).select("comp_id", "season", "id", tx.club_name("name").alias("club"),
                                         F.col("name").alias("raw_name"))
    dim = history_team_dim(feeds).select("comp_id", "team_id", F.col("team").alias("club"))
    named = teams.join(dim, ["comp_id", "club"], "left")
    home = named.select("comp_id", "season", F.col("id").alias("team_h"), F.col("club").alias("home_club"),
                        F.col("raw_name").alias("home_name"), F.col("team_id").alias("home_team_id"))
    away = named.select("comp_id", "season", F.col("id").alias("team_a"), F.col("club").alias("away_club"),
                        F.col("raw_name").alias("away_name"), F.col("team_id").alias("away_team_id"))
    out = fx.join(home, ["comp_id", "season", "team_h"], "left").join(away, ["comp_id", "season", "team_a"], "left")
    year = tx.season_start("season")
    return out.withColumn("match_id", tx.match_key(year, "home_team_id", "away_team_id"))


def match_keys(feeds: Feeds) -> DataFrame:
    """Natural text key and numeric match key of every archive fixture."""
    f = fixture_teams(feeds)
    natural = F.concat(F.col("season"), F.lit("-"), F.col("home_name"), F.lit("-"), F.col("away_name"))
    return f.select("pulse_id", "comp_id", natural.alias("natural_key"), "match_id")


def fixtures_with_team_names(feeds: Feeds) -> DataFrame:
    """Archive fixtures with both club names; unknown clubs drop the fixture."""
    fx = feeds.archive_fixtures
    t = feeds.archive_teams.select("comp_id", "season", "id", "name")
    home = t.select("comp_id", "season", F.col("id").alias("team_h"), F.col("name").alias("team_h_name"))
    away = t.select("comp_id", "season", F.col("id").alias("team_a"), F.col("name").alias("team_a_name"))
    return (
        fx.join(home, ["comp_id", "season", "team_h"]).join(away, ["comp_id", "season", "team_a"])
        .select("pulse_id", "comp_id", "season", "id", "event", "team_h_name", "team_a_name",
                "team_h_score", "team_a_score")
    )


def keyed_rows(feeds: Feeds) -> DataFrame:
    """Deduplicated archive player rows with every persistent key attached.

    Repeats are dropped once names and clubs have become numbers: Spark groups
    numbers in a hash table, but sorts rows that carry text.
    """
    ids = dense_player_ids(feeds).select("comp_id", "canonical", "player_id")
    players = canonical_names(feeds).select("comp_id", F.col("name").alias("clean"), "canonical").join(
        ids, ["comp_id", "canonical"]).drop("canonical")
    # clubs: few distinct keys per competition, so the (checked) small
    # dimension is broadcast rather than shuffling the rows onto few keys
    dim = history_team_dim(feeds).select("comp_id", F.col("team").alias("club"), "team_id")
    teams = broadcast_if_small(_clubs(feeds).join(dim, ["comp_id", "club"]).drop("club"), DIMENSION_BROADCAST_ROWS)
    fx = fixture_teams(feeds).select("comp_id", "season", F.col("id").alias("fixture"), "match_id")
    rows = (
        _player_rows(feeds).join(players, ["comp_id", "clean"], "left")
        .join(teams, ["comp_id", "team"], "left")
        .withColumn("gw_id", tx.period_key(tx.season_start("season"), F.col("gw")))
        .withColumn("position_id", tx.recode("position", tx.POSITION_IDS).cast("bigint"))
        .select("comp_id", "season", "element", "fixture", "kickoff_time", "gw_id", "player_id", "team_id", "position_id",
                *GW_MEASURES, F.col("value").alias("now_cost"))
    )
    return rows.dropDuplicates(["comp_id", "season", "element", "fixture"]).join(fx, ["comp_id", "season", "fixture"], "left")


def build_history(feeds: Feeds) -> DataFrame:
    """The per-gameweek player fact of the archive seasons.

    One row per (comp_id, gw_id, player_id); in a double gameweek the later
    kickoff, then the higher fixture id, wins. The choice is a grouped
    ``max`` over an ordering struct, which Spark reduces map-side.
    """
    def build():
        rows = keyed_rows(feeds)
        payload = [c for c in HISTORY_FACT_COLUMNS if c not in ("comp_id", "gw_id", "player_id")]
        best = rows.groupBy("comp_id", "gw_id", "player_id").agg(
            F.max(F.struct(
                F.col("kickoff_time"), F.col("fixture"), F.col("element"), *[F.col(c) for c in payload]
            )).alias("_r"))
        out = best.select("comp_id", "gw_id", "player_id", *[F.col("_r." + c).alias(c) for c in payload])
        return staged(out.select(*HISTORY_FACT_COLUMNS))
    return feeds.once("build_history", build)


def double_gameweek_collapses(feeds: Feeds) -> DataFrame:
    """Rows the one-row-per-player-and-gameweek fact loses in double gameweeks."""
    rows = keyed_rows(feeds)
    per = rows.groupBy("comp_id", "gw_id", "player_id").agg(F.count("*").alias("n"))
    return (
        per.where(F.col("n") > 1)
        .groupBy("comp_id", "gw_id")
        .agg(F.count("*").alias("players"), F.sum(F.col("n") - 1).alias("collapsed_rows"))
    )


def history_player_dim(feeds: Feeds) -> DataFrame:
    """``comp_id, player_id, full_name, web_name, photo_url``.

    ``full_name`` is the canonical name; ``web_name`` comes from the first
    archive player record (by season, then id) spelled the same way; managers
    don't count.
    """
    def build():
        ids = dense_player_ids(feeds).where(F.col("player_id") > 0)
        p = feeds.archive_players.where(F.col("element_type").between(1, 4))
        spelled = p.select(
            "comp_id", tx.clean_name(tx.full_name("first_name", "second_name")).alias("canonical"),
            F.struct("season", "id", "web_name").alias("_s"))
        web = spelled.groupBy("comp_id", "canonical").agg(F.min("_s").alias("_s"))
        return materialize(
            ids.join(web, ["comp_id", "canonical"], "left").select(
                "comp_id", "player_id", F.col("canonical").alias("full_name"),
                F.col("_s.web_name").alias("web_name"), F.lit(None).cast("string").alias("photo_url"))
        )
    return feeds.once("history_player_dim", build)


def fixture_stat_pivot(feeds: Feeds) -> DataFrame:
    """Home and away totals of the ten nested statistics of every archive fixture."""
    fx = feeds.archive_fixtures
    parsed = fx.select("pulse_id", "comp_id", "season", "id", parse_nested(F.col("stats")).alias("entries"))
    return stats_pivot(parsed, "entries").drop("entries")


def season_calendar(feeds: Feeds, live_fixtures: DataFrame | None = None) -> DataFrame:
    """One row per (competition, gameweek) of every archive season and, with
    its fixtures given, the live season."""
    arch = feeds.archive_fixtures.where(F.col("event").isNotNull()).select(
        "comp_id", tx.season_start("season").alias("year"), F.col("event").alias("gw"))
    if live_fixtures is not None:
        arch = arch.unionByName(live_fixtures.where(F.col("event").isNotNull()).select(
            "comp_id", F.lit(feeds.live_year).cast("bigint").alias("year"), F.col("event").alias("gw")))
    weeks = arch.distinct()
    return weeks.select(
        "comp_id", tx.period_key(F.col("year"), F.col("gw")).alias("gw_id"), "gw",
        tx.gameweek_label("gw").alias("gameweek"), tx.season_label("year").alias("season"))


def fixture_dim(feeds: Feeds) -> DataFrame:
    """Archive fixtures keyed by match_id, with kickoff and both clubs."""
    f = fixture_teams(feeds).where(F.col("match_id").isNotNull())
    year = tx.season_start("season")
    return f.select(
        "comp_id", "match_id", tx.period_key(year, F.col("event")).alias("gw_id"), "kickoff_time",
        "home_team_id", "away_team_id", F.col("home_club").alias("home_team"),
        F.col("away_club").alias("away_team"))


def fixture_fact(feeds: Feeds) -> DataFrame:
    """Archive fixture fact: keys, scores, difficulties and the stat pairs."""
    f = fixture_teams(feeds).where(F.col("match_id").isNotNull())
    piv = fixture_stat_pivot(feeds).drop("comp_id", "season", "id")
    year = tx.season_start("season")
    return f.join(piv, "pulse_id", "left").select(
        "comp_id", "match_id", tx.period_key(year, F.col("event")).alias("gw_id"),
        "home_team_id", "away_team_id", "team_h_score", "team_a_score",
        "team_h_difficulty", "team_a_difficulty", *[c for c in piv.columns if c != "pulse_id"],
        F.col("season"))
