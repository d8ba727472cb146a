"""Reports over the warehouse: standings, season totals, form and value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import text as tx
from touchline.operators.keys import dense_rank_by
from touchline.operators.plan import broadcast_if_small
from touchline.plans import dimensions, history, live, refresh
from touchline.sources.tables import Feeds


def _season_of(gw_id: str = "gw_id"):
    return tx.season_label(F.floor(F.col(gw_id) / 100))


def league_table(feeds: Feeds) -> DataFrame:
    """Standings per competition and season from played fixtures."""
    arch = history.fixture_teams(feeds).select(
        "comp_id", "season", "home_team_id", "away_team_id", "team_h_score", "team_a_score")
    ids = refresh.live_team_ids(feeds)
    lf = live.live_fixture_rows(feeds)
    h = ids.select("comp_id", F.col("live_team").alias("team_h"), F.col("team_id").alias("home_team_id"))
    a = ids.select("comp_id", F.col("live_team").alias("team_a"), F.col("team_id").alias("away_team_id"))
    lv = lf.join(h, ["comp_id", "team_h"], "left").join(a, ["comp_id", "team_a"], "left").select(
        "comp_id", F.lit(feeds.live_season).alias("season"),
        "home_team_id", "away_team_id", "team_h_score", "team_a_score")
    played = arch.unionByName(lv).where(F.col("team_h_score").isNotNull() & F.col("team_a_score").isNotNull())
    sides = played.select("comp_id", "season", F.inline(F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("team_h_score").alias("gf"),
                 F.col("team_a_score").alias("ga")),
        F.struct(F.col("away_team_id").alias("team_id"), F.col("team_a_score").alias("gf"),
                 F.col("team_h_score").alias("ga")),
    ))).where(F.col("team_id").isNotNull())
    agg = sides.groupBy("comp_id", "season", "team_id").agg(
        F.count("*").alias("played"),
        F.count_if(F.col("gf") > F.col("ga")).alias("won"),
        F.count_if(F.col("gf") == F.col("ga")).alias("drawn"),
        F.count_if(F.col("gf") < F.col("ga")).alias("lost"),
        F.sum("gf").alias("goals_for"), F.sum("ga").alias("goals_against"))
    agg = agg.withColumn("goal_diff", F.col("goals_for") - F.col("goals_against")).withColumn(
        "points", F.col("won") * 3 + F.col("drawn"))
    names = dimensions.merge_team_dimension(feeds).select("comp_id", "team_id", "team")
    agg = agg.join(names, ["comp_id", "team_id"], "left")
    w = Window.partitionBy("comp_id", "season").orderBy(
        F.desc("points"), F.desc("goal_diff"), F.desc("goals_for"), F.asc_nulls_last("team"), F.asc("team_id"))
    return agg.withColumn("rank", F.row_number().over(w).cast("bigint")).select(
        "comp_id", "season", "team_id", "team", "played", "won", "drawn", "lost", "goals_for",
        "goals_against", "goal_diff", "points", "rank")


def player_season_totals(feeds: Feeds) -> DataFrame:
    """Season totals per player over the refreshed fact (appearances = rows with minutes)."""
    fact = refresh.refresh_season(feeds)
    return fact.groupBy("comp_id", _season_of().alias("season"), "player_id").agg(
        F.sum("total_points").alias("total_points"), F.sum("minutes").alias("minutes"),
        F.sum("goals_scored").alias("goals_scored"), F.sum("assists").alias("assists"),
        F.sum("bonus").alias("bonus"), F.count_if(F.col("minutes") > 0).alias("appearances"),
        F.count("*").alias("gameweeks"))


def top_scorers(feeds: Feeds, k: int = 10) -> DataFrame:
    """The ``k`` leading goal scorers per competition and season."""
    t = player_season_totals(feeds).where(F.col("goals_scored") > 0)
    w = Window.partitionBy("comp_id", "season").orderBy(
        F.desc("goals_scored"), F.desc_nulls_last("assists"), F.asc("player_id"))
    top = t.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= k)
    names = dimensions.merge_player_dimension(feeds).select("comp_id", "player_id", "full_name")
    return top.join(names, ["comp_id", "player_id"], "left").select(
        "comp_id", "season", "rank", "player_id", "full_name", "goals_scored", "assists")


def player_form_last5(feeds: Feeds, weeks: int = 5) -> DataFrame:
    """Points over the current and previous ``weeks - 1`` calendar gameweeks."""
    fact = refresh.refresh_season(feeds)
    w = (Window.partitionBy("comp_id", "player_id", F.floor(F.col("gw_id") / 100))
         .orderBy("gw_id").rangeBetween(-(weeks - 1), 0))
    return fact.select(
        "comp_id", "gw_id", "player_id", "total_points",
        F.sum("total_points").over(w).cast("bigint").alias("form_points"),
        F.count("*").over(w).alias("form_rows"))


def points_per_price(feeds: Feeds) -> DataFrame:
    """Live-season points per unit of price with a dense rank per competition and position."""
    fact = refresh.refresh_season(feeds).where(F.floor(F.col("gw_id") / 100) == feeds.live_year)
    per = fact.groupBy("comp_id", "player_id").agg(
        F.sum("total_points").alias("total_points"),
        F.max(F.struct("gw_id", "now_cost", "position_id")).alias("_l"))
    per = per.select("comp_id", "player_id", F.col("_l.position_id").alias("position_id"), "total_points",
                     F.col("_l.now_cost").alias("now_cost"))
    value = F.when(F.col("now_cost").isNull() | (F.col("now_cost") == 0), F.lit(None).cast("double")).otherwise(
        F.col("total_points") / (F.col("now_cost") / 10.0))
    per = per.withColumn("value", value)
    return dense_rank_by(per, ["comp_id", "position_id"], "value", "rank_in_position")


def points_per_team_season(feeds: Feeds) -> DataFrame:
    """Fantasy points per club and season over the refreshed warehouse."""
    fact = refresh.refresh_season(feeds)
    agg = fact.groupBy("comp_id", _season_of().alias("season"), "team_id").agg(
        F.sum("total_points").alias("total_points"), F.countDistinct("player_id").alias("players"),
        F.count("*").alias("rows"))
    teams = dimensions.merge_team_dimension(feeds).select("comp_id", "team_id", "team")
    return agg.join(teams, ["comp_id", "team_id"], "left").select(
        "comp_id", "season", "team_id", "team", "total_points", "players", "rows")


def gameweek_fact_denormalized(feeds: Feeds) -> DataFrame:
    """The refreshed gameweek fact with player, club, position, gameweek, season and fixture club
    names.
    """
    fact = refresh.refresh_season(feeds)
    players = dimensions.merge_player_dimension(feeds).select("comp_id", "player_id", "full_name", "web_name")
    teams = broadcast_if_small(dimensions.merge_team_dimension(feeds).select("comp_id", "team_id", "team"),
                               history.DIMENSION_BROADCAST_ROWS)
    home = teams.select("comp_id", F.col("team_id").alias("_h"), F.col("team").alias("home_team_name"))
    away = teams.select("comp_id", F.col("team_id").alias("_a"), F.col("team").alias("away_team_name"))
    f = fact.select("comp_id", "gw_id", "player_id", "match_id", "team_id", "position_id", "total_points",
                    F.pmod(F.floor(F.col("match_id") / 100), F.lit(100)).alias("_h"),
                    F.pmod(F.col("match_id"), F.lit(100)).alias("_a"))
    return (
        f.join(players, ["comp_id", "player_id"], "left")
        .join(teams, ["comp_id", "team_id"], "left")
        .join(home, ["comp_id", "_h"], "left").join(away, ["comp_id", "_a"], "left")
        .select("comp_id", "gw_id", "player_id", "match_id", "full_name", "web_name", "team",
                tx.recode("position_id", tx.POSITION_NAMES).alias("position"),
                tx.gameweek_label(F.pmod(F.col("gw_id"), F.lit(100))).alias("gameweek"),
                _season_of().alias("season"), "home_team_name", "away_team_name", "total_points")
    )


def match_results(feeds: Feeds) -> DataFrame:
    """H, D or A of every archive and live fixture (null without a score)."""
    arch = feeds.archive_fixtures.select("pulse_id", "comp_id", "season", "team_h_score", "team_a_score")
    lv = live.live_fixture_rows(feeds).select("pulse_id", "comp_id", F.lit(feeds.live_season).alias("season"),
                                              "team_h_score", "team_a_score")
    both = arch.unionByName(lv)
    return both.withColumn("result", tx.match_result("team_h_score", "team_a_score"))


def live_stat_corrections(feeds: Feeds) -> DataFrame:
    """Live player-gameweek statistics that changed between fetches.

    Distinct versions per key come from a grouping on (key, stats), the
    first and last records from a grouped min/max over (fetched_at, stats);
    both reduce map-side, so the early gameweeks that every refresh re-fetches
    are collapsed before any shuffle.
    """
    recs = feeds.live_gw_stats
    key = ["comp_id", "event", "element"]
    ends = recs.groupBy(*key).agg(
        F.min(F.struct("fetched_at", "stats")).alias("_first"),
        F.max(F.struct("fetched_at", "stats")).alias("_last"))
    versions = recs.groupBy(*key, "stats").agg(F.min("fetched_at").alias("_at"))
    differs = ~F.col("stats").eqNullSafe(F.col("_first.stats"))
    per = versions.join(ends, key).groupBy(*key).agg(
        F.count("*").alias("versions"),
        F.min(F.when(differs, F.col("_at"))).alias("changed_at"),
        F.first("_first").alias("_first"), F.first("_last").alias("_last"))
    return per.where(F.col("versions") > 1).select(
        *key, "versions", F.col("_first.fetched_at").alias("first_fetched_at"), "changed_at",
        F.col("_first.stats.total_points").alias("first_points"),
        F.col("_last.stats.total_points").alias("last_points"))


def approx_distinct_players_per_club(feeds: Feeds, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct players per club and season."""
    return feeds.gw_archive.groupBy("comp_id", "season", "team").agg(
        F.approx_count_distinct("element", rsd).alias("players_est"))


def approx_points_quantiles(feeds: Feeds, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of points per player-fixture row and season."""
    g = feeds.gw_archive.where(F.col("total_points").isNotNull())
    q = F.percentile_approx("total_points", [0.5, 0.9, 0.99], accuracy)
    agg = g.groupBy("comp_id", "season").agg(q.alias("_q"), F.count("*").alias("n"))
    return agg.select("comp_id", "season", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"), "n")


def feed_score_agreement(feeds: Feeds) -> DataFrame:
    """Scores of each finished live fixture as the live, detail and pages
    feeds report them, and whether every reported pair agrees."""
    from touchline.operators.upsert import keep_first
    from touchline.plans import backup, detail

    ids = refresh.live_team_ids(feeds)
    h = ids.select("comp_id", F.col("live_team").alias("team_h"), F.col("team_id").alias("_h"))
    a = ids.select("comp_id", F.col("live_team").alias("team_a"), F.col("team_id").alias("_a"))
    lv = (live.live_fixture_rows(feeds).where(F.coalesce(F.col("finished"), F.lit(False)))
          .join(h, ["comp_id", "team_h"], "left").join(a, ["comp_id", "team_a"], "left")
          .select("comp_id", tx.match_key(F.lit(feeds.live_year), "_h", "_a").alias("match_id"),
                  F.col("team_h_score").alias("live_home"), F.col("team_a_score").alias("live_away"))
          .where(F.col("match_id").isNotNull()))
    det = keep_first(detail.team_match_input(feeds).select(
        "comp_id", "match_id", "detail_match_id", F.col("home_score").alias("detail_home"),
        F.col("away_score").alias("detail_away")).where("match_id IS NOT NULL"),
        ["comp_id", "match_id"], ["detail_match_id"]).drop("detail_match_id")
    pg = keep_first(backup.schedule_match_ids(feeds).select(
        "comp_id", "match_id", "game_id", F.col("home_goals").alias("page_home"),
        F.col("away_goals").alias("page_away")).where("match_id IS NOT NULL"),
        ["comp_id", "match_id"], ["game_id"]).drop("game_id")
    j = lv.join(det, ["comp_id", "match_id"], "left").join(pg, ["comp_id", "match_id"], "left")

    def present(x):
        return F.col(f"{x}_home").isNotNull() & F.col(f"{x}_away").isNotNull()

    def agrees(x):
        same = (F.col(f"{x}_home") == F.col("live_home")) & (F.col(f"{x}_away") == F.col("live_away"))
        return ~present(x) | F.coalesce(same, F.lit(False))

    sources = sum(F.when(present(x), 1).otherwise(0) for x in ("live", "detail", "page"))
    return j.select("comp_id", "match_id", "live_home", "live_away", "detail_home", "detail_away",
                    "page_home", "page_away", sources.cast("bigint").alias("sources"),
                    (agrees("detail") & agrees("page")).alias("agree"))
