"""Live refresh: the current season from the live feed upserted into the
warehouse built from history, keeping earlier seasons and every issued id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import text as tx
from touchline.operators.plan import broadcast_if_small, staged
from touchline.operators.upsert import keep_last, upsert
from touchline.plans import dimensions, history, live
from touchline.sources.tables import Feeds

LIVE_EXTRA = ["transfers_in", "transfers_out", "clearances_blocks_interceptions", "recoveries", "tackles",
              "defensive_contribution"]
REFRESH_COLUMNS = history.HISTORY_FACT_COLUMNS + LIVE_EXTRA
FACT_KEY = ["comp_id", "gw_id", "player_id"]


def live_team_ids(feeds: Feeds) -> DataFrame:
    """``comp_id, live_team, team_id``: the snapshot's club ids as persistent ids."""
    teams = live.snapshot_teams(feeds).select("comp_id", F.col("id").alias("live_team"), F.col("name").alias("team"))
    dim = dimensions.merge_team_dimension(feeds).select("comp_id", "team", "team_id")
    return teams.join(dim, ["comp_id", "team"], "left").select("comp_id", "live_team", "team_id")


def live_club_fixture(feeds: Feeds) -> DataFrame:
    """Per (competition, gameweek, club): the fixture with the latest kickoff
    (then the higher fixture id) and its persistent match key."""
    sides = live.team_fixture_sides(feeds).where(F.col("event").isNotNull())
    f = live.live_fixture_rows(feeds).select("comp_id", F.col("id").alias("fixture"), "team_h", "team_a")
    pick = keep_last(sides.select("comp_id", "event", "team", "kickoff_time", "fixture"),
                     ["comp_id", "event", "team"], ["kickoff_time", "fixture"])
    ids = live_team_ids(feeds)
    h = ids.select("comp_id", F.col("live_team").alias("team_h"), F.col("team_id").alias("home_id"))
    a = ids.select("comp_id", F.col("live_team").alias("team_a"), F.col("team_id").alias("away_id"))
    return (
        pick.join(f, ["comp_id", "fixture"], "left")
        .join(h, ["comp_id", "team_h"], "left").join(a, ["comp_id", "team_a"], "left")
        .select("comp_id", "event", "team", "fixture",
                tx.match_key(F.lit(feeds.live_year), "home_id", "away_id").alias("match_id"))
    )


def live_season_fact(feeds: Feeds) -> DataFrame:
    """The live season's player-gameweek rows with persistent keys."""
    stats = live.finished_gameweek_stats(feeds, decimals_as_double=True)
    # a manager may share a player's name
    players = live.snapshot_players(feeds).where("element_type IS NULL OR element_type <> 5").select(
        "comp_id", F.col("id").alias("element"), dimensions.name_key("full_name").alias("clean"),
        F.col("team").alias("live_team"), "element_type", "now_cost", "transfers_in", "transfers_out")
    ids = dimensions.live_player_ids(feeds)
    teams = broadcast_if_small(live_team_ids(feeds), history.DIMENSION_BROADCAST_ROWS)
    fixtures = live_club_fixture(feeds).withColumnRenamed("team", "live_team")
    rows = (
        stats.join(players, ["comp_id", "element"])
        .join(ids, ["comp_id", "clean"])
        .join(teams, ["comp_id", "live_team"], "left")
        .join(fixtures, ["comp_id", "event", "live_team"])
        .withColumn("gw_id", tx.period_key(F.lit(feeds.live_year), F.col("event")))
        .withColumn("position_id", F.when(F.col("element_type").between(1, 4), F.col("element_type")))
    )
    rows = rows.select("element", *REFRESH_COLUMNS)
    # people sharing one name share one id: keep the greatest element's row
    return keep_last(rows, FACT_KEY, ["element"]).drop("element")


def refresh_season(feeds: Feeds) -> DataFrame:
    """Archive fact upserted with the live season on (comp_id, gw_id, player_id).

    Only rows of the live season can be replaced, so the upsert shuffles that
    season alone; earlier seasons pass through, and a report reads only the
    columns it needs of them.
    """
    def build():
        base = history.build_history(feeds)
        first = feeds.live_year * 100
        season = F.coalesce(F.col("gw_id").between(first, first + 99), F.lit(False))
        current = staged(upsert(base.where(season), live_season_fact(feeds), FACT_KEY, REFRESH_COLUMNS))
        return base.where(~season).unionByName(current, allowMissingColumns=True).select(*REFRESH_COLUMNS)
    return feeds.once("refresh_season", build)
