"""The pages feed as a backup source: parse match pages, resolve players and
clubs to persistent ids, and repair and complete the player-match fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import text as tx
from touchline.functions.similarity import RAW
from touchline.operators.matching import best_match
from touchline.operators.plan import materialize
from touchline.operators.upsert import keep_first, keep_last, project
from touchline.plans import detail, dimensions, refresh
from touchline.sources import pages
from touchline.sources.tables import Feeds

# Page position codes and the position ids they stand for.
PAGE_POSITION_IDS = {
    "GK": 1,
    "DF": 2, "CB": 2, "LB": 2, "RB": 2, "FB": 2, "WB": 2,
    "MF": 3, "DM": 3, "CM": 3, "AM": 3, "LM": 3, "RM": 3, "WM": 3, "LW": 3, "RW": 3,
    "FW": 4, "SS": 4,
}
# Player-match columns the page values replace from this gameweek on.
OVERRIDE_COLUMNS = ["total_shots", "shots_on_target", "fouls_committed", "was_fouled", "offsides",
                    "penalties_scored", "interceptions"]
OVERRIDE_FROM_GW = 26
MATCH_THRESHOLD = 90


def _parsed(feeds: Feeds) -> DataFrame:
    return feeds.once("parsed_pages", lambda: materialize(pages.parsed_pages(pages.latest_pages(feeds.match_docs))))


def page_stat_tables(feeds: Feeds) -> DataFrame:
    """Rows of every player statistics table of the newest status-200 fetch of each page (tables in
    comments included; unparsable pages excluded): ``game_id, table_id, kind, team, ord, cells``.
    """
    return pages.stat_table_rows(_parsed(feeds))


def page_parse_errors(feeds: Feeds) -> DataFrame:
    """Pages whose statistics tables are truncated, quarantined as ``game_id, fetched_at, message``
    so the batch continues without them.
    """
    return pages.parse_errors(_parsed(feeds))


def page_player_rows(feeds: Feeds) -> DataFrame:
    """Typed player rows of the summary and keeper tables, total rows removed, with the schedule's
    competition and gameweek.
    """
    return pages.player_rows(page_stat_tables(feeds), feeds.match_schedule)


def page_tables_per_kind(feeds: Feeds) -> DataFrame:
    """Extracted tables, rows and pages per table kind (summary, passing, keeper, ...)."""
    t = page_stat_tables(feeds)
    return t.groupBy("kind").agg(F.countDistinct("game_id", "table_id").alias("tables"),
                                 F.count("*").alias("rows"), F.countDistinct("game_id").alias("pages"))


def playing_intervals(feeds: Feeds) -> DataFrame:
    """On-pitch interval of each summary row by the sixty-minute starter rule."""
    rows = page_player_rows(feeds).where(F.col("kind") == "summary")
    start, finish = tx.playing_interval("minutes")
    return rows.select("game_id", "team", "ord", "minutes", start.alias("start_min"), finish.alias("finish_min"))


def parsed_schedule_scores(feeds: Feeds) -> DataFrame:
    """Home and away goals parsed from the schedule's score text (en dash or hyphen)."""
    s = feeds.match_schedule
    h, a = tx.parse_score("score")
    return s.select("game_id", "comp_id", "score", h.alias("home_goals"), a.alias("away_goals"))


def load_summary(feeds: Feeds) -> DataFrame:
    """Per competition: schedule rows, rows with a usable gameweek, rows with a parsable score,
    first and last gameweek.
    """
    s = feeds.match_schedule
    gw = tx.to_long("matchweek")
    h, a = tx.parse_score("score")
    return s.groupBy("comp_id").agg(
        F.count("*").alias("rows"), F.count_if(gw.isNotNull()).alias("keyed"),
        F.count_if(h.isNotNull() & a.isNotNull()).alias("scored"),
        F.min(gw).alias("first_gw"), F.max(gw).alias("last_gw"))


def _team_lookup(feeds: Feeds) -> DataFrame:
    dim = dimensions.merge_team_dimension(feeds).select("comp_id", F.col("team").alias("_club"), "team_id")
    return keep_last(dim, ["comp_id", "_club"], ["team_id"])


def schedule_match_ids(feeds: Feeds) -> DataFrame:
    """``game_id, comp_id, match_id, home_team_id, away_team_id, match_date, gw`` of the schedule."""
    s = feeds.match_schedule
    t = _team_lookup(feeds)
    h = t.select("comp_id", F.col("_club").alias("_hc"), F.col("team_id").alias("home_team_id"))
    a = t.select("comp_id", F.col("_club").alias("_ac"), F.col("team_id").alias("away_team_id"))
    hg, ag = tx.parse_score("score")
    s = s.select("game_id", "comp_id", "match_date", tx.to_long("matchweek").alias("gw"),
                 tx.club_name("home_team").alias("_hc"), tx.club_name("away_team").alias("_ac"),
                 hg.alias("home_goals"), ag.alias("away_goals"))
    return (
        s.join(h, ["comp_id", "_hc"], "left").join(a, ["comp_id", "_ac"], "left")
        .withColumn("match_id", tx.match_key(F.lit(feeds.live_year), "home_team_id", "away_team_id"))
        .drop("_hc", "_ac")
    )


def unmapped_team_names(feeds: Feeds) -> DataFrame:
    """Distinct schedule club names, per side, whose normalised name has no persistent team id."""
    s = feeds.match_schedule
    sides = s.select("comp_id", F.inline(F.array(
        F.struct(F.lit("home").alias("side"), F.col("home_team").alias("name")),
        F.struct(F.lit("away").alias("side"), F.col("away_team").alias("name")))))
    t = _team_lookup(feeds)
    looked = sides.withColumn("_club", tx.club_name("name")).join(t, ["comp_id", "_club"], "left")
    return looked.where(F.col("team_id").isNull()).select("comp_id", "side", "name").distinct()


def _folded_dim(feeds: Feeds) -> DataFrame:
    dim = dimensions.merge_player_dimension(feeds)
    return dim.select("comp_id", "player_id", "full_name", "web_name",
                      tx.fold_accents(F.col("full_name")).alias("folded"))


def _resolved_names(feeds: Feeds) -> DataFrame:
    """Per distinct (comp_id, player): player_id and the method that found it."""
    def build():
        rows = page_player_rows(feeds)
        names = rows.select("comp_id", "player").where(
            F.col("player").isNotNull() & (tx.strip_ws("player") != "")).distinct()
        names = names.withColumn("folded", tx.fold_accents(F.col("player")))
        dim = _folded_dim(feeds)
        by_fold = dim.groupBy("comp_id", "folded").agg(F.max("player_id").alias("_fold_id"))
        by_short = dim.where(F.col("web_name").isNotNull()).groupBy(
            "comp_id", F.col("web_name").alias("player")).agg(F.max("player_id").alias("_short_id"))
        step = names.join(by_fold, ["comp_id", "folded"], "left").join(by_short, ["comp_id", "player"], "left")
        step = materialize(step)
        rest = step.where(F.col("_fold_id").isNull() & F.col("_short_id").isNull())
        fuzzy = best_match(rest, "folded", dim, "folded", "player_id", ["comp_id"], MATCH_THRESHOLD, RAW)
        fuzzy = fuzzy.where(F.col("_score") >= MATCH_THRESHOLD).select(
            "comp_id", "folded", F.col("_match_id").alias("_fuzzy_id"))
        out = step.join(fuzzy, ["comp_id", "folded"], "left")
        method = (F.when(F.col("_fold_id").isNotNull(), "folded").when(F.col("_short_id").isNotNull(), "short")
                  .when(F.col("_fuzzy_id").isNotNull(), "fuzzy"))
        return materialize(out.select("comp_id", "player", "folded",
                                      F.coalesce("_fold_id", "_short_id", "_fuzzy_id").alias("player_id"),
                                      method.alias("method")))
    return feeds.once("resolved_page_names", build)


def resolve_page_players(feeds: Feeds) -> DataFrame:
    """Page player rows with persistent ids: folded exact name, then exact short name, then fuzzy
    match (>= 90) on folded names; clubs and match keys from normalised club names.
    """
    rows = page_player_rows(feeds)
    names = _resolved_names(feeds).select("comp_id", "player", "player_id", "method")
    teams = _team_lookup(feeds)
    sched = schedule_match_ids(feeds).select("game_id", "match_id")
    return (
        rows.join(names, ["comp_id", "player"], "left")
        .withColumn("_club", tx.club_name("team")).join(teams, ["comp_id", "_club"], "left")
        .join(sched, "game_id", "left")
        .select("game_id", "kind", "team", "ord", "comp_id", "player", "player_id", "method", "team_id",
                "match_id")
    )


def unmatched_page_players(feeds: Feeds) -> DataFrame:
    """Each unresolved page player with the club of its first appearance and its nearest dimension
    candidate (no cutoff), best first.
    """
    res = resolve_page_players(feeds).where(
        F.col("player_id").isNull() & F.col("player").isNotNull() & (tx.strip_ws("player") != ""))
    dates = feeds.match_schedule.select("game_id", "match_date")
    first = keep_first(res.join(dates, "game_id", "left").select("comp_id", "player", "team", "match_date",
                                                                 "game_id", "ord"),
                       ["comp_id", "player"], ["match_date", "game_id", "ord"])
    q = first.withColumn("folded", tx.fold_accents(F.col("player")))
    dim = _folded_dim(feeds)
    near = best_match(q, "folded", dim, "folded", "player_id", ["comp_id"], MATCH_THRESHOLD, RAW,
                      keep_below=True)
    names = dim.select("comp_id", F.col("player_id").alias("_match_id"), F.col("full_name").alias("nearest"))
    return (
        q.join(near, ["comp_id", "folded"], "left").join(names, ["comp_id", "_match_id"], "left")
        .select("comp_id", "player", "team", "nearest", F.col("_score").alias("score"))
        .orderBy(F.desc_nulls_last("score"), "comp_id", "player")
    )


def _backup_rows(feeds: Feeds) -> DataFrame:
    """Resolved summary rows, first per (comp_id, match_id, player_id) in page order."""
    res = resolve_page_players(feeds).where(F.col("kind") == "summary")
    vals = page_player_rows(feeds).where(F.col("kind") == "summary")
    rows = res.join(vals.drop("comp_id", "player"), ["game_id", "kind", "team", "ord"])
    rows = rows.where(F.col("match_id").isNotNull() & F.col("player_id").isNotNull())
    return keep_first(rows, ["comp_id", "match_id", "player_id"], ["ord", "team", "game_id"])


def backup_override(feeds: Feeds) -> DataFrame:
    """Primary player-match columns replaced by non-null page values from gameweek 26."""
    primary = detail.load_player_matches(feeds)
    b = _backup_rows(feeds).select("comp_id", "match_id", "player_id",
                                   *[F.col(c).alias("_b_" + c) for c in OVERRIDE_COLUMNS])
    j = primary.join(b, ["comp_id", "match_id", "player_id"], "left")
    late = F.pmod(F.col("gw_id"), F.lit(100)) >= OVERRIDE_FROM_GW
    cols = [F.when(late & F.col("_b_" + c).isNotNull(), F.col("_b_" + c)).otherwise(F.col(c)).alias(c)
            for c in OVERRIDE_COLUMNS]
    other = [c for c in primary.columns if c not in OVERRIDE_COLUMNS]
    return j.select(*other, *cols)


def backup_supplement(feeds: Feeds) -> DataFrame:
    """Page rows absent from the primary fact, with derived columns."""
    b = _backup_rows(feeds)
    primary = detail.load_player_matches(feeds).select("comp_id", "match_id", "player_id")
    missing = b.join(primary, ["comp_id", "match_id", "player_id"], "left_anti")
    keepers = resolve_page_players(feeds).where((F.col("kind") == "keeper") & F.col("player_id").isNotNull())
    kvals = page_player_rows(feeds).where(F.col("kind") == "keeper").select("game_id", "kind", "team", "ord",
                                                                             F.col("saves").alias("_saves"))
    k = keep_first(keepers.join(kvals, ["game_id", "kind", "team", "ord"]).select(
        "game_id", "player_id", "ord", "team", "_saves"), ["game_id", "player_id"], ["ord", "team"])
    start, finish = tx.playing_interval("minutes")
    sched = schedule_match_ids(feeds).select("game_id", "home_team_id", "away_team_id", "home_goals", "away_goals")
    home = F.col("team_id") == F.col("home_team_id")
    away = F.col("team_id") == F.col("away_team_id")
    return (
        missing.join(k.select("game_id", "player_id", "_saves"), ["game_id", "player_id"], "left")
        .join(sched, "game_id", "left")
        .select("comp_id", "match_id", "player_id",
                tx.period_key(F.lit(feeds.live_year), F.col("gw")).alias("gw_id"), "team_id",
                F.col("_saves").alias("saves"), start.alias("start_min"), finish.alias("finish_min"),
                *OVERRIDE_COLUMNS,
                tx.recode("pos", PAGE_POSITION_IDS).cast("bigint").alias("position_id"),
                F.when(home, F.lit(1)).when(away, F.lit(0)).cast("int").alias("was_home"),
                F.when(home, F.col("away_goals")).when(away, F.col("home_goals")).alias("team_goals_conceded"))
    )


def shots_floor(feeds: Feeds) -> DataFrame:
    """Player-match total shots raised to at least the goals the game feed credits in that gameweek."""
    primary = detail.load_player_matches(feeds)
    goals = refresh.live_season_fact(feeds).where(F.col("goals_scored") > 0).select(
        "comp_id", "gw_id", "player_id", F.col("goals_scored").alias("goals"))
    j = primary.join(goals, ["comp_id", "gw_id", "player_id"], "left")
    return j.select("comp_id", "match_id", "player_id", "total_shots", "goals",
                    F.greatest("total_shots", "goals").alias("total_shots_floored"))


def reconcile_player_matches(feeds: Feeds) -> DataFrame:
    """Override late-season columns, append missing page rows, drop rows
    with a null key, then floor shots at the goals the game feed credits."""
    over = backup_override(feeds)
    extra = project(backup_supplement(feeds), detail.PLAYER_MATCH_COLUMNS, "null",
                    {c: t for c, t in over.dtypes})
    allrows = project(over, detail.PLAYER_MATCH_COLUMNS).unionByName(extra)
    allrows = allrows.where(F.col("match_id").isNotNull() & F.col("player_id").isNotNull()
                            & F.col("team_id").isNotNull())
    goals = refresh.live_season_fact(feeds).where(F.col("goals_scored") > 0).select(
        "comp_id", "gw_id", "player_id", F.col("goals_scored").alias("_goals"))
    out = allrows.join(goals, ["comp_id", "gw_id", "player_id"], "left").withColumn(
        "total_shots", F.greatest("total_shots", "_goals"))
    return out.select(*detail.PLAYER_MATCH_COLUMNS)
