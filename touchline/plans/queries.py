"""Query functions of ``(spark, folder)``.

Each reads the landed feed tables in ``folder`` (``<folder>/<table>.parquet``)
and returns its result as a DataFrame with a fixed column list. Jobs that
write (exports, streams) keep their output under the session's shared
checkpoint folder.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.plan import output_root
from touchline.plans import backup, detail, dimensions, forecast, history, live, refresh, reports, warehouse
from touchline.session import ship_package
from touchline.sources.tables import Feeds
from touchline.streaming import live as streams


def _feeds(spark: SparkSession, folder: str) -> Feeds:
    ship_package(spark)
    return Feeds(spark, folder)


def _cols(df: DataFrame, spec: str) -> DataFrame:
    return df.select(*spec.split())


def _output_root(spark: SparkSession, name: str, folder: str) -> str:
    root = output_root(spark)
    digest = hashlib.sha1(os.path.abspath(folder).encode()).hexdigest()[:12]
    return f"{root.rstrip('/')}/{name}-{digest}"


def _stored_player_matches(feeds: Feeds, rows: DataFrame, root: str) -> DataFrame:
    """Upsert ``rows`` into the player-match fact kept in ``root``; the fact."""
    warehouse.upsert_season(feeds, root, "player_match_fact", rows)
    stored = warehouse.stored_table(feeds.spark, root, "player_match_fact")
    return rows if stored is None else stored.select(*detail.PLAYER_MATCH_COLUMNS)


# --- live feed views -------------------------------------------------------

def latest_snapshot_docs(spark, folder):
    """Per competition and kind, the landed document that supersedes the others."""
    return _cols(live.latest_snapshot_docs(_feeds(spark, folder)), "comp_id kind fetched_at fetches body")


def snapshot_players(spark, folder):
    """Players of each competition's latest snapshot as a typed table."""
    return live.snapshot_players(_feeds(spark, folder))


def snapshot_teams(spark, folder):
    """Clubs of each competition's latest snapshot."""
    return live.snapshot_teams(_feeds(spark, folder))


def snapshot_gameweeks(spark, folder):
    """Gameweek calendar of each competition's latest snapshot."""
    return live.snapshot_gameweeks(_feeds(spark, folder))


def live_fixture_rows(spark, folder):
    """Fixtures of each competition's latest fixtures document, nested stats kept."""
    return _cols(live.live_fixture_rows(_feeds(spark, folder)),
                 "comp_id id event team_h team_a kickoff_time team_h_score team_a_score team_h_difficulty "
                 "team_a_difficulty finished pulse_id stat_entries stats")


def finished_gameweek_stats(spark, folder):
    """Latest live statistics of finished gameweeks per element."""
    return live.finished_gameweek_stats(_feeds(spark, folder))


def team_fixture_sides(spark, folder):
    """Each live fixture as one row per club."""
    return _cols(live.team_fixture_sides(_feeds(spark, folder)),
                 "comp_id fixture event team is_home opponent goals_for goals_against")


def player_rows_with_fixture(spark, folder):
    """Live player-gameweek rows with their club's fixtures (double and blank weeks)."""
    return live.player_rows_with_fixture(_feeds(spark, folder))


def upcoming_fixture_difficulty(spark, folder):
    """Next five unplayed fixtures per club and their difficulty."""
    return live.upcoming_fixture_difficulty(_feeds(spark, folder))


def fixture_stats_long(spark, folder):
    """Nested fixture statistics as one row per credited player."""
    return live.fixture_stats_long(_feeds(spark, folder))


def snapshot_price_changes(spark, folder):
    """Price and transfer movement between consecutive snapshots."""
    return live.snapshot_price_changes(_feeds(spark, folder))


def snapshot_element_upsert(spark, folder):
    """Snapshots applied in fetch order as upserts to a keyed player table."""
    return live.snapshot_element_upsert(_feeds(spark, folder))


# --- archive and history ---------------------------------------------------

def archive_weekly_rows(spark, folder):
    """Stacked weekly archive files with season and gameweek resolved."""
    return history.archive_weekly_rows(_feeds(spark, folder))


def rows_per_gameweek(spark, folder):
    """Archive rows per competition, season and gameweek."""
    return history.rows_per_gameweek(_feeds(spark, folder))


def name_similarity_pairs(spark, folder):
    """Archive name pairs of a competition with token-set score >= 93."""
    return history.name_similarity_pairs(_feeds(spark, folder))


def approx_name_pairs_low_threshold(spark, folder):
    """Near-duplicate names at score >= 80."""
    return history.name_similarity_pairs(_feeds(spark, folder), 80)


def canonical_archive_names(spark, folder):
    """One-hop canonical spelling of every archive name."""
    return _cols(history.canonical_names(_feeds(spark, folder)), "comp_id name ord canonical")


def dense_player_ids(spark, folder):
    """Canonical names numbered 1..n per competition in code-point order."""
    return _cols(history.dense_player_ids(_feeds(spark, folder)), "comp_id canonical player_id")


def build_history(spark, folder):
    """The historical per-gameweek player fact."""
    root = _output_root(spark, "history", folder)
    warehouse.store_history(_feeds(spark, folder), root)
    return warehouse.stored_table(spark, root, "gameweek_fact").select(*history.HISTORY_FACT_COLUMNS)


def player_dim_history(spark, folder):
    """The player dimension as the historical build stores it."""
    root = _output_root(spark, "history", folder)
    warehouse.store_history(_feeds(spark, folder), root)
    return _cols(warehouse.stored_table(spark, root, "player_dim"), "comp_id player_id full_name web_name")


def double_gameweek_collapses(spark, folder):
    """Rows lost by one-row-per-player-and-gameweek in double gameweeks."""
    return history.double_gameweek_collapses(_feeds(spark, folder))


def match_keys(spark, folder):
    """Natural and numeric match keys of archive fixtures."""
    return history.match_keys(_feeds(spark, folder))


def fixtures_with_team_names(spark, folder):
    """Archive fixtures with both club names (unknown clubs dropped)."""
    return history.fixtures_with_team_names(_feeds(spark, folder))


def fixture_stat_pivot(spark, folder):
    """Archive fixture statistics pivoted to home and away columns."""
    return history.fixture_stat_pivot(_feeds(spark, folder))


def season_calendar(spark, folder):
    """One row per gameweek of every season."""
    f = _feeds(spark, folder)
    return history.season_calendar(f, live.live_fixture_rows(f))


# --- dimensions ------------------------------------------------------------

def best_player_match(spark, folder):
    """Best historical player per live player name (cutoff 90)."""
    return dimensions.best_player_match(_feeds(spark, folder))


def merge_player_dimension(spark, folder):
    """Live players merged into the persistent player dimension."""
    return dimensions.merge_player_dimension(_feeds(spark, folder))


def merge_team_dimension(spark, folder):
    """Live clubs merged into the persistent team dimension."""
    return _cols(dimensions.merge_team_dimension(_feeds(spark, folder)), "comp_id team_id team code")


def player_display_names(spark, folder):
    """Display names that disambiguate shared short names."""
    return dimensions.player_display_names(_feeds(spark, folder))


def short_name_frequency(spark, folder):
    """Frequency of each short name among live players."""
    return dimensions.short_name_frequency(_feeds(spark, folder))


def persistent_ids_by_season(spark, folder):
    """Season-by-season replay of the player dimension."""
    return dimensions.persistent_ids_by_season(_feeds(spark, folder))


# --- refresh and reports ---------------------------------------------------

def refresh_season(spark, folder):
    """History upserted with the live season."""
    root = _output_root(spark, "warehouse", folder)
    warehouse.store_season(_feeds(spark, folder), root)
    return warehouse.stored_table(spark, root, "gameweek_fact").select(*refresh.REFRESH_COLUMNS)


def points_per_team_season(spark, folder):
    """Fantasy points per club and season after a refresh."""
    return reports.points_per_team_season(_feeds(spark, folder))


def league_table(spark, folder):
    """Standings per competition and season."""
    return reports.league_table(_feeds(spark, folder))


def player_season_totals(spark, folder):
    """Season totals per player."""
    return reports.player_season_totals(_feeds(spark, folder))


def top_scorers(spark, folder):
    """Ten leading scorers per competition and season."""
    return reports.top_scorers(_feeds(spark, folder))


def player_form_last5(spark, folder):
    """Points over the current and four previous gameweeks."""
    return reports.player_form_last5(_feeds(spark, folder))


def points_per_price(spark, folder):
    """Points per unit of price in the live season."""
    return _cols(reports.points_per_price(_feeds(spark, folder)),
                 "comp_id player_id position_id total_points now_cost value rank_in_position")


def gameweek_fact_denormalized(spark, folder):
    """The gameweek fact with dimension attributes for reporting."""
    return reports.gameweek_fact_denormalized(_feeds(spark, folder))


def match_results(spark, folder):
    """Result letter of archive and live fixtures."""
    return reports.match_results(_feeds(spark, folder))


def live_stat_corrections(spark, folder):
    """Live statistics that changed between fetches."""
    return reports.live_stat_corrections(_feeds(spark, folder))


def feed_score_agreement(spark, folder):
    """Do the live, detail and pages feeds report the same scores?"""
    return reports.feed_score_agreement(_feeds(spark, folder))


def approx_distinct_players_per_club(spark, folder):
    """Approximate distinct players per club and season."""
    return reports.approx_distinct_players_per_club(_feeds(spark, folder))


def approx_points_quantiles(spark, folder):
    """Approximate points quantiles per season."""
    return reports.approx_points_quantiles(_feeds(spark, folder))


# --- detail feed -----------------------------------------------------------

def finished_detail_fixtures(spark, folder):
    """Detail fixtures flagged finished."""
    return detail.finished_detail_fixtures(_feeds(spark, folder))


def detail_gameweeks_until_gap(spark, folder):
    """Detail gameweeks read in order up to the first missing one."""
    return detail.detail_gameweeks_until_gap(_feeds(spark, folder))


def detail_fixture_column_profile(spark, folder):
    """Which team-match columns survive pruning, with the evidence."""
    return detail.detail_fixture_column_profile(_feeds(spark, folder))


def detail_team_crosswalk(spark, folder):
    """Detail club codes to persistent team ids."""
    return detail.detail_team_crosswalk(_feeds(spark, folder))


def load_player_matches(spark, folder):
    """Detail player statistics to the player-match fact."""
    f = _feeds(spark, folder)
    return _stored_player_matches(f, detail.load_player_matches(f), _output_root(spark, "player_matches", folder))


def key_null_audit(spark, folder):
    """Null ids per id column of the player-match rows."""
    return detail.key_null_audit(_feeds(spark, folder))


def null_zero_profile(spark, folder):
    """Null and zero shares of the player-match measures."""
    return detail.null_zero_profile(_feeds(spark, folder))


# --- pages and team-stats feeds ---------------------------------------------

def page_stat_tables(spark, folder):
    """Player statistics tables extracted from the match pages."""
    return backup.page_stat_tables(_feeds(spark, folder))


def page_parse_errors(spark, folder):
    """Match pages that cannot be parsed."""
    return backup.page_parse_errors(_feeds(spark, folder))


def page_player_rows(spark, folder):
    """Typed player rows of summary and keeper tables."""
    return backup.page_player_rows(_feeds(spark, folder))


def page_tables_per_kind(spark, folder):
    """Extracted page tables and rows per table kind."""
    return backup.page_tables_per_kind(_feeds(spark, folder))


def playing_intervals(spark, folder):
    """On-pitch interval of each page player."""
    return backup.playing_intervals(_feeds(spark, folder))


def parsed_schedule_scores(spark, folder):
    """Home and away goals from the schedule's score text."""
    return backup.parsed_schedule_scores(_feeds(spark, folder))


def load_summary(spark, folder):
    """Schedule rows, usable gameweeks and scores per competition."""
    return backup.load_summary(_feeds(spark, folder))


def unmapped_team_names(spark, folder):
    """Schedule club names without a persistent team id."""
    return backup.unmapped_team_names(_feeds(spark, folder))


def resolve_page_players(spark, folder):
    """Page player names and clubs resolved to persistent ids."""
    return backup.resolve_page_players(_feeds(spark, folder))


def unmatched_page_players(spark, folder):
    """Unresolved page players with their nearest candidate."""
    return backup.unmatched_page_players(_feeds(spark, folder))


def backup_override(spark, folder):
    """Seven primary columns overridden by page values from gameweek 26."""
    return _cols(backup.backup_override(_feeds(spark, folder)),
                 "comp_id match_id player_id gw_id " + " ".join(backup.OVERRIDE_COLUMNS))


def backup_supplement(spark, folder):
    """Page rows missing from the primary player-match fact."""
    return _cols(backup.backup_supplement(_feeds(spark, folder)),
                 "comp_id match_id player_id gw_id team_id saves start_min finish_min "
                 + " ".join(backup.OVERRIDE_COLUMNS))


def shots_floor(spark, folder):
    """Total shots raised to at least the goals scored."""
    return backup.shots_floor(_feeds(spark, folder))


def reconcile_player_matches(spark, folder):
    """The player-match fact repaired and completed from the pages feed, stored with reports on what stayed open."""
    root = _output_root(spark, "reconciled_matches", folder)
    f = _feeds(spark, folder)
    warehouse.store_player_matches(f, root)
    stored = warehouse.stored_table(spark, root, "player_match_fact")
    return backup.reconcile_player_matches(f) if stored is None else stored.select(*detail.PLAYER_MATCH_COLUMNS)


# --- writing jobs and streams ------------------------------------------------

def refresh_stored_season(spark, folder):
    """The stored gameweek fact after one refresh for every landed snapshot."""
    root = f"{output_root(spark)}/replayed-{uuid.uuid4().hex}"
    warehouse.replay_refreshes(_feeds(spark, folder), root)
    return warehouse.stored_table(spark, root, "gameweek_fact").select(*refresh.REFRESH_COLUMNS)


def refresh_warehouse(spark, folder):
    """All feeds loaded into the stored warehouse, then an audit of its tables."""
    root = _output_root(spark, "whole_warehouse", folder)
    warehouse.store_warehouse(_feeds(spark, folder), root)
    return warehouse.audit(spark, root)


def gameweek_points_forecast(spark, folder):
    """Forecast points of every player for the live season's gameweeks and the next one."""
    return _cols(forecast.live_forecast(_feeds(spark, folder)), "comp_id gw_id player_id predicted actual")


def points_forecast_error(spark, folder):
    """Error of the points forecast beside that of the plain mean."""
    return forecast.forecast_error(forecast.live_forecast(_feeds(spark, folder)))


def warehouse_csv_export(spark, folder):
    """Every warehouse table exported as a CSV folder; rows written per table."""
    f = _feeds(spark, folder)
    return warehouse.export_csv(f, _output_root(spark, "csv_export", folder))


def live_stats_stream(spark, folder):
    """Latest live statistics per key, maintained by a checkpointed stream."""
    ship_package(spark)
    return streams.live_stats_stream(spark, f"{folder.rstrip('/')}/live_gw_stats.parquet")


def live_points_leaderboard_stream(spark, folder):
    """Running season points per live player from the streamed feed."""
    ship_package(spark)
    return streams.live_points_leaderboard_stream(spark, f"{folder.rstrip('/')}/live_gw_stats.parquet")


def page_ingest_stream(spark, folder):
    """Player rows of match pages parsed as they land."""
    f = _feeds(spark, folder)
    rows, _ = streams.page_ingest_stream(spark, f"{folder.rstrip('/')}/match_docs.parquet", f.match_schedule)
    return rows


def load_team_matches(spark, folder):
    """Detail-feed finished fixtures to the team-match fact (pruned measures null)."""
    return _cols(detail.load_team_matches(_feeds(spark, folder)), "comp_id " + " ".join(detail.TEAM_MATCH_COLUMNS))


def fixture_dim(spark, folder):
    """Fixture dimension of archive and live fixtures (match key, gameweek, kickoff, clubs)."""
    return warehouse.fixture_dim(_feeds(spark, folder))


def fixture_fact(spark, folder):
    """Fixture fact of archive and live fixtures with the nested statistics pivoted."""
    return warehouse.fixture_fact(_feeds(spark, folder))
