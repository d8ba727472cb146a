"""Reference SQL (DuckDB dialect) stating what some queries return.

Each statement reads the feed tables as views named after them. Tests run a
statement and the Spark query over the same folder and compare the rows.
Only queries whose result plain SQL can state are here; fuzzy matching,
HTML and streaming results are tested against brute-force versions instead.
"""

from __future__ import annotations

# Gameweek of an archive row: the column, else the n of a gw<n>.csv file name.
_RESOLVED_GW = (
    "COALESCE(gw, TRY_CAST(NULLIF(regexp_extract(source_file, '(?:^|/)gw(\\d+)\\.csv$', 1), '') AS BIGINT))"
)

# Club name trimmed, abbreviated ending written out.
_CLUB = (
    "regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace("
    "regexp_replace({x}, '^\\s+|\\s+$', '', 'g'), "
    "'(^|\\s)Utd$', '\\1United'), '(^|\\s)Ath\\.$', '\\1Athletic'), '(^|\\s)Wdrs$', '\\1Wanderers'), "
    "'(^|\\s)Rvrs$', '\\1Rovers'), '(^|\\s)Alb\\.$', '\\1Albion')"
)

_IS_TRUE = "COALESCE(lower(regexp_replace(finished, '^\\s+|\\s+$', '', 'g')) = 'true', false)"

ARCHIVE_WEEKLY_ROWS = f"""
SELECT comp_id, season, {_RESOLVED_GW} AS gw, element, fixture, name, team, position, minutes, total_points
FROM gw_archive
"""

ROWS_PER_GAMEWEEK = f"""
SELECT comp_id, season, {_RESOLVED_GW} AS gw, count(*) AS rows, count(DISTINCT element) AS players,
       count(DISTINCT fixture) AS fixtures
FROM gw_archive GROUP BY ALL
"""

FIXTURES_WITH_TEAM_NAMES = """
SELECT f.pulse_id, f.comp_id, f.season, f.id, f.event, h.name AS team_h_name, a.name AS team_a_name,
       f.team_h_score, f.team_a_score
FROM archive_fixtures f
JOIN archive_teams h ON h.comp_id = f.comp_id AND h.season = f.season AND h.id = f.team_h
JOIN archive_teams a ON a.comp_id = f.comp_id AND a.season = f.season AND a.id = f.team_a
"""

PARSED_SCHEDULE_SCORES = """
SELECT game_id, comp_id, score,
       CASE WHEN regexp_matches(score, '(\\d+)\\D+(\\d+)')
            THEN CAST(regexp_extract(score, '(\\d+)\\D+(\\d+)', 1) AS BIGINT) END AS home_goals,
       CASE WHEN regexp_matches(score, '(\\d+)\\D+(\\d+)')
            THEN CAST(regexp_extract(score, '(\\d+)\\D+(\\d+)', 2) AS BIGINT) END AS away_goals
FROM match_schedule
"""

LOAD_SUMMARY = """
WITH s AS (
  SELECT comp_id, TRY_CAST(TRY_CAST(matchweek AS DOUBLE) AS BIGINT) AS gw,
         regexp_matches(score, '(\\d+)\\D+(\\d+)') AS scored
  FROM match_schedule)
SELECT comp_id, count(*) AS rows, count(gw) AS keyed, count(*) FILTER (WHERE scored) AS scored,
       min(gw) AS first_gw, max(gw) AS last_gw
FROM s GROUP BY comp_id
"""

FINISHED_DETAIL_FIXTURES = f"""
SELECT match_id, comp_id, gw, home_team, away_team, home_score, away_score
FROM detail_fixtures WHERE {_IS_TRUE}
"""

DETAIL_GAMEWEEKS_UNTIL_GAP = f"""
WITH per AS (
  SELECT comp_id, gw, count(*) AS fixtures, count(*) FILTER (WHERE {_IS_TRUE}) AS finished
  FROM detail_fixtures WHERE gw >= 1 GROUP BY comp_id, gw),
cand AS (
  SELECT comp_id, gw + 1 AS gw FROM per UNION SELECT DISTINCT comp_id, 1 FROM per),
gap AS (
  SELECT c.comp_id, min(c.gw) AS gap FROM cand c
  WHERE NOT EXISTS (SELECT 1 FROM per p WHERE p.comp_id = c.comp_id AND p.gw = c.gw)
  GROUP BY c.comp_id)
SELECT per.comp_id, per.gw, per.fixtures, per.finished
FROM per JOIN gap USING (comp_id) WHERE per.gw < gap.gap
"""

LATEST_SNAPSHOT_DOCS = """
SELECT comp_id, kind, max(fetched_at) AS fetched_at, count(*) AS fetches, arg_max(body, fetched_at) AS body
FROM live_docs GROUP BY comp_id, kind
"""

LIVE_STAT_CORRECTIONS = """
WITH k AS (
  SELECT comp_id, event, element, count(DISTINCT stats) AS versions,
         min(fetched_at) AS first_fetched_at, arg_min(stats, fetched_at) AS first_stats,
         arg_max(stats, fetched_at) AS last_stats
  FROM live_gw_stats GROUP BY comp_id, event, element HAVING count(DISTINCT stats) > 1)
SELECT k.comp_id, k.event, k.element, k.versions, k.first_fetched_at,
       (SELECT min(r.fetched_at) FROM live_gw_stats r
        WHERE r.comp_id = k.comp_id AND r.event = k.event AND r.element = k.element
          AND r.stats IS DISTINCT FROM k.first_stats) AS changed_at,
       k.first_stats.total_points AS first_points, k.last_stats.total_points AS last_points
FROM k
"""

NULL_ZERO_PROFILE = """
WITH src AS (SELECT * EXCLUDE (comp_id, gw, match_id, player_id) FROM detail_player_stats),
u AS (FROM src UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))))
SELECT column_name,
       round_even(count(*) FILTER (WHERE v IS NULL) / count(*), 3) AS null_share,
       round_even(count(*) FILTER (WHERE v = 0) / count(*), 3) AS zero_share,
       round_even(count(*) FILTER (WHERE v IS NULL) / count(*), 3) > 0
         OR round_even(count(*) FILTER (WHERE v = 0) / count(*), 3) > 0.95 AS flagged
FROM u GROUP BY column_name
"""

MATCH_KEYS = f"""
WITH clubs AS (
  SELECT DISTINCT comp_id, {_CLUB.format(x="team")} AS club
  FROM gw_archive WHERE position IS DISTINCT FROM 'AM'),
dim AS (SELECT comp_id, club, row_number() OVER (PARTITION BY comp_id ORDER BY club) AS team_id FROM clubs),
teams AS (SELECT DISTINCT comp_id, season, id, name, {_CLUB.format(x="name")} AS club FROM archive_teams),
named AS (SELECT t.comp_id, t.season, t.id, t.name, d.team_id FROM teams t LEFT JOIN dim d USING (comp_id, club))
SELECT f.pulse_id, f.comp_id, f.season || '-' || h.name || '-' || a.name AS natural_key,
       CAST(substr(f.season, 1, 4) AS BIGINT) * 10000 + h.team_id * 100 + a.team_id AS match_id
FROM archive_fixtures f
LEFT JOIN named h ON h.comp_id = f.comp_id AND h.season = f.season AND h.id = f.team_h
LEFT JOIN named a ON a.comp_id = f.comp_id AND a.season = f.season AND a.id = f.team_a
"""

_LATEST = """
latest AS (
  SELECT comp_id, kind, arg_max(body, fetched_at) AS body, max(fetched_at) AS fetched_at
  FROM live_docs GROUP BY comp_id, kind)"""

_ELEMENT_JSON = (
    '{"elements": [{"id": "BIGINT", "code": "BIGINT", "photo": "VARCHAR", "first_name": "VARCHAR", '
    '"second_name": "VARCHAR", "web_name": "VARCHAR", "team": "BIGINT", "element_type": "BIGINT", '
    '"now_cost": "BIGINT", "selected_by_percent": "VARCHAR", "transfers_in": "BIGINT", "transfers_out": "BIGINT"}], '
    '"teams": [{"id": "BIGINT", "code": "BIGINT", "name": "VARCHAR"}], '
    '"events": [{"id": "BIGINT", "name": "VARCHAR", "deadline_time": "VARCHAR", "average_entry_score": "BIGINT", '
    '"highest_score": "BIGINT", "finished": "BOOLEAN"}]}'
)

_FIXTURE_JSON = (
    '[{"id": "BIGINT", "event": "BIGINT", "team_h": "BIGINT", "team_a": "BIGINT", "kickoff_time": "VARCHAR", '
    '"team_h_score": "BIGINT", "team_a_score": "BIGINT", "team_h_difficulty": "BIGINT", '
    '"team_a_difficulty": "BIGINT", "finished": "BOOLEAN", "pulse_id": "BIGINT"}]'
)

_TS = "CAST(regexp_replace({x}, '(Z|[+-]00:?00)$', '') AS TIMESTAMP)"

SNAPSHOT_PLAYERS = f"""
WITH {_LATEST.strip()},
e AS (SELECT comp_id, unnest(json_transform(body, '{_ELEMENT_JSON}').elements) AS e
      FROM latest WHERE kind = 'snapshot')
SELECT comp_id, e.id, e.code, e.first_name, e.second_name, e.first_name || ' ' || e.second_name AS full_name,
       e.web_name, e.photo, e.team, e.element_type, e.now_cost,
       TRY_CAST(e.selected_by_percent AS DOUBLE) AS selected_by_percent, e.transfers_in, e.transfers_out
FROM e
"""

SNAPSHOT_TEAMS = f"""
WITH {_LATEST.strip()},
t AS (SELECT comp_id, unnest(json_transform(body, '{_ELEMENT_JSON}').teams) AS t FROM latest WHERE kind = 'snapshot')
SELECT comp_id, t.id, t.code, t.name FROM t
"""

SNAPSHOT_GAMEWEEKS = f"""
WITH {_LATEST.strip()},
v AS (SELECT comp_id, unnest(json_transform(body, '{_ELEMENT_JSON}').events) AS v FROM latest WHERE kind = 'snapshot')
SELECT comp_id, v.id, 202500 + v.id AS gw_id, v.name, {_TS.format(x="v.deadline_time")} AS deadline_time,
       v.average_entry_score, v.highest_score, v.finished
FROM v
"""

_LIVE_FIXTURES = f"""
WITH {_LATEST.strip()},
fx AS (SELECT comp_id, unnest(json_transform(body, '{_FIXTURE_JSON}')) AS f FROM latest WHERE kind = 'fixtures'),
lf AS (SELECT comp_id, f.id, f.event, f.team_h, f.team_a, {_TS.format(x="f.kickoff_time")} AS kickoff_time,
              f.team_h_score, f.team_a_score, f.team_h_difficulty, f.team_a_difficulty, f.finished, f.pulse_id
       FROM fx)"""

TEAM_FIXTURE_SIDES = _LIVE_FIXTURES + """
SELECT comp_id, id AS fixture, event, team_h AS team, true AS is_home, team_a AS opponent,
       team_h_score AS goals_for, team_a_score AS goals_against FROM lf
UNION ALL
SELECT comp_id, id, event, team_a, false, team_h, team_a_score, team_h_score FROM lf
"""

MATCH_RESULTS = _LIVE_FIXTURES + """,
s AS (SELECT pulse_id, comp_id, season, team_h_score, team_a_score FROM archive_fixtures
      UNION ALL SELECT pulse_id, comp_id, '2025-26', team_h_score, team_a_score FROM lf)
SELECT *, CASE WHEN team_h_score > team_a_score THEN 'H' WHEN team_h_score = team_a_score THEN 'D'
               WHEN team_h_score < team_a_score THEN 'A' END AS result
FROM s
"""

SEASON_CALENDAR = _LIVE_FIXTURES + """,
w AS (SELECT DISTINCT comp_id, CAST(substr(season, 1, 4) AS BIGINT) AS y, event AS gw FROM archive_fixtures
      WHERE event IS NOT NULL
      UNION SELECT DISTINCT comp_id, 2025, event FROM lf WHERE event IS NOT NULL)
SELECT comp_id, y * 100 + gw AS gw_id, gw, 'Gameweek ' || gw AS gameweek,
       CAST(y AS VARCHAR) || '-' || lpad(CAST((y + 1) % 100 AS VARCHAR), 2, '0') AS season
FROM w
"""

UPCOMING_FIXTURE_DIFFICULTY = _LIVE_FIXTURES + """,
sides AS (
  SELECT comp_id, id AS fixture, event, kickoff_time, team_h AS team, true AS is_home, team_a AS opponent,
         team_h_difficulty AS difficulty, finished FROM lf
  UNION ALL
  SELECT comp_id, id, event, kickoff_time, team_a, false, team_h, team_a_difficulty, finished FROM lf),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY comp_id, team ORDER BY event, kickoff_time NULLS LAST, fixture) AS n
  FROM sides WHERE NOT coalesce(finished, false) AND event IS NOT NULL)
SELECT comp_id, team, n, fixture, event, opponent, is_home, difficulty,
       avg(difficulty) OVER (PARTITION BY comp_id, team) AS avg_difficulty
FROM ranked WHERE n <= 5
"""

MATCH_PAYLOADS = _LIVE_FIXTURES + """,
docs AS (SELECT doc_key, max(fetched_at) AS fetched_at, arg_max(body, fetched_at) AS body FROM match_docs
         WHERE feed = 'team_stats' AND status = 200 GROUP BY doc_key)
SELECT lf.comp_id, lf.id, lf.pulse_id, docs.fetched_at, docs.body
FROM lf LEFT JOIN docs ON docs.doc_key = CAST(lf.pulse_id AS VARCHAR)
WHERE coalesce(lf.finished, false)
"""

FINISHED_GAMEWEEK_STATS = f"""
WITH {_LATEST.strip()},
v AS (SELECT comp_id, unnest(json_transform(body, '{_ELEMENT_JSON}').events) AS v FROM latest WHERE kind = 'snapshot'),
fin AS (SELECT comp_id, v.id AS event FROM v WHERE v.finished),
r AS (SELECT s.comp_id, s.event, s.element, arg_max(s.stats, s.fetched_at) AS st
      FROM live_gw_stats s SEMI JOIN fin ON fin.comp_id = s.comp_id AND fin.event = s.event
      GROUP BY s.comp_id, s.event, s.element)
SELECT comp_id, event, element, st.* FROM r
"""

SNAPSHOT_ELEMENT_UPSERT = f"""
WITH e AS (
  SELECT comp_id, fetched_at, unnest(json_transform(body, '{_ELEMENT_JSON}').elements, recursive := false) AS e,
         generate_subscripts(json_transform(body, '{_ELEMENT_JSON}').elements, 1) AS pos
  FROM live_docs WHERE kind = 'snapshot'),
r AS (SELECT comp_id, e.id AS id, arg_max(e, (fetched_at, pos)) AS e, max(fetched_at) AS last_fetched_at
      FROM e GROUP BY comp_id, e.id)
SELECT comp_id, id, e.first_name, e.second_name, e.web_name, e.team, e.now_cost, e.transfers_in, last_fetched_at
FROM r
"""

SNAPSHOT_PRICE_CHANGES = f"""
WITH e AS (
  SELECT comp_id, fetched_at, unnest(json_transform(body, '{_ELEMENT_JSON}').elements) AS e
  FROM live_docs WHERE kind = 'snapshot'),
f AS (SELECT comp_id, fetched_at, lag(fetched_at) OVER (PARTITION BY comp_id ORDER BY fetched_at) AS prev
      FROM (SELECT DISTINCT comp_id, fetched_at FROM live_docs WHERE kind = 'snapshot'))
SELECT b.comp_id, b.e.id AS element, f.prev AS from_fetched_at, f.fetched_at AS to_fetched_at,
       b.e.now_cost - a.e.now_cost AS cost_change,
       (b.e.transfers_in - b.e.transfers_out) - (a.e.transfers_in - a.e.transfers_out) AS net_transfers
FROM f JOIN e b ON b.comp_id = f.comp_id AND b.fetched_at = f.fetched_at
JOIN e a ON a.comp_id = f.comp_id AND a.fetched_at = f.prev AND a.e.id = b.e.id
WHERE f.prev IS NOT NULL AND b.e.element_type BETWEEN 1 AND 4 AND a.e.element_type BETWEEN 1 AND 4
"""

_TEAM_DIM = _LIVE_FIXTURES + f""",
clubs AS (SELECT DISTINCT comp_id, {_CLUB.format(x="team")} AS team FROM gw_archive
          WHERE position IS DISTINCT FROM 'AM' AND team IS NOT NULL),
hdim AS (SELECT comp_id, row_number() OVER (PARTITION BY comp_id ORDER BY team) AS team_id, team,
                CAST(NULL AS BIGINT) AS code FROM clubs),
st AS (SELECT comp_id, unnest(json_transform(body, '{_ELEMENT_JSON}').teams) AS t FROM latest WHERE kind = 'snapshot'),
stt AS (SELECT comp_id, t.id AS id, t.code AS code, t.name AS name FROM st),
fresh AS (SELECT stt.* FROM stt ANTI JOIN hdim ON hdim.comp_id = stt.comp_id AND hdim.team = stt.name),
mx AS (SELECT comp_id, max(team_id) AS m FROM hdim GROUP BY comp_id),
tdim AS (SELECT comp_id, team_id, team, code FROM hdim
         UNION ALL
         SELECT fresh.comp_id, coalesce(mx.m, 0) + row_number() OVER (PARTITION BY fresh.comp_id ORDER BY fresh.id),
                fresh.name, fresh.code
         FROM fresh LEFT JOIN mx USING (comp_id)),
tlook AS (SELECT comp_id, team, max(team_id) AS team_id FROM tdim GROUP BY comp_id, team),
live_ids AS (SELECT stt.comp_id, stt.id AS live_team, tlook.team_id FROM stt
             LEFT JOIN tlook ON tlook.comp_id = stt.comp_id AND tlook.team = stt.name)"""

MERGE_TEAM_DIMENSION = _TEAM_DIM + """
SELECT comp_id, team_id, team, code FROM tdim
"""

DETAIL_TEAM_CROSSWALK = _TEAM_DIM + f"""
SELECT d.code, d.comp_id, d.name, {_CLUB.format(x="d.name")} AS name_norm, tlook.team_id
FROM detail_teams d LEFT JOIN tlook ON tlook.comp_id = d.comp_id AND tlook.team = {_CLUB.format(x="d.name")}
"""

UNMAPPED_TEAM_NAMES = _TEAM_DIM + f""",
sides AS (SELECT comp_id, 'home' AS side, home_team AS name FROM match_schedule
          UNION ALL SELECT comp_id, 'away', away_team FROM match_schedule)
SELECT DISTINCT s.comp_id, s.side, s.name FROM sides s
WHERE NOT EXISTS (SELECT 1 FROM tlook WHERE tlook.comp_id = s.comp_id AND tlook.team = {_CLUB.format(x="s.name")})
"""

LEAGUE_TABLE = _TEAM_DIM + f""",
ateams AS (SELECT DISTINCT comp_id, season, id, {_CLUB.format(x="name")} AS club FROM archive_teams),
an AS (SELECT x.comp_id, x.season, x.id, h.team_id FROM ateams x
       LEFT JOIN hdim h ON h.comp_id = x.comp_id AND h.team = x.club),
games AS (
  SELECT f.comp_id, f.season, h.team_id AS home, a.team_id AS away, f.team_h_score AS hs, f.team_a_score AS aws
  FROM archive_fixtures f
  LEFT JOIN an h ON h.comp_id = f.comp_id AND h.season = f.season AND h.id = f.team_h
  LEFT JOIN an a ON a.comp_id = f.comp_id AND a.season = f.season AND a.id = f.team_a
  UNION ALL
  SELECT lf.comp_id, '2025-26', h.team_id, a.team_id, lf.team_h_score, lf.team_a_score
  FROM lf LEFT JOIN live_ids h ON h.comp_id = lf.comp_id AND h.live_team = lf.team_h
  LEFT JOIN live_ids a ON a.comp_id = lf.comp_id AND a.live_team = lf.team_a),
sides AS (
  SELECT comp_id, season, home AS team_id, hs AS gf, aws AS ga FROM games WHERE hs IS NOT NULL AND aws IS NOT NULL
  UNION ALL
  SELECT comp_id, season, away, aws, hs FROM games WHERE hs IS NOT NULL AND aws IS NOT NULL),
agg AS (
  SELECT comp_id, season, team_id, count(*) AS played, count(*) FILTER (WHERE gf > ga) AS won,
         count(*) FILTER (WHERE gf = ga) AS drawn, count(*) FILTER (WHERE gf < ga) AS lost,
         sum(gf) AS goals_for, sum(ga) AS goals_against
  FROM sides WHERE team_id IS NOT NULL GROUP BY ALL),
named AS (SELECT agg.*, goals_for - goals_against AS goal_diff, 3 * won + drawn AS points, t.team
          FROM agg LEFT JOIN (SELECT DISTINCT comp_id, team_id, team FROM tdim) t USING (comp_id, team_id))
SELECT comp_id, season, team_id, team, played, won, drawn, lost, goals_for, goals_against, goal_diff, points,
       row_number() OVER (PARTITION BY comp_id, season ORDER BY points DESC, goal_diff DESC, goals_for DESC,
                          team NULLS LAST, team_id) AS rank
FROM named
"""

PLAYER_ROWS_WITH_FIXTURE = _LIVE_FIXTURES + f""",
v AS (SELECT comp_id, unnest(json_transform(body, '{_ELEMENT_JSON}').events) AS v FROM latest WHERE kind = 'snapshot'),
fin AS (SELECT comp_id, v.id AS event FROM v WHERE v.finished),
rows_ AS (SELECT DISTINCT s.comp_id, s.event, s.element FROM live_gw_stats s
          SEMI JOIN fin ON fin.comp_id = s.comp_id AND fin.event = s.event),
e AS (SELECT comp_id, unnest(json_transform(body, '{_ELEMENT_JSON}').elements) AS e FROM latest WHERE kind = 'snapshot'),
club AS (SELECT comp_id, e.id AS element, e.team AS team FROM e),
sides AS (SELECT comp_id, event, team_h AS team, id AS fixture, true AS was_home FROM lf
          UNION ALL SELECT comp_id, event, team_a, id, false FROM lf)
SELECT r.comp_id, r.event, r.element, c.team, s.fixture, s.was_home
FROM rows_ r LEFT JOIN club c ON c.comp_id = r.comp_id AND c.element = r.element
LEFT JOIN sides s ON s.comp_id = r.comp_id AND s.event = r.event AND s.team = c.team
"""

SHORT_NAME_FREQUENCY = f"""
WITH {_LATEST.strip()},
e AS (SELECT comp_id, unnest(json_transform(body, '{_ELEMENT_JSON}').elements) AS e FROM latest WHERE kind = 'snapshot')
SELECT comp_id, coalesce(e.web_name, string_split(e.first_name || ' ' || e.second_name, ' ')[-1]) AS short,
       count(*) AS players
FROM e WHERE e.element_type BETWEEN 1 AND 4 GROUP BY ALL
"""

DETAIL_FIXTURE_COLUMN_PROFILE = f"""
WITH src AS (SELECT * EXCLUDE (match_id, comp_id, gw, finished) FROM detail_fixtures WHERE {_IS_TRUE}),
u AS (FROM src UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))))
SELECT column_name,
       count(*) FILTER (WHERE v IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE v IS NULL) = count(*) AS all_null,
       count(*) FILTER (WHERE v = 0) = count(*) AS all_zero,
       contains(column_name, 'pct') AS pct,
       NOT contains(column_name, 'pct') AND count(*) FILTER (WHERE v IS NULL) / count(*) <= 0.1 AS kept
FROM u GROUP BY column_name
"""

ORACLE_SQL: dict[str, str] = {
    "archive_weekly_rows": ARCHIVE_WEEKLY_ROWS,
    "rows_per_gameweek": ROWS_PER_GAMEWEEK,
    "fixtures_with_team_names": FIXTURES_WITH_TEAM_NAMES,
    "parsed_schedule_scores": PARSED_SCHEDULE_SCORES,
    "load_summary": LOAD_SUMMARY,
    "finished_detail_fixtures": FINISHED_DETAIL_FIXTURES,
    "detail_gameweeks_until_gap": DETAIL_GAMEWEEKS_UNTIL_GAP,
    "latest_snapshot_docs": LATEST_SNAPSHOT_DOCS,
    "live_stat_corrections": LIVE_STAT_CORRECTIONS,
    "null_zero_profile": NULL_ZERO_PROFILE,
    "match_keys": MATCH_KEYS,
    "snapshot_players": SNAPSHOT_PLAYERS,
    "snapshot_teams": SNAPSHOT_TEAMS,
    "snapshot_gameweeks": SNAPSHOT_GAMEWEEKS,
    "team_fixture_sides": TEAM_FIXTURE_SIDES,
    "match_results": MATCH_RESULTS,
    "season_calendar": SEASON_CALENDAR,
    "upcoming_fixture_difficulty": UPCOMING_FIXTURE_DIFFICULTY,
    "finished_gameweek_stats": FINISHED_GAMEWEEK_STATS,
    "snapshot_element_upsert": SNAPSHOT_ELEMENT_UPSERT,
    "snapshot_price_changes": SNAPSHOT_PRICE_CHANGES,
    "merge_team_dimension": MERGE_TEAM_DIMENSION,
    "detail_team_crosswalk": DETAIL_TEAM_CROSSWALK,
    "unmapped_team_names": UNMAPPED_TEAM_NAMES,
    "league_table": LEAGUE_TABLE,
    "player_rows_with_fixture": PLAYER_ROWS_WITH_FIXTURE,
    "short_name_frequency": SHORT_NAME_FREQUENCY,
    "detail_fixture_column_profile": DETAIL_FIXTURE_COLUMN_PROFILE,
}
