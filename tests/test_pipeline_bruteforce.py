"""The historical build and the dimension merges against plain-Python loops
over the odd folder (nulls, repeated rows, repeated keys)."""

import pandas as pd
import pytest

import bruteforce as bf
from touchline.plans import dimensions, history, live
from touchline.sources.tables import Feeds

MEASURES = ["minutes", "total_points", "goals_scored", "bps", "influence", "now_cost", "match_id", "team_id",
            "position_id"]


@pytest.fixture(scope="module")
def tables(data_dir):
    folder = f"{data_dir}/odd"
    read = {t: pd.read_parquet(f"{folder}/{t}.parquet") for t in
            ["gw_archive", "archive_fixtures", "archive_teams", "archive_players", "live_docs"]}
    return folder, read


@pytest.fixture(scope="module")
def expected(tables):
    _, t = tables
    return bf.history(t["gw_archive"], t["archive_fixtures"], t["archive_teams"], t["archive_players"])


def test_canonical_names(spark, tables, expected):
    folder, _ = tables
    got = {(r.comp_id, r.name): (r.ord, r.canonical) for r in
           history.canonical_names(Feeds(spark, folder)).collect()}
    assert got == expected[3]


def test_history_fact(spark, tables, expected):
    folder, _ = tables
    fact = history.build_history(Feeds(spark, folder)).toPandas()
    want = expected[0]
    assert len(fact) == len(want)
    for r in fact.to_dict("records"):
        gw_id = None if bf._isnull(r["gw_id"]) else int(r["gw_id"])
        w = want[(r["comp_id"], gw_id, r["player_id"])]
        for m in MEASURES:
            a, b = r[m], w[m]
            assert (bf._isnull(a) and bf._isnull(b)) or a == pytest.approx(b), (m, r, w)


def test_team_dimension_merge(spark, tables, expected):
    folder, t = tables
    want = bf.merge_teams(expected[1], t["live_docs"])
    got = dimensions.merge_team_dimension(Feeds(spark, folder)).collect()
    assert {(r.comp_id, r.team): (r.team_id, r.code) for r in got} == {
        (c, n): v for c, d in want.items() for n, v in d.items()}


def test_player_dimension_merge(spark, tables, expected):
    folder, t = tables
    f = Feeds(spark, folder)
    old = {}
    for (comp, canon), pid in expected[2].items():
        old.setdefault(comp, {})[pid] = canon
    snap = live.snapshot_players(f).toPandas()
    snap = snap[snap.element_type.between(1, 4)]
    got = {(r.comp_id, r.clean): r.player_id for r in dimensions.live_player_ids(f).collect()}
    for comp, g in snap.groupby("comp_id"):
        batch = [(int(e), n if not bf._isnull(n) else None) for e, n in zip(g["id"], g["full_name"])]
        want, _ = bf.merge_players(old.get(comp, {}), batch)
        assert {k: v for (c, k), v in got.items() if c == comp} == want


def test_live_season_rows(spark, tables, expected):
    from touchline.plans import refresh

    folder, t = tables
    f = Feeds(spark, folder)
    stats = pd.read_parquet(f"{folder}/live_gw_stats.parquet")
    teams = bf.merge_teams(expected[1], t["live_docs"])
    assignments = {}
    for r in dimensions.live_player_ids(f).collect():
        assignments.setdefault(r.comp_id, {})[r.clean] = r.player_id
    want = bf.live_season(stats, t["live_docs"], teams, assignments)
    got = refresh.live_season_fact(f).toPandas()
    assert len(got) == len(want)
    for r in got.to_dict("records"):
        w = want[(r["comp_id"], r["gw_id"], r["player_id"])]
        assert (r["match_id"], r["team_id"], r["total_points"], r["now_cost"]) == \
            tuple(None if bf._isnull(x) else x for x in w[1:]), (r, w)


def test_resolve_page_players(spark, data_dir):
    from touchline.plans import backup

    folder = f"{data_dir}/sf0.01"
    f = Feeds(spark, folder)
    rows = backup.page_player_rows(f).toPandas()
    dim = dimensions.merge_player_dimension(f).toPandas()
    teams = dimensions.merge_team_dimension(f).toPandas()
    schedule = pd.read_parquet(f"{folder}/match_schedule.parquet")
    want = bf.resolve_pages(rows, dim, teams, schedule)
    got = backup.resolve_page_players(f).toPandas()
    assert len(got) == len(want)
    for r in got.itertuples():
        w = want[(r.game_id, r.kind, r.team, r.ord)]
        g = tuple(None if bf._isnull(x) else x for x in (r.player_id, r.method, r.team_id, r.match_id))
        assert g == w, (r, w)


def test_load_player_matches_and_audit(spark, data_dir):
    from touchline.plans import detail

    for scale in ("sf0.01", "odd"):
        folder = f"{data_dir}/{scale}"
        f = Feeds(spark, folder)
        read = {t: pd.read_parquet(f"{folder}/{t}.parquet") for t in
                ["detail_fixtures", "detail_player_stats", "detail_roster", "detail_teams"]}
        dim = dimensions.merge_player_dimension(f).toPandas()
        teams = dimensions.merge_team_dimension(f).toPandas()
        rows = bf.player_matches(read["detail_fixtures"], read["detail_player_stats"], read["detail_roster"],
                                 read["detail_teams"], dim, teams)
        audit = {r.column_name: (r.nulls, r.rows) for r in detail.key_null_audit(f).collect()}
        for c in ("match_id", "player_id", "team_id", "position_id"):
            assert audit[c] == (sum(1 for r in rows if r[c] is None), len(rows)), (scale, c)
        resolved = [r for r in rows if None not in (r["match_id"], r["player_id"], r["team_id"])]
        by_key = {}
        for r in resolved:
            by_key.setdefault((r["comp_id"], r["match_id"], r["player_id"]), []).append(r)
        got = detail.load_player_matches(f).toPandas()
        assert len(got) == len(by_key), scale
        for g in got.to_dict("records"):
            cands = by_key[(g["comp_id"], g["match_id"], g["player_id"])]
            fields = ("team_id", "position_id", "gw_id", "was_home", "team_goals_conceded", "total_shots",
                      "start_min")
            norm = [tuple(None if bf._isnull(c[k]) else c[k] for k in fields) for c in cands]
            assert tuple(None if bf._isnull(g[k]) else g[k] for k in fields) in norm, (g, cands)


def test_persistent_ids_by_season(spark, tables):
    folder, t = tables
    ap = t["archive_players"].drop_duplicates(["comp_id", "season", "id"])
    snap = live.snapshot_players(Feeds(spark, folder)).toPandas()
    got = {(r.comp_id, r.player_id): (r.full_name, r.first_season) for r in
           dimensions.persistent_ids_by_season(Feeds(spark, folder)).collect()}
    want = {}
    for comp, g in ap.groupby("comp_id"):
        first = g[g.season == "2020-21"]
        names = sorted({a + " " + b for a, b in zip(first.first_name, first.second_name)
                        if not bf._isnull(a) and not bf._isnull(b)})
        dim = {i + 1: n for i, n in enumerate(names)}
        issued = {i: "2020-21" for i in dim}
        seasons = ["2021-22", "2022-23", "2023-24", "2024-25"]
        for season in seasons + ["2025-26"]:
            if season == "2025-26":
                s = snap[(snap.comp_id == comp) & snap.element_type.between(1, 4)]
                batch = [(int(e), None if bf._isnull(n) else n) for e, n in zip(s["id"], s["full_name"])]
            else:
                s = g[(g.season == season) & g.element_type.between(1, 4)]
                batch = [(int(e), None if bf._isnull(a) or bf._isnull(b) else a + " " + b)
                         for e, a, b in zip(s["id"], s["first_name"], s["second_name"])]
            _, dim = bf.merge_players(dim, batch)
            for pid in dim:
                issued.setdefault(pid, season)
        for pid, name in dim.items():
            want[(comp, pid)] = (name, issued[pid])
    assert got == want


def test_override_supplement_and_floor(spark, data_dir):
    from touchline.plans import backup, detail, refresh

    folder = f"{data_dir}/sf0.01"
    f = Feeds(spark, folder)
    cols = backup.OVERRIDE_COLUMNS
    res = backup.resolve_page_players(f).toPandas()
    vals = backup.page_player_rows(f).toPandas()
    primary = detail.load_player_matches(f).toPandas()
    rows = res.merge(vals.drop(columns=["comp_id", "player"]), on=["game_id", "kind", "team", "ord"])
    rows = rows[(rows.kind == "summary") & rows.match_id.notna() & rows.player_id.notna()]
    rows = rows.sort_values(["ord", "team", "game_id"]).groupby(["comp_id", "match_id", "player_id"]).head(1)
    b = {(r.comp_id, int(r.match_id), int(r.player_id)): r for r in rows.itertuples()}
    over = {(r["comp_id"], r["match_id"], r["player_id"]): r for r in
            backup.backup_override(f).toPandas().to_dict("records")}
    assert len(over) == len(primary)
    for p in primary.to_dict("records"):
        key = (p["comp_id"], p["match_id"], p["player_id"])
        late = p["gw_id"] % 100 >= 26
        for c in cols:
            bv = getattr(b[key], c) if key in b else None
            want = bv if late and not bf._isnull(bv) else p[c]
            got = over[key][c]
            assert (bf._isnull(want) and bf._isnull(got)) or want == got, (key, c)
    keys = {(r["comp_id"], r["match_id"], r["player_id"]) for r in primary.to_dict("records")}
    sup = backup.backup_supplement(f).toPandas()
    assert {(r.comp_id, r.match_id, r.player_id) for r in sup.itertuples()} == set(b) - keys
    goals = refresh.refresh_season(f).toPandas()
    g = {(r.comp_id, r.gw_id, r.player_id): r.goals_scored for r in goals.itertuples() if r.goals_scored > 0}
    for r in backup.shots_floor(f).toPandas().itertuples():
        p = primary[(primary.comp_id == r.comp_id) & (primary.match_id == r.match_id)
                    & (primary.player_id == r.player_id)].iloc[0]
        gg = g.get((r.comp_id, p.gw_id, r.player_id))
        shots = None if bf._isnull(p.total_shots) else p.total_shots
        want = shots if gg is None else (gg if shots is None else max(shots, gg))
        got = None if bf._isnull(r.total_shots_floored) else r.total_shots_floored
        assert got == want


def test_double_gameweek_collapses(spark, tables, expected):
    folder, _ = tables
    counts = expected[4]
    want = {}
    for (comp, gw_id, _), n in counts.items():
        if n > 1:
            players, collapsed = want.get((comp, gw_id), (0, 0))
            want[(comp, gw_id)] = (players + 1, collapsed + n - 1)
    got = {(r.comp_id, r.gw_id): (r.players, r.collapsed_rows) for r in
           history.double_gameweek_collapses(Feeds(spark, folder)).collect()}
    assert got == want
