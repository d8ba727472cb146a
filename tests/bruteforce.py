"""Plain-Python versions of the warehouse build, written as loops over all
pairs and rows, to check the Spark jobs on small folders."""

from __future__ import annotations

import json
import re
import unicodedata

import pandas as pd

from touchline.functions.similarity import PROCESSED, RAW, token_set_score

SUFFIX = {"Utd": "United", "Ath.": "Athletic", "Wdrs": "Wanderers", "Rvrs": "Rovers", "Alb.": "Albion"}
POS = {"GK": 1, "GKP": 1, "DEF": 2, "MID": 3, "FWD": 4}


def _isnull(x):
    return x is None or (isinstance(x, float) and x != x) or x is pd.NaT or (
        not isinstance(x, (str, list, dict)) and pd.isna(x))


def clean(x):
    return None if _isnull(x) else x.strip().replace("-", " ")


def club(x):
    if _isnull(x):
        return None
    x = x.strip()
    for short, full in SUFFIX.items():
        if x == short or x.endswith(" " + short):
            return x[: len(x) - len(short)] + full
    return x


def resolved_gw(row):
    if not _isnull(row["gw"]):
        return int(row["gw"])
    m = re.search(r"(?:^|/)gw(\d+)\.csv$", row["source_file"] or "")
    return int(m.group(1)) if m else None


def canonical_names(arch: pd.DataFrame) -> dict:
    """{(comp, name): (ord, canonical)}"""
    rows = arch[arch["position"].map(lambda p: p != "AM" or _isnull(p))].copy()
    rows["clean"] = rows["name"].map(clean)
    out = {}
    for comp, g in rows.groupby("comp_id"):
        first = {}
        for r in g.itertuples():
            gw = resolved_gw({"gw": r.gw, "source_file": r.source_file})
            k = (r.season, gw is None, gw if gw is not None else 0,
                 _isnull(r.kickoff_time), r.kickoff_time if not _isnull(r.kickoff_time) else pd.Timestamp(0),
                 r.fixture, r.element)
            if r.clean not in first or k < first[r.clean]:
                first[r.clean] = k
        names = sorted(first, key=lambda n: first[n])
        for i, n in enumerate(names):
            canon = n
            for later in names[i + 1:]:
                if token_set_score(n, later, PROCESSED) >= 93:
                    canon = later
            out[(comp, n)] = (i + 1, canon)
    return out


def history(arch, fixtures, teams, players):
    """Return (fact rows keyed by (comp, gw_id, player_id), team ids, player ids,
    canonical names, rows per fact key before the one-row-per-key choice)."""
    canon = canonical_names(arch)
    rows = arch[arch["position"].map(lambda p: p != "AM" or _isnull(p))].drop_duplicates(
        ["comp_id", "season", "element", "fixture"]).copy()
    team_ids, player_ids = {}, {}
    for comp, g in rows.groupby("comp_id"):
        for i, c in enumerate(sorted({club(t) for t in g["team"] if not _isnull(t)})):
            team_ids[(comp, c)] = i + 1
        cs = sorted({canon[(comp, clean(n))][1] for n in g["name"]})
        for i, c in enumerate(cs):
            player_ids[(comp, c)] = i + 1
    tnames = {}
    for t in teams.itertuples():
        tnames[(t.comp_id, t.season, t.id)] = club(t.name)
    fx = {}
    for f in fixtures.itertuples():
        h = team_ids.get((f.comp_id, tnames.get((f.comp_id, f.season, f.team_h))))
        a = team_ids.get((f.comp_id, tnames.get((f.comp_id, f.season, f.team_a))))
        fx[(f.comp_id, f.season, f.id)] = None if h is None or a is None else int(f.season[:4]) * 10000 + h * 100 + a
    best = {}
    counts = {}
    for r in rows.to_dict("records"):
        gw = resolved_gw(r)
        year = int(r["season"][:4])
        pid = player_ids[(r["comp_id"], canon[(r["comp_id"], clean(r["name"]))][1])]
        key = (r["comp_id"], None if gw is None else year * 100 + gw, pid)
        order = (0 if _isnull(r["kickoff_time"]) else 1, r["kickoff_time"] if not _isnull(r["kickoff_time"])
                 else pd.Timestamp(0), r["fixture"], r["element"])
        rec = dict(r, match_id=fx.get((r["comp_id"], r["season"], r["fixture"])),
                   team_id=team_ids.get((r["comp_id"], club(r["team"]))),
                   position_id=POS.get(r["position"]), now_cost=r["value"], player_id=pid, gw_id=key[1])
        counts[key] = counts.get(key, 0) + 1
        if key not in best or order > best[key][0]:
            best[key] = (order, rec)
    return {k: v[1] for k, v in best.items()}, team_ids, player_ids, canon, counts


def latest_doc(docs, comp, kind):
    d = docs[(docs.comp_id == comp) & (docs.kind == kind)].sort_values("fetched_at")
    return json.loads(d.iloc[-1]["body"])


def merge_teams(team_ids, docs):
    out = {}
    for (comp, name), tid in team_ids.items():
        out.setdefault(comp, {})[name] = (tid, None)
    for comp in sorted(docs.comp_id.unique()):
        snap = latest_doc(docs, comp, "snapshot")
        dim = out.setdefault(comp, {})
        top = max([v[0] for v in dim.values()] or [0])
        for t in sorted(snap["teams"], key=lambda t: t["id"]):
            if t["name"] not in dim:
                top += 1
                dim[t["name"]] = (top, t["code"])
    return out


def merge_players(old: dict, batch: list, threshold=90, nameless=False):
    """old: {player_id: full_name}; batch: [(element, full_name)] -> {clean name: id}, new dim."""
    by_name = {}
    for element, name in sorted(batch, key=lambda b: b[0]):
        if nameless or clean(name) is not None:
            by_name[clean(name)] = (element, name)
    old_clean = {}
    for pid, name in sorted(old.items()):
        old_clean.setdefault(clean(name), pid)
    assigned, taken = {}, set()
    for cn, (element, _) in by_name.items():
        if cn in old_clean:
            assigned[cn] = old_clean[cn]
            taken.add(old_clean[cn])
    fuzzy = []
    for cn, (element, _) in by_name.items():
        if cn in assigned or cn is None:
            continue
        best = None
        for pid, name in sorted(old.items()):
            s = None if name is None else token_set_score(cn, clean(name), RAW)
            if s is not None and (best is None or s > best[0]):
                best = (s, pid)
        if best and best[0] >= threshold:
            fuzzy.append((-best[0], element, cn, best[1]))
    for _, element, cn, pid in sorted(fuzzy):
        if pid not in taken:
            assigned[cn] = pid
            taken.add(pid)
    top = max(old) if old else 0
    for cn, (element, _) in sorted(by_name.items(), key=lambda kv: kv[1][0]):
        if cn not in assigned:
            top += 1
            assigned[cn] = top
    dim = dict(old)
    for cn, (element, name) in by_name.items():
        dim[assigned[cn]] = name
    return assigned, dim


def fold(x):
    return None if x is None else unicodedata.normalize("NFD", x).encode("ascii", "ignore").decode("ascii")


def live_season(stats: pd.DataFrame, docs: pd.DataFrame, team_dims: dict, assignments: dict):
    """{(comp, gw_id, player_id): (element, match_id, team_id, total_points, now_cost)}"""
    out = {}
    for comp in sorted(docs.comp_id.unique()):
        snap = latest_doc(docs, comp, "snapshot")
        fixtures = latest_doc(docs, comp, "fixtures")
        finished = {e["id"] for e in snap["events"] if e.get("finished")}
        tname = {t["id"]: t["name"] for t in snap["teams"]}
        tid = {k: team_dims[comp].get(v, (None,))[0] for k, v in tname.items()}
        players = {e["id"]: e for e in snap["elements"]}
        s = stats[(stats.comp_id == comp) & stats.event.isin(finished)]
        latest = {}
        for r in s.itertuples():
            k = (r.event, r.element)
            if k not in latest or r.fetched_at > latest[k][0]:
                latest[k] = (r.fetched_at, r.stats)
        for (event, element), (_, st) in latest.items():
            p = players.get(element)
            if p is None:
                continue
            name = None if p["first_name"] is None or p["second_name"] is None else \
                p["first_name"] + " " + p["second_name"]
            pid = assignments[comp].get(clean(name))
            if pid is None:
                continue
            cands = [f for f in fixtures if f["event"] == event and p["team"] in (f["team_h"], f["team_a"])]
            if not cands:
                continue
            f = max(cands, key=lambda f: (f["kickoff_time"] is not None, f["kickoff_time"] or "", f["id"]))
            h, a = tid.get(f["team_h"]), tid.get(f["team_a"])
            match_id = None if h is None or a is None else 20250000 + h * 100 + a
            key = (comp, 202500 + event, pid)
            rec = (element, match_id, tid.get(p["team"]), st["total_points"], p["now_cost"])
            if key not in out or element > out[key][0]:
                out[key] = rec
    return out


def resolve_pages(rows: pd.DataFrame, dim: pd.DataFrame, team_dim: pd.DataFrame, schedule: pd.DataFrame):
    """{(game_id, kind, team, ord): (player_id, method, team_id, match_id)}"""
    tl = {}
    for r in team_dim.itertuples():
        k = (r.comp_id, r.team)
        tl[k] = max(tl.get(k, r.team_id), r.team_id)
    folded, short = {}, {}
    for r in dim.itertuples():
        if not _isnull(r.full_name):
            k = (r.comp_id, fold(r.full_name))
            folded[k] = max(folded.get(k, r.player_id), r.player_id)
        if not _isnull(r.web_name):
            k = (r.comp_id, r.web_name)
            short[k] = max(short.get(k, r.player_id), r.player_id)
    by_comp = {}
    for r in dim.itertuples():
        if not _isnull(r.full_name):
            by_comp.setdefault(r.comp_id, []).append((r.player_id, fold(r.full_name)))
    match = {}
    for s in schedule.itertuples():
        h, a = tl.get((s.comp_id, club(s.home_team))), tl.get((s.comp_id, club(s.away_team)))
        match[s.game_id] = None if h is None or a is None else 20250000 + h * 100 + a
    cache, out = {}, {}
    for r in rows.itertuples():
        p = r.player
        key = (r.comp_id, p)
        if key not in cache:
            if _isnull(p) or p.strip() == "":
                cache[key] = (None, None)
            elif (r.comp_id, fold(p)) in folded:
                cache[key] = (folded[(r.comp_id, fold(p))], "folded")
            elif (r.comp_id, p) in short:
                cache[key] = (short[(r.comp_id, p)], "short")
            else:
                best = None
                for pid, name in sorted(by_comp.get(r.comp_id, [])):
                    sc = token_set_score(fold(p), name, RAW)
                    if best is None or sc > best[0]:
                        best = (sc, pid)
                cache[key] = (best[1], "fuzzy") if best and best[0] >= 90 else (None, None)
        pid, method = cache[key]
        out[(r.game_id, r.kind, r.team, r.ord)] = (pid, method, tl.get((r.comp_id, club(r.team))),
                                                   match.get(r.game_id))
    return out


DETAIL_POS = {"Goalkeeper": 1, "Defender": 2, "Midfielder": 3, "Forward": 4}


def player_matches(fixtures, stats, roster, teams, dim, team_dim):
    """All detail player rows of kept fixtures with resolved ids (before setting aside)."""
    out = []
    tl = {}
    for r in team_dim.itertuples():
        tl[(r.comp_id, r.team)] = max(tl.get((r.comp_id, r.team), r.team_id), r.team_id)
    code_to_id = {(t.comp_id, t.code): tl.get((t.comp_id, club(t.name))) for t in teams.itertuples()}
    names = {}
    for r in dim.itertuples():
        if not _isnull(r.full_name):
            k = (r.comp_id, r.full_name)
            names[k] = max(names.get(k, r.player_id), r.player_id)
    kept = {}
    for comp, g in fixtures.groupby("comp_id"):
        present = {int(x) for x in g["gw"] if x >= 1}
        gap = 1
        while gap in present:
            gap += 1
        for f in g.itertuples():
            fin = not _isnull(f.finished) and str(f.finished).strip().lower() == "true"
            if 1 <= f.gw < gap and fin:
                h, a = code_to_id.get((comp, f.home_team)), code_to_id.get((comp, f.away_team))
                kept[(comp, f.match_id)] = (None if h is None or a is None else 20250000 + h * 100 + a,
                                            202500 + f.gw, h, a, f.home_score, f.away_score)
    ros = {r.player_id: r for r in roster.itertuples()}
    for s in stats.drop_duplicates().itertuples():
        fx = kept.get((s.comp_id, s.match_id))
        if fx is None:
            continue
        r = ros.get(s.player_id)
        if r is not None and r.comp_id != s.comp_id:
            r = None
        name = None if r is None or _isnull(r.first_name) or _isnull(r.second_name) else \
            r.first_name + " " + r.second_name
        pid = names.get((s.comp_id, name))
        tid = None if r is None else code_to_id.get((s.comp_id, r.team_code))
        pos = None if r is None else DETAIL_POS.get(r.position)
        home = None if tid is None or fx[2] is None else tid == fx[2]
        away = None if tid is None or fx[3] is None else tid == fx[3]
        was_home = 1 if home else (0 if away else None)
        conceded = fx[5] if home else (fx[4] if away else None)
        out.append({"comp_id": s.comp_id, "match_id": fx[0], "player_id": pid, "team_id": tid, "position_id": pos,
                    "gw_id": fx[1], "was_home": was_home, "team_goals_conceded": conceded,
                    "total_shots": s.total_shots, "start_min": s.start_min})
    return out
