"""One refresh for every landed snapshot, against a plain loop over them."""

import tempfile

import pandas as pd
from pyspark.sql import functions as F

import bruteforce as bf
from touchline.plans import history, refresh, warehouse
from touchline.sources.tables import Feeds

COLUMNS = ["comp_id", "gw_id", "player_id", "match_id", "team_id", "total_points", "now_cost"]


def _plain_replay(folder, docs, stats):
    """{(comp, gw_id, player_id): (match_id, team_id, total_points, now_cost)} after the last refresh."""
    read = {t: pd.read_parquet(f"{folder}/{t}.parquet") for t in ("gw_archive", "archive_fixtures", "archive_teams", "archive_players")}
    _, team_ids, player_ids, _, _ = bf.history(*read.values())
    fact = {}
    for comp in sorted(docs.comp_id.unique()):
        clubs = {k: v for k, v in team_ids.items() if k[0] == comp}
        people = {pid: name for (c, name), pid in player_ids.items() if c == comp}
        mine = docs[docs.comp_id == comp]
        times = sorted(mine[mine.kind == "snapshot"].fetched_at.unique())
        for until in [*times[1:], None]:
            seen = mine if until is None else mine[mine.fetched_at < until]
            landed = stats[(stats.comp_id == comp) & ((stats.fetched_at < until) if until is not None else True)]
            teams = bf.merge_teams(clubs, seen)
            clubs = {(comp, name): ids[0] for name, ids in teams[comp].items()}
            full = lambda e: None if e["first_name"] is None or e["second_name"] is None else f"{e['first_name']} {e['second_name']}"
            batch = [(e["id"], full(e)) for e in bf.latest_doc(seen, comp, "snapshot")["elements"] if e["element_type"] in (1, 2, 3, 4)]
            assigned, people = bf.merge_players(people, batch, nameless=True)
            fact |= {k: v[1:] for k, v in bf.live_season(landed, seen, teams, {comp: assigned}).items()}
    return fact


def _two_competitions(folder):
    """The live feed, and a second competition made up of its first two fetches, an hour later and with people without a name."""
    docs, stats = (pd.read_parquet(f"{folder}/{t}.parquet") for t in ("live_docs", "live_gw_stats"))
    other = docs[docs.fetched_at < docs.fetched_at.max()].copy()
    other["comp_id"], other["fetched_at"] = 2, other.fetched_at + pd.Timedelta(hours=1)
    other["body"] = [b.replace('"first_name": "A', '"first_name": null, "nick": "A') for b in other.body]
    return pd.concat([docs, other]), pd.concat([stats, stats.assign(comp_id=2)])


def test_replay_equals_a_plain_loop(spark, data_dir):
    folder = f"{data_dir}/odd"
    docs, stats = _two_competitions(folder)
    feeds, root = Feeds(spark, folder), tempfile.mkdtemp(prefix="replay-")
    second = lambda name: feeds.table(name).withColumn("comp_id", F.lit(2).cast("bigint"))
    last = feeds.live_docs.agg(F.max("fetched_at")).first()[0]
    body = F.replace("body", F.lit('"first_name": "A'), F.lit('"first_name": null, "nick": "A'))
    other = second("live_docs").where(F.col("fetched_at") < last).withColumns({"fetched_at": F.expr("fetched_at + interval 1 hour"), "body": body})
    both = feeds.with_landed({"live_docs": feeds.live_docs.unionByName(other),
                              "live_gw_stats": feeds.live_gw_stats.unionByName(second("live_gw_stats"))})
    warehouse.replay_refreshes(both, root)
    stored = warehouse.stored_table(spark, root, "gameweek_fact")
    found = {(r.comp_id, r.gw_id, r.player_id): tuple(r)[3:] for r in stored.where("season_year = 2025").select(*COLUMNS).collect()}
    assert found == {k: tuple(None if bf._isnull(x) else x for x in v) for k, v in _plain_replay(folder, docs, stats).items()}
    assert {k[0] for k in found} == {1, 2}

    archive = stored.where("season_year IS NULL OR season_year < 2025").select(*history.HISTORY_FACT_COLUMNS)
    assert sorted(map(str, archive.collect())) == sorted(map(str, history.build_history(feeds).collect()))
    before = sorted(map(str, stored.select(*refresh.REFRESH_COLUMNS).collect()))
    warehouse.store_season(both, root)  # the last run again
    again = warehouse.stored_table(spark, root, "gameweek_fact").select(*refresh.REFRESH_COLUMNS)
    assert sorted(map(str, again.collect())) == before
