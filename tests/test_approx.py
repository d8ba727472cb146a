"""Approximate aggregates stay within their stated error."""

import pandas as pd

from touchline.plans import queries


def test_points_quantiles_rank_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    g = pd.read_parquet(f"{folder}/gw_archive.parquet", columns=["comp_id", "season", "total_points"]).dropna()
    for r in queries.approx_points_quantiles(spark, folder).collect():
        v = g[(g.comp_id == r.comp_id) & (g.season == r.season)]["total_points"]
        n = len(v)
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert est in set(v)
            assert (v < est).sum() <= q * n + 0.01 * n
            assert (v <= est).sum() >= q * n - 0.01 * n


def test_distinct_players_estimate(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    g = pd.read_parquet(f"{folder}/gw_archive.parquet", columns=["comp_id", "season", "team", "element"])
    exact = g.groupby(["comp_id", "season", "team"])["element"].nunique()
    got = {(r.comp_id, r.season, r.team): r.players_est for r in
           queries.approx_distinct_players_per_club(spark, folder).collect()}
    assert set(got) == set(exact.index)
    within = sum(abs(got[k] - v) <= 0.05 * v + 1 for k, v in exact.items())
    assert within >= 0.95 * len(exact)
    assert all(abs(got[k] - v) <= 0.2 * v + 2 for k, v in exact.items())
