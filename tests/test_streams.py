"""Checkpointed streams: results equal the batch answer, restarts do not
double count, late records with an older fetched_at change nothing."""

import datetime
import os
import tempfile

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from touchline.streaming import live as streams


def _split_stats(spark, data_dir, folder):
    src = spark.read.parquet(f"{data_dir}/sf0.001/live_gw_stats.parquet")
    # newest records land first, older fetches arrive later (out of order)
    ordered = src.withColumn("_late", F.col("fetched_at") < F.lit("2025-11-01").cast("timestamp_ntz"))
    ordered.where(~F.col("_late")).drop("_late").coalesce(1).write.parquet(os.path.join(folder, "part=1"))
    late = ordered.where(F.col("_late")).drop("_late")
    return src, late


def test_live_stats_stream_matches_batch_and_resumes(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="stream-src-")
    table = os.path.join(folder, "live_gw_stats")
    src, late = _split_stats(spark, data_dir, table)
    first = streams.live_stats_stream(spark, table).count()
    assert first > 0
    late.coalesce(1).write.parquet(os.path.join(table, "part=2"))
    # a restart picks up only the new file
    got = streams.live_stats_stream(spark, table)
    again = streams.live_stats_stream(spark, table)
    key = ["comp_id", "event", "element"]
    expected = (src.dropDuplicates()
                .groupBy(*key).agg(F.max(F.struct("fetched_at", "stats")).alias("l"),
                                   F.countDistinct("fetched_at").alias("fetches"))
                .select(*key, F.col("l.fetched_at").alias("fetched_at"), "fetches",
                        F.col("l.stats.total_points").alias("total_points")))
    cols = key + ["fetched_at", "fetches", "total_points"]
    a = sorted(map(tuple, got.select(*cols).collect()), key=str)
    b = sorted(map(tuple, expected.select(*cols).collect()), key=str)
    assert a == b
    assert sorted(map(tuple, again.select(*cols).collect()), key=str) == b


def test_live_stats_keep_one_row_of_state_per_key(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="stream-src-")
    table = os.path.join(folder, "live_gw_stats")
    src = spark.read.parquet(f"{data_dir}/sf0.001/live_gw_stats.parquet")
    # every record is delivered again, as is and as fetched an hour earlier
    earlier = src.withColumn("fetched_at", F.col("fetched_at") - F.expr("interval 1 hour"))
    for i, part in enumerate((src, src.unionByName(earlier))):
        part.coalesce(1).write.parquet(os.path.join(table, f"part={i}"))
        got = streams.live_stats_stream(spark, table)
    want = src.unionByName(earlier).groupBy(*streams.STAT_KEY).agg(F.countDistinct("fetched_at").alias("n"), F.max("fetched_at").alias("at"))
    found = {(r.comp_id, r.event, r.element): (r.fetches, r.fetched_at) for r in got.collect()}
    assert found == {(r.comp_id, r.event, r.element): (r.n, r.at) for r in want.collect()}
    root = streams.stream_root(spark, "live_stats_by_key", table)
    state = spark.read.format("statestore").load(root + "/checkpoint")
    assert state.count() == len(found)


def test_leaderboard_counts_latest_records_once(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="stream-src-")
    table = os.path.join(folder, "live_gw_stats")
    src, late = _split_stats(spark, data_dir, table)
    streams.live_points_leaderboard_stream(spark, table).count()
    late.coalesce(1).write.parquet(os.path.join(table, "part=2"))
    board = streams.live_points_leaderboard_stream(spark, table).toPandas()
    pdf = src.select("comp_id", "event", "element", "fetched_at", F.col("stats.total_points").alias("p")).toPandas()
    pdf = pdf.sort_values("fetched_at").groupby(["comp_id", "event", "element"]).tail(1)
    want = pdf.assign(p=pdf["p"].fillna(0)).groupby(["comp_id", "element"]).agg(
        season_points=("p", "sum"), events=("p", "size")).reset_index()
    merged = board.merge(want, on=["comp_id", "element"], suffixes=("", "_w"))
    assert len(merged) == len(want) == len(board)
    assert (merged["season_points"] == merged["season_points_w"]).all()
    assert (merged["events"] == merged["events_w"]).all()
    top = board[board["rank"] == 1]
    assert (top["season_points"] == board.groupby("comp_id")["season_points"].transform("max")[top.index]).all()


def test_page_ingest_stream_equals_batch_rows(spark, data_dir):
    from touchline.plans import backup
    from touchline.sources.tables import Feeds

    folder = f"{data_dir}/sf0.01"
    rows, errors = streams.page_ingest_stream(spark, f"{folder}/match_docs.parquet",
                                              spark.read.parquet(f"{folder}/match_schedule.parquet"))
    batch = backup.page_player_rows(Feeds(spark, folder))
    cols = batch.columns
    assert sorted(map(tuple, rows.select(*cols).collect()), key=str) == \
        sorted(map(tuple, batch.collect()), key=str)
    assert errors.count() == backup.page_parse_errors(Feeds(spark, folder)).count()


def test_file_landed_again_and_long_log(spark, data_dir, monkeypatch):
    monkeypatch.setattr(streams, "COMPACT_AFTER_BATCHES", 2)
    src = spark.read.parquet(f"{data_dir}/sf0.001/live_gw_stats.parquet").toArrow()
    path = os.path.join(tempfile.mkdtemp(prefix="stream-src-"), "live_gw_stats.parquet")
    key = ["comp_id", "event", "element"]
    for part in (4, 3, 2, 1):
        table = src.slice(0, src.num_rows // part)
        pq.write_table(table, path)
        got = streams.live_stats_stream(spark, path).select(*key, "fetched_at", "fetches").collect()
        want = table.select([*key, "fetched_at"]).to_pandas().groupby(key)["fetched_at"].agg(["max", "nunique"])
        assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == {
            k: (r["max"].to_pydatetime(), r["nunique"]) for k, r in want.iterrows()}
        assert len(got) == len(want)
    root = streams.stream_root(spark, "live_stats_by_key", path).removeprefix("file:")
    assert len(os.listdir(f"{root}/compacted")) == 2


def test_newer_page_without_tables_replaces_the_older_one(spark):
    folder = tempfile.mkdtemp(prefix="stream-src-")
    # pages made up for this test
    table = ("<table id='stats_x_summary'><caption>Home FC Player Stats</caption><thead><tr><th>Player</th><th>Min</th>"
             "</tr></thead><tbody><tr><td>A. Player</td><td>90</td></tr></tbody></table>")
    schedule = spark.createDataFrame([("g1", 1, "3"), ("g2", 1, "3")], "game_id STRING, comp_id BIGINT, matchweek STRING")
    docs = os.path.join(folder, "match_docs")
    schema = "doc_key STRING, feed STRING, status BIGINT, fetched_at TIMESTAMP_NTZ, body STRING"
    seen = []
    for day, body in ((1, table), (2, "<p>no tables</p>")):
        rows = [("g1", "page", 200, datetime.datetime(2025, 9, day), body),
                ("g2", "page", 200, datetime.datetime(2025, 9, 1), table)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(docs)
        found, errors = streams.page_ingest_stream(spark, docs, schedule)
        seen.append(sorted(r.game_id for r in found.collect()))
        assert errors.count() == 0
    assert seen == [["g1", "g2"], ["g2"]]
