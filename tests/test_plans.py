"""Plan checks: no query pairs rows by a product, and no row-at-a-time
Python runs in any plan (Python appears only as Arrow-batched steps)."""

import glob
import os
import re
import time

import pytest

from touchline.operators.matching import similarity_join
from touchline.operators.plan import DROP_SHUFFLES, staged
from touchline.plans import history, queries
from touchline.sources.live import latest_records
from touchline.sources.tables import Feeds


def test_pairs_are_scored_once_and_by_all_cores(spark):
    names = spark.createDataFrame([(1, "Ana Lima"), (1, "Ana Lima Sousa"), (1, "Rui Costa")], "comp_id long, name string")
    found = similarity_join(names, names, "name", "name", ["comp_id"], 80)
    assert {(r["_l"], r["_r"]) for r in found.collect() if r["_l"] < r["_r"]} == {("Ana Lima", "Ana Lima Sousa")}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython [score(") == 1
    # dealt out after repeated pairs are gone, right before the score is taken
    assert plan.index("ArrowEvalPython [score(") < plan.index("Repartition") < plan.index("Aggregate")


def test_latest_records_are_sorted_after_the_shuffle(spark):
    rows = [(1, 1, "a"), (1, 3, "c"), (1, 2, "b"), (2, 5, "x"), (2, 5, "x"), (None, 1, "n")]
    found = latest_records(spark.createDataFrame(rows, "element long, fetched_at long, stats string"), ["element"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert sorted(found.collect(), key=str) == [(1, 3, "c"), (2, 5, "x"), (None, 1, "n")]
    assert plan.count("Exchange ") == 1 and plan.rindex("SortAggregate") < plan.index("Sort [") < plan.index("Exchange ")


def test_repeated_archive_rows_are_dropped_without_sorting(spark, data_dir):
    feeds = Feeds(spark, f"{data_dir}/sf0.001")
    found = history.keyed_rows(feeds)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"HashAggregate\(keys=\[[^]]*element", plan) and not re.search(r"SortAggregate\(key=\[[^]]*element", plan)
    rows = feeds.gw_archive.where("position IS NULL OR position <> 'AM'")
    assert found.count() == rows.select("comp_id", "season", "element", "fixture").distinct().count() < rows.count()


def test_staging_leaves_no_shuffle_files(spark):
    files = lambda: {f for d in glob.glob(f"{folder}/blockmgr-*") for f in glob.glob(f"{d}/*/shuffle_*")}
    folder = spark.sparkContext._jvm.org.apache.spark.util.Utils.getLocalDir(spark._jsc.sc().conf())
    folder = os.path.dirname(folder) if not glob.glob(f"{folder}/blockmgr-*") else folder
    before, setting = files(), spark.conf.get(DROP_SHUFFLES)
    table = staged(spark.range(1000).repartition(7, "id"))
    until = time.monotonic() + 20  # they are dropped in the background
    while files() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not files() - before and table.count() == 1000 and spark.conf.get(DROP_SHUFFLES) == setting
