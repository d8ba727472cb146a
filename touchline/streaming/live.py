"""Streaming ingestion of the live feed and of match pages.

Each stream reads the landed table as a file stream, keeps its running state
in the checkpoint folder and upserts every micro-batch's changed keys into a
keyed table. The table is an upsert log partitioned by ``batch_id``: a batch
is written with a dynamic partition overwrite of its own partition, so a
retried batch replaces its earlier attempt, and readers keep the newest row
per key. A long log is compacted. A restart resumes from the checkpoint without loss or double
counting.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.keys import dense_rank_by
from touchline.operators.plan import output_root
from touchline.operators.upsert import keep_last
from touchline.sources import live, pages, store


def stream_root(spark: SparkSession, name: str, source: str) -> str:
    """Folder of one stream's checkpoint and table, under the session's
    shared checkpoint folder and keyed by the source path."""
    root = output_root(spark)
    digest = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12]
    return f"{root.rstrip('/')}/streams/{name}-{digest}"


def _landed_versions(spark: SparkSession, path: str, root: str) -> str:
    """Folder with every version of the one file at ``path`` seen so far.

    A file stream reads each file name once, so a file that is landed again
    under its name would be missed. Each version, told by its time and size,
    is therefore written once to a folder of its own; rows that it repeats
    count once further on.
    """
    status = store.file_status(spark, path)
    folder = f"{root}/landed"
    version = f"{folder}/{status.getModificationTime()}-{status.getLen()}"
    if not store.complete(spark, version):
        spark.read.parquet(path).write.mode("append").parquet(version)
    return folder


def _source(spark: SparkSession, path: str, root: str) -> DataFrame:
    """File stream over a landed table: a folder of files, or one file that is
    replaced as a whole."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", 64)
    if store.file_status(spark, path).isFile():
        return reader.option("recursiveFileLookup", True).parquet(_landed_versions(spark, path, root))
    return reader.parquet(path)


def _upsert_log(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(table))
    return write


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(query_df: DataFrame, root: str, mode: str, sink) -> None:
    # keyed state grows with the keys seen: keep it in RocksDB (on local disk,
    # snapshotted to the checkpoint folder) rather than on the executor heap
    spark = query_df.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    q = (query_df.writeStream.outputMode(mode)
         .option("checkpointLocation", root + "/checkpoint")
         .foreachBatch(sink).trigger(availableNow=True).start())
    q.awaitTermination()


COMPACT_AFTER_BATCHES = 20


def _read_log(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """Newest row per key of the upsert log in ``root``.

    Once the log has grown by ``COMPACT_AFTER_BATCHES`` batches, the keyed
    rows are published as a table of their own; from then on only that table
    and later batches are read. ``batch_id`` of its rows says how far it goes.
    """
    log = spark.read.parquet(f"{root}/table")
    compacted = store.published(spark, f"{root}/compacted")
    done = -1 if compacted is None else compacted.agg(F.max("batch_id")).first()[0]
    rows = log.where(F.col("batch_id") > done)
    # batches are numbered in order, so the greatest number tells how many are new
    newest = rows.agg(F.max("batch_id")).first()[0]
    if compacted is not None:
        rows = compacted.unionByName(rows)
    rows = keep_last(rows, keys, ["batch_id"])
    if newest is not None and newest - done >= COMPACT_AFTER_BATCHES:
        store.publish(rows, f"{root}/compacted")
        rows = store.published(spark, f"{root}/compacted")
    return rows.drop("batch_id")


STAT_KEY = ["comp_id", "event", "element"]


def live_stats_state(spark: SparkSession, stats_path: str) -> DataFrame:
    """Run (or resume) the live statistics stream; return the keyed table.

    One row of state per (comp_id, event, element): the record with the
    greatest fetched_at and the set of fetched_at values. Exact repeats and
    re-deliveries change neither, so they count once; a late record with an
    older fetched_at cannot win the ``max``. Of different records with one
    fetched_at the greatest stays, whatever their order.
    """
    root = stream_root(spark, "live_stats_by_key", stats_path)
    agg = _source(spark, stats_path, root).groupBy(*STAT_KEY).agg(
        F.max(F.struct("fetched_at", "stats")).alias("_l"),
        F.size(F.collect_set(F.struct("fetched_at"))).cast("bigint").alias("fetches"))
    out = agg.select(*STAT_KEY, F.col("_l.fetched_at").alias("fetched_at"), "fetches",
                     F.col("_l.stats").alias("stats"))
    _run(out, root, "update", _upsert_log(root + "/table"))
    return _read_log(spark, root, STAT_KEY)


def live_stats_stream(spark: SparkSession, stats_path: str) -> DataFrame:
    """Latest live statistics per (competition, gameweek, element) from the stream's keyed table,
    decimals as doubles.
    """
    t = live_stats_state(spark, stats_path)
    flat = live.flatten_stats(t, decimals_as_double=True)
    return flat.select(*STAT_KEY, "fetched_at", "fetches", *live.LIVE_LONG_STATS, *live.LIVE_TEXT_STATS)


def live_points_leaderboard_stream(spark: SparkSession, stats_path: str) -> DataFrame:
    """Season points per live player from the streamed latest records: a
    superseded record no longer counts, and ranks are dense per competition."""
    t = live_stats_state(spark, stats_path)
    per = t.groupBy("comp_id", "element").agg(
        F.sum(F.coalesce(F.col("stats.total_points"), F.lit(0))).alias("season_points"),
        F.count("*").alias("events"))
    return dense_rank_by(per, ["comp_id"], "season_points", "rank")


def page_ingest_stream(spark: SparkSession, docs_path: str, schedule: DataFrame):
    """Parse match pages as they land.

    Each micro-batch keeps, per page key, its newest status-200 fetch and
    parses it in the executors; rows and quarantined errors are appended to
    upsert logs keyed by page. Readers keep, per page, only the rows of its
    newest fetch, so a newer fetch replaces an older one whatever the arrival
    order. Returns ``(player_rows, errors)``.
    """
    root = stream_root(spark, "page_ingest", docs_path)
    s = _source(spark, docs_path, root).where((F.col("feed") == "page") & (F.col("status") == 200))

    def sink(batch: DataFrame, batch_id: int) -> None:
        latest = pages.latest_pages(batch)
        parsed = pages.parsed_pages(latest).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        (parsed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(root + "/parsed"))

    _run(s.select("doc_key", "feed", "status", "fetched_at", "body"), root, "append", sink)
    log = spark.read.parquet(root + "/parsed")
    newest = log.groupBy("game_id").agg(F.max("fetched_at").alias("fetched_at"))
    current = log.join(newest, ["game_id", "fetched_at"], "left_semi")
    # the same fetch re-landed in two batches: keep one copy of its rows
    first_batch = current.groupBy("game_id").agg(F.min("batch_id").alias("batch_id"))
    current = current.join(first_batch, ["game_id", "batch_id"], "left_semi")
    rows = pages.player_rows(pages.stat_table_rows(current), schedule)
    return rows, pages.parse_errors(current)
