"""Plan-shaping helpers: lineage cuts and size-checked broadcasts."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spark's setting for dropping the shuffle files of a query when it ends.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_dir(spark) -> str:
    """The shared checkpoint folder the session names.

    Uses the context's folder, else the ``spark.checkpoint.dir`` setting
    (installed on the context). Where neither is set, a single-machine
    session gets a new temporary folder; on a cluster there is no folder that
    all executors are known to share, so the call fails and says what to set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="touchline-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet into a new folder under the session's
    checkpoint folder and read it back.

    Like a checkpoint this cuts the lineage and survives lost executors; it
    is compressed, and later plans read only the columns they need. The
    folder goes when the session ends, the shuffle files behind it at once.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/staged-{uuid.uuid4().hex}"
    schema = df.schema
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(jvm_path)
    return spark.read.schema(schema).parquet(path)


def materialize(df: DataFrame, reliable: bool = True) -> DataFrame:
    """Keep an expensive intermediate that later steps read several times.

    With ``reliable`` (the default) the lineage is cut by a checkpoint in the
    session's shared checkpoint folder, so a lost executor does not replay
    the steps before it, later plans stay small and nothing stays cached on
    the heap. With ``reliable=False`` the rows are persisted (memory, spilling
    to disk); every step feeding them is deterministic, so a lost block is
    recomputed to the same rows.
    """
    if reliable and checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def spread(df: DataFrame) -> DataFrame:
    """Deal rows out to all cores before a step that takes long over each row.

    Adaptive execution and file scans cut tasks by bytes, so many thousand
    short rows, such as pairs of names, would be left to a few tasks.
    """
    spark = df.sparkSession
    return df.repartition(max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism))


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when its row count is proven to be at most
    ``max_rows``; otherwise leave the join to a shuffle (and AQE's skew
    handling). Only the count reaches the driver."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def output_root(spark) -> str:
    """Shared folder for tables and stream state that jobs write: the
    session's checkpoint folder (see :func:`checkpoint_dir`)."""
    return checkpoint_dir(spark).rstrip("/")
