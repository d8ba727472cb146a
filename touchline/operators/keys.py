"""Surrogate keys: consecutive ids without a single-task global sort.

A plain ``row_number()`` over ``Window.partitionBy(group)`` sends a whole
group to one task; a large competition would then rank millions of values on
one core. Here the rows are range-partitioned on (group, order), numbered
inside each partition after a local sort, and shifted by the counts of the
preceding partitions of the same group. Only a (partition, group) count table
is shuffled, and it has at most partitions + groups rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.plan import materialize


def consecutive_rank(df: DataFrame, group_cols: list[str], order_cols: list, out: str = "rank",
                     partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1..n within each group in ``order_cols`` order.

    The order must be total within a group (ties broken by the caller), so
    the numbering is deterministic and independent of partitioning.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    sorted_parts = df.repartitionByRange(n, *group_cols, *order).sortWithinPartitions(*group_cols, *order)
    # numbered once and reused, so the counts and the rows see the same ids
    tagged = materialize(sorted_parts.withColumn("_mid", F.monotonically_increasing_id()).withColumn(
        "_pid", F.spark_partition_id()), reliable=False)
    counts = tagged.groupBy("_pid", *group_cols).agg(F.min("_mid").alias("_start"), F.count("*").alias("_cnt"))
    w = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    # at most (partitions + groups) rows: small by construction
    offsets = F.broadcast(offsets.select("_pid", *group_cols, "_start", "_before"))
    t, o = tagged.alias("_t"), offsets.alias("_o")
    cond = [F.col("_t._pid") == F.col("_o._pid")] + [F.col("_t." + c).eqNullSafe(F.col("_o." + c))
                                                      for c in group_cols]
    joined = t.join(o, cond).select("_t.*", "_o._start", "_o._before")
    return joined.withColumn(out, (F.col("_mid") - F.col("_start") + F.col("_before") + 1).cast("bigint")).drop(
        "_mid", "_pid", "_start", "_before")


def dense_keys(df: DataFrame, group_cols: list[str], value_col: str, id_col: str) -> DataFrame:
    """``group_cols, value_col, id_col``: ids 1..n per group by the distinct
    values in code-point (binary) order; a null value gets 0."""
    distinct = df.select(*group_cols, value_col).distinct()
    ranked = consecutive_rank(distinct.where(F.col(value_col).isNotNull()), group_cols, [value_col], id_col)
    nulls = distinct.where(F.col(value_col).isNull()).withColumn(id_col, F.lit(0).cast("bigint"))
    return ranked.unionByName(nulls)


def extend_keys(new: DataFrame, old_ids: DataFrame, group_cols: list[str], id_col: str,
                order_cols: list) -> DataFrame:
    """Give rows of ``new`` ids max(old id) + 1, + 2, ... per group in order.

    The maximum is taken over the whole old dimension of the group (0 for a
    group without ids), so a new id never collides with an existing one.
    """
    # one row per group: bounded by the number of groups, broadcast to the rows
    maxima = F.broadcast(old_ids.groupBy(*group_cols).agg(F.max(id_col).alias("_max")))
    ranked = consecutive_rank(new, group_cols, order_cols, "_k")
    return (
        ranked.join(maxima, group_cols, "left")
        .withColumn(id_col, (F.coalesce("_max", F.lit(0)) + F.col("_k")).cast("bigint"))
        .drop("_max", "_k")
    )



def dense_rank_by(df: DataFrame, group_cols: list[str], value_col: str, out: str,
                  descending: bool = True) -> DataFrame:
    """Dense rank of ``value_col`` within each group (1 = greatest when
    ``descending``), nulls ranked last.

    The distinct (group, value) pairs are numbered with
    :func:`consecutive_rank` and joined back, so no group is sorted in one
    task however many rows it holds.
    """
    distinct = df.select(*group_cols, F.col(value_col).alias("_v")).distinct()
    keyed = distinct.withColumn("_null", F.col("_v").isNull()).withColumn(
        "_ord", -F.col("_v") if descending else F.col("_v"))
    ranked = consecutive_rank(keyed, group_cols, ["_null", "_ord"], out).drop("_null", "_ord")
    left, right = df.alias("_l"), ranked.alias("_r")
    cond = [F.col("_l." + c).eqNullSafe(F.col("_r." + c)) for c in group_cols]
    cond.append(F.col("_l." + value_col).eqNullSafe(F.col("_r._v")))
    return left.join(right, cond, "left").select("_l.*", F.col("_r." + out))
