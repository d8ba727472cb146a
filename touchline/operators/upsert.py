"""Keyed upserts and order-aware deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_last(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Keep, per key, the row that is greatest in ``order`` (null keys form
    one group). A grouped ``max`` over an ordering struct is reduced map-side,
    so a hot key is pre-aggregated before the shuffle."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    rest = [c for c in df.columns if c not in keys]
    names = ["_o%d" % i for i in range(len(order_cols))]
    packed = F.struct(*[o.alias(n) for o, n in zip(order_cols, names)], *[F.col(c) for c in rest])
    agg = df.groupBy(*keys).agg(F.max(packed).alias("_r"))
    return agg.select(*keys, *[F.col("_r." + c).alias(c) for c in rest]).select(*df.columns)


def keep_first(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Keep, per key, the row that is smallest in ``order``."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    rest = [c for c in df.columns if c not in keys]
    names = ["_o%d" % i for i in range(len(order_cols))]
    packed = F.struct(*[o.alias(n) for o, n in zip(order_cols, names)], *[F.col(c) for c in rest])
    agg = df.groupBy(*keys).agg(F.min(packed).alias("_r"))
    return agg.select(*keys, *[F.col("_r." + c).alias(c) for c in rest]).select(*df.columns)


def upsert(base: DataFrame, new: DataFrame, keys: list[str], columns: list[str] | None = None) -> DataFrame:
    """Stack ``base`` and ``new`` and keep one row per key, new rows first.

    A new row replaces the whole old row, nulls included; keys absent from
    ``new`` survive; duplicates within ``base`` collapse too (to one of the
    identical-key rows). Columns default to the union of both schemas.
    """
    cols = columns or list(dict.fromkeys(base.columns + new.columns))

    def aligned(df: DataFrame, other: DataFrame) -> DataFrame:
        return df.unionByName(other.limit(0), allowMissingColumns=True).select(*cols)

    stacked = aligned(base, new).withColumn("_src", F.lit(0)).unionByName(
        aligned(new, base).withColumn("_src", F.lit(1)))
    return keep_last(stacked, keys, ["_src"]).drop("_src")


def project(df: DataFrame, columns: list[str], missing: str = "null", types: dict | None = None) -> DataFrame:
    """Force a column list and order. An absent column raises, or becomes
    null, or 0; nulls in present columns are untouched."""
    out: list[Column] = []
    for c in columns:
        if c in df.columns:
            out.append(F.col(c))
        elif missing == "raise":
            raise ValueError("missing column: " + c)
        else:
            t = (types or {}).get(c, "bigint" if missing == "zero" else "string")
            fill = F.lit(0) if missing == "zero" else F.lit(None)
            out.append(fill.cast(t).alias(c))
    return df.select(*out)
