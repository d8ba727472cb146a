"""Column-set operators: projections, renames and data-driven pruning.

The pruning operators decide from one aggregation pass over the data (a single
row of per-column counts reaches the driver) and then project.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NUMERIC = ("long", "integer", "double", "float", "short", "decimal", "byte")


def project_rename(df: DataFrame, keep: list[str] | None = None, drop: list[str] | None = None,
                   rename: dict[str, str] | None = None, strict: bool = True) -> DataFrame:
    """Select, drop and rename; with ``strict=False`` absent names are ignored."""
    cols = df.columns
    for name in (keep or []) + (drop or []) + list((rename or {}).keys()):
        if strict and name not in cols:
            raise ValueError("missing column: " + name)
    out = df
    if keep is not None:
        out = out.select(*[c for c in keep if c in cols])
    if drop:
        out = out.drop(*[c for c in drop if c in out.columns])
    if rename:
        out = out.withColumnsRenamed({k: v for k, v in rename.items() if k in out.columns})
    return out


def resolve_columns(df: DataFrame, targets: dict[str, list[str]], required: list[str] | None = None) -> DataFrame:
    """Standardise drifting headers. For each target the first candidate that
    exists wins; failing that, the first column that contains a candidate,
    ignoring case and trailing underscores. A missing required target fails."""
    cols = df.columns
    norm = {c: c.lower().rstrip("_") for c in cols}
    mapping = {}
    for target, candidates in targets.items():
        found = next((c for c in candidates if c in cols), None)
        if found is None:
            for cand in candidates:
                key = cand.lower().rstrip("_")
                found = next((c for c in cols if norm[c] == key), None) or \
                    next((c for c in cols if key in norm[c]), None)
                if found:
                    break
        if found is None and target in (required or []):
            raise ValueError("no column for " + target)
        if found is not None and found != target:
            mapping[found] = target
    return df.withColumnsRenamed(mapping)


def drop_columns_like(df: DataFrame, text: str) -> DataFrame:
    """Drop columns whose name contains ``text`` (case-sensitive)."""
    return df.select(*[c for c in df.columns if text not in c])


def _counts(df: DataFrame, cols: list[str]):
    numeric = {f.name for f in df.schema.fields if f.dataType.typeName() in _NUMERIC}
    aggs = [F.count("*").alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count(F.col(c)).alias(f"_v{i}"))
        if c in numeric:
            aggs.append(F.count_if(F.col(c) != 0).alias(f"_nz{i}"))
    row = df.agg(*aggs).collect()[0]
    return row, numeric


def drop_empty_columns(df: DataFrame, protect: list[str] = ()) -> DataFrame:
    """Drop columns in which every value is null."""
    cols = [c for c in df.columns if c not in protect]
    row, _ = _counts(df, cols)
    empty = {c for i, c in enumerate(cols) if row[f"_v{i}"] == 0}
    return df.select(*[c for c in df.columns if c not in empty])


def drop_sparse_columns(df: DataFrame, max_null: float = 0.1, protect: list[str] = ()) -> DataFrame:
    """Keep columns whose null share is at most ``max_null`` (inclusive)."""
    cols = [c for c in df.columns if c not in protect]
    row, _ = _counts(df, cols)
    rows = row["_rows"]
    sparse = {c for i, c in enumerate(cols) if rows and (rows - row[f"_v{i}"]) / rows > max_null}
    return df.select(*[c for c in df.columns if c not in sparse])


def drop_zero_columns(df: DataFrame, protect: list[str] = ()) -> DataFrame:
    """Drop numeric columns where every value is 0; a single null keeps the column."""
    cols = [c for c in df.columns if c not in protect]
    row, numeric = _counts(df, cols)
    rows = row["_rows"]
    zero = {c for i, c in enumerate(cols)
            if c in numeric and rows > 0 and row[f"_v{i}"] == rows and row[f"_nz{i}"] == 0}
    return df.select(*[c for c in df.columns if c not in zero])


def extract_dimension(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct projection of a fact."""
    return df.select(*cols).distinct()
