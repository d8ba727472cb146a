"""CSV feeds with drifting headers.

Spark binds the columns of several CSV files by position, so files whose
columns stand in another order would silently swap values. Here every file is
read without a header, whole and in order, and each task matches a file's first
row with the wanted columns by name. One pass serves any number of files, after
one that counts their columns, and the session's own process never opens one.

Nothing in a value changes: line breaks, quotes and outer white space stay, and
a quoted empty text is not the same as an empty field, which is null.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An empty field is read as ``nullValue``, and whatever equals that becomes null: no text can equal a NUL character.
CSV_OPTIONS = {"header": "false", "escape": '"', "multiLine": "true", "recursiveFileLookup": "true", "nullValue": "\0"}
MOST_COLUMNS = 120


def match_header(names: list[str | None], targets: dict[str, list[str]], required: list[str] = ()) -> dict[str, int]:
    """Position of each target's column among ``names``.

    For each target the first of its candidates that exists wins; failing
    that, the first that a name equals when case and trailing underscores are
    ignored. No column serves two targets. A missing ``required`` target fails.
    """
    plain = [(n or "").strip().lower().rstrip("_") for n in names]
    found: dict[str, int] = {}
    for exact in (True, False):
        for target, candidates in targets.items():
            for candidate in candidates if target not in found else ():
                column, wanted = (names, candidate) if exact else (plain, candidate.lower().rstrip("_"))
                at = next((i for i, n in enumerate(column) if n == wanted and i not in found.values()), None)
                if at is not None:
                    found[target] = at
                    break
    missing = [t for t in required if t not in found]
    if missing:
        raise ValueError(f"no column for {', '.join(missing)} among {', '.join(n for n in names if n)}")
    return found


def _width(spark: SparkSession, paths: str | list[str]) -> int:
    """No file has more columns than this, unless it has more than ``MOST_COLUMNS``.

    Spark's reader takes long over columns that a row lacks. Lines tell the
    number of columns only where no value has a line break, hence an odd number of quotes in a line.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(paths)
    count = lambda mark: F.length("value") - F.length(F.replace("value", F.lit(mark)))
    most, broken = lines.agg(F.max(count(",")), F.max(count('"') % 2)).first()
    return MOST_COLUMNS if broken else min((most or 0) + 1, MOST_COLUMNS)


def _cells(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """All rows of the files, headers too, as text columns and ``_file``; the
    last text column is filled only where a file has too many."""
    names = [f"c{i}" for i in range(_width(spark, paths) + 1)]
    rows = spark.read.options(**CSV_OPTIONS).schema(", ".join(f"{n} STRING" for n in names)).csv(paths)
    return rows.select(*names, F.col("_metadata.file_path").alias("_file"))


def _by_file(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[str | None] | None, pa.RecordBatch]]:
    """Consecutive rows of one file, with its header where the file begins (else None)."""
    current = None
    for batch in batches:
        files = batch.column("_file").dictionary_encode()
        codes = np.asarray(files.indices)
        begins = [0, *(np.flatnonzero(codes[1:] != codes[:-1]) + 1).tolist()] if len(codes) else []
        for begin, end in zip(begins, [*begins[1:], len(codes)]):
            file, header = files.dictionary[int(codes[begin])].as_py(), None
            if file != current:
                header = [batch.column(i)[begin].as_py() for i in range(batch.num_columns - 1)]
                if header[-1] is not None:
                    raise ValueError(f"more than {MOST_COLUMNS} columns in {file}")
                header[0] = header[0].removeprefix("﻿") if header[0] else None
                while header and header[-1] is None:
                    header.pop()
                current, begin = file, begin + 1
            yield file, header, batch.slice(begin, end - begin)


def read_columns(spark: SparkSession, paths: str | list[str], targets: dict[str, list[str]], required: list[str] = (),
                 least_columns: int = 1) -> DataFrame:
    """The ``targets`` (new name to candidate names, see :func:`match_header`)
    of all CSV files in ``paths`` as text, and ``_file``, the file's path.

    A column that a file lacks is null there, unless it is ``required``. Files
    of fewer than ``least_columns`` columns, and empty ones, are passed over.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places: dict[str, int] | None = None
        for file, header, rows in _by_file(batches):
            if header is not None:
                places = match_header(header, targets, required) if len(header) >= least_columns else None
            if places is not None and rows.num_rows:
                columns = [rows.column(places[t]) if t in places else pa.nulls(rows.num_rows, pa.string()) for t in targets]
                yield pa.RecordBatch.from_arrays([*columns, rows.column("_file")], [*targets, "_file"])

    schema = T.StructType([T.StructField(n, T.StringType()) for n in [*targets, "_file"]])
    found = _cells(spark, paths).mapInArrow(aligned, schema)
    return found.withColumn("_file", F.url_decode(F.replace("_file", F.lit("+"), F.lit("%2B"))))


def headers(spark: SparkSession, paths: str | list[str]) -> list[str]:
    """The names of all columns in any of the files, by name."""

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[str] = set()
        for _, header, _ in _by_file(batches):
            new = {n for n in header or () if n} - seen
            seen |= new
            if new:
                yield pa.RecordBatch.from_arrays([pa.array(sorted(new))], ["name"])

    return sorted(r["name"] for r in _cells(spark, paths).mapInArrow(names, "name string").distinct().collect())


def exact_long(text: Column) -> Column:
    """An integer from its text, every digit kept; ``56.0`` (an integer that a
    null beside it turned into a float) counts too. Other text fails."""
    return F.coalesce(text.try_cast("bigint"), text.cast("decimal(38,10)").cast("bigint"))


def _with_types(df: DataFrame) -> DataFrame:
    """Text columns as the narrowest of integer, double and boolean that loses no value."""
    kinds, columns = ("bigint", "double", "boolean"), [c for c in df.columns if c != "_file"]
    # one row of counts decides
    lost = df.agg(*[F.count_if(F.col(f"`{c}`").isNotNull() & F.col(f"`{c}`").try_cast(k).isNull()).alias(f"{i} {k}")
                    for i, c in enumerate(columns) for k in kinds], *[F.count(f"`{c}`").alias(f"{i}") for i, c in enumerate(columns)]).first()
    chosen = {c: next((k for k in kinds if lost[str(i)] and not lost[f"{i} {k}"]), "string") for i, c in enumerate(columns)}
    return df.select(*[F.col(f"`{c}`").cast(chosen.get(c, "string")).alias(c) for c in df.columns])


def csv_scan(spark: SparkSession, paths, schema=None, columns: list[str] | None = None, infer: bool = True,
             least_columns: int = 1) -> DataFrame:
    """Read CSV with headers; optional schema and column subset.

    Columns align by name, never by position; without a schema they are those
    of all files, typed by what their values allow if ``infer`` is set.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if schema is not None:
        fields = (T.StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
        found = read_columns(spark, paths, {f.name: [f.name] for f in fields}, least_columns=least_columns)
        out = found.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in fields], "_file")
    else:
        out = read_columns(spark, paths, {n: [n] for n in columns or headers(spark, paths)}, least_columns=least_columns)
        out = _with_types(out) if infer else out
    return out if columns is None else out.select(*columns, "_file")


def labelled_scan(spark: SparkSession, paths: dict[str, str], label_col: str = "season") -> DataFrame:
    """Read one file (or glob) per label, stamp rows with their label and
    stack by name."""
    parts = []
    for label, path in paths.items():
        parts.append(csv_scan(spark, path).withColumn(label_col, F.lit(label)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.drop("_file")


def _list_files(spark: SparkSession, pattern: str) -> list[str]:
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(str(s.getPath().toString()) for s in found if s.isFile())


def period_scan(spark: SparkSession, pattern: str, periods: range, period_col: str = "gw",
                on_gap: str = "skip", min_columns: int = 5) -> DataFrame:
    """Read a file per period (``pattern`` holds ``{n}``) and add its number.

    A missing file fails the run (``fail``), ends the scan there (``stop``)
    or is skipped (``skip``; skip mode also ignores files with no rows or
    fewer than ``min_columns`` columns).
    """
    present = []
    for n in periods:
        found = _list_files(spark, pattern.format(n=n))
        if not found:
            if on_gap == "fail":
                raise FileNotFoundError(pattern.format(n=n))
            if on_gap == "stop":
                break
            continue
        present.extend(found)
    if not present:
        raise FileNotFoundError(pattern)
    body = pattern.split("://", 1)[-1] if "://" in pattern else pattern
    regex = re.escape(body).replace(re.escape("{n}"), r"(\d+)").replace(r"\*", "[^/]*") + "$"
    df = csv_scan(spark, present, least_columns=min_columns if on_gap == "skip" else 1)
    return df.withColumn(period_col, F.regexp_extract(F.col("_file"), regex, 1).cast("bigint")).drop("_file")


def csv_sink(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV: header, quotes doubled, nulls empty."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"').option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
