"""Text columns inside Arrow functions, and the rows that operators work on."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.session import ship_package

# Texts handed to one step of a Python task at once; one longer text goes alone.
SLICE_BYTES = 2 << 20


# Rows that Spark hands to Python, and reads from Parquet, at once; its defaults suit narrow rows, not texts.
BATCH_ROWS, READ_ROWS = 2_000, 1_000
# A key of at least this share of all rows is joined by broadcast: there can be no more than 1 / share of them.
HOT_SHARE = 0.001


def prepare_session(spark: SparkSession) -> None:
    """Make the package importable in the workers and keep text batches small."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", str(READ_ROWS))


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only ``id`` (long) and ``text`` (null counts as empty) of ``docs``, so
    that other columns, whatever their names, never meet the operators' own."""
    return docs.select(
        docs[id_col].cast("bigint").alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))


def join_by_size(rows: DataFrame, table: DataFrame, keys: list[str], size: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which has one row for each key and in
    ``size`` the number of ``rows`` with it, ``total`` in all. The few keys that
    make up much of the rows are joined by broadcast, so no task gets all rows of one."""
    hot = F.col(size) >= max(2, HOT_SHARE * total)
    few, many = F.broadcast(table.where(hot)), table.where(~hot)
    rest = rows.join(F.broadcast(table.where(hot).select(*keys)), keys, "left_anti")
    return rows.join(few, keys).unionByName(rest.join(many, keys))


def slices(batches: Iterator[pa.RecordBatch], text_col: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts take ``max_bytes`` at most (or
    hold a single row), so that memory doesn't depend on the text lengths."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_pylist()
        start = total = 0
        for i, size in enumerate(sizes):
            if i > start and total + size > max_bytes:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        yield batch.slice(start)
    _release_memory()


def _release_memory() -> None:
    """Hand freed memory back to the system when a task has read its rows:
    Spark keeps the worker for later tasks, and what it holds adds up."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # with the GNU C library only
    if trim:
        trim(0)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a column as UTF-8 bytes; null gives no bytes."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [b if b is not None else b"" for b in column.cast(kind).to_pylist()]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The number of words of each text, and the 64-bit hashes of all words in
    turn. Words are separated by ASCII white space, A-Z count as a-z."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = lists.flatten().dictionary_encode()
    distinct = [xxhash.xxh3_64_intdigest(w) for w in utf8(words.dictionary)]
    codes = np.asarray(words.indices)
    filled = np.asarray(pc.binary_length(words.dictionary), np.int64)[codes] > 0  # white space at the ends gives empty words
    owners = np.repeat(np.arange(len(lists)), np.asarray(pc.list_value_length(lists), np.int64))
    return np.bincount(owners[filled], minlength=len(lists)), np.array(distinct, np.uint64)[codes[filled]]
