"""Nearest neighbours by cosine with an adaptive scan of dimensions.

Vectors are dealt to lists around centroids; a query scans the lists whose
centroids are nearest. All vectors are turned by one random rotation, which
spreads their length evenly over the dimensions, and are scanned in blocks of
columns: after each block the distance so far predicts the whole distance, and
a test at a fixed confidence drops the candidates that are too far to enter
the result. What survives is scored exactly on the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.plan import staged

# Centroids are fitted on at most so many vectors.
SAMPLE_ROWS = 20_000
LIST_ROWS, MOST_LISTS, LEAST_PROBES = 250, 1024, 16
# Most vectors and most queries of one list that meet in one task at once.
BLOCK_ROWS, BLOCK_QUERIES = 2_000, 1_000
# Columns of a block; confidence of the test, in standard errors of the predicted distance.
COLUMNS, CONFIDENCE = 16, 2.1


def matrix(column: pa.ChunkedArray | pa.Array, dtype=np.float64) -> np.ndarray:
    """A column of equally long arrays as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), dtype).reshape(len(column), -1)


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length one, safe for very large and very small values."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def fit_centroids(sample: np.ndarray, lists: int, seed: int = 7, rounds: int = 10) -> np.ndarray:
    """Centroids of unit vectors by k-means on the sphere."""
    centroids = sample[np.random.default_rng(seed).permutation(len(sample))[:lists]]
    for _ in range(rounds):
        nearest, sums = (sample @ centroids.T).argmax(axis=1), np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centroids)
    return centroids


def scan(queries: np.ndarray, rows: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, row) that may be among each query's ``k`` nearest.
    Queries and rows are rotated unit vectors; ``own`` marks pairs to leave out."""
    dims = rows.shape[1]
    first = slice(0, COLUMNS)
    partial = ((queries[:, None, first] - rows[None, :, first]) ** 2).sum(axis=2) if dims <= COLUMNS else (
        (queries[:, first] ** 2).sum(1)[:, None] + (rows[:, first] ** 2).sum(1) - 2 * queries[:, first] @ rows[:, first].T)
    partial[own] = np.inf
    limit = np.full(len(queries), np.inf)
    if len(rows) > k + 1:  # whole distances of the most promising rows set the first limit
        likely = np.argpartition(partial, k, axis=1)[:, :k]
        whole = ((queries[:, None] - rows[likely]) ** 2).sum(axis=2)
        limit = np.where(np.isinf(np.take_along_axis(partial, likely, 1)), np.inf, whole).max(axis=1)
    limit = limit + 1e-5  # single precision
    done = min(COLUMNS, dims)
    q, r = np.nonzero(partial * (dims / done) <= limit[:, None] * _slack(done, dims))
    keep = ~np.isinf(partial[q, r])
    q, r = q[keep], r[keep]
    so_far = partial[q, r]
    while done < dims:
        block = slice(done, done + COLUMNS)
        so_far = so_far + ((queries[q, block] - rows[r, block]) ** 2).sum(axis=1)
        done = min(done + COLUMNS, dims)
        keep = so_far * (dims / done) <= limit[q] * _slack(done, dims)
        q, r, so_far = q[keep], r[keep], so_far[keep]
    return q, r


def _slack(done: int, dims: int) -> float:
    """How far a predicted squared distance may exceed the limit."""
    return 1.0 if done == dims else (1 + CONFIDENCE / math.sqrt(done)) ** 2


def nearest(vectors: DataFrame, is_query, k: int = 5, probe_share: float = 0.75, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` nearest other rows found for
    each row where the column ``is_query`` holds, by cosine in double
    precision, nearest first, ties to the smaller id.

    ``probe_share`` is the share of lists that a query scans, at least 16 and
    as many as hold ``k`` others. Vectors that are null, zero, hold null or non-finite
    components, have no id or another length than most, take no part. Of rows
    that repeat an id one counts. No usable vectors give no rows.
    """
    v = F.col("vector")
    usable = vectors.select(
        vectors[id_col].cast("bigint").alias("id"), vectors[vector_col].cast("array<double>").alias("vector"),
        is_query.alias("query")).where(
        F.col("id").isNotNull() & F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists(v, lambda x: x != 0)).groupBy("id").agg(
        F.min("vector").alias("vector"), F.max("query").alias("query"))
    usable = staged(usable)
    lengths = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    found = "query_id bigint, id bigint, score double"
    if lengths is None:
        return usable.sparkSession.createDataFrame([], "query_id bigint, rank int, id bigint, score double")
    dims, total = lengths
    usable = usable.where(F.size("vector") == dims)
    sample = usable.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("vector").toArrow()
    rotation = np.linalg.qr(np.random.default_rng(11).standard_normal((dims, dims)))[0]
    centroids = fit_centroids(unit(matrix(sample.column(0))), max(1, min(MOST_LISTS, total // LIST_ROWS)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lists = (unit(matrix(batch.column("vector"))) @ centroids.T).argmax(axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lists, pa.int32())], ["id", "vector", "query", "list"])

    placed = staged(usable.mapInArrow(place, "id bigint, vector array<double>, query boolean, list int"))
    sizes = np.zeros(len(centroids), np.int64)
    for r in placed.groupBy("list").count().collect():
        sizes[r["list"]] = r["count"]
    probes = max(LEAST_PROBES, math.ceil(probe_share * len(centroids)))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            order = np.argsort(-(unit(matrix(batch.column("vector"))) @ centroids.T), axis=1, kind="stable")
            enough = (np.cumsum(sizes[order], axis=1) <= k).sum(axis=1) + 1
            lists = [o[:max(probes, n)].tolist() for o, n in zip(order, enough.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("vector"), pa.array(lists, pa.list_(pa.int32()))], ["id", "vector", "lists"])

    asked = placed.where("query").select("id", "vector").mapInArrow(probe, "id bigint, vector array<double>, lists array<int>")
    asked = asked.select("id", "vector", F.explode("lists").alias("list"))
    # large lists are cut: each block of rows meets each block of queries
    queries = int(placed.where("query").count())
    row_blocks = F.element_at(F.lit([max(1, math.ceil(n / BLOCK_ROWS)) for n in sizes.tolist()]), F.col("list") + 1)
    query_blocks = max(1, math.ceil(queries / BLOCK_QUERIES))
    rows = placed.select("id", "vector", "list", F.pmod(F.xxhash64("id"), row_blocks).cast("int").alias("part"),
                         F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("turn"))
    asked = asked.select("id", "vector", "list", F.explode(F.sequence(F.lit(0), row_blocks - 1)).alias("part"),
                         F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int").alias("turn"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        asks, rows = unit(matrix(left.column("vector"))), unit(matrix(right.column("vector")))
        ask_ids, row_ids = np.asarray(left.column("id")), np.asarray(right.column("id"))
        turned = [(m @ rotation).astype(np.float32) for m in (asks, rows)]
        q, r = scan(*turned, ask_ids[:, None] == row_ids, k)
        scores = (asks[q] * rows[r]).sum(axis=1)
        order = np.lexsort((row_ids[r], -scores, q))
        q, r, scores = q[order], r[order], scores[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        best = place < k
        return pa.table({"query_id": ask_ids[q[best]], "id": row_ids[r[best]], "score": scores[best]})

    hits = asked.groupBy("list", "part", "turn").cogroup(rows.groupBy("list", "part", "turn")).applyInArrow(search, found)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
