"""Token ids of a corpus as compressed binary chunks.

Ids are written in ascending document order. A chunk holds whole documents;
its ids are cut into blocks of a fixed size, each block is transposed into
four byte planes (all first bytes, all second bytes, ...) and every plane is
compressed with zstandard: the high planes of small vocabularies all but
vanish. Chunks are rows of a Parquet table, which any store that Spark writes
to can hold and which appears only when complete. Beside its planes a chunk
carries its index: the documents in it, their token counts and its position
in its part; positions in the whole corpus follow from the parts' sizes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.texts import id_and_text, slices
from touchline.llm.tokens import word_encoder

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 18
CHUNK = "part int, chunk int, start bigint, n_ids bigint, ids array<bigint>, sizes array<bigint>, planes array<binary>"


def to_planes(ids: np.ndarray) -> list[bytes]:
    """Compressed byte planes of ``ids``, four for each block."""
    pack = zstandard.ZstdCompressor(level=3).compress
    blocks = (ids[at:at + BLOCK_IDS].astype("<u4") for at in range(0, len(ids), BLOCK_IDS))
    return [pack(plane.tobytes()) for b in blocks for plane in b.view(np.uint8).reshape(-1, 4).T]


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids that ``to_planes`` was given."""
    unpack = zstandard.ZstdDecompressor().decompress
    raw = [np.frombuffer(unpack(p), np.uint8) for p in planes]
    blocks = [np.stack(raw[at:at + 4], axis=1).reshape(-1).view("<u4") for at in range(0, len(raw), 4)]
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every text of ``docs`` and write the chunks to the new folder
    ``path``. A null text counts as empty and gives the end id only. Rows that
    repeat an id are written each; a null id comes first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, chunk, start = TaskContext.get().partitionId(), 0, 0
        names, sizes, waiting = [], [], []

        def flush():
            nonlocal chunk, start, names, sizes, waiting
            ids = np.concatenate(waiting)
            row = {"part": part, "chunk": chunk, "start": start, "n_ids": len(ids), "ids": names, "sizes": sizes,
                   "planes": to_planes(ids)}
            chunk, start, names, sizes, waiting = chunk + 1, start + len(ids), [], [], []
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("part", pa.int32()), ("chunk", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()),
                ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary()))]))

        for batch in slices(batches, max_bytes=4 << 20):
            ids, begins = word_encoder(tokenizer).encode(batch.column("text"), end_id)
            names += batch.column("id").to_pylist()
            sizes += np.diff(begins).tolist()
            waiting.append(ids)
            if sum(map(len, waiting)) >= CHUNK_IDS:
                yield flush()
        if names:
            yield flush()

    rows = id_and_text(docs, id_col, text_col).repartitionByRange("id").sortWithinPartitions("id")
    rows.mapInArrow(run, CHUNK).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``id, start, n_tokens, token_ids`` of every document in the files:
    ``start`` counts the ids of all documents before it, ``token_ids`` are
    little-endian unsigned 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                raw, sizes = from_planes(row["planes"]).tobytes(), np.array(row["sizes"], np.int64)
                ends = np.cumsum(sizes)
                cut = [raw[4 * a:4 * b] for a, b in zip((ends - sizes).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(cut), pa.int32()), pa.array(row["ids"], pa.int64()),
                     pa.array(row["start"] + ends - sizes), pa.array(sizes), pa.array(cut, pa.binary())],
                    ["part", "id", "start", "n_tokens", "token_ids"])

    chunks = spark.read.schema(CHUNK).parquet(path)
    # one row for each task that wrote
    totals = sorted(chunks.groupBy("part").agg(F.sum("n_ids")).collect())
    before = np.concatenate(([0], np.cumsum([n for _, n in totals]))).astype(int).tolist()
    parts = spark.createDataFrame([(p, b) for (p, _), b in zip(totals, before)], "part int, before bigint")
    docs = chunks.mapInArrow(run, "part int, id bigint, start bigint, n_tokens bigint, token_ids binary")
    return docs.join(F.broadcast(parts), "part").select(
        "id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "token_ids")
