"""Packing of documents into training sequences by powers of two.

A document's ids are cut into pieces whose lengths are powers of two, the
largest first. Each piece is a sequence of its own, and sequences of equal
length form a bucket from which batches are drawn, so no sequence crosses
documents and none needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from touchline.llm.texts import id_and_text, slices
from touchline.llm.tokens import word_encoder

# Bits of a sequence id, from the top: bucket, task, position in the task's bucket.
TASK_BITS, POSITION_BITS = 24, 34


def piece_lengths(n: int, longest: int) -> list[int]:
    """Powers of two, none above ``longest``, that add up to ``n``, largest first."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer: str, longest: int = 2048, end_id: int = 1, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """One row per piece: ``id, start`` (the document's ids before it),
    ``length, token_ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens`` (with the end id), ``sequence_id, offset`` (0: a piece fills
    its sequence).

    Sequence ids are unique and ascend with the bucket, so each bucket is one
    range of ids. A null or empty text is a document with the end id only;
    repeated rows are packed each; an empty table gives no rows.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made = TaskContext.get().partitionId(), {}
        for batch in slices(batches, max_bytes=4 << 20):
            ids, begins = word_encoder(tokenizer).encode(batch.column("text"), end_id)
            raw, begins, rows = ids.astype("<u4").tobytes(), begins.tolist(), []
            for doc, a, b in zip(batch.column("id").to_pylist(), begins, begins[1:]):
                at = a
                for n in piece_lengths(b - a, longest):
                    bucket = n.bit_length() - 1
                    made[bucket] = position = made.get(bucket, -1) + 1
                    sequence = (bucket << TASK_BITS | task) << POSITION_BITS | position
                    rows.append((doc, at - a, n, raw[4 * at:4 * (at + n)], b - a, sequence, 0))
                    at += n
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                ["id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"])

    return id_and_text(docs, id_col, text_col).mapInArrow(
        run, "id bigint, start bigint, length bigint, token_ids binary, doc_tokens bigint, sequence_id bigint, "
             "offset bigint")
