"""Near-duplicate documents by SimHash.

A document's fingerprint has a bit set where over half of its word shingles
have that bit set in their hash, so texts that differ in few words get
fingerprints that differ in few bits. Fingerprints within ``max_bits`` bits
are linked, and linked documents form groups.

The links are found without comparing all fingerprints. A fingerprint is
embedded as the numbers of set bits in its 16 segments of 4 bits. The
Manhattan distance of two such points never exceeds the number of differing
bits, so near fingerprints lie near each other on this grid: each point is
placed in its own cell and in the cells one step away, and two points at most
two steps apart meet in some cell. Those that meet another are placed once more
by segments of other bits, which leaves few that met by chance, and are then
checked exactly, again by meeting: two fingerprints differ in at most two
bits just when some value is at most one bit from both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.components import connected_components
from touchline.llm.texts import id_and_text, slices, utf8
from touchline.operators.plan import checkpoint_dir, staged

HASH_SEED = 42
# Shingles hashed at once; a longer text is counted piece by piece.
PIECE = 255 * 256
# Two ways to cut 64 bits into 16 segments of 4, as masks: neighbouring bits, and bits 16 apart.
ADJACENT_BITS = [0xF << 4 * i for i in range(16)]
SPREAD_BITS = [0x0001000100010001 << i for i in range(16)]


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Unsigned 64-bit fingerprint of one UTF-8 text; 0 without words."""
    words = text.lower().split()  # on bytes: A-Z and the six ASCII white-space characters only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    digest, total = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, n, PIECE):
        part = zip(starts[at:at + PIECE], ends[at:at + PIECE])
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in part], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        whole = len(bits) // 255 * 255  # sums of 255 bits fit in a byte
        total += bits[:whole].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
        total += bits[whole:].sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, fingerprint`` (the 64 bits as a long) of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = [fingerprint(t, shingle_words) for t in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.array(prints, np.uint64).view(np.int64))], ["id", "fingerprint"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, "id bigint, fingerprint bigint")


def _meeting(prints: DataFrame, segments: list[int]) -> DataFrame:
    """Values of ``fp`` that meet another on the grid of set bits per segment
    (``segments``: their bit masks).

    A value is placed in its own cell and in the 32 one step away. A cell is
    the 16 counts, each plus one (so that a step down stays positive), at
    three bits each.
    """
    counts = " | ".join(
        f"shiftleft(cast(bit_count(fp & {m - (m >> 63 << 64)}L) + 1 as bigint), {3 * i})" for i, m in enumerate(segments))
    steps = ", ".join(f"{sign}{8 ** i}L" for i in range(len(segments)) for sign in ("", "-"))
    cells = F.expr(f"transform(array(0L, {steps}), step -> ({counts}) + step)")
    placed = prints.select("fp", F.explode(cells).alias("cell"))
    crowded = placed.groupBy("cell").agg(F.min("fp").alias("lo"), F.max("fp").alias("hi")).where("lo <> hi")
    return placed.join(crowded, "cell", "left_semi").select("fp").distinct().checkpoint()


def _meeting_points(max_bits: int):
    """Values that two fingerprints share just when they differ in at most
    ``max_bits`` bits: all values one bit away for 2, the pair of values that
    differ in one given bit for 1."""
    if max_bits == 2:
        return F.expr("concat(array(struct(fp as at, -1 as bit)), "
                      "transform(sequence(0, 63), i -> struct(fp ^ shiftleft(1L, i) as at, -1 as bit)))")
    return F.expr("transform(sequence(0, 63), i -> struct(fp & ~shiftleft(1L, i) as at, i as bit))")


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """``a, b``: links between the distinct values of the column ``fp`` that
    connect exactly the fingerprints connected by differences of at most
    ``max_bits`` (0 to 2) bits. Fingerprints that meet are linked to the least
    of them, not in pairs."""
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    if max_bits == 0:
        return prints.select(F.col("fp").alias("a"), F.col("fp").alias("b")).limit(0)
    checkpoint_dir(prints.sparkSession)
    near = _meeting(_meeting(prints, ADJACENT_BITS), SPREAD_BITS)
    # at most 65 different fingerprints can share a meeting point
    met = near.select("fp", F.explode(_meeting_points(max_bits)).alias("point")).groupBy("point").agg(
        F.collect_set("fp").alias("fps")).where("size(fps) > 1")
    return met.select(F.explode("fps").alias("a"), F.array_min("fps").alias("b")).where("a <> b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``id, fingerprint, component_id`` of every row of ``docs``.

    ``component_id`` is the least id of the group that the row belongs to.
    Texts without words (null, empty, white space) have fingerprint 0 and are
    linked like any other. A text of fewer words than a shingle is one shingle.
    Repeated rows give repeated rows; a null id joins its group but never
    names it, unless the group has no other. An empty table gives no rows.
    """
    prints = staged(fingerprints(docs, shingle_words, id_col, text_col))
    firsts = staged(prints.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("id").alias("first")))
    groups = connected_components(fingerprint_links(firsts, max_bits))
    named = firsts.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp"))
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    members = named.join(least, "component").select(F.col("fp").alias("fingerprint"), "component_id")
    return prints.join(members, "fingerprint").select("id", "fingerprint", "component_id")
