"""Exact deduplication of whole texts with compressed tries.

Texts are equal when they are identical after every run of ASCII white space
has become one space. Equal texts have the same length and content hash, so
they meet in one partition; there the full byte strings go into a Patricia
trie, whose terminal nodes hold the least identifier and the number of rows.
Each task first collapses its own rows in the same way, so a text that makes
up a third of the table crosses the network once per task.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.texts import id_and_text, slices, utf8
from touchline.operators.plan import staged

WHITE_SPACE = re.compile(rb"[\x20\x09-\x0D]+")
# Bytes of text that one task's trie may hold before it spills subtrees.
TRIE_BYTES = 32 << 20
# A group of at least this share of all rows is joined by broadcast: there can be no more than 1 / share of them.
HOT_SHARE = 0.001


def normalised(text: bytes) -> bytes:
    """The text with every run of ASCII white space as one space."""
    return WHITE_SPACE.sub(b" ", text)


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by halving instead of byte by byte."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while low < high - 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


class Trie:
    """Patricia trie from byte strings to ``[least id, rows]``.

    A node is ``[label, children by first byte, value or None]``.
    """

    def __init__(self):
        self.root = [b"", {}, None]
        self.bytes = 0

    def add(self, key: bytes, owner: int | None, rows: int) -> None:
        node, rest = self.root, key
        while rest:
            child = node[1].get(rest[0])
            if child is None:
                node[1][rest[0]] = child = [rest, {}, None]
                self.bytes += len(rest) + 200
                rest = b""
            elif rest.startswith(child[0]):
                rest = rest[len(child[0]):]
            else:  # split the edge where the strings part
                n = _common(child[0], rest)
                upper = [rest[:n], {child[0][n]: child}, None]
                child[0] = child[0][n:]
                node[1][rest[0]] = child = upper
                self.bytes += 200
                rest = rest[n:]
            node = child
        if node[2] is None:
            node[2] = [owner, rows]
        else:
            known = node[2]
            known[0] = owner if known[0] is None else known[0] if owner is None else min(known[0], owner)
            known[1] += rows

    def take(self) -> Iterator[tuple[bytes, int | None, int]]:
        """Empty the trie, subtree by subtree, yielding each string with its
        least id and rows."""
        stack = [(b"", self.root)]
        self.root, self.bytes = [b"", {}, None], 0
        while stack:
            above, node = stack.pop()
            key = above + node[0]
            if node[2] is not None:
                yield key, *node[2]
            stack.extend((key, child) for child in node[1].values())


OWNED = pa.schema([("text", pa.binary()), ("sha256", pa.string()), ("owner", pa.int64()), ("rows", pa.int64())])


def _collapse(batches: Iterator[pa.RecordBatch], with_text: bool, limit: int) -> Iterator[pa.RecordBatch]:
    """Rows of equal ``text`` as one row. A full trie spills its subtrees to
    the output, where the next step merges them with later ones."""

    def out(trie: Trie) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for text, owner, n in trie.take():
            rows.append((text if with_text else None, hashlib.sha256(text).hexdigest(), owner, n))
            size += len(text)
            if size > 4 << 20 or len(rows) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), OWNED)], schema=OWNED)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), OWNED)], schema=OWNED)

    trie = Trie()
    for batch in slices(batches):
        for text, owner, n in zip(utf8(batch.column("text")), batch.column("owner").to_pylist(),
                                  batch.column("rows").to_pylist()):
            trie.add(text, owner, n)
        if trie.bytes > limit:
            yield from out(trie)
    yield from out(trie)


def text_owners(docs: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """``sha256, keep_id, group_size`` of each distinct normalised text of
    ``docs`` (columns ``id``, ``text``)."""
    schema = "text binary, sha256 string, owner bigint, rows bigint"

    def local(batches):
        def rows():
            for batch in slices(batches):
                texts = [normalised(t) for t in utf8(batch.column("text"))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(texts, pa.binary()), batch.column("id"), pa.array([1] * len(texts), pa.int64())],
                    ["text", "owner", "rows"])
        return _collapse(rows(), True, trie_bytes)

    def merged(batches):
        return _collapse(batches, False, trie_bytes)

    met = docs.mapInArrow(local, schema).repartition(F.length("text"), F.col("sha256"))
    # a text is in one partition now; what a full trie has spilled is merged by this small aggregate
    return met.mapInArrow(merged, schema).groupBy("sha256").agg(
        F.min("owner").alias("keep_id"), F.sum("rows").alias("group_size"))


def duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, keep_id, group_size, kept, sha256`` of every row of ``docs``.

    Of equal texts the row with the least id stays. A null text counts as
    empty, and all empty texts are equal; a text of white space is one space.
    A null id never owns a group that has another id. Rows that repeat both
    id and text are one document delivered twice: both are marked alike. An
    empty table gives no rows.
    """
    rows = id_and_text(docs, id_col, text_col)
    owners = staged(text_owners(rows))
    total = owners.agg(F.sum("group_size")).first()[0] or 0
    hot = F.col("group_size") >= max(2, HOT_SHARE * total)
    clean = F.regexp_replace("text", r"[\x20\x09-\x0D]+", " ")
    hashed = rows.select("id", F.sha2(clean, 256).alias("sha256"))
    few = F.broadcast(owners.where(hot).select("sha256", F.struct("keep_id", "group_size").alias("few")))
    many = owners.where(~hot).select("sha256", F.struct("keep_id", "group_size").alias("many"))
    marked = hashed.join(few, "sha256", "left")
    # rows of the few large groups have their answer; a key of their own spreads them over the second join
    key = F.when(F.col("few").isNull(), F.col("sha256")).otherwise(F.concat(F.lit("-"), F.xxhash64("id").cast("string")))
    joined = marked.withColumn("key", key).join(many.withColumnRenamed("sha256", "key"), "key", "left")
    owner = F.coalesce("few", "many")
    return joined.select(
        "id", owner["keep_id"].alias("keep_id"), owner["group_size"].alias("group_size"),
        F.col("id").eqNullSafe(owner["keep_id"]).alias("kept"), "sha256")
