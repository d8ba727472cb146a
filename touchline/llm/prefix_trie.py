"""The trie of conversation beginnings: which conversations share their first
turns, and how many bytes of prompt could be kept instead of computed anew.

Conversations are put in order by a range-partitioned sort, so one of any
length is spread over several tasks; each turn then carries a 128-bit digest
of all turns up to it. Most beginnings belong to one conversation only. A
count-min sketch of the digests finds these: where it counts one, there can
be no second. Such nodes are written where they are; only beginnings that are
possibly shared are shuffled and grouped exactly.

Sums over subtrees need no walk through the levels. Every node belongs to its
member with the least id, and the nodes of one conversation are the last part
of its path. So what a node's subtree holds is the sum, over the node's
members, of what each adds behind its first own node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.texts import join_by_size
from touchline.operators.plan import staged

# Two odd bases of the polynomials in a turn's hashes that make up a digest, modulo 2 ** 64.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
WORD = 1 << 64
# Cells of each of the sketch's two rows: eight for every turn, in this range of bits. It takes 32 MB at most; in
# tables of more than 17 million turns it is fuller, and more beginnings of one conversation go the exact way.
LEAST_BITS, MOST_BITS, SLICE_BITS = 13, 27, 20
SKETCHED_AT_ONCE = 2_000_000
IDS_IN_CHUNK = 10_000
NO_ENDS = hashlib.sha256(b"").hexdigest()


def _longs(column: pa.Array) -> np.ndarray:
    return np.asarray(column.cast(pa.int64())).view(np.uint64)


def _prefix_sums(ids: np.ndarray, hashes: np.ndarray, base: int) -> np.ndarray:
    """For each row the sum of hash * base ** n over its id's rows so far, the
    n-th of them in turn from 1; equal ids stand together."""
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(len(ids) + 1, base, np.uint64))
        inverse = np.cumprod(np.append(np.uint64(1), np.full(len(ids), pow(base, -1, WORD), np.uint64)))
        sums = np.cumsum(hashes * powers[:-1])
        begins = np.maximum.accumulate(np.where(np.append(True, ids[1:] != ids[:-1]), np.arange(len(ids)), 0))
        return (sums - np.where(begins, sums[begins - 1], 0).astype(np.uint64)) * inverse[begins]


@dataclass
class _Reached:
    """Where a conversation stands: turns, digests and bytes so far."""

    id: int | None = None
    turns: int = 0
    digests: tuple[int, int] = (0, 0)
    bytes: int = 0

    def then(self, turns: int, digests: tuple[int, int], size: int) -> _Reached:
        return _Reached(self.id, self.turns + turns, tuple(
            (d + pow(b, self.turns, WORD) * more) % WORD for d, b, more in zip(self.digests, BASES, digests)), self.bytes + size)


def _shift(place: np.ndarray, digests: list[np.ndarray], before: np.ndarray, rows: np.ndarray, reached: _Reached) -> None:
    """Let the ``rows`` follow on what their conversation had reached."""
    with np.errstate(over="ignore"):
        for d, base, known in zip(digests, BASES, reached.digests):
            d[rows] = d[rows] * np.uint64(pow(base, reached.turns, WORD)) + np.uint64(known)
    place[rows] += reached.turns
    before[rows] += reached.bytes


def _put(batch: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    kept = {n: batch.column(n) for n in batch.schema.names} | columns
    return pa.RecordBatch.from_arrays(list(kept.values()), list(kept))


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place, digests and bytes before each turn, counted inside this partition."""
    part, last, held = TaskContext.get().partitionId(), _Reached(), None

    def marked(rows: pa.RecordBatch, following: int | None) -> pa.RecordBatch:
        ids = np.asarray(rows.column("id"))
        return _put(rows, {"last": pa.array(np.append(ids[1:] != ids[:-1], ids[-1] != following))})

    for batch in batches:
        if not batch.num_rows:
            continue
        ids, sizes = np.asarray(batch.column("id")), np.asarray(batch.column("bytes"))
        begins = np.maximum.accumulate(np.where(np.append(True, ids[1:] != ids[:-1]), np.arange(len(ids)), 0))
        place, total = np.arange(len(ids)) - begins + 1, np.cumsum(sizes)
        before = (total - sizes) - (total - sizes)[begins]
        digests = [_prefix_sums(ids, _longs(batch.column(n)), base) for n, base in zip(("a", "b"), BASES)]
        if ids[0] == last.id:
            _shift(place, digests, before, ids == last.id, last)
        last = _Reached(int(ids[-1]), int(place[-1]), tuple(int(d[-1]) for d in digests), int(before[-1] + sizes[-1]))
        if held:
            yield marked(held, ids[0])
        held = _put(batch, {
            "depth": pa.array(place, pa.int64()), "a": pa.array(digests[0].view(np.int64)), "b": pa.array(digests[1].view(np.int64)),
            "before": pa.array(before, pa.int64()), "part": pa.array(np.full(len(ids), part, np.int32))})
    if held:
        yield marked(held, None)


def numbered_turns(turns: DataFrame, keep: tuple[str, ...] = (), id_col: str = "conv_id", turn_col: str = "turn",
                   role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Every turn with its place in its conversation: ``id, depth`` (from 1),
    ``a, b`` (digest of the turns up to this one), ``bytes`` of its text,
    ``before`` (bytes of the texts before it), ``last`` and the columns ``keep``.

    Turns are ordered by number, null first; those of one number by a hash of
    role and text. A null role or text counts as empty. Rows without an id
    belong to no conversation and are left out.
    """
    role, text = F.coalesce(turns[role_col], F.lit("")), F.coalesce(turns[text_col], F.lit(""))
    rows = turns.where(turns[id_col].isNotNull()).select(
        turns[id_col].cast("bigint").alias("id"), turns[turn_col].alias("turn"), F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), role, text).alias("b"), F.octet_length(text).cast("bigint").alias("bytes"),
        *[turns[c].alias(f"kept_{i}") for i, c in enumerate(keep)])
    order = ["id", F.asc_nulls_first("turn"), "a", "b"]
    # equal rows are interchangeable, but a third of all rows may be equal: the input's own order spreads them
    spread = rows.withColumn("spread", F.monotonically_increasing_id()).repartitionByRange(*order, "spread")
    plain = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
    added = staged(spread.drop("spread").sortWithinPartitions(*order).mapInArrow(
        _add_up, f"{plain}, depth bigint, before bigint, part int, last boolean"))

    # one row for each partition: what its last conversation has reached there, and which one it begins with
    ends = added.groupBy("part").agg(F.min("id").alias("first"), F.max(F.struct("id", "depth", "a", "b", "before", "bytes")).alias("end"))
    follows: dict[int, _Reached] = {}
    goes_on: dict[int, int] = {}
    last, previous = _Reached(), -1
    for row in sorted(ends.collect(), key=lambda r: r["part"]):
        first, end = row["first"], row["end"]
        if first == last.id:
            follows[row["part"]], goes_on[previous] = last, first
        begun = last if end["id"] == last.id else _Reached(end["id"])
        last = begun.then(end["depth"], (end["a"] % WORD, end["b"] % WORD), end["before"] + end["bytes"])
        previous = row["part"]
    names = ["id", "depth", "a", "b", "bytes", "before", "last", *(f"kept_{i}" for i in range(len(keep)))]

    def joined_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = np.asarray(batch.column("id")), np.asarray(batch.column("part"))
            last = np.array(batch.column("last").to_numpy(zero_copy_only=False), bool)
            place, before = np.array(batch.column("depth")), np.array(batch.column("before"))
            digests = [_longs(batch.column(n)).copy() for n in ("a", "b")]
            for part in np.unique(parts).tolist():
                if part in follows:
                    _shift(place, digests, before, (parts == part) & (ids == follows[part].id), follows[part])
                if part in goes_on:
                    last[(parts == part) & (ids == goes_on[part])] = False
            shifted = _put(batch, {"last": pa.array(last), "depth": pa.array(place), "before": pa.array(before), "a": pa.array(digests[0].view(np.int64)),
                                   "b": pa.array(digests[1].view(np.int64))})
            yield pa.RecordBatch.from_arrays([shifted.column(n) for n in names], names)

    fields = {f.name: f.dataType.simpleString() for f in added.schema.fields}
    found = added.mapInArrow(joined_up, ", ".join(f"{n} {fields[n]}" for n in names)) if follows else added.select(*names)
    return found.withColumnsRenamed({f"kept_{i}": c for i, c in enumerate(keep)})


class Sketch:
    """Count-min sketch with two rows of cells that count to two; it keeps one
    bit of each cell, set where more than one beginning was counted."""

    def __init__(self, bits: int, slices: dict[int, bytes]):
        self.bits = bits
        size = (1 << min(bits, SLICE_BITS)) // 8
        self.more = np.frombuffer(b"".join(slices.get(i, bytes(size)) for i in range(2 * self.slices(bits))), np.uint8)

    @staticmethod
    def slices(bits: int) -> int:
        return 1 << max(0, bits - SLICE_BITS)

    @staticmethod
    def cells(a: np.ndarray, b: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """The cells of a digest; those of the second row follow the first's."""
        with np.errstate(over="ignore"):
            first, second = ((d ^ (d >> np.uint64(29))) * np.uint64(BASES[0]) >> np.uint64(64 - bits) for d in (a, b))
        return first.astype(np.int64), second.astype(np.int64) + (1 << bits)

    def single(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the sketch counts one for these digests, all of them counted before."""
        return np.logical_or(*(self.more[c >> 3] >> (c & 7).astype(np.uint8) & 1 == 0 for c in self.cells(a, b, self.bits)))


def _partial_sketch(a: np.ndarray, b: np.ndarray, bits: int) -> Iterator[tuple[int, bytes, bytes]]:
    """``slice, once, more``: bits of the cells that were met once or more, and more than once."""
    width = 1 << min(bits, SLICE_BITS)
    for cells in Sketch.cells(a, b, bits):
        met, times = np.unique(cells, return_counts=True)
        starts = np.flatnonzero(np.append(True, met[1:] // width != met[:-1] // width)) if len(met) else []
        for begin, end in zip(starts, [*starts[1:], len(met)]):
            once, more = np.zeros(width, bool), np.zeros(width, bool)
            once[met[begin:end] % width] = True
            more[met[begin:end] % width] = times[begin:end] > 1
            yield int(met[begin] // width), np.packbits(once, bitorder="little").tobytes(), np.packbits(more, bitorder="little").tobytes()


def sketch_of(rows: DataFrame, count: int) -> Sketch:
    """The sketch of all digests ``a, b`` of ``count`` rows: every task sketches
    its own, and the parts are merged slice by slice."""
    bits = min(MOST_BITS, max(LEAST_BITS, (8 * count).bit_length()))
    fields = ["slice", "once", "more"]

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out():
            for found in _partial_sketch(*(np.concatenate(c) for c in zip(*held)), bits):
                yield pa.RecordBatch.from_arrays([pa.array([v]) for v in found], fields)

        held, size = [], 0
        for batch in batches:
            held.append((_longs(batch.column("a")), _longs(batch.column("b"))))
            size += batch.num_rows
            if size >= SKETCHED_AT_ONCE:
                yield from out()
                held, size = [], 0
        if held:
            yield from out()

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, once, more = None, None, None
        for batch in batches:
            for name, o, m in zip(*(batch.column(f).to_pylist() for f in fields)):
                o, m = np.frombuffer(o, np.uint8), np.frombuffer(m, np.uint8)
                if name == at:
                    once, more = once | o, more | m | (once & o)
                else:
                    if at is not None:
                        yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([more.tobytes()])], ["slice", "more"])
                    at, once, more = name, o, m
        if at is not None:
            yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([more.tobytes()])], ["slice", "more"])

    found = rows.select("a", "b").mapInArrow(parts, "slice bigint, once binary, more binary")
    whole = found.repartition("slice").sortWithinPartitions("slice").mapInArrow(merged, "slice bigint, more binary")
    return Sketch(bits, dict(whole.collect()))


def _end_hashes(ends: DataFrame) -> DataFrame:
    """``a, b, ends_sha256``: SHA-256 of the ascending ids of each node, joined by
    commas. A node may have very many, so ids become chunks of text before they meet."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, ids = (np.asarray(batch.column(n)) for n in ("a", "b", "id"))
            starts = [0, *(np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1).tolist()] if len(ids) else []
            rows = [(a[i], b[i], ids[j], ",".join(map(str, ids[j:min(j + IDS_IN_CHUNK, end)].tolist())))
                    for i, end in zip(starts, [*starts[1:], len(ids)]) for j in range(i, end, IDS_IN_CHUNK)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["a", "b", "first", "ids"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, digest = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(n).to_pylist() for n in ("a", "b", "ids"))):
                if (a, b) == at:
                    digest.update(b"," + ids.encode())
                else:
                    if at:
                        done.append((*at, digest.hexdigest()))
                    at, digest = (a, b), hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["a", "b", "ends_sha256"])
        if at:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*at, digest.hexdigest())], ["a", "b", "ends_sha256"])

    joined = ends.select("a", "b", "id").repartitionByRange("a", "b", "id").sortWithinPartitions("a", "b", "id").mapInArrow(
        chunks, "a bigint, b bigint, first bigint, ids string")
    return joined.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(hashed, "a bigint, b bigint, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, **columns: str) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``.

    A node is a sequence of the first ``depth`` turns (role and text), from the
    empty one at depth 0; its members are the conversations that begin so.
    ``conversations`` (a column of ids) adds conversations without any turn.
    Returns

    * ``conv_id``: the least member, which with ``depth`` names the node;
      ``parent_conv_id``: that of the node one turn shorter (null at depth 0);
    * ``n_convs`` members, ``n_children``, ``n_leaves`` (childless nodes in the subtree, itself included);
    * ``saved_tokens``: bytes of text that need not be read again if each node
      of the subtree is read once and not for each member;
    * ``ends_sha256``: of the ids of the members that end here, ascending.

    Order, nulls and rows without an id are as in :func:`numbered_turns`, which
    also takes ``columns``. A row delivered twice is two turns. Conversations
    and texts may be of any length; without conversations there are no nodes.
    """
    rows = numbered_turns(turns, **columns)
    count = rows.count()
    shared = rows.sparkSession.sparkContext.broadcast(sketch_of(rows, count))

    def screened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds ``alone``: 0 for a beginning that is possibly shared, 2 for one
        whose parent is known to be of one conversation as well, else 1."""
        for batch in batches:
            ids, depth = np.asarray(batch.column("id")), np.asarray(batch.column("depth"))
            single = shared.value.single(_longs(batch.column("a")), _longs(batch.column("b")))
            follows = np.append(False, (ids[1:] == ids[:-1]) & (depth[1:] == depth[:-1] + 1) & single[:-1])[:len(ids)]
            yield _put(batch, {"alone": pa.array(single.astype(np.int32) + (single & follows))})

    fields = "id bigint, depth bigint, a bigint, b bigint, bytes bigint, before bigint, last boolean"
    turn_rows = staged(rows.mapInArrow(screened, f"{fields}, alone int"))
    begun = turn_rows.where("depth = 1").select("id", F.lit(False).alias("last"))
    if conversations is not None:
        known = conversations.select(conversations[conversations.columns[0]].cast("bigint").alias("id")).where("id IS NOT NULL").distinct()
        begun = begun.unionByName(known.join(begun, "id", "left_anti").withColumn("last", F.lit(True)))
    zero = F.lit(0).cast("bigint")
    root = begun.select("id", *[zero.alias(c) for c in ("depth", "a", "b", "bytes", "before")], "last")
    possible = turn_rows.where("alone = 0").drop("alone").unionByName(root)

    nodes = staged(possible.groupBy("a", "b").agg(
        F.min("id").alias("owner"), F.count("*").alias("n_convs"), F.count_if("last").alias("ends")))
    total = nodes.agg(F.sum("n_convs")).first()[0] or 0
    paths = staged(join_by_size(possible, nodes, ["a", "b"], "n_convs", total))

    # where each conversation's own nodes begin, and whose node is the one before
    own = F.col("owner") == F.col("id")
    singles = turn_rows.where("alone = 1")
    steps = paths.select("id", "depth", "bytes", "before", "owner", (own & F.col("last") & (F.col("n_convs") == F.col("ends"))).alias("leaf"))
    steps = steps.unionByName(singles.select("id", "depth", "bytes", "before", F.col("id").alias("owner"), F.lit(True).alias("leaf")))
    walks = staged(steps.groupBy("id").agg(
        F.min(F.when(own, F.col("depth"))).alias("own_depth"),
        F.coalesce(F.min(F.when(own, F.col("before"))), F.max(F.col("before") + F.col("bytes"))).alias("own_before"),
        F.max(F.when(~own, F.struct("depth", "owner")))["owner"].alias("joins"), F.max("leaf").alias("leaf"), F.count("*").alias("steps")))
    parent = F.when(F.col("own_depth") < F.col("depth"), F.col("id")).otherwise(F.col("joins"))

    shared_nodes = join_by_size(paths, walks, ["id"], "steps", total).groupBy("a", "b").agg(
        F.min("id").alias("conv_id"), F.min("depth").alias("depth"), F.max(F.when(own, parent)).alias("parent_conv_id"),
        F.count("*").alias("n_convs"), F.count_if(~F.col("last") & (F.col("own_depth") <= F.col("depth") + 1)).alias("n_children"),
        F.count_if("leaf").alias("n_leaves"), F.sum(F.greatest(F.col("own_before") - F.col("before"), zero)).alias("saved_tokens"))
    hashed = shared_nodes.join(_end_hashes(possible.where("last")), ["a", "b"], "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))

    def lone(rows: DataFrame, parent) -> DataFrame:
        ends = F.when(F.col("last"), F.sha2(F.col("id").cast("string").cast("binary"), 256)).otherwise(NO_ENDS)
        one = F.lit(1).cast("bigint")
        return rows.select(
            F.col("id").alias("conv_id"), "depth", parent.alias("parent_conv_id"), one.alias("n_convs"),
            F.when(F.col("last"), zero).otherwise(one).alias("n_children"), one.alias("n_leaves"), zero.alias("saved_tokens"), ends.alias("ends_sha256"))

    return hashed.drop("a", "b").unionByName(lone(singles.join(walks, "id"), parent)).unionByName(
        lone(turn_rows.where("alone = 2"), F.col("id")))
