"""A manifest of a dataset: one hash for all of it, and for every row a proof
that it belongs to the dataset unaltered.

Each row's fields give a leaf hash. The leaves of one group (such as a
language) stand in the order of their ids, and eight neighbours at a time
become the hash of their concatenation until one is left; the hashes of the
groups are joined in the same way. A row's proof is the list of its
neighbours' hashes on each level.

No group is sorted to find the leaves' places. Ids become bitmaps, one for
each group and block of 32,768 ids, with a directory of how many ids lie before
each block and each 512 ids inside it. The place of an id is then a count of
bits. Nodes are keyed by their place, so 64 of them at a time meet in an array
of slots, which goes up two levels at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.keys import consecutive_rank
from touchline.operators.plan import staged

ARITY = 8
# Slots of one array: two levels.
SLOTS = ARITY ** 2
ID_BITS = 15
# A block's number is counted in steps, so that no window holds more than 2 ** 17 blocks, however thinly ids are spread.
COUNTED_BITS = (17, 16)
PROOF = "array<struct<left: string, right: string>>"
BLOCKS_AT_ONCE = 64


def leaf_hash(*fields: Column) -> Column:
    """SHA-256 (lower-case hex) of a row: each field as its length in UTF-8
    bytes, a colon and its text, or a hyphen where it is null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]).cast("binary"), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The dataset's hash as it follows from a leaf and a proof; it equals the
    manifest's only if the leaf is unaltered."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]).cast("binary"), 256))


def proof_hash(proof: Column) -> Column:
    """SHA-256 of all hashes of a proof, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), "").cast("binary"), 256)


def _before(counts: DataFrame, bits: tuple[int, ...] = COUNTED_BITS) -> DataFrame:
    """``grp, block, n`` with ``before``, the rows in earlier blocks of the group."""
    keys = ["grp"]
    if bits:
        counts = counts.withColumn("upper", F.shiftright("block", bits[0]))
        above = _before(counts.groupBy("grp", F.col("upper").alias("block")).agg(F.sum("n").alias("n")), bits[1:])
        counts = counts.join(above.select("grp", F.col("block").alias("upper"), F.col("before").alias("base")), ["grp", "upper"])
        keys = ["grp", "upper"]
    earlier = F.sum("n").over(Window.partitionBy(*keys).orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    return counts.withColumn("before", F.coalesce(earlier, F.lit(0)) + (F.col("base") if bits else 0)).drop("upper", "base")


def _height(n: Column) -> Column:
    """Levels above ``n`` leaves: the digits of n - 1 to the base eight."""
    return F.when(n > 1, F.length(F.conv((n - 1).cast("string"), 10, ARITY))).otherwise(0)


def _placed(rows: DataFrame) -> DataFrame:
    """``rows`` (``grp, id, hash`` and more) with ``place``, from 0 in each group
    by id, and ``height``, the levels above the group's leaves."""
    blocks = rows.withColumns({
        "block": F.coalesce(F.shiftright("id", ID_BITS), F.lit(-1 << 48)), "bit": F.col("id").bitwiseAND((1 << ID_BITS) - 1)})
    bitmaps = staged(blocks.groupBy("grp", "block").agg(F.count("*").alias("n"), F.bitmap_construct_agg("bit").alias("bits")))
    heights = bitmaps.groupBy("grp").agg(_height(F.sum("n")).alias("height"))
    steps = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.bitmap_count(F.substring(F.col("bits"), F.lit(1), i * 64)))
    directory = staged(_before(bitmaps.select("grp", "block", "n")).join(bitmaps.drop("n"), ["grp", "block"]).join(heights, "grp").withColumns(
        {"steps": steps, "repeats": F.bitmap_count("bits") != F.col("n")}))

    step, rest = F.shiftright("bit", 9).cast("int"), (F.col("bit") % 512).cast("int")
    byte = F.conv(F.hex(F.substring("bits", step * 64 + F.shiftright(rest, 3) + 1, F.lit(1))), 16, 10).cast("int")
    below = F.expr("shiftleft(1, cast(bit % 8 as int)) - 1")
    rank = F.get("steps", step) + F.bitmap_count(F.substring("bits", step * 64 + 1, F.shiftright(rest, 3))) + F.bit_count(byte.bitwiseAND(below))
    found = blocks.join(directory.where("not repeats"), ["grp", "block"]).withColumn("place", F.col("before") + rank)
    columns = [*rows.columns, "place", "height"]
    again = directory.where("repeats").select("grp", "block", "before", "height")
    if again.isEmpty():
        return found.select(*columns)
    # a bitmap can't count an id twice: blocks with repeated or missing ids are sorted
    ranked = consecutive_rank(blocks.join(again, ["grp", "block"]).withColumn("row", F.monotonically_increasing_id()),
                              ["grp", "block"], ["id", "hash", "row"], "place")
    return found.select(*columns).unionByName(ranked.withColumn("place", F.col("before") + F.col("place") - 1).select(*columns))


def _levels(hashes: list[str], height: int) -> list[list[str]]:
    """The nodes of up to two levels above ``hashes``, theirs first."""
    found = [hashes]
    for _ in range(min(2, height)):
        below = found[-1]
        found.append([hashlib.sha256("".join(below[i:i + ARITY]).encode()).hexdigest() for i in range(0, len(below), ARITY)])
    return found


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, list[list[str]]]]:
    """For each row of slots, the slot of every entry and the block's levels."""
    for slots, height in zip(batch.column("slots"), batch.column("height").to_pylist()):
        entries = slots.values
        at = np.asarray(entries.field("slot"))
        hashes = [""] * len(at)
        for slot, value in zip(at.tolist(), entries.field("hash").to_pylist()):
            hashes[slot] = value
        yield at, _levels(hashes, height)


def _grow(nodes: DataFrame, highest: int) -> list[DataFrame]:
    """Tables of slot arrays, two levels each, from ``nodes`` (``grp, height,
    place, hash`` and more) up to one hash for each group."""

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tops = [levels[-1][0] for _, levels in _blocks(batch)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tops, pa.string())], [*batch.schema.names, "hash"])

    tables = []
    for _ in range(max(1, -(-highest // 2))):
        held = [c for c in nodes.columns if c not in ("grp", "height", "place")]
        slots = nodes.groupBy("grp", "height", F.floor(F.col("place") / SLOTS).alias("block")).agg(
            F.collect_list(F.struct((F.col("place") % SLOTS).cast("int").alias("slot"), *held)).alias("slots"))
        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in slots.schema.fields)
        tables.append(staged(slots.mapInArrow(joined, f"{fields}, hash string")))
        nodes = tables[-1].select("grp", F.greatest(F.col("height") - 2, F.lit(0)).alias("height"), F.col("block").alias("place"), "hash")
    return tables


def _prove(tables: list[DataFrame], above: DataFrame) -> DataFrame:
    """The entries of the lowest table with their ``proof``; ``above`` has the
    ``proof`` of each group's hash, and columns that all of its rows get."""
    marks = [c for c in above.columns if c not in ("grp", "proof")]
    above = above.withColumn("place", F.lit(0).cast("bigint"))
    for table in reversed(tables):
        entry = table.schema["slots"].dataType.elementType
        held = [f for f in entry.fields if f.name != "slot"]
        names = ["grp", "place", "proof", *marks, *(f.name for f in held)]

        def proven(batches: Iterator[pa.RecordBatch], names=names, held=held) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for begin in range(0, whole.num_rows, BLOCKS_AT_ONCE):
                    batch = whole.slice(begin, BLOCKS_AT_ONCE)
                    proofs, owners, places = [], [], []
                    for row, ((at, levels), number, upper) in enumerate(
                            zip(_blocks(batch), batch.column("block").to_pylist(), batch.column("proof").to_pylist())):
                        for slot in at.tolist():
                            proof, i = [], slot
                            for level in levels[:-1]:
                                first = i - i % ARITY
                                proof.append({"left": "".join(level[first:i]), "right": "".join(level[i + 1:first + ARITY])})
                                i //= ARITY
                            proofs.append(proof + upper)
                            owners.append(row)
                            places.append(number * SLOTS + slot)
                    entries = pc.list_flatten(batch.column("slots"))
                    repeated = {n: batch.column(n).take(pa.array(owners, pa.int32())) for n in ("grp", *marks)}
                    columns = repeated | {"place": pa.array(places, pa.int64()), "proof": pa.array(
                        proofs, pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())])))}
                    columns |= {f.name: entries.field(f.name) for f in held}
                    yield pa.RecordBatch.from_arrays([columns[n] for n in names], names)

        rows = table.drop("hash").join(above.withColumnRenamed("place", "block"), ["grp", "block"])
        types = {"grp": "string", "place": "bigint", "proof": PROOF} | {f.name: f.dataType.simpleString() for f in [*above.schema.fields, *held]}
        above = rows.mapInArrow(proven, ", ".join(f"{n} {types[n]}" for n in names))
        if table is not tables[0]:
            above = above.drop("hash")
    return above


def manifest(docs: DataFrame, fields: list[str], id_col: str = "doc_id", group_col: str = "lang", keep: dict[str, Column] | None = None) -> DataFrame:
    """``id, leaf, subroot, root, proof`` of every row of ``docs``, and the columns
    ``keep`` (new name to expression).

    ``fields`` go into the leaf, in this order; texts count whole. Groups are
    ordered by name in UTF-8, the null group first. ``proof`` lists the
    neighbours' hashes left and right of the path on each level. Rows without
    an id come before all others, and rows of one id and group are ordered by
    their leaves, so repeated rows are leaves of their own. An empty table gives no rows.
    """
    extra = {f"kept_{i}": c for i, c in enumerate((keep or {}).values())}
    rows = staged(docs.select(
        F.coalesce(F.concat(F.lit("="), docs[group_col].cast("string")), F.lit("")).alias("grp"), docs[id_col].cast("bigint").alias("id"),
        leaf_hash(*[docs[c] for c in fields]).alias("hash"), *[c.alias(n) for n, c in extra.items()]))
    placed = staged(_placed(rows))
    tables = _grow(placed, placed.agg(F.max("height")).first()[0] or 0)
    subroots = tables[-1].select("grp", "hash")
    names = staged(consecutive_rank(subroots.select(F.lit("").alias("all"), F.col("grp").alias("name"), "hash"), ["all"], ["name"], "place"))
    height = names.agg(_height(F.count("*"))).first()[0]
    top = _grow(names.select(F.col("all").alias("grp"), F.lit(height).alias("height"), F.col("place") - 1, "hash", "name")
                .toDF("grp", "height", "place", "hash", "name"), height)
    whole = top[-1].select("grp", F.array().cast(PROOF).alias("proof"), F.col("hash").alias("root"))
    above = _prove(top, whole).select(F.col("name").alias("grp"), "proof", "root", F.col("hash").alias("subroot"))
    return _prove(tables, above).select(
        "id", F.col("hash").alias("leaf"), "subroot", "root", "proof", *[F.col(n).alias(c) for n, c in zip(extra, keep or {})])
