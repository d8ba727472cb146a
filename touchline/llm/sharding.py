"""Balanced shards that keep equal documents together.

Linked documents move to their neighbours' shards by balanced label
propagation: every document starts in a shard by hash, and in each round those
still apart move to the shard where most of their neighbours are and that has
room, up to the shard's quota. Equal documents are all each other's neighbours,
so the votes of a group are counted once instead of along each link.

The few groups that take much of a shard are placed before, and groups that the
quotas turned away after, both by size: the largest first, swapped between
shards where the last ones find no room. Single documents fill the rest, so the
shards' row counts differ by one at most. Only row counts by shard and the
number of groups of each size reach the driver.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.plan import checkpoint_dir, staged

# Rows that one window of the numbering sorts, on average.
WINDOW_ROWS = 200_000
# Rounds of label propagation, and the part of a shard that it leaves for groups turned away;
# groups larger than that part are placed before it.
ROUNDS, SPARE = 4, 8


def numbered(rows: DataFrame, by: str, key: str, total: int, out: str) -> DataFrame:
    """``rows`` with gapless numbers from 0 within each value of ``by``.

    Rows are dealt by their unique ``key`` to windows of bounded size, and the
    windows of a value follow one another; so no task sorts a whole value.
    """
    windows = max(1, total // WINDOW_ROWS)
    dealt = rows.withColumn("_window", F.pmod(F.xxhash64(key), F.lit(windows)))
    earlier = Window.partitionBy(by).orderBy("_window").rowsBetween(Window.unboundedPreceding, -1)
    # one row for each value and window
    offsets = dealt.groupBy(by, "_window").agg(F.count("*").alias("_rows")).withColumn(
        "_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).drop("_rows")
    place = F.row_number().over(Window.partitionBy(by, "_window").orderBy(key)) - 1
    return dealt.withColumn("_place", place).join(F.broadcast(offsets), [by, "_window"]).withColumn(
        out, F.col("_place") + F.col("_before")).drop("_window", "_place", "_before")


def _gather(size: int, room: list[int], held: dict[int, list[int]]) -> int | None:
    """A shard with room for ``size`` rows, after swapping groups between
    shards if none has it; None if no swap gives it."""
    for shard in sorted(range(len(room)), key=lambda i: -room[i]):
        while room[shard] < size:
            mine, best = np.array(sorted(s for s, n in held.items() if n[shard]), int), (0, 0, 0, 0)
            for other in range(len(room)):
                if other == shard or not room[other] or not len(mine):
                    continue
                theirs = np.array([0, *sorted(s for s, n in held.items() if n[other])])
                # for each group that could go, the smallest that can come for it
                at = np.searchsorted(theirs, mine - room[other])
                come = np.where(at < len(theirs), theirs[np.minimum(at, len(theirs) - 1)], mine)
                i = int(np.argmax(mine - come))
                best = max(best, (int(mine[i] - come[i]), other, int(mine[i]), int(come[i])))
            gain, other, go, come = best
            if gain <= 0:
                break
            for moved, source, target in ((go, shard, other), (come, other, shard)):
                if moved:
                    held[moved][source] -= 1
                    held[moved][target] += 1
            room[shard] += gain
            room[other] -= gain
        if room[shard] >= size:
            return shard
    return None


def plan_shards(sizes: dict[int, int], room: list[int]) -> tuple[dict[int, list[int]], list[tuple[int, list[int]]]]:
    """Where groups go, given the number of groups of each size and the rows
    that each shard takes: for each size the number of whole groups in each
    shard, and for each group that must be cut its size and rows in each shard.

    Groups that fit in a shard come first, the largest first. Those for which
    no shard has room left, fewer than there are shards, get it by swaps.
    Groups larger than a shard fill what is left, in as few shards as they can.
    """
    most, room, held, late = max(room), list(room), {}, []
    for size in sorted(sizes, reverse=True):
        left, held[size] = sizes[size], [0] * len(room)
        for shard, free in enumerate(room):
            n = min(left, free // size)
            held[size][shard] += n
            room[shard] -= n * size
            left -= n
        late += [size] * left
    torn = []
    for size in sorted(late, key=lambda s: s > most):
        shard = _gather(size, room, held) if size <= most else None
        if shard is None:
            torn.append(size)
        else:
            held[size][shard] += 1
            room[shard] -= size
    cut = []
    for size in torn:
        rows, rest = [0] * len(room), size
        for shard in sorted(range(len(room)), key=lambda i: -room[i]):
            rows[shard] = min(rest, room[shard])
            room[shard] -= rows[shard]
            rest -= rows[shard]
        cut.append((size, rows))
    return held, cut


def _shard_of(number: str, ends: str):
    """The first shard whose end lies above the number."""
    return F.expr(f"size(filter({ends}, e -> e <= {number}))")


def place_by_size(groups: DataFrame, room: list[int], total: int) -> tuple[DataFrame, list[int]]:
    """``grp, shard, row_ends`` of ``groups`` (columns ``grp, members``), and
    the room that they leave. Shard i takes at most ``room[i]`` rows; together
    they must have room for all. ``row_ends`` is null unless the group is cut:
    then it says where each shard's part ends."""
    spark = groups.sparkSession
    # n different sizes take n * n / 2 rows at least, so there are few
    sizes = {r["members"]: r["count"] for r in groups.groupBy("members").count().collect()}
    held, cut = plan_shards(sizes, room)
    left = [free - sum(size * n[i] for size, n in held.items()) - sum(n[i] for _, n in cut) for i, free in enumerate(room)]
    whole = [(size, list(accumulate(n))) for size, n in held.items()]
    after, torn = {size: ends[-1] for size, ends in whole}, []
    for size, n in cut:
        torn.append((size, after[size], list(accumulate(n))))
        after[size] += 1
    by_size = spark.createDataFrame(whole, "members bigint, ends array<bigint>")
    by_group = spark.createDataFrame(torn, "members bigint, n bigint, row_ends array<bigint>")
    return numbered(groups, "members", "grp", total, "n").join(F.broadcast(by_size), "members").join(
        F.broadcast(by_group), ["members", "n"], "left").select("grp", _shard_of("n", "ends").alias("shard"), "row_ends"), left


def follow_neighbours(groups: DataFrame, room: list[int], total: int) -> tuple[DataFrame, DataFrame, list[int]]:
    """Rounds of label propagation over ``groups`` (columns ``grp, members,
    votes``, the last with the members in each shard).

    Returns ``grp, shard`` of the groups that came together, the groups that
    no quota let in, and the room left.
    """
    quota, room, settled = [free - free // SPARE for free in room], list(room), []
    windows = 1 + total // WINDOW_ROWS
    for _ in range(ROUNDS):
        free = F.array(*(F.lit(n).cast("bigint") for n in quota))
        # most neighbours, then most room
        wish = F.array_max(F.transform("votes", lambda votes, shard: F.struct(
            F.when(F.get(free, shard) >= F.col("members"), votes).otherwise(-1).alias("votes"),
            F.get(free, shard).alias("free"), shard.alias("shard"))))
        queue = Window.partitionBy("wish.shard", F.pmod(F.xxhash64("grp"), F.lit(windows))).orderBy(
            F.col("wish.votes") < 0, "members", "grp").rowsBetween(Window.unboundedPreceding, 0)
        let_in = (F.col("wish.votes") >= 0) & (F.col("queued") <= F.floor(F.col("wish.free") / windows))
        moved = staged(groups.withColumn("wish", wish).withColumn("queued", F.sum("members").over(queue)).select(
            "grp", "members", "votes", F.when(let_in, F.col("wish.shard")).alias("shard")))
        taken = {r["shard"]: r["rows"] for r in moved.groupBy("shard").agg(F.sum("members").alias("rows")).collect()}
        groups = moved.where("shard is null").drop("shard")
        settled.append(moved.where("shard is not null").select("grp", "shard"))
        waiting = taken.pop(None, 0)
        for shard, rows in taken.items():
            quota[shard] -= rows
            room[shard] -= rows
        if not waiting or not taken:
            break
    return reduce(DataFrame.union, settled), groups, room


def shard_documents(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, size, text_crc32, shard, slot`` of every row of ``docs``.

    Documents with equal texts are linked. ``size`` is the text's UTF-8 bytes
    plus one (null: no bytes), ``slot`` numbers a shard's rows from 0. Row
    counts differ by one at most, whatever the groups. A group is cut only if
    it is larger than a shard or no swap makes room for it. Repeated rows and
    rows without an id each count as a document. An empty table gives no rows.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = staged(docs.select(
        F.monotonically_increasing_id().alias("row"), docs[id_col].cast("bigint").alias("id"),
        (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("grp")))
    total = rows.count()
    full = [total // shards + (i < total % shards) for i in range(shards)]
    start = F.pmod(F.xxhash64("row"), F.lit(shards))
    votes = F.array(*(F.count_if(start == i) for i in range(shards)))
    groups = staged(rows.groupBy("grp").agg(F.count("*").alias("members"), votes.alias("votes")).where("members > 1"))
    large = F.col("members") > full[-1] // SPARE
    first, room = place_by_size(groups.where(large).drop("votes"), full, total)
    joined, rest, room = follow_neighbours(groups.where(~large), room, total)
    last, room = place_by_size(rest.drop("votes"), room, total)
    known = first.union(last).unionByName(joined, allowMissingColumns=True)
    members = staged(rows.select("row", "grp").join(known, "grp"))
    pieces = numbered(members.where("row_ends is not null").drop("shard"), "grp", "row", total, "n")
    placed = members.where("row_ends is null").select("row", "shard").union(
        pieces.select("row", _shard_of("n", "row_ends").alias("shard")))
    ends = list(accumulate(room))
    single = numbered(rows.join(placed, "row", "left_anti").select("row", F.lit(0).alias("all")), "all", "row", total, "n")
    filled = reduce(lambda column, end: column + (F.col("n") >= end).cast("int"), ends[:-1], F.lit(0))
    shard = staged(placed.union(single.select("row", filled.alias("shard"))))
    return numbered(rows.drop("grp").join(shard, "row"), "shard", "row", total, "slot").select(
        "id", "size", "text_crc32", "shard", "slot")
