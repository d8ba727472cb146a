"""Scores of texts under a smoothed word-bigram model of the corpus.

A word's probability after another mixes its share among the words seen there
with its share in the whole corpus. Word counts are exact. Pair counts, and
what they add up to after each word, come from a log-frequency Bloom filter: a pair seen 2^k times or more is entered k + 1
times, with the numbers 1 to k + 1, and a lookup asks for 1, 2, ... until one is
missing. So a pair seen once counts as one.
The filter is cut into slices by hash range. It grows with the corpus, so
lookups err equally rarely at every size.

Texts are read once, into blocks that hold each distinct word's hash and the
texts as positions among them. Counts are summed by hash range, and each block
gets those of its own words and pairs back, so no task holds the whole
vocabulary or the whole filter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.texts import slices, word_hashes
from touchline.operators.plan import staged

# The hash that stands for the end of a text, which is also what its first word follows.
END = np.uint64(0)
# Keys that one task sums at once, on average.
RANGE_KEYS = 500_000
# Bits of the filter for each entry and lookups for each entry: an error rate of 0.6 %.
ENTRY_BITS, LOOKUPS = 12, 4
# Weight of the words seen after the same word.
PAIR_WEIGHT = 0.5
# Marks the one block that adds a pair to what follows its first word.
OWNER = np.uint8(128)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _pairs(keys: np.ndarray, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it in its text."""
    words = keys[codes]
    before = np.concatenate(([END], words[:-1])).astype(np.uint64)
    before[starts] = END
    return _mixed(before * _ODD + words)


def _blocks(rows: DataFrame) -> DataFrame:
    """Blocks of texts (columns ``id, text, train``) as word hashes and positions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in slices(batches, max_bytes=8 << 20):  # larger blocks repeat fewer words
            sizes, words = word_hashes(batch.column("text"))
            words = np.insert(words, np.cumsum(sizes), END)
            keys, codes = np.unique(words, return_inverse=True)
            # frequent words get small positions, which compress well
            order = np.argsort(-np.bincount(codes), kind="stable")
            place = np.empty(len(order), np.int32)
            place[order] = np.arange(len(order))
            train = np.asarray(batch.column("train").to_pylist(), bool)
            row = {"block": block, "ids": batch.column("id").to_pylist(), "sizes": (sizes + 1).tolist(), "train": train.tolist(),
                   "tokens": int((sizes + 1)[train].sum()), "n_keys": len(keys), "keys": keys[order].tobytes(),
                   "codes": zstandard.ZstdCompressor(level=1).compress(place[codes].tobytes())}
            yield pa.RecordBatch.from_pylist([row], schema=BLOCK_TYPES)
            block += 1

    return rows.mapInArrow(run, "block bigint, ids array<bigint>, sizes array<bigint>, train array<boolean>, tokens bigint, "
                                "n_keys bigint, keys binary, codes binary")


BLOCK_TYPES = pa.schema([
    ("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("train", pa.list_(pa.bool_())),
    ("tokens", pa.int64()), ("n_keys", pa.int64()), ("keys", pa.binary()), ("codes", pa.binary())])


def _open(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys, positions, sizes of the texts and the training mark of each token."""
    codes = np.frombuffer(zstandard.ZstdDecompressor().decompress(row["codes"]), np.int32)
    sizes = np.array(row["sizes"], np.int64)
    return np.frombuffer(row["keys"], np.uint64), codes, sizes, np.repeat(np.array(row["train"], bool), sizes)


def _dealt(block: int, keys: np.ndarray, counts: np.ndarray, ranges: int) -> Iterator[tuple[int, int, bytes, bytes]]:
    """Keys and counts by hash range, in the keys' order."""
    part = (keys % np.uint64(ranges)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    ends = np.cumsum(np.bincount(part, minlength=ranges))
    for i, (a, b) in enumerate(zip([0, *ends[:-1].tolist()], ends.tolist())):
        if a < b:
            yield i, block, keys[order[a:b]].tobytes(), counts[order[a:b]].tobytes()


DEALT = "part int, block bigint, keys binary, counts binary"


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int32(), pa.int64(), pa.binary(), pa.binary()))], ["part", "block", "keys", "counts"])


def _summed(table: pa.Table, kind, count_kind) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """Distinct keys of a range, each row's position among them, their counts, and each block's rows."""
    keys = [np.frombuffer(k, kind) for k in table.column("keys").to_pylist()]
    counts = np.concatenate([np.frombuffer(c, count_kind) for c in table.column("counts").to_pylist()])
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, place, np.bincount(place, counts, len(distinct)).astype(np.int64), [len(k) for k in keys]


def word_sums(blocks: DataFrame, of_words: Callable[[dict], np.ndarray], ranges: int) -> DataFrame:
    """``part, block, known, counts``: for each block and hash range what
    ``of_words`` gives for the block's words, summed over all blocks, and the
    number of the range's words with a sum above 0."""

    def deal(batches):
        for batch in batches:
            for row in batch.to_pylist():
                yield _batch(list(_dealt(row["block"], np.frombuffer(row["keys"], np.uint64), of_words(row).astype(np.int64), ranges)))

    def total(table: pa.Table) -> pa.Table:
        _, place, sums, sizes = _summed(table, np.uint64, np.int64)
        counts = np.split(sums[place], np.cumsum(sizes)[:-1])
        return pa.table({"part": table.column("part"), "block": table.column("block"),
                         "known": pa.array([int((sums > 0).sum())] * len(sizes), pa.int64()),
                         "counts": pa.array([c.tobytes() for c in counts], pa.binary())})

    return blocks.mapInArrow(deal, DEALT).groupBy("part").applyInArrow(
        total, "part int, block bigint, known bigint, counts binary")


def _bits(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Places of the entry (key, level) in a slice of ``size`` bits, one row for each lookup."""
    h = _mixed(keys.astype(np.uint64) * _ODD + np.uint64(level))
    step = (h >> np.uint64(32)) | np.uint64(1)
    return np.stack([(h + np.uint64(i) * step) % np.uint64(size) for i in range(LOOKUPS)]).astype(np.int64)


def _seen(row: dict) -> np.ndarray:
    """How often the training texts of a block have each of its words."""
    keys, codes, _, train = _open(row)
    return np.bincount(codes[train], minlength=len(keys))


def _followers(row: dict) -> np.ndarray:
    """Counts of the pairs that the block owns, summed by their first word."""
    keys, codes, sizes, _ = _open(row)
    before, _, levels = _pair_levels(row, keys, codes, sizes)
    _, first = np.unique(_pairs(keys, codes, np.cumsum(sizes) - sizes), return_index=True)
    owned = first[levels[first] >= OWNER]
    return np.bincount(before[owned], _counts(levels[owned]), len(keys))


def _counts(levels: np.ndarray) -> np.ndarray:
    """The counts that levels of the filter stand for."""
    return np.floor(2.0 ** ((levels & ~OWNER) - 1.0))


def _pair_levels(row: dict, keys: np.ndarray, codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token the position of the word before it, where texts start, and the filter's level of the pair."""
    starts = np.cumsum(sizes) - sizes
    before = np.concatenate(([0], codes[:-1]))
    before[starts] = np.flatnonzero(keys == END)[0]
    pairs, place = np.unique(_pairs(keys, codes, starts), return_inverse=True)
    found = {x["part"]: x["levels"] for x in row["pairs"]}
    levels = np.empty(len(pairs), np.uint8)
    levels[np.argsort((pairs % np.uint64(row["pair_ranges"])).astype(np.int64), kind="stable")] = np.frombuffer(
        b"".join(found[part] for part in sorted(found)), np.uint8)
    return before, starts, levels[place]


def pair_counts(blocks: DataFrame, ranges: int) -> DataFrame:
    """``part, block, levels``: for each block and hash range the levels of the
    block's distinct pairs, looked up in the range's slice of the filter. Of
    the blocks with a pair of the training texts, one has it marked as its own."""

    def deal(batches):
        for batch in batches:
            for row in batch.to_pylist():
                keys, codes, sizes, train = _open(row)
                pairs, place = np.unique(_pairs(keys, codes, np.cumsum(sizes) - sizes), return_inverse=True)
                counts = np.bincount(place[train], minlength=len(pairs)).astype(np.uint32)
                # within a range, 32 further bits tell pairs apart
                yield from (_batch([(part, block, (np.frombuffer(k, np.uint64) >> np.uint64(32)).astype(np.uint32).tobytes(), c)])
                            for part, block, k, c in _dealt(row["block"], pairs, counts, ranges))

    def look_up(table: pa.Table) -> pa.Table:
        distinct, place, sums, sizes = _summed(table, np.uint32, np.uint32)
        levels = pair_levels(distinct, pair_filter(distinct, sums))[place]
        first = np.empty(len(distinct), np.int64)
        first[place[::-1]] = np.arange(len(place))[::-1]  # the last one written is the first one of the pair
        levels[first[sums > 0]] |= OWNER
        levels = np.split(levels, np.cumsum(sizes)[:-1])
        return pa.table({"part": table.column("part"), "block": table.column("block"),
                         "levels": pa.array([found.tobytes() for found in levels], pa.binary())})

    return blocks.mapInArrow(deal, DEALT).groupBy("part").applyInArrow(look_up, "part int, block bigint, levels binary")


def pair_filter(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A slice of the log-frequency filter, with the same bits for each entry whatever their number."""
    levels = np.frexp(counts)[1]  # one more than the whole binary logarithm; 0 for 0
    bits = np.zeros(max(64, int(levels.sum()) * ENTRY_BITS), bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        bits[_bits(pairs[levels >= level], level, len(bits))] = True
    return bits


def pair_levels(pairs: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """The last level at which the filter has each pair, by repeated lookups; 0 if it has none."""
    levels, rows, level = np.zeros(len(pairs), np.uint8), np.arange(len(pairs)), 1
    while len(rows):
        rows = rows[bits[_bits(pairs[rows], level, len(bits))].all(axis=0)]
        levels[rows] = level
        level += 1
    return levels


def score_texts(docs: DataFrame, is_training, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_tokens, n_known, train_tokens, base_score, score`` of every row
    of ``docs``, learned from the rows where ``is_training`` holds.

    Tokens are the words between ASCII white space, A-Z in lower case, and one
    end for each text; ``n_known`` of them are in the training texts.
    ``base_score`` is the text's log10 probability by word counts alone, with
    0.1 added to each, ``score`` that of the model. A null text counts as
    empty and has its end only; a null mark means not for training; repeated
    rows count and are scored each; an empty table gives no rows.
    """
    rows = docs.select(docs[id_col].cast("bigint").alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"),
                       F.coalesce(is_training, F.lit(False)).alias("train"))
    blocks = staged(_blocks(rows))
    totals = blocks.agg(F.sum("tokens"), F.sum("n_keys"), F.sum(F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, b: a + b))).first()
    tokens, keys, every = (int(x or 0) for x in totals)
    ranges, pair_ranges = 1 + keys // RANGE_KEYS, 1 + every // (2 * RANGE_KEYS)
    counted = staged(word_sums(blocks, _seen, ranges))
    known = int(counted.groupBy("part").agg(F.max("known").alias("known")).agg(F.sum("known")).first()[0] or 0)
    # a block has one entry for each range
    pairs = staged(pair_counts(blocks, pair_ranges)).groupBy("block").agg(F.collect_list(F.struct("part", "levels")).alias("pairs"))
    paired = blocks.select("block", "ids", "sizes", "train", "keys", "codes", F.lit(pair_ranges).alias("pair_ranges")).join(pairs, "block")
    followers = word_sums(paired, _followers, ranges)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, codes, sizes, _ = _open(row)
                part = (keys % np.uint64(ranges)).astype(np.int64)
                counts, after = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
                for sums, name in ((counts, "found"), (after, "after")):
                    for found in row[name]:
                        sums[part == found["part"]] = np.frombuffer(found["counts"], np.int64)
                before, starts, levels = _pair_levels(row, keys, codes, sizes)
                alone = ((counts + 0.1) / (tokens + 0.1 * (known + 1)))[codes]
                followed = after[before]
                share = np.minimum(_counts(levels), followed) / np.maximum(followed, 1)
                mixed = np.where(followed > 0, PAIR_WEIGHT * share + (1 - PAIR_WEIGHT) * alone, alone)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["ids"], pa.int64()), pa.array(sizes), pa.array(np.add.reduceat((counts > 0)[codes].astype(np.int64), starts)),
                     pa.array(np.full(len(sizes), tokens)), pa.array(np.add.reduceat(np.log10(alone), starts)),
                     pa.array(np.add.reduceat(np.log10(mixed), starts))],
                    ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    own, after = (sums.groupBy("block").agg(F.collect_list(F.struct("part", "counts")).alias(name))
                  for sums, name in ((counted, "found"), (followers, "after")))
    return paired.join(own, "block").join(after, "block").mapInArrow(
        run, "id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
