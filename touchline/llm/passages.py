"""Passages that repeat across documents.

Two searches find them. Paragraphs (lines) are compared by MinHash: those that
share a band of minima are checked by the exact Jaccard similarity of their
word shingles, and the links found are joined to clusters. Passages copied
word for word into the middle of other text are found by windows of words:
every stretch of 50 positions offers the window with the least hash, so two
copies of a passage of 50 words offer a common one. Around the first and last
of those that meet all windows are compared, which finds the passage's first
and last word. Of each passage the document with the least id keeps its copy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.components import connected_components
from touchline.llm.texts import id_and_text, join_by_size, slices, utf8, word_hashes
from touchline.operators.plan import staged

# A window's words, and the number of successive windows of which one is offered: 25 + 26 - 1 = 50 words.
WINDOW, OFFERED_OF = 25, 26
# Eight bands of three minima: paragraphs of similarity 0.8 share one with probability 0.997.
BANDS, BAND_ROWS = 8, 3
# Paragraphs of one bucket that are compared in one task at once.
BUCKET_ROWS = 2_000
_BASE = 0x9E3779B97F4A7C15 | 1
_SEEDS = np.random.default_rng(5).integers(1, 1 << 32, (BANDS * BAND_ROWS, 2), np.uint64).astype(np.uint32) | 1
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Grams:
    """Hashes of word n-grams anywhere in a sequence of word hashes, from running sums."""

    def __init__(self, words: np.ndarray):
        def powers(base: int) -> np.ndarray:
            factors = np.full(len(words) + 1, base, np.uint64)
            factors[0] = 1
            return np.multiply.accumulate(factors)

        self.back = powers(pow(_BASE, -1, 1 << 64))
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * powers(_BASE)[:-1], out=self.sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * self.back[starts])


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of each ``width`` successive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:len(values) - step], values[step:])
        done += step
    return values


def offered_windows(hashes: np.ndarray) -> np.ndarray:
    """Positions of the least of each ``OFFERED_OF`` successive hashes."""
    if len(hashes) < OFFERED_OF:
        return np.flatnonzero(hashes == hashes.min()) if len(hashes) else np.zeros(0, int)
    least = _sliding(hashes, OFFERED_OF, np.minimum)
    edge = np.zeros(OFFERED_OF - 1, np.uint64)
    return np.flatnonzero(hashes == _sliding(np.concatenate((edge, least, edge)), OFFERED_OF, np.maximum))


UNIT = "id bigint, start int, words int, whole boolean, hash bigint, bands array<bigint>, shingles binary"
UNIT_NAMES = ["id", "start", "words", "whole", "hash", "bands", "shingles"]


def units(docs: DataFrame, shingle_words: int, min_words: int, with_shingles: bool = False) -> DataFrame:
    """Offered windows and whole paragraphs of ``docs`` (columns ``id``,
    ``text``), with the word they start at. Paragraphs also carry their bands,
    or, ``with_shingles``, the sorted hashes of their distinct shingles; then
    there are no windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=1 << 20):
            lines = pc.split_pattern(batch.column("text"), "\n")
            in_doc = np.asarray(pc.list_value_length(lines), np.int64)
            sizes, words = word_hashes(lines.flatten())
            ends, grams = np.cumsum(sizes), Grams(words)
            begins, doc_of_line = ends - sizes, np.repeat(np.arange(len(in_doc)), in_doc)
            doc_ends = np.concatenate(([0], ends))[np.cumsum(in_doc)]
            doc_begins, ids = np.concatenate(([0], doc_ends[:-1])), batch.column("id")

            at = np.arange(0 if with_shingles else max(0, len(words) - WINDOW + 1))
            doc = np.searchsorted(doc_ends, at, side="right")
            fits = at + WINDOW <= doc_ends[doc] if len(at) else np.zeros(0, bool)
            hashes = np.where(fits, grams.between(at, at + WINDOW), np.uint64(2**64 - 1)) if len(at) else np.zeros(0, np.uint64)
            at = offered_windows(hashes)
            at = at[fits[at]]
            n = len(at)
            if n:
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(doc[at])), pa.array((at - doc_begins[doc[at]]).astype(np.int32)),
                     pa.array(np.full(n, WINDOW, np.int32)), pa.array(np.zeros(n, bool)), pa.array(hashes[at].view(np.int64)),
                     pa.nulls(n, pa.list_(pa.int64())), pa.nulls(n, pa.binary())], UNIT_NAMES)

            long = np.flatnonzero(sizes >= max(min_words, shingle_words))
            if not len(long):
                continue
            counts = sizes[long] - shingle_words + 1
            firsts = np.cumsum(counts) - counts
            starts = np.repeat(begins[long] - firsts, counts) + np.arange(counts.sum())
            shingles = (grams.between(starts, starts + shingle_words) >> np.uint64(32)).astype(np.uint32)
            if with_shingles:
                sets = pa.array([np.unique(shingles[a:a + c]).tobytes() for a, c in zip(firsts.tolist(), counts.tolist())], pa.binary())
                bands = pa.nulls(len(long), pa.list_(pa.int64()))
            else:
                minima = np.stack([np.minimum.reduceat((shingles ^ b) * a, firsts) for a, b in _SEEDS], axis=1).astype(np.uint64)
                minima = minima.reshape(-1, BANDS, BAND_ROWS) * np.array([pow(_BASE, 2 * i + 1, 1 << 64) for i in range(BAND_ROWS)], np.uint64)
                keys = _mixed(minima.sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                bands = pa.ListArray.from_arrays(pa.array(np.arange(len(long) + 1) * BANDS, pa.int32()), pa.array(keys.reshape(-1)))
                sets = pa.nulls(len(long), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(doc_of_line[long])), pa.array((begins[long] - doc_begins[doc_of_line[long]]).astype(np.int32)),
                 pa.array(sizes[long].astype(np.int32)), pa.array(np.ones(len(long), bool)),
                 pa.array(grams.between(begins[long], ends[long]).view(np.int64)),
                 bands, sets], UNIT_NAMES)

    return docs.mapInArrow(run, UNIT)


AGAIN = "kind string, id bigint, start int, words int, hash bigint, keep_id bigint, shingles binary"
AGAIN_NAMES = ["kind", "id", "start", "words", "hash", "keep_id", "shingles"]


def windows_near(docs: DataFrame) -> DataFrame:
    """The windows of ``docs`` (columns ``id``, ``text``, ``hits``) that begin at
    most ``WINDOW`` words from a hit: an offered window that several documents
    have, with its ``start``, the least document that has it and by how many
    words it is shifted against that one.

    Between two hits that follow each other in the same way in the least
    document, all words are that document's. Such a stretch comes out as one
    row with its ``keep_id`` in place of all its windows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=1 << 20):
            sizes, words = word_hashes(batch.column("text"))
            begins, hits, ids = np.cumsum(sizes) - sizes, batch.column("hits"), np.asarray(batch.column("id"))
            doc = np.repeat(np.arange(len(sizes)), np.asarray(pc.list_value_length(hits), np.int64))
            at, keep, shift = (np.asarray(hits.flatten().field(n), np.int64) for n in ("start", "keep_id", "shift"))

            def marked(first: np.ndarray, end: np.ndarray, doc: np.ndarray) -> np.ndarray:
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, begins[doc] + first, 1)
                np.add.at(change, begins[doc] + np.maximum(first, end), -1)
                return np.cumsum(change)[:-1] > 0

            copied = keep != ids[doc]
            follows = np.append(False, (doc[1:] == doc[:-1]) & (keep[1:] == keep[:-1]) & (shift[1:] == shift[:-1])
                                & (at[1:] - at[:-1] <= WINDOW))[:len(at)] & copied
            first = np.flatnonzero(copied & ~follows)
            last = np.flatnonzero(copied & ~np.append(follows[1:], False)[:len(at)])
            near = marked(np.maximum(at - WINDOW, 0), np.minimum(at + WINDOW, sizes[doc] - WINDOW) + 1, doc)
            near &= ~marked(at[first], at[last] + 1, doc[first])
            if len(first):
                n = len(first)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(["copied"] * n), pa.array(ids[doc[first]]), pa.array(at[first].astype(np.int32)), pa.array((at[last] - at[first] + WINDOW).astype(np.int32)),
                     pa.nulls(n, pa.int64()), pa.array(keep[first]), pa.nulls(n, pa.binary())], AGAIN_NAMES)
            at = np.flatnonzero(near)
            doc = np.searchsorted(begins + sizes, at, side="right")
            if len(at):
                n = len(at)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(["window"] * n), pa.array(ids[doc]), pa.array((at - begins[doc]).astype(np.int32)), pa.array(np.full(n, WINDOW, np.int32)),
                     pa.array(Grams(words).between(at, at + WINDOW).view(np.int64)), pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary())], AGAIN_NAMES)

    return docs.mapInArrow(run, AGAIN)


def _owned(windows: DataFrame, *more) -> tuple[DataFrame, int]:
    """``hash, keep_id, n`` and ``more`` aggregates of the windows that several
    documents have, and the number of these windows."""
    owned = staged(windows.groupBy("hash").agg(F.min("id").alias("keep_id"), F.max("id").alias("last"), F.count("*").alias("n"), *more).where(
        "keep_id < last").drop("last"))
    return owned, owned.agg(F.sum("n")).first()[0] or 0


def spanning_links(sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Links between sets of at least this Jaccard similarity that connect all
    sets which such links connect. Sets already connected are not compared."""
    sizes, group = np.array([len(s) for s in sets]), np.arange(len(sets))
    values, firsts = np.concatenate(sets), np.cumsum([0, *map(len, sets)])[:-1]
    links, waiting = [], np.arange(len(sets))
    while True:
        # of two sets in different groups, one is outside the group that waits
        rest = waiting[group[waiting] != np.bincount(group[waiting]).argmax()] if len(waiting) else waiting
        if not len(rest):
            break
        pivot = int(rest[0])
        waiting = waiting[waiting != pivot]
        others = np.flatnonzero(group != group[pivot])
        common = np.add.reduceat(np.isin(values, sets[pivot], kind="sort").astype(np.int64), firsts)[others]
        near = others[common >= similarity * (sizes[others] + sizes[pivot] - common) - 1e-9]
        for other in near.tolist():
            if group[other] != group[pivot]:
                links.append((pivot, other))
                group[group == group[other]] = group[pivot]
    return links


def shared_bands(paragraphs: DataFrame) -> DataFrame:
    """``hash, band, n`` of the paragraphs (columns ``hash, bands``, one row
    each) that share a band with others, ``n`` in all."""
    banded = paragraphs.select("hash", F.explode("bands").alias("band"))
    # buckets with the same members are compared once
    buckets = banded.groupBy("band").agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("hash").cast("decimal(20,0)")).alias("members"), F.min("hash").alias("lo")).where(
        "n > 1").groupBy("n", "members", "lo").agg(F.min("band").alias("band")).select("band", "n")
    return staged(banded.join(buckets, "band"))


def paragraph_links(banded: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """``a, b``: links between the hashes of different paragraphs that connect
    all near duplicates. ``banded`` is what :func:`shared_bands` gives and
    ``shingles`` (``hash, shingles``) has these paragraphs' sets."""
    parts = F.ceil(F.col("n") / BUCKET_ROWS).cast("int")
    met = banded.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("hash"), F.col("parts")).cast("int"))
    # a large bucket is cut in parts, and each two parts meet
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.least("part", other).alias("p"), F.greatest("part", other).alias("q")))
    met = met.select("hash", "band", F.explode(pairs).alias("pair"))
    groups = met.join(shingles, "hash").select(
        F.xxhash64("band", "pair.p", "pair.q").alias("bucket"), "hash", "shingles")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                yield from zip(*(batch.column(c).to_pylist() for c in ("bucket", "hash", "shingles")))
            yield None, None, None

        bucket, names, sets, found = None, [], [], []
        for key, name, shingles in rows():
            if key != bucket:
                if len(names) > 1:
                    found += [(names[a], names[b]) for a, b in spanning_links(sets, similarity)]
                bucket, names, sets = key, [], []
                if len(found) > 10_000 or key is None and found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b"])
                    found = []
            if key is not None:
                names.append(name)
                sets.append(np.frombuffer(shingles, np.uint32))

    return groups.repartition("bucket").sortWithinPartitions("bucket", "hash").mapInArrow(run, "a bigint, b bigint").distinct()


def repeated_passages(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8, min_words: int = WINDOW,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, keep_id, start, words``: the stretches of each document that
    repeat a document with a smaller id, counted in words separated by ASCII
    white space; ``keep_id`` is the least document that keeps such a passage.

    Every passage of 50 words or more that is repeated word for word is found
    from its first word to its last, and paragraphs of at least ``min_words`` words whose sets of shingles have
    at least this Jaccard similarity; repeats of fewer than 25 words don't
    count. Letter case is ignored for A-Z. Repeats within one document stay,
    as do rows without an id; rows that repeat an id are the same document. A
    null or empty text and an empty table have no passages.
    """
    rows = id_and_text(docs, id_col, text_col).where("id is not null")
    found = staged(units(rows, shingle_words, min_words).drop("shingles"))
    windows = found.where("not whole").select("id", "start", "hash")
    owned, total = _owned(windows, F.min_by("start", "id").alias("keep_start"))
    hits = join_by_size(windows, owned, ["hash"], "n", total).groupBy("id").agg(F.array_sort(F.collect_set(F.struct(
        "start", "keep_id", (F.col("start") - F.col("keep_start")).alias("shift")))).alias("hits"))

    paragraphs = found.where("whole")
    distinct = staged(paragraphs.groupBy("hash").agg(
        F.min("id").alias("first"), F.max("id").alias("last"), F.first("bands").alias("bands")))
    banded = shared_bands(distinct)
    wanted = distinct.join(banded.select("hash").distinct(), "hash").select(F.col("first").alias("id"), "hash")

    # texts are read again once: a passage ends less than a window from an offered one, so all its windows are near
    # those; and the first document of each paragraph that shares a band gives its shingles
    sets = units(rows.join(wanted.select("id").distinct(), "id"), shingle_words, min_words, with_shingles=True)
    sets = sets.join(wanted, ["id", "hash"], "left_semi").select(
        F.lit("paragraph").alias("kind"), "id", "start", "words", "hash", F.lit(None).cast("bigint").alias("keep_id"), "shingles")
    again = staged(windows_near(rows.join(hits, "id")).unionByName(sets))
    every = again.where("kind = 'window'").select("id", "start", "words", "hash")
    shared, total = _owned(every)
    ends = join_by_size(every, shared, ["hash"], "n", total).where("id > keep_id")
    copies = again.where("kind = 'copied'").select("id", "keep_id", "start", "words").union(ends.select("id", "keep_id", "start", "words"))

    shingles = again.where("kind = 'paragraph'").groupBy("hash").agg(F.first("shingles").alias("shingles"))
    clusters = connected_components(paragraph_links(banded, shingles, similarity)).withColumnRenamed("node", "hash")
    spread = distinct.select("hash", "first", "last").join(clusters, "hash", "left").withColumn("component", F.coalesce("component", "hash"))
    owners = spread.groupBy("component").agg(F.min("first").alias("keep_id"), F.max("last").alias("last")).where("keep_id < last")
    owned = spread.join(owners.select("component", "keep_id"), "component").select("hash", "keep_id")
    near = paragraphs.select("id", "start", "words", "hash").join(owned, "hash").where("id > keep_id").select("id", "keep_id", "start", "words")

    # a document has no more spans than words
    spans = copies.union(near).groupBy("id").agg(F.array_sort(F.collect_set(F.struct("start", "words", "keep_id"))).alias("spans"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, spans in zip(batch.column("id").to_pylist(), batch.column("spans").to_pylist()):
                end = -1
                for span in spans:
                    if span["start"] > end:
                        out.append([doc, span["keep_id"], span["start"], span["words"]])
                    else:
                        out[-1][1] = min(out[-1][1], span["keep_id"])
                        out[-1][3] = max(out[-1][3], span["start"] + span["words"] - out[-1][2])
                    end = out[-1][2] + out[-1][3]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), (pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
                                                 ["id", "keep_id", "start", "words"])

    return spans.mapInArrow(merge, "id bigint, keep_id bigint, start int, words int")


def cut(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without the given stretches (first word, number of words),
    each together with the white space after it."""
    begins = [m.start() for m in WORD.finditer(text)] + [len(text)]
    kept, at = [], 0
    for start, words in sorted(spans):
        kept.append(text[at:begins[start]])
        at = begins[min(start + words, len(begins) - 1)]
    return b"".join([*kept, text[at:]])


def without_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the ``passages`` cut out of their texts. Columns stay as
    they are, documents without a passage are unchanged, and those of which
    nothing is left are dropped."""
    spans = passages.groupBy("id").agg(F.collect_list(F.struct("start", "words")).alias("spans"))

    @F.arrow_udf("string")
    def shorter(texts: pa.Array, spans: pa.Array) -> pa.Array:
        left = [None if s is None else cut(t, [(x["start"], x["words"]) for x in s]) for t, s in zip(utf8(texts), spans.to_pylist())]
        return pa.array(left, pa.binary()).cast(pa.string())

    # one join, so that texts are shuffled once; those without a passage don't go to Python. Not deterministic: else the
    # filter would have every text cut a second time
    text = F.when(spans["id"].isNotNull(), docs[text_col])
    rows = docs.join(spans, docs[id_col] == spans["id"], "left").select(
        F.struct(*[docs[c] for c in docs.columns]).alias("doc"), shorter.asNondeterministic()(text, spans["spans"]).alias("left"))
    kept = rows.where(F.col("left").isNull() | F.col("left").rlike(r"[^\x20\x09-\x0D]"))
    return kept.select(*[F.coalesce("left", F.col("doc")[c]).alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns])
