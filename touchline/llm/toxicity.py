"""Toxicity from the nearest labelled examples.

Texts are TF-IDF vectors over terms that set toxic examples apart: words and
word beginnings, so that inflected and compounded insults count too. A text's
nearest examples by exact cosine vote on its label, each with its cosine as
weight; a small weight for the share of toxic texts among those without any
such term keeps the scores calibrated where there is little evidence. The
examples that voted are returned as evidence.

The examples lie in an inverted index whose lists are cut into blocks that
know their largest weight. That bounds the cosine of every example in a block,
so most blocks are skipped once enough near examples are known.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.texts import id_and_text, slices

WORD = re.compile(r"\w+")
BLOCK = 64
# A term is used if toxic examples have it at these odds, and this many standard errors more often.
LEAST_ODDS, LEAST_SIGMAS = 10.0, 5.0
# Weight of the prior, in neighbours of cosine one.
PRIOR_WEIGHT = 0.5


def terms(word: str) -> list[str]:
    """A word's terms: its beginnings of four to six characters, and itself
    (ending in a space) if it is short."""
    return [word[:n] for n in (4, 5, 6) if len(word) >= n] + ([word + " "] if len(word) < 7 else [])


def _word_lists(texts: pa.Array):
    lists = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    words = lists.flatten().dictionary_encode()
    return np.asarray(pc.list_value_length(lists), np.int64), words.dictionary.to_pylist(), np.asarray(words.indices)


class TermCounter:
    """Counts a fixed set of terms in texts."""

    def __init__(self, vocabulary: list[str]):
        self.known = {t: i for i, t in enumerate(vocabulary)}
        self.heads = {t[:3] for t in vocabulary}

    def find(self, chunk: str) -> tuple[int, ...]:
        """The terms of a chunk without white space."""
        if chunk.isalpha():
            words = (chunk,) if f"{chunk} "[:3] in self.heads else ()
        else:
            words = WORD.findall(chunk)
        return tuple(self.known[t] for w in words for t in terms(w) if t in self.known) if words else ()

    def counts(self, texts: pa.Array) -> list[dict[int, int]]:
        """For each text, the number of times it has each term that it has."""
        sizes, words, codes = _word_lists(texts)
        found = [self.find(w) for w in words]
        at = np.flatnonzero(np.fromiter(map(bool, found), bool, len(found))[codes]) if found else np.zeros(0, int)
        out: list[dict[int, int]] = [{} for _ in range(len(sizes))]
        for doc, code in zip(np.searchsorted(np.cumsum(sizes), at, side="right").tolist(), codes[at].tolist()):
            counts = out[doc]
            for t in found[code]:
                counts[t] = counts.get(t, 0) + 1
        return out


class ExampleIndex:
    """Block-max inverted index of labelled examples."""

    def __init__(self, vocabulary: list[str], idf: np.ndarray, examples: list[tuple[int, int, dict[int, int]]]):
        self.vocabulary, self.idf = vocabulary, idf
        bare = [toxic for _, toxic, counts in examples if not counts]
        self.prior = sum(bare) / len(bare) if bare else sum(y for _, y, _ in examples) / max(1, len(examples))
        # examples with the same leading term share blocks, which makes the bounds tight
        vectors = sorted(
            ((max(zip(w, t)), doc, toxic, t, w) for doc, toxic, counts in examples if counts for t, w in [self.vector(counts)]),
            key=lambda x: (x[0][1], -x[0][0], x[1]))
        self.ids = np.array([v[1] for v in vectors], np.int64)
        self.toxic = np.array([v[2] for v in vectors], float)
        self.blocks = -(-len(vectors) // BLOCK)
        lists: dict[int, list[tuple[int, float]]] = defaultdict(list)
        for row, (_, _, _, t, w) in enumerate(vectors):
            for term, weight in zip(t.tolist(), w.tolist()):
                lists[term].append((row, weight))
        self.rows = {t: np.array([r for r, _ in entries]) for t, entries in lists.items()}
        self.weights = {t: np.array([w for _, w in entries]) for t, entries in lists.items()}
        self.largest = np.zeros((len(vocabulary), self.blocks))
        self.begins = np.zeros((len(vocabulary), self.blocks + 1), int)
        for t, rows in self.rows.items():
            np.maximum.at(self.largest[t], rows // BLOCK, self.weights[t])
            self.begins[t] = np.searchsorted(rows, np.arange(self.blocks + 1) * BLOCK)

    def vector(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """Terms and weights of the text's TF-IDF vector of length one."""
        t = np.fromiter(counts, int, len(counts))
        w = (1 + np.log(np.fromiter(counts.values(), float, len(counts)))) * self.idf[t]
        return t, w / np.sqrt((w * w).sum())

    def nearest(self, counts: dict[int, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the ``k`` nearest examples that share a term
        with the text, nearest first."""
        t, w = self.vector(counts)
        bounds = w @ self.largest[t]
        best_rows, best = np.zeros(0, int), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable").tolist():
            if bounds[block] <= (best[k - 1] if len(best) == k else 0) + 1e-12:
                break
            scores = np.zeros(BLOCK)
            for term, weight in zip(t.tolist(), w.tolist()):
                a, b = self.begins[term, block:block + 2]
                if a < b:
                    scores[self.rows[term][a:b] - block * BLOCK] += weight * self.weights[term][a:b]
            found = np.flatnonzero(scores)
            rows, values = np.concatenate((best_rows, found + block * BLOCK)), np.concatenate((best, scores[found]))
            order = np.lexsort((rows, -values))[:k]
            best_rows, best = rows[order], values[order]
        return best_rows, best

    def score(self, counts: dict[int, int], k: int) -> tuple[float, list[int]]:
        """Weighted vote of the nearest examples, and their ids."""
        if not counts or not self.blocks:
            return self.prior, []
        rows, cosines = self.nearest(counts, k)
        votes = (cosines * self.toxic[rows]).sum() + PRIOR_WEIGHT * self.prior
        return min(1.0, float(votes / (cosines.sum() + PRIOR_WEIGHT))), self.ids[rows].tolist()


def _telling_terms(examples: DataFrame, most: int) -> list[str]:
    """The terms that set the toxic examples apart, clearest first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {0: Counter(), 1: Counter()}
        for batch in slices(batches):
            sizes, words, codes = _word_lists(batch.column("text"))
            found = [[t for word in WORD.findall(w) for t in terms(word)] for w in words]
            ends = np.cumsum(sizes).tolist()
            for toxic, a, b in zip(batch.column("toxic").to_pylist(), [0, *ends], ends):
                counts[toxic].update({t for code in np.unique(codes[a:b]).tolist() for t in found[code]})
        for toxic, seen in counts.items():
            names = list(seen)
            for at in range(0, len(names), 50_000):
                part = names[at:at + 50_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part), pa.array([toxic] * len(part), pa.int32()), pa.array([seen[t] for t in part], pa.int64())],
                    ["term", "toxic", "n"])

    n = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    bad, good = n.get(1, 0), n.get(0, 0)
    if not bad or not good:
        return []
    counted = examples.select("text", "toxic").mapInArrow(run, "term string, toxic int, n bigint").groupBy("term").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("a"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("b"))
    odds = (F.col("a") + 0.5) / (bad - F.col("a") + 0.5) / ((F.col("b") + 0.5) / (good - F.col("b") + 0.5))
    share = (F.col("a") + F.col("b")) / (bad + good)
    sigmas = (F.col("a") / bad - F.col("b") / good) / F.sqrt(share * (1 - share) * (1 / bad + 1 / good))
    found = counted.withColumns({"odds": odds, "sigmas": sigmas}).where(
        (F.col("odds") >= LEAST_ODDS) & (F.col("sigmas") >= LEAST_SIGMAS))
    return [r["term"] for r in found.orderBy(F.desc("sigmas"), "term").limit(most).collect()]


def fit(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, max_terms: int = 2_000,
        id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ExampleIndex:
    """Index of labelled examples; document frequencies cover all of ``docs``.

    The examples are at most ``max_examples`` rows of ``labels``, drawn evenly
    by a hash of their id; this bounds the index that every worker holds.
    Labels that are null are ignored; of several for one id the larger counts.
    """
    labelled = labels.where(labels[label_col].isNotNull() & labels[id_col].isNotNull()).groupBy(
        labels[id_col].cast("bigint").alias("id")).agg(F.max((labels[label_col] > 0).cast("int")).alias("toxic"))
    drawn = labelled.orderBy(F.xxhash64("id"), "id").limit(max_examples)
    examples = id_and_text(docs, id_col, text_col).join(F.broadcast(drawn), "id").persist()
    try:
        vocabulary = _telling_terms(examples, max_terms)

        def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counter = TermCounter(vocabulary)
            for batch in slices(batches):
                counts = counter.counts(batch.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("toxic"), pa.array([list(c) for c in counts], pa.list_(pa.int32())),
                     pa.array([list(c.values()) for c in counts], pa.list_(pa.int32()))], ["id", "toxic", "terms", "counts"])

        rows = examples.select("id", "text", "toxic").mapInArrow(
            vectors, "id bigint, toxic int, terms array<int>, counts array<int>").collect()
    finally:
        examples.unpersist()

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, seen, n = TermCounter(vocabulary), Counter(), 0
        for batch in slices(batches):
            n += batch.num_rows
            for counts in counter.counts(batch.column("text")):
                seen.update(counts.keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array([-1, *seen], pa.int32()), pa.array([n, *seen.values()], pa.int64())], ["term", "n"])

    idf = np.zeros(len(vocabulary))
    if vocabulary:
        found = id_and_text(docs, id_col, text_col).select("text").mapInArrow(frequencies, "term int, n bigint")
        counted = dict(found.groupBy("term").agg(F.sum("n")).collect())
        idf = np.array([1 + math.log((1 + counted[-1]) / (1 + counted.get(t, 0))) for t in range(len(vocabulary))])
    return ExampleIndex(vocabulary, idf, sorted((r["id"], r["toxic"], dict(zip(r["terms"], r["counts"]))) for r in rows))


def scorer(spark: SparkSession, index: ExampleIndex, neighbours: int = 15):
    """Column function from a text to the struct ``score, evidence``."""
    shared = spark.sparkContext.broadcast(index)

    @F.arrow_udf("score double, evidence array<bigint>")
    def scored(texts: pa.Array) -> pa.Array:
        counter, found = TermCounter(shared.value.vocabulary), []
        for batch in slices([pa.RecordBatch.from_arrays([pc.fill_null(texts, "")], ["text"])]):
            found += [shared.value.score(c, neighbours) for c in counter.counts(batch.column("text"))]
        return pa.StructArray.from_arrays(
            [pa.array([s for s, _ in found], pa.float64()), pa.array([e for _, e in found], pa.list_(pa.int64()))],
            ["score", "evidence"])

    return scored


def toxicity(docs: DataFrame, index: ExampleIndex, neighbours: int = 15, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """``id, score, evidence`` of every row of ``docs``: the score from 0 to 1
    and the ids of the examples that voted, nearest first.

    A text without telling terms, such as a null or empty one, has no evidence
    and gets the share of toxic examples among those of its kind. Repeated
    rows and null ids are scored like any other; an empty table gives no rows.
    """
    scored = scorer(docs.sparkSession, index, neighbours)
    rows = id_and_text(docs, id_col, text_col).select("id", scored("text").alias("found"))
    return rows.select("id", "found.score", "found.evidence")
