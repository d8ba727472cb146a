"""Text quality by a linear classifier on n-grams, Naive Bayes and support
vectors combined.

A text is the set of n-grams that it holds: pairs and triples of bytes, which
show odd symbols, spacing and capitals in any language, and runs of one word
repeated. Each n-gram is scaled by how much more often texts of good quality
hold it (the log ratio of the class counts); on these scaled sets a linear
model with hinge loss is fitted by dual coordinate descent. Examples kept out
of that fit turn the distance from the plane into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.texts import id_and_text, slices, utf8, word_hashes

# N-grams share 2 ** BITS numbers; a model is three megabytes at most.
BITS = 18
LONGEST_RUN = 4
PASSES = 10


def ngram_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text the numbers of the n-grams that it holds, ascending."""
    sizes, words = word_hashes(texts)
    repeats = np.append(False, words[1:] == words[:-1]) if len(words) else np.zeros(0, bool)
    begins = np.cumsum(sizes) - sizes
    repeats[begins[sizes > 0]] = False
    held = np.zeros(1 << BITS, bool)
    for text, begin, size in zip(utf8(texts), begins.tolist(), sizes.tolist()):
        codes = np.frombuffer(b" " + text + b" ", np.uint8).astype(np.uint32)
        pairs = (codes[:-1] << np.uint32(8)) | codes[1:]
        triples = (pairs[:-1] << np.uint32(8)) | codes[2:]
        for grams in (pairs + np.uint32(1 << 24), triples):
            held[(grams * np.uint32(2654435761)) >> np.uint32(32 - BITS)] = True
        run = repeats[begin:begin + size]
        for length in range(LONGEST_RUN):
            if not run.any():
                break
            held[length] = True
            run = run[1:] & repeats[begin:begin + size - length - 1]
        found = np.flatnonzero(held)
        held[found] = False
        yield found


@dataclass
class QualityModel:
    """``weights`` of the n-grams' ratios, ``ratios`` themselves, and the line
    from the distance to the log odds of good quality."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float

    def probability(self, found: np.ndarray) -> float:
        scaled = self.ratios[found]
        distance = float(self.weights[found] @ scaled) / max(float(np.sqrt(scaled @ scaled)), 1e-9)
        return float(1 / (1 + np.exp(-np.clip(self.slope * distance + self.offset, -30, 30))))


def class_ratios(sets: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log ratio of the n-grams' shares among good and poor texts, each count raised by one."""
    counts = [np.ones(1 << BITS), np.ones(1 << BITS)]
    for found, label in zip(sets, good):
        counts[int(label)][found] += 1
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def descend(vectors: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, cost: float = 1.0,
            passes: int = PASSES) -> np.ndarray:
    """Weights of least ``|w|² / 2 + cost · Σ max(0, 1 - sign · w·x)``, by
    coordinate descent on the dual; ``vectors`` are (places, values)."""
    weights, duals = np.zeros(1 << BITS), np.zeros(len(vectors))
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(vectors)).tolist():
            places, values = vectors[i]
            square = values @ values
            if not square:
                continue
            wanted = duals[i] - (signs[i] * (weights[places] @ values) - 1) / square
            step = min(max(wanted, 0.0), cost) - duals[i]
            if step:
                duals[i] += step
                weights[places] += step * signs[i] * values
    return weights


def _log_odds(distances: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through the examples; targets
    short of 0 and 1 keep the curve finite where the classes don't overlap."""
    n = good.sum()
    target = np.where(good, (n + 1) / (n + 2), 1 / (len(good) - n + 2))
    line, x = np.array([1.0, 0.0]), np.column_stack([distances, np.ones(len(distances))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        line = line - np.linalg.solve(curve, x.T @ (p - target) + 1e-3 * (line - [1.0, 0.0]))
    return float(line[0]), float(line[1])


def fit_examples(sets: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """The model of examples given as n-gram sets. With one class only, or
    none, every text gets the share of good ones (half, if there is none)."""
    if len(set(good.tolist())) < 2:
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(1 << BITS, np.float32), np.zeros(1 << BITS, np.float32), 0.0, float(np.log(share / (1 - share))))
    ratios = class_ratios(sets, good)
    vectors = []
    for found in sets:
        values = ratios[found]
        vectors.append((found, values / max(np.sqrt(values @ values), 1e-9)))
    kept_out = np.arange(len(sets)) % 5 == 4
    if len(set(good[~kept_out].tolist())) < 2 or len(set(good[kept_out].tolist())) < 2:
        kept_out[:] = False
    fitted = np.flatnonzero(~kept_out)
    weights = descend([vectors[i] for i in fitted], np.where(good[fitted], 1.0, -1.0))
    judged = np.flatnonzero(kept_out) if kept_out.any() else fitted
    distances = np.array([weights[vectors[i][0]] @ vectors[i][1] for i in judged])
    return QualityModel(ratios.astype(np.float32), weights.astype(np.float32), *_log_odds(distances, good[judged]))


def fit(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality") -> QualityModel:
    """Learn from ``labels`` (an id and 0 or 1) of ``docs``.

    The examples are at most ``max_examples`` labelled ids, drawn evenly by a
    hash of the id; one task fits the model to them, so this bounds its
    memory. Null labels and ids are ignored; of several labels for one id the
    larger counts, of several texts the least.
    """
    labelled = labels.where(labels[label_col].isNotNull() & labels[id_col].isNotNull()).groupBy(
        labels[id_col].cast("bigint").alias("id")).agg(F.max((labels[label_col] > 0).cast("int")).alias("good"))
    drawn = labelled.orderBy(F.xxhash64("id"), "id").limit(max_examples)

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [s.astype(np.uint32).tobytes() for s in ngram_sets(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("good"), pa.array(found, pa.binary())], ["id", "good", "ngrams"])

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in batches for r in zip(b.column("ngrams").to_pylist(), b.column("good").to_pylist())]
        model = fit_examples([np.frombuffer(n, np.uint32).astype(np.int32) for n, _ in rows], np.array([g for _, g in rows], bool))
        yield pa.RecordBatch.from_arrays(
            [pa.array([v]) for v in (model.ratios.tobytes(), model.weights.tobytes(), model.slope, model.offset)],
            ["ratios", "weights", "slope", "offset"])

    rows = id_and_text(docs, id_col, text_col).join(F.broadcast(drawn), "id").groupBy("id", "good").agg(F.min("text").alias("text"))
    sets = rows.mapInArrow(examples, "id bigint, good int, ngrams binary")
    one_task = sets.repartition(1).sortWithinPartitions(F.xxhash64("id"), "id")
    found = one_task.mapInArrow(fitted, "ratios binary, weights binary, slope double, offset double").first()
    if found is None:
        return fit_examples([], np.zeros(0, bool))
    return QualityModel(np.frombuffer(found.ratios, np.float32), np.frombuffer(found.weights, np.float32), found.slope, found.offset)


def scorer(spark: SparkSession, model: QualityModel):
    """Column function from a text to the probability that its quality is good."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        found: list[float] = []
        for batch in slices([pa.RecordBatch.from_arrays([pc.fill_null(texts, "")], ["text"])]):
            found += [shared.value.probability(s) for s in ngram_sets(batch.column("text"))]
        return pa.array(found, pa.float64())

    return scored


def quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, score`` of every row of ``docs``: the probability of good quality.

    Whole texts count, however long; a null text counts as empty, and an empty
    one gets the score of a text without n-grams but its edges. Repeated rows
    and null ids are scored like any other; an empty table gives no rows.
    """
    return id_and_text(docs, id_col, text_col).select("id", scorer(docs.sparkSession, model)("text").alias("score"))
