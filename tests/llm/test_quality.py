"""The quality classifier on held-out and odd texts."""

import random

import numpy as np
import pyarrow as pa

from touchline.llm import quality


def _made_up(n, seed):
    """Made-up texts: prose, and text spoilt by symbols, capitals or repeats."""
    rng = random.Random(seed)
    for i in range(n):
        words = ["".join(rng.choice("abcdefghilmnorst") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(3, 120))]
        spoil = rng.choice([lambda w: w + "$$$", lambda w: w.upper() + "!!", lambda w: f"{w} {w} {w} {w}"]) if i % 4 == 0 else str
        yield i, " ".join(map(spoil, words)), int(i % 4 != 0)


def test_quality_of_held_out_texts(spark, docs, empty):
    table = spark.createDataFrame(list(_made_up(800, 1)), "doc_id bigint, text string, quality int")
    model = quality.fit(table, table.where("doc_id < 600"))
    scores = {r.id: r.score for r in quality.quality(table, model).collect()}
    held_out = [(scores[i] >= 0.5) == bool(y) for i, _, y in _made_up(800, 1) if i >= 600]
    assert np.mean(held_out) > 0.95
    odd = quality.quality(docs, model).collect()
    assert len(odd) == docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert quality.quality(empty, model).count() == 0


def test_one_class_or_no_examples_give_its_share(spark, empty):
    table = spark.createDataFrame([(i, "text", 1) for i in range(8)] + [(9, "text", None), (None, "text", 0)], "doc_id bigint, text string, quality int")
    assert {round(r.score, 6) for r in quality.quality(table, quality.fit(table, table)).collect()} == {0.9}
    assert {r.score for r in quality.quality(table, quality.fit(empty, table)).collect()} == {0.5}


def test_descent_reaches_the_least_cost():
    rng = np.random.default_rng(0)
    x = rng.standard_normal((60, 3))
    signs = np.where(x @ [1.0, -2.0, 0.5] + 0.3 * rng.standard_normal(60) > 0, 1.0, -1.0)
    places = np.arange(3)
    w = quality.descend([(places, v) for v in x], signs, passes=500)[:3]
    cost = lambda w: w @ w / 2 + np.maximum(0, 1 - signs * (x @ w)).sum()
    assert all(cost(w) <= cost(w + step) + 1e-2 for step in 0.05 * rng.standard_normal((200, 3)))


def test_ngram_sets_mark_repeats():
    plain, twice, four = quality.ngram_sets(pa.array(["ab cd", "ab ab", "x ab ab ab ab ab"]))
    assert 0 in twice and 1 not in twice and set(range(4)) <= set(four.tolist())
    assert len(list(quality.ngram_sets(pa.array(["", None])))) == 2 and len(plain)
