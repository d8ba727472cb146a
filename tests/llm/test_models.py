"""Vector search, shards, language model and toxicity."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from touchline.llm import language_model, neighbours, sharding, toxicity


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = {i: rng.standard_normal(24).tolist() for i in range(600)}
    vectors[7] = vectors[9] = vectors[50]
    odd = [(1000, None), (1001, [0.0] * 24), (1002, [float("nan")] * 24), (1003, [None] * 24), (1004, [1.0]), (None, vectors[1])]
    table = spark.createDataFrame([*vectors.items(), *odd, (3, vectors[3])], "vec_id bigint, embedding array<double>")
    rows = neighbours.nearest(table, table["vec_id"] % 50 == 0, k=5).collect()
    names = np.array(list(vectors))
    unit = np.array(list(vectors.values())) / np.linalg.norm(list(vectors.values()), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 600, 50):
        cosines = unit @ unit[q]
        best = [i for i in np.lexsort((names, -np.round(cosines, 12))) if i != q][:5]
        found = sorted((r for r in rows if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in found] == [1, 2, 3, 4, 5]
        assert np.allclose([r.score for r in found], cosines[[r.id for r in found]])
        hits += len(set(best) & {r.id for r in found})
    assert hits >= 0.9 * 60
    assert [r.id for r in sorted((r for r in rows if r.query_id == 50), key=lambda r: r.rank)][:2] == [7, 9]
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0])], "vec_id bigint, embedding array<double>")
    assert [(r.query_id, r.id) for r in neighbours.nearest(few, F.col("vec_id") == 0).collect()] == [(0, 1)]
    assert neighbours.nearest(few.limit(0), F.col("vec_id") == 0).count() == 0


def test_shards_are_even_and_keep_copies_together(docs, empty):
    rows = sharding.shard_documents(docs, 4).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(4)}
    assert len(rows) == docs.count() and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(found == list(range(len(found))) for found in slots.values())
    assert len({r.shard for r in rows if r.id in (10, 70, 73)}) == 1
    assert sharding.shard_documents(empty, 4).count() == 0


def test_group_larger_than_a_shard_fills_several(spark):
    same = spark.range(90).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 60, "same").otherwise(F.col("id").cast("string")).alias("text"))
    shards = Counter(r.shard for r in sharding.shard_documents(same, 3).collect())
    assert sorted(shards.values()) == [30, 30, 30]


def test_small_groups_stay_whole_beside_a_large_one_and_in_full_shards(spark):
    rows = spark.range(240).select(F.col("id").alias("doc_id"), F.expr("case when id < 80 then 'same' else string(id div 2) end").alias("text"))
    for table in (rows, rows.where("doc_id >= 80")):  # every row has a copy
        found, shards = sharding.shard_documents(table, 8).collect(), {}
        assert set(Counter(r.shard for r in found).values()) == {len(found) // 8}
        for r in found:
            shards.setdefault(r.id // 2 if r.id >= 80 else "same", set()).add(r.shard)
        assert all(len(s) == 1 for text, s in shards.items() if text != "same")
        assert len(shards.get("same", ())) <= 3


def test_documents_follow_their_neighbours_within_quotas(spark):
    # 300 groups of 2 to 5 and many single documents; sizes and checksums as stated
    rows = [(g * 10 + i, f"text é {g}") for g in range(300) for i in range(2 + g % 4)] + [(5000 + i, f"single {i}") for i in range(900)]
    table = spark.createDataFrame([*rows, (9000, None), (9001, "")], "doc_id bigint, text string")
    found, shards = sharding.shard_documents(table, 8).collect(), {}
    texts = dict(rows)
    for r in found:
        text = texts.get(r.id, "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        shards.setdefault(text, set()).add(r.shard)
    assert len(found) == len(rows) + 2 and all(len(s) == 1 for s in shards.values())
    counts = Counter(r.shard for r in found).values()
    assert len(counts) == 8 and max(counts) - min(counts) <= 1
    groups = spark.createDataFrame([(i, 3, [2, 1, 0]) for i in range(20)], "grp bigint, members bigint, votes array<bigint>")
    joined, rest, room = sharding.follow_neighbours(groups, [16, 16, 40], 60)
    placed = Counter(r.shard for r in joined.collect())
    assert placed[0] == placed[1] == 4 and room == [4, 4, 40 - 3 * placed[2]]  # most votes first, then where there is room
    assert sum(placed.values()) + rest.count() == 20


def test_shard_plan_swaps_groups_to_make_room():
    held, cut = sharding.plan_shards({5: 2, 4: 3, 2: 1}, [12, 12])  # 5 + 5 + 2 and 4 + 4 + 4
    assert not cut and all(sum(size * n[i] for size, n in held.items()) == 12 for i in (0, 1))
    rng = np.random.default_rng(1)
    for _ in range(200):
        sizes = dict(Counter(rng.integers(2, 30, 40).tolist()))
        total = sum(s * n for s, n in sizes.items())
        room = [total // 8 + (i < total % 8) for i in range(8)]
        held, cut = sharding.plan_shards(sizes, room)
        assert [sum(s * n[i] for s, n in held.items()) + sum(rows[i] for _, rows in cut) for i in range(8)] == room
        assert Counter({s: sum(n) for s, n in held.items()}) + Counter(s for s, _ in cut) == Counter(sizes) and len(cut) < 8


def test_language_scores(docs, texts, empty):
    rows = language_model.score_texts(docs, docs["doc_id"] % 3 != 0).collect()
    words = {i: (t or "").encode().lower().split() + [None] for i, t in texts.items()}
    first = next(iter(texts))
    counts = Counter(w for i, t in words.items() if i % 3 for w in t * (1 + (i == first)))
    total = sum(counts.values())
    for r in rows:
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words[r.id])
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.train_tokens == total
        assert (r.n_tokens, r.n_known) == (len(words[r.id]), sum(counts[w] > 0 for w in words[r.id]))
        assert r.score <= 0
    assert language_model.score_texts(empty, F.lit(True)).count() == 0


def test_pair_filter_errs_rarely_at_every_size():
    for n in (1_000, 1_000_000):
        pairs = np.arange(2 * n, dtype=np.uint32)
        levels = language_model.pair_levels(pairs, language_model.pair_filter(pairs, np.where(pairs < n, 4, 0)))
        assert (levels[:n] >= 2).all() and (levels[n:] > 0).mean() < 0.02


def test_scores_count_pairs_seen_once(spark):
    table = spark.createDataFrame([(0, "a b"), (1, "c d d"), (2, "a b"), (3, "a d")], "doc_id bigint, text string")
    score = {r.id: r.score for r in language_model.score_texts(table, F.col("doc_id") < 2).collect()}
    alone = lambda n: (n + 0.1) / (7 + 0.1 * 6)
    known = math.log10(0.5 / 2 + alone(1) / 2) + math.log10(1 / 1 / 2 + alone(1) / 2) + math.log10(1 / 1 / 2 + alone(2) / 2)
    assert math.isclose(score[0], known) and math.isclose(score[2], known)
    assert score[3] < score[2]


def test_probabilities_after_a_word_add_up_to_one(spark):
    # "a" is followed by b three times, which counts as two, by c and by the end
    train = ["a b"] * 3 + ["a c", "a"]
    texts = [*train, "a a", "a unseen"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    score = {r.id: r.score for r in language_model.score_texts(table, F.col("doc_id") < len(train)).collect()}
    counts = Counter(w for t in train for w in [*t.split(), None])
    alone = lambda w: (counts[w] + 0.1) / (sum(counts.values()) + 0.1 * (len(counts) + 1))
    mixed = lambda w, share: share / 2 + alone(w) / 2
    first = math.log10(mixed("a", 1))
    after = {"b": mixed("b", 2 / 4), "c": mixed("c", 1 / 4), None: mixed(None, 1 / 4), "a": mixed("a", 0), "unseen": mixed("unseen", 0)}
    assert math.isclose(sum(after.values()), 1)
    ends = {"b": mixed(None, 1), "c": mixed(None, 1), "a": after[None], "unseen": alone(None)}
    for i, text in enumerate(texts):
        second = text.split()[1:]
        want = first + (math.log10(after[second[0]] * ends[second[0]]) if second else math.log10(after[None]))
        assert math.isclose(score[i], want), text


def test_toxicity_learns_and_matches_all_cosines(spark, docs, empty):
    # made-up insults for the test
    rows = [(i, f"some words {i} " + ("you blorking snarf" if i % 4 == 0 else "good day"), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    index = toxicity.fit(table, table.where("doc_id < 300"))
    found = {r.id: r for r in toxicity.toxicity(table, index).collect()}
    assert all((found[i].score >= 0.5) == bool(y) for i, _, y in rows)
    assert all(e % 4 == 0 for e in found[396].evidence) and found[396].evidence
    counts = toxicity.TermCounter(index.vocabulary).counts(pa.array([rows[396][1]]))[0]
    _, cosines = index.nearest(counts, 10)
    t, w = index.vector(counts)
    every = np.zeros(len(index.ids))
    for term, weight in zip(t.tolist(), w.tolist()):
        every[index.rows[term]] += weight * index.weights[term]
    assert np.allclose(cosines, np.sort(every)[::-1][:10])
    assert toxicity.toxicity(docs, index).count() == docs.count()
    bare = toxicity.fit(empty, table)
    assert toxicity.toxicity(empty, bare).count() == 0
