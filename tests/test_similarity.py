"""Token-set score and the exactness of the blocked similarity joins."""

import itertools
import random

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from touchline.functions import similarity as sim
from touchline.operators import matching
from touchline.operators.matching import best_match, similarity_join, similarity_pairs


def dp_lcs(a, b):
    m = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            m[i + 1][j + 1] = m[i][j] + 1 if x == y else max(m[i][j + 1], m[i + 1][j])
    return m[-1][-1]


@given(st.text(alphabet="abcé -", max_size=14), st.text(alphabet="abcé -", max_size=14))
@settings(max_examples=300, deadline=None)
def test_bit_parallel_lcs_equals_dynamic_programming(a, b):
    assert sim.lcs_length(a, b) == dp_lcs(a, b)


def test_documented_scores():
    assert sim.token_set_score("Mathew Philips", "Matthew Phillips", sim.PROCESSED) == 93.0
    assert sim.token_set_score("Ana Lopes", "Lopes Ana", sim.PROCESSED) == 100.0
    assert sim.token_set_score("Ana Lopes", "Ana Lopes Vidal", sim.RAW) == 100.0
    assert sim.token_set_score("", "Ana", sim.RAW) == 0.0
    assert sim.token_set_score(None, "Ana", sim.RAW) is None


def test_processed_profile_drops_latin1_and_punctuation():
    assert sim.preprocess("  Jean-Luc O'Brién ") == "jean luc o brin"


def _random_names(n, seed):
    rnd = random.Random(seed)
    syll = ["an", "ba", "lo", "pes", "vi", "dal", "ma", "the", "w", "phi", "lips", "de", "van", "sek", "é"]
    out = set()
    while len(out) < n:
        words = ["".join(rnd.choice(syll) for _ in range(rnd.randint(1, 4))) for _ in range(rnd.randint(1, 3))]
        name = " ".join(words)
        # made-up near copies: a doubled letter, a dropped letter, swapped order
        variants = [name, name.replace("a", "aa", 1), name[:-1], " ".join(reversed(words))]
        out.add(rnd.choice(variants).strip() or "x")
    return sorted(out)


def _brute_force(names, threshold, profile):
    return {(min(a, b), max(a, b)) for a, b in itertools.combinations(names, 2)
            if sim.token_set_score(a, b, profile) >= threshold}


def test_blocking_keys_find_every_pair_above_threshold():
    for seed, (threshold, profile) in enumerate([(93, sim.PROCESSED), (90, sim.RAW), (85, sim.RAW)]):
        names = _random_names(250, seed)
        truth = _brute_force(names, threshold, profile)
        index, probe = {}, {}
        for n in names:
            for k in sim.blocking_keys(n, threshold, profile, "index"):
                index.setdefault(k, set()).add(n)
            for k in sim.blocking_keys(n, threshold, profile, "probe"):
                probe.setdefault(k, set()).add(n)
        cand = {(min(x, y), max(x, y)) for k, xs in index.items() for x in xs for y in probe.get(k, ()) if x != y}
        assert truth <= cand


def test_spark_pairs_equal_brute_force(spark):
    names = _random_names(150, 7) + ["Ana Lopes", "Lopes Ana", "Ana Lopes Vidal", "Mathew Philips",
                                     "Matthew Phillips"]
    rows = [(1, n) for n in names] + [(2, n) for n in names[:40]] + [(1, None)]
    df = spark.createDataFrame(rows, "comp_id BIGINT, name STRING")
    got = {(r.comp_id, r.name_a, r.name_b, r.score) for r in
           similarity_pairs(df, "name", ["comp_id"], 93, sim.PROCESSED).collect()}
    want = set()
    for comp, group in ((1, sorted(set(names))), (2, sorted(set(names[:40])))):
        for a, b in _brute_force(group, 93, sim.PROCESSED):
            want.add((comp, a, b, sim.token_set_score(a, b, sim.PROCESSED)))
    assert got == want


def test_best_match_reports_best_candidate_below_cutoff(spark):
    dim = spark.createDataFrame([(1, 1, "Ana Lopes"), (1, 2, "Bruno Vidal"), (1, 3, "Ana Lopes")],
                                "comp_id BIGINT, player_id BIGINT, name STRING")
    q = spark.createDataFrame([(1, "Ana Lopes"), (1, "Bruna Vidall"), (1, "Zzz")], "comp_id BIGINT, q STRING")
    out = {r.q: (r._match_id, r._score) for r in
           best_match(q, "q", dim, "name", "player_id", ["comp_id"], 90, sim.RAW, keep_below=True).collect()}
    assert out["Ana Lopes"] == (1, 100.0)
    brute = max((sim.token_set_score("Bruna Vidall", n, sim.RAW), -i) for i, n in
                [(1, "Ana Lopes"), (2, "Bruno Vidal"), (3, "Ana Lopes")])
    assert out["Bruna Vidall"] == (-brute[1], brute[0])
    assert out["Zzz"][1] == 0.0 and out["Zzz"][0] == 1


def test_letter_keys_find_every_pair_whose_whole_names_reach_a_score():
    names = _random_names(200, 11) + ["x", "xy", "ab " * 3 + "c" * 190, "ab " + "c" * 240, "c" * 130]
    for t in (90, 70, 30, 5, 1e-6):
        keys = {n: set(sim.letter_keys(sorted(set(n.split())), t)) for n in names}
        for a, b in itertools.combinations(names, 2):
            # without shared words the score compares the whole names
            if not set(a.split()) & set(b.split()) and sim.token_set_score(a, b, sim.RAW) >= t:
                assert keys[a] & keys[b], (a, b, t)


def test_nearest_name_without_cutoff_equals_brute_force(spark):
    names, asked = _random_names(120, 3), _random_names(60, 4) + ["", "0", "de 77", "a b c d e f g h i j k l pes"]
    dim = [(1, i, n) for i, n in enumerate(names)] + [(1, 500, names[5]), (1, 501, None), (2, 7, "other"), (2, 8, " ")]
    queries = [(c, n) for n in asked for c in (1, 2, 3)] + [(1, None)]
    for profile in (sim.RAW, sim.PROCESSED):
        found = best_match(
            spark.createDataFrame(queries, "comp_id BIGINT, q STRING"), "q",
            spark.createDataFrame(dim, "comp_id BIGINT, player_id BIGINT, name STRING"), "name", "player_id", ["comp_id"],
            90, profile, keep_below=True).collect()
        want = {(c, n): min((-sim.token_set_score(n, d, profile), i, d) for g, i, d in dim if g == c and d is not None)
                for n in asked for c in (1, 2)}
        assert {(r.comp_id, r.q): (-r._score, r._match_id, r._match_name) for r in found} == want
        assert len(found) == len(want)


def test_low_threshold_pairs_precision_and_recall(spark, data_dir):
    import pandas as pd

    from touchline.plans import queries

    folder = f"{data_dir}/sf0.01"
    names = pd.read_parquet(f"{folder}/gw_archive.parquet", columns=["comp_id", "name"])
    truth = {}
    for comp, g in names.groupby("comp_id"):
        distinct = sorted({n.strip().replace("-", " ") for n in g["name"]})
        for a, b in itertools.combinations(distinct, 2):
            s = sim.token_set_score(a, b, sim.PROCESSED)
            if s >= 80:
                truth[(comp, a, b)] = s
    got = {(r.comp_id, r.name_a, r.name_b): r.score for r in
           queries.approx_name_pairs_low_threshold(spark, folder).collect()}
    assert all(k in truth and truth[k] == v for k, v in got.items())
    assert len(got) >= 0.98 * len(truth)


def test_names_with_many_tokens_are_still_matched(spark):
    # made-up long names beyond the subset limit, and a near copy of one
    long_a = "a b c d e f g h i j k lopes"
    long_b = "a b c d e f g h i j k lopez"
    names = [long_a, long_b, "k lopes", "zed"]
    df = spark.createDataFrame([(1, n) for n in names], "comp_id BIGINT, name STRING")
    got = {(r.name_a, r.name_b) for r in similarity_pairs(df, "name", ["comp_id"], 90, sim.RAW).collect()}
    assert got == _brute_force(names, 90, sim.RAW)


def test_long_names_equal_brute_force(spark):
    rng = random.Random(8)
    words = _random_names(40, 9)
    # made-up names of many words, each with a copy that lacks or misspells a few
    names = [" ".join(rng.sample(words, rng.randint(4, 9))) for _ in range(40)]
    names += [" ".join(w + rng.choice(["", "", "", "s"]) for w in n.split() if rng.random() > 0.1) for n in names]
    names = sorted({n for n in names if n})
    assert sum(sim.token_count(n, sim.RAW) > sim.MAX_TOKENS for n in names) > 20
    df = spark.createDataFrame([(1, n) for n in names], "comp_id BIGINT, name STRING")
    for threshold, profile in ((90, sim.RAW), (93, sim.PROCESSED)):
        pairs = similarity_pairs(df, "name", ["comp_id"], threshold, profile).collect()
        truth = _brute_force(names, threshold, profile)
        assert {(r.name_a, r.name_b) for r in pairs} == truth and len(pairs) == len(truth)
    joined = similarity_join(df, df, "name", "name", ["comp_id"], 90).collect()
    assert {(r._l, r._r) for r in joined if r._l < r._r} == _brute_force(names, 90, sim.RAW)


def test_keys_of_few_names_are_held_at_once():
    names = pd.Series(_random_names(2 * matching.NAMES_AT_ONCE + 1, 3))
    for udf in (matching._keys_udf(90, sim.RAW), matching._shared_keys_udf(90, sim.RAW)):
        parts = list(udf.func(iter([names, names[:1]])))
        assert [len(part) for part in parts] == [matching.NAMES_AT_ONCE] * 2 + [1, 1]
