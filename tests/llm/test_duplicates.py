"""Exact duplicates, near duplicates, repeated passages and components against plain loops."""

import hashlib
import random
import re
from itertools import combinations

import pytest

from touchline.llm import exact_dedup, passages, simhash
from touchline.llm.components import connected_components


def components(nodes, links):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(group[a], group[b])
            changed |= group[a] != least or group[b] != least
            group[a] = group[b] = least
    return group


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(5, 5), (None, 3), (7, 6)]
    found = dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    clean = [x for x in links if None not in x]
    assert found == components({n for x in clean for n in x}, clean)


@pytest.mark.parametrize("limit", [64 << 20, 2_000])
def test_exact_duplicates(docs, texts, limit, monkeypatch):
    monkeypatch.setattr(exact_dedup.text_owners, "__defaults__", (limit,))
    clean = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in texts.items()}
    rows = exact_dedup.duplicates(docs).collect()
    assert len(rows) == docs.count()
    first = next(iter(texts))
    for r in rows:
        same = [i for i in texts if clean[i] == clean[r.id]]
        assert (r.keep_id, r.kept) == (min(same), r.id == min(same))
        assert r.group_size == len(same) + (first in same)
        assert r.sha256 == hashlib.sha256(clean[r.id].encode()).hexdigest()


def test_trie_splits_and_merges():
    trie = exact_dedup.Trie()
    keys = [b"", b"a", b"ab", b"abc", b"abd", b"b", b"abcde" * 50, b"abcde" * 49 + b"x"]
    for owner, key in enumerate(keys + keys[::-1]):
        trie.add(key, owner, 1)
    assert sorted(trie.take()) == sorted((k, i, 2) for i, k in enumerate(keys))
    assert list(trie.take()) == []


@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_fingerprint_links(spark, max_bits):
    base = [0, 0x0123456789ABCDEF, (1 << 64) - 1, 0x5555555555555555]
    values = {b ^ (1 << i) ^ (1 << j) for b in base for i in (0, 7, 63) for j in (0, 9, 63)} | {base[1] ^ 0b1111}
    signed = {v - (v >> 63 << 64): v for v in values}
    found = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fp bigint"), max_bits).collect()
    near = [(a, b) for a, b in combinations(signed, 2) if (signed[a] ^ signed[b]).bit_count() <= max_bits]
    assert components(signed, [tuple(r) for r in found]) == components(signed, near)


def test_near_duplicates_keep_every_row(docs, texts):
    rows = {r.id: r for r in simhash.near_duplicates(docs).collect()}
    assert rows.keys() == texts.keys()
    assert rows[1].fingerprint == rows[2].fingerprint == rows[3].fingerprint == 0
    prints = {i: r.fingerprint % (1 << 64) for i, r in rows.items()}
    near = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    assert {i: r.component_id for i, r in rows.items()} == components(prints, near)


def test_repeated_passages(docs, texts):
    found = {}
    for r in passages.repeated_passages(docs).collect():
        found.setdefault(r.id, []).append(r)
    sizes = {i: len(texts[i].split()) for i in (70, 71, 72)}
    assert found[81][0].keep_id == 80 and 40 <= sum(r.words for r in found[81]) <= 62
    for i, keep in ((72, 11),):
        if sizes[i] >= 60:
            assert found[i][0].keep_id == keep
    assert not set(found) & {1, 2, 3, 4, 5, 6, 80, 90, 91, *range(10, 60)}
    shorter = passages.without_passages(docs, passages.repeated_passages(docs))
    left = {r.doc_id: r.text for r in shorter.collect()}
    assert shorter.columns == docs.columns and left[80] == texts[80] and left[2] is None
    assert len(left[81].split()) < len(texts[81].split()) - 39


def test_cutting_shuffles_and_cuts_texts_once(spark):
    docs = spark.createDataFrame([(1, "a b c", 7), (2, "a b", 8), (3, " ", 9), (None, "n", 1)], "doc_id long, text string, left int")
    spans = spark.createDataFrame([(1, 9, 1, 1), (2, 9, 0, 2)], "id long, keep_id long, start int, words int")
    shorter = passages.without_passages(docs, spans)
    assert sorted(shorter.collect(), key=str) == [(1, "a c", 7), (3, " ", 9), (None, "n", 1)]
    plan = shorter._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1 and plan.count("ArrowEvalPython") == 1


def test_passages_inside_other_text_are_found_whole(spark):
    prose = lambda name, n: " ".join(f"{name}{i}" for i in range(n))  # made-up words
    rows, spans = [], {}
    for i, n in enumerate((50, 77, 150, 250)):
        rows += [(i, f"{prose(f'a{i}x', 33)} {prose(f'p{i}x', n)} {prose(f'b{i}x', 40)}"),
                 (10 + i, f"{prose(f'c{i}x', 61)}\n{prose(f'p{i}x', n)} {prose(f'd{i}x', 9)}")]
        spans[10 + i] = (i, 61, n)
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.id: (r.keep_id, r.start, r.words) for r in found} == spans and len(found) == 4


def test_copied_words_equal_a_search_of_all_windows(spark):
    """Made-up documents put together from pieces of each other, edits included."""
    rng, texts = random.Random(8), {}
    for i in range(60):
        words = [f"w{i}x{n}" for n in range(rng.randint(20, 120))]
        for _ in range(rng.randint(0, 3)):
            other = texts.get(rng.randrange(60), [])
            begin = rng.randrange(len(other) + 1)
            piece = other[begin:begin + rng.randint(50, 200)]
            if len(piece) > 80 and rng.random() < 0.3:
                piece[60] = f"edit{i}"
            at = rng.randrange(len(words))
            words = words[:at] + piece + words[at:]
        texts[i] = words
    owner, copied = {}, {}
    for i, words in sorted(texts.items()):
        for n in range(len(words) - 24):
            if owner.setdefault(tuple(words[n:n + 25]), i) < i:
                copied.setdefault(i, set()).update(range(n, n + 25))
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()], "doc_id bigint, text string")
    found = {}
    for r in passages.repeated_passages(table, similarity=1.0).collect():
        found.setdefault(r.id, set()).update(range(r.start, r.start + r.words))
    assert all(found.get(i, set()) <= words for i, words in copied.items()) and found.keys() <= copied.keys()
    # a run of fewer than 50 copied words need not be found
    for i, words in copied.items():
        missed = sorted(words - found.get(i, set()))
        runs = [n for n in missed if n - 1 not in missed]
        assert all(len([m for m in missed if n <= m < n + 50 and all(k in missed for k in range(n, m))]) < 50 for n in runs)


def test_edited_paragraphs_are_found(spark):
    # made-up paragraphs of which every twentieth word or so was changed
    rng = random.Random(3)
    rows = []
    for i in range(12):
        line = [f"p{i}x{n}" for n in range(200)]
        edited = [f"new{i}" if n in (40, 150) else w for n, w in enumerate(line)]
        rows += [(i, f"own{i} start\n{' '.join(line)}"), (100 + i, f"{' '.join(edited)}\nother{i} end {rng.random()}")]
    found = {r.id: r for r in passages.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert {i: (r.keep_id, r.start, r.words) for i, r in found.items()} == {100 + i: (i, 0, 200) for i in range(12)}


def test_spanning_links_connect_what_pairs_connect():
    import numpy as np

    rng = np.random.default_rng(0)
    sets = [np.unique(np.concatenate((rng.permutation(40)[:38] + 100 * (i % 3), [1000 + i]))).astype(np.uint32) for i in range(30)]
    share = lambda a, b: len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    near = [(i, j) for i, j in combinations(range(30), 2) if share(sets[i], sets[j]) >= 0.8]
    found = passages.spanning_links(sets, 0.8)
    assert components(range(30), found) == components(range(30), near) and len(found) < 30
    assert all(share(sets[a], sets[b]) >= 0.8 for a, b in found)


def test_spanning_links_find_a_link_between_late_groups():
    import numpy as np

    # in this order only 0~1, 1~3, 2~3 and 2~4 are similar
    links = [(0, 1), (1, 3), (2, 3), (2, 4)]
    sets = [np.array(s, np.uint32) for s in ([1, 2, 3], [2, 3, 4, 5], [6, 7, 8, 9], [4, 5, 6, 7], [8, 9, 10])]
    share = lambda a, b: len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    assert [x for x in combinations(range(5), 2) if share(sets[x[0]], sets[x[1]]) >= 0.3] == links
    assert len(passages.spanning_links(sets, 0.3)) == 4


def test_cut():
    assert passages.cut(b" a b  c d ", [(1, 2)]) == b" a d "
    assert passages.cut(b"a b", [(0, 2)]) == b""


def test_empty_table(empty):
    assert exact_dedup.duplicates(empty).count() == simhash.near_duplicates(empty).count() == 0
    assert passages.repeated_passages(empty).count() == 0
