"""The trie of conversation beginnings against a plain one."""

import hashlib
import random
from collections import defaultdict

import numpy as np

from touchline.llm import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, id bigint, depth bigint, a string, owner int"


def _expected(rows, more=()):
    turns = defaultdict(list, {c: [] for c in more})
    for c, turn, role, text, *_ in rows:
        if c is not None:
            turns[c].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [t[2:] for t in sorted(found)] for c, found in turns.items()}
    members, children = defaultdict(list), defaultdict(set)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[tuple(path[:d])].append(c)
            if d:
                children[tuple(path[:d - 1])].add(tuple(path[:d]))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[n] for n in children[node]) or 1
        saved[node] = sum(saved[n] for n in children[node]) + (len(node[-1][1].encode()) * (len(members[node]) - 1) if node else 0)
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if len(paths[c]) == len(node))
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n],
                   hashlib.sha256(ends(n).encode()).hexdigest()) for n, m in members.items())


def _found(*tables):
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return sorted(tuple(-1 if v is None else v for v in r) for r in prefix_trie.prefix_trie(*tables).select(*columns).collect())


def _made_up_turns():
    """Made-up chat turns: shared beginnings, copies, one very long conversation and its copy."""
    rng, rows = random.Random(5), []
    for c in range(300):
        path = [rng.choice(["hi", "hello ß", ""]), *(rng.choice("abc") for _ in range(rng.randint(0, 4)))]
        rows += [(c, t, "user" if t % 2 else "assistant", text) for t, text in enumerate(path)]
    for c in (1000, 1001):
        rows += [(c, t, "user", f"turn {t % 40}") for t in range(1500)]
    rows += [(1002, t, "user", f"turn {t % 40}") for t in range(700)]
    rows += [(2000, None, None, None), (2000, None, None, None), (2000, 3, "user", "x"), (2001, None, None, ""), (None, 1, "user", "hi")]
    return [(*r, 1, 2, "a", 3) for r in rows]


def test_trie_equals_plain_one(spark):
    rows = _made_up_turns()
    table = spark.createDataFrame(rows, SCHEMA).repartition(6)
    assert _found(table) == _expected(rows)
    ids = spark.createDataFrame([(5,), (-3,), (9999,), (None,)], "conv_id bigint")
    assert _found(table, ids) == _expected(rows, [-3, 9999])


def test_trie_of_one_or_no_conversation(spark):
    one = [(4, 1, "user", "hi", 1, 2, "a", 3)]
    table = spark.createDataFrame(one, SCHEMA)
    assert _found(table) == _expected(one)
    assert _found(table.limit(0)) == []
    assert _found(table.limit(0), table.select("conv_id")) == _expected([], [4])


def test_turns_are_numbered_across_partitions(spark):
    rows = _made_up_turns()
    found = prefix_trie.numbered_turns(spark.createDataFrame(rows, SCHEMA), keep=("text",)).where("id in (1000, 1001)").collect()
    for c in (1000, 1001):
        path = sorted((r for r in found if r.id == c), key=lambda r: r.depth)
        assert [(r.depth, r.text, r.last) for r in path] == [(t + 1, f"turn {t % 40}", t == 1499) for t in range(1500)]
        assert all(b.before == a.before + a.bytes for a, b in zip(path, path[1:]))
    digests = defaultdict(set)
    for r in found:
        digests[r.a, r.b].add(r.depth)
    assert len(digests) == 1500 and all(len(d) == 1 for d in digests.values())


def test_sketch_never_takes_a_shared_beginning_for_a_single_one(spark):
    rng = np.random.default_rng(2)
    values = rng.integers(-1 << 62, 1 << 62, (5000, 2)).tolist()
    table = spark.createDataFrame(values + values[:1000], "a bigint, b bigint").repartition(7)
    sketch = prefix_trie.sketch_of(table, 6000)
    a, b = np.array(values).view(np.uint64).T
    single = sketch.single(a, b)
    assert not single[:1000].any() and single[1000:].mean() > 0.95
