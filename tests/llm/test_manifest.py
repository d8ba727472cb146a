"""The dataset manifest against a plain tree of hashes."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from touchline.llm import manifest


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(nodes):
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, i in zip(proofs, at):
            first = i - i % 8
            proof.append(("".join(nodes[first:i]), "".join(nodes[i + 1:first + 8])))
        at, nodes = [i // 8 for i in at], [_hash("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


def _expected(rows):
    groups = defaultdict(list)
    for i, lang, text in rows:
        leaf = _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, lang, text)))
        groups[lang].append((i is not None, i or 0, leaf))
    trees = {g: _tree([leaf for *_, leaf in sorted(groups[g])]) for g in sorted(groups, key=lambda g: (g is not None, (g or "").encode()))}
    root, above = _tree([subroot for subroot, _ in trees.values()])
    return [
        (i if known else None, leaf, subroot, root, proof + upper)
        for (g, (subroot, proofs)), upper in zip(trees.items(), above) for (known, i, leaf), proof in zip(sorted(groups[g]), proofs)]


def _check(spark, rows):
    table = spark.createDataFrame(rows, "doc_id bigint, lang string, text string").withColumns(
        {c: F.lit(1) for c in ("id", "hash", "place", "root", "grp")}).repartition(3)
    found = manifest.manifest(table, ["doc_id", "lang", "text"])
    found = found.withColumn("folded", manifest.folded_root(F.col("leaf"), F.col("proof"))).collect()
    key = lambda r: str(r)
    assert sorted(((r.id, r.leaf, r.subroot, r.root, [tuple(p) for p in r.proof]) for r in found), key=key) == sorted(_expected(rows), key=key)
    assert all(r.folded == r.root for r in found)


def test_manifest_equals_plain_tree(spark, texts):
    rows = [(i * 977 - 40_000, "en", f"text {i}") for i in range(700)]  # several blocks of ids, three levels
    rows += [(i, ("de", None, "", "ß")[i % 4], t) for i, t in texts.items()] + [(1 << 62, "de", "far"), (-1 << 63, "de", "first"), (5, "one", None)]
    _check(spark, rows)


def test_repeated_and_missing_ids_are_leaves_of_their_own(spark):
    rows = [(i // 3, "en", f"text {i // 2}") for i in range(100)] + [(None, "en", "a"), (None, "en", "b"), (7, None, "x"), (7, None, "x")]
    _check(spark, rows)


def test_many_groups_and_none(spark, empty):
    _check(spark, [(i, f"group {i % 70}", "t") for i in range(140)])
    assert manifest.manifest(empty, ["doc_id", "text"], group_col="fingerprint").count() == 0


def test_altered_row_changes_the_folded_root(spark):
    table = spark.createDataFrame([(i, "en", "Same Text") for i in range(30)], "doc_id bigint, lang string, text string")
    kept = {"other": manifest.leaf_hash(F.col("doc_id"), F.lower("text"))}
    found = manifest.manifest(table, ["doc_id", "text"], keep=kept)
    assert found.where(manifest.folded_root(F.col("other"), F.col("proof")) == F.col("root")).count() == 0
