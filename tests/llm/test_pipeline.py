"""The pipeline's stages on rows with missing and repeated ids, nulls and none at all."""

import numpy as np
import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, id bigint, row int"
PASSAGE = " ".join(f"passage{i}" for i in range(60))


def _table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), 1, 2) for i, t in rows], SCHEMA).repartition(3)


def _texts(found):
    return sorted((r.doc_id is None, r.doc_id or 0, r.text or "") for r in found.collect())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # made-up labelled texts: insults are toxic
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, f"words {i} {i * 7} " + ("you blorking snarf" if i % 4 == 0 else "good day")) for i in range(300)]
    _table(spark, rows).write.parquet(f"{folder}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(300)], "doc_id bigint, quality int, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")
    return folder


def test_exact_duplicates_are_decided_by_row(spark):
    odd = _table(spark, [(3, "same"), (5, "same"), (5, "only here"), (7, "twice"), (7, "twice"), (None, "no id"), (None, "no id"), (None, None), (8, "")])
    found = pipeline.drop_exact_duplicates(spark, odd, "")
    assert found.columns == odd.columns
    assert sorted(r.text or "" for r in found.collect()) == ["", "no id", "only here", "same", "twice"]
    plain = _table(spark, [(3, "same"), (5, "same"), (6, "other"), (9, None)])
    assert _texts(pipeline.drop_exact_duplicates(spark, plain, "")) == [(False, 3, "same"), (False, 6, "other"), (False, 9, "")]


def test_near_duplicates_are_decided_by_row(spark):
    words = " ".join(f"word{i}" for i in range(2000))
    found = pipeline.drop_near_duplicates(spark, _table(spark, [(3, words), (5, words.upper()), (5, "only here"), (None, words + " "), (None, "no id")]), "")
    kept = [r.text for r in found.collect()]
    assert len(kept) == 3 and {"only here", "no id"} < set(kept)


def test_repeated_passages_are_cut_by_row(spark):
    around = lambda name: " ".join(f"{name}{i}" for i in range(50))
    rows = [(1, f"{around('a')} {PASSAGE} its end"), (2, f"other {PASSAGE} {around('b')}"), (2, "short text of the same id"), (None, f"{around('c')} {PASSAGE}")]
    found = pipeline.cut_repeated_passages(spark, _table(spark, rows), "").collect()
    assert sum(PASSAGE in r.text for r in found) == 1 and "short text of the same id" in [r.text for r in found]
    assert len(found) == 4 and all(r.n_chars == len(r.text) for r in found)


def test_toxic_rows_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = pipeline.reject_toxic(spark, docs, folder)
    assert {r.doc_id for r in kept.collect()} == {i for i in range(300) if i % 4} and kept.columns == docs.columns


def test_stages_on_an_empty_table(spark, folder):
    docs = _table(spark, [(1, "a")]).limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_run_packs_what_the_stages_keep(spark, folder):
    pieces = pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in pieces} <= {i for i in range(300) if i % 4} and pieces
    for r in pieces:
        assert len(np.frombuffer(r.token_ids, "<u4")) == r.length
