"""Surrogate keys and keyed upserts."""

from hypothesis import given, settings
from hypothesis import strategies as st

from touchline.operators.keys import consecutive_rank, dense_keys, extend_keys
from touchline.operators.upsert import keep_first, keep_last, upsert


def test_dense_keys_code_point_order_and_null(spark):
    df = spark.createDataFrame([(1, "b"), (1, "Z"), (1, "É"), (1, "b"), (1, None), (2, "a")],
                               "comp_id BIGINT, name STRING")
    got = {(r.comp_id, r.name): r.id for r in dense_keys(df, ["comp_id"], "name", "id").collect()}
    assert got == {(1, "Z"): 1, (1, "b"): 2, (1, "É"): 3, (1, None): 0, (2, "a"): 1}


def test_rank_does_not_depend_on_partitioning(spark):
    rows = [(g, f"n{i:04d}") for g in (1, 2, 3) for i in range(0, 300, 7)]
    df = spark.createDataFrame(rows, "g BIGINT, v STRING")
    results = []
    for parts in (1, 3, 11):
        r = consecutive_rank(df.repartition(parts), ["g"], ["v"], "k", partitions=parts)
        results.append(sorted((x.g, x.v, x.k) for x in r.collect()))
    assert results[0] == results[1] == results[2]
    for g in (1, 2, 3):
        ks = [k for gg, _, k in results[0] if gg == g]
        assert ks == list(range(1, len(ks) + 1))


def test_extend_keys_start_after_group_maximum(spark):
    old = spark.createDataFrame([(1, 5), (1, 2), (2, 9)], "comp_id BIGINT, id BIGINT")
    new = spark.createDataFrame([(1, "x", 30), (1, "y", 10), (3, "z", 1)], "comp_id BIGINT, n STRING, o BIGINT")
    got = {(r.comp_id, r.n): r.id for r in extend_keys(new, old, ["comp_id"], "id", ["o"]).collect()}
    assert got == {(1, "y"): 6, (1, "x"): 7, (3, "z"): 1}


def test_upsert_replaces_whole_row_and_keeps_other_keys(spark):
    base = spark.createDataFrame([(1, 10, "a"), (2, 20, "b"), (2, 21, "b2")], "k BIGINT, v BIGINT, s STRING")
    new = spark.createDataFrame([(2, None, "n"), (3, 30, None)], "k BIGINT, v BIGINT, s STRING")
    got = sorted(tuple(r) for r in upsert(base, new, ["k"]).collect())
    assert got == [(1, 10, "a"), (2, None, "n"), (3, 30, None)]


@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 3)), max_size=12),
       st.lists(st.tuples(st.integers(0, 5), st.integers(0, 3)), max_size=12))
@settings(max_examples=15, deadline=None)
def test_upsert_is_idempotent(spark, base_rows, new_rows):
    base = spark.createDataFrame(base_rows, "k INT, v INT")
    new = spark.createDataFrame(new_rows, "k INT, v INT")
    once = upsert(base, keep_last(new, ["k"], ["v"]), ["k"])
    twice = upsert(once, keep_last(new, ["k"], ["v"]), ["k"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    keys = {k for k, _ in base_rows} | {k for k, _ in new_rows}
    assert sorted(r.k for r in once.collect()) == sorted(keys)


def test_keep_first_and_last(spark):
    df = spark.createDataFrame([(1, 3, "c"), (1, 1, "a"), (1, 2, "b"), (None, 5, "n"), (None, 4, "m")],
                               "k BIGINT, o BIGINT, s STRING")
    assert sorted(map(tuple, keep_first(df, ["k"], ["o"]).collect()), key=str) == \
        sorted([(1, 1, "a"), (None, 4, "m")], key=str)
    assert sorted(map(tuple, keep_last(df, ["k"], ["o"]).collect()), key=str) == \
        sorted([(1, 3, "c"), (None, 5, "n")], key=str)


def test_dense_rank_by_matches_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from touchline.operators.keys import dense_rank_by

    rows = [(g, v) for g in (1, 2, None) for v in (5.0, 3.0, 5.0, None, 1.5, 3.0)]
    df = spark.createDataFrame(rows, "g BIGINT, v DOUBLE")
    got = sorted(map(tuple, dense_rank_by(df, ["g"], "v", "r").collect()), key=str)
    w = Window.partitionBy("g").orderBy(F.desc_nulls_last("v"))
    want = sorted(map(tuple, df.withColumn("r", F.dense_rank().over(w).cast("bigint")).collect()), key=str)
    assert got == want
