"""Fuzzy name matching as Spark joins.

Names are scored with the token-set score of
:mod:`touchline.functions.similarity`. Candidate pairs come from an equi-join
on blocking keys, never from a product of the inputs, and only distinct names
are scored, so the Python work grows with the number of distinct names and
their true neighbours rather than with the rows that carry them.

Names of many words, and searches for the nearest name however low its score,
use keys of what two names must have in common to reach a score: a rare word
or rare letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions import similarity as sim
from touchline.operators.plan import materialize, spread, staged

_KEYS_TYPE = T.StructType([T.StructField("index", T.ArrayType(T.StringType())),
                           T.StructField("probe", T.ArrayType(T.StringType())),
                           T.StructField("long", T.BooleanType())])
# How far the score falls from one search for the nearest name to the next.
SCORE_STEP = 20.0
# Names whose keys a Python task holds at once; one name can have thousands of keys.
NAMES_AT_ONCE = 250


def _in_parts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The names of all batches, few at a time."""
    for names in batches:
        for start in range(0, len(names), NAMES_AT_ONCE):
            yield names.iloc[start:start + NAMES_AT_ONCE]


def _keys_udf(threshold: float, profile: str):
    """Index and probe keys of each name in one Python pass."""
    @F.pandas_udf(_KEYS_TYPE)
    def keys(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for names in _in_parts(batches):
            idx = names.map(lambda n: sim.blocking_keys(n, threshold, profile, "index"))
            prb = names.map(lambda n: sim.blocking_keys(n, threshold, profile, "probe"))
            long = names.map(lambda n: sim.token_count(n, profile) > sim.MAX_TOKENS)
            yield pd.DataFrame({"index": idx, "probe": prb, "long": long})

    return keys


def _shared_keys_udf(t: float, profile: str):
    """Distinct words and letter keys of each name."""

    @F.pandas_udf("words array<string>, letters array<string>")
    def keys(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for names in _in_parts(batches):
            words = names.map(lambda n: sorted(set(sim.prepare(n, profile).split())))
            yield pd.DataFrame({"words": words, "letters": words.map(lambda w: sim.letter_keys(w, t))})

    return keys


def score_udf(profile: str):
    """Vectorised token-set score of two string columns.

    Declared as not deterministic, so that a filter on the score stays behind
    it: else Spark scores for the filter too, before repeated pairs are gone.
    """

    @F.pandas_udf(T.DoubleType())
    def score(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([sim.token_set_score(x, y, profile) for x, y in zip(a, b)], dtype="float64")

    return score.asNondeterministic()


def _with_keys(names: DataFrame, group_cols, name_col, threshold, profile) -> DataFrame:
    """Distinct names with their key arrays, computed once and reused by the
    index and probe sides."""
    udf = _keys_udf(threshold, profile)
    return materialize(names.select(*group_cols, name_col, udf(F.col(name_col)).alias("_k")), reliable=False)


def _keyed(keyed: DataFrame, group_cols, name_col, role) -> DataFrame:
    return keyed.select(*group_cols, name_col, F.explode("_k." + role).alias("_key"))


def overlapping_names(left: DataFrame, right: DataFrame, group_cols: list[str], threshold: float,
                      profile: str = sim.RAW) -> DataFrame:
    """Candidate pairs ``group_cols, _l, _r`` of the distinct names ``_n`` of two
    tables: all that can reach a threshold above 0, and some that don't.

    Either the letters of both names agree well enough, or the shared words
    make up most of one name. Then one of that name's rarest words is shared,
    of which it needs only so many that the others are too short to suffice.
    """
    t = sim.effective_threshold(threshold, profile)
    keys = _shared_keys_udf(t, profile)
    sides = [staged(spread(x.select(*group_cols, "_n")).select(*group_cols, "_n", keys("_n").alias("_k"))) for x in (left, right)]
    letters, words = ([x.select(*group_cols, "_n", F.explode(f"_k.{kind}").alias("_key")) for x in sides]
                      for kind in ("letters", "words"))
    seen = words[0].union(words[1]).groupBy(*group_cols, "_key").agg(F.count("*").alias("_seen"))
    name = Window.partitionBy(*group_cols, "_n")
    rarer = name.orderBy("_seen", "_key").rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("_key") + 1
    rare = [
        x.join(seen, [*group_cols, "_key"])
        .withColumn("_rarer", F.coalesce(F.sum(size).over(rarer), F.lit(0))).withColumn("_all", F.sum(size).over(name))
        .where(F.col("_rarer") <= F.col("_all") * (1 - t / (200.0 - t)) + 1e-6)
        .select(*group_cols, "_n", "_key")
        for x in words
    ]
    pairs = [a.withColumnRenamed("_n", "_l").join(b.withColumnRenamed("_n", "_r"), [*group_cols, "_key"])
             .select(*group_cols, "_l", "_r").distinct()
             for a, b in (letters, (rare[0], words[1]), (words[0], rare[1]))]
    return pairs[0].union(pairs[1]).union(pairs[2]).distinct()


def _long_names(keyed: DataFrame, group_cols, name_col) -> DataFrame | None:
    """Names with too many words for the usual keys, if there are any."""
    if not keyed.agg(F.max("_k.long")).first()[0]:
        return None
    return keyed.where("_k.long").select(*group_cols, F.col(name_col).alias("_n"))


def similarity_pairs(names: DataFrame, name_col: str, group_cols: list[str], threshold: float,
                     profile: str = sim.RAW) -> DataFrame:
    """All unordered pairs of distinct names in a group scoring >= threshold.

    Returns ``group_cols, name_a, name_b, score`` with ``name_a < name_b``.
    """
    distinct = names.select(*group_cols, name_col).where(F.col(name_col).isNotNull()).distinct()
    keyed = _with_keys(distinct, group_cols, name_col, threshold, profile)
    index = _keyed(keyed, group_cols, name_col, "index")
    probe = _keyed(keyed, group_cols, name_col, "probe")
    idx = index.select(*group_cols, "_key", F.col(name_col).alias("_x"))
    prb = probe.select(*group_cols, "_key", F.col(name_col).alias("_y"))
    pairs = idx.join(prb, [*group_cols, "_key"]).select(*group_cols, "_x", "_y")
    long = _long_names(keyed, group_cols, name_col)
    if long:
        every = distinct.select(*group_cols, F.col(name_col).alias("_n"))
        pairs = pairs.union(overlapping_names(long, every, group_cols, threshold, profile))
    cand = (
        pairs.where(F.col("_x") != F.col("_y"))
        .select(*group_cols,
                F.least("_x", "_y").alias("name_a"),
                F.greatest("_x", "_y").alias("name_b"))
        .distinct()
    )
    scored = spread(cand).withColumn("score", score_udf(profile)("name_a", "name_b"))
    return scored.where(F.col("score") >= F.lit(float(threshold)))


def similarity_join(left: DataFrame, right: DataFrame, left_name: str, right_name: str,
                    group_cols: list[str], threshold: float, profile: str = sim.RAW) -> DataFrame:
    """Pairs (left name, right name) of the same group scoring >= threshold.

    Both inputs are reduced to distinct names first. Returns
    ``group_cols, left_name, right_name, score`` (as ``_l`` and ``_r``).
    """
    lnames = left.select(*group_cols, F.col(left_name).alias("_n")).where("_n IS NOT NULL").distinct()
    rnames = right.select(*group_cols, F.col(right_name).alias("_n")).where("_n IS NOT NULL").distinct()
    lk = _with_keys(lnames, group_cols, "_n", threshold, profile)
    rk = _with_keys(rnames, group_cols, "_n", threshold, profile)
    parts = []
    for a, b in ((lk, rk), (rk, lk)):
        ia = _keyed(a, group_cols, "_n", "index")
        pb = _keyed(b, group_cols, "_n", "probe")
        j = ia.withColumnRenamed("_n", "_a").join(pb.withColumnRenamed("_n", "_b"), [*group_cols, "_key"])
        if a is lk:
            parts.append(j.select(*group_cols, F.col("_a").alias("_l"), F.col("_b").alias("_r")))
        else:
            parts.append(j.select(*group_cols, F.col("_b").alias("_l"), F.col("_a").alias("_r")))
    cand = parts[0].unionByName(parts[1])
    for keyed, pair in ((lk, lambda long: (long, rnames)), (rk, lambda long: (lnames, long))):
        long = _long_names(keyed, group_cols, "_n")
        if long:
            cand = cand.unionByName(overlapping_names(*pair(long), group_cols, threshold, profile))
    scored = spread(cand.distinct()).withColumn("score", score_udf(profile)("_l", "_r"))
    return scored.where(F.col("score") >= F.lit(float(threshold)))


def best_match(queries: DataFrame, query_name: str, dim: DataFrame, dim_name: str, dim_id: str,
               group_cols: list[str], threshold: float, profile: str = sim.RAW,
               keep_below: bool = False) -> DataFrame:
    """Best dimension candidate per distinct query name.

    Returns ``group_cols, query_name, _match_id, _match_name, _score``: the
    highest score, then the smallest id. With ``keep_below`` the best candidate
    is reported even under the threshold. Names without one at the threshold
    are searched again at lower and lower scores; all candidates that reach a
    score are found before those below it, so the first ones found hold the
    best. A name that has nothing in common with its group scores 0 with all
    of it and gets the smallest id.
    """
    q = queries.select(*group_cols, F.col(query_name).alias("_q")).where("_q IS NOT NULL").distinct()
    d = dim.select(*group_cols, F.col(dim_name).alias("_d"), F.col(dim_id).alias("_id")).where("_d IS NOT NULL")

    def best_of(pairs: DataFrame) -> DataFrame:
        # several ids can carry one name: each (name, id) pair scores the same
        return pairs.join(d.withColumnRenamed("_d", "_r"), [*group_cols, "_r"]).groupBy(
            *group_cols, F.col("_l").alias("_q")).agg(
            F.min(F.struct(F.negative("score").alias("ns"), "_id", F.col("_r").alias("_d"))).alias("_b"))

    best = best_of(similarity_join(q, d, "_q", "_d", group_cols, threshold, profile))
    if keep_below:
        best = staged(best)
        names = d.select(*group_cols, F.col("_d").alias("_n")).distinct()
        level, lowest = float(threshold), 1.0 if profile == sim.PROCESSED else 1e-6
        rest = staged(q.join(best, [*group_cols, "_q"], "left_anti"))
        while level > lowest and not rest.isEmpty():
            level = max(level - SCORE_STEP, lowest)
            near = overlapping_names(rest.withColumnRenamed("_q", "_n"), names, group_cols, level, profile)
            scored = spread(near).withColumn("score", score_udf(profile)("_l", "_r")).where(F.col("score") >= level)
            found = staged(best_of(scored))
            best = best.unionByName(found)
            rest = staged(rest.join(found, [*group_cols, "_q"], "left_anti"))
        first = d.groupBy(*group_cols).agg(F.min(F.struct(F.lit(0.0).alias("ns"), "_id", "_d")).alias("_b"))
        best = best.unionByName(rest.join(first, list(group_cols)))
    return best.select(
        *group_cols,
        F.col("_q").alias(query_name),
        F.col("_b._id").alias("_match_id"),
        F.col("_b._d").alias("_match_name"),
        F.negative(F.col("_b.ns")).alias("_score"),
    )


def canonicalize(names: DataFrame, name_col: str, ord_col: str, group_cols: list[str],
                 threshold: float = 93, profile: str = sim.PROCESSED) -> DataFrame:
    """One-hop canonical spelling: the latest later name scoring >= threshold.

    ``names`` holds one row per distinct name with its first-appearance order.
    Returns ``group_cols, name_col, ord_col, canonical``.
    """
    pairs = similarity_pairs(names, name_col, group_cols, threshold, profile)
    both = pairs.select(*group_cols, F.col("name_a").alias("_x"), F.col("name_b").alias("_y")).unionByName(
        pairs.select(*group_cols, F.col("name_b").alias("_x"), F.col("name_a").alias("_y")))
    o = names.select(*group_cols, F.col(name_col), F.col(ord_col))
    ox = o.select(*group_cols, F.col(name_col).alias("_x"), F.col(ord_col).alias("_ox"))
    oy = o.select(*group_cols, F.col(name_col).alias("_y"), F.col(ord_col).alias("_oy"))
    later = (
        both.join(ox, [*group_cols, "_x"]).join(oy, [*group_cols, "_y"])
        .where(F.col("_oy") > F.col("_ox"))
        .groupBy(*group_cols, "_x")
        .agg(F.max_by("_y", "_oy").alias("_canon"))
    )
    return (
        o.join(later.withColumnRenamed("_x", name_col), [*group_cols, name_col], "left")
        .select(*group_cols, F.col(name_col), F.col(ord_col),
                F.coalesce("_canon", F.col(name_col)).alias("canonical"))
    )

