"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.plan import checkpoint_dir


def _with_minimum(directed: DataFrame) -> DataFrame:
    """Each directed edge (u, v) with ``m``, the least of u and all its
    neighbours. The minimum is reduced before the shuffle and joined back, so
    that a node with very many neighbours is split like any skewed join."""
    least = directed.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return directed.join(least, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` of every node of ``edges`` (columns ``a``, ``b``;
    values of any one orderable type), where ``component`` is the least node
    that can be reached. Repeated edges are harmless; rows with a null end and links
    of a node to itself are ignored, so a node with no other link is absent.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the least node it knows. That needs
    a number of passes that grows with the logarithm of the graph, also for
    long chains. Each pass is checkpointed in the session's shared folder.
    """
    checkpoint_dir(edges.sparkSession)
    known = edges.where("a is not null and b is not null")
    # stored as u > v
    links = known.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    links = links.checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = links.union(links.select("v", "u"))
        large = _with_minimum(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        small = _with_minimum(large)
        small = small.select("v", "m").union(small.select("u", "m")).toDF("u", "v").where("u <> v").distinct()
        links = small.checkpoint()
    roots = links.select(F.col("v").alias("node")).distinct()
    return links.toDF("node", "component").union(roots.select("node", F.col("node").alias("component")))
