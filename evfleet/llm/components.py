"""Connected components of an undirected graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evfleet.llm.work import WorkTables


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang every neighbour of a vertex (only the larger, or only the smaller ones) on its least neighbour."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    seen = both if larger else both.where("b < a")
    least = seen.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = seen.join(least, "a")
    if larger:
        found = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        found = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
    return found.where("a <> b").distinct()


def components(edges: DataFrame, tables: WorkTables) -> DataFrame:
    """``a, b`` with b the least vertex of a's component, for every vertex but the least ones.

    ``edges`` has bigint columns ``a`` and ``b``. Every round keeps its edges as a
    table in the shared folder; the number of rounds grows with the logarithm of
    the longest path. Sums and minima are built before the shuffle, so a vertex
    with very many neighbours does not gather them in one task.
    """
    mark = lambda t: t.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    edges = tables.keep(edges.where("a <> b").distinct())
    state = mark(edges)
    while state[0]:
        edges = tables.keep(_stars(_stars(edges, larger=True), larger=False))
        after = mark(edges)
        if after == state:
            break
        state = after
    return edges
