"""Connected components of a graph that is held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.core import cut_lineage


def _stars(edges: DataFrame, upwards: bool) -> DataFrame:
    """Link neighbours of each node ``a`` to the smallest node around it: those above
    ``a`` when ``upwards``, else ``a`` itself and those below it. ``edges`` holds
    (a, b) with a > b. Each step joins on a node, so a node with very many neighbours
    is pre-aggregated and its rows can be split between tasks."""
    if upwards:
        around = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = around.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        out = around.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        lowest = edges.groupBy("a").agg(F.min("b").alias("m"))
        joined = edges.join(lowest, "a")
        out = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    return out.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph.

    ``edges`` has two columns of one orderable type; rows with a NULL and loops are
    ignored. Returns (node, component), one row for each node that has an edge, where
    ``component`` is the smallest node reachable. Large-star and small-star steps
    alternate until no edge changes, which takes a number of rounds in the order of
    the logarithm of the longest path; every round is written to the checkpoint
    folder, so that lineage stays short and a lost executor costs one round at most."""
    spark = edges.sparkSession
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    now = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(a.isNotNull() & b.isNotNull() & (a != b))
    now = cut_lineage(now.distinct(), spark, "edges")
    mark = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b") % 1_000_003))
    seen = now.agg(mark).first()[0]
    while seen[0]:
        now = cut_lineage(_stars(_stars(now, True), False), spark, "edges")
        before, seen = seen, now.agg(mark).first()[0]
        if before == seen:
            break
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
