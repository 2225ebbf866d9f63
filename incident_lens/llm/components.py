"""Connected components of a graph of any size, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import saved


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Join the neighbours of every node to the smallest of them: the larger neighbours, or the smaller ones and itself."""
    both = edges.union(edges.select("b", "a")) if larger else edges
    centre = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    near = both.join(centre, "a")
    if larger:
        moved = near.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = near.select(F.col("b").alias("a"), F.col("low").alias("b")).union(centre.select("a", "low"))
    return moved.filter(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, of every node of ``edges`` (``a``, ``b``).

    Edges have no direction; loops and repeats do no harm.  Nodes without an
    edge to another node are absent.
    """
    edges = saved(edges.filter(F.col("a") != F.col("b"))
                  .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        found = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if found == state or not found[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        state = found
        edges = saved(_stars(_stars(edges, larger=True), larger=False), "edges")
