"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tablecare.sources.parquet import keep


def _least(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b) with ``low``, the least of ``a`` and all its neighbours."""
    least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return edges.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (a, b), the component being its
    least node.

    Two steps alternate until nothing changes: every node hands its larger neighbours,
    then its smaller ones, to the least node it knows.  Neighbourhoods are only joined and
    aggregated, never gathered, so a node with very many neighbours is no burden."""
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = keep(edges, "edges")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _least(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        least = _least(large.where("a <> b"))
        small = least.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(least.select("a", F.col("low").alias("b")))
        # What tells two rounds apart is added up while the edges are written.
        seen = Observation()
        total = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        edges = keep(small.where("a <> b").distinct().observe(seen, F.count(F.lit(1)).alias("n"), total.alias("total")), "component-edges")
        if seen.get == state:
            break
        state = seen.get
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
