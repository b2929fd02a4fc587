"""Connected components of a graph whose edges are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relevo.llm.tables import written


def _nearest(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of each ``u``; written, so that joins can split a hub's edges."""
    return written(edges.groupBy("u").agg(F.min("v").alias("m")), "nearest")


def _settled(edges: DataFrame) -> bool:
    """True if every node is the smallest of its component or has that one as its only neighbour."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or up = 1 and down = 1").count() == 0


def components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of the edges ``a``, ``b``.

    Alternates large-star and small-star steps, which move every edge towards the
    smallest node it can reach, until all components are stars.  Self-loops and edges with a
    null end are left out, and so are nodes that have only such edges.
    """
    edges = written(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges")
    while not _settled(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = written(both.join(_nearest(both), "u").where("v > u")
                        .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct(), "edges")
        near = _nearest(large)
        small = large.join(near, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = written(small.unionByName(near.withColumnRenamed("m", "v")).distinct(), "edges")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
