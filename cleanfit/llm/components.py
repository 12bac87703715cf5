"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach, as `node` and `component`.

    `edges` has two columns of one type; nulls and loops are ignored, so an isolated
    node doesn't appear. Every pass joins each node's neighbours to the smallest among
    them, first the larger and then the smaller ones, which makes each component a star
    after a number of passes that grows with the logarithm of its size. Nodes with many
    neighbours are reduced to a minimum before the shuffle and split in the join.
    """
    left, right = edges.columns
    edges = edges.where(F.col(left) != F.col(right)).select(
        F.greatest(left, right).alias("node"), F.least(left, right).alias("component")
    )
    edges = edges.distinct().checkpoint()
    before = None
    while (now := _signature(edges)) != before:
        before = now
        both = edges.unionAll(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
        edges = _to_smallest(both, F.col("component") > F.col("node")).checkpoint()
        edges = _to_smallest(edges, F.lit(True)).checkpoint()
    return edges


def _to_smallest(edges: DataFrame, which) -> DataFrame:
    """Join each node's neighbours chosen by `which`, and the node, to the smallest one."""
    smallest = edges.groupBy("node").agg(F.min("component").alias("least"))
    smallest = smallest.withColumn("least", F.least("node", "least"))
    moved = edges.where(which).join(smallest, "node").select(F.col("component").alias("node"), F.col("least").alias("component"))
    own = smallest.select("node", F.col("least").alias("component"))
    return moved.unionAll(own).where(F.col("node") != F.col("component")).distinct()


def _signature(edges: DataFrame) -> tuple:
    """Number of edges and a sum over their hashes, which change whenever they do."""
    digest = F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count("*"), digest).first())
