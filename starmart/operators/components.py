"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import reuse


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node each node can reach.

    ``edges`` has long columns ``a`` and ``b``. Returns ``node`` and ``component``
    for every node that has an edge to another and isn't the smallest of its
    component. Each round hangs the neighbours of a node on the smallest of them
    (first the larger neighbours, then the smaller ones), which ends in one star per
    component after about the logarithm of the longest path. Rounds are aggregates
    and joins over the edges; nothing is collected but their number and checksum.
    """
    edges = reuse(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = _state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        hung = (
            both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        )
        least = hung.groupBy("a").agg(F.min("b").alias("root"))
        edges = reuse(
            hung.join(least, "a").where("b <> root")
            .select(F.col("b").alias("a"), F.col("root").alias("b"))
            .unionByName(least.select("a", F.col("root").alias("b")))
            .distinct()
        )
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
