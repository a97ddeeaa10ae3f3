"""Exact nearest neighbours within groups, through cells of several sizes.

Every point lies in one cell of each size. A point looks for neighbours at the finest size
at which its own cell holds enough members: those give a distance that no neighbour
exceeds, and only cells within that distance are searched. A cell that is the finest such
one for some points has few points in it, however unevenly the points are spread, so the
work grows with the number of points and not with its square.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import reuse

CELL_SIZES = 16


def _cell(value: Column, level: Column, extent: float) -> Column:
    return F.floor(value * F.pow(F.lit(2.0), level) / F.lit(extent))


def nearest_in_group(
    df: DataFrame, group: str, name: str, coords: Sequence[str], extent: float, k: int
) -> DataFrame:
    """The ``k`` nearest other members of each member's group, by Euclidean distance, then by name.

    ``df`` has one row per ``group`` and ``name``; ``coords`` lie in [0, ``extent``). Returns
    ``group, name, peer, distance, peer_rank``; members of a small group have fewer peers.

    Members at the same point share their search. Since names decide between them, only the
    first ``k + 1`` of a point can be anybody's peers, so a point with very many is no burden.
    """
    point = [group, *coords]
    first = F.row_number().over(Window.partitionBy(*point).orderBy(name))
    points = reuse(
        df.select(*point, name, first.alias("_n")).where(F.col("_n") <= k + 1)
        .groupBy(*point).agg(F.array_sort(F.collect_list(name)).alias("names"))
        .withColumn("point", F.struct(*coords))
    )
    cell = [_cell(F.col(c), F.col("level"), extent).alias(f"cell{i}") for i, c in enumerate(coords)]
    cells = [group, "level", *[f"cell{i}" for i in range(len(coords))]]
    index = points.select("*", F.explode(F.sequence(F.lit(0), F.lit(CELL_SIZES))).alias("level")).select(
        group, "point", "names", "level", *cell
    )
    # Level 0 is the whole group, for groups with too few members to fill any cell.
    full = index.groupBy(*cells).agg(F.sum(F.size("names")).alias("members")).where((F.col("members") > k) | (F.col("level") == 0))
    own = reuse(
        index.join(full.select(*cells), cells)
        .groupBy(group, "point").agg(F.max("level").alias("level"))
    )

    def distance(a: str, b: str) -> Column:
        return F.sqrt(reduce(Column.__add__, [F.pow(F.col(f"{a}.{c}") - F.col(f"{b}.{c}"), 2) for c in coords]))

    def closest(pairs: DataFrame) -> DataFrame:
        """The first k + 1 members around each point, those at the point itself included."""
        order = Window.partitionBy(group, "point").orderBy("distance", "peer")
        members = pairs.select(group, "point", "distance", F.explode("peers").alias("peer"))
        return members.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= k + 1)

    there = index.select(*cells, F.col("point").alias("other"), F.col("names").alias("peers"))
    at_home = [_cell(F.col(f"point.{c}"), F.col("level"), extent).alias(f"cell{i}") for i, c in enumerate(coords)]
    near = own.select("point", group, "level", *at_home).join(there, cells).withColumn("distance", distance("point", "other"))
    # Where the whole group has too few members, all of it is searched.
    reach = closest(near).groupBy(group, "point").agg(F.max("distance").alias("reach"), F.max("_n").alias("found"))
    searched = own.join(reach, [group, "point"]).withColumn("reach", F.col("reach") * (1 + 1e-9) + 1e-9)
    for i, c in enumerate(coords):
        low, high = (_cell(F.col(f"point.{c}") + side * F.col("reach"), F.col("level"), extent) for side in (-1, 1))
        searched = searched.withColumn(f"cell{i}", F.explode(F.sequence(low, high)))
    found = closest(searched.join(there, cells).withColumn("distance", distance("point", "other")))

    around = found.groupBy(group, "point").agg(F.array_sort(F.collect_list(F.struct("distance", "peer"))).alias("around"))
    others = F.slice(F.filter("around", lambda p: p["peer"] != F.col(name)), 1, k)
    return (
        df.select(group, name, F.struct(*coords).alias("point")).join(around, [group, "point"])
        .select(group, name, F.posexplode(others).alias("_i", "_p"))
        .select(group, name, F.col("_p.peer").alias("peer"), F.col("_p.distance").alias("distance"),
                (F.col("_i") + 1).cast("int").alias("peer_rank"))
    )
