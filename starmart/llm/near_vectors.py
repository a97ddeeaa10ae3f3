"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Unit vectors of cosine c lie sqrt(2 - 2c) apart, so their values on a random
direction differ by a normal amount of that scale. Each vector is projected on many
directions. Vectors are ordered along some of them and cut into leaves whose windows
overlap by the width that near-duplicates need. Within a leaf every projection is sorted,
so the window around a vector is a range of ranks; the ranges that another vector falls
into are counted, and pairs that reach a count calibrated for the wanted recall are
verified by their cosine in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.components import connected_components
from starmart.session import reuse

DIRECTIONS = 24
#: Half a window, in standard deviations of a pair at the threshold.
WINDOW = 2.5
RECALL = 0.999
LEAF = 2048
TILE = 4096
SAMPLE = 20_000
_ROWS = 256
#: Pairs whose cosines are computed at once.
_PAIRS = 1 << 15


def needed_collisions(directions: int = DIRECTIONS, window: float = WINDOW, recall: float = RECALL) -> int:
    """The largest count that pairs at the threshold reach with probability ``recall``."""
    p, reach = math.erf(window / math.sqrt(2)), 0.0
    for count in range(directions, -1, -1):
        reach += math.comb(directions, count) * p**count * (1 - p) ** (directions - count)
        if reach >= recall:
            return count
    return 0


def directions(dimension: int, count: int = DIRECTIONS, seed: int = 17) -> np.ndarray:
    return np.random.Generator(np.random.PCG64([seed, dimension])).standard_normal((dimension, count))


@dataclass
class Split:
    """A cut of the vectors at ``at`` on one direction."""

    direction: int
    at: float
    low: Split | int
    high: Split | int


def fit_splits(values: np.ndarray, population: float, width: float) -> tuple[Split | int, list]:
    """Cut sampled projections into leaves of about LEAF vectors; also the bounds of each leaf."""
    bounds: list[list[tuple[int, float, float]]] = []

    def cut(rows: np.ndarray, box: dict) -> Split | int:
        if len(rows) >= 16 and len(rows) / max(len(values), 1) * population > LEAF:
            spread = values[rows].std(axis=0)
            j = int(spread.argmax())
            column = values[rows, j]
            at = float(np.median(column))
            low, high = rows[column <= at + width / 2], rows[column > at - width / 2]
            if max(len(low), len(high)) < 0.8 * len(rows):
                lo, hi = box.get(j, (-math.inf, math.inf))
                return Split(j, at, cut(low, box | {j: (lo, at)}), cut(high, box | {j: (at, hi)}))
        bounds.append([(j, lo, hi) for j, (lo, hi) in box.items()])
        return len(bounds) - 1

    return cut(np.arange(len(values)), {}), bounds


def _route(values: np.ndarray, tree: Split | int, width: float) -> Iterator[tuple[int, np.ndarray]]:
    """The rows of each leaf; rows near a cut belong to both sides."""
    todo = [(tree, np.arange(len(values)))]
    while todo:
        part, rows = todo.pop()
        if not len(rows):
            continue
        if isinstance(part, int):
            yield part, rows
        else:
            column = values[rows, part.direction]
            todo.append((part.low, rows[column <= part.at + width / 2]))
            todo.append((part.high, rows[column > part.at - width / 2]))


def _unit(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if isinstance(vectors, pa.ChunkedArray):
        vectors = pa.concat_arrays(vectors.chunks)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    matrix = flat.reshape(len(vectors), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)  # keeps very large and small ones finite
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def _windows(values: np.ndarray, width: float) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per direction, the rank of each vector, the first rank in its window, and how many the window holds."""
    kind, windows = np.uint16 if len(values) < 1 << 16 else np.uint32, []
    for column in np.ascontiguousarray(values.T):
        order = column.argsort(kind="stable")
        rank = np.empty(len(column), kind)
        rank[order] = np.arange(len(column))
        first = np.searchsorted(column[order], column - width, "left")
        last = np.searchsorted(column[order], column + width, "right")
        windows.append((rank, first.astype(kind), (last - first).astype(kind)))
    return windows


def _links_within(threshold: float, bounds: dict[int, list], width: float):
    """Function that links the vectors of one group: a leaf and label, or two tiles of one."""
    needed = needed_collisions()

    def link(group: pa.Table) -> pa.Table:
        node, copies = group["node"].to_numpy(), group["copies"].to_numpy().astype(np.float64)
        tile, x, y = group["tile"].to_numpy(), group["x"][0].as_py(), group["y"][0].as_py()
        unit = _unit(group["vector"])
        values = (unit @ directions(unit.shape[1])).astype(np.float32)
        box = bounds[unit.shape[1]][group["leaf"][0].as_py()]
        order = np.argsort(tile != x, kind="stable")
        node, copies, unit, values = node[order], copies[order], unit[order], values[order]
        split = int((tile == x).sum()) if x != y else len(node)
        links, root = np.zeros(len(node)), np.arange(len(node))
        windows = _windows(values, width)
        for start in range(0, split, _ROWS):
            rows = slice(start, min(split, start + _ROWS))
            first = split if x != y else start  # compare with the other tile, or with this row and later ones
            hits = np.zeros((rows.stop - start, len(node) - first), np.int8)
            for rank, low, size in windows:  # ranks below the window wrap round to large numbers
                hits += rank[None, first:] - low[rows, None] < size[rows, None]
            i, k = np.nonzero(hits >= needed)
            i, k = i + start, k + first
            if x == y:
                i, k = i[i < k], k[i < k]
            near = [np.einsum("ij,ij->i", unit[i[at : at + _PAIRS]], unit[k[at : at + _PAIRS]]) >= threshold
                    for at in range(0, len(i), _PAIRS)]
            near = np.concatenate([np.zeros(0, bool), *near])
            i, k = i[near], k[near]
            mine = np.ones(len(i), bool)
            for j, low, high in box:  # a pair in several leaves counts in that of its midpoint
                middle = (values[i, j].astype(np.float64) + values[k, j]) / 2
                mine &= (middle > low) & (middle <= high)
            i, k = i[mine], k[mine]
            links += np.bincount(i, copies[k], len(node)) + np.bincount(k, copies[i], len(node))
            while len(i):
                a, b = root[i], root[k]
                apart = a != b
                if not apart.any():
                    break
                i, k = i[apart], k[apart]
                np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
                while (root[root] != root).any():
                    root = root[root]
        found = links > 0
        return pa.table({"node": node[found], "links": links[found].astype(np.int64), "near": node[root[found]]})

    return link


def near_groups(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    threshold: float = 0.98,
    sample: int = SAMPLE,
) -> DataFrame:
    """Link vectors of the same label whose cosine reaches ``threshold``.

    Returns one row per input row: ``id``, ``n_links`` (other rows linked directly)
    and ``component`` (the smallest id reachable). Rows whose label or vector is null,
    whose vector is zero or empty or has null or non-finite components link with
    nothing, nor do vectors of different dimensions. Equal vectors are compared once
    and counted as often as they occur. Rows with a null id take no part in links.
    Different vectors that share an id are treated as one: their groups are joined and
    their links added up. An empty table gives an empty result.

    The leaves are fitted on at most ``sample`` vectors; all vectors are searched. A
    leaf that stays large, such as a big group of near-duplicates, is compared in
    tiles by several tasks.
    """
    width = WINDOW * math.sqrt(2 - 2 * threshold)
    usable = F.expr(
        "label is not null and vector is not null and size(vector) > 0 and exists(vector, x -> x <> 0)"
        " and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    distinct = reuse(
        rows.where("usable and id is not null").groupBy("label", "vector")
        .agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    )

    trees, bounds = {}, {}
    for dimension, population in distinct.groupBy(F.size("vector")).count().collect():
        chosen = (
            distinct.where(F.size("vector") == dimension).orderBy(F.xxhash64("node"), "node").limit(sample)
            .select("vector").toArrow()["vector"]
        )
        values = _unit(chosen) @ directions(dimension)
        trees[dimension], bounds[dimension] = fit_splits(values, population, width)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch["vector"].offsets.to_numpy())
            for dimension in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == dimension)))
                values = _unit(part["vector"]) @ directions(int(dimension))
                for leaf, members in _route(values, trees[int(dimension)], width):
                    out = part.take(pa.array(members))
                    yield pa.RecordBatch.from_arrays(
                        [*out.columns, pa.array(np.full(len(out), leaf, np.int32))], [*out.schema.names, "leaf"]
                    )

    label = dict(distinct.dtypes)["label"]
    element = distinct.schema["vector"].dataType.simpleString()
    placed = distinct.mapInArrow(place, f"label {label}, vector {element}, node long, copies long, leaf int")
    placed = placed.withColumn("dimension", F.size("vector"))
    cell = ["dimension", "leaf", "label"]
    tiles = (
        placed.groupBy(*cell).count().where("count > 1")
        .select(*cell, F.ceil(F.col("count") / TILE).cast("int").alias("tiles"))
    )
    tiled = (
        placed.join(tiles, cell)
        .withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumn("x", F.least("tile", "other")).withColumn("y", F.greatest("tile", "other"))
    )
    linked = reuse(
        tiled.select(*cell, "x", "y", "tile", "node", "copies", "vector").groupBy(*cell, "x", "y")
        .applyInArrow(_links_within(threshold, bounds, width), "node long, links long, near long")
    )
    groups = connected_components(linked.select(F.col("node").alias("a"), F.col("near").alias("b")))
    counted = linked.groupBy("node").agg(F.sum("links").alias("links"))
    resolved = (
        distinct.join(counted, "node", "left").join(groups, "node", "left")
        .select("label", "vector", F.lit(True).alias("usable"),
                (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
                F.coalesce("component", "node").alias("component"))
    )
    return rows.join(resolved, ["label", "vector", "usable"], "left").select(
        "id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component")
    )
