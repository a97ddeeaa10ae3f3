"""Bootstrap samples of a distributed table."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import reuse

ROWS_PER_BLOCK = 2_000
#: Samples drawn at once within a block.
_TOGETHER = 100


def block_draws(ends: np.ndarray, block: int, samples: int, seed: int) -> np.ndarray:
    """How many draws of each sample fall into ``block``.

    ``ends`` holds the running number of members before each block and, last, that of all.
    The draws of all blocks are halved again and again by binomial chance, each half by its
    own seed, so every task finds its own share and all shares add up to the whole.
    """
    low, high = 0, len(ends) - 1
    draws = np.full(samples, ends[-1])
    while high - low > 1:
        middle = (low + high) // 2
        share = (ends[middle] - ends[low]) / (ends[high] - ends[low])
        first = np.random.Generator(np.random.PCG64([seed, low, high])).binomial(draws, share)
        if block < middle:
            draws, high = first, middle
        else:
            draws, low = draws - first, middle
    return draws


def resampled_sums(
    members: DataFrame, name: str, measures: list[str], samples: int = 2_000, seed: int = 5,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Sums of whole-number ``measures`` over random samples of the rows, drawn with replacement.

    Every sample draws as many rows as there are. ``name`` must be unique and not NULL; it alone
    decides the order in which rows are drawn, so the same rows always give the same sums.
    Returns ``sample, measures...``; an empty table has no samples. Only one number for every
    ``rows_per_block`` rows passes through the driver.
    """
    members = reuse(members.select(F.col(name).alias("name"), *[F.col(m).cast("bigint").alias(m) for m in measures]))
    blocks = max(1, math.ceil(members.count() / rows_per_block))
    placed = members.withColumn("block", F.pmod(F.xxhash64("name"), F.lit(blocks)).cast("int"))
    sizes = np.zeros(blocks + 1, np.int64)
    for row in placed.groupBy("block").count().collect():
        sizes[row["block"] + 1] = row["count"]
    ends = sizes.cumsum()

    def draw(group: pa.Table) -> pa.Table:
        group = group.sort_by("name")
        block = group["block"][0].as_py()
        draws = block_draws(ends, block, samples, seed)
        values = [group[m].to_numpy().astype(np.float64) for m in measures]
        sums = np.zeros((len(measures), samples), np.int64)
        rng = np.random.Generator(np.random.PCG64([seed, block]))
        for start in range(0, samples, _TOGETHER):
            part = draws[start : start + _TOGETHER]
            picked = rng.integers(0, len(group), part.sum())
            sample = np.repeat(np.arange(len(part)), part)
            for row, value in zip(sums, values):
                row[start : start + len(part)] = np.bincount(sample, value[picked], len(part))
        return pa.table({"sample": np.arange(samples, dtype=np.int32), **dict(zip(measures, sums))})

    drawn = placed.groupBy("block").applyInArrow(draw, "sample int, " + ", ".join(f"{m} bigint" for m in measures))
    return drawn.groupBy("sample").agg(*[F.sum(m).alias(m) for m in measures])
