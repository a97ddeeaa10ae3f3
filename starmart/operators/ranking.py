"""Order statistics without a global sort or a single-partition window.

A plain ``ntile`` or running sum over ``ORDER BY`` with no partition moves every
row to one task. These operators get the same exact answers in three
distributed steps:

1. aggregate to distinct values (ties collapse, with map-side combine);
2. cut the value range into about ``buckets`` ranges at approximate quantiles
   (a bounded list of numbers) and total each range: at most ``buckets`` rows
   per group, small enough for an ordered window;
3. finish inside each (group, range) with an ordinary partitioned window.

The quantile cuts only balance work; results are exact whatever the cuts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import reuse

LEAST_BUCKETS = 64
ROWS_PER_BUCKET = 1_000_000
#: So many whole rows a task sorts or groups in little memory.
ROWS_PER_PART = 250_000


def bucket_count(rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """How many ranges to cut ``rows`` into, so that each fits one task at any size."""
    return max(LEAST_BUCKETS, math.ceil(rows / rows_per_bucket))


def join_on(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on same-named columns where NULL matches NULL; keeps one copy of each key."""
    if not cols:
        raise ValueError("join_on needs at least one column")
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in cols])


def quantile_cuts(df: DataFrame, value: str, buckets: int) -> list:
    """Up to ``buckets - 1`` distinct approximate quantiles of ``value`` (one aggregate)."""
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.percentile_approx(F.col(value), probs, max(10_000, 10 * buckets)).alias("q")).first()
    cuts = row["q"] or []
    return sorted(set(c for c in cuts if c is not None))


def bucket_of(value: Column, cuts: list) -> Column:
    """Index of the range holding ``value``: the number of cuts strictly below it.

    The sorted cuts are searched in two steps, first for the block, then within it,
    so many cuts cost each row little.
    """
    if not cuts:
        return F.lit(0)
    below = lambda array: F.size(F.filter(array, lambda c: c < value))
    step = math.isqrt(len(cuts))
    blocks = [F.array(*map(F.lit, cuts[i : i + step])) for i in range(0, len(cuts), step)]
    if len(blocks) == 1:
        return below(blocks[0])
    block = below(F.array(*map(F.lit, cuts[step - 1 : (len(blocks) - 1) * step : step])))
    return block * step + below(F.array(*blocks)[block])


def value_prefix(
    df: DataFrame,
    value: str,
    groups: Sequence[str] = (),
    weight: str | None = None,
    descending: bool = True,
    buckets: int | None = None,
) -> DataFrame:
    """Per distinct (groups, value): how many rows, and how many come before it.

    Returns ``groups..., value, cnt, before`` and, when ``weight`` is given,
    ``wsum`` (sum of ``weight`` at this value) and ``wbefore`` (sum of ``weight``
    over the rows ahead). "Ahead" means a strictly larger value when
    ``descending``, else strictly smaller. Rows with a NULL value are ignored.
    The number of ranges follows from that of distinct values unless given.
    """
    groups = list(groups)
    aggs = [F.count(F.lit(1)).alias("cnt")]
    if weight:
        aggs.append(F.sum(F.col(weight)).alias("wsum"))
    # Distinct values are far fewer than rows; keep them so the cut job and the
    # main plan do not both recompute the input.
    distinct = reuse(df.filter(F.col(value).isNotNull()).groupBy(*groups, value).agg(*aggs))

    cuts = quantile_cuts(distinct, value, buckets or bucket_count(distinct.count()))
    with_bucket = distinct.withColumn("_bucket", bucket_of(F.col(value), cuts))

    measures = ["cnt"] + (["wsum"] if weight else [])
    totals = with_bucket.groupBy(*groups, "_bucket").agg(*[F.sum(m).alias(f"_b_{m}") for m in measures])
    bucket_order = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    ahead_buckets = Window.partitionBy(*groups).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups, "_bucket",
        *[F.coalesce(F.sum(f"_b_{m}").over(ahead_buckets), F.lit(0)).alias(f"_o_{m}") for m in measures],
    )

    value_order = F.col(value).desc() if descending else F.col(value).asc()
    ahead_values = Window.partitionBy(*groups, "_bucket").orderBy(value_order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    within = with_bucket.select(
        "*", *[F.coalesce(F.sum(m).over(ahead_values), F.lit(0)).alias(f"_w_{m}") for m in measures]
    )
    joined = join_on(within, offsets, [*groups, "_bucket"])
    out = [*groups, value, "cnt", (F.col("_o_cnt") + F.col("_w_cnt")).cast("bigint").alias("before")]
    if weight:
        out += ["wsum", (F.col("_o_wsum") + F.col("_w_wsum")).alias("wbefore")]
    return joined.select(*out)


def _tile_of(pos: Column, n_rows: int, n_tiles: int) -> Column:
    """1-based tile of 0-based position ``pos`` when ``n_rows`` are cut into ``n_tiles``
    consecutive tiles whose sizes differ by at most one, larger tiles first."""
    size, extra = divmod(n_rows, n_tiles)
    big = extra * (size + 1)
    first_part = (pos / F.lit(size + 1)).cast("bigint") + 1
    if size == 0:
        return first_part
    second_part = F.lit(extra) + ((pos - F.lit(big)) / F.lit(size)).cast("bigint") + 1
    return F.when(pos < F.lit(big), first_part).otherwise(second_part)


def _tile_start(tile: Column, n_rows: int, n_tiles: int) -> Column:
    size, extra = divmod(n_rows, n_tiles)
    return (tile - 1) * F.lit(size) + F.least(tile - 1, F.lit(extra))


def ntile_summary(
    df: DataFrame, value: str, n_tiles: int = 10, descending: bool = True, buckets: int | None = None
) -> DataFrame:
    """Exact ``NTILE(n_tiles) OVER (ORDER BY value)`` summarised per tile.

    Returns one row per non-empty tile: ``tile``, ``row_count``, ``min_value``,
    ``max_value``, ``total``. Rows tied on ``value`` may straddle a tile edge;
    since they are equal, the split does not change any of these figures.
    """
    prefix = value_prefix(df, value, descending=descending, buckets=buckets)
    n_rows = max(prefix.agg(F.sum("cnt")).first()[0] or 0, 1)
    first = F.col("before")
    last = F.col("before") + F.col("cnt") - 1
    spans = prefix.withColumn(
        "tile", F.explode(F.sequence(_tile_of(first, n_rows, n_tiles), _tile_of(last, n_rows, n_tiles)))
    )
    start = _tile_start(F.col("tile"), n_rows, n_tiles)
    end = _tile_start(F.col("tile") + 1, n_rows, n_tiles) - 1
    overlap = F.least(last, end) - F.greatest(first, start) + 1
    spans = spans.withColumn("overlap", overlap)
    result = spans.groupBy("tile").agg(
        F.sum("overlap").cast("bigint").alias("row_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.sum(F.col("overlap") * F.col(value)).alias("total"),
    )
    return result.withColumn("tile", F.col("tile").cast("int"))


def prior_max(
    df: DataFrame, order: str, value: str, out: str = "prior_max", rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Add ``out`` = max of ``value`` over rows with a strictly smaller ``order``.

    ``order`` must be unique per row and not NULL; ``out`` is NULL for the first row.
    Rows are cut at quantiles of ``order`` into ranges of about ``rows_per_bucket``
    rows at most, wherever the values lie, and only one row per range is broadcast.
    """
    rows = reuse(df)  # read for the cuts, for the maxima of the ranges and for the result
    cuts = quantile_cuts(rows, order, bucket_count(rows.count(), rows_per_bucket))
    if not cuts:
        return rows.withColumn(out, F.lit(None).cast(dict(df.dtypes)[value]))
    with_bucket = rows.withColumn("_bucket", bucket_of(F.col(order), cuts))
    bucket_max = with_bucket.groupBy("_bucket").agg(F.max(value).alias("_bmax"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_max.select("_bucket", F.max("_bmax").over(earlier).alias("_before"))
    within = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        with_bucket.withColumn("_within", F.max(value).over(within))
        .join(F.broadcast(offsets), "_bucket", "inner")
        .withColumn(out, F.greatest("_within", "_before"))
        .drop("_bucket", "_within", "_before")
    )


def global_bounds(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple]:
    """Min and max of each column over all rows, from one aggregate (2 values per column)."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"min_{c}"], row[f"max_{c}"]) for c in cols}


def minmax_scaled(c: str, bounds: tuple, scale: float = 100.0) -> Column:
    """``scale * (c - min) / (max - min)`` with literal bounds; NULL when max = min or unknown."""
    lo, hi = bounds
    if lo is None or hi is None or hi == lo:
        return F.lit(None).cast("double")
    return F.lit(scale) * (F.col(c).cast("double") - F.lit(float(lo))) / F.lit(float(hi) - float(lo))


def rank_desc_in_group(df: DataFrame, value: str, groups: Sequence[str], out: str = "rank") -> DataFrame:
    """Competition rank (1 + count of strictly larger values in the group) for every row.

    Built on :func:`value_prefix`, so a group holding most rows is still split
    across tasks.
    """
    prefix = value_prefix(df, value, groups=groups, descending=True)
    ranks = prefix.select(*groups, value, (F.col("before") + 1).cast("int").alias(out))
    return join_on(df, ranks, [*groups, value])
