"""Choosing one record per key, and pivoting long measurements to wide rows.

Both are single aggregates with map-side partial aggregation, so a key
that holds a large share of the rows is reduced on every map task before the
shuffle and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def best_per_key(df: DataFrame, keys: Sequence[str], preference: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the row whose ``preference`` tuple is smallest.

    ``preference`` must be non-NULL expressions that order every row of a key
    totally (end it with a unique column) so the choice is deterministic.
    """
    cols = [c for c in df.columns]
    best = F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*preference)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*[F.col(f"_best.{c}").alias(c) for c in cols])


def pivot_first(
    df: DataFrame,
    index: str,
    column: str,
    value: str,
    order: str,
    values: Sequence,
    names: Sequence[str],
) -> DataFrame:
    """Long to wide: one row per ``index``, one output column per pivot value.

    Each cell holds ``value`` of the row with the smallest ``order`` among the
    rows of that index and pivot value whose ``value`` is not NULL; NULL when
    there are none. All listed columns are always present. The pivot is one
    aggregate (``min_by`` with a per-column ordering that is NULL outside the
    column), not a distinct-values discovery job plus a pivot.
    """
    present = df.filter(F.col(value).isNotNull())
    aggs = [
        F.min_by(F.col(value), F.when(F.col(column) == F.lit(v), F.col(order))).alias(n)
        for v, n in zip(values, names)
    ]
    return present.groupBy(index).agg(*aggs)
