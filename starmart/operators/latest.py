"""The latest earlier event of another kind, for every event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def with_latest_before(
    events: DataFrame, key: str, time: str, tie: str, is_source: Column, value: Column, out: str,
    micros_per_slice: int = 6 * MICROS_PER_HOUR,
) -> DataFrame:
    """The rows that aren't sources, with ``value`` of the latest source row strictly before each as ``out``.

    Of source rows of the same key at the same time the one with the largest ``tie`` counts;
    ``out`` is null where no source row came before. Time is cut into slices, so the events of one busy key
    are sorted by many tasks; only the last source row of each slice passes on to later ones.
    """
    sliced = events.withColumn("_source", is_source).withColumn("_value", value).withColumn(
        "_slice", F.floor(F.unix_micros(time) / micros_per_slice))
    in_slice = Window.partitionBy(key, "_slice").orderBy(time, "_source", tie).rowsBetween(Window.unboundedPreceding, -1)
    last_source = F.last(F.when(F.col("_source"), F.col("_value")), ignorenulls=True)

    slices = sliced.groupBy(key, "_slice").agg(
        F.max_by(F.when(F.col("_source"), F.col("_value")), F.when(F.col("_source"), F.struct(time, tie))).alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(F.col(key).alias("_key"), F.col("_slice").alias("_at"),
                            F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    found = sliced.withColumn("_within", last_source.over(in_slice))
    joined = found.where(~F.col("_source")).join(carried, (F.col(key) == F.col("_key")) & (F.col("_slice") == F.col("_at")))
    return joined.select(*events.columns, F.coalesce("_within", "_carried").alias(out))
