"""Exactly-once Parquet sinks for ``foreachBatch``.

Each micro-batch writes its rows into its own ``batch_id=<n>`` partition with
dynamic partition overwrite. Spark replays a failed batch with the same id and
the same input (the offsets are logged before the batch runs), so a replay
replaces that partition instead of adding to it: no loss, no duplicates.

A keyed table ("upsert" per batch) is the same log read back with the latest
batch winning per key; streaming aggregations in update mode emit the full
current value of every changed key, so the newest row of a key is its value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Replace partition ``batch_id`` of the Parquet log at ``path`` with ``df``."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet log at ``path`` with its batch column; empty only if nothing was written yet."""
    schema = f"{schema}, {BATCH_COLUMN} bigint"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written so far, without the batch column."""
    return read_if_written(spark, path, schema).drop(BATCH_COLUMN)


def read_keyed(spark: SparkSession, path: str, keys: Sequence[str], schema: str) -> DataFrame:
    """Current value per key: the row from the latest batch that wrote the key."""
    log = read_if_written(spark, path, schema)
    values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
