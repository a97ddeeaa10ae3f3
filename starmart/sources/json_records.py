"""Landed service responses stored as JSON records, one object per line.

Records are read under a declared schema, so an absent key is NULL and no
inference pass runs. Malformed records fail the read (``FAILFAST``), and a
record without a required key fails the job through an assertion evaluated as
part of the scan's own plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_json_records(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    required: Sequence[str] = (),
) -> DataFrame:
    """Scan JSON-lines files at ``path`` with ``schema``; fail on bad or incomplete records."""
    df = spark.read.schema(schema).option("mode", "FAILFAST").json(path)
    for name in required:
        df = df.filter(
            F.assert_true(F.col(name).isNotNull(), F.lit(f"JSON record without {name}")).isNull()
        )
    return df


def write_json_records(df: DataFrame, path: str, files: int | None = None) -> None:
    """Write ``df`` as JSON lines, omitting NULL keys (the service's own layout)."""
    out = df.repartition(files) if files else df
    out.write.mode("overwrite").option("ignoreNullFields", "true").json(path)
