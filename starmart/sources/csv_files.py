"""Sales exports delivered as CSV files.

Spark's CSV reader parses the files in parallel (a task reads whole files, since
quoted fields may hold line breaks) under the declared export schema; quoted
fields with embedded commas and doubled quotes are handled by the reader. The reader accepts one null token,
so the missing-value marker ``N/A`` is given as that token; NaN in number
columns and empty text fields are turned into NULL afterwards, leaving every
missing value NULL. Text is otherwise kept verbatim, surrounding spaces
included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import null_missing_markers
from .tables import SALES_COLUMNS, SALES_SCHEMA, SALES_TEXT_COLUMNS

MISSING_TOKEN = "N/A"


def read_sales_csv(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Headered sales export CSV files at ``path`` as typed rows with missing values NULL.

    Malformed rows fail the read, so a bad delivery never lands silently.
    """
    df = (
        spark.read.schema(SALES_SCHEMA)
        .option("header", True)
        .option("enforceSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", MISSING_TOKEN)
        .option("nanValue", "NaN")
        .option("encoding", encoding)
        .option("mode", "FAILFAST")
        .option("multiLine", True)
        .csv(path)
    )
    typed = null_missing_markers(df.select(*SALES_COLUMNS), MISSING_TOKEN)
    return typed.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in SALES_TEXT_COLUMNS})


def write_sales_csv(df: DataFrame, path: str, files: int | None = None) -> None:
    """Write sales rows as headered CSV in the export's layout (missing values as ``N/A``)."""
    out = df.select(*SALES_COLUMNS)
    if files:
        out = out.repartition(files)
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", MISSING_TOKEN)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
