"""Raw table schemas, readers and table writers.

Raw inputs are Parquet tables, one folder or file per table under a root path.
Every reader declares its schema so no job depends on inference, and column
pruning plus filter pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SALES_COLUMNS = [
    "Rank", "Name", "Platform", "Year", "Genre", "Publisher",
    "NA_Sales", "EU_Sales", "JP_Sales", "Other_Sales", "Global_Sales",
]
SALES_TEXT_COLUMNS = ["Name", "Platform", "Genre", "Publisher"]
SALES_NUMBER_COLUMNS = ["Year", "NA_Sales", "EU_Sales", "JP_Sales", "Other_Sales", "Global_Sales"]

SALES_SCHEMA = T.StructType(
    [T.StructField("Rank", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in ["Name", "Platform"]]
    + [T.StructField("Year", T.DoubleType())]
    + [T.StructField(c, T.StringType()) for c in ["Genre", "Publisher"]]
    + [T.StructField(c, T.DoubleType()) for c in SALES_NUMBER_COLUMNS[1:]]
)

CSV_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

CATALOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("first_release_date", T.LongType()),
    T.StructField("total_rating", T.DoubleType()),
    T.StructField("total_rating_count", T.LongType()),
])

POPULARITY_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("game_id", T.LongType()),
    T.StructField("popularity_type", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("calculated_at", T.TimestampType()),
])

POPULARITY_TYPES_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("popularity_source", T.LongType()),
])

RAW_SCHEMAS = {
    "title_sales": SALES_SCHEMA,
    "sales_csv_lines": CSV_LINES_SCHEMA,
    "catalog_records": CATALOG_SCHEMA,
    "popularity_records": POPULARITY_SCHEMA,
    "popularity_types": POPULARITY_TYPES_SCHEMA,
}


def raw_path(root: str, name: str) -> str:
    """Location of raw table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one raw Parquet table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(root, name))


class RawTables:
    """The five raw inputs of the mart, read lazily from one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def title_sales(self) -> DataFrame:
        return read_raw(self.spark, self.root, "title_sales")

    def sales_csv_lines(self) -> DataFrame:
        return read_raw(self.spark, self.root, "sales_csv_lines")

    def catalog_records(self) -> DataFrame:
        return read_raw(self.spark, self.root, "catalog_records")

    def popularity_records(self) -> DataFrame:
        return read_raw(self.spark, self.root, "popularity_records")

    def popularity_types(self) -> DataFrame:
        return read_raw(self.spark, self.root, "popularity_types")


def stream_reader(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None):
    """A file-stream reader for the Parquet table at ``path`` and the path to load.

    A table stored as a folder is streamed file by file. A table stored as a
    single file is streamed from its folder, restricted to that file name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader, path


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet table at ``path`` with ``df``; reruns never append."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish_view(
    spark: SparkSession, database: str, name: str, query: str, root: str, comment: str, properties: dict[str, str]
) -> None:
    """Create or replace the catalog view ``database.name`` with a comment and properties.

    The view keeps the query, not its rows, so it always shows what its tables hold. The
    database is created with its folder under ``root`` if it doesn't exist.
    """
    tags = ", ".join(f"{_sql_text(k)} = {_sql_text(v)}" for k, v in properties.items())
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_sql_text(root + '/_catalog')}")
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` COMMENT {_sql_text(comment)} TBLPROPERTIES ({tags}) AS {query}")


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Expose DataFrames as temporary views, so ad-hoc SQL can join them by name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
