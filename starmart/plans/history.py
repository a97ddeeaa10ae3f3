"""Stored history of the sales rows, as export files correct them.

What is stored is what each file said: the original export and the good lines of every
file, each in a partition of its own. Versions and their intervals are worked out from
that when they are read. So a file that is applied again replaces its own rows, files may
be applied in any order, and one that arrives late finds its place between later ones,
even where a later file had only repeated what was known.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ranking import ROWS_PER_PART, bucket_count
from ..sources.tables import SALES_COLUMNS, SALES_SCHEMA
from .ingest import csv_good_rows_with_landing

STORED_SCHEMA = "line_no bigint, landed_at timestamp, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in SALES_SCHEMA.fields
) + ", file_name string"


class SalesHistory:
    """Versions of every sales row, kept under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _store(self, rows: DataFrame) -> None:
        """Replace the rows of the files that ``rows`` come from; other files stay."""
        (
            rows.where("Rank IS NOT NULL").select("line_no", "landed_at", *SALES_COLUMNS, "file_name")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_name").parquet(self.path)
        )

    def add_original(self, bronze: DataFrame) -> None:
        """Store the original export, the oldest version of its rows."""
        self._store(bronze.select(
            F.lit(None).cast("bigint").alias("line_no"), F.lit(None).cast("timestamp").alias("landed_at"),
            *SALES_COLUMNS, F.lit(None).cast("string").alias("file_name"),
        ))

    def add_exports(self, lines: DataFrame) -> None:
        """Store the good lines of whole export files (``file_name, line_no, line, landed_at``)."""
        self._store(csv_good_rows_with_landing(lines).repartition("file_name"))

    def _said(self) -> DataFrame:
        """One row per Rank and landing time: what the last line of the last file said."""
        try:
            stored = self.spark.read.schema(STORED_SCHEMA).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            stored = self.spark.createDataFrame([], STORED_SCHEMA)
        values = F.struct(*SALES_COLUMNS[1:])
        # Hardly any rows combine, so they are sorted after the shuffle only, in parts of bounded size.
        spread = stored.repartition(bucket_count(stored.count(), ROWS_PER_PART), "Rank")
        return spread.groupBy("Rank", "landed_at").agg(
            F.max_by(values, F.struct("file_name", "line_no")).alias("said")
        )

    def versions(self) -> DataFrame:
        """Every version with its number and the time from which and up to which it held.

        A restatement without any change is no version. ``valid_from`` is null for the
        original export, ``valid_to`` for the version that still holds.
        """
        in_time = Window.partitionBy("Rank").orderBy(F.asc_nulls_first("landed_at"))
        changed = (
            self._said().withColumn("place", F.row_number().over(in_time)).withColumn("before", F.lag("said").over(in_time))
            .where((F.col("place") == 1) | ~F.col("said").eqNullSafe(F.col("before")))
        )
        return changed.select(
            "Rank", F.row_number().over(in_time).alias("version"), F.col("landed_at").alias("valid_from"),
            F.lead("landed_at").over(in_time).alias("valid_to"), "said.*",
        )

    def current(self) -> DataFrame:
        """The version of every row that holds now."""
        latest = self._said().groupBy("Rank").agg(
            F.max_by("said", F.struct(F.col("landed_at").isNotNull(), "landed_at")).alias("said")
        )
        return latest.select("Rank", "said.*")
