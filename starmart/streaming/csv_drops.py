"""Incremental ingestion of landed CSV export lines.

Landed lines (``file_name, line_no, line, landed_at``) arrive as Parquet drops
in a folder. A file stream picks up drops not seen before (Spark's checkpoint
records them); each micro-batch parses its lines, skips those already ingested
(known by file name and line number, so a file may arrive in parts), and writes
good rows, quarantined lines and the lines it took into their own ``batch_id``
partitions. A replayed batch rewrites the same partitions, and the check of
earlier lines excludes the batch's own earlier attempt, so a stop at any point
followed by a restart neither loses nor repeats a line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources.csv_lines import bad_rows, good_rows, parse_lines
from ..sources.tables import CSV_LINES_SCHEMA, SALES_SCHEMA, raw_path, stream_reader
from .sinks import BATCH_COLUMN, read_if_written, read_log, write_batch

GOOD_SCHEMA = "file_name string, line_no bigint, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in SALES_SCHEMA.fields
)
BAD_SCHEMA = "file_name string, line_no bigint, line string, reason string"
DONE_SCHEMA = "file_name string, line_no bigint, landed_at timestamp"


@dataclass(frozen=True)
class IngestPaths:
    """Checkpoint and the three output tables of one incremental ingestion."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze_sales_drops"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/sales_csv_quarantine"

    @property
    def done(self) -> str:
        return f"{self.root}/ingested_lines"


class CsvDropIngest:
    """Ingest every export file of the drops under ``source`` exactly once."""

    def __init__(self, spark: SparkSession, source: str, paths: IngestPaths,
                 max_files_per_trigger: int | None = None):
        self.spark = spark
        self.source = source
        self.paths = paths
        self.max_files_per_trigger = max_files_per_trigger

    def _done_before(self, batch_id: int) -> DataFrame:
        done = read_if_written(self.spark, self.paths.done, DONE_SCHEMA)
        return done.filter(F.col(BATCH_COLUMN) != batch_id).select("file_name", "line_no")

    def process_batch(self, lines: DataFrame, batch_id: int) -> None:
        # A file that landed twice may have both copies in one batch.
        once = lines.dropDuplicates(["file_name", "line_no"])
        fresh = once.join(self._done_before(batch_id), ["file_name", "line_no"], "left_anti")
        parsed = parse_lines(fresh).persist()
        try:
            write_batch(good_rows(parsed), batch_id, self.paths.bronze)
            write_batch(bad_rows(parsed), batch_id, self.paths.quarantine)
            write_batch(fresh.select("file_name", "line_no", "landed_at"), batch_id, self.paths.done)
        finally:
            parsed.unpersist()

    def run(self) -> None:
        """Process all drops available now; call again later to pick up new ones."""
        reader, path = stream_reader(self.spark, self.source, CSV_LINES_SCHEMA, self.max_files_per_trigger)
        stream = reader.parquet(path)
        query = (
            stream.writeStream.option("checkpointLocation", self.paths.checkpoint)
            .foreachBatch(self.process_batch)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def bronze_rows(self) -> DataFrame:
        return read_log(self.spark, self.paths.bronze, GOOD_SCHEMA)

    def quarantined_rows(self) -> DataFrame:
        return read_log(self.spark, self.paths.quarantine, BAD_SCHEMA)

    def ingested_lines(self) -> DataFrame:
        return read_log(self.spark, self.paths.done, DONE_SCHEMA)


def sales_csv_incremental_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the landed CSV lines incrementally and return the bronze drop table."""
    ingest = CsvDropIngest(spark, raw_path(root, "sales_csv_lines"), IngestPaths(scratch_path(spark, "csv-ingest")))
    ingest.run()
    return ingest.bronze_rows()
