"""Streaming views of the popularity measurements.

Measurements land as Parquet files; each job reads them as a file stream in
micro-batches of any size, keeps its running state in Spark's checkpointed
state store, and writes changed keys to an exactly-once sink
(:mod:`starmart.streaming.sinks`). A stopped job restarted on the same
checkpoint resumes after the last committed batch, so nothing is lost or
counted twice.

Counts per day or week must hold rows that arrive in any order, however late.
These jobs keep the measurements themselves, partitioned by period, and compute
anew only the periods that a batch touches; repeated ids are removed there,
since copies carry the same ``calculated_at``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import utc_day
from ..plans.layers import metric_name
from ..plans.profiles import approx_distinct
from ..session import scratch_path
from ..sources.tables import POPULARITY_SCHEMA, RawTables, raw_path, stream_reader
from .sinks import BATCH_COLUMN, read_if_written, read_keyed, write_batch

PERIOD_SECONDS = 28 * 86400
#: A batch's measurements of one period are written by as many tasks as this size asks for.
ROWS_PER_FILE = 5_000_000
MEASUREMENTS = "id bigint, game_id bigint, popularity_type bigint, value double, calculated_at timestamp, period bigint"


@dataclass(frozen=True)
class StreamPaths:
    """Where one streaming job keeps its progress and its output."""

    checkpoint: str
    sink: str

    @property
    def measurements(self) -> str:
        return f"{self.sink}-measurements"

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> "StreamPaths":
        root = scratch_path(spark, purpose)
        return cls(checkpoint=f"{root}/checkpoint", sink=f"{root}/sink")


def read_measurements(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Popularity measurements at ``source`` (a Parquet file, folder or glob) as a stream."""
    reader, path = stream_reader(spark, source, POPULARITY_SCHEMA, max_files_per_trigger)
    return reader.parquet(path)


def unique_measurements(measurements: DataFrame) -> DataFrame:
    return measurements.dropDuplicates(["id"])


def run_by_period(stream: DataFrame, paths: StreamPaths, summarize: Callable[[DataFrame], DataFrame]) -> None:
    """Keep ``summarize``, a summary by day or week, up to date as measurements arrive.

    Periods are four weeks long, so that they hold whole weeks in few files.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        period = F.floor(F.unix_seconds("calculated_at") / PERIOD_SECONDS).alias("period")
        files = 1 + batch.count() // ROWS_PER_FILE  # new measurements mostly belong to one period
        (
            batch.select("*", period, F.lit(int(batch_id)).cast("bigint").alias(BATCH_COLUMN))
            .repartition("period", F.pmod(F.xxhash64("id"), F.lit(files))).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("period", BATCH_COLUMN).parquet(paths.measurements)
        )
        touched = [r.period for r in batch.select(period).distinct().collect()]  # as many as there are months
        stored = read_if_written(spark, paths.measurements, MEASUREMENTS).filter(F.col("period").isin(touched))
        write_batch(summarize(stored), batch_id, paths.sink)

    query = (
        stream.writeStream.option("checkpointLocation", paths.checkpoint)
        .foreachBatch(update).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def run(stream: DataFrame, paths: StreamPaths, output_mode: str = "update") -> None:
    """Process everything available now, in as many micro-batches as the source allows."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(lambda df, batch_id: write_batch(df, batch_id, paths.sink))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ------------------------------------------------------------ stateful views


def first_value_cells(stream: DataFrame) -> DataFrame:
    """Per (game, metric): value and id of the smallest-id non-NULL measurement seen so far."""
    measured = stream.filter(F.col("value").isNotNull())
    return measured.groupBy("game_id", "popularity_type").agg(
        F.min_by(F.struct("value", F.col("id").alias("source_id")), F.col("id")).alias("_first")
    ).select("game_id", "popularity_type", "_first.value", "_first.source_id")


def latest_value_cells(stream: DataFrame) -> DataFrame:
    """Per (game, metric): the non-NULL measurement with the latest ``calculated_at`` (then larger id).

    A late row can only win if it is newer than what is stored.
    """
    measured = stream.filter(F.col("value").isNotNull())
    chosen = F.max_by(
        F.struct("value", "calculated_at", F.col("id").alias("source_id")), F.struct("calculated_at", "id")
    )
    return measured.groupBy("game_id", "popularity_type").agg(chosen.alias("_last")).select(
        "game_id", "popularity_type", "_last.value", "_last.calculated_at", "_last.source_id"
    )


def daily_metric_stats(measurements: DataFrame) -> DataFrame:
    """Per UTC day and metric: distinct measurements, valued ones, mean and max value."""
    unique = unique_measurements(measurements)
    grouped = unique.groupBy(F.window("calculated_at", "1 day").alias("w"), "popularity_type").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count("value").alias("value_count"),
        F.avg("value").alias("avg_value"),
        F.max("value").alias("max_value"),
    )
    return grouped.select(utc_day(F.col("w.start")).alias("day"), "popularity_type", "record_count",
                          "value_count", "avg_value", "max_value")


def weekly_game_counts(measurements: DataFrame) -> DataFrame:
    """Distinct measurements per game in 7-day windows aligned to 1970-01-01 UTC."""
    unique = unique_measurements(measurements)
    grouped = unique.groupBy(F.window("calculated_at", "7 days").alias("w"), "game_id").agg(
        F.count(F.lit(1)).alias("record_count")
    )
    return grouped.select(F.col("w.start").alias("window_start"), "game_id", "record_count")


def weekly_scores(measurements: DataFrame) -> DataFrame:
    """Mean value per game in 7-day windows aligned to 1970-01-01 UTC, each measurement once."""
    grouped = unique_measurements(measurements).groupBy(F.window("calculated_at", "7 days").alias("w"), "game_id").agg(
        F.avg("value").alias("score")
    )
    return grouped.select(F.col("w.start").alias("window_start"), "game_id", "score")


def rising_runs(scores: DataFrame, least: int = 3) -> DataFrame:
    """Longest unbroken runs of at least ``least`` rising weeks of each game.

    A week rises if its score exceeds that of the game's week before by more than rounding
    can explain. A run starts at the last week that did not rise; weeks without a score are skipped.
    """
    order = Window.partitionBy("game_id").orderBy("window_start")  # a game has one row a week
    previous = F.lag("score").over(order)
    rises = F.coalesce(F.col("score") > previous + F.abs(previous) * 1e-9, F.lit(False))
    runs = scores.withColumn("rises", rises).withColumn("run", F.count_if(~F.col("rises")).over(order))
    found = runs.groupBy("game_id", "run").agg(
        F.min("window_start").alias("start_week"), F.max("window_start").alias("end_week"),
        F.count_if("rises").cast("int").alias("rises"),
        F.min_by("score", "window_start").alias("start_score"), F.max_by("score", "window_start").alias("end_score"),
    )
    return found.where(F.col("rises") >= least).drop("run")


def daily_active_games(measurements: DataFrame) -> DataFrame:
    """Sketch estimate of distinct games measured per UTC day (repeats do not matter)."""
    grouped = measurements.groupBy(F.window("calculated_at", "1 day").alias("w")).agg(
        approx_distinct("game_id").alias("active_games_est")
    )
    return grouped.select(utc_day(F.col("w.start")).alias("day"), "active_games_est")


# ------------------------------------------------------------ runnable jobs


def _source(root: str) -> str:
    return raw_path(root, "popularity_records")


def stream_wide_cells(spark: SparkSession, source: str, paths: StreamPaths,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    run(first_value_cells(read_measurements(spark, source, max_files_per_trigger)), paths)
    return read_keyed(spark, paths.sink, ["game_id", "popularity_type"],
                      "game_id bigint, popularity_type bigint, value double, source_id bigint")


def stream_latest_cells(spark: SparkSession, source: str, paths: StreamPaths,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    run(latest_value_cells(read_measurements(spark, source, max_files_per_trigger)), paths)
    return read_keyed(spark, paths.sink, ["game_id", "popularity_type"],
                      "game_id bigint, popularity_type bigint, value double, calculated_at timestamp, "
                      "source_id bigint")


def stream_daily_stats(spark: SparkSession, source: str, paths: StreamPaths,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    run_by_period(read_measurements(spark, source, max_files_per_trigger), paths, daily_metric_stats)
    return read_keyed(spark, paths.sink, ["day", "popularity_type"],
                      "day date, popularity_type bigint, record_count bigint, value_count bigint, "
                      "avg_value double, max_value double")


def stream_hot_games(spark: SparkSession, source: str, paths: StreamPaths, k: int = 5,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Top ``k`` games per weekly window from the streamed counts (a per-window limit)."""
    run_by_period(read_measurements(spark, source, max_files_per_trigger), paths, weekly_game_counts)
    counts = read_keyed(spark, paths.sink, ["window_start", "game_id"],
                        "window_start timestamp, game_id bigint, record_count bigint")
    order = Window.partitionBy("window_start").orderBy(F.col("record_count").desc(), F.col("game_id").asc())
    ranked = counts.withColumn("game_rank", F.row_number().over(order)).filter(F.col("game_rank") <= k)
    return ranked.select("window_start", F.col("game_rank").cast("int"), "game_id", "record_count")


def stream_interest_surges(spark: SparkSession, source: str, metrics: DataFrame, paths: StreamPaths,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Games whose streamed want-to-play scores keep rising from week to week.

    ``metrics`` names the score column of each ``popularity_type``. Late measurements change
    the mean of their own week, which may join or split runs.
    """
    # The list of metrics has a few rows, whatever the number of measurements.
    wanted = F.broadcast(metrics.where("column_name = 'want_to_play_score'"))
    measured = read_measurements(spark, source, max_files_per_trigger).where("value IS NOT NULL")
    run_by_period(measured.join(wanted, "popularity_type", "left_semi"), paths, weekly_scores)
    return rising_runs(read_keyed(spark, paths.sink, ["window_start", "game_id"],
                                  "window_start timestamp, game_id bigint, score double"))


def stream_active_games(spark: SparkSession, source: str, paths: StreamPaths,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    run_by_period(read_measurements(spark, source, max_files_per_trigger), paths, daily_active_games)
    return read_keyed(spark, paths.sink, ["day"], "day date, active_games_est double")


def popularity_stream_wide(spark: SparkSession, root: str) -> DataFrame:
    """First-arrived (smallest id) non-NULL score per game and metric, kept from the stream."""
    return stream_wide_cells(spark, _source(root), StreamPaths.fresh(spark, "popularity-wide"))


def popularity_latest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Most recently calculated score per game and metric, kept from the stream."""
    return stream_latest_cells(spark, _source(root), StreamPaths.fresh(spark, "popularity-latest"))


def popularity_daily_stream(spark: SparkSession, root: str) -> DataFrame:
    """Daily per-metric counts and value statistics, late rows included."""
    return stream_daily_stats(spark, _source(root), StreamPaths.fresh(spark, "popularity-daily"))


def popularity_hot_games_window(spark: SparkSession, root: str) -> DataFrame:
    """The five most-measured games of each weekly window."""
    return stream_hot_games(spark, _source(root), StreamPaths.fresh(spark, "popularity-hot"))


def interest_surges(spark: SparkSession, root: str) -> DataFrame:
    """Games that players want more from week to week, at least three times in a row."""
    types = RawTables(spark, root).popularity_types()
    metrics = types.select(F.col("id").alias("popularity_type"), metric_name(F.col("id"), F.col("name")).alias("column_name"))
    return stream_interest_surges(spark, _source(root), metrics, StreamPaths.fresh(spark, "interest-surges"))


def approx_daily_active_games(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct games measured per day, from the stream."""
    return stream_active_games(spark, _source(root), StreamPaths.fresh(spark, "popularity-active"))
