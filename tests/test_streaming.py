"""Streams give the batch answer whatever the batching, and survive a stop and restart."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from starmart.sources.csv_lines import good_rows, parse_lines
from starmart.streaming.csv_drops import CsvDropIngest, IngestPaths
from starmart.streaming.popularity import StreamPaths, stream_daily_stats, stream_interest_surges, stream_wide_cells

from .conftest import data_root


def land_in_drops(spark, df, folder, key, drops):
    """Write ``df`` as ``drops`` Parquet files, rows split by ``key``."""
    for i in range(drops):
        part = df.filter(F.pmod(F.xxhash64(key), F.lit(drops)) == i)
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"drop={i:03d}"))
    return folder


def land_in_arrival_order(spark, df, folder, drops, newest_first=False):
    """Write ``df`` as ``drops`` Parquet files of consecutive id ranges, oldest first unless told otherwise."""
    lo, hi = df.agg(F.min("id"), F.max("id")).first()
    width = (hi - lo) // drops + 1
    for i in range(drops):
        part = df.filter(((F.col("id") - lo) / width).cast("int") == (drops - 1 - i if newest_first else i))
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"drop={i:03d}"))
    return folder


def flatten(folder):
    """Move nothing: streams read the drop folders through a glob."""
    return os.path.join(folder, "drop=*")


def test_first_value_stream_matches_batch_after_restart(spark, tmp_path):
    pop = spark.read.parquet(f"{data_root('sf0.001')}/popularity_records.parquet")
    source = flatten(land_in_drops(spark, pop, str(tmp_path / "landing"), F.col("id"), 6))
    paths = StreamPaths(checkpoint=str(tmp_path / "ckpt"), sink=str(tmp_path / "sink"))
    # First run sees only part of the drops (one file per trigger, stopped by availableNow each time).
    stream_wide_cells(spark, source, paths, max_files_per_trigger=2)
    again = stream_wide_cells(spark, source, paths, max_files_per_trigger=2)
    expected = (
        pop.filter(F.col("value").isNotNull()).groupBy("game_id", "popularity_type")
        .agg(F.min_by("value", "id").alias("value"), F.min("id").alias("source_id"))
    )
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in expected.collect())


def test_daily_stream_counts_repeats_once(spark, tmp_path):
    pop = spark.read.parquet(f"{data_root('sf0.001')}/popularity_records.parquet")
    source = flatten(land_in_arrival_order(spark, pop, str(tmp_path / "landing"), 4))
    paths = StreamPaths(checkpoint=str(tmp_path / "ckpt"), sink=str(tmp_path / "sink"))
    got = stream_daily_stats(spark, source, paths, max_files_per_trigger=1)
    unique = pop.dropDuplicates(["id"])
    expected = unique.groupBy(F.to_date("calculated_at").alias("day"), "popularity_type").agg(
        F.count(F.lit(1)).alias("record_count"))
    got_counts = {(r.day, r.popularity_type): r.record_count for r in got.collect()}
    assert got_counts == {(r.day, r.popularity_type): r.record_count for r in expected.collect()}


def test_incremental_csv_ingest_is_exactly_once(spark, tmp_path):
    lines = spark.read.parquet(f"{data_root('sf0.01')}/sales_csv_lines.parquet")
    source = flatten(land_in_drops(spark, lines, str(tmp_path / "landing"), F.col("file_name"), 5))
    ingest = CsvDropIngest(spark, source, IngestPaths(str(tmp_path / "out")), max_files_per_trigger=2)
    ingest.run()
    # A later drop re-lands files already ingested: they must be skipped.
    lines.filter(F.col("line_no") < 50).write.parquet(str(tmp_path / "landing" / "drop=999"))
    ingest.run()
    ingest.run()
    got = sorted(tuple(r) for r in ingest.bronze_rows().collect())
    expected = sorted(tuple(r) for r in good_rows(parse_lines(lines)).collect())
    assert got == expected
    assert ingest.ingested_lines().distinct().count() == lines.count()


def test_a_file_may_arrive_in_parts(spark, tmp_path):
    lines = spark.read.parquet(f"{data_root('sf0.001')}/sales_csv_lines.parquet")
    source = flatten(land_in_drops(spark, lines, str(tmp_path / "landing"), F.col("line_no"), 2))
    ingest = CsvDropIngest(spark, source, IngestPaths(str(tmp_path / "out")), max_files_per_trigger=1)
    ingest.run()
    expected = sorted(tuple(r) for r in good_rows(parse_lines(lines)).collect())
    assert sorted(tuple(r) for r in ingest.bronze_rows().collect()) == expected


def test_latest_value_stream_ignores_stale_late_rows_after_restart(spark, tmp_path):
    from starmart.streaming.popularity import stream_latest_cells

    pop = spark.read.parquet(f"{data_root('sf0.001')}/popularity_records.parquet")
    source = flatten(land_in_arrival_order(spark, pop, str(tmp_path / "landing"), 5))
    paths = StreamPaths(checkpoint=str(tmp_path / "ckpt"), sink=str(tmp_path / "sink"))
    stream_latest_cells(spark, source, paths, max_files_per_trigger=2)
    got = stream_latest_cells(spark, source, paths, max_files_per_trigger=2)
    measured = pop.filter(F.col("value").isNotNull())
    expected = measured.groupBy("game_id", "popularity_type").agg(
        F.max_by(F.struct("value", "calculated_at", F.col("id").alias("source_id")),
                 F.struct("calculated_at", "id")).alias("v")
    ).select("game_id", "popularity_type", "v.*")
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.collect())


def test_hot_games_stream_matches_batch_ranking_after_restart(spark, tmp_path):
    from pyspark.sql import Window

    from starmart.streaming.popularity import stream_hot_games

    pop = spark.read.parquet(f"{data_root('sf0.001')}/popularity_records.parquet")
    source = flatten(land_in_arrival_order(spark, pop, str(tmp_path / "landing"), 4))
    paths = StreamPaths(checkpoint=str(tmp_path / "ckpt"), sink=str(tmp_path / "sink"))
    stream_hot_games(spark, source, paths, max_files_per_trigger=1)
    got = stream_hot_games(spark, source, paths, max_files_per_trigger=1)
    counts = pop.dropDuplicates(["id"]).groupBy(F.window("calculated_at", "7 days").start.alias("window_start"),
                                                "game_id").agg(F.count(F.lit(1)).alias("record_count"))
    order = Window.partitionBy("window_start").orderBy(F.col("record_count").desc(), F.col("game_id").asc())
    expected = counts.withColumn("game_rank", F.row_number().over(order)).filter("game_rank <= 5").select(
        "window_start", F.col("game_rank").cast("int"), "game_id", "record_count")
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.collect())


def test_counts_hold_every_day_when_the_newest_measurements_arrive_first(spark, tmp_path):
    from starmart.streaming.popularity import stream_active_games, stream_hot_games

    pop = spark.read.parquet(f"{data_root('sf0.001')}/popularity_records.parquet")
    source = flatten(land_in_arrival_order(spark, pop, str(tmp_path / "landing"), 4, newest_first=True))
    days = {r.day: r.n for r in pop.dropDuplicates(["id"]).groupBy(F.to_date("calculated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n")).collect()}
    paths = [StreamPaths(str(tmp_path / f"ckpt{i}"), str(tmp_path / f"sink{i}")) for i in range(3)]
    daily = stream_daily_stats(spark, source, paths[0], max_files_per_trigger=1)
    assert {r.day: r.n for r in daily.groupBy("day").agg(F.sum("record_count").alias("n")).collect()} == days
    assert {r.day for r in stream_active_games(spark, source, paths[1], max_files_per_trigger=1).collect()} == set(days)
    weeks = pop.select(F.window("calculated_at", "7 days").start.alias("w")).distinct().count()
    assert stream_hot_games(spark, source, paths[2], max_files_per_trigger=1).select("window_start").distinct().count() == weeks


def test_surges_after_restarts_and_late_measurements(spark, tmp_path):
    def week(n, hours=1):
        return dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc) + dt.timedelta(weeks=n, hours=hours)

    wanted, other = 12, 14
    batches = [
        # Game 1 rises over a week without values; game 2 rises twice only; game 3 is measured by another metric.
        [(1, 1, wanted, 1.0, week(0)), (2, 1, wanted, 2.0, week(1)), (3, 1, wanted, 3.0, week(3)),
         (4, 2, wanted, 1.0, week(0)), (5, 2, wanted, 2.0, week(1)), (6, 2, wanted, 3.0, week(2)),
         (7, 2, wanted, 3.0 + 1e-10, week(3))] + [(10 + n, 3, other, float(n), week(n)) for n in range(6)],
        # A repeated id counts once, so game 1's week 3 stays at 3.0 and week 4 rises.
        [(3, 1, wanted, 3.0, week(3)), (20, 1, wanted, 4.0, week(4)), (21, 1, wanted, None, week(5)),
         (22, 4, wanted, 0.0, week(0)), (23, 4, wanted, 1.0, week(1)), (24, 4, wanted, 2.0, week(2)),
         (25, 4, wanted, 3.0, week(3)), (26, 4, wanted, 4.0, week(4)), (27, 4, wanted, 5.0, week(5)), (28, 4, wanted, 6.0, week(6))],
        # A late measurement lifts the mean of week 3 above that of week 4, which splits the run of game 4.
        [(30, 4, wanted, 9.0, week(3, 2))],
    ]
    metrics = spark.createDataFrame([(wanted, "want_to_play_score"), (other, "played_score")],
                                    "popularity_type long, column_name string")
    paths = StreamPaths(checkpoint=str(tmp_path / "ckpt"), sink=str(tmp_path / "sink"))
    schema = "id long, game_id long, popularity_type long, value double, calculated_at timestamp"
    found = []
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / "landing" / f"drop={i:03}"))
        surges = stream_interest_surges(spark, flatten(str(tmp_path / "landing")), metrics, paths)
        found.append(sorted((r.game_id, r.rises, r.start_score, r.end_score) for r in surges.collect()))
    assert found == [[], [(1, 3, 1.0, 4.0), (4, 6, 0.0, 6.0)], [(1, 3, 1.0, 4.0), (4, 3, 0.0, 6.0)]]
