"""The command-line entry runs a job and writes its result."""

from __future__ import annotations

from starmart import jobs
from starmart.__main__ import available_jobs, main

from .conftest import data_root


def test_cli_lists_jobs_taking_a_raw_root():
    names = available_jobs()
    assert "sales_by_genre" in names and "gold_refresh" in names and "popularity_stream_wide" in names
    assert "catalog_json_landing" not in names


def test_cli_writes_job_result(spark, tmp_path):
    root = data_root("sf0.001")
    out = str(tmp_path / "genre")
    main(["sales_by_genre", root, "--out", out])
    written = sorted(map(tuple, spark.read.parquet(out).collect()))
    assert written == sorted(map(tuple, jobs.sales_by_genre(spark, root).collect()))


def test_cli_refresh_into_warehouse(spark, tmp_path):
    root = data_root("sf0.001")
    main(["gold_refresh", root, "--warehouse", str(tmp_path / "wh"), "--format", "show"])
    assert spark.read.parquet(str(tmp_path / "wh" / "fact_game_stats")).count() > 0
