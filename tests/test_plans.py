"""Physical plans: no row-at-a-time Python, no single-task exchanges in reports, pruned scans."""

from __future__ import annotations

import pytest

from starmart import jobs
from starmart.plans.layers import measurements_of, popularity_cells, popularity_wide_named
from starmart.plans.mart import Mart
from starmart.plans.models import title_features

from .conftest import data_root

# Jobs that normalise Unicode text use an Arrow-batched pandas UDF on distinct names.
ARROW_UDF_JOBS = {"name_mismatch_candidates", "catalog_fuzzy_match"}

REPORTS = [
    "sales_by_genre", "platform_performance", "regional_share", "publisher_performance", "genre_region_share",
    "genre_region_index", "sales_by_year_genre", "region_genre_trend", "decade_platform_sales", "top_titles_per_genre",
    "top_publishers_per_region", "multiplatform_vs_exclusive", "publisher_genre_concentration",
    "rating_band_sales", "release_month_seasonality", "publisher_yearly_rank", "genre_yoy_growth",
    "cumulative_platform_sales", "sales_pareto_titles", "sales_rollup", "sales_tiers",
    "popularity_sales_correlation", "unmatched_sales_titles", "popularity_wide", "bronze_catalog",
    "popularity_orphans", "popularity_cell_conflicts", "late_popularity_records", "name_mismatch_candidates",
]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def single_task_exchanges(plan: str) -> list[str]:
    """Exchanges into one partition whose input is not a map-side partial aggregate.

    A global aggregate sends one partial row per task to a single partition,
    which is harmless; a window or sort over all rows would not be.
    """
    lines = plan.splitlines()
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            if "partial_" not in child and "keys=[]" not in child:
                bad.append(child.strip())
    return bad


@pytest.mark.parametrize("job", REPORTS)
def test_no_python_rows_and_no_single_task_exchange(spark, job):
    plan = physical_plan(getattr(jobs, job)(spark, data_root("sf0.001")))
    assert "BatchEvalPython" not in plan
    if job not in ARROW_UDF_JOBS:
        assert "ArrowEvalPython" not in plan
    # Ordered windows over per-bucket totals (one row per range of values or
    # ids, a count bounded by construction) are the only single-task steps allowed.
    assert all("keys=[_bucket" in child for child in single_task_exchanges(plan))


def test_top_k_limits_each_group_before_the_shuffle(spark):
    plan = physical_plan(jobs.top_titles_per_genre(spark, data_root("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_measurement_scan_reads_only_needed_columns(spark):
    plan = physical_plan(jobs.fact_game_stats(spark, data_root("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "popularity_type" in line]
    assert scans and all("calculated_at" not in line for line in scans)


def test_reports_read_sales_once_and_shuffle_no_sales_by_dimension(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if no table were small
    try:
        plan = physical_plan(jobs.sales_by_genre(spark, data_root("sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    lines = plan.splitlines()
    scans = [line for line in lines if "FileScan parquet" in line]
    assert sum("title_sales" in line for line in scans) == 1
    assert not any("popularity_records" in line for line in scans)  # no score is asked for
    by_genre = [below for line, below in zip(lines, lines[1:]) if "Exchange hashpartitioning(genre" in line]
    assert by_genre and all("partial_sum" in below for below in by_genre)


@pytest.mark.parametrize("job", ["popularity_cell_conflicts", "sales_history"])
def test_rows_that_hardly_combine_are_grouped_in_parts_of_bounded_size(spark, job):
    plan = physical_plan(getattr(jobs, job)(spark, data_root("sf0.001")))
    dealt, read = plan.rsplit("Exchange hashpartitioning", 1)
    assert "Aggregate" in dealt and "Aggregate" not in read
    assert "REPARTITION_BY_NUM" in read


def test_title_features_are_computed_once_for_all_passes_of_a_model(spark):
    plan = physical_plan(title_features(Mart(spark, data_root("sf0.001")).named_fact))
    assert "FileScan" not in plan and "Exchange" not in plan


def test_scores_that_nobody_asks_for_share_one_cell_of_a_game(spark):
    rows = [(1, 7, 11, 1.0), (2, 7, 12, 2.0), (3, 7, 34, 3.0), (4, 8, 12, 4.0), (5, 9, 11, None), (6, 7, 11, 5.0)]
    popularity = spark.createDataFrame(rows, "id long, game_id long, popularity_type long, value double")
    types = spark.createDataFrame([(11, "Played"), (12, "Visits")], "id long, name string")
    cells = popularity_cells(measurements_of(popularity, types, ["played_score"]))
    assert cells.count() == 3
    wide = popularity_wide_named(cells, types, ["played_score"])
    assert sorted(map(tuple, wide.collect())) == [(7, 1.0), (8, None)]
