"""Jobs run on the odd sample (nulls, repeated rows, repeated keys) and keep their invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart import jobs

from .conftest import data_root

BATCH_JOBS = [
    "bronze_sales_load", "sales_csv_ingest", "sales_csv_quarantine", "bronze_sales_upsert", "sales_correction_audit",
    "silver_sales", "silver_sales_rule_counts", "sales_rejects", "catalog_name_match", "catalog_best_record",
    "rating_coverage", "popularity_for_titles", "metric_column_names", "popularity_wide", "bronze_catalog",
    "catalog_rule_check", "release_date_bounds", "dim_date", "dim_platform", "dim_genre",
    "dim_publisher", "dim_game", "fact_game_stats", "top_decile_share", "sales_deciles",
    "sales_by_genre", "regional_share", "sales_tiers", "popularity_sales_correlation", "sales_pareto_titles",
    "publisher_yearly_rank", "top_titles_per_genre", "star_integrity_check", "unmatched_sales_titles",
    "sales_null_profile", "exact_duplicate_report", "catalog_name_collisions", "popularity_orphans",
    "popularity_cell_conflicts", "most_measured_games", "late_popularity_records", "publisher_name_variants",
    "name_mismatch_candidates", "approx_popularity_quantiles_by_type", "approx_top_games_by_records",
]


@pytest.mark.parametrize("job", BATCH_JOBS)
def test_job_runs_on_odd_rows(spark, job):
    df = getattr(jobs, job)(spark, data_root("odd"))
    assert df.count() >= 0


def test_silver_and_rejects_split_the_candidates(spark):
    root = data_root("odd")
    bronze = jobs.bronze_sales_load(spark, root)
    candidates = bronze.filter(F.col("Global_Sales") >= 1).count()
    assert jobs.silver_sales(spark, root).count() + jobs.sales_rejects(spark, root).count() == candidates


def test_good_and_bad_lines_cover_every_data_line(spark):
    root = data_root("odd")
    lines = spark.read.parquet(f"{root}/sales_csv_lines.parquet")
    data_lines = lines.filter(
        (F.col("line_no") != 1)
        & (F.regexp_replace(F.regexp_replace("line", "^\ufeff", ""), "\r\\z", "") != "")
    ).count()
    assert jobs.sales_csv_ingest(spark, root).count() + jobs.sales_csv_quarantine(spark, root).count() == data_lines


def test_star_is_sound_on_odd_rows(spark):
    checks = {r.check: r.violations for r in jobs.star_integrity_check(spark, data_root("odd")).collect()}
    assert len(checks) == 15 and not any(checks.values())
