"""Runnable jobs: each takes a session and the folder holding the raw tables.

Every job returns a lazy DataFrame over the whole input tables (except where a
job's purpose is to write tables, which it does before returning them). These
are the entry points a scheduler or a notebook calls; the functions they
compose live in :mod:`starmart.plans` and :mod:`starmart.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .plans import ingest as I
from .plans import layers as L
from .plans import models as M
from .plans import profiles as P
from .plans import publishers as B
from .plans import reports as R
from .plans import titles as T
from .plans.gold import release_date_bounds as _release_date_bounds
from .plans.mart import Mart
from .plans.history import SalesHistory
from .plans.refresh import Warehouse, refresh, refresh_from, refresh_with_exports
from .session import scratch_path
from .sources.csv_files import read_sales_csv
from .sources.csv_lines import bad_rows, good_rows, parse_lines
from .sources.json_records import read_json_records
from .sources.tables import CATALOG_SCHEMA, RawTables
from .streaming.csv_drops import sales_csv_incremental_ingest
from .streaming.popularity import (
    approx_daily_active_games,
    interest_surges,
    popularity_daily_stream,
    popularity_hot_games_window,
    popularity_latest_stream,
    popularity_stream_wide,
)

__all__ = [
    "approx_daily_active_games",
    "interest_surges",
    "popularity_daily_stream",
    "popularity_hot_games_window",
    "popularity_latest_stream",
    "popularity_stream_wide",
    "sales_csv_incremental_ingest",
]


# ------------------------------------------------------------ sales ingestion


def bronze_sales_load(spark: SparkSession, root: str) -> DataFrame:
    """Landed sales export with missing markers as NULL."""
    return Mart(spark, root).bronze_sales


def sales_csv_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the good lines of the CSV export drops."""
    return good_rows(parse_lines(RawTables(spark, root).sales_csv_lines()))


def sales_csv_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """CSV export lines that cannot be parsed, with the reason."""
    return bad_rows(parse_lines(RawTables(spark, root).sales_csv_lines()))


def bronze_sales_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Bronze sales with corrections and new rows from the CSV drops merged by Rank."""
    raw = RawTables(spark, root)
    return I.bronze_sales_upsert(L.bronze_sales(raw.title_sales()), I.csv_good_rows_with_landing(raw.sales_csv_lines()))


def sales_correction_audit(spark: SparkSession, root: str) -> DataFrame:
    """Old and new global sales of every Rank the CSV drops restate."""
    raw = RawTables(spark, root)
    return I.sales_correction_audit(L.bronze_sales(raw.title_sales()),
                                    I.csv_good_rows_with_landing(raw.sales_csv_lines()))


def export_distribution_shift(spark: SparkSession, root: str) -> DataFrame:
    """Export files whose figures are distributed unlike the stored sales: changed units or a partial export."""
    raw = RawTables(spark, root)
    return I.export_distribution_shift(L.bronze_sales(raw.title_sales()), good_rows(parse_lines(raw.sales_csv_lines())))


def sales_history(spark: SparkSession, root: str, history_root: str | None = None) -> DataFrame:
    """Every version of each sales row, after adding the export files to the history stored at ``history_root``."""
    raw = RawTables(spark, root)
    history = SalesHistory(spark, history_root or scratch_path(spark, "sales-history"))
    history.add_original(L.bronze_sales(raw.title_sales()))
    history.add_exports(raw.sales_csv_lines())
    return history.versions()


def silver_sales(spark: SparkSession, root: str) -> DataFrame:
    return Mart(spark, root).silver_sales


def silver_sales_rule_counts(spark: SparkSession, root: str) -> DataFrame:
    return L.sales_rule_counts(Mart(spark, root).bronze_sales)


def sales_rejects(spark: SparkSession, root: str) -> DataFrame:
    return L.sales_rejects(Mart(spark, root).bronze_sales)


# ------------------------------------------------------------ catalog enrichment


def catalog_name_match(spark: SparkSession, root: str) -> DataFrame:
    return Mart(spark, root).catalog_name_match


def catalog_best_record(spark: SparkSession, root: str) -> DataFrame:
    return Mart(spark, root).catalog_best_record


def rating_coverage(spark: SparkSession, root: str) -> DataFrame:
    m = Mart(spark, root)
    return L.rating_coverage(m.catalog_name_match, m.catalog_best_record)


def popularity_for_titles(spark: SparkSession, root: str) -> DataFrame:
    return Mart(spark, root).popularity_for_titles


def metric_column_names(spark: SparkSession, root: str) -> DataFrame:
    return Mart(spark, root).metric_column_names


def popularity_wide(spark: SparkSession, root: str) -> DataFrame:
    return Mart(spark, root).popularity_wide


def bronze_catalog(spark: SparkSession, root: str) -> DataFrame:
    return Mart(spark, root).bronze_catalog


def silver_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Silver catalog; raises if any fail rule is broken."""
    rows = Mart(spark, root).silver_catalog
    L.CATALOG_RULES.assert_clean(rows)
    return rows


def catalog_rule_check(spark: SparkSession, root: str) -> DataFrame:
    return L.catalog_rule_counts(Mart(spark, root).silver_catalog_candidates)


def release_date_bounds(spark: SparkSession, root: str) -> DataFrame:
    return _release_date_bounds(Mart(spark, root).gold_catalog)


# ------------------------------------------------------------ gold


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return Mart(spark, root).dim_date


def dim_platform(spark: SparkSession, root: str) -> DataFrame:
    return Mart(spark, root).dim_platform


def dim_genre(spark: SparkSession, root: str) -> DataFrame:
    return Mart(spark, root).dim_genre


def dim_publisher(spark: SparkSession, root: str) -> DataFrame:
    return Mart(spark, root).dim_publisher


def dim_game(spark: SparkSession, root: str) -> DataFrame:
    return Mart(spark, root).dim_game


def fact_game_stats(spark: SparkSession, root: str) -> DataFrame:
    return Mart(spark, root).fact_game_stats


def _warehouse(spark: SparkSession, root: str | None) -> Warehouse:
    return Warehouse(spark, root or scratch_path(spark, "warehouse"))


def gold_refresh(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Rebuild every layer under ``warehouse_root`` (a new folder under the checkpoint root by default)."""
    return refresh(spark, RawTables(spark, root), _warehouse(spark, warehouse_root))


def sales_export_refresh(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Merge the CSV export files into the stored sales, rebuild every layer and report rows and unit sales."""
    return refresh_with_exports(RawTables(spark, root), _warehouse(spark, warehouse_root))


def refresh_from_csv(spark: SparkSession, root: str, csv_path: str, warehouse_root: str | None = None) -> DataFrame:
    """Rebuild every layer from a whole sales export in CSV files and report rows and unit sales.

    The catalog and popularity tables are read from ``root``.
    """
    return refresh_from(RawTables(spark, root), _warehouse(spark, warehouse_root), read_sales_csv(spark, csv_path))


# ------------------------------------------------------------ reports over gold


def _gold_report(fn):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return fn(Mart(spark, root).named_fact)
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


game_performance_data = _gold_report(R.game_performance_data)
top_decile_share = _gold_report(R.top_decile_share)
sales_deciles = _gold_report(R.sales_deciles)
sales_by_genre = _gold_report(R.sales_by_genre)
platform_performance = _gold_report(R.platform_performance)
regional_share = _gold_report(R.regional_share)
regional_share_intervals = _gold_report(R.regional_share_intervals)
publisher_performance = _gold_report(R.publisher_performance)
genre_region_share = _gold_report(R.genre_region_share)
sales_tiers = _gold_report(R.sales_tiers)
popularity_sales_correlation = _gold_report(R.popularity_sales_correlation)
genre_region_index = _gold_report(R.genre_region_index)
sales_by_year_genre = _gold_report(R.sales_by_year_genre)
platform_category_share = _gold_report(R.platform_category_share)
manufacturer_region_share = _gold_report(R.manufacturer_region_share)
decade_platform_sales = _gold_report(R.decade_platform_sales)
top_titles_per_genre = _gold_report(R.top_titles_per_genre)
top_publishers_per_region = _gold_report(R.top_publishers_per_region)
multiplatform_vs_exclusive = _gold_report(R.multiplatform_vs_exclusive)
publisher_genre_concentration = _gold_report(R.publisher_genre_concentration)
rating_band_sales = _gold_report(R.rating_band_sales)
hype_sales_quadrants = _gold_report(R.hype_sales_quadrants)
release_month_seasonality = _gold_report(R.release_month_seasonality)
publisher_yearly_rank = _gold_report(R.publisher_yearly_rank)
genre_yoy_growth = _gold_report(R.genre_yoy_growth)
cumulative_platform_sales = _gold_report(R.cumulative_platform_sales)
sales_pareto_titles = _gold_report(R.sales_pareto_titles)
sales_rollup = _gold_report(R.sales_rollup)
region_genre_trend = _gold_report(R.region_genre_trend)


def star_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    return R.star_integrity_check(Mart(spark, root).gold)


def unmatched_sales_titles(spark: SparkSession, root: str) -> DataFrame:
    m = Mart(spark, root)
    return R.unmatched_sales_titles(m.silver_sales, m.gold_catalog)


def popularity_score_normalized(spark: SparkSession, root: str) -> DataFrame:
    return R.popularity_score_normalized(Mart(spark, root).gold_catalog)


def popularity_type_coverage(spark: SparkSession, root: str) -> DataFrame:
    m = Mart(spark, root)
    return R.popularity_type_coverage(m.bronze_catalog, m.score_names)


# ------------------------------------------------------------ single titles


def comparable_titles(spark: SparkSession, root: str) -> DataFrame:
    """The five titles of its genre most like each scored title, with their sales."""
    m = Mart(spark, root)
    return T.comparable_titles(m.named_fact, m.scored_catalog)


def title_interest_trend(spark: SparkSession, root: str) -> DataFrame:
    """Whether players' interest in each sold title rises or falls."""
    m = Mart(spark, root)
    return T.title_interest_trend(m.interest, m.catalog_best_record)


def interest_before_play(spark: SparkSession, root: str) -> DataFrame:
    """How much a title was wanted when players' interest in playing it was measured."""
    return T.interest_before_play(Mart(spark, root).interest)


def sequel_performance(spark: SparkSession, root: str) -> DataFrame:
    """Sales of each title of a series against the title before it."""
    return T.sequel_performance(Mart(spark, root).named_fact)


# ------------------------------------------------------------ profiles


def sales_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return P.sales_null_profile(RawTables(spark, root).title_sales())


def exact_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return P.exact_duplicate_report({
        "title_sales": raw.title_sales(),
        "catalog_records": raw.catalog_records(),
        "popularity_records": raw.popularity_records(),
        "popularity_types": raw.popularity_types(),
        "sales_csv_lines": raw.sales_csv_lines(),
    })


def catalog_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    return P.catalog_name_collisions(RawTables(spark, root).catalog_records())


def popularity_orphans(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return P.popularity_orphans(raw.popularity_records(), raw.catalog_records())


def popularity_cell_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return P.popularity_cell_conflicts(RawTables(spark, root).popularity_records())


def most_measured_games(spark: SparkSession, root: str) -> DataFrame:
    return P.most_measured_games(RawTables(spark, root).popularity_records())


def late_popularity_records(spark: SparkSession, root: str) -> DataFrame:
    return P.late_popularity_records(RawTables(spark, root).popularity_records())


def publisher_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return P.publisher_name_variants(RawTables(spark, root).title_sales())


def publisher_identities(spark: SparkSession, root: str) -> DataFrame:
    """One shared name for all spellings of each publisher."""
    return B.publisher_identities(Mart(spark, root).bronze_sales)


def name_mismatch_candidates(spark: SparkSession, root: str) -> DataFrame:
    m = Mart(spark, root)
    return P.name_mismatch_candidates(m.silver_sales, m.raw.catalog_records())


def approx_distinct_titles_by_platform(spark: SparkSession, root: str) -> DataFrame:
    return P.approx_distinct_titles_by_platform(Mart(spark, root).silver_sales)


def approx_sales_percentiles_by_genre(spark: SparkSession, root: str) -> DataFrame:
    return P.approx_sales_percentiles_by_genre(Mart(spark, root).silver_sales)


def approx_popularity_quantiles_by_type(spark: SparkSession, root: str) -> DataFrame:
    return P.approx_popularity_quantiles_by_type(RawTables(spark, root).popularity_records())


def approx_top_games_by_records(spark: SparkSession, root: str) -> DataFrame:
    return P.approx_top_games_by_records(RawTables(spark, root).popularity_records())



# ------------------------------------------------------------ models


def sales_popularity_regression(spark: SparkSession, root: str) -> DataFrame:
    return M.sales_popularity_regression(Mart(spark, root).named_fact)


def hit_probability_model(spark: SparkSession, root: str) -> DataFrame:
    return M.hit_probability_model(Mart(spark, root).named_fact)


def title_popularity_clusters(spark: SparkSession, root: str) -> DataFrame:
    return M.title_popularity_clusters(Mart(spark, root).named_fact)


def catalog_fuzzy_match(spark: SparkSession, root: str) -> DataFrame:
    m = Mart(spark, root)
    return M.catalog_fuzzy_match(m.silver_sales, m.raw.catalog_records())


def catalog_json_landing(spark: SparkSession, landed_path: str) -> DataFrame:
    """Catalog records landed as JSON lines at ``landed_path``, under the declared schema."""
    return read_json_records(spark, landed_path, CATALOG_SCHEMA, required=["id"])


def bronze_sales_from_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Sales export CSV files at ``csv_path`` landed as bronze rows (missing markers as NULL)."""
    return read_sales_csv(spark, csv_path)


genre_platform_affinity = _gold_report(R.genre_platform_affinity)


def publisher_catalog_coverage(spark: SparkSession, root: str) -> DataFrame:
    m = Mart(spark, root)
    return R.publisher_catalog_coverage(m.silver_sales, m.gold_catalog)


def title_release_spread(spark: SparkSession, root: str) -> DataFrame:
    return R.title_release_spread(Mart(spark, root).silver_sales)


def platform_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return R.platform_lifecycle(Mart(spark, root).silver_sales)
