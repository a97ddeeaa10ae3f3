"""The whole pipeline on the hand-made fixture gives the values worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.functions.rules import RuleViolation
from starmart.plans import reports as R
from starmart.plans.mart import Mart
from starmart.plans.refresh import Warehouse, refresh
from starmart.sources.tables import RawTables

from .fixture import CATALOG, SALES, write_fixture


@pytest.fixture(scope="module")
def mart(spark, tmp_path_factory):
    root = write_fixture(spark, str(tmp_path_factory.mktemp("edge")))
    return Mart(spark, root)


def test_silver_layers(mart):
    assert sorted(r.id for r in mart.silver_sales.collect()) == [1, 2, 3, 4, 5, 8]
    alpha_psv = mart.silver_sales.filter("id = 2").first()
    assert alpha_psv.na_sales == 2_009_999 and alpha_psv.global_sales == 4_019_999
    assert sorted(r.id for r in mart.silver_catalog.collect()) == [11, 20, 30, 40]
    alpha = mart.silver_catalog.filter("id = 11").first()
    assert alpha.want_to_play_score == 2_500_000.0
    assert alpha.played_score == 1_250_000.0
    assert alpha.total_reviews_score == 0.5
    assert "34_score" not in mart.silver_catalog.columns
    beta = mart.silver_catalog.filter("id = 20").first()
    assert beta.rating == 0.0 and beta.rating_count == 0 and beta.want_to_play_score == 0.0


def test_dimensions_and_fact(mart):
    assert mart.dim_game.count() == 5
    assert mart.dim_platform.count() == 6
    assert mart.dim_genre.count() == 5
    assert mart.dim_publisher.count() == 3
    assert mart.dim_publisher.filter(F.col("publisher_name").isNull()).count() == 1
    psv = mart.dim_platform.filter("platform_name = 'PSV'").first()
    assert (psv.platform_category, psv.manufacturer) == ("Console", "Sony")
    pc = mart.dim_platform.filter("platform_name = 'PC'").first()
    assert (pc.platform_category, pc.manufacturer) == ("PC", "Other")
    bounds = mart.dim_date.agg(F.count(F.lit(1)), F.min("full_date"), F.max("full_date")).first()
    assert bounds[0] == 9089 and str(bounds[1]) == "1982-01-01" and str(bounds[2]) == "2006-11-19"
    assert mart.fact_game_stats.count() == 4
    assert mart.fact_game_stats.filter(F.col("release_date_key").isNull()).count() == 1


@pytest.mark.parametrize("fact", ["gold", "named_fact"])
def test_reports(mart, fact):
    gold = getattr(mart, fact)
    assert [tuple(r) for r in R.sales_by_genre(gold).collect()] == [
        ("Sports", 14_019_999), ("Puzzle", 3_000_000), ("Shooter", 2_000_000)]
    assert {r.platform_name: (r.avg_sales_per_game, r.title_count) for r in R.platform_performance(gold).collect()} == {
        "Wii": (10_000_000, 1), "PSV": (4_019_999, 1), "GB": (3_000_000, 1), "PC": (2_000_000, 1)}
    assert [(r.region, r.region_sales) for r in R.regional_share(gold).collect()] == [
        ("North America", 9_009_999), ("Europe", 5_250_000), ("Japan", 2_760_000), ("Other", 2_000_000)]
    assert round(R.top_decile_share(gold).first()[0], 4) == 52.5762
    assert R.publisher_performance(gold).count() == 0
    perf = [tuple(r) for r in R.game_performance_data(gold).collect()]
    assert perf[0] == ("Alpha", "Sports", "Acme", "PSV", 2006, 4.02, 14.6, 100.0, 100.0, 100.0, 85.4)
    assert sorted(perf[1:]) == sorted([
        ("Alpha", "Sports", "Acme", "Wii", 2006, 10.0, 100.0, 100.0, 100.0, 100.0, 0.0),
        ("Beta, Jr.", "Puzzle", "Bolt", "GB", 1989, 3.0, 0.0, 0.0, 0.0, 0.0, 0.0)])


def test_star_is_sound(mart):
    checks = {r.check: r.violations for r in R.star_integrity_check(mart.gold).collect()}
    assert len(checks) == 15 and not any(checks.values())


def test_genre_trend_of_regions(spark, tmp_path):
    port = (20, "Beta, Jr.", "Wii", 2007.0, "Racing", "Bolt", 3.00, 0.00, 0.00, 0.00, 3.00)
    root = write_fixture(spark, str(tmp_path / "trend"), sales=[*SALES, port])
    rows = jobs.region_genre_trend(spark, root).where("release_year = 1989").collect()
    assert {(r.region, r.genre_name): (r.region_sales, r.genre_share) for r in rows} == {
        ("North America", "Puzzle"): (1_000_000, 25.0), ("North America", "Racing"): (3_000_000, 75.0),
        ("Europe", "Puzzle"): (500_000, 100.0), ("Europe", "Racing"): (0, 0.0),
        ("Japan", "Puzzle"): (1_250_000, 100.0), ("Japan", "Racing"): (0, 0.0),
        ("Other", "Puzzle"): (250_000, 100.0), ("Other", "Racing"): (0, 0.0),
    }


def test_results_ignore_session_time_zone(spark, mart):
    before = sorted(tuple(r) for r in mart.silver_catalog.collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        fresh = Mart(spark, mart.raw.root)
        assert sorted(tuple(r) for r in fresh.silver_catalog.collect()) == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_refresh_writes_all_layers_and_reruns_identically(spark, mart, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    first = {r.table_name: r.row_count for r in refresh(spark, mart.raw, warehouse).collect()}
    assert first["silver_sales"] == 6 and first["fact_game_stats"] == 4 and first["game_performance_data"] == 3
    fact_before = sorted(tuple(r) for r in warehouse.read("fact_game_stats").collect())
    second = {r.table_name: r.row_count for r in refresh(spark, mart.raw, warehouse).collect()}
    assert first == second
    assert sorted(tuple(r) for r in warehouse.read("fact_game_stats").collect()) == fact_before


def test_catalog_rule_violation_fails_before_replacing(spark, tmp_path):
    good_root = write_fixture(spark, str(tmp_path / "good"))
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    refresh(spark, RawTables(spark, good_root), warehouse)
    before = sorted(tuple(r) for r in warehouse.read("silver_catalog").collect())
    broken = [(i, n, d, -1.0 if i == 11 else r, c) for i, n, d, r, c in CATALOG]
    bad_root = write_fixture(spark, str(tmp_path / "bad"), catalog=broken)
    counts = {r.rule: r.violating_rows for r in jobs.catalog_rule_check(spark, bad_root).collect()}
    assert counts["valid_rating"] == 1 and sum(counts.values()) == 1
    with pytest.raises(RuleViolation):
        refresh(spark, RawTables(spark, bad_root), warehouse)
    assert sorted(tuple(r) for r in warehouse.read("silver_catalog").collect()) == before


def test_no_popularity_gives_zero_scores(spark, tmp_path):
    root = write_fixture(spark, str(tmp_path / "nopop"), popularity=[])
    m = Mart(spark, root)
    rows = m.silver_catalog.collect()
    assert rows and all(r.want_to_play_score == 0.0 and r.played_score == 0.0 for r in rows)
    perf = R.game_performance_data(m.gold).collect()
    assert all(r.pre_launch_hype is None and r.player_engagement is None for r in perf)
