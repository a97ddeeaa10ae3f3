"""Approximate jobs stay within their stated error; models are checked against exact answers."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans.models import catalog_fuzzy_match, least_squares

from .conftest import data_root


def rank_window_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    r = math.ceil(q * n)
    slack = math.ceil(0.01 * n)
    lo, hi = max(1, r - slack), min(n, r + slack)
    return values[lo - 1] <= got <= values[hi - 1]


def test_sales_percentiles_within_rank_tolerance(spark):
    root = data_root("sf0.01")
    got = {r.genre: r for r in jobs.approx_sales_percentiles_by_genre(spark, root).collect()}
    silver = jobs.silver_sales(spark, root).select("genre", "global_sales").toPandas()
    for genre, part in silver.groupby("genre", dropna=False):
        key = None if isinstance(genre, float) and math.isnan(genre) else genre
        row = got[key]
        vals = part.global_sales.tolist()
        assert row.n == len(vals)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert rank_window_ok(vals, q, v)


def test_distinct_titles_within_five_percent(spark):
    root = data_root("sf0.01")
    got = {r.platform: r.distinct_titles_est for r in jobs.approx_distinct_titles_by_platform(spark, root).collect()}
    exact = jobs.silver_sales(spark, root).groupBy("platform").agg(F.countDistinct("name").alias("n")).collect()
    for r in exact:
        assert abs(got[r.platform] - r.n) <= 0.05 * r.n


def test_top_games_report_every_heavy_game(spark):
    root = data_root("sf0.01")
    pop = spark.read.parquet(f"{root}/popularity_records.parquet")
    total = pop.select("id").distinct().count()
    exact = {r.game_id: r.n for r in pop.groupBy("game_id").agg(F.countDistinct("id").alias("n")).collect()}
    got = {r.game_id: r.record_count_est for r in jobs.approx_top_games_by_records(spark, root).collect()}
    for g, n in exact.items():
        if n >= 0.01 * total:
            assert g in got and abs(got[g] - n) <= 0.01 * n
    assert all(exact[g] >= 0.005 * total for g in got)


def test_daily_active_games_within_five_percent(spark):
    root = data_root("sf0.001")
    got = {r.day: r.active_games_est for r in jobs.approx_daily_active_games(spark, root).collect()}
    pop = spark.read.parquet(f"{root}/popularity_records.parquet")
    exact = pop.groupBy(F.to_date("calculated_at").alias("day")).agg(F.countDistinct("game_id").alias("n")).collect()
    assert len(got) == len(exact)
    for r in exact:
        assert abs(got[r.day] - r.n) <= 0.05 * r.n


def test_least_squares_matches_numpy(spark):
    rnd = np.random.default_rng(5)
    x = rnd.normal(size=(300, 3)) * [1.0, 1e6, 0.001]
    y = 2.0 + x @ [0.5, -3e-6, 400.0] + rnd.normal(scale=0.1, size=300)
    df = spark.createDataFrame([tuple(map(float, row)) + (float(t),) for row, t in zip(x, y)], "a double, b double, c double, y double")
    got = dict(least_squares(df, "y", ["a", "b", "c"]))
    design = np.column_stack([np.ones(300), x])
    want = np.linalg.lstsq(design, y, rcond=None)[0]
    for name, w in zip(["intercept", "a", "b", "c"], want):
        assert got[name] == pytest.approx(w, rel=1e-6, abs=1e-9)


def test_least_squares_rank_deficient_gives_nulls(spark):
    rows = [(float(i), 2.0 * i, float(i % 3), float(i)) for i in range(20)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    assert all(v is None for _, v in least_squares(df, "y", ["a", "b", "c"]))


def test_regression_job_returns_five_terms(spark):
    rows = jobs.sales_popularity_regression(spark, data_root("sf0.01")).collect()
    assert [r.term for r in rows] == ["intercept", "want_to_play_score", "played_score", "total_reviews_score", "rating"]


def test_hit_model_ranks_held_out_titles(spark):
    from starmart.plans.models import hit_probability_pipeline, with_model_features

    rnd = random.Random(9)
    rows = []
    for i in range(800):
        hype = rnd.uniform(0, 1000)
        rating = rnd.uniform(0, 100)
        hit = 1.0 if hype + 5 * rating + rnd.gauss(0, 150) > 900 else 0.0
        rows.append((f"t{i}", rnd.choice(["Wii", "PS2", "PC"]), hype, rating, hit))
    df = with_model_features(spark.createDataFrame(rows, "game_name string, platform_name string, hype double, rating double, label double"))
    train, test = df.randomSplit([0.7, 0.3], seed=3)
    model = hit_probability_pipeline().fit(train)
    scored = model.transform(test).select("label", F.col("probability").alias("p")).toPandas()
    scored["p1"] = scored.p.map(lambda v: float(v[1]))
    pos, neg = scored[scored.label == 1].p1.values, scored[scored.label == 0].p1.values
    auc = np.mean([[1.0 if a > b else 0.5 if a == b else 0.0 for b in neg] for a in pos])
    assert auc > 0.85


def test_clusters_cover_every_title_once(spark):
    root = data_root("sf0.01")
    seg = jobs.title_popularity_clusters(spark, root)
    fact_titles = jobs.fact_game_stats(spark, root).join(jobs.dim_game(spark, root), "game_key").select("game_name").distinct()
    assert seg.count() == fact_titles.count() == seg.select("game_name").distinct().count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= set(range(4))


def test_fuzzy_match_links_typos_and_spelling(spark):
    # Made-up titles: one exact, one case and spacing variant, one typo, one unrelated.
    sales = spark.createDataFrame([("Star Quest",), ("Moon  Runner",), ("Dragon Tale",), ("Nothing Alike",)], "name string")
    catalog = spark.createDataFrame(
        [(1, "Star Quest"), (2, "moon runner"), (3, "Dragon Tail"), (4, "Dragn Tale"), (5, "Other Game"), (6, "dragon tale")],
        "id long, name string")
    got = {(r.sales_name, r.catalog_name): r.match_kind for r in catalog_fuzzy_match(sales, catalog).collect()}
    assert got == {
        ("Moon  Runner", "moon runner"): "normalized",
        ("Dragon Tale", "Dragn Tale"): "edit",
        ("Dragon Tale", "dragon tale"): "normalized",
    }


def test_fuzzy_match_keeps_sequels_apart(spark):
    # Made-up titles: sequels, one numeral in two writings, a short name, edits at both ends.
    sales = spark.createDataFrame(
        [("Kick Off 10",), ("Sky Saga II",), ("Road V",), ("Gob",), ("Harbour Lights",)], "name string")
    catalog = spark.createDataFrame(
        [(1, "Kick Off 11"), (2, "Sky Saga III"), (3, "Sky Saga"), (4, "Road 5"), (5, "Gab"), (6, "Kick Of 10"),
         (7, "arbour Lights"), (8, "Harbour Lightss"), (9, "Parbour Lights"), (10, "Harbour Light")], "id long, name string")
    got = {(r.sales_name, r.catalog_name) for r in catalog_fuzzy_match(sales, catalog).collect()}
    assert got == {
        ("Kick Off 10", "Kick Of 10"), ("Road V", "Road 5"),
        *(("Harbour Lights", n) for n in ("arbour Lights", "Harbour Lightss", "Parbour Lights", "Harbour Light")),
    }
