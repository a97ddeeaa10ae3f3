"""Jobs with open surrogate keys: compared with SQL through their natural keys."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import sql
from starmart.plans.gold import Gold
from starmart.plans.mart import Mart
from starmart.plans.models import title_popularity_clusters

from .compare import diff, duckdb_rows
from .conftest import data_root


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_fact_matches_sql_by_natural_keys(spark, sample):
    root = data_root(sample)
    gold = Mart(spark, root).gold
    named = gold.fact_with("game", "platform", "genre", "publisher").select(
        "game_name", "platform_name", "genre_name", "publisher_name", "release_date_key",
        "na_sales", "eu_sales", "jp_sales", "other_sales", "global_sales",
        "rating", "rating_count", "want_to_play_score", "played_score", "total_reviews_score",
    )
    _, expected = duckdb_rows(root, sql.keyed_statement("fact_by_name"))
    assert gold.fact.count() == named.count()
    assert not diff(named.collect(), expected)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_dimension_members_match_sql(spark, sample):
    root = data_root(sample)
    m = Mart(spark, root)
    got = (
        m.dim_game.select(F.lit("game").alias("dimension"), F.col("game_name").alias("member"))
        .unionByName(m.dim_platform.select(F.lit("platform").alias("dimension"), F.col("platform_name").alias("member")))
        .unionByName(m.dim_genre.select(F.lit("genre").alias("dimension"), F.col("genre_name").alias("member")))
        .unionByName(m.dim_publisher.select(F.lit("publisher").alias("dimension"), F.col("publisher_name").alias("member")))
    )
    _, expected = duckdb_rows(root, sql.keyed_statement("dimension_members"))
    assert not diff(got.collect(), expected)


def test_regression_matches_numpy_on_sample(spark):
    root = data_root("sf0.01")
    fact = jobs.fact_game_stats(spark, root).select(
        "global_sales", "want_to_play_score", "played_score", "total_reviews_score", "rating").toPandas()
    design = np.column_stack([np.ones(len(fact)), fact[["want_to_play_score", "played_score",
                                                        "total_reviews_score", "rating"]].to_numpy(float)])
    want = np.linalg.lstsq(design, np.log(fact.global_sales.to_numpy(float)), rcond=None)[0]
    got = [r.coefficient for r in jobs.sales_popularity_regression(spark, root).collect()]
    assert got == pytest.approx(list(want), rel=1e-6, abs=1e-12)


def test_clusters_recover_planted_segments(spark):
    # Made-up titles in four well separated groups of sales, rating, hype and engagement.
    rows, games = [], []
    centers = [(1e6, 10.0, 1.0, 1.0), (9e6, 10.0, 1.0, 1.0), (1e6, 90.0, 90.0, 1.0), (1e6, 10.0, 1.0, 90.0)]
    for g, (s, r, h, e) in enumerate(centers):
        for i in range(25):
            key = g * 100 + i
            games.append((key, f"title {g}-{i}"))
            rows.append((key, int(s + i * 1000), r + i * 0.01, h + i * 0.01, e + i * 0.01))
    fact = spark.createDataFrame(rows, "game_key long, global_sales long, rating double, "
                                       "want_to_play_score double, played_score double")
    dim_game = spark.createDataFrame(games, "game_key long, game_name string")
    empty = spark.createDataFrame([], "k long")
    gold = Gold(fact=fact, dim_game=dim_game, dim_platform=empty, dim_genre=empty, dim_publisher=empty, dim_date=empty)
    seg = {r.game_name: r.segment for r in title_popularity_clusters(gold).collect()}
    groups = [{seg[f"title {g}-{i}"] for i in range(25)} for g in range(4)]
    assert all(len(s) == 1 for s in groups)
    assert len(set().union(*groups)) == 4
