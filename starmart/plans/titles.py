"""Analyses of single titles: their peers, the trend of interest in them, and their series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import MICROS_PER_DAY, percent
from ..operators.latest import with_latest_before
from ..operators.neighbours import nearest_in_group
from ..session import reuse
from . import layers as L
from .gold import NamedFact
from .reports import popularity_score_normalized

SCORES = ["rating_score", "hype_score", "engagement_score"]
INTEREST_METRICS = ["want_to_play_score", "played_score"]


def comparable_titles(gold: NamedFact, bronze_catalog: DataFrame, peers: int = 5) -> DataFrame:
    """The titles of the same genre closest to each scored title in quality, hype and engagement.

    Scored titles have a rating and both popularity scores. Scores are put on a 0 to 100 scale
    over the whole catalog; the search is exact (:mod:`starmart.operators.neighbours`).
    """
    catalog = reuse(bronze_catalog)
    scored = catalog.dropna(subset=["rating", *INTEREST_METRICS]).select("id")
    scores = (
        popularity_score_normalized(L.silver_catalog_candidates(catalog)).join(scored, "id", "left_semi")
        .select(F.col("name").alias("game_name"), *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in SCORES])
    )
    sales = gold.fact.groupBy("genre_name", "game_name").agg(F.sum("global_sales").alias("peer_sales"))
    titles = reuse(sales.join(scores, "game_name"))
    found = nearest_in_group(titles, "genre_name", "game_name", SCORES, extent=101.0, k=peers)
    return found.join(
        titles.select("genre_name", F.col("game_name").alias("peer"), "peer_sales"), ["genre_name", "peer"]
    ).select("genre_name", "game_name", "peer_rank", F.col("peer").alias("peer_name"), "distance", "peer_sales")


def interest_measurements(popularity: DataFrame, types: DataFrame, best: DataFrame) -> DataFrame:
    """Want-to-play and played scores of sold titles, each measurement once: ``id, game_id, metric, calculated_at, score``."""
    # The list of metrics has a few rows, whatever the number of measurements.
    kinds = types.select(
        F.col("id").alias("popularity_type"), L.metric_name(F.col("id"), F.col("name")).alias("metric")
    ).where(F.col("metric").isin(INTEREST_METRICS))
    measured = popularity.where("value IS NOT NULL").join(F.broadcast(kinds), "popularity_type")
    return L.popularity_for_titles(measured, best).dropDuplicates(["id"]).select(
        "id", "game_id", "metric", "calculated_at", (F.col("value") * float(L.SCORE_SCALE)).alias("score")
    )


def title_interest_trend(interest: DataFrame, best: DataFrame) -> DataFrame:
    """Count, mean and least-squares slope per day of each title's interest scores.

    Times count in microseconds from the first measurement of the title and metric: such
    numbers are exact, and small enough for moments to keep their precision. All aggregates
    combine before the shuffle, so the most measured title is no burden.
    """
    interest = reuse(interest)
    key = ["game_id", "metric"]
    start = interest.groupBy(*key).agg(F.min("calculated_at").alias("start"))
    elapsed = (F.unix_micros("calculated_at") - F.unix_micros("start")).cast("double")
    trends = interest.join(start, key).withColumn("elapsed", elapsed).groupBy(*key).agg(
        F.count(F.lit(1)).alias("measurement_count"),
        F.avg("score").alias("mean_score"),
        F.when(F.max("elapsed") > 0, F.regr_slope("score", "elapsed") * MICROS_PER_DAY).alias("trend_per_day"),
    )
    names = best.select(F.col("id").alias("game_id"), "name")
    return trends.join(names, "game_id").select(
        "game_id", "name", "metric", "measurement_count", "mean_score", "trend_per_day"
    )


def interest_before_play(interest: DataFrame) -> DataFrame:
    """Each played score with the want-to-play score last measured before it for the same title."""
    wanted = F.struct(F.col("id").alias("wanted_id"), F.col("calculated_at").alias("wanted_at"),
                      F.col("score").alias("want_to_play_score"))
    paired = with_latest_before(
        interest, "game_id", "calculated_at", "id", F.col("metric") == "want_to_play_score", wanted, "wanted")
    return paired.select(
        F.col("id").alias("played_id"), "game_id", F.col("calculated_at").alias("played_at"),
        F.col("score").alias("played_score"), "wanted.*",
    )


def series_name(title: Column) -> Column:
    """A title without what follows its first colon and without a number at its end.

    Numbers are digits or the capitals I, V and X, as a word of their own after another one.
    """
    main = F.trim(F.substring_index(title, ":", 1))
    return F.regexp_replace(main, r"(?<=[^ ]) +(?:[0-9]+|[IVX]+)\z", "")


def sequel_performance(gold: NamedFact) -> DataFrame:
    """Unit sales of each title of a series compared with the title before it."""
    titles = gold.fact_with("date").groupBy("game_name").agg(
        F.min("full_date").alias("release_date"), F.sum("global_sales").alias("total_sales")
    )
    order = Window.partitionBy("series_name").orderBy("release_date", "game_name")
    placed = titles.withColumn("series_name", series_name(F.col("game_name"))).select(
        "*", F.row_number().over(order).alias("installment"),
        F.lag("total_sales").over(order).alias("previous_sales"), F.lead("game_name").over(order).alias("_next"),
    )
    growth = percent(F.col("total_sales") - F.col("previous_sales"), F.col("previous_sales"))
    return placed.where("installment > 1 OR _next IS NOT NULL").select(
        "series_name", "installment", "game_name", "release_date", "total_sales", "previous_sales", growth.alias("growth_pct")
    )
