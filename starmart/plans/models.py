"""Models over the mart: sales regression, hit classifier, title segments, fuzzy name links.

The regression needs only first and second moments, so Spark computes them in
one distributed aggregate (a fixed number of values, whatever the row count)
and the 5x5 system is solved on the driver. The classifier and the segments
use Spark ML estimators, which train on partitioned data. Fuzzy matching is an
equi-join on deletion variants of normalised names, so similar names meet
without comparing all pairs.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import nfc
from ..operators.ranking import global_bounds, minmax_scaled
from ..session import reuse
from .gold import Gold, NamedFact

REGRESSION_TERMS = ["want_to_play_score", "played_score", "total_reviews_score", "rating"]
HIT_THRESHOLD = 5_000_000


def least_squares(df: DataFrame, target: str, features: list[str]) -> list[tuple[str, float | None]]:
    """Ordinary least squares of ``target`` on ``features`` with an intercept.

    Uses the centred normal equations built from means and population
    covariances (numerically stable one-pass aggregates). Returns
    ``[("intercept", b0), (feature, b), ...]``; every coefficient is ``None``
    when there are fewer rows than terms or the design is rank deficient.
    """
    cols = features + [target]
    complete = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna()
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m_{c}") for c in cols]
    for i, a in enumerate(cols):
        for b in cols[i:]:
            aggs.append(F.covar_pop(a, b).alias(f"c_{a}__{b}"))
    row = complete.agg(*aggs).first()
    k = len(features)
    names = ["intercept"] + features
    n = row["n"] or 0
    if n < k + 1:
        return [(t, None) for t in names]

    def cov(a, b):
        v = row[f"c_{a}__{b}"] if f"c_{a}__{b}" in row.asDict() else row[f"c_{b}__{a}"]
        return float(v)

    sxx = np.array([[cov(a, b) for b in features] for a in features])
    sxy = np.array([cov(a, target) for a in features])
    scale = np.sqrt(np.diag(sxx))
    if np.any(scale <= 0) or not np.all(np.isfinite(sxx)):
        return [(t, None) for t in names]
    corr = sxx / np.outer(scale, scale)
    if np.linalg.matrix_rank(corr, tol=1e-10) < k:
        return [(t, None) for t in names]
    beta_std = np.linalg.solve(corr, sxy / scale)
    beta = beta_std / scale
    means = np.array([float(row[f"m_{c}"]) for c in features])
    b0 = float(row[f"m_{target}"]) - float(means @ beta)
    return [("intercept", b0)] + [(f, float(b)) for f, b in zip(features, beta)]


def sales_popularity_regression(gold: Gold | NamedFact) -> DataFrame:
    """Coefficients of ln(global_sales) on the three popularity scores and the rating."""
    fact = gold.fact.withColumn("_log_sales", F.log(F.col("global_sales").cast("double")))
    coefs = least_squares(fact, "_log_sales", REGRESSION_TERMS)
    clean = [(t, None if c is None or not math.isfinite(c) else c) for t, c in coefs]
    return gold.fact.sparkSession.createDataFrame(clean, "term string, coefficient double")


def hit_training_rows(gold: Gold | NamedFact) -> DataFrame:
    """One row per fact row: title, platform, hype, rating and whether it sold over five million."""
    rows = gold.fact_with("game", "platform")
    return rows.select(
        "game_name", "platform_name",
        F.col("want_to_play_score").cast("double").alias("hype"),
        F.col("rating").cast("double").alias("rating"),
        (F.col("global_sales") > HIT_THRESHOLD).cast("double").alias("label"),
    ).fillna(0.0, subset=["hype", "rating"])


def hit_probability_pipeline() -> Pipeline:
    """Platform one-hot plus log-hype and rating, into a logistic regression."""
    return Pipeline(stages=[
        StringIndexer(inputCol="platform_name", outputCol="platform_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["platform_idx"], outputCols=["platform_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["log_hype", "rating", "platform_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def with_model_features(rows: DataFrame) -> DataFrame:
    return rows.withColumn("log_hype", F.log1p(F.greatest(F.col("hype"), F.lit(0.0))))


def hit_probability_model(gold: Gold | NamedFact, seed: int = 7) -> DataFrame:
    """Probability that each title release sells over five million units.

    Trained on all releases; ``probability`` is the model's estimate and
    ``is_hit`` the observed outcome.
    """
    rows = with_model_features(hit_training_rows(gold))
    model = hit_probability_pipeline().fit(rows)
    scored = model.transform(rows)
    return scored.select(
        "game_name", "platform_name", "hype", "rating",
        (F.col("label") > 0).alias("is_hit"),
        vector_to_array("probability")[1].alias("probability"),
    )


SEGMENT_FEATURES = ["sales_score", "quality_score", "hype_score", "engagement_score"]


def title_features(gold: Gold | NamedFact) -> DataFrame:
    """Per title: 0-100 scores of total sales, best rating, hype and engagement across all titles.

    Titles are kept, since models read them many times.
    """
    per_title = reuse(gold.fact_with("game").groupBy("game_name").agg(
        F.sum("global_sales").alias("sales"), F.max("rating").alias("quality"),
        F.max("want_to_play_score").alias("hype"), F.max("played_score").alias("engagement"),
    ))
    raw = ["sales", "quality", "hype", "engagement"]
    bounds = global_bounds(per_title, raw)
    return per_title.select(
        "game_name",
        *[F.coalesce(minmax_scaled(r, bounds[r]), F.lit(0.0)).alias(f) for r, f in zip(raw, SEGMENT_FEATURES)],
    )


def title_popularity_clusters(gold: Gold | NamedFact, k: int = 4, seed: int = 11) -> DataFrame:
    """K-means segments of titles on their normalised sales, quality, hype and engagement."""
    features = title_features(gold)
    assembled = VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="features").transform(features)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment", maxIter=40).fit(assembled)
    out = model.transform(assembled)
    return out.select("game_name", F.col("segment").cast("int").alias("segment"), *SEGMENT_FEATURES)


# ------------------------------------------------------------ fuzzy name links


def loose_key(c: F.Column) -> F.Column:
    """Name reduced to lower-case letters and digits (NFC first), for typo-tolerant matching."""
    return F.regexp_replace(F.lower(nfc(c)), r"[^\p{L}\p{N}]", "")


#: Roman numerals of 1 to 20, in order.
ROMAN = ["i", "ii", "iii", "iv", "v", "vi", "vii", "viii", "ix", "x",
         "xi", "xii", "xiii", "xiv", "xv", "xvi", "xvii", "xviii", "xix", "xx"]


def title_numbers(c: F.Column) -> F.Column:
    """Numbers in a title in order, with words that are Roman numerals as digits."""
    numerals = F.array(*map(F.lit, ROMAN))
    words = F.transform(
        F.split(F.lower(nfc(c)), r"[^\p{L}\p{N}]+"),
        lambda w: F.when(F.array_contains(numerals, w), F.array_position(numerals, w).cast("string")).otherwise(w),
    )
    return F.regexp_extract_all(F.array_join(words, " "), F.lit(r"\p{N}+"), F.lit(0))


def edit_pieces(key: F.Column, moves: tuple[int, ...] = (0,)) -> F.Column:
    """Strings of which any two keys that differ by one edit share at least one.

    One key is cut into four parts. An edit leaves what stands before and after one of them
    unchanged, counted from the start and from the end, so each string is a key without one
    part. The other key may be a character shorter or longer than the one that is cut: it
    looks up the strings for every such length, with ``moves`` of -1, 0 and 1.
    """
    size = F.length(key)
    pieces = []
    for cut in (size + move for move in moves):
        for part in range(4):
            before = F.floor(cut * part / 4).cast("int")
            after = (cut - F.floor(cut * (part + 1) / 4)).cast("int")
            pieces.append(F.concat_ws(
                "|", cut, F.lit(part), F.substring(key, F.lit(1), before), F.substring(key, size - after + 1, after)))
    return F.array(*pieces)


def catalog_fuzzy_match(silver_sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Link sold titles without an exact catalog name to catalog names that are almost equal.

    Two names link when their loose keys (lower-case letters and digits) are equal, or
    when one inserted, deleted or replaced character, at most a fifth of the longer key,
    tells them apart and both name the same numbers: sequels differ in a number, typos
    don't. Candidate pairs come from an equi-join on :func:`edit_pieces`.
    Returns ``sales_name, catalog_name, record_count`` (distinct catalog ids
    with that name) and ``match_kind`` (``normalized`` or ``edit``).
    """
    named = catalog.filter(F.col("name").isNotNull())
    catalog_names = named.groupBy("name").agg(F.countDistinct("id").alias("record_count"))
    sold = silver_sales.select("name").filter(F.col("name").isNotNull()).distinct()
    unmatched = sold.join(catalog_names, "name", "left_anti")

    def keyed(names: DataFrame, side: str) -> DataFrame:
        name = F.col("name")
        return names.select(
            name.alias(f"{side}_name"), loose_key(name).alias(f"{side}_key"), title_numbers(name).alias(f"{side}_numbers")
        ).filter(F.length(f"{side}_key") > 0)

    left, right = keyed(unmatched, "sales"), keyed(catalog_names, "catalog")
    pairs = ["sales_name", "catalog_name"]
    equal = left.join(right, F.col("sales_key") == F.col("catalog_key")).select(*pairs, F.lit("normalized").alias("match_kind"))

    def hashed(names: DataFrame, side: str, moves: tuple[int, ...]) -> DataFrame:
        numbers = F.concat_ws(" ", f"{side}_numbers")
        pieces = F.transform(edit_pieces(F.col(f"{side}_key"), moves), lambda piece: F.xxhash64(piece, numbers))
        return names.select(F.xxhash64(f"{side}_name").alias(f"{side}_hash"), F.explode(pieces).alias("piece"))

    # Names meet by hashes, which are short; equal hashes of unequal texts are sorted out after.
    met = (
        hashed(left, "sales", (-1, 0, 1)).join(hashed(right, "catalog", (0,)), "piece")
        .select("sales_hash", "catalog_hash").distinct()
    )
    near = (
        met.join(left.withColumn("sales_hash", F.xxhash64("sales_name")), "sales_hash")
        .join(right.withColumn("catalog_hash", F.xxhash64("catalog_name")), "catalog_hash")
        .filter(F.col("sales_numbers") == F.col("catalog_numbers"))
        .filter(F.levenshtein("sales_key", "catalog_key", 1) == 1)
        .filter(F.greatest(F.length("sales_key"), F.length("catalog_key")) >= 5)
        .select(*pairs, F.lit("edit").alias("match_kind"))
    )
    counts = catalog_names.withColumnRenamed("name", "catalog_name")
    return equal.unionByName(near).join(counts, "catalog_name").select(*pairs, "record_count", "match_kind")
