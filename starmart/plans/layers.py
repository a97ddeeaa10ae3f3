"""Bronze, silver and catalog-enrichment datasets.

Each function maps DataFrames to a DataFrame and knows nothing about where
they are stored; :mod:`starmart.plans.mart` wires them to the raw tables and
:mod:`starmart.plans.refresh` writes them in dependency order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import epoch_to_utc_date, null_missing_markers, scale_to_units
from ..functions.rules import RuleSet
from ..operators.reshape import best_per_key, pivot_first
from ..sources.tables import SALES_COLUMNS

UNITS_PER_MILLION = 1_000_000
SALES_MEASURES = ["na_sales", "eu_sales", "jp_sales", "other_sales", "global_sales"]

# Quality rules of silver sales (rows breaking any rule are dropped). The four
# text rules test the column's type only, so NULL names pass them.
SALES_RULES = RuleSet({
    "valid_id": "id > 0 AND id = floor(id)",
    "valid_name": "typeof(name) = 'string'",
    "valid_platform": "typeof(platform) = 'string'",
    "valid_year": "year >= 1000 AND year <= 9999 AND year = floor(year)",
    "valid_genre": "typeof(genre) = 'string'",
    "valid_publisher": "typeof(publisher) = 'string'",
    "valid_na_sales": "na_sales >= 0",
    "valid_eu_sales": "eu_sales >= 0",
    "valid_jp_sales": "jp_sales >= 0",
    "valid_other_sales": "other_sales >= 0",
    "valid_global_sales": "global_sales >= 0",
})

# Quality rules of silver catalog (any offending row fails the update).
CATALOG_RULES = RuleSet({
    "valid_id": "id > 0 AND id = floor(id)",
    "valid_name": "name IS NOT NULL",
    "valid_rating": "rating >= 0",
    "valid_rating_count": "rating_count >= 0",
    "valid_want_to_play_score": "want_to_play_score >= 0",
    "valid_played_score": "played_score >= 0",
    "valid_total_reviews_score": "total_reviews_score >= 0",
})

# Popularity scores stored scaled by ten million in silver, as in the source metric's units.
SCALED_SCORES = ["want_to_play_score", "played_score"]
SCORE_SCALE = 10_000_000
# Measures that default to 0 when missing in silver catalog.
ZERO_FILLED = ["rating", "rating_count", "want_to_play_score", "played_score", "total_reviews_score"]
# Metric that the service measures without listing it among its types.
UNDECLARED_METRIC = 34
# Popularity metrics silver catalog does not keep.
DROPPED_SCORES = ["visits_score", "playing_score", "negative_reviews_score", "global_top_sellers_score", "34_score"]
# Score columns silver and gold rely on, always present (NULL when never measured).
REQUIRED_SCORES = ["want_to_play_score", "played_score", "total_reviews_score"]
# Score columns the gold fact reads from silver catalog.
GOLD_SCORES = REQUIRED_SCORES


# ---------------------------------------------------------------- sales


def bronze_sales(title_sales: DataFrame) -> DataFrame:
    """The landed export with NaN and the text ``N/A`` turned into NULL; nothing else changes."""
    return null_missing_markers(title_sales.select(*SALES_COLUMNS))


def sales_candidates(bronze: DataFrame) -> DataFrame:
    """Bronze sales lower-cased, ``rank`` renamed ``id``, at least one million sold, in units.

    These are the rows the silver rules test.
    """
    lowered = bronze.toDF(*[c.lower() for c in bronze.columns]).withColumnRenamed("rank", "id")
    kept = lowered.filter(F.col("global_sales") >= 1)
    return kept.withColumns({m: scale_to_units(m, UNITS_PER_MILLION) for m in SALES_MEASURES})


def silver_sales(bronze: DataFrame) -> DataFrame:
    """Candidates that pass every sales rule."""
    return SALES_RULES.keep_passing(sales_candidates(bronze))


def sales_rule_counts(bronze: DataFrame) -> DataFrame:
    """``rule, violating_rows`` for the eleven sales rules."""
    return SALES_RULES.violation_counts(sales_candidates(bronze))


def sales_rejects(bronze: DataFrame) -> DataFrame:
    """Candidates that break a rule: ``id, name, failed_rules``."""
    failing = SALES_RULES.keep_failing(sales_candidates(bronze))
    return failing.select("id", "name", SALES_RULES.failed_rules().alias("failed_rules"))


# ---------------------------------------------------------------- catalog


def sold_names(silver: DataFrame) -> DataFrame:
    """Distinct non-NULL title names of silver sales."""
    return silver.select("name").filter(F.col("name").isNotNull()).distinct()


def catalog_name_match(catalog: DataFrame, silver: DataFrame) -> DataFrame:
    """Catalog records whose name equals a sold title exactly (semi-join; repeats kept)."""
    return catalog.join(sold_names(silver), "name", "left_semi").select(*catalog.columns)


def best_record_preference() -> list:
    """Rated first, then earliest release (missing date last), then smallest id."""
    return [
        F.col("total_rating").isNull(),
        F.col("first_release_date").isNull(),
        F.coalesce(F.col("first_release_date"), F.lit(0)),
        F.col("id"),
    ]


def best_records(catalog: DataFrame) -> DataFrame:
    """One catalog record per name.

    The aggregate combines on the map side, so a name with very many records costs
    nothing extra.
    """
    return best_per_key(catalog.filter(F.col("name").isNotNull()), ["name"], best_record_preference())


def catalog_best_record(catalog: DataFrame, silver: DataFrame) -> DataFrame:
    """One catalog record per sold title name."""
    return best_records(catalog).join(sold_names(silver), "name", "left_semi").select(*catalog.columns)


def rating_coverage(matched: DataFrame, best: DataFrame) -> DataFrame:
    """Record and rated counts before and after choosing one record per title."""

    def stage(df: DataFrame, label: str) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("record_count"),
            F.count("total_rating").alias("rated_count"),
        ).select(
            F.lit(label).alias("stage"),
            "record_count",
            "rated_count",
            F.round(F.try_divide(F.col("rated_count") * 100.0, F.col("record_count")), 1).alias("rated_pct"),
        )

    return stage(matched, "matched").unionByName(stage(best, "deduplicated"))


def metric_column_names(popularity: DataFrame, types: DataFrame) -> DataFrame:
    """``popularity_type, column_name`` for every metric id seen or declared.

    Names are the metric name with spaces as underscores, lower-cased, plus
    ``_score``; an id without a declared name gives ``<id>_score``.
    """
    ids = popularity.select("popularity_type").union(types.select(F.col("id").alias("popularity_type"))).distinct()
    named = ids.join(types.select(F.col("id").alias("popularity_type"), "name"), "popularity_type", "left")
    return named.select("popularity_type", metric_name(F.col("popularity_type"), F.col("name")).alias("column_name"))


def popularity_for_titles(popularity: DataFrame, best: DataFrame) -> DataFrame:
    """Measurements of the chosen catalog records (semi-join on the record id)."""
    ids = best.select(F.col("id").alias("game_id"))
    return popularity.join(ids, "game_id", "left_semi").select(*popularity.columns)


def popularity_wide(measurements: DataFrame, metrics: list[tuple[int, str]]) -> DataFrame:
    """One row per game: the earliest-id non-NULL value of each metric."""
    return pivot_first(
        measurements,
        index="game_id",
        column="popularity_type",
        value="value",
        order="id",
        values=[m for m, _ in metrics],
        names=[n for _, n in metrics],
    )


def popularity_cells(popularity: DataFrame) -> DataFrame:
    """One row per measured (game, metric): the value of its smallest-id non-NULL measurement.

    ``value`` is NULL when every measurement of the cell is NULL. A single
    aggregate with map-side combine, so the largest table is reduced to one row
    per cell before it is shuffled; a game holding a large share of the rows
    becomes a handful of cells.
    """
    first = F.min_by(F.col("value"), F.when(F.col("value").isNotNull(), F.col("id")))
    return popularity.groupBy("game_id", "popularity_type").agg(first.alias("value"))


def metric_names_for(type_ids: DataFrame, types: DataFrame) -> DataFrame:
    """Score column names of the metric ids in ``type_ids``, of every declared metric and of UNDECLARED_METRIC."""
    undeclared = type_ids.sparkSession.range(1).select(F.lit(UNDECLARED_METRIC).cast("bigint").alias("popularity_type"))
    return metric_column_names(type_ids.select("popularity_type").unionByName(undeclared), types)


def pivot_cells(cells: DataFrame, metrics: list[tuple[int, str]]) -> DataFrame:
    """Cells to one row per game with at least one non-NULL score, one column per metric."""
    aggs = [F.max(F.when(F.col("popularity_type") == F.lit(m), F.col("value"))).alias(n) for m, n in metrics]
    wide = cells.filter(F.col("value").isNotNull()).groupBy("game_id").agg(*aggs)
    return wide


def popularity_wide_for(cells: DataFrame, best: DataFrame, metrics: list[tuple[int, str]]) -> DataFrame:
    """Wide scores of the chosen catalog records, from the per-cell first values.

    Keeping a game's row and aggregating its measurements commute, so matching
    the small per-game result against the chosen ids equals pivoting the
    matched measurements.
    """
    wide = pivot_cells(cells, metrics)
    return wide.join(best.select(F.col("id").alias("game_id")), "game_id", "left_semi")


def metric_name(type_id: F.Column, name: F.Column) -> F.Column:
    """Score column name of a metric: its name with spaces as underscores, lower-cased, plus ``_score``."""
    return F.lower(F.concat(F.coalesce(F.replace(name, F.lit(" "), F.lit("_")), type_id.cast("string")),
                            F.lit("_score")))


def measurements_of(popularity: DataFrame, types: DataFrame, names: list[str]) -> DataFrame:
    """Non-NULL measurements, with a metric id only for the score columns in ``names``.

    Those of all other metrics, which only tell that a game was measured, then make up one
    cell per game.
    """
    labels = F.broadcast(types.select(F.col("id").alias("_type"), F.col("name").alias("_metric")))
    asked = metric_name(F.col("popularity_type"), F.col("_metric")).isin(names)
    return (
        popularity.filter(F.col("value").isNotNull()).join(labels, F.col("popularity_type") == F.col("_type"), "left")
        .select("id", "game_id", F.when(asked, F.col("popularity_type")).alias("popularity_type"), "value")
    )


def popularity_wide_named(cells: DataFrame, types: DataFrame, names: list[str]) -> DataFrame:
    """Wide scores of all measured games for a fixed list of score columns.

    Cells are labelled with their score column through the metric-type table
    (a handful of rows that does not grow with the data, so it is broadcast),
    which lets the column list be fixed in the plan: no job has to discover the
    metrics first. Columns for metrics that never occur stay NULL.
    """
    labels = F.broadcast(types.select(F.col("id").alias("popularity_type"), F.col("name").alias("_metric")))
    named = cells.filter(F.col("value").isNotNull()).join(labels, "popularity_type", "left").withColumn(
        "_column", metric_name(F.col("popularity_type"), F.col("_metric")))
    aggs = [F.max(F.when(F.col("_column") == F.lit(n), F.col("value"))).alias(n) for n in names]
    return named.groupBy("game_id").agg(*aggs)


def bronze_catalog(best: DataFrame, wide: DataFrame, score_names: list[str]) -> DataFrame:
    """Chosen records left-joined to their scores; rating columns renamed."""
    joined = best.join(wide, best["id"] == wide["game_id"], "left")
    return joined.select(
        best["id"], best["name"], best["first_release_date"],
        best["total_rating"].alias("rating"), best["total_rating_count"].alias("rating_count"),
        wide["game_id"], *[wide[n] for n in score_names],
    )


def silver_catalog_candidates(bronze: DataFrame) -> DataFrame:
    """Bronze catalog cleaned: UTC release date, scaled scores, zero-filled measures.

    The required scores are always present. Other scores stay as they are, apart from
    those that silver drops.
    """
    def score(name: str) -> F.Column:
        value = F.col(name) if name in bronze.columns else F.lit(None).cast("double")
        return (value * F.lit(float(SCORE_SCALE)) if name in SCALED_SCORES else value).alias(name)

    described = ["id", "name", "first_release_date", "rating", "rating_count", "game_id"]
    others = [c for c in bronze.columns if c not in (*described, *REQUIRED_SCORES, *DROPPED_SCORES)]
    return bronze.select(
        "id", "name",
        epoch_to_utc_date("first_release_date").alias("release_date"),
        "rating", F.col("rating_count").cast("int"), "game_id",
        *map(score, REQUIRED_SCORES), *others,
    ).fillna(0, subset=ZERO_FILLED)


def catalog_rule_counts(candidates: DataFrame) -> DataFrame:
    """``rule, violating_rows`` for the seven fail rules of silver catalog."""
    return CATALOG_RULES.violation_counts(candidates)
