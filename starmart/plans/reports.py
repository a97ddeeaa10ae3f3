"""Market reports over the gold star schema.

Every report is an aggregate over the fact with the dimensions it names: columns of
the fact itself (:class:`NamedFact`) or tables joined by key (:class:`Gold`). Aggregates combine map-side before the shuffle, so a genre, publisher
or platform that holds a large share of the rows does not overload one task.
Order statistics (tiles, ranks, running shares) use
:mod:`starmart.operators.ranking` instead of a window over all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import percent, safe_ratio
from ..operators.ranking import (
    global_bounds,
    minmax_scaled,
    ntile_summary,
    rank_desc_in_group,
    value_prefix,
)
from ..operators.resample import resampled_sums
from ..session import reuse
from .gold import Gold, NamedFact

# The four world regions and the fact column holding each one's unit sales.
REGIONS = [
    ("North America", "na_sales"),
    ("Europe", "eu_sales"),
    ("Japan", "jp_sales"),
    ("Other", "other_sales"),
]

MID_TIER_LOW = 1_700_000
MID_TIER_HIGH = 5_000_000
POPULARITY_METRICS = ["want_to_play_score", "played_score", "total_reviews_score"]


def region_totals(df: DataFrame, groups: list[str]) -> DataFrame:
    """``groups..., region, region_sales``: one aggregate, then four rows per group."""
    sums = df.groupBy(*groups).agg(*[F.sum(c).alias(label) for label, c in REGIONS])
    return sums.unpivot(groups, [label for label, _ in REGIONS], "region", "region_sales")


def region_shares(df: DataFrame, groups: list[str]) -> DataFrame:
    """``groups..., region, region_sales, region_share``: four rows per group.

    The four regional sums of a group sit in one aggregated row, so each share
    of the four-region total is computed inside that row before it is split
    into four; no window or second pass is needed.
    """
    sums = df.groupBy(*groups).agg(*[F.sum(c).alias(f"_s{i}") for i, (_, c) in enumerate(REGIONS)])
    total = sum((F.col(f"_s{i}") for i in range(len(REGIONS))), F.lit(0))
    rows = [
        F.struct(F.lit(label).alias("region"), F.col(f"_s{i}").alias("region_sales"),
                 percent(F.col(f"_s{i}"), total).alias("region_share"))
        for i, (label, _) in enumerate(REGIONS)
    ]
    return sums.select(*groups, F.explode(F.array(*rows)).alias("_r")).select(*groups, "_r.*")


# ------------------------------------------------------------ core reports


def game_performance_data(gold: Gold | NamedFact) -> DataFrame:
    """0-100 commercial, quality, hype and engagement scores per title, platform and release.

    Bounds are computed after grouping from one aggregate and applied as
    literals, instead of four ``MIN/MAX OVER ()`` windows that would pull all
    groups into one task.
    """
    joined = gold.fact_with("game", "genre", "publisher", "platform", "date")
    keys = ["game_name", "genre_name", "publisher_name", "platform_name", "full_date"]
    # One row per release group, far fewer than fact rows; kept so the bounds
    # job and the scoring pass share one computation.
    grouped = joined.groupBy(*keys).agg(
        F.sum("global_sales").alias("total_sales"),
        F.max("rating").alias("rating"),
        F.max("want_to_play_score").alias("hype"),
        F.max("played_score").alias("engagement"),
    )
    grouped = reuse(grouped)
    measures = ["total_sales", "rating", "hype", "engagement"]
    bounds = global_bounds(grouped, measures)
    norms = {m: minmax_scaled(m, bounds[m]) for m in measures}
    return grouped.select(
        "game_name", "genre_name", "publisher_name", "platform_name",
        F.year("full_date").alias("release_year"),
        F.round(F.col("total_sales") / F.lit(1_000_000.0), 2).alias("total_sales_millions"),
        F.round(norms["total_sales"], 1).alias("commercial_score"),
        F.round(norms["rating"], 1).alias("quality_score"),
        F.round(norms["hype"], 1).alias("pre_launch_hype"),
        F.round(norms["engagement"], 1).alias("player_engagement"),
        F.round(norms["rating"] - norms["total_sales"], 1).alias("quality_gap"),
    ).orderBy(F.col("quality_gap").desc_nulls_last())


def sales_deciles(gold: Gold | NamedFact, n_tiles: int = 10) -> DataFrame:
    """Size, sales range and total of each tenth of fact rows by global sales, highest first."""
    tiles = ntile_summary(gold.fact.select("global_sales"), "global_sales", n_tiles=n_tiles, descending=True)
    return tiles.select(
        F.col("tile").alias("decile"), "row_count",
        F.col("min_value").alias("min_global_sales"), F.col("max_value").alias("max_global_sales"),
        F.col("total").cast("bigint").alias("total_sales"),
    )


def top_decile_share(gold: Gold | NamedFact) -> DataFrame:
    """Percentage of all unit sales taken by the top tenth of fact rows."""
    tiles = sales_deciles(gold)
    return tiles.agg(
        percent(F.sum(F.when(F.col("decile") == 1, F.col("total_sales"))), F.sum("total_sales"))
        .alias("top_10pct_sales_share")
    )


def sales_by_genre(gold: Gold | NamedFact) -> DataFrame:
    return (
        gold.fact_with("genre").groupBy("genre_name")
        .agg(F.sum("global_sales").alias("total_sales"))
        .orderBy(F.col("total_sales").desc())
    )


def platform_performance(gold: Gold | NamedFact) -> DataFrame:
    return (
        gold.fact_with("platform").groupBy("platform_name")
        .agg(F.ceil(F.avg("global_sales")).cast("bigint").alias("avg_sales_per_game"),
             F.count(F.lit(1)).alias("title_count"))
        .orderBy(F.col("avg_sales_per_game").desc())
    )


def regional_share(gold: Gold | NamedFact) -> DataFrame:
    """Unit sales per region and each region's share of the four-region total (one aggregate)."""
    return region_shares(gold.fact, []).orderBy(F.col("region_sales").desc())


def regional_share_intervals(gold: Gold | NamedFact, samples: int = 2_000) -> DataFrame:
    """Each region's share of unit sales with the interval that holds it in 95 percent of random title mixes.

    Titles are drawn with replacement, as many as there are, each with all its sales; the
    interval runs from the 2.5th to the 97.5th percentile of the shares in ``samples`` draws.
    """
    columns = [c for _, c in REGIONS]
    # One row per title, read for the shares and for the draws.
    titles = reuse(gold.fact_with("game").groupBy("game_name").agg(*[F.sum(c).alias(c) for c in columns]))
    drawn = region_shares(resampled_sums(titles, "game_name", columns, samples), ["sample"])
    bounds = drawn.groupBy("region").agg(F.percentile("region_share", F.array(F.lit(0.025), F.lit(0.975))).alias("_b"))
    return region_shares(titles, []).join(bounds, "region", "left").select(
        "region", "region_share", F.col("_b")[0].alias("share_low"), F.col("_b")[1].alias("share_high")
    )


def publisher_performance(gold: Gold | NamedFact, min_titles: int = 5) -> DataFrame:
    return (
        gold.fact_with("publisher").groupBy("publisher_name")
        .agg(F.count(F.lit(1)).alias("titles_released"),
             F.ceil(F.avg("global_sales")).cast("bigint").alias("avg_sales_per_title"))
        .filter(F.col("titles_released") >= min_titles)
        .orderBy(F.col("avg_sales_per_title").desc())
    )


def genre_region_share(gold: Gold | NamedFact) -> DataFrame:
    return region_shares(gold.fact_with("genre"), ["genre_name"])


def sales_tiers(gold: Gold | NamedFact, low: int = MID_TIER_LOW, high: int = MID_TIER_HIGH) -> DataFrame:
    """Rows and sales share below, within (inclusive) and above the mid tier; all three tiers present."""
    g = F.col("global_sales")
    tier = F.when(g < low, "below").when(g <= high, "mid").when(g > high, "above")
    agg = gold.fact.agg(
        *[F.count_if(tier == t).alias(f"n_{t}") for t in ("below", "mid", "above")],
        *[F.coalesce(F.sum(F.when(tier == t, g)), F.lit(0)).alias(f"s_{t}") for t in ("below", "mid", "above")],
        F.sum(g).alias("all_sales"),
    )
    rows = [
        F.struct(F.lit(t).alias("tier"), F.col(f"n_{t}").alias("title_count"), F.col(f"s_{t}").alias("tier_sales"))
        for t in ("below", "mid", "above")
    ]
    exploded = agg.select(F.explode(F.array(*rows)).alias("r"), "all_sales")
    return exploded.select(
        "r.tier", F.col("r.title_count").cast("bigint").alias("title_count"),
        F.col("r.tier_sales").cast("bigint").alias("tier_sales"),
        percent(F.col("r.tier_sales"), F.col("all_sales")).alias("sales_share"),
    )


def popularity_sales_correlation(gold: Gold | NamedFact) -> DataFrame:
    fact = gold.fact
    aggs = []
    for m in POPULARITY_METRICS:
        both = F.col(m).isNotNull() & F.col("global_sales").isNotNull()
        x = F.when(both, F.col(m).cast("double"))
        y = F.when(both, F.col("global_sales").cast("double"))
        aggs += [
            F.count_if(both).alias(f"n_{m}"),
            F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)).alias(f"r_{m}"),
        ]
    wide = fact.agg(*aggs)
    rows = [F.struct(F.lit(m).alias("metric"), F.col(f"n_{m}").alias("n"), F.col(f"r_{m}").alias("pearson_r"))
            for m in POPULARITY_METRICS]
    out = wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return out.select("metric", F.col("n").cast("bigint"),
                      F.when(F.col("n") >= 2, F.col("pearson_r")).alias("pearson_r"))


def genre_region_index(gold: Gold | NamedFact) -> DataFrame:
    shares = region_shares(gold.fact_with("genre"), ["genre_name"]).select(
        "genre_name", "region", F.col("region_share").alias("genre_share"))
    market = region_shares(gold.fact, []).select("region", F.col("region_share").alias("market_share"))
    # ``market`` has exactly four rows.
    joined = shares.join(F.broadcast(market), "region", "inner")
    return joined.select("genre_name", "region", "genre_share", "market_share",
                         percent(F.col("genre_share"), F.col("market_share")).alias("sales_index"))


def sales_by_year_genre(gold: Gold | NamedFact) -> DataFrame:
    return (
        gold.fact_with("date", "genre").groupBy(F.col("year").alias("release_year"), "genre_name")
        .agg(F.count(F.lit(1)).alias("title_count"), F.sum("global_sales").alias("total_sales"))
    )


def region_genre_trend(gold: Gold | NamedFact) -> DataFrame:
    """Each genre's share of a region's unit sales by release year, to see tastes shift over time."""
    totals = region_totals(gold.fact_with("genre", "date"), ["year", "genre_name"])
    of_region = F.sum("region_sales").over(Window.partitionBy("region", "year"))
    return totals.select("region", F.col("year").alias("release_year"), "genre_name", "region_sales",
                         percent(F.col("region_sales"), of_region).alias("genre_share"))


def platform_category_share(gold: Gold | NamedFact) -> DataFrame:
    grouped = gold.fact_with("platform").groupBy("platform_category", "manufacturer").agg(
        F.count(F.lit(1)).alias("title_count"), F.sum("global_sales").alias("total_sales")
    )
    all_sales = F.sum("total_sales").over(Window.partitionBy())
    return grouped.select("platform_category", "manufacturer", "title_count", "total_sales",
                          percent(F.col("total_sales"), all_sales).alias("sales_share"))


def manufacturer_region_share(gold: Gold | NamedFact) -> DataFrame:
    totals = region_totals(gold.fact_with("platform"), ["manufacturer"])
    region_all = F.sum("region_sales").over(Window.partitionBy("region"))
    return totals.select("manufacturer", "region", "region_sales",
                         percent(F.col("region_sales"), region_all).alias("share_of_region"))


def decade_platform_sales(gold: Gold | NamedFact) -> DataFrame:
    return (
        gold.fact_with("date", "platform").groupBy("decade", "platform_name")
        .agg(F.count(F.lit(1)).alias("title_count"), F.sum("global_sales").alias("total_sales"))
    )


def top_per_group(df: DataFrame, groups: list[str], order: list, k: int, out: str) -> DataFrame:
    """First ``k`` rows of each group by ``order`` (a total order), numbered 1..k in ``out``.

    The filter on ``row_number`` lets Spark limit each group on the map side
    before the shuffle, so a huge group sends at most ``k`` rows per task.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w)).filter(F.col(out) <= k)


def top_titles_per_genre(gold: Gold | NamedFact, k: int = 10) -> DataFrame:
    titles = gold.fact_with("game", "genre").groupBy("genre_name", "game_name").agg(
        F.sum("global_sales").alias("total_sales")
    )
    ranked = top_per_group(titles, ["genre_name"], [F.col("total_sales").desc(), F.col("game_name").asc()], k,
                           "sales_rank")
    return ranked.select("genre_name", F.col("sales_rank").cast("int"), "game_name", "total_sales")


def top_publishers_per_region(gold: Gold | NamedFact, k: int = 5) -> DataFrame:
    totals = region_totals(gold.fact_with("publisher"), ["publisher_name"])
    ranked = top_per_group(totals, ["region"], [F.col("region_sales").desc(), F.col("publisher_name").asc()], k,
                           "sales_rank")
    return ranked.select("region", F.col("sales_rank").cast("int"), "publisher_name", "region_sales")


def multiplatform_vs_exclusive(gold: Gold | NamedFact) -> DataFrame:
    per_game = gold.fact_with("game", "platform").groupBy("game_name").agg(
        F.countDistinct("platform_name").alias("platforms"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("global_sales").alias("sales"),
    )
    cls = F.when(F.col("platforms") == 1, "exclusive").otherwise("multiplatform")
    return per_game.groupBy(cls.alias("release_class")).agg(
        F.count(F.lit(1)).alias("game_count"),
        F.sum("rows").cast("bigint").alias("fact_rows"),
        F.sum("sales").cast("bigint").alias("total_sales"),
    ).withColumn("avg_sales_per_game", safe_ratio(F.col("total_sales"), F.col("game_count")))


def publisher_genre_concentration(gold: Gold | NamedFact) -> DataFrame:
    per_pub = gold.fact_with("genre", "publisher").groupBy("genre_name", "publisher_name").agg(
        F.sum("global_sales").alias("ps")
    )
    genre_sales = F.sum("ps").over(Window.partitionBy("genre_name"))
    with_share = per_pub.withColumn("gs", genre_sales)
    return with_share.groupBy("genre_name").agg(
        F.count(F.lit(1)).alias("publisher_count"),
        F.sum(F.pow(percent(F.col("ps"), F.col("gs")), 2)).alias("hhi"),
        F.min_by("publisher_name", F.struct(-F.col("ps"), F.col("publisher_name"))).alias("top_publisher"),
        percent(F.max("ps"), F.first("gs")).alias("top_share"),
    ).select("genre_name", "publisher_count", "hhi", "top_publisher", "top_share")


def rating_band_sales(gold: Gold | NamedFact) -> DataFrame:
    band = (F.floor(F.col("rating") / 10) * 10).cast("int")
    return gold.fact.groupBy(band.alias("rating_band")).agg(
        F.count(F.lit(1)).alias("title_count"), F.sum("global_sales").alias("total_sales")
    ).withColumn("avg_sales", safe_ratio(F.col("total_sales"), F.col("title_count")))


def exact_median(df: DataFrame, col: str) -> float | None:
    """Median with linear interpolation between the two middle values, computed exactly.

    The two middle order statistics are located with :func:`value_prefix`
    (distributed, ties collapsed), so no task holds all values.
    """
    prefix = value_prefix(df.select(col), col, descending=False)
    n = prefix.agg(F.sum("cnt")).first()[0]
    if not n:
        return None
    lo_rank, hi_rank = (n - 1) // 2, n // 2
    picks = prefix.filter(
        ((F.col("before") <= lo_rank) & (F.col("before") + F.col("cnt") > lo_rank))
        | ((F.col("before") <= hi_rank) & (F.col("before") + F.col("cnt") > hi_rank))
    ).select(col, "before", "cnt").collect()
    def at(rank):
        for r in picks:
            if r["before"] <= rank < r["before"] + r["cnt"]:
                return float(r[col])
        return None
    return (at(lo_rank) + at(hi_rank)) / 2.0


def hype_sales_quadrants(gold: Gold | NamedFact) -> DataFrame:
    fact = reuse(gold.fact.select("want_to_play_score", "global_sales"))
    hype_median = exact_median(fact, "want_to_play_score")
    sales_median = exact_median(fact, "global_sales")
    def level(c, m):
        if m is None:
            return F.lit("low")
        return F.when(F.col(c) > F.lit(m), "high").otherwise("low")
    hl, sl = level("want_to_play_score", hype_median), level("global_sales", sales_median)
    agg = fact.agg(*[
        F.struct(F.lit(h).alias("hype_level"), F.lit(s).alias("sales_level"),
                 F.count_if((hl == h) & (sl == s)).cast("bigint").alias("title_count"),
                 F.coalesce(F.sum(F.when((hl == h) & (sl == s), F.col("global_sales"))), F.lit(0))
                 .cast("bigint").alias("total_sales")).alias(f"{h}_{s}")
        for h in ("high", "low") for s in ("high", "low")
    ])
    return agg.select(F.explode(F.array(*[F.col(c) for c in agg.columns])).alias("q")).select("q.*")


def release_month_seasonality(gold: Gold | NamedFact) -> DataFrame:
    return (
        gold.fact_with("date").groupBy("month", "month_name")
        .agg(F.count(F.lit(1)).alias("title_count"), F.sum("global_sales").alias("total_sales"))
        .withColumn("avg_sales", safe_ratio(F.col("total_sales"), F.col("title_count")))
    )


def publisher_yearly_rank(gold: Gold | NamedFact) -> DataFrame:
    # One row per year and publisher; kept because ranking reads it twice.
    totals = gold.fact_with("publisher", "date").groupBy(F.col("year").alias("release_year"), "publisher_name").agg(
        F.sum("global_sales").alias("total_sales")
    )
    totals = reuse(totals)
    ranked = rank_desc_in_group(totals, "total_sales", ["release_year"], out="sales_rank")
    return ranked.select("release_year", "publisher_name", "total_sales", "sales_rank")


def genre_yoy_growth(gold: Gold | NamedFact) -> DataFrame:
    totals = gold.fact_with("genre", "date").groupBy("genre_name", F.col("year").alias("release_year")).agg(
        F.sum("global_sales").alias("total_sales")
    )
    prev = totals.select("genre_name", (F.col("release_year") + 1).alias("release_year"),
                         F.col("total_sales").alias("prev_year_sales"))
    joined = totals.join(prev, ["genre_name", "release_year"], "left")
    growth = percent(F.col("total_sales") - F.col("prev_year_sales"), F.col("prev_year_sales"))
    return joined.select("genre_name", "release_year", "total_sales", "prev_year_sales",
                         growth.alias("growth_pct"))


def cumulative_platform_sales(gold: Gold | NamedFact) -> DataFrame:
    """Running total per platform over release years (a window over each platform's years only)."""
    yearly = gold.fact_with("platform", "date").groupBy("platform_name", F.col("year").alias("release_year")).agg(
        F.sum("global_sales").alias("year_sales")
    )
    w = Window.partitionBy("platform_name").orderBy("release_year").rowsBetween(Window.unboundedPreceding, 0)
    return yearly.withColumn("cumulative_sales", F.sum("year_sales").over(w))


def sales_pareto_titles(gold: Gold | NamedFact, share: int = 80) -> DataFrame:
    """Fewest titles whose sales reach ``share`` percent of each genre's sales.

    Title totals are ranked per genre with :func:`value_prefix` (ties
    collapsed, groups split into value ranges), and the crossing point is found
    with integer arithmetic, so no genre is sorted in one task.
    """
    # One row per title and genre; kept because the totals and the ranking both read it.
    titles = gold.fact_with("game", "genre").groupBy("genre_name", "game_name").agg(
        F.sum("global_sales").alias("title_sales")
    )
    titles = reuse(titles)
    genres = titles.groupBy("genre_name").agg(
        F.count(F.lit(1)).alias("game_count"), F.sum("title_sales").alias("genre_sales")
    )
    prefix = value_prefix(titles, "title_sales", groups=["genre_name"], weight="title_sales", descending=True)
    p = prefix.join(genres, "genre_name", "inner")
    target = F.col("genre_sales") * F.lit(share)
    reached_before = F.col("wbefore") * 100 >= target
    reached_after = (F.col("wbefore") + F.col("wsum")) * 100 >= target
    need = F.ceil((target - F.col("wbefore") * 100) / (F.col("title_sales") * 100))
    crossing = p.filter(~reached_before & reached_after & (F.col("title_sales") > 0)).select(
        "genre_name", (F.col("before") + need).cast("bigint").alias("k")
    )
    out = genres.join(crossing, "genre_name", "left")
    k = F.when(F.col("genre_sales") == 0, F.lit(0)).otherwise(F.col("k")).cast("bigint")
    return out.select(
        "genre_name", "game_count", k.alias("titles_for_80pct"),
        percent(k, F.col("game_count")).alias("title_share"),
    )


def sales_rollup(gold: Gold | NamedFact) -> DataFrame:
    rolled = gold.fact_with("genre", "platform").rollup("genre_name", "platform_name").agg(
        F.count(F.lit(1)).alias("title_count"), F.sum("global_sales").alias("total_sales"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "genre_platform").when(F.col("_gid") == 1, "genre").otherwise("total")
    return rolled.select(level.alias("level"), "genre_name", "platform_name", "title_count", "total_sales")


# ------------------------------------------------------------ catalog-side reports


def unmatched_sales_titles(silver_sales: DataFrame, silver_catalog: DataFrame) -> DataFrame:
    lost = silver_sales.join(silver_catalog.select("name"), "name", "left_anti")
    return lost.groupBy("name").agg(
        F.count(F.lit(1)).alias("sales_rows"),
        F.countDistinct("platform").alias("platform_count"),
        F.sum("global_sales").alias("global_sales"),
    )


def popularity_score_normalized(silver_catalog: DataFrame) -> DataFrame:
    measures = [("rating", "rating_score"), ("want_to_play_score", "hype_score"),
                ("played_score", "engagement_score"), ("total_reviews_score", "reviews_score")]
    bounds = global_bounds(silver_catalog, [m for m, _ in measures])
    return silver_catalog.select("id", "name", *[minmax_scaled(m, bounds[m]).alias(o) for m, o in measures])


def popularity_type_coverage(bronze_catalog: DataFrame, score_names: list[str]) -> DataFrame:
    agg = bronze_catalog.agg(F.count(F.lit(1)).alias("_titles"), *[F.count(F.col(f"`{n}`")).alias(n) for n in score_names])
    long = agg.unpivot(["_titles"], score_names, "column_name", "with_value")
    return long.select("column_name", F.col("_titles").alias("titles"), F.col("with_value").cast("bigint"),
                       percent(F.col("with_value"), F.col("_titles")).alias("coverage_pct"))


def star_integrity_check(gold: Gold) -> DataFrame:
    """Orphan fact keys and duplicate dimension keys or members; all zero for a sound build."""
    fact = gold.fact
    checks = []
    for name, dim, key in [("game", gold.dim_game, "game_key"), ("platform", gold.dim_platform, "platform_key"),
                           ("genre", gold.dim_genre, "genre_key"), ("publisher", gold.dim_publisher, "publisher_key")]:
        orphans = fact.select(key).join(dim.select(key), key, "left_anti").agg(F.count(F.lit(1)).alias("v"))
        checks.append(orphans.select(F.lit(f"fact_missing_{name}").alias("check"), F.col("v").alias("violations")))
    dated = fact.filter(F.col("release_date_key").isNotNull()).select(F.col("release_date_key").alias("date_key"))
    orphans = dated.join(gold.dim_date.select("date_key"), "date_key", "left_anti").agg(F.count(F.lit(1)).alias("v"))
    checks.append(orphans.select(F.lit("fact_missing_date").alias("check"), F.col("v").alias("violations")))

    def extra_rows(df: DataFrame, col: str) -> DataFrame:
        return df.groupBy(col).agg(F.count(F.lit(1)).alias("n")).agg(
            F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("v"))

    for name, dim, key, natural in [
        ("game", gold.dim_game, "game_key", "game_name"),
        ("platform", gold.dim_platform, "platform_key", "platform_name"),
        ("genre", gold.dim_genre, "genre_key", "genre_name"),
        ("publisher", gold.dim_publisher, "publisher_key", "publisher_name"),
        ("date", gold.dim_date, "date_key", "full_date"),
    ]:
        checks.append(extra_rows(dim, key).select(F.lit(f"{name}_duplicate_key").alias("check"),
                                                  F.col("v").alias("violations")))
        checks.append(extra_rows(dim, natural).select(F.lit(f"{name}_duplicate_name").alias("check"),
                                                      F.col("v").alias("violations")))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.select("check", F.col("violations").cast("bigint"))


# ------------------------------------------------------------ further market views


def genre_platform_affinity(gold: Gold | NamedFact) -> DataFrame:
    """How much more (or less) of a genre's sales a platform takes than of the whole market.

    ``affinity_index`` above 100 means the platform is over-represented in the
    genre. Totals per genre, per platform and overall come from aggregates of
    the (genre, platform) totals and are joined back by key.
    """
    pairs = gold.fact_with("genre", "platform").groupBy("genre_name", "platform_name").agg(
        F.sum("global_sales").alias("pair_sales")
    )
    per_genre = pairs.groupBy("genre_name").agg(F.sum("pair_sales").alias("genre_sales"))
    per_platform = pairs.groupBy("platform_name").agg(F.sum("pair_sales").alias("platform_sales"))
    total = F.sum("platform_sales").over(Window.partitionBy())
    # One row per platform: a small table, so the overall total is a window over it.
    per_platform = per_platform.withColumn("all_sales", total)
    joined = pairs.join(per_genre, "genre_name").join(per_platform, "platform_name")
    share_in_genre = percent(F.col("pair_sales"), F.col("genre_sales"))
    share_overall = percent(F.col("platform_sales"), F.col("all_sales"))
    return joined.select(
        "genre_name", "platform_name", F.col("pair_sales").alias("sales"),
        share_in_genre.alias("share_in_genre"), share_overall.alias("share_overall"),
        percent(share_in_genre, share_overall).alias("affinity_index"),
    )


def publisher_catalog_coverage(silver_sales: DataFrame, silver_catalog: DataFrame) -> DataFrame:
    """Per publisher: sold titles, how many have an exact catalog record, and the share."""
    titles = silver_sales.filter(F.col("publisher").isNotNull() & F.col("name").isNotNull()).select(
        "publisher", "name").distinct()
    matched = silver_catalog.select("name").distinct().withColumn("_matched", F.lit(1))
    flagged = titles.join(matched, "name", "left")
    per_pub = flagged.groupBy(F.col("publisher").alias("publisher_name")).agg(
        F.count(F.lit(1)).alias("sold_titles"),
        F.count("_matched").alias("matched_titles"),
    )
    return per_pub.withColumn("coverage_pct", percent(F.col("matched_titles"), F.col("sold_titles")))


def title_release_spread(silver_sales: DataFrame) -> DataFrame:
    """Per sold title: platforms released on and the years between its first and last release."""
    return silver_sales.filter(F.col("name").isNotNull()).groupBy(F.col("name").alias("game_name")).agg(
        F.countDistinct("id").alias("releases"),
        F.countDistinct("platform").alias("platform_count"),
        F.min("year").cast("int").alias("first_year"),
        F.max("year").cast("int").alias("last_year"),
    ).withColumn("year_span", F.col("last_year") - F.col("first_year"))


def platform_lifecycle(silver_sales: DataFrame) -> DataFrame:
    """Unit sales of each platform by years since its first release year.

    Years are those of the sales export, where each platform's release of a title has
    its own; repeated export rows count once and rows without a year are left out.
    """
    releases = silver_sales.filter(F.col("year").isNotNull() & F.col("platform").isNotNull()).dropDuplicates(["id"])
    yearly = releases.groupBy(
        F.col("platform").alias("platform_name"), F.col("year").cast("int").alias("release_year")
    ).agg(F.count(F.lit(1)).alias("title_count"), F.sum("global_sales").alias("total_sales"))
    launch = F.min("release_year").over(Window.partitionBy("platform_name"))
    return yearly.withColumn("launch_year", launch).select(
        "platform_name", "launch_year", "release_year",
        (F.col("release_year") - F.col("launch_year")).alias("years_since_launch"),
        "title_count", "total_sales",
    )
