"""Merging later CSV export drops into bronze sales.

A drop restates existing Ranks (corrections) or adds new ones. The merge keeps,
per Rank, the CSV row that landed last (then greatest file name, then greatest
line number), falling back to the original export row. It is one aggregate
keyed by Rank, so applying the same drops again, or one file at a time in
landing order, gives the same table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import value_prefix
from ..sources.csv_lines import parse_lines
from ..sources.tables import SALES_COLUMNS

FIGURES = ["NA_Sales", "EU_Sales", "JP_Sales", "Other_Sales", "Global_Sales"]


def csv_good_rows_with_landing(lines: DataFrame) -> DataFrame:
    """Parsed good CSV rows with ``landed_at`` kept for ordering."""
    parsed = parse_lines(lines)
    return parsed.filter(F.col("reason").isNull()).select("file_name", "line_no", "landed_at", *SALES_COLUMNS)


def _latest_order() -> F.Column:
    return F.struct(F.col("landed_at"), F.col("file_name"), F.col("line_no"))


def bronze_sales_upsert(bronze: DataFrame, csv_rows: DataFrame) -> DataFrame:
    """One row per non-NULL Rank: the latest CSV restatement, else the original row."""
    original = bronze.filter(F.col("Rank").isNotNull()).select(
        *SALES_COLUMNS, F.lit(0).alias("_src"), F.lit(None).cast("timestamp").alias("landed_at"),
        F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("bigint").alias("line_no"),
    )
    drops = csv_rows.filter(F.col("Rank").isNotNull()).select(
        *SALES_COLUMNS, F.lit(1).alias("_src"), "landed_at", "file_name", "line_no"
    )
    both = original.unionByName(drops)
    priority = F.struct(F.col("_src"), _latest_order())
    best = both.groupBy("Rank").agg(F.max_by(F.struct(*SALES_COLUMNS), priority).alias("_row"))
    return best.select(*[F.col(f"_row.{c}").alias(c) for c in SALES_COLUMNS])


def sales_correction_audit(bronze: DataFrame, csv_rows: DataFrame) -> DataFrame:
    """Per Rank present in both inputs: old and new global sales and how often it was restated."""
    old = bronze.filter(F.col("Rank").isNotNull()).groupBy("Rank").agg(
        F.max("Global_Sales").alias("old_global_sales")
    )
    new = csv_rows.filter(F.col("Rank").isNotNull()).groupBy("Rank").agg(
        F.max_by("Global_Sales", _latest_order()).alias("new_global_sales"),
        F.count(F.lit(1)).alias("restatements"),
    )
    joined = old.join(new, "Rank", "inner")
    return joined.select(
        "Rank", "old_global_sales", "new_global_sales",
        (F.col("new_global_sales") - F.col("old_global_sales")).alias("global_change"),
        "restatements",
    )


def export_distribution_shift(bronze: DataFrame, csv_rows: DataFrame, level: float = 0.01) -> DataFrame:
    """Whether the sales figures of an export file are distributed unlike the stored ones.

    Per file and figure, the two-sample Kolmogorov-Smirnov statistic: the greatest gap between
    the shares of both sides' values up to any number. A file's share changes only at its own
    values, so the gap is greatest at one of them or just below it, and only their ranks among
    the stored values are needed. Copies of a stored row count once.
    """
    stored = bronze.dropDuplicates(["Rank"]).select(*FIGURES).unpivot([], FIGURES, "measure", "value")
    landed = csv_rows.select("file_name", *FIGURES).unpivot("file_name", FIGURES, "measure", "value")
    in_files = value_prefix(landed, "value", ["file_name", "measure"], descending=False)
    both = stored.withColumn("stored", F.lit(1)).unionByName(
        in_files.select("measure", "value").distinct().withColumn("stored", F.lit(0)))
    in_store = value_prefix(both, "value", ["measure"], weight="stored", descending=False)

    sizes = landed.groupBy("file_name", "measure").agg(F.count("value").alias("file_count"))
    # One row for each of the five figures.
    stored_sizes = F.broadcast(stored.groupBy("measure").agg(F.count("value").alias("stored_count")))
    sizes = sizes.join(stored_sizes, "measure", "left").withColumn("stored_count", F.coalesce("stored_count", F.lit(0)))
    n, m = F.col("file_count"), F.col("stored_count")
    below = F.try_divide("before", n) - F.try_divide("wbefore", m)
    up_to = F.try_divide(F.col("before") + F.col("cnt"), n) - F.try_divide(F.col("wbefore") + F.col("wsum"), m)
    gaps = (
        in_files.join(in_store.select("measure", "value", "wbefore", "wsum"), ["measure", "value"])
        .join(sizes, ["file_name", "measure"])
        .groupBy("file_name", "measure").agg(F.max(F.greatest(F.abs(below), F.abs(up_to))).alias("statistic"))
    )
    critical = F.sqrt(F.try_divide(F.lit(math.log(2 / level)) * (n + m), 2 * n * m))
    return sizes.join(gaps, ["file_name", "measure"], "left").select(
        "file_name", "measure", "file_count", "stored_count", "statistic", (F.col("statistic") > critical).alias("shifted")
    )
