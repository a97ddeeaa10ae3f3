"""The gold star schema: five dimensions and the sales fact.

Dimension keys come from :func:`starmart.operators.keys.keyed_members`, so they
are the same whichever job or executor computes them, and the fact built in the
same run always agrees with its dimensions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from ..operators.keys import keyed_members

# Platform classes by exact, case-sensitive platform code; any other code is "Other".
PLATFORM_CATEGORIES = [
    ("Console", ["Wii", "NES", "SNES", "N64", "GC", "WiiU", "PS3", "PS2", "PS4", "PS", "PSV",
                 "X360", "XB", "XOne", "GEN", "DC", "SAT", "SCD"]),
    ("Handheld", ["GB", "DS", "GBA", "3DS", "PSP"]),
    ("PC", ["PC"]),
]
PLATFORM_MANUFACTURERS = [
    ("Nintendo", ["Wii", "NES", "SNES", "N64", "GC", "WiiU", "GB", "DS", "GBA", "3DS"]),
    ("Sony", ["PS3", "PS2", "PS4", "PS", "PSV", "PSP"]),
    ("Microsoft", ["X360", "XB", "XOne"]),
    ("Sega", ["GEN", "DC", "SAT", "SCD"]),
]
OTHER = "Other"

FACT_COLUMNS = [
    "game_key", "platform_key", "genre_key", "publisher_key", "release_date_key",
    "na_sales", "eu_sales", "jp_sales", "other_sales", "global_sales",
    "rating", "rating_count", "want_to_play_score", "played_score", "total_reviews_score",
]


def classify(c: F.Column, groups: list[tuple[str, list[str]]], default: str = OTHER) -> F.Column:
    """Label of the first group whose list holds the value; ``default`` otherwise (NULL included)."""
    expr = None
    for label, values in groups:
        cond = c.isin(*values)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.coalesce(expr.otherwise(F.lit(default)), F.lit(default))


def release_date_bounds(silver_catalog: DataFrame) -> DataFrame:
    """One row: earliest and latest non-NULL release date."""
    return silver_catalog.agg(
        F.min("release_date").alias("min_release_date"), F.max("release_date").alias("max_release_date")
    )


def dim_date(silver_catalog: DataFrame) -> DataFrame:
    """Every day from the earliest to the latest release date, with calendar labels.

    The day range stays in the plan (no value is collected to the driver); its
    size depends on the span of dates, not on the number of records.
    """
    days = release_date_bounds(silver_catalog).select(
        F.explode(F.sequence("min_release_date", "max_release_date", F.expr("INTERVAL 1 DAY"))).alias("full_date")
    )
    return days.select(*calendar_columns(F.col("full_date")))


def calendar_columns(d: F.Column) -> list[F.Column]:
    """The columns of the date dimension for a day."""
    return [
        C.date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        C.quarter_label(d).alias("quarter"),
        F.month(d).alias("month"),
        C.month_label(d).alias("month_name"),
        C.year_month(d).alias("year_month"),
        F.dayofweek(d).alias("day_of_week"),
        C.is_weekend(d).alias("is_weekend"),
        C.decade_label(F.year(d)).alias("decade"),
    ]


def dim_platform(silver_sales: DataFrame) -> DataFrame:
    members = keyed_members(silver_sales, "platform", "platform_key", "platform_name")
    return members.select("platform_key", "platform_name", *platform_classes(F.col("platform_name")))


def platform_classes(p: F.Column) -> list[F.Column]:
    """Category and manufacturer of a platform code."""
    return [
        classify(p, PLATFORM_CATEGORIES).alias("platform_category"),
        classify(p, PLATFORM_MANUFACTURERS).alias("manufacturer"),
    ]


def dim_genre(silver_sales: DataFrame) -> DataFrame:
    return keyed_members(silver_sales, "genre", "genre_key", "genre_name")


def dim_publisher(silver_sales: DataFrame) -> DataFrame:
    return keyed_members(silver_sales, "publisher", "publisher_key", "publisher_name")


def dim_game(silver_sales: DataFrame) -> DataFrame:
    return keyed_members(silver_sales, "name", "game_key", "game_name")


def fact_game_stats(
    silver_sales: DataFrame,
    silver_catalog: DataFrame,
    game: DataFrame,
    platform: DataFrame,
    genre: DataFrame,
    publisher: DataFrame,
) -> DataFrame:
    """Sales rows with their dimension keys, release date key and catalog measures.

    The two name-keyed lookups (game key and catalog record, both unique per
    name) are combined first, so the large sales side meets a single
    unique-keyed table in one join; adaptive execution splits a title holding a
    large share of the sales. The three small dimensions are joined after.
    NULL natural keys match nothing, so such rows drop out.
    """
    cat = silver_catalog.select(
        F.col("name").alias("_cname"), "release_date", "rating", "rating_count",
        "want_to_play_score", "played_score", "total_reviews_score",
    )
    per_name = game.join(cat, game["game_name"] == cat["_cname"], "inner").drop("_cname")
    s = silver_sales
    joined = (
        s.join(per_name, s["name"] == per_name["game_name"], "inner")
        .join(platform.select("platform_key", "platform_name"), s["platform"] == F.col("platform_name"), "inner")
        .join(genre, s["genre"] == genre["genre_name"], "inner")
        .join(publisher, s["publisher"] == publisher["publisher_name"], "inner")
    )
    return joined.select(
        "game_key", "platform_key", "genre_key", "publisher_key",
        C.date_key("release_date").alias("release_date_key"),
        s["na_sales"], s["eu_sales"], s["jp_sales"], s["other_sales"], s["global_sales"],
        "rating", "rating_count", "want_to_play_score", "played_score", "total_reviews_score",
    )


def named_fact(silver_sales: DataFrame, silver_catalog: DataFrame) -> DataFrame:
    """The rows of :func:`fact_game_stats` with member names in place of keys.

    Dimensions hold the members of these same sales rows, so joining them would only
    drop the rows without a value. That leaves the join with the catalog.
    """
    members = {"name": "game_name", "platform": "platform_name", "genre": "genre_name", "publisher": "publisher_name"}
    sales = silver_sales.dropna(subset=list(members)).select(
        *[F.col(c).alias(n) for c, n in members.items()],
        "na_sales", "eu_sales", "jp_sales", "other_sales", "global_sales",
    )
    catalog = silver_catalog.select(
        F.col("name").alias("game_name"), "release_date", "rating", "rating_count",
        "want_to_play_score", "played_score", "total_reviews_score",
    )
    return sales.join(catalog, "game_name")


@dataclass
class NamedFact:
    """Offers reports what :class:`Gold` does, from a fact that carries names."""

    fact: DataFrame

    def fact_with(self, *dims: str) -> DataFrame:
        """The fact with the columns of the named dimensions, apart from their keys."""
        df = self.fact
        if "platform" in dims:
            df = df.select("*", *platform_classes(F.col("platform_name")))
        if "date" in dims:
            df = df.where("release_date IS NOT NULL").select("*", *calendar_columns(F.col("release_date")))
        return df


@dataclass
class Gold:
    """The star schema of one run: fact and the five dimensions."""

    fact: DataFrame
    dim_game: DataFrame
    dim_platform: DataFrame
    dim_genre: DataFrame
    dim_publisher: DataFrame
    dim_date: DataFrame

    def fact_with(self, *dims: str) -> DataFrame:
        """The fact inner-joined by key to the named dimensions (game, platform, genre, publisher, date)."""
        df = self.fact
        for d in dims:
            if d == "game":
                df = df.join(self.dim_game, "game_key", "inner")
            elif d == "platform":
                df = df.join(self.dim_platform, "platform_key", "inner")
            elif d == "genre":
                df = df.join(self.dim_genre, "genre_key", "inner")
            elif d == "publisher":
                df = df.join(self.dim_publisher, "publisher_key", "inner")
            elif d == "date":
                df = df.join(self.dim_date, df["release_date_key"] == self.dim_date["date_key"], "inner")
            else:
                raise ValueError(f"unknown dimension {d!r}")
        return df
