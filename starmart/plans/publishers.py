"""Finds the publisher names that mean the same company."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import normal_name
from ..operators.components import connected_components
from ..operators.similar_text import similar_pairs
from ..session import reuse

MAX_EDITS = 2
#: Edits allowed as a share of the longer name, exclusive.
EDIT_SHARE = 0.25


def _forms(df: DataFrame, name: str, form: str) -> DataFrame:
    """Distinct non-null values of a column with their matching form."""
    return df.select(name).dropna().distinct().select(name, normal_name(name).alias(form))


def similar_publishers(sales: DataFrame, forms: DataFrame) -> DataFrame:
    """Pairs of publisher forms that differ by a misspelling and have a title in common.

    ``forms`` has ``Publisher, form``. Similar spelling alone links different companies too.
    """
    pairs = similar_pairs(forms.select("form").distinct(), "form", MAX_EDITS, EDIT_SHARE)
    named = sales.select("Publisher", "Name").dropna().distinct()
    in_pairs = pairs.select(F.explode(F.array("a", "b")).alias("form")).distinct()
    titles = (
        named.join(forms.join(in_pairs, "form"), "Publisher").join(_forms(named, "Name", "title"), "Name")
        .select("form", "title").distinct()
    )
    one, other = (titles.select(F.col("form").alias(side), "title") for side in ("a", "b"))
    return pairs.join(one, "a").join(other, ["b", "title"], "left_semi").select("a", "b").distinct()


def publisher_identities(sales: DataFrame) -> DataFrame:
    """Each publisher name with the most frequent name of the same company.

    Names are the same company's if they are equal apart from case, white space and Unicode
    form, if they differ by a misspelling and share a title, or if other names connect them.
    """
    counts = sales.dropna(subset=["Publisher"]).groupBy("Publisher").agg(F.count(F.lit(1)).alias("row_count"))
    names = reuse(counts.withColumn("form", normal_name("Publisher")))
    numbered = reuse(names.select("form").distinct().withColumn("number", F.monotonically_increasing_id()))
    links = (
        similar_publishers(sales, names.select("Publisher", "form"))
        .join(numbered.select(F.col("form").alias("a"), F.col("number").alias("_a")), "a")
        .join(numbered.select(F.col("form").alias("b"), F.col("number").alias("_b")), "b")
    )
    groups = connected_components(links.select(F.col("_a").alias("a"), F.col("_b").alias("b")))
    identity = F.coalesce("component", "number")
    placed = names.join(numbered.join(groups, numbered["number"] == groups["node"], "left").select(
        "form", identity.alias("identity")), "form")
    shared = placed.groupBy("identity").agg(
        F.min_by("Publisher", F.struct(-F.col("row_count"), F.col("Publisher"))).alias("identity_name"),
        F.count(F.lit(1)).alias("name_count"),
    )
    return placed.join(shared, "identity").select(
        F.col("Publisher").alias("publisher_name"), "identity_name", "name_count", "row_count"
    )
