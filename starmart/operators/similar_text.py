"""Pairs of texts that a few edits turn into each other, without comparing all pairs.

A text is cut into one piece more than the number of edits. So many edits leave one piece
as it was, moved by as many places at most. Texts therefore meet where one has, near the
right place, a piece of the other. Each text has a fixed number of pieces to look up,
whatever its length and the number of texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def similar_pairs(texts: DataFrame, text: str, edits: int, longest_share: float) -> DataFrame:
    """Pairs ``a, b`` of different texts (``a < b``) whose edit distance is at most ``edits``.

    The distance must also be below ``longest_share`` of the longer text's length. ``texts``
    has distinct, non-null values in column ``text``.
    """
    pieces = edits + 1
    # One edit must already be less than the allowed share of the text.
    shortest = int(1 / longest_share) + 1 - edits
    own = texts.select(F.col(text).alias("a"), F.length(text).alias("size")).where(F.col("size") >= max(shortest, 1))

    def start(number: Column, size: Column) -> Column:
        return F.floor(number * size / F.lit(pieces)).cast("int")

    numbers = F.explode(F.sequence(F.lit(0), F.lit(edits))).alias("number")
    begin, end = start(F.col("number"), F.col("size")), start(F.col("number") + 1, F.col("size"))
    index = own.select("*", numbers).select("a", "size", "number", F.substring("a", begin + 1, end - begin).alias("piece"))
    around = F.sequence(F.lit(-edits), F.lit(edits))
    lookups = (
        own.select(F.col("a").alias("b"), F.explode(F.sequence(F.col("size") - edits, F.col("size") + edits)).alias("size"))
        .select("*", numbers).select("*", F.explode(around).alias("move"))
        .withColumn("at", begin + F.col("move")).where("at >= 0")
        .select("b", "size", "number", F.substring("b", F.col("at") + 1, end - begin).alias("piece")).distinct()
    )
    met = index.join(lookups, ["size", "number", "piece"]).where("a <> b")
    pairs = met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    distance = F.levenshtein("a", "b", edits)
    longest = F.greatest(F.length("a"), F.length("b"))
    return pairs.where((distance >= 0) & (distance < longest * longest_share))
