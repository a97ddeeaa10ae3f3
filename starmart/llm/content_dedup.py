"""Exact duplicates by sorting documents on their normalised content.

Splitters sampled from the content deal the documents into ranges; each range is
sorted (Spark sorts externally when it must), which puts equal contents side by
side, and neighbours are compared in full. Only built-in Spark functions are used.

A content whose copies weigh more than an average range is counted first and then
spread over several ranges, so no task receives a large group whole.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITESPACE = r"[\x20\x09-\x0D]+"
RANGE_BYTES = 16 << 20
HEAD_CHARS = 24
#: A content is spread once it weighs more than one part in so many of the collection.
LEAST_SHARES = 256
#: Bounds the table of contents that are spread, at about 200 bytes each. Lighter ones are
#: sorted in one range, which Spark does on disk if it must.
MOST_SHARES = 1 << 17


def normalised(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITESPACE, "")


def content_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Group documents whose texts are equal apart from white space.

    Returns one row per input row: ``row`` (a struct of all input columns, so
    their names cannot clash), ``keep_id``, ``group_size``, ``kept`` and
    ``content_sha256`` (of the normalised text in UTF-8). Of equal texts the row
    with the most code points stays, then the smallest id; null ids come last.
    Rows repeated with the same id and text count as copies, and exactly one of
    them is kept. An empty table gives an empty result.

    A content heavier than an equal share of the collection is spread over several
    ranges; its group size and the row that stays then come from an aggregate made
    beforehand, with the same result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    weight = F.octet_length(text) + F.lit(64)
    total = docs.agg(F.sum(weight)).first()[0] or 0
    ranges = max(1, math.ceil(total / range_bytes))
    shares = min(max(ranges, LEAST_SHARES), MOST_SHARES)

    points = -F.char_length(text)
    order = F.struct(points.alias("points"), F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"))
    content = normalised(F.col(text_col))
    # At most `shares` contents can weigh more than an equal share of the collection, and
    # MOST_SHARES bounds them, so this table can be broadcast whatever the corpus.
    heavy = (
        docs.select(F.sha2(content, 256).alias("digest"), F.xxhash64(content).alias("hash"),
                    weight.alias("weight"), order.alias("order"))
        .groupBy("digest", "hash")
        .agg(F.sum("weight").alias("weight"), F.count("*").alias("size"), F.min("order").alias("best"))
        .where(F.col("weight") > F.lit(total / shares))
        .select("hash", F.col("digest").alias("heavy_digest"), F.col("size").alias("heavy_size"),
                F.col("best").alias("heavy_best"),
                F.ceil(F.col("weight") * 4 * max(ranges, LEAST_SHARES) / F.lit(max(total, 1))).alias("slices"))
    )
    keyed = docs.select(
        F.struct("*").alias("row"), F.substring(content, 1, HEAD_CHARS).alias("head"), F.xxhash64(content).alias("hash")
    ).join(F.broadcast(heavy), "hash", "left")
    row_text, row_id = F.col("row").getField(text_col), F.col("row").getField(id_col)
    slice_of = F.when(
        F.col("slices").isNotNull(), F.pmod(F.xxhash64(row_id, F.char_length(row_text)), F.col("slices"))
    ).otherwise(F.lit(0))
    placed = keyed.withColumn("slice", slice_of).repartitionByRange(ranges, "head", "hash", "slice")

    row_points = F.char_length(F.coalesce(row_text, F.lit("")))
    equal = Window.partitionBy("head", "hash", "slice", "content").orderBy(
        row_points.desc(), row_id.asc_nulls_last()
    )
    whole = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local = placed.withColumn("content", normalised(row_text)).select(
        "row",
        F.sha2("content", 256).alias("content_sha256"),
        "heavy_digest", "heavy_size", "heavy_best",
        F.first(F.struct((-row_points).alias("points"), row_id.alias("id"))).over(whole).alias("best"),
        F.count("*").over(whole).alias("size"),
        F.row_number().over(equal).alias("place"),
    )
    spread = F.col("heavy_digest").eqNullSafe(F.col("content_sha256"))
    keep_id = F.when(spread, F.col("heavy_best.id")).otherwise(F.col("best.id"))
    first = (F.col("place") == 1) & row_id.eqNullSafe(keep_id)
    return local.select(
        "row",
        keep_id.alias("keep_id"),
        F.when(spread, F.col("heavy_size")).otherwise(F.col("size")).alias("group_size"),
        F.when(spread, first & (F.col("best.points") == F.col("heavy_best.points"))).otherwise(first).alias("kept"),
        "content_sha256",
    )


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, one of each group of equal texts, with all their columns."""
    return content_groups(docs, id_col, text_col).where("kept").select("row.*")
