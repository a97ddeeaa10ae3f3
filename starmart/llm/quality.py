"""Quality selection by importance resampling.

Two generative models of hashed word n-grams, one of target text and one of the
whole collection, give each document an importance weight: how much likelier its
text is under the first. Adding Gumbel noise to the logarithm and keeping the
largest keys samples documents without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.runs import WORDS_AND_MARKS, distinct, mix, slices, unit_hashes

WORD_BITS = 20
PAIR_BITS = 18
#: A bucket's occurrences count in full if their target count is this many standard errors off.
WORD_ERRORS = 3.0
PAIR_ERRORS = 5.0
#: Log odds, before any text is seen, that good texts use a bucket as often as others do.
WORD_ODDS = 5.0
PAIR_ODDS = 13.0
FEATURES = (1 << WORD_BITS) + (1 << PAIR_BITS)
COUNTS = ("n", "n_target", "docs", "docs_target")
_ROWS = 1 << 16


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and document of every word and word pair; marks count as words."""
    words, owner = unit_hashes(texts, WORDS_AND_MARKS)
    if not len(words):
        return np.zeros(0, np.int64), owner
    together = owner[1:] == owner[:-1]
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])[together]
    return (
        np.concatenate([
            (words >> np.uint64(64 - WORD_BITS)).astype(np.int64),
            (pairs >> np.uint64(64 - PAIR_BITS)).astype(np.int64) + (1 << WORD_BITS),
        ]),
        np.concatenate([owner, owner[1:][together]]),
    )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each bucket, in all and in target text; bucket FEATURES stands for any text."""
    counts = np.zeros((4, FEATURES + 1), np.int64)
    for batch in batches:
        target = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        counts[2:, FEATURES] += len(target), target.sum()
        for first, texts in slices(batch.column(0)):
            buckets, owner = _features(texts)
            for row in (0, 2):
                counts[row] += np.bincount(buckets, minlength=FEATURES + 1)
                counts[row + 1] += np.bincount(buckets[target[owner + first]], minlength=FEATURES + 1)
                if row == 0:
                    owner, buckets = np.divmod(distinct(owner * FEATURES + buckets), FEATURES)
    used = np.flatnonzero(counts[2])
    for start in range(0, len(used), _ROWS):  # small batches need less memory on both sides
        part = used[start : start + _ROWS]
        yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), *(pa.array(c[part]) for c in counts)], ["bucket", *COUNTS])


def _surprise(count: np.ndarray, expected: np.ndarray) -> np.ndarray:
    return count * np.log(np.where(count > 0, count, 1) / np.where(expected > 0, expected, 1))


def _document_ratios(docs: np.ndarray, target: np.ndarray, share: float, odds: float) -> np.ndarray:
    """Log ratios by documents, each times the probability that good texts differ in the bucket at all.

    ``share`` of all documents are targets. A word repeated in one text counts once here,
    so few documents suffice as evidence, and fewer give weaker evidence instead of none.
    """
    gain = _surprise(target, docs * share) + _surprise(docs - target, docs * (1 - share)) - np.log(docs + 1) / 2
    return np.log((target + share) / ((docs + 1) * share)) / (1 + np.exp(odds - gain))


def log_ratios(raw: np.ndarray, target: np.ndarray, docs: np.ndarray, docs_target: np.ndarray, share: float) -> np.ndarray:
    """Per bucket, the log ratio of its share in target text to its share in all text.

    The stronger of two estimates counts: by occurrences where they are clear, and by documents.
    """
    out = np.zeros(FEATURES, np.float32)
    words, pairs = slice(0, 1 << WORD_BITS), slice(1 << WORD_BITS, FEATURES)
    for part, errors, odds in ((words, WORD_ERRORS, WORD_ODDS), (pairs, PAIR_ERRORS, PAIR_ODDS)):
        if target[part].sum():
            expected = raw[part] * (target[part].sum() / raw[part].sum())
            ratio = np.log((target[part] + 1.0) / (expected + 1.0))
            clear = np.where(np.abs(target[part] - expected) < errors * np.sqrt(expected + 1), 0, ratio)
            by_documents = _document_ratios(docs[part], docs_target[part], share, odds)
            out[part] = np.where(np.abs(by_documents) > np.abs(clear), by_documents, clear)
    return out


class QualityModel:
    """Fitted n-gram models and the key from which documents are kept."""

    def __init__(self, spark: SparkSession, ratios: np.ndarray, sharpness: float, seed: int):
        self.ratios = spark.sparkContext.broadcast(ratios)
        self.sharpness, self.seed, self.cut = sharpness, seed, float("-inf")

    def log_weight(self, text: Column) -> Column:
        """Log importance weight; 0 for texts without words."""
        ratios = self.ratios

        @F.arrow_udf("double")
        def weigh(texts: pa.Array) -> pa.Array:
            weights = [np.zeros(0)]
            for _, part in slices(texts):
                buckets, owner = _features(part)
                weights.append(np.bincount(owner, ratios.value[buckets], minlength=len(part)))
            return pa.array(np.concatenate(weights))

        return weigh(text)

    def key(self, log_weight: Column, identity: Column) -> Column:
        """Sampling key: the sharpened log weight with the document's own Gumbel noise."""
        u = (F.shiftrightunsigned(F.xxhash64(F.lit(self.seed), identity), 11) + F.lit(0.5)) / F.lit(2.0**53)
        return log_weight * self.sharpness - F.log(-F.log(u))


def fit(
    docs: DataFrame,
    target_ids: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_targets: int = 200_000,
    keep_targets: float = 0.995,
    sharpness: float = 8.0,
    seed: int = 23,
) -> QualityModel:
    """Fit the models on all ``docs``, of which those in ``target_ids`` are good examples.

    ``target_ids`` has the examples' ids in its first column; at most ``max_targets``
    of them are used, those of smallest hash. The number of documents to sample
    follows from ``keep_targets``: so many that this share of the examples is among
    them. Weights are raised to the power ``sharpness``, so that noise decides only
    between documents of similar weight. Without examples every document is kept.
    """
    ids = target_ids.select(target_ids[0].alias("target_id")).where("target_id is not null").distinct()
    examples = ids.orderBy(F.xxhash64("target_id"), "target_id").limit(max_targets)
    marked = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(examples), F.col("id") == F.col("target_id"), "left"
    )
    counted = (
        marked.select("text", F.col("target_id").isNotNull().alias("target"))
        .mapInArrow(_count, "bucket int, " + ", ".join(f"{c} long" for c in COUNTS))
        .groupBy("bucket").agg(*(F.sum(c).alias(c) for c in COUNTS))
        .toArrow()  # at most FEATURES + 1 rows
    )
    counts = np.zeros((len(COUNTS), FEATURES + 1))
    for row, name in zip(counts, COUNTS):
        row[counted["bucket"].to_numpy()] = counted[name].to_numpy()
    share = counts[3, FEATURES] / max(counts[2, FEATURES], 1)
    model = QualityModel(docs.sparkSession, log_ratios(*counts[:, :FEATURES], share), sharpness, seed)
    keys = marked.where("target_id is not null").select(
        model.key(model.log_weight(F.col("text")), F.col("id")).alias("key")
    )
    cut = keys.agg(F.percentile_approx("key", 1 - keep_targets, 100_000)).first()[0]
    if cut is not None:
        model.cut = cut
    return model


def score(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``row`` (all its columns), ``log_weight``, ``key`` and ``kept``."""
    weighed = docs.select(F.struct("*").alias("row"), model.log_weight(F.col(text_col)).alias("log_weight"))
    keyed = weighed.withColumn("key", model.key(F.col("log_weight"), F.col("row").getField(id_col)))
    return keyed.withColumn("kept", F.col("key") >= F.lit(model.cut))
