"""The operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import byte_ppm, near_vectors, page_text, private_data, quality, simhash, source_divergence, source_mix
from starmart.llm.bpe import Tokenizer
from starmart.llm.content_dedup import content_groups
from starmart.llm.repeated_spans import remove_repeated
from starmart.llm.shard_shuffle import record_size, shard_of, write_shards
from starmart.session import scratch_path

SHARDS = 40
SHARD_SEED = 11


def _table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet").select(*columns)


def good_examples(spark: SparkSession, root: str) -> DataFrame:
    """Ids of documents labelled as good and not toxic."""
    return _table(spark, root, "labels", "doc_id", "quality", "toxic").where("quality = 1 and toxic = 0").select("doc_id")


def near_vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    groups = near_vectors.near_groups(_table(spark, root, "embeddings", "vec_id", "embedding", "label"))
    return groups.select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )


def private_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts, places and digest of the personal data in every document."""
    found = private_data.find_private_data(_table(spark, root, "documents", "doc_id", "text"))
    by_format = F.filter("spans", lambda s: s["known"])
    counts = [private_data.count_of(by_format, kind).alias(f"n_{kind}") for kind in private_data.KINDS]
    return found.select(
        F.col("id").alias("doc_id"), *counts,
        F.sha2(private_data.described(by_format), 256).alias("base_sha256"),
        private_data.described(F.col("spans")).alias("spans"),
    )


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document by words and by byte contexts, learnt from nine tenths of them."""
    docs = _table(spark, root, "documents", "doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return byte_ppm.score(docs, held_out).select(
        F.col("id").alias("doc_id"), "held_out", "n_tokens", "n_known", "train_tokens",
        F.col("word_score").alias("base_score"), "score",
    )


def quality_selection(spark: SparkSession, root: str) -> DataFrame:
    """Importance weight, sampling key and decision for every document."""
    docs = _table(spark, root, "documents", "doc_id", "text")
    model = quality.fit(docs, good_examples(spark, root))
    return quality.score(docs, model).select("row.doc_id", "log_weight", "key", "kept")


def shard_places(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document in a shuffled copy of the collection."""
    docs = _table(spark, root, "documents", "doc_id", "text")
    written = write_shards(docs, scratch_path(spark, "shards"), SHARDS, seed=SHARD_SEED)
    text = F.col("row.text")
    return written.select(
        "row.doc_id",
        record_size(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.col("row.doc_id"), SHARDS + 1, SHARD_SEED).alias("grown_shard"),
    )


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    tokenizer = Tokenizer(spark)
    encoded = tokenizer.encode(_table(spark, root, "documents", "doc_id", "text"))
    return encoded.select("row.doc_id", "ids", tokenizer.decode(F.col("ids")).alias("decoded")).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_text_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_groups(_table(spark, root, "documents", "doc_id", "text")).select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def unrepeated_texts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes removed from every document because an earlier one has them, and digest of the rest."""
    return remove_repeated(_table(spark, root, "documents", "doc_id", "text")).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words that a weighted mix of sources takes of every document."""
    docs = _table(spark, root, "documents", "doc_id", "text", "source")
    return source_mix.mix(docs, F.array("source")).select(
        "row.doc_id",
        "size",
        F.col("source_sizes")[0].alias("source_size"),
        F.col("targets")[0].alias("target"),
        (F.col("size") * F.col("copies")).alias("taken"),
        "copies",
    )


def equal_text_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of equal texts of every document and whether it is the one that stays."""
    return content_groups(_table(spark, root, "documents", "doc_id", "text")).select(
        "row.doc_id", "keep_id", "group_size", "kept", F.col("content_sha256").alias("text_sha256")
    )


def divergent_sources(spark: SparkSession, root: str) -> DataFrame:
    """Distances between the sources of each language and the terms that set each source apart."""
    return source_divergence.audit(_table(spark, root, "documents", "text", "lang", "source"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page and its length."""
    pages = page_text.extract(_table(spark, root, "pages", "page_id", "url", "html"))
    return pages.select("row.page_id", "row.url", "text", F.char_length("text").cast("long").alias("n_chars"))
