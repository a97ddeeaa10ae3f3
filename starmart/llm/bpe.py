"""Byte-level BPE encoding and decoding of whole texts.

A long text is cut into overlapping chunks that are split into pre-tokens in
parallel. Where a pre-token of two neighbouring chunks starts at the same place, both
agree from there on, because a split never looks back. The text is cut at such places
and the pieces are encoded separately, with the ids a single pass would give. Only
white space is split by what follows it, so no piece may end in white space.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters after its start that decide where a pre-token ends, besides the one after its end.
LOOK_AHEAD = 3
CHUNK = 1 << 16
OVERLAP = 1 << 10
RANKS_FILE = "byte_bpe_50k.tiktoken"

_encodings: dict[str, tuple] = {}


def read_ranks(path: str) -> bytes:
    """The content of a rank file."""
    with open(path, "rb") as f:
        return f.read()


def encoding(ranks: bytes) -> tuple[tiktoken.Encoding, list[bytes]]:
    """The encoder of a rank file's content and its tokens by id, kept per process."""
    key = hash(ranks)
    if key not in _encodings:
        table = {base64.b64decode(t): int(i) for t, i in map(bytes.split, ranks.splitlines())}
        tokens = [b""] * (max(table.values()) + 1)
        for token, i in table.items():
            tokens[i] = token
        _encodings[key] = (
            tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}), tokens,
        )
    return _encodings[key]


def packed_ids(encoder: tiktoken.Encoding, texts: pa.Array) -> pa.Array:
    """Ids of each text as little-endian unsigned 32-bit integers; null has none.

    All go into one buffer, which returns to the system when it is freed. Worker processes
    are used again and would keep the memory of many small ones.
    """
    # A token has at least one byte. Pages that are never written take no memory.
    ids = np.empty(pc.sum(pc.binary_length(texts)).as_py() or 0, "<u4")
    ends = np.zeros(len(texts) + 1, np.int64)
    for i, text in enumerate(texts):
        found = encoder.encode_ordinary(text.as_py() or "")
        ends[i + 1] = ends[i] + len(found)
        ids[ends[i] : ends[i + 1]] = found
    offsets = pa.array(ends * ids.itemsize, pa.int32())  # fails if they don't fit
    return pa.Array.from_buffers(pa.binary(), len(texts), [None, offsets.buffers()[1], pa.py_buffer(ids[: ends[-1]])])


def _starts(text: str, at: int) -> list[int]:
    return [at + m.start() for m in regex.finditer(PATTERN, text)]


class Tokenizer:
    """Encodes and decodes text columns by the ranks in a file."""

    def __init__(self, spark: SparkSession, path: str | None = None, chunk: int = CHUNK, overlap: int = OVERLAP):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
        self.ranks: Broadcast = spark.sparkContext.broadcast(read_ranks(path))
        self.chunk, self.overlap = chunk, overlap

    def _encode(self, text: Column) -> Column:
        ranks = self.ranks

        @F.arrow_udf("binary")
        def encode(texts: pa.Array) -> pa.Array:
            return packed_ids(encoding(ranks.value)[0], texts)

        return encode(text)

    def decode(self, ids: Column) -> Column:
        """The bytes of packed ids: their tokens end to end."""
        ranks = self.ranks

        @F.arrow_udf("binary")
        def decode(packed: pa.Array) -> pa.Array:
            token = encoding(ranks.value)[1].__getitem__
            return pa.array(
                [b"".join(map(token, np.frombuffer(p.as_py() or b"", "<u4").tolist())) for p in packed], pa.binary()
            )

        return decode(ids)

    def encode(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """One row per input row: ``row`` (all its columns) and ``ids``.

        ``ids`` holds the token ids as little-endian unsigned 32-bit integers; a null
        or empty text has none. Strings of special tokens are ordinary text.
        """
        rows = docs.select(F.struct("*").alias("row"))
        text = F.col("row").getField(text_col)
        is_long = F.coalesce(F.char_length(text) > self.chunk, F.lit(False))
        short = rows.where(~is_long).select("row", self._encode(text).alias("ids"))
        long = rows.where(is_long).withColumn("digest", F.sha2(text, 256))
        encoded = self._encode_long(long.select("digest", text.alias("text")))
        return short.unionByName(long.join(encoded, "digest").select("row", "ids"))

    def _encode_long(self, texts: DataFrame) -> DataFrame:
        """``digest`` and ``ids`` of each distinct long text."""
        chunk, overlap = self.chunk, self.overlap
        texts = texts.groupBy("digest").agg(F.first("text").alias("text"))

        def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for digest, text in zip(*map(pa.Array.to_pylist, batch.columns)):
                    for part, at in enumerate(range(0, len(text), chunk)):
                        yield pa.RecordBatch.from_pydict(
                            {"digest": [digest], "part": [part], "text": [text[at : at + chunk + overlap]]}
                        )

        def boundaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for digest, part, text in zip(*map(pa.Array.to_pylist, batch.columns)):
                    starts = _starts(text, part * chunk)
                    second, end = (part + 1) * chunk, part * chunk + len(text) - LOOK_AHEAD
                    head = [s for s in starts if s <= part * chunk + overlap]
                    tail = [s for s in starts if second <= s <= end and not text[s - part * chunk - 1].isspace()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([digest]), pa.array([part]), *(pa.array([x], pa.list_(pa.int64())) for x in (head, tail))],
                        ["digest", "part", "head", "tail"],
                    )

        split = (
            texts.mapInArrow(chunks, "digest string, part long, text string")
            .repartition("digest", "part")
            .mapInArrow(boundaries, "digest string, part long, head array<long>, tail array<long>")
        )
        previous = F.lag("tail").over(Window.partitionBy("digest").orderBy("part"))
        cuts = (
            split.select("digest", F.array_min(F.array_intersect("head", previous)).alias("cut"))
            .groupBy("digest").agg(F.sort_array(F.collect_set("cut")).alias("cuts"))
        )

        def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for digest, text, cuts in zip(*map(pa.Array.to_pylist, batch.columns)):
                    for start, end in zip([0, *cuts], [*cuts, len(text)]):
                        yield pa.RecordBatch.from_pydict({"digest": [digest], "start": [start], "text": [text[start:end]]})

        @F.arrow_udf("binary")
        def joined(parts: pa.Array) -> pa.Array:
            return pa.array([b"".join(p["ids"] for p in x) for x in parts.to_pylist()], pa.binary())

        return (
            texts.join(cuts, "digest").select("digest", "text", "cuts")
            .mapInArrow(pieces, "digest string, start long, text string")
            .repartition("digest", "start")
            .select("digest", F.struct("start", self._encode(F.col("text")).alias("ids")).alias("part"))
            .groupBy("digest").agg(F.sort_array(F.collect_list("part")).alias("parts"))
            .select("digest", joined("parts").alias("ids"))
        )
