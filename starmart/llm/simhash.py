"""Near-duplicate texts by SimHash fingerprints and pigeonring filtering.

Fingerprints within 2 of 64 bits are linked. Their bits are cut into a ring of five
segments. If two fingerprints differ in at most 2 bits, then from some segment on
every chain of 1, 2, ... segments differs in no more than its proportional part of 2
bits. So the first two segments of the chain are equal, and the third and fourth
differ in one bit at most. Candidates share those two segments; the chains prune them
before the full distance is taken.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.components import connected_components
from starmart.session import reuse

SEED = 42
MAX_BITS = 2
#: First bit and width of each segment of the ring.
SEGMENTS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
#: Fingerprints with the same key beyond which they are linked through shared neighbours.
PAIRED_BUCKET = 64
_BLOCK = 1 << 16


def text_fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text's word shingles: a bit is set if set in over half their hashes."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        return digest(b" ".join(words), SEED)
    shingles = zip(*(words[i:] for i in range(shingle)))
    hashes = np.fromiter((digest(b" ".join(s), SEED) for s in shingles), np.uint64, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _BLOCK):
        bits = np.unpackbits(hashes[at : at + _BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """Fingerprint of each text as a long; null counts as empty."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([text_fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))

    return prints(text)


def _segment(value: Column, i: int) -> Column:
    start, width = SEGMENTS[i % len(SEGMENTS)]
    return F.shiftrightunsigned(value, start).bitwiseAND(F.lit((1 << width) - 1))


def _links(prints: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all fingerprints within MAX_BITS of each other.

    ``prints`` has distinct ``print`` values and their ``node``.
    """
    ring = range(len(SEGMENTS))
    keyed = prints.select(
        "print", "node",
        F.explode(F.array(*(
            F.struct(F.lit(i).alias("at"),
                     F.shiftleft(_segment(F.col("print"), i), 13).bitwiseOR(_segment(F.col("print"), i + 1)).alias("pair"))
            for i in ring
        ))).alias("key"),
    ).select("print", "node", "key.at", "key.pair")
    sizes = keyed.groupBy("at", "pair").agg(F.count("*").alias("size")).where("size > 1")
    sized = reuse(keyed.join(sizes, ["at", "pair"]))

    small = sized.where(F.col("size") <= PAIRED_BUCKET)
    other = small.select("at", "pair", F.col("print").alias("print2"), F.col("node").alias("node2"))
    differ = F.col("print").bitwiseXOR(F.col("print2"))
    chain = lambda i: F.bit_count(_segment(differ, i + 2)) + F.bit_count(_segment(differ, i + 3))
    within = F.lit(False)
    for i in ring:  # the first two segments are equal by the join
        within = within | ((F.col("at") == i) & (chain(i) <= 1))
    paired = (
        small.join(other, ["at", "pair"]).where(F.col("print") < F.col("print2"))
        .where(within).where(F.bit_count(differ) <= MAX_BITS)
        .select(F.col("node").alias("a"), F.col("node2").alias("b"))
    )

    # Two fingerprints are within 2 bits exactly if some value is within 1 bit of both, so
    # members of a large bucket meet at such values instead of being compared in pairs.
    flips = [F.col("print")] + [F.col("print").bitwiseXOR(F.lit(1 << b if b < 63 else -(1 << 63))) for b in range(64)]
    met = (
        sized.where(F.col("size") > PAIRED_BUCKET).select("print", "node").distinct()
        .select("node", F.explode(F.array(*flips)).alias("near"))
    )
    centres = met.groupBy("near").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
    shared = met.join(centres, "near").select(F.col("node").alias("a"), "b")
    return paired.unionByName(shared).where("a <> b").distinct()


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """Group documents whose fingerprints differ in at most 2 bits, directly or through others.

    Returns one row per input row: ``id``, ``fingerprint`` (long) and ``component``
    (the smallest id reachable, its own included). Texts without words have
    fingerprint 0. Rows with a null id join the group of their own fingerprint and
    never name it; if no row of that fingerprint has an id, ``component`` is null.
    An empty table gives an empty result.
    """
    printed = reuse(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle).alias("print")))
    prints = reuse(printed.groupBy("print").agg(F.min("id").alias("node")))
    groups = connected_components(_links(prints.where("node is not null")))
    resolved = prints.join(groups, "node", "left").select("print", F.coalesce("component", "node").alias("component"))
    return printed.join(resolved, "print").select("id", F.col("print").alias("fingerprint"), "component")


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """One document of each group, that of the smallest id, with all its columns.

    Rows that repeat an id count as one document. Rows without an id stay.
    """
    gone = near_groups(docs, id_col, text_col, shingle).where("id <> component").select(F.col("id").alias("_gone")).distinct()
    return docs.join(gone, docs[id_col] == gone["_gone"], "left_anti")
