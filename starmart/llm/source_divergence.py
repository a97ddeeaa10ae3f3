"""Compares the vocabularies of the sources of a collection, language by language.

Only terms in enough documents of their language count. They are found by refining
prefixes: documents are counted per (language, first bytes of a term), prefixes in too
few documents are dropped, and the survivors are extended, until no survivor is part of
a longer term. Rare terms, the bulk of a vocabulary, thus leave after their first bytes
and are never counted whole. Between levels, survivors travel as a bitmap of their
hashes, whose size doesn't depend on the collection. Two prefixes that share a bit can
only keep a rare one for longer; the terms that are left are counted by their text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.runs import SpanHash, distinct, mix, pieces, slices, utf8
from starmart.session import reuse

#: Letters A-Z and everything outside ASCII form terms.
TERM_BYTES = np.zeros(256, np.uint8)
TERM_BYTES[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_OTHER_BYTES = bytes(np.flatnonzero(TERM_BYTES == 0).tolist())
_LOWER = bytes(range(256)).lower()

FIRST_PREFIX = 8
BITMAP_BITS = 1 << 27
#: Bits of one value of ``bitmap_construct_agg``.
_BLOCK_BITS = 1 << 15
#: Rows that a task gathers before it passes on their totals.
_HELD_ROWS = 1 << 19

SHARE_SCALE = 1_000_000_000
SMOOTHING = 5
#: Terms and sources that are compared at once.
TERM_BLOCK = 1 << 11
SOURCE_TILE = 256


def _term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Distinct terms of each text: number of the text, of the term, occurrences; and the terms."""
    data, offsets = utf8(texts)
    parts = []
    for at, stop in pieces(data, offsets, TERM_BYTES):
        part = data[at:stop].tobytes()
        inside = np.zeros(len(part) + 2, np.int8)
        inside[1:-1] = np.frombuffer(part.translate(TERM_BYTES.tobytes()), np.int8)
        step = np.diff(inside)
        starts, ends = np.flatnonzero(step > 0), np.flatnonzero(step < 0)
        # A text that begins inside a run of letters cuts it in two.
        first = offsets[(offsets > at) & (offsets < stop)] - at
        first = distinct(first[(inside[first] > 0) & (inside[first + 1] > 0)])
        if len(first):
            starts, ends = np.sort(np.append(starts, first)), np.sort(np.append(ends, first))
        bounds = np.zeros(len(starts) + 1, np.int64)
        np.cumsum(ends - starts, out=bounds[1:])
        letters = part.translate(_LOWER, _OTHER_BYTES)
        found = pa.Array.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(letters)]
        ).dictionary_encode()
        owner = np.searchsorted(offsets, starts + at, "right") - 1
        width = max(len(found.dictionary), 1)
        pairs, counts = np.unique(owner * width + found.indices.to_numpy(), return_counts=True)
        parts.append((pairs // width, pairs % width, counts, found.dictionary))
    if len(parts) == 1:
        return parts[0]
    if not parts:
        none = np.zeros(0, np.int64)
        return none, none, none, pa.array([], pa.large_binary())
    merged = pa.concat_tables(
        pa.table({"text": owner, "term": terms.take(pa.array(term)), "n": n}) for owner, term, n, terms in parts
    ).group_by(["text", "term"]).aggregate([("n", "sum")])
    coded = merged["term"].combine_chunks().dictionary_encode()
    return merged["text"].to_numpy(), coded.indices.to_numpy(), merged["n_sum"].to_numpy(), coded.dictionary


def _prefix_hashes(terms: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the first bytes of each term, and each term's length."""
    _, bounds, letters = terms.buffers()
    bounds = np.frombuffer(bounds, np.int64)[terms.offset : terms.offset + len(terms) + 1]
    letters = np.frombuffer(letters, np.uint8) if len(terms) else np.zeros(0, np.uint8)
    starts, ends = bounds[:-1], bounds[1:]
    return SpanHash(letters).of(starts, np.minimum(starts + length, ends)), ends - starts


def _survivors(
    batch: pa.RecordBatch | pa.Table, length: int, kept: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """The term counts of a batch whose prefix of ``length`` bytes is among the kept ones."""
    owner, term, n, terms = _term_counts(batch.column("text"))
    lang = batch.column("lang_hash").to_numpy().astype(np.uint64)
    if kept is not None and len(owner):
        slot = _slots(_prefix_hashes(terms, length)[0][term], lang[owner])
        alive = (kept[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 > 0
        owner, term, n = owner[alive], term[alive], n[alive]
    return owner, term, n, lang, terms


def _slots(prefix: np.ndarray, lang: np.ndarray) -> np.ndarray:
    return (mix(prefix ^ lang) % np.uint64(BITMAP_BITS)).astype(np.int64)


def _totals(tables: Iterator[pa.Table], keys: list[str], sums: list[tuple[str, str]]) -> Iterator[pa.RecordBatch]:
    """Totals per key of a task's tables, passed on whenever many rows have gathered."""
    held, rows = [], 0

    def combined() -> pa.Table:
        total = pa.concat_tables(held).group_by(keys).aggregate(sums)
        return total.rename_columns([*keys, *[name for name, _ in sums]])

    for table in tables:
        held.append(table)
        rows += len(table)
        if rows > _HELD_ROWS:
            held = [combined()]
            rows = len(held[0])
            if rows > _HELD_ROWS // 2:
                yield from held[0].to_batches()
                held, rows = [], 0
    if held:
        yield from combined().to_batches()


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        for at, texts in slices(batch.column("text")):
            yield pa.Table.from_batches([batch.slice(at, len(texts))]).combine_chunks()


def _level(docs: DataFrame, length: int, previous: int, kept: np.ndarray | None, min_docs: int):
    """Bitmap of the prefixes of ``length`` bytes in enough documents, and whether any is cut short."""
    shared = docs.sparkSession.sparkContext.broadcast(kept)

    def count(part: pa.Table) -> pa.Table:
        part = part.to_batches()[0]
        owner, term, _, lang, terms = _survivors(part, previous, shared.value)
        hashes, lengths = _prefix_hashes(terms, length)
        known, prefix = np.unique(hashes, return_inverse=True)
        cut = np.zeros(len(known), bool)
        np.logical_or.at(cut, prefix, lengths > length)
        # A document counts once for a prefix, however many of its terms begin with it.
        pairs = distinct(owner * max(len(known), 1) + prefix[term])
        owner, prefix = pairs // max(len(known), 1), pairs % max(len(known), 1)
        return pa.table({
            "slot": _slots(known[prefix], lang[owner]),
            "docs": np.ones(len(pairs), np.int64),
            "cut": cut[prefix].astype(np.int64),
        })

    counted = docs.mapInArrow(
        lambda batches: _totals(map(count, _parts(batches)), ["slot"], [("docs", "sum"), ("cut", "sum")]),
        "slot long, docs long, cut long",
    )
    frequent = counted.groupBy("slot").agg(F.sum("docs").alias("docs"), F.sum("cut").alias("cut"))
    blocks = (
        frequent.where(F.col("docs") >= min_docs)
        .groupBy(F.floor(F.col("slot") / _BLOCK_BITS).alias("block"))
        .agg(F.bitmap_construct_agg(F.col("slot") % _BLOCK_BITS).alias("bits"), F.max("cut").alias("cut"))
        .collect()
    )
    bitmap = np.zeros(BITMAP_BITS // 8, np.uint8)
    for row in blocks:
        at = row["block"] * _BLOCK_BITS // 8
        bitmap[at : at + _BLOCK_BITS // 8] = np.frombuffer(bytes(row["bits"]), np.uint8)
    shared.unpersist()
    return bitmap, any(row["cut"] for row in blocks)


def frequent_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """Occurrences of the terms in at least ``min_docs`` documents of their language.

    ``docs`` has text columns ``lang``, ``source`` and ``text`` without nulls. Returns
    ``lang, source, term, n`` and ``lang_n``, the term's occurrences in the language.
    """
    docs = docs.select("lang", "source", "text", F.xxhash64("lang").alias("lang_hash"))
    length, previous, kept, more = FIRST_PREFIX, 0, None, True
    while more:
        kept, more = _level(docs, length, previous, kept, min_docs)
        length, previous = 2 * length, length
    shared = docs.sparkSession.sparkContext.broadcast(kept)

    def count(part: pa.Table) -> pa.Table:
        batch = part.to_batches()[0]
        owner, term, n, _, terms = _survivors(batch, previous, shared.value)
        # Totals per source and term by numbers first; only they need the texts of terms.
        langs, sources = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
        group = langs.indices.to_numpy() * len(sources.dictionary) + sources.indices.to_numpy()
        key = group[owner].astype(np.int64) * max(len(terms), 1) + term
        order = np.argsort(key, kind="stable")
        key = key[order]
        starts = np.flatnonzero(np.append(np.ones(min(len(key), 1), bool), key[1:] != key[:-1]))
        first = pa.array(owner[order[starts]])
        return pa.table({
            "lang": batch.column("lang").take(first), "source": batch.column("source").take(first),
            "term": terms.take(pa.array(term[order[starts]])).cast(pa.large_string()),
            "docs": np.diff(np.append(starts, len(key))),
            "n": np.add.reduceat(n[order], starts) if len(starts) else n,
        })

    counted = docs.mapInArrow(
        lambda batches: _totals(map(count, _parts(batches)), ["lang", "source", "term"], [("docs", "sum"), ("n", "sum")]),
        "lang string, source string, term string, docs long, n long",
    )
    of_term = Window.partitionBy("lang", "term")
    return (
        counted.repartition("lang", "term")
        .groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
        .select("lang", "source", "term", "n", F.sum("n").over(of_term).alias("lang_n"),
                F.sum("docs").over(of_term).alias("lang_docs"))
        .where(F.col("lang_docs") >= min_docs).drop("lang_docs")
    )


def _share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, from 1 up, in whole numbers."""
    scaled = (n + SMOOTHING).cast("decimal(20,0)") * F.lit(SHARE_SCALE).cast("decimal(10,0)")
    return F.call_function("div", scaled, (total + terms * SMOOTHING).cast("decimal(20,0)")) + 1


def _distances(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """Summed differences of the shares of every two sources of a language.

    Terms are dealt into blocks and sources into tiles, so that a task holds a table of
    at most ``2 * SOURCE_TILE`` by about ``TERM_BLOCK`` shares, whatever the number of either.
    Sources without a term in a block take part through a row without a term.
    """
    blocks = F.greatest(F.ceil(F.col("n_terms") / TERM_BLOCK), F.lit(1))
    members = groups.select("lang", "number", "tiles", "absent", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"),
                            F.lit(None).cast("string").alias("term"), F.col("absent").alias("share"))
    present = shares.select("lang", "number", "tiles", "absent", F.pmod(F.xxhash64("term"), blocks).alias("block"),
                            "term", "share")
    tile = F.floor(F.col("number") / SOURCE_TILE)
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))
    dealt = members.unionByName(present).select("*", tile.alias("tile"), other.alias("other")).select(
        "lang", "block", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"),
        "number", "absent", "term", "share",
    )

    def compare(table: pa.Table) -> pa.Table:
        number, term = table["number"].to_numpy(), table["term"]
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        sources, row = np.unique(number, return_inverse=True)
        absent = np.zeros(len(sources), np.int64)
        absent[row] = table["absent"].fill_null(0).to_numpy()
        real = pc.is_valid(term).to_numpy()
        terms = term.drop_null().combine_chunks().dictionary_encode()
        width = len(terms.dictionary)
        grid = np.repeat(absent[:, None], width, axis=1)
        grid[row[real], terms.indices.to_numpy()] = table["share"].to_numpy()[real]
        first = np.flatnonzero(sources // SOURCE_TILE == low)
        second = np.flatnonzero(sources // SOURCE_TILE == high)
        a, b, total = [], [], []
        for i in first:
            rest = second[second > i]
            a.append(np.full(len(rest), sources[i]))
            b.append(sources[rest])
            total.append(np.abs(grid[rest] - grid[i]).sum(axis=1, dtype=np.int64))
        a, b, total = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (a, b, total))
        return pa.table({
            "lang": pa.repeat(table["lang"][0], len(a)), "a": a, "b": b, "total": total,
            "seen": np.full(len(a), width, np.int64),
        })

    sums = dealt.groupBy("lang", "block", "low", "high").applyInArrow(
        compare, "lang string, a long, b long, total long, seen long"
    ).groupBy("lang", "a", "b").agg(F.sum("total").alias("total"), F.sum("seen").alias("seen"))
    one = groups.select("lang", F.col("number").alias("a"), F.col("source").alias("a_source"),
                        F.col("absent").alias("a_absent"), "n_terms")
    two = groups.select("lang", F.col("number").alias("b"), F.col("source").alias("b_source"),
                        F.col("absent").alias("b_absent"))
    unseen = (F.col("n_terms") - F.col("seen")) * F.abs(F.col("a_absent") - F.col("b_absent"))
    value = F.col("total") + F.coalesce(unseen, F.lit(0))
    both = sums.join(one, ["lang", "a"]).join(two, ["lang", "b"]).select("lang", "a_source", "b_source", value.alias("value"))
    return both.select("lang", F.explode(F.array(
        F.struct(F.col("a_source").alias("source"), F.col("b_source").alias("item")),
        F.struct(F.col("b_source").alias("source"), F.col("a_source").alias("item")),
    )).alias("side"), "value").select("lang", "side.source", "side.item", "value")


def audit(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    min_docs: int = 30,
    top_terms: int = 50,
) -> DataFrame:
    """How far the sources of each language differ, and by which terms.

    Terms are runs of letters A-Z (lower-cased) and characters outside ASCII. A term's
    share in a source is smoothed and given in billionths. Returns ``lang, source, part,
    item, value, rank``: part ``pair`` has the summed difference of shares from every
    other source of the language, part ``term`` the ``top_terms`` terms whose share is
    furthest above that in the whole language. Equal values rank by ``item`` in byte order.

    Null texts, languages and sources count as empty text, so they form groups like any
    other. Repeated rows count as documents of their own. A language without frequent
    terms has distances of 0 and no terms; an empty table gives an empty result. Other
    columns are ignored.
    """
    docs = docs.select(*[
        F.coalesce(F.col(c), F.lit("")).alias(name)
        for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))
    ])
    counts = reuse(frequent_terms(docs, min_docs))
    langs = (
        counts.groupBy("lang", "term").agg(F.first("lang_n").alias("lang_n"))
        .groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("lang_n").alias("lang_total"))
    )
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    numbered = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = reuse(
        docs.select("lang", "source").distinct()
        .join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        .select("lang", "source", numbered.cast("long").alias("number"),
                F.ceil(F.count("*").over(Window.partitionBy("lang")) / SOURCE_TILE).alias("tiles"),
                *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("total", "n_terms", "lang_total")])
        .withColumn("absent", F.when(F.col("n_terms") > 0, _share(F.lit(0), F.col("total"), F.col("n_terms"))))
    )
    shares = counts.join(groups, ["lang", "source"]).select(
        "*", _share(F.col("n"), F.col("total"), F.col("n_terms")).alias("share"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("n_terms")).alias("lang_share"),
    )
    above = shares.where("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        (F.col("share") - F.col("lang_share")).alias("value"),
    )
    pairs = _distances(groups, shares).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [df.withColumn("rank", F.row_number().over(order)) for df in (pairs, above)]
    return reduce(DataFrame.unionByName, [ranked[0], ranked[1].where(F.col("rank") <= top_terms)])
