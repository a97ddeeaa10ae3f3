"""Scoring texts with a byte-context trie (prediction by partial matching).

The trie holds, for every context of up to ``ORDER`` bytes in the training texts, how
often each byte followed. A byte is predicted from the longest known context; if it
never followed there, the model escapes to the next shorter context, with probability
by the number of distinct bytes seen (method C), and leaves out the bytes that the
longer context has already ruled out.

The trie is never held whole. Documents are dealt into blocks; each block asks for the
trie entries and word counts that occur in it, Spark totals and evaluates each entry
once, and the answers return to the blocks that asked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.runs import PIECE_BYTES, slices, unit_hashes, utf8
from starmart.session import scratch_path

ORDER = 4
BLOCK_BYTES = 20 << 20
#: Marks both ends of a text; it occurs in no UTF-8 text.
END = 0xFF
WORD, CELL = 0, 1
_U8 = np.uint64(8)


def _entries(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Trie entries of all bytes and ends, as context and byte in one integer, and each one's text."""
    for first, part in slices(texts, PIECE_BYTES):
        data, offsets = utf8(part)
        padded = np.full(len(data) + len(part) + ORDER, END, np.uint64)
        owner = np.repeat(np.arange(len(part)), np.diff(offsets))
        padded[np.arange(len(data)) + owner + ORDER] = data
        entry = np.zeros(len(data) + len(part), np.uint64)
        for k in range(ORDER + 1):
            entry = (entry << _U8) | padded[k : k + len(entry)]
        owner = np.repeat(np.arange(len(part)), np.diff(offsets) + 1)
        # Contexts at a text's start must not reach into the text before.
        place = np.arange(len(entry)) - (offsets[:-1] + np.arange(len(part)))[owner]
        for k in range(min(ORDER, int(place.max(initial=0)) + 1)):
            early = place == k
            mask = np.uint64(sum(END << 8 * b for b in range(k + 1, ORDER + 1)))
            entry[early] |= mask
        yield entry, owner + first


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    key, place = np.unique(np.concatenate(keys), return_inverse=True)
    return key, np.bincount(place, np.concatenate(counts), len(key)).astype(np.int64)


class Totals:
    """Adds up counts by key, compacting as it goes."""

    def __init__(self):
        self.keys, self.counts, self.loose = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0

    def add(self, keys: np.ndarray, trained: np.ndarray) -> None:
        key, place = np.unique(keys, return_inverse=True)
        self.keys.append(key)
        self.counts.append(np.bincount(place, trained, len(key)).astype(np.int64))
        self.loose += len(key)
        if self.loose > max(1 << 20, 2 * len(self.keys[0])):
            self.get()

    def get(self) -> tuple[np.ndarray, np.ndarray]:
        key, count = _summed(self.keys, self.counts)
        self.keys, self.counts, self.loose = [key], [count], 0
        return key, count


def _ask(group: pa.Table) -> pa.Table:
    """What a block contains: every distinct word and trie entry, and how often its training texts have it."""
    words, cells = Totals(), Totals()
    trained = (~group["held_out"].to_numpy()).astype(np.int64)
    at = 0
    for chunk in group["text"].chunks:
        for first, part in slices(chunk):
            hashes, owner = unit_hashes(part)
            words.add(hashes, trained[owner + first + at])
        for entry, owner in _entries(chunk):
            cells.add(entry, trained[owner + at])
        at += len(chunk)
    keys, counts = zip(words.get(), cells.get())
    kind = np.repeat(np.array([WORD, CELL], np.int8), [len(k) for k in keys])
    return pa.table({
        "block": pa.array(np.full(len(kind), group["block"][0].as_py(), np.int64)), "kind": kind,
        "key": np.concatenate(keys).view(np.int64), "n": np.concatenate(counts),
    })


def evaluate(keys: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Log10 probability of each entry's byte after its context.

    ``keys`` (distinct) and ``counts`` hold all entries that end in the same two
    context bytes, asked for or trained; ``pairs[a, b]`` counts byte b after a.
    """
    singles = pairs.sum(axis=0)
    found_key, found_count = keys[counts > 0], counts[counts > 0]
    levels = {}
    for k in range(ORDER, 1, -1):  # cells of order k by context, with totals and numbers of distinct bytes
        cell, n = _summed([found_key & np.uint64((1 << 8 * (k + 1)) - 1)], [found_count])
        context, start = np.unique(cell >> _U8, return_index=True)
        levels[k] = cell, n, context, np.add.reduceat(n, start) if len(n) else n, np.diff(np.append(start, len(cell)))

    def count(k: int, cell: np.ndarray) -> np.ndarray:
        if k == 1:
            return pairs[(cell >> _U8 & np.uint64(255)).astype(int), (cell & np.uint64(255)).astype(int)]
        if k == 0:
            return singles[(cell & np.uint64(255)).astype(int)]
        known, n = levels[k][:2]
        if not len(known):
            return np.zeros(len(cell), np.int64)
        at = np.minimum(np.searchsorted(known, cell), len(known) - 1)
        return np.where(known[at] == cell, n[at], 0)

    def context_of(k: int, cell: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Total, distinct bytes, and the total one order lower of the bytes seen here."""
        if k == 0:
            return np.full(len(cell), singles.sum()), np.full(len(cell), (singles > 0).sum()), np.zeros(len(cell), int)
        if k == 1:
            before = (cell >> _U8 & np.uint64(255)).astype(int)
            return pairs.sum(axis=1)[before], (pairs > 0).sum(axis=1)[before], ((pairs > 0) @ singles)[before]
        known, _, contexts, total, distinct = levels[k]
        if not len(known):
            return (np.zeros(len(cell), np.int64),) * 3
        group = np.searchsorted(contexts, known >> _U8)
        lower = np.bincount(group, count(k - 1, known & np.uint64((1 << 8 * k) - 1)), len(contexts)).astype(np.int64)
        want = (cell >> _U8) & np.uint64((1 << 8 * k) - 1)
        at = np.minimum(np.searchsorted(contexts, want), len(contexts) - 1)
        return tuple(np.where(contexts[at] == want, x[at], 0) for x in (total, distinct, lower))

    score = np.zeros(len(keys))
    todo = np.arange(len(keys))
    gone_total, gone_distinct = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    for k in range(ORDER, -1, -1):
        cell = keys[todo] & np.uint64((1 << 8 * (k + 1)) - 1)
        total, distinct, lower = context_of(k, cell)
        n = count(k, cell)
        left, fresh = total - gone_total[todo], distinct - gone_distinct[todo]
        with np.errstate(divide="ignore"):
            score[todo] += np.where(n > 0, np.log10(n), np.where(fresh > 0, np.log10(fresh), 0.0))
            score[todo] -= np.where((n > 0) | (fresh > 0), np.log10(left + fresh), 0.0)
        gone_total[todo], gone_distinct[todo] = lower, distinct
        todo = todo[n == 0]
    score[todo] -= np.log10(np.maximum(256 - gone_distinct[todo], 1))
    return score


class Lookup:
    """Values by 64-bit key, found for whole arrays at a time."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        bits = max(4, int(2 * len(keys)).bit_length() + 1)
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.values = np.zeros(1 << bits, np.uint64), np.zeros(1 << bits, values.dtype)
        used, todo, slot = np.zeros(1 << bits, bool), np.arange(len(keys)), self._slot(keys)
        while len(todo):
            free = ~used[slot]
            self.keys[slot[free]], self.values[slot[free]] = keys[todo[free]], values[todo[free]]
            used[slot[free]] = True
            lost = ~free | (self.keys[slot] != keys[todo])
            todo, slot = todo[lost], (slot[lost] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        """Every key must be one that was put in."""
        slot = self._slot(keys)
        out, todo = self.values[slot], np.flatnonzero(self.keys[slot] != keys)
        slot = slot[todo]
        while len(todo):
            slot = (slot + 1) & self.mask
            hit = self.keys[slot] == keys[todo]
            out[todo[hit]] = self.values[slot[hit]]
            todo, slot = todo[~hit], slot[~hit]
        return out


def _score(train_tokens: int, vocabulary: int, ends: int):
    smoothing = math.log10(train_tokens + 0.1 * (vocabulary + 1))

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(block):
            return pa.table({"id": block["id"], **{n: pa.array([], t) for n, t in _SCORES.items()}})
        kind, key, value = (answers[c].to_numpy() for c in ("kind", "key", "value"))
        words, cells = (Lookup(key[kind == k].view(np.uint64), value[kind == k]) for k in (WORD, CELL))
        tokens, known, base, total = (np.zeros(len(block)) for _ in range(4))
        at = 0
        for chunk in block["text"].chunks:
            for first, part in slices(chunk):
                hashes, owner = unit_hashes(part)
                count, owner = words[hashes], owner + first + at
                tokens += np.bincount(owner, minlength=len(block))
                known += np.bincount(owner, count > 0, len(block))
                base += np.bincount(owner, np.log10(count + 0.1), len(block))
            for entry, owner in _entries(chunk):
                total += np.bincount(owner + at, cells[entry], len(block))
            at += len(chunk)
        base += math.log10(ends + 0.1) - (tokens + 1) * smoothing
        return pa.table({
            "id": block["id"], "held_out": block["held_out"],
            "n_tokens": (tokens + 1).astype(np.int64), "n_known": (known + (ends > 0)).astype(np.int64),
            "word_score": base, "score": total,
        })

    return score


_SCORES = {"held_out": pa.bool_(), "n_tokens": pa.int64(), "n_known": pa.int64(), "word_score": pa.float64(), "score": pa.float64()}


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << 16, np.int64)
    for batch in batches:
        for entry, _ in _entries(batch.column(0)):
            counts += np.bincount((entry & np.uint64(0xFFFF)).astype(np.int64), minlength=1 << 16)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["pair", "n"])


def score(docs: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score every text by models of the texts for which the column ``held_out`` is false.

    Returns one row per input row: ``id``, ``held_out``, ``n_tokens`` (words between
    white space and one end), ``n_known`` (those that occur in training texts),
    ``train_tokens``, ``word_score`` (log10 probability by word frequencies, 0.1 added
    to each count) and ``score`` (log10 probability of the bytes and the end by the
    trie). A-Z count as lower case in words. A null text is empty, a null ``held_out``
    true. Repeated rows are scored, and learnt, each. An empty table gives an empty
    result; without training texts every byte is equally likely.
    """
    marked = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.coalesce(held_out, F.lit(True)).alias("held_out"),
    )
    size = marked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    training = marked.where("not held_out")
    pair_counts = (
        training.select("text").mapInArrow(_count_pairs, "pair long, n long")
        .groupBy("pair").agg(F.sum("n").alias("n")).toArrow()  # at most 65,536 rows
    )
    pairs = np.zeros(1 << 16, np.int64)
    pairs[pair_counts["pair"].to_numpy()] = pair_counts["n"].to_numpy()
    pairs = pairs.reshape(256, 256)
    ends = int(pairs[:, END].sum())

    blocked = marked.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks))).repartition(blocks, "block")
    asked = blocked.groupBy("block").applyInArrow(_ask, "block long, kind byte, key long, n long")
    path = scratch_path(docs.sparkSession, "trie-entries")
    asked.write.partitionBy("kind").parquet(path)
    asked = docs.sparkSession.read.schema("block long, key long, n long, kind int").parquet(path)
    words = asked.where(F.col("kind") == WORD).groupBy("key").agg(F.sum("n").alias("n"))
    train_tokens, vocabulary = words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    train_tokens, vocabulary = train_tokens + ends, vocabulary + (ends > 0)

    def evaluated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b["key"].to_numpy().view(np.uint64), b["n"].to_numpy()) for b in batches]
        if parts:
            keys, counts = (np.concatenate(x) for x in zip(*parts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(evaluate(keys, counts, pairs))], ["key", "value"]
            )

    cells = asked.where(F.col("kind") == CELL)
    values = (
        cells.groupBy("key").agg(F.sum("n").alias("n"))
        .repartition(max(8, blocks), F.shiftrightunsigned("key", 8).bitwiseAND(F.lit(0xFFFF)))
        .mapInArrow(evaluated, "key long, value double")
    )
    answers = (
        asked.where(F.col("kind") == WORD).select("block", "key").join(words, "key")
        .select("block", F.lit(WORD).cast("byte").alias("kind"), "key", F.col("n").cast("double").alias("value"))
        .unionByName(
            cells.select("block", "key").join(values, "key")
            .select("block", F.lit(CELL).cast("byte").alias("kind"), "key", "value")
        )
    )
    schema = f"id {dict(marked.dtypes)['id']}, held_out boolean, n_tokens long, n_known long, word_score double, score double"
    scored = blocked.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score(train_tokens, vocabulary, ends), schema
    )
    return scored.withColumn("train_tokens", F.lit(train_tokens).cast("long"))
