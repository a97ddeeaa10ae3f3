"""Removing passages that repeat across documents, by sorting suffixes in buckets.

Comparing the suffixes of all texts at every position is out of reach, so a sample of
positions is chosen by content: the 16 bytes of smallest hash among those in each string
of LENGTH bytes. Like a difference cover, the sample has a position at the same offset in
any two equal strings. Suffixes are bucketed by the sampled bytes. A bucket's sampled
places are sorted by the text after and before them, which gives every place a rank for
each length in both directions; two strings around sampled places are then compared by
two ranks, however long they agree.

Buckets whose bytes occur in one document only are dropped before any text is moved. A
task holds one block of documents or one part of the buckets at a time.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.runs import PIECE_BYTES, mix, slices, utf8

LENGTH = 50
SEED_BYTES = 16
#: Bytes a string can extend to either side of its sampled ones.
REACH = LENGTH - SEED_BYTES
AROUND = REACH + LENGTH
BLOCK_BYTES = 12 << 20
_GAP = 0xFF  # occurs in no UTF-8 text
_NO_ID = np.iinfo(np.int64).max
_ODD = np.random.Generator(np.random.PCG64(8)).integers(0, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as an integer."""
    return np.ndarray((max(0, len(data) - 7),), "<u8", data.tobytes() if not data.flags.c_contiguous else data, strides=(1,))


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each stretch of ``width`` values."""
    done = 1
    while done * 2 <= width:
        values = pick(values[: len(values) - done], values[done:])
        done *= 2
    return pick(values[: len(values) - (width - done)], values[width - done :]) if width > done else values


def _sampled(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sampled places and the hashes of their bytes."""
    places, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    lap = 2 * REACH + SEED_BYTES
    for at in range(0, max(0, len(data) - LENGTH + 1), PIECE_BYTES):
        first = max(0, at - REACH)
        part = data[first : at + PIECE_BYTES + lap]
        if len(part) < LENGTH:
            break
        word = _words(part)
        value = mix(word[:-8] * _ODD[0] + word[8:] * _ODD[1])
        gaps = np.concatenate([[0], np.cumsum(part == _GAP)])
        inside = gaps[SEED_BYTES:] == gaps[: len(gaps) - SEED_BYTES]
        value[~inside] = np.iinfo(np.uint64).max
        least = _slide(value, REACH + 1, np.minimum)
        edge = np.zeros(REACH, np.uint64)
        chosen = (value == _slide(np.concatenate([edge, least, edge]), REACH + 1, np.maximum)) & inside
        place = np.flatnonzero(chosen)
        place = place[(place + first >= at) & (place + first < at + PIECE_BYTES)]
        places.append(place + first)
        hashes.append(value[place])
    return np.concatenate(places), np.concatenate(hashes)


class Block:
    """The texts of a block with gaps between them, and their sampled places."""

    def __init__(self, group: pa.Table):
        self.ids = group["id"].fill_null(_NO_ID).to_numpy()
        texts = [t for chunk in group["text"].chunks for _, t in slices(chunk)]
        data, starts, lengths, at = [np.full(LENGTH, _GAP, np.uint8)], [], [], LENGTH
        for part in texts:
            raw, offsets = utf8(part)
            size = np.diff(offsets)
            spaced = np.full(len(raw) + LENGTH * len(size), _GAP, np.uint8)
            spaced[np.arange(len(raw)) + np.repeat(np.arange(len(size)) * LENGTH, size)] = raw
            data.append(spaced)
            starts.append(offsets[:-1] + np.arange(len(size)) * LENGTH + at)
            lengths.append(size)
            at += len(spaced)
        self.data = np.concatenate([*data, np.full(LENGTH, _GAP, np.uint8)])
        self.starts, self.lengths = np.concatenate(starts), np.concatenate(lengths)
        self.places, self.hashes = _sampled(self.data)
        self.owner = np.searchsorted(self.starts, self.places, "right") - 1

    def keep(self, chosen: np.ndarray) -> None:
        self.places, self.hashes, self.owner = self.places[chosen], self.hashes[chosen], self.owner[chosen]

    def surroundings(self) -> np.ndarray:
        """A hash of the text within reach of each sampled place."""
        return _hash_around(_words(self.data), self.places - REACH)

    def around(self) -> np.ndarray:
        return np.lib.stride_tricks.sliding_window_view(self.data, AROUND)[self.places - REACH]


def _hash_around(word: np.ndarray, starts: np.ndarray) -> np.ndarray:
    total = np.zeros(len(starts), np.uint64)
    for i, at in enumerate([*range(0, AROUND - 8, 8), AROUND - 8]):
        total = mix(total + word[starts + at] * _ODD[i + 2])
    return total


def _short(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Part of the buckets and 32 more bits of a hash. A chance match only lets a text through."""
    return hashes % np.uint64(parts), (hashes >> np.uint64(32)).astype(np.uint32)


def _pack(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, size, "zstd", asbytes=True), np.uint8)


def _binary(rows: list[np.ndarray]) -> pa.Array:
    return pa.array([r.tobytes() for r in rows], pa.binary())


def _list_samples(parts: int):
    """Per part of the buckets, those in a block, and whether several of its documents share them."""

    def run(group: pa.Table) -> pa.Table:
        block = Block(group)
        part, value = _short(block.hashes, parts)
        value = part << np.uint64(32) | value
        order = np.lexsort([block.ids[block.owner], value])
        value, owner = value[order], block.ids[block.owner[order]]
        first = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]])) if len(value) else np.zeros(0, int)
        last = np.append(first[1:], len(value)) - 1 if len(value) else first
        shared = owner[first] != owner[last]
        value = value[first]
        cuts = np.searchsorted(value >> np.uint64(32), np.arange(1, parts).astype(np.uint64))
        value, shared = np.split(value.astype(np.uint32), cuts), np.split(shared, cuts)
        return pa.table({
            "part": np.arange(parts, dtype=np.int32), "block": np.full(parts, group["block"][0].as_py(), np.int64),
            "hashes": _binary(value), "shared": _binary(shared),
        })

    return run


def _shared_samples(group: pa.Table) -> pa.Table:
    """The buckets of each block that occur in several documents."""
    lists = [np.frombuffer(h, np.uint32) for h in group["hashes"].to_pylist()]
    flags = [np.frombuffer(s, bool) for s in group["shared"].to_pylist()]
    value, place, times = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    often = times > 1
    often[place[np.concatenate(flags)]] = True
    keep = np.split(often[place], np.cumsum([len(x) for x in lists])[:-1])
    return pa.table({
        "part": group["part"], "block": group["block"], "hashes": _binary([x[k] for x, k in zip(lists, keep)]),
    })


def _surrounded(parts: int):
    """The different surroundings of shared buckets in a block, each with its smallest document."""

    def run(group: pa.Table, shared: pa.Table) -> pa.Table:
        rows = []
        if len(group) and len(shared):
            block = Block(group)
            part, value = _short(block.hashes, parts)
            known = [
                np.frombuffer(h, np.uint32).astype(np.uint64) | np.uint64(p << 32)
                for p, h in zip(shared["part"].to_pylist(), shared["hashes"].to_pylist())
            ]
            block.keep(np.isin(part << np.uint64(32) | value, np.concatenate(known)))
            text_hash, owner = block.surroundings(), block.ids[block.owner]
            order = np.lexsort([owner, text_hash])
            if len(order):
                block.keep(order[np.concatenate([[True], text_hash[order][1:] != text_hash[order][:-1]])])
            part, owner, around = block.hashes % np.uint64(parts), block.ids[block.owner], block.around()
            for p in np.unique(part):
                mine = np.flatnonzero(part == p)
                rows.append((int(p), len(mine), _pack(owner[mine]), _pack(around[mine])))
        columns = zip(*rows) if rows else ([], [], [], [])
        number = group["block"][0].as_py() if rows else 0
        types = [pa.int32(), pa.int64(), pa.binary(), pa.binary()]
        part, n, ids, texts = (pa.array(c, t) for c, t in zip(columns, types))
        return pa.table({"part": part, "block": np.full(len(rows), number, np.int64), "n": n, "ids": ids, "around": texts})

    return run


def _ranks(bucket: np.ndarray, side: np.ndarray) -> np.ndarray:
    """For each length, the rank of each place among its bucket's by so many bytes of ``side``."""
    order = np.lexsort([*side.T[::-1], bucket])
    rows, group = side[order], bucket[order]
    differ = rows[1:] != rows[:-1]
    agree = np.where(differ.any(axis=1), differ.argmax(axis=1), REACH)
    agree[group[1:] != group[:-1]] = -1
    ranks = np.zeros((REACH + 1, len(order)), np.int64)
    for length in range(REACH + 1):
        ranks[length, order] = np.concatenate([[0], np.cumsum(agree < length)])
    return ranks


def _find_earlier(group: pa.Table) -> pa.Table:
    """For each surrounding, the strings in it that also start in a smaller document, as bits by offset."""
    sizes, blocks = group["n"].to_pylist(), group["block"].to_numpy()
    ids = np.concatenate([_unpack(x, 8 * n).view(np.int64) for x, n in zip(group["ids"].to_pylist(), sizes)])
    around = np.concatenate([_unpack(x, AROUND * n) for x, n in zip(group["around"].to_pylist(), sizes)]).reshape(-1, AROUND)
    source = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(ids, kind="stable")
    ids, around, source = ids[order], around[order], source[order]
    word = _words(around.ravel())
    rows = np.arange(len(ids)) * AROUND
    text_hash = _hash_around(word, rows)
    seed = word[rows + REACH], word[rows + REACH + 8]
    order = np.lexsort(seed)
    new = np.any([w[order][1:] != w[order][:-1] for w in seed], axis=0)
    bucket = np.zeros(len(ids), np.int64)
    bucket[order[1:]] = np.cumsum(new)
    after = _ranks(bucket, around[:, REACH + SEED_BYTES :])
    before = _ranks(bucket, around[:, REACH - 1 :: -1])
    starts = np.zeros(len(ids), np.int64)
    for offset in range(REACH + 1):
        _, first, place = np.unique(before[REACH - offset] * len(ids) + after[offset], return_index=True, return_inverse=True)
        starts |= (ids[first][place] < ids).astype(np.int64) << offset
    found = [np.flatnonzero((source == i) & (starts != 0)) for i in range(len(sizes))]
    return pa.table({
        "block": blocks, "n": np.array([len(f) for f in found], np.int64),
        "texts": pa.array([_pack(text_hash[f]) for f in found], pa.binary()),
        "starts": pa.array([_pack(starts[f]) for f in found], pa.binary()),
    })


def _remove(group: pa.Table, earlier: pa.Table) -> pa.Table:
    if not len(group):
        return pa.table([group["id"], *(pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                        ["id", "n_bytes", "n_removed", "n_spans", "kept"])
    block = Block(group)
    text_hash, owner = block.surroundings(), block.ids[block.owner]
    value, place = np.unique(text_hash, return_inverse=True)
    smallest = np.full(len(value), _NO_ID)
    np.minimum.at(smallest, place, owner)
    starts = np.zeros(len(value), np.int64)
    if len(earlier) and len(value):
        for n, texts, bits in zip(*(earlier[c].to_pylist() for c in ("n", "texts", "starts"))):
            starts[np.searchsorted(value, _unpack(texts, 8 * n).view(np.uint64))] = _unpack(bits, 8 * n).view(np.int64)
    # What surrounds a place in a smaller document of the block as well starts there whole.
    starts = np.where(owner > smallest[place], (1 << REACH + 1) - 1, starts[place])
    change = np.zeros(len(block.data) + 1, np.int32)
    ends = (block.starts + block.lengths)[block.owner] if len(owner) else np.zeros(0, np.int64)
    first = block.starts[block.owner] if len(owner) else ends
    begins = np.zeros(len(block.data), bool)
    for offset in range(REACH + 1):
        at = block.places - REACH + offset
        begins[at[(starts >> offset & 1 == 1) & (at >= first) & (at + LENGTH <= ends)]] = True
    at = np.flatnonzero(begins)
    change[at] += 1
    change[at + LENGTH] -= 1
    removed = np.cumsum(change[:-1]) > 0
    opening = removed & ~np.concatenate([[False], removed[:-1]])
    total = lambda flags: (lambda s: s[block.starts + block.lengths] - s[block.starts])(np.concatenate([[0], np.cumsum(flags)]))
    kept = [
        block.data[s : s + n][~removed[s : s + n]].tobytes() for s, n in zip(block.starts.tolist(), block.lengths.tolist())
    ]
    return pa.table({
        "id": group["id"], "n_bytes": block.lengths, "n_removed": total(removed), "n_spans": total(opening),
        "kept": pa.array(kept, pa.binary()),
    })


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Drop every byte covered by a string of LENGTH bytes that also starts in a document of smaller id.

    Returns one row per input row: ``id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept`` (the remaining bytes). Texts count in UTF-8, a
    null text as empty, a null id as larger than all others. Rows that repeat an id do
    not remove each other. An empty table gives an empty result.
    """
    marked = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = marked.agg(F.sum(F.octet_length("text") + LENGTH)).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    blocked = marked.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks))).repartition(blocks, "block")
    by_block = lambda: blocked.groupBy("block")

    listed = by_block().applyInArrow(_list_samples(blocks), "part int, block long, hashes binary, shared binary")
    shared = listed.groupBy("part").applyInArrow(_shared_samples, "part int, block long, hashes binary")
    surrounded = by_block().cogroup(shared.groupBy("block")).applyInArrow(
        _surrounded(blocks), "part int, block long, n long, ids binary, around binary"
    )
    earlier = surrounded.groupBy("part").applyInArrow(_find_earlier, "block long, n long, texts binary, starts binary")
    return by_block().cogroup(earlier.groupBy("block")).applyInArrow(
        _remove, "id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
