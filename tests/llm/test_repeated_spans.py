import random
from collections import Counter

import numpy as np

from starmart.llm import repeated_spans
from starmart.llm.repeated_spans import LENGTH, remove_repeated
from tests.llm.texts import SCHEMA, documents


def plain(rows):
    first = {}
    data = [(i if i is not None else 1 << 70, (t or "").encode()) for i, t, *_ in rows]
    for i, raw in data:
        for p in range(len(raw) - LENGTH + 1):
            first[raw[p : p + LENGTH]] = min(i, first.get(raw[p : p + LENGTH], i))
    out = []
    for (i, raw), row in zip(data, rows):
        gone = [False] * len(raw)
        for p in range(len(raw) - LENGTH + 1):
            if first[raw[p : p + LENGTH]] < i:
                gone[p : p + LENGTH] = [True] * LENGTH
        spans = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        out.append((row[0], len(raw), sum(gone), spans, bytes(b for b, g in zip(raw, gone) if not g)))
    return Counter(out)


def test_removed_bytes_equal_a_plain_search(spark):
    rng = random.Random(9)
    rows = documents(90)
    passage = " ".join("".join(rng.choice("abcdé") for _ in range(5)) for _ in range(12))
    for i in range(200, 260):  # a passage at odd places, shortened and repeated within a text
        cut = passage[rng.randrange(8) : len(passage) - rng.randrange(30)]
        rows.append((i, f"{i * 7919} {cut}{'' if i % 3 else cut} {rng.random()}", "s", ""))
    rows += [(300 + i, "\x00" * n + "a" * n, "s", "") for i, n in enumerate((10, 25, 49, 50, 51, 400))]
    rows += [(400, passage[:49], "s", ""), (401, passage[:50], "s", ""), (None, passage, "s", ""), (-5, passage[3:60], "s", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    want = plain(rows)
    for size in (1 << 24, 20_000):
        assert Counter(map(lambda r: (*r[:4], bytes(r[4])), remove_repeated(docs, block_bytes=size).collect())) == want


def test_empty_table_and_texts(spark):
    docs = spark.createDataFrame([(1, None, "", ""), (2, "", "", "")], SCHEMA)
    assert sorted(map(tuple, remove_repeated(docs).collect())) == [(1, 0, 0, 0, b""), (2, 0, 0, 0, b"")]
    assert remove_repeated(docs.limit(0)).count() == 0


def test_sample_does_not_depend_on_the_piece_size(monkeypatch):
    data = np.random.default_rng(1).integers(97, 101, 20_000).astype(np.uint8)
    whole = repeated_spans._sampled(data)[0]
    monkeypatch.setattr(repeated_spans, "PIECE_BYTES", 777)
    assert (repeated_spans._sampled(data)[0] == whole).all()
    assert np.diff(whole).max() <= repeated_spans.REACH + 1
