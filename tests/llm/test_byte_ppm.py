import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starmart.llm import byte_ppm
from starmart.llm.byte_ppm import END, ORDER
from tests.llm.texts import SCHEMA, documents


def plain_trie(texts):
    trie = defaultdict(Counter)
    for t in texts:
        data = bytes([END] * ORDER) + t.encode() + bytes([END])
        for i in range(ORDER, len(data)):
            for k in range(ORDER + 1):
                trie[data[i - k : i]][data[i]] += 1
    return trie


def plain_probability(trie, context, byte):
    """Escape by the number of distinct bytes, without the bytes that longer contexts saw."""
    p, ruled_out = 1.0, set()
    for k in range(ORDER, -1, -1):
        seen = {b: n for b, n in trie.get(context[ORDER - k :], {}).items() if b not in ruled_out}
        if not seen:
            continue
        total = sum(seen.values()) + len(seen)
        if byte in seen:
            return p * seen[byte] / total
        p *= len(seen) / total
        ruled_out |= set(seen)
    return p / (256 - len(ruled_out))


def test_scores_equal_a_plain_trie(spark):
    rows = documents(60)
    docs = spark.createDataFrame(rows, SCHEMA)
    held = lambda i: i % 4 == 0
    train = [r[1] or "" for r in rows if not held(r[0])]
    trie = plain_trie(train)
    tokens = lambda t: [w.lower() for w in (t or "").encode().split()] + [None]
    counts = Counter(w for t in train for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    got = byte_ppm.score(docs, F.col("doc_id") % 4 == 0, block_bytes=30_000).collect()
    assert Counter(r.id for r in got) == Counter(r[0] for r in rows)
    texts = {r[0]: r[1] for r in rows}
    for r in got:
        words = tokens(texts[r.id])
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held(r.id), len(words), n)
        assert r.n_known == sum(counts[w] > 0 for w in words)
        assert r.word_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words))
        data = bytes([END] * ORDER) + (texts[r.id] or "").encode() + bytes([END])
        if len(data) < 3000:
            want = sum(math.log10(plain_probability(trie, data[i - ORDER : i], data[i])) for i in range(ORDER, len(data)))
            assert r.score == pytest.approx(want)


def test_probabilities_of_a_context_add_up_to_one():
    trie = plain_trie(["abracadabra", "abacus", "bread"])
    for context in (b"abra", b"xxab", b"zzzz"):
        assert sum(plain_probability(trie, context, b) for b in range(256)) == pytest.approx(1)


def test_tables_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "ab", "", ""), (None, None, "", "")], SCHEMA)
    got = {r.id: r for r in byte_ppm.score(docs, F.lit(True)).collect()}
    assert got[1].score == pytest.approx(-3 * math.log10(256)) and got[None].score == pytest.approx(-math.log10(256))
    assert got[1].n_known == 0 and got[1].train_tokens == 0
    assert byte_ppm.score(docs.limit(0), F.lit(True)).count() == 0
