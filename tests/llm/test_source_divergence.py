import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from starmart.llm import runs, source_divergence
from starmart.llm.source_divergence import audit

SCHEMA = "doc_id long, text string, lang string, source string, term string, n long"


def made_up_rows(n: int = 400) -> list[tuple]:
    """Made-up texts with shared prefixes, long terms, nulls, empty texts and repeated rows."""
    rng = random.Random(7)
    stems = ["a", "ab", "abcd", "abcde", "Été", "日本語", "abcdefgh", "abcdefghi", "x" * 40, "x" * 41, "Zz"]
    rare = ["".join(rng.choice("abcdé") for _ in range(rng.randint(1, 12))) for _ in range(300)]
    rows = []
    for i in range(n):
        words = [rng.choice(stems if rng.random() < 0.7 else rare) for _ in range(rng.randint(0, 12))]
        text = rng.choice([" ", "1", "-", "\n"]).join(words)
        lang = rng.choice(["en", "en", "fr", "", None])
        rows.append((i, text if i % 17 else None, lang, rng.choice(["s1", "s1", "s1", "s2", "é3", None, ""]), "t", 1))
    rows += [(n, "lonely words", "xx", "s1", "t", 1), (n + 1, None, "xx", "s2", "t", 1), (n + 2, "a", "yy", "s9", "t", 1)]
    return rows + rows[:3]


def expected(rows, min_docs, top):
    docs = [((lang or ""), (source or ""), re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or ""))
            for _, text, lang, source, *_ in rows]
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t)
    df, count, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, terms in docs:
        terms = [lower(t) for t in terms]
        groups[lang].add(source)
        df[lang].update(set(terms))
        count[lang, source].update(terms)
        count[lang, None].update(terms)
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in df[lang].items() if n >= min_docs]

        def shares(source):
            c = count[lang, source]
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p = {s: shares(s) for s in [*sources, None]}
        for s in sources:
            pair = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            term = [(p[None][t] - p[s][t], t.encode()) for t in kept if count[lang, s][t] and p[s][t] > p[None][t]]
            for part, rows_ in (("pair", sorted(pair)), ("term", sorted(term)[:top])):
                out += [(lang, s, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(rows_)]
    return sorted(out)


@pytest.mark.parametrize("tile, block", [(256, 1 << 14), (2, 3)])
def test_equals_a_plain_computation(spark, monkeypatch, tile, block):
    monkeypatch.setattr(source_divergence, "SOURCE_TILE", tile)
    monkeypatch.setattr(source_divergence, "TERM_BLOCK", block)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = sorted(tuple(r) for r in audit(docs, min_docs=6, top_terms=4).collect())
    assert got == expected(rows, 6, 4)
    assert {r[3] for r in got if r[2] == "term"} & {"x" * 40, "x" * 41}


def test_no_frequent_terms_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b", "en", "s1", "t", 1), (2, None, "en", None, "t", 1)], SCHEMA)
    assert sorted(tuple(r) for r in audit(docs).collect()) == [("en", "", "pair", "s1", 0, 1), ("en", "s1", "pair", "", 0, 1)]
    assert audit(docs.limit(0)).count() == 0


def test_texts_read_in_pieces_have_the_same_terms(monkeypatch):
    texts = pa.array([text for _, text, *_ in made_up_rows()] + ["abc Abc, " * 200])

    def counts():
        text, term, n, terms = source_divergence._term_counts(texts)
        return sorted(zip(text.tolist(), terms.take(pa.array(term)).to_pylist(), n.tolist()))

    whole = counts()
    monkeypatch.setattr(runs, "PIECE_BYTES", 64)
    assert counts() == whole
    assert whole[-1] == (len(texts) - 1, b"abc", 400)
