import random

import xxhash
from pyspark.sql import functions as F

from starmart.llm import simhash
from tests.llm.texts import SCHEMA, documents


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(prints):
    """prints: {id: fingerprint}; the smallest id reachable over pairs within 2 bits."""
    root = {i: i for i in prints}
    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in prints:
        for j in prints:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= 2:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in prints}


def test_groups_equal_all_pairs(spark):
    rows = documents(300)
    got = simhash.near_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows}
    assert {r.id: r.fingerprint % (1 << 64) for r in got} == prints
    assert {r.id: r.component for r in got} == components(prints)
    assert len(got) == len(rows)


def test_links_equal_all_pairs_in_small_and_large_buckets(spark):
    rng = random.Random(1)
    values = {rng.getrandbits(64) for _ in range(100)}
    for centre, size in ((rng.getrandbits(64), 250), (rng.getrandbits(64), 30)):
        for _ in range(size):
            flipped = centre
            for _ in range(rng.randint(0, 4)):
                flipped ^= 1 << rng.randrange(64)
            values.add(flipped)
    prints = dict(enumerate(sorted(values)))
    signed = [(i, v - (1 << 64) if v >> 63 else v) for i, v in prints.items()]
    links = simhash._links(spark.createDataFrame(signed, "node long, print long"))
    found = {r.node: r.component for r in simhash.connected_components(links).collect()}
    assert {i: found.get(i, i) for i in prints} == components(prints)


def test_one_document_of_each_group_stays(spark):
    rows = documents(200)
    docs = spark.createDataFrame([*rows, (None, "no id", "s", "")], SCHEMA)
    groups = components({r[0]: plain_fingerprint(r[1]) for r in rows})
    kept = simhash.without_near_copies(docs).select("doc_id").distinct().collect()
    assert {r.doc_id for r in kept} == set(groups.values()) | {None}
    assert simhash.near_groups(docs.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    path = [(i * 7 % 101, (i + 1) * 7 % 101) for i in range(100)]
    edges = spark.createDataFrame([*path, (500, 501), (501, 501)], "a long, b long")
    got = {r.node: r.component for r in simhash.connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(1, 101)}, 501: 500}
    assert simhash.connected_components(edges.where(F.lit(False))).count() == 0
