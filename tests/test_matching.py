"""Similar texts, shared publishers and latest earlier events against plain computations on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from starmart.operators.latest import with_latest_before
from starmart.operators.similar_text import similar_pairs
from starmart.plans.models import catalog_fuzzy_match
from starmart.plans.publishers import publisher_identities


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (x != y))
    return row[-1]


def test_similar_pairs_equal_comparing_all(spark):
    rng = random.Random(6)
    texts = {"", "a", "ab", "éclair", "eclair", "abcd", "abce", "abcde", "abcdf"}
    for _ in range(60):
        word = "".join(rng.choice("abé ") for _ in range(rng.randint(3, 16)))
        texts.add(word)
        for _ in range(3):
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "x", "b" + word[at]]) + word[at + 1 :]
            texts.add(word)
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {tuple(r) for r in similar_pairs(frame, "t", 2, 0.25).collect()}
    near = lambda a, b: (d := edit_distance(a, b)) <= 2 and d < max(len(a), len(b)) / 4
    expected = {(a, b) for a in texts for b in texts if a.encode() < b.encode() and near(a, b)}
    assert got == expected and len(got) > 50


def test_planted_misspellings_join_and_companies_stay_apart(spark):
    rows = [
        ("Red Harbour", "Road"), ("Red Harbour", "Sea"), ("Red Harbour ", "Sky"), ("red  harbour", None), ("Red Harbor", "sea"),
        ("Rad Harbor", "SEA "), ("Red Harbour", None),
        ("Red Barbour", "Hills"),  # spelt alike, but no title in common
        ("Acme", "Road"), ("Acne", "Road"),  # one edit is a quarter of so short a name
        ("Blue Games", "Road"), (None, "Road"),
    ]
    got = {r[0]: tuple(r)[1:] for r in publisher_identities(spark.createDataFrame(rows, "Publisher string, Name string")).collect()}
    harbour = {"Red Harbour": 3, "Red Harbour ": 1, "red  harbour": 1, "Red Harbor": 1, "Rad Harbor": 1}
    assert got == {
        **{name: ("Red Harbour", 5, n) for name, n in harbour.items()},
        **{name: (name, 1, 1) for name in ("Red Barbour", "Acme", "Acne", "Blue Games")},
    }


def test_latest_before_equals_a_plain_search(spark):
    rng = random.Random(8)
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    # One key has most events, many at the same time; slices are shorter than most gaps.
    rows = [(i, rng.choice([1, 1, 1, 1, 2, 3]), rng.choice("sp"), start + dt.timedelta(microseconds=rng.randrange(90)))
            for i in range(600)]
    events = spark.createDataFrame(rows, "id long, k long, kind string, t timestamp")
    got = with_latest_before(events, "k", "t", "id", F.col("kind") == "s", F.col("id"), "last", micros_per_slice=7)
    expected = {i: max(((u, j) for j, l, source, u in rows if source == "s" and l == k and u < t), default=(None, None))[1]
                for i, k, kind, t in rows if kind == "p"}
    assert {r["id"]: r["last"] for r in got.collect()} == expected


def made_up_titles(spark, seed: int):
    rng = random.Random(seed)
    sold, listed = set(), set()
    for _ in range(80):
        word = "".join(rng.choice("abé") for _ in range(rng.randint(2, 14)))
        sold.add(word)
        for _ in range(3):
            at = rng.randrange(len(word) + 1)
            listed.add(word[:at] + rng.choice(["", "x", "b"]) + word[at + rng.randint(0, 1) :])
    listed.discard("")
    frame = lambda names: spark.createDataFrame(list(enumerate(sorted(names), 1)), "id long, name string")
    return sold, listed, frame(sold), frame(listed)


def test_fuzzy_match_equals_comparing_all(spark):
    sold, listed, sales, catalog = made_up_titles(spark, 3)
    got = [(r.sales_name, r.catalog_name) for r in catalog_fuzzy_match(sales, catalog).collect()]
    expected = {(a, b) for a in sold - listed for b in listed if max(len(a), len(b)) >= 5 and edit_distance(a, b) == 1}
    assert set(got) == expected and len(got) == len(expected) > 50


def test_fuzzy_match_shuffles_no_names_with_their_pieces(spark):
    _, _, sales, catalog = made_up_titles(spark, 3)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if no table were small
    try:
        lines = catalog_fuzzy_match(sales, catalog)._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    pieces = [below for line, below in zip(lines, lines[1:]) if "Exchange hashpartitioning(piece" in line]
    assert len(pieces) == 2
    assert all(re.search(r"Project \[xxhash64\(\w+#\d+, 42\) AS \w+_hash#\d+L, piece#\d+L\]$", below) for below in pieces)
