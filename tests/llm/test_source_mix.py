import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.llm.source_mix import mix, mixed, route, source_targets
from tests.llm.texts import SCHEMA, documents


def test_targets_stop_at_twice_the_source():
    # 150 % of 100 words at weights 3, 1, 2: the first source would get 75, has 10, so 20.
    assert source_targets([10, 40, 50]) == pytest.approx([20, 130 / 3, 260 / 3])
    assert source_targets([0, 0]) == [0, 0]
    assert source_targets([]) == []


def test_route_repeats_only_when_it_must():
    # Both sources hold the shared pattern; only source 1 has words of its own.
    assert route([((0, 1), 100), ((1,), 100)], [100, 100]) == [100, 100]
    assert sum(route([((0,), 100), ((0, 1), 100)], [250, 50])) == 300
    assert route([((0,), 100)], [500]) == [200]


def test_mix_meets_targets(spark):
    rows = documents(900)
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mix(docs, F.array("source")).select("row.doc_id", "row.source", "size", "copies", "source_sizes", "targets").collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    size = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    sizes, taken, target = Counter(), Counter(), {}
    for _, text, source, _ in rows:
        sizes[source] += size(text)
    for r in got:
        assert r.source_sizes == [sizes[r.source]] and 0 <= r.copies <= 2
        taken[r.source] += r.size * r.copies
        target[r.source] = r.targets[0]
    largest = max(size(r[1]) for r in rows)
    for source in sizes:
        assert abs(taken[source] - target[source]) <= largest / 2 + 1
    again = mix(docs.repartition(5), F.array("source")).select("row.doc_id", "copies").collect()
    assert Counter(map(tuple, again)) == Counter((r.doc_id, r.copies) for r in got)


def test_overlapping_sources_and_empty_table(spark):
    rows = [(i, "w " * 10, "s", "") for i in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn(
        "in", F.when(F.col("doc_id") < 100, F.array(F.lit("a"), F.lit("b"))).otherwise(F.array(F.lit("b")))
    )
    total = mixed(docs, F.col("in"), weights=(1,), share=1.0)
    assert abs(total.count() - 400) <= 2  # both sources count the shared documents
    assert mix(docs.limit(0), F.array("source")).count() == 0
