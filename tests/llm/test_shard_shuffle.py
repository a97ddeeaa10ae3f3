from collections import Counter, defaultdict

import pytest

from starmart.llm.shard_shuffle import arranged, write_shards
from tests.llm.texts import SCHEMA, documents


def test_shards_hold_every_row_at_gapless_slots(spark, scratch):
    rows = documents(600)
    docs = spark.createDataFrame(rows, SCHEMA)
    got = write_shards(docs, scratch + "/a", 7, bucket_bytes=3000).select("row.*", "shard", "slot").collect()
    assert Counter(tuple(r)[:4] for r in got) == Counter(rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    order = [r.doc_id for r in sorted(got, key=lambda r: (r.shard, r.slot)) if r.shard == 0]
    assert order != sorted(order)

    again = write_shards(docs.repartition(3), scratch + "/b", 7, bucket_bytes=3000).select("row.*", "shard", "slot")
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, got))
    grown = {r.doc_id: r.shard for r in write_shards(docs, scratch + "/c", 8).select("row.doc_id", "shard").collect()}
    assert all(grown[r.doc_id] in (r.shard, 7) for r in got)


def test_empty_table_and_null_ids(spark, scratch):
    docs = spark.createDataFrame([(None, None, "s", ""), (None, "a", "s", "")], SCHEMA)
    assert write_shards(docs, scratch + "/n", 5).select("shard").distinct().count() == 1
    assert write_shards(docs.limit(0), scratch + "/e", 5).count() == 0


@pytest.mark.parametrize("partitions", ["3", "60"])
def test_records_are_shuffled_once_whatever_the_number_of_partitions(spark, partitions):
    changed = {"spark.sql.shuffle.partitions": partitions, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        out = arranged(spark.createDataFrame(documents(50), SCHEMA), 7)
        plan = out._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert plan.count("Exchange hashpartitioning(_bucket#") == 1
    assert "SortMergeJoin" not in plan
