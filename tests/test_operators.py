"""Distributed operators agree with brute-force answers on small hand-made rows."""

from __future__ import annotations

import math
import random

import pandas as pd
from pyspark.sql import functions as F

from starmart.operators.keys import keyed_members
from starmart.operators.ranking import ntile_summary, prior_max, rank_desc_in_group, value_prefix
from starmart.operators.reshape import best_per_key, pivot_first


def _values(n, seed):
    rnd = random.Random(seed)
    # Many ties, a dominant value and a few extremes, like skewed sales.
    return [rnd.choice([5, 5, 5, 7, 9, 1000]) if rnd.random() < 0.5 else rnd.randint(0, 50) for _ in range(n)]


def test_value_prefix_counts_rows_ahead(spark):
    vals = _values(500, 1)
    df = spark.createDataFrame([(v, "g" + str(v % 3)) for v in vals], "v long, g string")
    got = {(r["g"], r["v"]): (r["cnt"], r["before"]) for r in value_prefix(df, "v", groups=["g"], buckets=7).collect()}
    pdf = pd.DataFrame({"v": vals, "g": ["g" + str(v % 3) for v in vals]})
    for (g, v), (cnt, before) in got.items():
        part = pdf[pdf.g == g]
        assert cnt == (part.v == v).sum()
        assert before == (part.v > v).sum()


def test_ntile_summary_matches_sorted_split(spark):
    for n in (0, 1, 3, 10, 11, 97, 500):
        vals = _values(n, n)
        df = spark.createDataFrame([(v,) for v in vals], "v long")
        got = {r["tile"]: r for r in ntile_summary(df, "v", n_tiles=10, buckets=5).collect()}
        ordered = sorted(vals, reverse=True)
        size, extra = divmod(n, 10)
        start = 0
        for tile in range(1, 11):
            length = size + (1 if tile <= extra else 0)
            chunk = ordered[start:start + length]
            start += length
            if not chunk:
                assert tile not in got
                continue
            row = got[tile]
            assert row["row_count"] == len(chunk)
            assert row["total"] == sum(chunk)
            assert row["min_value"] == min(chunk) and row["max_value"] == max(chunk)


def test_prior_max_is_running_max_of_earlier_rows(spark):
    rnd = random.Random(3)
    rows = [(i * 3 + rnd.randint(0, 2), rnd.randint(0, 1000)) for i in range(400)]
    df = spark.createDataFrame(rows, "o long, v long")
    got = dict(prior_max(df, "o", "v", rows_per_bucket=37).select("o", "prior_max").collect())
    best = None
    for o, v in sorted(rows):
        assert got[o] == best
        best = v if best is None else max(best, v)


def test_prior_max_with_one_order_value_far_off(spark):
    rows = [(i, (i * 37) % 101) for i in range(500)] + [(10**15, 5)]
    df = spark.createDataFrame(rows, "o long, v long").repartition(4)
    got = dict(prior_max(df, "o", "v", rows_per_bucket=3).select("o", "prior_max").collect())
    best = None
    for o, v in rows:
        assert got[o] == best
        best = v if best is None else max(best, v)


def test_bucket_of_counts_the_cuts_below(spark):
    from starmart.operators.ranking import bucket_of

    df = spark.range(-1, 40)
    for n in (1, 2, 3, 4, 7, 9, 17):
        cuts = [2 * i for i in range(n)]
        got = df.select("id", bucket_of(df["id"], cuts).alias("b")).collect()
        assert all(r.b == sum(c < r.id for c in cuts) for r in got)


def test_rank_desc_in_group_gives_competition_ranks(spark):
    rows = [("a", 10), ("a", 10), ("a", 7), ("a", 3), ("b", 1), ("b", 2), (None, 4)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = sorted(rank_desc_in_group(df, "v", ["g"], "rk").collect(), key=lambda r: (str(r.g), -r.v))
    assert [(r.g, r.v, r.rk) for r in got] == [
        (None, 4, 1), ("a", 10, 1), ("a", 10, 1), ("a", 7, 3), ("a", 3, 4), ("b", 2, 1), ("b", 1, 2)]


def test_surrogate_keys_unique_positive_and_stable(spark):
    names = [f"title {i}" for i in range(300)] + [None, "", " title 1", "TITLE 1"]
    df = spark.createDataFrame([(n,) for n in names * 2], "name string")
    a = {r.game_name: r.game_key for r in keyed_members(df, "name", "game_key", "game_name").collect()}
    b = {r.game_name: r.game_key for r in keyed_members(df.repartition(7), "name", "game_key", "game_name").collect()}
    assert a == b
    assert len(a) == len(set(names))
    assert len(set(a.values())) == len(a)
    assert all(k > 0 for k in a.values())


def test_best_per_key_prefers_rated_then_earliest(spark):
    rows = [
        (10, "Alpha", 946684800, None), (11, "Alpha", 1163894400, 80.0), (12, "Alpha", 1163894400, 70.0),
        (13, "Alpha", None, 95.0), (20, "Beta", None, None), (21, "Beta", 5, None),
    ]
    df = spark.createDataFrame(rows, "id long, name string, d long, r double")
    pref = [F.col("r").isNull(), F.col("d").isNull(), F.coalesce("d", F.lit(0)), F.col("id")]
    got = {r.name: r.id for r in best_per_key(df, ["name"], pref).collect()}
    assert got == {"Alpha": 11, "Beta": 21}


def test_pivot_first_takes_smallest_id_non_null(spark):
    rows = [(1, 11, 2, None), (2, 11, 2, 0.25), (3, 11, 2, 0.75), (4, 11, 4, 0.125), (5, 30, 4, 0.5), (6, 30, 9, None)]
    df = spark.createDataFrame(rows, "id long, game_id long, t long, value double")
    got = {r.game_id: r.asDict() for r in pivot_first(df, "game_id", "t", "value", "id", [2, 4, 9], ["a", "b", "c"]).collect()}
    assert got[11]["a"] == 0.25 and got[11]["b"] == 0.125 and got[11]["c"] is None
    assert got[30]["a"] is None and got[30]["b"] == 0.5
    assert set(got) == {11, 30}
    assert not math.isnan(got[11]["a"])


def test_overwrite_removes_old_partitions(spark, scratch):
    from starmart.sources.tables import overwrite_table

    frame = spark.createDataFrame([(1, "a"), (2, "b")], "x int, part string")
    overwrite_table(frame, scratch + "/t", ["part"])
    overwrite_table(frame.where("x = 2"), scratch + "/t", ["part"])
    assert spark.read.parquet(scratch + "/t").count() == 1


def test_lifecycle_uses_each_platforms_own_release_year(spark):
    from starmart.plans.reports import platform_lifecycle

    sales = spark.createDataFrame(  # a port of an old game, a repeated row, a row without a year
        [(1, "NES", 1985.0, 10), (2, "GBA", 2004.0, 4), (3, "GBA", 2002.0, 5), (3, "GBA", 2002.0, 5), (4, "GBA", None, 9)],
        "id bigint, platform string, year double, global_sales bigint",
    )
    assert sorted(map(tuple, platform_lifecycle(sales).collect())) == [
        ("GBA", 2002, 2002, 0, 1, 5), ("GBA", 2002, 2004, 2, 1, 4), ("NES", 1985, 1985, 0, 1, 10)]


def test_undeclared_metric_has_a_column_without_measurements(spark):
    from starmart.plans.layers import metric_names_for

    types = spark.createDataFrame([(11, "Visits")], "id bigint, name string")
    seen = spark.createDataFrame([(11,)], "popularity_type bigint")
    assert {r.column_name for r in metric_names_for(seen, types).collect()} == {"visits_score", "34_score"}
