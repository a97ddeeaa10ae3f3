"""Peers, interest trends and series of titles against plain computations on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction

from pyspark.sql import functions as F

from starmart.operators.neighbours import nearest_in_group
from starmart.plans.gold import NamedFact
from starmart.plans.titles import sequel_performance, series_name, title_interest_trend


def test_nearest_equals_comparing_all_pairs(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        # One group holds most members; many share a point, some lie extremely close, some far out.
        x = rng.choice([0.0, 0.0, rng.random() * 1e-5, rng.random(), rng.random() * 100, 100.0])
        rows.append((rng.choice("aaaaab"), f"t{i:03}", x, rng.choice([0.0, 50.0, rng.random()])))
    rows += [("few", f"f{i}", float(i), 0.0) for i in range(3)] + [("one", "alone", 1.0, 1.0)]
    frame = spark.createDataFrame(rows, "g string, n string, x double, y double")
    got = sorted(tuple(r) for r in nearest_in_group(frame, "g", "n", ["x", "y"], 101.0, 5).collect())
    expected = []
    for g, n, x, y in rows:
        near = sorted((((x - b) ** 2 + (y - c) ** 2) ** 0.5, m) for h, m, b, c in rows if h == g and m != n)[:5]
        expected += [(g, n, m, d, i + 1) for i, (d, m) in enumerate(near)]
    assert [(*r[:3], r[4]) for r in got] == [(*r[:3], r[4]) for r in sorted(expected)]
    assert all(abs(a[3] - b[3]) < 1e-12 for a, b in zip(got, sorted(expected)))


def test_trend_is_the_exact_slope(spark):
    rng = random.Random(4)
    start = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
    times = {
        1: [dt.timedelta(microseconds=i) for i in range(3)],
        2: [dt.timedelta(seconds=rng.randrange(10**8), microseconds=rng.randrange(10**6)) for _ in range(500)],
        3: [dt.timedelta(0)] * 2,
        4: [dt.timedelta(0)],
    }
    rows = [(i, game, "played_score", start + t, rng.random() * 10) for game, ts in times.items() for i, t in enumerate(ts)]
    interest = spark.createDataFrame(rows, "id long, game_id long, metric string, calculated_at timestamp, score double")
    best = spark.createDataFrame([(g, f"g{g}") for g in times], "id long, name string")
    got = {r.game_id: r for r in title_interest_trend(interest, best).collect()}
    for game in (1, 2):
        points = [(Fraction((at - start) // dt.timedelta(microseconds=1), 86_400_000_000), Fraction(score))
                  for _, g, _, at, score in rows if g == game]
        n, mx, my = len(points), sum(x for x, _ in points) / len(points), sum(y for _, y in points) / len(points)
        slope = sum((x - mx) * (y - my) for x, y in points) / sum((x - mx) ** 2 for x, _ in points)
        assert abs(got[game].trend_per_day / float(slope) - 1) < 1e-9
        assert got[game].measurement_count == n and abs(got[game].mean_score - float(my)) < 1e-9
    assert got[3].trend_per_day is None and got[4].trend_per_day is None and got[4].name == "g4"


def test_series(spark):
    names = {
        "Road": "Road", "Road II": "Road", "Road 3: The End": "Road", " Road  4 ": "Road", "Road IV 2": "Road IV",
        "1942": "1942", "X": "X", "Roads 2b": "Roads 2b", "Road ii": "Road ii", ": X": "", "Go\nOn V": "Go\nOn",
    }
    frame = spark.createDataFrame([(n,) for n in names], "n string")
    assert {r.n: r.s for r in frame.select("n", series_name(F.col("n")).alias("s")).collect()} == names
    day = dt.date(2001, 5, 1)
    fact = spark.createDataFrame([
        ("Road II", day, 300), ("Road", day, 100), ("Road", day, 100), ("Road 3: The End", dt.date(2000, 1, 1), 400),
        ("Road 4", None, 9), ("Alone", day, 5),
    ], "game_name string, release_date date, global_sales long")
    got = [tuple(r) for r in sequel_performance(NamedFact(fact)).orderBy("installment").collect()]
    assert got == [
        ("Road", 1, "Road 3: The End", dt.date(2000, 1, 1), 400, None, None),
        ("Road", 2, "Road", day, 200, 400, -50.0), ("Road", 3, "Road II", day, 300, 200, 50.0),
    ]
