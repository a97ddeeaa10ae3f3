"""Bootstrap samples: whole draws, the same on every run, and intervals like those of plain resampling."""

from __future__ import annotations

import numpy as np

from starmart.operators.resample import block_draws, resampled_sums
from starmart.plans.gold import NamedFact
from starmart.plans.reports import regional_share_intervals


def test_blocks_share_all_draws():
    sizes = np.array([5, 0, 40, 1, 54])
    ends = np.concatenate([[0], sizes.cumsum()])
    draws = np.array([block_draws(ends, block, 4000, 3) for block in np.flatnonzero(sizes)])
    assert (draws.sum(axis=0) == 100).all()
    expected = sizes[sizes > 0]
    assert (abs(draws.mean(axis=1) - expected) < 0.4).all()
    assert (abs(draws.var(axis=1) / (expected * (1 - expected / 100)) - 1) < 0.15).all()


def test_samples_do_not_depend_on_row_order(spark):
    rows = [(f"t{i}", i, 1) for i in range(500)]
    def sums(order):
        frame = spark.createDataFrame(order, "name string, a long, one long")
        return sorted(tuple(r) for r in resampled_sums(frame, "name", ["a", "one"], 50, rows_per_block=40).collect())
    first = sums(rows)
    assert first == sums(rows[::-1])
    assert len(first) == 50 and {one for _, _, one in first} == {500}
    assert len({a for _, a, _ in first}) > 40


def test_intervals_equal_plain_resampling(spark):
    rng = np.random.default_rng(8)
    # A title of three rows is drawn as a whole; one title holds much of all sales.
    sales = (rng.pareto(1.5, (60, 4)) * 1e6).astype(np.int64)
    sales[0] *= 20
    rows = [(f"t{i:02}", *map(int, sales[i])) for i in range(60)] + [("t07", 0, 0, 5_000_000, 0), ("t07", 0, 0, 0, 1)]
    sales[7] += [0, 0, 5_000_000, 1]
    columns = "game_name string, na_sales long, eu_sales long, jp_sales long, other_sales long"
    got = {r.region: r for r in regional_share_intervals(NamedFact(spark.createDataFrame(rows, columns))).collect()}
    drawn = sales[rng.integers(0, 60, (50_000, 60))].sum(axis=1)
    low, high = np.percentile(100 * drawn / drawn.sum(axis=1, keepdims=True), [2.5, 97.5], axis=0)
    for i, region in enumerate(["North America", "Europe", "Japan", "Other"]):
        assert abs(got[region].region_share - 100 * sales[:, i].sum() / sales.sum()) < 1e-9
        assert abs(got[region].share_low - low[i]) < 0.1 * (high[i] - low[i])
        assert abs(got[region].share_high - high[i]) < 0.1 * (high[i] - low[i])

    empty = regional_share_intervals(NamedFact(spark.createDataFrame([], columns))).collect()
    assert len(empty) == 4 and all(r.region_share is None and r.share_low is None for r in empty)
    alone = regional_share_intervals(NamedFact(spark.createDataFrame([("one", 1, 1, 2, 0)], columns))).collect()
    assert all(r.share_low == r.region_share == r.share_high for r in alone)
