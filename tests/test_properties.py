"""Property checks: order statistics are exact for any values, any ties and any partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starmart.operators.ranking import ntile_summary, value_prefix

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(
    values=st.lists(st.integers(min_value=-5, max_value=40), min_size=0, max_size=60),
    tiles=st.integers(min_value=1, max_value=12),
    buckets=st.integers(min_value=1, max_value=9),
    parts=st.integers(min_value=1, max_value=5),
)
def test_ntile_summary_equals_sorted_split(spark, values, tiles, buckets, parts):
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(parts)
    got = {r.tile: (r.row_count, r.total, r.min_value, r.max_value)
           for r in ntile_summary(df, "v", n_tiles=tiles, buckets=buckets).collect()}
    ordered = sorted(values, reverse=True)
    size, extra = divmod(len(values), tiles)
    want, start = {}, 0
    for tile in range(1, tiles + 1):
        chunk = ordered[start:start + size + (1 if tile <= extra else 0)]
        start += len(chunk)
        if chunk:
            want[tile] = (len(chunk), sum(chunk), min(chunk), max(chunk))
    assert got == want


@SETTINGS
@given(
    rows=st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(min_value=0, max_value=9)),
                  min_size=0, max_size=50),
    descending=st.booleans(),
)
def test_value_prefix_counts_ahead_within_group(spark, rows, descending):
    df = spark.createDataFrame(rows, "g string, v long")
    got = {(r.g, r.v): (r.cnt, r.before, r.wsum, r.wbefore)
           for r in value_prefix(df, "v", groups=["g"], weight="v", descending=descending, buckets=3).collect()}
    for (g, v), (cnt, before, wsum, wbefore) in got.items():
        same = [x for gg, x in rows if gg == g]
        ahead = [x for x in same if (x > v if descending else x < v)]
        assert cnt == same.count(v) and before == len(ahead)
        assert wsum == v * cnt and wbefore == sum(ahead)
    assert len(got) == len(set(rows))
