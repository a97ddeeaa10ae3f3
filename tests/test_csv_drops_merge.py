"""Merging CSV drops into bronze sales agrees with a plain-Python merge of the same lines."""

from __future__ import annotations

import math

import pytest

from starmart import jobs
from starmart.sources.tables import SALES_COLUMNS

from .conftest import data_root
from .test_csv_lines import expected as parse_expected


def _num(v):
    return None if v is None else float(v)


def _bronze_value(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if v == "N/A":
        return None
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def inputs(request, spark):
    root = data_root(request.param)
    lines = spark.read.parquet(f"{root}/sales_csv_lines.parquet").collect()
    good, _ = parse_expected([(r.file_name, r.line_no, r.line) for r in lines])
    landed = {(r.file_name, r.line_no): r.landed_at for r in lines}
    drops = {}
    for key, f in good.items():
        row = [int(f[0]), f[1], f[2], _num(f[3]), f[4], f[5]] + [_num(x) for x in f[6:]]
        order = (landed[key], key[0], key[1])
        rank = row[0]
        drops.setdefault(rank, []).append((order, row))
    sales = {}
    for r in spark.read.parquet(f"{root}/title_sales.parquet").collect():
        sales[r.Rank] = [_bronze_value(r[c]) for c in SALES_COLUMNS]
    return root, drops, sales


def test_upsert_keeps_latest_restatement(spark, inputs):
    root, drops, sales = inputs
    expected = dict(sales)
    for rank, rows in drops.items():
        expected[rank] = max(rows, key=lambda x: x[0])[1]
    got = {r.Rank: list(r) for r in jobs.bronze_sales_upsert(spark, root).collect()}
    assert got == expected


def test_correction_audit_lists_restated_ranks(spark, inputs):
    root, drops, sales = inputs
    got = {r.Rank: r for r in jobs.sales_correction_audit(spark, root).collect()}
    restated = {rank: rows for rank, rows in drops.items() if rank in sales}
    assert set(got) == set(restated)
    for rank, rows in restated.items():
        old = sales[rank][-1]
        new = max(rows, key=lambda x: x[0])[1][-1]
        row = got[rank]
        assert row.old_global_sales == old and row.new_global_sales == new
        assert row.restatements == len(rows)
        if old is None or new is None:
            assert row.global_change is None
        else:
            assert row.global_change == pytest.approx(new - old)
