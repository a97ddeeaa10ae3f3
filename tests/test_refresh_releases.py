"""Refreshes replace all tables at once, survive stops, and keep every version of a sales row."""

from __future__ import annotations

import datetime as dt

import pytest

from starmart import jobs
from starmart.plans import refresh as refresh_module
from starmart.plans.history import SalesHistory
from starmart.plans.refresh import PERFORMANCE_VIEW, Release, Warehouse, refresh_with_exports
from starmart.plans.reports import game_performance_data
from starmart.sources.csv_files import write_sales_csv
from starmart.sources.tables import CSV_LINES_SCHEMA, RawTables, raw_path

from .fixture import SALES, write_fixture

HEADER = "Rank,Name,Platform,Year,Genre,Publisher,NA_Sales,EU_Sales,JP_Sales,Other_Sales,Global_Sales"


def at(day: int) -> dt.datetime:
    return dt.datetime(2025, 9, day, tzinfo=dt.timezone.utc)


def file_lines(name: str, day: int, *lines: str) -> list[tuple]:
    return [(name, i + 1, line, at(day)) for i, line in enumerate([HEADER, *lines])]


def beta(sales: str, rank: int = 3) -> str:
    return f'{rank},"Beta, Jr.",GB,1989,Puzzle,Bolt,1.00,0.50,1.25,0.25,{sales}'


# Made-up export files: Beta is corrected, corrected back, then restated without a change.
FILES = [
    file_lines("f1", 3, beta("4.00"), "broken,line"),
    file_lines("f2", 5, beta("3.00"), beta("2.75", rank=77)),
    file_lines("f3", 7, beta("3.00"), beta("9.99"), beta("3.00")),
]


def write_lines(spark, root: str, files: list) -> None:
    rows = [row for file in files for row in file]
    spark.createDataFrame(rows, CSV_LINES_SCHEMA).write.mode("overwrite").parquet(raw_path(root, "sales_csv_lines"))


def contents(warehouse: Warehouse) -> dict:
    release = warehouse.in_use()
    return {name: sorted(map(str, release.read(name).collect())) for name in release.written}


def test_history_is_the_same_for_any_order_of_files(spark, tmp_path):
    sales = spark.createDataFrame([*SALES, SALES[2]], "Rank long, " + ", ".join(
        f"{c} {'string' if c in ('Name', 'Platform', 'Genre', 'Publisher') else 'double'}" for c in HEADER.split(",")[1:]))
    got = []
    for i, order in enumerate([(0, 1, 2), (2, 1, 0), (1, 2, 0)]):
        history = SalesHistory(spark, str(tmp_path / f"h{i}"))
        for j in [*order, order[0]]:
            history.add_exports(spark.createDataFrame(FILES[j], CSV_LINES_SCHEMA))
            if j == 1:
                history.add_original(sales)
        versions = history.versions().where("Rank IN (3, 77)").orderBy("Rank", "version")
        got.append([(r.Rank, r.version, r.valid_from, r.valid_to, r.Global_Sales) for r in versions.collect()])
        assert history.current().count() == len(SALES) + 1
    naive = lambda day: at(day).astimezone().replace(tzinfo=None)
    assert got[0] == [
        (3, 1, None, naive(3), 3.0), (3, 2, naive(3), naive(5), 4.0), (3, 3, naive(5), None, 3.0),
        (77, 1, naive(5), None, 2.75),
    ]
    assert all(rows == got[0] for rows in got)


def test_late_file_splits_a_restatement(spark, tmp_path):
    history = SalesHistory(spark, str(tmp_path))
    for day, sales in ((3, "4.00"), (9, "4.00"), (6, "5.00")):
        history.add_exports(spark.createDataFrame(file_lines(f"f{day}", day, beta(sales)), CSV_LINES_SCHEMA))
    assert [r.Global_Sales for r in history.versions().orderBy("version").collect()] == [4.0, 5.0, 4.0]


def test_export_refresh_after_a_stop_at_any_step(spark, tmp_path, monkeypatch):
    root = write_fixture(spark, str(tmp_path / "raw"))
    write_lines(spark, root, FILES[:1])
    raw = RawTables(spark, root)
    plain = Warehouse(spark, str(tmp_path / "plain"), "plain_mart")
    refresh_with_exports(raw, plain)
    old = contents(plain)
    write_lines(spark, root, FILES)
    report = {r.table_name: (r.row_count, r.unit_sales) for r in refresh_with_exports(raw, plain).collect()}
    new = contents(plain)
    assert report["sales_quarantine"] == (1, None) and report["bronze_sales"] == (10, None)
    # Rank 77 adds 2.75 million of Beta, and every correction ends at the old 3 million.
    assert report["silver_sales"][0] == 7 and report["fact_game_stats"] == (5, 19_019_999 + 2_750_000)

    stopped = Warehouse(spark, str(tmp_path / "stopped"), "stopped_mart")
    write_lines(spark, root, FILES[:1])
    refresh_with_exports(raw, stopped)
    write_lines(spark, root, FILES)
    write = Release.write
    for table in ("bronze_sales", "fact_game_stats"):
        def stop(release, name, df, table=table):
            written = write(release, name, df)
            if name == table:
                raise InterruptedError(table)
            return written

        monkeypatch.setattr(Release, "write", stop)
        with pytest.raises(InterruptedError):
            refresh_with_exports(raw, stopped)
        assert contents(stopped) == old
    monkeypatch.setattr(Release, "write", write)
    refresh_with_exports(raw, stopped)
    assert contents(stopped) == new


def test_view_shows_gold_data_replaced_later(spark, tmp_path):
    later = spark.newSession()
    warehouse = Warehouse(spark, str(tmp_path / "wh"), "viewed_mart")
    for sales in (SALES, SALES[1:3]):
        root = write_fixture(spark, str(tmp_path / f"raw{len(sales)}"), sales=sales)
        refresh_module.refresh(spark, RawTables(spark, root), warehouse)
        expected = sorted(map(str, game_performance_data(warehouse.gold()).collect()))
        assert expected and sorted(map(str, later.table(f"viewed_mart.{PERFORMANCE_VIEW}").collect())) == expected


def test_refresh_from_csv_files(spark, tmp_path):
    # Odd texts that a CSV file has to carry: quotes, commas, line breaks, spaces at either end.
    odd = (21, ' The "Lost",\r\nOne\n ', "Wii", 2007.0, "Sports", "Acme ", 1.5, 0.1, 0.2, 0.3, 2.1)
    root = write_fixture(spark, str(tmp_path / "raw"), sales=[*SALES, odd, SALES[0]])
    raw = RawTables(spark, root)
    write_sales_csv(raw.title_sales(), str(tmp_path / "csv"), files=3)
    report = jobs.refresh_from_csv(spark, root, str(tmp_path / "csv"), str(tmp_path / "wh"))
    assert {r.table_name: r.row_count for r in report.collect()} == {
        r.table_name: r.row_count for r in jobs.gold_refresh(spark, root, str(tmp_path / "direct")).collect()}
    stored = Warehouse(spark, str(tmp_path / "wh")).read("bronze_sales")
    assert sorted(map(str, stored.collect())) == sorted(map(str, jobs.bronze_sales_load(spark, root).collect()))
