"""File sources and catalog tables: CSV files round-trip, layers are registered and queryable by SQL."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.plans import reports as R
from starmart.plans.layers import bronze_sales
from starmart.plans.refresh import Warehouse, refresh
from starmart.sources.csv_files import read_sales_csv, write_sales_csv
from starmart.sources.tables import RawTables, register_views

from .conftest import data_root
from .fixture import write_fixture


def test_sales_csv_files_round_trip(spark, tmp_path):
    raw = spark.read.parquet(f"{data_root('odd')}/title_sales.parquet")
    expected = bronze_sales(raw).withColumns(
        {c: F.when(F.col(c) != "", F.col(c)) for c in ["Name", "Platform", "Genre", "Publisher"]})
    write_sales_csv(expected, str(tmp_path / "csv"), files=3)
    back = read_sales_csv(spark, str(tmp_path / "csv"))
    assert back.count() == expected.count()
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_sales_csv_markers_and_quotes(spark, tmp_path):
    path = tmp_path / "export.csv"
    # Made-up export lines: quoted comma, doubled quotes, N/A markers, empty fields.
    path.write_text(
        "Rank,Name,Platform,Year,Genre,Publisher,NA_Sales,EU_Sales,JP_Sales,Other_Sales,Global_Sales\n"
        '1,"Beta, Jr.",GB,1989,Puzzle,Bolt,1.00,0.50,1.25,0.25,3.00\n'
        '2,"The ""Lost"" One",PS2,N/A,Action,N/A,1,,0.5,0,1.5\n'
        '3,"",Wii,2001,Action,Acme ,,,,,\n'
    )
    rows = {r.Rank: r for r in read_sales_csv(spark, str(path)).collect()}
    assert rows[1].Name == "Beta, Jr." and rows[1].Global_Sales == 3.0
    assert rows[2].Name == 'The "Lost" One' and rows[2].Year is None and rows[2].Publisher is None
    assert rows[2].EU_Sales is None
    assert rows[3].Name is None and rows[3].Publisher == "Acme " and rows[3].Global_Sales is None


def test_refresh_registers_tagged_tables_for_sql(spark, tmp_path):
    root = write_fixture(spark, str(tmp_path / "raw"))
    warehouse = Warehouse(spark, str(tmp_path / "wh"), database="mart_test")
    refresh(spark, RawTables(spark, root), warehouse)
    props = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES mart_test.silver_sales").collect()}
    assert props["quality"] == "silver"
    assert spark.catalog.getTable("mart_test.silver_sales").description.startswith("Cleaned sales")
    by_sql = spark.sql("""
        SELECT g.genre_name, SUM(f.global_sales) AS total_sales
        FROM mart_test.fact_game_stats f JOIN mart_test.dim_genre g ON f.genre_key = g.genre_key
        GROUP BY g.genre_name
    """)
    gold = warehouse.gold()
    assert sorted(map(tuple, by_sql.collect())) == sorted(map(tuple, R.sales_by_genre(gold).collect()))
    register_views(spark, {"fact": gold.fact, "genre": gold.dim_genre})
    assert spark.sql("SELECT COUNT(*) FROM fact JOIN genre USING (genre_key)").first()[0] == 4
