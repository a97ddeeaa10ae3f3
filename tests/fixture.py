"""A small hand-made mart input covering the tricky cases (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from starmart.sources.tables import RAW_SCHEMAS, raw_path

SALES = [
    (1, "Alpha", "Wii", 2006.0, "Sports", "Acme", 5.00, 3.00, 1.00, 1.00, 10.00),
    (2, "Alpha", "PSV", 2012.0, "Sports", "Acme", 2.01, 1.00, 0.51, 0.50, 4.02),
    (3, "Beta, Jr.", "GB", 1989.0, "Puzzle", "Bolt", 1.00, 0.50, 1.25, 0.25, 3.00),
    (4, "Gamma", "PC", 2010.0, "Shooter", "Bolt", 1.00, 0.75, 0.00, 0.25, 2.00),
    (5, "Kappa", "2600", 1982.0, "Action", "N/A", 1.25, 0.25, 0.00, 0.25, 1.75),
    (6, "Epsilon", "X360", None, "Action", "Acme", 1.00, 0.25, 0.00, 0.25, 1.50),
    (7, "Eta", "PS2", 2001.0, "Action", "Acme", 1.00, 0.50, -0.25, 0.00, 1.25),
    (8, "Zeta", "DC", 1999.0, "Racing", "Bolt", 0.50, 0.25, 0.25, 0.00, 1.00),
    (9, "Theta", "PS4", 2015.0, "Action", "Acme", 0.50, 0.25, 0.24, 0.00, 0.99),
]

CATALOG = [
    (10, "Alpha", 946684800, None, None),
    (11, "Alpha", 1163894400, 80.0, 100),
    (12, "Alpha", 1163894400, 70.0, 5),
    (13, "Alpha", None, 95.0, 9),
    (20, "Beta, Jr.", 613785600, None, None),
    (30, "Gamma", None, 90.0, 50),
    (40, "Kappa", 378691200, 60.0, 3),
    (50, "zeta", 915148800, None, None),
    (60, "Theta", 1420070400, None, None),
]

_T = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
POPULARITY = [
    (1, 11, 2, None, _T), (2, 11, 2, 0.25, _T), (3, 11, 2, 0.75, _T), (4, 11, 4, 0.125, _T),
    (5, 11, 6, 0.5, _T), (6, 11, 34, 0.5, _T), (7, 30, 4, 0.5, _T), (8, 10, 2, 1.0, _T),
]

# Metric names of the fixture, ids 1..8.
TYPES = [(i + 1, n, 1) for i, n in enumerate(
    ["Visits", "Want to Play", "Playing", "Played", "Negative Reviews", "Total Reviews",
     "Global Top Sellers", "Extra Metric"])]


def write_fixture(spark: SparkSession, root: str, sales=SALES, catalog=CATALOG, popularity=POPULARITY) -> str:
    tables = {
        "title_sales": sales, "catalog_records": catalog, "popularity_records": popularity,
        "popularity_types": TYPES, "sales_csv_lines": [],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(raw_path(root, name))
    return root
