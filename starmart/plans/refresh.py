"""The full refresh: bronze, silver and gold rebuilt in dependency order.

Every table is replaced whole, and all of them at once: a refresh writes a new
release beside the one in use and switches to it at the end. Readers never see
half a refresh, a stop at any point leaves the old tables in use, and a rerun
builds the same contents (dimension keys derive from member values, so they
also come out the same). Each layer is read back from what the previous step
wrote, so a step's plan is short. A violated rule of the silver catalog or an
unsound star stops the refresh before the switch.
"""

from __future__ import annotations

import logging
from importlib import resources

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.csv_lines import bad_rows, parse_lines
from ..sources.tables import RawTables, overwrite_table, publish_view
from . import gold as G
from . import layers as L
from . import reports as R
from .history import SalesHistory

log = logging.getLogger(__name__)

REPORTED_TABLES = [
    "bronze_sales", "silver_sales", "bronze_catalog", "silver_catalog", "dim_date", "dim_platform",
    "dim_genre", "dim_publisher", "dim_game", "fact_game_stats", "game_performance_data",
]
PERFORMANCE_VIEW = "game_performance_data"


# Measure reported beside the row counts of the tables that have it.
UNIT_SALES = "global_sales"

RELEASES_SCHEMA = "release bigint, tables array<string>"

# Layer tag and description of every table the refresh writes.
TABLE_INFO = {
    "sales_quarantine": ("bronze", "Lines of sales export files that cannot be parsed, with the reason"),
    "bronze_sales": ("bronze", "Sales export as landed, missing markers as NULL"),
    "silver_sales_rule_counts": ("silver", "Violations per silver sales quality rule"),
    "sales_rejects": ("silver", "Sales rows dropped by a quality rule, with the rules they break"),
    "silver_sales": ("silver", "Cleaned sales in units, at least one million sold, all rules passed"),
    "bronze_catalog": ("bronze", "One catalog record per sold title with its first popularity scores"),
    "silver_catalog": ("silver", "Cleaned catalog: UTC release date, scaled and zero-filled scores"),
    "dim_date": ("gold", "Calendar from the earliest to the latest release date"),
    "dim_platform": ("gold", "Platforms with category and manufacturer"),
    "dim_genre": ("gold", "Genres"),
    "dim_publisher": ("gold", "Publishers"),
    "dim_game": ("gold", "Sold titles, matched in the catalog or not"),
    "fact_game_stats": ("gold", "Sales per title and platform with catalog measures and dimension keys"),
}


class Release:
    """The tables of one refresh of a warehouse, in use or still being written."""

    def __init__(self, warehouse: Warehouse, number: int):
        self.warehouse = warehouse
        self.number = number
        self.written: list[str] = []

    def path(self, name: str) -> str:
        return f"{self.warehouse.root}/{name}/slot={self.number % 2}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        overwrite_table(df, self.path(name))
        self.written.append(name)
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.warehouse.spark.read.parquet(self.path(name))

    def gold(self) -> G.Gold:
        """The star schema of this release, for running reports over stored tables."""
        return G.Gold(
            fact=self.read("fact_game_stats"), dim_game=self.read("dim_game"),
            dim_platform=self.read("dim_platform"), dim_genre=self.read("dim_genre"),
            dim_publisher=self.read("dim_publisher"), dim_date=self.read("dim_date"),
        )

    def put_in_use(self) -> None:
        """Replace all tables in use by those of this release, then point the catalog's views at them."""
        spark = self.warehouse.spark
        row = spark.createDataFrame([(self.number, self.written)], RELEASES_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self.warehouse.releases_path)
        self.publish()

    def publish(self) -> None:
        """Make the tables, and the performance report over them, views of the catalog."""
        spark, database, root = self.warehouse.spark, self.warehouse.database, self.warehouse.root
        for name in self.written:
            layer, comment = TABLE_INFO[name]
            publish_view(spark, database, name, f"SELECT * FROM parquet.`{self.path(name)}`", root, comment, {"quality": layer})
        text = resources.files(f"{__package__}.views").joinpath(f"{PERFORMANCE_VIEW}.sql").read_text(encoding="utf-8")
        publish_view(spark, database, PERFORMANCE_VIEW, text.format(database=f"`{database}`"), root,
                     "Commercial, quality, hype and engagement scores per release", {"quality": "gold"})


class Warehouse:
    """Layered Parquet tables under one folder, in releases.

    A table's rows lie in ``<root>/<table>/slot=0`` or ``slot=1``. Refreshes use the slots in
    turn, so the release in use stays whole while the next one is written, and at most two are
    stored. ``<root>/_releases`` lists the releases put in use; adding a row to it is the switch.

    Each table is also a view ``database.table`` of the session catalog, with its layer
    (``quality``) and comment. With a persistent catalog, later applications see them too.
    """

    def __init__(self, spark: SparkSession, root: str, database: str = "starmart"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.releases_path = f"{self.root}/_releases"

    def in_use(self) -> Release:
        """The release that readers should see."""
        try:
            releases = self.spark.read.schema(RELEASES_SCHEMA).parquet(self.releases_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return Release(self, 0)
        latest = releases.agg(F.max_by(F.struct("release", "tables"), "release").alias("latest")).first()["latest"]
        release = Release(self, latest["release"])
        release.written = latest["tables"]
        return release

    def next_release(self) -> Release:
        """An empty release that replaces the one in use once it is complete."""
        current = self.in_use()
        if current.number:
            # A stop between the switch and the views of the last refresh left these behind.
            current.publish()
        return Release(self, current.number + 1)

    def read(self, name: str) -> DataFrame:
        """A table of the release in use."""
        return self.in_use().read(name)

    def gold(self) -> G.Gold:
        """The star schema in use."""
        return self.in_use().gold()


def _build(raw: RawTables, release: Release, bronze: DataFrame) -> None:
    """Write every table from bronze sales on into a release, and check it."""
    bronze_sales = release.write("bronze_sales", bronze)

    candidates = L.sales_candidates(bronze_sales)
    release.write("silver_sales_rule_counts", L.SALES_RULES.violation_counts(candidates))
    release.write("sales_rejects", L.sales_rejects(bronze_sales))
    silver_sales = release.write("silver_sales", L.silver_sales(bronze_sales))

    best = L.catalog_best_record(raw.catalog_records(), silver_sales)
    cells = L.popularity_cells(raw.popularity_records()).persist()
    try:
        names = L.metric_names_for(cells, raw.popularity_types()).orderBy("popularity_type").collect()
        metrics = [(int(r[0]), r[1]) for r in names]
        wide = L.popularity_wide_for(cells, best, metrics)
        bronze_catalog = release.write("bronze_catalog", L.bronze_catalog(best, wide, [n for _, n in metrics]))
    finally:
        cells.unpersist()

    silver_candidates = L.silver_catalog_candidates(bronze_catalog)
    L.CATALOG_RULES.assert_clean(silver_candidates)
    silver_catalog = release.write("silver_catalog", silver_candidates)

    release.write("dim_date", G.dim_date(silver_catalog))
    dim_platform = release.write("dim_platform", G.dim_platform(silver_sales))
    dim_genre = release.write("dim_genre", G.dim_genre(silver_sales))
    dim_publisher = release.write("dim_publisher", G.dim_publisher(silver_sales))
    dim_game = release.write("dim_game", G.dim_game(silver_sales))
    release.write("fact_game_stats", G.fact_game_stats(
        silver_sales, silver_catalog, dim_game, dim_platform, dim_genre, dim_publisher))

    integrity = {r["check"]: r["violations"] for r in R.star_integrity_check(release.gold()).collect()}
    if any(integrity.values()):
        raise RuntimeError(f"star schema integrity violated: {integrity}")


def _report(release: Release, names: list[str]) -> DataFrame:
    """``table_name, row_count, unit_sales`` of a release's tables and of the performance view."""
    spark, database = release.warehouse.spark, release.warehouse.database
    counts = []
    for name in names:
        df = spark.table(f"`{database}`.`{name}`") if name == PERFORMANCE_VIEW else release.read(name)
        units = F.coalesce(F.sum(UNIT_SALES), F.lit(0)) if name in ("silver_sales", "fact_game_stats") else F.lit(None)
        counts.append((name, *df.agg(F.count(F.lit(1)), units.cast("bigint")).first()))
        log.info("table %s: %d rows", name, counts[-1][1])
    return spark.createDataFrame(counts, "table_name string, row_count bigint, unit_sales bigint")


def refresh_from(raw: RawTables, warehouse: Warehouse, bronze: DataFrame) -> DataFrame:
    """Rebuild every layer from the given bronze sales; ``table_name, row_count, unit_sales`` of each table."""
    release = warehouse.next_release()
    _build(raw, release, bronze)
    release.put_in_use()
    return _report(release, REPORTED_TABLES)


def refresh(spark: SparkSession, raw: RawTables, warehouse: Warehouse) -> DataFrame:
    """Rebuild every layer from the landed export; ``table_name, row_count`` of the tables and the view."""
    return refresh_from(raw, warehouse, L.bronze_sales(raw.title_sales())).drop("unit_sales")


def refresh_with_exports(raw: RawTables, warehouse: Warehouse) -> DataFrame:
    """Merge the CSV export files into the stored sales and rebuild every layer from them.

    The stored history keeps what each file said, so files can come in any order, again, or
    after a stop; bronze sales are always the latest version of each Rank.
    """
    lines = raw.sales_csv_lines()
    history = SalesHistory(warehouse.spark, f"{warehouse.root}/sales_history")
    history.add_original(L.bronze_sales(raw.title_sales()))
    history.add_exports(lines)
    release = warehouse.next_release()
    release.write("sales_quarantine", bad_rows(parse_lines(lines)))
    _build(raw, release, history.current())
    release.put_in_use()
    return _report(release, ["sales_quarantine", *REPORTED_TABLES])
