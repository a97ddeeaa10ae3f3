"""Wires the raw tables of one root folder to every dataset of the mart.

Each property builds (once) a lazy DataFrame; nothing runs until a caller
writes or collects. Only small metadata is computed eagerly: the list of
popularity metrics, which fixes the wide table's columns.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..session import reuse
from ..sources.tables import RawTables
from . import gold as G
from . import layers as L
from .titles import interest_measurements


class Mart:
    """All datasets of the mart computed from the raw tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, raw: RawTables | None = None):
        self.spark = spark
        self.raw = raw or RawTables(spark, root)

    # bronze and silver sales
    @cached_property
    def bronze_sales(self) -> DataFrame:
        return L.bronze_sales(self.raw.title_sales())

    @cached_property
    def sales_candidates(self) -> DataFrame:
        return L.sales_candidates(self.bronze_sales)

    @cached_property
    def silver_sales(self) -> DataFrame:
        return L.silver_sales(self.bronze_sales)

    # catalog enrichment
    @cached_property
    def catalog_name_match(self) -> DataFrame:
        return L.catalog_name_match(self.raw.catalog_records(), self.silver_sales)

    @cached_property
    def catalog_best_record(self) -> DataFrame:
        return L.catalog_best_record(self.raw.catalog_records(), self.silver_sales)

    @cached_property
    def metric_column_names(self) -> DataFrame:
        return L.metric_column_names(self.raw.popularity_records(), self.raw.popularity_types())

    @cached_property
    def popularity_cells(self) -> DataFrame:
        """First value per (game, metric); kept, since both the column list and the pivot read it."""
        return reuse(L.popularity_cells(self.raw.popularity_records()))

    @cached_property
    def metrics(self) -> list[tuple[int, str]]:
        """(metric id, score column) pairs in id order; bounded by the number of metric kinds."""
        names = L.metric_names_for(self.popularity_cells, self.raw.popularity_types())
        rows = names.orderBy("popularity_type").collect()
        return [(int(r["popularity_type"]), r["column_name"]) for r in rows]

    @cached_property
    def score_names(self) -> list[str]:
        return [n for _, n in self.metrics]

    @cached_property
    def popularity_for_titles(self) -> DataFrame:
        return L.popularity_for_titles(self.raw.popularity_records(), self.catalog_best_record)

    @cached_property
    def popularity_wide(self) -> DataFrame:
        return L.popularity_wide_for(self.popularity_cells, self.catalog_best_record, self.metrics)

    @cached_property
    def bronze_catalog(self) -> DataFrame:
        return L.bronze_catalog(self.catalog_best_record, self.popularity_wide, self.score_names)

    @cached_property
    def silver_catalog_candidates(self) -> DataFrame:
        return L.silver_catalog_candidates(self.bronze_catalog)

    @cached_property
    def silver_catalog(self) -> DataFrame:
        """Silver catalog rows. The fail rules are enforced where the table is written."""
        return self.silver_catalog_candidates

    @cached_property
    def gold_catalog(self) -> DataFrame:
        """Silver catalog rows with only the scores gold reads, planned without any eager job.

        Same rows and values as :attr:`silver_catalog` for those columns; the
        score columns are fixed by name instead of discovered from the data.
        """
        return self._scored(self.catalog_best_record)

    def _scored(self, records: DataFrame) -> DataFrame:
        return L.silver_catalog_candidates(self._with_scores(records))

    def _with_scores(self, records: DataFrame) -> DataFrame:
        types = self.raw.popularity_types()
        measured = L.measurements_of(self.raw.popularity_records(), types, L.GOLD_SCORES)
        wide = L.popularity_wide_named(L.popularity_cells(measured), types, L.GOLD_SCORES)
        return L.bronze_catalog(records, wide, L.GOLD_SCORES)

    @cached_property
    def scored_catalog(self) -> DataFrame:
        """Bronze catalog rows with only the scores gold reads, missing ones NULL."""
        return self._with_scores(self.catalog_best_record)

    @cached_property
    def interest(self) -> DataFrame:
        """Want-to-play and played measurements of sold titles."""
        return interest_measurements(self.raw.popularity_records(), self.raw.popularity_types(), self.catalog_best_record)

    # gold
    @cached_property
    def dim_date(self) -> DataFrame:
        return G.dim_date(self.gold_catalog)

    @cached_property
    def dim_platform(self) -> DataFrame:
        return G.dim_platform(self.silver_sales)

    @cached_property
    def dim_genre(self) -> DataFrame:
        return G.dim_genre(self.silver_sales)

    @cached_property
    def dim_publisher(self) -> DataFrame:
        return G.dim_publisher(self.silver_sales)

    @cached_property
    def dim_game(self) -> DataFrame:
        return G.dim_game(self.silver_sales)

    @cached_property
    def fact_game_stats(self) -> DataFrame:
        return G.fact_game_stats(
            self.silver_sales, self.gold_catalog,
            self.dim_game, self.dim_platform, self.dim_genre, self.dim_publisher,
        )

    @cached_property
    def named_fact(self) -> G.NamedFact:
        """The fact with names in place of keys, for reports: one join, sales read once.

        The join keeps sold titles only, so the catalog isn't matched with them before.
        """
        return G.NamedFact(G.named_fact(self.silver_sales, self._scored(L.best_records(self.raw.catalog_records()))))

    @cached_property
    def gold(self) -> G.Gold:
        return G.Gold(
            fact=self.fact_game_stats, dim_game=self.dim_game, dim_platform=self.dim_platform,
            dim_genre=self.dim_genre, dim_publisher=self.dim_publisher, dim_date=self.dim_date,
        )
