"""Lazy access to the four source tables in a data directory and the tables derived from them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from riskloom.config import DataConfig, DataSettings
from riskloom.operators.base_table import assemble_base_table
from riskloom.operators.cleaning import HISTORY_CLEANERS, clean_applicants
from riskloom.operators.contract import stats_from_record
from riskloom.operators.population import PopulationStats, compute_population_stats
from riskloom.schemas import require_columns
from riskloom.session import run_concurrently, materialize
from riskloom.sources.tables import read_table, read_tables
from riskloom.sources.warehouse import Warehouse


class Portfolio:
    """Loads each source table on first access. Only the population statistics are computed eagerly."""

    def __init__(
        self, spark: SparkSession, data_dir: str, config: DataSettings = None
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.config = DataConfig.load(config)
        self._prepared = (
            Warehouse(spark, self.config.prepared_dir)
            if self.config.prepared_dir
            else None
        )

    @classmethod
    def from_sources(
        cls, spark: SparkSession, data_dir: str, config: DataSettings = None
    ) -> Portfolio:
        """Create a portfolio that ignores ``prepared_dir``, for jobs that build the statistics and the base table."""
        return cls(spark, data_dir, replace(DataConfig.load(config), prepared_dir=""))

    def source(self, role: str) -> DataFrame:
        return read_table(
            self.spark, self.data_dir, self.config.sources.by_role()[role]
        )

    def cleaned(self, role: str) -> DataFrame:
        return (
            HISTORY_CLEANERS[role](self.source(role))
            if role in HISTORY_CLEANERS
            else self.clean_applications
        )

    @cached_property
    def applications(self) -> DataFrame:
        return self.source("application")

    @cached_property
    def histories(self) -> dict[str, DataFrame]:
        """The three raw history tables, keyed by role."""
        table_names = [self.config.sources.by_role()[role] for role in HISTORY_CLEANERS]
        return dict(
            zip(
                HISTORY_CLEANERS,
                read_tables(self.spark, self.data_dir, table_names),
                strict=True,
            )
        )

    @property
    def raw(self) -> dict[str, DataFrame]:
        """All four source tables, keyed by role."""
        return {"application": self.applications, **self.histories}

    @cached_property
    def stats(self) -> PopulationStats:
        if self._prepared:
            return stats_from_record(
                self._prepared.record(self.config.statistics_record)
            )
        return compute_population_stats(self.applications, self.config.cleaning)

    @cached_property
    def clean_applications(self) -> DataFrame:
        return clean_applicants(self.applications, self.stats)

    @cached_property
    def clean_histories(self) -> dict[str, DataFrame]:
        return {
            role: HISTORY_CLEANERS[role](raw_df)
            for role, raw_df in self.histories.items()
        }

    @cached_property
    def clean(self) -> dict[str, DataFrame]:
        """All four clean tables, keyed by role."""
        applications, histories = run_concurrently(
            self.spark, lambda: self.clean_applications, lambda: self.clean_histories
        )
        return {"application": applications, **histories}

    @cached_property
    def base_table(self) -> DataFrame:
        if self._prepared:
            return self._prepared.read(self.config.base_table)
        return assemble_base_table(self.clean["application"], self.clean)

    def stored_columns(self, *columns: str) -> DataFrame:
        """Select base table columns for repeated scans, materializing them unless the table is already stored.

        Raises an error listing any missing columns.
        """
        require_columns(self.base_table, columns, "The base table")
        selected_df = self.base_table.selectExpr(*columns)
        return selected_df if self._prepared else materialize(selected_df)

    def by_source_name(
        self, tables_by_role: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Re-key the DataFrames from role to raw table name."""
        return {
            self.config.sources.by_role()[role]: df
            for role, df in tables_by_role.items()
        }

    def by_clean_name(
        self, tables_by_role: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        return {
            self.config.clean_tables.by_role()[role]: df
            for role, df in tables_by_role.items()
        }
