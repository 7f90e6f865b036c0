"""Preparation jobs that turn raw tables into clean tables, the base table, its transformation contract and exports."""

from __future__ import annotations

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from riskloom.config import DataConfig, DataSettings
from riskloom.operators import contract, history, population, profiling
from riskloom.operators.cleaning import (
    CLEANING_DIGEST,
    HISTORY_CLEANERS,
    HISTORY_CLEANING_DIGEST,
    clean_applicants,
    rule_digest,
)
from riskloom.operators.frames import union_with_label
from riskloom.operators.requests import REQUIRED_FIELDS
from riskloom.plans.portfolio import Portfolio
from riskloom.schemas import CLIENT_ID
from riskloom.session import run_concurrently, map_concurrently
from riskloom.sources.export import CsvExports
from riskloom.sources.files import DocumentLog, folder_fingerprint
from riskloom.sources.layout import store_by_keys
from riskloom.sources.tables import table_path
from riskloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def compute_cleaning_fingerprint(source_fingerprint: str, config: DataConfig) -> str:
    """Compute a clean table's fingerprint from its source, the cleaning rules and their parameters."""
    return rule_digest(
        source_fingerprint,
        asdict(config.cleaning),
        CLEANING_DIGEST,
        HISTORY_CLEANING_DIGEST,
    )


def publish_stage(
    warehouse: Warehouse,
    source_df: DataFrame,
    tables: dict[str, DataFrame],
    fingerprint: str | None = None,
) -> DataFrame:
    """Publish a stage's output table (the first entry in ``tables``) with its run records, and log row counts."""
    name = next(iter(tables))
    rows_in, rows_out = run_concurrently(
        warehouse.spark,
        source_df.count,
        lambda: warehouse.publish(tables, origin=fingerprint),
    )
    log.info("%s: %d rows read, %d rows written", name, rows_in, rows_out[name])
    return warehouse.read(name)


def publish_clean_table(
    warehouse: Warehouse,
    role: str,
    raw_df: DataFrame,
    config: DataConfig,
    fingerprint: str | None = None,
) -> DataFrame:
    """Clean and publish one source table. The client table is published with its statistics record."""
    name = config.clean_tables.by_role()[role]
    if role in HISTORY_CLEANERS:
        return publish_stage(
            warehouse, raw_df, {name: HISTORY_CLEANERS[role](raw_df)}, fingerprint
        )
    stats = population.compute_population_stats(raw_df, config.cleaning)
    stats_record = contract.statistics_record(warehouse.spark, stats)
    return publish_stage(
        warehouse,
        raw_df,
        {name: clean_applicants(raw_df, stats), config.statistics_record: stats_record},
        fingerprint,
    )


def build_run_records(portfolio: Portfolio) -> dict[str, DataFrame]:
    """Build the statistics record and the base table's run record, keyed by table name."""
    return {
        portfolio.config.statistics_record: contract.statistics_record(
            portfolio.spark, portfolio.stats
        ),
        portfolio.config.base_table_record: contract.base_table_record(portfolio.spark),
    }


def publish_base_table(warehouse: Warehouse, portfolio: Portfolio) -> DataFrame:
    """Publish the base table with both run records. Cleaning, aggregation and joins run as one query plan."""
    tables = {
        portfolio.config.base_table: portfolio.base_table,
        **build_run_records(portfolio),
    }
    source_df = (
        portfolio.base_table
        if portfolio.config.prepared_dir
        else portfolio.applications
    )
    return publish_stage(warehouse, source_df, tables)


def publish_contract(warehouse: Warehouse, config: DataConfig) -> contract.Contract:
    """Assemble the contract from the two stored run records, store it as one document and read it back."""
    record_names = [config.statistics_record, config.base_table_record]
    records = map_concurrently(warehouse.spark, warehouse.record, record_names)
    contract_log = DocumentLog(
        warehouse.spark, f"{warehouse.root}/transformation_contract"
    )
    contract_log.add(contract.assemble_contract(*records))
    return contract_log.newest()


def population_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: DataSettings = None,
) -> DataFrame:
    """Compute and store the medians, income cap and frequent categories used to clean the client table."""
    portfolio = Portfolio.from_sources(spark, data_dir, config)
    stats_record = contract.statistics_record(spark, portfolio.stats)
    return (
        Warehouse(spark, out_dir)
        .store(portfolio.config.statistics_record, stats_record)
        .drop("run_at")
    )


def population_stats_approx(
    spark: SparkSession, data_dir: str, config: DataSettings = None
) -> DataFrame:
    """Estimate the ten cleaning statistics in one scan, each with a relative rank error of at most 0.001."""
    portfolio = Portfolio(spark, data_dir, config)
    return population.compute_approx_statistics(
        portfolio.applications, portfolio.config.cleaning
    )


def _clean_and_publish(
    portfolio: Portfolio, role: str, out_dir: str | None
) -> DataFrame:
    return publish_clean_table(
        Warehouse(portfolio.spark, out_dir),
        role,
        portfolio.source(role),
        portfolio.config,
    )


def clean_application(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: DataSettings = None,
) -> DataFrame:
    """Clean the client table and publish it with the statistics used to clean it."""
    return _clean_and_publish(
        Portfolio(spark, data_dir, config), "application", out_dir
    )


def clean_previous_application(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: DataSettings = None,
) -> DataFrame:
    """Clean and publish previous loan applications, with normalised statuses and no negative amounts."""
    return _clean_and_publish(Portfolio(spark, data_dir, config), "previous", out_dir)


def clean_bureau(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: DataSettings = None,
) -> DataFrame:
    """Clean and publish credit bureau records, trimming strings and filling missing amounts with zero."""
    return _clean_and_publish(Portfolio(spark, data_dir, config), "bureau", out_dir)


def clean_installments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: DataSettings = None,
) -> DataFrame:
    """Publish the valid installment payments with the eight columns that downstream jobs need."""
    return _clean_and_publish(
        Portfolio(spark, data_dir, config), "installments", out_dir
    )


def aggregate_previous(
    spark: SparkSession, data_dir: str, config: DataSettings = None
) -> DataFrame:
    """Compute each client's refusal rate on previous applications."""
    return history.aggregate_history(
        "previous", Portfolio(spark, data_dir, config).cleaned("previous")
    )


def aggregate_bureau(
    spark: SparkSession, data_dir: str, config: DataSettings = None
) -> DataFrame:
    """Aggregate credit bureau records into count, recency, activity and debt features per client."""
    return history.aggregate_history(
        "bureau", Portfolio(spark, data_dir, config).cleaned("bureau")
    )


def aggregate_installments(
    spark: SparkSession, data_dir: str, config: DataSettings = None
) -> DataFrame:
    """Compute each client's share of installments paid late."""
    return history.aggregate_history(
        "installments", Portfolio(spark, data_dir, config).cleaned("installments")
    )


def build_abt(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: DataSettings = None,
) -> DataFrame:
    """Build and publish the analytical base table: one row per client with the label and 42 features."""
    portfolio = Portfolio.from_sources(spark, data_dir, config)
    return publish_base_table(Warehouse(spark, out_dir), portfolio)


def _build_and_publish_contract(
    portfolio: Portfolio, out_dir: str | None
) -> contract.Contract:
    warehouse = Warehouse(portfolio.spark, out_dir)
    if out_dir is None:
        warehouse.publish(build_run_records(portfolio))
    return publish_contract(warehouse, portfolio.config)


def transformation_contract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: DataSettings = None,
) -> DataFrame:
    """Publish the contract for cleaning new records exactly like the training data, and return its entries.

    The contract is built from the run records in ``out_dir``. If ``out_dir`` is omitted, they are created first.
    """
    return contract.contract_entries(
        spark, _build_and_publish_contract(Portfolio(spark, data_dir, config), out_dir)
    )


def train_serve_parity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: DataSettings = None,
) -> DataFrame:
    """Run clients with all required fields through the serving path and count mismatches with the base table.

    Only two differences are expected: new records have no history, and missing employment is treated as unemployed.
    The contract is built from the run records in ``out_dir``, as in ``transformation_contract``.
    """
    portfolio = Portfolio(spark, data_dir, config)
    stats = contract.stats_from_contract(
        _build_and_publish_contract(portfolio, out_dir)
    )
    serving_features = contract.transform_new_records(
        portfolio.applications.dropna(subset=REQUIRED_FIELDS), stats, [CLIENT_ID]
    )
    return contract.feature_differences(portfolio.base_table, serving_features)


def export_tables_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: DataSettings = None,
) -> DataFrame:
    """Export the four clean tables and the base table as CSV, then read the files back and return field counts.

    If ``prepared_dir`` is configured, its published tables are exported. A missing table raises an error naming it.
    """
    portfolio = Portfolio(spark, data_dir, config)
    exports = CsvExports(spark, out_dir)
    config = portfolio.config
    table_names = [*config.clean_tables.names(), config.base_table]
    if config.prepared_dir:
        exports.export_from(Warehouse(spark, config.prepared_dir), table_names)
    else:
        exports.export(
            {
                **portfolio.by_clean_name(portfolio.clean),
                config.base_table: portfolio.base_table,
            }
        )
    return union_with_label(
        {
            name: profiling.compute_field_counts(exports.read(name))
            for name in table_names
        },
        "table_name",
    )


def store_by_declared_keys(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: DataSettings = None,
) -> DataFrame:
    """Store raw and clean tables for fast lookup by their configured keys, and report key cardinality and skew.

    A table is not rewritten if its source, rules and keys are unchanged since it was stored.
    """
    portfolio = Portfolio.from_sources(spark, data_dir, config)
    warehouse = Warehouse(spark, out_dir)
    config = portfolio.config
    role_by_table = {
        name: role
        for tables in (config.sources, config.clean_tables)
        for role, name in tables.by_role().items()
    }

    def store_and_profile(name: str) -> DataFrame:
        role = role_by_table[name]
        keys = config.keys[name]
        source_fingerprint = folder_fingerprint(
            spark, table_path(data_dir, config.sources.by_role()[role])
        )
        fingerprint = rule_digest(
            compute_cleaning_fingerprint(source_fingerprint, config), keys
        )
        if not warehouse.has(name, fingerprint):
            df = (
                portfolio.source(role)
                if name in config.sources.names()
                else portfolio.cleaned(role)
            )
            store_by_keys(warehouse, name, df, keys, fingerprint)
        return profiling.compute_column_stats(warehouse.read(name), keys)

    key_stats = dict(
        zip(
            config.keys,
            map_concurrently(spark, store_and_profile, config.keys),
            strict=True,
        )
    )
    return union_with_label(key_stats, "table_name").selectExpr(
        "table_name",
        "column_name AS key_column",
        "row_count",
        "null_count AS null_rows",
        "distinct_count AS distinct_keys",
        "commonest_rows AS largest_key_rows",
    )
