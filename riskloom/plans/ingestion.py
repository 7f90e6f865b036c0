"""Ingestion jobs that load delivered CSV files into raw tables and build the base table from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.config import DataConfig, DataSettings
from riskloom.operators.frames import create_local_dataframe, union_with_label
from riskloom.operators.profiling import compute_column_stats
from riskloom.plans.refresh import refresh_tables
from riskloom.schemas import SOURCE_COLUMNS
from riskloom.sources import delivery
from riskloom.sources.files import Folder, folder_fingerprint
from riskloom.sources.tables import read_table
from riskloom.sources.warehouse import Warehouse


def audit_source_files(
    spark: SparkSession, data_dir: str, config: DataSettings = None
) -> DataFrame:
    """Match each file in the archived delivery to a source and report its encoding, columns and record count."""
    lines = delivery.RawLines.in_archive(read_table(spark, data_dir, "source_lines"))
    files = delivery.describe_files(lines, DataConfig.load(config).sources.names())
    return files.select(
        "file_path", "source", "encoding", "column_names", "record_count"
    )


def ingest_csv_sources(
    spark: SparkSession,
    delivery_dir: str,
    out_dir: str | None = None,
    config: DataSettings = None,
    sources: Sequence[str] | None = None,
) -> DataFrame:
    """Load the CSV files under a directory into one typed raw table per source and return column statistics.

    ``sources`` restricts the load to a subset of the configured sources. Reloading overwrites their tables.
    """
    configured_sources = DataConfig.load(config).sources.names()
    tables = delivery.load_sources(
        delivery.RawLines.in_folder(spark, delivery_dir), configured_sources, sources
    )
    warehouse = Warehouse(spark, out_dir)
    warehouse.publish(tables)

    column_stats = union_with_label(
        {name: compute_column_stats(warehouse.read(name)) for name in tables}, "source"
    )
    type_rows = [
        (name, *column) for name, table in tables.items() for column in table.dtypes
    ]
    column_types = create_local_dataframe(
        spark, type_rows, "source string, column_name string, data_type string"
    )
    return column_types.join(column_stats, ["source", "column_name"]).drop(
        "commonest_rows"
    )


def csv_to_abt(
    spark: SparkSession,
    delivery_dir: str,
    out_dir: str | None = None,
    config: DataSettings = None,
) -> DataFrame:
    """Build the raw, clean and base tables from a CSV delivery, treating all directories as one population.

    A rerun with the same ``out_dir`` skips stages whose inputs and rules have not changed.
    """
    config = DataConfig.load(config)
    lines = delivery.RawLines.in_folder(spark, delivery_dir)
    fingerprint = folder_fingerprint(spark, Folder(spark, delivery_dir).reading_roots())
    warehouse = Warehouse(spark, out_dir)
    if not all(warehouse.has(name, fingerprint) for name in config.sources.names()):
        warehouse.publish(
            delivery.load_sources(lines, config.sources.names()), origin=fingerprint
        )

    raw_tables = {
        role: delivery.cast_to_schema(warehouse.read(name), SOURCE_COLUMNS[role], name)
        for role, name in config.sources.by_role().items()
    }
    return refresh_tables(
        warehouse, raw_tables, dict.fromkeys(raw_tables, fingerprint), config
    )
