"""Readers for input tables, each stored in a data folder as a ``<name>.parquet`` file or folder."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from riskloom.schemas import to_ddl
from riskloom.session import map_concurrently

DEDUP_KEYS = {
    "scoring_requests": "request_id",
    "prediction_log": "prediction_id",
    "review_cases": "case_id",
    "drafting_replies": "case_id",
}
WIDE_COLUMNS = ("payload", "narrative", "top_factors", "body")
MAX_FILES_PER_TRIGGER = 1_000


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_deduplicated(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read a table's key and the given columns, one row per key. Assumes that retries produce exact duplicates.

    Any number of duplicates is reduced map-side before the shuffle, and filters on the narrow columns are still pushed
    down to the scan. Wide columns are taken from an arbitrary duplicate, so they are neither hashed nor compared.
    """
    df = read_table(spark, data_dir, name).selectExpr(DEDUP_KEYS[name], *columns)
    return df.dropDuplicates(
        [column for column in df.columns if column not in WIDE_COLUMNS]
    )


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> list[DataFrame]:
    """Read several tables, listing their files and reading their schemas concurrently."""
    return map_concurrently(
        spark, lambda name: read_table(spark, data_dir, name), names
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Mapping[str, str],
    max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Stream a table's existing and new files in bounded micro-batches."""
    # The file source requires a directory or a glob pattern; a glob also matches single-file tables.
    pattern = table_path(data_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(to_ddl(columns))
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(pattern)
    )
