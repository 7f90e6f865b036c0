"""Parquet file layouts that speed up key lookups through data skipping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id, xxhash64

from riskloom.schemas import require_columns
from riskloom.sources.warehouse import Warehouse

# Small pages let a filter on the sort key skip nearly all of a file.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


def range_partition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Range-partition by the keys and sort within partitions. Additional keys mitigate skew in the first."""
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def store_by_keys(
    warehouse: Warehouse, name: str, df: DataFrame, keys: Sequence[str], origin: str
) -> None:
    """Publish a table sorted by its first key and with Bloom filters on the others.

    Filters on the first key skip row groups using min/max statistics; filters on other keys use the Bloom filters.
    The row hash and input partition ID act as range-partitioning tie-breakers, so a hot client's rows are spread
    across evenly sized files even if they are all duplicates, which hash bucketing cannot do.
    """
    require_columns(df, keys, name)
    tie_breakers = {"_content": xxhash64(*df.columns), "_origin": spark_partition_id()}
    partitioned_df = df.withColumns(tie_breakers).repartitionByRange(
        *keys, *tie_breakers
    )
    sorted_df = partitioned_df.drop(*tie_breakers).sortWithinPartitions(*keys)
    options = {f"parquet.bloom.filter.enabled#{key}": "true" for key in keys[1:]}
    options["parquet.bloom.filter.adaptive.enabled"] = "true"
    warehouse.publish({name: sorted_df}, origin=origin, options=options)
