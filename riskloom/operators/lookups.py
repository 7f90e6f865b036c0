"""Size-checked collect and join helpers. Data-dependent tables are collected or broadcast only through these."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col, desc, expr

from riskloom.operators.frames import aggregate, create_arrow_table
from riskloom.session import materialize

# Limits for collecting data to the driver and embedding it in a query plan.
MAX_BROADCAST_ROWS = 20_000
MAX_BROADCAST_BYTES = 32 << 20
# Limits for broadcasting from a materialized table.
MAX_STORED_BROADCAST_BYTES = 256 << 20
MAX_BROADCAST_IDS = 1_000_000
MAX_PUSHED_RANGES = 128
BYTES_PER_HASHED_ROW = 64
# Skew handling: which join keys are salted, and the minimum number of salts.
MAX_HOT_VALUES = 1_000
MIN_HOT_ROWS = 10_000
MIN_SALTS = 64


def collect_if_small(df: DataFrame, max_rows: int | None = None) -> list[Row] | None:
    """Collect all rows, or return None if there are more than ``max_rows``. Fetches at most ``max_rows + 1``."""
    max_rows = MAX_BROADCAST_ROWS if max_rows is None else max_rows
    rows = df.take(max_rows + 1)
    return rows if len(rows) <= max_rows else None


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a table expected to be small, such as model parameters. Raise ValueError if it exceeds ``max_rows``."""
    rows = collect_if_small(df, max_rows)
    if rows is None:
        raise ValueError(f"Expected at most {max_rows} {description}.")
    return rows


def _materialize_if_small(df: DataFrame) -> DataFrame | None:
    table = df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if table.num_rows > MAX_BROADCAST_ROWS or table.nbytes > MAX_BROADCAST_BYTES:
        return None
    return df.sparkSession.createDataFrame(table, df.schema)


def broadcast_if_small(df: DataFrame) -> DataFrame | None:
    """Evaluate ``df`` once and add a broadcast hint, or return None if it exceeds the row or byte limit."""
    local_df = _materialize_if_small(df)
    return None if local_df is None else broadcast(local_df)


def settle(df: DataFrame) -> DataFrame:
    """Materialize a summary for reuse. A small one becomes a local relation, so the planner knows its size and rows."""
    materialized = materialize(df)
    local_df = _materialize_if_small(materialized)
    return materialized if local_df is None else local_df


def prefilter_by_ids(
    table: DataFrame, batch_df: DataFrame, id_column: str
) -> DataFrame:
    """Filter a large table to the 64-bit ids in a materialized ``batch_df`` before a join, if the batch is small.

    The id ranges are pushed down to the scan. For a table sorted by id, only the pages that a small micro-batch
    needs are read, and the table is not shuffled.
    """
    ids = batch_df.select(id_column).dropna()
    if ids.count() > MAX_BROADCAST_IDS:
        return table
    bucketed_ids = ids.distinct().selectExpr(
        "*", f"ntile({MAX_PUSHED_RANGES}) OVER (ORDER BY {id_column}) AS part"
    )
    bounds = aggregate(
        bucketed_ids, ["part"], low=f"min({id_column})", high=f"max({id_column})"
    )
    ranges = collect_bounded(bounds, MAX_PUSHED_RANGES, "ranges")
    range_predicate = " OR ".join(
        f"{id_column} >= {row.low}L AND {id_column} <= {row.high}L" for row in ranges
    )
    return table.filter(range_predicate or "false").join(
        broadcast(ids), id_column, "left_semi"
    )


def shuffle_join(
    left: DataFrame, right: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that both grow with the data, so that neither is broadcast through the driver.

    Spark estimates table size from file size. This underestimates highly compressible text and arrays enriched
    after the scan, which could otherwise be broadcast at hundreds of times the estimated size.
    """
    return left.join(right.hint("merge"), on, how)


def find_hot_keys(df: DataFrame, column: str, rows: int) -> list[Any]:
    """Return the hot values of ``column``, null included. The threshold scales with ``rows`` to bound their number."""
    counts = (
        df.groupBy(column)
        .count()
        .filter(col("count") > max(MIN_HOT_ROWS, rows // MAX_HOT_VALUES))
    )
    return [
        row[column] for row in collect_bounded(counts, MAX_HOT_VALUES, "hot values")
    ]


def salted_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a large lookup table with one row per key, salting hot keys to handle skew.

    Hot keys are identified first. Rows with a hot or null key are salted by a hash of their content and input
    partition, which spreads even exact duplicates and is deterministic across task retries. Only the lookup rows
    for hot keys are replicated to every salt, so each side is shuffled once.
    """
    on, num_salts = list(on), max(
        MIN_SALTS, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    counts = rows.groupBy(*on).count().filter(col("count") > MIN_HOT_ROWS)
    hot_keys = broadcast(
        counts.orderBy(desc("count"), *on)
        .limit(MAX_HOT_VALUES)
        .selectExpr(*on, "true AS _hot")
    )

    needs_salt = " OR ".join(["_hot", *(f"{key} IS NULL" for key in on)])
    row_salt = expr(
        f"IF({needs_salt}, pmod(hash(spark_partition_id(), *), {num_salts}), 0)"
    )
    lookup_salts = expr(f"explode(sequence(0, IF(_hot, {num_salts - 1}, 0)))")
    salted_rows = (
        rows.join(hot_keys, on, "left").withColumn("_salt", row_salt).drop("_hot")
    )
    replicated_lookup = (
        lookup.join(hot_keys, on, "left").withColumn("_salt", lookup_salts).drop("_hot")
    )
    return salted_rows.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def join_local_lookup(
    rows: DataFrame, lookup: Iterable[Sequence[Any]], schema: str, on: Sequence[str]
) -> DataFrame:
    """Left join driver-side model parameters. Like ``join_lookup``, but their size is known without a Spark job."""
    table, spark_schema = create_arrow_table(lookup, schema)
    lookup_df = rows.sparkSession.createDataFrame(table, spark_schema)
    if table.num_rows <= MAX_BROADCAST_ROWS and table.nbytes <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(lookup_df), list(on), "left")
    return join_lookup(rows, lookup_df, on)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table with one row per key. Broadcast it if its measured size allows, else use a salted join."""
    broadcast_lookup = broadcast_if_small(lookup)
    if broadcast_lookup is not None:
        return rows.join(broadcast_lookup, list(on), how)
    materialized = materialize(lookup)
    (estimated_bytes,) = materialized.selectExpr(
        f"sum({BYTES_PER_HASHED_ROW} + octet_length(to_json(struct(*))))"
    ).first()
    if estimated_bytes <= MAX_STORED_BROADCAST_BYTES:
        return rows.join(broadcast(materialized), list(on), how)
    return salted_join(rows, materialized, on, how)
