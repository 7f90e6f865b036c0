"""Running totals and row numbers within groups of any size.

A window partitioned by the group keys processes each group in a single task. To avoid that, each group is split
into ordered slices. Every slice starts with an offset row holding the totals of the preceding slices, and the
window then runs per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last

from riskloom.functions.sql import literal
from riskloom.operators.frames import aggregate, with_columns
from riskloom.session import materialize

MAX_WINDOW_ROWS = 200_000
SLICES_PER_PARTITION = 16


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    value_cols: Sequence[str],
    *,
    largest_group: int | None = None,
    slice_by: str | None = None,
) -> DataFrame:
    """Add ``running_<col>`` (including the current row) and ``total_<col>`` per group for each value column.

    ``order_by`` must be unique within a group. Slices come from Spark's range partitioning, unless
    ``slice_by`` gives an expression that is non-decreasing in the sort order. Pass ``largest_group`` only
    if it is a guaranteed upper bound on the rows per group; a small enough bound skips slicing.
    """
    if largest_group is not None and largest_group <= MAX_WINDOW_ROWS:
        group_window = Window.partitionBy(*keys).orderBy(*order_by)
        windows = {
            "running": group_window.rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            ),
            "total": group_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            ),
        }
        return df.withColumns(
            {
                f"{prefix}_{name}": F.sum(name).over(window)
                for prefix, window in windows.items()
                for name in value_cols
            }
        )

    if slice_by is None:
        # Range boundaries are sampled, so materialize to give both branches of the union the same slices.
        sliced_df = materialize(
            with_columns(
                df.repartitionByRange(*keys, *order_by), _slice="spark_partition_id()"
            )
        )
    else:
        sliced_df = with_columns(df, _slice=slice_by)
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(desc_nulls_last("_opening"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    source_cols = {f"running_{name}": name for name in value_cols} | {
        f"total_{name}": f"total_{name}" for name in value_cols
    }
    return (
        sliced_df.unionByName(
            _compute_partition_offsets(sliced_df, keys, value_cols),
            allowMissingColumns=True,
        )
        .withColumns(
            {
                output_col: F.sum(name).over(running_window)
                for output_col, name in source_cols.items()
            }
        )
        .filter("_opening IS NULL")
        .drop("_opening", "_slice")
    )


def _compute_partition_offsets(
    sliced_df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return one offset row per slice with the sums of the preceding slices and of the whole group."""
    window_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return aggregate(
        sliced_df, [*keys, "_slice"], **{name: f"sum({name})" for name in value_cols}
    ).selectExpr(
        *keys,
        "_slice",
        "true AS _opening",
        *(
            f"sum({name}) OVER ({window_prefix} 1 PRECEDING) AS {name}"
            for name in value_cols
        ),
        *(
            f"sum({name}) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS total_{name}"
            for name in value_cols
        ),
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    output_col: str,
    *,
    largest_group: int | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group."""
    numbered_df = with_running_totals(
        with_columns(df, _rows="1"),
        keys,
        order_by,
        ["_rows"],
        largest_group=largest_group,
    )
    return numbered_df.withColumnRenamed("running__rows", output_col).drop(
        "_rows", "total__rows"
    )


def lot(identity: Sequence[str], seed: int, salt: str) -> str:
    """Return SQL for a deterministic pseudo-random 64-bit hash of the identity columns, seed and per-use salt."""
    return f"xxhash64({literal(salt)}, {seed}L, {', '.join(identity)})"


def with_random_rank(
    df: DataFrame, keys: Sequence[str], identity: str, seed: int, salt: str
) -> DataFrame:
    """Add a seeded, 1-based random rank within each group (``place``) and the group size (``group_rows``).

    Hashes are uniformly distributed, so their leading bits give balanced slices without sampling the data.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_bits = (num_partitions * SLICES_PER_PARTITION).bit_length()
    hashed_df = with_columns(df, _lot=lot([*keys, identity], seed, salt), _rows="1")
    ranked_df = with_running_totals(
        hashed_df,
        keys,
        ["_lot", identity],
        ["_rows"],
        slice_by=f"shiftright(_lot, {64 - slice_bits})",
    )
    return ranked_df.withColumnsRenamed(
        {"running__rows": "place", "total__rows": "group_rows"}
    ).drop("_lot", "_rows")
