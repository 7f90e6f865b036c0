"""Data quality and distribution profiling. Each profile shares its scans across all columns."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast, desc
from pyspark.sql.types import DataType, FractionalType, IntegralType

from riskloom.functions.numbers import DAYS_PER_YEAR
from riskloom.functions.sql import (
    aliased,
    array,
    double_array_literal,
    first_matching_label,
    is_in,
    literal,
    quoted,
    struct,
)
from riskloom.operators.frames import (
    COLUMN_NO,
    Columns,
    aggregate,
    tree_aggregate,
    column_name_expr,
    with_columns,
    to_expression_map,
    melt,
    melt_categories,
    melt_with_column_index,
    reindex_by_names,
)
from riskloom.operators.lookups import join_lookup, settle
from riskloom.operators.quantiles import (
    QUARTILES,
    compute_column_quantiles,
    quantile_select_exprs,
)
from riskloom.operators.running import with_running_totals
from riskloom.schemas import KEY_PREFIX, TARGET, get_numeric_columns, get_string_columns

WHISKER_IQR_MULTIPLIER = 1.5
KDE_GRID_PADDING = 3
KERNEL_SUPPORT = 39
# HLL and KLL sketch sizes for approximate profiling.
DISTINCT_SKETCH_BITS = 14
QUANTILE_SKETCH_SIZE = 2_048

_VALUE_COLUMN_TYPES = {"whole": "bigint", "number": "double", "text": "string"}


def _get_value_column(dtype: DataType) -> str:
    return (
        "whole"
        if isinstance(dtype, IntegralType)
        else "number" if isinstance(dtype, FractionalType) else "text"
    )


def _melt_by_type(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot values into ``whole``, ``number`` or ``text`` by type, so that 64-bit IDs keep full precision."""
    target_cols = {
        quoted(name): _get_value_column(frame.schema[name].dataType) for name in columns
    }
    array_exprs = {
        value_col: array(
            f"CAST({column if target_col == value_col else 'NULL'} AS {dtype})"
            for column, target_col in target_cols.items()
        )
        for value_col, dtype in _VALUE_COLUMN_TYPES.items()
    }
    arrays = frame.selectExpr(
        f"sequence(0, {len(columns) - 1}) AS {COLUMN_NO}", *aliased(array_exprs)
    )
    return arrays.selectExpr(f"inline(arrays_zip({', '.join(arrays.columns)}))")


def compute_column_stats(
    frame: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute each column's row, null and exact distinct counts, mode frequency, sum and character count."""
    columns = frame.columns if columns is None else columns
    value_counts = aggregate(
        _melt_by_type(frame, columns),
        [COLUMN_NO, *_VALUE_COLUMN_TYPES],
        rows="count(*)",
    )
    stats = aggregate(
        with_columns(
            value_counts,
            filled="whole IS NOT NULL OR number IS NOT NULL OR text IS NOT NULL",
        ),
        [COLUMN_NO],
        row_count="sum(rows)",
        null_count="sum(rows) FILTER (WHERE NOT filled)",
        distinct_count="count_if(filled)",
        commonest_rows="max(rows) FILTER (WHERE filled)",
        value_sum="sum(rows * coalesce(double(whole), number))",
        char_count=f"sum(rows * length(text)) FILTER (WHERE {is_in(column_name_expr(columns), get_string_columns(frame))})",
    )
    count_cols = ["row_count", "null_count", "distinct_count", "commonest_rows"]
    return reindex_by_names(columns, stats, "column_name", zero=count_cols)


def profile_column_quality(frame: DataFrame) -> DataFrame:
    """Profile nulls and cardinality per column and flag constant columns. Null counts as a distinct value."""
    kind_conditions = {
        "key": f"startswith(column_name, '{KEY_PREFIX}')",
        "categorical": is_in("column_name", get_string_columns(frame)),
    }
    distinct_expr = "distinct_count + int(null_count > 0)"
    return compute_column_stats(frame).selectExpr(
        "column_name",
        f"{first_matching_label(kind_conditions, 'numeric')} AS kind",
        "row_count",
        "null_count",
        "try_divide(100D * null_count, row_count) AS null_pct",
        f"{distinct_expr} AS distinct_count",
        f"{distinct_expr} <= 1 AS is_constant",
    )


def _aggregate_per_column(
    frame: DataFrame, metric_exprs: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Return one row per column from a single global aggregation, for metrics that need no grouping by value."""
    rows_expr = array(
        struct(column_name=literal(name), **exprs)
        for name, exprs in metric_exprs.items()
    )
    return frame.selectExpr(f"{rows_expr} AS columns").selectExpr("inline(columns)")


def profile_nulls_and_constants(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``null_pct`` and ``is_constant`` as in ``profile_column_quality``, without the distinct-count shuffle."""
    metric_exprs = {
        name: {
            "null_pct": f"try_divide(100D * (count(*) - count({column})), count(*))",
            "is_constant": f"count({column}) = 0 OR (count({column}) = count(*) AND min({column}) = max({column}))",
        }
        for name, column in to_expression_map(columns).items()
    }
    return _aggregate_per_column(frame, metric_exprs)


def compute_field_counts(frame: DataFrame) -> DataFrame:
    """Count rows, nulls and empty strings per column, plus characters for string columns."""
    string_cols = get_string_columns(frame)
    metric_exprs = {
        name: {
            "row_count": "count(*)",
            "null_count": f"count(*) - count({column})",
            "empty_text_count": (
                f"count_if({column} = '')" if name in string_cols else "0L"
            ),
            "char_count": (
                f"coalesce(sum(length({column})), 0)"
                if name in string_cols
                else "bigint(NULL)"
            ),
        }
        for name, column in to_expression_map(frame.columns).items()
    }
    return _aggregate_per_column(frame, metric_exprs)


def compute_approx_profile(frame: DataFrame) -> DataFrame:
    """Compute exact non-null counts, distinct counts (~1% error) and p01/p50/p99 (~0.1% rank error) in one scan."""
    numeric_cols = get_numeric_columns(frame)
    input_exprs = {}
    agg_exprs = {}
    metric_exprs = {}
    for idx, (name, column) in enumerate(to_expression_map(frame.columns).items()):
        count_col, distinct_col, values_col = (
            f"{prefix}_{idx}" for prefix in ("count", "distinct", "values")
        )
        input_exprs[distinct_col] = f"nvl2({column}, xxhash64({column}), NULL)"
        agg_exprs[count_col] = (
            f"count({distinct_col})",
            f"coalesce(sum({count_col}), 0)",
        )
        agg_exprs[distinct_col] = (
            f"hll_sketch_agg({distinct_col}, {DISTINCT_SKETCH_BITS})",
            f"hll_union_agg({distinct_col})",
        )
        metric_exprs[name] = {
            "value_count": count_col,
            "distinct_estimate": f"hll_sketch_estimate({distinct_col})",
            "quantiles": "CAST(NULL AS array<double>)",
        }
        if name in numeric_cols:
            input_exprs[values_col], kll_args = (
                f"double({column})",
                f"{values_col}, {QUANTILE_SKETCH_SIZE}",
            )
            agg_exprs[values_col] = (
                f"kll_sketch_agg_double({kll_args})",
                f"kll_merge_agg_double({kll_args})",
            )
            quantiles_expr = f"kll_sketch_get_quantile_double({values_col}, array(0.01D, 0.5D, 0.99D))"
            metric_exprs[name][
                "quantiles"
            ] = f"IF({count_col} > 0, {quantiles_expr}, NULL)"
    merged = tree_aggregate(with_columns(frame, **input_exprs), agg_exprs)
    return _aggregate_per_column(merged, metric_exprs).selectExpr(
        "column_name",
        "value_count",
        "distinct_estimate",
        *quantile_select_exprs(["p01", "p50", "p99"]),
    )


def count_duplicates(frame: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row counting duplicate rows and keys, excluding first occurrences. Nulls compare as equal."""
    row_counts = aggregate(
        frame, [quoted(name) for name in frame.columns], _copies="count(*)"
    )
    key_counts = aggregate(
        row_counts, key_cols, _rows="sum(_copies)", _distinct_rows="count(*)"
    )
    return key_counts.selectExpr(
        "coalesce(sum(_rows), 0) AS row_count",
        "coalesce(sum(_rows - _distinct_rows), 0) AS duplicate_rows",
        "coalesce(sum(_rows - 1), 0) AS duplicate_keys",
    )


def describe(frame: DataFrame, columns: Columns | None = None) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of numeric columns."""
    columns = get_numeric_columns(frame) if columns is None else columns
    stats = aggregate(
        melt_with_column_index(frame, columns),
        [COLUMN_NO],
        mean="avg(value)",
        std="stddev_samp(value)",
        minimum="min(value)",
        maximum="max(value)",
    )
    summary = compute_column_quantiles(frame, columns, QUARTILES).join(
        broadcast(stats), COLUMN_NO, "left"
    )
    return summary.selectExpr(
        "column_name",
        "value_count",
        "mean",
        "std",
        "minimum",
        *quantile_select_exprs(["p25", "median", "p75"]),
        "maximum",
    )


def build_quantile_table(
    frame: DataFrame, columns: Columns, levels: Sequence[float]
) -> DataFrame:
    """Return one row per column and ``level`` with the exact quantile as ``value``."""
    return (
        compute_column_quantiles(frame, columns, levels)
        .selectExpr("column_name", "posexplode(quantiles) AS (place, value)")
        .selectExpr(
            "column_name", f"{double_array_literal(levels)}[place] AS level", "value"
        )
    )


def compute_log_box_stats(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts of ``log(1 + x)``, skipping x <= -1 where it is undefined."""
    log_exprs = {name: f"log1p({quoted(name)})" for name in columns}
    quartile_cols = ["q1", "median", "q3"]
    quartiles = compute_column_quantiles(frame, log_exprs, QUARTILES).selectExpr(
        COLUMN_NO, *quantile_select_exprs(quartile_cols)
    )
    values = melt_with_column_index(frame, log_exprs).join(
        broadcast(quartiles), COLUMN_NO
    )
    iqr_margin = f"{literal(WHISKER_IQR_MULTIPLIER)} * (q3 - q1)"
    flagged = with_columns(
        values, low=f"value < q1 - {iqr_margin}", high=f"value > q3 + {iqr_margin}"
    )
    stats = aggregate(
        flagged,
        [COLUMN_NO],
        value_count="count(value)",
        **{name: f"first({name})" for name in quartile_cols},
        whisker_low="min(value) FILTER (WHERE NOT low AND NOT high)",
        whisker_high="max(value) FILTER (WHERE NOT low AND NOT high)",
        outliers_low="count_if(low)",
        outliers_high="count_if(high)",
    )
    return reindex_by_names(
        columns,
        stats,
        "column_name",
        zero=["value_count", "outliers_low", "outliers_high"],
    )


def build_duration_histograms(
    frame: DataFrame, day_offsets: Columns, num_bins: int = 50
) -> DataFrame:
    """Build equal-width histograms of absolute day offsets, with edges in years. Empty bins are included.

    Bins are assigned using integer days, so rounding errors cannot move a value across a bin edge.
    """
    offsets = melt(frame, day_offsets, name="variable", kind="bigint").filter(
        "value IS NOT NULL"
    )
    counts = aggregate(offsets, ["variable", "value"], clients="count(*)")
    counts = with_columns(counts, days="abs(CAST(value AS DECIMAL(19, 0)))")
    ranges = aggregate(
        counts, ["variable"], shortest="min(days)", span="max(days) - min(days)"
    )
    bin_expr = f"IF(span = 0, 1, int(least((days - shortest) * {num_bins} DIV span + 1, {num_bins})))"
    group_keys = ["variable", "shortest", "span"]
    bin_counts = aggregate(
        with_columns(join_lookup(counts, ranges, ["variable"]), bin=bin_expr),
        [*group_keys, "bin"],
        clients="sum(clients)",
    )

    def bin_edge_expr(edge_index: str) -> str:
        return f"(double(shortest) + double(span) * ({edge_index}) / {num_bins}) / {literal(DAYS_PER_YEAR)}"

    return (
        aggregate(
            bin_counts,
            group_keys,
            filled="map_from_entries(collect_list(struct(bin, clients)))",
        )
        .selectExpr("*", f"explode(sequence(1, IF(span = 0, 1, {num_bins}))) AS bin")
        .selectExpr(
            "variable",
            "bin",
            f"{bin_edge_expr('bin - 1')} AS lower_edge",
            f"{bin_edge_expr('bin')} AS upper_edge",
            "coalesce(try_element_at(filled, bin), 0) AS clients",
        )
    )


def compute_kde_by_class(
    clients: DataFrame, variables: Columns, num_points: int = 200
) -> DataFrame:
    """Compute an exact Gaussian KDE over all values of each variable per class, with Scott's rule for bandwidth.

    Duplicate values are pre-aggregated, and each grid point's sum is partially aggregated before the shuffle.
    """
    group_keys = [COLUMN_NO, TARGET]
    values = melt_with_column_index(clients, variables, [TARGET]).filter(
        "value IS NOT NULL"
    )
    stats = aggregate(
        values,
        group_keys,
        n="count(*)",
        std="stddev_samp(value)",
        low="min(value)",
        high="max(value)",
    )
    grids = with_columns(
        stats.filter("low < high"),
        bandwidth="std * pow(n, -0.2D)",
        start=f"low - {KDE_GRID_PADDING} * bandwidth",
        step=f"(high - low + {2 * KDE_GRID_PADDING} * bandwidth) / {num_points - 1}",
    ).select(*group_keys, "n", "bandwidth", "start", "step")
    grids = settle(grids)
    kernel_centres = join_lookup(
        aggregate(values, [*group_keys, "value"], clients="count(*)"),
        grids,
        group_keys,
        "inner",
    )

    x_expr = "start + step * (point - 1)"
    # The kernel underflows to zero beyond KERNEL_SUPPORT bandwidths, so those grid points can safely be skipped.
    first_idx, last_idx = (
        f"int((value {sign} {KERNEL_SUPPORT} * bandwidth - start) / step)"
        for sign in "-+"
    )
    support_expr = (
        f"sequence(greatest({first_idx}, 0) + 1, least({last_idx} + 2, {num_points}))"
    )
    kernel_terms = with_columns(
        kernel_centres.selectExpr("*", f"explode({support_expr}) AS point"),
        z=f"({x_expr} - value) / bandwidth",
    )
    kernel_sums = aggregate(
        kernel_terms, [*group_keys, "point"], mass="sum(clients * exp(-0.5D * z * z))"
    )
    grid_points = grids.selectExpr("*", f"explode(sequence(1, {num_points})) AS point")
    return grid_points.join(kernel_sums, [*group_keys, "point"], "left").selectExpr(
        f"{column_name_expr(variables)} AS variable",
        TARGET,
        "point",
        f"{x_expr} AS x",
        f"coalesce(mass, 0D) / (n * bandwidth * {literal(math.sqrt(2 * math.pi))}) AS density",
        "bandwidth",
    )


def rank_categories_by_count(clients: DataFrame, features: Columns) -> DataFrame:
    """Return the client count, share and frequency rank of each feature's categories, including null."""
    counts = aggregate(
        melt_categories(clients, features),
        ["feature", "category"],
        clients="count(*)",
        categories="1",
    )
    order_by = [desc("clients"), asc_nulls_last("category")]
    return with_running_totals(
        counts, ["feature"], order_by, ["clients", "categories"]
    ).selectExpr(
        "feature",
        "category",
        "clients",
        "clients / total_clients AS share",
        "int(running_categories) AS position",
    )


def compute_class_balance(clients: DataFrame, **mean_cols: str) -> DataFrame:
    """Compute each class's share, balanced class weight and means of the given columns."""
    class_stats = aggregate(
        clients,
        [TARGET],
        clients="count(*)",
        **{name: f"avg({column})" for name, column in mean_cols.items()},
    )
    totals = aggregate(
        class_stats, [], classes="collect_list(struct(*))", everyone="sum(clients)"
    )
    return totals.selectExpr(
        "inline(classes)", "size(classes) AS labels", "everyone"
    ).selectExpr(
        TARGET,
        "clients",
        "clients / everyone AS share",
        "everyone / (labels * clients) AS class_weight",
        "(everyone - clients) / clients AS others_ratio",
        *mean_cols,
    )
