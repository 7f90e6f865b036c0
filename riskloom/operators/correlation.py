"""Pearson correlations over pairwise-complete observations (rows where both values are present)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.functions.sql import array_literal, literal
from riskloom.operators.frames import (
    COLUMN_NO,
    Columns,
    aggregate,
    with_columns,
    to_expression_map,
    create_local_dataframe,
    melt_with_column_index,
    reindex_by_names,
)
from riskloom.schemas import TARGET, to_ddl

COLLINEARITY_THRESHOLD = 0.8

_COLUMN_STATS = ("mean", "squares", "low", "high")
_PAIR_STATS = (
    "n",
    "products",
    *(f"{stat}_{side}" for side in "ab" for stat in _COLUMN_STATS),
)
_PAIR_WINDOW = "OVER (PARTITION BY a, b)"


def target_correlations(clients: DataFrame, features: Columns) -> DataFrame:
    """Return each feature's correlation with the target, or null if either is constant."""
    values = melt_with_column_index(clients, features, [TARGET]).filter(
        "value IS NOT NULL"
    )
    has_variance = f"min(value) < max(value) AND min({TARGET}) < max({TARGET})"
    correlation = f"try_divide(covar_pop(value, {TARGET}), stddev_pop(value) * stddev_pop({TARGET}))"
    correlations = aggregate(
        values,
        [COLUMN_NO],
        clients="count(*)",
        correlation=f"IF({has_variance}, {correlation}, NULL)",
    )
    return reindex_by_names(features, correlations, zero=["clients"])


def rank_correlations(correlations: DataFrame, partition_by: str) -> DataFrame:
    """Add ``position``, ranking features within each group by descending correlation with nulls last."""
    window_spec = (
        f"PARTITION BY {partition_by} ORDER BY correlation DESC NULLS LAST, feature"
    )
    return with_columns(correlations, position=f"row_number() OVER ({window_spec})")


def _centre_and_summarise(
    values: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Mean-centre each matrix row over the values selected by ``mask``.

    Return the deviations and each row's count, mean, sum of squared deviations, minimum and maximum.
    """
    n = mask.sum(axis=1)
    mean = np.where(mask, values, 0.0).sum(axis=1) / np.maximum(n, 1)
    deviations = np.where(mask, values - mean[:, None], 0.0)
    mins = np.where(mask, values, np.inf).min(axis=1)
    maxs = np.where(mask, values, -np.inf).max(axis=1)
    return deviations, np.array(
        [n, mean, np.square(deviations).sum(axis=1), mins, maxs]
    )


def _compute_batch_stats(values: np.ndarray) -> np.ndarray:
    """Compute ``_centre_and_summarise`` statistics and cross-product sums over each column pair's complete rows.

    Columns without missing values share all rows, so one matrix multiplication covers all of their pairs.
    """
    present = ~np.isnan(values)
    stats = np.zeros((6, len(values), len(values)))
    complete_cols = np.flatnonzero(present.all(axis=1))
    deviations, column_stats = _centre_and_summarise(
        values[complete_cols], present[complete_cols]
    )
    stats[:5, complete_cols[:, None], complete_cols] = column_stats[:, :, None]
    stats[5, complete_cols[:, None], complete_cols] = deviations @ deviations.T
    for incomplete_col in np.flatnonzero(~present.all(axis=1)):
        pair_mask = present & present[incomplete_col]
        other_deviations, stats[:5, :, incomplete_col] = _centre_and_summarise(
            values, pair_mask
        )
        deviations, stats[:5, incomplete_col, :] = _centre_and_summarise(
            values[incomplete_col], pair_mask
        )
        stats[5, :, incomplete_col] = stats[5, incomplete_col, :] = (
            other_deviations * deviations
        ).sum(axis=1)
    return stats


def _compute_partition_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce a partition to one row of partial aggregates per ordered column pair.

    Rows without missing values are processed separately so that they can use the fast path.
    """
    partials = []
    for batch in batches:
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        has_missing = np.isnan(values).any(axis=0)
        partials += [
            _compute_batch_stats(values.compress(mask, axis=1))
            for mask in (has_missing, ~has_missing)
            if mask.any()
        ]
    if not partials:
        return
    counts, means, squares, mins, maxs, products = np.swapaxes(partials, 0, 1)
    mean = (counts * means).sum(axis=0) / np.maximum(counts.sum(axis=0), 1)
    shifts = means - mean
    column_stats = [
        mean,
        (squares + counts * shifts**2).sum(axis=0),
        mins.min(axis=0),
        maxs.max(axis=0),
    ]
    pair_stats = [
        counts.sum(axis=0),
        (products + counts * shifts * shifts.swapaxes(1, 2)).sum(axis=0),
    ]
    matrices = [
        *np.indices(mean.shape),
        *pair_stats,
        *column_stats,
        *(matrix.T for matrix in column_stats),
    ]
    yield pa.record_batch(
        [matrix.ravel() for matrix in matrices], names=["a", "b", *_PAIR_STATS]
    )


def correlation_matrix(clients: DataFrame, variables: Columns) -> DataFrame:
    """Compute the correlation matrix in a single scan, returning one row per ordered pair of variables.

    Values are centred on each pair's own means and partial aggregates are merged as in Chan et al. (1979),
    which is numerically stable with outliers. Constant variables are detected by their minimum and maximum
    because the variance is subject to rounding error.
    """
    expressions = to_expression_map(variables)
    values = clients.selectExpr(
        *(
            f"double({expr}) AS v{index}"
            for index, expr in enumerate(expressions.values())
        )
    )
    pair_schema = "a bigint, b bigint"
    partials = values.mapInArrow(
        _compute_partition_stats,
        f"{pair_schema}, {to_ddl(dict.fromkeys(_PAIR_STATS, 'double'))}",
    )
    all_pairs = create_local_dataframe(
        clients.sparkSession, product(range(len(expressions)), repeat=2), pair_schema
    )

    def mean_shift_expr(side: str) -> str:
        return f"mean_{side} - try_divide(sum(n * mean_{side}) {_PAIR_WINDOW}, sum(n) {_PAIR_WINDOW})"

    totals = aggregate(
        with_columns(
            partials.unionByName(all_pairs, allowMissingColumns=True),
            shift_a=mean_shift_expr("a"),
            shift_b=mean_shift_expr("b"),
        ),
        ["a", "b"],
        n="sum(n)",
        products="sum(products + n * shift_a * shift_b)",
        spread="sqrt(sum(squares_a + n * shift_a * shift_a)) * sqrt(sum(squares_b + n * shift_b * shift_b))",
        varies="min(low_a) < max(high_a) AND min(low_b) < max(high_b)",
    )
    correlation = "greatest(-1D, least(1D, try_divide(products, spread)))"
    names = array_literal(expressions)
    return totals.selectExpr(
        f"{names}[a] AS variable_a",
        f"{names}[b] AS variable_b",
        "bigint(coalesce(n, 0)) AS clients",
        f"IF(varies, IF(a = b, 1D, {correlation}), NULL) AS correlation",
    )


def filter_collinear(
    matrix: DataFrame, threshold: float = COLLINEARITY_THRESHOLD
) -> DataFrame:
    """Return the ordered pairs of distinct variables whose absolute correlation exceeds the threshold."""
    return matrix.filter(
        f"variable_a != variable_b AND abs(correlation) > {literal(threshold)}"
    )


def collinear_pairs(
    clients: DataFrame,
    features: Sequence[str],
    threshold: float = COLLINEARITY_THRESHOLD,
) -> DataFrame:
    """Return each collinear pair once, with the feature listed first in ``features`` as ``feature_a``."""
    names = array_literal(features)
    return (
        filter_collinear(correlation_matrix(clients, features), threshold)
        .filter(
            f"array_position({names}, variable_a) < array_position({names}, variable_b)"
        )
        .withColumnsRenamed({"variable_a": "feature_a", "variable_b": "feature_b"})
    )
