"""Exact ROC AUCs for rows with many scores, using one shuffle of packed arrays instead of one row per score.

Each task counts bads and goods per score and range-partitions the counts into buckets (the ``slice`` column).
Concordant pairs are counted within each bucket after the shuffle. Cross-bucket pairs are derived from bucket totals.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.functions.numbers import exact_integer
from riskloom.operators.frames import aggregate
from riskloom.operators.quantiles import QuantileSpec, compute_quantiles
from riskloom.operators.running import with_running_totals

ROWS_PER_SLICE = 500_000
_TALLIES = "trial int, place int, slice int, scores array<double>, bads array<int>, goods array<int>"
_SLICES = "trial int, place int, slice int, bads long, goods long, pairs long"


def compute_bucket_edges(predictions: DataFrame, rows: int) -> list[float]:
    """Return ``risk_score`` edges for buckets of about ``ROWS_PER_SLICE`` rows, given the total row count ``rows``."""
    levels = [offset / rows for offset in range(ROWS_PER_SLICE, rows, ROWS_PER_SLICE)]
    return (
        sorted(
            set(
                compute_quantiles(
                    predictions, [QuantileSpec("risk_score", levels)], exact=False
                )[0].values
            )
        )
        if levels
        else []
    )


def compute_auc_by_position(
    predictions: DataFrame, trial: str, edges: Sequence[float]
) -> DataFrame:
    """Compute ``roc_auc`` per value of the integer column ``trial`` and position (``place``) in the ``scores`` array.

    All arrays must have the same length and contain finite numbers. The ascending ``edges`` only control
    partitioning and do not affect the result. The AUC is null unless both classes are present.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trial_ids = batch["trial"].to_numpy()
            for trial_id in np.unique(trial_ids):
                yield _build_partial_counts(batch.filter(trial_ids == trial_id), edges)

    labelled = predictions.filter("target IN (0, 1) AND size(scores) > 0")
    partial_counts = labelled.selectExpr(
        f"int({trial}) AS trial", "int(target)", "scores"
    ).mapInArrow(count_partition, _TALLIES)
    bucket_counts = partial_counts.groupBy("trial", "place", "slice").applyInArrow(
        _count_concordant_pairs, _SLICES
    )
    cumulative = with_running_totals(
        bucket_counts,
        ["trial", "place"],
        ["slice"],
        ["goods"],
        largest_group=len(edges) + 1,
    )
    pairs_expr = f"sum(pairs + {exact_integer('2 * bads')} * {exact_integer('running_goods - goods')})"
    aucs = aggregate(
        cumulative,
        ["trial", "place"],
        roc_auc=f"try_divide(double({pairs_expr}), 2D * sum(bads) * sum(goods))",
    )
    return aucs.withColumnRenamed("trial", trial)


def _merged(scores: np.ndarray, *counts: np.ndarray) -> list[np.ndarray]:
    """Return the distinct scores in ascending order, followed by each count array summed by score."""
    order = scores.argsort()
    group_starts = np.flatnonzero(np.diff(scores[order], prepend=-np.inf))
    return [
        scores[order[group_starts]],
        *(np.add.reduceat(arr[order], group_starts, dtype=arr.dtype) for arr in counts),
    ]


def _build_partial_counts(
    rows: pa.RecordBatch, edges: Sequence[float]
) -> pa.RecordBatch:
    """Aggregate a single trial's rows into one ``_TALLIES`` row per array position and non-empty bucket."""
    labels = rows["target"].to_numpy()
    scores_by_position = (
        rows["scores"].flatten().to_numpy().reshape(len(rows), -1).T.copy()
    )
    score_counts = [
        _merged(scores, labels, 1 - labels) for scores in scores_by_position
    ]
    bucket_sizes = np.array(
        [
            np.diff(scores.searchsorted(edges), prepend=0, append=len(scores))
            for scores, _, _ in score_counts
        ]
    )
    positions, buckets = bucket_sizes.nonzero()
    offsets = np.append(0, bucket_sizes[positions, buckets].cumsum()).astype(np.int32)
    key_arrays = (
        arr.astype(np.int32)
        for arr in (
            np.full(len(positions), rows["trial"][0].as_py()),
            positions,
            buckets,
        )
    )
    list_arrays = (
        pa.ListArray.from_arrays(offsets, np.concatenate(chunks))
        for chunks in zip(*score_counts, strict=True)
    )
    return pa.record_batch(
        [*key_arrays, *list_arrays],
        ["trial", "place", "slice", "scores", "bads", "goods"],
    )


def _count_concordant_pairs(tallies: pa.Table) -> pa.Table:
    """Count a bucket's bads, goods and ``pairs``: twice the concordant bad-good pairs, with ties counting as half."""
    scores, *counts = (
        tallies[name].combine_chunks().flatten().to_numpy()
        for name in ("scores", "bads", "goods")
    )
    _, bads, goods = _merged(scores, *(arr.astype(np.int64) for arr in counts))
    totals = {
        "bads": [bads.sum()],
        "goods": [goods.sum()],
        "pairs": [bads @ (2 * goods.cumsum() - goods)],
    }
    return pa.table(
        {name: tallies[name][:1] for name in ("trial", "place", "slice")} | totals
    )
