"""Split-count and permutation feature importance for tree models."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from riskloom.functions.sql import array_literal, literal
from riskloom.models.trees import TreeModel, input_matrix, leaf_values, output_arrays
from riskloom.operators.frames import (
    aggregate,
    with_columns,
    create_local_dataframe,
    reindex_by_names,
)
from riskloom.operators.metrics import compute_credit_metrics
from riskloom.operators.ranking import compute_auc_by_position, compute_bucket_edges
from riskloom.operators.running import with_random_rank
from riskloom.schemas import CLIENT_ID, TARGET
from riskloom.session import materialize


def split_importance(spark: SparkSession, model: TreeModel) -> DataFrame:
    """Return each feature's split count across all trees and its share of the total."""
    split_counts = model.importance()
    rows = [
        (name, count, count / max(sum(split_counts.values()), 1))
        for name, count in split_counts.items()
    ]
    return create_local_dataframe(
        spark, rows, "feature string, splits bigint, share double"
    )


def _permuted_scores(model: TreeModel, features: Sequence[str]) -> Column:
    """For each feature, compute the log-odds of ``inputs`` with that feature's value taken from ``donor``.

    Only the trees that split on the feature are re-evaluated.
    """

    def score(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for inputs, donors in batches:
            matrices = [
                input_matrix(batch, len(model.features)) for batch in (inputs, donors)
            ]
            scores = np.full((len(features), len(inputs)), float(model.base_score))
            for tree in model.trees:
                decisions, donor_decisions = (
                    model.turns(tree, matrix) for matrix in matrices
                )
                baseline_values = leaf_values(tree, decisions)
                for feature_scores, name in zip(scores, features, strict=True):
                    overrides = {
                        node_id: goes_left
                        for node_id, goes_left in donor_decisions.items()
                        if tree[node_id]["feature"] == name
                    }
                    feature_scores += (
                        leaf_values(tree, decisions | overrides)
                        if overrides
                        else baseline_values
                    )
            yield output_arrays(scores, inputs)

    return arrow_udf(score, "array<double>").asNondeterministic()("inputs", "donor")


def permutation_importance(
    holdout_df: DataFrame, model: TreeModel, num_repeats: int, seed: int
) -> DataFrame:
    """Compute each feature's mean AUC drop when permuted across all clients. Empty unless both classes are present.

    A permutation pairs each client with a donor row by joining two seeded random orderings on rank. Features are
    permuted one at a time but share the pairing within a repeat, so there is one join rather than one per feature.
    Features with no splits are not permuted and get a drop of zero.
    """
    used_features = [
        name for name, split_count in model.importance().items() if split_count
    ]
    replicated_df = model.with_inputs(holdout_df).select(CLIENT_ID, TARGET, "inputs")
    replicated_df = replicated_df.selectExpr(
        "*", f"explode(sequence(0, {num_repeats})) AS repeat"
    )
    ranked_df = materialize(
        with_random_rank(replicated_df, ["repeat"], CLIENT_ID, seed, "permutation")
    )
    clients_df = ranked_df.filter("repeat = 0")
    donors_df = ranked_df.filter("repeat > 0").selectExpr(
        "repeat", "place", "inputs AS donor"
    )
    # The rows are narrow but expensive to score, so fix the partition count rather than let AQE coalesce by size.
    num_partitions = int(
        holdout_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    permuted_df = (
        donors_df.repartition(num_partitions, "place")
        .join(clients_df.select("place", TARGET, "inputs").hint("merge"), "place")
        .select(
            "repeat", TARGET, _permuted_scores(model, used_features).alias("scores")
        )
    )
    baseline_df = materialize(
        clients_df.select("repeat", TARGET, model.raw_score().alias("risk_score"))
    )
    baseline_metrics = compute_credit_metrics(baseline_df, ["repeat"]).first()
    auc_df = compute_auc_by_position(
        permuted_df,
        "repeat",
        compute_bucket_edges(
            baseline_df, baseline_metrics.applicants if baseline_metrics else 0
        ),
    )
    baseline_expr = (
        f"double({literal(baseline_metrics.roc_auc if baseline_metrics else None)})"
    )
    drop_expr = f"{baseline_expr} - roc_auc"
    drops_df = aggregate(
        auc_df,
        ["place"],
        auc_drop=f"avg({drop_expr})",
        drop_std=f"stddev_pop({drop_expr})",
    )
    feature_drops_df = drops_df.selectExpr(
        f"CAST({array_literal(used_features)} AS array<string>)[place] AS feature",
        "auc_drop",
        "drop_std",
    )
    importance_df = reindex_by_names(
        model.features, feature_drops_df, zero=["auc_drop", "drop_std"]
    )
    return with_columns(importance_df, baseline_auc=baseline_expr).filter(
        "baseline_auc IS NOT NULL"
    )
