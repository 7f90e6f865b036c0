"""Drift checks that need no labels: compare a scored batch's inputs, scores and recommendations with training.

``predictions`` is the prediction log with retries deduplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.config import CreditPolicy
from riskloom.functions.numbers import is_valid_score
from riskloom.functions.sql import array, literal, struct
from riskloom.operators.cleaning import clean_applicants
from riskloom.operators.frames import (
    aggregate,
    with_bucket_index,
    with_columns,
    create_local_dataframe,
    melt_categories,
)
from riskloom.operators.lookups import join_lookup
from riskloom.operators.policy import recommendation_count_exprs
from riskloom.operators.population import PopulationStats
from riskloom.operators.quantiles import (
    DECILES,
    QuantileSpec,
    compute_quantiles,
    compute_group_quantiles,
)
from riskloom.schemas import CATEGORICAL_FEATURES, EXTERNAL_SCORES
from riskloom.session import run_concurrently

BATCH_KEYS = ("batch_id", "model_version")
LOGGED_NUMERIC_FIELDS = (
    *EXTERNAL_SCORES,
    "amt_income_total",
    "amt_credit",
    "amt_annuity",
)
LOGGED_FIELDS = (*LOGGED_NUMERIC_FIELDS, *CATEGORICAL_FEATURES)
# Non-null values that cleaning treats as unknown.
INVALID_CONDITIONS = {
    "amt_income_total": "amt_income_total = 0",
    "code_gender": "contains(code_gender, 'XNA')",
}
# Lower bound on bin shares, which keeps the population stability index (PSI) finite for empty bins.
SHARE_FLOOR = 0.0001

# Bins are defined per variable and scope. The scope is the model version for the score and 'all' for features.
_VARIABLE_KEYS = ["variable", "scope"]
_BIN_EDGES_SQL = "sort_array(collect_list(upper_edge))"


def _variable_struct(
    name: str,
    scope: str = "'all'",
    value: str = "NULL",
    category: str = "NULL",
    counts: str = "true",
) -> str:
    return struct(
        variable=literal(name),
        scope=scope,
        value=f"double({value})",
        category=f"string({category})",
        counts=counts,
    )


_FEATURE_STRUCTS = [
    *(_variable_struct(name, value=name) for name in LOGGED_NUMERIC_FIELDS),
    *(_variable_struct(name, category=name) for name in CATEGORICAL_FEATURES),
]
_SCORE_STRUCT = _variable_struct(
    "risk_score", scope="model_version", value="risk_score", counts=is_valid_score()
)


def _with_bins(long_df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``bin``: the category, the 1-based bucket index of a numeric value, or '0' for a null."""
    bucketed = with_bucket_index(
        join_lookup(long_df, edges, _VARIABLE_KEYS),
        "value",
        "edges",
        len(DECILES) - 2,
        "below",
    )
    return with_columns(
        bucketed, bin="coalesce(category, IF(value IS NULL, '0', string(below + 1)))"
    )


def _decile_edges(cleaned_applicants: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the distinct inner deciles of each numeric feature and each model version's scores as ``edges``."""
    spark = scores.sparkSession
    probabilities = DECILES[1:-1]
    specs = [
        QuantileSpec(name, probabilities, interpolate=False)
        for name in LOGGED_NUMERIC_FIELDS
    ]
    feature_quantiles, score_quantiles = run_concurrently(
        spark,
        lambda: compute_quantiles(cleaned_applicants, specs),
        lambda: compute_group_quantiles(
            scores, _VARIABLE_KEYS, probabilities, interpolate=False
        ).select(*_VARIABLE_KEYS, "quantiles"),
    )
    rows = [
        (name, "all", result.values)
        for name, result in zip(LOGGED_NUMERIC_FIELDS, feature_quantiles, strict=True)
        if result.count
    ]
    deciles = score_quantiles.unionByName(
        create_local_dataframe(spark, rows, score_quantiles.schema.toDDL())
    )
    return deciles.selectExpr(*_VARIABLE_KEYS, "array_distinct(quantiles) AS edges")


def baseline_bins(cleaned_applicants: DataFrame, holdout: DataFrame) -> DataFrame:
    """Build fixed bins with expected shares: feature deciles or categories, and score deciles per model version."""
    scores = holdout.filter(is_valid_score()).selectExpr(
        f"inline(array({_SCORE_STRUCT}))"
    )
    long_df = cleaned_applicants.selectExpr(
        f"inline({array(_FEATURE_STRUCTS)})"
    ).unionByName(scores)
    binned = _with_bins(long_df, _decile_edges(cleaned_applicants, scores))
    bin_counts = aggregate(
        with_columns(binned, upper_edge="nvl2(value, get(edges, below), NULL)"),
        [*_VARIABLE_KEYS, "bin", "upper_edge"],
        row_count="count(*)",
    )
    return bin_counts.join(
        aggregate(bin_counts, _VARIABLE_KEYS, all_rows="sum(row_count)"), _VARIABLE_KEYS
    ).selectExpr(
        "variable",
        "scope AS model_version",
        "bin",
        "upper_edge",
        "row_count",
        "row_count / all_rows AS expected_share",
    )


def with_score_bins(scores: DataFrame, baseline: DataFrame) -> DataFrame:
    """Add each valid score's ``score_bin`` and that bin's ``expected_share`` from ``baseline_bins``."""
    score_baseline = baseline.filter("variable = 'risk_score'")
    edges = aggregate(
        score_baseline.withColumnRenamed("model_version", "scope"),
        _VARIABLE_KEYS,
        edges=_BIN_EDGES_SQL,
    )
    binned = _with_bins(
        scores.selectExpr("*", f"inline(array({_SCORE_STRUCT}))"), edges
    )
    with_shares = join_lookup(
        binned,
        score_baseline.select("model_version", "bin", "expected_share"),
        ["model_version", "bin"],
    )
    return with_shares.selectExpr(*scores.columns, "bin AS score_bin", "expected_share")


def _psi_term(actual: str, expected: str) -> str:
    actual, expected = (
        f"greatest({share}, {literal(SHARE_FLOOR)})" for share in (actual, expected)
    )
    return f"({actual} - {expected}) * ln({actual} / {expected})"


def population_stability(
    predictions: DataFrame,
    stats: PopulationStats,
    baseline: DataFrame,
    psi_threshold: float,
) -> DataFrame:
    """Compute the PSI of each batch and variable against the stored ``baseline_bins``.

    Inputs are first cleaned with the training statistics. To avoid a cross join of batches and bins, the PSI
    is computed as if every bin were empty and then corrected for the bins present in the batch.
    """
    expected = baseline.selectExpr(
        "variable", "model_version AS scope", "bin", "upper_edge", "expected_share"
    )
    cleaned = clean_applicants(
        predictions, stats, keep=[*BATCH_KEYS, "risk_score"], columns=LOGGED_FIELDS
    )
    binned = _with_bins(
        cleaned.selectExpr(
            *BATCH_KEYS, f"inline({array([*_FEATURE_STRUCTS, _SCORE_STRUCT])})"
        ),
        aggregate(expected, _VARIABLE_KEYS, edges=_BIN_EDGES_SQL),
    )
    group_keys = [*BATCH_KEYS, *_VARIABLE_KEYS]
    bin_counts = aggregate(binned, [*group_keys, "bin"], rows="count_if(counts)")
    with_totals = bin_counts.join(
        aggregate(bin_counts, group_keys, row_count="sum(rows)"), group_keys
    )
    empty_bin_term = _psi_term("0D", "expected_share")
    corrections = aggregate(
        with_totals.join(expected, [*_VARIABLE_KEYS, "bin"], "left"),
        [*group_keys, "row_count"],
        correction=f"sum({_psi_term('try_divide(rows, row_count)', 'expected_share')} - {empty_bin_term})",
    )
    return corrections.join(
        aggregate(expected, _VARIABLE_KEYS, start=f"sum({empty_bin_term})"),
        _VARIABLE_KEYS,
        "left",
    ).selectExpr(
        *BATCH_KEYS,
        "variable",
        "row_count",
        "IF(row_count > 0, abs(start + correction), NULL) AS psi",
        f"psi > {literal(psi_threshold)} AS drifted",
    )


def input_quality(
    records: DataFrame, stats: PopulationStats, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute raw missing and invalid shares, and the missing share after cleaning, per group and logged field."""
    raw_flag_exprs = [
        f"{array(f'{name} IS NULL' for name in LOGGED_FIELDS)} AS _missing",
        f"{array(INVALID_CONDITIONS.get(name, 'false') for name in LOGGED_FIELDS)} AS _invalid",
    ]
    field_stats = array(
        struct(
            field=literal(name),
            records="count(*)",
            missing_share=f"try_divide(count_if(_missing[{index}]), count(*))",
            invalid_share=f"try_divide(count_if(_invalid[{index}]), count(*))",
            missing_after_share=f"try_divide(count_if({name} IS NULL), count(*))",
        )
        for index, name in enumerate(LOGGED_FIELDS)
    )
    cleaned = clean_applicants(
        records, stats, keep=[*keys, *raw_flag_exprs], columns=LOGGED_FIELDS
    )
    return aggregate(cleaned, keys, fields=field_stats).selectExpr(
        *keys, "inline(fields)"
    )


def missingness_drift(
    predictions: DataFrame, applications: DataFrame, stats: PopulationStats
) -> DataFrame:
    """Compare each batch's missing and invalid shares with training, exposing drift that imputation would mask."""
    baseline = input_quality(applications, stats).selectExpr(
        "field",
        "missing_share AS baseline_missing_share",
        "invalid_share AS baseline_invalid_share",
    )
    batch_quality = input_quality(predictions, stats, ["batch_id"])
    return batch_quality.join(baseline, "field").selectExpr(
        "batch_id",
        "field",
        "records AS predictions",
        "missing_share",
        "baseline_missing_share",
        "missing_share - baseline_missing_share AS missing_change",
        "invalid_share",
        "baseline_invalid_share",
        "missing_after_share",
    )


def find_unseen_categories(
    predictions: DataFrame, applications: DataFrame
) -> DataFrame:
    """Return each batch's trimmed categories not seen in training, with their count, share and first-seen time."""
    trim_exprs = {name: f"trim({name})" for name in CATEGORICAL_FEATURES}
    keys = ["batch_id", "feature", "category"]
    categories = melt_categories(
        predictions, trim_exprs, ["batch_id", "predicted_at"]
    ).filter("category IS NOT NULL")
    return (
        aggregate(
            categories, keys, predictions="count(*)", first_seen_at="min(predicted_at)"
        )
        .join(
            melt_categories(applications, trim_exprs).distinct(),
            ["feature", "category"],
            "left_anti",
        )
        .join(aggregate(predictions, ["batch_id"], batch_size="count(*)"), "batch_id")
        .selectExpr(
            *keys, "predictions", "predictions / batch_size AS share", "first_seen_at"
        )
    )


def compute_recommendation_shares(
    scores: DataFrame, keys: Sequence[str], policy: CreditPolicy
) -> DataFrame:
    """Return the count and share of valid scores for each recommendation, as three rows per group."""
    recommendation_structs = array(
        struct(
            recommendation=literal(name),
            predictions=count_expr,
            share=f"{count_expr} / count(*)",
        )
        for name, count_expr in recommendation_count_exprs(policy).items()
    )
    return aggregate(
        scores.filter(is_valid_score()), keys, mix=recommendation_structs
    ).selectExpr(*keys, "inline(mix)")


def compare_recommendation_shares(
    predictions: DataFrame, holdout_shares: DataFrame, policy: CreditPolicy
) -> DataFrame:
    """Compare each batch's recommendation shares with the holdout shares of its model version."""
    baseline = holdout_shares.selectExpr(
        "model_version", "recommendation", "share AS baseline_share"
    )
    joined = compute_recommendation_shares(predictions, BATCH_KEYS, policy).join(
        baseline, ["model_version", "recommendation"], "left"
    )
    return joined.selectExpr(
        *BATCH_KEYS,
        "recommendation",
        "predictions",
        "share",
        "baseline_share",
        "share - baseline_share AS share_change",
    )
