"""Holdout evaluation of each model version, on the rows with a label and a score in [0, 1]."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import literal
from riskloom.operators import cutoffs, metrics
from riskloom.operators.alerts import DENIAL_GAP
from riskloom.operators.frames import aggregate
from riskloom.operators.policy import DECISION_THRESHOLD
from riskloom.session import run_concurrently
from riskloom.sources.tables import read_table
from riskloom.sources.warehouse import Warehouse

VERSION_KEYS = ["model_version"]
REVIEW_BANDS = {"narrow": (0.5, 0.6), "wide": (0.45, 0.65)}


def _read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.filter_labelled_scores(read_table(spark, data_dir, "holdout_scores"))


def compute_outcomes_by_gender(scores_df: DataFrame) -> DataFrame:
    """Aggregate outcomes and denials by model version and non-null gender."""
    known_gender_df = scores_df.filter("code_gender IS NOT NULL")
    return metrics.aggregate_group_outcomes(
        known_gender_df, [*VERSION_KEYS, "code_gender"], DECISION_THRESHOLD
    ).drop("labelled")


def credit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact AUC, Gini, KS, average precision and Brier score."""
    return metrics.compute_credit_metrics(
        _read_holdout_scores(spark, data_dir), VERSION_KEYS
    )


def credit_metrics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate AUC, Gini and KS to within 0.005 without sorting the scores."""
    return metrics.compute_approx_metrics(
        _read_holdout_scores(spark, data_dir), VERSION_KEYS
    )


def roc_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point of the ROC and precision-recall curves."""
    return metrics.compute_roc_pr_points(
        metrics.build_score_curve(_read_holdout_scores(spark, data_dir), VERSION_KEYS),
        VERSION_KEYS,
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class and averaged precision, recall and F1 at the decision threshold."""
    return cutoffs.classification_report(
        _read_holdout_scores(spark, data_dir), VERSION_KEYS, DECISION_THRESHOLD
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare nine cut-offs by denials, default rate among approvals and goods gained per additional bad."""
    return cutoffs.threshold_sweep(_read_holdout_scores(spark, data_dir), VERSION_KEYS)


def best_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the optimal cut-offs by Youden's index and by F1."""
    scores_df = _read_holdout_scores(spark, data_dir)
    youden_df = metrics.find_youden_threshold(
        metrics.build_score_curve(scores_df, VERSION_KEYS), VERSION_KEYS
    )
    return youden_df.join(
        cutoffs.best_f1_threshold(scores_df, VERSION_KEYS), VERSION_KEYS
    )


def review_band_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the manual-review share for the narrow and wide score bands."""
    return metrics.compute_band_shares(
        _read_holdout_scores(spark, data_dir), VERSION_KEYS, REVIEW_BANDS
    )


def decile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rate, lift and cumulative bad capture rate by score decile."""
    return metrics.build_decile_table(
        _read_holdout_scores(spark, data_dir), VERSION_KEYS
    )


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean score with observed default rate in ten equal score bands."""
    return metrics.build_calibration_curve(
        _read_holdout_scores(spark, data_dir), VERSION_KEYS
    ).drop("bads")


def score_histogram_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score histograms of good and bad applicants and their overlap."""
    return metrics.build_score_histogram(
        _read_holdout_scores(spark, data_dir), VERSION_KEYS
    )


def profit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profit and loss at each of 181 cut-offs and flag the most profitable."""
    return cutoffs.profit_sweep(_read_holdout_scores(spark, data_dir), VERSION_KEYS)


def profit_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most profitable cut-off for each assumed margin and loss given default."""
    return cutoffs.profit_sensitivity(
        _read_holdout_scores(spark, data_dir), VERSION_KEYS
    )


def fairness_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rate, denials and ranking performance by gender."""
    return compute_outcomes_by_gender(_read_holdout_scores(spark, data_dir))


def evaluation_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all evaluation tables and return one summary row per model version that has both classes."""
    return publish_evaluation(
        Warehouse(spark, out_dir), _read_holdout_scores(spark, data_dir)
    )


def publish_evaluation(warehouse: Warehouse, scores_df: DataFrame) -> DataFrame:
    """Publish the evaluation curves and tables for labelled holdout scores and return the summary metrics."""
    curve_df, deciles_df, profit_df, gender_outcomes_df = run_concurrently(
        warehouse.spark,
        lambda: metrics.build_score_curve(scores_df, VERSION_KEYS),
        lambda: metrics.build_decile_table(scores_df, VERSION_KEYS),
        lambda: cutoffs.profit_sweep(scores_df, VERSION_KEYS),
        lambda: compute_outcomes_by_gender(scores_df),
    )
    warehouse.publish(
        {
            "evaluation_metrics": metrics.compute_curve_metrics(curve_df, VERSION_KEYS),
            "evaluation_curves": metrics.compute_roc_pr_points(curve_df, VERSION_KEYS),
            "evaluation_youden": metrics.find_youden_threshold(curve_df, VERSION_KEYS),
            "evaluation_calibration": metrics.build_calibration_curve(
                scores_df, VERSION_KEYS
            ),
            "evaluation_deciles": deciles_df,
            "evaluation_thresholds": cutoffs.threshold_sweep(scores_df, VERSION_KEYS),
            "evaluation_review_bands": metrics.compute_band_shares(
                scores_df, VERSION_KEYS, REVIEW_BANDS
            ),
            "evaluation_profit": profit_df,
            "evaluation_by_gender": gender_outcomes_df,
        }
    )

    threshold_filter = f"FILTER (WHERE threshold = {literal(DECISION_THRESHOLD)})"
    summary_metrics = {
        "top_decile_lift": ("deciles", "max_by(lift, decile)"),
        "calibration_gap": (
            "calibration",
            "sum(applicants * abs(mean_score - observed_rate)) / sum(applicants)",
        ),
        "review_share": ("review_bands", "max(share) FILTER (WHERE band = 'narrow')"),
        "approved_default_rate": (
            "thresholds",
            f"max(approved_default_rate) {threshold_filter}",
        ),
        "youden_threshold": ("youden", "max(youden_threshold)"),
        "profit_threshold": ("profit", "max(threshold) FILTER (WHERE is_best)"),
        "denial_gap": ("by_gender", DENIAL_GAP),
    }
    metrics_df = warehouse.read("evaluation_metrics").filter("roc_auc IS NOT NULL")
    report_df = metrics_df.select(*VERSION_KEYS, "applicants", "roc_auc", "ks", "brier")
    for name, (table, agg_expr) in summary_metrics.items():
        summary_df = aggregate(
            warehouse.read(f"evaluation_{table}"), VERSION_KEYS, **{name: agg_expr}
        )
        report_df = report_df.join(summary_df, VERSION_KEYS, "left")
    return report_df
