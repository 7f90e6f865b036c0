"""Monitoring jobs for production batches: drift right after scoring, and realized performance once loans mature.

These jobs only report. They never modify a model or the credit policy.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from riskloom.config import (
    CreditPolicy,
    DataSettings,
    MonitoringConfig,
    MonitoringSettings,
    OutcomeRules,
    ServingConfig,
    ServingSettings,
)
from riskloom.operators import alerts, contract, drift, metrics, outcomes
from riskloom.operators.lookups import settle
from riskloom.plans.evaluation import VERSION_KEYS, compute_outcomes_by_gender
from riskloom.plans.portfolio import Portfolio
from riskloom.schemas import CATEGORICAL_FEATURES
from riskloom.session import run_concurrently, materialize
from riskloom.sources.tables import read_deduplicated, read_table
from riskloom.sources.warehouse import Warehouse

BINS_TABLE = "monitoring_bins"
STATISTICS_TABLE = "monitoring_statistics"
RESULTS_TABLE = "monitoring_results"
ALERTS_TABLE = "monitoring_alerts"


def _read_predictions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_deduplicated(
        spark, data_dir, "prediction_log", *drift.BATCH_KEYS, *columns
    )


def _get_outcome_rules(settings: MonitoringSettings, as_of: str | None) -> OutcomeRules:
    rules = MonitoringConfig.load(settings).outcomes
    return replace(rules, as_of=as_of) if as_of else rules


def _read_mature_predictions(
    spark: SparkSession, data_dir: str, settings: MonitoringSettings, as_of: str | None
) -> DataFrame:
    loan_outcomes = read_table(spark, data_dir, "loan_outcomes")
    predictions = _read_predictions(
        spark, data_dir, "predicted_at", "granted", "risk_score", "code_gender"
    )
    return outcomes.filter_mature_predictions(
        predictions, loan_outcomes, _get_outcome_rules(settings, as_of)
    )


def publish_baselines(
    warehouse: Warehouse, portfolio: Portfolio, holdout: DataFrame, policy: CreditPolicy
) -> None:
    """Publish all baseline tables so that a monitoring run does not need the client or holdout data."""
    spark = warehouse.spark
    labelled_scores = metrics.filter_labelled_scores(holdout)
    bins, holdout_metrics, outcomes_by_gender = run_concurrently(
        spark,
        lambda: drift.baseline_bins(portfolio.clean_applications, holdout),
        lambda: metrics.compute_credit_metrics(labelled_scores, VERSION_KEYS),
        lambda: compute_outcomes_by_gender(labelled_scores),
    )
    warehouse.publish(
        {
            BINS_TABLE: bins,
            STATISTICS_TABLE: contract.statistics_record(spark, portfolio.stats),
            "holdout_metrics": holdout_metrics,
            "holdout_calibration": metrics.build_calibration_curve(
                labelled_scores, VERSION_KEYS
            ),
            "holdout_by_gender": outcomes_by_gender,
            "holdout_recommendations": drift.compute_recommendation_shares(
                holdout, VERSION_KEYS, policy
            ),
        }
    )


def monitoring_reference(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: DataSettings = None,
    serving_config: ServingSettings = None,
) -> DataFrame:
    """Publish baseline bins and expected shares for features and scores, plus holdout results per model version."""
    portfolio = Portfolio(spark, data_dir, config)
    policy = ServingConfig.load(serving_config).policy
    warehouse = Warehouse(spark, out_dir)
    publish_baselines(
        warehouse, portfolio, read_table(spark, data_dir, "holdout_scores"), policy
    )
    return warehouse.read(BINS_TABLE)


def population_stability(
    spark: SparkSession,
    data_dir: str,
    config: DataSettings = None,
    monitoring_config: MonitoringSettings = None,
) -> DataFrame:
    """Compute each batch's population stability index (PSI) against training for eleven features and the score."""
    portfolio = Portfolio(spark, data_dir, config)
    psi_limit = MonitoringConfig.load(monitoring_config).alert_limits.psi
    bins = settle(
        drift.baseline_bins(
            portfolio.clean_applications, read_table(spark, data_dir, "holdout_scores")
        )
    )
    predictions = _read_predictions(spark, data_dir, "risk_score", *drift.LOGGED_FIELDS)
    return drift.population_stability(predictions, portfolio.stats, bins, psi_limit)


def missingness_drift(
    spark: SparkSession, data_dir: str, config: DataSettings = None
) -> DataFrame:
    """Compare each batch's missing and invalid input rates with training, and report missingness after cleaning."""
    portfolio = Portfolio(spark, data_dir, config)
    predictions = _read_predictions(spark, data_dir, *drift.LOGGED_FIELDS)
    return drift.missingness_drift(predictions, portfolio.applications, portfolio.stats)


def new_categories(
    spark: SparkSession, data_dir: str, config: DataSettings = None
) -> DataFrame:
    """Find categories in production batches that were not seen in training."""
    predictions = _read_predictions(
        spark, data_dir, "predicted_at", *CATEGORICAL_FEATURES
    )
    return drift.find_unseen_categories(
        predictions, Portfolio(spark, data_dir, config).applications
    )


def input_alerts(
    spark: SparkSession,
    data_dir: str,
    config: DataSettings = None,
    monitoring_config: MonitoringSettings = None,
) -> DataFrame:
    """Check each batch's missing values, invalid inputs and unseen categories against their alert limits.

    These need separate checks because cleaning masks all three.
    """
    limits = MonitoringConfig.load(monitoring_config).alert_limits
    missingness = missingness_drift(spark, data_dir, config)
    unseen_categories = new_categories(spark, data_dir, config)
    return alerts.input_alerts(missingness, unseen_categories, limits)


def recommendation_mix(
    spark: SparkSession, data_dir: str, serving_config: ServingSettings = None
) -> DataFrame:
    """Compare each batch's approve, review and reject shares with its model's holdout baseline."""
    policy = ServingConfig.load(serving_config).policy
    baseline_shares = drift.compute_recommendation_shares(
        read_table(spark, data_dir, "holdout_scores"), VERSION_KEYS, policy
    )
    return drift.compare_recommendation_shares(
        _read_predictions(spark, data_dir, "risk_score"), baseline_shares, policy
    )


def outcome_maturation(
    spark: SparkSession,
    data_dir: str,
    monitoring_config: MonitoringSettings = None,
    as_of: str | None = None,
) -> DataFrame:
    """Classify each granted loan as default, non-default or pending, using the data available at the as-of time."""
    loan_outcomes = read_table(spark, data_dir, "loan_outcomes")
    rules = _get_outcome_rules(monitoring_config, as_of)
    granted_loans = _read_predictions(
        spark, data_dir, "predicted_at", "granted"
    ).filter("granted")
    loans = outcomes.with_loan_state(granted_loans, loan_outcomes, rules)
    return loans.filter("state IS NOT NULL").select(
        "prediction_id", *drift.BATCH_KEYS, "state", "matures_at", "defaulted_at"
    )


def mature_metrics(
    spark: SparkSession,
    data_dir: str,
    monitoring_config: MonitoringSettings = None,
    as_of: str | None = None,
) -> DataFrame:
    """Compute realized ranking and error metrics for each batch whose loans have all matured."""
    return outcomes.compute_realized_metrics(
        _read_mature_predictions(spark, data_dir, monitoring_config, as_of)
    )


def default_by_score_band(
    spark: SparkSession,
    data_dir: str,
    monitoring_config: MonitoringSettings = None,
    as_of: str | None = None,
) -> DataFrame:
    """Compare realized default rates by score band in mature batches with the holdout baseline."""
    holdout = metrics.filter_labelled_scores(
        read_table(spark, data_dir, "holdout_scores")
    )
    mature_predictions = _read_mature_predictions(
        spark, data_dir, monitoring_config, as_of
    )
    return outcomes.compute_default_rate_by_score_band(
        mature_predictions, metrics.build_calibration_curve(holdout, VERSION_KEYS)
    )


def mature_fairness(
    spark: SparkSession,
    data_dir: str,
    monitoring_config: MonitoringSettings = None,
    as_of: str | None = None,
) -> DataFrame:
    """Compute denial rates and realized performance by gender for each mature batch."""
    return outcomes.compute_realized_fairness(
        _read_mature_predictions(spark, data_dir, monitoring_config, as_of)
    )


def calibration_alerts(
    spark: SparkSession,
    data_dir: str,
    monitoring_config: MonitoringSettings = None,
    as_of: str | None = None,
) -> DataFrame:
    """Check each mature batch's average precision and calibration against its holdout baseline.

    AUC does not reveal degradation in either.
    """
    settings = MonitoringConfig.load(monitoring_config)
    holdout = metrics.filter_labelled_scores(
        read_table(spark, data_dir, "holdout_scores")
    )
    mature_predictions, holdout_metrics = run_concurrently(
        spark,
        lambda: _read_mature_predictions(spark, data_dir, settings, as_of),
        lambda: metrics.compute_credit_metrics(holdout, VERSION_KEYS),
    )
    band_rates = outcomes.compute_default_rate_by_score_band(
        mature_predictions, metrics.build_calibration_curve(holdout, VERSION_KEYS)
    )
    return alerts.calibration_alerts(
        outcomes.compute_realized_metrics(mature_predictions),
        holdout_metrics,
        band_rates,
        settings.alert_limits,
    )


def monitoring_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: DataSettings = None,
    serving_config: ServingSettings = None,
    monitoring_config: MonitoringSettings = None,
    as_of: str | None = None,
) -> DataFrame:
    """Compare every logged batch with the stored baselines and publish the results and triggered alerts.

    Baselines are read from ``out_dir`` and created first if missing. A rerun replaces the results
    for batches in the prediction log and retains those for batches that are no longer in it.
    """
    settings = MonitoringConfig.load(monitoring_config)
    policy = ServingConfig.load(serving_config).policy
    warehouse = Warehouse(spark, out_dir)
    scores = _read_predictions(spark, data_dir, "risk_score")

    def compute_stability() -> DataFrame:
        if not warehouse.has(BINS_TABLE):
            monitoring_reference(
                spark, data_dir, warehouse.root, config, serving_config
            )
        stats = contract.stats_from_record(warehouse.record(STATISTICS_TABLE))
        predictions = _read_predictions(
            spark, data_dir, "risk_score", *drift.LOGGED_FIELDS
        )
        return drift.population_stability(
            predictions, stats, warehouse.read(BINS_TABLE), settings.alert_limits.psi
        )

    def compute_outcome_metrics() -> list[DataFrame]:
        mature_predictions = _read_mature_predictions(spark, data_dir, settings, as_of)
        return run_concurrently(
            spark,
            lambda: settle(outcomes.compute_realized_metrics(mature_predictions)),
            lambda: settle(outcomes.compute_realized_fairness(mature_predictions)),
        )

    stability, (realized_metrics, fairness) = run_concurrently(
        spark, compute_stability, compute_outcome_metrics
    )
    results = materialize(
        alerts.batch_alerts(
            stability=stability,
            mix=drift.compare_recommendation_shares(
                scores, warehouse.read("holdout_recommendations"), policy
            ),
            realized=realized_metrics,
            holdout=warehouse.read("holdout_metrics"),
            fairness=fairness,
            limits=settings.alert_limits,
        )
    )
    merged_results = results
    if warehouse.has(RESULTS_TABLE):
        logged_batches = scores.select(*drift.BATCH_KEYS).distinct()
        merged_results = results.unionByName(
            warehouse.read(RESULTS_TABLE).join(
                logged_batches, list(drift.BATCH_KEYS), "left_anti"
            )
        )
    warehouse.publish(
        {RESULTS_TABLE: merged_results, ALERTS_TABLE: merged_results.filter("alert")}
    )
    return results
