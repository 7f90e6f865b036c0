"""Model performance metrics based on realized loan outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.config import OutcomeRules
from riskloom.functions.numbers import add_days, is_valid_score
from riskloom.functions.sql import first_matching_label, literal
from riskloom.operators.cleaning import APPLICANT_RULES
from riskloom.operators.drift import BATCH_KEYS
from riskloom.operators.frames import aggregate, with_columns
from riskloom.operators.lookups import join_lookup, salted_join
from riskloom.operators.metrics import (
    build_calibration_curve,
    compute_credit_metrics,
    aggregate_group_outcomes,
)
from riskloom.operators.policy import DECISION_THRESHOLD
from riskloom.session import materialize


def in_observation_window_expr(rules: OutcomeRules) -> str:
    """Return a SQL predicate for reports observed within the loan's observation window, bounds inclusive."""
    return f"observed_at >= predicted_at AND observed_at <= {add_days('predicted_at', rules.observation_days)}"


def with_loan_state(
    predictions: DataFrame, reports: DataFrame, rules: OutcomeRules
) -> DataFrame:
    """Add ``state``, ``matures_at`` and ``defaulted_at`` using only data known at the as-of time.

    A default counts as soon as it is reported. Other loans are pending until their observation window ends,
    then become non-default. The state is null for predictions with no granted loan at the as-of time.
    """
    as_of = f"timestamp({literal(rules.as_of)})"
    is_loan = f"granted AND predicted_at <= {as_of}"
    default_reports = reports.filter(
        f"days_past_due >= {rules.default_days_past_due} AND observed_at <= {as_of} AND reported_at <= {as_of}"
    ).select("prediction_id", "observed_at")
    loans = predictions.filter(is_loan).select("prediction_id", "predicted_at")
    matched = salted_join(
        default_reports.distinct(), loans, ["prediction_id"], "inner"
    ).filter(in_observation_window_expr(rules))
    defaults = aggregate(matched, ["prediction_id"], defaulted_at="min(observed_at)")
    state_conditions = {
        "default": "defaulted_at IS NOT NULL",
        "non_default": f"matures_at <= {as_of}",
    }
    return with_columns(
        predictions.join(defaults, "prediction_id", "left"),
        matures_at=add_days("predicted_at", rules.observation_days),
        state=f"IF({is_loan}, {first_matching_label(state_conditions, 'pending')}, NULL)",
    )


def filter_mature_predictions(
    predictions: DataFrame, reports: DataFrame, rules: OutcomeRules
) -> DataFrame:
    """Return predictions with valid scores from batches that have loans to evaluate and none pending.

    ``target`` is the realized label, or null if no loan was granted. The whole batch must be mature because
    defaults are labelled earlier than non-defaults, so a partially mature batch would overstate the default rate.
    """
    loan_states = with_columns(
        with_loan_state(predictions, reports, rules), target="int(state = 'default')"
    )
    labelled = materialize(
        loan_states.select(*BATCH_KEYS, "risk_score", "code_gender", "state", "target")
    )
    batch_counts = aggregate(
        labelled,
        BATCH_KEYS,
        pending="count_if(state = 'pending')",
        measured=f"count(target) FILTER (WHERE {is_valid_score()})",
    )
    mature_batches = batch_counts.filter("pending = 0 AND measured > 0").select(
        *BATCH_KEYS
    )
    return join_lookup(
        labelled.filter(is_valid_score()), mature_batches, BATCH_KEYS, "inner"
    )


def compute_realized_metrics(mature_predictions: DataFrame) -> DataFrame:
    """Compute discrimination and error metrics per batch. Covers only granted loans, as others have no outcome."""
    metrics = compute_credit_metrics(
        mature_predictions.filter("target IS NOT NULL"), BATCH_KEYS
    )
    return metrics.withColumnsRenamed({"applicants": "loans", "bads": "defaults"})


def compute_default_rate_by_score_band(
    mature_predictions: DataFrame, holdout_calibration: DataFrame
) -> DataFrame:
    """Compare the realized default rate per batch and score band with the model version's holdout rate."""
    expected = holdout_calibration.selectExpr(
        "model_version", "band", "observed_rate AS holdout_rate"
    )
    realized = build_calibration_curve(
        mature_predictions.filter("target IS NOT NULL"), BATCH_KEYS
    )
    return realized.join(expected, ["model_version", "band"], "left").selectExpr(
        *BATCH_KEYS,
        "band",
        "applicants AS loans",
        "bads AS defaults",
        "mean_score",
        "observed_rate AS default_rate",
        "holdout_rate",
        "observed_rate - holdout_rate AS rate_change",
    )


def compute_realized_fairness(
    mature_predictions: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute denial rates over all predictions and outcomes over granted loans, per batch and cleaned gender."""
    cleaned = mature_predictions.withColumn(
        "code_gender", expr(APPLICANT_RULES["code_gender"])
    )
    group_keys = [*BATCH_KEYS, "code_gender"]
    return aggregate_group_outcomes(cleaned, group_keys, threshold).selectExpr(
        *group_keys,
        "applicants AS predictions",
        "denied_share",
        "labelled AS loans",
        "default_rate",
        "roc_auc",
    )
