"""Credit policy rules, decoupled from the model so that thresholds can change without retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.config import CreditPolicy
from riskloom.functions.numbers import is_valid_score
from riskloom.functions.sql import first_matching_label, literal
from riskloom.operators.frames import with_columns

DECISION_THRESHOLD = 0.5
REASONS = {
    "approve": "The risk score is below the approval limit.",
    "manual_review": "The risk score lies in the band that an analyst decides.",
    "reject": "The risk score is at or above the review limit.",
}


def recommendation_expr(policy: CreditPolicy, score_col: str = "risk_score") -> str:
    """Return a SQL expression mapping a score to its recommendation, or to null if outside [0, 1]."""
    band_conditions = {
        "approve": f"{score_col} < {literal(policy.approve_max_score)}",
        "manual_review": f"{score_col} < {literal(policy.manual_review_max_score)}",
    }
    return f"IF({is_valid_score(score_col)}, {first_matching_label(band_conditions, 'reject')}, NULL)"


def recommendation_count_exprs(policy: CreditPolicy) -> dict[str, str]:
    """Return a SQL count expression for each recommendation."""
    return {
        name: f"count_if({recommendation_expr(policy)} = '{name}')" for name in REASONS
    }


def predicted_class_expr(threshold: float = DECISION_THRESHOLD) -> str:
    return f"IF({is_valid_score()}, int(risk_score >= {literal(threshold)}), NULL)"


def apply_policy(predictions: DataFrame, policy: CreditPolicy) -> DataFrame:
    """Add the recommendation, its reason, and the policy version and thresholds applied."""
    reason_conditions = {
        reason: f"recommendation = '{name}'" for name, reason in REASONS.items()
    }
    return with_columns(
        predictions,
        recommendation=recommendation_expr(policy),
        reason=first_matching_label(reason_conditions),
        policy_version=literal(policy.version),
        approve_max_score=literal(float(policy.approve_max_score)),
        manual_review_max_score=literal(float(policy.manual_review_max_score)),
    )
