"""Combine monitoring metrics into one long-format table and check each against its alert limit."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame

from riskloom.config import AlertLimits
from riskloom.functions.sql import literal, map_of
from riskloom.operators.drift import BATCH_KEYS
from riskloom.operators.frames import aggregate, with_columns, melt, union_all

# Prevents alerts on metrics that exceed their limit only through floating-point error.
TOLERANCE = 1e-9
DENIAL_GAP = "max(denied_share) FILTER (WHERE code_gender = 'M') - max(denied_share) FILTER (WHERE code_gender = 'F')"


def _relative_drop(metric: str) -> str:
    return f"try_divide(holdout.{metric} - realized.{metric}, holdout.{metric})"


def _join_holdout(realized: DataFrame, holdout: DataFrame) -> DataFrame:
    return realized.alias("realized").join(holdout.alias("holdout"), "model_version")


def _unpivot_metrics(
    df: DataFrame, keys: Sequence[str], subject: str = "'all'", **metrics: str
) -> DataFrame:
    """Unpivot the named SQL expressions into rows of ``metric``, ``subject`` and ``value``, dropping null values."""
    long_df = melt(
        with_columns(df, subject=subject), metrics, [*keys, "subject"], name="metric"
    )
    return long_df.select(*keys, "metric", "subject", "value").filter(
        "value IS NOT NULL"
    )


def _apply_alert_limits(limits: AlertLimits, *metric_dfs: DataFrame) -> DataFrame:
    limit_map = map_of(
        {metric: literal(float(limit)) for metric, limit in asdict(limits).items()}
    )
    exceeds_limit = f"value - alert_limit > {literal(TOLERANCE)}"
    return with_columns(
        union_all(metric_dfs), alert_limit=f"{limit_map}[metric]", alert=exceeds_limit
    )


def batch_alerts(
    *,
    stability: DataFrame,
    mix: DataFrame,
    realized: DataFrame,
    holdout: DataFrame,
    fairness: DataFrame,
    limits: AlertLimits,
) -> DataFrame:
    """Return one row per batch, ``metric`` and ``subject`` with a non-null value, setting ``alert`` if it exceeds its limit."""
    degradation_exprs = {
        "auc_drop": _relative_drop("roc_auc"),
        "ks_drop": _relative_drop("ks"),
        "brier_rise": f"0 - {_relative_drop('brier')}",
    }
    return _apply_alert_limits(
        limits,
        _unpivot_metrics(stability, BATCH_KEYS, "variable", psi="psi"),
        _unpivot_metrics(
            mix.filter("recommendation = 'approve'"),
            BATCH_KEYS,
            approval_shift="abs(share_change)",
        ),
        _unpivot_metrics(
            _join_holdout(realized, holdout), BATCH_KEYS, **degradation_exprs
        ),
        _unpivot_metrics(
            aggregate(fairness, BATCH_KEYS, gap=DENIAL_GAP),
            BATCH_KEYS,
            denial_gap="abs(gap)",
        ),
    )


def input_alerts(
    missingness_df: DataFrame, unseen_categories_df: DataFrame, limits: AlertLimits
) -> DataFrame:
    """Check the increase in missing and invalid inputs and the share of any unseen categories, per batch and field."""
    unseen_share_df = aggregate(
        unseen_categories_df, ["batch_id", "feature"], share="sum(share)"
    )
    increase_exprs = {
        "missing_rise": "missing_change",
        "invalid_rise": "invalid_share - baseline_invalid_share",
    }
    return _apply_alert_limits(
        limits,
        _unpivot_metrics(missingness_df, ["batch_id"], "field", **increase_exprs),
        _unpivot_metrics(
            unseen_share_df, ["batch_id"], "feature", new_category_share="share"
        ),
    )


def calibration_alerts(
    realized: DataFrame, holdout: DataFrame, bands_df: DataFrame, limits: AlertLimits
) -> DataFrame:
    """Check the relative drop in average precision and the shift in score band default rates, per mature batch.

    The shift is the loan-weighted mean absolute change, excluding bands that are empty in the holdout.
    """
    shifts_df = aggregate(
        bands_df.dropna(subset="rate_change"),
        BATCH_KEYS,
        shift="sum(loans * abs(rate_change)) / sum(loans)",
    )
    return _apply_alert_limits(
        limits,
        _unpivot_metrics(
            _join_holdout(realized, holdout),
            BATCH_KEYS,
            average_precision_drop=_relative_drop("average_precision"),
        ),
        _unpivot_metrics(shifts_df, BATCH_KEYS, calibration_shift="shift"),
    )
