"""Aggregate one-to-many history tables to one row per client.

Every feature is built from counts, sums, means or maxima. These are partially aggregated before the shuffle,
so even a hot key, such as a client with a third of all rows, shuffles only one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.functions.numbers import ratio_or_zero
from riskloom.operators.frames import aggregate
from riskloom.schemas import CLIENT_ID

_PREVIOUS_APPLICATION_COUNT = "count(sk_id_prev)"
_REFUSED_COUNT = "count_if(name_contract_status = 'Refused')"
_CREDIT_COUNT = "count(sk_id_bureau)"
_ACTIVE_COUNT = "count_if(credit_active = 'Active')"
_CLOSED_COUNT = "count_if(credit_active = 'Closed')"
_TOTAL_CREDIT = "sum(amt_credit_sum)"
_TOTAL_DEBT = "sum(amt_credit_sum_debt)"
_PAYMENT_DELAY_DAYS = "days_entry_payment - days_instalment"
LATE_PAYMENT_COUNT = "count_if(days_entry_payment > days_instalment)"

HISTORY_AGGREGATES = {
    "previous": {
        "prev_refused_rate": f"try_divide({_REFUSED_COUNT}, {_PREVIOUS_APPLICATION_COUNT})"
    },
    "bureau": {
        "bureau_credit_count": _CREDIT_COUNT,
        "bureau_avg_days_credit": "avg(days_credit)",
        "bureau_last_days_credit": "max(days_credit)",
        "bureau_active_rate": f"try_divide({_ACTIVE_COUNT}, {_CREDIT_COUNT})",
        "bureau_active_count": _ACTIVE_COUNT,
        "bureau_closed_rate": f"try_divide({_CLOSED_COUNT}, {_CREDIT_COUNT})",
        "bureau_debt_credit_ratio": f"try_divide({_TOTAL_DEBT}, {_TOTAL_CREDIT})",
        "bureau_overdue_count": "count_if(credit_day_overdue > 0)",
    },
    "installments": {"inst_late_payment_rate": f"{LATE_PAYMENT_COUNT} / count(*)"},
}


def aggregate_history(history_name: str, cleaned_history: DataFrame) -> DataFrame:
    """Compute the model features for one cleaned history table: ``previous``, ``bureau`` or ``installments``."""
    return aggregate(cleaned_history, [CLIENT_ID], **HISTORY_AGGREGATES[history_name])


def build_previous_candidate_features(previous_applications: DataFrame) -> DataFrame:
    """Build the previous-application candidates for feature selection. Status values are matched exactly."""
    return aggregate(
        previous_applications,
        [CLIENT_ID],
        prev_contract_count=_PREVIOUS_APPLICATION_COUNT,
        prev_refused_count=_REFUSED_COUNT,
        prev_approved_count="count_if(name_contract_status = 'Approved')",
        prev_avg_amt_application="avg(amt_application)",
        prev_avg_cnt_payment="avg(cnt_payment)",
        prev_last_days_decision="max(days_decision)",
        **HISTORY_AGGREGATES["previous"],
    )


def build_bureau_candidate_features(cleaned_bureau: DataFrame) -> DataFrame:
    """Build candidate credit bureau features. Unlike the model feature, this debt ratio is clipped to [-1, 1]."""
    model_aggregates = HISTORY_AGGREGATES["bureau"]
    shared_features = (
        "bureau_active_rate",
        "bureau_closed_rate",
        "bureau_avg_days_credit",
        "bureau_last_days_credit",
    )
    return aggregate(
        cleaned_bureau,
        [CLIENT_ID],
        bureau_credit_count=_CREDIT_COUNT,
        bureau_active_count=_ACTIVE_COUNT,
        bureau_closed_count=_CLOSED_COUNT,
        **{name: model_aggregates[name] for name in shared_features},
        bureau_total_credit=_TOTAL_CREDIT,
        bureau_total_debt=_TOTAL_DEBT,
        bureau_debt_credit_ratio=f"greatest(-1D, least(1D, {ratio_or_zero(_TOTAL_DEBT, _TOTAL_CREDIT)}))",
        bureau_overdue_count=model_aggregates["bureau_overdue_count"],
    )


def build_installment_candidate_features(cleaned_installments: DataFrame) -> DataFrame:
    """Build candidate late-payment and underpayment features. Null payments count only towards the row total."""
    return aggregate(
        cleaned_installments,
        [CLIENT_ID],
        inst_payment_count="count(*)",
        **HISTORY_AGGREGATES["installments"],
        inst_underpayment_rate="count_if(amt_instalment != 0 AND amt_payment < amt_instalment) / count(*)",
        inst_avg_days_late=f"avg({_PAYMENT_DELAY_DAYS})",
        inst_max_days_late=f"max({_PAYMENT_DELAY_DAYS})",
    )
