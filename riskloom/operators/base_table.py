"""The analytical base table: cleaned applicants with their income ratios and history features."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from riskloom.functions.sql import aliased, is_in
from riskloom.operators.cleaning import rule_digest
from riskloom.operators.frames import with_columns, create_local_dataframe
from riskloom.operators.history import HISTORY_AGGREGATES, aggregate_history
from riskloom.schemas import CLIENT_ID

INCOME_RATIOS = {
    "fe_credit_income_percent": "IF(amt_income_total > 0, amt_credit / amt_income_total, NULL)",
    "fe_annuity_income_percent": "IF(amt_income_total > 0, amt_annuity / amt_income_total, NULL)",
}

# Feature names and types per history table. The first feature flags whether the client has records in that table.
HISTORY_FEATURES = {
    "previous": {"has_prev_app": "int", "prev_refused_rate": "double"},
    "bureau": {
        "has_bureau": "int",
        "bureau_avg_days_credit": "double",
        "bureau_last_days_credit": "double",
        "bureau_active_rate": "double",
        "bureau_active_count": "bigint",
        "bureau_closed_rate": "double",
        "bureau_debt_credit_ratio": "double",
        "bureau_overdue_count": "bigint",
    },
    "installments": {
        "has_installments_history": "int",
        "inst_late_payment_rate": "double",
    },
}

BASE_TABLE_DIGEST = rule_digest(INCOME_RATIOS, HISTORY_FEATURES, HISTORY_AGGREGATES)


def with_history(
    clients_df: DataFrame, role: str, history_df: DataFrame | None
) -> DataFrame:
    """Append one cleaned history table's features, defaulting to 0 if the client has no records or the table is missing.

    The history is aggregated to one row per client first, so the join avoids fan-out and hot keys,
    and it reuses the aggregation's partitioning.
    """
    features = HISTORY_FEATURES[role]
    if history_df is None:
        return with_columns(
            clients_df,
            **{name: f"CAST(0 AS {dtype})" for name, dtype in features.items()},
        )
    aggregated_df = with_columns(
        aggregate_history(role, history_df), **{next(iter(features)): "1"}
    )
    fill_exprs = {name: f"coalesce({name}, 0)" for name in features}
    return clients_df.join(aggregated_df, CLIENT_ID, "left").selectExpr(
        *clients_df.columns, *aliased(fill_exprs)
    )


def _with_histories(
    clients_df: DataFrame, histories: Mapping[str, DataFrame]
) -> DataFrame:
    for role in HISTORY_FEATURES:
        clients_df = with_history(clients_df, role, histories.get(role))
    return clients_df


def assemble_base_table(
    cleaned_applicants_df: DataFrame,
    histories: Mapping[str, DataFrame],
    hot_ids: Collection[int | None] = (),
) -> DataFrame:
    """Build one row per applicant with all 42 features. ``histories`` holds the cleaned tables by role.

    A delivery can be heavily skewed by duplicate or null ids. Records with these few ``hot_ids`` are not
    shuffled and get their history features through a broadcast join.
    """
    base_df = with_columns(cleaned_applicants_df, **INCOME_RATIOS)
    if not hot_ids:
        return _with_histories(base_df, histories)

    non_null_ids = sorted(set(hot_ids) - {None})
    is_hot = expr(f"{CLIENT_ID} IS NULL OR {is_in(CLIENT_ID, non_null_ids)}")
    hot_clients_df = create_local_dataframe(
        base_df.sparkSession, zip(non_null_ids), f"{CLIENT_ID} bigint"
    )
    features_df = _with_histories(
        hot_clients_df,
        {role: history_df.filter(is_hot) for role, history_df in histories.items()},
    )
    hot_df = (
        base_df.filter(is_hot)
        .join(broadcast(features_df), CLIENT_ID, "left")
        .fillna(0, features_df.drop(CLIENT_ID).columns)
    )
    return _with_histories(base_df.filter(~is_hot), histories).unionByName(hot_df)
