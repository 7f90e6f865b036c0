"""Input table schemas and base-table feature lists."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType

CLIENT_ID = "sk_id_curr"
TARGET = "target"
KEY_PREFIX = "sk_id_"

APPLICANT_FIELDS = {
    "ext_source_1": "double",
    "ext_source_2": "double",
    "ext_source_3": "double",
    "days_last_phone_change": "double",
    "cnt_fam_members": "double",
    "amt_annuity": "double",
    "amt_income_total": "double",
    "own_car_age": "double",
    "flag_own_car": "string",
    "organization_type": "string",
    "name_income_type": "string",
    "region_rating_client_w_city": "bigint",
    "days_id_publish": "bigint",
    "days_registration": "bigint",
    "reg_city_not_work_city": "bigint",
    "reg_city_not_live_city": "bigint",
    "live_city_not_work_city": "bigint",
    "def_60_cnt_social_circle": "double",
    "amt_req_credit_bureau_year": "double",
    "cnt_children": "bigint",
    "amt_credit": "double",
    "occupation_type": "string",
    "name_education_type": "string",
    "code_gender": "string",
    "days_birth": "bigint",
    "days_employed": "bigint",
}

# Columns that the transformation rules read from each source. Sources may contain additional columns.
SOURCE_COLUMNS = {
    "application": {CLIENT_ID: "bigint", TARGET: "bigint", **APPLICANT_FIELDS},
    "previous": {
        CLIENT_ID: "bigint",
        "sk_id_prev": "bigint",
        "name_contract_status": "string",
        "amt_application": "double",
    },
    "bureau": {
        CLIENT_ID: "bigint",
        "sk_id_bureau": "bigint",
        "credit_active": "string",
        "credit_type": "string",
        "amt_credit_sum": "double",
        "amt_credit_sum_debt": "double",
        "amt_credit_sum_overdue": "double",
        "credit_day_overdue": "double",
        "cnt_credit_prolong": "double",
        "days_credit": "double",
        "days_credit_update": "double",
    },
    "installments": {
        CLIENT_ID: "bigint",
        "sk_id_prev": "bigint",
        "num_instalment_version": "double",
        "num_instalment_number": "bigint",
        "days_instalment": "double",
        "days_entry_payment": "double",
        "amt_instalment": "double",
        "amt_payment": "double",
    },
}

REQUEST_COLUMNS = {
    "request_id": "bigint",
    "received_at": "timestamp",
    "route": "string",
    "customer_id": "bigint",
    "payload": "string",
}
PREDICTION_COLUMNS = {
    "prediction_id": "bigint",
    "predicted_at": "timestamp",
    "batch_id": "string",
    "model_version": "string",
    "risk_score": "double",
    "granted": "boolean",
}
OUTCOME_COLUMNS = {
    "outcome_id": "bigint",
    "prediction_id": "bigint",
    "observed_at": "timestamp",
    "reported_at": "timestamp",
    "days_past_due": "bigint",
}
CASE_COLUMNS = {
    "case_id": "bigint",
    "queued_at": "timestamp",
    "route": "string",
    "customer_id": "bigint",
    "model_version": "string",
    "policy_version": "string",
    "prompt_version": "string",
    "risk_score": "double",
    "top_factors": "array<struct<feature:string,feature_value:string,shap_value:double,direction:string>>",
    "narrative": "string",
}

# Base-table columns that follow the client ID and the label, in schema order.
FEATURES = (
    "ext_source_1",
    "ext_source_2",
    "ext_source_3",
    "ext_source_mean",
    "region_rating_client_w_city",
    "days_last_phone_change",
    "days_id_publish",
    "days_registration",
    "reg_city_not_work_city",
    "reg_city_not_live_city",
    "live_city_not_work_city",
    "has_car",
    "own_car_age",
    "def_60_cnt_social_circle",
    "amt_req_credit_bureau_year",
    "cnt_children",
    "cnt_fam_members",
    "amt_income_total",
    "amt_credit",
    "amt_annuity",
    "occupation_type",
    "organization_type",
    "name_income_type",
    "name_education_type",
    "code_gender",
    "age",
    "years_employed",
    "days_employed_anom",
    "fe_credit_income_percent",
    "fe_annuity_income_percent",
    "has_prev_app",
    "prev_refused_rate",
    "has_bureau",
    "bureau_avg_days_credit",
    "bureau_last_days_credit",
    "bureau_active_rate",
    "bureau_active_count",
    "bureau_closed_rate",
    "bureau_debt_credit_ratio",
    "bureau_overdue_count",
    "has_installments_history",
    "inst_late_payment_rate",
)
CATEGORICAL_FEATURES = tuple(
    name for name in FEATURES if APPLICANT_FIELDS.get(name) == "string"
)
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in CATEGORICAL_FEATURES)
EXTERNAL_SCORES = ("ext_source_1", "ext_source_2", "ext_source_3")


def to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise ``ValueError`` listing any ``columns`` that are missing from ``df``."""
    existing_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in existing_columns]
    if missing_columns:
        raise ValueError(
            f"{table_name} lacks the columns: {', '.join(missing_columns)}"
        )


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, excluding ID columns."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType)
        and not field.name.startswith(KEY_PREFIX)
    ]


def get_string_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]
