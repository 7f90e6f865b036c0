"""Cleaning rules for the four sources. Each is a single projection without a shuffle."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskloom.config import CleaningSettings
from riskloom.functions.numbers import days_to_years
from riskloom.functions.sql import aliased, is_in, literal, quoted
from riskloom.functions.text import title_case
from riskloom.operators.frames import create_local_dataframe
from riskloom.operators.lookups import join_lookup
from riskloom.operators.population import (
    CATEGORY_LISTS,
    OWNS_CAR,
    STATED_INCOME,
    PopulationStats,
    find_frequent_categories,
)
from riskloom.schemas import (
    CATEGORICAL_FEATURES,
    CLIENT_ID,
    SOURCE_COLUMNS,
    TARGET,
    require_columns,
)

# Longer lists of frequent categories use a lookup join instead of being inlined in the query plan.
MAX_INLINED_CATEGORIES = 1_000

# One SQL template per output column. Placeholders are population statistics or category membership predicates.
APPLICANT_RULES = {
    "ext_source_1": "coalesce(ext_source_1, {median_es1})",
    "ext_source_2": "coalesce(ext_source_2, {median_es2})",
    "ext_source_3": "coalesce(ext_source_3, {median_es3})",
    "ext_source_mean": (
        "coalesce((coalesce(ext_source_1, {median_es1}) + coalesce(ext_source_2, {median_es2})"
        " + coalesce(ext_source_3, {median_es3})) / 3, {median_es_mean})"
    ),
    "region_rating_client_w_city": "region_rating_client_w_city",
    "days_last_phone_change": "coalesce(days_last_phone_change, {median_phone})",
    "days_id_publish": "days_id_publish",
    "days_registration": "days_registration",
    "reg_city_not_work_city": "coalesce(reg_city_not_work_city, 0)",
    "reg_city_not_live_city": "coalesce(reg_city_not_live_city, 0)",
    "live_city_not_work_city": "coalesce(live_city_not_work_city, 0)",
    "has_car": f"IF({OWNS_CAR}, 1, 0)",
    "own_car_age": f"IF({OWNS_CAR}, coalesce(own_car_age, {{median_car_age}}), 0D)",
    "def_60_cnt_social_circle": "coalesce(def_60_cnt_social_circle, 0)",
    "amt_req_credit_bureau_year": "coalesce(amt_req_credit_bureau_year, 0)",
    "cnt_children": "try_cast(coalesce(cnt_children, 0) AS INT)",
    "cnt_fam_members": "coalesce(cnt_fam_members, {median_fam})",
    "amt_income_total": f"least(coalesce({STATED_INCOME}, {{median_income}}), {{p_limit_income}})",
    "amt_credit": "amt_credit",
    "amt_annuity": "coalesce(amt_annuity, {median_annuity})",
    "occupation_type": "coalesce(trim(occupation_type), 'Unknown')",
    "organization_type": "IF({valid_orgs}, trim(organization_type), 'Other_low_freq')",
    "name_income_type": "IF({valid_incs}, trim(name_income_type), 'Other_low_freq')",
    "name_education_type": "coalesce(trim(name_education_type), 'Unknown')",
    "code_gender": "coalesce(replace(trim(code_gender), 'XNA', 'Unknown'), 'Unknown')",
    "age": days_to_years("days_birth"),
    "years_employed": f"IF(days_employed = {{no_job_sentinel}}, 0D, {days_to_years('days_employed')})",
    "days_employed_anom": "IF(days_employed = {no_job_sentinel}, 1, 0)",
}

PREVIOUS_RULES = {
    "name_contract_status": title_case("trim(name_contract_status)"),
    "amt_application": "IF(amt_application > 0, double(amt_application), 0D)",
}

_BUREAU_STRING_COLUMNS = ("credit_active", "credit_type")
_BUREAU_AMOUNT_COLUMNS = (
    "amt_credit_sum",
    "amt_credit_sum_debt",
    "amt_credit_sum_overdue",
    "credit_day_overdue",
    "cnt_credit_prolong",
)
_BUREAU_DAY_COLUMNS = ("days_credit", "days_credit_update")
BUREAU_RULES = {
    **{name: f"trim(string({name}))" for name in _BUREAU_STRING_COLUMNS},
    **{name: f"coalesce(double({name}), 0D)" for name in _BUREAU_AMOUNT_COLUMNS},
    **{name: f"double({name})" for name in _BUREAU_DAY_COLUMNS},
}

INSTALLMENT_REQUIRED_COLUMNS = (
    CLIENT_ID,
    "sk_id_prev",
    "days_instalment",
    "amt_instalment",
)


def rule_digest(*rules: object) -> str:
    """Return the SHA-256 of the rule definitions, used to check that stored statistics match the running code."""
    return hashlib.sha256(json.dumps(rules).encode("utf-8")).hexdigest()


CLEANING_DIGEST = rule_digest(APPLICANT_RULES)


def clean_applicants(
    applicants: DataFrame,
    stats: PopulationStats,
    keep: Sequence[str] = (CLIENT_ID, TARGET),
    columns: Sequence[str] = tuple(APPLICANT_RULES),
) -> DataFrame:
    """Impute missing values, cap income, group rare categories and derive age and employment features per row.

    Training data, new records and logged inputs all use this function to prevent training-serving skew.
    Statistics are inlined as literals; only a category list that is too long to inline requires a join.
    """
    bindings = {
        name: f"double({literal(value)})" for name, value in stats.values.items()
    }
    bindings["no_job_sentinel"] = literal(stats.settings.no_job_sentinel)
    for name, column in CATEGORY_LISTS.items():
        categories = stats.frequent[name]
        if (
            not isinstance(categories, DataFrame)
            and len(categories) > MAX_INLINED_CATEGORIES
        ):
            categories = create_local_dataframe(
                applicants.sparkSession, zip(set(categories)), "category string"
            )
        if not isinstance(categories, DataFrame):
            bindings[name] = is_in(column, categories)
        elif column in columns:
            lookup = categories.selectExpr(f"category AS {column}", f"true AS _{name}")
            applicants, bindings[name] = (
                join_lookup(applicants, lookup, [column]),
                f"_{name}",
            )
    return applicants.selectExpr(
        *keep,
        *aliased(
            {name: APPLICANT_RULES[name].format_map(bindings) for name in columns}
        ),
    )


def clean_categories(applications: DataFrame, settings: CleaningSettings) -> DataFrame:
    """Clean only the five categorical features, avoiding the scans needed to compute medians."""
    stats = PopulationStats(
        {},
        find_frequent_categories(applications, settings.min_category_count),
        settings,
    )
    return clean_applicants(applications, stats, columns=CATEGORICAL_FEATURES)


def apply_column_rules(
    df: DataFrame, rules: Mapping[str, str], table_label: str
) -> DataFrame:
    """Apply per-column rules, preserving column order and passing through columns without a rule."""
    require_columns(df, rules, table_label)
    return df.selectExpr(
        *aliased({name: rules.get(name, quoted(name)) for name in df.columns})
    )


def clean_previous(proposals: DataFrame) -> DataFrame:
    """Trim and title-case the contract status and floor the application amount at zero."""
    return apply_column_rules(
        proposals, PREVIOUS_RULES, "The table of earlier proposals"
    )


def clean_bureau(credits: DataFrame) -> DataFrame:
    """Trim strings and fill null amounts with zero. Null day offsets stay null because zero would mean today."""
    return apply_column_rules(credits, BUREAU_RULES, "The table of outside credits")


def clean_installments(payments: DataFrame) -> DataFrame:
    """Drop rows with a null client ID, previous application ID, due date or amount due. Keep unpaid installments."""
    is_complete = " AND ".join(
        f"{name} IS NOT NULL" for name in INSTALLMENT_REQUIRED_COLUMNS
    )
    return payments.selectExpr(*SOURCE_COLUMNS["installments"]).filter(is_complete)


HISTORY_CLEANERS = {
    "previous": clean_previous,
    "bureau": clean_bureau,
    "installments": clean_installments,
}
HISTORY_CLEANING_DIGEST = rule_digest(
    PREVIOUS_RULES, BUREAU_RULES, INSTALLMENT_REQUIRED_COLUMNS
)
