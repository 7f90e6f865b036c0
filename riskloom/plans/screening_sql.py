"""DuckDB SQL equivalents of the feature-screening jobs."""

from __future__ import annotations

from collections.abc import Sequence

from riskloom.plans import screening
from riskloom.plans.preparation_sql import (
    CLEAN_BUREAU,
    CLEAN_INSTALLMENTS,
    WITH_BASE_TABLE,
    long_form,
)
from riskloom.schemas import (
    APPLICANT_FIELDS,
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
)

_RAW_STRING_COLUMNS = (
    *(name for name, dtype in APPLICANT_FIELDS.items() if dtype == "string"),
    "name_contract_type",
)
_RAW_NUMERIC_COLUMNS = (
    *(name for name, dtype in APPLICANT_FIELDS.items() if dtype != "string"),
    "amt_goods_price",
    "region_rating_client",
    "def_30_cnt_social_circle",
    "flag_mobil",
)
_RAW_VARIABLES = """(SELECT *, abs(days_birth) / 365.25::DOUBLE AS age,
    (ifnull(ext_source_1, 0) + ifnull(ext_source_2, 0) + ifnull(ext_source_3, 0))
        / nullif(list_count([ext_source_1, ext_source_2, ext_source_3]), 0) AS ext_source_mean
    FROM application_train)"""
_IV_STRENGTH = """CASE WHEN iv < 0.02 THEN 'useless' WHEN iv < 0.1 THEN 'weak' WHEN iv < 0.3 THEN 'medium'
    WHEN iv <= 0.5 THEN 'strong' ELSE 'suspicious' END"""
_CLASS_COUNTS = (
    "count(*) FILTER (target = 0) AS good, count(*) FILTER (target = 1) AS bad"
)
_DEFAULT_RATE_AGGS = "sum(target)::BIGINT AS defaults, avg(target) AS default_rate"


def _pearson_sql(col_a: str, col_b: str) -> str:
    non_null_filter = f"FILTER ({col_a} + {col_b} IS NOT NULL)"
    has_variance = f"count(DISTINCT {col_a}) {non_null_filter} > 1 AND count(DISTINCT {col_b}) {non_null_filter} > 1"
    return f"count({col_a} + {col_b}) AS clients, if({has_variance}, corr({col_a}, {col_b}), NULL) AS correlation"


def _target_correlation_sql(table: str, features: Sequence[str]) -> str:
    return f"SELECT feature, {_pearson_sql('value', 'target')} FROM ({long_form(table, features)}) GROUP BY 1"


def _correlation_matrix_sql(table: str, features: Sequence[str]) -> str:
    unpivot_sql = long_form(table, features, keep="sk_id_curr")
    return f"""WITH v AS MATERIALIZED ({unpivot_sql})
    SELECT a.feature AS variable_a, b.feature AS variable_b, {_pearson_sql("a.value", "b.value")}
    FROM v a JOIN v b USING (sk_id_curr) GROUP BY 1, 2"""


def decile_edges_sql(table: str, group_key: str) -> str:
    """Build a query for each group's distinct quantiles of ``value`` at 0, 0.1, ..., 1.

    Quantile positions are computed with integer arithmetic.
    """
    lower_value = "v[k * (len(v) - 1) // 10 + 1]"
    remainder = "k * (len(v) - 1) % 10"
    edge_expr = f"{lower_value} + if({remainder} = 0, 0, (v[k * (len(v) - 1) // 10 + 2] - {lower_value}) * ({remainder} / 10))"
    return f"""SELECT {group_key}, list_sort(list_distinct(v)) AS kinds,
        list_sort(list_distinct(list_transform(range(11), lambda k: {edge_expr}))) AS edges
    FROM (SELECT {group_key}, list(value ORDER BY value) FILTER (value IS NOT NULL) AS v FROM {table} GROUP BY 1)"""


def _woe_sql(counts_sql: str) -> str:
    return f"""SELECT * EXCLUDE (g, b), ln(g / b) AS woe, (g - b) * ln(g / b) AS iv_term
    FROM (SELECT *, (good + 0.5::DOUBLE) / (sum(good) OVER w + 0.5) AS g,
            (bad + 0.5::DOUBLE) / (sum(bad) OVER w + 0.5) AS b
        FROM ({counts_sql}) WINDOW w AS (PARTITION BY feature))"""


def _numeric_woe_sql(table: str, features: Sequence[str]) -> str:
    return _woe_sql(f"""
    WITH numbers AS MATERIALIZED ({long_form(table, features)}),
    cuts AS MATERIALIZED (
        SELECT feature, edges, ifnull(len(kinds), 0) <= 10 AS few, kinds[:10] AS kinds
        FROM ({decile_edges_sql("numbers", "feature")})),
    binned AS (
        SELECT *, if(few, ifnull(list_position(kinds, value), 0),
            greatest(1, len(list_filter(edges, lambda edge: edge < value))))::INT AS bin
        FROM numbers JOIN cuts USING (feature) WHERE few OR value IS NOT NULL)
    SELECT feature, bin, if(few, value, edges[bin]) AS lower_edge, if(few, value, edges[bin + 1]) AS upper_edge,
        {_CLASS_COUNTS}
    FROM binned GROUP BY 1, 2, 3, 4""")


def _categorical_woe_sql(table: str, features: Sequence[str]) -> str:
    unpivot_sql = long_form(table, features, "VARCHAR")
    return _woe_sql(
        f"SELECT feature, ifnull(value, 'Missing') AS category, {_CLASS_COUNTS} FROM ({unpivot_sql}) GROUP BY 1, 2"
    )


def _iv_ranking_sql(
    table: str, numeric_features: Sequence[str], categorical_features: Sequence[str]
) -> str:
    return f"""SELECT *, {_IV_STRENGTH} AS strength, (row_number() OVER (ORDER BY iv DESC, feature))::INT AS position
    FROM (SELECT feature, count(*)::INT AS bins, sum(iv_term) AS iv FROM (
        ({_numeric_woe_sql(table, numeric_features)})
        UNION ALL BY NAME ({_categorical_woe_sql(table, categorical_features)})) GROUP BY 1)"""


def _cramers_v_sql(table: str, features: Sequence[str]) -> str:
    return f"""
    WITH stated AS MATERIALIZED (FROM ({long_form(table, features, "VARCHAR")}) WHERE value IS NOT NULL),
    sizes AS (
        SELECT feature, count(*) AS n, count(DISTINCT value) AS k, count(DISTINCT target) AS r FROM stated GROUP BY 1),
    grid AS (
        SELECT feature, n, k, r, in_category * in_class / n AS expected, ifnull(seen, 0) AS observed
        FROM (SELECT feature, value, count(*) AS in_category FROM stated GROUP BY 1, 2)
        JOIN (SELECT feature, target, count(*) AS in_class FROM stated GROUP BY 1, 2) USING (feature)
        JOIN sizes USING (feature)
        LEFT JOIN (SELECT feature, value, target, count(*) AS seen FROM stated GROUP BY 1, 2, 3)
            USING (feature, value, target))
    SELECT feature, ifnull(max(n), 0) AS clients, ifnull(max(k), 0) AS categories,
        sum(pow(greatest(abs(observed - expected) - if(k = 2 AND r = 2, 0.5, 0), 0), 2) / expected) AS chi_square,
        sqrt(chi_square / clients) AS cramers_v
    FROM (SELECT unnest({list(features)}) AS feature) LEFT JOIN grid USING (feature) GROUP BY 1"""


EXPLORE_PREVIOUS = """
SELECT sk_id_curr, count(sk_id_prev) AS prev_contract_count,
    count(*) FILTER (name_contract_status = 'Refused') AS prev_refused_count,
    count(*) FILTER (name_contract_status = 'Approved') AS prev_approved_count,
    avg(amt_application) AS prev_avg_amt_application, avg(cnt_payment) AS prev_avg_cnt_payment,
    max(days_decision) AS prev_last_days_decision,
    prev_refused_count / nullif(prev_contract_count, 0) AS prev_refused_rate
FROM previous_application GROUP BY 1"""

EXPLORE_BUREAU = f"""
SELECT sk_id_curr, count(sk_id_bureau) AS bureau_credit_count,
    count(*) FILTER (credit_active = 'Active') AS bureau_active_count,
    count(*) FILTER (credit_active = 'Closed') AS bureau_closed_count,
    bureau_active_count / nullif(bureau_credit_count, 0) AS bureau_active_rate,
    bureau_closed_count / nullif(bureau_credit_count, 0) AS bureau_closed_rate,
    avg(days_credit) AS bureau_avg_days_credit, max(days_credit) AS bureau_last_days_credit,
    sum(amt_credit_sum) AS bureau_total_credit, sum(amt_credit_sum_debt) AS bureau_total_debt,
    if(bureau_total_credit = 0, 0, least(1, greatest(-1, bureau_total_debt / bureau_total_credit)))
        AS bureau_debt_credit_ratio,
    count(*) FILTER (credit_day_overdue > 0) AS bureau_overdue_count
FROM ({CLEAN_BUREAU}) GROUP BY 1"""

EXPLORE_INSTALLMENTS = f"""
SELECT sk_id_curr, count(*) AS inst_payment_count,
    avg(if(days_entry_payment - days_instalment > 0, 1, 0)) AS inst_late_payment_rate,
    avg(if(amt_payment < nullif(amt_instalment, 0), 1, 0)) AS inst_underpayment_rate,
    avg(days_entry_payment - days_instalment) AS inst_avg_days_late,
    max(days_entry_payment - days_instalment) AS inst_max_days_late
FROM ({CLEAN_INSTALLMENTS}) GROUP BY 1"""


def _candidates(source: str, aggregates_sql: str, fill_value: str) -> str:
    join_sql = f"(SELECT sk_id_curr, target FROM application_train) LEFT JOIN ({aggregates_sql}) USING (sk_id_curr)"
    imputed_sql = f"SELECT target, ifnull(COLUMNS(* EXCLUDE (sk_id_curr, target))::DOUBLE, {fill_value}) FROM {join_sql}"
    return f"""SELECT '{source}' AS source, candidate, {_pearson_sql("value", "target")}
    FROM ({imputed_sql}) UNPIVOT INCLUDE NULLS (value FOR candidate IN (COLUMNS(* EXCLUDE (target)))) GROUP BY candidate"""


_BUREAU_CANDIDATES = f"SELECT sk_id_curr, {', '.join(screening.BUREAU_CANDIDATES)} FROM ({EXPLORE_BUREAU})"
_PAYMENT_CANDIDATES = (
    f"SELECT *, 1 AS has_installments_history FROM ({EXPLORE_INSTALLMENTS})"
)
CANDIDATE_STRENGTH = f"""
SELECT *, (row_number() OVER (PARTITION BY source ORDER BY correlation DESC NULLS LAST, candidate))::INT AS position
FROM (({_candidates("previous_application", EXPLORE_PREVIOUS, "NULL")})
    UNION ALL ({_candidates("bureau", _BUREAU_CANDIDATES, "0")})
    UNION ALL ({_candidates("installments_payments", _PAYMENT_CANDIDATES, "0")}))"""

PEARSON_TARGET = f"""{WITH_BASE_TABLE}
SELECT *, (row_number() OVER (PARTITION BY stage ORDER BY correlation DESC NULLS LAST, feature))::INT AS position
FROM (SELECT 'raw' AS stage, * FROM ({_target_correlation_sql("application_train", _RAW_NUMERIC_COLUMNS)})
    UNION ALL SELECT 'abt', * FROM ({_target_correlation_sql("application_abt", NUMERIC_FEATURES)}))"""

CORRELATION_MATRIX = _correlation_matrix_sql(
    _RAW_VARIABLES, list(screening.RAW_VARIABLES)
)

_COLLINEARITY_FEATURES = list(screening.COLLINEARITY_CANDIDATES)
COLLINEAR_PAIRS = f"""{WITH_BASE_TABLE}
SELECT variable_a AS feature_a, variable_b AS feature_b, clients, correlation
FROM ({_correlation_matrix_sql("application_abt", _COLLINEARITY_FEATURES)})
WHERE abs(correlation) > 0.8 AND list_position({_COLLINEARITY_FEATURES}, variable_a) < list_position({_COLLINEARITY_FEATURES}, variable_b)"""

CRAMERS_V = _cramers_v_sql("application_train", _RAW_STRING_COLUMNS)

DEFAULT_RATE_BY_CATEGORY = f"""{WITH_BASE_TABLE}
SELECT feature, value AS category,
    (row_number() OVER (PARTITION BY feature ORDER BY sum(target) / count(*) DESC, value))::INT AS position,
    count(*) AS clients, {_DEFAULT_RATE_AGGS}, (SELECT avg(target) FROM application_train) AS overall_rate
FROM ({long_form("application_abt", CATEGORICAL_FEATURES, "VARCHAR")})
GROUP BY feature, value HAVING count(*) >= 200 QUALIFY position <= 15"""

DEFAULT_RATE_BY_VALUE = f"""{WITH_BASE_TABLE}
SELECT feature, value, count(*) AS clients, count(*) / (SELECT count(*) FROM application_train) AS share, {_DEFAULT_RATE_AGGS}
FROM ({long_form("application_abt", screening.FLAGS_AND_COUNTS)}) WHERE value <= 5 GROUP BY 1, 2"""

_BANDS = ", ".join(
    f"('{name}', {band}, '{edges[band - 1]}'::DOUBLE, '{edges[band]}'::DOUBLE)"
    for name, edges in screening.BAND_EDGES.items()
    for band in range(1, len(edges))
)
DEFAULT_RATE_BY_BAND = f"""{WITH_BASE_TABLE}
SELECT feature, band, lower_edge, upper_edge, count(*) AS clients, {_DEFAULT_RATE_AGGS}
FROM ({long_form("application_abt", screening.BAND_EDGES)})
JOIN (VALUES {_BANDS}) bands(feature, band, lower_edge, upper_edge) USING (feature)
WHERE value > lower_edge AND value <= upper_edge GROUP BY 1, 2, 3, 4"""

WOE_NUMERIC = f"{WITH_BASE_TABLE} {_numeric_woe_sql('application_abt', screening.BINNED_FEATURES)}"

WOE_CATEGORICAL = f"""{WITH_BASE_TABLE}
SELECT 'raw' AS stage, * FROM ({_categorical_woe_sql("application_train", CATEGORICAL_FEATURES)})
UNION ALL SELECT 'clean', * FROM ({_categorical_woe_sql("application_abt", CATEGORICAL_FEATURES)})"""

IV_RANKING = WITH_BASE_TABLE + _iv_ranking_sql(
    "application_abt", screening.BINNED_FEATURES, screening.RANKED_CATEGORIES
)

RAW_IV_RANKING = _iv_ranking_sql(
    _RAW_VARIABLES, list(screening.RAW_VARIABLES), _RAW_STRING_COLUMNS
)

FEATURE_SCREENING_REPORT = f"""{WITH_BASE_TABLE}
SELECT feature, if(feature IN {CATEGORICAL_FEATURES}, 'categorical', 'numeric') AS kind, null_pct, is_constant,
    correlation, cramers_v, iv, strength, ifnull(partners, []) AS collinear_with
FROM (SELECT feature, 100 * avg((value IS NULL)::INT) AS null_pct, count(DISTINCT [value]) <= 1 AS is_constant
    FROM ({long_form("application_abt", FEATURES, "VARCHAR")}) GROUP BY 1)
LEFT JOIN ({_target_correlation_sql("application_abt", NUMERIC_FEATURES)}) USING (feature)
LEFT JOIN ({_cramers_v_sql("application_abt", CATEGORICAL_FEATURES)}) USING (feature)
LEFT JOIN ({_iv_ranking_sql("application_abt", NUMERIC_FEATURES, CATEGORICAL_FEATURES)}) USING (feature)
LEFT JOIN (SELECT variable_a AS feature, list(variable_b ORDER BY variable_b) AS partners
    FROM ({_correlation_matrix_sql("application_abt", NUMERIC_FEATURES)})
    WHERE variable_a != variable_b AND abs(correlation) > 0.8 GROUP BY 1) USING (feature)"""
