"""DuckDB SQL equivalents of the profiling jobs."""

from riskloom.plans.preparation_sql import (
    CLEAN_APPLICATION,
    WITH_BASE_TABLE,
    cells,
    long_form,
    union_all,
)
from riskloom.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES, EXTERNAL_SCORES

_SOURCE_TABLE_KEYS = {
    "application_train": "sk_id_curr",
    "previous_application": "sk_id_prev",
    "bureau": "sk_id_bureau",
    "installments_payments": "sk_id_prev, num_instalment_version, num_instalment_number",
}
_TABLE_KEYS = {**_SOURCE_TABLE_KEYS, "application_abt": "sk_id_curr"}
_AMOUNT_COLUMNS = ("amt_income_total", "amt_credit", "amt_annuity", "amt_goods_price")
_SUMMARY_AGGREGATES = """count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS minimum,
    quantile_cont(value, 0.25) AS p25, median(value) AS median, quantile_cont(value, 0.75) AS p75,
    max(value) AS maximum"""

COLUMN_QUALITY_PROFILE = WITH_BASE_TABLE + union_all(
    f"""SELECT '{table}' AS table_name, column_name,
        CASE WHEN starts_with(column_name, 'sk_id_') THEN 'key' WHEN type = 'VARCHAR' THEN 'categorical'
            ELSE 'numeric' END AS kind,
        count(*) AS row_count, count(*) - count(value) AS null_count, 100 * null_count / row_count AS null_pct,
        count(DISTINCT [if(type = 'DOUBLE' AND value = '-0.0', '0.0', value)]) AS distinct_count,
        distinct_count <= 1 AS is_constant
    FROM ({cells(table)}) GROUP BY column_name, type""" for table in _TABLE_KEYS
)

DUPLICATE_AUDIT = WITH_BASE_TABLE + union_all(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS duplicate_rows,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT {key} FROM {table})) AS duplicate_keys
    FROM {table}""" for table, key in _TABLE_KEYS.items()
)

DESCRIBE_SOURCES = union_all(
    f"""SELECT '{table}' AS table_name, column_name, {_SUMMARY_AGGREGATES}
    FROM (SELECT column_name, try_cast(value AS DOUBLE) AS value FROM ({cells(table)})
        WHERE type != 'VARCHAR' AND NOT starts_with(column_name, 'sk_id_'))
    GROUP BY column_name""" for table in _SOURCE_TABLE_KEYS
)

DESCRIBE_BASE_TABLE = f"""{WITH_BASE_TABLE}
SELECT feature AS column_name, {_SUMMARY_AGGREGATES} FROM ({long_form("application_abt", NUMERIC_FEATURES)}) GROUP BY 1"""

CLASS_BALANCE = f"""{WITH_BASE_TABLE}
SELECT target, count(*) AS clients, count(*) / sum(count(*)) OVER () AS share,
    1 / (share * count(*) OVER ()) AS class_weight, 1 / share - 1 AS others_ratio,
    avg(fe_credit_income_percent) AS mean_credit_income, avg(fe_annuity_income_percent) AS mean_annuity_income
FROM application_abt GROUP BY target"""

EMPLOYMENT_SENTINEL_AUDIT = """
SELECT name_income_type, count(*) AS clients, count(*) FILTER (days_employed = 365243) AS sentinel_clients,
    sentinel_clients / clients AS sentinel_share, avg(target) FILTER (days_employed = 365243) AS sentinel_default_rate,
    avg(target) FILTER (days_employed IS DISTINCT FROM 365243) AS other_default_rate
FROM application_train GROUP BY 1"""

CATEGORY_VALUE_COUNTS = f"""
SELECT feature, value AS category, count(*) AS clients, count(*) / (SELECT count(*) FROM application_train) AS share,
    (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value NULLS LAST))::INT AS position
FROM ({long_form("application_train", CATEGORICAL_FEATURES, "VARCHAR")}) GROUP BY feature, value"""

AMOUNT_QUANTILES = union_all(
    f"""SELECT '{stage}' AS stage, feature AS column_name, unnest([500, 950, 990, 999, 1000]) AS per_mille,
        unnest(quantile_cont(value, [0.5, 0.95, 0.99, 0.999, 1])) AS value
    FROM ({unpivot_sql}) GROUP BY feature"""
    for stage, unpivot_sql in (
        ("raw", long_form("application_train", _AMOUNT_COLUMNS)),
        ("clean", long_form(f"({CLEAN_APPLICATION})", _AMOUNT_COLUMNS[:3])),
    )
)

AMOUNT_BOX_STATS = f"""
WITH logs AS (
    SELECT feature, ln(1 + if(value > -1, value, NULL)) AS x FROM ({long_form("application_train", _AMOUNT_COLUMNS)})),
boxes AS (
    SELECT feature, quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM logs GROUP BY 1)
SELECT feature AS column_name, count(x) AS value_count, q1, median, q3,
    min(x) FILTER (x BETWEEN low AND high) AS whisker_low, max(x) FILTER (x BETWEEN low AND high) AS whisker_high,
    count(*) FILTER (x < low) AS outliers_low, count(*) FILTER (x > high) AS outliers_high
FROM logs JOIN boxes USING (feature) GROUP BY feature, q1, median, q3"""

AGE_EMPLOYMENT_HISTOGRAMS = """
WITH lengths AS (
    SELECT 'age' AS variable, abs(days_birth) AS d FROM application_train WHERE days_birth IS NOT NULL
    UNION ALL SELECT 'years_employed', abs(days_employed) FROM application_train WHERE days_employed != 365243),
ranges AS (SELECT variable, min(d) AS low, max(d) - min(d) AS span FROM lengths GROUP BY 1),
bins AS (SELECT *, unnest(generate_series(1, if(span = 0, 1, 50)))::INT AS bin FROM ranges)
SELECT variable, bin, (low + span * (bin - 1) / 50) / 365.25 AS lower_edge,
    (low + span * bin / 50) / 365.25 AS upper_edge,
    count(*) FILTER (50 * (d - low) >= span * (bin - 1) AND (50 * (d - low) < span * bin OR bin = 50 OR span = 0))
        AS clients
FROM bins JOIN lengths USING (variable) GROUP BY variable, bin, low, span"""

_WITH_AGE = "(SELECT *, abs(days_birth) / 365.25::DOUBLE AS age FROM application_train)"
DENSITY_BY_TARGET = f"""
WITH present AS (FROM ({long_form(_WITH_AGE, (*EXTERNAL_SCORES, "age"))}) WHERE value IS NOT NULL),
curves AS (
    SELECT feature, target, stddev_samp(value) * pow(count(*), -0.2) AS h, min(value) AS low, max(value) AS high
    FROM present GROUP BY 1, 2 HAVING count(DISTINCT value) > 1),
points AS (
    SELECT *, low - 3 * h + (high - low + 6 * h) * (point - 1) / 199 AS x
    FROM (SELECT *, unnest(generate_series(1, 200))::INT AS point FROM curves))
SELECT feature AS variable, target, point, x, avg(exp(-pow((x - value) / h, 2) / 2)) / (h * sqrt(2 * pi())) AS density,
    h AS bandwidth
FROM points JOIN present USING (feature, target) GROUP BY feature, target, point, x, h"""
