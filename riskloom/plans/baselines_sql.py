"""DuckDB reference queries for the baseline jobs."""

from riskloom.plans.preparation_sql import WITH_BASE_TABLE, long_form
from riskloom.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES

_NUMERIC_VALUES = f"""(SELECT * REPLACE (if(isfinite(value), value, NULL) AS value)
    FROM ({long_form("application_abt", NUMERIC_FEATURES)}))"""
_PERCENTILE_EXPRS = f"""unnest(range(101))::INT AS percentile,
    unnest(quantile_cont(value, {[step / 100 for step in range(101)]})) AS value"""
_IS_FLAG = "bool_and(value IN (0, 1))"

NUMERIC_BASELINE = f"""{WITH_BASE_TABLE}
SELECT feature, count(value) AS value_count, count(*) - count(value) AS missing_count, avg(value) AS mean,
    stddev_samp(value) AS std, min(value) AS minimum, quantile_cont(value, 0.01) AS p01,
    quantile_cont(value, 0.05) AS p05, quantile_cont(value, 0.25) AS p25, median(value) AS median,
    quantile_cont(value, 0.75) AS p75, quantile_cont(value, 0.95) AS p95, quantile_cont(value, 0.99) AS p99,
    max(value) AS maximum, median(value) FILTER (target = 0) AS target_0_median,
    median(value) FILTER (target = 1) AS target_1_median, if({_IS_FLAG}, avg(value), NULL) AS rate_overall,
    if({_IS_FLAG}, avg(value) FILTER (target = 0), NULL) AS rate_target_0,
    if({_IS_FLAG}, avg(value) FILTER (target = 1), NULL) AS rate_target_1
FROM {_NUMERIC_VALUES} GROUP BY feature"""

PERCENTILE_GRID = f"{WITH_BASE_TABLE} SELECT feature, {_PERCENTILE_EXPRS} FROM {_NUMERIC_VALUES} GROUP BY feature"

CATEGORICAL_BASELINE = f"""{WITH_BASE_TABLE}
SELECT feature, value AS category, count(*) AS clients,
    count(*) / (SELECT count(*) FROM application_train) AS frequency,
    avg(target) AS default_rate, (SELECT avg(target) FROM application_train) AS population_default_rate
FROM ({long_form("application_abt", CATEGORICAL_FEATURES, "VARCHAR")}) GROUP BY 1, 2"""

SCORE_DISTRIBUTION = f"""
SELECT model_version, {_PERCENTILE_EXPRS}, count(value) AS score_count, count(*) - count(value) AS missing_count,
    avg(value) AS mean, stddev_samp(value) AS std
FROM (SELECT model_version, if(isfinite(risk_score), risk_score, NULL) AS value FROM holdout_scores) GROUP BY 1"""
