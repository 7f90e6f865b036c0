"""DuckDB SQL equivalents of the monitoring jobs."""

from riskloom.plans.evaluation_sql import (
    CALIBRATION_CURVE,
    CREDIT_METRICS,
    SCORE_BAND,
    credit_metrics_sql,
)
from riskloom.plans.preparation_sql import (
    LOGGED_FIELD_RULES,
    long_form,
    union_all,
    with_clean_logged_fields,
)
from riskloom.plans.serving_sql import PREDICTIONS, RECOMMENDATION
from riskloom.schemas import CATEGORICAL_FEATURES

_BATCH_KEYS = "batch_id, model_version"
_IS_VALID_SCORE = "risk_score BETWEEN 0 AND 1"
_NUMERIC_FIELDS = [
    name for name in LOGGED_FIELD_RULES if name not in CATEGORICAL_FEATURES
]
_AS_OF = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"
MATURES_AT = "predicted_at + INTERVAL (365 * 24) HOUR"


def _observations_sql(clean_table: str, scores: str, id_columns: str) -> str:
    """Unpivot to one row per record and variable, with a ``scope`` and either a ``value`` or a ``category``."""
    categorical_sql = long_form(
        clean_table, CATEGORICAL_FEATURES, "VARCHAR", id_columns
    )
    return f"""SELECT *, 'all' AS scope FROM ({long_form(clean_table, _NUMERIC_FIELDS, keep=id_columns)})
    UNION ALL BY NAME SELECT * EXCLUDE (value), value AS category, 'all' AS scope FROM ({categorical_sql})
    UNION ALL BY NAME SELECT {id_columns}, 'risk_score' AS feature, abs(risk_score) AS value, model_version AS scope
        FROM {scores} WHERE {_IS_VALID_SCORE}"""


def _assign_bins_sql(observations: str) -> str:
    return f"""SELECT *, 1 + ifnull(len(list_filter(edges, lambda edge: edge < value)), 0) AS place,
        ifnull(category, if(value IS NULL, 0, place)::VARCHAR) AS bin
    FROM {observations} LEFT JOIN cuts USING (feature, scope)"""


_WITH_EXPECTED = f"""
WITH clients AS MATERIALIZED ({with_clean_logged_fields("application_train")}),
training AS MATERIALIZED ({_observations_sql("clients", "holdout_scores", "target")}),
cuts AS MATERIALIZED (
    SELECT feature, scope,
        list_sort(list_distinct(list_transform(range(1, 10), lambda k: v[(k * len(v) + 9) // 10]))) AS edges
    FROM (SELECT feature, scope, list(value ORDER BY value) AS v FROM training WHERE value IS NOT NULL GROUP BY 1, 2)),
expected AS MATERIALIZED (
    SELECT feature, scope, bin, max(if(value IS NULL, NULL, edges[place])) AS upper_edge, count(*) AS row_count,
        count(*) / sum(count(*)) OVER (PARTITION BY feature, scope) AS expected_share
    FROM ({_assign_bins_sql("training")}) GROUP BY 1, 2, 3)"""

MONITORING_REFERENCE = f"""{_WITH_EXPECTED}
SELECT feature AS variable, scope AS model_version, bin, upper_edge, row_count, expected_share FROM expected"""

POPULATION_STABILITY = f"""{_WITH_EXPECTED},
logged AS MATERIALIZED ({with_clean_logged_fields(PREDICTIONS)}),
production AS ({_observations_sql("logged", "logged", _BATCH_KEYS)}),
actual AS (
    SELECT {_BATCH_KEYS}, feature, bin, count(*) AS n,
        count(*) / sum(count(*)) OVER (PARTITION BY {_BATCH_KEYS}, feature) AS share
    FROM ({_assign_bins_sql("production")}) GROUP BY 1, 2, 3, 4),
series AS (
    SELECT *, if(feature = 'risk_score', model_version, 'all') AS scope
    FROM (SELECT DISTINCT {_BATCH_KEYS}, unnest({[*LOGGED_FIELD_RULES, "risk_score"]}) AS feature FROM logged)),
both_sides AS (
    SELECT {_BATCH_KEYS}, feature, n, expected_share, greatest(share, 0.0001) AS a, greatest(expected_share, 0.0001) AS e
    FROM actual FULL JOIN (FROM series JOIN expected USING (feature, scope)) USING ({_BATCH_KEYS}, feature, bin))
SELECT {_BATCH_KEYS}, feature AS variable, ifnull(sum(n), 0)::BIGINT AS row_count,
    if(row_count > 0 AND count(expected_share) > 0, sum((a - e) * ln(a / e)), NULL) AS psi, psi > 0.25 AS drifted
FROM series LEFT JOIN both_sides USING ({_BATCH_KEYS}, feature) GROUP BY 1, 2, 3"""

_INVALID_CONDITIONS = {
    "amt_income_total": "amt_income_total = 0",
    "code_gender": "code_gender LIKE '%XNA%'",
}
MISSINGNESS_DRIFT = (
    f"WITH cleaned AS MATERIALIZED ({with_clean_logged_fields(PREDICTIONS)})"
    + union_all(
        f"""SELECT batch_id, '{name}' AS field, predictions, missing_share, baseline_missing_share,
        missing_share - baseline_missing_share AS missing_change, invalid_share, baseline_invalid_share,
        missing_after_share
    FROM (SELECT batch_id, count(*) AS predictions, avg(({name} IS NULL)::INT) AS missing_share,
        avg(if({_INVALID_CONDITIONS.get(name, "false")}, 1, 0)) AS invalid_share FROM {PREDICTIONS} GROUP BY 1)
    JOIN (SELECT batch_id, avg(({name} IS NULL)::INT) AS missing_after_share FROM cleaned GROUP BY 1) USING (batch_id)
    JOIN (SELECT avg(({name} IS NULL)::INT) AS baseline_missing_share,
        avg(if({_INVALID_CONDITIONS.get(name, "false")}, 1, 0)) AS baseline_invalid_share FROM application_train) ON true"""
        for name in LOGGED_FIELD_RULES
    )
)

NEW_CATEGORIES = f"""
SELECT batch_id, feature, category, count(*) AS predictions, count(*) / max(batch_size) AS share,
    min(predicted_at) AS first_seen_at
FROM (SELECT *, trim(value, ' ') AS category, count(*) OVER (PARTITION BY batch_id, feature) AS batch_size
    FROM ({long_form(PREDICTIONS, CATEGORICAL_FEATURES, "VARCHAR", "batch_id, predicted_at")}))
ANTI JOIN (SELECT feature, trim(value, ' ') AS category
    FROM ({long_form("application_train", CATEGORICAL_FEATURES, "VARCHAR")})) USING (feature, category)
WHERE category IS NOT NULL GROUP BY 1, 2, 3"""


def _recommendation_shares_sql(scores: str, keys: str) -> str:
    return f"""SELECT {keys}, recommendation, count(*) FILTER (recommendation = {RECOMMENDATION}) AS predictions,
        predictions / count(*) AS share
    FROM (SELECT *, unnest(['approve', 'manual_review', 'reject']) AS recommendation FROM {scores} WHERE {_IS_VALID_SCORE})
    GROUP BY {keys}, recommendation"""


RECOMMENDATION_MIX = f"""
SELECT live.*, held.share AS baseline_share, live.share - held.share AS share_change
FROM ({_recommendation_shares_sql(PREDICTIONS, _BATCH_KEYS)}) live
LEFT JOIN ({_recommendation_shares_sql("holdout_scores", "model_version")}) held USING (model_version, recommendation)"""

OUTCOME_MATURATION = f"""
SELECT prediction_id, {_BATCH_KEYS},
    CASE WHEN defaulted_at IS NOT NULL THEN 'default' WHEN matures_at <= {_AS_OF} THEN 'non_default'
        ELSE 'pending' END AS state, matures_at, defaulted_at
FROM (
    SELECT *, {MATURES_AT} AS matures_at, (
        SELECT min(observed_at) FROM loan_outcomes report
        WHERE report.prediction_id = loan.prediction_id AND days_past_due >= 90
            AND observed_at BETWEEN predicted_at AND {MATURES_AT} AND greatest(observed_at, reported_at) <= {_AS_OF}
    ) AS defaulted_at
    FROM {PREDICTIONS} loan WHERE granted AND predicted_at <= {_AS_OF})"""

_WITH_MATURE_PREDICTIONS = f"""
WITH measured AS MATERIALIZED (
    SELECT prediction_id, {_BATCH_KEYS}, risk_score, (state = 'default')::INT AS target,
        {LOGGED_FIELD_RULES["code_gender"]} AS code_gender
    FROM (FROM ({OUTCOME_MATURATION}) QUALIFY bool_and(state != 'pending') OVER (PARTITION BY {_BATCH_KEYS}))
    JOIN {PREDICTIONS} r USING (prediction_id, {_BATCH_KEYS}) WHERE {_IS_VALID_SCORE})"""

MATURE_METRICS = f"""{_WITH_MATURE_PREDICTIONS}
SELECT * RENAME (applicants AS loans, bads AS defaults) FROM ({credit_metrics_sql("measured", _BATCH_KEYS)})"""

DEFAULT_BY_SCORE_BAND = f"""{_WITH_MATURE_PREDICTIONS}
SELECT realized.*, observed_rate AS holdout_rate, default_rate - observed_rate AS rate_change
FROM (SELECT {_BATCH_KEYS}, band, count(*) AS loans, sum(target)::BIGINT AS defaults, avg(risk_score) AS mean_score,
        avg(target) AS default_rate
    FROM (SELECT *, {SCORE_BAND} AS band FROM measured) GROUP BY 1, 2, 3) realized
LEFT JOIN ({CALIBRATION_CURVE}) USING (model_version, band)"""

MATURE_FAIRNESS = f"""{_WITH_MATURE_PREDICTIONS}
SELECT decided.*, ifnull(applicants, 0) AS loans, bads / applicants AS default_rate, roc_auc
FROM (SELECT {_BATCH_KEYS}, {LOGGED_FIELD_RULES["code_gender"]} AS code_gender, count(*) AS predictions,
        avg((risk_score >= 0.5)::INT) AS denied_share
    FROM {PREDICTIONS} r SEMI JOIN measured USING ({_BATCH_KEYS}) WHERE {_IS_VALID_SCORE} GROUP BY 1, 2, 3) decided
LEFT JOIN ({credit_metrics_sql("measured", f"{_BATCH_KEYS}, code_gender")}) USING ({_BATCH_KEYS}, code_gender)"""

MONITORING_RUN = f"""
SELECT *, value - alert_limit > 1e-9 AS alert FROM (
    SELECT {_BATCH_KEYS}, 'psi' AS metric, variable AS subject, psi AS value, 0.25::DOUBLE AS alert_limit
    FROM ({POPULATION_STABILITY})
    UNION ALL SELECT {_BATCH_KEYS}, 'approval_shift', 'all', abs(share_change), 0.1
    FROM ({RECOMMENDATION_MIX}) WHERE recommendation = 'approve'
    UNION ALL SELECT {_BATCH_KEYS}, unnest(['auc_drop', 'ks_drop', 'brier_rise']), 'all', unnest([
        1 - seen.roc_auc / nullif(base.roc_auc, 0), 1 - seen.ks / nullif(base.ks, 0),
        seen.brier / nullif(base.brier, 0) - 1]), 0.1
    FROM ({MATURE_METRICS}) seen JOIN ({CREDIT_METRICS}) base USING (model_version)
    UNION ALL SELECT {_BATCH_KEYS}, 'denial_gap', 'all', max(denied_share) - min(denied_share), 0.2
    FROM ({MATURE_FAIRNESS}) WHERE code_gender IN ('F', 'M') GROUP BY 1, 2 HAVING count(*) = 2)
WHERE value IS NOT NULL"""

INPUT_ALERTS = f"""
SELECT *, value - alert_limit > 1e-9 AS alert FROM (
    SELECT batch_id, unnest(['missing_rise', 'invalid_rise']) AS metric, field AS subject,
        unnest([missing_change, invalid_share - baseline_invalid_share]) AS value,
        unnest([0.1, 0.05])::DOUBLE AS alert_limit
    FROM ({MISSINGNESS_DRIFT})
    UNION ALL SELECT batch_id, 'new_category_share', feature, sum(share), 0.01 FROM ({NEW_CATEGORIES}) GROUP BY 1, 3)
WHERE value IS NOT NULL"""

CALIBRATION_ALERTS = f"""
SELECT *, value - alert_limit > 1e-9 AS alert FROM (
    SELECT {_BATCH_KEYS}, 'average_precision_drop' AS metric, 'all' AS subject,
        1 - seen.average_precision / base.average_precision AS value, 0.1::DOUBLE AS alert_limit
    FROM ({MATURE_METRICS}) seen JOIN ({CREDIT_METRICS}) base USING (model_version)
    UNION ALL SELECT {_BATCH_KEYS}, 'calibration_shift', 'all', sum(abs(defaults - loans * holdout_rate)) / sum(loans), 0.05
    FROM ({DEFAULT_BY_SCORE_BAND}) WHERE holdout_rate IS NOT NULL GROUP BY 1, 2)
WHERE value IS NOT NULL"""
