"""DuckDB SQL equivalents of the evaluation jobs."""

from __future__ import annotations

from riskloom.plans.screening_sql import decile_edges_sql

_LABELLED_SCORES = (
    "(FROM holdout_scores WHERE target IN (0, 1) AND risk_score BETWEEN 0 AND 1)"
)
_FINE_THRESHOLDS = (
    "SELECT step::INT AS step, step / 200 AS threshold FROM range(10, 191) steps(step)"
)
_COARSE_THRESHOLDS = (
    "SELECT unnest([30, 40, 45, 50, 55, 60, 65, 70, 80]) / 100 AS threshold"
)
SCORE_BAND = (
    "(1 + len(list_filter(range(1, 10), lambda edge: edge / 10 < risk_score)))::INT"
)


def _score_curve_sql(scores: str, keys: str) -> str:
    return f"""
    SELECT {keys}, abs(risk_score) AS threshold, sum(target) AS bads, (sum(sum(target)) OVER down)::BIGINT AS tp,
        (sum(sum(1 - target)) OVER down)::BIGINT AS fp, tp / nullif(sum(sum(target)) OVER whole, 0) AS tpr,
        fp / nullif(sum(sum(1 - target)) OVER whole, 0) AS fpr, tp / (tp + fp) AS "precision"
    FROM {scores} GROUP BY {keys}, abs(risk_score)
    WINDOW down AS (PARTITION BY {keys} ORDER BY abs(risk_score) DESC), whole AS (PARTITION BY {keys})"""


def credit_metrics_sql(scores: str, keys: str) -> str:
    """Build the query for credit metrics per group, computing AUC with the rank-sum formula."""
    ranked_sql = f"""SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY abs(risk_score))
        + (count(*) OVER (PARTITION BY {keys}, abs(risk_score)) - 1) / 2 AS place FROM {scores}"""
    return f"""
    SELECT {keys}, applicants, bads, roc_auc, 2 * roc_auc - 1 AS gini, ks,
        if(roc_auc IS NULL, NULL, precisions / bads) AS average_precision, brier
    FROM (SELECT {keys}, count(*) AS applicants, sum(target)::BIGINT AS bads, avg(pow(risk_score - target, 2)) AS brier,
            (sum(place * target) - bads * (bads + 1) / 2) / nullif(bads * (applicants - bads), 0) AS roc_auc
        FROM ({ranked_sql}) GROUP BY {keys})
    JOIN (SELECT {keys}, max(tpr - fpr) AS ks, sum(bads * "precision") AS precisions
        FROM ({_score_curve_sql(scores, keys)}) GROUP BY {keys}) USING ({keys})"""


def _confusion_matrix_sql(thresholds: str) -> str:
    return f"""
    SELECT model_version, threshold, count(*) FILTER (target = 1 AND risk_score >= threshold) AS tp,
        count(*) FILTER (target = 0 AND risk_score >= threshold) AS fp,
        count(*) FILTER (target = 1 AND risk_score < threshold) AS fn,
        count(*) FILTER (target = 0 AND risk_score < threshold) AS tn
    FROM {_LABELLED_SCORES} JOIN ({thresholds}) ON true GROUP BY 1, 2"""


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"ifnull(({numerator}) / nullif({denominator}, 0), 0)"


CREDIT_METRICS = credit_metrics_sql(_LABELLED_SCORES, "model_version")

ROC_PR_CURVE = f"SELECT * EXCLUDE (bads) FROM ({_score_curve_sql(_LABELLED_SCORES, 'model_version')})"

_CLASS_TOTALS = "sum(support)::BIGINT, sum(predicted)::BIGINT, sum(correct)::BIGINT"
CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT model_version, label, count(*) FILTER (target = class) AS support,
        count(*) FILTER ((risk_score >= 0.5)::INT = class) AS predicted,
        count(*) FILTER (target = class AND (risk_score >= 0.5)::INT = class) AS correct,
        {_safe_divide_sql("correct", "predicted")} AS "precision", {_safe_divide_sql("correct", "support")} AS recall,
        {_safe_divide_sql('2 * "precision" * recall', '"precision" + recall')} AS f1,
        avg((target = (risk_score >= 0.5)::INT)::INT) AS accuracy
    FROM {_LABELLED_SCORES} JOIN (VALUES ('good', 0), ('bad', 1)) labels(label, class) ON true GROUP BY 1, 2)
FROM classes
UNION ALL SELECT model_version, 'macro', {_CLASS_TOTALS}, avg("precision"), avg(recall), avg(f1), max(accuracy)
    FROM classes GROUP BY 1
UNION ALL SELECT model_version, 'weighted', {_CLASS_TOTALS}, sum("precision" * support) / sum(support),
    sum(recall * support) / sum(support), sum(f1 * support) / sum(support), max(accuracy) FROM classes GROUP BY 1"""

THRESHOLD_SWEEP = f"""
SELECT *, (tp + fp) / (tp + fp + fn + tn) AS denied_share, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
    fn / nullif(fn + tn, 0) AS approved_default_rate, {_safe_divide_sql("tp", "tp + fp")} AS "precision",
    {_safe_divide_sql("tp", "tp + fn")} AS recall, {_safe_divide_sql("tn", "tn + fp")} AS specificity,
    {_safe_divide_sql("2 * tp", "2 * tp + fp + fn")} AS f1,
    {_safe_divide_sql("tp * tn - fp * fn", "sqrt((tp + fp)::HUGEINT * (tp + fn) * (tn + fp) * (tn + fn))")} AS mcc,
    tn - lag(tn) OVER up AS delta_tn, fn - lag(fn) OVER up AS delta_fn,
    delta_tn / nullif(delta_fn, 0) AS goods_per_bad, delta_fn / nullif(delta_tn, 0) AS bads_per_good
FROM ({_confusion_matrix_sql(_COARSE_THRESHOLDS)}) WINDOW up AS (PARTITION BY model_version ORDER BY threshold)"""

BEST_THRESHOLDS = f"""
SELECT * FROM (
    SELECT model_version, threshold AS youden_threshold, tpr - fpr AS youden_index
    FROM ({ROC_PR_CURVE}) JOIN ({CREDIT_METRICS}) USING (model_version) WHERE roc_auc IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY model_version ORDER BY tp * (applicants - bads) - fp * bads DESC, threshold DESC))
JOIN (
    SELECT model_version, threshold AS f1_threshold, {_safe_divide_sql("2 * tp", "2 * tp + fp + fn")} AS f1
    FROM ({_confusion_matrix_sql(_FINE_THRESHOLDS)}) QUALIFY 1 = row_number() OVER (PARTITION BY model_version ORDER BY f1 DESC, threshold))
USING (model_version)"""

REVIEW_BAND_SHARE = f"""
SELECT model_version, band, low, high, count(*) FILTER (risk_score >= low AND risk_score < high) AS applicants,
    applicants / count(*) AS share
FROM {_LABELLED_SCORES} JOIN (VALUES ('narrow', 50 / 100, 60 / 100), ('wide', 45 / 100, 65 / 100)) bands(band, low, high) ON true
GROUP BY 1, 2, 3, 4"""

_SCORE_EDGES = decile_edges_sql(
    f"(SELECT model_version, abs(risk_score) AS value FROM {_LABELLED_SCORES})",
    "model_version",
)
DECILE_TABLE = f"""
SELECT *, default_rate / nullif(sum(bads) OVER whole / sum(applicants) OVER whole, 0) AS lift,
    sum(bads) OVER (PARTITION BY model_version ORDER BY decile DESC) / nullif(sum(bads) OVER whole, 0)
        AS cumulative_capture
FROM (SELECT model_version, decile, count(*) AS applicants, sum(target)::BIGINT AS bads, avg(risk_score) AS mean_score,
        avg(target) AS default_rate
    FROM (SELECT *, greatest(1, len(list_filter(edges, lambda edge: edge < risk_score)))::INT AS decile
        FROM {_LABELLED_SCORES} JOIN (SELECT model_version, edges FROM ({_SCORE_EDGES})) USING (model_version))
    GROUP BY 1, 2)
WINDOW whole AS (PARTITION BY model_version)"""

CALIBRATION_CURVE = f"""
SELECT model_version, band, count(*) AS applicants, avg(risk_score) AS mean_score, avg(target) AS observed_rate
FROM (SELECT *, {SCORE_BAND} AS band FROM {_LABELLED_SCORES}) GROUP BY 1, 2"""

SCORE_HISTOGRAM_BY_CLASS = f"""
SELECT model_version, target, bin, count(*) AS applicants,
    count(*) / sum(count(*)) OVER (PARTITION BY model_version, target) AS share, share * 50 AS density
FROM (SELECT *, (1 + len(list_filter(range(1, 50), lambda edge: edge / 50 <= risk_score)))::INT AS bin FROM {_LABELLED_SCORES})
GROUP BY 1, 2, 3"""

_APPROVALS_BY_THRESHOLD = f"""
SELECT model_version, step, threshold, avg((risk_score < threshold)::INT) AS approved_share,
    count(*) FILTER (risk_score < threshold AND target = 1) AS approved_bads,
    sum(if(risk_score < threshold AND target = 0, amount, 0)) AS repaid,
    sum(if(risk_score < threshold AND target = 1, amount, 0)) AS defaulted
FROM (SELECT *, coalesce(amt_credit, median(amt_credit) OVER (PARTITION BY model_version), 0)::DECIMAL(28, 6) AS amount
    FROM {_LABELLED_SCORES}) JOIN ({_FINE_THRESHOLDS}) ON true
GROUP BY 1, 2, 3"""

PROFIT_SWEEP = f"""
SELECT * EXCLUDE (repaid, defaulted), (0.3 * repaid)::DOUBLE AS revenue, (0.8 * defaulted)::DOUBLE AS loss,
    (0.3 * repaid - 0.8 * defaulted)::DOUBLE AS profit,
    1 = row_number() OVER (PARTITION BY model_version ORDER BY profit DESC, step) AS is_best
FROM ({_APPROVALS_BY_THRESHOLD})"""

PROFIT_SENSITIVITY = f"""
SELECT model_version, margin_pct, loss_pct, threshold AS best_threshold,
    (margin_pct * repaid - loss_pct * defaulted) / 100 AS best_profit
FROM ({_APPROVALS_BY_THRESHOLD}) JOIN (VALUES (15), (20), (25)) margins(margin_pct) ON true
    JOIN (VALUES (60), (75), (90)) losses(loss_pct) ON true
QUALIFY 1 = row_number() OVER (PARTITION BY model_version, margin_pct, loss_pct ORDER BY best_profit DESC, step)"""

_SCORES_WITH_GENDER = f"(FROM {_LABELLED_SCORES} WHERE code_gender IS NOT NULL)"
FAIRNESS_BY_GROUP = f"""
SELECT model_version, code_gender, count(*) AS applicants, avg(target) AS default_rate,
    avg((risk_score >= 0.5)::INT) AS denied_share, roc_auc,
    if(roc_auc IS NULL, NULL, avg((risk_score >= 0.5)::INT) FILTER (target = 1)) AS recall
FROM {_SCORES_WITH_GENDER} JOIN ({credit_metrics_sql(_SCORES_WITH_GENDER, "model_version, code_gender")}) USING (model_version, code_gender)
GROUP BY model_version, code_gender, roc_auc"""

_SUMMARY_METRIC_QUERIES = {
    "arg_max(lift, decile) AS top_decile_lift": DECILE_TABLE,
    "sum(applicants * abs(mean_score - observed_rate)) / sum(applicants) AS calibration_gap": CALIBRATION_CURVE,
    "max(share) FILTER (band = 'narrow') AS review_share": REVIEW_BAND_SHARE,
    "avg(target) FILTER (risk_score < 0.5) AS approved_default_rate": _LABELLED_SCORES,
    "max(youden_threshold) AS youden_threshold": BEST_THRESHOLDS,
    "max(threshold) FILTER (is_best) AS profit_threshold": PROFIT_SWEEP,
    "max(if(code_gender = 'M', denied_share, NULL)) - max(if(code_gender = 'F', denied_share, NULL)) AS denial_gap": (
        FAIRNESS_BY_GROUP
    ),
}
EVALUATION_REPORT = f"""
SELECT * FROM (SELECT model_version, applicants, roc_auc, ks, brier FROM ({CREDIT_METRICS}) WHERE roc_auc IS NOT NULL)
""" + "\n".join(
    f"LEFT JOIN (SELECT model_version, {metric_expr} FROM ({query}) GROUP BY 1) USING (model_version)"
    for metric_expr, query in _SUMMARY_METRIC_QUERIES.items()
)
