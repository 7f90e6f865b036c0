"""DuckDB SQL for the expected output of each streaming job once all input has been processed."""

from riskloom.plans.monitoring_sql import MATURES_AT
from riskloom.plans.preparation_sql import CLEAN_INSTALLMENTS
from riskloom.plans.serving_sql import PREDICTIONS, UTC_DAY

LATE_PAYMENT_RATE_STREAM = f"""
SELECT sk_id_curr, count(*) AS payments, count(*) FILTER (days_entry_payment > days_instalment) AS late_payments,
    late_payments / payments AS inst_late_payment_rate
FROM ({CLEAN_INSTALLMENTS}) GROUP BY 1"""

DAILY_DECISIONS_STREAM = f"""
SELECT strftime({UTC_DAY}, '%Y-%m-%d') AS day, model_version, count(*) AS predictions,
    count(*) - count(score) AS invalid_scores, count(*) FILTER (score < 0.5) AS approve,
    count(*) FILTER (score >= 0.5 AND score < 0.6) AS manual_review, count(*) FILTER (score >= 0.6) AS reject,
    avg(score) AS mean_score
FROM (SELECT *, if(risk_score BETWEEN 0 AND 1, risk_score, NULL) AS score FROM {PREDICTIONS}) GROUP BY 1, 2"""

OUTCOME_STATE_STREAM = f"""
SELECT loan.prediction_id, count(days_past_due) AS reports, max(days_past_due) AS worst_days_past_due,
    first(days_past_due ORDER BY observed_at DESC, days_past_due DESC) AS latest_days_past_due,
    min(observed_at) FILTER (days_past_due >= 90) AS defaulted_at
FROM {PREDICTIONS} loan
LEFT JOIN (SELECT DISTINCT * FROM loan_outcomes WHERE days_past_due IS NOT NULL) report
    ON report.prediction_id = loan.prediction_id AND observed_at BETWEEN predicted_at AND {MATURES_AT}
WHERE granted GROUP BY 1"""
