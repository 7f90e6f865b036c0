"""DuckDB SQL equivalents of the serving jobs that do not require a model."""

from riskloom.plans.preparation_sql import BUILD_ABT

PREDICTIONS = "(SELECT DISTINCT * FROM prediction_log)"
RECOMMENDATION = """CASE WHEN risk_score < 0.5 THEN 'approve' WHEN risk_score < 0.6 THEN 'manual_review'
    ELSE 'reject' END"""

CLIENT_FEATURE_LOOKUP = f"""
SELECT customer_id, requests, sk_id_curr IS NOT NULL AS found, clients.* EXCLUDE (sk_id_curr, target)
FROM (SELECT customer_id, count(DISTINCT request_id) AS requests FROM scoring_requests
    WHERE route = 'database' AND customer_id IS NOT NULL GROUP BY 1)
LEFT JOIN ({BUILD_ABT}) clients ON sk_id_curr = customer_id"""

APPLY_CREDIT_POLICY = f"""
SELECT prediction_id, ifnull(risk_score BETWEEN 0 AND 1, false) AS score_valid,
    if(score_valid, (risk_score >= 0.5)::INT, NULL) AS predicted_class,
    if(score_valid, {RECOMMENDATION}, NULL) AS recommendation,
    CASE recommendation WHEN 'approve' THEN 'The risk score is below the approval limit.'
        WHEN 'manual_review' THEN 'The risk score lies in the band that an analyst decides.'
        WHEN 'reject' THEN 'The risk score is at or above the review limit.' END AS reason,
    'demo-v1' AS policy_version, 0.5::DOUBLE AS approve_max_score, 0.6::DOUBLE AS manual_review_max_score
FROM {PREDICTIONS}"""

UTC_DAY = "make_timestamp(epoch_us(predicted_at))::DATE"
SIGNED_DAYS = f"""
SELECT prediction_id, birth_date - {UTC_DAY} AS days_birth, employed_since - {UTC_DAY} AS days_employed
FROM {PREDICTIONS}"""
