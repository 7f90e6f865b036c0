"""DuckDB SQL equivalents of the review case governance jobs."""


def _is_blank_sql(expr: str) -> str:
    return rf"regexp_full_match(ifnull({expr}, ''), '[\s\pZ]*')"


_WITH_CASES = f"""
WITH cases AS MATERIALIZED (SELECT DISTINCT ON (case_id) * FROM review_cases),
factors AS MATERIALIZED (
    SELECT * FROM (
        SELECT case_id, generate_subscripts(top_factors, 1)::INT AS original_rank, unnest(top_factors, max_depth := 2)
        FROM cases)
    LEFT JOIN (SELECT *, true AS catalogued FROM feature_catalog) USING (feature)),
checked AS (
    SELECT case_id, count(original_rank)::INT AS received, (count(*) FILTER (allowed_in_report))::INT AS shown,
        CASE WHEN bool_or(top_factors IS NULL) THEN 'no_explanation'
            WHEN count(original_rank) = 0 THEN NULL
            WHEN bool_or(ifnull(feature, '') = '' OR shap_value IS NULL OR direction IS NULL) THEN 'bad_factor'
            WHEN count(DISTINCT feature) < count(*) THEN 'repeated_feature'
            WHEN count(catalogued) < count(*) THEN 'not_in_catalog'
            WHEN bool_or(allowed_in_report IS NULL OR NOT allowed_in_report AND {_is_blank_sql("governance_note")})
                THEN 'bad_catalog' END AS error
    FROM cases LEFT JOIN factors USING (case_id) GROUP BY 1)"""

_BLOCKING_CONDITIONS = {
    "model_version": _is_blank_sql("model_version"),
    "policy_version": _is_blank_sql("policy_version"),
    "catalog_version": f"NOT EXISTS (FROM feature_catalog WHERE NOT {_is_blank_sql('catalog_version')})",
    "prompt_version": _is_blank_sql("prompt_version"),
}
_BLOCKING_ISSUES = " || ".join(
    f"if({is_blank}, ['{name}'], [])" for name, is_blank in _BLOCKING_CONDITIONS.items()
)

PREPARE_REVIEW_CONTEXT = f"""{_WITH_CASES}
SELECT case_id, error, if(error IS NULL, received, NULL) AS received_count,
    if(error IS NULL, shown, NULL) AS allowed_count, received_count - allowed_count AS excluded_count,
    if(error IS NULL, issues, NULL) AS blocking_issues, error IS NULL AND len(issues) = 0 AS ready
FROM checked JOIN (SELECT case_id, {_BLOCKING_ISSUES} AS issues FROM cases) USING (case_id)"""

_DISPLAY_COLUMNS = ("label", "unit", "feature_value", "shap_value", "direction")
GOVERNED_FACTORS = f"""{_WITH_CASES}
SELECT case_id, original_rank, feature, allowed_in_report AS allowed,
    if(allowed, row_number() OVER (PARTITION BY case_id, allowed ORDER BY original_rank), NULL)::INT AS report_rank,
    {", ".join(f"if(allowed, {name}, NULL) AS {name}" for name in _DISPLAY_COLUMNS)},
    if(allowed, NULL, governance_note) AS exclusion_reason
FROM factors JOIN checked USING (case_id) WHERE error IS NULL"""
