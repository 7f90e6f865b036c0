"""Manual-review cases: apply governance rules to report factors and validate drafted narratives against them.

Each case stores its few factors in an array column and the catalogue is inlined as a map, so every check is
a projection. An invalid case is tagged with a reason and never fails the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.functions import json
from riskloom.functions.sql import (
    all_matching_labels,
    first_matching_label,
    literal,
    map_of,
    struct,
)
from riskloom.functions.text import decimal_number, is_blank
from riskloom.operators.explanations import (
    INCREASES,
    REDUCES,
    Reference,
    with_population_comparison,
)
from riskloom.operators.frames import (
    aggregate,
    with_columns,
    with_columns_evaluated_once,
)
from riskloom.operators.lookups import collect_bounded, shuffle_join
from riskloom.schemas import to_ddl

MAX_CATALOGUE_ENTRIES = 5_000
MIN_LIMITATIONS = 3
VERSIONS = ("model_version", "policy_version", "catalog_version", "prompt_version")
CASE_FIELDS = ("case_id", "queued_at", "route", "customer_id", "risk_score", *VERSIONS)
# Maps each factor list in a narrative to the direction its factors must have.
NARRATIVE_LISTS = {
    "factors_increasing_score": INCREASES,
    "factors_reducing_score": REDUCES,
}
# Decimal places shown in reports for each of the catalogue's display formats.
DECIMALS_BY_FORMAT = {"count": 0, "days": 0, "years": 1, "money": 2, "grade": 3}

_METADATA_FIELDS = (
    "label",
    "unit",
    "display_format",
    "description",
    "value_semantics",
    "feature_type",
)
_CATALOGUE_FIELD_TYPES = {
    **dict.fromkeys(_METADATA_FIELDS, "string"),
    "allowed_in_report": "boolean",
    "governance_note": "string",
}
_EVIDENCE_FIELDS = ("feature_value", "shap_value", "direction")
_COMPARISON_FIELDS = ("comparison", "population")

ITEM_KEYS = ("contextual_conclusion", "direction", "explanation", "feature")
_ITEMS_SCHEMA = f"ARRAY<STRUCT<{', '.join(f'{key}: STRING' for key in ITEM_KEYS)}>>"
# Fields are in alphabetical order to match the output of schema_of_variant.
_NARRATIVE_SCHEMA = (
    f"STRUCT<case_summary: STRUCT<summary: STRING>, factors_increasing_score: {_ITEMS_SCHEMA}, "
    f"factors_reducing_score: {_ITEMS_SCHEMA}, human_decision_notice: STRING, limitations: ARRAY<STRING>, "
    "policy_context: STRUCT<explanation: STRING>, report_schema_version: STRING, report_title: STRING>"
)
# Regex for the schema as reported by schema_of_variant, where an empty array is ARRAY<VOID>.
_NARRATIVE_SCHEMA_PATTERN = (
    _NARRATIVE_SCHEMA.replace(_ITEMS_SCHEMA, f"(?:{_ITEMS_SCHEMA}|ARRAY<VOID>)")
    .replace("ARRAY<STRING>", "ARRAY<(?:STRING|VOID)>")
    .replace("STRUCT", "OBJECT")
)


class FeatureCatalogue:
    """Feature metadata and reporting permissions, with one entry per feature, collected once."""

    def __init__(self, catalog: DataFrame) -> None:
        rows = collect_bounded(catalog, MAX_CATALOGUE_ENTRIES, "catalogued features")
        entries = map_of(
            {
                row.feature: struct(
                    **{name: literal(row[name]) for name in _CATALOGUE_FIELD_TYPES}
                )
                for row in rows
            }
        )
        self.entries = (
            f"CAST({entries} AS map<string, struct<{to_ddl(_CATALOGUE_FIELD_TYPES)}>>)"
        )
        self.version = max(
            (
                row.catalog_version
                for row in rows
                if (row.catalog_version or "").strip()
            ),
            default=None,
        )


def _collect_top_factors(factors: DataFrame, key_col: str, rank_col: str) -> DataFrame:
    """Collect factors and their population comparisons into one rank-ordered ``top_factors`` array per case."""
    factor_struct = struct(
        **{name: name for name in ("feature", *_EVIDENCE_FIELDS, *_COMPARISON_FIELDS)}
    )
    return aggregate(
        factors,
        [key_col],
        top_factors=f"sort_array(collect_list({struct(rank=rank_col, factor=factor_struct)})).factor",
    )


def with_population_stats(cases: DataFrame, reference: Reference) -> DataFrame:
    """Add population statistics and a text comparison to each element of ``top_factors``."""
    factors_df = _collect_top_factors(
        with_population_comparison(explode_top_factors(cases), reference),
        "case_id",
        "original_rank",
    )
    base_df = with_columns(cases, _listed="top_factors IS NOT NULL").drop("top_factors")
    joined_df = shuffle_join(base_df, factors_df, "case_id", "left")
    factors_expr = "IF(_listed, coalesce(top_factors, array()), NULL) AS top_factors"
    return joined_df.selectExpr("* EXCEPT (_listed, top_factors)", factors_expr)


def build_review_cases(
    decisions: DataFrame, explanations: DataFrame, prompt_version: str
) -> DataFrame:
    """Build one case per manual-review request, with its policy thresholds, top factors and their comparisons."""
    reviews = decisions.filter("recommendation = 'manual_review'")
    return shuffle_join(
        reviews,
        _collect_top_factors(explanations, "request_id", "factor_rank"),
        "request_id",
        "left",
    ).selectExpr(
        "request_id AS case_id",
        "received_at AS queued_at",
        "route",
        "customer_id",
        "model_version",
        "policy_version",
        f"{literal(prompt_version)} AS prompt_version",
        "risk_score",
        "top_factors",
        "string(NULL) AS narrative",
        "bundle_id",
        "approve_max_score",
        "manual_review_max_score",
    )


def display_value_expr(factor: str) -> str:
    """Return SQL that formats a governed factor's value using its display format and unit."""
    number = decimal_number(f"{factor}.feature_value")
    display_format = f"{factor}.display_format"
    decimals = f"nvl(try_element_at({map_of({name: str(places) for name, places in DECIMALS_BY_FORMAT.items()})}, {display_format}), 3)"
    return f"""CASE WHEN {number} IS NULL OR {display_format} = 'label' THEN coalesce({factor}.feature_value, 'not stated')
        WHEN {display_format} = 'flag' THEN IF({number} = 0, 'no', 'yes')
        WHEN {display_format} = 'ratio' THEN format_number(100 * {number}, 1) || '%'
        ELSE concat_ws(' ', format_number({number}, {decimals}), {factor}.unit) END"""


def explode_top_factors(cases: DataFrame) -> DataFrame:
    """Explode ``top_factors`` into one row per case and factor, with a 1-based ``original_rank``."""
    exploded_df = cases.selectExpr(
        "case_id", "posexplode(top_factors) AS (place, factor)"
    )
    return exploded_df.selectExpr("case_id", "place + 1 AS original_rank", "factor.*")


def apply_governance_rules(cases: DataFrame, catalogue: FeatureCatalogue) -> DataFrame:
    """Add each case's ``error`` or, if valid, its ``allowed_factors``, ``excluded_factors`` and drafting readiness."""
    has_comparison = (
        "comparison" in cases.schema["top_factors"].dataType.elementType.names
    )
    enriched_struct = struct(
        original_rank="place + 1",
        **{name: f"factor.{name}" for name in ("feature", *_EVIDENCE_FIELDS)},
        **{
            name: f"factor.{name}" if has_comparison else "string(NULL)"
            for name in _COMPARISON_FIELDS
        },
        entry=f"try_element_at({catalogue.entries}, factor.feature)",
    )
    excluded_without_note = (
        f"NOT f.entry.allowed_in_report AND {is_blank('f.entry.governance_note')}"
    )
    error_conditions = {
        "no_explanation": "_factors IS NULL",
        "bad_factor": "exists(_factors, f -> nvl(f.feature, '') = '' OR f.shap_value IS NULL OR f.direction IS NULL)",
        "repeated_feature": "size(array_distinct(_factors.feature)) < size(_factors)",
        "not_in_catalog": "exists(_factors, f -> f.entry IS NULL)",
        "bad_catalog": f"exists(_factors, f -> f.entry.allowed_in_report IS NULL OR {excluded_without_note})",
    }
    common_fields = {"original_rank": "f.original_rank", "feature": "f.feature"}
    allowed_struct = struct(
        **common_fields,
        report_rank="place + 1",
        **{name: f"f.entry.{name}" for name in _METADATA_FIELDS},
        **{name: f"f.{name}" for name in (*_EVIDENCE_FIELDS, *_COMPARISON_FIELDS)},
    )
    excluded_struct = struct(
        **common_fields, exclusion_reason="f.entry.governance_note"
    )
    valid_factors = "IF(error IS NULL, _factors, NULL)"
    governed_df = with_columns_evaluated_once(
        with_columns(cases, catalog_version=f"string({literal(catalogue.version)})"),
        _factors=f"transform(top_factors, (factor, place) -> {enriched_struct})",
        error=first_matching_label(error_conditions),
        allowed_factors=f"transform(filter({valid_factors}, f -> f.entry.allowed_in_report), (f, place) -> {allowed_struct})",
    )
    return with_columns(
        governed_df,
        excluded_factors=f"transform(filter({valid_factors}, f -> NOT f.entry.allowed_in_report), f -> {excluded_struct})",
        blocking_issues=f"IF(error IS NULL, {all_matching_labels({name: is_blank(name) for name in VERSIONS})}, NULL)",
        ready="error IS NULL AND size(blocking_issues) = 0",
    ).drop("_factors")


def explode_governed_factors(governed_df: DataFrame) -> DataFrame:
    """Return one row per factor of each error-free case. Excluded factors have a reason and null evidence fields."""
    report_fields = ("report_rank", "label", "unit", *_EVIDENCE_FIELDS)
    common_fields = {"original_rank": "f.original_rank", "feature": "f.feature"}
    allowed_struct = struct(
        **common_fields,
        allowed="true",
        **{name: f"f.{name}" for name in report_fields},
        exclusion_reason="NULL",
    )
    excluded_struct = struct(
        **common_fields,
        allowed="false",
        **dict.fromkeys(report_fields, "NULL"),
        exclusion_reason="f.exclusion_reason",
    )
    factors_expr = f"transform(allowed_factors, f -> {allowed_struct}) || transform(excluded_factors, f -> {excluded_struct})"
    return governed_df.selectExpr("case_id", f"inline({factors_expr})")


def with_narrative_validation(governed_df: DataFrame) -> DataFrame:
    """Parse and validate each case's ``narrative`` (untrusted JSON text), adding ``draft`` and ``verdict``."""
    matches_schema = f"schema_of_variant(_document) RLIKE {literal(f'^{_NARRATIVE_SCHEMA_PATTERN}$')}"
    parsed_df = with_columns_evaluated_once(
        governed_df,
        _document=json.parse_variant("IF(ready, narrative, NULL)"),
        draft=f"IF({matches_schema}, try_cast(_document AS {_NARRATIVE_SCHEMA}), NULL)",
        _items=" || ".join(f"draft.{name}" for name in NARRATIVE_LISTS),
    )
    text_arrays = [
        "array(draft.report_schema_version, draft.report_title, draft.human_decision_notice)",
        "array(draft.case_summary.summary, draft.policy_context.explanation)",
        "draft.limitations",
        *(f"_items.{key}" for key in ITEM_KEYS),
    ]
    direction_mismatches = [
        *(
            f"exists(draft.{name}, item -> item.direction != '{direction}')"
            for name, direction in NARRATIVE_LISTS.items()
        ),
        "exists(_items, i -> exists(allowed_factors, f -> f.feature = i.feature AND f.direction != i.direction))",
    ]
    error_conditions = {
        "not_ready": "NOT ready",
        "no_narrative": "narrative IS NULL",
        "malformed": f"draft IS NULL OR exists({' || '.join(text_arrays)}, text -> {is_blank('text')})",
        "unknown_feature": "size(array_except(_items.feature, allowed_factors.feature)) > 0",
        "changed_direction": " OR ".join(direction_mismatches),
        "repeated_feature": "size(array_distinct(_items.feature)) < size(_items)",
        "omitted_feature": "size(_items) < size(allowed_factors)",
        "few_limitations": f"size(draft.limitations) < {MIN_LIMITATIONS}",
    }
    return with_columns_evaluated_once(
        parsed_df, verdict=first_matching_label(error_conditions, "ok")
    ).drop("_document", "_items")


def assemble_reports(validated_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Build one structured report per valid case. The narrative supplies only wording, never evidence or order."""

    def section_expr(name: str, direction: str) -> str:
        item = f"filter(draft.{name}, item -> item.feature = f.feature)[0]"
        factor_struct = struct(
            **{
                field: f"f.{field}"
                for field in (
                    "report_rank",
                    "original_rank",
                    "feature",
                    "label",
                    "unit",
                )
            },
            **{
                field: f"f.{field}"
                for field in (
                    "display_format",
                    "feature_value",
                    "shap_value",
                    "comparison",
                )
            },
            **{
                field: f"{item}.{field}"
                for field in ("explanation", "contextual_conclusion")
            },
        )
        return f"transform(filter(allowed_factors, f -> f.direction = '{direction}'), f -> {factor_struct}) AS {name}"

    return validated_df.filter("verdict = 'ok'").selectExpr(
        "'review-' || case_id AS report_id",
        "current_timestamp() AS generated_at",
        *CASE_FIELDS,
        *keep_cols,
        "draft.report_schema_version",
        "draft.report_title",
        "draft.case_summary.summary",
        "draft.policy_context.explanation AS policy_explanation",
        *(section_expr(name, direction) for name, direction in NARRATIVE_LISTS.items()),
        "draft.limitations",
        "draft.human_decision_notice",
    )


def get_rejected_cases(validated_df: DataFrame, columns: list[str]) -> DataFrame:
    """Return the cases that failed validation, with their ``reason`` and the given columns for a retry."""
    return validated_df.filter("verdict != 'ok'").selectExpr(
        *columns, "coalesce(error, verdict) AS reason"
    )


def explode_report_factors(reports: DataFrame) -> DataFrame:
    """Return one row per factor of each report, numbered within its section."""
    sections = map_of(
        dict(zip(("increasing", "reducing"), NARRATIVE_LISTS, strict=True))
    )
    return (
        reports.selectExpr(
            "case_id", "report_title", f"explode({sections}) AS (section, factors)"
        )
        .selectExpr("*", "posexplode(factors) AS (place, factor)")
        .selectExpr(
            "case_id",
            "factor.report_rank",
            "factor.original_rank",
            "section",
            "place + 1 AS section_position",
            "factor.feature",
            "factor.label",
            "factor.feature_value",
            "factor.shap_value",
            "factor.explanation",
            "factor.contextual_conclusion",
            "report_title",
        )
    )
