"""Build drafting requests and generate narratives for ready cases. Data about restricted factors is never sent."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from http.client import HTTPException
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from riskloom.config import ServingConfig
from riskloom.functions import json
from riskloom.functions.sql import (
    array_literal,
    first_matching_label,
    is_in,
    literal,
    map_of,
    struct,
)
from riskloom.operators.explanations import INCREASES
from riskloom.operators.frames import with_columns, with_columns_evaluated_once
from riskloom.operators.review import (
    ITEM_KEYS,
    MIN_LIMITATIONS,
    NARRATIVE_LISTS,
    display_value_expr,
)

# Takes a message and a response schema and returns the narrative as a JSON string, or raises one of DRAFTING_ERRORS.
Drafter = Callable[[str, Mapping[str, Any]], str]
DRAFTING_ERRORS = (OSError, ValueError, HTTPException)

SCHEMA_VERSION = "1.0"
LIMITATIONS = (
    "The score ranks applicants by risk; it is not a probability of default.",
    "Contributions describe how the model behaves, not what causes default.",
    "Factors that may not be shown in reports are left out, though the model may have used them.",
)


def response_schema() -> dict[str, Any]:
    """Return the JSON Schema for a narrative, disallowing additional properties at every level."""
    string_schema = {"type": "string", "minLength": 1}

    def object_schema(**properties: Any) -> dict[str, Any]:
        return {
            "type": "object",
            "properties": properties,
            "required": list(properties),
            "additionalProperties": False,
        }

    def factor_list_schema(direction: str) -> dict[str, Any]:
        item_properties = dict.fromkeys(ITEM_KEYS, string_schema) | {
            "direction": {"type": "string", "enum": [direction]}
        }
        return {"type": "array", "items": object_schema(**item_properties)}

    return object_schema(
        **dict.fromkeys(
            ("report_schema_version", "report_title", "human_decision_notice"),
            string_schema,
        ),
        case_summary=object_schema(summary=string_schema),
        policy_context=object_schema(explanation=string_schema),
        limitations={
            "type": "array",
            "items": string_schema,
            "minItems": MIN_LIMITATIONS,
        },
        **{
            name: factor_list_schema(direction)
            for name, direction in NARRATIVE_LISTS.items()
        },
    )


def build_drafting_requests(cases: DataFrame, config: ServingConfig) -> DataFrame:
    """Add each case's JSON ``context`` and rendered prompt ``message``, which is null for an unknown prompt version.

    Factors must already include their population statistics. Score thresholds default to those of the
    configured policy when their columns are absent.
    """
    population_fields = (
        cases.schema["allowed_factors"]
        .dataType.elementType["population"]
        .dataType.names
    )
    factor_fields = (
        "feature",
        "feature_value",
        "shap_value",
        "direction",
        "label",
        "description",
        "unit",
        "value_semantics",
    )
    factor = struct(
        **{name: f"f.{name}" for name in (*factor_fields, "comparison")},
        **{name: f"f.population.{name}" for name in population_fields},
        rate_overall="IF(f.feature_type = 'binary', f.population.population_mean, NULL)",
    )
    context = struct(
        **{
            name: name
            for name in (
                "route",
                "customer_id",
                "risk_score",
                "model_version",
                "policy_version",
            )
        },
        recommendation="'manual_review'",
        **{
            name: (
                name
                if name in cases.columns
                else literal(float(getattr(config.policy, name)))
            )
            for name in ("approve_max_score", "manual_review_max_score")
        },
        factors=f"transform(allowed_factors, f -> {factor})",
    )
    placeholder = config.drafting.CONTEXT_PLACE
    prompts = config.drafting.prompts
    prompt_parts = map_of(
        {
            version: array_literal("\n".join(lines).split(placeholder))
            for version, lines in prompts.items()
        }
    )
    with_context = with_columns_evaluated_once(
        cases, context=f"to_json({context}, map('ignoreNullFields', 'false'))"
    )
    return with_columns(
        with_context,
        message=f"array_join(try_element_at({prompt_parts}, prompt_version), context)",
    )


def draft_narratives(
    cases: DataFrame, config: ServingConfig, drafter: Drafter | None
) -> DataFrame:
    """Add ``drafted_by`` and each case's ``narrative`` or ``drafting_error``. Use the template if ``drafter`` is None."""
    if drafter is None:
        return with_columns(draft_from_template(cases), drafted_by="'template'")
    return with_columns(
        draft_with_service(cases, config, drafter), drafted_by="'service'"
    )


def draft_with_service(
    cases: DataFrame, config: ServingConfig, drafter: Drafter
) -> DataFrame:
    """Generate narratives with an external service, redacting the customer ID from each request.

    A failed call affects only its own case. Prompt versions that are no longer configured fall back to the
    current version. Concurrency is limited to ``calling_tasks * calls_per_task`` calls.
    """
    schema = response_schema()
    settings = config.drafting
    calls_per_task = settings.calls_per_task

    def try_draft(message: str) -> dict[str, str]:
        try:
            return {"narrative": drafter(message, schema)}
        except DRAFTING_ERRORS as error:
            return {"drafting_error": f"{type(error).__name__}: {error}"}

    def draft_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        result_type = pa.struct(
            [("narrative", pa.string()), ("drafting_error", pa.string())]
        )
        with ThreadPoolExecutor(calls_per_task) as pool:
            for messages in batches:
                yield pa.array(
                    list(pool.map(try_draft, messages.to_pylist())), result_type
                )

    version = f"IF({is_in('prompt_version', settings.prompts)}, prompt_version, {literal(settings.prompt_version)})"
    redaction_columns = {
        "_client": col("customer_id"),
        "customer_id": expr("bigint(NULL)"),
    }
    redacted = cases.withColumns(redaction_columns | {"prompt_version": expr(version)})
    requests = build_drafting_requests(
        redacted.repartition(settings.calling_tasks, "case_id"), config
    )
    draft_udf = arrow_udf(
        draft_batches, "narrative string, drafting_error string"
    ).asNondeterministic()
    responses = requests.withColumns(
        {"_answer": draft_udf("message"), "customer_id": col("_client")}
    )
    return responses.select(*cases.columns, "_answer.*")


def parse_replies(responses: DataFrame) -> DataFrame:
    """Parse raw chat completion responses into ``drafted_by`` and either ``narrative`` or ``drafting_error``."""
    parsed = with_columns(
        with_columns_evaluated_once(
            responses, _body=json.parse_variant("IF(http_status = 200, body, NULL)")
        ),
        _content=json.string_value(
            json.get_path("_body", "choices[0].message.content")
        ),
    )
    error_conditions = {
        "timed_out": "http_status IS NULL",
        "error_status": "http_status != 200",
        "unreadable_body": "_body IS NULL",
        "no_message": "_content IS NULL",
    }
    return parsed.selectExpr(
        "case_id",
        f"coalesce({json.string_value(json.get_path('_body', 'model'))}, 'service') AS drafted_by",
        "_content AS narrative",
        f"{first_matching_label(error_conditions)} AS drafting_error",
    )


def draft_from_template(cases: DataFrame) -> DataFrame:
    """Add a ``narrative`` rendered from a fixed template, for deployments without a drafting service."""

    def factor_list_expr(direction: str) -> str:
        verb = "raised" if direction == INCREASES else "lowered"
        item = struct(
            feature="f.feature",
            direction="f.direction",
            explanation=f"coalesce(f.label, f.feature) || ' is ' || {display_value_expr('f')} || ', which {verb} the score.'",
            contextual_conclusion="format_string('It ranks %d of %d shown factors by strength.',"
            " f.report_rank, size(allowed_factors))",
        )
        return f"transform(filter(allowed_factors, f -> f.direction = '{direction}'), f -> {item})"

    narrative = struct(
        report_schema_version=literal(SCHEMA_VERSION),
        report_title="'Credit review of case ' || case_id",
        case_summary=struct(
            summary="format_string('Model %s scored this case %.3f.', model_version, risk_score)"
        ),
        policy_context=struct(
            explanation="'Policy ' || policy_version || ' sends this score to manual review.'"
        ),
        **{
            name: factor_list_expr(direction)
            for name, direction in NARRATIVE_LISTS.items()
        },
        limitations=array_literal(LIMITATIONS),
        human_decision_notice="'This report supports the analyst, who alone decides.'",
    )
    return with_columns(
        cases, narrative=f"to_json({narrative})", drafting_error="string(NULL)"
    )
