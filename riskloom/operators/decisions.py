"""Decision logic for routed requests, shared by batch and streaming so that both produce the same results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from riskloom.config import ServingConfig
from riskloom.functions.sql import array_literal, literal, map_of
from riskloom.operators import explanations
from riskloom.operators.bundles import Bundle, BundleHistory, resolve_serving_inputs
from riskloom.operators.contract import stats_from_contract, transform_new_records
from riskloom.operators.frames import with_bucket_index, with_columns, union_all
from riskloom.operators.lookups import collect_bounded
from riskloom.operators.policy import apply_policy, predicted_class_expr
from riskloom.operators.requests import NEW_CUSTOMER
from riskloom.schemas import REQUEST_COLUMNS, to_ddl

REQUEST_FIELDS = {
    name: data_type for name, data_type in REQUEST_COLUMNS.items() if name != "payload"
}
DECISION_FIELDS = {
    "bundle_id": "string",
    "model_version": "string",
    "risk_score": "double",
    "decision_threshold": "double",
    "predicted_class": "int",
    "recommendation": "string",
    "policy_version": "string",
    "approve_max_score": "double",
    "manual_review_max_score": "double",
    "factors": "array<struct<feature:string,number_value:double,category_value:string,contribution:double,"
    "direction:string>>",
}
REFUSAL_REASONS = {
    "unknown_route": "The route is not one of the three that are served.",
    "malformed": "The payload is not a JSON object of the route's shape.",
    "invalid": "Some fields are absent or of the wrong type.",
    "not_found": "No stored client has this id.",
    "unavailable": "No valid model bundle was active.",
}


def answer_schema() -> StructType:
    """Return the response schema shared by scored and refused requests."""
    status_fields = {
        "status": "string",
        "bad_fields": "array<string>",
        "reason": "string",
    }
    return StructType.fromDDL(to_ddl(REQUEST_FIELDS | status_fields | DECISION_FIELDS))


def decide_requests(
    requests: DataFrame, bundle: Bundle, config: ServingConfig
) -> DataFrame:
    """Score valid requests with one bundle, apply the policy and add the top factors for manual reviews."""
    stats = stats_from_contract(bundle.contract, config.accepted_rule_digests)
    applicants = requests.filter(f"route = '{NEW_CUSTOMER}'").select(
        *REQUEST_FIELDS, "applicant.*"
    )
    precomputed = requests.filter(f"route != '{NEW_CUSTOMER}'").select(
        *REQUEST_FIELDS, "features.*"
    )
    scored = bundle.model.score(
        precomputed.unionByName(
            transform_new_records(applicants, stats, list(REQUEST_FIELDS))
        )
    )
    decisions = with_columns(
        apply_policy(
            scored.select(*REQUEST_FIELDS, "inputs", "risk_score"), config.policy
        ),
        bundle_id=literal(bundle.bundle_id),
        model_version=literal(bundle.model_version),
        decision_threshold=literal(bundle.decision_threshold),
        predicted_class=predicted_class_expr(bundle.decision_threshold),
    )
    explained = explanations.with_top_factors(
        decisions,
        bundle.model,
        config.explained_factors,
        when="recommendation = 'manual_review'",
    )
    return explained.selectExpr(
        *REQUEST_FIELDS,
        "'ok' AS status",
        "array() AS bad_fields",
        "reason",
        *DECISION_FIELDS,
    )


def refuse_requests(requests: DataFrame) -> DataFrame:
    """Build error responses with a reason and null decision fields.

    Valid requests reach this function only when no bundle was active, so they are marked ``unavailable``.
    """
    return with_columns(
        requests, refusal="IF(status = 'ok', 'unavailable', status)"
    ).selectExpr(
        *REQUEST_FIELDS,
        "refusal AS status",
        "bad_fields",
        f"{map_of({status: literal(reason) for status, reason in REFUSAL_REASONS.items()})}[refusal] AS reason",
        *(
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in DECISION_FIELDS.items()
        ),
    )


def answer_with_bundle(
    requests: DataFrame, bundle: Bundle | None, config: ServingConfig
) -> DataFrame:
    """Return one response per routed request using ``bundle``, or refuse all requests if it is None."""
    if bundle is None:
        return refuse_requests(requests)
    decisions = decide_requests(requests.filter("status = 'ok'"), bundle, config)
    return refuse_requests(requests.filter("status != 'ok'")).unionByName(decisions)


def explain(responses: DataFrame, bundle: Bundle) -> DataFrame:
    """Return one row per manual review factor, comparing its value and SHAP magnitude with the training population."""
    factors = explanations.explode_factors(
        responses, ["request_id", "bundle_id"]
    ).selectExpr(
        "* EXCEPT (number_value, category_value, contribution)",
        "coalesce(category_value, string(number_value)) AS feature_value",
        "contribution AS shap_value",
    )
    return explanations.with_population_comparison(factors, bundle.reference)


def explain_as_of_arrival(responses: DataFrame, history: BundleHistory) -> DataFrame:
    """Apply ``explain`` to each response using the bundle that scored the request."""
    assigned, bundles = _resolve_bundles_as_of_arrival(
        responses.filter("factors IS NOT NULL"), history
    )
    explained = [
        explain(assigned.filter(f"publication_id = {publication_id}"), bundle)
        for publication_id, bundle in bundles.items()
    ]
    return union_all(explained or [explain(*resolve_serving_inputs(responses, None))])


def answer_as_of_arrival(
    requests: DataFrame, history: BundleHistory, config: ServingConfig
) -> DataFrame:
    """Return one response per routed request using the bundle that was active when it was received."""
    assigned, bundles = _resolve_bundles_as_of_arrival(requests, history)
    decisions = [
        decide_requests(
            assigned.filter(f"publication_id = {publication_id}"), bundle, config
        )
        for publication_id, bundle in bundles.items()
    ]
    return union_all(
        [refuse_requests(assigned.filter("publication_id IS NULL")), *decisions]
    )


def _resolve_bundles_as_of_arrival(
    requests: DataFrame, history: BundleHistory
) -> tuple[DataFrame, Mapping[int, Bundle]]:
    """Add the ``publication_id`` active at each valid request's arrival and load the corresponding bundles.

    The as-of lookup is a binary search over activation times. A bundle reactivated by a rollback is loaded
    and applied once, under its first publication ID.
    """
    activations = history.activations
    if not activations:
        return with_columns(requests, publication_id="bigint(NULL)"), {}
    first_id_by_content = {
        row.content: row.publication_id for row in reversed(activations)
    }
    start_times = array_literal(row.since for row in activations)
    publication_ids = array_literal(
        first_id_by_content[row.content] for row in activations
    )
    bucketed = with_bucket_index(
        requests,
        "unix_micros(received_at)",
        start_times,
        len(activations),
        "_activations",
        inclusive=True,
    )
    assigned = with_columns(
        bucketed,
        publication_id=f"IF(status = 'ok', get({publication_ids}, _activations - 1), NULL)",
    )

    required_publications = collect_bounded(
        assigned.select("publication_id").dropna().distinct(),
        len(activations),
        "bundles",
    )
    return assigned, history.load([row.publication_id for row in required_publications])
