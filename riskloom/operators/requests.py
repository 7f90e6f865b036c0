"""Scoring requests: a stored client's ID, precomputed features, or the raw application of a new customer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions import json
from riskloom.functions.numbers import utc_date
from riskloom.functions.sql import (
    array,
    array_literal,
    first_matching_label,
    is_in,
    literal,
    struct,
)
from riskloom.functions.text import INTEGER_PATTERN, decimal_number
from riskloom.models.trees import TreeModel
from riskloom.operators.frames import (
    aggregate,
    with_columns,
    with_columns_evaluated_once,
)
from riskloom.operators.lookups import salted_join
from riskloom.schemas import APPLICANT_FIELDS, CATEGORICAL_FEATURES, CLIENT_ID, FEATURES

STORED_CLIENT = "database"
PROVIDED_FEATURES = "provided_features"
NEW_CUSTOMER = "new_customer_transformed_application"

# Cleaning does not impute these fields, so a new application must provide them.
REQUIRED_FIELDS = (
    "amt_credit",
    "region_rating_client_w_city",
    "days_id_publish",
    "days_registration",
    "days_birth",
)


def _parse_number_expr(member: str) -> str:
    """Return SQL that parses a JSON number or a JSON string containing a decimal number."""
    return decimal_number(json.untag_member(member))


def _parse_integer_expr(member: str) -> str:
    """Return SQL that parses a whole number as a BIGINT. Plain digits are cast directly to avoid precision loss."""
    text = json.untag_member(member)
    number = _parse_number_expr(member)
    return f"""CASE WHEN {text} RLIKE {INTEGER_PATTERN} THEN try_cast({text} AS BIGINT)
        WHEN {number} % 1 = 0 THEN try_cast({number} AS BIGINT) END"""


def _parse_numeric_feature_expr(member: str) -> str:
    return f"CASE {member} WHEN 'true' THEN 1D WHEN 'false' THEN 0D ELSE {_parse_number_expr(member)} END"


def _parse_application_expr(members: str) -> str:
    """Return SQL for an array of each applicant field's ``name``, ``left_open`` flag (a permitted null) and value."""
    rules = array(
        struct(
            name=literal(name),
            kind=literal(dtype),
            required=literal(name in REQUIRED_FIELDS),
        )
        for name, dtype in APPLICANT_FIELDS.items()
    )
    parsers = {
        "string": json.tagged_string,
        "double": _parse_number_expr,
        "bigint": _parse_integer_expr,
    }
    field_struct = struct(
        name="rule.name",
        left_open=f"member <=> {json.TAGGED_NULL} AND NOT rule.required",
        **{
            dtype: f"IF(rule.kind = '{dtype}', {parse('member')}, NULL)"
            for dtype, parse in parsers.items()
        },
    )
    return f"zip_with({members}, {rules}, (member, rule) -> {field_struct})"


def parse_payloads(requests: DataFrame) -> DataFrame:
    """Parse and validate all requests except stored-client lookups, adding ``status`` and ``bad_fields``.

    ``supplied`` holds the 42 provided features as they were sent, and ``applicant`` a new customer's typed fields.
    """
    is_provided = f"route = '{PROVIDED_FEATURES}'"
    is_new_customer = f"route = '{NEW_CUSTOMER}'"
    features_expr = json.extract_members(
        f"{json.extract_members(json.tag_strings_and_nulls('payload'), ['features'])}[0]",
        FEATURES,
    )
    application_expr = _parse_application_expr(
        json.extract_members(
            json.tag_strings_and_nulls("payload"), list(APPLICANT_FIELDS)
        )
    )
    is_invalid = "NOT field.left_open AND field.string IS NULL AND field.double IS NULL AND field.bigint IS NULL"
    missing_features = f"filter({array_literal(FEATURES)}, (name, at) -> supplied IS NOT NULL AND get(supplied, at) IS NULL)"
    parsed_df = with_columns_evaluated_once(
        requests.filter(f"route != '{STORED_CLIENT}'"),
        supplied=f"IF({is_provided}, {features_expr}, NULL)",
        _read=f"IF({is_new_customer}, {application_expr}, NULL)",
        bad_fields=f"sort_array(coalesce(filter(_read, field -> {is_invalid}).name, {missing_features}))",
    )
    error_conditions = {
        "unknown_route": f"NOT ({is_provided} OR {is_new_customer})",
        "malformed": "supplied IS NULL AND _read IS NULL",
        "invalid": "size(bad_fields) > 0",
    }
    return with_columns(
        parsed_df,
        status=first_matching_label(error_conditions, "ok"),
        applicant=struct(
            **{
                name: f"_read[{i}].{dtype}"
                for i, (name, dtype) in enumerate(APPLICANT_FIELDS.items())
            }
        ),
    ).drop("payload", "_read")


def lookup_clients(requests: DataFrame, clients: DataFrame) -> DataFrame:
    """Join stored-client requests to ``clients`` and add the lookup ``status``."""
    lookup_df = with_columns(
        clients.withColumnRenamed(CLIENT_ID, "customer_id"), _known="true"
    )
    client_requests_df = requests.filter(f"route = '{STORED_CLIENT}'").drop("payload")
    joined_df = salted_join(client_requests_df, lookup_df, ["customer_id"])
    empty_array = "CAST(array() AS array<string>)"
    return with_columns(
        joined_df, status="IF(_known, 'ok', 'not_found')", bad_fields=empty_array
    ).drop("_known")


def validate_requests(
    requests: DataFrame, clients: DataFrame, keep_cols: Sequence[str] = ("request_id",)
) -> DataFrame:
    """Return each request's ``status`` and the names of any invalid fields."""
    output_cols = [*keep_cols, "status", "bad_fields"]
    stored_df = lookup_clients(requests, clients.select(CLIENT_ID))
    return stored_df.select(*output_cols).unionByName(
        parse_payloads(requests).select(*output_cols)
    )


def compute_daily_request_health(requests: DataFrame, clients: DataFrame) -> DataFrame:
    """Count requests, retries and rejections by reason for each UTC day and route."""
    validated_df = validate_requests(
        requests, clients, ["received_at", "route", "retries"]
    )
    return aggregate(
        with_columns(validated_df, day=f"string({utc_date('received_at')})"),
        ["day", "route"],
        requests="count(*)",
        retries="sum(retries)",
        **{
            status: f"count_if(status = '{status}')"
            for status in ("unknown_route", "malformed", "invalid", "not_found")
        },
        refused_share="count_if(status != 'ok') / count(*)",
    )


def route_requests(requests: DataFrame, base_table: DataFrame) -> DataFrame:
    """Validate requests and add their bundle-independent inputs: ``features`` or ``applicant``."""
    parsed_df = with_columns_evaluated_once(
        parse_payloads(requests),
        _numbers=f"transform(supplied, sent -> {_parse_numeric_feature_expr('sent')})",
    )
    provided_exprs = {
        name: (
            json.tagged_string(f"supplied[{i}]")
            if name in CATEGORICAL_FEATURES
            else f"_numbers[{i}]"
        )
        for i, name in enumerate(FEATURES)
    }
    stored_exprs = {
        name: name if name in CATEGORICAL_FEATURES else f"double({name})"
        for name in FEATURES
    }
    payload_df = with_columns(parsed_df, features=struct(**provided_exprs)).drop(
        "supplied", "_numbers"
    )
    stored_df = lookup_clients(
        requests,
        base_table.selectExpr(CLIENT_ID, f"{struct(**stored_exprs)} AS features"),
    )
    return payload_df.unionByName(stored_df, allowMissingColumns=True)


def extract_new_applicants(requests: DataFrame) -> DataFrame:
    """Return the typed applicant fields of valid new-customer requests."""
    parsed_df = parse_payloads(requests.filter(f"route = '{NEW_CUSTOMER}'"))
    return parsed_df.filter("status = 'ok'").select("request_id", "applicant.*")


def provided_features(requests: DataFrame, model: TreeModel) -> DataFrame:
    """Return valid requests' features in the model's order and types. Unusable values become null, not imputed."""
    valid_df = parse_payloads(requests.filter(f"route = '{PROVIDED_FEATURES}'")).filter(
        "status = 'ok'"
    )
    exploded_df = with_columns(
        valid_df.selectExpr(
            "request_id",
            "supplied",
            f"posexplode({array_literal(model.features)}) AS (place, feature)",
        ),
        member=f"get(supplied, int(array_position({array_literal(FEATURES)}, feature)) - 1)",
        text=json.tagged_string("member"),
    )
    category_conditions = [
        f"feature = {literal(name)} AND {is_in('text', values)}"
        for name, values in model.categories.items()
    ]
    return exploded_df.selectExpr(
        "request_id",
        "feature",
        "place + 1 AS position",
        f"IF({is_in('feature', model.categories)}, NULL, {_parse_numeric_feature_expr('member')}) AS number_value",
        f"IF({' OR '.join(category_conditions) or 'false'}, text, NULL) AS category_value",
    )


def get_requested_client_features(
    requests: DataFrame, base_table: DataFrame
) -> DataFrame:
    """Return each requested client's features, without the label. Requests are counted before the join."""
    client_requests_df = requests.filter(
        f"route = '{STORED_CLIENT}' AND customer_id IS NOT NULL"
    )
    clients = base_table.selectExpr(
        f"{CLIENT_ID} AS customer_id", "true AS known", *FEATURES
    )
    return (
        aggregate(client_requests_df, ["customer_id"], requests="count(*)")
        .join(clients, "customer_id", "left")
        .selectExpr("customer_id", "requests", "known IS NOT NULL AS found", *FEATURES)
    )
