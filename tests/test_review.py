"""Tests for narratives, reports, factor comparisons and the review queue against reference implementations."""

import io
import json
import re
import urllib.error
import urllib.request
from contextlib import redirect_stdout
from dataclasses import replace
from datetime import UTC, datetime
from html import escape
from http.client import IncompleteRead

import numpy as np
import pytest

from riskloom.config import ConfigError, ServingConfig
from riskloom.operators.frames import create_local_dataframe
from riskloom.operators.review import display_value_expr
from riskloom.plans import review
from riskloom.plans.review_sql import GOVERNED_FACTORS, PREPARE_REVIEW_CONTEXT
from riskloom.sources.chat_service import ChatService
from riskloom.sources.warehouse import Warehouse
from riskloom.streaming.serving import review_queue_stream
from tests import by_hand
from tests.support import (
    append_rows,
    assert_matches_sql,
    assert_same_rows,
    symlink_tables,
    to_rows,
    run_sql,
    read_rows,
)

UP, DOWN = "increases_risk", "reduces_risk"
FACTOR_LIST_DIRECTIONS = {
    "factors_increasing_score": UP,
    "factors_reducing_score": DOWN,
}
NARRATIVE_FACTOR = {
    "feature": "age",
    "direction": UP,
    "explanation": "<b>1 & 2</b>",
    "contextual_conclusion": "100% so",
}
# Synthetic narrative that also serves as the template for the expected schema.
NARRATIVE = {
    "report_schema_version": "1",
    "report_title": 'A "title"\n',
    "human_decision_notice": "People decide.",
    "case_summary": {"summary": "é"},
    "policy_context": {"explanation": "x"},
    "limitations": ["a", "b", "c"],
    "factors_increasing_score": [NARRATIVE_FACTOR],
    "factors_reducing_score": [
        {**NARRATIVE_FACTOR, "feature": "amt_credit", "direction": DOWN}
    ],
}


def make_factor(feature, direction=UP, value="40", shap=0.1):
    return {
        "feature": feature,
        "feature_value": value,
        "shap_value": shap,
        "direction": direction,
    }


def make_edge_case_reviews():
    """Build synthetic review cases, most with a single deliberate defect."""
    factors = [
        make_factor("code_gender", value="F"),
        make_factor("amt_credit", DOWN, "1e99"),
        make_factor("age"),
    ]
    narrative_overrides = [
        {},
        {"surplus": 1},
        {"report_title": 7},
        {"report_title": " \t"},
        {"case_summary": {"summary": "x", "more": "y"}},
        {"policy_context": None},
        {"limitations": []},
        {"limitations": ["a", "b", None]},
        {"limitations": ["a", "b", 3]},
        {"factors_reducing_score": []},
        {"factors_increasing_score": [NARRATIVE_FACTOR, NARRATIVE_FACTOR]},
        {"factors_increasing_score": [NARRATIVE_FACTOR, None]},
        {"factors_increasing_score": [NARRATIVE_FACTOR, {"feature": "age"}]},
        {"factors_increasing_score": [{**NARRATIVE_FACTOR, "more": None}]},
        {
            "factors_increasing_score": [
                NARRATIVE_FACTOR,
                {**NARRATIVE_FACTOR, "feature": "code_gender"},
            ]
        },
        {"factors_increasing_score": [{**NARRATIVE_FACTOR, "direction": DOWN}]},
        {
            "factors_increasing_score": [],
            "factors_reducing_score": [
                NARRATIVE_FACTOR,
                *NARRATIVE["factors_reducing_score"],
            ],
        },
    ]
    valid_json = json.dumps(NARRATIVE)
    overrides = [
        {"narrative": json.dumps(NARRATIVE | override)}
        for override in narrative_overrides
    ]
    overrides += [
        {"narrative": text}
        for text in (
            None,
            "",
            valid_json[:-1],
            valid_json + "}",
            f"[{valid_json}]",
            valid_json.title(),
        )
    ]
    overrides += [
        {
            "top_factors": [],
            "narrative": json.dumps(
                NARRATIVE | dict.fromkeys(FACTOR_LIST_DIRECTIONS, [])
            ),
        }
    ]
    overrides += [{"policy_version": " \n", "prompt_version": None}]
    overrides += [
        {"top_factors": top_factors}
        for top_factors in (
            None,
            [None],
            [make_factor("")],
            [make_factor("age", shap=None)],
            [make_factor("age", value="x"), make_factor("age", value=None)],
            [make_factor("Age")],
            [make_factor("marital_code")],
            [make_factor("postcode_band")],
            [make_factor("age", "sideways", "-5"), factors[1]],
            [
                make_factor("has_car", value="0"),
                make_factor("code_gender", value=None),
                make_factor("name_income_type", shap=99.0),
            ],
        )
    ]
    defaults = {
        "queued_at": datetime(2025, 1, 1, tzinfo=UTC),
        "route": "database",
        "customer_id": 424242,
        "risk_score": 0.55,
    }
    defaults |= {
        "model_version": "1",
        "policy_version": "1",
        "prompt_version": "1",
        "top_factors": factors,
        "narrative": valid_json,
    }
    return [
        {**defaults, **override, "case_id": -i} for i, override in enumerate(overrides)
    ]


@pytest.fixture(scope="module")
def cases(data_dir):
    return {
        row["case_id"]: row
        for row in read_rows(data_dir, "review_cases") + make_edge_case_reviews()
    }


@pytest.fixture(scope="module")
def folder(data_dir, cases, tmp_path_factory):
    review_dir = tmp_path_factory.mktemp("review")
    append_rows(review_dir, "review_cases", [*cases.values()] * 2)
    for table_name in ("feature_catalog", "model_bundles"):
        append_rows(review_dir, table_name, read_rows(data_dir, table_name))
    return str(review_dir)


@pytest.fixture(scope="module")
def contexts(folder):
    return {
        row["case_id"]: row
        for row in run_sql(PREPARE_REVIEW_CONTEXT, folder).to_pylist()
    }


@pytest.fixture(scope="module")
def allowed(folder, cases):
    rows = run_sql(
        f"FROM ({GOVERNED_FACTORS}) WHERE allowed ORDER BY report_rank", folder
    ).to_pylist()
    return {
        case_id: [row for row in rows if row["case_id"] == case_id] for case_id in cases
    }


def matches_schema(value, template):
    if isinstance(template, dict):
        same_keys = isinstance(value, dict) and value.keys() == template.keys()
        return same_keys and all(
            matches_schema(value[key], template[key]) for key in template
        )
    if isinstance(template, list):
        return isinstance(value, list) and all(
            matches_schema(item, template[0]) for item in value
        )
    return isinstance(value, str) and bool(value.strip())


def expected_verdict(narrative, is_ready, factors):
    draft = by_hand.parse_strict_json(narrative)
    directions = {row["feature"]: row["direction"] for row in factors}
    if not is_ready or narrative is None or not matches_schema(draft, NARRATIVE):
        return (
            "not_ready"
            if not is_ready
            else "no_narrative" if narrative is None else "malformed"
        )
    items = [
        (item["feature"], item["direction"], list_direction)
        for name, list_direction in FACTOR_LIST_DIRECTIONS.items()
        for item in draft[name]
    ]
    feature_names = {name for name, _, _ in items}
    violations = {
        "unknown_feature": feature_names - directions.keys(),
        "changed_direction": any(
            not directions.get(name) == direction == list_direction
            for name, direction, list_direction in items
        ),
        "repeated_feature": len(feature_names) < len(items),
        "omitted_feature": directions.keys() - feature_names,
        "few_limitations": len(draft["limitations"]) < 3,
    }
    return next(
        (verdict for verdict, is_violated in violations.items() if is_violated), "ok"
    )


@pytest.fixture(scope="module")
def verdicts(cases, contexts, allowed):
    return {
        case_id: expected_verdict(
            row["narrative"], contexts[case_id]["ready"], allowed[case_id]
        )
        for case_id, row in cases.items()
    }


def test_governance_rules_apply_to_edge_cases(spark, folder, tmp_path):
    assert_matches_sql(
        review.prepare_review_context(spark, folder, str(tmp_path)),
        PREPARE_REVIEW_CONTEXT,
        folder,
    )
    assert_matches_sql(review.governed_factors(spark, folder), GOVERNED_FACTORS, folder)
    warehouse = Warehouse(spark, tmp_path)
    assert "code_gender" not in str(to_rows(warehouse.read("review_contexts")))
    assert "code_gender" in str(to_rows(warehouse.read("review_exclusions")))


def test_empty_feature_catalog_blocks_every_case(spark, tmp_path):
    append_rows(tmp_path, "review_cases", make_edge_case_reviews())
    append_rows(tmp_path, "feature_catalog", [])
    assert_matches_sql(
        review.prepare_review_context(spark, str(tmp_path)),
        PREPARE_REVIEW_CONTEXT,
        tmp_path,
    )


def test_narrative_validation_returns_first_matching_verdict(spark, folder, verdicts):
    assert len(set(verdicts.values())) == 9
    expected = [
        {"case_id": case_id, "verdict": verdict}
        for case_id, verdict in verdicts.items()
    ]
    assert_same_rows(review.validate_narratives(spark, folder), expected)


def test_report_assembly_uses_case_evidence_and_is_idempotent(
    spark, folder, cases, allowed, verdicts, tmp_path
):
    expected = []
    for case_id in (
        case_id for case_id, verdict in verdicts.items() if verdict == "ok"
    ):
        draft = json.loads(cases[case_id]["narrative"])
        for (name, direction), section in zip(
            FACTOR_LIST_DIRECTIONS.items(), ("increasing", "reducing"), strict=True
        ):
            for position, row in enumerate(
                (row for row in allowed[case_id] if row["direction"] == direction), 1
            ):
                (item,) = (
                    item for item in draft[name] if item["feature"] == row["feature"]
                )
                evidence_columns = (
                    "case_id",
                    "report_rank",
                    "original_rank",
                    "feature",
                    "label",
                    "feature_value",
                    "shap_value",
                )
                expected.append(
                    {key: row[key] for key in evidence_columns}
                    | {
                        key: item[key]
                        for key in ("explanation", "contextual_conclusion")
                    }
                    | {
                        "section": section,
                        "section_position": position,
                        "report_title": draft["report_title"],
                    }
                )
    assert_same_rows(
        review.assemble_review_reports(spark, folder, str(tmp_path)), expected
    )

    warehouse = Warehouse(spark, tmp_path)
    reports = to_rows(warehouse.read(review.REPORTS))
    assert len(reports) + warehouse.read("review_refusals").dropna().count() == len(
        cases
    )
    review.assemble_review_reports(spark, folder, str(tmp_path))
    assert_same_rows(warehouse.read(review.REPORTS), reports)


def test_queue_processes_each_case_exactly_once_across_restarts(
    spark, data_dir, cases, contexts, allowed, verdicts, tmp_path
):
    append_rows(tmp_path, "feature_catalog", read_rows(data_dir, "feature_catalog"))
    for batch in ([*cases.values()][::3], cases.values()):
        append_rows(tmp_path, "review_cases", batch)
        result_df = review_queue_stream(spark, str(tmp_path), str(tmp_path / "out"))
    expected = [
        (
            {
                "case_id": case_id,
                "destination": "failed",
                "reason": contexts[case_id]["error"] or verdict,
            }
            | {"increasing_factors": None, "reducing_factors": None}
            if verdict != "ok"
            else {"case_id": case_id, "destination": "reports", "reason": None}
            | {
                "increasing_factors": sum(
                    row["direction"] == UP for row in allowed[case_id]
                )
            }
            | {
                "reducing_factors": sum(
                    row["direction"] == DOWN for row in allowed[case_id]
                )
            }
        )
        for case_id, verdict in verdicts.items()
    ]
    assert_same_rows(result_df, expected)


def test_rendered_reports_include_all_allowed_factors_and_escape_html(
    spark, folder, allowed, verdicts
):
    pages = {
        row["case_id"]: row["document"]
        for row in to_rows(review.render_review_reports(spark, folder))
    }
    assert pages.keys() == {
        case_id for case_id, verdict in verdicts.items() if verdict == "ok"
    }
    assert all(
        escape(row["label"], quote=False) in page
        for case_id, page in pages.items()
        for row in allowed[case_id]
    )
    assert escape(NARRATIVE_FACTOR["explanation"]) in pages[0] and "100% so" in pages[0]
    assert not any("<b>" in page or "Gender" in page for page in pages.values())


def test_template_drafts_are_valid_when_factor_directions_are_valid(
    spark, folder, contexts, allowed
):
    drafts = to_rows(review.draft_review_narratives(spark, folder))
    assert {row["case_id"] for row in drafts} == {
        case_id for case_id, row in contexts.items() if row["ready"]
    }
    for row in drafts:
        factors = allowed[row["case_id"]]
        has_valid_directions = all(
            factor["direction"] in (UP, DOWN) for factor in factors
        )
        assert (
            row["verdict"]
            == expected_verdict(row["narrative"], True, factors)
            == ("ok" if has_valid_directions else "omitted_feature")
        )


def test_accepted_drafts_add_missing_reports_and_preserve_existing_ones(
    spark, folder, tmp_path
):
    out_dir = str(tmp_path)
    warehouse = Warehouse(spark, tmp_path)
    review.assemble_review_reports(spark, folder, out_dir)
    existing_reports = set(
        warehouse.read(review.REPORTS).select("case_id", "report_title").collect()
    )
    accepted = (
        review.draft_review_narratives(spark, folder, out_dir)
        .filter("verdict = 'ok'")
        .select("case_id")
        .collect()
    )
    review.assemble_review_reports(spark, folder, out_dir)
    assert existing_reports < set(
        warehouse.read(review.REPORTS).select("case_id", "report_title").collect()
    )
    assert sorted(
        review.render_review_reports(spark, folder, out_dir).select("case_id").collect()
    ) == sorted(accepted)


def test_values_are_rendered_in_their_display_format(spark):
    expected = {
        ("1234567.891", "money", "crowns"): "1,234,567.89 crowns",
        ("2.5E-1", "ratio", "share"): "25.0%",
        ("0.0", "flag", None): "no",
        ("-412.0", "days", "days"): "-412 days",
        ("007", "label", None): "007",
        ("0.12345", None, None): "0.123",
        ("many", "count", "number"): "many",
        (None, "years", "years"): "not stated",
    }
    df = create_local_dataframe(
        spark, expected, "feature_value string, display_format string, unit string"
    ).alias("f")
    assert {
        row[:3]: row[3] for row in df.selectExpr("*", display_value_expr("f")).collect()
    } == expected


def test_drafting_sends_only_governed_context_and_retries_only_failed_cases(
    spark, folder, tmp_path
):
    valid_json = json.dumps(NARRATIVE)

    def fake_chat_service(prompt, schema):
        assert (
            "code_gender" not in prompt
            and '"customer_id":null' in prompt
            and not re.search(r"\b424242\b", prompt)
        )
        assert (
            '"manual_review_max_score":0.6' in prompt
            and not schema["additionalProperties"]
        )
        if "sideways" in prompt:
            raise IncompleteRead(b"{")
        if "1e99" not in prompt:
            raise TimeoutError("no answer")
        return valid_json

    first_run = to_rows(
        review.draft_review_narratives(spark, folder, str(tmp_path), fake_chat_service)
    )
    accepted_ids = {row["case_id"] for row in first_run if row["verdict"] == "ok"}
    assert 0 in accepted_ids and "TimeoutError: no answer" in {
        row["drafting_error"] for row in first_run
    }
    assert (
        sum("IncompleteRead" in (row["drafting_error"] or "") for row in first_run) == 1
    )

    second_run = to_rows(review.draft_review_narratives(spark, folder, str(tmp_path)))
    assert {
        row["case_id"] for row in second_run if row["drafted_by"] == "service"
    } == accepted_ids
    fresh_run_df = review.draft_review_narratives(spark, folder).select(
        "case_id", "verdict"
    )
    assert sorted((row["case_id"], row["verdict"]) for row in second_run) == sorted(
        fresh_run_df.collect()
    )


def test_chat_service_retries_only_transient_errors(monkeypatch):
    # The URL, API key and responses are fake, and no connection is opened.
    responses = [
        503,
        None,
        429,
        {"choices": [{"message": {"content": "{}"}}]},
        401,
        {"choices": []},
    ]

    def fake_urlopen(request, timeout):
        assert request.get_header("Authorization") == "Bearer made-up"
        assert json.loads(request.data)["response_format"]["json_schema"]["schema"] == {
            "type": "object"
        }
        response = responses.pop(0)
        if response is None:
            raise IncompleteRead(b"{")
        if isinstance(response, int):
            raise urllib.error.HTTPError(request.full_url, response, "", None, None)
        return io.BytesIO(json.dumps(response).encode())

    monkeypatch.setenv("DRAFTING_KEY", "made-up")
    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    service = ChatService(
        "https://drafting.invalid/chat", "any", "DRAFTING_KEY", first_pause_seconds=0
    )
    assert service("prompt", {"type": "object"}) == "{}"
    with pytest.raises(urllib.error.HTTPError, match="401"):
        service("prompt", {"type": "object"})
    with pytest.raises(ValueError, match="without a message"):
        service("prompt", {"type": "object"})


@pytest.fixture(scope="module")
def reference(folder):
    return by_hand.activations(read_rows(folder, "model_bundles"))[-1]["reference"]


def iter_factors(cases):
    for case_id, row in cases.items():
        for rank, factor in enumerate(row["top_factors"] or [], 1):
            factor = factor or make_factor(None, None, None, None)
            yield {
                "case_id": case_id,
                "original_rank": rank,
                "feature": factor["feature"],
            }, factor


def test_factor_comparison_matches_reference_population_stats(
    spark, folder, cases, reference, tmp_path
):
    result_df = review.factor_comparison(spark, folder, str(tmp_path))
    expected = []
    for key, factor in iter_factors(cases):
        row = dict.fromkeys(result_df.columns) | key | {"feature_kind": "unreferenced"}
        if stats := reference["numeric_features"].get(factor["feature"]):
            row |= {
                "feature_kind": "numeric",
                "population_mean": stats["mean"],
                "population_median": stats["median"],
            }
            row |= {
                name: stats[name] for name in ("target_0_median", "target_1_median")
            }
            percentiles, value = list(stats["percentiles"].values()), by_hand.to_float(
                factor["feature_value"]
            )
            if value is not None:
                ranks = [rank for rank in range(101) if percentiles[rank] == value] or [
                    np.interp(value, percentiles, range(101))
                ]
                row |= {"percentile_low": ranks[0], "percentile_high": ranks[-1]}
        elif stats := reference["categorical_features"].get(factor["feature"]):
            row |= {
                "feature_kind": "categorical",
                "population_default_rate": reference["target_rate"],
            }
            for name, fallback in (
                ("count", 0),
                ("frequency", 0),
                ("default_rate", None),
            ):
                row[f"category_{name}"] = stats[name].get(
                    factor["feature_value"], fallback
                )
        expected.append(row)
    assert_same_rows(result_df, expected)
    error_count = sum(row["feature_kind"] == "unreferenced" for row in expected)
    assert Warehouse(spark, tmp_path).read("factor_errors").count() == error_count > 0


def test_contribution_bands_match_global_shap_percentiles(
    spark, folder, cases, reference
):
    importance = {
        item["feature"]: item for item in reference["global_shap"]["feature_importance"]
    }
    bounds = [0, 50, 75, 90, 95, 99, 100]
    expected = []
    for key, factor in iter_factors(cases):
        stats, abs_shap = importance.get(factor["feature"], {}), (
            None if factor["shap_value"] is None else abs(factor["shap_value"])
        )
        row = key | {
            "local_abs": abs_shap,
            "global_mean_abs": stats.get("mean_abs_shap"),
            "band_low": None,
            "band_high": None,
        }
        if stats and abs_shap is not None:
            upper_bound = next(
                (
                    bound
                    for bound in bounds[1:-1]
                    if stats[f"p{bound}_abs_shap"] >= abs_shap
                ),
                100,
            )
            row |= {
                "band_low": bounds[bounds.index(upper_bound) - 1],
                "band_high": upper_bound,
            }
        expected.append(row)
    assert_same_rows(review.contribution_bands(spark, folder), expected)


def test_requests_include_allowed_evidence_score_thresholds_and_strict_schema(
    spark, folder, cases, contexts, allowed, reference, tmp_path
):
    requests = to_rows(review.compose_drafting_requests(spark, folder, str(tmp_path)))
    ready_ids = {case_id for case_id, row in contexts.items() if row["ready"]}
    ids_with_prompt = {
        case_id
        for case_id in ready_ids
        if cases[case_id]["prompt_version"] in ("brief-4", "brief-5")
    }
    assert sorted(row["case_id"] for row in requests) == sorted(ids_with_prompt)
    missing_prompt_df = Warehouse(spark, tmp_path).read("cases_without_prompt")
    assert {
        row.case_id for row in missing_prompt_df.collect()
    } == ready_ids - ids_with_prompt

    bands_df = review.contribution_bands(spark, folder)
    comparison_df = review.factor_comparison(spark, folder).join(
        bands_df, ["case_id", "original_rank", "feature"]
    )
    comparisons = {
        (row.pop("case_id"), row.pop("original_rank")): row
        for row in to_rows(comparison_df)
    }
    catalog = {row["feature"]: row for row in read_rows(folder, "feature_catalog")}
    for request in requests:
        case_id, context = request["case_id"], json.loads(request["context"])
        assert (
            request["message"].count(request["context"]) == 1
            and "code_gender" not in request["message"]
        )
        assert request["features"] == [row["feature"] for row in allowed[case_id]]
        case_fields = {
            name: cases[case_id][name]
            for name in ("route", "customer_id", "risk_score", "policy_version")
        }
        assert (
            context.items()
            >= (
                case_fields | {"approve_max_score": 0.5, "manual_review_max_score": 0.6}
            ).items()
        )
        for actual, factor in zip(context["factors"], allowed[case_id], strict=True):
            entry, stats = catalog[factor["feature"]], reference[
                "numeric_features"
            ].get(factor["feature"], {})
            expected = comparisons[case_id, factor["original_rank"]] | {
                name: stats.get(name) for name in ("p25", "p75")
            }
            expected |= {
                name: factor[name]
                for name in ("feature_value", "shap_value", "direction")
            }
            expected |= {
                name: entry[name]
                for name in ("label", "description", "unit", "value_semantics")
            }
            expected["rate_overall"] = (
                stats.get("mean") if entry["feature_type"] == "binary" else None
            )
            assert actual.items() >= expected.items()

    def is_strict_schema_for(schema, template):
        if isinstance(template, dict):
            same_keys = (
                set(schema["required"])
                == schema["properties"].keys()
                == template.keys()
            )
            property_checks = (
                is_strict_schema_for(schema["properties"][key], template[key])
                for key in template
            )
            return (
                same_keys
                and not schema["additionalProperties"]
                and all(property_checks)
            )
        return (
            is_strict_schema_for(schema["items"], template[0])
            if isinstance(template, list)
            else schema["type"] == "string"
        )

    assert is_strict_schema_for(json.loads(requests[0]["response_schema"]), NARRATIVE)


@pytest.mark.parametrize(
    "prompt", [" ", "no place", " {context}", "twice {context} {context}"]
)
def test_prompt_requires_text_and_exactly_one_context_placeholder(prompt):
    with pytest.raises(ConfigError, match="exactly one"):
        replace(ServingConfig.load().drafting, prompts={"brief-5": (prompt,)})


def test_raw_replies_are_parsed_and_validated(spark, data_dir, contexts, allowed):
    expected = {}
    for reply in read_rows(data_dir, "drafting_replies"):
        if contexts.get(reply["case_id"], {}).get("ready"):
            match reply["http_status"], by_hand.parse_strict_json(reply["body"]):
                case 200, {"choices": [{"message": {"content": str(narrative)}}, *_]}:
                    expected[reply["case_id"]] = (
                        expected_verdict(narrative, True, allowed[reply["case_id"]]),
                        False,
                    )
                case _:
                    expected[reply["case_id"]] = ("no_narrative", True)
    drafts = to_rows(review.accept_drafting_replies(spark, data_dir))
    actual = [
        (row["case_id"], (row["verdict"], bool(row["drafting_error"])))
        for row in drafts
    ]
    assert sorted(actual) == sorted(expected.items())
    assert len(set(expected.values())) > 3


@pytest.mark.parametrize(
    "job",
    ["accept_drafting_replies", "assemble_review_reports", "compose_drafting_requests"],
)
def test_cases_and_drafts_are_not_broadcast_even_when_small(
    spark, tiny_dir, tmp_path, monkeypatch, job
):
    data_dir = tmp_path / "data"
    out_dir = str(tmp_path / "out")
    versions = dict.fromkeys(("model_version", "policy_version", "prompt_version"), "1")
    directions = {"age": UP, "amt_credit": DOWN}
    factors = [
        {"feature": name, "shap_value": 1.0, "direction": direction}
        for name, direction in directions.items()
    ]
    # Fake chat service response.
    body = json.dumps({"choices": [{"message": {"content": json.dumps(NARRATIVE)}}]})
    catalog_entry = {"allowed_in_report": True, "catalog_version": "1"}
    append_rows(
        data_dir,
        "feature_catalog",
        [{"feature": name, **catalog_entry} for name in directions],
    )
    append_rows(
        data_dir,
        "review_cases",
        [
            {"case_id": case_id, "top_factors": factors, **versions}
            for case_id in range(4)
        ],
    )
    append_rows(
        data_dir,
        "drafting_replies",
        [
            {"case_id": case_id, "http_status": 200, "body": body}
            for case_id in (1, 1, 9)
        ],
    )
    symlink_tables(data_dir, tiny_dir, "model_bundles")
    accepted_df = review.accept_drafting_replies(spark, str(data_dir), out_dir)
    assert [(row.case_id, row.verdict) for row in accepted_df.collect()] == [(1, "ok")]

    query_plans = io.StringIO()
    original_materialize = review.materialize

    def explain_and_materialize(df):
        with redirect_stdout(query_plans):
            df.explain()
        return original_materialize(df)

    monkeypatch.setattr(review, "materialize", explain_and_materialize)
    getattr(review, job)(spark, str(data_dir), out_dir)
    assert set(re.findall(r"(\w+Join) \[case_id", query_plans.getvalue())) == {
        "SortMergeJoin"
    }
