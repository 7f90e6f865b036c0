"""Test bundles, requests, scores, decisions and explanations against a reference implementation."""

import hashlib
import json
import logging
from dataclasses import replace
from datetime import UTC, datetime
from html import escape
from pathlib import Path

import numpy as np
import pytest

from riskloom.config import DataConfig, ServingConfig
from riskloom.models.trees import TreeModel
from riskloom.operators import contract
from riskloom.plans import serving
from riskloom.schemas import APPLICANT_FIELDS, CATEGORICAL_FEATURES, FEATURES
from riskloom.streaming.serving import manual_review_stream, score_decide_stream
from tests import by_hand
from tests.support import append_rows, assert_same_rows, same, read_rows

APPLICATION = {
    name: "Y" if kind == "string" else -3 for name, kind in APPLICANT_FIELDS.items()
}
PROVIDED_FEATURES = {**dict.fromkeys(FEATURES, 0.4), "code_gender": "F"}


def make_edge_case_requests():
    """Build synthetic edge-case requests for the scoring routes, many of them deliberately malformed."""
    application_json = json.dumps(APPLICATION)
    features_json = json.dumps({"features": PROVIDED_FEATURES})
    overrides = [
        {
            "days_birth": "-1.2e4",
            "amt_credit": "+.5",
            "days_employed": None,
            "cnt_children": 3.0,
        },
        {
            "days_employed": 0,
            "amt_income_total": 0,
            "code_gender": " XNA",
            "occupation_type": '~"\\\n😀',
        },
        {
            "days_birth": None,
            "cnt_children": 2.5,
            "amt_annuity": " 1",
            "code_gender": 2,
            "ext_source_1": True,
        },
        {
            "amt_credit": [1],
            "flag_own_car": {"a": "Y"},
            "own_car_age": "NaN",
            "days_id_publish": "1\n",
        },
        {"remark": "x\\" * 20_000},
    ]
    application_payloads = [
        json.dumps(APPLICATION | override) for override in overrides
    ]
    application_payloads += [
        None,
        "",
        "null",
        '"text"',
        "{}",
        f"[{application_json}]",
        application_json[:-1],
        application_json + "x",
        application_json + "]",
        application_json + application_json,
    ]
    application_payloads += [
        application_json.replace('"', "'"),
        application_json.replace("-3", "NaN", 1),
        application_json.replace("amt_credit", "AMT_CREDIT"),
    ]
    application_payloads += [
        f" \n{application_json}\t",
        application_json.replace("amt_credit", "\\u0061mt_credit"),
        application_json[:-1] + ', "x": {"a": 1, "a": 2}}',
    ]
    application_payloads += [
        application_json[:-1] + ', "amt_credit": "no"}',
        '{"amt_credit": "no", ' + application_json[1:],
    ]
    feature_payloads = [
        json.dumps(
            {
                "features": PROVIDED_FEATURES
                | {
                    "age": True,
                    "has_car": False,
                    "amt_credit": "true",
                    "code_gender": "f",
                }
            }
        ),
        json.dumps(
            {
                "features": PROVIDED_FEATURES
                | {
                    "age": "4e1",
                    "ext_source_2": None,
                    "code_gender": ["F"],
                    "surplus": 1,
                }
            }
        ),
        json.dumps({"features": json.dumps(PROVIDED_FEATURES)}),
        features_json.replace('"age"', '"Age"'),
        features_json[:-2] + ', "age": {"a": 1, "a": 2}}}',
        '{"features": 3, ' + features_json[1:],
        features_json[:-1] + ', "features": 3}',
        '{"features": {}}',
        application_json,
    ]
    routed_payloads = [
        (by_hand.NEW_CUSTOMER_ROUTE, payload) for payload in application_payloads
    ] + [("provided_features", payload) for payload in feature_payloads]
    routed_payloads += [("database", application_json), ("", application_json)]
    received_at = datetime(2024, 8, 14, 9, tzinfo=UTC)
    return [
        {
            "request_id": -index,
            "received_at": received_at,
            "route": route,
            "customer_id": None,
            "payload": payload,
        }
        for index, (route, payload) in enumerate(routed_payloads)
    ]


def symlink_sources(dest_dir, data_dir):
    for name in DataConfig.load().sources.names():
        (dest_dir / f"{name}.parquet").symlink_to(Path(data_dir) / f"{name}.parquet")


@pytest.fixture(scope="module")
def requests(tiny_dir):
    return {
        row["request_id"]: row
        for row in read_rows(tiny_dir, "scoring_requests") + make_edge_case_requests()
    }


@pytest.fixture(scope="module")
def publications(tiny_dir):
    return read_rows(tiny_dir, "model_bundles")


@pytest.fixture(scope="module")
def bundle(publications):
    return by_hand.activations(publications)[-1]


@pytest.fixture(scope="module")
def accepting(bundle):
    """Return a serving config that accepts the legacy rule digests the stored bundles were built with."""
    digests = tuple(bundle["contract"][key] for key in contract.DIGEST_KEYS.values())
    return replace(ServingConfig.load(), accepted_rule_digests=digests)


@pytest.fixture(scope="module")
def folder(tiny_dir, requests, publications, tmp_path_factory):
    serving_dir = tmp_path_factory.mktemp("serving")
    symlink_sources(serving_dir, tiny_dir)
    append_rows(serving_dir, "model_bundles", publications)
    append_rows(serving_dir, "feature_catalog", read_rows(tiny_dir, "feature_catalog"))
    append_rows(serving_dir, "scoring_requests", [*requests.values()] * 2)
    return str(serving_dir)


def filter_valid_requests(requests, route):
    return [
        row
        for row in requests.values()
        if row["route"] == route and by_hand.get_request_status(row, ())[0] == "ok"
    ]


def test_bundles_are_validated_and_replayed(
    spark, publications, bundle, tmp_path, caplog
):
    def make_faulty_publication(name, override):
        """Build a synthetic publication with a deliberately faulty document and a valid checksum."""
        document_json = (
            json.dumps(bundle[name] | override)
            if isinstance(override, dict)
            else override
        )
        return {
            **bundle,
            f"{name}_json": document_json,
            f"{name}_sha256": hashlib.sha256(document_json.encode()).hexdigest(),
        }

    faulty_publications = [
        make_faulty_publication("contract", {"stats": [1], "valid_orgs": "[]"}),
        make_faulty_publication(
            "contract",
            {
                "stats": bundle["contract"]["stats"] | {"more": True},
                "valid_incs": ["a", None],
            },
        ),
        make_faulty_publication(
            "contract",
            {
                "stats": bundle["contract"]["stats"] | {"median_fam": None},
                "valid_incs": [1],
            },
        ),
        make_faulty_publication("contract", {contract.DIGEST_KEYS["cleaning"]: 7}),
        make_faulty_publication("contract", {"valid_orgs": [], "surplus": None}),
        make_faulty_publication("contract", bundle["contract_json"] + " trailing"),
        make_faulty_publication(
            "reference",
            '{"target_rate": "?", "x": {"a": 1, "a": 2}, '
            + bundle["reference_json"].lstrip()[1:],
        ),
        make_faulty_publication(
            "contract", bundle["contract_json"].rstrip()[:-1] + ', "valid_orgs": 1}'
        ),
        make_faulty_publication("model", f"[{bundle['model_json']}]"),
        make_faulty_publication(
            "model", {"trained_at_utc": None, "features": ["unheard_of"]}
        ),
        make_faulty_publication(
            "reference",
            {
                "categorical_features": bundle["reference"]["categorical_features"]
                | {"age": {}}
            },
        ),
        {
            **bundle,
            "model_json": None,
            "contract_sha256": bundle["contract_sha256"].upper(),
        },
    ]
    rows = publications + [
        {**row, "publication_id": 100 + index, "bundle_id": f"made-up-{index % 6}"}
        for index, row in enumerate(faulty_publications)
    ]
    rows.append(
        {
            **faulty_publications[0],
            "publication_id": 99,
            "published_at": datetime(2000, 1, 1, tzinfo=UTC),
        }
    )
    append_rows(tmp_path, "model_bundles", rows)

    with caplog.at_level(logging.WARNING, "riskloom"):
        validated_df = serving.validate_bundles(spark, str(tmp_path))
    defects = {row["publication_id"]: by_hand.find_bundle_defects(row) for row in rows}
    assert_same_rows(
        validated_df,
        [
            {"publication_id": key, "valid": not codes, "defects": codes}
            for key, codes in defects.items()
        ],
    )
    assert len({code for codes in defects.values() for code in codes}) == 11
    assert "references that no feature uses" in caplog.text

    activations = by_hand.activations(rows)
    active_until = {
        row["publication_id"]: next_row["published_at"]
        for row, next_row in zip(activations, activations[1:])
    }
    expected = [
        {
            "publication_id": row["publication_id"],
            "outcome": outcome,
            "active_publication_id": active and active["publication_id"],
            "active_bundle_id": active and active["bundle_id"],
            "active_until": active_until.get(row["publication_id"]),
        }
        for row, outcome, active in by_hand.replay(rows)
    ]
    assert_same_rows(serving.bundle_activation(spark, str(tmp_path)), expected)


def test_new_records_are_cleaned_with_bundle_statistics(
    spark, folder, accepting, requests, bundle
):
    expected = [
        {
            "request_id": row["request_id"],
            **by_hand.build_new_customer_features(row["payload"], bundle["contract"]),
        }
        for row in filter_valid_requests(requests, by_hand.NEW_CUSTOMER_ROUTE)
    ]
    assert_same_rows(serving.transform_new_records(spark, folder, accepting), expected)


def test_provided_features_are_ordered_and_typed(spark, folder, requests, bundle):
    expected = []
    for row in filter_valid_requests(requests, "provided_features"):
        features = by_hand.provided_features(row["payload"])
        for position, name in enumerate(bundle["model"]["features"], 1):
            value = by_hand.get_feature_value(bundle["model"], features, name)
            is_category = name in CATEGORICAL_FEATURES
            values = {
                "number_value": None if is_category else value,
                "category_value": value if is_category else None,
            }
            expected.append(
                {
                    "request_id": row["request_id"],
                    "feature": name,
                    "position": position,
                    **values,
                }
            )
    assert_same_rows(serving.prepare_provided_features(spark, folder), expected)


def test_scoring_error_lists_all_missing_features(spark, bundle):
    df = spark.range(1).selectExpr(
        *(f"1 AS {name}" for name in FEATURES if name not in ("age", "has_car"))
    )
    with pytest.raises(ValueError, match="has_car, age"):
        TreeModel.from_document(bundle["model"]).score(df)


def expected_review_factors(bundle, features, reportable_features):
    contributions = by_hand.shapley_values(bundle["model"], features)
    reference = bundle["reference"]
    report_rank = 0
    shap_thresholds = {
        item["feature"]: item for item in reference["global_shap"]["feature_importance"]
    }
    for rank, name in enumerate(by_hand.top_features(contributions), 1):
        row = {
            "original_rank": rank,
            "feature": name,
            "bundle_id": bundle["bundle_id"],
            "destination": "reports",
        }
        if name in reportable_features:
            report_rank, value = report_rank + 1, by_hand.get_feature_value(
                bundle["model"], features, name
            )
            abs_shap = abs(contributions[name])
            bands = (
                pct
                for pct in (50, 75, 90, 95, 99)
                if shap_thresholds[name][f"p{pct}_abs_shap"] >= abs_shap
            )
            row |= {
                "report_rank": report_rank,
                "contribution": contributions[name],
                "band_high": next(bands, 100),
            }
            if stats := reference["categorical_features"].get(name):
                row["category_frequency"] = stats["frequency"].get(value, 0)
                row["category_default_rate"] = stats["default_rate"].get(value)
            elif stats := reference["numeric_features"][name]:
                row |= {"population_p25": stats["p25"], "population_p75": stats["p75"]}
                if value is not None:
                    grid = list(stats["percentiles"].values())
                    ranks = [pct for pct in range(101) if grid[pct] == value] or [
                        np.interp(value, grid, range(101))
                    ]
                    row |= {"percentile_low": ranks[0], "percentile_high": ranks[-1]}
        yield row


def test_contract_with_mismatched_rule_digests_is_rejected_unless_allowlisted(
    spark, folder, bundle, accepting
):
    for job in (serving.transform_new_records, serving.score_decide_batch):
        with pytest.raises(contract.ContractError, match="other cleaning rules"):
            job(spark, folder)
    digests = accepting.accepted_rule_digests
    assert serving.transform_new_records(spark, folder, accepting).count() > 0
    with pytest.raises(
        contract.ContractError, match="lacks the statistics: median_es2"
    ):
        contract.stats_from_contract(
            {**bundle["contract"], "stats": {"median_es1": 0.5}}, digests
        )
