"""Naive row-by-row reference implementations of the serving rules, used to verify the Spark jobs."""

from __future__ import annotations

import hashlib
import json
import math
import re
from itertools import combinations

from riskloom.operators.bundles import REQUIRED_KEYS
from riskloom.operators.contract import DIGEST_KEYS
from riskloom.operators.population import STATISTICS
from riskloom.schemas import APPLICANT_FIELDS, CATEGORICAL_FEATURES, FEATURES

NEW_CUSTOMER_ROUTE = "new_customer_transformed_application"
NON_NULLABLE_FIELDS = {
    "amt_credit",
    "region_rating_client_w_city",
    "days_id_publish",
    "days_registration",
    "days_birth",
}


def parse_strict_json(text):
    """Parse strict JSON, returning None for invalid input."""
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return None


def to_float(value):
    if isinstance(value, str) and re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", value
    ):
        return float(value)
    return float(value) if type(value) in (int, float) else None


def find_bundle_defects(row):
    texts = {name: row[f"{name}_json"] for name in REQUIRED_KEYS}
    checksums = {
        name: hashlib.sha256(text.encode()).hexdigest()
        for name, text in texts.items()
        if text is not None
    }
    defects = {
        "missing_file": None in texts.values(),
        "checksum": any(row[f"{n}_sha256"] != s for n, s in checksums.items()),
    }
    if not any(defects.values()):
        model, reference, contract = documents = [
            parse_strict_json(text) for text in texts.values()
        ]
        for document, keys in zip(documents, REQUIRED_KEYS.values(), strict=True):
            if not isinstance(document, dict) or set(keys) - set(document):
                return ["missing_key"]
        features = set(model["features"])
        stats = contract["stats"]
        numeric = set(reference["numeric_features"])
        categorical = set(reference["categorical_features"])
        allowlists = [contract["valid_orgs"], contract["valid_incs"]]
        defects = {
            "identity": not row["model_version"]
            == model["config_version"]
            == reference["model_version"]
            or not row["trained_at_utc"]
            == model["trained_at_utc"]
            == reference["trained_at_utc"],
            "no_statistics": features - numeric - categorical,
            "both_types": features & numeric & categorical,
            "no_contribution": features
            - {
                item["feature"]
                for item in reference["global_shap"]["feature_importance"]
            },
            "bad_stats": not isinstance(stats, dict)
            or any(type(value) not in (int, float) for value in stats.values()),
            "uncovered_stats": not isinstance(stats, dict)
            or set(STATISTICS) - set(stats),
            "bad_list": not all(
                isinstance(values, list) and all(isinstance(x, str) for x in values)
                for values in allowlists
            ),
            "bad_digest": not all(
                isinstance(contract[key], str) and contract[key]
                for key in DIGEST_KEYS.values()
            ),
        }
    return sorted(code for code, detected in defects.items() if detected)


def replay(publications):
    """Yield (publication, outcome, resulting active publication) in publication order."""
    active = None
    for row in sorted(
        publications, key=lambda row: (row["published_at"], row["publication_id"])
    ):
        if active and active["bundle_id"] == row["bundle_id"]:
            yield row, "same_id", active
        elif find_bundle_defects(row):
            yield row, "refused", active
        else:
            active = row
            yield row, "activated", active


def activations(publications):
    return [
        {**row, **{name: json.loads(row[f"{name}_json"]) for name in REQUIRED_KEYS}}
        for row, outcome, _ in replay(publications)
        if outcome == "activated"
    ]


def get_request_status(request, client_ids):
    body = parse_strict_json(request["payload"])
    if request["route"] == "database":
        return "ok" if request["customer_id"] in client_ids else "not_found", []
    if request["route"] == "provided_features":
        if not isinstance(body, dict) or not isinstance(body.get("features"), dict):
            return "malformed", []
        invalid_fields = set(FEATURES) - set(body["features"])
    elif request["route"] == NEW_CUSTOMER_ROUTE:
        if not isinstance(body, dict):
            return "malformed", []
        invalid_fields = {
            name
            for name, dtype in APPLICANT_FIELDS.items()
            if name not in body or not _is_valid_field(name, dtype, body[name])
        }
    else:
        return "unknown_route", []
    return "invalid" if invalid_fields else "ok", sorted(invalid_fields)


def _is_valid_field(name, dtype, value):
    if value is None:
        return name not in NON_NULLABLE_FIELDS
    if dtype == "string":
        return isinstance(value, str)
    return to_float(value) is not None and (
        dtype == "double" or to_float(value).is_integer()
    )


def provided_features(payload):
    raw = parse_strict_json(payload)["features"]
    categorical = {
        name: raw[name] if isinstance(raw[name], str) else None
        for name in CATEGORICAL_FEATURES
    }
    numeric = {
        name: float(raw[name]) if isinstance(raw[name], bool) else to_float(raw[name])
        for name in FEATURES
    }
    return numeric | categorical


def build_new_customer_features(payload, contract):
    body = parse_strict_json(payload)
    stats = contract["stats"]
    raw = {
        name: body[name] if dtype == "string" else to_float(body[name])
        for name, dtype in APPLICANT_FIELDS.items()
    }

    def fill_null(name, default):
        return default if raw[name] is None else raw[name]

    clean = {name: fill_null(name, 0) if name in raw else 0 for name in FEATURES}
    medians = {
        "ext_source_1": "es1",
        "ext_source_2": "es2",
        "ext_source_3": "es3",
        "days_last_phone_change": "phone",
    }
    medians |= {"cnt_fam_members": "fam", "amt_annuity": "annuity"}
    clean |= {
        name: fill_null(name, stats[f"median_{suffix}"])
        for name, suffix in medians.items()
    }
    clean["ext_source_mean"] = (
        clean["ext_source_1"] + clean["ext_source_2"] + clean["ext_source_3"]
    ) / 3
    clean["has_car"] = int(fill_null("flag_own_car", "").strip(" ") == "Y")
    clean["own_car_age"] = (
        fill_null("own_car_age", stats["median_car_age"]) * clean["has_car"]
    )
    income = clean["amt_income_total"] = min(
        raw["amt_income_total"] or stats["median_income"], stats["p_limit_income"]
    )
    clean |= {
        name: fill_null(name, "Unknown").strip(" ") for name in CATEGORICAL_FEATURES
    }
    clean["code_gender"] = clean["code_gender"].replace("XNA", "Unknown")
    for name, allowlist_key in (
        ("organization_type", "valid_orgs"),
        ("name_income_type", "valid_incs"),
    ):
        clean[name] = (
            clean[name] if raw[name] in contract[allowlist_key] else "Other_low_freq"
        )
    clean["age"] = abs(raw["days_birth"]) / 365.25
    clean["days_employed_anom"] = int(
        raw["days_employed"] in (None, contract["employment_days_anomaly_sentinel"])
    )
    clean["years_employed"] = (
        0 if clean["days_employed_anom"] else abs(raw["days_employed"]) / 365.25
    )
    clean["fe_credit_income_percent"] = (
        clean["amt_credit"] / income if income > 0 else None
    )
    clean["fe_annuity_income_percent"] = (
        clean["amt_annuity"] / income if income > 0 else None
    )
    return clean


def get_feature_value(model, features, name):
    value = features[name]
    return (
        None
        if name in model["categorical_features"]
        and value not in model["categories"][name]
        else value
    )


def tree_expected_value(model, tree, features, known_features, node_index=0):
    """Return the tree's expected value conditioned on ``known_features``."""
    node = tree[node_index]
    if "feature" not in node:
        return node["value"]
    children = [node["left"], node["right"]]
    if node["feature"] not in known_features:
        weighted_sum = sum(
            tree[child]["cover"]
            * tree_expected_value(model, tree, features, known_features, child)
            for child in children
        )
        return weighted_sum / sum(tree[child]["cover"] for child in children)
    value = get_feature_value(model, features, node["feature"])
    if value is None:
        go_left = node["missing_left"]
    else:
        go_left = (
            value in node["categories"]
            if "categories" in node
            else value <= node["threshold"]
        )
    return tree_expected_value(
        model, tree, features, known_features, children[not go_left]
    )


def model_expected_value(model, features, known_features):
    return model["model"]["base_score"] + sum(
        tree_expected_value(model, tree, features, known_features)
        for tree in model["model"]["trees"]
    )


def risk_score(model, features):
    return 1 / (
        1 + math.exp(-model_expected_value(model, features, set(model["features"])))
    )


def shapley_values(model, features):
    """Compute exact Shapley values by summing weighted marginal contributions over each tree's feature subsets."""
    values = dict.fromkeys(model["features"], 0.0)
    for tree in model["model"]["trees"]:
        tree_features = sorted({node["feature"] for node in tree if "feature" in node})
        subsets = [
            frozenset(subset)
            for size in range(len(tree_features) + 1)
            for subset in combinations(tree_features, size)
        ]
        expected_values = {
            subset: tree_expected_value(model, tree, features, subset)
            for subset in subsets
        }
        for subset in subsets:
            for feature in set(tree_features) - subset:
                weight = 1 / (
                    len(tree_features) * math.comb(len(tree_features) - 1, len(subset))
                )
                values[feature] += weight * (
                    expected_values[subset | {feature}] - expected_values[subset]
                )
    return values


def top_features(contributions, count=10):
    return sorted(contributions, key=lambda name: -abs(contributions[name]))[:count]


def auc(labels, scores):
    positives = [
        score for label, score in zip(labels, scores, strict=True) if label == 1
    ]
    negatives = [
        score for label, score in zip(labels, scores, strict=True) if label == 0
    ]
    return sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ) / (len(positives) * len(negatives))
