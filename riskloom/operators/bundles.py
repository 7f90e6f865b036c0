"""Validate published model bundles and track which one was active at each point in time.

A publication holds three JSON documents, each with its checksum: the model, the population reference and the
transformation contract. The publication log grows with the number of training runs, not with data volume.
"""

from __future__ import annotations

import json as documents
import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from riskloom.functions import json
from riskloom.functions.sql import (
    all_matching_labels,
    array,
    array_literal,
    first_matching_label,
    is_in,
)
from riskloom.models.trees import TreeModel
from riskloom.operators.contract import (
    DIGEST_KEYS,
    PARAMETERS,
    RUNNING_DIGESTS,
    Contract,
)
from riskloom.operators.frames import with_columns, with_columns_evaluated_once
from riskloom.operators.lookups import collect_bounded
from riskloom.operators.population import CATEGORY_LISTS, STATISTICS
from riskloom.schemas import CATEGORICAL_FEATURES, FEATURES

log = logging.getLogger(__name__)

REQUIRED_KEYS = {
    "model": (
        "model",
        "features",
        "decision_threshold",
        "categorical_features",
        "categories",
        "config_version",
        "trained_at_utc",
    ),
    "reference": (
        "model_version",
        "trained_at_utc",
        "target_rate",
        "numeric_features",
        "categorical_features",
        "global_shap",
    ),
    "contract": ("stats", *CATEGORY_LISTS, *PARAMETERS, *DIGEST_KEYS.values()),
}
MAX_ACTIVATIONS = 100_000


@dataclass(frozen=True)
class Bundle:
    bundle_id: str
    model_version: str
    decision_threshold: float
    model: TreeModel
    reference: Mapping[str, Any]
    contract: Contract


_BLANK_BUNDLE = Bundle(
    bundle_id="",
    model_version="",
    decision_threshold=0.0,
    model=TreeModel(
        FEATURES, dict.fromkeys(CATEGORICAL_FEATURES, ()), base_score=0.0, trees=[]
    ),
    reference={
        "target_rate": None,
        "numeric_features": {},
        "categorical_features": {},
        "global_shap": {"feature_importance": []},
    },
    contract={
        "stats": dict.fromkeys(STATISTICS),
        **dict.fromkeys(CATEGORY_LISTS, ()),
        **dict.fromkeys(PARAMETERS, 0),
        **{key: RUNNING_DIGESTS[rules] for rules, key in DIGEST_KEYS.items()},
    },
)


def resolve_serving_inputs(
    df: DataFrame, bundle: Bundle | None
) -> tuple[DataFrame, Bundle]:
    """Return the inputs or, if there is no bundle, an empty DataFrame and a placeholder to preserve the output schema."""
    return (df, bundle) if bundle else (df.filter("false"), _BLANK_BUNDLE)


def _file_checks() -> dict[str, str]:
    return {
        "checksum": " OR ".join(
            f"sha2({name}_json, 256) != {name}_sha256" for name in REQUIRED_KEYS
        ),
        "missing_file": " OR ".join(f"{name}_json IS NULL" for name in REQUIRED_KEYS),
    }


def _has_missing_items(actual: str, required: str) -> str:
    return f"size(array_except({required}, {actual})) > 0"


def _key_checks() -> dict[str, str]:
    conditions = [
        _has_missing_items(json.keys(f"_{name}"), array_literal(keys))
        for name, keys in REQUIRED_KEYS.items()
    ]
    return {"missing_key": " OR ".join(conditions)}


def _content_checks() -> dict[str, str]:
    def not_all(items: str, predicate: str) -> str:
        return f"NOT coalesce(forall({items}, item -> coalesce({predicate}, false)), false)"

    stats = json.get_path("_contract", "stats", "map<string,variant>")
    is_string = f"{json.string_value('item')} IS NOT NULL"
    identity_fields = [
        ("model_version", "_model", "config_version"),
        ("model_version", "_reference", "model_version"),
        ("trained_at_utc", "_model", "trained_at_utc"),
        ("trained_at_utc", "_reference", "trained_at_utc"),
    ]
    category_lists = [
        json.get_path("_contract", name, "array<variant>") for name in CATEGORY_LISTS
    ]
    return {
        "identity": " OR ".join(
            f"NOT {column} <=> {json.get_path(document, key, 'string')}"
            for column, document, key in identity_fields
        ),
        "no_statistics": _has_missing_items("_numeric || _categorical", "_features"),
        "both_types": "arrays_overlap(_features, array_intersect(_numeric, _categorical))",
        "no_contribution": _has_missing_items("_explained", "_features"),
        "bad_stats": not_all(f"map_values({stats})", json.is_number("item")),
        "uncovered_stats": _has_missing_items(
            f"coalesce(map_keys({stats}), array())", array_literal(STATISTICS)
        ),
        "bad_list": " OR ".join(not_all(items, is_string) for items in category_lists),
        "bad_digest": not_all("rule_digests", "item != ''"),
    }


def _deduplicate_json_keys(texts: pa.Array) -> pa.Array:
    def reserialize(text: str | None) -> str | None:
        try:
            return text and documents.dumps(documents.loads(text), allow_nan=False)
        except (ValueError, RecursionError):
            return None

    return pa.array([reserialize(text) for text in texts.to_pylist()], pa.string())


def _with_parsed_documents(publications_df: DataFrame) -> DataFrame:
    """Append the parsed JSON documents. Spark rejects duplicate keys, so failures are retried with keys deduplicated."""
    first_pass_df = with_columns_evaluated_once(
        publications_df,
        **{
            f"_first_{name}": json.parse_variant(f"{name}_json")
            for name in REQUIRED_KEYS
        },
    )
    deduplicate_udf = arrow_udf(_deduplicate_json_keys, "string")
    unparsed_json = {
        name: expr(f"IF(_first_{name} IS NULL, {name}_json, NULL)")
        for name in REQUIRED_KEYS
    }
    return with_columns_evaluated_once(
        first_pass_df.withColumns(
            {
                f"_again_{name}": deduplicate_udf(text)
                for name, text in unparsed_json.items()
            }
        ),
        **{
            f"_{name}": f"coalesce(_first_{name}, {json.parse_variant(f'_again_{name}')})"
            for name in REQUIRED_KEYS
        },
    )


def validate_bundles(publications_df: DataFrame) -> DataFrame:
    """Validate each publication's files, keys and content, reporting the ``defects`` of the first failing stage.

    The output drops the documents but keeps ``rule_digests`` and the non-fatal ``unused_references``.
    """
    importance = json.get_path(
        "_reference", "global_shap.feature_importance", "array<variant>"
    )
    parsed_df = with_columns(
        _with_parsed_documents(publications_df),
        _features=json.get_path("_model", "features", "array<string>"),
        _numeric=json.keys(json.get_path("_reference", "numeric_features")),
        _categorical=json.keys(json.get_path("_reference", "categorical_features")),
        _explained=f"coalesce(transform({importance}, item -> {json.get_path('item', 'feature', 'string')}), array())",
        rule_digests=array(
            json.string_value(json.get_path("_contract", key))
            for key in DIGEST_KEYS.values()
        ),
    )
    defects_by_stage = array(
        all_matching_labels(checks)
        for checks in (_file_checks(), _key_checks(), _content_checks())
    )
    defects_expr = f"sort_array(flatten(slice(filter({defects_by_stage}, stage -> size(stage) > 0), 1, 1)))"
    return with_columns_evaluated_once(parsed_df, defects=defects_expr).selectExpr(
        "publication_id",
        "published_at",
        "bundle_id",
        "size(defects) = 0 AS valid",
        "defects",
        "rule_digests",
        "array_except(_numeric || _categorical || _explained, _features) AS unused_references",
        f"concat_ws(' ', bundle_id, {', '.join(f'{name}_sha256' for name in REQUIRED_KEYS)}) AS content",
    )


def warn_of_unused_references(validated_df: DataFrame) -> None:
    unused_df = validated_df.filter("valid AND size(unused_references) > 0").select(
        "publication_id", "unused_references"
    )
    for publication_id, features in collect_bounded(
        unused_df, MAX_ACTIVATIONS, "publications"
    ):
        log.warning(
            "Publication %d has references that no feature uses: %s",
            publication_id,
            ", ".join(features),
        )


def replay_activations(validated_df: DataFrame) -> DataFrame:
    """Append each publication's ``outcome`` and the bundle that was active after it.

    After any valid publication its bundle id is active, whether it was activated or was a no-op. The state before
    a row is therefore the last valid id, so window functions over the log's few metadata columns replace a loop.
    """
    window_prefix = "ORDER BY published_at, publication_id ROWS BETWEEN"
    preceding_window = f"OVER ({window_prefix} UNBOUNDED PRECEDING AND 1 PRECEDING)"
    running_window = f"OVER ({window_prefix} UNBOUNDED PRECEDING AND CURRENT ROW)"
    following_window = f"OVER ({window_prefix} 1 FOLLOWING AND UNBOUNDED FOLLOWING)"
    outcomes = {
        "same_id": f"bundle_id = last(IF(valid, bundle_id, NULL), true) {preceding_window}",
        "refused": "NOT valid",
    }

    def if_activated(column: str) -> str:
        return f"IF(outcome = 'activated', {column}, NULL)"

    return with_columns(
        with_columns(validated_df, outcome=first_matching_label(outcomes, "activated")),
        active_publication_id=f"last({if_activated('publication_id')}, true) {running_window}",
        active_bundle_id=f"last({if_activated('bundle_id')}, true) {running_window}",
        active_until=if_activated(
            f"min({if_activated('published_at')}) {following_window}"
        ),
    )


class BundleHistory:
    """The activation history of a publication log, oldest first. Documents are fetched only for the bundles in use."""

    def __init__(self, publications_df: DataFrame) -> None:
        self._publications = publications_df
        self._last_loaded: dict[int, Bundle] = {}
        self.replay = replay_activations(validate_bundles(publications_df))
        activated_df = self.replay.filter("outcome = 'activated'").selectExpr(
            "unix_micros(published_at) AS since", "publication_id", "content"
        )
        self.activations = sorted(
            collect_bounded(activated_df, MAX_ACTIVATIONS, "activations")
        )

    def load(self, publication_ids: Collection[int]) -> dict[int, Bundle]:
        """Load bundles by publication id. The last load is cached because streaming jobs request the same ids repeatedly."""
        if self._last_loaded.keys() >= set(publication_ids):
            return {
                publication_id: self._last_loaded[publication_id]
                for publication_id in publication_ids
            }
        requested_df = self._publications.filter(
            is_in("publication_id", publication_ids)
        )
        bundles = self._last_loaded = {}
        for row in collect_bounded(
            requested_df, len(publication_ids), "publications with these ids"
        ):
            model_document = documents.loads(row.model_json)
            bundles[row.publication_id] = Bundle(
                bundle_id=row.bundle_id,
                model_version=row.model_version,
                decision_threshold=float(model_document["decision_threshold"]),
                model=TreeModel.from_document(model_document),
                reference=documents.loads(row.reference_json),
                contract=documents.loads(row.contract_json),
            )
        return bundles

    def load_models(self, publication_ids: Collection[int]) -> dict[int, TreeModel]:
        requested_df = self._publications.filter(
            is_in("publication_id", publication_ids)
        )
        rows = collect_bounded(
            requested_df.select("publication_id", "model_json"),
            len(publication_ids),
            "publications with these ids",
        )
        return {
            publication_id: TreeModel.from_document(documents.loads(model_json))
            for publication_id, model_json in rows
        }

    def incumbents(self) -> dict[int, int | None]:
        """Map each valid publication, activated or not, to the one that was active just before it."""
        incumbent_expr = (
            "lag(active_publication_id) OVER (ORDER BY published_at, publication_id)"
        )
        valid_df = (
            with_columns(self.replay, incumbent_id=incumbent_expr)
            .filter("valid")
            .select("publication_id", "incumbent_id")
        )
        return dict(collect_bounded(valid_df, MAX_ACTIVATIONS, "valid publications"))

    def current(self) -> Bundle | None:
        """Return the active bundle, if any. It is not necessarily the most recently published one."""
        if not self.activations:
            log.warning("No valid model bundle has been published.")
            return None
        latest_id = self.activations[-1].publication_id
        return self.load([latest_id])[latest_id]
