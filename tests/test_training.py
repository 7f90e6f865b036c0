"""Test splits, encodings, the logistic baseline, model selection and bundle publication."""

import json
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from riskloom.config import ModelConfig
from riskloom.plans import serving, training
from riskloom.plans.evaluation_sql import (
    DECILE_TABLE,
    EVALUATION_REPORT,
    FAIRNESS_BY_GROUP,
)
from riskloom.plans.monitoring_sql import MONITORING_REFERENCE
from riskloom.sources.registry import BundleError, Registry
from tests.support import (
    append_rows,
    get_data_dir,
    symlink_tables,
    to_rows,
    read_rows,
)

CONFIG = ModelConfig.load()


def logistic_optimum(features, labels, inverse_penalty=1.0):
    """Return the logistic objective function and its optimal intercept and coefficients, found by Newton's method."""
    inputs = np.column_stack([np.ones(len(features)), features])
    weights = len(labels) / (2 * np.bincount(labels))[labels]
    penalty = np.diag([0.0] + [1 / inverse_penalty] * features.shape[1])

    def objective(beta):
        return beta @ penalty @ beta / 2 + weights @ (
            np.logaddexp(0, inputs @ beta) - labels * (inputs @ beta)
        )

    coefficients = np.zeros(inputs.shape[1])
    for _ in range(25):
        probabilities = 1 / (1 + np.exp(-inputs @ coefficients))
        hessian = (
            inputs.T * (weights * probabilities * (1 - probabilities)) @ inputs
            + penalty
        )
        coefficients -= np.linalg.solve(
            hessian,
            inputs.T @ (weights * (probabilities - labels)) + penalty @ coefficients,
        )
    return objective, coefficients


@pytest.fixture(scope="module")
def search(spark, data_dir, tmp_path_factory):
    """Run a small hyperparameter search and return its output directory, config and results."""
    range_overrides = {"trees": {"integer": [8, 12]}}
    families = {
        name: (
            family
            if name == "logistic"
            else replace(family, ranges=family.ranges | range_overrides)
        )
        for name, family in CONFIG.search.families.items()
    }
    config = replace(CONFIG, search=replace(CONFIG.search, draws=2, families=families))
    out_dir = tmp_path_factory.mktemp("search")
    return (
        out_dir,
        config,
        training.select_model(
            spark, data_dir, str(out_dir), model_config=config
        ).toPandas(),
    )


def test_search_evaluates_every_model_family_and_saves_best_model(search):
    out_dir, _, results = search
    assert len(results) == 8 and results.selected.sum() == 1
    assert (results.auc_train > results.auc_cv).all() and (
        results[["auc_cv", "auc_holdout"]] > 0.6
    ).all(axis=None)
    np.testing.assert_allclose(
        results.family_auc_cv, results.groupby("family").auc_cv.transform("mean")
    )
    saved = json.loads(next((out_dir / "selected_model").glob("*.json")).read_text())
    assert saved["auc_cv"] == results.auc_cv[results.selected].item() and (
        "model" in saved or "columns" in saved
    )


def test_native_and_permutation_importance_rank_top_15_features_including_external_scores(
    spark, short_training
):
    data_dir = get_data_dir("sf0.1")
    native_rows = (
        training.native_importance(spark, data_dir, model_config=short_training)
        .orderBy("position")
        .collect()
    )
    permutation_rows = (
        training.permutation_importance(spark, data_dir, model_config=short_training)
        .orderBy("position")
        .collect()
    )
    for rows, top_n in ((native_rows, 15), (permutation_rows, 3)):
        assert [row.position for row in rows] == list(range(1, 16)) and len(
            {row.feature for row in rows}
        ) == 15
        assert rows == sorted(rows, key=lambda row: (-row[2], row.feature))
        assert any(
            row.feature.startswith("ext_source") and row[2] > 0 for row in rows[:top_n]
        )
    assert (
        sum(row.share for row in native_rows) <= 1 + 1e-9
        and len({row.baseline_auc for row in permutation_rows}) == 1
    )


def test_stratified_split_and_seeded_sample_match_source_clients(spark, data_dir):
    labels = {
        row["sk_id_curr"]: row["target"]
        for row in read_rows(data_dir, "application_train")
    }
    split = to_rows(training.stratified_split(spark, data_dir))
    sample = to_rows(training.seeded_sample(spark, data_dir))
    assert sorted((row["sk_id_curr"], row["target"]) for row in split) == sorted(
        labels.items()
    )
    holdout_counts = Counter(row["target"] for row in split if row["in_holdout"])
    assert holdout_counts == {
        label: round(count / 5) for label, count in Counter(labels.values()).items()
    }
    assert sorted(row["draw"] for row in sample) == list(range(1, 2_001))
    assert (
        len({(row["sk_id_curr"], row["target"]) for row in sample} & labels.items())
        == 2_000
    )


def test_trial_run_profiles_all_clients_and_invalid_bundle_is_not_activated(
    spark, data_dir, short_training, tmp_path
):
    out_dir = str(tmp_path / "out")
    clients = read_rows(data_dir, "application_train")

    def train(name, get_overrides):
        append_rows(
            tmp_path / name,
            "application_train",
            [row | get_overrides(index) for index, row in enumerate(clients)],
        )
        symlink_tables(
            tmp_path / name,
            data_dir,
            "previous_application",
            "bureau",
            "installments_payments",
        )
        config = replace(
            short_training,
            trial_clients=500,
            boosting=replace(short_training.boosting, trees=2),
        )
        assert training.train_and_publish(
            spark, str(tmp_path / name), out_dir, model_config=config
        ).count() == len(clients)

    train("varied", lambda index: {"occupation_type": f"trade {index % 1_000}"})
    registry = Registry(spark, out_dir)
    model = registry.read_active("model")
    valid_manifest = registry.active_manifest()
    occupation_stats = registry.read_active("reference")["categorical_features"][
        "occupation_type"
    ]
    assert (
        len(model["categories"]["occupation_type"]) == 1_000
        and model["model"]["trees"][0][0]["cover"] == 500
    )
    assert sum(occupation_stats["count"].values()) == len(clients) and sum(
        occupation_stats["frequency"].values()
    ) == pytest.approx(1)

    train("carless", lambda index: {"own_car_age": None})
    assert registry.active_manifest() == valid_manifest
    with pytest.raises(BundleError, match="cannot be served: bad_stats"):
        registry.activate(
            max(path.name for path in (tmp_path / "out/bundles").glob("model-*"))
        )


def test_bundle_retention_reconciliation_rollback_and_corruption_detection(
    spark, tiny_dir, short_training, tmp_path
):
    out_dir = str(tmp_path)
    registry = Registry(spark, str(tmp_path))
    with pytest.raises(BundleError, match="No bundle has been published"):
        training.reconcile_holdout_metrics(
            spark, tiny_dir, out_dir, model_config=short_training
        )

    two_tree_config = replace(
        short_training, boosting=replace(short_training.boosting, trees=2)
    )
    for config in (two_tree_config, short_training):
        training.train_and_publish(spark, tiny_dir, out_dir, model_config=config)
    first_id, second_id = sorted(
        path.name for path in (tmp_path / "bundles").glob("model-*")
    )
    assert all(
        row.matches
        for row in training.reconcile_holdout_metrics(
            spark, tiny_dir, out_dir, None, short_training
        ).collect()
    )

    registry.activate(first_id)
    assert not all(
        row.matches
        for row in training.reconcile_holdout_metrics(
            spark, tiny_dir, out_dir, None, short_training
        ).collect()
    )
    activation_df = serving.bundle_activation(
        spark, tiny_dir, registry_dir=out_dir
    ).orderBy("publication_id")
    assert [row.active_bundle_id for row in activation_df.collect()] == [
        first_id,
        second_id,
        first_id,
    ]

    documents = {
        name: registry.read_active(name)
        for name in ("model", "reference", "contract", "metrics")
    }
    with pytest.raises(BundleError, match="different trainings"):
        registry.publish(
            **documents
            | {"reference": documents["reference"] | {"trained_at_utc": "2020-01-01"}}
        )

    # Corrupt the active bundle, deleting the .crc file to bypass the filesystem's own checksum.
    (tmp_path / "bundles" / first_id / "model.json").write_text(
        json.dumps(documents["model"] | {"decision_threshold": 1})
    )
    (tmp_path / "bundles" / first_id / ".model.json.crc").unlink()
    with pytest.raises(BundleError, match="does not match its checksum"):
        registry.read_active("model")
    assert (
        serving.PublicationLog(spark, tiny_dir, out_dir).current().bundle_id
        == second_id
    )


def test_training_error_lists_all_missing_columns(spark, tiny_dir):
    config = replace(CONFIG, numeric_features=("age", "height", "weight"))
    with pytest.raises(ValueError, match="lacks the columns: height, weight"):
        training.train_and_publish(spark, tiny_dir, model_config=config)
