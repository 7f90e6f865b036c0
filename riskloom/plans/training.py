"""Jobs for data splitting, model training, selection and publishing, and feature importance."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from riskloom.config import DataConfig, DataSettings, ModelConfig, ModelSettings
from riskloom.models import encoding, importance, selection
from riskloom.models.ensembles import fit_boosted
from riskloom.models.logistic import LinearModel
from riskloom.models.partitioning import run_fits
from riskloom.models.reference import population_reference
from riskloom.models.tree_inputs import TreeInputs
from riskloom.models.trees import TreeModel
from riskloom.operators import sampling
from riskloom.operators.cutoffs import classification_report
from riskloom.operators.frames import with_columns, create_local_dataframe, rank_top_n
from riskloom.operators.lookups import collect_bounded
from riskloom.operators.metrics import METRICS, compute_credit_metrics
from riskloom.plans.portfolio import Portfolio
from riskloom.plans.preparation import publish_base_table, publish_contract
from riskloom.schemas import CLIENT_ID, TARGET, require_columns
from riskloom.session import run_concurrently, materialize
from riskloom.sources.files import DocumentLog
from riskloom.sources.registry import Registry
from riskloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TRAINING_SCORES = "training_scores"
SEARCH_RESULTS = "model_selection"
ENCODING = "feature_encoding"
TOP_FEATURES = 15
METRIC_DECIMALS = 4


def split_clients(
    base_table: DataFrame, settings: ModelConfig, *extra_columns: str
) -> DataFrame:
    """Return the model's columns and ``extra_columns`` with each client's train/holdout assignment.

    Raises ``ValueError`` listing any missing columns.
    """
    columns = list(
        dict.fromkeys([CLIENT_ID, TARGET, *settings.features, *extra_columns])
    )
    require_columns(base_table, columns, "The base table")
    return materialize(
        sampling.stratified_split(base_table.selectExpr(*columns), settings.split)
    )


def _fit_tree_model(train_df: DataFrame, settings: ModelConfig) -> TreeModel:
    inputs = TreeInputs.fit(
        train_df, settings.numeric_features, settings.categorical_features
    )
    if settings.trial_clients:
        train_df = materialize(
            sampling.at_most(train_df, settings.trial_clients, settings.split.seed)
        )
    return fit_boosted(train_df, inputs, settings.boosting)


def _compute_holdout_metrics(scored_holdout_df: DataFrame) -> dict[str, float | None]:
    metrics_row = compute_credit_metrics(scored_holdout_df, ["in_holdout"]).first()
    metrics = {name: metrics_row[name] if metrics_row else None for name in METRICS}
    return {
        name: None if value is None else round(value, METRIC_DECIMALS)
        for name, value in metrics.items()
    }


def _build_classification_report(
    scored_holdout_df: DataFrame, threshold: float
) -> list[dict[str, Any]]:
    report_df = classification_report(
        scored_holdout_df, ["in_holdout"], threshold
    ).drop("in_holdout")
    rows = collect_bounded(report_df, 4, "lines in a classification report")
    for row in rows:
        log.info(
            "Holdout at %s, %s: precision %.3f, recall %.3f",
            threshold,
            row.label,
            row.precision,
            row.recall,
        )
    return [row.asDict() for row in rows]


def train_from_warehouse(
    warehouse: Warehouse,
    config: DataConfig,
    settings: ModelConfig,
    origin: str | None = None,
) -> str:
    """Train on the warehouse's base table, store every client's scores, publish the bundle last and return its ID."""
    spark = warehouse.spark
    split_df, contract = run_concurrently(
        spark,
        lambda: split_clients(warehouse.read(config.base_table), settings),
        lambda: publish_contract(warehouse, config),
    )
    eval_model, final_model = run_concurrently(
        spark,
        lambda: _fit_tree_model(split_df.filter("NOT in_holdout"), settings),
        lambda: _fit_tree_model(split_df, settings),
    )
    eval_df = eval_model.score(split_df).selectExpr(
        *split_df.columns, "IF(in_holdout, risk_score, NULL) AS holdout_score"
    )
    scored_df = materialize(final_model.score(eval_df).drop("inputs"))
    holdout_df = scored_df.filter("in_holdout").selectExpr(
        "in_holdout", TARGET, "holdout_score AS risk_score"
    )
    training_scores_df = scored_df.select(
        CLIENT_ID, TARGET, "in_holdout", "holdout_score", "risk_score"
    )
    reference, metrics, report, _ = run_concurrently(
        spark,
        lambda: population_reference(scored_df, final_model),
        lambda: _compute_holdout_metrics(holdout_df),
        lambda: _build_classification_report(holdout_df, settings.decision_threshold),
        lambda: warehouse.publish({TRAINING_SCORES: training_scores_df}, origin=origin),
    )
    log.info("Holdout metrics: %s", metrics)

    training_metadata = {"trained_at_utc": datetime.now(UTC).isoformat()}
    return Registry(spark, warehouse.root).publish(
        model={
            **final_model.to_document(),
            **training_metadata,
            "config_version": settings.version,
            "decision_threshold": settings.decision_threshold,
            "settings": asdict(settings.boosting),
        },
        reference={**reference, **training_metadata, "model_version": settings.version},
        contract=contract,
        metrics={"holdout": metrics, "classification_report": report},
        origin=origin,
    )


def train_and_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: DataSettings = None,
    model_config: ModelSettings = None,
) -> DataFrame:
    """Fit the default classifier, evaluate it on the holdout, refit on all clients and publish a versioned bundle.

    A bundle that fails validation is stored and its errors are logged, but the last valid bundle stays active.
    """
    portfolio = Portfolio(spark, data_dir, config)
    settings = ModelConfig.load(model_config)
    warehouse = Warehouse(spark, out_dir)
    publish_base_table(warehouse, portfolio)
    train_from_warehouse(warehouse, portfolio.config, settings)
    return warehouse.read(TRAINING_SCORES)


def reconcile_holdout_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: DataSettings = None,
    model_config: ModelSettings = None,
) -> DataFrame:
    """Repeat a training run's split and fit, and compare the holdout metrics with those stored in its bundle.

    Checks the active bundle in ``out_dir``. If ``out_dir`` is not set, a model is trained and published first.
    """
    config, settings = DataConfig.load(config), ModelConfig.load(model_config)
    warehouse = Warehouse(spark, out_dir)
    registry = Registry(spark, warehouse.root)

    def recompute_metrics() -> dict[str, float | None]:
        split_df = split_clients(warehouse.read(config.base_table), settings)
        return _compute_holdout_metrics(
            _fit_tree_model(split_df.filter("NOT in_holdout"), settings).score(
                split_df.filter("in_holdout")
            )
        )

    if out_dir is None:
        publish_base_table(warehouse, Portfolio(spark, data_dir, config))
        # One model is fitted on all clients and two on the training split.
        total_training_rows = warehouse.version(config.base_table).rows * (
            1 + 2 * (1 - settings.split.holdout_share)
        )
        bundle_id, recomputed_metrics = run_fits(
            spark,
            total_training_rows,
            lambda: train_from_warehouse(warehouse, config, settings),
            recompute_metrics,
        )
        stored_metrics = registry.read(bundle_id, "metrics")["holdout"]
    else:
        stored_metrics, recomputed_metrics = (
            registry.read_active("metrics")["holdout"],
            recompute_metrics(),
        )

    rows = [(name, stored_metrics[name], recomputed_metrics[name]) for name in METRICS]
    scaled_diff_expr = (
        f"round(abs(stored_value - recomputed_value) * {10**METRIC_DECIMALS})"
    )
    return with_columns(
        create_local_dataframe(
            spark, rows, "metric string, stored_value double, recomputed_value double"
        ),
        matches=f"coalesce({scaled_diff_expr} <= 1, stored_value <=> recomputed_value)",
    )


def publish_search(
    warehouse: Warehouse, split_df: DataFrame, settings: ModelConfig
) -> DataFrame:
    results_df = selection.Search(split_df, settings).run()
    return warehouse.store(
        SEARCH_RESULTS, selection.choose(results_df, settings.search.max_gap)
    )


def select_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: DataSettings = None,
    model_config: ModelSettings = None,
) -> DataFrame:
    """Compare model families by cross-validated random search and select the best candidate that does not overfit.

    Publishes the ``model_selection`` table. The selected candidate is fitted on the full training split and saved
    as the latest document in the ``selected_model`` directory, where ``adopt_selected_model`` reads it.
    """
    settings = ModelConfig.load(model_config)
    warehouse = Warehouse(spark, out_dir)
    split_df = split_clients(Portfolio(spark, data_dir, config).base_table, settings)
    results_df = publish_search(warehouse, split_df, settings)

    best_row = results_df.filter("selected").first()
    best_candidate = selection.Candidate(
        best_row.family, best_row.draw, best_row.learner, json.loads(best_row.settings)
    )
    model = best_candidate.fit(split_df.filter("NOT in_holdout"), settings)
    DocumentLog(spark, f"{warehouse.root}/selected_model").add(
        {**best_row.asDict(), **model.to_document()}
    )
    return results_df.drop("learner")


def native_importance(
    spark: SparkSession,
    data_dir: str,
    config: DataSettings = None,
    model_config: ModelSettings = None,
) -> DataFrame:
    """Return the top 15 features by split count for a model fitted without the holdout."""
    settings = ModelConfig.load(model_config)
    split_df = split_clients(Portfolio(spark, data_dir, config).base_table, settings)
    importance_df = importance.split_importance(
        spark, _fit_tree_model(split_df.filter("NOT in_holdout"), settings)
    )
    return rank_top_n(importance_df, [desc("splits"), "feature"], TOP_FEATURES).select(
        "position", *importance_df.columns
    )


def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    config: DataSettings = None,
    model_config: ModelSettings = None,
    repeats: int = 5,
) -> DataFrame:
    """Return the top 15 features by permutation importance, measured as the AUC drop on the full holdout."""
    settings = ModelConfig.load(model_config)
    split_df = split_clients(Portfolio(spark, data_dir, config).base_table, settings)
    model = _fit_tree_model(split_df.filter("NOT in_holdout"), settings)
    importance_df = importance.permutation_importance(
        split_df.filter("in_holdout"), model, repeats, settings.split.seed
    )
    return rank_top_n(
        importance_df, [desc("auc_drop"), "feature"], TOP_FEATURES
    ).select("position", *importance_df.columns)


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    config: DataSettings = None,
    model_config: ModelSettings = None,
) -> DataFrame:
    """Reproducibly assign each client to the holdout or a validation fold, preserving exact class proportions."""
    clients_df = Portfolio(spark, data_dir, config).applications.select(
        CLIENT_ID, TARGET
    )
    return sampling.stratified_split(clients_df, ModelConfig.load(model_config).split)


def seeded_sample(
    spark: SparkSession,
    data_dir: str,
    size: int = 2_000,
    config: DataSettings = None,
    model_config: ModelSettings = None,
) -> DataFrame:
    """Draw a reproducible sample of exactly ``size`` clients, or all if there are fewer."""
    clients_df = Portfolio(spark, data_dir, config).applications.select(
        CLIENT_ID, TARGET
    )
    return sampling.seeded_sample(
        clients_df, size, ModelConfig.load(model_config).split.seed
    )


def _read_stored_clients(portfolio: Portfolio, settings: ModelConfig) -> DataFrame:
    return portfolio.stored_columns(CLIENT_ID, TARGET, *settings.features)


def _fit_encoding(clients_df: DataFrame, settings: ModelConfig) -> DataFrame:
    return encoding.fit_encoding(
        clients_df, settings.numeric_features, settings.categorical_features
    )


def fit_feature_encoding(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: DataSettings = None,
    model_config: ModelSettings = None,
) -> DataFrame:
    """Fit and store the scaling, vocabularies and column names used to encode the base table as a numeric matrix."""
    settings = ModelConfig.load(model_config)
    encoding_df = _fit_encoding(
        _read_stored_clients(Portfolio(spark, data_dir, config), settings), settings
    )
    return (
        Warehouse(spark, out_dir)
        .store(ENCODING, encoding_df)
        .filter("position IS NOT NULL")
    )


def encode_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: DataSettings = None,
    model_config: ModelSettings = None,
) -> DataFrame:
    """Standardize and one-hot encode client features with the encoding in ``out_dir``, fitting it first if missing."""
    settings = ModelConfig.load(model_config)
    warehouse = Warehouse(spark, out_dir)
    clients_df = _read_stored_clients(Portfolio(spark, data_dir, config), settings)
    if not warehouse.has(ENCODING):
        warehouse.publish({ENCODING: _fit_encoding(clients_df, settings)})
    features = (settings.numeric_features, settings.categorical_features)
    return encoding.encode(
        clients_df, warehouse.read(ENCODING), *features, keep=[CLIENT_ID]
    )


def _fit_linear_model(train_df: DataFrame, settings: ModelConfig) -> LinearModel:
    return LinearModel.fit(
        train_df, encoding.Matrix.of(_fit_encoding(train_df, settings))
    )


def fit_logistic_model(
    spark: SparkSession,
    data_dir: str,
    config: DataSettings = None,
    model_config: ModelSettings = None,
) -> DataFrame:
    """Fit the logistic regression baseline on all clients and rank its coefficients.

    Returns no rows unless both classes are present.
    """
    settings = ModelConfig.load(model_config)
    clients_df = _read_stored_clients(Portfolio(spark, data_dir, config), settings)
    return _fit_linear_model(clients_df, settings).coefficient_table(spark)


def linear_contributions(
    spark: SparkSession,
    data_dir: str,
    config: DataSettings = None,
    model_config: ModelSettings = None,
) -> DataFrame:
    """Decompose each client's log-odds under the logistic regression baseline into per-feature contributions."""
    settings = ModelConfig.load(model_config)
    clients_df = _read_stored_clients(Portfolio(spark, data_dir, config), settings)
    return _fit_linear_model(clients_df, settings).contributions(
        clients_df, settings.features, [CLIENT_ID]
    )
