"""Model serving jobs: request validation, scoring, credit decisions and explanations.

Jobs that need a bundle use the current valid one and return no rows if there is none. Bundles are read from the
``model_bundles`` table or, if ``registry_dir`` is set, from the registry that a training run published to.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.config import DataSettings, ServingConfig, ServingSettings
from riskloom.functions import numbers
from riskloom.functions.sql import literal
from riskloom.operators import (
    bundles,
    contract,
    decisions,
    explanations,
    policy,
    requests,
)
from riskloom.operators.bundles import Bundle, BundleHistory
from riskloom.operators.frames import aggregate, with_columns
from riskloom.plans.portfolio import Portfolio
from riskloom.schemas import CLIENT_ID, REQUEST_COLUMNS
from riskloom.session import run_concurrently, materialize
from riskloom.sources.files import folder_fingerprint
from riskloom.sources.registry import Registry
from riskloom.sources.tables import read_deduplicated, read_table, table_path
from riskloom.sources.warehouse import Warehouse

DECISIONS = "decisions"
EXPLANATIONS = "decision_explanations"


@dataclass(frozen=True)
class PublicationLog:
    """Log of published bundles, read from ``registry_dir`` if set, otherwise from the table in ``data_dir``."""

    spark: SparkSession
    data_dir: str
    registry_dir: str | None = None

    def read(self) -> DataFrame:
        if self.registry_dir:
            return Registry(self.spark, self.registry_dir).publications()
        return read_table(self.spark, self.data_dir, "model_bundles")

    def fingerprint(self) -> str:
        """Return a fingerprint that changes whenever a bundle is published."""
        if self.registry_dir:
            return str(Registry(self.spark, self.registry_dir).active_manifest())
        return folder_fingerprint(
            self.spark, table_path(self.data_dir, "model_bundles")
        )

    def history(self) -> BundleHistory:
        return BundleHistory(self.read())

    def current(self) -> Bundle | None:
        return self.history().current()


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_deduplicated(
        spark,
        data_dir,
        "scoring_requests",
        "received_at",
        "route",
        "customer_id",
        "payload",
    )


def _load_clients_and_bundle(
    portfolio: Portfolio, registry_dir: str | None
) -> tuple[DataFrame, Bundle]:
    publication_log = PublicationLog(portfolio.spark, portfolio.data_dir, registry_dir)
    return bundles.resolve_serving_inputs(
        *run_concurrently(
            portfolio.spark, lambda: portfolio.base_table, publication_log.current
        )
    )


def validate_bundles(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Validate each publication's checksums, keys, identity, reference coverage and transformation contract."""
    validated_df = materialize(
        bundles.validate_bundles(PublicationLog(spark, data_dir, registry_dir).read())
    )
    bundles.warn_of_unused_references(validated_df)
    return validated_df.select("publication_id", "valid", "defects")


def bundle_activation(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Replay the publication log to find when each bundle was active, accounting for rejections and rollbacks."""
    activations_df = bundles.replay_activations(
        bundles.validate_bundles(PublicationLog(spark, data_dir, registry_dir).read())
    )
    return activations_df.select(
        "publication_id",
        "outcome",
        "active_publication_id",
        "active_bundle_id",
        "active_until",
    )


def validate_requests(
    spark: SparkSession, data_dir: str, config: DataSettings = None
) -> DataFrame:
    """Validate each scoring request against its route's schema and report the invalid fields."""
    return requests.validate_requests(
        _read_requests(spark, data_dir), Portfolio(spark, data_dir, config).applications
    )


def request_health(
    spark: SparkSession, data_dir: str, config: DataSettings = None
) -> DataFrame:
    """Count requests, retries and rejections by reason, per UTC day and route, to help detect faulty callers."""
    raw_requests_df = read_table(spark, data_dir, "scoring_requests")
    requests_df = aggregate(
        raw_requests_df, list(REQUEST_COLUMNS), retries="count(*) - 1"
    )
    return requests.compute_daily_request_health(
        requests_df, Portfolio(spark, data_dir, config).applications
    )


def transform_new_records(
    spark: SparkSession,
    data_dir: str,
    serving_config: ServingSettings = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Compute features for valid new-customer applications, using the bundle's statistics and no credit history.

    Rejects a bundle whose rule digests neither match the current rules nor appear in ``accepted_rule_digests``.
    """
    settings = ServingConfig.load(serving_config)
    history = PublicationLog(spark, data_dir, registry_dir).history()
    applicants_df, bundle = bundles.resolve_serving_inputs(
        requests.extract_new_applicants(_read_requests(spark, data_dir)),
        history.current(),
    )
    stats = contract.stats_from_contract(
        bundle.contract, settings.accepted_rule_digests
    )
    return contract.transform_new_records(applicants_df, stats, ["request_id"])


def prepare_provided_features(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Reorder and cast caller-supplied features to match the model's schema, setting invalid values to null."""
    current_bundle = PublicationLog(spark, data_dir, registry_dir).current()
    requests_df, bundle = bundles.resolve_serving_inputs(
        _read_requests(spark, data_dir), current_bundle
    )
    return requests.provided_features(requests_df, bundle.model)


def client_feature_lookup(
    spark: SparkSession, data_dir: str, config: DataSettings = None
) -> DataFrame:
    """Look up base-table features for all requested clients and flag unknown IDs."""
    requests_df = read_deduplicated(
        spark, data_dir, "scoring_requests", "route", "customer_id"
    )
    return requests.get_requested_client_features(
        requests_df, Portfolio(spark, data_dir, config).base_table
    )


def score_portfolio(
    spark: SparkSession,
    data_dir: str,
    config: DataSettings = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Score every client in the base table with the current bundle."""
    clients_df, bundle = _load_clients_and_bundle(
        Portfolio(spark, data_dir, config), registry_dir
    )
    return bundle.model.score(clients_df).selectExpr(
        CLIENT_ID,
        f"{literal(bundle.model_version)} AS model_version",
        "raw_score",
        "risk_score",
        f"{policy.predicted_class_expr(bundle.decision_threshold)} AS predicted_class",
    )


def find_client_by_score(
    spark: SparkSession,
    data_dir: str,
    low: float = 0.5,
    high: float = 0.6,
    config: DataSettings = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Return the lowest-ID client with a score in ``[low, high)`` and the number of matches, in a single scan."""
    if not 0 <= low < high <= 1:
        raise ValueError("The score range must satisfy 0 <= low < high <= 1.")
    in_range = (
        f"risk_score >= {literal(float(low))} AND risk_score < {literal(float(high))}"
    )
    return aggregate(
        score_portfolio(spark, data_dir, config, registry_dir).filter(in_range),
        [],
        **{CLIENT_ID: f"min({CLIENT_ID})"},
        risk_score=f"min_by(risk_score, {CLIENT_ID})",
        matching_clients="count(*)",
    ).filter("matching_clients > 0")


def tree_contributions(
    spark: SparkSession,
    data_dir: str,
    config: DataSettings = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Decompose each client's log-odds into exact per-feature Shapley (SHAP) values."""
    clients_df, bundle = _load_clients_and_bundle(
        Portfolio(spark, data_dir, config), registry_dir
    )
    return explanations.feature_contributions(clients_df, bundle.model, [CLIENT_ID])


def explain_manual_reviews(
    spark: SparkSession,
    data_dir: str,
    config: DataSettings = None,
    serving_config: ServingSettings = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Compute the top contributing factors only for clients whose score requires manual review."""
    settings = ServingConfig.load(serving_config)
    clients_df, bundle = _load_clients_and_bundle(
        Portfolio(spark, data_dir, config), registry_dir
    )
    reviews_df = bundle.model.score(clients_df).filter(
        f"{policy.recommendation_expr(settings.policy)} = 'manual_review'"
    )
    explained_df = explanations.with_top_factors(
        reviews_df, bundle.model, settings.explained_factors
    )
    factors_df = explanations.explode_factors(explained_df, [CLIENT_ID, "risk_score"])
    return factors_df.select(*factors_df.drop("risk_score").columns, "risk_score")


def global_contribution(
    spark: SparkSession,
    data_dir: str,
    config: DataSettings = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Compute global feature importance across all clients."""
    clients_df, bundle = _load_clients_and_bundle(
        Portfolio(spark, data_dir, config), registry_dir
    )
    return explanations.compute_global_importance(clients_df, bundle.model)


def feature_effects(
    spark: SparkSession,
    data_dir: str,
    config: DataSettings = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Summarize the direction and size of each feature's effect on the score for low, high or categorical values."""
    clients_df, bundle = _load_clients_and_bundle(
        Portfolio(spark, data_dir, config), registry_dir
    )
    return explanations.summarize_feature_effects(materialize(clients_df), bundle.model)


def apply_credit_policy(
    spark: SparkSession, data_dir: str, serving_config: ServingSettings = None
) -> DataFrame:
    """Map logged scores to a predicted class and a recommendation using the versioned policy.

    Both are null for invalid scores.
    """
    classified_df = with_columns(
        read_deduplicated(spark, data_dir, "prediction_log", "risk_score"),
        score_valid=numbers.is_valid_score(),
        predicted_class=policy.predicted_class_expr(),
    )
    return policy.apply_policy(
        classified_df, ServingConfig.load(serving_config).policy
    ).drop("risk_score")


def signed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert application form dates to the signed day offsets that the cleaning rules expect."""
    predictions_df = read_deduplicated(
        spark,
        data_dir,
        "prediction_log",
        "predicted_at",
        "birth_date",
        "employed_since",
    )
    return predictions_df.selectExpr(
        "prediction_id",
        f"{numbers.utc_date_diff('birth_date', 'predicted_at')} AS days_birth",
        f"{numbers.utc_date_diff('employed_since', 'predicted_at')} AS days_employed",
    )


def score_decide_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: DataSettings = None,
    serving_config: ServingSettings = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Compute a score and a recommendation for each request, plus the top factors for manual reviews.

    Publishes ``decisions`` and ``decision_explanations``. Invalid requests appear in ``decisions`` with a
    rejection reason instead of a result.
    """
    portfolio = Portfolio(spark, data_dir, config)
    settings = ServingConfig.load(serving_config)
    routed_df, history = run_concurrently(
        spark,
        lambda: materialize(
            requests.route_requests(
                _read_requests(spark, data_dir), portfolio.base_table
            )
        ),
        PublicationLog(spark, data_dir, registry_dir).history,
    )
    bundle = history.current()
    decisions_df = materialize(
        decisions.answer_with_bundle(routed_df, bundle, settings)
    )
    warehouse = Warehouse(spark, out_dir)
    warehouse.publish(
        {
            DECISIONS: with_columns(decisions_df, top_features="factors.feature").drop(
                "factors"
            ),
            EXPLANATIONS: decisions.explain(
                *bundles.resolve_serving_inputs(decisions_df, bundle)
            ),
        }
    )
    return warehouse.read(DECISIONS).select(
        "request_id",
        "status",
        "model_version",
        "risk_score",
        "predicted_class",
        "recommendation",
        "policy_version",
        "top_features",
    )
