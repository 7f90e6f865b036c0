"""Streaming jobs for scoring requests and review cases, built on the same operators as the batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.config import DataSettings, ServingConfig, ServingSettings
from riskloom.operators import decisions, drafting, review
from riskloom.operators.bundles import BundleHistory, resolve_serving_inputs
from riskloom.operators.frames import with_columns, create_local_dataframe
from riskloom.operators.lookups import prefilter_by_ids
from riskloom.operators.rendering import render_reports
from riskloom.operators.requests import route_requests
from riskloom.plans.portfolio import Portfolio
from riskloom.plans.review import read_catalogue
from riskloom.plans.serving import PublicationLog
from riskloom.schemas import CASE_COLUMNS, CLIENT_ID, FEATURES, REQUEST_COLUMNS
from riskloom.session import (
    run_concurrently,
    map_concurrently,
    materialize,
    resolve_output_dir,
)
from riskloom.sources.layout import SMALL_PAGE_OPTIONS, range_partition_by_keys
from riskloom.sources.tables import stream_table
from riskloom.sources.warehouse import Warehouse
from riskloom.streaming.runner import deduplicate_stream, follower, run_stream
from riskloom.streaming.tables import AppendTable


class _BundleWatcher:
    """Replays the publication log when it changes and records each publication's outcome, including rejections."""

    def __init__(self, publications: PublicationLog, warehouse: Warehouse) -> None:
        self._publications = publications
        self._warehouse = warehouse
        self._seen: str | None = None
        self._history: BundleHistory | None = None

    def history(self) -> BundleHistory:
        fingerprint = self._publications.fingerprint()
        if fingerprint != self._seen:
            self._history, self._seen = self._publications.history(), fingerprint
            outcomes = self._history.replay.select(
                "publication_id", "published_at", "bundle_id", "outcome", "defects"
            )
            self._warehouse.publish({"publication_outcomes": outcomes})
        return self._history


class _ScoringStream:
    """Scores the request stream, writing decisions to ``answers`` and manual review cases to ``queue``."""

    def __init__(self, warehouse: Warehouse, settings: ServingConfig) -> None:
        self._warehouse = warehouse
        self._settings = settings
        spark = warehouse.spark
        empty_df = create_local_dataframe(spark, [], decisions.answer_schema().toDDL())
        cases = self._cases(
            empty_df, decisions.explain(*resolve_serving_inputs(empty_df, None))
        )
        self.answers = AppendTable(
            spark, f"{warehouse.root}/streamed_decisions", empty_df.schema
        )
        self.queue = AppendTable(
            spark, f"{warehouse.root}/manual_reviews", cases.schema
        )

    def _cases(self, answers: DataFrame, explanations: DataFrame) -> DataFrame:
        return review.build_review_cases(
            answers, explanations, self._settings.drafting.prompt_version
        ).drop("narrative")

    def run(
        self, portfolio: Portfolio, registry_dir: str | None, every: str | None
    ) -> None:
        spark = portfolio.spark
        warehouse = self._warehouse
        watcher = _BundleWatcher(
            PublicationLog(spark, portfolio.data_dir, registry_dir), warehouse
        )

        def snapshot_clients() -> DataFrame:
            partitioned = range_partition_by_keys(
                portfolio.stored_columns(CLIENT_ID, *FEATURES), CLIENT_ID
            )
            warehouse.publish(
                {"served_clients": partitioned}, options=SMALL_PAGE_OPTIONS
            )
            return warehouse.read("served_clients")

        def write_batch(requests: DataFrame, batch_id: int) -> None:
            requests = materialize(requests)
            history = watcher.history()
            requested_clients = prefilter_by_ids(
                clients, requests.selectExpr(f"customer_id AS {CLIENT_ID}"), CLIENT_ID
            )
            routed = materialize(route_requests(requests, requested_clients))
            self.answers.append(
                decisions.answer_as_of_arrival(routed, history, self._settings),
                batch_id,
            )
            # Build the queue from persisted answers so the tables stay consistent if the job stops between writes.
            stored_answers = self.answers.read(batch_id)
            self.queue.append(
                self._cases(
                    stored_answers,
                    decisions.explain_as_of_arrival(stored_answers, history),
                ),
                batch_id,
            )

        clients, _ = run_concurrently(spark, snapshot_clients, watcher.history)
        request_stream = stream_table(
            spark, portfolio.data_dir, "scoring_requests", REQUEST_COLUMNS
        )
        checkpoint_dir = f"{warehouse.root}/_progress/streamed_decisions"
        run_stream(
            deduplicate_stream(request_stream, "request_id"),
            write_batch,
            checkpoint_dir,
            every=every,
        )


def score_decide_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: DataSettings = None,
    serving_config: ServingSettings = None,
    registry_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Produce one decision per request, using the bundle that was active when the request was received.

    The publication log is checked before every micro-batch, so new bundles load without a restart and an invalid
    bundle leaves the last valid one active. Stored client features are snapshotted at the start of the run. Manual
    review cases are queued with their evidence for ``manual_review_stream``.
    """
    scoring = _ScoringStream(
        Warehouse(spark, out_dir), ServingConfig.load(serving_config)
    )
    scoring.run(Portfolio(spark, data_dir, config), registry_dir, every)
    return scoring.answers.read().selectExpr(
        "request_id",
        "status",
        "bundle_id",
        "risk_score",
        "predicted_class",
        "recommendation",
        "factors.feature AS top_features",
    )


def manual_review_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: DataSettings = None,
    serving_config: ServingSettings = None,
    registry_dir: str | None = None,
    drafter: drafting.Drafter | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score requests as in ``score_decide_stream``, then build and render a report for each manual review case.

    A second stream consumes the queue, so narrative drafting never blocks decisions. Cases that are not ready or
    fail narrative validation are stored with the failure reason. Returns each case's factors with the population
    statistics of the bundle that scored it.
    """
    settings = ServingConfig.load(serving_config)
    warehouse = Warehouse(spark, out_dir)
    scoring = _ScoringStream(warehouse, settings)
    catalogue = read_catalogue(spark, data_dir)

    def draft_and_validate(cases: DataFrame) -> DataFrame:
        governed = review.apply_governance_rules(cases, catalogue)
        drafted = drafting.draft_narratives(governed.filter("ready"), settings, drafter)
        return review.with_narrative_validation(
            drafted.unionByName(governed.filter("NOT ready"), allowMissingColumns=True)
        )

    def build_outputs(validated_cases: DataFrame) -> dict[str, DataFrame]:
        reports = review.assemble_reports(validated_cases, "bundle_id", "drafted_by")
        return {
            "review_reports": reports,
            "review_pages": render_reports(reports),
            "review_failures": review.get_rejected_cases(
                validated_cases, [*queued_cases.columns, "drafting_error"]
            ),
            "review_factors": _explode_case_factors(validated_cases),
        }

    def write_batch(cases: DataFrame, batch_id: int) -> None:
        outputs = build_outputs(materialize(draft_and_validate(cases)))
        map_concurrently(
            spark, lambda name: tables[name].append(outputs[name], batch_id), outputs
        )

    queued_cases = scoring.queue.stream()
    schema_dfs = build_outputs(draft_and_validate(queued_cases))
    tables = {
        name: AppendTable(spark, f"{warehouse.root}/streamed_{name}", df.schema)
        for name, df in schema_dfs.items()
    }
    checkpoint_dir = f"{warehouse.root}/_progress/streamed_reviews"
    with follower(queued_cases, write_batch, checkpoint_dir, every=every):
        scoring.run(Portfolio(spark, data_dir, config), registry_dir, every)
    return tables["review_factors"].read()


def _explode_case_factors(validated_cases: DataFrame) -> DataFrame:
    """Return one row per case and factor. Statistics are null for factors that do not appear in a report."""
    exploded = validated_cases.selectExpr(
        "*", "posexplode(top_factors.feature) AS (place, feature)"
    )
    reported_factor_expr = "IF(verdict = 'ok', get(filter(allowed_factors, f -> f.original_rank = place + 1), 0), NULL)"
    stat_fields = (
        "band_high",
        "percentile_low",
        "percentile_high",
        "category_frequency",
        "category_default_rate",
    )
    return with_columns(exploded, shown=reported_factor_expr).selectExpr(
        "case_id AS request_id",
        "place + 1 AS original_rank",
        "feature",
        "bundle_id",
        "IF(verdict = 'ok', 'reports', 'failed') AS destination",
        "shown.report_rank",
        "shown.shap_value AS contribution",
        *(f"shown.population.{name}" for name in stat_fields),
        *(f"shown.population.{name} AS population_{name}" for name in ("p25", "p75")),
    )


def review_queue_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Write one report per valid queued case, and quarantine invalid cases in full with the failure reason."""
    root = resolve_output_dir(spark, out_dir)
    catalogue = read_catalogue(spark, data_dir)
    cases = deduplicate_stream(
        stream_table(spark, data_dir, "review_cases", CASE_COLUMNS), "case_id"
    )
    validated_cases = review.with_narrative_validation(
        review.apply_governance_rules(cases, catalogue)
    )
    case_columns = list(CASE_COLUMNS)
    reports = AppendTable(
        spark, f"{root}/queue_reports", review.assemble_reports(validated_cases).schema
    )
    failures = AppendTable(
        spark,
        f"{root}/queue_failures",
        review.get_rejected_cases(validated_cases, case_columns).schema,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        reports.append(review.assemble_reports(batch_df), batch_id)
        failures.append(review.get_rejected_cases(batch_df, case_columns), batch_id)

    run_stream(
        validated_cases, write_batch, f"{root}/_progress/review_queue", every=every
    )
    reported_cases = reports.read().selectExpr(
        "case_id",
        "'reports' AS destination",
        "string(NULL) AS reason",
        "size(factors_increasing_score) AS increasing_factors",
        "size(factors_reducing_score) AS reducing_factors",
    )
    rejected_cases = failures.read().selectExpr(
        "case_id", "'failed' AS destination", "reason"
    )
    return reported_cases.unionByName(rejected_cases, allowMissingColumns=True)
