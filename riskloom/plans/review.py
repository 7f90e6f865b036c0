"""Manual review jobs: apply governance rules, draft narratives and build reports validated against the evidence."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from riskloom.config import DataSettings, ServingConfig, ServingSettings
from riskloom.functions.sql import literal
from riskloom.operators import drafting, explanations, review
from riskloom.operators.bundles import Bundle, resolve_serving_inputs
from riskloom.operators.frames import with_columns
from riskloom.operators.lookups import shuffle_join
from riskloom.operators.rendering import render_reports
from riskloom.plans.serving import (
    DECISIONS,
    EXPLANATIONS,
    PublicationLog,
    score_decide_batch,
)
from riskloom.schemas import CASE_COLUMNS
from riskloom.session import materialize
from riskloom.sources.tables import read_deduplicated, read_table
from riskloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

NARRATIVES = "review_narratives"
FAILED_DRAFTS = "review_failed_drafts"
REPORTS = "review_reports"
REFUSALS = "review_refusals"
DOCUMENTS = "review_documents"


def read_catalogue(spark: SparkSession, data_dir: str) -> review.FeatureCatalogue:
    return review.FeatureCatalogue(read_table(spark, data_dir, "feature_catalog"))


def _cases(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    base_columns = [
        name for name in CASE_COLUMNS if name not in ("case_id", "narrative")
    ]
    return read_deduplicated(spark, data_dir, "review_cases", *base_columns, *more)


def _read_governed_cases(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return review.apply_governance_rules(
        _cases(spark, data_dir, *more), read_catalogue(spark, data_dir)
    )


def _read_governed_cases_with_population(
    spark: SparkSession, data_dir: str, registry_dir: str | None
) -> DataFrame:
    """Read governed cases with the current bundle's population statistics per factor (null if there is no bundle)."""
    cases = _cases(spark, data_dir)
    _, bundle = resolve_serving_inputs(
        cases, PublicationLog(spark, data_dir, registry_dir).current()
    )
    return review.apply_governance_rules(
        review.with_population_stats(cases, bundle.reference),
        read_catalogue(spark, data_dir),
    )


def _validate_case_narratives(
    warehouse: Warehouse, governed_cases: DataFrame
) -> DataFrame:
    """Add a validation verdict to each case. A stored draft takes precedence over the case's own narrative."""
    if warehouse.has(NARRATIVES):
        drafts = warehouse.read(NARRATIVES).selectExpr(
            "case_id", "narrative AS drafted"
        )
        governed_cases = shuffle_join(
            governed_cases, drafts, "case_id", "left"
        ).selectExpr(
            "* EXCEPT (drafted, narrative)", "coalesce(drafted, narrative) AS narrative"
        )
    return review.with_narrative_validation(governed_cases).drop(
        "top_factors", "narrative"
    )


def _load_factors_and_bundle(
    spark: SparkSession, data_dir: str, registry_dir: str | None
) -> tuple[DataFrame, Bundle]:
    factors = review.explode_top_factors(
        read_deduplicated(spark, data_dir, "review_cases", "top_factors")
    )
    return resolve_serving_inputs(
        factors, PublicationLog(spark, data_dir, registry_dir).current()
    )


def _exclude_existing_cases(
    warehouse: Warehouse, table: str, cases: DataFrame
) -> DataFrame:
    return (
        shuffle_join(cases, warehouse.read(table), "case_id", "left_anti")
        if warehouse.has(table)
        else cases
    )


def _get_undrafted_cases(warehouse: Warehouse, governed_cases: DataFrame) -> DataFrame:
    return _exclude_existing_cases(
        warehouse, NARRATIVES, governed_cases.filter("ready").drop("narrative")
    )


def _publish_drafts(warehouse: Warehouse, drafts: DataFrame) -> DataFrame:
    """Validate the drafts and append the accepted ones. Return all accepted drafts plus this run's failures."""
    columns = (
        "case_id",
        "prompt_version",
        "drafted_by",
        "narrative",
        "verdict",
        "drafting_error",
    )
    validated = materialize(review.with_narrative_validation(drafts).select(*columns))
    tables = {
        NARRATIVES: validated.filter("verdict = 'ok'"),
        FAILED_DRAFTS: validated.filter("verdict != 'ok'"),
    }
    warehouse.publish(tables, append=[NARRATIVES])
    return warehouse.read(NARRATIVES).unionByName(warehouse.read(FAILED_DRAFTS))


def _publish_reports(warehouse: Warehouse, governed_cases: DataFrame) -> None:
    validated = materialize(
        _validate_case_narratives(
            warehouse, _exclude_existing_cases(warehouse, REPORTS, governed_cases)
        )
    )
    tables = {
        REPORTS: review.assemble_reports(validated),
        REFUSALS: review.get_rejected_cases(validated, ["case_id"]),
    }
    warehouse.publish(tables, append=[REPORTS])


def factor_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Compare factor values with the training population. Factors without a reference are also published as errors."""
    factors, bundle = _load_factors_and_bundle(spark, data_dir, registry_dir)
    comparison = explanations.compare_with_population(factors, bundle.reference)
    errors = comparison.filter("feature_kind = 'unreferenced'").selectExpr(
        "case_id",
        "original_rank",
        "feature",
        f"{literal(f'{bundle.bundle_id} has no reference for it')} AS error",
    )
    warehouse = Warehouse(spark, out_dir)
    if error_count := warehouse.publish({"factor_errors": errors})["factor_errors"]:
        log.error(
            "%d factors have no reference; see factor_errors in %s",
            error_count,
            warehouse.root,
        )
    return comparison.drop(
        "feature_value",
        "shap_value",
        "direction",
        *explanations.QUARTILE_AND_RATE_FIELDS,
    )


def contribution_bands(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Assign each factor's contribution to a band relative to the population's contributions for that feature."""
    factors, bundle = _load_factors_and_bundle(spark, data_dir, registry_dir)
    return explanations.with_contribution_bands(factors, bundle.reference).drop(
        "feature_value", "shap_value", "direction"
    )


def prepare_review_context(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each case against the feature catalogue and flag whether it is ready for drafting.

    Publishes the allowed factors to ``review_contexts`` and the excluded ones to ``review_exclusions`` for auditing.
    """
    governed_cases = materialize(
        _read_governed_cases(spark, data_dir).drop("top_factors")
    )
    valid_cases = governed_cases.filter("error IS NULL")
    Warehouse(spark, out_dir).publish(
        {
            "review_contexts": valid_cases.select(
                *review.CASE_FIELDS, "allowed_factors", "blocking_issues", "ready"
            ),
            "review_exclusions": valid_cases.selectExpr(
                "case_id", "catalog_version", "inline(excluded_factors)"
            ),
        }
    )
    return governed_cases.selectExpr(
        "case_id",
        "error",
        "array_size(allowed_factors) + array_size(excluded_factors) AS received_count",
        "array_size(allowed_factors) AS allowed_count",
        "array_size(excluded_factors) AS excluded_count",
        "blocking_issues",
        "ready",
    )


def governed_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich factors from the catalogue, rerank those allowed in reports and add an exclusion reason to the rest."""
    return review.explode_governed_factors(_read_governed_cases(spark, data_dir))


def validate_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each narrative matches the schema and covers exactly the allowed factors with matching directions."""
    return review.with_narrative_validation(
        _read_governed_cases(spark, data_dir, "narrative")
    ).select("case_id", "verdict")


def assemble_review_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a report for each valid case without one, record the rejected cases and return the report factors."""
    warehouse = Warehouse(spark, out_dir)
    _publish_reports(warehouse, _read_governed_cases(spark, data_dir, "narrative"))
    return review.explode_report_factors(warehouse.read(REPORTS))


def compose_drafting_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    serving_config: ServingSettings = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Build a request per ready case with allowed factors, population statistics, policy limits and response schema.

    Publishes ``drafting_requests``. Ready cases with an unknown prompt version go to ``cases_without_prompt``.
    """
    ready_cases = _read_governed_cases_with_population(
        spark, data_dir, registry_dir
    ).filter("ready")
    cases_with_requests = drafting.build_drafting_requests(
        ready_cases, ServingConfig.load(serving_config)
    )
    requests = materialize(
        cases_with_requests.selectExpr(
            "case_id",
            "prompt_version",
            "allowed_factors.feature AS features",
            "context",
            "message",
        )
    )
    warehouse = Warehouse(spark, out_dir)
    schema = literal(json.dumps(drafting.response_schema()))
    warehouse.publish(
        {
            "drafting_requests": with_columns(
                requests.filter("message IS NOT NULL"), response_schema=schema
            ),
            "cases_without_prompt": requests.filter("message IS NULL").select(
                "case_id", "prompt_version"
            ),
        }
    )
    return warehouse.read("drafting_requests")


def accept_drafting_replies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the drafting service's raw replies for ready cases, validate each narrative and store the valid ones.

    Run after ``compose_drafting_requests`` when the service is called in batch outside Spark. Reports
    assembled in the same ``out_dir`` use the accepted narratives.
    """
    warehouse = Warehouse(spark, out_dir)
    replies = drafting.parse_replies(
        read_deduplicated(spark, data_dir, "drafting_replies", "http_status", "body")
    )
    cases = _get_undrafted_cases(warehouse, _read_governed_cases(spark, data_dir))
    return _publish_drafts(warehouse, shuffle_join(cases, replies, "case_id"))


def draft_review_narratives(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    drafter: drafting.Drafter | None = None,
    serving_config: ServingSettings = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Draft and validate a narrative for every ready case, based on its governed context.

    ``drafter`` is an external LLM client, such as a ``ChatService``; if omitted, a fixed template
    generates the narrative. Accepted drafts are persisted, so a rerun retries only the failed cases.
    Reports assembled in the same ``out_dir`` use the accepted drafts.
    """
    warehouse = Warehouse(spark, out_dir)
    governed_cases = (
        _read_governed_cases_with_population(spark, data_dir, registry_dir)
        if drafter
        else _read_governed_cases(spark, data_dir)
    )
    drafts = drafting.draft_narratives(
        _get_undrafted_cases(warehouse, governed_cases),
        ServingConfig.load(serving_config),
        drafter,
    )
    return _publish_drafts(warehouse, drafts)


def render_review_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Render each report stored in ``out_dir`` as an HTML page, falling back to reports built from all valid cases.

    Pages are stored as rows of a single table to avoid writing millions of small files.
    """
    warehouse = Warehouse(spark, out_dir)
    if warehouse.has(REPORTS):
        reports = warehouse.read(REPORTS)
    else:
        reports = review.assemble_reports(
            _validate_case_narratives(
                warehouse, _read_governed_cases(spark, data_dir, "narrative")
            )
        )
    return warehouse.store(DOCUMENTS, render_reports(reports))


def manual_review_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: DataSettings = None,
    serving_config: ServingSettings = None,
    registry_dir: str | None = None,
    drafter: drafting.Drafter | None = None,
) -> DataFrame:
    """Run governance, drafting and rendering for every request that scoring routed to manual review.

    Reads the decisions in ``out_dir``, running batch scoring first if they are missing, and writes to the
    ``review_desk`` subdirectory. Returns one row per case with its HTML page or rejection reason. A rerun drafts
    narratives only for cases without an accepted draft.
    """
    scoring_warehouse = Warehouse(spark, out_dir)
    settings = ServingConfig.load(serving_config)
    if not scoring_warehouse.has(DECISIONS):
        score_decide_batch(
            spark,
            data_dir,
            scoring_warehouse.root,
            config,
            serving_config,
            registry_dir,
        )
    prompt_version = settings.drafting.prompt_version
    cases = review.build_review_cases(
        scoring_warehouse.read(DECISIONS),
        scoring_warehouse.read(EXPLANATIONS),
        prompt_version,
    )
    governed_cases = materialize(
        review.apply_governance_rules(cases, read_catalogue(spark, data_dir))
    )

    review_warehouse = Warehouse(spark, f"{scoring_warehouse.root}/review_desk")
    _publish_drafts(
        review_warehouse,
        drafting.draft_narratives(
            _get_undrafted_cases(review_warehouse, governed_cases), settings, drafter
        ),
    )
    _publish_reports(review_warehouse, governed_cases)
    pages = review_warehouse.store(
        DOCUMENTS, render_reports(review_warehouse.read(REPORTS))
    )
    return pages.unionByName(review_warehouse.read(REFUSALS), allowMissingColumns=True)
