"""Streaming jobs for production monitoring: daily decision metrics and per-loan state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.config import (
    MonitoringConfig,
    MonitoringSettings,
    OutcomeRules,
    ServingConfig,
    ServingSettings,
)
from riskloom.functions.numbers import is_valid_score, utc_date
from riskloom.operators.frames import aggregate
from riskloom.operators.lookups import prefilter_by_ids, salted_join
from riskloom.operators.outcomes import in_observation_window_expr
from riskloom.operators.policy import recommendation_count_exprs
from riskloom.schemas import OUTCOME_COLUMNS, PREDICTION_COLUMNS
from riskloom.session import run_concurrently, materialize, resolve_output_dir
from riskloom.sources.tables import stream_table
from riskloom.streaming.runner import deduplicate_stream, run_stream
from riskloom.streaming.tables import LookupTable, UpsertTable

_KEY = ["prediction_id"]
_LOAN_COLUMNS = ("prediction_id", "predicted_at")
_REPORT_COLUMNS = ("outcome_id", "prediction_id", "observed_at", "days_past_due")
# Aggregations that merge per-report values and the results of earlier batches into a loan's state.
_LOAN_STATE_AGGS = {
    "reports": "sum(reports)",
    "worst_days_past_due": "max(worst_days_past_due)",
    "latest": "max(latest)",
    "defaulted_at": "min(defaulted_at)",
}


def daily_decisions_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    serving_config: ServingSettings = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert daily recommendation counts and mean scores. Late-arriving predictions count towards their event date."""
    root = resolve_output_dir(spark, out_dir)
    policy = ServingConfig.load(serving_config).policy
    predictions = stream_table(
        spark, data_dir, "prediction_log", PREDICTION_COLUMNS
    ).selectExpr(
        "prediction_id",
        f"string({utc_date('predicted_at')}) AS day",
        "model_version",
        "risk_score",
    )
    keys = ["day", "model_version"]
    daily_stats = aggregate(
        deduplicate_stream(predictions, "prediction_id"),
        keys,
        predictions="count(*)",
        invalid_scores=f"count_if(NOT {is_valid_score()})",
        **recommendation_count_exprs(policy),
        mean_score=f"avg(IF({is_valid_score()}, risk_score, NULL))",
    )
    table = UpsertTable(spark, f"{root}/daily_decisions", daily_stats.schema, keys)
    run_stream(
        daily_stats,
        table.upsert,
        f"{root}/_progress/daily_decisions",
        output_mode="update",
        every=every,
    )
    return table.read()


def outcome_state_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    monitoring_config: MonitoringSettings = None,
    every: str | None = None,
) -> DataFrame:
    """Join arrears reports to granted loans, regardless of arrival order, and upsert each loan's state.

    Each report is matched exactly once: either on arrival, or after being buffered in ``early_reports`` until
    its loan arrives. Spark's built-in stream-stream join would send all reports for a loan to a single task.
    """
    root = resolve_output_dir(spark, out_dir)
    rules = MonitoringConfig.load(monitoring_config).outcomes
    loan_stream = (
        stream_table(spark, data_dir, "prediction_log", PREDICTION_COLUMNS)
        .filter("granted")
        .select(*_LOAN_COLUMNS)
    )
    report_stream = (
        stream_table(spark, data_dir, "loan_outcomes", OUTCOME_COLUMNS)
        .select(*_REPORT_COLUMNS)
        .dropna()
    )
    events = deduplicate_stream(loan_stream, "prediction_id").unionByName(
        deduplicate_stream(report_stream, "outcome_id"), allowMissingColumns=True
    )
    loans = LookupTable(spark, f"{root}/loans", loan_stream.schema, _KEY)
    early_reports = LookupTable(
        spark, f"{root}/early_reports", report_stream.schema, [*_KEY, "outcome_id"]
    )
    states = UpsertTable(
        spark,
        f"{root}/loan_states",
        _compute_state_deltas(events, rules).schema,
        _KEY,
        _LOAN_STATE_AGGS,
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        new_loans = batch.filter("outcome_id IS NULL").select(*_LOAN_COLUMNS)
        new_reports = batch.filter("outcome_id IS NOT NULL").select(*_REPORT_COLUMNS)
        known_loans = prefilter_by_ids(loans.before(batch_id), new_reports, *_KEY)
        buffered_reports = prefilter_by_ids(
            early_reports.before(batch_id), new_loans, *_KEY
        )
        joined_reports = materialize(
            salted_join(new_reports, new_loans.unionByName(known_loans), _KEY)
        )
        buffered_matches = salted_join(buffered_reports, new_loans, _KEY, "inner")
        matches = joined_reports.filter("predicted_at IS NOT NULL").unionByName(
            buffered_matches
        )
        deltas = _compute_state_deltas(
            matches.unionByName(new_loans, allowMissingColumns=True), rules
        )

        def get_unmatched_reports(reports: DataFrame) -> DataFrame:
            available_loans = new_loans.unionByName(
                prefilter_by_ids(loans.before(batch_id), reports, *_KEY)
            )
            return (
                salted_join(reports, available_loans, _KEY)
                .filter("predicted_at IS NULL")
                .select(*_REPORT_COLUMNS)
            )

        run_concurrently(
            spark,
            lambda: loans.add(new_loans, batch_id),
            lambda: early_reports.add(
                joined_reports.filter("predicted_at IS NULL"),
                batch_id,
                get_unmatched_reports,
            ),
            lambda: states.upsert(deltas, batch_id),
        )

    run_stream(events, write_batch, f"{root}/_progress/loan_states", every=every)
    latest_dpd_sql = "latest.days_past_due AS latest_days_past_due"
    return states.read().selectExpr(
        *_KEY, "reports", "worst_days_past_due", latest_dpd_sql, "defaulted_at"
    )


def _compute_state_deltas(loans: DataFrame, rules: OutcomeRules) -> DataFrame:
    """Compute per-loan state deltas from rows that each hold a loan and at most one new report."""
    in_window = in_observation_window_expr(rules)
    report_metrics = loans.selectExpr(
        *_KEY,
        f"IF({in_window}, 1L, 0L) AS reports",
        f"IF({in_window}, days_past_due, NULL) AS worst_days_past_due",
        f"IF({in_window}, struct(observed_at, days_past_due), NULL) AS latest",
        f"IF({in_window} AND days_past_due >= {rules.default_days_past_due}, observed_at, NULL) AS defaulted_at",
    )
    return aggregate(report_metrics, _KEY, **_LOAN_STATE_AGGS)
