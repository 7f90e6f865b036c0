"""Baseline statistics of the training population and its scores, for comparison with single clients and batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.config import DataSettings, ModelConfig, ModelSettings
from riskloom.functions.sql import literal
from riskloom.operators import baseline
from riskloom.operators.cleaning import clean_categories
from riskloom.operators.profiling import build_quantile_table
from riskloom.operators.quantiles import PERCENTILES
from riskloom.plans.portfolio import Portfolio
from riskloom.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES, TARGET
from riskloom.sources.tables import read_table
from riskloom.sources.warehouse import Warehouse


def numeric_baseline(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: DataSettings = None,
    model_config: ModelSettings = None,
) -> DataFrame:
    """Compute overall and per-class statistics for every numeric feature and publish them with run metadata."""
    version = ModelConfig.load(model_config).version
    clients = Portfolio(spark, data_dir, config).stored_columns(
        TARGET, *NUMERIC_FEATURES
    )
    run_metadata_df = clients.selectExpr(
        f"{literal(version)} AS model_version",
        "current_timestamp() AS run_at",
        "count(*) AS clients",
        f"avg({TARGET}) AS default_rate",
    )
    stats_df = baseline.numeric_baseline(clients, NUMERIC_FEATURES)
    warehouse = Warehouse(spark, out_dir)
    warehouse.publish(
        {"numeric_baseline": stats_df, "numeric_baseline_run": run_metadata_df}
    )
    return warehouse.read("numeric_baseline").drop("percentiles")


def percentile_grid(
    spark: SparkSession, data_dir: str, config: DataSettings = None
) -> DataFrame:
    """Compute exact percentiles 0 to 100 for every numeric feature."""
    clients = Portfolio(spark, data_dir, config).stored_columns(*NUMERIC_FEATURES)
    quantiles_df = build_quantile_table(clients, NUMERIC_FEATURES, PERCENTILES)
    return quantiles_df.selectExpr(
        "column_name AS feature", "int(round(level * 100)) AS percentile", "value"
    )


def categorical_baseline(
    spark: SparkSession, data_dir: str, config: DataSettings = None
) -> DataFrame:
    """Compute each cleaned category's count, frequency and default rate."""
    portfolio = Portfolio(spark, data_dir, config)
    cleaned_df = clean_categories(portfolio.applications, portfolio.config.cleaning)
    return baseline.categorical_baseline(cleaned_df, CATEGORICAL_FEATURES)


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and percentiles 0 to 100 of each model version's finite holdout scores."""
    summary_df = baseline.distribution(
        read_table(spark, data_dir, "holdout_scores"), ["model_version"], "risk_score"
    )
    return summary_df.selectExpr(
        "model_version",
        "posexplode(quantiles) AS (percentile, value)",
        "value_count AS score_count",
        "missing_count",
        "mean",
        "std",
    )
