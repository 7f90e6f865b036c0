"""Data quality and distribution profiling for the raw sources and the base table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.config import DataSettings
from riskloom.functions.numbers import days_to_years
from riskloom.operators import profiling
from riskloom.operators.base_table import INCOME_RATIOS
from riskloom.operators.frames import aggregate, with_columns, union_with_label
from riskloom.plans.portfolio import Portfolio
from riskloom.schemas import (
    CATEGORICAL_FEATURES,
    CLIENT_ID,
    NUMERIC_FEATURES,
    EXTERNAL_SCORES,
    TARGET,
)
from riskloom.session import run_concurrently, map_concurrently

# Expected unique key of each source table.
ROW_KEYS = {
    "application": (CLIENT_ID,),
    "previous": ("sk_id_prev",),
    "bureau": ("sk_id_bureau",),
    "installments": ("sk_id_prev", "num_instalment_version", "num_instalment_number"),
}
CLEAN_AMOUNTS = ("amt_income_total", "amt_credit", "amt_annuity")
RAW_AMOUNTS = (*CLEAN_AMOUNTS, "amt_goods_price")
TAIL_LEVELS = (0.5, 0.95, 0.99, 0.999, 1.0)


def column_quality_profile(
    spark: SparkSession, data_dir: str, config: DataSettings = None
) -> DataFrame:
    """Profile nulls, exact distinct counts and constant columns in the four sources and the base table."""
    portfolio = Portfolio(spark, data_dir, config)
    tables = {
        portfolio.config.base_table: portfolio.base_table,
        **portfolio.by_source_name(portfolio.raw),
    }
    return union_with_label(
        {name: profiling.profile_column_quality(df) for name, df in tables.items()},
        "table_name",
    )


def duplicate_audit(
    spark: SparkSession, data_dir: str, config: DataSettings = None
) -> DataFrame:
    """Count duplicate rows and duplicate keys in the four sources and the base table."""
    portfolio = Portfolio(spark, data_dir, config)
    base_counts = profiling.count_duplicates(portfolio.base_table, [CLIENT_ID])
    source_counts = {
        role: profiling.count_duplicates(df, ROW_KEYS[role])
        for role, df in portfolio.raw.items()
    }
    return union_with_label(
        {
            **portfolio.by_source_name(source_counts),
            portfolio.config.base_table: base_counts,
        },
        "table_name",
    )


def describe_sources(
    spark: SparkSession, data_dir: str, config: DataSettings = None
) -> DataFrame:
    """Compute exact summary statistics for every numeric column in the four sources, including sentinel values."""
    portfolio = Portfolio(spark, data_dir, config)
    tables = portfolio.by_source_name(portfolio.raw)
    summaries = map_concurrently(spark, profiling.describe, tables.values())
    return union_with_label(dict(zip(tables, summaries, strict=True)), "table_name")


def describe_base_table(
    spark: SparkSession, data_dir: str, config: DataSettings = None
) -> DataFrame:
    """Compute exact summary statistics for the numeric features to verify their ranges after cleaning."""
    return profiling.describe(
        Portfolio(spark, data_dir, config).stored_columns(*NUMERIC_FEATURES)
    )


def history_profile_approx(
    spark: SparkSession, data_dir: str, config: DataSettings = None
) -> DataFrame:
    """Profile the three large history tables in one scan each, using approximate distinct counts and quantiles."""
    portfolio = Portfolio(spark, data_dir, config)
    tables = portfolio.by_source_name(portfolio.histories)
    return union_with_label(
        {name: profiling.compute_approx_profile(df) for name, df in tables.items()},
        "table_name",
    )


def class_balance(
    spark: SparkSession, data_dir: str, config: DataSettings = None
) -> DataFrame:
    """Compute each class's share, class weight, and mean credit-to-income and annuity-to-income ratios."""
    return profiling.compute_class_balance(
        with_columns(
            Portfolio(spark, data_dir, config).clean_applications, **INCOME_RATIOS
        ),
        mean_credit_income="fe_credit_income_percent",
        mean_annuity_income="fe_annuity_income_percent",
    )


def employment_sentinel_audit(
    spark: SparkSession, data_dir: str, config: DataSettings = None
) -> DataFrame:
    """Count clients with the employment sentinel per raw income type and compare default rates with and without it.

    Shows whether the sentinel identifies a client segment rather than a data error, and so warrants its own flag.
    """
    portfolio = Portfolio(spark, data_dir, config)
    is_sentinel = f"days_employed <=> {portfolio.config.cleaning.no_job_sentinel}"
    return aggregate(
        portfolio.applications,
        ["name_income_type"],
        clients="count(*)",
        sentinel_clients=f"count_if({is_sentinel})",
        sentinel_share=f"count_if({is_sentinel}) / count(*)",
        sentinel_default_rate=f"avg({TARGET}) FILTER (WHERE {is_sentinel})",
        other_default_rate=f"avg({TARGET}) FILTER (WHERE NOT {is_sentinel})",
    )


def category_value_counts(
    spark: SparkSession, data_dir: str, config: DataSettings = None
) -> DataFrame:
    """Rank the raw values of the five categorical features, including nulls, by descending client count."""
    return profiling.rank_categories_by_count(
        Portfolio(spark, data_dir, config).applications, CATEGORICAL_FEATURES
    )


def amount_quantiles(
    spark: SparkSession, data_dir: str, config: DataSettings = None
) -> DataFrame:
    """Compute upper quantiles of the amount columns before and after cleaning to show the effect of the income cap."""
    portfolio = Portfolio(spark, data_dir, config)
    applications = portfolio.applications
    raw_quantiles, clean_quantiles = run_concurrently(
        spark,
        lambda: profiling.build_quantile_table(applications, RAW_AMOUNTS, TAIL_LEVELS),
        lambda: profiling.build_quantile_table(
            portfolio.clean_applications, CLEAN_AMOUNTS, TAIL_LEVELS
        ),
    )
    return union_with_label(
        {"raw": raw_quantiles, "clean": clean_quantiles}, "stage"
    ).selectExpr(
        "stage", "column_name", "int(round(level * 1000)) AS per_mille", "value"
    )


def amount_box_stats(
    spark: SparkSession, data_dir: str, config: DataSettings = None
) -> DataFrame:
    """Compute box plot statistics and outlier counts for the raw amount columns on a log scale."""
    return profiling.compute_log_box_stats(
        Portfolio(spark, data_dir, config).applications, RAW_AMOUNTS
    )


def age_employment_histograms(
    spark: SparkSession, data_dir: str, config: DataSettings = None
) -> DataFrame:
    """Build 50-bin histograms of age and employment tenure, excluding the sentinel value from tenure."""
    portfolio = Portfolio(spark, data_dir, config)
    tenure_expr = f"nullif(days_employed, {portfolio.config.cleaning.no_job_sentinel})"
    return profiling.build_duration_histograms(
        portfolio.applications, {"age": "days_birth", "years_employed": tenure_expr}
    )


def density_by_target(
    spark: SparkSession, data_dir: str, config: DataSettings = None
) -> DataFrame:
    """Compute kernel density estimates of the external scores and age for each target class."""
    variables = {
        **{name: name for name in EXTERNAL_SCORES},
        "age": days_to_years("days_birth"),
    }
    return profiling.compute_kde_by_class(
        Portfolio(spark, data_dir, config).applications, variables
    )
