"""Feature screening jobs: measure predictive power for default and detect collinearity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from riskloom.config import DataSettings
from riskloom.functions.numbers import mean_of_non_null, days_to_years
from riskloom.functions.sql import first_matching_label, is_in
from riskloom.operators import correlation, history, strength
from riskloom.operators.base_table import with_history
from riskloom.operators.cleaning import APPLICANT_RULES, clean_categories
from riskloom.operators.frames import (
    Columns,
    aggregate,
    with_columns,
    rank_top_n,
    union_with_label,
)
from riskloom.operators.lookups import settle
from riskloom.operators.profiling import profile_nulls_and_constants
from riskloom.plans.portfolio import Portfolio
from riskloom.schemas import (
    CATEGORICAL_FEATURES,
    CLIENT_ID,
    FEATURES,
    NUMERIC_FEATURES,
    EXTERNAL_SCORES,
    TARGET,
    get_numeric_columns,
    get_string_columns,
)
from riskloom.session import run_concurrently
from riskloom.sources.warehouse import Warehouse

# Input columns for each analysis.
BUREAU_CANDIDATES = (
    "bureau_credit_count",
    "bureau_active_rate",
    "bureau_closed_rate",
    "bureau_avg_days_credit",
    "bureau_last_days_credit",
    "bureau_debt_credit_ratio",
    "bureau_overdue_count",
)
RAW_CANDIDATES = (
    "ext_source_2",
    "region_rating_client",
    "region_rating_client_w_city",
    "def_30_cnt_social_circle",
    "def_60_cnt_social_circle",
    "amt_credit",
    "amt_goods_price",
    "amt_annuity",
    "amt_income_total",
)
RAW_VARIABLES = {
    **{name: name for name in RAW_CANDIDATES},
    "age": days_to_years("days_birth"),
    "ext_source_mean": mean_of_non_null(EXTERNAL_SCORES),
}
COLLINEARITY_CANDIDATES = (
    "ext_source_2",
    "ext_source_mean",
    "age",
    "years_employed",
    "region_rating_client_w_city",
    "def_60_cnt_social_circle",
    "amt_credit",
    "amt_annuity",
    "amt_income_total",
    "fe_credit_income_percent",
    "fe_annuity_income_percent",
    "prev_refused_rate",
    "bureau_active_rate",
    "bureau_debt_credit_ratio",
    "inst_late_payment_rate",
)
BINNED_FEATURES = (
    "ext_source_mean",
    "ext_source_2",
    "age",
    "years_employed",
    "fe_annuity_income_percent",
    "amt_credit",
    "cnt_fam_members",
    "prev_refused_rate",
    "bureau_debt_credit_ratio",
    "inst_late_payment_rate",
)
RANKED_CATEGORIES = ("name_education_type", "code_gender", "occupation_type")
FLAGS_AND_COUNTS = (
    "days_employed_anom",
    "has_prev_app",
    "has_bureau",
    "has_installments_history",
    "cnt_fam_members",
    "cnt_children",
)
BAND_EDGES = {
    "age": (20, 30, 40, 50, 60, 70),
    "inst_late_payment_rate": (-0.001, 0, 0.05, 0.1, 0.25, 0.5, 1),
}


def _fill_missing_exprs(features: Sequence[str]) -> dict[str, str]:
    return {name: f"coalesce({name}, 'Missing')" for name in features}


def explore_previous(
    spark: SparkSession, data_dir: str, config: DataSettings = None
) -> DataFrame:
    """Build per-client candidate features from raw previous applications."""
    return history.build_previous_candidate_features(
        Portfolio(spark, data_dir, config).source("previous")
    )


def explore_bureau(
    spark: SparkSession, data_dir: str, config: DataSettings = None
) -> DataFrame:
    """Build per-client candidate features from credit bureau records."""
    return history.build_bureau_candidate_features(
        Portfolio(spark, data_dir, config).cleaned("bureau")
    )


def explore_installments(
    spark: SparkSession, data_dir: str, config: DataSettings = None
) -> DataFrame:
    """Build per-client candidate features for late and underpaid instalments."""
    return history.build_installment_candidate_features(
        Portfolio(spark, data_dir, config).cleaned("installments")
    )


def candidate_strength(
    spark: SparkSession, data_dir: str, config: DataSettings = None
) -> DataFrame:
    """Rank each history table's candidate features by their correlation with default.

    Clients without previous applications are excluded for that table; for the others, nulls are filled with 0.
    """
    portfolio = Portfolio(spark, data_dir, config)
    installment_features = history.build_installment_candidate_features(
        portfolio.clean_histories["installments"]
    )
    candidates = {
        "previous": history.build_previous_candidate_features(
            portfolio.histories["previous"]
        ),
        "bureau": history.build_bureau_candidate_features(
            portfolio.clean_histories["bureau"]
        ).select(CLIENT_ID, *BUREAU_CANDIDATES),
        "installments": with_columns(
            installment_features, has_installments_history="1"
        ),
    }
    clients = portfolio.applications.select(CLIENT_ID, TARGET)
    feature_exprs = {}
    source_conditions = {}
    for role, features in candidates.items():
        feature_names = features.drop(CLIENT_ID).columns
        clients = clients.join(features, CLIENT_ID, "left")
        feature_exprs |= {
            name: name if role == "previous" else f"coalesce({name}, 0)"
            for name in feature_names
        }
        source_conditions[portfolio.config.sources.by_role()[role]] = is_in(
            "feature", feature_names
        )
    correlations = with_columns(
        correlation.target_correlations(clients, feature_exprs),
        source=first_matching_label(source_conditions),
    )
    return correlation.rank_correlations(correlations, "source").selectExpr(
        "source", "feature AS candidate", "clients", "correlation", "position"
    )


def pearson_target(
    spark: SparkSession, data_dir: str, config: DataSettings = None
) -> DataFrame:
    """Rank the numeric columns by their Pearson correlation with default, before and after feature engineering."""
    portfolio = Portfolio(spark, data_dir, config)
    applications = portfolio.applications
    correlations_by_stage = {
        "raw": correlation.target_correlations(
            applications, get_numeric_columns(applications.drop(TARGET))
        ),
        "abt": correlation.target_correlations(portfolio.base_table, NUMERIC_FEATURES),
    }
    return correlation.rank_correlations(
        union_with_label(correlations_by_stage, "stage"), "stage"
    )


def correlation_matrix(
    spark: SparkSession, data_dir: str, config: DataSettings = None
) -> DataFrame:
    """Compute all pairwise correlations among the raw candidate variables."""
    return correlation.correlation_matrix(
        Portfolio(spark, data_dir, config).applications, RAW_VARIABLES
    )


def collinear_pairs(
    spark: SparkSession, data_dir: str, config: DataSettings = None
) -> DataFrame:
    """Find highly correlated pairs of base-table features, where one of the two is redundant."""
    clients = Portfolio(spark, data_dir, config).base_table
    return correlation.collinear_pairs(clients, COLLINEARITY_CANDIDATES)


def cramers_v(
    spark: SparkSession, data_dir: str, config: DataSettings = None
) -> DataFrame:
    """Compute Cramér's V between each raw string column and the target."""
    applications = Portfolio(spark, data_dir, config).applications
    features = get_string_columns(applications)
    return strength.compute_cramers_v(
        features, strength.count_classes_by_category(applications, features)
    )


def default_rate_by_category(
    spark: SparkSession, data_dir: str, config: DataSettings = None
) -> DataFrame:
    """Return the top 15 categories by default rate (minimum 200 clients) for each cleaned categorical feature."""
    portfolio = Portfolio(spark, data_dir, config)
    cleaned = clean_categories(portfolio.applications, portfolio.config.cleaning)
    return strength.find_riskiest_categories(
        strength.count_classes_by_category(cleaned, CATEGORICAL_FEATURES)
    )


def default_rate_by_value(
    spark: SparkSession, data_dir: str, config: DataSettings = None
) -> DataFrame:
    """Compute client count and default rate by employment sentinel flag, history flags, family size and child count."""
    return strength.compute_default_rate_by_value(
        Portfolio(spark, data_dir, config).base_table, FLAGS_AND_COUNTS
    )


def default_rate_by_band(
    spark: SparkSession, data_dir: str, config: DataSettings = None
) -> DataFrame:
    """Compute the default rate by age band and by late-payment rate band."""
    portfolio = Portfolio(spark, data_dir, config)
    clients = portfolio.applications.selectExpr(
        CLIENT_ID, TARGET, f"{APPLICANT_RULES['age']} AS age"
    )
    return strength.compute_default_rate_by_band(
        with_history(clients, "installments", portfolio.cleaned("installments")),
        BAND_EDGES,
    )


def woe_numeric(
    spark: SparkSession, data_dir: str, config: DataSettings = None
) -> DataFrame:
    """Compute the weight of evidence per decile for ten numeric features."""
    clients = Portfolio(spark, data_dir, config).stored_columns(
        TARGET, *BINNED_FEATURES
    )
    return strength.compute_weight_of_evidence(
        strength.count_classes_by_quantile_bin(clients, BINNED_FEATURES)
    )


def woe_categorical(
    spark: SparkSession, data_dir: str, config: DataSettings = None
) -> DataFrame:
    """Compute the weight of evidence per category, before and after cleaning."""
    portfolio = Portfolio(spark, data_dir, config)
    cleaned = clean_categories(portfolio.applications, portfolio.config.cleaning)
    counts_by_stage = {
        "raw": strength.count_classes_by_category(
            portfolio.applications, _fill_missing_exprs(CATEGORICAL_FEATURES)
        ),
        "clean": strength.count_classes_by_category(cleaned, CATEGORICAL_FEATURES),
    }
    return strength.compute_weight_of_evidence(
        union_with_label(counts_by_stage, "stage")
    )


def _rank_by_information_value(
    clients: DataFrame, numeric_features: Columns, categorical_features: Sequence[str]
) -> DataFrame:
    features = [*numeric_features, *categorical_features]
    information_values = strength.compute_information_values(
        features,
        strength.compute_weight_of_evidence(
            strength.count_classes_by_quantile_bin(clients, numeric_features)
        ),
        strength.compute_weight_of_evidence(
            strength.count_classes_by_category(
                clients, _fill_missing_exprs(categorical_features)
            )
        ),
    )
    return rank_top_n(information_values, [desc("iv"), "feature"], len(features))


def iv_ranking(
    spark: SparkSession, data_dir: str, config: DataSettings = None
) -> DataFrame:
    """Rank thirteen base-table features by information value and label their predictive strength."""
    clients = Portfolio(spark, data_dir, config).stored_columns(
        TARGET, *BINNED_FEATURES, *RANKED_CATEGORIES
    )
    return _rank_by_information_value(clients, BINNED_FEATURES, RANKED_CATEGORIES)


def raw_iv_ranking(
    spark: SparkSession, data_dir: str, config: DataSettings = None
) -> DataFrame:
    """Rank the raw candidate variables and string columns by information value to decide which are worth cleaning."""
    applications = Portfolio(spark, data_dir, config).applications
    return _rank_by_information_value(
        applications, RAW_VARIABLES, get_string_columns(applications)
    )


def feature_screening_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: DataSettings = None,
) -> DataFrame:
    """Publish quality and strength metrics for each of the 42 features, with the supporting bins and correlations."""
    clients = Portfolio(spark, data_dir, config).stored_columns(
        CLIENT_ID, TARGET, *FEATURES
    )
    return publish_screening(Warehouse(spark, out_dir), clients)


def _require_unique_clients(clients: DataFrame) -> None:
    duplicate = (
        aggregate(clients, [CLIENT_ID], rows="count(*)").filter("rows > 1").first()
    )
    if duplicate is not None:
        raise ValueError(
            f"Client {duplicate[CLIENT_ID]} appears {duplicate.rows} times in the base table."
        )


def publish_screening(warehouse: Warehouse, clients: DataFrame) -> DataFrame:
    """Screen the features of a stored base table and publish the report with its supporting tables."""
    _, quality, bin_counts, category_counts, corr_matrix = run_concurrently(
        warehouse.spark,
        lambda: _require_unique_clients(clients),
        lambda: settle(profile_nulls_and_constants(clients, FEATURES)),
        lambda: settle(
            strength.count_classes_by_quantile_bin(clients, NUMERIC_FEATURES)
        ),
        lambda: settle(
            strength.count_classes_by_category(clients, CATEGORICAL_FEATURES)
        ),
        lambda: settle(
            correlation.correlation_matrix(clients, (TARGET, *NUMERIC_FEATURES))
        ),
    )
    woe_tables = {
        "screening_bins": strength.compute_weight_of_evidence(bin_counts),
        "screening_categories": strength.compute_weight_of_evidence(category_counts),
    }
    feature_correlations = corr_matrix.selectExpr("variable_a AS feature", "*")
    collinear_features = correlation.filter_collinear(feature_correlations).filter(
        f"variable_b != '{TARGET}'"
    )

    report = quality.withColumnRenamed("column_name", "feature")
    for metrics in (
        feature_correlations.filter(f"variable_b = '{TARGET}'").select(
            "feature", "correlation"
        ),
        strength.compute_cramers_v(CATEGORICAL_FEATURES, category_counts).select(
            "feature", "cramers_v"
        ),
        strength.compute_information_values(FEATURES, *woe_tables.values()),
        aggregate(
            collinear_features,
            ["feature"],
            partners="sort_array(collect_list(variable_b))",
        ),
    ):
        report = report.join(metrics, "feature", "left")
    report = report.selectExpr(
        "feature",
        f"IF({is_in('feature', CATEGORICAL_FEATURES)}, 'categorical', 'numeric') AS kind",
        "null_pct",
        "is_constant",
        "correlation",
        "cramers_v",
        "iv",
        "strength",
        "coalesce(partners, array()) AS collinear_with",
    )
    warehouse.publish(
        {
            "feature_screening": report,
            **woe_tables,
            "screening_correlations": corr_matrix,
        }
    )
    return warehouse.read("feature_screening")
