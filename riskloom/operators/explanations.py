"""Explain client scores with SHAP contributions and compare their factors with the training population."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from riskloom.functions.sql import (
    array,
    array_literal,
    first_matching_label,
    is_in,
    literal,
    quoted,
    struct,
)
from riskloom.functions.text import decimal_number
from riskloom.models.shapley import base_value, contributions
from riskloom.models.trees import TreeModel
from riskloom.operators.frames import (
    COLUMN_NO,
    aggregate,
    with_bucket_index,
    with_columns,
    with_columns_evaluated_once,
    rank_top_n,
)
from riskloom.operators.lookups import join_local_lookup, settle
from riskloom.operators.quantiles import (
    DECILES,
    QuantileSpec,
    compute_column_quantiles,
    compute_quantiles,
    quantile_select_exprs,
)
from riskloom.schemas import require_columns
from riskloom.session import materialize

INCREASES = "increases_risk"
REDUCES = "reduces_risk"
CONTRIBUTION_PERCENTILES = (50, 75, 90, 95, 99)
PERCENTILE_KEYS = tuple(f"p{percentile:02d}" for percentile in range(101))

Reference = Mapping[str, Any]

# Maps each output column to the statistic copied from a numeric feature's reference.
_POPULATION_STAT_FIELDS = {
    "population_mean": "mean",
    "population_median": "median",
    "target_0_median": "target_0_median",
    "target_1_median": "target_1_median",
}
# Additional statistics used as review evidence. Older references do not include the rates.
QUARTILE_AND_RATE_FIELDS = ("p25", "p75", "rate_target_0", "rate_target_1")
# Formats the output of ``compare_with_population`` as report text.
COMPARISON_TEXT_SQL = """CASE
    WHEN percentile_low < percentile_high THEN format_string(
        'The training clients from percentile %.0f to %.0f have this value.', percentile_low, percentile_high)
    WHEN percentile_low IS NOT NULL THEN format_string(
        'The value lies at percentile %.0f of the training clients.', percentile_low)
    WHEN category_count > 0 THEN format_string(
        '%.1f%% of the training clients are in this category. %.1f%% of them defaulted, against %.1f%% of all.',
        100 * category_frequency, 100 * category_default_rate, 100 * population_default_rate)
    WHEN category_count = 0 THEN 'The model does not know this category.' END"""


def _with_contributions(
    clients: DataFrame, model: TreeModel, keep: Sequence[str]
) -> DataFrame:
    require_columns(clients, model.features, "The table to explain")
    return model.with_inputs(clients).select(
        *keep, contributions(model, "inputs").alias("contributions")
    )


def feature_contributions(
    clients: DataFrame, model: TreeModel, keep: Sequence[str]
) -> DataFrame:
    """Return one row per client and feature. ``base_value`` plus a client's contributions equals their log-odds."""
    return (
        _with_contributions(clients, model, keep)
        .selectExpr(*keep, "posexplode(contributions) AS (place, contribution)")
        .selectExpr(
            *keep,
            f"{array_literal(model.features)}[place] AS feature",
            "contribution",
            f"{literal(base_value(model))} AS base_value",
        )
    )


def with_top_factors(
    scored: DataFrame, model: TreeModel, top_n: int, when: str = "true"
) -> DataFrame:
    """Add ``factors``, the ``top_n`` contributions by descending absolute value, for rows matching ``when``."""
    categories_by_feature = array(
        array_literal(model.categories[name]) if name in model.categories else "NULL"
        for name in model.features
    )
    categories_expr = (
        f"CAST({categories_by_feature} AS array<array<string>>)[ranked.place]"
    )
    factor_struct = struct(
        feature=f"{array_literal(model.features)}[ranked.place]",
        number_value=f"IF({categories_expr} IS NULL, inputs[ranked.place], NULL)",
        category_value=f"get({categories_expr}, try_cast(inputs[ranked.place] AS INT))",
        contribution="ranked.value",
        direction=f"IF(ranked.value > 0, '{INCREASES}', '{REDUCES}')",
    )
    ranked_expr = f"sort_array(transform(_contributions, (v, i) -> {struct(weakness='-abs(v)', place='i', value='v')}))"
    explained = scored.withColumn(
        "_contributions", contributions(model, f"IF({when}, inputs, NULL)")
    )
    top_factors_expr = (
        f"transform(slice({ranked_expr}, 1, {top_n}), ranked -> {factor_struct})"
    )
    return with_columns_evaluated_once(explained, factors=top_factors_expr).drop(
        "_contributions"
    )


def explode_factors(explained: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode ``factors`` into one row per factor, with a 1-based ``factor_rank``."""
    exploded = explained.selectExpr(*keep, "posexplode(factors) AS (place, factor)")
    return exploded.selectExpr(*keep, "place + 1 AS factor_rank", "factor.*")


def compute_global_importance(clients: DataFrame, model: TreeModel) -> DataFrame:
    """Compute the mean and exact upper percentiles of each feature's absolute contribution, ranked by the mean."""
    contributions_df = materialize(_with_contributions(clients, model, []))
    abs_exprs = {
        name: f"abs(contributions[{index}])"
        for index, name in enumerate(model.features)
    }
    percentiles = compute_column_quantiles(
        contributions_df,
        abs_exprs,
        [percentile / 100 for percentile in CONTRIBUTION_PERCENTILES],
    )
    long_df = contributions_df.selectExpr(
        f"posexplode(contributions) AS ({COLUMN_NO}, contribution)"
    )
    summary = aggregate(long_df, [COLUMN_NO], mean_abs="avg(abs(contribution))").join(
        broadcast(percentiles), COLUMN_NO
    )
    return rank_top_n(
        summary, [desc("mean_abs"), COLUMN_NO], len(model.features), "importance_rank"
    ).selectExpr(
        "column_name AS feature",
        "importance_rank",
        "mean_abs",
        *quantile_select_exprs(
            [f"p{percentile}" for percentile in CONTRIBUTION_PERCENTILES]
        ),
        "value_count AS clients",
        f"{literal(base_value(model))} AS base_value",
    )


def summarize_feature_effects(clients: DataFrame, model: TreeModel) -> DataFrame:
    """Summarize signed contributions by decile for numeric features and by category for categorical ones.

    ``clients`` is a materialized base table. Numeric nulls go in bin '0', and equal values share a bin.
    """
    numeric_features = [name for name in model.features if name not in model.categories]
    probabilities = DECILES[1:-1]
    quantiles = compute_quantiles(
        clients,
        [
            QuantileSpec(quoted(name), probabilities, interpolate=False)
            for name in numeric_features
        ],
    )
    edges = [
        (model.features.index(name), sorted(set(result.values) - {None}))
        for name, result in zip(numeric_features, quantiles)
    ]
    value_structs = array(
        (
            struct(value=f"double({quoted(name)})", category="string(NULL)")
            if name in numeric_features
            else struct(value="double(NULL)", category=f"string({quoted(name)})")
        )
        for name in model.features
    )
    explained = _with_contributions(
        with_columns(clients, _values=value_structs), model, ["_values"]
    )
    long_df = explained.selectExpr(
        "contributions", f"posexplode(_values) AS ({COLUMN_NO}, cell)"
    ).selectExpr(COLUMN_NO, "cell.*", f"contributions[{COLUMN_NO}] AS contribution")
    with_edges = join_local_lookup(
        long_df, edges, f"{COLUMN_NO} int, edges array<double>", [COLUMN_NO]
    )
    binned = with_columns(
        with_bucket_index(with_edges, "value", "edges", len(probabilities), "below"),
        bin="coalesce(category, nvl2(value, string(below + 1), '0'))",
        upper_edge="nvl2(value, get(edges, below), NULL)",
    )
    agg_exprs = {"clients": "count(*)"}
    agg_exprs |= {
        f"{agg_func}_contribution": f"{agg_func}(contribution)"
        for agg_func in ("mean", "min", "max")
    }
    bin_stats = settle(
        aggregate(
            binned,
            [COLUMN_NO, "bin", "upper_edge"],
            **agg_exprs,
            size="sum(abs(contribution))",
        )
    )
    abs_totals = aggregate(bin_stats, [COLUMN_NO], total="sum(size)")
    ranks = rank_top_n(
        abs_totals, [desc("total"), COLUMN_NO], len(model.features), "importance_rank"
    )
    return bin_stats.join(broadcast(ranks), COLUMN_NO).selectExpr(
        f"{array_literal(model.features)}[{COLUMN_NO}] AS feature",
        "bin",
        "upper_edge",
        *agg_exprs,
        "importance_rank",
    )


def with_population_comparison(factors: DataFrame, reference: Reference) -> DataFrame:
    """Add each factor's statistics as the ``population`` struct and a text summary as ``comparison``."""
    compared = with_contribution_bands(
        compare_with_population(factors, reference), reference
    )
    stats_struct = struct(
        **{name: name for name in compared.columns if name not in factors.columns}
    )
    return compared.selectExpr(
        *factors.columns,
        f"{COMPARISON_TEXT_SQL} AS comparison",
        f"{stats_struct} AS population",
    )


def compare_with_population(factors: DataFrame, reference: Reference) -> DataFrame:
    """Compare each ``feature_value`` with the training population by percentile rank or category statistics."""
    categorical_stats = reference["categorical_features"]
    stat_fields = _POPULATION_STAT_FIELDS | {
        key: key for key in QUARTILE_AND_RATE_FIELDS
    }
    with_numeric_stats = join_local_lookup(
        factors,
        [
            (
                name,
                [stats["percentiles"][key] for key in PERCENTILE_KEYS],
                *map(stats.get, stat_fields.values()),
            )
            for name, stats in reference["numeric_features"].items()
        ],
        "feature string, _grid array<double>, "
        + ", ".join(f"{name} double" for name in stat_fields),
        ["feature"],
    )
    with_category_stats = join_local_lookup(
        with_numeric_stats,
        [
            (
                name,
                category,
                count,
                stats["frequency"].get(category),
                stats["default_rate"].get(category),
            )
            for name, stats in categorical_stats.items()
            for category, count in stats["count"].items()
        ],
        "feature string, feature_value string, _count bigint, _frequency double, category_default_rate double",
        ["feature", "feature_value"],
    )
    joined = with_columns(
        with_category_stats,
        _number=f"nvl2(_grid, {decimal_number('feature_value')}, NULL)",
        _categorical=is_in("feature", categorical_stats),
    )
    bucketed = with_bucket_index(
        joined, "_number", "_grid", len(PERCENTILE_KEYS), "_below"
    )
    bucketed = with_bucket_index(
        bucketed, "_number", "_grid", len(PERCENTILE_KEYS), "_up_to", inclusive=True
    )

    def percentile_rank_expr(exact_match_expr: str) -> str:
        return f"""CASE WHEN _number IS NULL THEN NULL WHEN _up_to > _below THEN {exact_match_expr}
            WHEN _below = 0 THEN 0 WHEN _below = size(_grid) THEN 100
            ELSE _below - 1 + (_number - _grid[_below - 1]) / (_grid[_below] - _grid[_below - 1]) END"""

    kind_conditions = {"numeric": "_grid IS NOT NULL", "categorical": "_categorical"}
    return bucketed.selectExpr(
        *factors.columns,
        f"{first_matching_label(kind_conditions, 'unreferenced')} AS feature_kind",
        f"{percentile_rank_expr('_below')} AS percentile_low",
        f"{percentile_rank_expr('_up_to - 1')} AS percentile_high",
        *_POPULATION_STAT_FIELDS,
        "IF(_categorical, coalesce(_count, 0), NULL) AS category_count",
        "IF(_categorical, coalesce(_frequency, 0), NULL) AS category_frequency",
        "category_default_rate",
        f"IF(_categorical, double({literal(reference['target_rate'])}), NULL) AS population_default_rate",
        *QUARTILE_AND_RATE_FIELDS,
    )


def with_contribution_bands(factors: DataFrame, reference: Reference) -> DataFrame:
    """Add the percentile band of each absolute ``shap_value`` within the population's absolute contributions."""
    with_thresholds = join_local_lookup(
        factors,
        [
            (
                stats["feature"],
                stats["mean_abs_shap"],
                [
                    stats[f"p{percentile}_abs_shap"]
                    for percentile in CONTRIBUTION_PERCENTILES
                ],
            )
            for stats in reference["global_shap"]["feature_importance"]
        ],
        "feature string, global_mean_abs double, _limits array<double>",
        ["feature"],
    )
    bounds = array_literal([0, *CONTRIBUTION_PERCENTILES, 100])
    band_cases = " ".join(
        f"WHEN _limits[{band}] >= local_abs THEN {band}"
        for band in range(len(CONTRIBUTION_PERCENTILES))
    )
    top_band_case = f"WHEN local_abs IS NOT NULL AND _limits IS NOT NULL THEN {len(CONTRIBUTION_PERCENTILES)}"
    banded = with_columns(
        with_thresholds,
        local_abs="abs(shap_value)",
        _band=f"CASE {band_cases} {top_band_case} END",
    )
    return banded.selectExpr(
        *factors.columns,
        "local_abs",
        "global_mean_abs",
        f"get({bounds}, _band) AS band_low",
        f"get({bounds}, _band + 1) AS band_high",
    )
