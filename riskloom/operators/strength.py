"""Univariate predictive power of features: default rates, Cramér's V and weight of evidence."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from riskloom.functions.numbers import ratio_or_zero
from riskloom.functions.sql import array_literal, first_matching_label, literal, map_of
from riskloom.operators.frames import (
    COLUMN_NO,
    Columns,
    aggregate,
    column_name_expr,
    with_bucket_index,
    with_columns,
    melt,
    melt_categories,
    melt_with_column_index,
    reindex_by_names,
    union_all,
)
from riskloom.operators.quantiles import compute_column_quantiles, with_quantile_bin
from riskloom.schemas import TARGET

CLASS_COUNTS = {"good": f"count_if({TARGET} = 0)", "bad": f"count_if({TARGET} = 1)"}
# Added to each class count, so that a bin without goods or bads keeps a finite weight of evidence.
SMOOTHING = 0.5
# Conventional information value thresholds; a value above the last one suggests target leakage.
STRENGTH_BANDS = {
    "useless": "iv < 0.02D",
    "weak": "iv < 0.1D",
    "medium": "iv < 0.3D",
    "strong": "iv <= 0.5D",
}

_CLIENT_COUNT_EXPR = "good + bad AS clients"
_DEFAULT_RATE_EXPRS = ("bad AS defaults", "bad / (good + bad) AS default_rate")


def with_feature_totals(counts: DataFrame) -> DataFrame:
    """Add each feature's ``all_good``, ``all_bad`` and number of ``groups`` to its class counts.

    Uses a join rather than a window because feature cardinality is unbounded. The totals have only one
    row per feature, so they are broadcast.
    """
    totals = aggregate(
        counts, ["feature"], all_good="sum(good)", all_bad="sum(bad)", groups="count(*)"
    )
    return counts.join(broadcast(totals), "feature")


def count_classes_by_category(clients: DataFrame, features: Columns) -> DataFrame:
    """Count goods and bads per feature and non-null category, and add the feature totals."""
    long_df = melt_categories(clients, features, [TARGET]).filter(
        "category IS NOT NULL"
    )
    return with_feature_totals(
        aggregate(long_df, ["feature", "category"], **CLASS_COUNTS)
    )


def count_classes_by_quantile_bin(
    clients: DataFrame, features: Columns, num_bins: int = 10
) -> DataFrame:
    """Count goods and bads per feature and quantile bin, and add the feature totals.

    Equal values share a bin and nulls are excluded. A feature with at most ``num_bins`` distinct values
    gets one bin per value instead, and bin 0 for its nulls. The approximate distinct count only identifies
    low-cardinality candidates; their values are then counted exactly in the same scan as the bins.
    """
    long_df = melt_with_column_index(clients, features, [TARGET])
    probabilities = [step / num_bins for step in range(num_bins + 1)]
    cardinality_df = aggregate(
        long_df, [COLUMN_NO], few=f"approx_count_distinct(value) <= {3 * num_bins}"
    )
    summary_df = cardinality_df.join(
        broadcast(compute_column_quantiles(clients, features, probabilities)), COLUMN_NO
    )
    edges_df = summary_df.selectExpr(
        COLUMN_NO, "few", "array_distinct(quantiles) AS edges"
    )
    bucketed_df = with_quantile_bin(
        long_df.join(broadcast(edges_df), COLUMN_NO), "value", num_bins, "place"
    ).selectExpr(
        COLUMN_NO,
        TARGET,
        "few",
        "IF(few, value, NULL) AS exact",
        "IF(value IS NULL, 0, place) AS place",
        "get(edges, place - 1) AS low",
        "get(edges, place) AS high",
    )
    partial_counts = aggregate(
        bucketed_df, [COLUMN_NO, "few", "exact", "place", "low", "high"], **CLASS_COUNTS
    )
    partial_counts = with_columns(
        with_columns(partial_counts, feature=column_name_expr(features)),
        by_value=f"few AND count(exact) OVER (PARTITION BY feature) <= {num_bins}",
        value_place="int(count(exact) OVER (PARTITION BY feature ORDER BY exact))",
    )
    binned_counts = with_columns(
        partial_counts.filter("by_value OR place > 0"),
        bin="IF(by_value, value_place, place)",
        lower_edge="IF(by_value, exact, low)",
        upper_edge="IF(by_value, exact, high)",
    )
    counts = aggregate(
        binned_counts,
        ["feature", "bin", "lower_edge", "upper_edge"],
        good="sum(good)",
        bad="sum(bad)",
    )
    return with_columns(
        counts,
        **{
            f"all_{name}": f"sum({name}) OVER (PARTITION BY feature)"
            for name in CLASS_COUNTS
        },
    )


def compute_weight_of_evidence(counts: DataFrame) -> DataFrame:
    """Compute ``woe`` and ``iv_term`` per bin or category. A positive ``woe`` means below-average risk."""
    smoothing = literal(SMOOTHING)
    share_exprs = {
        f"{name}_share": f"({name} + {smoothing}) / (all_{name} + {smoothing})"
        for name in CLASS_COUNTS
    }
    woe_df = with_columns(
        counts,
        **share_exprs,
        woe="ln(good_share / bad_share)",
        iv_term="(good_share - bad_share) * woe",
    )
    return woe_df.drop("all_good", "all_bad", "groups", *share_exprs)


def compute_information_values(
    features: Sequence[str], *woe_dfs: DataFrame
) -> DataFrame:
    """Compute each feature's ``bins``, ``iv`` and ``strength`` from one or more weight-of-evidence tables."""
    terms_df = union_all(df.select("feature", "iv_term") for df in woe_dfs)
    totals = aggregate(terms_df, ["feature"], bins="int(count(*))", iv="sum(iv_term)")
    iv_df = reindex_by_names(features, totals, zero=["bins", "iv"])
    return with_columns(
        iv_df, strength=first_matching_label(STRENGTH_BANDS, "suspicious")
    )


def compute_cramers_v(features: Sequence[str], counts: DataFrame) -> DataFrame:
    """Compute each feature's chi-square and Cramér's V against the label, Yates-corrected for two categories."""
    terms_df = with_columns(
        counts,
        everyone="double(all_good + all_bad)",
        gap="abs(double(bad) * all_good - double(good) * all_bad) / everyone",
        corrected="IF(groups = 2, greatest(gap - 0.5D, 0D), gap)",
        term=ratio_or_zero(
            "pow(corrected * everyone, 2)", "double(good + bad) * all_good * all_bad"
        ),
    )
    chi_square_df = aggregate(
        terms_df,
        ["feature"],
        clients="sum(good + bad)",
        categories="count(*)",
        chi_square="sum(term)",
    )
    cramers_v_df = with_columns(
        chi_square_df, cramers_v="least(1D, sqrt(chi_square / clients))"
    )
    return reindex_by_names(features, cramers_v_df, zero=["clients", "categories"])


def find_riskiest_categories(
    counts: DataFrame, min_clients: int = 200, top_n: int = 15
) -> DataFrame:
    """Return each feature's ``top_n`` categories of at least ``min_clients`` by default rate, with the overall rate."""
    eligible_df = counts.filter(f"good + bad >= {min_clients}")
    rank_expr = "row_number() OVER (PARTITION BY feature ORDER BY bad / (good + bad) DESC, category) AS position"
    return eligible_df.selectExpr(
        "feature",
        "category",
        rank_expr,
        _CLIENT_COUNT_EXPR,
        *_DEFAULT_RATE_EXPRS,
        "all_bad / (all_good + all_bad) AS overall_rate",
    ).filter(f"position <= {top_n}")


def compute_default_rate_by_value(
    clients: DataFrame, features: Columns, max_value: float = 5.0
) -> DataFrame:
    """Compute client count, share of all clients and default rate per flag or count value up to ``max_value``."""
    long_df = melt(clients, features, [TARGET]).selectExpr(
        "feature", TARGET, f"IF(value <= {literal(max_value)}, value, NULL) AS value"
    )
    counts = with_feature_totals(
        aggregate(long_df, ["feature", "value"], **CLASS_COUNTS)
    ).filter("value IS NOT NULL")
    return counts.selectExpr(
        "feature",
        "value",
        _CLIENT_COUNT_EXPR,
        "(good + bad) / (all_good + all_bad) AS share",
        *_DEFAULT_RATE_EXPRS,
    )


def compute_default_rate_by_band(
    clients: DataFrame, edges: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Compute the default rate per fixed right-closed band, excluding nulls and out-of-range values."""
    edges_map = map_of(
        {
            name: array_literal(map(float, feature_edges))
            for name, feature_edges in edges.items()
        }
    )
    long_df = with_columns(
        melt(clients, list(edges), [TARGET]), edges=f"{edges_map}[feature]"
    )
    bucketed_df = with_bucket_index(
        long_df, "value", "edges", max(map(len, edges.values())), "band"
    )
    band_counts = with_columns(
        aggregate(bucketed_df, ["feature", "band"], **CLASS_COUNTS),
        lower_edge=f"get({edges_map}[feature], band - 1)",
        upper_edge=f"get({edges_map}[feature], band)",
    )
    return band_counts.dropna().selectExpr(
        "feature",
        "band",
        "lower_edge",
        "upper_edge",
        _CLIENT_COUNT_EXPR,
        *_DEFAULT_RATE_EXPRS,
    )
