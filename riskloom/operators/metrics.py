"""Discrimination and calibration metrics for risk scores.

Inputs contain ``target`` (1 bad, 0 good), a valid ``risk_score`` and the grouping columns named in ``keys``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from riskloom.functions.numbers import bin_index, exact_integer, is_valid_score
from riskloom.functions.sql import array, double_array_literal, literal, struct
from riskloom.operators.frames import aggregate, with_bucket_index, with_columns
from riskloom.operators.lookups import join_lookup
from riskloom.operators.quantiles import (
    DECILES,
    compute_group_quantiles,
    with_quantile_bin,
)
from riskloom.operators.running import with_running_totals

METRICS = ("roc_auc", "gini", "ks", "average_precision", "brier")
CLASS_COUNTS = {"bads": "count_if(target = 1)", "goods": "count_if(target = 0)"}
SCORE_BAND = f"1 + {bin_index('risk_score', DECILES[1:-1])}"

_HAS_BOTH_CLASSES = "sum(bads) > 0 AND sum(goods) > 0"
_TPR_MINUS_FPR = (
    "try_divide(running_bads, total_bads) - try_divide(running_goods, total_goods)"
)
# Twice the concordant bad-good pairs, with ties counted as half. Integer arithmetic keeps the sum order-independent.
_TWICE_CONCORDANT_PAIRS = (
    f"sum({exact_integer('goods')} * {exact_integer('2 * running_bads - bads')})"
)
_AUC = f"try_divide(double({_TWICE_CONCORDANT_PAIRS}), 2D * sum(bads) * sum(goods))"
_RANKING_AGGREGATES = {
    "applicants": "sum(bads + goods)",
    "bads": "sum(bads)",
    "roc_auc": _AUC,
    "gini": f"2 * {_AUC} - 1",
    "ks": f"max({_TPR_MINUS_FPR})",
}


def filter_labelled_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a label of 0 or 1 and a score in [0, 1]."""
    return scores.filter(f"target IN (0, 1) AND {is_valid_score()}").withColumn(
        "risk_score", F.abs("risk_score")
    )


def build_score_curve(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count bads and goods per group and distinct score, with group totals and running totals by descending score.

    ``rows`` includes unlabelled rows. Ties are aggregated before the shuffle and running totals are computed in
    slices, so neither a hot score nor a large group ends up in a single task.
    """
    counts = aggregate(scored, [*keys, "risk_score"], rows="count(*)", **CLASS_COUNTS)
    return with_running_totals(counts, keys, [desc("risk_score")], list(CLASS_COUNTS))


def compute_roc_pr_points(curve: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ROC and precision-recall points, treating scores at or above each threshold as denials."""
    return curve.selectExpr(
        *keys,
        "risk_score AS threshold",
        "running_bads AS tp",
        "running_goods AS fp",
        "try_divide(running_bads, total_bads) AS tpr",
        "try_divide(running_goods, total_goods) AS fpr",
        "running_bads / (running_bads + running_goods) AS precision",
    )


def compute_curve_metrics(curve: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute AUC, Gini, KS and average precision (null unless both classes are present), and the Brier score."""
    precision = "try_divide(running_bads, running_bads + running_goods)"
    return aggregate(
        curve,
        keys,
        **_RANKING_AGGREGATES,
        average_precision=f"IF({_HAS_BOTH_CLASSES}, try_divide(sum(bads * {precision}), sum(bads)), NULL)",
        brier="try_divide(sum(bads * pow(1 - risk_score, 2) + goods * pow(risk_score, 2)), sum(bads + goods))",
    )


def compute_credit_metrics(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    return compute_curve_metrics(build_score_curve(scored, keys), keys)


def find_youden_threshold(curve: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the highest threshold that maximizes Youden's J (TPR - FPR). Rates are compared as exact fractions."""
    tp, fp, bads, goods = map(
        exact_integer, ("running_bads", "running_goods", "total_bads", "total_goods")
    )
    argmax_expr = f"max({struct(lead=f'{tp} * {goods} - {fp} * {bads}', score='risk_score', separation=_TPR_MINUS_FPR)})"
    return aggregate(
        curve.filter("total_bads > 0 AND total_goods > 0"), keys, best=argmax_expr
    ).selectExpr(
        *keys, "best.score AS youden_threshold", "best.separation AS youden_index"
    )


def aggregate_group_outcomes(
    scored: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    """Compute each group's denial rate over all ``applicants`` and its outcome metrics over the ``labelled`` ones."""
    is_denied = f"risk_score >= {literal(threshold)}"
    return aggregate(
        build_score_curve(scored, keys),
        keys,
        applicants="sum(rows)",
        labelled="sum(bads + goods)",
        default_rate="try_divide(sum(bads), sum(bads + goods))",
        denied_share=f"sum(IF({is_denied}, rows, 0)) / sum(rows)",
        roc_auc=_AUC,
        recall=f"IF({_HAS_BOTH_CLASSES}, try_divide(sum(IF({is_denied}, bads, 0)), sum(bads)), NULL)",
    )


def compute_approx_metrics(
    scored: DataFrame, keys: Sequence[str], num_cuts: int = 511
) -> DataFrame:
    """Approximate AUC, Gini and KS to within about ``1 / num_cuts``, shuffling only a few rows per task.

    Scores are binned at quantiles of the bads, and each cut point gets its own bin. Ordering is lost only within
    the bins between cut points, each of which holds at most ``1 / num_cuts`` of the bads regardless of ties.
    """
    scored = scored.select(*keys, "target", "risk_score")
    probabilities = [i / (num_cuts + 1) for i in range(1, num_cuts + 1)]
    bads = scored.filter("target = 1").selectExpr(*keys, "risk_score AS value")
    approx_quantiles = compute_group_quantiles(
        bads, keys, probabilities, interpolate=False, exact=False
    )
    with_cuts = join_lookup(
        scored,
        approx_quantiles.selectExpr(*keys, "array_distinct(quantiles) AS cuts"),
        keys,
    )
    bucketed = with_bucket_index(with_cuts, "risk_score", "cuts", num_cuts, "below")
    binned = with_columns(
        bucketed, bin="2 * below + int(get(cuts, below) <=> risk_score)"
    )
    counts = aggregate(binned, [*keys, "bin"], **CLASS_COUNTS)
    curve = with_running_totals(
        counts, keys, [desc("bin")], list(CLASS_COUNTS), largest_group=2 * num_cuts + 1
    )
    return aggregate(curve, keys, **_RANKING_AGGREGATES)


def with_deciles(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each row's score ``decile`` within its group. Equal scores share a decile."""
    deciles = compute_group_quantiles(
        scored.selectExpr(*keys, "risk_score AS value"), keys, DECILES
    )
    edges = deciles.selectExpr(*keys, "array_distinct(quantiles) AS edges")
    return with_quantile_bin(
        join_lookup(scored, edges, keys), "risk_score", 10, "decile"
    ).select(*scored.columns, "decile")


def build_decile_table(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the default rate, lift and cumulative bad capture rate per score decile."""
    binned = with_deciles(scored.select(*keys, "target", "risk_score"), keys)
    partition_by = f"PARTITION BY {', '.join(keys)}"
    decile_stats = with_columns(
        aggregate(
            binned,
            [*keys, "decile"],
            applicants="count(*)",
            bads="sum(target)",
            mean_score="avg(risk_score)",
        ),
        default_rate="bads / applicants",
    )
    return with_columns(
        decile_stats,
        lift=f"try_divide(default_rate, sum(bads) OVER ({partition_by}) / sum(applicants) OVER ({partition_by}))",
        cumulative_capture=f"try_divide(sum(bads) OVER ({partition_by} ORDER BY decile DESC), sum(bads) OVER ({partition_by}))",
    )


def build_calibration_curve(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the mean score and observed default rate in ten equal-width, right-closed score bands."""
    return aggregate(
        with_columns(scored, band=SCORE_BAND),
        [*keys, "band"],
        applicants="count(*)",
        bads="count_if(target = 1)",
        mean_score="avg(risk_score)",
        observed_rate="avg(target)",
    )


def build_score_histogram(
    scored: DataFrame, keys: Sequence[str], num_bins: int = 50
) -> DataFrame:
    """Build a score histogram per class, with the share and density of each equal-width, left-closed bin."""
    edges = double_array_literal(i / num_bins for i in range(num_bins))
    binned = with_bucket_index(
        scored, "risk_score", edges, num_bins, "bin", inclusive=True
    )
    counts = aggregate(binned, [*keys, "target", "bin"], applicants="count(*)")
    shares = with_columns(
        counts,
        share=f"applicants / sum(applicants) OVER (PARTITION BY {', '.join(keys)}, target)",
    )
    return with_columns(shares, density=f"share * {num_bins}")


def compute_band_shares(
    scored: DataFrame, keys: Sequence[str], bands: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Compute the count and share of applicants with a score in ``[low, high)`` for each named band."""
    band_structs = []
    for name, bounds in bands.items():
        low, high = (literal(float(bound)) for bound in bounds)
        count_expr = f"count_if(risk_score >= {low} AND risk_score < {high})"
        band_structs.append(
            struct(
                band=literal(name),
                low=low,
                high=high,
                applicants=count_expr,
                share=f"{count_expr} / count(*)",
            )
        )
    return aggregate(scored, keys, bands=array(band_structs)).selectExpr(
        *keys, "inline(bands)"
    )
