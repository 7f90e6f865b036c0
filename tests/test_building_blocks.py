"""Test quantiles, running totals, lookups and SQL helpers against brute-force results."""

import math
from bisect import bisect_left, bisect_right
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from riskloom.functions import numbers, text
from riskloom.functions.sql import array_literal, literal
from riskloom.operators import frames, lookups, quantiles, running
from riskloom.operators.correlation import correlation_matrix
from riskloom.operators.frames import with_bucket_index, create_local_dataframe
from riskloom.operators.quantiles import (
    DECILES,
    PERCENTILES,
    QuantileSpec,
    compute_quantiles,
    compute_group_quantiles,
)
from tests.odd_tables import TEXTS
from tests.support import assert_same_rows

RNG = np.random.default_rng(3)
# Large enough that the quantile sketches are approximate and most values are masked out.
GROUPS = {
    "smooth": RNG.normal(size=150_001),
    "one hot value": np.where(RNG.random(90_000) < 1 / 3, 0.25, RNG.random(90_000)),
    "few values": RNG.integers(0, 4, 50_000).astype(float),
    "sorted with a heavy tail": np.sort(RNG.pareto(0.5, 40_011)),
    "just large enough": RNG.random(4_001),
    "signed zeros": np.array([0.0, -0.0] * 3_000 + [-1.0, 1.0]),
    "single": np.array([7.0]),
}


@pytest.fixture(scope="module")
def values(spark):
    keys = [name for name, group_values in GROUPS.items() for _ in group_values] + [
        "only nulls",
        "single",
    ]
    table = pa.table(
        {"key": keys, "value": [*np.concatenate(list(GROUPS.values())), None, None]}
    )
    return spark.createDataFrame(table).repartition(7).cache()


def interpolate_quantile(sorted_values, level):
    position = Fraction(str(level)) * (len(sorted_values) - 1)
    low = sorted_values[math.floor(position)]
    high = sorted_values[math.ceil(position)]
    return low + (high - low) * float(position % 1)


@pytest.mark.parametrize("levels", [(0.5, 0.99), (0.999, 0.5), DECILES, PERCENTILES])
@pytest.mark.parametrize("sliced", [False, True])
def test_quantiles_are_exact(values, monkeypatch, levels, sliced):
    if sliced:
        monkeypatch.setattr(running, "MAX_WINDOW_ROWS", 0)
    results = {
        row.key: row
        for row in compute_group_quantiles(values, ["key"], levels).collect()
    }
    for name, group_values in GROUPS.items():
        sorted_values = np.sort(group_values)
        assert results[name].quantiles == [
            interpolate_quantile(sorted_values, level) for level in levels
        ]
        assert results[name].value_count == len(group_values)
    assert results["only nulls"].quantiles == [None] * len(levels)


def test_quantile_brackets_widen_when_target_rank_is_out_of_range(values, monkeypatch):
    monkeypatch.setattr(quantiles, "BRACKET_REACH", 0.05)
    monkeypatch.setattr(frames, "TASKS_PER_REDUCER", 3)
    results = compute_quantiles(
        values, [QuantileSpec("value", DECILES, f"key = '{name}'") for name in GROUPS]
    )
    for group_values, result in zip(GROUPS.values(), results, strict=True):
        assert result.values == [
            interpolate_quantile(np.sort(group_values), level) for level in DECILES
        ]


@pytest.mark.parametrize(
    "rows", [quantiles.MAX_SKETCH_SIZE, quantiles.MAX_SKETCH_SIZE + 1]
)
def test_quantiles_are_exact_at_and_above_max_sketch_size(spark, monkeypatch, rows):
    monkeypatch.setattr(frames, "TASKS_PER_REDUCER", 2)
    edge_case_expr = "CASE id WHEN 0 THEN double('nan') WHEN 1 THEN double('-inf') WHEN 2 THEN NULL ELSE -id END"
    squares, edge_cases = compute_quantiles(
        spark.range(0, rows, 1, 5),
        [QuantileSpec("id * id", PERCENTILES), QuantileSpec(edge_case_expr, DECILES)],
    )
    assert squares.values == [
        interpolate_quantile(np.arange(rows) ** 2.0, level) for level in PERCENTILES
    ]
    assert (edge_cases.count, edge_cases.values) == (
        rows - 3,
        [interpolate_quantile(range(1 - rows, -2), level) for level in DECILES],
    )


def test_lookup_over_row_limit_is_broadcast_only_within_byte_limit(
    spark, monkeypatch, session_setting, capsys
):
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(100)
    lookup_df = spark.range(lookups.MAX_BROADCAST_ROWS + 1).selectExpr(
        "id", "-id AS negated"
    )
    for byte_limit, expect_shuffle in ((10 << 20, False), (1 << 20, True)):
        monkeypatch.setattr(lookups, "MAX_STORED_BROADCAST_BYTES", byte_limit)
        joined_df = lookups.join_lookup(df, lookup_df, ["id"])
        joined_df.explain()
        assert ("SortMergeJoin" in capsys.readouterr().out) == expect_shuffle
        assert_same_rows(joined_df, df.join(lookup_df, "id"))


def test_size_checks_enforce_row_and_byte_limits(spark, monkeypatch):
    assert (
        lookups.broadcast_if_small(spark.range(lookups.MAX_BROADCAST_ROWS)) is not None
    )
    assert (
        lookups.broadcast_if_small(spark.range(lookups.MAX_BROADCAST_ROWS + 1)) is None
    )
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 1_000)
    assert (
        lookups.broadcast_if_small(spark.range(1).selectExpr("repeat('x', 2000)"))
        is None
    )
    with pytest.raises(ValueError, match="at most 3 things"):
        lookups.collect_bounded(spark.range(4), 3, "things")


@pytest.mark.parametrize("count", [1, 2, 7, 8, 101])
def test_bucket_index_matches_bisect(spark, count):
    edges = [float(step // 2) for step in range(count)]
    df = spark.range(-2, count + 2).selectExpr("id / 2 AS value")
    df = with_bucket_index(df, "value", array_literal(edges), count, "below")
    for value, left_index, right_index in with_bucket_index(
        df, "value", array_literal(edges), count, "up_to", inclusive=True
    ).collect():
        assert (left_index, right_index) == (
            bisect_left(edges, value),
            bisect_right(edges, value),
        )


def test_literals_round_trip_through_sql_parser(spark):
    samples = [*TEXTS, "\\u0041", "'; --", 1e-300, -0.1, float("inf"), 2**62, -3, True]
    assert list(spark.range(1).selectExpr(*map(literal, samples)).first()) == samples


def evaluate(spark, build_expr, samples, data_type="string"):
    df = create_local_dataframe(
        spark, [(sample,) for sample in samples], f"sample {data_type}"
    )
    return dict(df.selectExpr("sample", build_expr("sample")).collect())


def test_title_case_maps_characters_one_to_one(spark):
    expected = {
        "REFUSED": "Refused",
        "on-hold/2nd look": "On-Hold/2nd Look",
        "o'neil a_b": "O'Neil A_B",
        "ßTRAßE": "ßtraße",
        "xİ ΟΔΟΣ": "Xi Οδοσ",
        "😀aB\n": "😀Ab\n",
        "": "",
        None: None,
    }
    assert evaluate(spark, text.title_case, expected) == expected


def test_decimal_number_parses_only_decimal_literals(spark):
    expected = {"1": 1.0, "-.5": -0.5, "+2.": 2.0, "1e3": 1000.0}
    expected |= dict.fromkeys(
        [" 1", "1\n", "1d", "NaN", "inf", "0x1", "1,5", "", ".", "١", None]
    )
    assert evaluate(spark, text.decimal_number, expected) == expected


def test_valid_scores(spark):
    expected = {
        0.0: True,
        1.0: True,
        1.0000001: False,
        -1e-9: False,
        float("inf"): False,
        None: False,
    }
    assert evaluate(spark, numbers.is_valid_score, expected, "double") == expected


def test_correlation_is_numerically_stable_and_null_for_zero_pairwise_variance(
    spark, session_setting
):
    session_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
    df = spark.range(0, 1_000, 1, 5).selectExpr(
        "1e12 + id AS far",
        "id * id AS square",
        "IF(id < 500, 0.1D, id) AS step",
        "IF(id < 500, id, NULL) AS half",
    )
    matrix = {
        (row.variable_a, row.variable_b): row
        for row in correlation_matrix(df, df.columns).collect()
    }
    ids = np.arange(1_000.0)
    assert matrix["far", "square"].correlation == pytest.approx(
        np.corrcoef(ids, ids**2)[0, 1], abs=1e-12
    )
    assert (matrix["step", "half"].clients, matrix["step", "half"].correlation) == (
        500,
        None,
    )
