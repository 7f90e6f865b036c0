"""Tests that AUCs computed from score arrays match those computed from one row per score."""

import pyarrow as pa
import pytest

from riskloom.operators import ranking
from riskloom.operators.metrics import compute_credit_metrics


@pytest.fixture(scope="module")
def scored(spark):
    return spark.range(0, 900, 1, 4).selectExpr(
        "int(id % 3) AS repeat",
        "IF(id % 50 = 0, NULL, bigint(id % 3 > 0 AND sin(id) + cos(id * id) > 0.5)) AS target",
        "array(sin(id), round(sin(id), 1), 0.5D, IF(id % 2 = 0, 0D, -0D)) AS scores",
    )


@pytest.mark.parametrize("edges", [[], [-9.0, -0.3, 0.0, 0.5, 0.51, 9.0]])
def test_auc_is_exact_for_any_bucket_edges_with_ties_and_single_class(scored, edges):
    exploded_df = scored.selectExpr(
        "repeat", "target", "posexplode(scores) AS (place, risk_score)"
    )
    expected = (
        compute_credit_metrics(exploded_df, ["repeat", "place"])
        .select("repeat", "place", "roc_auc")
        .collect()
    )
    assert sorted(
        ranking.compute_auc_by_position(scored, "repeat", edges).collect()
    ) == sorted(expected)
    assert len(expected) == 12 and sum(row.roc_auc is None for row in expected) == 4


def test_partial_counts_have_one_row_per_position_and_bucket():
    batch = pa.record_batch(
        {
            "trial": [1] * 600,
            "target": [0, 1] * 300,
            "scores": [[i / 6, 7.0] for i in range(600)],
        }
    )
    assert [
        len(row["scores"])
        for row in ranking._build_partial_counts(batch, [50.0]).to_pylist()
    ] == [300, 300, 1]


def test_bucket_size_is_stable_as_row_count_grows(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_SLICE", 100)
    for row_count in (100, 450):
        edges = ranking.compute_bucket_edges(
            spark.range(row_count).selectExpr("double(id) AS risk_score"), row_count
        )
        assert edges == pytest.approx(list(range(100, row_count, 100)), abs=1)
