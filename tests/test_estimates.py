"""Tests that approximate jobs stay within their stated error bounds."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.operators.metrics import compute_credit_metrics, compute_approx_metrics
from riskloom.plans import evaluation, preparation, profiling
from riskloom.plans.evaluation_sql import CREDIT_METRICS
from tests.odd_tables import write_edge_case_tables
from tests.support import get_data_dir, to_rows, run_sql


@pytest.fixture(scope="module", params=["sf0.1", "odd rows"])
def folder(request, tmp_path_factory):
    return (
        get_data_dir("sf0.1")
        if request.param == "sf0.1"
        else str(write_edge_case_tables(tmp_path_factory.mktemp("odd")))
    )


def assert_near_rank(estimate, values, quantile, relative_error):
    assert (estimate is None) == values.empty
    if estimate is not None:
        assert (values < estimate).sum() <= (quantile + relative_error) * len(
            values
        ) + 1
        assert (values <= estimate).sum() >= (quantile - relative_error) * len(
            values
        ) - 1


def assert_metrics_close(approx_metrics, exact_metrics, key):
    exact_metrics = {row[key]: row for row in to_rows(exact_metrics)}
    for row in to_rows(approx_metrics):
        expected = exact_metrics.pop(row[key])
        assert (row["applicants"], row["bads"]) == (
            expected["applicants"],
            expected["bads"],
        )
        assert (row["roc_auc"], row["ks"]) == pytest.approx(
            (expected["roc_auc"], expected["ks"]), abs=0.005
        )
    assert not exact_metrics


def test_approx_population_stats_are_within_tolerance(spark, folder):
    applications = pq.read_table(f"{folder}/application_train.parquet").to_pandas()
    scores = applications[["ext_source_1", "ext_source_2", "ext_source_3"]]
    income = applications.amt_income_total[applications.amt_income_total != 0]
    values_by_stat = {f"median_es{i}": scores[f"ext_source_{i}"] for i in (1, 2, 3)} | {
        "median_es_mean": scores.sum(axis=1) / 3,
        "median_phone": applications.days_last_phone_change,
        "median_fam": applications.cnt_fam_members,
        "median_annuity": applications.amt_annuity,
        "median_income": income,
        "p_limit_income": income,
        "median_car_age": applications.own_car_age[
            applications.flag_own_car.str.strip(" ") == "Y"
        ],
    }
    for row in to_rows(preparation.population_stats_approx(spark, folder)):
        values = values_by_stat.pop(row["statistic"]).dropna()
        assert (row["value_count"], row["level"]) == (
            len(values),
            0.99 if row["statistic"] == "p_limit_income" else 0.5,
        )
        assert_near_rank(row["estimate"], values, row["level"], 0.001)
    assert not values_by_stat


def test_approx_history_profile_is_within_tolerance(spark, folder):
    rows = to_rows(profiling.history_profile_approx(spark, folder))
    assert len(rows) == 7 + 12 + 9
    for row in rows:
        name = row["column_name"]
        values = (
            pq.read_table(f"{folder}/{row['table_name']}.parquet", columns=[name])[name]
            .drop_null()
            .to_pandas()
        )
        assert row["value_count"] == len(values)
        assert row["distinct_estimate"] == pytest.approx(
            values.nunique(), rel=0.05, abs=2
        )
        numeric_values = (
            values[:0]
            if values.dtype == object or name.startswith("sk_id_")
            else values
        )
        for column, quantile in (("p01", 0.01), ("p50", 0.5), ("p99", 0.99)):
            assert_near_rank(row[column], numeric_values, quantile, 0.005)


def test_approx_credit_metrics_are_within_tolerance(spark, folder):
    assert_metrics_close(
        evaluation.credit_metrics_approx(spark, folder),
        run_sql(CREDIT_METRICS, folder),
        "model_version",
    )


def test_approx_metrics_handle_clustered_tied_and_separated_scores(spark):
    rng = np.random.default_rng(0)
    labels = (rng.random(60_000) < 0.3).astype(int)
    signal = rng.random(60_000) + 0.3 * labels
    distributions = {
        "crowded": 0.5 + signal * 1e-12,
        "tied": np.round(signal / 1.3, 1),
        "separated": (signal + 2 * labels) / 4,
    }
    tables = [
        pa.table({"shape": [name] * 60_000, "target": labels, "risk_score": scores})
        for name, scores in distributions.items()
    ]
    scored_df = spark.createDataFrame(pa.concat_tables(tables))
    assert_metrics_close(
        compute_approx_metrics(scored_df, ["shape"]),
        compute_credit_metrics(scored_df, ["shape"]),
        "shape",
    )
