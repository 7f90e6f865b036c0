"""Tests for job reruns: resuming an interrupted refresh and monitoring the prediction log incrementally."""

from dataclasses import replace

import pytest

from riskloom.config import DataConfig, MonitoringConfig
from riskloom.plans import monitoring, preparation, screening, training
from riskloom.plans.screening_sql import IV_RANKING
from riskloom.sources.warehouse import MissingTableError, Warehouse
from tests.support import (
    append_rows,
    assert_matches_sql,
    assert_same_rows,
    symlink_tables,
    to_rows,
    read_rows,
)


def test_jobs_can_reuse_published_tables_without_the_sources(
    spark, tiny_dir, short_training, tmp_path
):
    config = replace(DataConfig.load(), prepared_dir=str(tmp_path))
    missing_dir = str(tmp_path / "no sources")
    preparation.build_abt(spark, tiny_dir, str(tmp_path), config)
    assert_matches_sql(
        screening.iv_ranking(spark, missing_dir, config), IV_RANKING, tiny_dir
    )
    trial_config = replace(short_training, trial_clients=100)
    assert (
        training.train_and_publish(
            spark, missing_dir, config=config, model_config=trial_config
        ).count()
        == 250
    )
    with pytest.raises(MissingTableError, match="application_clean"):
        preparation.export_tables_csv(spark, missing_dir, config=config)


def test_monitoring_uses_stored_baselines_and_overwrites_only_logged_batches(
    spark, data_dir, tmp_path
):
    out_dir = str(tmp_path / "out")
    first_run = to_rows(monitoring.monitoring_run(spark, data_dir, out_dir))

    symlink_tables(tmp_path, data_dir, "loan_outcomes")
    batch_id = min(row["batch_id"] for row in first_run)
    append_rows(
        tmp_path,
        "prediction_log",
        [
            row
            for row in read_rows(data_dir, "prediction_log")
            if row["batch_id"] == batch_id
        ],
    )
    config = MonitoringConfig.load()
    config = replace(config, alert_limits=replace(config.alert_limits, psi=-1.0))
    monitoring.monitoring_run(spark, str(tmp_path), out_dir, monitoring_config=config)

    overrides = {"alert_limit": -1.0, "alert": True}
    expected = [
        (
            row | overrides
            if (row["batch_id"], row["metric"]) == (batch_id, "psi")
            else row
        )
        for row in first_run
    ]
    assert_same_rows(Warehouse(spark, out_dir).read(monitoring.RESULTS_TABLE), expected)
    assert_same_rows(
        Warehouse(spark, out_dir).read(monitoring.ALERTS_TABLE),
        [row for row in expected if row["alert"]],
    )
