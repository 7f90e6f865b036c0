"""Tests for configuration, the warehouse, exports, the key-based storage layout and the CLI."""

import json
import logging
from dataclasses import asdict, replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from riskloom.config import ConfigError, CreditPolicy, DataConfig, ModelConfig
from riskloom.operators.frames import create_local_dataframe
from riskloom.plans import preparation
from riskloom.session import resolve_output_dir, get_shared_dir
from riskloom.sources.export import CsvExports
from riskloom.sources.warehouse import MissingTableError, Warehouse
from tests.odd_tables import TEXTS
from tests.support import assert_same_rows


def test_reports_all_missing_or_mistyped_config_keys_before_writing(
    spark, tiny_dir, tmp_path
):
    config = asdict(DataConfig.load())
    del config["base_table"], config["cleaning"]["no_job_sentinel"]
    config["cleaning"]["min_category_count"] = True
    (tmp_path / "data.json").write_text(json.dumps(config))
    with pytest.raises(
        ConfigError,
        match="base_table is absent.*min_category_count must be.*no_job_sentinel is absent",
    ):
        preparation.build_abt(
            spark, tiny_dir, str(tmp_path / "out"), str(tmp_path / "data.json")
        )
    assert not (tmp_path / "out").exists()


def test_config_round_trips_through_json(tmp_path):
    (tmp_path / "model.json").write_text(json.dumps(asdict(ModelConfig.load())))
    assert ModelConfig.load(tmp_path / "model.json") == ModelConfig.load()


def test_rejects_key_for_undeclared_table():
    with pytest.raises(ConfigError, match="elsewhere"):
        replace(DataConfig.load(), keys={"elsewhere": ("sk_id_curr",)})


@pytest.mark.parametrize(
    "limits", [(-0.1, 0.5), (0.5, 0.5), (0.6, 0.5), (0.5, 1.1), (float("nan"), 0.6)]
)
def test_policy_limits_must_be_ordered(limits):
    with pytest.raises(ConfigError):
        CreditPolicy("v", *limits)


def test_default_output_dir_is_unique_and_under_shared_dir(spark):
    assert resolve_output_dir(spark, None).startswith(
        spark.conf.get("spark.checkpoint.dir", None) or get_shared_dir(spark)
    )
    assert resolve_output_dir(spark, None) != resolve_output_dir(spark, None)


def test_publish_replaces_tables_atomically(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    assert warehouse.publish({"table": spark.range(3), "record": spark.range(1)}) == {
        "table": 3,
        "record": 1,
    }
    snapshot_df = warehouse.read("table")
    with pytest.raises(Exception, match="broken"):
        warehouse.publish(
            {
                "table": spark.range(9),
                "record": spark.range(1).selectExpr("int(raise_error('broken')) AS id"),
            }
        )
    assert Warehouse(spark, tmp_path).read("table").count() == 3

    warehouse.publish({"table": spark.range(0)})
    assert (
        warehouse.read("table").count(),
        warehouse.read("record").count(),
        snapshot_df.count(),
    ) == (0, 1, 3)
    warehouse.publish({"record": spark.range(2)}, append=["record"])
    assert warehouse.read("record").count() == warehouse.version("record").rows == 3


def test_cleaning_preserves_unknown_columns_and_logs_row_counts(
    spark, tiny_dir, tmp_path, caplog
):
    source_df = spark.read.parquet(f"{tiny_dir}/bureau.parquet").selectExpr(
        "'x' AS `an.extra`", "*"
    )
    source_df.write.parquet(str(tmp_path / "bureau.parquet"))
    with caplog.at_level(logging.INFO, "riskloom"):
        cleaned_df = preparation.clean_bureau(spark, str(tmp_path))
    assert cleaned_df.columns == source_df.columns
    assert (
        f"bureau_clean: {source_df.count()} rows read, {source_df.count()} rows written"
        in caplog.text
    )


def test_csv_export_round_trips_and_overwrites_previous_export(spark, tmp_path):
    texts = [*TEXTS, "text", "#comment", "a\r\nb", "end\r", '""', "NULL", "x" * 5_000]
    rows = (
        [(text, 0.1 + 0.2, 2**62 + 1) for text in texts]
        + [(None, None, None)] * 2
        + [("a", -1e-300, 0)]
    )
    df = create_local_dataframe(spark, rows, "text string, number double, id bigint")
    exports = CsvExports(spark, tmp_path / "not" / "there")
    exports.export({"table": df.limit(1)})
    exports.export({"table": df.coalesce(1)})
    assert_same_rows(exports.read("table"), df)

    (csv_file,) = Path(exports.paths("table")[0]).glob("*.csv")
    lines = csv_file.read_text(encoding="utf-8").split("\n")
    assert lines[0] == "text,number,id"
    assert [line.split(",")[0] for line in lines[1:4]] == ["", '""', " "]


def test_exporting_missing_table_raises_error_with_table_name(spark, tmp_path):
    with pytest.raises(MissingTableError, match="bureau_clean"):
        CsvExports(spark, tmp_path / "csv").export_from(
            Warehouse(spark, tmp_path), ["bureau_clean"]
        )
    assert not (tmp_path / "csv").exists()


def test_store_by_declared_keys_is_idempotent(spark, tiny_dir, tmp_path):
    first_result = preparation.store_by_declared_keys(
        spark, tiny_dir, str(tmp_path)
    ).toArrow()
    files = sorted(tmp_path.rglob("*"))
    assert_same_rows(
        preparation.store_by_declared_keys(spark, tiny_dir, str(tmp_path)), first_result
    )
    assert sorted(tmp_path.rglob("*")) == files
