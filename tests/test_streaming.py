"""Test streaming jobs with out-of-order input, duplicate deliveries, restarts and replayed micro-batches."""

import random
from collections import Counter
from pathlib import Path
from queue import Queue

import pytest

from riskloom.operators.lookups import prefilter_by_ids
from riskloom.streaming import results_sql, tables
from riskloom.streaming.features import late_payment_rate_stream
from riskloom.streaming.monitoring import daily_decisions_stream, outcome_state_stream
from riskloom.streaming.runner import STATE_SETTINGS, follower
from tests.support import append_rows, assert_matches_sql, read_rows


def split_into_batches(data_dir, table_name, num_batches, num_duplicates=0):
    rows = read_rows(data_dir, table_name)
    rows += rows[:num_duplicates]
    random.Random(table_name).shuffle(rows)
    return [rows[index::num_batches] for index in range(num_batches)]


def delete_last_commit(out_dir):
    """Delete the last checkpoint commit to simulate a crash after the output is written but before Spark commits."""
    commit = max(Path(out_dir).glob("_progress/*/commits/[0-9]*"))
    commit.unlink()
    commit.with_name(f".{commit.name}.crc").unlink()


@pytest.mark.parametrize(
    "job, sources, retries",
    [
        (late_payment_rate_stream, ["installments_payments"], 0),
        (daily_decisions_stream, ["prediction_log"], 100),
        (outcome_state_stream, ["loan_outcomes", "prediction_log"], 100),
    ],
)
def test_result_is_independent_of_input_order_batching_and_restarts(
    spark, tiny_dir, tmp_path, monkeypatch, job, sources, retries
):
    monkeypatch.setattr(tables, "BATCHES_PER_GENERATION", 2)
    out_dir = str(tmp_path / "out")
    sql = getattr(results_sql, job.__name__.upper())
    for source_batches in zip(
        *(split_into_batches(tiny_dir, name, 4, retries) for name in sources),
        strict=True,
    ):
        for name, rows in zip(sources, source_batches, strict=True):
            append_rows(tmp_path, name, rows)
        assert_matches_sql(job(spark, str(tmp_path), out_dir), sql, tmp_path)
        delete_last_commit(out_dir)
        assert_matches_sql(job(spark, str(tmp_path), out_dir), sql, tmp_path)
    assert set(
        Counter(path.parent for path in Path(out_dir).glob("*/generation-*")).values()
    ) == {2}
    assert not any(spark.conf.get(key, None) for key in STATE_SETTINGS)


def test_running_follower_consumes_batches_as_they_are_appended(spark, tmp_path):
    table = tables.AppendTable(spark, str(tmp_path / "table"), spark.range(0).schema)
    row_counts = Queue()
    with follower(
        table.stream(),
        lambda df, _: row_counts.put(df.count()),
        str(tmp_path / "progress"),
        every="1 second",
    ):
        for batch_id, size in enumerate((3, 5)):
            table.append(spark.range(size), batch_id)
            assert row_counts.get(timeout=120) == size
    assert not spark.streams.active


def count_scanned_rows(df):
    """Execute the DataFrame and return the number of rows read by its Parquet scans."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if "parquet" in scan.nodeName()
    )


def test_lookup_table_evicts_obsolete_rows_and_prunes_scans_for_small_batches(
    spark, tmp_path, monkeypatch, session_setting
):
    monkeypatch.setattr(tables, "BATCHES_PER_GENERATION", 2)
    loans = tables.LookupTable(spark, str(tmp_path), spark.range(0).schema, ["id"])
    for batch_id in range(3):
        loans.add(
            spark.range(batch_id, 300_000, 3),
            batch_id,
            still_needed=lambda df: df.filter("id % 3 = 1"),
        )
    assert [loans.before(batch_id).count() for batch_id in range(4)] == [
        0,
        100_000,
        200_000,
        200_000,
    ]

    session_setting("spark.sql.adaptive.enabled", "false")
    matched_df = prefilter_by_ids(
        loans.before(3), spark.range(1, 300_000, 75_000), "id"
    )
    assert matched_df.count() == 4 and 0 < count_scanned_rows(matched_df) <= 4_000
