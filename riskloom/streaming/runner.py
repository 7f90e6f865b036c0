"""Helpers for running checkpointed streaming queries and deduplicating redelivered rows."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.streaming import StreamingQuery

# These streams must not drop late data, so none sets a watermark. State therefore grows with the number of
# keys and is stored in RocksDB instead of on the heap, unless the session overrides these settings.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STREAM_START_LOCK = threading.Lock()


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by key, regardless of how often or how late a row is redelivered.

    Streaming ``dropDuplicates`` shuffles all duplicates of a key to one task. Each Arrow batch is deduplicated
    first so that a retry storm for a single row does not cause skew. Only the key column leaves the JVM.
    """

    def is_first_occurrence(keys: pa.Array) -> pa.Array:
        mask = np.zeros(len(keys), bool)
        mask[np.unique(keys.to_numpy(zero_copy_only=False), return_index=True)[1]] = (
            True
        )
        return pa.array(mask)

    return df.filter(
        arrow_udf(is_first_occurrence, "boolean").asNondeterministic()(key)
    ).dropDuplicates([key])


@contextmanager
def _use_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store settings that the session does not already define.

    A query copies the session config when it starts, so the caller's session can be restored afterwards.
    """
    with _STREAM_START_LOCK:
        unset_keys = [
            key for key in STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, STATE_SETTINGS[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def _start(
    rows: DataFrame,
    write: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str,
    every: str | None,
) -> StreamingQuery:
    writer = (
        rows.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _use_state_settings(rows.sparkSession):
        return writer.start()


@contextmanager
def follower(
    rows: DataFrame,
    write: Callable[[DataFrame, int], None],
    checkpoint: str,
    *,
    every: str | None = None,
) -> Iterator[None]:
    """Run a downstream query that consumes the output of the query in the ``with`` block.

    It runs after the upstream query finishes, or concurrently if ``every`` is set. A downstream failure does not
    stop the upstream query; the error is raised when the upstream query ends.
    """
    if not every:
        yield
        run_stream(rows, write, checkpoint)
        return
    query = _start(rows, write, checkpoint, "append", every)
    try:
        yield
    finally:
        query.stop()
    query.awaitTermination()


def run_stream(
    rows: DataFrame,
    write: Callable[[DataFrame, int], None],
    checkpoint: str,
    *,
    output_mode: str = "append",
    every: str | None = None,
) -> None:
    """Process all new data since the last checkpoint and stop.

    If ``every`` is set (e.g. "30 seconds"), keep running with that trigger interval instead.
    """
    query = _start(rows, write, checkpoint, output_mode, every)
    try:
        query.awaitTermination()
    finally:
        query.stop()
