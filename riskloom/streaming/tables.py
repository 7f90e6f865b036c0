"""Parquet streaming sinks with exactly-once writes.

Spark may replay the last micro-batch after a restart. Each batch is written to a staging directory and then
renamed to ``batch=<number>``, so committed batches are skipped and partial writes are never read.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.operators.frames import aggregate, with_columns, create_local_dataframe
from riskloom.sources.files import Folder
from riskloom.sources.layout import SMALL_PAGE_OPTIONS, range_partition_by_keys
from riskloom.sources.tables import MAX_FILES_PER_TRIGGER

BATCHES_PER_GENERATION = 64


def _write_once(folder: Folder, name: str, rows: DataFrame, **options: str) -> None:
    if folder.exists(name):
        # A replayed batch must still be executed so that the stream's state store is updated.
        rows.write.format("noop").mode("append").save()
        return
    staging_name = folder.draft_name()
    rows.write.options(**options).parquet(f"{folder.path}/{staging_name}")
    folder.reveal(staging_name, name)


def _get_generation_name(batch: int) -> str:
    return f"generation-{batch // BATCHES_PER_GENERATION:010d}"


def _read_batches(
    spark: SparkSession, path: str | None, schema: StructType
) -> DataFrame:
    read_schema = StructType(list(schema)).add("batch", "long")
    return (
        spark.read.schema(read_schema).parquet(path)
        if path
        else create_local_dataframe(spark, [], read_schema.toDDL())
    )


class AppendTable:
    """Append-only table with idempotent batch writes."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self._folder = Folder(spark, path)
        self._schema = schema

    def append(self, rows: DataFrame, batch: int) -> None:
        _write_once(self._folder, f"batch={batch}", rows.to(self._schema.toNullable()))

    def read(self, batch: int | None = None) -> DataFrame:
        """Read the whole table, or only the given batch."""
        name = "" if batch is None else f"batch={batch}"
        path = f"{self._folder.path}/{name}" if self._folder.exists(name) else None
        return _read_batches(self._folder.spark, path, self._schema).drop("batch")

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of existing and newly appended rows."""
        reader = self._folder.spark.readStream.schema(self._schema).option(
            "maxFilesPerTrigger", MAX_FILES_PER_TRIGGER
        )
        return reader.parquet(f"{self._folder.path}/batch=*")


class LookupTable:
    """Table stored in ``keys`` order so that later micro-batches can look up rows by the first key.

    Rows that are still needed are periodically compacted into a new generation. This bounds the number of
    directories a lookup opens and stops obsolete rows from being scanned.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ) -> None:
        self._folder = Folder(spark, path)
        self._schema = schema
        self._keys = keys

    def before(self, batch: int) -> DataFrame:
        """Read only the rows written before ``batch``, so that a replay of it sees the same data."""
        path = (
            f"{self._folder.path}/{_get_generation_name(batch - 1)}" if batch else None
        )
        return (
            _read_batches(self._folder.spark, path, self._schema)
            .filter(f"batch < {batch}")
            .drop("batch")
        )

    def add(
        self,
        rows: DataFrame,
        batch: int,
        still_needed: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        rows = rows.select(*self._schema.names)
        if batch % BATCHES_PER_GENERATION == 0 and batch:
            rows = rows.unionByName(
                still_needed(self.before(batch)) if still_needed else self.before(batch)
            )
        name = f"{_get_generation_name(batch)}/batch={batch}"
        _write_once(
            self._folder,
            name,
            range_partition_by_keys(rows, *self._keys),
            **SMALL_PAGE_OPTIONS,
        )


class UpsertTable:
    """Merge-on-read table with one row per key. Upsert cost scales with the changed keys, not the table size.

    Each batch stores only its changes. Reads combine them using the SQL aggregates in ``merge`` and take the
    latest value for all other columns. The merged rows are periodically compacted into a new generation.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        merge: Mapping[str, str] | None = None,
    ) -> None:
        self._folder = Folder(spark, path)
        self._schema = schema
        self._keys = keys
        latest_exprs = {
            name: f"max_by({name}, batch)" for name in schema.names if name not in keys
        }
        self._merge = {**latest_exprs, **(merge or {})}

    def upsert(self, changes: DataFrame, batch: int) -> None:
        generation = _get_generation_name(batch)
        if self._newest_generation() not in (None, generation):
            existing_rows = self._batches(changes.sparkSession)
            changes = self._merged(
                with_columns(changes, batch=f"{batch}L").unionByName(existing_rows)
            )
        _write_once(self._folder, f"{generation}/batch={batch}", changes)

    def read(self) -> DataFrame:
        return self._merged(self._batches(self._folder.spark))

    def _newest_generation(self) -> str | None:
        latest_batch_path = self._folder.last_match("generation-*/batch=*")
        return latest_batch_path and latest_batch_path.partition("/")[0]

    def _batches(self, spark: SparkSession) -> DataFrame:
        generation = self._newest_generation()
        return _read_batches(
            spark, generation and f"{self._folder.path}/{generation}", self._schema
        )

    def _merged(self, batches: DataFrame) -> DataFrame:
        return aggregate(batches, self._keys, **self._merge)
