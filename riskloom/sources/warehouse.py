"""Versioned output tables with atomic multi-table commits.

Spark writes every version of a table to a new folder, ``<root>/<table>/<version>``. A small catalogue
document, written last, records which folders are current. A failed write therefore has no visible effect,
readers of the previous version are unaffected, and nothing is ever deleted.
"""

from __future__ import annotations

import logging
import threading
import uuid
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from riskloom.session import map_concurrently, resolve_output_dir
from riskloom.sources.files import DocumentLog

log = logging.getLogger(__name__)


class MissingTableError(LookupError):
    """Raised when no version of the table has been published."""


@dataclass(frozen=True)
class TableVersion:
    """Catalogue entry for a table version. ``origin`` identifies the inputs and rules that produced it."""

    folders: list[str]
    schema: dict[str, Any]
    rows: int
    origin: str | None


class Warehouse:
    """Versioned Parquet tables stored under ``root``, which defaults to a new scratch folder."""

    _publishing = threading.Lock()

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = resolve_output_dir(spark, root).rstrip("/")
        self._catalogue = DocumentLog(spark, f"{self.root}/_catalogue")

    def versions(self) -> dict[str, TableVersion]:
        return {
            name: TableVersion(**entry)
            for name, entry in (self._catalogue.newest() or {}).items()
        }

    def version(self, name: str) -> TableVersion:
        version = self.versions().get(name)
        if version is None:
            raise MissingTableError(f"Table {name} does not exist in {self.root}.")
        return version

    def has(self, name: str, origin: str | None = None) -> bool:
        """Return whether the table exists and, if ``origin`` is given, was built from that origin."""
        version = self.versions().get(name)
        return version is not None and origin in (None, version.origin)

    def paths(self, name: str) -> list[str]:
        """Return the current version's folder paths, for tools that read the files directly."""
        return [f"{self.root}/{folder}" for folder in self.version(name).folders]

    def read(self, name: str) -> DataFrame:
        version = self.version(name)
        return self._load(
            [f"{self.root}/{folder}" for folder in version.folders],
            StructType.fromJson(version.schema),
        )

    def record(self, name: str) -> Row:
        """Return the row of a single-row table."""
        row = self.read(name).first()
        if row is None:
            raise MissingTableError(f"The run record {name} is empty.")
        return row

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        *,
        origin: str | None = None,
        append: Collection[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> dict[str, int]:
        """Write the tables, commit them atomically and return the number of rows written to each.

        Tables named in ``append`` keep their existing rows. ``options`` are passed to Spark's writer.
        """
        version_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"

        def write_table(name: str) -> int:
            return self._save(
                tables[name], f"{self.root}/{name}/{version_id}", options or {}
            )

        row_counts = dict(
            zip(tables, map_concurrently(self.spark, write_table, tables), strict=True)
        )
        with self._publishing:
            versions = self.versions()
            for name, df in tables.items():
                folders, total_rows = [f"{name}/{version_id}"], row_counts[name]
                if name in append and name in versions:
                    folders, total_rows = (
                        versions[name].folders + folders,
                        versions[name].rows + total_rows,
                    )
                versions[name] = TableVersion(
                    folders, df.schema.jsonValue(), total_rows, origin
                )
            self._catalogue.add(
                {name: asdict(version) for name, version in versions.items()}
            )
        log.info(
            "Published in %s: %s",
            self.root,
            ", ".join(f"{name} ({count} rows)" for name, count in row_counts.items()),
        )
        return row_counts

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Publish one table and read it back."""
        self.publish({name: df})
        return self.read(name)

    def _save(self, df: DataFrame, path: str, options: Mapping[str, str]) -> int:
        """Write a table version and return its row count, read from the Parquet footers."""
        df.write.options(**options).parquet(path)
        return self._load([path], df.schema).count()

    def _load(self, paths: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths)
