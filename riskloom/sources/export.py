"""CSV exports of published tables that round-trip losslessly."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from riskloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# An unquoted empty field is always read as null. Override nullValue so that quoted empty strings are preserved.
_READ_OPTIONS = {"nullValue": "\0￿\0", "multiLine": "true"}
# Strings may contain line breaks, so files are not splittable; cap their size so that one task can read each.
_WRITE_OPTIONS = {"nullValue": "", "emptyValue": '""', "maxRecordsPerFile": "2000000"}


class CsvExports(Warehouse):
    """CSV-backed warehouse. Nulls are written as unquoted empty fields and empty strings as quoted ones."""

    def _save(self, df: DataFrame, path: str, options: Mapping[str, str]) -> int:
        """Write CSV files and return the row count, observed during the write to avoid parsing the output."""
        observation = Observation()
        df.observe(observation, count("*").alias("rows")).write.options(
            **_DIALECT, **_WRITE_OPTIONS, **options
        ).csv(path)
        return observation.get["rows"]

    def _load(self, paths: list[str], schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .options(**_DIALECT, **_READ_OPTIONS)
            .csv(paths)
        )

    def export(self, tables: Mapping[str, DataFrame]) -> None:
        """Export each table under its own name, replacing their previous versions in one atomic commit."""
        for name, row_count in self.publish(tables).items():
            log.info("%s: %d rows exported", name, row_count)

    def export_from(self, warehouse: Warehouse, names: Iterable[str]) -> None:
        """Export published tables. A missing table raises an error naming it before anything is written."""
        self.export({name: warehouse.read(name) for name in names})
