"""Load delivered CSV files into typed DataFrames.

Branches deliver the same sources with varying file names, header spellings, column orders and encodings.
Spark's CSV reader supports one layout and encoding per scan, so the files are read as text lines, which can be split
across any number of tasks, and each line is joined to its file's layout. Multiline fields are not supported.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from riskloom.functions import text
from riskloom.functions.sql import aliased, array_literal, is_in, literal, quoted
from riskloom.operators.frames import aggregate, with_columns
from riskloom.operators.lookups import join_lookup, collect_bounded, settle
from riskloom.schemas import require_columns
from riskloom.session import run_concurrently, map_concurrently
from riskloom.sources.files import Folder

log = logging.getLogger(__name__)

# Field values that are parsed as null.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
MAX_COLUMNS = 10_000

_VALUE_TYPES = ("whole", "flag", "text")
_BYTE_ORDER_MARK = "X'EFBBBF'"
_BOOLEAN_PATTERN = r"r'(?i)\A(true|false)\z'"
_FIELD_PATTERN = r"""r'\G("(?:[^"]++|"")*+"[^,]*+|[^,]*+),'"""
_QUOTED_FIELD_PATTERN = r"""r'\A"((?:[^"]++|"")*+)"'"""


class DeliveryError(ValueError):
    """Raised when a delivery is invalid and cannot be loaded."""


@dataclass(frozen=True)
class RawLines:
    """The undecoded ``content`` of every line. Line order is defined by ``piece``, ``block`` and ``line_no``.

    ``file_path`` is a SQL expression that maps a physical file (``piece``) to its logical file. It is evaluated
    per physical file, not per line.
    """

    frame: DataFrame
    file_path: str

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> RawLines:
        """Read all files in a folder recursively, including subfolders that Spark treats as hidden.

        A large file may arrive as a folder named ``<name>`` or ``file=<name>`` with part files (``part-00000`` etc.).
        """
        delivery = Folder(spark, folder)
        if not delivery.exists():
            raise FileNotFoundError(f"The delivery folder {folder} does not exist.")
        df = spark.read.text(
            delivery.reading_roots(), recursiveFileLookup=True
        ).selectExpr(
            "_metadata.file_path AS piece",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS line_no",
            "binary(value) AS content",
        )
        logical_path_sql = (
            "regexp_replace(piece, '/(?:file=)?([^/]*)/part-[0-9]{5}[^/]*$', '/$1')"
        )
        return cls(df, f"replace({logical_path_sql}, '%20', ' ')")

    @classmethod
    def in_archive(cls, archive: DataFrame) -> RawLines:
        """Read an archive table that has one row per line, with ``file_path``, ``line_no`` and ``content``."""
        return cls(
            archive.selectExpr(
                "file_path AS piece", "0L AS block", "line_no", "content"
            ),
            "piece",
        )

    @property
    def source_name(self) -> str:
        """SQL expression for the file's stem, normalised to a table name."""
        stem = rf"regexp_replace(substring_index({self.file_path}, '/', -1), r'(?<=.)\.[^.]*\z', '')"
        return f"translate({text.lower_case(stem)}, '- ', '__')"

    def perhaps_of(self, source: str) -> DataFrame:
        """Prefilter to lines whose file path matches the source name. May include lines from other sources.

        Spark uses the predicate for file pruning, but also re-evaluates it for every line.
        """
        name_pattern = "(?:[-_ ]|%20)".join(map(re.escape, source.split("_")))
        return self.frame.filter(
            f"substring_index(piece, '/', -2) RLIKE {literal(f'(?iu){name_pattern}')}"
        )


def _fields(line: str) -> str:
    """Build SQL that splits a CSV line into unquoted fields. Lines without quotes use a plain split."""
    unquoted = f"""IF(startswith(field, '"'), replace(regexp_replace(field, {_QUOTED_FIELD_PATTERN}, '$1'), '""', '"'), field)"""
    return f"""IF(contains({line}, '"'),
        transform(regexp_extract_all({line} || ',', {_FIELD_PATTERN}), field -> {unquoted}),
        split({line}, ','))"""


def _decode_sql(content: str) -> str:
    return f"IF(encoding = 'utf-8', string({content}), decode({content}, 'ISO-8859-1'))"


def describe_files(lines: RawLines, declared: Sequence[str]) -> DataFrame:
    """Return one row per file: ``source`` (null if undeclared), ``encoding``, ``column_names`` and ``record_count``.

    A single scan finds each file's ``header`` and validates every line as UTF-8, since one invalid byte, even at the
    very end, means the whole file is decoded as Latin-1.
    """
    is_non_empty = "length(content) > 0"
    blocks = aggregate(
        lines.frame,
        ["block", "piece"],
        is_utf8="bool_and(is_valid_utf8(string(content)))",
        filled=f"count_if({is_non_empty})",
        header=f"min_by(content, line_no) FILTER (WHERE {is_non_empty})",
    )
    files = aggregate(
        with_columns(blocks, file_path=lines.file_path, name=lines.source_name),
        ["file_path", "name"],
        pieces="collect_set(piece)",
        encoding="IF(bool_and(is_utf8), 'utf-8', 'latin-1')",
        record_count="greatest(sum(filled) - 1, 0)",
        header="min_by(header, struct(piece, block)) FILTER (WHERE filled > 0)",
    )
    return with_columns(
        files,
        source=f"IF({is_in('name', declared)}, name, NULL)",
        _header=_decode_sql(
            f"IF(startswith(header, {_BYTE_ORDER_MARK}), substr(header, 4), header)"
        ),
        column_names=f"coalesce(transform({_fields('_header')}, field -> {text.column_name('field')}), array())",
    ).drop("name", "_header")


def load_sources(
    lines: RawLines, declared: Sequence[str], requested: Sequence[str] | None = None
) -> dict[str, DataFrame]:
    """Return a typed DataFrame for each requested source, with its files unioned by column name.

    Validation is eager: raises if a source is undeclared or has no file, a header has duplicate column names,
    or a record has more fields than its header.
    """
    spark, requested = lines.frame.sparkSession, list(
        declared if requested is None else requested
    )
    undeclared = [name for name in requested if name not in declared]
    if undeclared:
        raise DeliveryError(f"These sources are not declared: {', '.join(undeclared)}")

    files = settle(
        describe_files(lines, requested).filter(
            "source IS NOT NULL AND header IS NOT NULL"
        )
    )
    files = with_columns(files, layout="xxhash64(source, column_names)")
    record_counts, type_counts = run_concurrently(
        spark,
        lambda: _get_record_counts(files, requested),
        lambda: _count_value_types(lines, files),
    )
    header_repeats = type_counts.filter("place = 0").selectExpr(
        "header_of AS file_path", "lines - 1 AS echoes"
    )
    column_stats, files = run_concurrently(
        spark,
        lambda: _collect_column_type_counts(lines, files, type_counts),
        lambda: settle(files.join(header_repeats, "file_path")),
    )

    def load_source(source: str) -> DataFrame:
        log.info("%s: %d rows read", source, record_counts[source])
        types = {
            column.name: _infer_column_type(column, record_counts[source])
            for column in column_stats
            if column.source == source
        }
        return _parse_typed_records(
            lines.perhaps_of(source), files.filter(f"source = {literal(source)}"), types
        )

    return dict(
        zip(requested, map_concurrently(spark, load_source, requested), strict=True)
    )


def _get_record_counts(files: DataFrame, requested: Sequence[str]) -> dict[str, int]:
    totals = aggregate(
        files,
        ["source"],
        records="sum(record_count)",
        ambiguous="min(file_path) FILTER (WHERE column_names != array_distinct(column_names))",
    )
    source_stats = collect_bounded(totals, len(requested), "sources")
    for row in source_stats:
        if row.ambiguous:
            raise DeliveryError(f"The header of {row.ambiguous} names a column twice.")
    record_counts = {row.source: row.records for row in source_stats}
    missing = [name for name in requested if name not in record_counts]
    if missing:
        raise FileNotFoundError(f"The delivery has no file for: {', '.join(missing)}")
    return record_counts


def _get_non_empty_lines(
    lines: DataFrame, files: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return non-empty lines joined to their file's ``header``, ``encoding`` and ``extra_columns``."""
    layouts = files.selectExpr(
        "explode(pieces) AS piece", "header", "encoding", *extra_columns
    )
    return join_lookup(
        lines.select("piece", "content"), layouts, ["piece"], "inner"
    ).filter("length(content) > 0")


def _with_fields(lines: DataFrame) -> DataFrame:
    return with_columns(lines, line=_decode_sql("content"), fields=_fields("line"))


def _parse_records(
    lines: DataFrame, files: DataFrame, *extra_columns: str
) -> DataFrame:
    """Parse each record into ``fields`` and attach its file's ``extra_columns``.

    Headers are filtered out by content because a text scan provides no line numbers. Data records identical to
    the header, counted in ``echoes``, are then added back.
    """
    data_lines = (
        _get_non_empty_lines(lines, files, *extra_columns)
        .filter("content != header")
        .drop("piece", "header")
    )
    files_with_repeats = files.filter("echoes > 0")
    header_repeats = files_with_repeats.selectExpr(
        "explode(array_repeat(header, int(echoes))) AS content",
        "encoding",
        *extra_columns,
    )
    return _with_fields(data_lines.unionByName(header_repeats))


def _count_value_types(lines: RawLines, files: DataFrame) -> DataFrame:
    """Count values by type for each layout and column position.

    Lines identical to their file's header are grouped separately, with ``header_of`` set to the file path.
    """
    parsed_lines = _with_fields(
        _get_non_empty_lines(lines.frame, files, "layout", "file_path")
    )
    tagged_lines = with_columns(
        parsed_lines, header_of="IF(content = header, file_path, NULL)"
    )
    # posexplode_outer avoids Spark's inferred non-empty filter, which would split each line two more times.
    fields = tagged_lines.selectExpr(
        "layout", "header_of", "posexplode_outer(fields) AS (place, field)"
    )
    value_type_sql = f"""CASE WHEN {is_in("field", MISSING_TOKENS)} THEN NULL
        WHEN field NOT RLIKE {text.DECIMAL_PATTERN} THEN IF(field RLIKE {_BOOLEAN_PATTERN}, 'flag', 'text')
        WHEN NOT contains(field, '.') AND field RLIKE {text.INTEGER_PATTERN} AND try_cast(field AS BIGINT) IS NOT NULL
        THEN 'whole' END"""
    count_exprs = {
        value_type: f"count_if(shape = '{value_type}')" for value_type in _VALUE_TYPES
    }
    return settle(
        aggregate(
            with_columns(fields, shape=value_type_sql),
            ["layout", "place", "header_of"],
            lines="count(*)",
            **count_exprs,
        )
    )


def _collect_column_type_counts(
    lines: RawLines, files: DataFrame, type_counts: DataFrame
) -> list[Row]:
    """Collect value type counts, excluding headers, for each source's columns in order of first appearance."""
    layouts = aggregate(
        files, ["layout", "source", "column_names"], first_file="min(file_path)"
    )
    layout_columns = layouts.selectExpr(
        "layout", "source", "first_file", "posexplode(column_names) AS (place, name)"
    )
    columns = aggregate(
        layout_columns.join(type_counts, ["layout", "place"], "full"),
        ["source", "name"],
        first="min(struct(first_file, place))",
        **{
            value_type: f"sum(nvl2(header_of, greatest({value_type} - 1, 0), {value_type}))"
            for value_type in _VALUE_TYPES
        },
    )
    column_stats = collect_bounded(columns, MAX_COLUMNS, "columns")
    if any(column.name is None for column in column_stats):
        records = _with_fields(
            _get_non_empty_lines(lines.frame, files, "file_path", "column_names")
        )
        malformed = records.filter("size(fields) > size(column_names)")
        raise DeliveryError(
            f"{malformed.first().file_path} has a record with more fields than its header."
        )
    return sorted(column_stats, key=lambda column: column.first)


def _infer_column_type(type_counts: Row, record_count: int) -> str:
    """Infer the narrowest type that fits all values. With nulls, integers widen to double and booleans to string."""
    if type_counts.whole == record_count:
        return "bigint"
    if type_counts.flag == record_count:
        return "boolean"
    return "string" if type_counts.flag or type_counts.text else "double"


def _parse_typed_records(
    lines: DataFrame, files: DataFrame, types: Mapping[str, str]
) -> DataFrame:
    positions = f"transform({array_literal(types)}, name -> int(array_position(column_names, name)) - 1)"
    field = "get(fields, place)"
    values = (
        f"transform(places, place -> IF({is_in(field, MISSING_TOKENS)}, NULL, {field}))"
    )
    columns = {
        name: f"CAST(values[{index}] AS {dtype})"
        for index, (name, dtype) in enumerate(types.items())
    }
    return with_columns(
        _parse_records(lines, with_columns(files, places=positions), "places"),
        values=values,
    ).selectExpr(*aliased(columns))


def cast_to_schema(df: DataFrame, types: Mapping[str, str], table: str) -> DataFrame:
    """Cast the listed columns to their declared types, rounding when casting double to bigint.

    Casting a non-numeric string to a number fails the job instead of producing null. Other columns are unchanged.
    """
    require_columns(df, types, table)
    columns = {}
    for name, source_type in df.dtypes:
        target_type = types.get(name, source_type)
        value = (
            f"rint({quoted(name)})"
            if (source_type, target_type) == ("double", "bigint")
            else quoted(name)
        )
        columns[name] = f"CAST({value} AS {target_type})"
    return df.selectExpr(*aliased(columns))
