"""Tests for CSV ingestion, using Python's csv module as the reference. All files written here are synthetic."""

import csv
import re
from collections import defaultdict
from itertools import cycle
from pathlib import Path

import pytest

from riskloom.plans import ingestion
from riskloom.sources.delivery import (
    MISSING_TOKENS,
    DeliveryError,
    RawLines,
    describe_files,
    load_sources,
)
from tests.support import append_rows, assert_same_rows, read_rows

SOURCES = [
    "application_train",
    "previous_application",
    "bureau",
    "installments_payments",
]


def read_archived_files(data_dir):
    lines_by_path = defaultdict(list)
    for line in sorted(
        read_rows(data_dir, "source_lines"), key=lambda line: line["line_no"]
    ):
        lines_by_path[line["file_path"]].append(line["content"])
    return {path: b"\n".join(lines) for path, lines in lines_by_path.items()}


def write_files(base_dir, files):
    for path, content in files.items():
        (base_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / path).write_bytes(content)
    return str(base_dir)


def parse_file(path, content):
    """Parse a CSV file and return its source, encoding, column names and records."""
    content = content.removeprefix(b"\xef\xbb\xbf")
    encoding = (
        "utf-8" if content.decode("utf-8", "ignore").encode() == content else "latin-1"
    )
    header, *records = csv.reader(
        line for line in content.decode(encoding).split("\n") if line
    )
    source = re.sub("[- ]", "_", Path(path).stem.lower())
    column_names = [re.sub("[- .]", "_", name.lower()) for name in header]
    return source if source in SOURCES else None, encoding, column_names, records


def infer_typed_column(fields):
    if all(re.fullmatch(r"[+-]?\d+", field or "") for field in fields):
        return "bigint", [int(field) for field in fields]
    if all((field or "").lower() in ("true", "false") for field in fields):
        return "boolean", [field.lower() == "true" for field in fields]
    if all(
        re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", field)
        for field in fields
        if field
    ):
        return "double", [field and float(field) for field in fields]
    return "string", fields


def build_typed_tables(files):
    records = defaultdict(list)
    columns = defaultdict(dict)
    for path, content in files.items():
        source, _, column_names, rows = parse_file(path, content)
        columns[source] |= dict.fromkeys(column_names)
        records[source] += [
            {n: f for n, f in zip(column_names, row) if f not in MISSING_TOKENS}
            for row in rows
        ]
    return {
        source: {
            name: infer_typed_column([record.get(name) for record in records[source]])
            for name in columns[source]
        }
        for source in SOURCES
    }


def expected_column_report(files):
    return [
        {
            "source": source,
            "column_name": name,
            "data_type": dtype,
            "row_count": len(values),
            "null_count": len(values)
            - len(non_null := [value for value in values if value is not None]),
            "distinct_count": len(set(non_null)),
            "value_sum": (
                float(sum(non_null))
                if dtype in ("bigint", "double") and non_null
                else None
            ),
            "char_count": sum(map(len, non_null)) if dtype == "string" else None,
        }
        for source, table in build_typed_tables(files).items()
        for name, (dtype, values) in table.items()
    ]


def store_as_tables(files, out_dir):
    for source, table in build_typed_tables(files).items():
        records = zip(*(values for _, values in table.values()), strict=True)
        append_rows(
            out_dir,
            source,
            [dict(zip(table, record, strict=True)) for record in records],
        )
    return out_dir


def test_audit_describes_every_file(spark, data_dir):
    expected = []
    for path, content in read_archived_files(data_dir).items():
        source, encoding, column_names, records = parse_file(path, content)
        expected.append(
            {
                "file_path": path,
                "source": source,
                "encoding": encoding,
                "column_names": column_names,
                "record_count": len(records),
            }
        )
    assert_same_rows(ingestion.audit_source_files(spark, data_dir), expected)


def test_ingestion_reports_every_column_and_is_idempotent(spark, data_dir, tmp_path):
    files = read_archived_files(data_dir)
    in_dir = write_files(tmp_path / "in", files)
    out_dir = str(tmp_path / "out")
    ingestion.ingest_csv_sources(spark, in_dir, out_dir, sources=["bureau"])
    assert_same_rows(
        ingestion.ingest_csv_sources(spark, in_dir, out_dir),
        expected_column_report(files),
    )


def test_ingests_directories_spark_treats_as_hidden(spark, data_dir, tmp_path):
    archived_files = read_archived_files(data_dir)
    parent_dirs = dict(
        zip(
            archived_files,
            cycle(["_inbox", "open/.late [1]/_nested", "_day=1", "open"]),
        )
    )
    files = {
        f"{parent_dirs[path]}/{path}": content
        for path, content in archived_files.items()
    }
    assert_same_rows(
        ingestion.ingest_csv_sources(spark, write_files(tmp_path, files)),
        expected_column_report(files),
    )


def load(spark, in_dir, files):
    return load_sources(
        RawLines.in_folder(spark, write_files(in_dir, files)), ["bureau"]
    )["bureau"]


def test_schema_inference_picks_first_type_matching_all_values(spark, tmp_path):
    content = b"whole,gap,huge,flag,open_flag,mixed,padded,nothing\n9007199254740993,1,1,TRUE,true,true,1,\n"
    df = load(
        spark,
        tmp_path,
        {"bureau.csv": content + b"-2,n/a,99999999999999999999,false,,1, 2,NULL\n"},
    )
    expected_types = [
        "bigint",
        "double",
        "double",
        "boolean",
        "string",
        "string",
        "string",
        "double",
    ]
    assert [dtype for _, dtype in df.dtypes] == expected_types
    assert {row.whole for row in df.collect()} == {2**53 + 1, -2}


def test_detects_header_and_encoding_across_partitions(
    spark, tmp_path, session_setting
):
    session_setting("spark.sql.files.maxPartitionBytes", "2000")
    content = (
        b"id,name\n" + b"".join(b"%d,x\n" % i for i in range(3_000)) + b"3000,\xe9"
    )
    lines = RawLines.in_folder(spark, write_files(tmp_path, {"bureau.csv": content}))
    assert lines.frame.rdd.getNumPartitions() > 5
    metadata = describe_files(lines, ["bureau"]).first()
    assert (metadata.encoding, metadata.column_names, metadata.record_count) == (
        "latin-1",
        ["id", "name"],
        3_001,
    )


@pytest.mark.parametrize(
    "files, error, message",
    [
        (
            {"bureau.csv": b"a,b\n1,2\n1,2,\n"},
            DeliveryError,
            "bureau.csv has a record with more fields",
        ),
        ({"bureau.csv": b"a b,A-B\n1,2\n"}, DeliveryError, "names a column twice"),
        ({"other.csv": b"a\n1\n"}, FileNotFoundError, "no file for: bureau"),
        ({}, FileNotFoundError, "does not exist"),
    ],
)
def test_rejects_invalid_deliveries(spark, tmp_path, files, error, message):
    with pytest.raises(error, match=message):
        load(spark, tmp_path / "in", files)


def test_rejects_undeclared_source(spark, tmp_path):
    with pytest.raises(DeliveryError, match="not declared: desk_targets"):
        ingestion.ingest_csv_sources(
            spark,
            write_files(tmp_path, {"desk_targets.csv": b"a\n1"}),
            sources=["desk_targets"],
        )
