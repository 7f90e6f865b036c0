"""Tests for each stage of the corpus pipeline and for every query on empty tables."""

import inspect

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from riskloom.llm import queries
from riskloom.llm.corpus import resolve_tokenizer_path
from tests.llm import by_hand
from tests.support import append_rows, assert_same_rows, to_rows

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__
    and "data_dir" in inspect.signature(query).parameters
    and inspect.signature(query).return_annotation == "DataFrame"
} | {"pipeline": corpus_pipeline.run}


def test_each_stage_filters_previous_stage_output(spark, corpus_dir, rows, tmp_path):
    encoded_df = corpus_pipeline.run(spark, corpus_dir, str(tmp_path))

    def read_stage_output(stage):
        table = pq.read_table(tmp_path / stage)
        assert table.column_names == ["doc_id", "text", *by_hand.CLASHING_COLUMNS]
        return sorted(
            ((row["doc_id"], row["text"]) for row in table.to_pylist()), key=str
        )

    scores = to_rows(queries.toxicity_scores(spark, corpus_dir))
    assert len(scores) == len(rows) and all(0 <= row["score"] <= 1 for row in scores)
    toxic_ids = {row["doc_id"] for row in scores if row["predicted"]}
    non_toxic = sorted((row for row in rows if row[0] not in toxic_ids), key=str)
    assert toxic_ids and read_stage_output("toxicity") == non_toxic

    sorted_by_id = sorted(non_toxic, key=lambda row: (row[0] is None, row[0]))
    exact_deduped = list(
        {text or "": (doc_id, text) for doc_id, text in sorted_by_id}.values()
    )
    assert read_stage_output("exact_dedup") == sorted(exact_deduped, key=str)

    fingerprints = {
        row: by_hand.simhash(row[1]) for row in sorted_by_id if row in exact_deduped
    }
    groups = by_hand.near_duplicate_groups(fingerprints.values(), 4)
    near_deduped = sorted(
        (
            next(
                row for row, fingerprint in fingerprints.items() if fingerprint in group
            )
            for group in groups
        ),
        key=str,
    )
    assert (
        len(near_deduped) < len(exact_deduped)
        and read_stage_output("simhash_near_dedup") == near_deduped
    )

    contaminated_ids = {
        row["doc_id"]
        for row in to_rows(
            queries.benchmark_contamination(spark, corpus_dir).filter("contaminated")
        )
    }
    decontaminated = [row for row in near_deduped if row[0] not in contaminated_ids]
    assert (
        len(decontaminated) < len(near_deduped)
        and read_stage_output("benchmark_decontamination") == decontaminated
    )

    tokenizer = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(queries.PIECE_MODEL))
    )
    expected = [
        {
            "doc_id": doc_id,
            "piece_ids": tokenizer.encode(text or ""),
            "round_trip": True,
        }
        for doc_id, text in decontaminated
    ]
    assert_same_rows(encoded_df.select(*expected[0]), expected)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no_corpus")
    for table in ("documents", "labels", "benchmark", "pages"):
        append_rows(data_dir, table, [])
    return str(data_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows(spark, empty_dir, side_by_side):
    def check(name):
        assert QUERIES[name](spark, empty_dir).collect() == []

    side_by_side(check)
