import pytest

from tests.llm.by_hand import EDGE_CASE_ROWS, make_documents_df
from tests.support import append_rows, read_rows


@pytest.fixture(scope="session")
def rows(tiny_dir):
    """Return (doc_id, text) tuples from the smallest corpus, plus the edge-case rows."""
    return [
        (1_000 + row["doc_id"], row["text"]) for row in read_rows(tiny_dir, "documents")
    ] + EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def corpus_dir(spark, tiny_dir, rows, tmp_path_factory):
    """Create a data directory with ``rows`` as a multi-file documents table, plus columns with colliding names."""
    data_dir = tmp_path_factory.mktemp("corpus")
    make_documents_df(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    labels = [
        row | {"doc_id": 1_000 + row["doc_id"]} for row in read_rows(tiny_dir, "labels")
    ]
    append_rows(data_dir, "labels", [*labels, labels[0], {"doc_id": 4}, {"toxic": 1}])
    items = read_rows(tiny_dir, "benchmark")
    append_rows(
        data_dir,
        "benchmark",
        [
            *items,
            items[0],
            {"item_id": -1},
            {"text": ""},
            {"item_id": -2, "text": "the"},
        ],
    )
    return str(data_dir)
