"""Tests for PII spans against reference regexes and for disclosure-risk masking. All names and numbers are synthetic."""

import random

import pytest

from riskloom.llm import corpus, pii, queries
from tests.llm import by_hand
from tests.llm.by_hand import make_documents_df
from tests.support import assert_same_rows

EDGE_CASE_TEXTS = [
    "🙂 a@b.c_d@e.f, x@y@z.org. a@b",
    "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.0255 1.2.3",
    "4111 1111-1111 1111 4111111111111112 then 4111111111111111, 4111  1111 1111 1111",
    "+1 (988) 555-2485. +12345678 +000000000000 +1.22.133.244",
    "4111111111111111@cards.example.com",
    "1 " * 20_000 + "x@" + "a." * 20_000 + "b " + "9" * 3_000 + ".1.1.1",
    " ".join(f"user{number}@example.com" for number in range(3_000)),
]


def test_query_identifier_spans_match_reference(spark, corpus_dir, rows):
    expected = []
    for doc_id, text in rows:
        spans = by_hand.identifier_spans(text)
        counts = {
            f"n_{pii_type}": sum(span[0] == pii_type for span in spans)
            for pii_type in ("email", "ip", "card", "phone")
        }
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            {
                "doc_id": doc_id,
                **counts,
                "base_sha256": by_hand.sha256(serialised_spans),
                "spans": serialised_spans,
            }
        )
    assert any(row["spans"] for row in expected)
    assert_same_rows(
        queries.sanitise_personal_data(spark, corpus_dir).drop("sanitised_text"),
        expected,
    )


def test_handles_overlapping_invalid_and_very_long_matches(spark):
    rng = random.Random(0)
    fragments = [
        *"01259  .-+@()é",
        "a",
        "a.b",
        "@a.b",
        "10.0.",
        "4111",
        "1111",
        "+1 555",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=40)) for _ in range(1_500)
    ]
    actual = sorted(
        pii.sanitise(
            make_documents_df(spark, list(enumerate(texts))),
            pii.Policy(min_support=10**6),
        ).collect()
    )
    assert [[span[:3] for span in row.spans] for row in actual] == list(
        map(by_hand.identifier_spans, texts)
    )
    assert actual[0].sanitised_text == "🙂 [EMAIL][EMAIL], x@[EMAIL]. a@b"
    assert actual[4].sanitised_text == "[EMAIL]"


def test_query_masks_quasi_identifier_in_documents_without_its_entity(spark, tmp_path):
    # The name and addresses are synthetic.
    rows = [(number, f"Kowalski wrote{number} jk@example.com") for number in range(30)]
    rows += [(100 + number, f"koala {number} of old") for number in range(300)]
    rows += [
        (None, "KOWALSKI of old"),
        (None, "KOWALSKI of old"),
        (-1, "Kowalski, 10.0.0.1"),
        (-1, "of old"),
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = queries.sanitise_personal_data(spark, str(tmp_path)).collect()

    assert len(actual) == len(rows)
    assert sorted(
        (row.sanitised_text, row.spans) for row in actual if row.doc_id in (None, -1)
    ) == [
        ("ko* of old", "term:0:8"),
        ("ko* of old", "term:0:8"),
        ("ko*, [IP]", "term:0:8,ip:10:18"),
        ("of old", ""),
    ]


def test_cooccurrence_is_counted_once_per_document_regardless_of_distance(spark):
    # The byline and signature are synthetic.
    body = "the story goes on " * 100
    texts = [
        f"Kowalski {body}often {number} jk@example.com jk@example.com"
        for number in range(3)
    ]
    texts += [f"koala {body}{'often ' * (number < 3)}{number}" for number in range(40)]
    actual = sorted(
        pii.sanitise(make_documents_df(spark, list(enumerate(texts)))).collect()
    )

    assert [row.sanitised_text for row in actual[:3]] == [
        f"ko* {body}often {number} [EMAIL] [EMAIL]" for number in range(3)
    ]
    assert [row.sanitised_text for row in actual[3:]] == texts[3:]
