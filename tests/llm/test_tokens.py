"""Test token files, cached counts and the piece lattice against tokenizer libraries. Edge-case texts are synthetic."""

import random
import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, trim
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from riskloom.llm import encoders, piece_lattice, queries, word_blocks
from riskloom.llm.corpus import resolve_tokenizer_path
from riskloom.llm.encoders import Encoder
from riskloom.llm.piece_model import PieceModel
from riskloom.llm.token_counts import read_cached_counts, count_tokens
from riskloom.llm.token_store import StorageLayout, TokenStore
from riskloom.operators.frames import create_local_dataframe
from tests.llm.by_hand import make_documents_df, sha256
from tests.support import assert_same_rows

FRAGMENTS = [
    *"  \n\n\t\r.,!?:;'",
    "'s",
    "'ll",
    "the",
    *"aéß漢🙂7",
    "\u00a0",
    "\u2003",
    "<|endoftext|>",
]


def make_random_texts(fragments, count, length):
    rng = random.Random(length)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(length))) for _ in range(count)
    ]


@pytest.fixture(scope="module")
def byte_ids():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(queries.BYTE_TOKENIZER)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(queries.PIECE_MODEL))
    )


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(resolve_tokenizer_path(queries.PIECE_MODEL))


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(encoders, "BLOCK_BYTES", 1)
    monkeypatch.setattr(encoders, "MAX_REMEMBERED_BYTES", 50_000)
    texts = make_random_texts(FRAGMENTS, 3_000, 25)
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    encoded_batches = Encoder.load(resolve_tokenizer_path(name)).encode(
        pa.table({"text": texts}).to_batches(200)
    )
    actual = [ids for _, batch_ids in encoded_batches for ids in batch_ids.to_pylist()]
    assert actual == [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def test_token_files_round_trip_in_doc_id_order(spark, corpus_dir, rows, byte_ids):
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], (row[1] or "").encode())
    )
    sequences = [[*byte_ids(text), 2] for _, text in sorted_rows]
    expected = [
        {
            "doc_id": doc_id,
            "start": start,
            "n_tokens": len(ids),
            "ids_crc32": zlib.crc32(np.array(ids, "<u4")),
        }
        for (doc_id, _), ids, start in zip(
            sorted_rows, sequences, accumulate(map(len, sequences), initial=0)
        )
    ]
    assert_same_rows(queries.store_token_ids(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_files_use_configured_layout_and_support_range_reads(
    spark, tmp_path, byte_ids, encoding, stored_as
):
    texts = make_random_texts(FRAGMENTS, 3_000, 60)
    layout = StorageLayout(
        encoding, row_group_bytes=4_000, page_bytes=1_000, page_rows=10
    )
    encoder = Encoder.load(resolve_tokenizer_path(queries.BYTE_TOKENIZER))
    store = TokenStore.write(
        make_documents_df(spark, list(enumerate(texts))), tmp_path, encoder, 2, layout
    )

    footers = [
        pq.read_metadata(path)
        for path in sorted((tmp_path / "tokens").glob("*.parquet"))
    ]
    row_groups = [
        footer.row_group(index)
        for footer in footers
        for index in range(footer.num_row_groups)
    ]
    bounds = [
        bound
        for group in row_groups
        for bound in (group.column(0).statistics.min, group.column(0).statistics.max)
    ]
    assert len(row_groups) > len(footers) and bounds == sorted(bounds)
    assert stored_as in row_groups[0].column(2).encodings
    assert all(
        group.column(0).has_column_index and group.column(2).has_offset_index
        for group in row_groups
    )

    token_stream = [token for text in texts for token in (*byte_ids(text), 2)]
    for start, stop in (
        (40_003, 40_777),
        (len(token_stream) - 1, len(token_stream) + 9),
        (5, 5),
    ):
        chunks = store.token_range(start, stop).orderBy("start").collect()
        assert [token for chunk in chunks for token in chunk.token_ids] == token_stream[
            start:stop
        ]


def test_token_counts_match_sentencepiece(spark, corpus_dir, rows, pieces):
    counts = [
        (doc_id, len((text or "").encode()), len(pieces.encode(text or "")))
        for doc_id, text in rows
    ]
    expected = [
        dict(doc_id=doc_id, n_bytes=size, n_tokens=count, over_limit=count > 4096)
        for doc_id, size, count in counts
    ]
    assert_same_rows(queries.token_counts(spark, corpus_dir), expected)


def test_cache_stores_only_distinct_misses_per_tokenizer(
    spark, tmp_path, pieces, byte_ids
):
    cache_dir = str(tmp_path / "cache")
    encoder = Encoder.load(resolve_tokenizer_path(queries.PIECE_MODEL))

    def get_counts_and_cache_size(texts, encoder, **options):
        counts_df = count_tokens(
            make_documents_df(spark, list(enumerate(texts))),
            encoder,
            cache_dir,
            **options,
        )
        return [
            row.n_tokens for row in sorted(counts_df.collect())
        ], spark.read.parquet(cache_dir).count()

    text_a, text_b = "2024 was one", "and 2025 two"
    assert get_counts_and_cache_size([text_a, text_a, None, ""], encoder) == (
        [len(pieces.encode(text_a))] * 2 + [0, 0],
        2,
    )
    assert get_counts_and_cache_size([text_a, text_b], encoder) == (
        [len(pieces.encode(text_a)), len(pieces.encode(text_b))],
        3,
    )
    assert get_counts_and_cache_size([f" {text_b} "], encoder, normalise=trim) == (
        [len(pieces.encode(text_b))],
        3,
    )
    assert get_counts_and_cache_size(
        [text_a], Encoder.load(resolve_tokenizer_path(queries.BYTE_TOKENIZER))
    ) == ([len(byte_ids(text_a))], 4)
    assert read_cached_counts(spark, cache_dir, encoder).count() == 3


def test_lattice_encoding_matches_sentencepiece_and_round_trips(
    spark, corpus_dir, rows, pieces
):
    encoded = [(doc_id, text, pieces.encode(text or "")) for doc_id, text in rows]
    expected = [
        {
            "doc_id": doc_id,
            "piece_ids": ids,
            "n_pieces": len(ids),
            "decoded_sha256": sha256(text),
            "round_trip": True,
        }
        for doc_id, text, ids in encoded
    ]
    assert_same_rows(queries.encode_pieces(spark, corpus_dir), expected)


def test_merge_order_is_preserved_for_concatenated_pieces_ties_and_runs_across_blocks(
    spark, pieces, model, monkeypatch
):
    monkeypatch.setattr(word_blocks, "BLOCK_BYTES", 1)
    monkeypatch.setattr(piece_lattice, "BLOCKS_PER_SALT", 2)
    texts = make_random_texts(
        [piece.text for piece in model.pieces], 4_000, 6
    ) + make_random_texts([*"etaonis -=*▁\r"], 2_000, 30)
    texts += [character * count + "x" for character in " -.a=" for count in range(70)]
    encoded_df = piece_lattice.encode(
        make_documents_df(spark, list(enumerate(texts)), partitions=5), model
    )
    assert [row.piece_ids for row in sorted(encoded_df.collect())] == pieces.encode(
        texts
    )


def test_unigram_model_selects_most_likely_segmentation(spark, tmp_path):
    def encode_proto_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    # Manually serialise a synthetic model without byte fallback.
    rng = random.Random(1)
    vocabulary = sorted(
        {
            *"ab▁é",
            *("".join(rng.choices("abé", k=rng.randint(2, 4))) for _ in range(40)),
            "▁a",
            "▁bé",
        }
    )
    piece_specs = [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3)]
    piece_specs += [(text, -rng.randrange(64, 640) / 64, 1) for text in vocabulary]
    entries = (
        encode_proto_field(1, text.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for text, score, piece_type in piece_specs
    )
    (tmp_path / "own.model").write_bytes(
        b"".join(encode_proto_field(1, entry) for entry in entries)
    )

    texts = make_random_texts([*"aabbé  ", "z", "漢"], 1_000, 40)
    encoded_df = piece_lattice.encode(
        make_documents_df(spark, list(enumerate(texts))),
        PieceModel.load(tmp_path / "own.model"),
    )
    expected = SentencePieceProcessor(model_file=str(tmp_path / "own.model")).encode(
        texts
    )
    assert [row.piece_ids for row in sorted(encoded_df.collect())] == expected


def test_decoding_matches_sentencepiece_for_arbitrary_ids(spark, pieces, model):
    rng = random.Random(2)
    sequences = [
        [rng.randrange(rng.choice([300, 32_000])) for _ in range(rng.randrange(8))]
        for _ in range(500)
    ]
    df = create_local_dataframe(
        spark,
        enumerate([*sequences, None, [None, -1, 10**6]]),
        "no int, ids array<int>",
    )
    decoded = [
        row[1]
        for row in sorted(
            df.select("no", piece_lattice.decode(col("ids"), model)).collect()
        )
    ]
    assert decoded == [*map(pieces.decode, sequences), None, pieces.decode([0, 0, 0])]
