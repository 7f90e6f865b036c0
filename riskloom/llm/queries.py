"""Table-level queries that run each LLM data operator on a data directory with its production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, sha2

from riskloom.llm import (
    class_lm,
    decontamination,
    exact_dedup,
    html_extraction,
    piece_lattice,
    pii,
    simhash,
    toxicity,
)
from riskloom.llm.corpus import in_fold, resolve_tokenizer_path, text_or_empty
from riskloom.llm.encoders import Encoder
from riskloom.llm.piece_model import PieceModel
from riskloom.llm.token_counts import count_tokens
from riskloom.llm.token_store import TokenStore, ids_crc32
from riskloom.session import resolve_output_dir
from riskloom.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2
TOKEN_LIMIT = 4_096
# Holdout splits as (number of folds, held-out fold). Folds are assigned by a checksum of the document id.
TOXICITY_HOLDOUT = (3, 1)
LANGUAGE_MODEL_HOLDOUT = (7, 2)


def sanitise_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII identifier counts by kind, identifier span hash, all spans and sanitised text."""

    def format_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.stop)), ',')"

    identifier_spans = f"filter(spans, span -> span.kind != '{pii.TERM_RULE.name}')"
    kinds = [rule.name for rule in pii.IDENTIFIER_RULES]
    count_exprs = (
        f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
        for kind in kinds
    )
    return pii.sanitise(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({format_spans_sql(identifier_spans)}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
        "sanitised_text",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and the smallest id in its cluster (Hamming distance <= 4)."""
    return simhash.find_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_sha256"
    )


def store_token_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store and read back each document's offset, token count and checksum."""
    docs = read_table(spark, data_dir, "documents")
    encoder = Encoder.load(resolve_tokenizer_path(BYTE_TOKENIZER))
    store = TokenStore.write(docs, resolve_output_dir(spark, out_dir), encoder, END_ID)
    checksums = store.tokens().select(
        "row_no", ids_crc32(col("token_ids")).alias("ids_crc32")
    )
    return store.index().join(checksums, "row_no").drop("row_no")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, match count, and closest benchmark item with its word edit distance."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "bigint(size(matches)) AS n_items",
        "get(matches, 0).item_id AS closest_item",
        "get(matches, 0).edit_distance AS edit_distance",
    )


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text, using weights trained on the pages whose markup labels the article."""
    pages = read_table(spark, data_dir, "pages")
    articles = html_extraction.extract_articles(
        pages, html_extraction.learn_weights(pages)
    )
    return articles.withColumn("n_chars", length("text").cast("long"))


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    return pieces_with_round_trip(read_table(spark, data_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, return the largest id with identical text, the group size and whether the document is kept."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Return each document's byte count, SentencePiece token count and whether it exceeds the context limit."""
    docs = read_table(spark, data_dir, "documents")
    encoder = Encoder.load(resolve_tokenizer_path(PIECE_MODEL))
    counts = count_tokens(docs, encoder, resolve_output_dir(spark, cache_dir))
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's holdout flag, toxicity score and predicted label."""
    scores = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), trained_lexicon(spark, data_dir)
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        in_fold(*TOXICITY_HOLDOUT).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under add-one unigram and class models fit on the training folds."""
    corpus = class_lm.tokenize_corpus(
        read_table(spark, data_dir, "documents"), in_fold(*LANGUAGE_MODEL_HOLDOUT)
    )
    model = class_lm.fit(corpus)
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return class_lm.score(corpus, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def trained_lexicon(spark: SparkSession, data_dir: str) -> toxicity.Lexicon:
    """Train a toxicity lexicon on the labelled documents in ``data_dir``, excluding the holdout fold."""
    train_labels = read_table(spark, data_dir, "labels").filter(
        ~in_fold(*TOXICITY_HOLDOUT)
    )
    return toxicity.learn_lexicon(
        read_table(spark, data_dir, "documents"), train_labels
    )


def pieces_with_round_trip(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``piece_ids``, ``n_pieces``, ``decoded_sha256`` and ``round_trip`` for each row of ``docs``.

    The encode/decode round trip fails only when the model's normalisation is lossy, e.g. for a literal space marker.
    """
    model = PieceModel.load(resolve_tokenizer_path(PIECE_MODEL))
    encoded = piece_lattice.encode(
        docs, model, sha2(text_or_empty(), 256).alias("text_sha256"), decoded=True
    )
    return encoded.selectExpr(
        "doc_id",
        "piece_ids",
        "bigint(size(piece_ids)) AS n_pieces",
        "sha2(decoded, 256) AS decoded_sha256",
        "decoded_sha256 = text_sha256 AS round_trip",
    )
