"""Pipeline from raw documents to training tokens: toxicity filtering, deduplication, decontamination, tokenization.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` holds the tables ``documents``, ``labels`` and ``benchmark``.
All but the last only filter ``docs``, preserving extra columns and nulls. Null text is treated as empty, long texts
are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm import decontamination, exact_dedup, queries, simhash, toxicity
from riskloom.session import resolve_output_dir
from riskloom.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring 0.7 or more on the lexicon trained from ``labels``. Duplicate rows get the same result."""
    return toxicity.drop_toxic(docs, queries.trained_lexicon(spark, sf_dir))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by exact text, keeping a single row with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster by SimHash (4-word shingles, Hamming distance <= 4) and keep one row per cluster, by smallest id."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item with up to 20% word edits. Duplicate rows get the same result."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row as SentencePiece ids, then decode them to verify a lossless round trip."""
    return queries.pieces_with_round_trip(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("simhash_near_dedup", without_near_copies),
    ("benchmark_decontamination", without_benchmark_leaks),
    ("sentencepiece", as_pieces),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each result to ``<out_dir>/<stage>`` and reading it back."""
    output_root = resolve_output_dir(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(
            f"{output_root}/{name}", compression="zstd"
        )
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs
