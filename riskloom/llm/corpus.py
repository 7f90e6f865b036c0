"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    struct,
    xxhash64,
)

# Keys are at most tens of bytes wide, so this limits a broadcast to a few tens of megabytes.
MAX_BROADCAST_KEYS = 200_000
MIN_STRETCH = 128


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` with nulls replaced by empty strings, and any extra columns."""
    return docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_columns
    )


def row_key() -> Column:
    """Build a key for ``select_texts`` rows that tolerates null or non-unique ids. Only duplicate rows share a key."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def fold_into_list(items: str, initial: str, step: str, lookback: int = 1) -> str:
    """Build SQL that folds the non-empty array ``items`` by prepending to a list, starting from ``initial``.

    ``step`` computes the next list from ``item`` and the accumulator ``path``, and may read only its first ``lookback``
    elements. A plain ``aggregate`` would copy the whole list at every step, so long arrays are folded in chunks.
    """
    chunk_size = f"greatest({MIN_STRETCH}, 2 * int(sqrt(size(items))))"
    chunk = f"transform(sequence(first, least(first + {chunk_size}, size(items)) - 1), place -> items[place])"
    return f"""transform(array({items}), items -> IF(size(items) <= {MIN_STRETCH},
        aggregate(items, {initial}, (path, item) -> {step}),
        aggregate(sequence(0, size(items) - 1, {chunk_size}), {initial}, (done, first) -> concat(
            aggregate({chunk}, slice(done, 1, {lookback}), (path, item) -> {step}),
            slice(done, {lookback + 1}, size(done))))))[0]"""


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is small enough. Expects a materialized DataFrame of fixed-width keys."""
    return broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def filter_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter ``docs`` to the rows marked as kept in ``decisions`` (doc_id, text_sha256, kept), preserving all columns.

    The join key is the id plus the text hash, so ids may be null or non-unique. Rows are deduplicated on that key.
    """
    keyed_docs = docs.select(
        struct(
            col("doc_id").cast("long").alias("doc_id"),
            sha2(text_or_empty(), 256).alias("text_sha256"),
        ),
        struct("*"),
    ).toDF("key", "row")
    kept_keys = decisions.filter("kept").select(
        struct("doc_id", "text_sha256").alias("key")
    )
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(kept_keys, "key", "left_semi")
        .select("row.*")
    )


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: $TOKENIZER_DIR). Only the driver needs it."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / filename
