"""Token counting with a cache keyed by content digest and tokenizer digest."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, sha2, unhex

from riskloom.llm.corpus import broadcast_if_small, select_texts
from riskloom.llm.encoders import Encoder
from riskloom.operators.lookups import salted_join
from riskloom.session import materialize
from riskloom.sources.files import Folder

_COUNTS_SCHEMA = "content_digest binary, n_tokens long"


def count_tokens(
    docs: DataFrame,
    encoder: Encoder,
    cache_dir: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for the full normalised text of each input row.

    Only distinct texts that are not cached for this tokenizer version are encoded, and their counts are appended to
    the cache. A fully cached run scans the texts once and starts no Python workers. Repeated or concurrent runs may
    write duplicate cache entries, which is harmless.

    Null text is treated as empty and has no tokens. ``normalise`` optionally transforms the text before hashing and
    counting. Null ids and duplicate rows are preserved. Empty input gives empty output.
    """

    def count_batch_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, ids in encoder.encode(batches):
            counts = np.diff(ids.offsets.to_numpy()).astype(np.int64)
            yield pa.record_batch(
                {"content_digest": batch["content_digest"], "n_tokens": counts}
            )

    spark = docs.sparkSession
    texts = select_texts(docs)
    if normalise:
        texts = select_texts(texts.withColumn("text", normalise(col("text"))))
    texts = texts.withColumn("content_digest", unhex(sha2("text", 256)))
    doc_keys = materialize(
        texts.select(
            "doc_id",
            octet_length("text").cast("long").alias("n_bytes"),
            "content_digest",
        )
    )

    digests = doc_keys.select("content_digest").distinct()
    misses = materialize(
        digests.join(
            read_cached_counts(spark, cache_dir, encoder), "content_digest", "left_anti"
        )
    )
    if not misses.isEmpty():
        unique_texts = texts.select("content_digest", "text").dropDuplicates(
            ["content_digest"]
        )
        new_counts = unique_texts.join(
            broadcast_if_small(misses), "content_digest", "left_semi"
        ).mapInArrow(count_batch_tokens, _COUNTS_SCHEMA)
        cache_entries = new_counts.withColumn("tokenizer_digest", lit(encoder.version))
        cache_entries.write.partitionBy("tokenizer_digest").mode("append").parquet(
            str(cache_dir)
        )

    doc_counts = salted_join(
        doc_keys, read_cached_counts(spark, cache_dir, encoder), ["content_digest"]
    )
    return doc_counts.select("doc_id", "n_bytes", "n_tokens")


def read_cached_counts(
    spark: SparkSession, cache_dir: str, encoder: Encoder
) -> DataFrame:
    """Return cached ``n_tokens``, deduplicated by ``content_digest``. Only this tokenizer's partition is read."""
    if not Folder(spark, cache_dir).exists():
        return spark.createDataFrame([], _COUNTS_SCHEMA).limit(0)
    cache_entries = spark.read.schema(
        f"{_COUNTS_SCHEMA}, tokenizer_digest string"
    ).parquet(str(cache_dir))
    tokenizer_entries = cache_entries.filter(col("tokenizer_digest") == encoder.version)
    return tokenizer_entries.groupBy("content_digest").agg(
        F.min("n_tokens").alias("n_tokens")
    )
