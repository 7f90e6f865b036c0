"""Exact deduplication with salted aggregation to handle skew, using only built-in Spark SQL functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    sha2,
    spark_partition_id,
    struct,
    substring,
    unhex,
    when,
)

from riskloom.llm.corpus import broadcast_if_small, select_texts
from riskloom.operators.frames import aggregate, with_columns
from riskloom.operators.lookups import salted_join
from riskloom.session import materialize

NUM_SALTS = 64


def _sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


def find_exact_duplicates(
    docs: DataFrame,
    salts: int = NUM_SALTS,
    digest: Callable[[Column], Column] = _sha256,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Among rows with identical text, the one with the largest ``doc_id`` is kept. The ``digest`` is only a shuffle key:
    texts are compared in full, so neither the choice of digest nor hash collisions affect the result.

    Null and empty texts form one group. Null ids rank lowest. Fully duplicated rows each count towards ``group_size``
    and get the same result. Empty input yields no rows.
    """
    texts = select_texts(docs).withColumn("digest", digest(col("text")))
    singleton_groups = with_columns(texts, keep_id="doc_id", group_size="1L")
    aggregated_df = with_columns(
        _aggregate_by_text(
            singleton_groups,
            salts,
            keep_id="max(keep_id)",
            group_size="sum(group_size)",
        ),
        collided="count(*) OVER (PARTITION BY digest) > 1",
    )
    groups = materialize(
        aggregated_df.select(
            "digest", _text_if_collided(), "collided", "keep_id", "group_size"
        )
    )

    # The aggregation identified the colliding digests. Only their rows need the full text in the join key.
    collisions_df = materialize(
        groups.filter("collided").select("digest", "collided").distinct()
    )
    members = texts.join(broadcast_if_small(collisions_df), "digest", "left").select(
        "doc_id", sha2("text", 256).alias("text_sha256"), "digest", _text_if_collided()
    )
    return salted_join(
        materialize(members), groups.drop("collided"), ["digest", "text"], "inner"
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    salts: int = NUM_SALTS,
    digest: Callable[[Column], Column] = _sha256,
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_exact_duplicates`` keeps, with all columns and only one row per text.

    The other columns are carried through the aggregation, so the documents are read once and no join is needed.
    """
    # The text is already shuffled as a grouping key, so the struct only needs to distinguish null from empty.
    row_struct = struct("*").withField("text", substring("text", 1, 0)).alias("row")
    texts = select_texts(docs, row_struct).withColumn("digest", digest(col("text")))
    deduped_df = _aggregate_by_text(
        texts, salts, doc_id="max(doc_id)", row="max_by(row, struct(doc_id))"
    )
    return deduped_df.select(
        col("row").withField("text", concat("row.text", "text")).alias("row")
    ).select("row.*")


def _aggregate_by_text(texts: DataFrame, salts: int, **agg_exprs: str) -> DataFrame:
    """Aggregate to one row per distinct text in three stages, each grouping by the digest and the full text.

    Rows in a partition share a salt, so map-side aggregation leaves one row per text. The first shuffle merges those
    per salt, which spreads even a hot key over ``salts`` tasks. The second merges the per-salt results. Each of
    ``agg_exprs`` must be a SQL aggregate expression that can also merge its own partial results.
    """
    salted_df = texts.withColumn("salt", spark_partition_id() % salts)
    partial_df = aggregate(salted_df, ["digest", "salt", "text"], **agg_exprs)
    return aggregate(partial_df.repartition("digest"), ["digest", "text"], **agg_exprs)


def _text_if_collided() -> Column:
    return when(col("collided"), col("text")).otherwise("").alias("text")
