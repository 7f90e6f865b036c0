"""A corpus stored as dictionary-encoded blocks, so it can be joined to a word lookup table of any size.

Joining on every word occurrence would shuffle several times the corpus size and skew frequent words into a few
tasks. Instead, each block of adjacent documents has its own dictionary, and only the dictionaries are joined, so even
the most frequent word has one row per block. The lookup results are then shuffled to the blocks, which are bucketed
and never shuffled themselves.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, posexplode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from riskloom.llm.words import (
    group_into_blocks,
    list_array,
    merge_dictionaries,
    squeezed,
    unsqueezed,
)
from riskloom.session import resolve_output_dir

BLOCK_BYTES = 32 << 20
MAX_BUCKETS = 100_000
# Rows are megabytes in size, so each gets its own row group and is read independently.
_ONE_ROW_PER_GROUP = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(1 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


@dataclass(frozen=True)
class DocumentChunk:
    """A chunk of a block's documents: pass-through columns, word counts and the dictionary index of each word."""

    docs: pa.RecordBatch
    lengths: np.ndarray
    codes: np.ndarray


@dataclass(frozen=True)
class WordBlocks:
    """A corpus stored as one row per block. A block holds ``BLOCK_BYTES`` of text, exceeded by at most one document."""

    frame: DataFrame

    @classmethod
    def store(
        cls, texts: DataFrame, tokenize: Callable[[pa.Array], pa.ListArray]
    ) -> WordBlocks:
        """Tokenize ``text`` into words and write the blocks to the shared directory. Other columns pass through."""
        block_bytes = BLOCK_BYTES

        def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                _pack_block(block, tokenize)
                for block in group_into_blocks(batches, block_bytes)
            )

        schema = StructType.fromDDL(
            "words array<binary>, lengths array<array<int>>, codes array<binary>"
        )
        packed = texts.mapInArrow(
            pack_batches,
            schema.add("docs", ArrayType(texts.drop("text").schema.toNullable())),
        )
        return cls(
            _persist_bucketed(
                packed.withColumn("block", monotonically_increasing_id()), "block"
            )
        )

    @property
    def carried(self) -> StructType:
        return self.frame.schema["docs"].dataType.elementType

    def words(self) -> DataFrame:
        """Return ``block``, ``slot`` (dictionary index) and ``word`` for every entry in each block's dictionary."""
        return self.frame.select("block", posexplode("words").alias("slot", "word"))

    def scan(
        self,
        func: Callable[[pa.Array, Iterator[DocumentChunk]], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block's dictionary and document chunks."""

        def process_blocks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_idx in range(len(batch)):
                    yield from func(
                        batch["words"][row_idx].values,
                        _iter_chunks(batch.slice(row_idx, 1)),
                    )

        return self.frame.mapInArrow(process_blocks, schema)

    def resolve(
        self,
        lookup_results: DataFrame,
        func: Callable[
            [pa.Table, Iterator[DocumentChunk]], Iterable[list[pa.Array | np.ndarray]]
        ],
        schema: StructType,
    ) -> DataFrame:
        """Cogroup ``lookup_results`` and documents by ``block`` and apply ``func``, which yields batches of columns."""
        arrow_schema = to_arrow_schema(schema)

        def process_block(block: pa.Table, lookup_rows: pa.Table) -> pa.Table:
            outputs = func(lookup_rows, _iter_chunks(block))
            return pa.Table.from_batches(
                (pa.record_batch(cols, schema=arrow_schema) for cols in outputs),
                arrow_schema,
            )

        grouped_results = lookup_results.withColumnRenamed("block", "asker").groupBy(
            "asker"
        )
        return (
            self.frame.drop("words")
            .groupBy("block")
            .cogroup(grouped_results)
            .applyInArrow(process_block, schema)
        )


def _pack_block(
    block: list[pa.RecordBatch], tokenize: Callable[[pa.Array], pa.ListArray]
) -> pa.RecordBatch:
    """Dictionary-encode a block into a single row. Frequent words get low indices, which compress best."""
    lengths, encoded_chunks = [], []
    for words in (tokenize(batch["text"]) for batch in block):
        lengths.append(np.diff(words.offsets.to_numpy()))
        encoded_chunks.append(words.values.dictionary_encode())
    words, index_maps = merge_dictionaries(
        [chunk.dictionary for chunk in encoded_chunks]
    )
    counts = np.bincount(
        np.concatenate(index_maps),
        np.concatenate(
            [np.bincount(chunk.indices.to_numpy()) for chunk in encoded_chunks]
        ),
    )
    order = pc.sort_indices(
        pa.table({"uses": -counts, "word": words}),
        [("uses", "ascending"), ("word", "ascending")],
    )
    slots = np.argsort(order.to_numpy()).astype("<i4")
    codes = [
        squeezed(slots[index_map][chunk.indices.to_numpy()])
        for index_map, chunk in zip(index_maps, encoded_chunks, strict=True)
    ]
    docs = pa.concat_batches([batch.drop_columns("text") for batch in block])
    return pa.record_batch(
        {
            "words": list_array(words.take(order), [0, len(order)]),
            "lengths": pa.array([lengths], pa.list_(pa.list_(pa.int32()))),
            "codes": pa.array([codes]),
            "docs": list_array(
                pa.StructArray.from_arrays(docs.columns, docs.column_names),
                [0, len(docs)],
            ),
        }
    )


def _iter_chunks(block: pa.RecordBatch | pa.Table) -> Iterator[DocumentChunk]:
    docs = pa.RecordBatch.from_struct_array(block["docs"][0].values)
    offset = 0
    for length_list, packed_codes in zip(
        block["lengths"][0].values, block["codes"][0].values, strict=True
    ):
        lengths = length_list.values.to_numpy()
        yield DocumentChunk(
            docs.slice(offset, len(lengths)), lengths, unsqueezed(packed_codes.as_py())
        )
        offset += len(lengths)


def _persist_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Write ``df`` as bucketed Parquet in the shared directory and read it back.

    Spark gets bucketing metadata only from the catalog, so a table is registered temporarily.
    """
    spark = df.sparkSession
    table_name = f"riskloom_{uuid.uuid4().hex}"
    n_buckets = min(int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_BUCKETS)
    df.write.bucketBy(n_buckets, key).saveAsTable(
        table_name,
        "parquet",
        path=resolve_output_dir(spark, None),
        **_ONE_ROW_PER_GROUP,
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
