"""Token ids stored as Parquet list columns, sorted by ascending ``doc_id`` for selective reads.

    <folder>/tokens/   doc_id, n_tokens, token_ids; each file, row group and page covers a range of document ids
    <folder>/index/    doc_id, start, n_tokens; built from the token files and written last, as a completion marker

Filters on ``doc_id`` prune row groups using their statistics and pages using the page index. Queries that select only
metadata columns read no token pages.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, monotonically_increasing_id

from riskloom.llm.corpus import select_texts
from riskloom.llm.encoders import Encoder
from riskloom.llm.words import list_array
from riskloom.operators.running import with_running_totals

# monotonically_increasing_id stores the row index in this many low bits and the partition (file) index above them.
_ROW_BITS = 33


@dataclass(frozen=True)
class StorageLayout:
    """Parquet encoding and size settings for the token files. Smaller pages make selective reads cheaper."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    text_bytes_per_file: int = 256 << 20
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256

    def writer_options(self) -> dict[str, str]:
        # With dictionary encoding disabled, Parquet v2 writes integers as DELTA_BINARY_PACKED.
        use_dictionary = {"dictionary": "true", "delta": "false"}[self.encoding]
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#token_ids.list.element": use_dictionary,
            "parquet.dictionary.page.size": str(4 << 20),
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": "64",
        }


@dataclass(frozen=True)
class TokenStore:
    """A directory of token files. ``row_no`` increases in storage order and is the join key for index and tokens."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        encoder: Encoder,
        end_id: int,
        layout: StorageLayout | None = None,
    ) -> TokenStore:
        """Tokenize each text in full, append ``end_id`` and write a new store. Fails if one already exists there.

        Null or empty text is stored as just ``end_id``. Null ids sort first, ties on id are broken by text, and
        duplicate rows are preserved. Empty input gives an empty store.
        """

        def encode_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, ids in encoder.encode(batches):
                offsets = ids.offsets.to_numpy()
                ids_with_eos = np.insert(ids.values.to_numpy(), offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_tokens": np.diff(offsets),
                        "token_ids": list_array(ids_with_eos, offsets),
                    }
                )

        store = cls(docs.sparkSession, str(folder).rstrip("/"))
        texts = select_texts(docs)
        layout = layout or StorageLayout()
        (total_bytes,) = texts.selectExpr(
            "coalesce(sum(octet_length(text)), 0)"
        ).first()
        n_files = max(
            math.ceil(total_bytes / layout.text_bytes_per_file),
            store.spark.sparkContext.defaultParallelism,
        )
        # Shuffle and sort before tokenizing, because the text is smaller than its token ids.
        sorted_texts = texts.repartitionByRange(n_files, "doc_id").sortWithinPartitions(
            "doc_id", "text"
        )
        encoded = sorted_texts.mapInArrow(
            encode_batches, "doc_id long, n_tokens long, token_ids array<int>"
        )
        numbered = encoded.withColumn("row_no", monotonically_increasing_id())
        numbered.write.options(**layout.writer_options()).parquet(
            f"{store.folder}/tokens"
        )

        token_counts = store.tokens().drop("token_ids")
        running_totals = with_running_totals(
            token_counts.withColumn("stream", lit(0)),
            ["stream"],
            ["row_no"],
            ["n_tokens"],
            slice_by=f"shiftright(row_no, {_ROW_BITS})",
        )
        index = running_totals.selectExpr(
            "doc_id", "running_n_tokens - n_tokens AS start", "n_tokens", "row_no"
        )
        index.write.parquet(f"{store.folder}/index")
        return store

    def tokens(self) -> DataFrame:
        """Read ``doc_id``, ``n_tokens``, ``token_ids`` and ``row_no``, with predicate pushdown and column pruning."""
        return self.spark.read.parquet(f"{self.folder}/tokens")

    def index(self) -> DataFrame:
        """Read ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``row_no``."""
        return self.spark.read.parquet(f"{self.folder}/index")

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``token_ids`` for the global token offsets in ``[start, stop)``."""
        overlapping = self.index().filter(
            f"greatest(start, {start}L) < least(start + n_tokens, {stop}L)"
        )
        min_row_no, max_row_no = overlapping.selectExpr(
            "min(row_no)", "max(row_no)"
        ).first()
        token_rows = (
            self.tokens()
            .filter(col("row_no").between(min_row_no, max_row_no))
            .select("row_no", "token_ids")
        )
        slice_start = f"greatest({start}L - start, 0)"
        slice_stop = f"least({stop}L - start, n_tokens)"
        return overlapping.join(token_rows, "row_no").selectExpr(
            "doc_id",
            f"start + {slice_start} AS start",
            f"slice(token_ids, int({slice_start}) + 1, int({slice_stop} - {slice_start})) AS token_ids",
        )


def ids_crc32(token_ids: Column) -> Column:
    """Compute the unsigned CRC-32 of each token id list, serialised as little-endian 32-bit integers."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.values.to_numpy().astype("<i4", copy=False)
        return pa.array(
            [
                zlib.crc32(ids[start:stop])
                for start, stop in pairwise(id_lists.offsets.to_numpy())
            ],
            pa.int64(),
        )

    return arrow_udf(compute_checksums, "long")(token_ids)
