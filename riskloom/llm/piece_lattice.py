"""SentencePiece encoding using a DataFrame-based lattice, plus decoding.

The distinct words of the corpus are exploded into bounded-length substrings and joined to the piece table. The
resulting edges are grouped by word, and a Viterbi fold keeps the best edge into each position and then backtracks.

The best edge depends on the model type. Unigram scores are log probabilities, so the edge with the highest total score
is chosen. BPE scores are merge ranks and cannot be summed, so the longest edge consistent with the merge order and the
surviving edges is chosen. In both cases the ids match those of the SentencePiece library.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    collect_list,
    expr,
    first,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from riskloom.llm.corpus import fold_into_list, select_texts
from riskloom.llm.piece_model import CONTROL, NORMAL, SPACE_MARKER, PieceModel
from riskloom.llm.word_blocks import DocumentChunk, WordBlocks
from riskloom.llm.words import (
    byte_pairs,
    to_byte_buffer,
    split_at_boundaries,
    list_array,
    lengths_to_offsets,
    gather_token_ids,
    squeezed,
    unsqueezed,
)
from riskloom.operators.frames import create_local_dataframe

MAX_PIECES = 1_000_000
# Each word explodes into dozens of edges, so use more partitions than for other shuffles.
LATTICE_TASKS_PER_PARTITION = 2
# Limits skew: even a word that occurs in every block collects only about this many occurrences in one row.
BLOCKS_PER_SALT = 4_096
BATCHES_PER_PARCEL = 32

# SQL expressions for a single Viterbi step over the edge ``item``. ``path`` holds the surviving edge for each position
# so far, latest first. Edges ending at the same position are ordered longest first.
_TOTAL = "path[path[0].stop - item.start].score + item.score"
_SURVIVOR = f"array(struct(item.stop, item.start, item.id, {_TOTAL} AS score))"
_KEEP_HIGHEST_SUM = f"""CASE
    WHEN path[0].stop < item.stop THEN concat({_SURVIVOR}, path)
    WHEN {_TOTAL} > path[0].score THEN concat({_SURVIVOR}, slice(path, 2, size(path)))
    ELSE path END"""
_KEEP_LONGEST_ALLOWED = """IF(path[0].stop < item.stop
    AND path[item.back - 1].state >= item.low AND path[item.back - 1].state <= item.high,
    concat(array(item), path), path)"""
_WALK_BACK = "IF(item.stop = path[0].start, concat(array(item), path), path)"


def segment_words(words: DataFrame, model: PieceModel, salts: int = 1) -> DataFrame:
    """Replace the ``word`` column (non-empty, normalised UTF-8 bytes) of ``words`` with its ``piece_ids``.

    Requires a single shuffle. The rows for a word are spread over ``salts`` salt buckets, and its edges are generated,
    grouped and folded once per bucket, within the task that holds that bucket.
    """
    if len(model.pieces) > MAX_PIECES:
        raise ValueError(f"Expected at most {MAX_PIECES} pieces.")
    if model.merges_by_rank:
        rows, weight_ddl, step = (
            model.ranked_edges(),
            "state int, back int, low int, high int",
            _KEEP_LONGEST_ALLOWED,
        )
    else:
        rows, weight_ddl, step = model.scored_edges(), "score double", _KEEP_HIGHEST_SUM
    pieces = create_local_dataframe(
        words.sparkSession, rows, f"piece binary, id int, {weight_ddl}"
    )
    max_length = max(len(piece) for piece, *_ in rows)

    num_partitions = LATTICE_TASKS_PER_PARTITION * int(
        words.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    occurrences = words.select("word", struct(*words.drop("word").columns).alias("use"))
    shard = expr(f"hash(word, pmod(hash(use), {salts}))")
    sharded = occurrences.repartition(num_partitions, shard).withColumn("shard", shard)
    distinct_words = sharded.groupBy("shard", "word").agg(
        collect_list("use").alias("uses")
    )
    substrings = (
        distinct_words.selectExpr("*", "monotonically_increasing_id() AS word_no")
        .selectExpr("*", "explode(sequence(1, length(word))) AS stop")
        .selectExpr(
            "*",
            f"explode(sequence(greatest(stop - {max_length}, 0), stop - 1)) AS start",
        )
        .selectExpr("*", "substring(word, start + 1, stop - start) AS piece")
    )
    edges = substrings.join(broadcast(pieces), "piece").withColumn(
        "uses", expr("IF(stop = 1, uses, NULL)")
    )
    lattices = edges.groupBy("word_no", "shard").agg(
        first("uses", ignorenulls=True).alias("uses"),
        sort_array(collect_list(struct("stop", "start", *pieces.columns[1:]))).alias(
            "edges"
        ),
    )

    initial_path = f"array(CAST(struct(0{', 0' * len(pieces.columns)}) AS struct<stop int, start int, id int, {weight_ddl}>))"
    forward_pass = lattices.selectExpr(
        "uses",
        f"{fold_into_list('edges', initial_path, step, max_length + 1)} AS survivors",
    )
    best_path = fold_into_list("survivors", "slice(survivors, 1, 1)", _WALK_BACK)
    segmented = forward_pass.selectExpr(
        "uses", f"slice({best_path}.id, 2, size(survivors)) AS piece_ids"
    )
    return segmented.selectExpr("inline_outer(uses)", "piece_ids")


def encode(
    docs: DataFrame, model: PieceModel, *passthrough_cols: Column, decoded: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``passthrough_cols`` and ``piece_ids`` (without BOS or EOS ids) for each input row.

    If ``decoded`` is true, add a ``decoded`` column with the output of ``decode``, avoiding a second Python pass.

    Normalised text is split into words only at boundaries that no piece spans, and neither texts nor words are
    truncated. Null and empty texts yield no ids. Null document ids and duplicate rows are preserved; empty input yields
    empty output.
    """
    normaliser = SentencePieceProcessor(model_proto=model.content)
    decode_batch = _make_piece_encoder(model)
    boundaries = model.word_cuts()
    unknown_id = model.unknown_id

    def split_words(texts: pa.Array) -> pa.ListArray:
        normalised = [
            normaliser.normalize(text).replace(SPACE_MARKER, " ")
            for text in texts.to_pylist()
        ]
        return split_at_boundaries(
            pa.array(normalised, pa.string()), partial(byte_pairs, boundaries)
        )

    def assemble_documents(
        packed_ids: pa.Table, chunks: Iterator[DocumentChunk]
    ) -> Iterator[list[pa.Array]]:
        ids_by_word = _unpack_piece_ids(packed_ids)
        for chunk in chunks:
            ids = _collapse_unknown_runs(
                gather_token_ids(ids_by_word, chunk.codes, chunk.lengths), unknown_id
            )
            yield (
                [*chunk.docs.columns, ids, decode_batch(ids)]
                if decoded
                else [*chunk.docs.columns, ids]
            )

    blocks = WordBlocks.store(select_texts(docs, *passthrough_cols), split_words)
    segmented = segment_words(
        blocks.words(), model, max(math.ceil(blocks.frame.count() / BLOCKS_PER_SALT), 1)
    )
    result_schema = StructType.fromDDL(
        "piece_ids array<int>, decoded string" if decoded else "piece_ids array<int>"
    )
    packed = segmented.mapInArrow(
        _pack_piece_ids, "block long, slots binary, sizes binary, ids binary"
    )
    return blocks.resolve(
        packed, assemble_documents, StructType([*blocks.carried, *result_schema])
    )


def decode(piece_ids: Column, model: PieceModel) -> Column:
    """Decode piece ids to text. A null list yields null; null and out-of-vocabulary ids are treated as unknown.

    Control ids are skipped, and each fallback byte that is not part of valid UTF-8 becomes U+FFFD.
    """
    return arrow_udf(_make_piece_encoder(model), "string")(piece_ids)


def _make_piece_encoder(model: PieceModel) -> Callable[[pa.Array], pa.Array]:
    surfaces = pa.array(model.surfaces(), pa.large_binary())
    unknown_id = model.unknown_id
    emits_text = np.array([piece.kind != CONTROL for piece in model.pieces])
    has_prefix = np.array(
        [
            model.adds_prefix and kind == NORMAL and text[0] == " "
            for text, _, kind in model.pieces
        ]
    )

    def decode_ids(raw_ids: pa.Array) -> str:
        ids = pc.fill_null(raw_ids, unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(surfaces)), ids, unknown_id)
        ids = ids[emits_text[ids]]
        data = to_byte_buffer(surfaces.take(ids))[0][
            has_prefix[ids[:1]].sum() :
        ].tobytes()
        try:
            return data.decode()
        except UnicodeDecodeError:
            return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))

    def decode_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            (decode_ids(ids.values) if ids.is_valid else None for ids in batch),
            pa.string(),
            size=len(batch),
        )

    return decode_batch


def _pack_piece_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each group of segmented-word batches into one compressed row per block, a third of the unpacked size."""
    for batch_group in batched(batches, BATCHES_PER_PARCEL):
        rows = pa.concat_batches(batch_group).sort_by(
            [("block", "ascending"), ("slot", "ascending")]
        )
        block_ids, block_starts = np.unique(rows["block"].to_numpy(), return_index=True)
        offsets = rows["piece_ids"].offsets.to_numpy()
        columns = {
            "slots": np.split(rows["slot"].to_numpy(), block_starts[1:]),
            "sizes": np.split(np.diff(offsets), block_starts[1:]),
            "ids": np.split(
                rows["piece_ids"].values.to_numpy(), offsets[block_starts[1:]]
            ),
        }
        yield pa.record_batch(
            {"block": block_ids}
            | {name: list(map(squeezed, arrays)) for name, arrays in columns.items()}
        )


def _unpack_piece_ids(packed_ids: pa.Table) -> pa.ListArray:
    """Unpack the piece ids of each word in a block, ordered by slot."""
    slots, sizes, ids = (
        np.concatenate(
            [np.zeros(0, np.int32), *map(unsqueezed, packed_ids[name].to_pylist())]
        )
        for name in ("slots", "sizes", "ids")
    )
    return list_array(ids, lengths_to_offsets(sizes)).take(np.argsort(slots))


def _collapse_unknown_runs(ids: pa.ListArray, unknown_id: int) -> pa.ListArray:
    """Collapse consecutive unknown ids within each list into a single id."""
    values = ids.values.to_numpy()
    offsets = ids.offsets.to_numpy()
    is_unknown = values == unknown_id
    if not is_unknown.any():
        return ids
    follows_unknown = np.concatenate([[False], is_unknown])
    follows_unknown[offsets] = False
    keep_mask = ~(is_unknown & follows_unknown[:-1])
    return list_array(values[keep_mask], lengths_to_offsets(keep_mask)[offsets])
