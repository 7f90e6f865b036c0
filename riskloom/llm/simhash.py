"""Near-duplicate detection with SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, at least one segment differs by at
most one bit. Masking that bit with a wildcard makes the segments equal, so an equi-join on single-wildcard variants
finds every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, sha2

from riskloom.llm.components import connected_components, find_local_roots
from riskloom.llm.corpus import filter_kept_rows, select_texts
from riskloom.llm.words import (
    to_byte_buffer,
    lower_words,
    split_rows_by_size,
    concat_ranges,
    slice_batches,
)
from riskloom.operators.frames import aggregate
from riskloom.operators.lookups import join_lookup, salted_join
from riskloom.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Fingerprints that share a segment are split into tiles of roughly this size for pairwise comparison.
TILE_SIZE = 512
COMPARISONS_AT_ONCE = 1 << 20


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``text_sha256`` and the 64-bit SimHash (``bits``) for each input row.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles, including duplicates.
    A text shorter than one shingle is treated as a single shingle. A text with no words has fingerprint zero.
    """

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield batch.drop_columns("text").append_column(
                "bits", pa.array(_simhash(batch["text"], shingle_words))
            )

    texts = select_texts(docs).withColumn("text_sha256", sha2("text", 256))
    return texts.mapInArrow(
        fingerprint_batches, "doc_id long, text_sha256 string, bits long"
    )


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges (``a``, ``b``) on distinct ``bits`` with the same connectivity as all pairs within ``max_distance``.

    The candidate join runs on distinct segment values. At most two share a variant, so there are no hot keys. The
    fingerprints in matching buckets are then compared one tile pair at a time, and only a spanning forest is emitted.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63.")
    n_segments = max_distance // 2 + 1
    bounds = list(pairwise(64 * i // n_segments for i in range(n_segments + 1)))
    segments = (
        f"struct({low} AS low, {high} AS high, bits & shiftleft(shiftrightunsigned(-1L, {64 - high + low}), {low})"
        " AS value)"
        for low, high in bounds
    )
    members = (
        fingerprints.select("bits")
        .distinct()
        .selectExpr("bits", f"explode(array({', '.join(segments)})) AS segment")
    )
    buckets = materialize(
        aggregate(
            members,
            ["segment"],
            tiles=f"ceil(count(*) / {TILE_SIZE})",
            all="bit_and(bits)",
            any="bit_or(bits)",
        )
    )
    with_tile_counts = join_lookup(
        members, buckets.filter("tiles > 1").select("segment", "tiles"), ["segment"]
    )
    tiled = with_tile_counts.selectExpr(
        "bits",
        "struct(segment, pmod(xxhash64(bits), coalesce(tiles, 1)) AS number) AS tile",
    )
    tiles = aggregate(tiled, ["tile"], members="collect_list(bits)")

    candidates = _candidate_tile_pairs(buckets, max_distance)
    for side in "ab":
        candidates = candidates.join(tiles.toDF(f"tile_{side}", side), f"tile_{side}")
    return candidates.select("a", "b").mapInArrow(
        partial(_verify_candidates, max_distance=max_distance), "a long, b long"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return doc_id, fingerprint (hex), component_id, component_size, kept and text_sha256 for each input row.

    Documents are connected when their fingerprints differ by at most ``max_distance`` bits. ``component_id`` is the
    smallest id in the connected component, and that document is the one kept.

    Null, empty and blank texts have fingerprint zero and are matched normally. Null ids sort last, and ties on id are
    broken by text hash. Duplicate rows are each counted and get the same result. Empty input gives empty output.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    components = connected_components(
        find_fingerprint_edges(fingerprints, max_distance)
    ).toDF("bits", "component")
    clustered = materialize(
        salted_join(fingerprints, components, ["bits"]).withColumn(
            "component", coalesce("component", "bits")
        )
    )
    sort_key = "struct(doc_id IS NULL AS unnamed, doc_id, text_sha256)"
    representatives = aggregate(
        clustered, ["component"], leader=f"min({sort_key})", component_size="count(*)"
    )
    return salted_join(clustered, representatives, ["component"], "inner").selectExpr(
        "doc_id",
        "format_string('%016x', bits) AS fingerprint",
        "leader.doc_id AS component_id",
        "component_size",
        f"{sort_key} = leader AS kept",
        "text_sha256",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row of ``docs`` per near-duplicate group, with all columns. Identical rows are also deduplicated."""
    return filter_kept_rows(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def _simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = lower_words(texts)
    word_offsets = words.offsets.to_numpy()
    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    text_idx = np.repeat(np.arange(len(texts)), shingle_counts)
    starts = concat_ranges(word_offsets[:-1], shingle_counts)
    stops = np.minimum(starts + shingle_words, word_offsets[1:][text_idx])

    data, offsets = to_byte_buffer(pc.binary_join_element_wise(words.values, b"", b" "))
    text_bytes = data.tobytes()
    spans = zip(offsets[starts].tolist(), (offsets[stops] - 1).tolist(), strict=True)
    hash_fn = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (hash_fn(text_bytes[start:stop], HASH_SEED) for start, stop in spans),
        "<u8",
        len(starts),
    )

    # Counting byte values first takes 8 passes over the hashes instead of 64.
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bit_counts = [
        np.bincount(text_idx * 256 + byte_column, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte_column in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        .view("<i8")
        .ravel()
    )


def _candidate_tile_pairs(buckets: DataFrame, max_distance: int) -> DataFrame:
    """Return the unique pairs of tiles whose segments differ by at most one bit."""
    variants = buckets.selectExpr(
        "*", "explode(sequence(segment.low, segment.high - 1)) AS wildcard"
    ).withColumn("variant", expr("segment.value | shiftleft(1L, wildcard)"))
    # Prune on a distance lower bound: a bit set in all of one bucket and none of the other differs in every pair.
    bucket_pairs = variants.alias("a").join(
        variants.alias("b"),
        expr(f"""a.variant = b.variant AND a.wildcard = b.wildcard
            AND (a.segment.value < b.segment.value OR a.segment.value = b.segment.value AND a.wildcard = a.segment.low)
            AND bit_count(a.all & ~b.any | b.all & ~a.any) <= {max_distance}"""),
    )
    left_tiles = bucket_pairs.selectExpr(
        "a.segment AS own",
        "b.segment AS other",
        "b.tiles",
        "explode(sequence(0L, a.tiles - 1)) AS own_tile",
    )
    return (
        left_tiles.selectExpr(
            "struct(own AS segment, own_tile AS number) AS tile_a", "other", "tiles"
        )
        .repartition("tile_a")
        .selectExpr(
            "*",
            "explode(sequence(IF(tile_a.segment = other, tile_a.number, 0), tiles - 1)) AS number",
        )
        .selectExpr("tile_a", "struct(other AS segment, number) AS tile_b")
    )


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left_bits = batch["a"].flatten().to_numpy()
        right_bits = batch["b"].values.to_numpy()
        pair_idx = pc.list_parent_indices(batch["a"]).to_numpy()
        right_offsets = batch["b"].offsets.to_numpy()
        starts = right_offsets[:-1][pair_idx]
        sizes = np.diff(right_offsets)[pair_idx]
        for start, stop in split_rows_by_size(sizes, COMPARISONS_AT_ONCE):
            left = np.repeat(left_bits[start:stop], sizes[start:stop])
            right = right_bits[concat_ranges(starts[start:stop], sizes[start:stop])]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            nodes, roots = find_local_roots(left[is_match], right[is_match])
            yield pa.record_batch({"a": nodes, "b": roots}).filter(nodes != roots)
