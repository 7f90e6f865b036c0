"""Benchmark decontamination by approximate edit distance search, using CGK embedding and bit-sampling LSH.

Texts are tokenized into case-folded words. The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random
walk over a sequence: each step emits the current word, and a random bit that depends only on the step and the word
decides whether to advance. Walks over similar sequences resynchronize after an edit, which maps edit distance to
Hamming distance. A signature samples a few positions of the embedding. A document window and an item whose signatures
collide in any repetition form a candidate pair, which is verified by exact alignment. A bigram prefilter skips only
windows that provably cannot match any item because they share too few bigrams with the whole benchmark.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, sort_array, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from riskloom.llm.corpus import row_key, select_texts, text_or_empty
from riskloom.llm.words import concat_ranges
from riskloom.operators.frames import aggregate, union_all
from riskloom.operators.lookups import join_lookup
from riskloom.session import materialize

# Approximate size of a benchmark block. Each pass over the documents holds the index of one block in memory.
BLOCK_BYTES = 4 << 20
# Longer items are indexed in sections. If an item is within the edit rate, so is at least one of its sections.
MAX_SECTION_WORDS = 64
# Sections are bucketed by length using this ratio, with one window size per bucket.
SIZE_RATIO = 1.25
SAMPLED_STEPS = 3
# Windows starting within this many words of a passage's true start are always embedded too.
NEIGHBOURS = 3
CALIBRATION_SAMPLES = 256
REPETITIONS_AT_ONCE = 16
MAX_REPETITIONS = 4_096
WALKS_AT_ONCE = 1 << 15

MATCHES = (
    "array<struct<edit_distance int, item_id long, item_words int, stop_word int>>"
)
_MIXER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MatchCriteria:
    """A document matches an item if any passage is within ``max_edit_rate`` word edits per word of the item."""

    max_edit_rate: float = 0.2
    # LSH repetitions are added until passages at the maximum edit rate reach this recall. Closer matches have higher
    # recall, and exact matches are always found.
    target_recall: float = 0.95
    # Shorter items, such as "yes", are not evidence of contamination and never match.
    min_item_words: int = 5
    seed: int = 0


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and its ``matches`` in ``benchmark`` (item_id, text), sorted by edit distance.

    Each match has the minimum ``edit_distance`` found, ``item_id``, ``item_words`` and ``stop_word``, the passage's
    exclusive end offset in words. Case, punctuation and whitespace are ignored.

    Null or empty texts and items never match, and items are deduplicated. Null ids and duplicate documents are
    preserved. Empty ``docs`` yields no rows, and an empty benchmark yields no matches.
    """
    matches_df = _with_matches(
        select_texts(docs), benchmark, criteria or MatchCriteria()
    )
    return matches_df.select("doc_id", sort_array("matches").alias("matches"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria | None = None
) -> DataFrame:
    """Return the rows of ``docs`` that match no benchmark item, preserving all columns."""
    matches_df = _with_matches(
        select_texts(docs, struct("*").alias("row")),
        benchmark,
        criteria or MatchCriteria(),
    )
    return matches_df.where("size(matches) = 0").select("row.*")


def find_closest_passage(item: Sequence[str], words: Iterable[str]) -> tuple[int, int]:
    """Return the edit distance and exclusive end offset of the passage of ``words`` closest to ``item``.

    Ties go to the earliest end. Uses Myers' bit-vector algorithm (1999), which delta-encodes the DP matrix columns.
    """
    word_masks = defaultdict(int)
    for position, word in enumerate(item):
        word_masks[word] |= 1 << position
    full_mask = (1 << len(item)) - 1
    last_bit = len(item) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(item)
    best = (len(item), 0)
    for stop, word in enumerate(words, 1):
        match_mask = word_masks.get(word, 0)
        diag_zero = ((match_mask & v_pos) + v_pos ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos) & full_mask
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
        best = min(best, (distance, stop))
    return best


def _with_matches(
    texts: DataFrame, benchmark: DataFrame, criteria: MatchCriteria
) -> DataFrame:
    """Replace ``text`` with its ``matches``, using one shuffle-free search pass per benchmark block.

    All passes but the last materialize only their matches, so memory does not grow with the benchmark size.
    """
    if not (0 <= criteria.max_edit_rate < 1 and 0 < criteria.target_recall < 1):
        raise ValueError(
            "max_edit_rate must lie in [0, 1) and target_recall in (0, 1)."
        )
    items = benchmark.select(
        col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    (total_bytes,) = items.selectExpr(
        "coalesce(sum(octet_length(text) + 16), 1)"
    ).first()
    num_blocks = math.ceil(total_bytes / BLOCK_BYTES)

    def search_block(block: int) -> DataFrame:
        index = _BenchmarkIndex(
            items.where(
                f"pmod(xxhash64(item_id, text), {num_blocks}) = {block}"
            ).collect(),
            criteria,
        )
        return texts.withColumns(
            {"doc": row_key(), "matches": index.search(col("text"))}
        ).drop("text")

    match_dfs = [
        materialize(search_block(block).selectExpr("doc", "explode(matches) AS match"))
        for block in range(num_blocks - 1)
    ]
    result_df = search_block(num_blocks - 1)
    if match_dfs:
        result_df = join_lookup(
            result_df,
            aggregate(union_all(match_dfs), ["doc"], earlier="collect_set(match)"),
            ["doc"],
        )
        result_df = result_df.withColumn(
            "matches", expr("matches || coalesce(earlier, array())")
        )
    return result_df.drop("doc", "earlier")


class _WordTokenizer:
    """Splits case-folded text into words: alphanumeric runs, and single ideographs or kana."""

    def __init__(self) -> None:
        is_alnum = np.array([chr(codepoint).isalnum() for codepoint in range(0x20000)])
        self.letters = (
            np.random.default_rng(0).integers(1, 1 << 32, len(is_alnum), np.uint32)
            * is_alnum
        )

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, start offset and exclusive end offset of each word."""
        codepoints = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
        char_hashes = self.letters.take(codepoints, mode="clip")
        in_word = char_hashes != 0
        joinable = in_word & ((codepoints < 0x2E80) | (codepoints >= 0xAC00))
        joins_next = joinable[:-1] & joinable[1:]
        starts = np.flatnonzero(in_word[1:] ^ joins_next)
        stops = np.flatnonzero(in_word[:-1] ^ joins_next)
        char_pair_hashes = char_hashes[:-1] * ((char_hashes[1:] >> 5) * joins_next | 1)
        return (
            np.add.reduceat(char_pair_hashes, starts + 1, dtype=np.uint32) * _MIXER,
            starts,
            stops,
        )


def _hash_bigrams(word_hashes: np.ndarray, bits: int) -> np.ndarray:
    return (
        ((word_hashes[:-1] >> np.uint64(7)) + word_hashes[1:]) * _MIXER
        >> np.uint64(64 - bits)
    ).view(np.int64)


@dataclass(frozen=True)
class _RandomWalks:
    """Hash multipliers per step and repetition: ``coins`` for advancing, ``samples`` for sampling (0 if unsampled)."""

    coins: np.ndarray
    samples: np.ndarray

    @classmethod
    def draw(cls, steps: int, rng: np.random.Generator) -> _RandomWalks:
        coins, factors = rng.integers(
            1 << 64, size=(2, steps, REPETITIONS_AT_ONCE), dtype=np.uint64
        ) | np.uint64(1)
        return cls(
            coins, factors * (rng.random(coins.shape).argsort(axis=0) < SAMPLED_STEPS)
        )

    def signatures(self, word_hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return signatures of shape (starts, repetitions). ``word_hashes`` must cover the longest possible walk."""
        positions = np.repeat(starts[:, None], self.coins.shape[1], axis=1)
        signatures = np.zeros(positions.shape, np.uint64)
        for coins, samples in zip(self.coins, self.samples, strict=True):
            emitted = word_hashes.take(positions)
            signatures += emitted * samples
            positions -= (emitted * coins).view(np.int64) >> 63
        return signatures


class _SignatureTable:
    """LSH signature table for the item sections that share a window size."""

    def __init__(
        self,
        sections: list[tuple[int, int, np.ndarray]],
        criteria: MatchCriteria,
        pair_bits: int,
    ) -> None:
        self.origins = np.array(
            [(item_idx, offset) for item_idx, offset, _ in sections]
        )
        edit_budgets = [
            (hashes, _allowed_edits(len(hashes), criteria)) for *_, hashes in sections
        ]
        self.window = max(len(hashes) + max_edits for hashes, max_edits in edit_budgets)
        # Each edit breaks at most two of an item's bigrams, which gives a lower bound for a matching window.
        self.min_pairs = min(
            len(set(_hash_bigrams(hashes, pair_bits))) - 2 * max_edits
            for hashes, max_edits in edit_budgets
        )
        self.steps = 2 * min(len(hashes) for hashes, _ in edit_budgets)

        self.walks, signatures = self._repeat_until_recall(edit_budgets, criteria)
        order = np.argsort(signatures, axis=None)
        self.keys = signatures.ravel()[order]
        self.section_nos = (order // signatures.shape[1]).astype(np.int32)

    def possible_starts(
        self, words: int, pairs: np.ndarray, places: np.ndarray
    ) -> np.ndarray:
        """Return the start offsets of windows with enough distinct benchmark bigrams, and of their neighbours.

        ``pairs`` holds the bigram hashes and ``places`` their positions. Returned offsets are relative to
        ``NEIGHBOURS`` words before the start of the text.
        """
        required = self.min_pairs
        if (
            not words
            or required > 0
            and not (
                places[required - 1 :] - places[: 1 - required or None] < self.window
            ).any()
        ):
            return places[:0]
        # Count a bigram only in windows that do not also contain its previous occurrence.
        order = np.argsort(pairs, kind="stable")
        pairs, places = pairs[order], places[order]
        previous = np.full(len(places), -1)
        previous[1:] = np.where(pairs[1:] == pairs[:-1], places[:-1], -1)
        increments = np.bincount(
            np.maximum(previous, places - self.window) + 1, minlength=words
        )
        distinct_counts = (
            increments - np.bincount(places + 1, minlength=words)
        ).cumsum()
        return np.flatnonzero(
            np.convolve(distinct_counts >= required, np.ones(2 * NEIGHBOURS + 1))
        )

    def candidates(
        self, word_hashes: np.ndarray, starts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of (item index, estimated start word) rows, one row per window-item signature collision."""
        padded = np.pad(word_hashes, (NEIGHBOURS, NEIGHBOURS + self.steps))
        for batch_starts in np.array_split(
            starts, math.ceil(len(starts) * self.walks.coins.shape[1] / WALKS_AT_ONCE)
        ):
            signatures = self.walks.signatures(padded, batch_starts)
            left = np.searchsorted(self.keys, signatures)
            hits = np.nonzero(self.keys.take(left, mode="clip") == signatures)
            counts = np.searchsorted(self.keys, signatures[hits], "right") - left[hits]
            item_indices, offsets = self.origins[
                self.section_nos[concat_ranges(left[hits], counts)]
            ].T
            yield np.column_stack(
                [
                    item_indices,
                    np.repeat(batch_starts[hits[0]], counts) - NEIGHBOURS - offsets,
                ]
            )

    def _repeat_until_recall(
        self, edit_budgets: list[tuple[np.ndarray, int]], criteria: MatchCriteria
    ) -> tuple[_RandomWalks, np.ndarray]:
        """Add LSH repetitions until randomly edited sections collide with their originals at the target recall."""
        rng = np.random.default_rng([criteria.seed, self.steps])
        width = 2 * NEIGHBOURS + max(self.window, self.steps) + 1

        def pad_and_flatten(rows: list[np.ndarray]) -> np.ndarray:
            padded = rng.integers(1 << 64, size=(len(rows), width), dtype=np.uint64)
            for padded_row, row in zip(padded, rows, strict=True):
                padded_row[NEIGHBOURS : NEIGHBOURS + len(row)] = row
            return padded.ravel()

        sample_indices = rng.integers(len(edit_budgets), size=CALIBRATION_SAMPLES)
        originals = pad_and_flatten([hashes for hashes, _ in edit_budgets])
        edited = pad_and_flatten(
            [_apply_random_edits(*edit_budgets[i], rng) for i in sample_indices]
        )
        window_starts = (
            width * np.arange(len(sample_indices))[:, None]
            + np.arange(2 * NEIGHBOURS + 1)
        ).ravel()
        walks = []
        signatures = []
        matched = np.zeros(len(sample_indices), bool)
        while matched.mean() < criteria.target_recall:
            if len(walks) * REPETITIONS_AT_ONCE >= MAX_REPETITIONS:
                raise ValueError(
                    f"{MAX_REPETITIONS} repetitions reach a recall of only {matched.mean():.2f}."
                )
            walks.append(_RandomWalks.draw(self.steps, rng))
            signatures.append(
                walks[-1].signatures(
                    originals, width * np.arange(len(edit_budgets)) + NEIGHBOURS
                )
            )
            edited_signatures = (
                walks[-1]
                .signatures(edited, window_starts)
                .reshape(len(sample_indices), -1, REPETITIONS_AT_ONCE)
            )
            matched |= (edited_signatures == signatures[-1][sample_indices, None]).any(
                axis=(1, 2)
            )
        coins = np.hstack([walk.coins for walk in walks])
        samples = np.hstack([walk.samples for walk in walks])
        return _RandomWalks(coins, samples), np.hstack(signatures)


class _BenchmarkIndex:
    """Search index over one block of benchmark items."""

    def __init__(
        self, items: Iterable[tuple[int | None, str]], criteria: MatchCriteria
    ) -> None:
        self.criteria = criteria
        self.read = _WordTokenizer()
        self.items = []
        sections_by_bucket = defaultdict(list)
        for item_id, text in sorted(items, key=repr):
            text = text.casefold()
            word_hashes, starts, stops = self.read(text)
            if len(word_hashes) >= max(criteria.min_item_words, 1):
                num_sections = math.ceil(len(word_hashes) / MAX_SECTION_WORDS)
                for start, stop in pairwise(
                    len(word_hashes) * i // num_sections
                    for i in range(num_sections + 1)
                ):
                    length_bucket = int(math.log(stop - start, SIZE_RATIO))
                    sections_by_bucket[length_bucket].append(
                        (len(self.items), start, word_hashes[start:stop])
                    )
                self.items.append(
                    (item_id, " ".join(_extract_substrings(text, starts, stops)))
                )

        all_sections = [
            word_hashes
            for sections in sections_by_bucket.values()
            for *_, word_hashes in sections
        ]
        self.pair_bits = (32 * sum(map(len, all_sections)) + 1).bit_length()
        self.known_pairs = np.zeros(1 << self.pair_bits, bool)
        for word_hashes in all_sections:
            self.known_pairs[_hash_bigrams(word_hashes, self.pair_bits)] = True
        self.tables = [
            _SignatureTable(sections, criteria, self.pair_bits)
            for sections in sections_by_bucket.values()
        ]

    def search(self, text: Column) -> Column:
        arrow_type = to_arrow_type(DataType.fromDDL(MATCHES))

        def search_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                [list(self._verified(text.as_py().casefold())) for text in texts],
                arrow_type,
            )

        return arrow_udf(search_batch, MATCHES)(text)

    def _verified(self, text: str) -> Iterator[tuple[int, int | None, int, int]]:
        word_hashes, starts, stops = self.read(text)
        for item_idx, positions in self._candidates(word_hashes).items():
            item_id = self.items[item_idx][0]
            item = self.items[item_idx][1].split(" ")
            passages = []
            for lo, hi in _candidate_ranges(sorted(positions), len(item)):
                distance, stop = find_closest_passage(
                    item, _extract_substrings(text, starts[lo:hi], stops[lo:hi])
                )
                passages.append((distance, lo + stop))
            distance, stop = min(passages)
            if distance <= _allowed_edits(len(item), self.criteria):
                yield distance, item_id, len(item), stop

    def _candidates(self, word_hashes: np.ndarray) -> dict[int, set[int]]:
        bigrams = _hash_bigrams(word_hashes, self.pair_bits)
        shared_positions = np.flatnonzero(self.known_pairs.take(bigrams))
        shared_bigrams = bigrams[shared_positions]
        positions_by_item = defaultdict(set)
        for table in self.tables:
            starts = table.possible_starts(
                len(word_hashes), shared_bigrams, shared_positions
            )
            for rows in table.candidates(word_hashes, starts) if len(starts) else ():
                for item_idx, position in rows.tolist():
                    positions_by_item[item_idx].add(position)
        return positions_by_item


def _allowed_edits(words: int, criteria: MatchCriteria) -> int:
    return math.floor(criteria.max_edit_rate * words + 1e-9)


def _extract_substrings(text: str, starts: np.ndarray, stops: np.ndarray) -> list[str]:
    return [
        text[start:stop]
        for start, stop in zip(starts.tolist(), stops.tolist(), strict=True)
    ]


def _candidate_ranges(places: list[int], item_length: int) -> list[list[int]]:
    """Return merged word ranges covering an item at each sorted start offset, padded by its length on both sides."""
    ranges = []
    for position in places:
        start = max(position - item_length, 0)
        stop = max(position + 2 * item_length, 0)
        if ranges and start <= ranges[-1][1]:
            ranges[-1][1] = stop
        else:
            ranges.append([start, stop])
    return ranges


def _apply_random_edits(
    word_hashes: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy with ``num_edits`` random deletions, substitutions or insertions at distinct positions."""
    edited = word_hashes.tolist()
    for position in sorted(
        rng.choice(len(edited), num_edits, replace=False), reverse=True
    ):
        random_hash = int(rng.integers(1 << 64, dtype=np.uint64))
        edited[position : position + 1] = [
            [],
            [random_hash],
            [random_hash, edited[position]],
        ][rng.integers(3)]
    return np.array(edited, np.uint64)
