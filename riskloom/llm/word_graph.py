"""Distributed exchange clustering of a full vocabulary, with the bigram counts kept on the executors.

Words are encoded as integer ids and partitioned into shards, each holding all bigrams of its words. In each iteration,
tasks find every word's best class, the moves are applied together, and tasks recompute the class bigram counts
(Uszkoreit and Brants, 2008). Only the class assignments (one or two bytes per word), the proposed moves and the class
bigram counts are sent over the network.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.exchange import MIN_GAIN, bigram_log_likelihood, compute_move_gains
from riskloom.llm.words import squeezed, unsqueezed
from riskloom.operators.frames import aggregate
from riskloom.session import materialize

EDGE_BATCH_SCHEMA = "shard int, words binary, neighbours binary, tokens binary"
SHARD_SCHEMA = "after binary, before binary"
# Clustering has converged when the total gain of all best moves is below this per token, or 0.01% of perplexity.
CONVERGENCE_TOLERANCE = 1e-4
# Approximate fraction of its tokens that a class may gain or lose per iteration. Further moves are deferred.
STEP_FRACTION = 0.25
# Minimum ratio of the moves' combined gain to the sum of their individual gains.
MIN_GAIN_RATIO = 0.25
# Number of (word, class) pairs that a task evaluates per batch.
CELLS_PER_BATCH = 1 << 17
# Task startup costs about as much as recounting a shard, so each task processes up to this many shards sequentially.
SHARDS_PER_TASK = 5
# An edge is packed into an int64. High 32 bits: 2 * word id, plus 1 if the neighbour precedes it. Low 32 bits: neighbour id.
MAX_WORDS = 1 << 30
_LOW_32_MASK = (1 << 32) - 1

Edges = tuple[np.ndarray, np.ndarray]


def build_edge_batches(
    sequences: Iterable[np.ndarray], num_shards: int
) -> Iterator[list[pa.Array]]:
    """Count the bigrams in cyclic word id sequences and yield one ``EDGE_BATCH_SCHEMA`` row per non-empty shard."""
    bigrams = np.concatenate(
        [
            np.roll(sequence, 1).astype(np.int64) << 32 | sequence
            for sequence in sequences
        ]
    )
    bigrams, counts = np.unique(bigrams, return_counts=True)
    left_ids = bigrams >> 32
    right_ids = bigrams & _LOW_32_MASK
    backward_edges = 2 * right_ids + 1 << 32 | left_ids
    order = backward_edges.argsort()
    edges = np.append(2 * left_ids << 32 | right_ids, backward_edges[order])
    counts = np.append(counts, counts[order])
    shard_ids = ((edges >> 33) % num_shards).astype(np.min_scalar_type(num_shards))
    for shard_id, indices in enumerate(
        np.split(shard_ids.argsort(kind="stable"), np.bincount(shard_ids).cumsum())
    ):
        if len(indices):
            yield _pack_edges(shard_id, edges[indices], counts[indices]).columns


class AdjacencyList(NamedTuple):
    """The neighbours of a shard's ``words`` in one direction, built once so that iterations only look up classes.

    Uses a CSR layout: consecutive ``offsets`` delimit each word's ``neighbours`` and their bigram counts in ``tokens``.
    ``repeats`` holds each word's self-loop count.
    """

    words: np.ndarray
    repeats: np.ndarray
    offsets: np.ndarray
    neighbours: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, edges: np.ndarray, counts: np.ndarray) -> AdjacencyList:
        """Build an adjacency list from the sorted edges of one direction."""
        word_ids = edges >> 33
        neighbours = edges & _LOW_32_MASK
        starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
        self_loops = np.add.reduceat(counts * (word_ids == neighbours), starts)
        return cls(
            word_ids[starts],
            self_loops,
            np.append(starts, len(edges)),
            neighbours,
            counts,
        )

    @classmethod
    def from_bytes(cls, data: bytes | pa.Buffer) -> AdjacencyList:
        return cls(
            *(
                column.values.to_numpy()
                for column in pa.ipc.open_stream(data).read_next_batch().columns
            )
        )

    def to_bytes(self) -> bytes:
        """Serialize to a compressed Arrow stream, downcasting each array to the smallest type that fits."""
        downcast = (values.astype(np.min_scalar_type(values.max())) for values in self)
        columns = [
            pa.LargeListArray.from_arrays([0, len(values)], values)
            for values in downcast
        ]
        batch = pa.record_batch(columns, self._fields)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as stream:
            stream.write_batch(batch)
        return sink.getvalue().to_pybytes()

    def by_class(
        self, classes: np.ndarray, num_classes: int
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each batch of words as a slice into ``words`` and a matrix of their neighbour counts by class."""
        batch_size = max(CELLS_PER_BATCH // num_classes, 1)
        for start in range(0, len(self.words), batch_size):
            offsets = self.offsets[start : start + batch_size + 1].astype(np.intp)
            edge_slice = slice(offsets[0], offsets[-1])
            num_cells = (len(offsets) - 1) * num_classes
            cells = np.repeat(np.arange(0, num_cells, num_classes), np.diff(offsets))
            cells += classes.take(self.neighbours[edge_slice])
            yield slice(start, start + batch_size), np.bincount(
                cells, self.tokens[edge_slice], num_cells
            ).reshape(-1, num_classes)


@dataclass(frozen=True)
class WordGraph:
    """A materialized bigram graph with one ``SHARD_SCHEMA`` row per shard, holding the adjacency lists of both directions."""

    frame: DataFrame

    @classmethod
    def store(cls, edges_df: DataFrame, num_shards: int) -> WordGraph:
        """Sum the ``build_edge_batches`` counts of all blocks by shard and materialize the graph."""

        def merge_shard(edge_batches: pa.Table) -> pa.Table:
            edges, counts = np.zeros((2, 0), np.int64)
            for chunk in batched(_unpack_edges(edge_batches), 16):
                edges, counts = map(
                    np.concatenate, zip((edges, counts), *chunk, strict=True)
                )
                order = edges.argsort(kind="stable")
                starts = np.flatnonzero(np.diff(edges[order], prepend=-1))
                edges, counts = edges[order[starts]], np.add.reduceat(
                    counts[order], starts
                )
            is_forward = (edges >> 32) & 1 == 0
            masks = {"after": is_forward, "before": ~is_forward}
            return pa.table(
                {
                    name: [AdjacencyList.of(edges[mask], counts[mask]).to_bytes()]
                    for name, mask in masks.items()
                }
            )

        num_partitions = max(
            min(num_shards, edges_df.sparkSession.sparkContext.defaultParallelism),
            -(-num_shards // SHARDS_PER_TASK),
        )
        return cls(
            materialize(
                edges_df.repartitionById(num_partitions, "shard")
                .groupBy("shard")
                .applyInArrow(merge_shard, SHARD_SCHEMA)
            )
        )

    def exchange(
        self, classes: np.ndarray, num_classes: int, num_pinned: int
    ) -> np.ndarray:
        """Optimize the assignments in ``classes`` until the likelihood converges.

        The first ``num_pinned`` words keep their class, and no word moves into class 0. Simultaneous moves can conflict,
        so they are accepted only if the recomputed likelihood confirms enough gain. Otherwise a random half is retried.
        A single move is always accepted.
        """
        self.frame.persist()
        try:
            return self._settled(classes, num_classes, num_pinned)
        finally:
            self.frame.unpersist()

    def _settled(
        self, classes: np.ndarray, num_classes: int, num_pinned: int
    ) -> np.ndarray:
        classes = classes.astype(np.min_scalar_type(num_classes))
        rng = np.random.default_rng(0)
        bigram_counts = self._class_pairs(classes, num_classes)
        while True:
            words, targets, gains, word_counts = self._best_moves(
                classes, bigram_counts, num_pinned
            )
            if gains.sum() <= CONVERGENCE_TOLERANCE * bigram_counts.sum():
                return classes
            selected = rng.permutation(len(words))
            capacity = STEP_FRACTION * bigram_counts.sum(axis=1)
            for move_classes in (targets, classes[words]):
                selected = selected[
                    _moves_within_capacity(
                        move_classes[selected], word_counts[selected], capacity
                    )
                ]
            while True:
                new_classes = classes.copy()
                new_classes[words[selected]] = targets[selected]
                new_counts = self._class_pairs(new_classes, num_classes)
                if (
                    len(selected) == 1
                    or bigram_log_likelihood(new_counts)
                    - bigram_log_likelihood(bigram_counts)
                    > MIN_GAIN_RATIO * gains[selected].sum()
                ):
                    break
                selected = selected[: len(selected) // 2]
            classes, bigram_counts = new_classes, new_counts

    def _class_pairs(self, classes: np.ndarray, num_classes: int) -> np.ndarray:
        def count_class_bigrams(successors: AdjacencyList) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(num_classes * num_classes)
            for word_slice, right_counts in successors.by_class(classes, num_classes):
                left_classes = classes[successors.words[word_slice], None].astype(
                    np.intp
                )
                counts += np.bincount(
                    (left_classes * num_classes + np.arange(num_classes)).ravel(),
                    right_counts.ravel(),
                    len(counts),
                )
            cells = np.flatnonzero(counts)
            yield pa.record_batch({"cell": cells, "tokens": counts[cells]})

        partial_counts_df = self._scan(
            ["after"], count_class_bigrams, "cell long, tokens double"
        )
        cell_counts = aggregate(
            partial_counts_df, ["cell"], tokens="sum(tokens)"
        ).toArrow()
        bigram_counts = np.zeros((num_classes, num_classes))
        bigram_counts.flat[cell_counts["cell"].to_numpy()] = cell_counts[
            "tokens"
        ].to_numpy()
        return bigram_counts

    def _best_moves(
        self, classes: np.ndarray, bigram_counts: np.ndarray, num_pinned: int
    ) -> list[np.ndarray]:
        """Return the sorted ids of words with an improving move, plus their target classes, gains and token counts."""

        def propose_moves(*adjacencies: AdjacencyList) -> Iterator[pa.RecordBatch]:
            for (word_slice, after), (_, before) in zip(
                *(adj.by_class(classes, len(bigram_counts)) for adj in adjacencies),
                strict=True,
            ):
                words = adjacencies[0].words[word_slice]
                self_loops = adjacencies[0].repeats[word_slice].astype(float)
                word_counts = after.sum(axis=1)
                for neighbour_counts in (after, before):
                    neighbour_counts[
                        np.arange(len(words)), classes[words]
                    ] -= self_loops
                gains = compute_move_gains(
                    bigram_counts, classes[words], after, before, self_loops
                )[:, 1:]
                targets = 1 + gains.argmax(axis=1)
                best_gains = gains.max(axis=1)
                moves = {
                    "word": words.astype("i4"),
                    "target": targets.astype("i4"),
                    "gain": best_gains,
                    "tokens": word_counts,
                }
                yield pa.record_batch(moves).filter(
                    (words >= num_pinned) & (best_gains > MIN_GAIN * (1 + word_counts))
                )

        moves = self._scan(
            ["after", "before"],
            propose_moves,
            "word int, target int, gain double, tokens double",
        ).toArrow()
        return [column.to_numpy() for column in moves.sort_by("word").columns]

    def _scan(
        self,
        directions: list[str],
        shard_fn: Callable[..., Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Apply ``shard_fn`` to each shard's adjacency lists for the given directions."""

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in zip(*batch.columns, strict=True):
                    yield from shard_fn(
                        *(AdjacencyList.from_bytes(value.as_buffer()) for value in row)
                    )

        return self.frame.select(*directions).mapInArrow(process_partition, schema)


def _moves_within_capacity(
    classes: np.ndarray, word_counts: np.ndarray, capacity: np.ndarray
) -> np.ndarray:
    """Return a mask of moves whose class ``capacity`` is not exceeded by earlier moves. A class's first move always fits."""
    fits = np.zeros(len(classes), bool)
    for class_id in np.unique(classes):
        indices = np.flatnonzero(classes == class_id)
        fits[indices] = (
            word_counts[indices].cumsum() - word_counts[indices] <= capacity[class_id]
        )
    return fits


def _pack_edges(shard_id: int, edges: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    fields = {
        "words": edges >> 32,
        "neighbours": edges & _LOW_32_MASK,
        "tokens": counts.astype("<i8").view("<i4"),
    }
    columns = {name: pa.array([squeezed(values)]) for name, values in fields.items()}
    return pa.record_batch({"shard": pa.array([shard_id], pa.int32()), **columns})


def _unpack_edges(edge_batches: pa.Table) -> Iterator[Edges]:
    for row in zip(
        edge_batches["words"],
        edge_batches["neighbours"],
        edge_batches["tokens"],
        strict=True,
    ):
        words, neighbours, counts = (unsqueezed(value.as_py()) for value in row)
        yield words.astype(np.int64) << 32 | neighbours, counts.view("<i8")
