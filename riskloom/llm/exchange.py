"""Exchange clustering of words by their bigram counts (Kneser and Ney, 1993)."""

from __future__ import annotations

import numpy as np
import pandas as pd

MAX_SWEEPS = 20
MIN_GAIN = 1e-6


def count_class_bigrams(
    word_bigrams: np.ndarray, classes: np.ndarray, num_classes: int
) -> np.ndarray:
    """Aggregate word bigram counts into class bigram counts."""
    membership = np.eye(num_classes)[classes]
    return membership.T @ word_bigrams @ membership


def exchange(word_bigrams: np.ndarray, num_classes: int, num_pinned: int) -> np.ndarray:
    """Assign a class to each word, where ``word_bigrams[i, j]`` counts how often word i precedes word j.

    Greedily moves each word to the class that maximizes the class bigram likelihood, until convergence or
    ``MAX_SWEEPS``. The first ``num_pinned`` words keep their index as their class, and no other word moves to class 0.
    """
    classes = np.arange(len(word_bigrams))
    classes[num_pinned:] = num_pinned + np.arange(len(word_bigrams) - num_pinned) % (
        num_classes - num_pinned
    )
    class_bigrams = count_class_bigrams(word_bigrams, classes, num_classes)
    for _ in range(MAX_SWEEPS):
        previous_classes = classes.copy()
        for word in range(num_pinned, len(word_bigrams)):
            class_id = classes[word]
            self_count = word_bigrams[word, word]
            successors, predecessors = (
                np.bincount(classes, counts, num_classes)
                for counts in (word_bigrams[word], word_bigrams[:, word])
            )
            class_bigrams[class_id] -= successors
            class_bigrams[:, class_id] -= predecessors
            class_bigrams[class_id, class_id] += self_count
            successors[class_id] -= self_count
            predecessors[class_id] -= self_count

            gains = _insertion_gains(
                class_bigrams, successors, predecessors, self_count
            )
            best = 1 + gains[1:].argmax()
            classes[word] = class_id = (
                best
                if gains[best] > gains[class_id] + MIN_GAIN * (1 + successors.sum())
                else class_id
            )
            class_bigrams[class_id] += successors
            class_bigrams[:, class_id] += predecessors
            class_bigrams[class_id, class_id] += self_count
        if np.array_equal(classes, previous_classes):
            break
    return classes


def bigram_log_likelihood(counts: np.ndarray) -> float:
    """Return the class bigram model's log likelihood, up to a constant independent of the class assignments."""
    return (
        _xlogx_delta(0, counts).sum()
        - _xlogx_delta(0, counts.sum(axis=0)).sum()
        - _xlogx_delta(0, counts.sum(axis=1)).sum()
    )


def compute_move_gains(
    class_bigrams: np.ndarray,
    classes: np.ndarray,
    successors: np.ndarray,
    predecessors: np.ndarray,
    self_counts: np.ndarray,
) -> np.ndarray:
    """Return the exact ``bigram_log_likelihood`` gain of moving each word to each class, with all other words fixed.

    ``classes`` holds the current assignments. ``successors`` and ``predecessors`` count each word's neighbours by
    class, excluding bigrams of the word with itself, which are given in ``self_counts``.
    """
    current_idx = (np.arange(len(classes))[:, None], classes[:, None])
    gains = _gains_from_other_classes(
        class_bigrams, classes, successors
    ) + _gains_from_other_classes(class_bigrams.T, classes, predecessors)

    # Account for the four cells where the source and target classes intersect, then for both classes' marginals.
    self_counts = self_counts[:, None]
    diagonal = class_bigrams.diagonal()
    terms = _xlogx(class_bigrams)
    diagonal_deltas = successors + predecessors + self_counts
    gains += _xlogx_delta(diagonal, diagonal_deltas) + _xlogx_delta(
        diagonal[classes, None], -diagonal_deltas[current_idx]
    )
    gains += (
        _xlogx(class_bigrams[classes] + predecessors[current_idx] - successors)
        - terms[classes]
    )
    gains += (
        _xlogx(class_bigrams.T[classes] + successors[current_idx] - predecessors)
        - terms.T[classes]
    )
    for marginals, neighbours in (
        (class_bigrams.sum(axis=1), successors),
        (class_bigrams.sum(axis=0), predecessors),
    ):
        word_counts = neighbours.sum(axis=1, keepdims=True) + self_counts
        unique_counts, inverse = np.unique(word_counts.ravel(), return_inverse=True)
        gains -= _xlogx_delta(marginals, unique_counts[:, None]).take(inverse, axis=0)
        gains -= _xlogx_delta(marginals[classes, None], -word_counts)
    gains[current_idx] = 0
    return gains


def _gains_from_other_classes(
    class_bigrams: np.ndarray, classes: np.ndarray, neighbours: np.ndarray
) -> np.ndarray:
    """Return the part of each move's gain due to neighbours outside the source and target classes.

    Most per-class neighbour counts are small, so contributions are computed once per distinct (class, count) pair.
    """
    num_classes = len(class_bigrams)
    terms = _xlogx(class_bigrams)
    neighbours = neighbours.copy()
    neighbours[np.arange(len(classes)), classes] = 0
    removal_gains = _xlogx(class_bigrams[classes] - neighbours) - terms[classes]
    gains = (neighbours == 1).astype(float) @ (
        _xlogx_delta(class_bigrams.T, 1) * (1 - np.eye(num_classes))
    )
    gains += removal_gains.sum(axis=1, keepdims=True) - removal_gains

    flat_indices = np.flatnonzero(neighbours > 1)
    words = flat_indices // num_classes
    codes, unique_keys = pd.factorize(
        (neighbours.take(flat_indices).astype(np.int64) - words) * num_classes
        + flat_indices
    )
    counts, neighbour_classes = np.divmod(unique_keys, num_classes)
    insertion_gains = (
        _xlogx(class_bigrams.T[neighbour_classes] + counts[:, None])
        - terms.T[neighbour_classes]
    )
    insertion_gains[np.arange(len(unique_keys)), neighbour_classes] = 0

    # Sort words by descending number of neighbour classes so each step updates a contiguous prefix of rows.
    lengths = np.bincount(words, minlength=len(classes))
    order = np.argsort(-lengths)
    sums = np.zeros(neighbours.shape)
    starts = (lengths.cumsum() - lengths)[order]
    for step, num_rows in enumerate(len(classes) - np.bincount(lengths).cumsum()[:-1]):
        sums[:num_rows] += insertion_gains.take(
            codes.take(starts[:num_rows] + step), axis=0
        )
    return gains + sums.take(order.argsort(), axis=0)


def _xlogx(counts: np.ndarray | float) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _xlogx_delta(counts: np.ndarray | float, delta: np.ndarray | float) -> np.ndarray:
    return _xlogx(counts + delta) - _xlogx(counts)


def _insertion_gains(
    class_bigrams: np.ndarray,
    successors: np.ndarray,
    predecessors: np.ndarray,
    self_count: float,
) -> np.ndarray:
    """Return the log likelihood gain, per class, of inserting a word not yet counted in ``class_bigrams``."""
    diagonal = class_bigrams.diagonal()
    cell_gains = _xlogx_delta(class_bigrams, successors).sum(axis=1) + _xlogx_delta(
        class_bigrams, predecessors[:, None]
    ).sum(axis=0)
    cell_gains += (
        _xlogx_delta(diagonal, successors + predecessors + self_count)
        - _xlogx_delta(diagonal, successors)
        - _xlogx_delta(diagonal, predecessors)
    )
    row_marginal_deltas = _xlogx_delta(
        class_bigrams.sum(axis=1) + predecessors, successors.sum() + self_count
    )
    col_marginal_deltas = _xlogx_delta(
        class_bigrams.sum(axis=0) + successors, predecessors.sum() + self_count
    )
    return cell_gains - row_marginal_deltas - col_marginal_deltas
