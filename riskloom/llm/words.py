"""Tokenize Arrow batches of text within a task, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is processed in slices of this size to keep NumPy's temporary arrays small.
SLICE_BYTES = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of all texts as one array, along with the offset of each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def squeezed(numbers: np.ndarray) -> bytes:
    """Byte-shuffle and zstd-compress 32-bit integers, prefixing the result with their count."""
    planes = numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T
    return len(numbers).to_bytes(4) + pa.compress(
        planes.tobytes(), "zstd", asbytes=True
    )


def unsqueezed(data: bytes) -> np.ndarray:
    planes = np.frombuffer(
        pa.decompress(data[4:], 4 * int.from_bytes(data[:4]), "zstd"), np.uint8
    )
    return planes.reshape(4, -1).T.copy().ravel().view("<i4")


def split_rows_by_size(
    sizes: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Split rows into consecutive ranges whose total size exceeds ``target_size`` by at most one row."""
    chunk_ids = lengths_to_offsets(sizes)[:-1] // target_size
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``SLICE_BYTES`` of ``text`` each. A single text is never split."""
    for batch in batches:
        for start, stop in split_rows_by_size(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        ):
            yield batch.slice(start, stop - start)


def group_into_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Group consecutive slices into blocks of at least ``block_bytes``. The last block may be smaller."""
    block, size = [], 0
    for batch_slice in slice_batches(batches):
        block.append(batch_slice)
        size += batch_slice.nbytes
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block
    # The worker is reused across tasks, and Arrow's memory pool would otherwise retain the freed memory.
    pa.default_memory_pool().release_unused()


def lower_words(texts: pa.Array) -> pa.ListArray:
    """Lowercase A-Z, split each text on ASCII whitespace and return the non-empty words as bytes."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    non_empty = pc.binary_length(parts.values).to_numpy() > 0
    return list_array(
        parts.values.filter(non_empty).cast(pa.binary()),
        lengths_to_offsets(non_empty)[parts.offsets.to_numpy()],
    )


def byte_pairs(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Look up ``table[a, b]`` for each pair of adjacent bytes a and b."""
    return table.ravel().take(data[:-1].astype(np.uint16) << 8 | data[1:])


def split_at_boundaries(
    texts: pa.Array, boundary_fn: Callable[[np.ndarray], np.ndarray]
) -> pa.ListArray:
    """Split each text between the adjacent bytes flagged by ``boundary_fn``, preserving every byte."""
    data, offsets = to_byte_buffer(texts)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = boundary_fn(data)
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return list_array(binary_array(data, starts), np.searchsorted(starts, offsets))


def merge_dictionaries(
    dictionaries: list[pa.Array],
) -> tuple[pa.Array, list[np.ndarray]]:
    """Return the distinct words in order of first appearance, and each input dictionary's indices into them.

    Dictionary-encoding each slice separately and merging afterwards keeps most lookups in the CPU cache.
    """
    merged = pa.concat_arrays(dictionaries).dictionary_encode()
    return merged.dictionary, np.split(
        merged.indices.to_numpy(),
        lengths_to_offsets(list(map(len, dictionaries)))[1:-1],
    )


def gather_token_ids(
    ids_by_word: pa.ListArray, word_indices: np.ndarray, words_per_text: np.ndarray
) -> pa.ListArray:
    """Return one list of token ids per text. ``word_indices`` maps the words of all texts to rows of ``ids_by_word``."""
    offsets = ids_by_word.offsets.to_numpy()
    starts = offsets[word_indices]
    sizes = offsets[word_indices + 1] - starts
    return list_array(
        ids_by_word.values.to_numpy()[concat_ranges(starts, sizes)],
        lengths_to_offsets(sizes)[lengths_to_offsets(words_per_text)],
    )
