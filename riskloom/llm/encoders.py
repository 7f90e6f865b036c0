"""The ``tokenizers`` and ``sentencepiece`` libraries behind one interface for tasks."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from riskloom.llm.words import (
    group_into_blocks,
    byte_pairs,
    split_at_boundaries,
    list_array,
    merge_dictionaries,
    lengths_to_offsets,
    split_rows_by_size,
    slice_batches,
    gather_token_ids,
)

BLOCK_BYTES = 16 << 20
CALL_BYTES = 64 << 10
MAX_REMEMBERED_BYTES = 32 << 20

# A byte-level tokenizer never splits a run of Latin, Greek or Cyrillic letters from the one space before it.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-Ρα-ωА-я]+")
# It spells each byte that is no printable Latin-1 character as one of the characters from U+0100 on.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SPELLING = [
    0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte
    for byte in range(256)
]

EncodeFn = Callable[[list[str]], list[list[int]]]
BoundaryFn = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Encoder:
    """A ``.json`` tokenizer or a ``.model`` of SentencePiece. The file's content travels with the job."""

    content: bytes
    is_sentencepiece: bool

    @classmethod
    def load(cls, path: str | Path) -> Encoder:
        path = Path(path)
        if path.suffix not in (".json", ".model"):
            raise ValueError(
                f"{path}: expected a .json tokenizer or a SentencePiece .model."
            )
        return cls(path.read_bytes(), path.suffix == ".model")

    @property
    def version(self) -> str:
        """A digest that changes with the file and with the release of the library that reads it."""
        library = sentencepiece if self.is_sentencepiece else tokenizers
        return hashlib.sha256(
            f"{library.__name__} {library.__version__}\n".encode() + self.content
        ).hexdigest()

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
        """The rows in order, each slice with the ids of its whole ``text``: nothing added, truncated or padded."""
        if self.is_sentencepiece:
            encode = partial(
                sentencepiece.SentencePieceProcessor(model_proto=self.content).encode,
                num_threads=1,
            )
        else:
            tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            if (cuts := self._safe_cuts()) is not None:
                return _encode_with_word_cache(
                    batches, partial(_encode_words, tokenizer), cuts
                )
            encode = partial(_encode_texts, tokenizer)
        return (
            (piece, _encode_to_arrow(piece["text"], encode))
            for piece in slice_batches(batches)
        )

    def _safe_cuts(self) -> BoundaryFn | None:
        """Places where a byte-level tokenizer always splits; None for any other tokenizer."""
        spec = json.loads(self.content)
        splitter = spec.get("pre_tokenizer") or {}
        added = spec.get("added_tokens", [])
        if (
            spec.get("normalizer")
            or splitter.get("type") != "ByteLevel"
            or splitter.get("add_prefix_space", True)
            or not splitter.get("use_regex", True)
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added
            )
        ):
            return None
        separable = np.ones((256, 256), bool)
        for token in added:
            content = list(token["content"].encode())
            separable[content[:-1], content[1:]] = False
        return lambda data: _byte_level_boundaries(data) & byte_pairs(separable, data)


def _byte_level_boundaries(data: np.ndarray) -> np.ndarray:
    """Where white space follows a visible character, after a lone line break, and between a letter and punctuation."""
    is_letter, is_punctuation = (
        np.isin(np.arange(256), list(own.encode()))
        for own in (ascii_letters, punctuation)
    )
    # No character that begins with one of these bytes is white space.
    narrow = (data > 0x20) & (data < 0x7F)
    double = (data > 0xC2) & (data < 0xE0)
    triple = (data > 0xE3) & (data < 0xF0)
    begins_visible = narrow | double | triple
    ends_visible = narrow.copy()
    is_break = data == 0x0A
    ends_visible[1:] |= double[:-1]
    ends_visible[2:] |= triple[:-2]
    cuts = ends_visible[:-1] & (is_break[1:] | (data[1:] == 0x20))
    cuts[1:] |= ends_visible[:-2] & is_break[1:-1] & begins_visible[2:]
    return cuts | byte_pairs(np.outer(is_letter, is_punctuation), data)


def _encode_texts(tokenizer: tokenizers.Tokenizer, texts: list[str]) -> list[list[int]]:
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def _encode_words(tokenizer: tokenizers.Tokenizer, words: list[str]) -> list[list[int]]:
    """A plain word needs no splitting and goes straight to the tokenizer's model, which is several times faster."""
    merge = tokenizer.model.tokenize
    return [
        (
            [
                token.id
                for token in merge(
                    word.encode().decode("latin-1").translate(_BYTE_SPELLING)
                )
            ]
            if _PLAIN_WORD.fullmatch(word)
            else tokenizer.encode(word, add_special_tokens=False).ids
        )
        for word in words
    ]


def _encode_to_arrow(texts: pa.Array, encode: EncodeFn) -> pa.ListArray:
    lists = [pa.array([], pa.list_(pa.int32()))]
    for start, stop in split_rows_by_size(
        pc.binary_length(texts).to_numpy(), CALL_BYTES
    ):
        ids = encode(texts[start:stop].cast(pa.string()).to_pylist())
        lists.append(
            list_array(
                np.fromiter(chain.from_iterable(ids), np.int32),
                lengths_to_offsets(list(map(len, ids))),
            )
        )
    return pa.concat_arrays(lists)


def _encode_with_word_cache(
    batches: Iterable[pa.RecordBatch], encode: EncodeFn, cuts: BoundaryFn
) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
    """Asks the library only for words that the task has not met yet. When its memory is full it starts afresh."""
    known = pa.array([], pa.binary())
    known_ids = pa.array([], pa.list_(pa.int32()))
    for block in group_into_blocks(batches, BLOCK_BYTES):
        if known.nbytes + known_ids.nbytes > MAX_REMEMBERED_BYTES:
            known, known_ids = known[:0], known_ids[:0]
        cut = (split_at_boundaries(piece["text"], cuts) for piece in block)
        coded = [
            (words.values.dictionary_encode(), np.diff(words.offsets.to_numpy()))
            for words in cut
        ]
        # The known words come first and so keep their numbers.
        known, (_, *places) = merge_dictionaries(
            [known, *(own.dictionary for own, _ in coded)]
        )
        known_ids = pa.concat_arrays(
            [known_ids, _encode_to_arrow(known[len(known_ids) :], encode)]
        )
        for piece, place, (own, lengths) in zip(block, places, coded, strict=True):
            yield piece, gather_token_ids(
                known_ids.take(place), own.indices.to_numpy(), lengths
            )
