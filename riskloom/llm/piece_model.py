"""Load a SentencePiece model file and convert it to a table of lattice edges."""

from __future__ import annotations

import math
import struct
from collections import defaultdict
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np

SPACE_MARKER = "▁"
# Enum values from the model's protobuf schema: piece types, then model types.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
UNKNOWN_PENALTY = 10.0
UNKNOWN_SURFACE = " ⁇ "


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


class _Merge(NamedTuple):
    """The BPE merge that builds a piece from two parts. Ranks are negated scores; the lowest rank merges first."""

    left: str
    right: str
    # The left part is consumed once all merges up to this rank have been applied.
    takes_left_at: float
    # The completed right part stays available until all merges up to this rank have been applied.
    takes_right_at: float


@dataclass(frozen=True)
class PieceModel:
    """Pieces indexed by id, with space markers replaced by spaces, and the settings for encoding and decoding."""

    content: bytes
    pieces: list[Piece]
    merges_by_rank: bool
    adds_prefix: bool

    @classmethod
    def load(cls, path: str | Path) -> PieceModel:
        content = Path(path).read_bytes()
        model = _fields(content)
        pieces = [
            Piece(
                msg[1][0].decode().replace(SPACE_MARKER, " "),
                *struct.unpack("<f", msg[2][0]),
                *msg.get(3, [NORMAL]),
            )
            for msg in map(_fields, model[1])
        ]
        (model_type,) = _fields(b"".join(model[2])).get(3, [UNIGRAM])
        if model_type not in (UNIGRAM, BPE) or any(
            piece.kind in (USER_DEFINED, UNUSED) for piece in pieces
        ):
            raise ValueError(
                f"{path}: expected a unigram or BPE model without user-defined or unused pieces."
            )
        return cls(
            content,
            pieces,
            model_type == BPE,
            _fields(b"".join(model[3])).get(3) != [0],
        )

    def ids_of(self, kind: int) -> dict[str, int]:
        return {
            piece.text: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if piece.kind == kind
        }

    @property
    def unknown_id(self) -> int:
        return min(self.ids_of(UNKNOWN).values())

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each piece id."""
        special_surfaces = {CONTROL: "", UNKNOWN: UNKNOWN_SURFACE}
        return [
            (
                bytes.fromhex(text[3:5])
                if kind == BYTE
                else special_surfaces.get(kind, text).encode()
            )
            for text, _, kind in self.pieces
        ]

    def word_cuts(self) -> np.ndarray:
        """Return a mask of the byte pairs at which every segmentation splits.

        These are the pairs that cross a character boundary and occur in no piece.
        """
        is_boundary = np.ones((256, 256), bool)
        is_boundary[:, 0x80:0xC0] = False
        data = np.frombuffer(
            b"\xff".join(text.encode() for text in self.ids_of(NORMAL)), np.uint8
        )
        is_boundary[data[:-1], data[1:]] = False
        return is_boundary

    def scored_edges(self) -> list[tuple[bytes, int, float]]:
        """Return unigram edges as (piece, id, score).

        An out-of-vocabulary character scores lower than any piece, with the penalty applied to its first byte.
        """
        edges = [
            (text.encode(), piece_id, self.pieces[piece_id].score)
            for text, piece_id in self.ids_of(NORMAL).items()
        ]
        penalty = min(score for *_, score in edges) - UNKNOWN_PENALTY
        return edges + [
            (byte, piece_id, 0.0 if 0x80 <= byte[0] < 0xC0 else penalty)
            for byte, piece_id in self._bytes()
        ]

    def ranked_edges(self) -> list[tuple[bytes, int, int, int, int, int]]:
        """Return BPE edges as (piece, id, state, back, low, high) for the pieces reachable by merging.

        BPE produces ``left + right`` at the end of a text if and only if the text before ``right`` ends in ``left`` or
        in a piece whose merge would consume ``left`` too late. ``back`` is the byte length of ``right``. States number
        the pieces depth-first, with each piece a child of its right part and later merges first, so the valid
        predecessors are the states from ``low`` to ``high``.
        """
        ids = self.ids_of(NORMAL)
        if not set("".join(ids)) <= ids.keys():
            raise ValueError("Every character of a piece must be a piece itself.")
        ranks = {text: -self.pieces[piece_id].score for text, piece_id in ids.items()}
        merges = {text: merge for text in ids if (merge := _last_merge(text, ranks))}
        children = defaultdict(list)
        for text in sorted(merges, key=lambda text: -merges[text].takes_right_at):
            children[merges[text].right].append(text)

        state, subtree_end = {}, {}

        def assign_states(text: str) -> None:
            state[text] = len(state) + 1
            for child in children[text]:
                assign_states(child)
            subtree_end[text] = len(state)

        characters = [text for text in ids if len(text) == 1]
        for character in characters:
            assign_states(character)
        edges = [
            (byte, piece_id, 0, 1, 0, len(state)) for byte, piece_id in self._bytes()
        ]
        edges += [
            (text.encode(), ids[text], state[text], 1, 0, len(state))
            for text in characters
        ]
        for text, (left, right, left_rank, _) in merges.items():
            valid_ends = (
                subtree_end[child]
                for child in children[left]
                if merges[child].takes_right_at > left_rank
            )
            high = max(valid_ends, default=state[left])
            edges.append(
                (
                    text.encode(),
                    ids[text],
                    state[text],
                    len(right.encode()),
                    state[left],
                    high,
                )
            )
        return edges

    def _bytes(self) -> list[tuple[bytes, int]]:
        """Pair each out-of-vocabulary byte with its fallback id, or the unknown id, so the lattice has no gaps."""
        piece_ids = self.ids_of(NORMAL)
        fallback_ids = self.ids_of(BYTE)
        unknown_id = self.unknown_id
        missing_bytes = (
            value
            for value in range(256)
            if value >= 0x80 or chr(value) not in piece_ids
        )
        return [
            (bytes([value]), fallback_ids.get(f"<0x{value:02X}>", unknown_id))
            for value in missing_bytes
        ]


def _last_merge(text: str, ranks: dict[str, float]) -> _Merge | None:
    """Run BPE (lowest rank, then leftmost) and return the merge that yields a single piece, or None if none does."""
    parts, steps = list(text), []
    while len(parts) > 1:
        rank, pos = min(
            (ranks.get(parts[i] + parts[i + 1], math.inf), i)
            for i in range(len(parts) - 1)
        )
        if rank == math.inf:
            return None
        left, right = parts[pos : pos + 2]
        steps.append((rank, len("".join(parts[:pos]))))
        parts[pos : pos + 2] = [left + right]
    if not steps:
        return None
    right_steps = [i for i, (_, start) in enumerate(steps) if start >= len(left)]
    max_left_rank = max(
        (rank for rank, start in steps[:-1] if start < len(left)), default=-math.inf
    )
    max_right_rank = max((steps[i][0] for i in right_steps), default=-math.inf)
    left_rank = (
        ranks[text]
        if max_left_rank > max_right_rank
        else max(ranks[text], max_right_rank)
    )
    return _Merge(
        left,
        right,
        left_rank,
        max(rank for rank, _ in steps[max(right_steps, default=-1) + 1 :]),
    )


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of values by field number. Varints become ints; other values stay bytes."""
    fields, pos = defaultdict(list), 0

    def read_varint() -> int:
        nonlocal pos
        start = pos
        while message[pos] & 0x80:
            pos += 1
        pos += 1
        return sum((byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:pos]))

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number].append(read_varint())
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            fields[field_number].append(message[pos : pos + size])
            pos += size
    return fields
