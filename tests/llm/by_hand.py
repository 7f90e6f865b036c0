"""Naive reference implementations of the corpus operators, and edge-case rows that every operator must handle."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import xxhash

from riskloom.operators.frames import create_local_dataframe

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
_IDENTIFIERS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Synthetic test data: nulls, blanks, special characters, a long text, a long word, a duplicate row and duplicate ids.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, "One"),
    (5, "  Leading and   trailing\r\n\r\nspace\x0b\x0c \n"),
    (
        6,
        "ÉCOLE école İstanbul straße 漢字かな 🙂🙂 \u00a0no\u2003break\u0085 nul\x00byte",
    ),
    (7, "it's <|endoftext|>  <|endoftext|> <s></s> <unk> they'll, we've. 1,234.50!"),
    (8, " ".join(f"word{i % 977} of{i % 31}," for i in range(30_000))),
    (9, "ab" * 10_000),
    (13, "of the " * 20_000),
    (10, "the same row twice over"),
    (10, "the same row twice over"),
    (11, "an id that is shared"),
    (11, "by two quite different texts"),
    (None, "a row without any id"),
    (None, "and yet another nameless one"),
    (-(2**63), "the least id there is"),
    (2**63 - 1, "the same row twice over"),
]
CLASHING_COLUMNS = (
    "key row digest salt doc bits component kept score toxic matches spans word block count n_tokens piece_ids start"
    " held_out text_sha256 content_digest _salt _hot a.b"
).split()


def make_documents_df(spark, rows, partitions=3):
    """Create a documents DataFrame with extra columns whose names collide with those the operators use."""
    docs = create_local_dataframe(spark, rows, "doc_id long, text string").repartition(
        partitions
    )
    return docs.selectExpr("*", *(f"'extra' AS `{name}`" for name in CLASHING_COLUMNS))


def sha256(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


def in_fold(doc_id, num_folds, fold):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % num_folds == fold


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def simhash(text, shingle_size=4):
    words = split_words(text)
    shingles = [
        " ".join(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def connected_components(nodes, edges):
    """Return the graph's connected components as sets of nodes."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        smaller, larger = sorted(
            (component_by_node[src], component_by_node[dst]), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node |= dict.fromkeys(smaller, larger)
    return {
        frozenset(group)
        for group in {id(group): group for group in component_by_node.values()}.values()
    }


def near_duplicate_groups(fingerprints, max_distance):
    fingerprints = set(fingerprints)
    return connected_components(
        fingerprints,
        (
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if (a ^ b).bit_count() <= max_distance
        ),
    )


def identifier_spans(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        if kind == "ip":
            return all(
                len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
                for octet in value.split(".")
            )
        if kind == "card":
            luhn_sum = sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(reversed(digits))
            )
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern) in enumerate(_IDENTIFIERS.items())
        if kind != "email" or "@" in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    )
    return [(kind, start, stop) for start, _, kind, stop in sorted(matches)]


def min_edit_distance(item_words, words):
    """Return the minimum edit distance between ``item_words`` and any contiguous span of ``words``."""
    column = list(range(len(item_words) + 1))
    min_distance = column[-1]
    for word in words:
        prev_column, column = column, [0]
        for i, item_word in enumerate(item_words):
            column.append(
                min(
                    prev_column[i] + (item_word != word),
                    prev_column[i + 1] + 1,
                    column[i] + 1,
                )
            )
        min_distance = min(min_distance, column[-1])
    return min_distance


def unigram_scores(rows):
    tokenized_docs = [(doc_id, [*split_words(text), None]) for doc_id, text in rows]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not in_fold(doc_id, 7, 2)
        for token in tokens
    )
    total = counts.total()
    return [
        {
            "doc_id": doc_id,
            "held_out": in_fold(doc_id, 7, 2),
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": total,
            "base_score": math.fsum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        }
        for doc_id, tokens in tokenized_docs
    ]
