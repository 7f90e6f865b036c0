"""Toxicity scoring with a weighted lexicon, trained on labelled documents and matched with Aho-Corasick."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import arrow_udf, col, desc, explode, expr, xxhash64

from riskloom.llm.corpus import broadcast_if_small, select_texts, text_or_empty
from riskloom.operators.frames import aggregate, with_columns_evaluated_once
from riskloom.session import materialize

THRESHOLD = 0.7
MAX_TRAINING_DOCS = 20_000
MAX_CANDIDATES = 5_000
SHINGLE_WORDS = 5
# A candidate term must appear in multiple toxic documents, and at least this fraction of its occurrences must be
# toxic. Each distinct word counts once per document, so a stem accumulates the counts of every word it matches.
MIN_PRECISION = 0.6
STEM_LENGTHS = range(3, 9)
MAX_TERM_LENGTH = 40
CREDIT_PASSES = 4
MIN_CREDIT = 1.0
# Length normalisation divides the total weight by a power of the text length. The exponent is tuned on the labels.
LENGTH_POWERS = (0.25, 0.5, 0.75, 1.0)
PIVOT_WORDS = 50
DENSITY_SCALE = 0.25

# Substitutes for each Latin letter: leetspeak digits and symbols, then Cyrillic and Greek homoglyphs.
HOMOGLYPHS = {
    "a": "4@аα",
    "b": "8вβ",
    "c": "с",
    "d": "ԁ",
    "e": "3еε",
    "g": "9",
    "h": "нһ",
    "i": "1!іιı",
    "j": "ј",
    "k": "кκ",
    "l": "|",
    "m": "мμ",
    "n": "η",
    "o": "0оο",
    "p": "рρ",
    "s": "5$ѕ",
    "t": "7тτ",
    "u": "υ",
    "v": "ν",
    "w": "ω",
    "x": "хχ",
    "y": "у",
}
# These symbols are treated as punctuation unless they appear between two letters.
IN_WORD_SYMBOLS = "@!|"
_DROPPED, _SPACE = 0, ord(" ")


class TextNormaliser:
    """Normalises text to lower-case, de-obfuscated words, separated and surrounded by single spaces."""

    def __init__(self) -> None:
        glyph_to_letter = {
            glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
        }

        def normalise_char(char: str) -> int:
            if unicodedata.category(char) in ("Mn", "Mc", "Cf"):
                return _DROPPED
            return ord(glyph_to_letter.get(char, char if char.isalnum() else " "))

        self.table = np.array(
            [normalise_char(chr(codepoint)) for codepoint in range(0x20000)], "<u4"
        )

    def __call__(self, text: str) -> str:
        text = unicodedata.normalize("NFKC", text).casefold()
        codepoints = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
        normalised = self.table.take(codepoints, mode="clip")
        if symbols := [ord(symbol) for symbol in IN_WORD_SYMBOLS if symbol in text]:
            is_symbol = np.logical_or.reduce(
                [codepoints == symbol for symbol in symbols]
            )
            is_letter = (normalised != _SPACE) & ~is_symbol
            normalised[1:-1][
                is_symbol[1:-1] & ~(is_letter[:-2] & is_letter[2:])
            ] = _SPACE
        normalised = normalised[normalised != _DROPPED]
        is_repeated_space = (normalised[1:] == _SPACE) & (normalised[:-1] == _SPACE)
        return " " + normalised[1:][~is_repeated_space].tobytes().decode("utf-32-le")


@dataclass(frozen=True)
class Lexicon:
    """Normalised terms with weights, plus exception phrases that suppress any match inside them.

    Every entry starts with a space. Entries that also end with a space match whole words; the rest are prefix stems.
    """

    weights: Mapping[str, float]
    exceptions: frozenset[str] = frozenset()
    length_power: float = 0.5
    slope: float = 2.0
    intercept: float = -4.0

    @classmethod
    def of(
        cls, weights: Mapping[str, float], exceptions: Iterable[str] = ()
    ) -> Lexicon:
        """Build a lexicon from hand-written terms, with stems as ``stem*``. A clear insult has a weight of about 5."""
        normalise = TextNormaliser()
        terms = {
            normalise(term)[: -1 if term.endswith("*") else None]: weight
            for term, weight in weights.items()
        }
        if not all(term.strip() and weight > 0 for term, weight in terms.items()):
            raise ValueError(
                "Every term needs a letter or digit and a positive weight."
            )
        return cls(terms, frozenset(map(normalise, exceptions)))

    def find(
        self, normalised_texts: Iterable[str]
    ) -> Iterator[tuple[str, dict[int, list[str]]]]:
        """Yield each text with its matched terms keyed by start offset, skipping matches inside exception phrases."""
        automaton = ahocorasick.Automaton()
        for entry in (*self.weights, *self.exceptions):
            automaton.add_word(entry, entry)
        automaton.make_automaton()
        for text in normalised_texts:
            terms_by_start, exception_end = {}, 0
            matches = automaton.iter(text) if len(automaton) else ()
            for start, _, entry in sorted(
                (last + 1 - len(entry), -len(entry), entry) for last, entry in matches
            ):
                if entry in self.exceptions:
                    exception_end = max(exception_end, start + len(entry))
                elif start + len(entry) > exception_end:
                    terms_by_start.setdefault(start, []).append(entry)
            yield text, terms_by_start

    def weigh(self, normalised_texts: Iterable[str]) -> np.ndarray:
        """Return a (2, n) array of each text's total weight and word count. Only a word's top-weighted match counts."""
        features = [
            (
                sum(
                    max(map(self.weights.get, terms))
                    for terms in terms_by_start.values()
                ),
                text.count(" ") - 1,
            )
            for text, terms_by_start in self.find(normalised_texts)
        ]
        return np.array(features, float).reshape(-1, 2).T

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null and empty texts are scored as having no matches."""
        normalise = TextNormaliser()

        def score_batch(texts: pa.Array) -> pa.Array:
            log_density = _log_term_density(
                *self.weigh(normalise(text.as_py() or "") for text in texts),
                self.length_power,
            )
            return pa.array(_logistic(self.slope * log_density + self.intercept))

        return arrow_udf(score_batch, "double")(text)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = MAX_TRAINING_DOCS,
    base_lexicon: Lexicon | None = None,
) -> Lexicon:
    """Learn terms, weights, exception phrases and score calibration, optionally extending ``base_lexicon``.

    Trains on at most ``max_docs`` labelled documents (``labels``: doc_id, toxic), sampled by id hash and then
    deduplicated. Null labels and ids are ignored, and an id with conflicting labels is treated as toxic. Without
    toxic examples, no terms are learned and all scores are low.
    """
    base_lexicon = base_lexicon or Lexicon({})
    sample = materialize(_training_sample(docs, labels, max_docs))
    class_counts = Counter(dict(sample.groupBy("toxic").count().collect()))
    weights = {
        row.term: _term_weight(
            row.toxic, row.clean, (class_counts[0] + 1) / (class_counts[1] + 1)
        )
        for row in _candidates(sample)
    }
    candidates = Lexicon(
        {term: weight for term, weight in weights.items() if weight > 0}
    )
    selected_weights = {
        term: weights[term]
        for term in _select_terms_by_credit(candidates, sample.filter("toxic = 1"))
    }
    lexicon = replace(
        base_lexicon, weights={**selected_weights, **base_lexicon.weights}
    )
    lexicon = replace(
        lexicon,
        exceptions=base_lexicon.exceptions | _find_exception_phrases(lexicon, sample),
    )
    return _calibrate_lexicon(lexicon, sample)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``doc_id`` and ``score`` per row, including null ids and duplicates. Empty input gives empty output."""
    return select_texts(docs).select(
        "doc_id", lexicon.score(col("text")).alias("score")
    )


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows of ``docs`` that score below ``threshold``, with all columns. Does not shuffle."""
    return docs.filter(lexicon.score(text_or_empty()) < threshold)


def _training_sample(docs: DataFrame, labels: DataFrame, max_docs: int) -> DataFrame:
    """Sample labelled documents, keeping one normalised text (``folded``) per ``family`` and ``toxic`` label.

    ``family`` is the MinHash of the text's word shingles, which near duplicates usually share.
    """
    normalise = TextNormaliser()

    def normalise_batch(texts: pa.Array) -> pa.Array:
        return pa.array([normalise(text.as_py()) for text in texts], pa.string())

    doc_labels = aggregate(
        labels.select("doc_id", "toxic").dropna(),
        ["doc_id"],
        toxic="int(max(int(toxic)) > 0)",
    )
    sampled_labels = materialize(
        doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_docs)
    )
    texts = select_texts(docs).join(broadcast_if_small(sampled_labels), "doc_id")
    tokenized = with_columns_evaluated_once(
        texts.select(
            "toxic", arrow_udf(normalise_batch, "string")("text").alias("folded")
        ),
        words="split(folded, ' ')",
    )
    shingle = ", ".join(
        f"get(words, first + {offset})" for offset in range(SHINGLE_WORDS)
    )
    shingle_starts = f"sequence(0, greatest(size(words) - {SHINGLE_WORDS}, 0))"
    minhash = f"array_min(transform({shingle_starts}, first -> xxhash64({shingle})))"
    hashed = tokenized.selectExpr("toxic", "folded", f"{minhash} AS family")
    return aggregate(hashed, ["family", "toxic"], folded="min(folded)")


def _candidates(sample: DataFrame) -> list[Row]:
    """Return the words and stems that occur mostly in toxic documents, with their ``toxic`` and ``clean`` counts."""
    doc_words = sample.selectExpr(
        "toxic AS label",
        "family",
        "explode(array_distinct(split(folded, ' '))) AS word",
    )
    word_counts = aggregate(
        doc_words.filter(f"length(word) BETWEEN 1 AND {MAX_TERM_LENGTH}"),
        ["word"],
        toxic="sum(label)",
        clean="sum(1 - label)",
        first="min(family) FILTER (WHERE label = 1)",
        last="max(family) FILTER (WHERE label = 1)",
    )
    stems = ", ".join(
        f"IF(length(word) >= {length}, left(word, {length}), NULL)"
        for length in STEM_LENGTHS
    )
    terms = word_counts.selectExpr(
        "*", f"explode(array_compact(array(word || ' ', {stems}))) AS term"
    )
    term_counts = aggregate(
        terms,
        ["term"],
        toxic="sum(toxic)",
        clean="sum(clean)",
        recurs="min(first) < max(last)",
    )
    candidates = term_counts.filter(
        f"recurs AND toxic >= {MIN_PRECISION}D * (toxic + clean)"
    )
    return (
        candidates.withColumn("term", expr("' ' || term"))
        .orderBy(desc("toxic"), "term")
        .take(MAX_CANDIDATES)
    )


def _term_weight(n_toxic: int, n_clean: int, clean_per_toxic: float) -> float:
    """Return the term's log-odds ratio, shrunk for terms that are rare or occur in both classes."""
    return (
        math.log((n_toxic + 0.5) / (n_clean + 0.5) * clean_per_toxic)
        * ((n_toxic + 0.5) / (n_toxic + n_clean + 3)) ** 2
    )


def _select_terms_by_credit(
    candidates: Lexicon, toxic_docs: DataFrame
) -> Sequence[str]:
    """Select the candidate terms that are predictive of toxicity, dropping chance co-occurrences.

    On each pass, every document splits one unit of credit among its matched words in proportion to their current
    credit, so incidental words lose credit to frequent toxic terms. A word does not compete with its own stems.
    """
    terms = sorted(candidates.weights)
    term_to_id = {term: term_id for term_id, term in enumerate(terms)}

    def match_term_ids(texts: pa.Array) -> pa.Array:
        groups_per_doc = (
            {tuple(group) for group in matches.values()}
            for _, matches in candidates.find(texts.to_pylist())
        )
        encoded = [
            sorted([term_to_id[term] for term in group] for group in groups)
            for groups in groups_per_doc
        ]
        return pa.array(encoded, pa.list_(pa.list_(pa.int32())))

    doc_matches = sorted(
        row[0]
        for row in toxic_docs.select(
            arrow_udf(match_term_ids, "array<array<int>>")("folded")
        ).collect()
    )
    words = [
        (doc_idx, group)
        for doc_idx, groups in enumerate(doc_matches)
        for group in groups
    ]
    if not words:
        return []
    doc_indices = np.array([doc_idx for doc_idx, _ in words])
    word_indices, term_ids = np.array(
        [(i, term_id) for i, (_, group) in enumerate(words) for term_id in group]
    ).T
    credit, word_credit = np.bincount(term_ids).astype(float), np.zeros(len(words))
    for _ in range(CREDIT_PASSES):
        word_credit[:] = 0
        np.maximum.at(word_credit, word_indices, credit[term_ids])
        credit = np.bincount(
            term_ids,
            (word_credit / np.bincount(doc_indices, word_credit)[doc_indices])[
                word_indices
            ],
        )
    return [terms[term_id] for term_id in np.flatnonzero(credit >= MIN_CREDIT)]


def _find_exception_phrases(lexicon: Lexicon, sample: DataFrame) -> frozenset[str]:
    """Find matched words, and bigrams containing them, that occur in multiple clean documents and no toxic ones."""

    def get_context_ngrams(text: str, start: int) -> tuple[str, str, str]:
        stop = text.index(" ", start + 1) + 1
        prev_start = max(text.rfind(" ", 0, start), 0)
        next_stop = text.find(" ", stop) + 1 or stop
        return text[start:stop], text[prev_start:stop], text[start:next_stop]

    def extract_phrases(texts: pa.Array) -> pa.Array:
        matches = lexicon.find(texts.to_pylist())
        phrases = [
            list(
                {
                    phrase
                    for start in starts
                    for phrase in get_context_ngrams(text, start)
                }
            )
            for text, starts in matches
        ]
        return pa.array(phrases, pa.list_(pa.string()))

    doc_phrases = sample.select(
        "toxic",
        explode(arrow_udf(extract_phrases, "array<string>")("folded")).alias("phrase"),
    )
    counts = aggregate(
        doc_phrases, ["phrase"], toxic_docs="sum(toxic)", docs="count(*)"
    )
    clean_phrases = counts.filter(
        f"toxic_docs = 0 AND docs > 1 AND length(phrase) <= {2 * MAX_TERM_LENGTH}"
    )
    return frozenset(
        row.phrase
        for row in clean_phrases.orderBy(desc("docs"), "phrase").take(MAX_CANDIDATES)
    )


def _calibrate_lexicon(lexicon: Lexicon, sample: DataFrame) -> Lexicon:
    """Return the lexicon with its length power, slope and intercept fit to minimise log loss on the sample."""

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            lexicon.weigh(text.as_py() for text in texts).T.tolist(),
            pa.list_(pa.float64()),
        )

    rows = sample.select(
        arrow_udf(extract_features, "array<double>")("folded"), "toxic"
    ).collect()
    weights, word_counts, labels = (
        np.array(sorted((*features, label) for features, label in rows))
        .reshape(-1, 3)
        .T
    )
    prior = np.array([lexicon.slope, lexicon.intercept])

    def fit(power: float) -> tuple[float, ...]:
        """Fit a logistic regression with weak L2 regularisation towards the prior. Steps use a Hessian upper bound."""
        inputs = np.column_stack(
            [_log_term_density(weights, word_counts, power), np.ones(len(labels))]
        )
        coefs = prior
        inv_hessian = np.linalg.inv(inputs.T @ inputs / 4 + np.eye(2))
        for _ in range(600):
            coefs = coefs - inv_hessian @ (
                inputs.T @ (_logistic(inputs @ coefs) - labels) + coefs - prior
            )
        return (
            (np.logaddexp(0, inputs @ coefs) - labels * (inputs @ coefs)).sum(),
            power,
            *coefs.tolist(),
        )

    _, power, slope, intercept = min(map(fit, LENGTH_POWERS))
    return replace(
        lexicon, length_power=power, slope=max(slope, 0.0), intercept=intercept
    )


def _log_term_density(
    weights: np.ndarray, word_counts: np.ndarray, length_power: float
) -> np.ndarray:
    return np.log1p(
        weights / (1 + word_counts / PIVOT_WORDS) ** length_power / DENSITY_SCALE
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
