"""Document scoring with a class-based n-gram language model (Brown et al., 1992).

    P(word | history) = P(class of word | classes of history) * P(word | its class)

Counts cover the full training set, and the vocabulary stays distributed. To initialize the classes, the most frequent
words are clustered by the sequential exchange algorithm, on a matrix whose size is bounded by the settings, and all
other words are assigned a spelling class. Distributed exchange clustering then reassigns all sufficiently frequent
words, including the most frequent ones, until the likelihood converges.

Joining a corpus's dictionaries to the vocabulary is the largest shuffle, so it is done once, before the classes are
known. Each word gets its count and a unit id: a unique id if it can be reassigned, otherwise its spelling class.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from string import digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    conv,
    desc,
    expr,
    lit,
    substring,
)
from pyspark.sql.types import StructType

from riskloom.llm.corpus import broadcast_if_small, select_texts
from riskloom.llm.exchange import count_class_bigrams, exchange
from riskloom.llm.word_blocks import DocumentChunk, WordBlocks
from riskloom.llm.word_graph import (
    MAX_WORDS,
    EDGE_BATCH_SCHEMA,
    WordGraph,
    build_edge_batches,
)
from riskloom.llm.words import (
    to_byte_buffer,
    lower_words,
    lengths_to_offsets,
    squeezed,
    unsqueezed,
)
from riskloom.operators.frames import aggregate, with_columns, create_local_dataframe
from riskloom.session import materialize

# The end-of-text class, which also marks the start of a text, then the spelling classes, based on the last character.
END, PLAIN, SENTENCE_END, PUNCTUATED, NUMBER = range(5)
FIXED_CLASSES = 5
MAX_CELLS = 1 << 24
TOKENS_PER_SHARD = 4_000_000
# Unit ids are assigned within this many hash buckets to avoid a single-partition window.
NUMBERING_GROUPS = 4_096
_NGRAM_COUNTS_SCHEMA = "cell int, tokens long"


@dataclass(frozen=True)
class ClassModelSettings:
    order: int = 2
    classes: int = 64
    # Number of most frequent words clustered sequentially to initialize the classes.
    core_words: int = 1_000
    # Rarer words have too little context to cluster reliably and stay in their spelling class.
    min_count_to_move: int = 20

    def __post_init__(self) -> None:
        if self.order < 1 or self.classes <= FIXED_CLASSES:
            raise ValueError(
                f"Expected an order of 1 or more and over {FIXED_CLASSES} classes."
            )
        if (
            max(
                self.classes ** max(self.order, 2),
                (self.core_words + FIXED_CLASSES) ** 2,
            )
            > MAX_CELLS
        ):
            raise ValueError(
                f"Class n-grams and pairs of core words must each fit in {MAX_CELLS} cells."
            )


@dataclass(frozen=True)
class ClassModel:
    """A normalized distribution over the end token, the training words, and one unknown token per spelling class."""

    # word, count and unit of every training word
    words: DataFrame
    unit_classes: np.ndarray
    # P(class | history), with one axis per n-gram position, earliest first
    transitions: np.ndarray
    # Per class: the pseudocount for unknown words, and the total count including that pseudocount.
    unknown_counts: np.ndarray
    class_counts: np.ndarray
    train_texts: int
    train_tokens: int
    distinct_tokens: int
    # The fitted corpus and its materialized ``_join_vocabulary`` result, reused when scoring the same corpus.
    corpus: WordBlocks
    looked_up: DataFrame

    @property
    def vocabulary(self) -> DataFrame:
        """``word``, ``count`` and ``word_class`` of every training word."""
        return _with_word_classes(self.words, self.unit_classes)


def tokenize_corpus(docs: DataFrame, held_out: Column | None = None) -> WordBlocks:
    """Tokenize the texts into lowercase words and materialize them for reuse by ``fit`` and ``score``."""
    is_held_out = lit(False) if held_out is None else held_out.eqNullSafe(True)
    return WordBlocks.store(
        select_texts(docs, is_held_out.alias("held_out")), lower_words
    )


def fit(corpus: WordBlocks, settings: ClassModelSettings | None = None) -> ClassModel:
    """Fit the model on the texts that are not held out. With no training data, active classes are equally likely."""
    settings = settings or ClassModelSettings()
    block_counts = corpus.scan(_count_words, "word binary, spelling int, count long")
    word_counts = materialize(
        aggregate(block_counts, ["word"], spelling="max(spelling)", count="sum(count)")
    )
    top_rows = (
        word_counts.orderBy(desc("count"), "word").limit(settings.core_words).collect()
    )
    core_words = [bytes(row.word) for row in top_rows]

    words, initial_classes = _build_vocabulary(
        corpus, word_counts, core_words, settings
    )
    block_lookups = materialize(_join_vocabulary(corpus, words))
    units = block_lookups.drop("counts")
    unit_classes = _build_word_graph(corpus, word_counts, units).exchange(
        initial_classes, settings.classes, FIXED_CLASSES
    )

    def count_block_ngrams(
        lookup: pa.Table, parts: Iterator[DocumentChunk]
    ) -> Iterator[list[np.ndarray]]:
        yield _count_ngrams(
            parts,
            _classes_by_slot(lookup, unit_classes),
            settings.classes,
            settings.order,
        )

    block_ngram_counts = corpus.resolve(
        units, count_block_ngrams, StructType.fromDDL(_NGRAM_COUNTS_SCHEMA)
    )
    ngrams = _sum_ngram_counts(block_ngram_counts, (settings.classes,) * settings.order)
    token_counts = ngrams.reshape(-1, settings.classes).sum(axis=0)

    # Good-Turing estimate: unknown words are about as frequent as words seen once.
    unk_counts = np.zeros(settings.classes)
    vocab_size = int(token_counts[END] > 0)
    unk_counts[PLAIN:FIXED_CLASSES] = 1
    vocabulary = _with_word_classes(words, unit_classes)
    for row in aggregate(
        vocabulary, ["word_class"], words="count(*)", once="count_if(count = 1)"
    ).collect():
        vocab_size += row.words
        unk_counts[row.word_class] += row.once if row.word_class < FIXED_CLASSES else 0
    is_active = (token_counts > 0) | (np.arange(settings.classes) < FIXED_CLASSES)
    totals = int(token_counts[END]), int(token_counts.sum()), vocab_size
    return ClassModel(
        words,
        unit_classes,
        _smooth_ngram_counts(ngrams, is_active),
        unk_counts,
        token_counts + unk_counts,
        *totals,
        corpus,
        block_lookups,
    )


def score(corpus: WordBlocks, model: ClassModel) -> DataFrame:
    """Score each input row, returning doc_id, held_out, n_tokens, n_known, base_score, score and perplexity.

    A text's tokens are its words plus an end token. ``score`` is their log10 probability under the model, and
    ``base_score`` is an add-one smoothed unigram baseline. Null, empty and blank texts have only the end token. Null ids
    are preserved, duplicate rows are each counted and get the same score, and empty input produces empty output.
    """
    transitions = model.transitions.ravel()
    order = model.transitions.ndim
    num_classes = len(model.class_counts)
    unk_counts = model.unknown_counts
    class_counts = model.class_counts
    end_count = model.train_texts
    unit_classes = model.unit_classes
    unigram_total = model.train_tokens + model.distinct_tokens + 1

    def score_block(
        lookup: pa.Table, parts: Iterator[DocumentChunk]
    ) -> Iterator[list[np.ndarray]]:
        counts = _unpack_column(lookup, "counts").view("<i8")
        word_class = _classes_by_slot(lookup, unit_classes)
        emission_logp = np.log10(
            np.where(counts > 0, counts, unk_counts[word_class])
            / class_counts[word_class]
        )
        unigram_logp = np.log10((counts + 1) / unigram_total)
        for chunk in parts:
            transition_logp = np.log10(
                transitions[
                    _encode_ngrams(
                        _with_end_tokens(chunk, word_class, END), num_classes, order
                    )
                ]
            )
            per_token = (
                _with_end_tokens(chunk, counts > 0, end_count > 0).astype(np.int64),
                _with_end_tokens(
                    chunk, unigram_logp, np.log10((end_count + 1) / unigram_total)
                ),
                _with_end_tokens(chunk, emission_logp, 0.0) + transition_logp,
            )
            offsets = lengths_to_offsets(chunk.lengths + 1)
            yield [
                *chunk.docs.columns,
                np.diff(offsets),
                *(np.add.reduceat(metric, offsets[:-1]) for metric in per_token),
            ]

    metrics_schema = StructType.fromDDL(
        "n_tokens long, n_known long, base_score double, score double"
    )
    block_lookups = (
        model.looked_up
        if corpus is model.corpus
        else _join_vocabulary(corpus, model.words)
    )
    scored = corpus.resolve(
        block_lookups, score_block, StructType([*corpus.carried, *metrics_schema])
    )
    return scored.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


def _join_vocabulary(corpus: WordBlocks, words: DataFrame) -> DataFrame:
    """Return one row per ``block`` with packed slot ``counts`` and ``units``. Unknown words use their spelling class."""

    def pack_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("slot")
        counts = rows["count"].to_numpy().astype("<i8").view("<i4")
        units = rows["unit"].to_numpy()
        return pa.table(
            {
                "block": rows["block"][:1],
                "counts": [squeezed(counts)],
                "units": [squeezed(units)],
            }
        )

    unit = coalesce("unit", _spelling_class_column(col("word"))).alias("unit")
    slots = (
        corpus.words()
        .join(words, "word", "left")
        .select("block", "slot", "count", unit)
        .fillna(0)
    )
    return slots.groupBy("block").applyInArrow(
        pack_block, "block long, counts binary, units binary"
    )


def _unpack_column(lookup: pa.Table, column: str) -> np.ndarray:
    """Unpack a column of one block's ``_join_vocabulary`` result. A block with no words has no row."""
    return (
        unsqueezed(lookup[column][0].as_py()) if len(lookup) else np.zeros(0, np.int32)
    )


def _classes_by_slot(lookup: pa.Table, unit_classes: np.ndarray) -> np.ndarray:
    return unit_classes[_unpack_column(lookup, "units")].astype(np.int32)


def _with_word_classes(words: DataFrame, unit_classes: np.ndarray) -> DataFrame:
    def lookup_classes(units: pa.Array) -> pa.Array:
        return pa.array(unit_classes[units.to_numpy()], pa.int32())

    return words.select(
        "word", "count", arrow_udf(lookup_classes, "int")("unit").alias("word_class")
    )


def _initial_core_classes(
    corpus: WordBlocks, core_words: list[bytes], settings: ClassModelSettings
) -> DataFrame:
    """Cluster the core words and return each ``word`` with its initial class (``starts``)."""
    num_units = FIXED_CLASSES + len(core_words)

    def to_unit_ids(words: pa.Array) -> np.ndarray:
        """Map each core word to its own unit and every other word to its spelling class."""
        rank = (
            pc.index_in(words, pa.array(core_words, pa.binary()))
            .fill_null(-1)
            .to_numpy()
        )
        return np.where(rank < 0, _spelling_classes(words), FIXED_CLASSES + rank)

    def count_bigrams(
        words: pa.Array, parts: Iterator[DocumentChunk]
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            _count_ngrams(parts, to_unit_ids(words), num_units, 2), ["cell", "tokens"]
        )

    bigram_counts = _sum_ngram_counts(
        corpus.scan(count_bigrams, _NGRAM_COUNTS_SCHEMA), (num_units, num_units)
    )
    classes = exchange(bigram_counts, settings.classes, FIXED_CLASSES)[
        FIXED_CLASSES:
    ].tolist()
    return create_local_dataframe(
        corpus.frame.sparkSession,
        zip(core_words, classes, strict=True),
        "word binary, starts int",
    )


def _build_vocabulary(
    corpus: WordBlocks,
    word_counts: DataFrame,
    core_words: list[bytes],
    settings: ClassModelSettings,
) -> tuple[DataFrame, np.ndarray]:
    """Return the training vocabulary (``word``, ``count``, ``unit``) and the initial class of each unit.

    Core words and other sufficiently frequent words can be reassigned. The rest share the unit of their spelling class.
    """
    seeded = word_counts.join(
        broadcast(_initial_core_classes(corpus, core_words, settings)), "word", "left"
    )
    movable = seeded.filter(
        f"count >= {settings.min_count_to_move} OR starts IS NOT NULL"
    )
    index_expr = f"(row_number() OVER (PARTITION BY lot ORDER BY count DESC, word) - 1L) * {NUMBERING_GROUPS} + lot"
    indexed = materialize(
        with_columns(
            movable, lot=f"pmod(xxhash64(word), {NUMBERING_GROUPS})"
        ).selectExpr(
            "word",
            f"{FIXED_CLASSES} + {index_expr} AS unit",
            "coalesce(starts, spelling) AS starts",
        )
    )
    units, initial_classes = (
        column.to_numpy()
        for column in indexed.select("unit", "starts").toArrow().columns
    )
    num_units = units.max(initial=FIXED_CLASSES) + 1
    if num_units > MAX_WORDS:
        raise ValueError(f"Expected at most {MAX_WORDS} words to cluster.")
    classes = np.zeros(num_units, np.int32)
    classes[:FIXED_CLASSES], classes[units] = range(FIXED_CLASSES), initial_classes

    words = word_counts.join(broadcast_if_small(indexed), "word", "left")
    return (
        materialize(
            words.selectExpr("word", "count", "int(coalesce(unit, spelling)) AS unit")
        ),
        classes,
    )


def _build_word_graph(
    corpus: WordBlocks, word_counts: DataFrame, units: DataFrame
) -> WordGraph:
    """Build the graph of unit bigrams over all training texts."""
    (num_tokens,) = word_counts.selectExpr("coalesce(sum(count), 0)").first()
    num_shards = max(
        word_counts.sparkSession.sparkContext.defaultParallelism,
        num_tokens // TOKENS_PER_SHARD,
    )

    def emit_edges(
        lookup: pa.Table, parts: Iterator[DocumentChunk]
    ) -> Iterator[list[pa.Array]]:
        slot_units = _unpack_column(lookup, "units")
        return build_edge_batches(
            (
                _with_end_tokens(_filter_training_docs(chunk), slot_units, END)
                for chunk in parts
            ),
            num_shards,
        )

    return WordGraph.store(
        corpus.resolve(units, emit_edges, StructType.fromDDL(EDGE_BATCH_SCHEMA)),
        num_shards,
    )


def _spelling_class_table() -> np.ndarray:
    table = np.full(256, PLAIN, np.int32)
    for characters, spelling_class in (
        (punctuation, PUNCTUATED),
        (".!?", SENTENCE_END),
        (digits, NUMBER),
    ):
        table[list(characters.encode())] = spelling_class
    return table


def _spelling_classes(words: pa.Array) -> np.ndarray:
    data, offsets = to_byte_buffer(words)
    return _spelling_class_table()[data[offsets[1:] - 1]]


def _spelling_class_column(word: Column) -> Column:
    last_byte = conv(F.hex(substring(word, -1, 1)), 16, 10).cast("int")
    return lit(_spelling_class_table())[last_byte]


def _count_words(
    words: pa.Array, parts: Iterator[DocumentChunk]
) -> Iterator[pa.RecordBatch]:
    counts = sum(
        np.bincount(_filter_training_docs(chunk).codes, minlength=len(words))
        for chunk in parts
    )
    yield pa.record_batch(
        {"word": words, "spelling": _spelling_classes(words), "count": counts}
    ).filter(counts > 0)


def _filter_training_docs(chunk: DocumentChunk) -> DocumentChunk:
    mask = ~chunk.docs["held_out"].to_numpy(zero_copy_only=False)
    return DocumentChunk(
        chunk.docs.filter(mask),
        chunk.lengths[mask],
        chunk.codes[np.repeat(mask, chunk.lengths)],
    )


def _with_end_tokens(
    chunk: DocumentChunk, slot_values: np.ndarray, end_value: float
) -> np.ndarray:
    """Map each word to its slot's value and append ``end_value`` after each text."""
    return np.insert(
        slot_values[chunk.codes], lengths_to_offsets(chunk.lengths)[1:], end_value
    )


def _encode_ngrams(symbols: np.ndarray, base: int, order: int) -> np.ndarray:
    """Encode the n-gram ending at each symbol as an integer in ``base``. Histories do not cross text boundaries."""
    ngram_ids = symbols.astype(np.int64)
    in_same_text = True
    for lag in range(1, order):
        lagged = np.roll(symbols, lag)
        in_same_text = in_same_text & (lagged != END)
        ngram_ids += lagged * in_same_text * base**lag
    return ngram_ids


def _count_ngrams(
    parts: Iterable[DocumentChunk], slot_symbols: np.ndarray, base: int, order: int
) -> list[np.ndarray]:
    """Return the encoded n-grams of a block's training texts and their counts."""
    sequences = (
        _with_end_tokens(_filter_training_docs(chunk), slot_symbols, END)
        for chunk in parts
    )
    counts = sum(
        np.bincount(_encode_ngrams(symbols, base, order), minlength=base**order)
        for symbols in sequences
    )
    ngram_ids = np.flatnonzero(counts)
    return [ngram_ids.astype(np.int32), counts[ngram_ids]]


def _sum_ngram_counts(block_counts: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Sum per-block counts into a dense array on the driver. ``ClassModelSettings`` has validated its size."""
    totals = aggregate(block_counts, ["cell"], tokens="sum(tokens)").toArrow()
    counts = np.zeros(shape)
    counts.flat[totals["cell"].to_numpy()] = totals["tokens"].to_numpy()
    return counts


def _smooth_ngram_counts(ngram_counts: np.ndarray, is_active: np.ndarray) -> np.ndarray:
    """Smooth each order using the next lower order as a Dirichlet prior, weighted at one count per active class."""
    probabilities = is_active / is_active.sum()
    prior_weight = is_active.sum()
    for num_summed_axes in reversed(range(ngram_counts.ndim)):
        counts = ngram_counts.sum(axis=tuple(range(num_summed_axes)))
        probabilities = (counts + prior_weight * probabilities) / (
            counts.sum(axis=-1, keepdims=True) + prior_weight
        )
    return probabilities
