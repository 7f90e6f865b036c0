"""Test class n-gram scores against reference calculations, using the stored corpus and a synthetic grammar."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from riskloom.llm import class_lm, queries
from riskloom.llm.corpus import in_fold
from riskloom.llm.exchange import count_class_bigrams, exchange, compute_move_gains
from riskloom.llm.word_blocks import WordBlocks
from riskloom.llm.word_graph import (
    EDGE_BATCH_SCHEMA,
    CONVERGENCE_TOLERANCE,
    WordGraph,
    build_edge_batches,
)
from riskloom.operators.frames import create_local_dataframe
from tests.llm import by_hand
from tests.llm.by_hand import make_documents_df
from tests.support import assert_same_rows, to_rows


def test_counts_and_base_scores_match_reference(spark, corpus_dir, rows):
    scores = to_rows(queries.language_model_scores(spark, corpus_dir))
    assert all(
        -math.inf < row.pop("score") < 0 < row.pop("perplexity") for row in scores
    )
    assert_same_rows(scores, by_hand.unigram_scores(rows))


def test_exchange_converges_to_local_optimum():
    bigrams = (
        np.random.default_rng(0)
        .poisson(np.random.default_rng(1).exponential(3, (25, 25)))
        .astype(float)
    )

    def log_likelihood(classes):
        class_bigrams = count_class_bigrams(bigrams, classes, 6)
        counts = (class_bigrams, class_bigrams.sum(1), class_bigrams.sum(0))
        joint_term, row_term, column_term = (
            (n * np.log(np.maximum(n, 1))).sum() for n in counts
        )
        return joint_term - row_term - column_term

    classes = exchange(bigrams, 6, 2)
    assert classes[:2].tolist() == [0, 1] and 0 not in classes[1:]
    for word in range(2, 25):
        for target in range(1, 6):
            assert (
                log_likelihood(np.where(np.arange(25) == word, target, classes))
                <= log_likelihood(classes) + 1e-3
            )


@pytest.mark.parametrize("order", [2, 3])
def test_fit_recovers_grammar_with_normalized_probabilities(spark, order):
    rng = random.Random(3)
    word_groups = [[f"{prefix}{'x' * rank}" for rank in range(12)] for prefix in "abc"]
    weights = [1 / (rank + 1) for rank in range(12)]
    texts = [
        " ".join(
            rng.choices(group, weights)[0] for group in word_groups * rng.randint(1, 4)
        )
        for _ in range(700)
    ]
    texts += ["a b once.", "c b a"]
    corpus = class_lm.tokenize_corpus(
        make_documents_df(spark, list(enumerate(texts))), in_fold(7, 2)
    )
    model = class_lm.fit(
        corpus,
        class_lm.ClassModelSettings(
            order, classes=8, core_words=27, min_count_to_move=5
        ),
    )
    vocabulary = {bytes(row.word).decode(): row for row in model.vocabulary.collect()}
    classes = [{vocabulary[word].word_class for word in group} for group in word_groups]
    assert sum(map(len, classes)) == len(set.union(*classes))

    np.testing.assert_allclose(model.transitions.sum(axis=-1), 1)
    emission_counts = Counter({class_lm.END: model.train_texts})
    for row in vocabulary.values():
        emission_counts[row.word_class] += row["count"]
    assert (
        np.array([emission_counts[class_id] for class_id in range(8)])
        + model.unknown_counts
    ).tolist() == model.class_counts.tolist()

    held_out = to_rows(class_lm.score(corpus, model).filter("held_out"))
    assert sum(row["score"] - row["base_score"] for row in held_out) > 0.35 * sum(
        row["n_tokens"] for row in held_out
    )

    (scored,) = class_lm.score(
        class_lm.tokenize_corpus(make_documents_df(spark, [(0, "A bx never,")])), model
    ).collect()
    token_classes = [
        vocabulary["a"].word_class,
        vocabulary["bx"].word_class,
        class_lm.PUNCTUATED,
    ]
    counts = [
        vocabulary["a"]["count"],
        vocabulary["bx"]["count"],
        model.unknown_counts[class_lm.PUNCTUATED],
    ]
    padded = [class_lm.END] * (order - 1) + token_classes + [class_lm.END]
    transition_probs = [
        model.transitions[tuple(padded[start : start + order])] for start in range(4)
    ]
    assert scored.score == pytest.approx(
        np.log10(
            [*transition_probs, *(counts / model.class_counts[token_classes])]
        ).sum()
    )

    if order == 2:
        train_docs = (
            text.split()
            for doc_id, text in enumerate(texts)
            if not by_hand.in_fold(doc_id, 7, 2)
        )
        sequences = (
            [0, *(vocabulary[word].word_class for word in words), 0]
            for words in train_docs
        )
        bigrams = Counter(pair for sequence in sequences for pair in pairwise(sequence))
        first, second = max(bigrams, key=bigrams.get)
        assert model.transitions[first, second] == pytest.approx(
            bigrams[first, second] / emission_counts[first], abs=0.01
        )


def brute_force_gains(bigrams, classes, num_classes):
    def log_likelihood(classes):
        class_bigrams = count_class_bigrams(bigrams, classes, num_classes)
        counts = (class_bigrams, class_bigrams.sum(1), class_bigrams.sum(0))
        joint_term, row_term, column_term = (
            (n * np.log(np.maximum(n, 1))).sum() for n in counts
        )
        return joint_term - row_term - column_term

    words = np.arange(len(bigrams))
    move_scores = [
        [
            log_likelihood(np.where(words == word, target, classes))
            for target in range(num_classes)
        ]
        for word in words
    ]
    return np.array(move_scores) - log_likelihood(classes)


def test_move_gains_match_brute_force():
    rng = np.random.default_rng(0)
    bigrams = rng.poisson(rng.exponential(1, (25, 25))).astype(float)
    classes = rng.integers(0, 6, 25)
    off_diagonal = bigrams - np.diag(bigrams.diagonal())
    membership = np.eye(7)[classes]
    class_bigrams = count_class_bigrams(bigrams, classes, 7)
    gains = compute_move_gains(
        class_bigrams,
        classes,
        off_diagonal @ membership,
        off_diagonal.T @ membership,
        bigrams.diagonal(),
    )
    np.testing.assert_allclose(gains, brute_force_gains(bigrams, classes, 7), atol=1e-8)


def test_non_core_words_are_reassigned_until_convergence(spark):
    rng = random.Random(1)
    word_groups = [
        [f"{prefix}{'x' * rank}" for rank in range(15)] for prefix in "abcde"
    ]
    texts = [
        [rng.choice(group) for group in word_groups * rng.randint(1, 3)]
        for _ in range(500)
    ]
    corpus = class_lm.tokenize_corpus(
        make_documents_df(spark, list(enumerate(map(" ".join, texts))))
    )
    vocabulary = class_lm.fit(
        corpus, class_lm.ClassModelSettings(classes=9, core_words=2)
    ).vocabulary.collect()

    word_ids = {
        bytes(row.word).decode(): word_id for word_id, row in enumerate(vocabulary, 1)
    }
    bigrams = np.zeros((len(word_ids) + 1,) * 2)
    for words in texts:
        for pair in pairwise([0, *map(word_ids.get, words), 0]):
            bigrams[pair] += 1
    gains = brute_force_gains(
        bigrams, np.array([class_lm.END, *(row.word_class for row in vocabulary)]), 9
    )
    assert gains[1:, 1:].max(axis=1).sum() <= CONVERGENCE_TOLERANCE * bigrams.sum()


def test_word_graph_recount_scans_one_direction_and_moves_match_brute_force(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    blocks = rng.integers(0, 30, (3, 400))
    classes = rng.integers(0, 6, 30).astype(np.uint8)
    blocks[0, :300], bigrams = 7, np.zeros((30, 30))
    np.add.at(bigrams, (np.roll(blocks, 1, axis=1), blocks), 1)
    edge_rows = [
        [column[0].as_py() for column in batch]
        for block in blocks
        for batch in build_edge_batches([block], 4)
    ]
    graph = WordGraph.store(
        create_local_dataframe(spark, edge_rows, EDGE_BATCH_SCHEMA), 4
    )
    scanned_sides = []
    original_scan = WordGraph._scan

    def scan_spy(graph, sides, *args):
        scanned_sides.append(sides)
        return original_scan(graph, sides, *args)

    monkeypatch.setattr(WordGraph, "_scan", scan_spy)
    class_bigrams = graph._class_pairs(classes, 6)
    np.testing.assert_array_equal(
        class_bigrams, count_class_bigrams(bigrams, classes, 6)
    )
    assert scanned_sides == [["after"]]

    words, targets, gains, token_counts = graph._best_moves(classes, class_bigrams, 2)
    expected_gains = brute_force_gains(bigrams, classes, 6)[:, 1:]
    assert words.tolist() == [
        word for word in range(2, 30) if expected_gains[word].max() > 1e-3
    ]
    np.testing.assert_array_equal(
        [targets, token_counts],
        [1 + expected_gains[words].argmax(axis=1), bigrams[words].sum(axis=1)],
    )
    np.testing.assert_allclose(gains, expected_gains[words].max(axis=1), atol=1e-8)


@pytest.mark.parametrize("order", [2, 3])
def test_fit_and_score_share_one_vocabulary_join(spark, monkeypatch, order):
    rng = random.Random(4)
    words = [f"w{i}{suffix}" for i in range(40) for suffix in ("", "x", ".", ",")]
    texts = [
        " ".join(rng.choices(words, range(len(words)), k=30)) + f" only{doc_id}"
        for doc_id in range(70)
    ]
    empty_docs = make_documents_df(spark, [(70, ""), (71, None)]).coalesce(1)
    docs = (
        make_documents_df(spark, list(enumerate(texts))).coalesce(2).union(empty_docs)
    )
    corpus, corpus_copy = (
        class_lm.tokenize_corpus(docs, in_fold(7, 2)) for _ in range(2)
    )
    join_calls, original_words = [], WordBlocks.words

    def words_spy(blocks):
        join_calls.append(blocks is corpus)
        return original_words(blocks)

    monkeypatch.setattr(WordBlocks, "words", words_spy)
    model = class_lm.fit(corpus, class_lm.ClassModelSettings(order, classes=20))
    scores = to_rows(class_lm.score(corpus, model))
    assert join_calls == [True] and len(scores) == 72
    assert any(row["n_known"] < row["n_tokens"] for row in scores)

    assert_same_rows(to_rows(class_lm.score(corpus_copy, model)), scores)
    assert join_calls == [True, False]
