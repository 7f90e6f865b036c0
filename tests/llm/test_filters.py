"""Tests for toxicity filtering and benchmark decontamination. All insults and their obfuscations are synthetic."""

import random
from collections import Counter

from riskloom.llm import decontamination, queries, toxicity
from riskloom.llm.toxicity import TextNormaliser, Lexicon
from riskloom.operators.frames import create_local_dataframe
from tests.llm import by_hand
from tests.llm.by_hand import make_documents_df
from tests.support import assert_same_rows, get_data_dir, to_rows, read_rows

VOCABULARY = [f"w{number}" for number in range(2_000)]
FREQUENCIES = [1 / (rank + 3) for rank in range(2_000)]


def sample_words(rng, count):
    return rng.choices(VOCABULARY, FREQUENCIES, k=count)


def test_normaliser_reverses_obfuscation_and_strips_punctuation():
    assert (
        TextNormaliser()("1D10T! іdіоt, ｉｄ\u200bｉｏｔ id!ot | @you $h@dy")
        == " idiot idiot idiot idiot you shady "
    )
    assert TextNormaliser()("") == TextNormaliser()("!? |") == " "


def test_toxicity_score_accounts_for_words_stems_exceptions_and_length(spark):
    lexicon = Lexicon.of(
        {"dolt": 5, "nitwit*": 5, "waste of space": 5},
        ["nitwit beetle", "the dolt river"],
    )
    toxic = [
        "you D0LT",
        "such n1twittery",
        "a waste   of\nspace",
        "nitwit beetle, you dolt",
    ]
    clean = [None, "", "doltish", "a nitwit beetle", "by the Dolt River"]
    docs = make_documents_df(
        spark, list(enumerate([*toxic, *clean, "dolt " + "word " * 200_000]))
    )
    scores = [
        row.score for row in sorted(toxicity.score_toxicity(docs, lexicon).collect())
    ]
    assert (
        min(scores[:4]) > 0.7 > scores[-1] > scores[4] > 0
        and len(set(scores[4:-1])) == 1
    )
    filtered_df = toxicity.drop_toxic(docs, lexicon)
    assert filtered_df.columns == docs.columns and sorted(
        row.doc_id for row in filtered_df.collect()
    ) == list(range(4, 10))


def test_learn_lexicon_finds_toxic_terms_and_exception_phrases(spark):
    rng = random.Random(0)
    phrases = ["dolt", "nitwit", "dolt", *[""] * 12] * 20 + ["dolt river"] * 4
    texts = [
        " ".join([*sample_words(rng, 15), phrase, *sample_words(rng, 15)])
        for phrase in phrases
    ]
    label_rows = [
        (doc_id, int(phrase in ("dolt", "nitwit")))
        for doc_id, phrase in enumerate(phrases)
    ]
    docs = make_documents_df(spark, list(enumerate(texts)))
    labels = create_local_dataframe(spark, label_rows, "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(docs, labels)
    assert {
        " dolt ",
        " nitwit ",
    } <= lexicon.weights.keys() and " dolt river " in lexicon.exceptions
    assert [
        (doc_id, score >= 0.7)
        for doc_id, score in sorted(toxicity.score_toxicity(docs, lexicon).collect())
    ] == label_rows


def test_held_out_predictions_have_high_recall_and_low_false_positive_rate(spark):
    data_dir = get_data_dir("sf0.1")
    scores = {
        row["doc_id"]: row for row in to_rows(queries.toxicity_scores(spark, data_dir))
    }
    assert all(
        row["held_out"] == by_hand.in_fold(doc_id, 3, 1)
        for doc_id, row in scores.items()
    )
    labelled_scores = (
        (label["toxic"], scores[label["doc_id"]])
        for label in read_rows(data_dir, "labels")
    )
    confusion = Counter(
        (toxic, row["predicted"]) for toxic, row in labelled_scores if row["held_out"]
    )
    assert (
        confusion[1, 1] > 0.9 * (confusion[1, 1] + confusion[1, 0])
        and confusion[0, 1] < 0.005 * confusion[0, 0]
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rows = [
        (
            doc_id,
            f"{'dolt' if by_hand.in_fold(doc_id, 3, 1) else 'dear'} reader {'x' * doc_id}",
        )
        for doc_id in range(60)
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    labels = create_local_dataframe(
        spark,
        [(doc_id, int("dolt" in text)) for doc_id, text in rows],
        "doc_id long, toxic int",
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert not queries.trained_lexicon(spark, str(tmp_path)).weights


def test_bit_parallel_edit_distance_matches_dynamic_programming():
    rng = random.Random(1)
    for _ in range(300):
        item = rng.choices("abc", k=rng.randint(1, 80))
        words = rng.choices("abcd", k=rng.randrange(120))
        assert decontamination.find_closest_passage(item, words)[
            0
        ] == by_hand.min_edit_distance(item, words)


def test_bigram_prefilter_has_no_false_negatives_within_edit_rate():
    rng = random.Random(3)
    items = [
        rng.choices(VOCABULARY[: rng.choice([1, 2, 5, 500])], k=rng.randint(5, 60))
        for _ in range(40)
    ]
    for item in items:
        index = decontamination._BenchmarkIndex(
            [(0, " ".join(item))], decontamination.MatchCriteria(target_recall=0.5)
        )
        words = list(item)
        for position in sorted(
            rng.sample(range(len(item)), len(item) // 5), reverse=True
        ):
            words[position : position + 1] = rng.choice(
                [[], ["other"], ["other", words[position]]]
            )
        symbols, *_ = index.read(" ".join([*item[:3], *words]))
        bigram_hashes = decontamination._hash_bigrams(symbols, index.pair_bits)
        (hit_positions,) = index.known_pairs[bigram_hashes].nonzero()
        assert 3 + decontamination.NEIGHBOURS in index.tables[0].possible_starts(
            len(symbols), bigram_hashes[hit_positions], hit_positions
        )


def test_fuzzy_matching_reaches_target_recall_with_exact_edit_distances(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 6_000)
    rng = random.Random(2)
    items = [
        sample_words(rng, rng.choice([5, 8, 15, 24, 40, 59, 150])) for _ in range(50)
    ]

    def apply_random_edits(item, rate):
        words = list(item)
        for position in sorted(
            rng.sample(range(len(item)), int(rate * len(item))), reverse=True
        ):
            words[position : position + 1] = rng.choice(
                [[], sample_words(rng, 1), [*sample_words(rng, 1), words[position]]]
            )
        return words

    cases = [
        (item_id, rate)
        for item_id in range(50)
        for rate in (0, 0.1, 0.2, 0.2, 0.2, 0.2, 0.5)
    ]
    texts = [
        [
            *sample_words(rng, rng.randrange(40)),
            *apply_random_edits(items[item_id], rate),
            *sample_words(rng, item_id),
        ]
        for item_id, rate in cases
    ]
    docs = make_documents_df(
        spark,
        [(doc_id, ", ".join(words).upper()) for doc_id, words in enumerate(texts)],
    )
    benchmark = create_local_dataframe(
        spark, enumerate(map(" ".join, items)), "item_id long, text string"
    )
    hits_by_rate = Counter()
    for doc_id, matches in decontamination.find_contamination(
        docs, benchmark
    ).collect():
        for match in matches:
            item = items[match.item_id]
            assert (
                match.edit_distance
                == by_hand.min_edit_distance(item, texts[doc_id])
                <= 0.2 * len(item)
            )
            hits_by_rate[cases[doc_id][1]] += match.item_id == cases[doc_id][0]
    assert (
        hits_by_rate[0] == 50
        and hits_by_rate[0.1] >= 49
        and hits_by_rate[0.2] >= 0.93 * 200
    )


def test_finds_contamination_across_multiple_benchmark_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 250)
    rng = random.Random(4)
    items = [" ".join(sample_words(rng, 12)) for _ in range(9)]
    benchmark = create_local_dataframe(
        spark, [*enumerate(items), *[(0, items[0])] * 500], "item_id long, text string"
    )
    contaminated = [
        (1, " ".join(items)),
        (2, items[3]),
        (2, items[3]),
        *((None, item) for item in items),
    ]
    clean = [(2, "shares an id with a leak"), (None, "has no id"), (3, None), (3, None)]
    docs = make_documents_df(spark, contaminated + clean)

    matches_df = decontamination.find_contamination(docs, benchmark).selectExpr(
        "doc_id", "matches.item_id AS items"
    )
    expected = [
        (
            doc_id,
            [item_id for item_id, item in enumerate(items) if item in (text or "")],
        )
        for doc_id, text in contaminated + clean
    ]
    assert sorted(map(tuple, matches_df.collect()), key=str) == sorted(
        expected, key=str
    )
    filtered_df = decontamination.drop_contaminated(docs, benchmark)
    assert filtered_df.columns == docs.columns and Counter(
        row[:2] for row in filtered_df.collect()
    ) == Counter(clean)


def test_contamination_query_flags_only_documents_containing_benchmark_items(
    spark, corpus_dir, rows
):
    items = {
        row["text"].casefold()
        for row in read_rows(corpus_dir, "benchmark")
        if len(row["text"] or "") > 3
    }
    match_counts = [
        (doc_id, sum(item in (text or "").casefold() for item in items))
        for doc_id, text in rows
    ]
    expected = [
        {"doc_id": doc_id, "contaminated": count > 0, "n_items": count}
        for doc_id, count in match_counts
    ]
    assert any(count for _, count in match_counts)
    assert_same_rows(
        queries.benchmark_contamination(spark, corpus_dir).select(*expected[0]),
        expected,
    )
