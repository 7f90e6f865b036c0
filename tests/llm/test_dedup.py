"""Test exact and near deduplication against brute-force references. All texts and fingerprints are synthetic."""

import random

import pytest
from pyspark.sql.functions import length

from riskloom.llm import components, corpus, exact_dedup, queries, simhash
from riskloom.llm.queries_sql import EXACT_DUPLICATE_GROUPS
from riskloom.operators.frames import create_local_dataframe
from tests.llm import by_hand
from tests.llm.by_hand import EDGE_CASE_ROWS, make_documents_df
from tests.support import assert_matches_sql, assert_same_rows


def group_by_label(labels):
    groups = {}
    for node, component in labels.collect():
        groups.setdefault(component, set()).add(node)
    return set(map(frozenset, groups.values()))


def test_exact_duplicate_groups_match_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.exact_duplicate_groups(spark, corpus_dir),
        EXACT_DUPLICATE_GROUPS,
        corpus_dir,
    )


def test_dedup_preserves_schema_and_keeps_one_row_per_group(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS + [(12, "repeated and alone")] * 2)
    common_rows = {
        row for row in EDGE_CASE_ROWS if row[0] not in (1, 2, 3, 10, 2**63 - 1)
    } | {(12, "repeated and alone")}
    for deduplicate, representatives in (
        (
            exact_dedup.drop_exact_duplicates,
            [EDGE_CASE_ROWS[1], EDGE_CASE_ROWS[2], EDGE_CASE_ROWS[-1]],
        ),
        (simhash.drop_near_duplicates, [(1, None), (10, "the same row twice over")]),
    ):
        deduped_df = deduplicate(docs)
        assert deduped_df.dtypes == docs.dtypes
        assert sorted((row[:2] for row in deduped_df.collect()), key=str) == sorted(
            [*common_rows, *representatives], key=str
        )


def test_exact_dedup_preserves_row_values_and_nulls_on_hash_collision(spark):
    text_expr = (
        "CASE WHEN id = 59 THEN NULL WHEN id >= 40 THEN '' ELSE 'text ' || id % 2 END"
    )
    docs = spark.range(0, 60, 1, 7).selectExpr(
        "map('seen', id) AS meta", f"{text_expr} AS text", "id AS doc_id"
    )
    deduped_df = exact_dedup.drop_exact_duplicates(
        docs, salts=3, digest=lambda text: length(text) * 0
    )
    assert deduped_df.dtypes == docs.dtypes
    expected = [
        ({"seen": 38}, "text 0", 38),
        ({"seen": 39}, "text 1", 39),
        ({"seen": 59}, None, 59),
    ]
    assert sorted(deduped_df.collect(), key=lambda row: row.doc_id) == expected


def test_near_duplicate_groups_match_brute_force(spark, corpus_dir, rows):
    fingerprints = [(doc_id, by_hand.simhash(text)) for doc_id, text in rows]
    expected = []
    for group in by_hand.near_duplicate_groups([bits for _, bits in fingerprints], 4):
        members = [(doc_id, bits) for doc_id, bits in fingerprints if bits in group]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [
            {
                "doc_id": doc_id,
                "fingerprint": f"{bits:016x}",
                "component_id": min_doc_id,
                "component_size": len(members),
            }
            for doc_id, bits in members
        ]
    assert_same_rows(
        queries.near_duplicate_groups(spark, corpus_dir).drop("kept"), expected
    )


@pytest.mark.parametrize("distance", [1, 4, 7])
def test_fingerprint_edges_preserve_connectivity_in_chains_and_multi_tile_buckets(
    spark, monkeypatch, distance
):
    monkeypatch.setattr(simhash, "TILE_SIZE", 8)
    rng = random.Random(distance)

    def flip_random_bits(bits, count):
        return bits ^ sum(1 << position for position in rng.sample(range(64), count))

    fingerprints = [
        flip_random_bits(2**64 - 1, rng.randint(1, distance + 1)) for _ in range(150)
    ] + [0]
    for _ in range(300):
        fingerprints.append(
            flip_random_bits(
                fingerprints[-1], rng.choice([distance, distance, distance + 1])
            )
        )
    fingerprints_df = create_local_dataframe(
        spark, [(bits - (bits >> 63 << 64),) for bits in fingerprints], "bits long"
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in simhash.find_fingerprint_edges(fingerprints_df, distance).collect()
    ]
    assert by_hand.connected_components(
        fingerprints, edges
    ) == by_hand.near_duplicate_groups(fingerprints, distance)


def test_connected_components_on_chain_star_and_random_graphs_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 100)
    rng = random.Random(0)
    chain = rng.sample(range(-(10**6), 0), 300)
    edges = [*zip(chain, chain[1:]), *((0, leaf) for leaf in range(1, 300))]
    edges += [
        (rng.randrange(1_000, 1_400), rng.randrange(1_000, 1_400)) for _ in range(200)
    ]
    labels = components.connected_components(
        create_local_dataframe(spark, edges, "a long, b long")
    )
    assert group_by_label(labels) == by_hand.connected_components(
        {node for edge in edges for node in edge}, edges
    )
