import random

import pytest

from kerbline.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    near_duplicate_groups,
    run_simhash_groups,
)
from tests.llm import brute_force
from tests.llm.odd_texts import EDGE_CASE_TEXTS, documents, table
from tests.support import read_pandas, collect_sorted_rows


def expected_groups(docs: list[tuple]) -> list[tuple]:
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in docs}
    groups = brute_force.connected_components(
        fingerprints, brute_force.find_near_duplicate_pairs(fingerprints, 2)
    )
    return sorted((doc_id, fingerprints[doc_id], groups[doc_id]) for doc_id, _ in docs)


def test_sample_corpus_groups_match_brute_force(spark, data_root):
    corpus = str(data_root / "sf0.001")
    docs = read_pandas(corpus, "documents")
    groups = expected_groups(list(zip(docs.doc_id, docs.text)))
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in groups
    ]
    assert collect_sorted_rows(run_simhash_groups(spark, corpus)) == expected
    assert any(doc_id != group_id for doc_id, _, group_id in expected)


def test_groups_edge_case_documents_and_transitive_near_duplicates(spark):
    rng = random.Random(0)
    words = [str(rng.random()) for _ in range(1500)]
    overlapping_texts = [" ".join(words[start : start + 1400]) for start in range(40)]
    docs = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "an even four words", *overlapping_texts], start=-3
        ),
        (1, "one"),
    ]
    result = collect_sorted_rows(near_duplicate_groups(documents(spark, docs)))
    assert [
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in result
    ] == expected_groups(docs)
    assert len({fingerprint for _, fingerprint, _ in result[-40:]}) > len(
        {group_id for _, _, group_id in result[-40:]}
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_edges_yield_same_connected_components_as_brute_force(spark, distance):
    rng = random.Random(distance)
    bit_masks = [1 << bit for bit in range(0, 60, 4)] + [-(2**63)]
    fingerprints = {sum(rng.sample(bit_masks, rng.randrange(9))) for _ in range(120)}
    expected_pairs = brute_force.find_near_duplicate_pairs(
        {fingerprint: fingerprint for fingerprint in sorted(fingerprints)}, distance
    )
    edges = collect_sorted_rows(
        find_fingerprint_edges(
            table(spark, "fingerprint bigint", zip(fingerprints)), distance
        )
    )
    assert set(edges) <= set(expected_pairs) and len(set(edges)) == len(edges)
    assert brute_force.connected_components(
        fingerprints, edges
    ) == brute_force.connected_components(fingerprints, expected_pairs)


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [(n, "the same text again") for n in range(2000, 9, -1)] + [
        (None, "The same\ntext again")
    ]
    rows += [(1, None), (2, ""), (3, "sent twice"), (3, "sent twice"), (4, "alone")]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, None),
        (3, "sent twice"),
        (4, "alone"),
        (10, "the same text again"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
