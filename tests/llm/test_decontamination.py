import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm.decontamination import (
    measure_contamination,
    drop_contaminated,
    longest_matches,
    run_contamination,
)
from kerbline.llm.suffix_array import SuffixArray
from tests.llm import brute_force
from tests.llm.odd_texts import EDGE_CASE_TEXTS, documents, table
from tests.support import assert_same_rows, read_pandas, collect_sorted_rows

CODES_STRATEGY = st.lists(st.integers(0, 3), max_size=40)


def benchmark(spark, rows):
    return table(spark, "item_id bigint, text string", rows)


@given(CODES_STRATEGY)
@settings(deadline=None)
def test_suffixes_are_sorted_up_to_next_separator(word_codes):
    codes = [0, *word_codes, 0]
    order = SuffixArray(np.array(codes)).order.tolist()
    suffixes = [codes[pos : codes.index(0, pos)] for pos in order]
    assert sorted(order) == [pos for pos, code in enumerate(codes) if code]
    assert suffixes == sorted(suffixes)


@given(CODES_STRATEGY, st.lists(st.integers(1, 3), max_size=15), st.integers(1, 4))
@settings(deadline=None, max_examples=300)
def test_maximal_matches_agree_with_brute_force(word_codes, item_codes, window):
    codes = [0, *word_codes, 0]
    query = [-1, *item_codes, -1]
    starts = np.arange(1, len(item_codes) - window + 2)
    actual = SuffixArray(np.array(codes)).maximal_matches(
        np.array(query), starts, np.full(len(starts), window)
    )
    expected = [
        match
        for match in brute_force.maximal_matches(query, codes)
        if match[2] >= window
    ]
    assert sorted(zip(*actual)) == sorted(expected)


def test_sample_corpus_contamination_matches_brute_force(spark, corpus):
    docs = read_pandas(corpus, "documents")
    items = read_pandas(corpus, "benchmark")
    reference = brute_force.compute_contamination(
        zip(docs.doc_id, docs.text), zip(items.item_id, items.text), 10
    )
    expected = [
        (*counts, len(ids), brute_force.sha256(",".join(ids)), counts[2] > 0)
        for *counts, ids in reference
    ]
    assert collect_sorted_rows(
        run_contamination(spark, corpus).drop("longest_match", "longest_match_at")
    ) == sorted(expected)
    assert 0 < sum(row[-1] for row in expected) < len(expected)


@pytest.mark.parametrize(
    "shard_bytes, block_bytes",
    [(2**20, 2**20), (200, 150)],
    ids=["one block", "many blocks"],
)
def test_edge_cases_match_brute_force_across_shard_and_block_sizes(
    spark, shard_bytes, block_bytes
):
    rng = random.Random(0)
    docs = list(
        enumerate(
            EDGE_CASE_TEXTS
            + [" ".join(rng.choices("abc", k=rng.randrange(30))) for _ in range(60)]
        )
    )
    docs += [(None, "One, TWO words!"), docs[5], (5, "another text under the same id")]
    items = [
        (1, None),
        (2, " ! "),
        (None, "one"),
        (9, "two words"),
        (9, "two words"),
        (10, "TWO-words"),
        (11, "àéî"),
    ]
    items += [(12, "words in a long line many words")]
    items += [(n, " ".join(rng.choices("abc", k=7))) for n in range(20, 26)]

    result = measure_contamination(
        documents(spark, docs), benchmark(spark, items), 4, shard_bytes, block_bytes
    )
    expected = brute_force.compute_contamination(docs, items, 4)
    assert_same_rows(
        collect_sorted_rows(result, "doc_id", "n_words", "n_hit", "item_ids"), expected
    )


def test_matches_report_offsets_and_do_not_cross_document_boundaries(spark):
    docs_df = documents(
        spark, [(1, "x b c d y a b c d e z"), (2, "x a b"), (3, "c d y")]
    )
    result = measure_contamination(
        docs_df, benchmark(spark, [(7, "a b c d e f")]), window=3
    )
    assert collect_sorted_rows(result, "doc_id", "spans", "matches") == [
        (1, [(1, 4), (5, 10)], [("7", 0, 5, 5)]),
        (2, [], []),
        (3, [], []),
    ]


def test_scales_to_highly_repetitive_document_and_item(spark):
    result = measure_contamination(
        documents(spark, [(1, "a " * 200_000)]), benchmark(spark, [(1, "a " * 50_000)])
    ).first()
    assert (result.n_hit, result.matches[0].length) == (200_000, 50_000)


def test_finds_longest_match_per_item_across_shards(spark):
    rng = random.Random(1)
    docs = [
        (n, " ".join(rng.choices("abc", k=40))) for n in rng.sample(range(50), 30)
    ] + [(99, None)]
    items = [(n, " ".join(rng.choices("abcd", k=15))) for n in range(8)] + [
        (8, docs[3][1][10:60]),
        (9, "zzz"),
    ]
    expected = []
    for item_id, item_text in items[:-1]:
        matches = [
            (-length, item_start, doc_id, doc_start)
            for doc_id, text in docs
            for item_start, doc_start, length in brute_force.maximal_matches(
                item_text.split(), (text or "").split()
            )
        ]
        neg_length, *location = min(matches)
        expected.append((str(item_id), -neg_length, *location))
    result = longest_matches(
        documents(spark, docs), benchmark(spark, items), shard_bytes=400
    )
    assert (
        collect_sorted_rows(
            result, "item_id", "length", "item_start", "doc_id", "doc_start"
        )
        == expected
    )


def test_drops_only_contaminated_rows(spark):
    docs_df = documents(
        spark,
        [
            (1, "a leak"),
            (1, "clean"),
            (None, "leak"),
            (None, "clean"),
            (2, None),
            (2, None),
        ],
    )
    clean_df = drop_contaminated(docs_df, benchmark(spark, [(1, "leak")]))
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        (None, "clean"),
        (1, "clean"),
        (2, None),
        (2, None),
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    assert measure_contamination(
        documents(spark, []), benchmark(spark, [(1, "a")])
    ).isEmpty()
    assert collect_sorted_rows(
        measure_contamination(documents(spark, [(1, "a")]), benchmark(spark, []))
    ) == [(1, 1, 0, [], [], [])]
