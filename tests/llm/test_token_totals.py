import random
from collections import Counter

import pytest

from kerbline.llm.corpus import tokenizer_path
from kerbline.llm.token_totals import JOURNAL, commit_batch, count_tokens, token_totals
from kerbline.llm.tokenizing import JsonTokenizer
from kerbline.sources import store as store_module
from kerbline.sources.store import Store
from tests.llm import brute_force
from tests.llm.odd_texts import EDGE_CASE_TEXTS, documents, table
from tests.support import assert_same_rows, collect_sorted_rows


def counts(spark, rows):
    return table(
        spark,
        "doc_id bigint, source string, lang string, tokenizer string, n_tokens int, n_docs int",
        rows,
    )


def ids(spark, doc_ids):
    return table(spark, "doc_id bigint", zip(doc_ids))


def test_counts_full_text_with_each_tokenizer(spark, codec):
    tokenizers = {
        "bytes": codec,
        "words": JsonTokenizer(tokenizer_path("word_bpe_49k.json")),
    }
    result = count_tokens(documents(spark, enumerate(EDGE_CASE_TEXTS)), tokenizers)
    encode = brute_force.rank_encoding().encode_ordinary
    expected = [
        (doc_id, "bytes", len(encode(text or "")))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    expected += [
        (doc_id, "words", len(brute_force.json_ids(text)))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert collect_sorted_rows(result, "doc_id", "tokenizer", "n_tokens") == sorted(
        expected
    )


def test_incremental_totals_match_full_recompute_after_each_batch(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "SMALL_TABLE_BYTES", 0)
    rng, expected_state = random.Random(0), {}
    for batch_id in range(4):
        deleted_ids = rng.sample(range(40), 8)
        upserts = {
            (rng.randrange(30), rng.choice(["v1", "v2", None])): (
                rng.choice(["web", None]),
                rng.choice("ab"),
                n,
            )
            for n in range(40)
        }
        rows = [
            (doc_id, source, lang, version, n)
            for (doc_id, version), (source, lang, n) in upserts.items()
        ]
        assert commit_batch(
            store, str(batch_id), counts(spark, rows), ids(spark, deleted_ids)
        )

        expected_state = {
            key: value
            for key, value in expected_state.items()
            if key[0] not in deleted_ids
        } | upserts
        doc_counts, token_counts = Counter(), Counter()
        for (_, version), (source, lang, n_tokens) in expected_state.items():
            doc_counts[source, lang, version] += 1
            token_counts[source, lang, version] += n_tokens
        assert_same_rows(
            collect_sorted_rows(token_totals(store)),
            [(*key, doc_counts[key], token_counts[key]) for key in doc_counts],
        )


def test_batch_is_applied_exactly_once_after_failure_or_replay(
    spark, store, monkeypatch
):
    def raise_connection_error(path, text):
        raise ConnectionError

    first_batch = counts(spark, [(1, "web", "en", "v1", 10)])
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(store.files, "create_text", raise_connection_error)
        commit_batch(store, "first", first_batch)
    assert token_totals(store).isEmpty()

    assert commit_batch(store, "first", first_batch)
    assert commit_batch(store, "revision", counts(spark, [(1, "web", "en", "v1", 7)]))
    assert not commit_batch(Store(spark, store.root), "first", first_batch)
    assert collect_sorted_rows(token_totals(store)) == [("web", "en", "v1", 1, 7)]
    assert collect_sorted_rows(store.read(JOURNAL), "n_docs", "n_tokens") == [
        (0, -3),
        (1, 10),
    ]


def test_handles_empty_batches_duplicates_and_nulls(spark, store):
    assert commit_batch(store, "nothing") and token_totals(store).isEmpty()
    rows = [
        (1, "a", "en", "v", 5),
        (1, "a", "en", "v", 9),
        (1, "a", "en", "v", 9),
        (2, "a", "en", "v", None),
    ]
    commit_batch(store, "odd", counts(spark, rows + [(None, "b", None, "v", 4)] * 2))
    assert collect_sorted_rows(token_totals(store)) == [
        ("a", "en", "v", 2, 9),
        ("b", None, "v", 2, 8),
    ]
    commit_batch(store, "takedown", deleted=ids(spark, [1, 1, 2, None]))
    assert collect_sorted_rows(token_totals(store)) == [("b", None, "v", 2, 8)]
