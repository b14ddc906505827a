import random
import string
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kerbline.llm import language_id
from kerbline.llm.batches import sliced_udf
from kerbline.llm.corpus import read_texts
from kerbline.llm.language_id import (
    drop_unidentified_language,
    fit_language_model,
    held_out,
    run_language_id,
    with_language,
)
from kerbline.llm.terms import count_char_ngrams
from tests.llm.odd_texts import EDGE_CASE_TEXTS, documents
from tests.support import read_pandas, collect_sorted_rows


def make_random_text(alphabet: str, num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=5)) for _ in range(num_words))


@pytest.fixture(scope="module")
def model(spark, corpus):
    return fit_language_model(read_texts(spark, corpus))


def test_ngrams_ignore_case_punctuation_and_adjacent_texts():
    ngrams, letter_counts = count_char_ngrams(
        pa.array(["ab", "…AB, 12", None, "ba"]), 16
    )
    ab_terms, noisy_terms, null_terms, ba_terms = (
        set(terms) for terms in np.split(ngrams.terms, ngrams.offsets[1:-1])
    )
    assert letter_counts.tolist() == [2, 2, 0, 2]
    assert (
        ab_terms == noisy_terms
        and len(ab_terms) == 7
        and not null_terms
        and len(ab_terms & ba_terms) == 2
    )


def count_ngrams_naive(text: str) -> list[tuple[int, int]]:
    def mix_hash(value: int) -> int:
        value %= 2**32
        return (value ^ value >> 15) * 0x9E3779B1 % 2**32

    hashes = []
    for word in "".join(
        char.lower()[0] if char.isalpha() else " " for char in text
    ).split():
        code_points = [0, *map(ord, word), 0]
        for prev_code, code, next_code in zip(
            code_points, code_points[1:], code_points[2:]
        ):
            bigram_hash = mix_hash(mix_hash(code) + prev_code)
            hashes += [mix_hash(code), bigram_hash, mix_hash(bigram_hash + next_code)]
        hashes.append(mix_hash(~mix_hash(ord(word[-1]))))
    return sorted(Counter(value >> 16 for value in hashes).items())


@pytest.mark.parametrize(
    "texts", [EDGE_CASE_TEXTS, ["a", None, "b", "", "cd"], [None, "12"], []]
)
def test_ngram_counts_match_naive_implementation(texts):
    ngrams, letter_counts = count_char_ngrams(pa.array(texts, pa.string()), 16)
    row_slices = map(slice, ngrams.offsets[:-1], ngrams.offsets[1:])
    actual = [
        list(zip(ngrams.terms[row_slice], ngrams.counts[row_slice]))
        for row_slice in row_slices
    ]
    assert actual == [count_ngrams_naive(text or "") for text in texts]
    assert letter_counts.tolist() == [
        sum(map(str.isalpha, text or "")) for text in texts
    ]


def test_ngram_counting_peak_memory_is_under_50_bytes_per_character():
    texts = pa.array([make_random_text("abcd", 500, n) for n in range(40)])
    tracemalloc.start()
    try:
        count_char_ngrams(texts, 16)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 50 * texts.nbytes


def test_chunking_long_text_preserves_ngram_counts():
    text = make_random_text("abcdé", 70_000, 0)
    chunked, chunked_letters = count_char_ngrams(pa.array([text]), 16)
    unchunked, unchunked_letters = count_char_ngrams(pa.array([text, ""]), 16)
    assert (
        np.array_equal(chunked[1:], unchunked[1:])
        and chunked_letters[0] == unchunked_letters[0] == 350_000
    )


def test_classifies_held_out_documents_without_label_leakage(spark, corpus, tmp_path):
    docs_pdf = read_pandas(corpus, "documents").sort_values("doc_id", ignore_index=True)
    is_held_out = docs_pdf.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2
    )
    docs_pdf.assign(lang=docs_pdf.lang.mask(is_held_out, "secret")).to_parquet(
        tmp_path / "documents.parquet"
    )
    result = (
        run_language_id(spark, str(tmp_path))
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )

    assert result.held_out.equals(is_held_out) and result.score.between(0, 1).all()
    assert set(result.lang_pred) == set(docs_pdf.lang)
    assert (result.lang_pred == docs_pdf.lang)[is_held_out].mean() >= 0.98
    assert result.rejected.mean() <= 0.005


def test_run_language_id_scores_each_document_once(spark, tmp_path, monkeypatch):
    scored_count = spark.sparkContext.accumulator(0)

    def counting_udf(kernel, return_type, slice_size):
        def count_and_apply(texts):
            scored_count.add(len(texts))
            return kernel(texts)

        return sliced_udf(
            count_and_apply if "score" in return_type else kernel,
            return_type,
            slice_size,
        )

    monkeypatch.setattr(language_id, "sliced_udf", counting_udf)
    docs_df = documents(
        spark, [(n, make_random_text("abcd", 20, n), "a") for n in range(100)]
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert len(run_language_id(spark, str(tmp_path)).collect()) == 100
    assert scored_count.value == 100


def make_mixed_corpus() -> list[tuple]:
    """Build a two-language corpus, plus texts with increasing foreign-script noise, edge cases and duplicates."""
    alphabets = {"a": "abcd", "und": "wxyz"}
    texts = [
        (make_random_text(alphabet, 10 + n, n), lang)
        for lang, alphabet in alphabets.items()
        for n in range(150)
    ]
    noisy_texts = [
        f"{make_random_text(alphabet, 40 - n, n)} {make_random_text('абв', n, n)}"
        for alphabet in alphabets.values()
        for n in range(41)
    ]
    texts += [(text, None) for text in noisy_texts] + [
        (text, lang) for text in EDGE_CASE_TEXTS for lang in ("a", None)
    ]
    rows = [(n, *text) for n, text in enumerate(texts)]
    return [*rows, *rows[::10], *((None, *text) for text in texts[::20])]


@pytest.mark.parametrize(
    "rows",
    [make_mixed_corpus(), [*enumerate(EDGE_CASE_TEXTS)], []],
    ids=["mixed", "unlabelled", "empty"],
)
def test_run_language_id_matches_fit_then_predict(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    docs_df = read_texts(spark, str(tmp_path))
    fitted_model = fit_language_model(docs_df.where(~held_out()))
    expected = collect_sorted_rows(
        with_language(docs_df, fitted_model).select(
            "doc_id", held_out(), "lang_pred", "score", "rejected"
        )
    )
    assert collect_sorted_rows(run_language_id(spark, str(tmp_path))) == expected
    assert any(rejected and score > 0.1 for *_, score, rejected in expected) == bool(
        fitted_model.languages
    )


def test_rejects_unknown_languages_and_texts_without_letters(spark, corpus, model):
    known_text = max(read_pandas(corpus, "documents").text, key=len)
    unknown_texts = [
        make_random_text("абвгдежзик", 200, 0),
        make_random_text(string.ascii_lowercase, 200, 0),
        None,
        "",
        "12 + 34 = 46 😀",
    ]
    docs_df = documents(
        spark, enumerate([known_text, known_text, known_text * 50, *unknown_texts])
    )
    identified_df = drop_unidentified_language(docs_df, model)
    assert identified_df.columns == docs_df.columns
    assert collect_sorted_rows(identified_df, "doc_id") == [(0,), (1,), (2,)]


def test_only_texts_without_letters_are_undetermined(spark, model):
    result = with_language(documents(spark, enumerate(EDGE_CASE_TEXTS)), model)
    for text, language, score in collect_sorted_rows(
        result, "text", "lang_pred", "score"
    ):
        has_letter = any(char.isalpha() for char in text or "")
        assert (
            (language in model.languages and 0 <= score <= 1)
            if has_letter
            else (language, score) == ("und", 0)
        )


def test_fits_centroid_per_script_and_learns_from_duplicate_documents(spark):
    rows = [
        (n, make_random_text("abcd" if n % 3 else "абвг", 100, n), "two scripts")
        for n in range(90)
    ]
    rows += [(None, make_random_text("wxyz", 100, 0), "copies")] * 3000 + [
        (1, "123", "no letters"),
        (2, "mnop", None),
    ]
    fitted_model = fit_language_model(documents(spark, rows), sample_size=200)
    unseen_texts = [
        make_random_text(alphabet, 100, 1000) for alphabet in ("abcd", "абвг", "wxyz")
    ]
    predictions = fitted_model.predict(pa.array(unseen_texts)).to_pylist()
    assert fitted_model.languages == ("copies", "two scripts")
    assert [prediction["lang_pred"] for prediction in predictions] == [
        "two scripts",
        "two scripts",
        "copies",
    ]
    assert not any(prediction["rejected"] for prediction in predictions)
    # The two scripts share no n-grams, so a single centroid could not score this high for both.
    assert all(prediction["score"] > 0.9 for prediction in predictions[:2])


def test_breaks_ties_by_most_frequent_language(spark):
    fitted_model = fit_language_model(
        documents(spark, [(1, "same", "a"), (2, "same", "b"), (3, "same", "b")])
    )
    assert fitted_model.predict(pa.array(["same"])).field("lang_pred").to_pylist() == [
        "b"
    ]


def test_model_fitted_on_empty_table_predicts_undetermined(spark):
    empty_model = fit_language_model(documents(spark, []))
    result = with_language(documents(spark, [(1, "word"), (2, None)]), empty_model)
    assert collect_sorted_rows(result, "lang_pred", "score", "rejected") == [
        ("und", 0, False),
        ("und", 0, True),
    ]
    assert with_language(documents(spark, []), empty_model).collect() == []
