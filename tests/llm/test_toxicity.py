"""The insults in this module and the groups they target are synthetic test data."""

import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from kerbline.llm.corpus import read_texts
from kerbline.llm.factorization import FactorizationMachine, SparseRows
from kerbline.llm.terms import hash_words_and_stems
from kerbline.llm.toxicity import (
    drop_toxic,
    fit_toxicity_model,
    run_toxicity,
    read_training_labels,
    with_toxicity,
)
from tests.llm.odd_texts import EDGE_CASE_TEXTS, documents, table
from tests.support import read_pandas, collect_sorted_rows


def labels(spark, rows):
    return table(spark, "doc_id bigint, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark, corpus):
    return fit_toxicity_model(
        read_texts(spark, corpus), read_training_labels(spark, corpus)
    )


def test_term_hash_is_independent_of_position():
    hashed = hash_words_and_stems(
        pa.array(["Clowns", None, "so, CLOWNS; clowning!"]), 5
    )
    first_terms, _, last_terms = (
        hashed.terms[hashed.texts() == text_index].tolist() for text_index in range(3)
    )
    assert [last_terms.count(term) for term in first_terms] == [1, 2] and len(
        set(last_terms)
    ) == 4


def test_factorization_machine_matches_pairwise_sum_and_numerical_gradient():
    parameters = np.random.default_rng(0).normal(0, 0.5, 13)
    dense = np.array([[1, 0, 2, 0.5], [0, 0, 0, 0], [0, 1, 0, 3]])
    y_true = np.array([1, 0, 0])
    rows = SparseRows(np.array([0, 3, 3, 5]), dense.nonzero()[1], dense[dense != 0])

    def build_model(values: np.ndarray) -> FactorizationMachine:
        return FactorizationMachine(values[0], values[1:5], values[5:].reshape(4, 2))

    def compute_log_loss(values: np.ndarray) -> float:
        return -np.log(
            np.abs(1 - y_true - build_model(values).probabilities(rows))
        ).mean()

    fm = build_model(parameters)
    interactions = sum(
        fm.factors[i] @ fm.factors[j] * dense[:, i] * dense[:, j]
        for i, j in combinations(range(4), 2)
    )
    assert np.allclose(
        fm.probabilities(rows),
        1 / (1 + np.exp(-fm.bias - dense @ fm.weights - interactions)),
    )
    numerical_gradient = [
        (compute_log_loss(parameters + step) - compute_log_loss(parameters - step))
        / 2e-6
        for step in np.eye(13) * 1e-6
    ]
    assert np.allclose(fm.gradient(rows, y_true), numerical_gradient, atol=1e-6)


def test_learns_feature_interactions_that_linear_model_cannot(spark):
    """Each adjective is toxic for only one of the two groups, so no single word predicts the label."""
    rng = random.Random(0)
    pair_labels = {
        ("slimy", "elves"): 1,
        ("dainty", "trolls"): 1,
        ("slimy", "trolls"): 0,
        ("dainty", "elves"): 0,
    }
    fillers = "the were all some here there now very".split()
    texts = [
        " ".join([*pair, *rng.sample(fillers, 3), str(n)])
        for n, pair in enumerate(list(pair_labels) * 150)
    ]
    y_true = list(pair_labels.values()) * 150
    training_docs = documents(spark, enumerate(texts[:400]))
    training_labels = labels(spark, enumerate(y_true[:400]))

    def evaluate_accuracy(rank: int) -> float:
        scores = (
            fit_toxicity_model(training_docs, training_labels, rank=rank)
            .scores(pa.array(texts[400:]))
            .to_numpy()
        )
        return np.mean((scores > 0.5) == y_true[400:])

    assert evaluate_accuracy(rank=8) >= 0.95
    assert evaluate_accuracy(rank=0) <= 0.75


def test_predicts_held_out_labels_without_leakage(spark, data_root, tmp_path):
    corpus = data_root / "sf0.1"
    ground_truth = read_pandas(str(corpus), "labels")
    is_held_out = ground_truth.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1
    )
    ground_truth.assign(
        toxic=ground_truth.toxic.mask(is_held_out, 1 - ground_truth.toxic)
    ).to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(corpus / "documents.parquet")
    result = ground_truth[is_held_out].merge(
        run_toxicity(spark, str(tmp_path)).toPandas()
    )

    assert result.held_out.all() and result.predicted.eq(result.score >= 0.7).all()
    assert result.toxic[result.predicted == 1].mean() >= 0.97
    assert result.predicted[result.toxic == 1].mean() >= 0.9


def test_model_trained_on_small_sample_generalizes_to_another_corpus(
    spark, data_root, model
):
    corpus = str(data_root / "sf0.1")
    scores = (
        with_toxicity(read_texts(spark, corpus), model)
        .select("doc_id", "score")
        .toPandas()
    )
    result = read_pandas(corpus, "labels").merge(scores)
    is_flagged = result.score >= 0.7
    assert is_flagged[result.toxic == 1].mean() >= 0.7
    assert result.toxic[is_flagged].mean() >= 0.97


def test_selects_cue_term_even_when_present_in_all_long_clean_texts(spark):
    rng = random.Random(0)
    words = [f"w{n}" for n in range(300)]
    toxic_texts = [" ".join(["oaf"] * 3 + rng.choices(words, k=40)) for _ in range(21)]
    clean_texts = [" ".join(["oaf"] + rng.choices(words, k=2000)) for _ in range(20)]
    docs = documents(spark, enumerate(toxic_texts[1:] + clean_texts))
    fitted_model = fit_toxicity_model(
        docs, labels(spark, enumerate([1] * 20 + [0] * 20))
    )
    cue_terms = fitted_model.vocabulary.terms[: fitted_model.vocabulary.cue_count]
    assert (
        cue_terms.to_pylist()
        == hash_words_and_stems(pa.array(["oaf"]), 5).terms.tolist()
    )
    assert fitted_model.scores(pa.array(toxic_texts[:1]))[0].as_py() >= 0.7


def test_detects_toxicity_at_end_of_long_text(spark, model):
    clean_text = "the and of that with " * 50_000
    toxic_text = "you stupid idiot, you worthless moron"
    docs = documents(
        spark,
        [
            (1, clean_text),
            (2, clean_text + toxic_text),
            (3, toxic_text),
            (None, None),
            (5, ""),
            (5, ""),
        ],
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [(None,), (1,), (5,), (5,)]


def test_score_is_independent_of_other_rows(spark, model):
    scores = collect_sorted_rows(
        with_toxicity(documents(spark, enumerate(EDGE_CASE_TEXTS)), model),
        "doc_id",
        "score",
    )
    assert scores == [
        (n, model.scores(pa.array([text], pa.string()))[0].as_py())
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert all(0 <= score < 0.5 for _, score in scores)


@pytest.mark.parametrize(
    "known, score",
    [
        ([], 0.5),
        ([(1, None), (None, 1)], 0.5),
        ([(1, 0), (2, 0), (3, 0)], 0.25),
        ([(1, 0), (1, 1)], 2 / 3),
    ],
    ids=["no labels", "null labels", "only clean", "both labels"],
)
def test_scores_are_constant_when_training_data_lacks_a_class(spark, known, score):
    docs = documents(spark, [(1, "a word"), (2, "a word"), (3, None)])
    constant_model = fit_toxicity_model(docs, labels(spark, known))
    assert constant_model.scores(
        pa.array(["a word", None])
    ).to_pylist() == pytest.approx([score, score])
    assert drop_toxic(docs, constant_model, threshold=0.5).count() == (
        3 if score < 0.5 else 0
    )
