"""Toxicity scoring with a factorization machine over hashed terms.

Terms are words and word stems. *Cues* are terms that are significantly more frequent in toxic training texts,
and *context* terms are the most frequent of the rest. Cues are weighted by length-normalized term frequency, while
context features are normalized to unit L2 norm. The latent factors capture pairwise term interactions, such as an
insult combined with the mention of a group, where neither term is predictive alone.

Long texts are scored per passage and take the maximum score, so that benign text can't dilute abusive content.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm.batches import (
    make_list_array,
    sizes_to_offsets,
    concat_ranges,
    share,
    get_sizes,
    sliced_udf,
    make_struct_array,
)
from kerbline.llm.corpus import in_fold, read_corpus_table, read_texts, text_or_empty
from kerbline.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from kerbline.llm.terms import (
    SLICE_BYTES,
    TermOccurrences,
    count_terms,
    is_single_long_text,
    chunk_text,
    hash_words_and_stems,
)
from kerbline.sources.scratch import checkpoint_with_metrics

TOXICITY_THRESHOLD = 0.7
STEM_LENGTH = 5
PASSAGE_CHARS = 2000

# Critical value of the G-test at p = 0.001.
_MIN_CUE_G_STATISTIC = 10.83
_L2_PENALTY = 0.01
# Unseen texts have fewer known cues than the training texts, so this fraction of cues is dropped during training.
_CUE_DROPOUT = 0.15
# A single cue in a text of _USUAL_TERMS terms has weight 1. Text length is clamped to at least _FEWEST_TERMS.
_USUAL_TERMS, _FEWEST_TERMS = 300, 50


@dataclass(frozen=True)
class Vocabulary:
    """The model's term hashes. The first ``cue_count`` entries are cues."""

    terms: pa.Array
    cue_count: int

    def features(self, occurrences: TermOccurrences) -> SparseRows:
        text_idx = occurrences.texts()
        text_count = len(occurrences.text_sizes)
        term_idx = pc.index_in(occurrences.terms, self.terms).fill_null(-1).to_numpy()
        in_vocabulary = term_idx >= 0
        term_counts = count_terms(
            text_idx[in_vocabulary],
            term_idx[in_vocabulary],
            text_count,
            len(self.terms).bit_length(),
        )
        row_idx = np.repeat(np.arange(text_count), np.diff(term_counts.offsets))
        is_cue = term_counts.terms < self.cue_count
        relative_lengths = np.bincount(text_idx).clip(min=_FEWEST_TERMS) / _USUAL_TERMS
        squared_norms = np.where(
            is_cue, relative_lengths[row_idx], np.bincount(row_idx, ~is_cue)[row_idx]
        )
        values = np.where(is_cue, np.log2(1 + term_counts.counts), 1) / np.sqrt(
            squared_norms
        )
        return SparseRows(term_counts.offsets, term_counts.terms, values)


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: Vocabulary
    machine: FactorizationMachine

    def scores(self, texts: pa.Array) -> pa.Array:
        if is_single_long_text(texts):
            return pa.array(max(map(self._worst_passages, chunk_text(texts[0]))))
        return pa.array(self._worst_passages(texts))

    def _worst_passages(self, texts: pa.Array) -> np.ndarray:
        occurrences = hash_words_and_stems(texts, STEM_LENGTH)
        passage_counts = -(-occurrences.text_sizes // PASSAGE_CHARS)
        passage_sizes = concat_ranges(
            occurrences.text_sizes, passage_counts
        ) // np.repeat(passage_counts, passage_counts)
        scores = self.machine.probabilities(
            self.vocabulary.features(occurrences._replace(text_sizes=passage_sizes))
        )
        return np.maximum.reduceat(scores, sizes_to_offsets(passage_counts)[:-1])


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 8000,
    max_cues: int = 4096,
    max_context: int = 512,
    rank: int = 8,
    steps: int = 500,
) -> ToxicityModel:
    """Train on the full texts of ``docs`` (doc_id, text) that are labelled 0 or 1 in ``labels`` (doc_id, toxic).

    At most ``rows_per_label`` documents per class are sampled by hash. Null ids and labels are ignored,
    documents with conflicting labels are treated as toxic, and examples are deduplicated by text and label.
    If either class is missing, every text scores the smoothed toxic rate, or 0.5 if there are no examples.
    """
    labelled = docs.select("doc_id", "text").join(
        F.broadcast(_sample_labels(labels, rows_per_label)), "doc_id"
    )
    examples = labelled.select("toxic", text_or_empty("text").alias("text")).distinct()
    examples, example_count = checkpoint_with_metrics(examples, F.count("*"))
    vocabulary, g_statistics = _select_vocabulary(examples, max_cues, max_context)

    def extract_features(texts: pa.Array) -> pa.Array:
        offsets, features, values = vocabulary.features(
            hash_words_and_stems(texts, STEM_LENGTH)
        )
        entries = make_struct_array(
            feature=features.astype(np.int32), value=values.astype(np.float32)
        )
        return make_list_array(np.diff(offsets), entries)

    features = sliced_udf(
        extract_features, "array<struct<feature int, value float>>", SLICE_BYTES
    )("text")
    sample = examples.select(
        "toxic", F.xxhash64("text", "toxic").alias("draw"), features.alias("features")
    )
    if example_count > 2 * rows_per_label:
        sample = sample.orderBy("draw").limit(2 * rows_per_label)
    sample = sample.toArrow().sort_by("draw")
    feature_lists = sample["features"].combine_chunks()
    feature_matrix = SparseRows(
        sizes_to_offsets(get_sizes(feature_lists)),
        *(field.to_numpy() for field in feature_lists.flatten().flatten())
    )
    # Cues with a higher G statistic get weaker L2 regularization.
    penalties = np.full(len(vocabulary.terms), _L2_PENALTY)
    penalties[: len(g_statistics)] *= (_MIN_CUE_G_STATISTIC / g_statistics) ** 2
    dropout = _CUE_DROPOUT * (np.arange(len(penalties)) < vocabulary.cue_count)
    return ToxicityModel(
        vocabulary,
        fit_factorization_machine(
            feature_matrix, sample["toxic"].to_numpy(), penalties, dropout, rank, steps
        ),
    )


def _sample_labels(labels: DataFrame, rows_per_label: int) -> DataFrame:
    doc_labels = labels.select("doc_id", F.col("toxic").cast("int")).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    non_toxic, toxic = (
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(rows_per_label)
        for label in (0, 1)
    )
    return non_toxic.union(toxic)


def _select_vocabulary(
    examples: DataFrame, max_cues: int, max_context: int
) -> tuple[Vocabulary, np.ndarray]:
    """Select the vocabulary and return it with the G statistic of each cue.

    The statistic compares a term's rate in toxic and non-toxic texts rather than its presence, since long texts
    contain most terms anyway. Counts within a text are log-scaled, and a cue must occur in at least two toxic texts.
    """

    def compute_term_counts(texts: pa.Array) -> pa.Array:
        occurrences = hash_words_and_stems(texts, STEM_LENGTH)
        offsets, terms, counts = count_terms(
            occurrences.texts(), occurrences.terms, len(texts), 32
        )
        return make_list_array(
            np.diff(offsets), make_struct_array(term=terms, repeats=counts)
        )

    terms = sliced_udf(
        compute_term_counts, "array<struct<term bigint, repeats bigint>>", SLICE_BYTES
    )("text")
    # Decimal sums are order-independent, which keeps training deterministic.
    log_tf = F.log2(1 + F.col("repeats")).cast("decimal(5, 3)")
    term_stats = examples.select("toxic", F.inline(terms)).groupBy("term")
    term_stats = term_stats.agg(
        F.count("*").alias("texts"),
        F.sum("toxic").alias("toxic_texts"),
        F.sum(log_tf).alias("mass"),
        F.coalesce(F.sum(F.when(F.col("toxic") == 1, log_tf)), F.lit(0)).alias(
            "toxic_mass"
        ),
    )
    term_stats, toxic_fraction = checkpoint_with_metrics(
        term_stats.filter("texts > 1"),
        F.expr("try_divide(double(sum(toxic_mass)), double(sum(mass)))"),
    )

    def weighted_log_ratio(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
            0.0
        )

    total_tf, toxic_tf = (F.col(name).cast("double") for name in ("mass", "toxic_mass"))
    expected_toxic_tf = total_tf * F.lit(toxic_fraction)
    g_statistic = 2 * (
        weighted_log_ratio(toxic_tf, expected_toxic_tf)
        + weighted_log_ratio(total_tf - toxic_tf, total_tf - expected_toxic_tf)
    )
    is_cue = (
        (F.col("evidence") >= _MIN_CUE_G_STATISTIC)
        & (toxic_tf > expected_toxic_tf)
        & (F.col("toxic_texts") > 1)
    )
    term_stats = term_stats.withColumn("evidence", g_statistic).withColumn(
        "is_cue", is_cue
    )
    top_cues = (
        term_stats.filter("is_cue").orderBy(F.desc("evidence"), "term").limit(max_cues)
    )
    top_context_terms = (
        term_stats.filter("NOT is_cue")
        .orderBy(F.desc("texts"), "term")
        .limit(max_context)
    )
    selected_terms = (
        top_cues.union(top_context_terms)
        .toArrow()
        .sort_by([("is_cue", "descending"), ("term", "ascending")])
    )
    cues = selected_terms.filter(selected_terms["is_cue"])
    return (
        Vocabulary(selected_terms["term"].combine_chunks(), len(cues)),
        cues["evidence"].to_numpy(),
    )


def _score_toxicity(docs: DataFrame, model: ToxicityModel) -> Column:
    shared_model = share(docs.sparkSession, model)
    return sliced_udf(
        lambda texts: shared_model.value.scores(texts), "double", SLICE_BYTES
    )("text")


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace a ``score`` column in [0, 1], computed only from each row's full ``text``.

    Null and empty texts score the same as a text with no known terms. All rows are kept, including duplicates.
    """
    return docs.withColumn("score", _score_toxicity(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Drop rows that score at or above ``threshold`` and return the rest unchanged."""
    return docs.filter(_score_toxicity(docs, model) < threshold)


def held_out() -> Column:
    """Return a predicate for the holdout set: the third of documents excluded from training to measure accuracy."""
    return in_fold(1, folds=3)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~held_out())


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labels of two thirds of the documents, then score every document."""
    docs = read_texts(spark, data_dir)
    scored = with_toxicity(
        docs, fit_toxicity_model(docs, read_training_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
