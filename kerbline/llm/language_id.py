"""Nearest-centroid language identification with multiple centroids per language.

Each text is encoded as an L2-normalized TF-IDF vector of hashed character n-grams. Spherical k-means fits several
centroids per language to cover its scripts, registers or topics. A text is assigned the language of the centroid
with the highest cosine similarity, and is *rejected* if it scores far below training texts of similar length.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm.batches import (
    slice_by_size,
    make_list_array,
    sizes_to_offsets,
    share,
    get_sizes,
    sliced_udf,
    make_struct_array,
)
from kerbline.llm.corpus import in_fold, read_texts
from kerbline.llm.terms import SLICE_BYTES, TermCounts, count_char_ngrams
from kerbline.sources.scratch import checkpoint_rows

UNDETERMINED = "und"
MAX_LANGUAGES = 256
NGRAM_HASH_BITS = 16
OUTLIER_FRACTION = 0.02
REJECTION_TOLERANCE = 0.6

# Dampen term frequencies only slightly, so that a bilingual text is assigned its dominant language.
_TF_EXPONENT = 0.75
_KMEANS_ITERATIONS = 6
_MIN_TEXTS_PER_CENTROID = 10
_NUM_LENGTH_CLASSES = 33
_NUM_SCORE_BINS = 100
_MIN_TEXTS_PER_THRESHOLD = 20
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, rejected boolean, length_class int"
)
_IS_LABELLED_SQL = r"lang IS NOT NULL AND text RLIKE '\\p{L}'"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. ``centroid_languages`` maps each column of ``centroids`` to an index into ``languages``.

    ``floors`` holds the similarity thresholds to exceed, by language and length class (bit length of the letter count).
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    centroids: np.ndarray
    centroid_languages: np.ndarray
    floors: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        ngrams, letter_counts = count_char_ngrams(texts, NGRAM_HASH_BITS)
        length_classes = np.frexp(letter_counts)[1]
        rejected = letter_counts == 0
        scores = np.zeros(len(texts))
        language_ids = np.full(len(texts), len(self.languages))
        if len(self.centroid_languages):
            similarities = _cosine_similarities(
                _normalized_tfidf(ngrams, self.idf), self.centroids
            )
            scores = similarities.max(axis=1).clip(0, 1).astype(np.float64).round(6)
            nearest_language_ids = self.centroid_languages[similarities.argmax(axis=1)]
            language_ids = np.where(rejected, language_ids, nearest_language_ids)
            rejected |= scores <= self.floors[nearest_language_ids, length_classes]
        labels = pa.array([*self.languages, UNDETERMINED]).take(language_ids)
        return make_struct_array(
            lang_pred=labels,
            score=scores,
            rejected=rejected,
            length_class=length_classes,
        )


def _normalized_tfidf(ngrams: TermCounts, idf: np.ndarray) -> TermCounts:
    weights = ngrams.counts.astype(np.float32) ** _TF_EXPONENT * idf[ngrams.terms]
    sizes = np.diff(ngrams.offsets)
    norms = np.sqrt(np.add.reduceat(np.square(weights), ngrams.offsets[:-1][sizes > 0]))
    return ngrams._replace(counts=weights / np.repeat(norms, sizes[sizes > 0]))


def _cosine_similarities(vectors: TermCounts, centroids: np.ndarray) -> np.ndarray:
    spans = map(slice, vectors.offsets[:-1], vectors.offsets[1:])
    return np.array(
        [
            vectors.counts[span] @ centroids.take(vectors.terms[span], axis=0)
            for span in spans
        ]
    )


def fit_language_model(
    docs_df: DataFrame,
    centroids_per_language: int = 4,
    sample_size: int = 4000,
    outlier_fraction: float = OUTLIER_FRACTION,
    tolerance: float = REJECTION_TOLERANCE,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows with no language label or no letters.

    Document frequencies and rejection thresholds use all remaining rows. Only the centroids are fitted on a sample
    of at most ``sample_size`` distinct texts, split evenly across languages. Each threshold is ``tolerance``
    times the ``outlier_fraction`` quantile of cosine similarity for a language and length class.
    A ``tolerance`` of 0 leaves all thresholds at 0 and skips the scoring pass.
    """
    labelled_df = docs_df.select("text", F.col("lang").cast("string")).filter(
        _IS_LABELLED_SQL
    )
    doc_counts, idf = _corpus_statistics(labelled_df)
    languages = tuple(doc_counts)
    samples = _sample_vectors(labelled_df, doc_counts, idf, sample_size)
    centroids = [
        _spherical_kmeans(vectors, centroids_per_language) for vectors in samples
    ]
    model = LanguageModel(
        languages,
        idf,
        np.hstack([np.zeros((2**NGRAM_HASH_BITS, 0), np.float32), *centroids]),
        np.repeat(np.arange(len(languages)), [matrix.shape[1] for matrix in centroids]),
        np.zeros((len(languages), _NUM_LENGTH_CLASSES)),
    )
    if not tolerance:
        return model
    scored_df = with_language(labelled_df, model, add_length_class=True)
    return replace(
        model,
        floors=tolerance * _similarity_quantiles(scored_df, model, outlier_fraction),
    )


def _corpus_statistics(labelled_df: DataFrame) -> tuple[dict[str, int], np.ndarray]:
    """Return document counts per language in descending order, and each n-gram's inverse document frequency."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(2**NGRAM_HASH_BITS, np.int64)
        for batch in batches:
            for span in slice_by_size(get_sizes(batch["text"]), SLICE_BYTES):
                np.add.at(
                    doc_freqs,
                    count_char_ngrams(batch["text"][span], NGRAM_HASH_BITS)[0].terms,
                    1,
                )
            languages, doc_counts = batch["lang"].value_counts().flatten()
            yield pa.record_batch(
                {
                    "lang": languages,
                    "gram": pa.nulls(len(doc_counts), pa.int64()),
                    "texts": doc_counts,
                }
            )
        ngrams = np.flatnonzero(doc_freqs)
        yield pa.record_batch(
            {
                "lang": pa.nulls(len(ngrams), pa.string()),
                "gram": ngrams,
                "texts": doc_freqs[ngrams],
            }
        )

    grouped = labelled_df.mapInArrow(
        count_partition, "lang string, gram bigint, texts bigint"
    ).groupBy("lang", "gram")
    totals = (
        grouped.agg(F.sum("texts").alias("texts"))
        .orderBy("gram")
        .limit(2**NGRAM_HASH_BITS + MAX_LANGUAGES)
        .toArrow()
    )
    languages, ngrams = (
        totals.select(["lang", "texts"]).drop_null(),
        totals.select(["gram", "texts"]).drop_null(),
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = languages.sort_by([("texts", "descending"), ("lang", "ascending")])
    doc_counts = dict(
        zip(languages["lang"].to_pylist(), languages["texts"].to_pylist())
    )
    doc_freqs = np.bincount(
        ngrams["gram"].to_numpy(), ngrams["texts"].to_numpy(), 2**NGRAM_HASH_BITS
    )
    return doc_counts, (
        1 + np.log((1 + sum(doc_counts.values())) / (1 + doc_freqs))
    ).astype(np.float32)


def _sample_vectors(
    labelled_df: DataFrame, doc_counts: dict[str, int], idf: np.ndarray, limit: int
) -> Iterator[TermCounts]:
    """Yield TF-IDF vectors for each language, sampling the distinct texts with the lowest hashes."""
    if not doc_counts:
        return
    quota = max(1, limit // len(doc_counts))

    def vectorize(texts: pa.Array) -> pa.Array:
        offsets, ngrams, weights = _normalized_tfidf(
            count_char_ngrams(texts, NGRAM_HASH_BITS)[0], idf
        )
        return make_list_array(
            np.diff(offsets),
            make_struct_array(gram=ngrams.astype(np.int32), weight=weights),
        )

    sample_key = F.shiftrightunsigned(F.xxhash64("text"), 11) / 2**53
    doc_count = F.create_map(
        *(F.lit(item) for entry in doc_counts.items() for item in entry)
    )[F.col("lang")]
    pending, cutoff = list(doc_counts), quota
    samples: dict[str, pa.Array] = {}
    # A language made up of duplicates of a few texts may get no rows in the first pass, so retry with a higher cutoff.
    while pending:
        candidates_df = labelled_df.filter(F.col("lang").isin(pending)).withColumn(
            "place", sample_key * doc_count
        )
        sampled_df = (
            candidates_df.filter(F.col("place") < cutoff)
            .distinct()
            .orderBy("place")
            .limit(quota * len(pending))
        )
        vector = sliced_udf(
            vectorize, "array<struct<gram int, weight float>>", SLICE_BYTES
        )("text")
        sample = (
            sampled_df.select("lang", "place", vector.alias("vector"))
            .toArrow()
            .sort_by("place")
        )
        for language in sample["lang"].unique().to_pylist():
            samples[language] = sample.filter(pc.field("lang") == language)[
                "vector"
            ].combine_chunks()
        pending, cutoff = [
            language for language in pending if language not in samples
        ], cutoff * 32
    for language in doc_counts:
        ngrams, weights = (
            field.to_numpy() for field in samples[language].flatten().flatten()
        )
        yield TermCounts(
            sizes_to_offsets(get_sizes(samples[language])), ngrams, weights
        )


def _spherical_kmeans(vectors: TermCounts, max_clusters: int) -> np.ndarray:
    """Return up to ``max_clusters`` unit-norm centroids as columns, dropping tiny clusters to avoid fitting outliers."""
    sizes = np.diff(vectors.offsets)

    def compute_centroids(assignments: np.ndarray) -> np.ndarray:
        cluster_sizes = np.bincount(assignments)
        flat_indices = vectors.terms * len(cluster_sizes) + np.repeat(
            assignments, sizes
        )
        sums = np.bincount(
            flat_indices, vectors.counts, 2**NGRAM_HASH_BITS * len(cluster_sizes)
        ).reshape(-1, len(cluster_sizes))
        sums = sums[
            :, cluster_sizes >= min(_MIN_TEXTS_PER_CENTROID, cluster_sizes.max())
        ]
        return np.ascontiguousarray(
            sums / np.linalg.norm(sums, axis=0).clip(min=1e-12), np.float32
        )

    # Initialize by repeatedly bisecting the largest cluster on similarity to its first member.
    assignments = np.zeros(len(sizes), np.intp)
    for cluster_id in range(
        1, min(max_clusters, len(sizes) // _MIN_TEXTS_PER_CENTROID)
    ):
        members = np.flatnonzero(assignments == np.bincount(assignments).argmax())
        seed_span = slice(*vectors.offsets[members[0] : members[0] + 2])
        seed_vector = np.bincount(
            vectors.terms[seed_span], vectors.counts[seed_span], 2**NGRAM_HASH_BITS
        )
        similarity_order = np.argsort(
            _cosine_similarities(vectors, seed_vector)[members], kind="stable"
        )
        assignments[members[similarity_order[len(members) // 2 :]]] = cluster_id

    centroids = compute_centroids(assignments)
    for _ in range(_KMEANS_ITERATIONS):
        centroids = compute_centroids(
            _cosine_similarities(vectors, centroids).argmax(axis=1)
        )
    return centroids


def _similarity_quantiles(
    scored_df: DataFrame, model: LanguageModel, outlier_fraction: float
) -> np.ndarray:
    """Return the ``outlier_fraction`` quantile of nearest-centroid similarity by language and length class.

    Longer texts score higher, so sparse classes are pooled with shorter ones and each quantile is capped at those
    of longer classes. The cap prevents heavily duplicated texts from inflating the threshold for their class.
    """
    histogram = np.zeros((*model.floors.shape, _NUM_SCORE_BINS + 1))
    score_bin_col = F.floor(F.col("score") * _NUM_SCORE_BINS)
    grouped = scored_df.groupBy("lang_pred", "length_class", score_bin_col)
    for language, length_class, score_bin, counts in grouped.count().collect():
        if length_class:
            histogram[model.languages.index(language), length_class, score_bin] = counts

    quantiles = np.zeros_like(model.floors)
    for lang_histogram, lang_quantiles in zip(histogram, quantiles):
        pooled = np.zeros(_NUM_SCORE_BINS + 1)
        for length_class, counts in enumerate(lang_histogram):
            pooled += counts
            if pooled.sum() >= _MIN_TEXTS_PER_THRESHOLD:
                lang_quantiles[length_class:] = (
                    np.searchsorted(pooled.cumsum(), outlier_fraction * pooled.sum())
                    / _NUM_SCORE_BINS
                )
                pooled[:] = 0
    return np.minimum.accumulate(quantiles[:, ::-1], axis=1)[:, ::-1]


def _predict_language(docs_df: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = share(docs_df.sparkSession, model)
    return sliced_udf(
        lambda texts: broadcast_model.value.predict(texts),
        _PREDICTION_SCHEMA,
        SLICE_BYTES,
    )("text")


def with_language(
    docs_df: DataFrame, model: LanguageModel, add_length_class: bool = False
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine similarity) and ``rejected``, based only on each row's full ``text``.

    Null texts and texts with no letters are labelled 'und', score 0 and are rejected. Ties resolve to the language
    with more training texts. An empty model predicts 'und' and rejects only texts with no letters. All rows are
    preserved, including duplicates, and existing columns with these names are overwritten. ``add_length_class``
    also adds or overwrites ``length_class``, the bit length of the letter count.
    """
    prediction = _predict_language(docs_df, model)
    output_cols = [
        "lang_pred",
        "score",
        "rejected",
        *(["length_class"] if add_length_class else []),
    ]
    return docs_df.withColumns({name: prediction[name] for name in output_cols})


def _fit_and_predict(docs_df: DataFrame, is_training: Column) -> DataFrame:
    """Fit on the ``is_training`` rows and return every ``doc_id`` with the :func:`with_language` columns.

    Thresholds are derived from training scores, but scores don't depend on thresholds. All texts are therefore
    scored once without thresholds, which are then computed from and applied to the checkpointed scores.
    """
    model = fit_language_model(docs_df.filter(is_training), tolerance=0)
    output_cols = ["doc_id", "lang_pred", "score", "rejected"]
    is_calibration = (is_training & F.expr(_IS_LABELLED_SQL)).alias("sets_floor")
    scored_df = with_language(docs_df, model, add_length_class=True).select(
        *output_cols, "length_class", is_calibration
    )
    if not model.languages:
        return scored_df.select(*output_cols)
    scored_df = checkpoint_rows(scored_df)
    thresholds = REJECTION_TOLERANCE * _similarity_quantiles(
        scored_df.filter("sets_floor"), model, OUTLIER_FRACTION
    )
    threshold_map = F.create_map(
        *(F.lit(item) for entry in zip(model.languages, thresholds) for item in entry)
    )
    threshold = threshold_map[F.col("lang_pred")][F.col("length_class")]
    return scored_df.withColumn(
        "rejected", F.col("rejected") | (F.col("score") <= threshold)
    ).select(*output_cols)


def drop_unidentified_language(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter out rows that :func:`with_language` would reject, leaving the rest unchanged."""
    return docs_df.filter(~_predict_language(docs_df, model)["rejected"])


def held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training to measure accuracy."""
    return in_fold(2, folds=4)


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 75% of the documents and predict the language of every document."""
    docs_df = read_texts(spark, data_dir)
    predictions_df = _fit_and_predict(docs_df, ~held_out())
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )
