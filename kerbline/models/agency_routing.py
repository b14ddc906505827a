"""Predict the handling agency from a request's descriptor and location type using naive Bayes."""

import string
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.rules import has_text
from kerbline.models.holdout import (
    TRAIN_CUTOFF_DATE,
    is_created_before,
    save_and_reload,
)
from kerbline.operators.joins import compute_per_distinct_input
from kerbline.schema import KEY
from kerbline.sources.scratch import checkpoint_rows
from kerbline.sources.tables import read_requests

_INPUT_COLUMNS = ("descriptor", "location_type")


def _with_features(df: DataFrame) -> DataFrame:
    """Add feature tokens as ``clues``: the location type, the descriptor and the descriptor's words.

    The descriptor and its words are also crossed with the location type. Nulls are treated as empty strings,
    and ASCII letters are lowercased.
    """
    lowercased_cols = {
        alias: F.translate(
            F.coalesce(name, F.lit("")), string.ascii_uppercase, string.ascii_lowercase
        )
        for alias, name in (("detail", "descriptor"), ("place", "location_type"))
    }
    phrases_expr = r"array_union(array(concat('=', detail)), regexp_extract_all(detail, r'[\p{L}\p{N}]+', 0))"
    tokens_expr = "concat(array(concat('@', place)), phrases, transform(phrases, phrase -> concat(phrase, '@', place)))"
    return (
        df.withColumns(lowercased_cols)
        .withColumn("phrases", F.expr(phrases_expr))
        .withColumn("clues", F.expr(tokens_expr))
    )


def fit_agency(requests: DataFrame) -> PipelineModel:
    """Train on requests that have an agency. Duplicate examples are aggregated into weights and tokenized once."""
    examples = checkpoint_rows(
        requests.filter(has_text("agency"))
        .groupBy(*_INPUT_COLUMNS, F.col("agency").alias("known_agency"))
        .agg(F.count("*").alias("weight"))
    )
    if examples.isEmpty():
        raise ValueError("no request names an agency to learn from")
    stages = [
        StringIndexer(
            inputCol="known_agency", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="clues", outputCol="features", numFeatures=2**15, binary=True
        ),
        NaiveBayes(weightCol="weight", smoothing=0.01),
    ]
    return Pipeline(stages=stages).fit(_with_features(examples))


def score_agency(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Add ``predicted_agency``, which is always an agency seen in training."""
    indexer, hasher, classifier = model.stages
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_agency", labels=indexer.labels
    )

    def predict_agency(descriptions: DataFrame) -> DataFrame:
        predictions = classifier.transform(
            hasher.transform(_with_features(descriptions))
        )
        return label_decoder.transform(predictions).select(
            *_INPUT_COLUMNS, "predicted_agency"
        )

    return compute_per_distinct_input(requests, _INPUT_COLUMNS, predict_agency)


def run_predict_agency(
    spark: SparkSession,
    data_dir: str,
    train_before: date = TRAIN_CUTOFF_DATE,
    model_path: str | None = None,
) -> DataFrame:
    """Return the recorded and predicted agency for every request outside the training set."""
    requests = read_requests(spark, data_dir)
    is_training = is_created_before(train_before) & has_text("agency")
    model = save_and_reload(spark, fit_agency(requests.filter(is_training)), model_path)
    return score_agency(model, requests.filter(~is_training)).select(
        KEY, "agency", "predicted_agency"
    )
