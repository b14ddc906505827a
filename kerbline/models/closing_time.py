"""Predict, at filing time, a request's time to close and its risk of slow closure.

Both models are linear in agency, complaint type, borough and weekday. Requests with identical features are
interchangeable, so a single scan aggregates them into weighted examples, and the optimizer iterates only over those.
A warning is logged if a fit reaches ``max_steps`` without converging.
"""

import logging
import math
from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.analytics.response_times import filter_valid_closures
from kerbline.functions.rules import (
    MAX_CLOSURE_DURATION,
    closure_duration_micros,
    has_consistent_dates,
)
from kerbline.functions.times import DAY, HOUR, day_of
from kerbline.models.holdout import (
    TRAIN_CUTOFF_DATE,
    is_created_before,
    save_and_reload,
)
from kerbline.operators.joins import compute_per_distinct_input
from kerbline.schema import KEY
from kerbline.sources.scratch import checkpoint_with_metrics
from kerbline.sources.tables import read_requests

logger = logging.getLogger(__name__)

SLOW_CLOSURE_THRESHOLD = 7 * DAY
MAX_ITERATIONS = 200

_FEATURES = ["agency", "complaint_type", "borough", "weekday"]
_CELLS_PER_TASK = 200_000
_ESTIMATOR_PARAMS = {"weightCol": "weight", "standardization": False, "tol": 1e-4}


def _with_features(requests: DataFrame) -> DataFrame:
    return requests.withColumn(
        "weekday", F.weekday(day_of("created_date")).cast("string")
    )


def _fit(
    examples: DataFrame, estimator: Estimator, prior_labels: list[float]
) -> PipelineModel:
    """Fit on weighted examples plus a featureless pseudo-observation per prior label, so any input yields a model."""
    prior_examples = examples.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(prior_labels)).alias("label"), F.lit(1).alias("weight")
    )
    examples = examples.unionByName(prior_examples, allowMissingColumns=True)
    examples, example_count, total_weight = checkpoint_with_metrics(
        examples, F.count("*"), F.sum("weight")
    )
    # Repartition and sort by value so that the model doesn't depend on the input partitioning.
    num_partitions = math.ceil(example_count / _CELLS_PER_TASK)
    examples = examples.repartition(num_partitions, *_FEATURES).sortWithinPartitions(
        *examples.columns
    )
    # Scale regularization to the weight of a single request, regardless of dataset size.
    estimator.setRegParam(1 / total_weight)
    hasher = FeatureHasher(inputCols=_FEATURES, outputCol="features", numFeatures=2**15)
    model = Pipeline(stages=[hasher, estimator]).fit(examples)
    if model.stages[-1].summary.totalIterations >= estimator.getMaxIter():
        logger.warning(
            "The fit had not converged after %d steps", estimator.getMaxIter()
        )
    return model


def _with_score(model: PipelineModel, requests: DataFrame, score: Column) -> DataFrame:
    def add_score(distinct_features: DataFrame) -> DataFrame:
        return model.transform(distinct_features).select(*_FEATURES, score)

    return compute_per_distinct_input(
        _with_features(requests), _FEATURES, add_score
    ).drop("weekday")


def fit_response_hours(
    requests: DataFrame, max_steps: int = MAX_ITERATIONS
) -> PipelineModel:
    """Fit a linear regression of ``log(1 + hours)`` on the requests with a valid closure."""
    # Sum as integer millionths so that the labels don't depend on row order.
    mean_log_hours = F.expr(
        f"sum(floor(log1p(duration / {HOUR}) * 1e6)) / count(*) / 1e6 AS label"
    )
    closures = _with_features(filter_valid_closures(requests))
    examples = closures.groupBy(*_FEATURES).agg(
        mean_log_hours, F.count("*").alias("weight")
    )
    return _fit(
        examples,
        LinearRegression(solver="l-bfgs", maxIter=max_steps, **_ESTIMATOR_PARAMS),
        prior_labels=[1.0, 5.0],
    )


def score_response_hours(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Add ``predicted_hours``. Null and unseen feature values don't contribute to the prediction."""
    hours = F.expr(
        f"round(least(greatest(expm1(prediction), 0), {MAX_CLOSURE_DURATION // HOUR}), 4) AS predicted_hours"
    )
    return _with_score(model, requests, hours)


def with_slow_label(requests: DataFrame) -> DataFrame:
    """Filter to requests with consistent dates and add ``is_slow``: never closed, or closed after more than a week."""
    is_slow = F.coalesce(
        closure_duration_micros() > SLOW_CLOSURE_THRESHOLD, F.lit(True)
    )
    return requests.filter(has_consistent_dates()).withColumn("is_slow", is_slow)


def fit_slow_closure(
    requests: DataFrame, max_steps: int = MAX_ITERATIONS
) -> PipelineModel:
    """Fit a logistic regression for slow closure. Requests should be over a week old, as open ones are labelled slow."""
    examples = (
        _with_features(with_slow_label(requests))
        .groupBy(*_FEATURES, F.col("is_slow").cast("double").alias("label"))
        .agg(F.count("*").alias("weight"))
    )
    return _fit(
        examples,
        LogisticRegression(family="binomial", maxIter=max_steps, **_ESTIMATOR_PARAMS),
        prior_labels=[0.0, 1.0],
    )


def score_slow_closure(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Add ``risk``: the probability that the request is still open after a week."""
    return _with_score(
        model, requests, F.round(vector_to_array("probability")[1], 6).alias("risk")
    )


def run_predict_response_hours(
    spark: SparkSession,
    data_dir: str,
    train_before: date = TRAIN_CUTOFF_DATE,
    model_path: str | None = None,
) -> DataFrame:
    """Return actual and predicted hours for requests filed after the training period that have a valid closure."""
    requests = read_requests(spark, data_dir)
    model = save_and_reload(
        spark,
        fit_response_hours(requests.filter(is_created_before(train_before))),
        model_path,
    )
    scored = score_response_hours(
        model, filter_valid_closures(requests.filter(~is_created_before(train_before)))
    )
    return scored.selectExpr(
        KEY, f"duration / {HOUR} AS actual_hours", "predicted_hours"
    )


def run_predict_slow_closure(
    spark: SparkSession,
    data_dir: str,
    train_before: date = TRAIN_CUTOFF_DATE,
    score_before: date = date(2024, 1, 1),
    model_path: str | None = None,
) -> DataFrame:
    """Return the label and risk for requests filed after the training period but early enough to have an outcome."""
    requests = read_requests(spark, data_dir).filter(is_created_before(score_before))
    model = save_and_reload(
        spark,
        fit_slow_closure(requests.filter(is_created_before(train_before))),
        model_path,
    )
    scored = score_slow_closure(
        model, with_slow_label(requests.filter(~is_created_before(train_before)))
    )
    return scored.select(KEY, "is_slow", "risk")
