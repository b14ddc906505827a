"""Time-based train/test split, so that models are evaluated on requests created after all training data."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.times import midnight
from kerbline.sources.scratch import create_scratch_dir

TRAIN_CUTOFF_DATE = date(2023, 10, 1)


def is_created_before(cutoff_date: date) -> Column:
    """Check whether a request was created before ``cutoff_date``. A null ``created_date`` yields false, not null."""
    return F.col("created_date").isNotNull() & (
        F.col("created_date") < midnight(cutoff_date)
    )


def resolve_model_path(spark: SparkSession, path: str | None) -> str:
    """Return ``path``, defaulting to a scratch location. Saving fails instead of overwriting an existing model."""
    return path or f"{create_scratch_dir(spark, 'model')}/model"


def save_and_reload(
    spark: SparkSession, model: PipelineModel, path: str | None
) -> PipelineModel:
    """Save the model and load it back, as a downstream scoring job would."""
    path = resolve_model_path(spark, path)
    model.save(path)
    return PipelineModel.load(path)
