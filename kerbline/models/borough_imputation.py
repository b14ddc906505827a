"""Impute missing boroughs from coordinates and ZIP codes.

The model is a lookup table. For each ZIP code, and each grid cell at three resolutions, it stores the most frequent
borough among labelled requests and a confidence score. Each request gets the borough of its highest-confidence
location key, so coarse cells dominate inside a borough, while ZIP codes and fine cells dominate near a border.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.geo import grid_cell
from kerbline.functions.rules import has_valid_zip, has_valid_coordinates
from kerbline.models.holdout import (
    TRAIN_CUTOFF_DATE,
    is_created_before,
    resolve_model_path,
)
from kerbline.operators.joins import broadcast_if_small, total_bytes
from kerbline.operators.ranking import argmax
from kerbline.schema import KEY
from kerbline.sources.scratch import checkpoint_with_metrics
from kerbline.sources.tables import read_borough_names, read_requests

_CELLS_PER_DEGREE = (16, 64, 256)
_FALLBACK_LOCATION_KEY = -1


def _location_keys() -> list[Column]:
    """Return a request's numeric location keys: the ZIP code itself and grid cell ids. Null if missing or invalid."""
    cell_keys = [
        resolution * 2**40
        + grid_cell("latitude", resolution).cast("bigint") * 2**20
        + grid_cell("longitude", resolution)
        for resolution in _CELLS_PER_DEGREE
    ]
    zip_key = F.when(has_valid_zip(), F.col("incident_zip").cast("bigint"))
    return [
        zip_key,
        *(F.when(has_valid_coordinates(), cell_key) for cell_key in cell_keys),
    ]


def is_labelled(boroughs: Sequence[str]) -> Column:
    return F.col("borough").isNotNull() & F.col("borough").isin(list(boroughs))


def fit_boroughs(requests: DataFrame, boroughs: Sequence[str]) -> DataFrame:
    """Return one row per location key (``clue``) with its most frequent borough label (``vote``) and ``confidence``."""
    return (
        requests.filter(is_labelled(boroughs))
        .select(
            "borough",
            F.explode(F.array(*_location_keys(), F.lit(_FALLBACK_LOCATION_KEY))).alias(
                "clue"
            ),
        )
        .filter("clue IS NOT NULL")
        .groupBy("clue", "borough")
        .agg(F.count("*").alias("votes"))
        .groupBy("clue")
        .agg(
            argmax("borough", "votes", F.lit(True)).alias("vote"),
            # Smooth with a pseudocount of 1 so that keys with few observations don't outrank those with hundreds.
            F.expr("max(votes) / (sum(votes) + 1) AS confidence"),
        )
    )


def score_boroughs(
    model: DataFrame, requests: DataFrame, boroughs: Sequence[str]
) -> DataFrame:
    """Add ``predicted_borough``, falling back to the most frequent borough if no location key matches."""
    if not boroughs:
        raise ValueError("there is no borough to choose from")
    fallback_expr = F.expr(f"max(if(clue = {_FALLBACK_LOCATION_KEY}, vote, NULL))")
    model, model_bytes, fallback_borough = checkpoint_with_metrics(
        model, total_bytes(model), fallback_expr
    )
    scored = requests.withColumns(
        {
            "predicted_borough": F.lit(fallback_borough or min(boroughs)),
            "surest": F.lit(0.0),
        }
    )
    for location_key in _location_keys():
        scored = (
            scored.withColumn("clue", location_key)
            .join(broadcast_if_small(model, model_bytes), "clue", "left")
            .selectExpr(
                *requests.columns,
                "if(confidence > surest, vote, predicted_borough) AS predicted_borough",
                "greatest(confidence, surest) AS surest",
            )
        )
    return scored.drop("surest")


def run_impute_borough(
    spark: SparkSession,
    data_dir: str,
    train_before: date = TRAIN_CUTOFF_DATE,
    model_path: str | None = None,
) -> DataFrame:
    """Return the recorded and predicted borough for every non-training request with a valid ZIP code or coordinates."""
    boroughs = read_borough_names(spark, data_dir)
    requests = read_requests(spark, data_dir).filter(
        has_valid_coordinates() | has_valid_zip()
    )
    is_training = is_created_before(train_before) & is_labelled(boroughs)
    model_path = resolve_model_path(spark, model_path)
    fit_boroughs(requests.filter(is_training), boroughs).write.parquet(model_path)
    scored = score_boroughs(
        spark.read.parquet(model_path), requests.filter(~is_training), boroughs
    )
    return scored.select(
        KEY, "borough", is_labelled(boroughs).alias("labelled"), "predicted_borough"
    )
