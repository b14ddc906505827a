"""Per-zip effects on response time, adjusted for each zip's mix of complaint types."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.analytics.response_times import filter_valid_closures
from kerbline.functions.rules import has_text, has_valid_zip
from kerbline.functions.times import HOUR
from kerbline.sources.scratch import checkpoint_rows
from kerbline.sources.tables import read_requests

# Zips have five digits, which bounds the size of each effects vector and each per-type window partition.
_NUM_POSSIBLE_ZIPS = 100_000
_MAX_ITERATIONS = 1000


def estimate_zip_response_effects(
    requests: DataFrame, shrinkage: float = 10.0, tolerance: float = 1e-4
) -> DataFrame:
    """Estimate a response time ``factor`` per zip. Values above 1 indicate slower service.

    Fits ``log(1 + hours) = type effect + zip effect`` by least squares, with an L2 penalty of ``shrinkage``
    times each squared zip effect; the factor is ``exp(zip effect)``. One scan aggregates the requests to a
    count and a sum per type and zip. The type effects are eliminated, and the remaining linear system
    is solved by conjugate gradients, with one Spark job over those aggregates per iteration.
    """
    if shrinkage <= 0:
        raise ValueError("without shrinkage the zip effects are not unique")
    spark = requests.sparkSession
    type_zip_stats = checkpoint_rows(
        filter_valid_closures(requests.filter(has_text("complaint_type")))
        .groupBy("complaint_type", "incident_zip")
        .agg(
            F.count("*").alias("closures"),
            F.expr(f"sum(log1p(duration / {HOUR})) AS total"),
        )
        .filter(has_valid_zip())
        .withColumn("zip_no", F.expr("try_cast(incident_zip AS bigint)"))
    )
    closure_counts = _sum_by_zip(type_zip_stats, "closures")
    zips = np.flatnonzero(closure_counts)

    def join_effects(df: DataFrame, effects: np.ndarray) -> DataFrame:
        return df.join(
            F.broadcast(
                spark.createDataFrame(pa.table({"zip_no": zips, "effect": effects}))
            ),
            "zip_no",
        )

    def matvec(effects: np.ndarray) -> np.ndarray:
        # The optimal effects sum to zero. Penalizing only deviations from their mean removes the one ill-conditioned direction.
        predicted = join_effects(type_zip_stats, effects).withColumn(
            "total", F.expr("closures * effect")
        )
        return _sum_residuals_by_zip(predicted)[zips] + shrinkage * (
            effects - effects.mean()
        )

    # The error in each effect is bounded by the largest residual divided by the shrinkage.
    effects = _solve_conjugate_gradient(
        matvec,
        _sum_residuals_by_zip(type_zip_stats)[zips],
        closure_counts[zips] + shrinkage,
        shrinkage * tolerance,
    )
    zip_counts = type_zip_stats.groupBy("zip_no", "incident_zip").agg(
        F.sum("closures").alias("closures")
    )
    return join_effects(zip_counts, effects).selectExpr(
        "incident_zip", "closures", "round(exp(effect), 9) AS factor"
    )


def _sum_by_zip(df: DataFrame, value_col: str) -> np.ndarray:
    sums = np.zeros(_NUM_POSSIBLE_ZIPS)
    for zip_no, total in df.groupBy("zip_no").agg(F.sum(value_col)).collect():
        sums[zip_no] = total
    return sums


def _sum_residuals_by_zip(type_zip_stats: DataFrame) -> np.ndarray:
    """Sum the residuals of ``total`` per zip, relative to the citywide mean of each complaint type."""
    type_mean_sql = "sum(total) OVER (PARTITION BY complaint_type) / sum(closures) OVER (PARTITION BY complaint_type)"
    return _sum_by_zip(
        type_zip_stats.selectExpr(
            "zip_no", f"total - closures * {type_mean_sql} AS excess"
        ),
        "excess",
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    preconditioner: np.ndarray,
    max_residual: float,
) -> np.ndarray:
    """Solve a system invariant to constant offsets by preconditioned conjugate gradients. The solution sums to zero."""
    solution = np.zeros_like(rhs)
    direction = np.zeros_like(rhs)
    if not len(rhs):
        return solution
    residual, rho = rhs, 1.0
    for _ in range(_MAX_ITERATIONS):
        residual = residual - residual.mean()
        if np.abs(residual).max() <= max_residual:
            return solution - solution.mean()
        preconditioned_residual = residual / preconditioner
        rho, previous_rho = residual @ preconditioned_residual, rho
        direction = preconditioned_residual + direction * rho / previous_rho
        direction_product = matvec(direction)
        step_size = rho / (direction @ direction_product)
        solution = solution + step_size * direction
        residual = residual - step_size * direction_product
    raise RuntimeError(f"the effects had not settled after {_MAX_ITERATIONS} passes")


def run_adjusted_response_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each zip's relative response time, controlling for complaint type."""
    return estimate_zip_response_effects(read_requests(spark, data_dir))
