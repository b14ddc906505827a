"""K-means clustering of request locations into demand centers."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.models.seeding import compute_centroids, compute_initial_labels
from kerbline.sources.scratch import checkpoint_rows
from kerbline.sources.tables import empty_table, read_requests

Position = tuple[float, float]


class Bounds(NamedTuple):
    latitude: tuple[float, float]
    longitude: tuple[float, float]


CITY_BOUNDS = Bounds(latitude=(30.9, 31.5), longitude=(-44.4, -43.6))

_RESULT_TYPES = {
    "center_id": "int",
    "latitude": "double",
    "longitude": "double",
    "requests": "bigint",
    "squared_error": "double",
}
_GRID_CELLS_PER_AXIS = 128
_UNITS_PER_AXIS = 2**20
_MAX_ITERATIONS = 100


def demand_centers(
    requests: DataFrame,
    num_clusters: int = 20,
    bounds: Bounds = CITY_BOUNDS,
    tolerance: float = 0.001,
) -> DataFrame:
    """Cluster the requests within ``bounds`` and return ``num_clusters`` centroids.

    If there are fewer distinct positions than clusters, returns one centroid per position.

    Distances are Euclidean, in degrees. Centroids are initialized from request counts on a fixed grid,
    then updated over all requests until each is within ``tolerance`` of its cluster mean and another update
    would barely reduce the squared error. Each iteration shuffles one row per task and centroid.
    """
    points = requests.select(*bounds._fields)
    for axis, (low, high) in bounds._asdict().items():
        points = points.filter(F.col(axis).between(low, high))
    centroids = _init_centroids(points, num_clusters, bounds)
    if not centroids:
        return empty_table(requests.sparkSession, _RESULT_TYPES)
    for _ in range(_MAX_ITERATIONS):
        centroids = sorted(set(centroids))
        assignments = _assign_clusters(points, centroids)
        cluster_stats = checkpoint_rows(
            assignments.groupBy("center_id", "centre").agg(
                F.sum("error").alias("squared_error"), *_centroid_aggregates(bounds)
            )
        )
        clusters = cluster_stats.collect()
        shifts = [
            np.hypot(row.latitude - row.centre[0], row.longitude - row.centre[1])
            for row in clusters
        ]
        error_reduction = sum(
            row.requests * shift**2 for row, shift in zip(clusters, shifts)
        )
        new_centroids = _find_farthest_points(assignments, num_clusters - len(clusters))
        if (
            not new_centroids
            and max(shifts) <= tolerance
            and error_reduction <= 0.002 * sum(row.squared_error for row in clusters)
        ):
            return cluster_stats.selectExpr(
                "center_id",
                "centre[0] AS latitude",
                "centre[1] AS longitude",
                "requests",
                "squared_error",
            )
        centroids = [(row.latitude, row.longitude) for row in clusters] + new_centroids
    raise RuntimeError(f"the centres were still moving after {_MAX_ITERATIONS} passes")


def _scale_coordinate_sql(axis: str, bounds: Bounds, resolution: int) -> str:
    low, high = getattr(bounds, axis)
    return f"({axis} - {low!r}D) * {resolution / (high - low)!r}D"


def _centroid_aggregates(bounds: Bounds) -> list:
    """Build aggregates for the request count and mean position. Fixed-point sums make them independent of row order."""
    aggregates = [F.count("*").alias("requests")]
    for axis, (low, high) in bounds._asdict().items():
        scaled_mean_sql = f"sum(floor({_scale_coordinate_sql(axis, bounds, _UNITS_PER_AXIS)} + 0.5D)) / count(*)"
        mean_sql = f"{low!r}D + {scaled_mean_sql} * {(high - low) / _UNITS_PER_AXIS!r}D"
        aggregates.append(
            F.expr(f"least(greatest({mean_sql}, min({axis})), max({axis})) AS {axis}")
        )
    return aggregates


def _init_centroids(
    points: DataFrame, num_clusters: int, bounds: Bounds
) -> list[Position]:
    cell_keys = [
        F.expr(f"floor({_scale_coordinate_sql(axis, bounds, _GRID_CELLS_PER_AXIS)})")
        for axis in bounds._fields
    ]
    grid = (
        points.groupBy(*cell_keys)
        .agg(*_centroid_aggregates(bounds))
        .select(*bounds._fields, "requests")
    )
    cells = np.array(sorted(grid.collect()), dtype=float)
    if not len(cells):
        return []
    positions, weights = cells[:, :2], cells[:, 2]
    centroids = compute_centroids(
        positions, weights, compute_initial_labels(positions, weights, num_clusters)
    )
    return [tuple(centroid) for centroid in centroids.tolist()]


def _assign_clusters(points: DataFrame, centroids: list[Position]) -> DataFrame:
    """Add each point's nearest centroid as ``centre`` and its squared distance as ``error``. Ties use the lowest index."""
    squared_distances_sql = ", ".join(
        f"(latitude - {y!r}D) * (latitude - {y!r}D) + (longitude - {x!r}D) * (longitude - {x!r}D)"
        for y, x in centroids
    )
    centroids_sql = ", ".join(f"array({y!r}D, {x!r}D)" for y, x in centroids)
    return (
        points.selectExpr("*", f"array({squared_distances_sql}) AS errors")
        .selectExpr(
            "*",
            "array_min(errors) AS error",
            "int(array_position(errors, array_min(errors))) AS center_id",
        )
        .selectExpr("*", f"element_at(array({centroids_sql}), center_id) AS centre")
    )


def _find_farthest_points(assignments: DataFrame, num_points: int) -> list[Position]:
    """Return the distinct positions farthest from their centroids, used to seed missing clusters."""
    if num_points == 0:
        return []
    candidates = (
        assignments.filter("error > 0")
        .select("latitude", "longitude", "error")
        .distinct()
    )
    return [
        tuple(row[:2])
        for row in candidates.orderBy(F.desc("error"), "latitude", "longitude").take(
            num_points
        )
    ]


def run_demand_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20 demand centers for stationing crews close to most complaints."""
    return demand_centers(read_requests(spark, data_dir))
