"""Zip code segmentation by k-means on complaint type shares."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbline.functions.rules import has_text
from kerbline.sources.scratch import checkpoint_rows
from kerbline.sources.tables import empty_table, read_requests, read_table

_RESULT_TYPES = {
    "zip": "string",
    "requests": "bigint",
    "segment": "int",
    "distance": "double",
}
_MAX_ITERATIONS = 200


def cluster_zips_by_complaint_mix(
    requests: DataFrame,
    zip_areas: DataFrame,
    num_segments: int = 5,
    min_requests: int = 20,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Assign each zip area a ``segment`` and compute its ``distance`` to the segment centroid.

    Only zips with at least ``min_requests`` requests that have a complaint type are included. A zip's feature
    vector is each type's share of its requests. No other centroid is closer by more than ``tolerance``.
    Segments are numbered from 1, ordered by their lowest zip.
    """
    shares = checkpoint_rows(
        requests.filter(has_text("complaint_type"))
        .groupBy(F.col("incident_zip").alias("zip"), "complaint_type")
        .count()
        .join(zip_areas.select("zip"), "zip")
        .withColumn("requests", F.sum("count").over(Window.partitionBy("zip")))
        .filter(F.col("requests") >= min_requests)
        .selectExpr("zip", "requests", "complaint_type", "count / requests AS share")
    )
    if shares.isEmpty():
        return empty_table(requests.sparkSession, _RESULT_TYPES)
    assignments = _init_segment_assignments(shares, num_segments)
    for _ in range(_MAX_ITERATIONS):
        zip_distances = checkpoint_rows(
            _compute_centroid_distances(shares, assignments)
        )
        if zip_distances.filter(
            f"distance > array_min(distances) + {tolerance!r}"
        ).isEmpty():
            return zip_distances.select(*_RESULT_TYPES)
        assignments = _reassign_segments(zip_distances)
    raise RuntimeError(
        f"zips were still changing segments after {_MAX_ITERATIONS} passes"
    )


def _init_segment_assignments(shares: DataFrame, num_segments: int) -> DataFrame:
    """Start with one cluster and repeatedly bisect the one with the most dispersed type share, at that share's mean.

    All zips and types are considered, so there are fewer than ``num_segments`` clusters only if there are fewer
    distinct feature vectors.
    """
    assignments = checkpoint_rows(shares.selectExpr("zip", "0 AS label").distinct())
    for new_label in range(1, num_segments):
        cluster_sizes = assignments.groupBy("label").agg(F.count("*").alias("size"))
        best_split = (
            shares.join(assignments, "zip")
            .join(F.broadcast(cluster_sizes), "label")
            .groupBy("label", "complaint_type", "size")
            .agg(
                F.expr(
                    "round(sum(share * share) - sum(share) * sum(share) / size, 10) AS spread"
                ),
                F.expr("round(sum(share) / size, 10) AS mean"),
                F.expr("if(count(*) < size, 0, min(share)) AS low"),
                F.expr("max(share) AS high"),
            )
            .filter("low < high")
            .orderBy(F.desc("spread"), "label", "complaint_type")
            .first()
        )
        if not best_split:
            break
        threshold = (
            best_split.mean
            if best_split.low <= best_split.mean < best_split.high
            else best_split.low
        )
        above_threshold = shares.filter(
            (F.col("complaint_type") == best_split.complaint_type)
            & (F.col("share") > threshold)
        )
        label_sql = f"if(label = {best_split.label} AND share IS NOT NULL, {new_label}, label) AS label"
        assignments = checkpoint_rows(
            assignments.join(above_threshold, "zip", "left").selectExpr(
                "zip", label_sql
            )
        )
    return assignments


def _compute_centroid_distances(shares: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each zip's ``distances`` to all centroids, its ``segment``, and the ``distance`` to its own centroid.

    Feature vectors stay sparse: a squared distance is the centroid's squared norm, corrected for the zip's own types.
    """
    clusters = sorted(
        assignments.groupBy("label").agg(F.min("zip"), F.count("*")).collect(),
        key=lambda cluster: cluster[1],
    )
    mean_shares_sql = ", ".join(
        f"sum(if(label = {label}, share, 0)) / {size}" for label, _, size in clusters
    )
    labeled_shares = shares.join(assignments, "zip")
    centroids = checkpoint_rows(
        labeled_shares.groupBy("complaint_type").agg(
            F.expr(f"array({mean_shares_sql}) AS means")
        )
    )
    squared_norms = centroids.selectExpr(
        *(f"sum(means[{index}] * means[{index}])" for index in range(len(clusters)))
    ).first()
    distances_sql = ", ".join(
        f"sqrt(abs(round({squared_norm!r}D + sum(share * (share - 2 * means[{index}])), 14)))"
        for index, squared_norm in enumerate(squared_norms)
    )
    labels_sql = ", ".join(str(label) for label, _, _ in clusters)
    return (
        labeled_shares.join(centroids, "complaint_type")
        .groupBy(
            "zip",
            "requests",
            F.expr(f"int(array_position(array({labels_sql}), label)) AS segment"),
        )
        .agg(F.expr(f"array({distances_sql}) AS distances"))
        .withColumn("distance", F.expr("round(element_at(distances, segment), 9)"))
    )


def _reassign_segments(zip_distances: DataFrame) -> DataFrame:
    """Reassign each zip to its nearest centroid. A segment that would lose all its zips keeps the lowest one."""
    nearest_sql = "array_position(distances, array_min(distances))"
    window_sql = "OVER (PARTITION BY segment)"
    keep_segment_sql = f"bool_and({nearest_sql} != segment) {window_sql} AND zip = min(zip) {window_sql}"
    return zip_distances.selectExpr(
        "zip", f"if({keep_segment_sql}, segment, {nearest_sql}) AS label"
    )


def run_zip_complaint_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zip areas into five segments by their mix of complaint types."""
    return cluster_zips_by_complaint_mix(
        read_requests(spark, data_dir), read_table(spark, data_dir, "zip_areas")
    )
