"""Geospatial analyses of requests. Only requests with valid coordinates are included."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.geo import grid_cell
from kerbline.functions.rules import (
    has_known_borough,
    has_text,
    is_heat_complaint,
    has_valid_coordinates,
)
from kerbline.operators.components import connected_components
from kerbline.operators.joins import prepare_lookup_table
from kerbline.operators.polygons import with_containing_area
from kerbline.operators.ranking import argmax
from kerbline.schema import KEY
from kerbline.sources.scratch import checkpoint_rows, checkpoint_with_metrics
from kerbline.sources.tables import read_requests, read_table

# Cell ids are assigned in row-major order with this stride.
_GRID_ROW_STRIDE = 2**32


def _count_by_grid_cell(
    requests: DataFrame, cells_per_degree: int, *group_cols: str
) -> DataFrame:
    cell_y = grid_cell("latitude", cells_per_degree)
    cell_x = grid_cell("longitude", cells_per_degree)
    return (
        requests.filter(has_valid_coordinates())
        .groupBy(cell_y.alias("cell_y"), cell_x.alias("cell_x"), *group_cols)
        .agg(F.count("*").alias("complaint_count"))
    )


def map_grid_density(
    requests: DataFrame, zoom_levels: Sequence[int] = (16, 128, 1024)
) -> DataFrame:
    """Return request count, heat complaint count and top complaint type per grid cell at each zoom level.

    Zoom levels are in cells per degree and must be powers of two, so coarser levels roll up from the finest.
    """
    if any(level < 1 or level.bit_count() != 1 for level in zoom_levels):
        raise ValueError("zoom levels must be powers of two")
    max_zoom = max(zoom_levels)
    parent_cell_exprs = [
        f"int(floor({axis} / ({max_zoom} div cells_per_degree))) AS {axis}"
        for axis in ("cell_y", "cell_x")
    ]
    cell_cols = ["cells_per_degree", "cell_y", "cell_x"]
    return (
        _count_by_grid_cell(requests, max_zoom, "complaint_type")
        .withColumn("cells_per_degree", F.explode(F.lit(list(zoom_levels))))
        .selectExpr(
            "cells_per_degree", *parent_cell_exprs, "complaint_type", "complaint_count"
        )
        .groupBy(*cell_cols, "complaint_type")
        .agg(F.sum("complaint_count").alias("of_type"))
        .groupBy(*cell_cols)
        .agg(
            F.sum("of_type").alias("complaint_count"),
            F.sum(F.when(is_heat_complaint(), F.col("of_type")).otherwise(0)).alias(
                "heat_count"
            ),
            argmax("complaint_type", "of_type", has_text("complaint_type")).alias(
                "top_type"
            ),
        )
    )


def hotspot_regions(
    requests: DataFrame, cells_per_degree: int = 256, density_factor: int = 2
) -> DataFrame:
    """Group dense grid cells that share a side or corner (8-connectivity) into regions.

    A cell is dense if its count is at least ``density_factor`` times the mean count of non-empty cells.
    Each region is identified by its first cell, ordered south to north and then west to east.
    """
    cells = _count_by_grid_cell(requests, cells_per_degree)
    threshold_expr = F.expr(
        f"({density_factor:d} * sum(complaint_count) + count(*) - 1) div greatest(count(*), 1)"
    )
    cells, threshold = checkpoint_with_metrics(cells, threshold_expr)
    dense_cells = cells.filter(F.col("complaint_count") >= threshold).selectExpr(
        "*", f"cell_y * {_GRID_ROW_STRIDE} + cell_x AS node"
    )

    # Offset 0 adds a self-loop, so isolated cells also form regions.
    offsets_sql = f"array(0, 1, {_GRID_ROW_STRIDE - 1}, {_GRID_ROW_STRIDE}, {_GRID_ROW_STRIDE + 1})"
    edges = (
        dense_cells.selectExpr("node AS a", f"explode({offsets_sql}) AS step")
        .selectExpr("a", "a + step AS b")
        .join(dense_cells.selectExpr("node AS b"), "b")
    )
    labelled = checkpoint_rows(dense_cells.join(connected_components(edges), "node"))
    regions = labelled.groupBy("component").agg(
        F.min_by("cell_y", "node").alias("region_y"),
        F.min_by("cell_x", "node").alias("region_x"),
        F.count("*").alias("region_cells"),
        F.sum("complaint_count").alias("region_requests"),
    )
    return labelled.join(prepare_lookup_table(regions), "component").drop(
        "component", "node"
    )


def locate_zip_area(
    requests: DataFrame, zip_areas: DataFrame, dated: bool = False
) -> DataFrame:
    """Spatially join requests to zip areas and flag whether each match fills in, confirms or contradicts the borough.

    If ``dated`` is true, append the request's ``created_date`` as the last column.
    """
    date_cols = ["created_date"] if dated else []
    points = requests.filter(has_valid_coordinates()).select(
        KEY, "borough", "latitude", "longitude", *date_cols
    )
    match_status = (
        F.when(F.expr("area IS NULL"), "outside")
        .when(~has_known_borough(), "filled")
        .when(F.expr("borough = area.borough"), "agrees")
        .otherwise("conflicts")
    )
    return with_containing_area(points, zip_areas, ["zip", "borough"]).select(
        KEY,
        F.expr("area.zip AS area_zip"),
        F.expr("area.borough AS area_borough"),
        match_status.alias("finding"),
        *date_cols,
    )


def run_map_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return density map cells at three zoom levels."""
    return map_grid_density(read_requests(spark, data_dir))


def run_hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-density grid cells grouped into hotspot regions."""
    return hotspot_regions(read_requests(spark, data_dir))


def run_locate_zip_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request's reported borough against the zip area polygons."""
    return locate_zip_area(
        read_requests(spark, data_dir), read_table(spark, data_dir, "zip_areas")
    )
