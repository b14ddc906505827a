"""Point-in-polygon lookup that treats latitude and longitude as planar coordinates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.geo import grid_cell
from kerbline.operators.joins import prepare_lookup_table

_CELLS_ACROSS_POLYGON = 8
_SMALLEST_POLYGON_DEGREES = 1e-5

# Ray casting test: true if an eastward ray from the point crosses the edge.
_RAY_CROSSES_EDGE_SQL = """(edge.y1 > latitude) != (edge.y2 > latitude)
    AND longitude < (edge.x2 - edge.x1) * (latitude - edge.y1) / (edge.y2 - edge.y1) + edge.x1"""


def with_containing_area(
    points: DataFrame, areas: DataFrame, label_cols: Sequence[str]
) -> DataFrame:
    """Add ``area``, a struct of the ``label_cols`` of the polygon containing each point (even-odd rule).

    ``area`` is null if no polygon matches. If several match, the one whose labels sort first is used. A
    ``boundary`` with fewer than three vertices or a missing coordinate is ignored. Points must have
    valid latitudes and longitudes.

    Points are joined to a grid index in which each cell lists only the edges relevant to it. The index
    has one row per cell, so the join never duplicates a point and needs no aggregation afterwards.
    """
    has_finite_coords = "forall(boundary, corner -> abs(corner.latitude) + abs(corner.longitude) < double('inf'))"
    polygons = areas.filter(f"size(boundary) >= 3 AND {has_finite_coords}").selectExpr(
        f"struct({', '.join(label_cols)}) AS area",
        "boundary",
        *(
            f"greatest(least(array_{bound}(boundary.{axis}), {limit}), -{limit}) AS {bound}_{axis}"
            for axis, limit in (("latitude", 90), ("longitude", 180))
            for bound in ("min", "max")
        ),
    )
    # Sizing cells by the root mean square extent keeps the index at about a hundred cells per polygon.
    extent = "greatest(max_latitude - min_latitude, max_longitude - min_longitude)"
    rms_extent = polygons.selectExpr(f"sqrt(avg(pow({extent}, 2)))").first()[0] or 0
    cells_per_degree = _CELLS_ACROSS_POLYGON / max(
        rms_extent, _SMALLEST_POLYGON_DEGREES
    )

    index = prepare_lookup_table(_build_grid_index(polygons, cells_per_degree))
    cell_cols = {
        "cell_y": grid_cell("latitude", cells_per_degree),
        "cell_x": grid_cell("longitude", cells_per_degree),
    }
    matches_sql = f"filter(candidates, candidate -> size(filter(candidate.edges, edge -> {_RAY_CROSSES_EDGE_SQL})) % 2 = 1)"
    return (
        points.withColumns(cell_cols)
        .join(index, list(cell_cols), "left")
        .selectExpr(*points.columns, f"get({matches_sql}, 0).area AS area")
    )


def _build_grid_index(polygons: DataFrame, cells_per_degree: float) -> DataFrame:
    def cell_range(axis: str):
        return F.sequence(
            grid_cell(f"min_{axis}", cells_per_degree),
            grid_cell(f"max_{axis}", cells_per_degree),
        )

    def cell_sql(degrees: str) -> str:
        return f"floor({degrees} * {cells_per_degree!r}D)"

    edges = """zip_with(boundary, concat(slice(boundary, 2, size(boundary)), slice(boundary, 1, 1)),
        (a, b) -> struct(a.latitude AS y1, a.longitude AS x1, b.latitude AS y2, b.longitude AS x2))"""
    is_candidate_edge = f"""cell_y BETWEEN {cell_sql('least(edge.y1, edge.y2)')} AND {cell_sql('greatest(edge.y1, edge.y2)')}
        AND cell_x <= {cell_sql('greatest(edge.x1, edge.x2)')}"""
    return (
        polygons.withColumn("edges", F.expr(edges))
        .withColumn("cell_y", F.explode(cell_range("latitude")))
        .withColumn("cell_x", F.explode(cell_range("longitude")))
        .withColumn("edges", F.expr(f"filter(edges, edge -> {is_candidate_edge})"))
        .groupBy("cell_y", "cell_x")
        .agg(
            F.sort_array(F.collect_list(F.struct("area", "edges"))).alias("candidates")
        )
    )
