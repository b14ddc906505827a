"""Repair CSV rows whose values are shifted into the wrong columns.

A download that appends pages without enforcing a column order writes some row ranges in a different order:
fields that first appear late in a page end up after the others. No data is lost, so the repair only has to
infer that order. Each candidate layout is scored by how well the values match their expected kinds, and
the best one is applied if it clearly improves the score and leaves almost no values misplaced.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.rules import STATUSES, UNSPECIFIED
from kerbline.operators.joins import prepare_lookup_table
from kerbline.operators.projection import with_column_no_pushdown
from kerbline.schema import KEY, VALUE_COLUMNS
from kerbline.sources.scratch import checkpoint_rows
from kerbline.sources.tables import read_borough_names, read_table

# Expected value kind for each non-key column.
_EXPECTED_KINDS = {
    "created_date": "time",
    "closed_date": "time",
    "agency": "text",
    "complaint_type": "text",
    "descriptor": "text",
    "location_type": "text",
    "borough": "borough",
    "incident_zip": "zip",
    "status": "status",
    "latitude": "latitude",
    "longitude": "longitude",
}
_NUM_VALUE_COLUMNS = len(VALUE_COLUMNS)

# A classified value scores 1 in a matching column and -1 elsewhere. This is both the minimum improvement a layout
# must make and its maximum shortfall from a perfect score, which allows for swapped coordinates.
_TWO_VALUE_COST = 4
_CITY_MARGIN_DEGREES = 0.5


def _candidate_layouts_sql() -> str:
    """Build a SQL array of candidate layouts, each mapping every column to the source index of its value.

    Any contiguous range of columns starting at or before ``status`` may have moved to the end. ``closed_date``,
    which open requests lack, may have moved after that range.
    """
    status_idx = VALUE_COLUMNS.index("status")
    closed_idx = VALUE_COLUMNS.index("closed_date")
    orders = [
        (*range(start), *range(end, _NUM_VALUE_COLUMNS), *range(start, end))
        for start in range(status_idx, -1, -1)
        for end in range(start + 1, _NUM_VALUE_COLUMNS)
    ]
    orders += [
        (*(idx for idx in order if idx != closed_idx), closed_idx) for order in orders
    ]
    layouts = [
        f"array{tuple(map(order.index, range(_NUM_VALUE_COLUMNS)))}"
        for order in dict.fromkeys(orders)
    ]
    return f"array({', '.join(layouts)})"


def repair_shifted_rows(
    staged: DataFrame, boroughs: Sequence[str], zip_areas: DataFrame
) -> DataFrame:
    """Return all staged rows as raw strings, with shifted values realigned. Values are never modified or imputed.

    ``repair`` is 'repaired', 'intact', or 'unresolved' for a row with several misplaced values that no
    layout explains. When blanks cause a tie between layouts, the one that fits the most other rows in the
    download is chosen. Every value of every row is checked, since two shifts can cancel out in any one column.
    Swapped coordinates alone are a source data error, so those rows count as intact.
    """
    rows = staged.select("row_no", KEY, F.array(*VALUE_COLUMNS).alias("raw"))
    rows = checkpoint_rows(
        rows.withColumn(
            "kinds", F.transform("raw", _build_value_classifier(boroughs, zip_areas))
        )
    )
    repairs = _resolve_repairs(
        rows.groupBy("kinds").agg(F.count("*").alias("row_count"))
    )
    realigned = [
        f"raw[coalesce(layout[{idx}], {idx})] AS {name}"
        for idx, name in enumerate(VALUE_COLUMNS)
    ]
    return rows.join(prepare_lookup_table(repairs), "kinds").selectExpr(
        "row_no", KEY, *realigned, "repair"
    )


def _resolve_repairs(patterns: DataFrame) -> DataFrame:
    """Choose the ``layout`` and ``repair`` status per ``kinds`` pattern. Even large downloads have few patterns."""
    patterns = checkpoint_rows(_with_best_layouts(patterns))
    votes = patterns.selectExpr(
        "explode(best) AS option", "1000 * row_count div size(best) AS vote"
    )
    vote_totals = votes.groupBy("option").agg(F.sum("vote").alias("votes"))
    layout_ranking = vote_totals.agg(
        F.expr("sort_array(collect_list(struct(-votes, option))).option")
    ).scalar()
    return patterns.withColumn("preference", layout_ranking).selectExpr(
        "kinds",
        f"get({_candidate_layouts_sql()}, get(array_intersect(preference, best), 0)) AS layout",
        "CASE WHEN size(best) > 0 THEN 'repaired' WHEN misplaced > 1 THEN 'unresolved' ELSE 'intact' END AS repair",
    )


def _with_best_layouts(patterns: DataFrame) -> DataFrame:
    """Add the ``misplaced`` value count and the indices of the ``best`` layouts that meet the score threshold."""
    expected = (
        f"array({', '.join(repr(_EXPECTED_KINDS[name]) for name in VALUE_COLUMNS)})"
    )

    def build_score_sql(layout: str) -> str:
        matches = (
            f"transform({layout}, (source, place) -> kinds[source] = {expected}[place])"
        )
        return f"aggregate({matches}, 0, (total, fits) -> total + coalesce(2 * int(fits) - 1, 0))"

    scores = F.expr(
        f"transform({_candidate_layouts_sql()}, layout -> {build_score_sql('layout')})"
    )
    base = build_score_sql(f"sequence(0, {_NUM_VALUE_COLUMNS - 1})")
    cutoff = f"greatest(array_max(scores), {base} + {_TWO_VALUE_COST}, size(array_compact(kinds)) - {_TWO_VALUE_COST})"
    is_swapped = " AND ".join(
        f"{kind} IN ('latitude', 'longitude')"
        for kind in ("kind", f"{expected}[place]")
    )
    scored = with_column_no_pushdown(
        with_column_no_pushdown(patterns, "scores", scores), "bar", F.expr(cutoff)
    )
    return scored.selectExpr(
        *patterns.columns,
        f"size(filter(kinds, (kind, place) -> kind != {expected}[place] AND NOT ({is_swapped}))) AS misplaced",
        "filter(sequence(0, size(scores) - 1), option -> scores[option] = bar) AS best",
    )


def _build_value_classifier(
    boroughs: Sequence[str], zip_areas: DataFrame
) -> Callable[[Column], Column]:
    """Build a function that maps a raw value to its kind, or to null for blanks and free text."""
    vertices = zip_areas.selectExpr("inline(boundary)").filter(
        "abs(latitude) <= 90 AND abs(longitude) <= 180"
    )
    south, north, west, east = vertices.selectExpr(
        f"min(latitude) - {_CITY_MARGIN_DEGREES}",
        f"max(latitude) + {_CITY_MARGIN_DEGREES}",
        f"min(longitude) - {_CITY_MARGIN_DEGREES}",
        f"max(longitude) + {_CITY_MARGIN_DEGREES}",
    ).first()

    def classify_value(value: Column) -> Column:
        degrees = F.when(value.rlike(r"\A *-?[0-9]+\.[0-9]"), value.try_cast("double"))
        return (
            F.when(value.isin(*boroughs, UNSPECIFIED), "borough")
            .when(value.isin(*STATUSES), "status")
            .when(value.rlike(r"\A[0-9]{5}\z"), "zip")
            .when(value.rlike(r"\A *[0-9]{4}-[0-9]{2}-[0-9]{2}"), "time")
            .when(degrees.between(F.lit(south), F.lit(north)), "latitude")
            .when(degrees.between(F.lit(west), F.lit(east)), "longitude")
        )

    return classify_value


def run_repair_shifted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staging table and repair its shifted rows for loading."""
    staged = read_table(spark, data_dir, "staged_rows")
    return repair_shifted_rows(
        staged,
        read_borough_names(spark, data_dir),
        read_table(spark, data_dir, "zip_areas"),
    )
