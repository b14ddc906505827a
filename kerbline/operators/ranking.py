"""Rankings and totals over pre-aggregated counts, so window functions never run on raw request rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.numbers import share_ratio
from kerbline.sources.scratch import checkpoint_with_metrics


def top_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, ranked from 1 in ``place``. Spark applies the limit before shuffling."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {limit:d}")


def argmax(value_col: str, score_col: str, condition: Column) -> Column:
    """Aggregate to the highest-scoring value among rows matching ``condition``, breaking ties by lowest value."""
    return F.min(
        F.when(condition, F.expr(f"struct(-{score_col}, {value_col} AS value)"))
    )["value"]


def with_grand_total(counts: DataFrame, output_col: str, count_col: str) -> DataFrame:
    """Add the grand total of ``count_col``, collected during checkpointing so the input is computed only once."""
    counts, total = checkpoint_with_metrics(counts, F.sum(count_col))
    return counts.withColumn(output_col, F.lit(total).cast("bigint"))


def with_overrepresentation(
    counts: DataFrame, area_col: str, category_col: str
) -> DataFrame:
    """Compare each area's category distribution with the citywide distribution.

    ``counts`` must have one row per area and category, with ``complaint_count``.
    Adds ``area_total``, ``category_total``, ``city_total`` and ``ratio``: the category's share within the
    area divided by its citywide share.
    """
    totals = {
        "area_total": F.sum("complaint_count").over(Window.partitionBy(area_col)),
        "category_total": F.sum("complaint_count").over(
            Window.partitionBy(category_col)
        ),
    }
    ratio = share_ratio("complaint_count", "area_total", "category_total", "city_total")
    return (
        with_grand_total(counts, "city_total", "complaint_count")
        .withColumns(totals)
        .withColumn("ratio", ratio)
    )
