"""Gap filling for daily time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_missing_days(daily: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and ``day``, from the earliest to the latest date across all groups.

    The remaining columns are treated as counts and zero-filled on the added days. ``daily`` is scanned three times.
    """
    count_cols = [name for name in daily.columns if name not in (*group_cols, "day")]
    date_range = daily.agg(F.expr("sequence(min(day), max(day))")).scalar()
    groups = daily.select(*group_cols).distinct() if group_cols else daily.limit(1)
    zero_counts = groups.select(*group_cols, date_range.alias("days")).selectExpr(
        *group_cols, "explode(days) AS day", *(f"0L AS {name}" for name in count_cols)
    )
    return (
        daily.unionByName(zero_counts)
        .groupBy(*group_cols, "day")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
