"""Incremental updates to published counts from changed rows, without a full recompute."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_count_deltas(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit each changed row's ``columns`` with a ``complaint_count`` of 1, and any ``previous`` values with -1."""
    increment_sql = ", ".join([*columns, "1L AS complaint_count"])
    decrement_sql = ", ".join(
        [*(f"previous.{name} AS {name}" for name in columns), "-1L AS complaint_count"]
    )
    return changes.selectExpr(
        f"inline(if(previous IS NULL, array(struct({increment_sql})), array(struct({increment_sql}), struct({decrement_sql}))))"
    )


def apply_count_deltas(
    counts: DataFrame, deltas: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add deltas to each count column, dropping groups whose counts are all zero."""
    count_cols = [name for name in counts.columns if name not in group_cols]
    return (
        counts.unionByName(deltas)
        .groupBy(*group_cols)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .filter(" OR ".join(f"{name} != 0" for name in count_cols))
    )
