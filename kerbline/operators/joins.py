"""Helpers for null-safe joins and size-checked broadcast joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from kerbline.sources.scratch import checkpoint_with_metrics

BROADCAST_BYTES = 64 * 2**20


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join with null-safe equality. The join keys appear once in the result."""
    key_aliases = {name: f"right_{name}" for name in on}
    condition = " AND ".join(
        f"{name} <=> {alias}" for name, alias in key_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


def total_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of ``rows``, erring on the high side."""
    row_bytes_sql = " + ".join(
        _byte_size_sql(f"`{field.name}`", field.dataType) for field in rows.schema
    )
    return F.expr(f"coalesce(sum({row_bytes_sql}), 0)")


def _byte_size_sql(value: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _byte_size_sql(f"{value}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        item_bytes_sql = _byte_size_sql("item", data_type.elementType)
        return f"coalesce(aggregate({value}, 16L, (so_far, item) -> so_far + {item_bytes_sql}), 16L)"
    if isinstance(data_type, StringType | BinaryType):
        return f"16L + coalesce(octet_length({value}), 0)"
    return "16L"


def broadcast_if_small(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if the size from :func:`total_bytes` is within the limit; otherwise use a shuffle join."""
    return F.broadcast(rows) if size_bytes <= BROADCAST_BYTES else rows


def prepare_lookup_table(rows: DataFrame) -> DataFrame:
    """Checkpoint and measure the smaller side of a join, and mark it for broadcast if it is small enough.

    Spark cannot tell at planning time that an aggregate of a large table is small, and has already shuffled
    the other side by the time runtime statistics are available. A table too large to broadcast still benefits:
    Spark only splits a skewed partition when there is no aggregation between the shuffle and the join.
    """
    return broadcast_if_small(*checkpoint_with_metrics(rows, total_bytes(rows)))


def compute_per_distinct_input(
    rows: DataFrame,
    input_cols: Sequence[str],
    add_columns: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add expensive columns that depend only on ``input_cols`` by computing them once per distinct input and joining back."""
    return join_null_safe(
        rows,
        prepare_lookup_table(add_columns(rows.select(*input_cols).distinct())),
        input_cols,
    )
