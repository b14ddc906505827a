"""Operations ordered by a bigint id that avoid sorting a whole table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BLOCK_BITS = 22
_SLICE_BITS = 16


def with_running_total(
    df: DataFrame,
    output_col: str,
    value_col: str,
    order_col: str,
    by: Sequence[str] = (),
    order_bits: int = 64,
) -> DataFrame:
    """Add an inclusive running total of ``value_col``.

    Group keys must be non-null, and ``order_col`` must be unique within each group.

    Rows are summed within blocks of consecutive ids, then offset by the total of the preceding blocks,
    which is computed recursively. Three levels cover 64 bits regardless of the id distribution.
    """
    if order_bits <= _BLOCK_BITS:
        return df.withColumn(
            output_col,
            F.sum(value_col).over(Window.partitionBy(*by).orderBy(order_col)),
        )
    block_col = f"{order_col}_block"
    blocked_df = df.withColumn(block_col, F.shiftright(order_col, _BLOCK_BITS))
    totals = blocked_df.groupBy(*by, block_col).agg(F.sum(value_col).alias(value_col))
    totals = with_running_total(
        totals, output_col, value_col, block_col, by, order_bits - _BLOCK_BITS
    )
    offsets = totals.selectExpr(
        *by, block_col, f"{output_col} - {value_col} AS carried"
    )
    block_running_total = F.sum(value_col).over(
        Window.partitionBy(*by, block_col).orderBy(order_col)
    )
    return blocked_df.join(offsets, [*by, block_col]).select(
        *df.columns, (block_running_total + F.col("carried")).alias(output_col)
    )


def slice_by_position(
    df: DataFrame, order_col: str, start: int, length: int
) -> DataFrame:
    """Return ``length`` rows from the 1-based ``position`` ``start``, ordered by a unique id that may have gaps.

    A small offset runs as a top-k query. For a large offset, row counts per id block locate the start
    first, so the preceding rows are filtered out instead of being sorted and skipped.
    """
    if start < 1 or length < 0:
        raise ValueError("a slice starts at 1 or later and has no negative length")
    offset = start - 1
    if offset >= 2**_SLICE_BITS:
        blocks = df.groupBy(F.shiftright(order_col, _SLICE_BITS).alias("block")).agg(
            F.count("*").alias("size")
        )
        blocks = with_running_total(
            blocks, "through", "size", "block", order_bits=64 - _SLICE_BITS
        )
        last_block, skipped_count = (
            blocks.filter(F.col("through") <= offset)
            .agg(F.max("block"), F.max("through"))
            .first()
        )
        if skipped_count is not None:
            df = df.filter(F.col(order_col) > ((last_block + 1) << _SLICE_BITS) - 1)
        offset = min(offset - (skipped_count or 0), 2**_SLICE_BITS)
    position = F.row_number().over(Window.orderBy(order_col)).cast("bigint") + (
        start - 1
    )
    return (
        df.orderBy(order_col)
        .offset(offset)
        .limit(length)
        .select(position.alias("position"), *df.columns)
    )


def compute_id_ranges(
    df: DataFrame, id_col: str, num_ranges: int
) -> list[tuple[int, int]]:
    """Split the ids into at most ``num_ranges`` contiguous, inclusive ranges with roughly equal row counts."""
    if num_ranges < 1:
        raise ValueError("there must be at least one part")
    fractions = [i / num_ranges for i in range(1, num_ranges + 1)]
    min_id, max_id, split_points = df.agg(
        F.min(id_col), F.max(id_col), F.percentile_approx(id_col, fractions)
    ).first()
    if min_id is None:
        return []
    upper_bounds = sorted(
        {point for point in split_points[:-1] if min_id <= point < max_id} | {max_id}
    )
    return list(zip([min_id, *(bound + 1 for bound in upper_bounds)], upper_bounds))
