"""Exact quantiles for groups of any size.

Spark's ``percentile`` keeps every distinct value of a group in the memory of one task. Here, a first
scan builds a coarse histogram per group and finds the few buckets that contain the target ranks.
A second scan processes only those buckets. Both scans aggregate before they shuffle.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    prepare_lookup_table,
    total_bytes,
)
from kerbline.sources.scratch import checkpoint_rows, checkpoint_with_metrics

# Fourth roots give narrow buckets where durations are short and dense, and only 1,270 buckets for 30 days.
_INITIAL_BUCKET_SQL = "floor(sqrt(sqrt(greatest(value, 0))))"

# A refined bucket is keyed by its lower bound, so sub-buckets of different buckets never collide.
_REFINED_BUCKET_SQL = "value - (value - low) % ((high - low) div 4096 + 1)"


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    max_bucket_rows: int = 50_000,
) -> DataFrame:
    """Return one row per group, with its ``size`` and a double column for each name in ``quantiles``.

    Quantile q is the value at index ``q * (size - 1)`` of the sorted values, with linear interpolation.
    ``value_col`` must be a non-null bigint column. Null keys form their own groups.
    Buckets with more than ``max_bucket_rows`` rows are refined before sorting, without rescanning the input.
    """
    values = _assign_buckets(df, by, value_col)
    return _compute_quantiles_from_buckets(
        values,
        _build_histogram(_aggregate_buckets(values, by), by),
        by,
        _to_fractions(quantiles),
        max_bucket_rows,
    )


def cube_quantiles(
    df: DataFrame,
    dimensions: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    max_bucket_rows: int = 50_000,
) -> DataFrame:
    """Compute :func:`exact_quantiles` for every subset of the dimensions.

    Each grouping set is identified by its ``level``, as in :func:`expand_grouping_levels`.

    Buckets are the same at every level, so the finest-grained histogram is built once and rolled up. The second
    scan replicates a row only to the levels where its bucket contains a target rank.
    """
    fractions = _to_fractions(quantiles)
    by = ["level", *dimensions]
    values = _assign_buckets(df, dimensions, value_col)
    base_buckets = checkpoint_rows(_aggregate_buckets(values, dimensions)).withColumn(
        "cell", F.struct(*dimensions)
    )
    expanded_buckets = expand_grouping_levels(base_buckets, dimensions)
    rolled_up = expanded_buckets.groupBy(*by, "below", "bucket").agg(
        *(F.sum(name).alias(name) for name in ("copies", "row_count")),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    targets = prepare_lookup_table(
        _build_histogram(rolled_up, by).filter(_contains_quantile_sql(fractions))
    )
    levels_by_bucket = (
        join_null_safe(
            expanded_buckets.select(*by, "bucket", "cell"), targets, [*by, "bucket"]
        )
        .groupBy("cell", "bucket")
        .agg(F.collect_list("level").alias("levels"))
        .select("cell.*", "bucket", "levels")
    )
    values = join_null_safe(
        values, prepare_lookup_table(levels_by_bucket), [*dimensions, "bucket"]
    )
    return _compute_quantiles_from_buckets(
        expand_grouping_levels(values, dimensions, "levels"),
        targets,
        by,
        fractions,
        max_bucket_rows,
    )


def expand_grouping_levels(
    df: DataFrame, dimensions: Sequence[str], levels_col: str | None = None
) -> DataFrame:
    """Replicate each row once per grouping ``level``, setting the rolled-up dimensions to null.

    Levels come from the array column ``levels_col`` and default to all levels. A level is a bitmask of
    the rolled-up dimensions, with the last dimension as the least significant bit.
    """
    expanded = df.withColumn(
        "level",
        F.explode(F.expr(levels_col or f"sequence(0, {2 ** len(dimensions) - 1})")),
    )
    dimension_exprs = {
        name: f"if(level & {2**bit} = 0, {name}, NULL)"
        for bit, name in enumerate(reversed(dimensions))
    }
    return expanded.withColumns(
        {name: F.expr(expr) for name, expr in dimension_exprs.items()}
    )


def _to_fractions(quantiles: Mapping[str, float]) -> dict[str, Fraction]:
    if not all(0 <= quantile <= 1 for quantile in quantiles.values()):
        raise ValueError("quantiles must lie between 0 and 1")
    return {name: Fraction(str(quantile)) for name, quantile in quantiles.items()}


def _contains_quantile_sql(fractions: Mapping[str, Fraction]) -> str:
    return " OR ".join(
        _contains_rank_sql(rank)
        for fraction in fractions.values()
        for rank in _bounding_ranks_sql(fraction)
    )


def _assign_buckets(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    values = df.selectExpr(*by, f"{value_col} AS value", "1L AS copies", "0L AS below")
    return values.withColumn("bucket", F.expr(_INITIAL_BUCKET_SQL))


def _compute_quantiles_from_buckets(
    values: DataFrame,
    buckets: DataFrame,
    by: Sequence[str],
    fractions: Mapping[str, Fraction],
    max_bucket_rows: int,
) -> DataFrame:
    contains_quantile = _contains_quantile_sql(fractions)
    while True:
        targets = buckets.filter(contains_quantile).drop("copies")
        targets, max_row_count, target_bytes = checkpoint_with_metrics(
            targets, F.max("row_count"), total_bytes(targets)
        )
        values = values.select(*by, "bucket", "value", "copies")
        values = join_null_safe(
            values, broadcast_if_small(targets, target_bytes), [*by, "bucket"]
        )
        if (max_row_count or 0) <= max_bucket_rows:
            break
        value_counts = values.groupBy(*by, "size", "below", "low", "high", "value").agg(
            F.sum("copies").alias("copies")
        )
        values = checkpoint_rows(value_counts).withColumn(
            "bucket", F.expr(_REFINED_BUCKET_SQL)
        )
        buckets = _with_rank_offsets(
            _aggregate_buckets(values, [*by, "size"]), [*by, "size"], "bucket"
        )

    quantile_cols = [
        F.expr(_interpolation_sql(fraction)).alias(name)
        for name, fraction in fractions.items()
    ]
    return (
        _with_rank_offsets(values, by, "value")
        .filter(contains_quantile)
        .groupBy(*by, "size")
        .agg(*quantile_cols)
    )


def _aggregate_buckets(values: DataFrame, by: Sequence[str]) -> DataFrame:
    return values.groupBy(*by, "below", "bucket").agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("row_count"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _build_histogram(bucket_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    return _with_rank_offsets(bucket_counts, by, "bucket").withColumn(
        "size", F.sum("copies").over(Window.partitionBy(*by))
    )


def _with_rank_offsets(df: DataFrame, by: Sequence[str], order_col: str) -> DataFrame:
    """Update ``below`` from the count of values before a row's parent bucket to the count before the row itself."""
    running_total = f"sum(copies) OVER (PARTITION BY {', '.join(by)}, below ORDER BY {order_col} ROWS UNBOUNDED PRECEDING)"
    # Each group has few target buckets, so one shuffle by group serves both this window and downstream steps.
    return df.repartition(*by).withColumn(
        "below", F.expr(f"below + {running_total} - copies")
    )


def _bounding_ranks_sql(fraction: Fraction) -> tuple[str, str]:
    """Build SQL for the 0-based floor and ceiling ranks of a quantile, using integer arithmetic."""
    scaled = f"(size - 1) * {fraction.numerator}"
    return (
        f"{scaled} div {fraction.denominator}",
        f"({scaled} + {fraction.denominator - 1}) div {fraction.denominator}",
    )


def _contains_rank_sql(rank: str) -> str:
    return f"(below <= {rank} AND {rank} < below + copies)"


def _interpolation_sql(fraction: Fraction) -> str:
    lower, upper = (
        f"max(if({_contains_rank_sql(rank)}, value, NULL))"
        for rank in _bounding_ranks_sql(fraction)
    )
    weight = f"(size - 1) * {fraction.numerator} % {fraction.denominator} / {fraction.denominator}"
    return f"{lower} + ({upper} - {lower}) * ({weight})"
