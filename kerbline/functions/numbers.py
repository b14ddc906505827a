"""Ratios rounded to two decimal places without floating-point arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_wide_decimal(value: Column | str) -> Column:
    """Cast to decimal(32,0), which is wide enough to hold the product of two row counts."""
    return (F.col(value) if isinstance(value, str) else value).cast("decimal(32,0)")


def rounded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient of two integers as decimal(12,2), rounded half away from zero; null for a zero denominator.

    Integer division truncates to three decimal places, which never moves a value across a rounding midpoint.
    Decimal or floating-point division would round the intermediate result, causing double rounding.
    """
    thousandths = F.call_function(
        "div",
        to_wide_decimal(numerator) * 1000,
        to_wide_decimal(F.nullifzero(denominator)),
    )
    return (thousandths.cast("decimal(19,0)") / 1000).cast("decimal(12,2)")


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``100 * part / total``, rounded as in :func:`rounded_ratio`."""
    return rounded_ratio(to_wide_decimal(part) * 100, total)


def share_ratio(part: str, total: str, base_part: str, base_total: str) -> Column:
    """Return ``(part / total) / (base_part / base_total)``, rounding only the final result."""
    return rounded_ratio(
        to_wide_decimal(part) * to_wide_decimal(base_total),
        to_wide_decimal(total) * to_wide_decimal(base_part),
    )
