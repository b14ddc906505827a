"""Wall-clock time arithmetic, independent of the session time zone and daylight saving time."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
SECOND = 1_000_000
HOUR = 3600 * SECOND
DAY = 24 * HOUR


def day_of(column: str) -> Column:
    return F.expr(f"cast({column} AS date)")


def month_of(column: str) -> Column:
    """Truncate to the first day of the calendar month."""
    return F.trunc(day_of(column), "month")


def midnight(day: date) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()}'")


def micros_between(start: str, end: str) -> Column:
    """Return ``end - start`` in microseconds. Avoids ``timestampdiff``, which applies the session time zone."""
    return F.expr(f"({end} - {start}) div INTERVAL '0.000001' SECOND")


def epoch_micros(column: str) -> Column:
    return micros_between("TIMESTAMP_NTZ '1970-01-01'", column)


def hour_bucket(column: str) -> Column:
    """Return an hourly bucket index that is monotonically non-decreasing over time."""
    return F.call_function("div", epoch_micros(column), F.lit(HOUR))


def within_days(timestamp: Column, start_date: date, end_date: date) -> Column:
    """Check that a timestamp falls within an inclusive date range.

    To match the source API, the range runs from 00:00:00 on ``start_date`` to exactly 23:59:59 on ``end_date``.
    """
    if start_date > end_date:
        raise ValueError(
            f"the range starts on {start_date}, after its end on {end_date}"
        )
    return timestamp.between(
        midnight(start_date), F.expr(f"TIMESTAMP_NTZ '{end_date.isoformat()} 23:59:59'")
    )
