"""Shared business rules, defined once to keep metrics consistent across analyses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.functions.times import DAY, micros_between

# Values with a special meaning in the source data.
UNSPECIFIED = "Unspecified"
HEAT_COMPLAINT_TYPE = "HEAT/HOT WATER"
IN_PROGRESS = "In Progress"
CLOSED = "Closed"
STATUSES = ("Open", IN_PROGRESS, "Dispatched", "On Hold", CLOSED)

# Closures that take this long or longer are excluded from response time metrics.
MAX_CLOSURE_DURATION = 30 * DAY


def has_text(column: str) -> Column:
    """Check that the value is neither null nor an empty string."""
    return F.expr(f"{column} IS NOT NULL AND {column} != ''")


def has_known_borough() -> Column:
    """Check that the borough is not null, '' or 'Unspecified'. A misspelt name counts as a distinct borough."""
    return F.expr(f"borough IS NOT NULL AND borough NOT IN ('', '{UNSPECIFIED}')")


def has_created_date() -> Column:
    return F.expr("created_date IS NOT NULL")


def has_valid_zip() -> Column:
    """Check that the ZIP code is exactly five ASCII digits."""
    return F.expr(r"incident_zip IS NOT NULL AND incident_zip RLIKE r'\A[0-9]{5}\z'")


def is_heat_complaint() -> Column:
    return F.expr(f"complaint_type = '{HEAT_COMPLAINT_TYPE}'")


def has_valid_coordinates() -> Column:
    """Check that the coordinates are in range and not the placeholder (0, 0). Null and NaN fail the range check."""
    return F.expr(
        "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)"
    )


def closure_duration_micros() -> Column:
    """Return the microseconds from creation to closure, or null if either date is missing."""
    return micros_between("created_date", "closed_date")


def is_valid_closure() -> Column:
    """Check that the request closed at or after creation and in less than 30 days, regardless of status."""
    return F.expr(
        f"closed_date >= created_date AND closed_date - created_date < INTERVAL {MAX_CLOSURE_DURATION // DAY} DAYS"
    )


def has_consistent_dates() -> Column:
    """Check that ``created_date`` is present and ``closed_date`` is either null or no earlier than it."""
    return F.expr(
        "created_date IS NOT NULL AND (closed_date IS NULL OR closed_date >= created_date)"
    )
