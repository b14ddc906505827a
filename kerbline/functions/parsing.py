"""Strict parsers for raw strings. Invalid values become null instead of raising an error.

Spark's casts alone are too permissive: they parse '2024-01-05T1' as 01:00 and '1d' as a number.
Each parser therefore validates the format with a regex first and relies on the cast only for range checks.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats, ignoring leading and trailing spaces.
_KEY_PATTERN = r"[+-]?[0-9]++(?:\.0*+)?"
_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
)
_NUMBER_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def _full_match_sql(column: str, pattern: str) -> str:
    return rf"`{column}` RLIKE r'\A *+{pattern} *+\z'"


def parse_key(column: str) -> Column:
    """Parse a 64-bit integer key: '007.0' becomes 7 and '7.5' becomes null."""
    return F.expr(
        f"if({_full_match_sql(column, _KEY_PATTERN)}, try_cast(substring_index(`{column}`, '.', 1) AS bigint), NULL)"
    )


def parse_time(column: str) -> Column:
    """Parse a valid timestamp with a 'T' or space separator and up to six fractional-second digits."""
    return F.expr(
        f"if({_full_match_sql(column, _TIMESTAMP_PATTERN)}, try_cast(`{column}` AS timestamp_ntz), NULL)"
    )


def parse_number(column: str) -> Column:
    """Parse a finite double in decimal notation, with an optional sign and exponent."""
    cast_sql = f"try_cast(`{column}` AS double)"
    return F.expr(
        f"if({_full_match_sql(column, _NUMBER_PATTERN)} AND abs({cast_sql}) < double('inf'), {cast_sql}, NULL)"
    )


def is_blank(column: str, or_separators: bool = False) -> Column:
    """Check whether a value is null, empty or only Unicode whitespace, including tabs and non-breaking spaces.

    If ``or_separators`` is true, U+001C to U+001F also count as whitespace.
    """
    char_class = r"\p{IsWhite_Space}" + (r"\x1C-\x1F" if or_separators else "")
    return F.expr(rf"coalesce(`{column}` RLIKE r'\A[{char_class}]*+\z', true)")


def is_unset(column: str) -> Column:
    """Check whether a value is null, empty or only ASCII spaces, which the parsers ignore."""
    return F.expr(f"coalesce(trim(`{column}`) = '', true)")
