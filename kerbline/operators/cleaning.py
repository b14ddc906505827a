"""Parsing of raw string columns into the typed twelve-column request schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.parsing import parse_key, parse_number, parse_time
from kerbline.schema import COLUMNS
from kerbline.sources.tables import read_table

PARSERS = {
    "unique_key": parse_key,
    "created_date": parse_time,
    "closed_date": parse_time,
    "latitude": parse_number,
    "longitude": parse_number,
}


def conform_to_raw_schema(
    df: DataFrame, strict: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Conform a DataFrame from any reader to the raw schema: ``keep``, then the twelve request columns as strings.

    Other columns are dropped. A missing column is filled with nulls, or raises ``ValueError`` if ``strict``.
    """
    missing_cols = [name for name in COLUMNS if name not in df.columns]
    if strict and missing_cols:
        raise ValueError(f"missing columns: {', '.join(missing_cols)}")
    return df.selectExpr(
        *keep,
        *(
            f"cast({'NULL' if name in missing_cols else name} AS string) AS {name}"
            for name in COLUMNS
        ),
    )


def clean(df: DataFrame, keep_empty_text: bool = False) -> DataFrame:
    """Parse the twelve raw columns into their types. Invalid keys, dates and numbers become null; no rows are dropped.

    CSV cannot distinguish '' from a missing value, so empty strings become null. JSON can, so API records
    are cleaned with ``keep_empty_text``. All other strings are unchanged, including the literal 'NA'.
    """
    cleaned_cols = {name: parse(name) for name, parse in PARSERS.items()}
    if not keep_empty_text:
        cleaned_cols |= {
            name: F.expr(f"nullif({name}, '')")
            for name in COLUMNS
            if name not in PARSERS
        }
    return df.withColumns(cleaned_cols)


def run_clean_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the staging table using the same parsing rules as ingestion."""
    return clean(read_table(spark, data_dir, "staged_rows"))
