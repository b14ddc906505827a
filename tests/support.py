"""Helpers for building test tables and comparing results."""

import math
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from kerbline.schema import INPUT_TYPES, to_ddl
from kerbline.sql_statements import load_statement

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    INPUT_TYPES["zip_areas"]["boundary"]: pa.list_(
        pa.struct({"latitude": pa.float64(), "longitude": pa.float64()})
    ),
}

parse_datetime = datetime.fromisoformat


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing columns default to null."""
    schema = pa.schema(
        {
            column: ARROW_TYPES[data_type]
            for column, data_type in INPUT_TYPES[table_name].items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), to_ddl(INPUT_TYPES[table_name])
    )


def make_requests_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build a service requests DataFrame. ``unique_key`` defaults to the 1-based row number."""
    return make_input_df(
        spark,
        "service_requests",
        ({"unique_key": key, **row} for key, row in enumerate(rows, start=1)),
    )


def make_feed_row(arrival_id: int, key: int | None, **values) -> dict:
    """Build a request feed row with default ``landed_at`` and ``observed_at`` timestamps."""
    timestamp = parse_datetime("2024-02-01 12:00")
    return {
        "arrival_id": arrival_id,
        "landed_at": timestamp,
        "observed_at": timestamp,
        "unique_key": key,
        **values,
    }


def read_pandas(data_dir: str, table_name: str = "service_requests") -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def compute_closure_hours(requests_pdf: pd.DataFrame) -> pd.DataFrame:
    """Return requests with a valid closure, adding the time to close as an ``hours`` column."""
    hours = (requests_pdf.closed_date - requests_pdf.created_date) / pd.Timedelta(
        hours=1
    )
    return requests_pdf.assign(hours=hours).query("0 <= hours < 720")


def filter_valid_coordinates(requests_pdf: pd.DataFrame) -> pd.DataFrame:
    return requests_pdf.query(
        "abs(latitude) <= 90 and abs(longitude) <= 180 and (latitude != 0 or longitude != 0)"
    )


def write_data_folder(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table as Parquet. Omitted tables are written with no rows."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in INPUT_TYPES:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def run_reference_sql(
    statement_name: str, data_dir: str
) -> tuple[list[str], list[tuple]]:
    """Run a reference SQL statement against ``data_dir`` in DuckDB and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_name in INPUT_TYPES:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        result = connection.sql(load_statement(statement_name))
        return result.columns, result.fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, sorted with nulls first."""
    return _sort_rows(
        tuple(row) for row in df.select(*(columns or df.columns)).collect()
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows are equal, ignoring row order and allowing for floating-point rounding error."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return type(got) is type(wanted) and got == wanted


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (0,) if value is None else (2,) if value != value else (1, value)
            for value in row
        ]

    return sorted(rows, key=sort_key)
