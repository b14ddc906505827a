"""Readers for the input tables in a data directory, each stored as ``NAME.parquet``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from kerbline.schema import INPUT_TYPES, to_ddl
from kerbline.sources.filesystem import FileSystem

MAX_BOROUGHS = 10_000
_SMALL_BYTES_PER_CORE = 32 * 2**20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(INPUT_TYPES[name])).parquet(
        table_path(data_dir, name)
    )


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "service_requests")


def read_borough_names(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the borough names, sorted in code point order."""
    rows = (
        read_table(spark, data_dir, "boroughs").select("borough").take(MAX_BOROUGHS + 1)
    )
    if len(rows) > MAX_BOROUGHS:
        raise ValueError(
            f"a list of more than {MAX_BOROUGHS} boroughs is not a lookup table"
        )
    return sorted(row.borough for row in rows)


def read_archive(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an archive table in which each row is a whole page or file.

    Parsing is far more expensive than reading, so an archive with too few row groups to use
    every core is repartitioned first. A large archive is read as is, without a shuffle.
    """
    rows = read_table(spark, data_dir, name)
    path = table_path(data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    is_small = FileSystem(spark, path).total_bytes(path) < cores * _SMALL_BYTES_PER_CORE
    return rows.repartition(cores, rows.columns[0]) if is_small else rows


def empty_table(spark: SparkSession, types: Mapping[str, str]) -> DataFrame:
    """Return a typed DataFrame that the optimizer knows is empty, so that joins with it are optimized away."""
    null_columns = [
        f"cast(NULL AS {data_type}) AS `{name}`" for name, data_type in types.items()
    ]
    return spark.range(0).selectExpr(*null_columns).limit(0)
