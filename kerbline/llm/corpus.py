"""Corpus table readers and helpers shared by several operators."""

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.operators.joins import prepare_lookup_table
from kerbline.sources.filesystem import FileSystem
from kerbline.sources.tables import table_path

_SMALL_TABLE_BYTES_PER_CORE = 4 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read documents or pages. Small tables are repartitioned for parallelism; large ones are not shuffled."""
    df = read_corpus_table(spark, data_dir, name)
    path = table_path(data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    n_bytes = FileSystem(spark, path).total_bytes(path)
    return (
        df.repartition(min(cores, 1 + n_bytes // 2**20))
        if n_bytes < cores * _SMALL_TABLE_BYTES_PER_CORE
        else df
    )


def tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            "name the folder of vocabulary files, or set TOKENIZER_DIR to it"
        )
    return os.path.join(tokenizer_dir, file_name)


def in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``folds``, equals ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )


def text_or_empty(column: Column | str) -> Column:
    return F.coalesce(column, F.lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def filter_by_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Mapping[str, Column], how: str
) -> DataFrame:
    """Filter ``df`` with a null-safe ``left_semi`` or ``left_anti`` join against ``lookup_df``.

    ``keys`` maps each join key in ``lookup_df`` to an expression over ``df``. The lookup table is broadcast
    if its measured size is small, which avoids shuffling the texts.
    """
    aliases = {name: unique_column_name(df, f"listed_{name}") for name in keys}
    join_condition = F.lit(True)
    for name, key_expr in keys.items():
        join_condition &= key_expr.eqNullSafe(F.col(aliases[name]))
    return df.join(
        prepare_lookup_table(lookup_df.select(*keys).withColumnsRenamed(aliases)),
        join_condition,
        how,
    )
