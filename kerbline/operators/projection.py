"""Projections that avoid re-evaluating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_no_pushdown(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but prevent downstream filters from recomputing it.

    Predicate pushdown inlines a projected expression into each filter, so a document would be parsed
    again for every filter. Spark never does this with the output of a generator.
    """
    return df.withColumn(output_col, F.explode_outer(F.array(expr)))
