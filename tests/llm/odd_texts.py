"""Edge-case documents and DataFrame builders. The malformed and adversarial text is synthetic test data."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  words ",
    "Two  words ",
    "ends in spaces  ",
    "it's  we'll 'd I'M 12 3.4\n\n  x\r\n",
    "ÀÉÎ İstanbul ΟΔΟΣ straße é \u0301a J\u030c",
    "漢字かな 😀👍🏽  no\u3000break   line \x1c\x1f\x85 \x00nul \ufeff▁Ā",
    "<|endoftext|> a<|startoftext|>b <unk> </w>",
    "a" * 5000,
    "many words in a long line " * 4000,
]

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMN_NAMES = [
    "score",
    "fingerprint",
    "n_tokens",
    "token_ids",
    "text_hash",
    "listed_doc_id",
    "toxic",
    "a.b",
]


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and tuples, padding short rows with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        2
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of doc_id, text and optional lang and source, plus columns with conflicting names."""
    docs_df = table(
        spark, "doc_id bigint, text string, lang string, source string", rows
    )
    return docs_df.select(
        "*", *(F.lit("other").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
