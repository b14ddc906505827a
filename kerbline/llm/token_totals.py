"""Incrementally maintained token totals by source, language and tokenizer version.

Each batch is appended to a journal as signed deltas that add a document's new count and retract its previous
contribution. The totals are the sum of these deltas, so no text is double-counted. The journal, totals and
batch id are committed atomically, which makes retrying a batch idempotent.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.batches import make_list_array, share, get_sizes, sliced_udf
from kerbline.llm.tokenizing import TEXT_SLICE_BYTES, TextEncoder
from kerbline.operators.incremental import apply_count_deltas
from kerbline.operators.keys import last_per_key
from kerbline.sources.scratch import checkpoint_rows
from kerbline.sources.store import Store, Transaction
from kerbline.sources.tables import empty_table

JOURNAL = "token_journal"
TOTALS = "token_totals"
BATCHES = "token_batches"

_DIMENSION_TYPES = {"source": "string", "lang": "string", "tokenizer": "string"}
_MEASURE_TYPES = {"n_docs": "bigint", "n_tokens": "bigint"}
_TOKEN_COUNT_TYPES = {"doc_id": "bigint", **_DIMENSION_TYPES, "n_tokens": "bigint"}
_KEY_COLUMNS = ["doc_id", "tokenizer"]


def count_tokens(docs: DataFrame, tokenizers: Mapping[str, TextEncoder]) -> DataFrame:
    """Return one row (doc_id, source, lang, tokenizer, n_tokens) per document and named tokenizer version.

    Texts are tokenized in a single scan, without truncation. Null text has zero tokens. Other columns are ignored.
    """
    broadcast_tokenizers = share(docs.sparkSession, list(tokenizers.values()))

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        counts = np.column_stack(
            [
                get_sizes(tokenizer.encode(texts))
                for tokenizer in broadcast_tokenizers.value
            ]
        )
        return make_list_array(np.full(len(texts), counts.shape[1]), counts.ravel())

    token_counts = sliced_udf(count_batch_tokens, "array<bigint>", TEXT_SLICE_BYTES)(
        "text"
    )
    counts_by_version = F.map_from_arrays(F.lit(list(tokenizers)), token_counts)
    return docs.select(
        "doc_id",
        "source",
        "lang",
        F.explode(counts_by_version).alias("tokenizer", "n_tokens"),
    )


def commit_batch(
    store: Store,
    batch_id: str,
    counts: DataFrame | None = None,
    deleted: DataFrame | None = None,
) -> bool:
    """Apply a batch idempotently. Return True if it was applied, or False if ``batch_id`` was already committed.

    First, each ``doc_id`` in ``deleted`` is removed for all tokenizer versions; unknown ids are ignored. Then the
    rows from :func:`count_tokens` are upserted by document and version, updating the count, source and language.
    For duplicate keys, the row with the most tokens is kept, with ties broken by greatest source, then language.
    Null is a valid source, language or version, and a null count is treated as zero. Rows with a null ``doc_id``
    are counted but cannot be updated or deleted. An empty batch only records its id.
    """
    spark = store.spark
    with store.transaction() as transaction:
        transaction.ensure(BATCHES, {"batch": "string"})
        transaction.ensure(TOTALS, _DIMENSION_TYPES | _MEASURE_TYPES)
        transaction.ensure(
            JOURNAL,
            {"doc_id": "bigint"} | _DIMENSION_TYPES | _MEASURE_TYPES,
            key=_KEY_COLUMNS,
            sort_by=["doc_id"],
        )
        if not transaction.read(BATCHES).filter(F.col("batch") == batch_id).isEmpty():
            return False
        counts, deleted = (
            empty_table(spark, _TOKEN_COUNT_TYPES) if df is None else df
            for df in (counts, deleted)
        )
        deltas = transaction.append(
            JOURNAL, _signed_deltas(transaction, counts, deleted)
        )
        transaction.replace(
            TOTALS,
            apply_count_deltas(
                transaction.read(TOTALS), deltas.drop("doc_id"), list(_DIMENSION_TYPES)
            ),
        )
        transaction.append(
            BATCHES,
            spark.range(1, numPartitions=1).select(F.lit(batch_id).alias("batch")),
        )
    return True


def _signed_deltas(
    transaction: Transaction, counts: DataFrame, deleted: DataFrame
) -> DataFrame:
    counts = counts.select(
        *(F.col(name).cast(data_type) for name, data_type in _TOKEN_COUNT_TYPES.items())
    )
    counts = checkpoint_rows(counts.fillna({"n_tokens": 0}))
    deleted = deleted.select(F.col("doc_id").cast("bigint"))
    deduplicated = last_per_key(
        counts.filter("doc_id IS NOT NULL"),
        _KEY_COLUMNS,
        ["n_tokens", "source", "lang"],
    )
    additions = deduplicated.union(counts.filter("doc_id IS NULL")).withColumn(
        "n_docs", F.lit(1).cast("bigint")
    )

    upsert_keys = counts.selectExpr(
        "doc_id AS changed_id", "tokenizer AS version", "false AS in_all_versions"
    )
    changed_keys = upsert_keys.union(deleted.selectExpr("doc_id", "NULL", "true"))
    join_condition = F.expr(
        "doc_id = changed_id AND (in_all_versions OR tokenizer <=> version)"
    )
    journal = transaction.matching(
        JOURNAL, changed_keys.selectExpr("changed_id AS doc_id")
    )
    retractions = journal.join(changed_keys.distinct(), join_condition, "left_semi")
    return apply_count_deltas(
        additions,
        retractions.withColumns({name: -F.col(name) for name in _MEASURE_TYPES}),
        ["doc_id", *_DIMENSION_TYPES],
    )


def token_totals(store: Store) -> DataFrame:
    """Return ``n_docs`` and ``n_tokens`` for each (source, lang, tokenizer) group that has documents."""
    snapshot = store.snapshot()
    return (
        snapshot.read(TOTALS)
        if TOTALS in snapshot
        else empty_table(store.spark, _DIMENSION_TYPES | _MEASURE_TYPES)
    )
