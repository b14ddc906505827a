"""Read and parse responses from the paginated source API.

A page is a single fetch attempt: its id, run, offset, HTTP status and raw response ``body``.
Pages land as JSON Lines files, which Spark can split at any size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.operators.joins import prepare_lookup_table
from kerbline.operators.projection import with_column_no_pushdown
from kerbline.schema import COLUMNS, INPUT_TYPES, KEY, RAW_TYPES, to_ddl
from kerbline.sources.landed_files import LandedFiles
from kerbline.sources.scratch import checkpoint_rows
from kerbline.sources.store import Store, Transaction
from kerbline.sources.tables import read_archive

API_QUARANTINE = "api_quarantine"
PAGE_SCHEMA = to_ddl(INPUT_TYPES["api_pages"])

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_POSITION_BITS = 24


def read_landed_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read landed pages. Failed responses are kept as rows, but a corrupt landing file raises an error."""
    return spark.read.schema(PAGE_SCHEMA).json(path, mode="FAILFAST")


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Read responses saved by another tool, one per file, as the pages of a single run.

    Page ids follow the load order of :class:`LandedFiles`. They embed a ``run_id`` hashed from all file names, sizes
    and modification times, so a new download gets new ids even if it reuses the previous file names.
    """
    landed = LandedFiles(spark, path)
    digest, count = landed.files.selectExpr(
        "bit_xor(xxhash64(file_name, file_size, modified_at))", "count(*)"
    ).first()
    if count >= 2**_POSITION_BITS:
        raise ValueError(f"{path} holds too many files for one download")
    run_id = (digest or 0) % 2 ** (63 - _POSITION_BITS)
    # The unpartitioned window only processes one small row per file.
    page_id = (
        f"{run_id << _POSITION_BITS}L + row_number() OVER (ORDER BY file_id) AS page_id"
    )
    ids = prepare_lookup_table(
        landed.files.selectExpr("file_name", page_id, "file_size = 0 AS is_empty")
    )
    bodies = (
        landed.contents()
        .select("file_name", "content")
        .union(ids.filter("is_empty").selectExpr("file_name", "''"))
    )
    pages = bodies.join(ids, "file_name")
    return pages.selectExpr(
        "page_id", f"{run_id}L AS run_id", "200 AS http_status", "content AS body"
    )


def record_type(fields: Sequence[str] = COLUMNS) -> str:
    """Return the DDL struct type of a record, with the given fields as strings."""
    return f"struct<{', '.join(f'{name}: {RAW_TYPES[name]}' for name in fields)}>"


def with_records(pages: DataFrame, element_type: str) -> DataFrame:
    """Add the parsed body as ``records``, which is null for invalid pages.

    A page is valid if its status is 200 and its body is one complete JSON array of objects.
    ``from_json`` alone would accept a single object and ignore text after the array, so the body is
    parsed as the first of two elements of an outer array, where both cases are errors. The second holds
    a sentinel record keyed by the body's hash, which the body can't forge to end the array early.
    """
    body_hash = "string(xxhash64(body))"
    wrapped = F.expr(
        f"""if(http_status = 200, concat('[', body, ',[{{"{KEY}":"', {body_hash}, '"}}]]'), NULL)"""
    )
    parsed = F.from_json(wrapped, f"array<array<{element_type}>>", _STRICT_JSON)
    has_sentinel = f"size(parsed) = 2 AND get(get(parsed, 1), 0)['{KEY}'] = {body_hash}"
    is_valid = f"{has_sentinel} AND NOT exists(get(parsed, 0), item -> item IS NULL)"
    records = F.expr(f"if({is_valid}, get(parsed, 0), NULL)")
    return (
        with_column_no_pushdown(pages, "parsed", parsed)
        .withColumn("records", records)
        .drop("parsed")
    )


def parse_page_entries(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per record, with a 1-based ``record_no`` and the request columns as untrimmed strings.

    A page without records produces one row with ``record_no`` 0, so that every page is accounted for.
    If the page failed, that row has a ``fault`` and keeps the ``body``.
    """
    fault = """CASE WHEN records IS NOT NULL THEN NULL
                    WHEN http_status IS NULL THEN 'timeout'
                    WHEN http_status != 200 THEN concat('http_', http_status)
                    ELSE 'unreadable_body' END"""
    return (
        with_records(pages, record_type())
        .selectExpr(
            "page_id",
            "run_id",
            f"{fault} AS fault",
            "if(records IS NULL, body, NULL) AS body",
            "records",
        )
        .selectExpr(
            "page_id",
            "run_id",
            "fault",
            "body",
            "posexplode_outer(records) AS (place, record)",
        )
        .selectExpr(
            "page_id",
            "run_id",
            "fault",
            "body",
            "coalesce(place + 1, 0) AS record_no",
            "record.*",
        )
    )


def page_records(pages: DataFrame) -> DataFrame:
    """Return the records of valid pages, including duplicates. Missing fields are null and extra fields are dropped."""
    return _select_records(parse_page_entries(pages))


def _select_records(entries: DataFrame) -> DataFrame:
    return entries.filter("record_no > 0").select("page_id", "record_no", *COLUMNS)


def quarantine_entries(transaction: Transaction, entries: DataFrame) -> None:
    """Append entries with a ``fault`` to the quarantine table, skipping any that are already there."""
    invalid = entries.filter("fault IS NOT NULL").select(
        "page_id", "record_no", "run_id", "fault", "body", *COLUMNS
    )
    transaction.append_new(API_QUARANTINE, invalid, ["page_id", "record_no"])


def run_read_api_pages(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Read records from the archived pages, and quarantine failed pages in ``store``."""
    entries = checkpoint_rows(
        parse_page_entries(read_archive(spark, data_dir, "api_pages"))
    )
    with (store or Store.temporary(spark)).transaction() as transaction:
        quarantine_entries(transaction, entries)
    return _select_records(entries)
