"""Load landed API pages into the request table and export them as CSV."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.parsing import parse_key, parse_time
from kerbline.functions.times import within_days
from kerbline.operators.cleaning import clean
from kerbline.operators.joins import prepare_lookup_table
from kerbline.operators.ordered import compute_id_ranges, with_running_total
from kerbline.plans.request_table import (
    PAGE_LEDGER,
    REQUESTS,
    insert_new,
    create_scratch_store,
)
from kerbline.schema import COLUMNS, KEY
from kerbline.sources.api_pages import (
    parse_page_entries,
    page_records,
    quarantine_entries,
    read_landed_pages,
)
from kerbline.sources.csv_export import CsvExport, read_export, write_export
from kerbline.sources.replay import land_pages
from kerbline.sources.scratch import create_scratch_dir, spooled
from kerbline.sources.store import Store, Transaction
from kerbline.sources.tables import read_archive

_LEDGER_TYPES = {
    "page_id": "bigint",
    "run_id": "bigint",
    "state": "string",
    **dict.fromkeys(("records", "keyless", "inserted", "skipped"), "bigint"),
}

# The reporting quarter that jobs use as their default date range.
QUARTER_START = date(2024, 1, 1)
QUARTER_END = date(2024, 3, 31)


def validate_entries(pages: DataFrame) -> DataFrame:
    """Parse pages into entries with a ``typed_key``, setting ``fault`` to 'no_key' for records without one."""
    return (
        parse_page_entries(pages)
        .withColumn("typed_key", parse_key(KEY))
        .withColumn(
            "fault", F.expr("if(record_no > 0 AND typed_key IS NULL, 'no_key', fault)")
        )
    )


def load_entries(transaction: Transaction, entries: DataFrame) -> DataFrame:
    """Quarantine invalid entries from :func:`validate_entries`, then insert and return the new requests.

    Deduplicates by key, keeping the first record by page and then position. ``entries`` is read several times.
    """
    quarantine_entries(transaction, entries)
    records = clean(entries.filter("record_no > 0"), keep_empty_text=True).withColumn(
        KEY, F.col("typed_key")
    )
    return insert_new(
        transaction,
        records.select(*COLUMNS, "page_id", "record_no"),
        ["page_id", "record_no"],
    )


def load_range(
    store: Store, pages: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Load the records created within a date range in a single commit and return the inserted rows.

    Existing requests are never overwritten, so the load is idempotent.
    """
    in_range = F.expr("record_no = 0") | within_days(
        parse_time("created_date"), start_date, end_date
    )
    with spooled(
        validate_entries(pages).filter(in_range)
    ) as entries, store.transaction() as transaction:
        return load_entries(transaction, entries)


def load_pages(
    store: Store, pages: DataFrame, chunks: int = 1, stop_after: int | None = None
) -> None:
    """Load all pages not yet in the ledger, regardless of date, in ``chunks`` commits.

    Chunks run in page order, and each commits its requests, quarantined rows and ledger rows atomically. After a
    crash, or after stopping at ``stop_after`` chunks, the next call resumes from the last commit.
    """
    with store.transaction() as setup_transaction:
        setup_transaction.ensure(PAGE_LEDGER, _LEDGER_TYPES)
    committed = setup_transaction.read(PAGE_LEDGER).select("page_id")
    pending_ranges = compute_id_ranges(
        pages.join(committed, "page_id", "left_anti"), "page_id", chunks
    )
    for first_page, last_page in pending_ranges[:stop_after]:
        # A pending range contains few committed pages, so the anti join does not need to shuffle the page bodies.
        in_range = F.col("page_id").between(first_page, last_page)
        chunk = pages.filter(in_range).join(
            prepare_lookup_table(committed.filter(in_range)), "page_id", "left_anti"
        )
        with spooled(
            validate_entries(chunk)
        ) as entries, store.transaction() as transaction:
            inserted = load_entries(transaction, entries)
            transaction.append(PAGE_LEDGER, _build_ledger_rows(entries, inserted))


def _build_ledger_rows(entries: DataFrame, inserted: DataFrame) -> DataFrame:
    return (
        entries.select("page_id", "run_id", "record_no", "fault")
        .unionByName(inserted.select("page_id", KEY), allowMissingColumns=True)
        .groupBy("page_id")
        .agg(
            F.max("run_id").alias("run_id"),
            F.expr(
                "if(bool_or(record_no = 0 AND fault IS NOT NULL), 'failed', 'loaded') AS state"
            ),
            F.expr("count_if(record_no > 0) AS records"),
            F.expr("count_if(fault = 'no_key') AS keyless"),
            F.count(KEY).alias("inserted"),
        )
        .withColumn("skipped", F.expr("records - keyless - inserted"))
    )


def page_ledger(store: Store) -> DataFrame:
    """Return the load status of each committed page, with its run's cumulative record count as ``run_total``."""
    return with_running_total(
        store.read(PAGE_LEDGER), "run_total", "records", "page_id", by=["run_id"]
    )


def export_range(
    pages: DataFrame, start_date: date, end_date: date, output: str
) -> CsvExport:
    """Export the records created within a date range as raw text, including duplicates and records without a key."""
    records = page_records(pages).filter(
        within_days(parse_time("created_date"), start_date, end_date)
    )
    return write_export(records, output)


def run_api_load_range(
    spark: SparkSession,
    data_dir: str,
    start_date: date = QUARTER_START,
    end_date: date = QUARTER_END,
) -> DataFrame:
    """Load a date range from the archived pages and return the request table."""
    store = create_scratch_store(spark, data_dir)
    load_range(
        store,
        read_landed_pages(spark, land_pages(spark, data_dir)),
        start_date,
        end_date,
    )
    return store.read(REQUESTS)


def run_api_load_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart: stop loading the archived pages halfway, resume, and return the ledger."""
    store = create_scratch_store(spark, data_dir)
    pages = read_archive(spark, data_dir, "api_pages")
    load_pages(store, pages, chunks=2, stop_after=1)
    reopened_store = Store(spark, store.root)
    load_pages(reopened_store, pages)
    return page_ledger(reopened_store)


def run_api_download_csv(
    spark: SparkSession,
    data_dir: str,
    start_date: date = QUARTER_START,
    end_date: date = QUARTER_END,
    output: str | None = None,
) -> DataFrame:
    """Export a date range from the archived pages to CSV, then read back and return the export."""
    output = output or f"{create_scratch_dir(spark, 'export')}/requests"
    export_range(
        read_landed_pages(spark, land_pages(spark, data_dir)),
        start_date,
        end_date,
        output,
    )
    return read_export(spark, output)
