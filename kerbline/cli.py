"""Load, check and analyse service requests with Spark."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from kerbline.catalog import discover_jobs, discover_request_analyses
from kerbline.operators.cleaning import conform_to_raw_schema
from kerbline.plans import (
    api_load,
    backfill,
    csv_load,
    curation,
    feed_load,
    publish,
    request_table,
    staged_load,
)
from kerbline.plans.request_table import DAY_LEDGER, REQUESTS
from kerbline.quality import csv_profile
from kerbline.schema import INPUT_TYPES, to_ddl
from kerbline.session import build_session
from kerbline.sources.api_fetch import IncompleteDownload, SourceApi, land_download
from kerbline.sources.api_pages import read_landed_pages, read_response_files
from kerbline.sources.csv_files import LandedCsv
from kerbline.sources.store import MissingTable, Store
from kerbline.sources.tables import read_borough_names, read_table
from kerbline.streaming import ingest, live_counts, monitors
from kerbline.streaming.runner import read_stream

Command = Callable[[SparkSession, Namespace], DataFrame | None]

STREAMS = {
    "ingest-pages": ("api_pages", ingest.ingest_pages),
    "upsert-latest": ("request_feed", ingest.upsert_latest),
    "monthly-volume": ("request_feed", live_counts.track_monthly_volume),
    "top-types": ("request_feed", live_counts.track_top_types),
    "heat-windows": ("request_feed", live_counts.track_heat_windows),
    "late-arrivals": ("request_feed", monitors.track_late_arrivals),
    "closures": ("request_feed", monitors.track_closures),
    "csv-profile": ("csv_files", monitors.profile_csv_files),
}

_DATE_ARG_OPTIONS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_ARGUMENTS = {
    "store": {"help": "folder of the table store"},
    "target": {"help": "folder of the store to copy into"},
    "url": {"help": "address of the API's JSON endpoint"},
    "pages": {"help": "folder of landed API pages"},
    "csv": {"help": "a CSV file, folder or glob pattern"},
    "parquet": {"help": "a Parquet file or folder"},
    "export": {"help": "folder for the CSV export"},
    "landing": {"help": "folder in which new files land"},
    "data_dir": {"help": "folder that holds the input tables as NAME.parquet"},
    "table": {"help": "name of a table in the store"},
    "start": {"type": int, "help": "position of the first record, from 1"},
    "count": {"type": int, "help": "number of records"},
    "stream": {"choices": STREAMS},
    "analysis": {
        "choices": discover_request_analyses(),
        "metavar": "analysis",
        "help": "one of %(choices)s",
    },
    "job": {"choices": discover_jobs(), "metavar": "job", "help": "one of %(choices)s"},
    "--start-date": {**_DATE_ARG_OPTIONS, "required": True},
    "--end-date": {**_DATE_ARG_OPTIONS, "required": True, "help": "inclusive"},
    "--created-from": _DATE_ARG_OPTIONS,
    "--created-before": _DATE_ARG_OPTIONS,
    "--through": {**_DATE_ARG_OPTIONS, "help": "last day to load (default: yesterday)"},
    "--download": {
        "type": int,
        "required": True,
        "help": "a number higher than that of any earlier download",
    },
    "--bare": {
        "action": "store_true",
        "help": "each file is one saved response, not a file of landed pages",
    },
    "--period": {
        "nargs": 3,
        "action": "append",
        "required": True,
        "metavar": ("NAME", "FIRST_DAY", "LAST_DAY"),
        "help": "an export's name and its days; may be repeated",
    },
    "--page-size": {"type": int, "default": SourceApi.page_size},
    "--chunks": {
        "type": int,
        "default": 1,
        "help": "number of commits to spread the load over",
    },
    "--boroughs": {
        "nargs": "+",
        "required": True,
        "help": "the city's boroughs, by which shifted rows are spotted",
    },
    "--borough": {},
    "--complaint-type": {},
    "--agency": {},
    "--batch-bytes": {
        "type": int,
        "default": 64 * 2**30,
        "help": "most input that one batch takes",
    },
    "--interval": {
        "help": "keep running, with a batch this often, as in '1 minute' (default: catch up and stop)"
    },
}
_COMMANDS: dict[Command, Sequence[str]] = {}


def command(*arguments: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand with the given arguments. Any DataFrame it returns is shown or saved."""

    def register(function: Command) -> Command:
        _COMMANDS[function] = arguments
        return function

    return register


def _read_pages(spark: SparkSession, args: Namespace) -> DataFrame:
    return (read_response_files if args.bare else read_landed_pages)(spark, args.pages)


def _read_feed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(to_ddl(INPUT_TYPES["request_feed"])).parquet(path)


@command("store")
def reset_table(spark: SparkSession, args: Namespace) -> None:
    """Drop the request table if it exists and recreate it empty."""
    request_table.reset_request_table(Store(spark, args.store))


@command("store", "parquet")
def import_table(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the request table with typed rows that have unique keys."""
    request_table.import_requests(
        Store(spark, args.store), spark.read.parquet(args.parquet)
    )


@command("url", "pages", "--start-date", "--end-date", "--download", "--page-size")
def fetch(spark: SparkSession, args: Namespace) -> None:
    """Fetch a date range from the source API into the landing directory. Fails if any day remains incomplete."""
    api_config = SourceApi(args.url, args.page_size)
    land_download(
        spark, api_config, args.start_date, args.end_date, args.download, args.pages
    )


@command("store", "pages", "--start-date", "--end-date", "--bare")
def load_range(spark: SparkSession, args: Namespace) -> None:
    """Load new requests for a date range from landed pages."""
    pages = _read_pages(spark, args)
    inserted = api_load.load_range(
        Store(spark, args.store), pages, args.start_date, args.end_date
    )
    print(f"{inserted.count()} new requests")


@command("store", "pages", "--chunks", "--bare")
def load_pages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load every landed page that isn't in the ledger yet, and show the ledger."""
    store = Store(spark, args.store)
    api_load.load_pages(store, _read_pages(spark, args), args.chunks)
    return api_load.page_ledger(store)


@command("pages", "export", "--start-date", "--end-date", "--bare")
def export_csv(spark: SparkSession, args: Namespace) -> None:
    """Export the raw records for a date range as CSV."""
    export = api_load.export_range(
        _read_pages(spark, args), args.start_date, args.end_date, args.export
    )
    print(f"{export.rows} rows in {export.folder}")


@command("store", "csv", "--chunks")
def load_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load every CSV file that isn't in the ledger yet, and show the ledger."""
    store = Store(spark, args.store)
    csv_load.load_csv(store, args.csv, args.chunks)
    return csv_load.file_ledger(store)


@command("store", "pages", "export", "--period", "--bare")
def backfill_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export landed pages to CSV for each period, load the exports, and show the written and loaded row counts."""
    periods = {
        name: (date.fromisoformat(start), date.fromisoformat(end))
        for name, start, end in args.period
    }
    return backfill.backfill(
        Store(spark, args.store), _read_pages(spark, args), args.export, periods
    )


@command("store", "csv", "--boroughs")
def profile_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile CSV files, and save the report and the first suspicious records."""
    return csv_profile.write_profile(
        Store(spark, args.store), args.csv, args.boroughs
    ).orderBy("file_id", "column_no")


@command("csv", "start", "count")
def inspect_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a range of raw records from each CSV file."""
    records = LandedCsv(spark, args.csv).records()
    return csv_profile.slice_records(records, args.start, args.count).orderBy(
        "file_id", "record_no"
    )


@command("store", "parquet")
def load_staged(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load raw rows that have a row_no, and show how many were skipped for each reason."""
    staged = conform_to_raw_schema(
        spark.read.parquet(args.parquet), strict=True, keep=["row_no"]
    )
    return (
        staged_load.load_staged(Store(spark, args.store), staged)
        .groupBy("reason")
        .count()
    )


@command("store", "parquet", "--through")
def load_days(spark: SparkSession, args: Namespace) -> DataFrame:
    """Insert new requests for every feed day that isn't loaded yet, and show the ledger."""
    store = Store(spark, args.store)
    feed_load.load_days(
        store,
        _read_feed(spark, args.parquet),
        args.through or date.today() - timedelta(days=1),
    )
    return store.read(DAY_LEDGER).orderBy("load_day", ascending=False)


@command("store", "parquet")
def merge_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert the latest feed records into the request table, and show the changes in monthly volume."""
    return publish.refresh_monthly_volume(
        Store(spark, args.store), _read_feed(spark, args.parquet)
    )


@command("store", "data_dir")
def curate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the stored requests and the data directory's staged rows as one cleaned and enriched table."""
    staged, zip_areas = (
        read_table(spark, args.data_dir, name) for name in ("staged_rows", "zip_areas")
    )
    return curation.curate(
        Store(spark, args.store),
        staged,
        read_borough_names(spark, args.data_dir),
        zip_areas,
    )


@command("store")
def refresh_dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the six dashboard datasets."""
    return publish.dashboard_measures(
        publish.refresh_dashboard(Store(spark, args.store))
    )


@command(
    "store",
    "--created-from",
    "--created-before",
    "--borough",
    "--complaint-type",
    "--agency",
)
def lookup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Query the request table with optional filters."""
    filters = (
        args.created_from,
        args.created_before,
        args.borough,
        args.complaint_type,
        args.agency,
    )
    return request_table.lookup(Store(spark, args.store), *filters)


@command("store", "analysis")
def analyse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run an analysis on the request table."""
    return discover_request_analyses()[args.analysis](
        Store(spark, args.store).read(REQUESTS)
    )


@command("store", "stream", "landing", "--interval", "--batch-bytes")
def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on a landing directory."""
    source_name, job = STREAMS[args.stream]
    stream_df = read_stream(spark, source_name, args.landing, args.batch_bytes)
    job(stream_df, Store(spark, args.store), args.interval).awaitTermination()


@command("store", "target")
def mirror(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy the request table into another store, and compare source and target."""
    return request_table.mirror(
        Store(spark, args.store).read(REQUESTS), Store(spark, args.target)
    ).orderBy("month")


@command("store", "table")
def show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a table from the store."""
    return Store(spark, args.store).read(args.table)


@command("store", "table")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table into a single part to remove merge-on-read overhead."""
    with Store(spark, args.store).transaction() as transaction:
        transaction.replace(args.table, transaction.read(args.table))


@command("store")
def status(spark: SparkSession, args: Namespace) -> None:
    """List the store's tables and unreferenced directories."""
    snapshot = Store(spark, args.store).snapshot()
    print(f"{snapshot.store.root} is at commit {snapshot.number}")
    for name, table in sorted(snapshot.tables.items()):
        print(f"{name}: {table.size} bytes in {len(table.parts)} parts")
    for folder in snapshot.unused_folders():
        print(f"unused: {folder}")


@command()
def jobs(spark: SparkSession, args: Namespace) -> None:
    """List the jobs that run on a data directory."""
    for name, job in discover_jobs().items():
        print(f"{name}: {job.__doc__}")


@command("job", "data_dir")
def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a job on a data directory without modifying it. Any loads write to a temporary store."""
    return discover_jobs()[args.job](spark, args.data_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kerbline", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL (default: that of spark-submit, or local)"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of a result to show"
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new folder, as Parquet",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function, arguments in _COMMANDS.items():
        name = function.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        subparser.set_defaults(function=function)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("kerbline").setLevel(logging.INFO)
    try:
        result = args.function(
            SparkSession.getActiveSession() or build_session(args.master), args
        )
    except (MissingTable, IncompleteDownload) as error:
        raise SystemExit(f"kerbline: {error}") from error
    if result is not None and args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(args.rows, truncate=False)
