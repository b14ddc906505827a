"""Read downloaded CSV files, using each file's own header and keeping all fields as strings.

Readers return a *records DataFrame* with one row per record, including the header. It has ``record_no``, ``text`` and
``fields``, plus file metadata: ``file_id``, ``file_name``, ``header``, ``places`` (the header index of each of the
twelve expected columns) and ``missing_columns`` ('' if there are none).
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.operators.joins import (
    broadcast_if_small,
    prepare_lookup_table,
    total_bytes,
)
from kerbline.schema import COLUMNS
from kerbline.sources.csv_text import (
    parse_records_from_contents,
    parse_records_from_lines,
    with_header,
)
from kerbline.sources.landed_files import LandedFiles
from kerbline.sources.scratch import checkpoint_rows, checkpoint_with_metrics
from kerbline.sources.store import Store, Transaction
from kerbline.sources.tables import read_archive, read_table

CSV_QUARANTINE = "csv_quarantine"

_EXPECTED_NAMES_SQL = f"array({', '.join(repr(name) for name in COLUMNS)})"
_IS_COMPRESSED_SQL = r"file_name RLIKE r'\.(?:gz|bz2|deflate|lz4|snappy|zst)\z'"
_BYTES_PER_TASK = 64 * 2**20
_TINY_FILE_BYTES = 256 * 2**10


class LandedCsv(LandedFiles):
    """Reader for the CSV files at a landing path.

    Files up to ``max_whole_file_bytes`` are read whole. Larger or compressed files are read in chunks of lines,
    with one task per input split. Both modes produce the same records.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_whole_file_bytes: int = _BYTES_PER_TASK,
        by_name: bool = False,
    ):
        super().__init__(spark, path, by_name)
        self._by_line = F.expr(
            f"file_size > {max_whole_file_bytes:d} OR {_IS_COMPRESSED_SQL}"
        )

    def records(self, files: DataFrame | None = None) -> DataFrame:
        """Return the records DataFrame for ``files`` (default: all listed files). Zero-byte files produce no rows."""
        files = self.files if files is None else files
        (
            files,
            min_key,
            max_key,
            min_ts,
            has_line_files,
            num_files,
            total_size,
            listing_size,
        ) = checkpoint_with_metrics(
            files,
            F.min(self.order),
            F.max(self.order),
            F.unix_micros(F.min("modified_at")),
            F.max(self._by_line),
            F.count("*"),
            F.expr("coalesce(sum(file_size), 0)"),
            total_bytes(files),
        )
        # The range filter prunes most other files before they are opened, and the join drops the rest.
        in_range = self.order.between(F.lit(min_key), F.lit(max_key)) & (
            F.unix_micros("modified_at") >= F.lit(min_ts)
        )
        file_ids = broadcast_if_small(
            files.select("file_id", "file_name"), listing_size
        )

        whole_files = (
            self.contents()
            .filter(in_range & ~self._by_line)
            .join(file_ids, "file_name")
        )
        if total_size < num_files * _TINY_FILE_BYTES:
            # Spark starts a task for every 32 files, however small, so combine their contents into larger partitions.
            num_tasks = max(
                self._spark.sparkContext.defaultParallelism,
                math.ceil(total_size / _BYTES_PER_TASK),
            )
            whole_files = whole_files.coalesce(num_tasks).repartition(
                num_tasks, "file_id"
            )
        records = parse_file_contents(
            whole_files.select("file_id", "file_name", "content")
        )
        if not has_line_files:
            return records
        parsed = parse_records_from_lines(self.lines().filter(in_range & self._by_line))
        headers = parsed.filter("earlier_records = 0 AND record_no = 0").selectExpr(
            "file_name", "fields AS header"
        )
        layouts = prepare_lookup_table(
            _with_header_layout(headers.join(file_ids, "file_name"))
        )
        return records.unionByName(
            parsed.drop("earlier_records").join(layouts, "file_name")
        )


def _with_header_layout(headers: DataFrame) -> DataFrame:
    """Match each header against the expected columns, once per file. Matching is case- and whitespace-sensitive."""
    return headers.selectExpr(
        "*",
        f"transform({_EXPECTED_NAMES_SQL}, name -> int(array_position(header, name)) - 1) AS places",
        f"array_join(array_except({_EXPECTED_NAMES_SQL}, header), ',') AS missing_columns",
    )


def parse_file_contents(files: DataFrame) -> DataFrame:
    """Parse each file's full ``content`` into a records DataFrame, keeping the other columns."""
    return parse_records_from_contents(_with_header_layout(with_header(files)))


def get_field_by_name(name: str) -> Column:
    """Return the field under the first header column matching ``name``, or '' if the record is too short."""
    return F.expr(f"coalesce(get(fields, places[{COLUMNS.index(name)}]), '')")


def to_file_entries(records: DataFrame) -> DataFrame:
    """Conform a records DataFrame to the twelve request columns, and flag rows that cannot be loaded.

    Header rows are kept so that every file is accounted for. A file with missing columns produces only that row,
    with the ``fault`` 'missing_columns: ...'. A record with more fields than its header gets 'too_many_fields'.
    """
    fault = F.expr(
        """CASE WHEN missing_columns != '' THEN concat('missing_columns: ', missing_columns)
                WHEN size(fields) > size(header) THEN 'too_many_fields' END"""
    )
    return records.filter("record_no = 0 OR missing_columns = ''").select(
        "file_id",
        "file_name",
        "record_no",
        fault.alias("fault"),
        "text",
        *(get_field_by_name(name).alias(name) for name in COLUMNS),
    )


def get_valid_records(records: DataFrame) -> DataFrame:
    """Return the valid records as untrimmed strings. Values are never null, and 'NA' is preserved."""
    return _filter_valid_entries(to_file_entries(records))


def _filter_valid_entries(entries: DataFrame) -> DataFrame:
    return entries.filter("record_no > 0 AND fault IS NULL").select(
        "file_id", "record_no", *COLUMNS
    )


def quarantine_entries(transaction: Transaction, entries: DataFrame) -> None:
    """Append the raw text of entries with a ``fault`` to the quarantine table, skipping any that are already there."""
    invalid = entries.filter("fault IS NOT NULL")
    rows = invalid.selectExpr(
        "file_id", "file_name", "bigint(record_no) AS record_no", "fault", "text"
    )
    transaction.append_new(CSV_QUARANTINE, rows, ["file_id", "record_no", "text"])


def check_headers(headers: DataFrame) -> DataFrame:
    """Compare each file's ``header`` with the expected columns, to find malformed or older downloads."""
    return _with_header_layout(headers.select("file_id", "header")).selectExpr(
        "file_id",
        "size(header) AS column_count",
        "missing_columns",
        f"array_join(filter(header, name -> NOT array_contains({_EXPECTED_NAMES_SQL}, name)), ',') AS extra_columns",
        f"""CASE WHEN size(header) = 0 THEN 'empty'
                 WHEN missing_columns != '' THEN 'incomplete'
                 WHEN header = {_EXPECTED_NAMES_SQL} THEN 'standard'
                 ELSE 'conformable' END AS verdict""",
    )


def run_read_csv_files(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Read archived CSV records, and quarantine rejected files and records with too many fields in ``store``."""
    entries = checkpoint_rows(
        to_file_entries(parse_file_contents(read_archive(spark, data_dir, "csv_files")))
    )
    with (store or Store.temporary(spark)).transaction() as transaction:
        quarantine_entries(transaction, entries)
    return _filter_valid_entries(entries)


def run_csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the header of each archived file."""
    return check_headers(with_header(read_table(spark, data_dir, "csv_files")))
