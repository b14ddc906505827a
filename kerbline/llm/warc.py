"""Read and write web archives (WARC 1.1) with payload deduplication.

Only headers are shuffled by payload digest. One capture of each payload is kept as a ``response``, and duplicates
become ``revisit`` records that reference it. Headers are serialized and parsed in Spark SQL; Python tasks only
compress and split the records, each of which is a separate gzip member.
"""

import gzip
import io
import re
from collections.abc import Iterator, Mapping
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm.corpus import filter_by_keys, read_texts
from kerbline.llm.shard_files import ShardFolder, open_file, reader_count
from kerbline.operators.joins import prepare_lookup_table
from kerbline.operators.keys import last_per_key
from kerbline.sources.scratch import checkpoint_rows, create_scratch_dir

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 2**30
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
UNKNOWN_URL = "about:blank"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_LINE_END = "\r\n"
_SECTION_END = b"\r\n\r\n"
_BATCH_BYTES = 4 * 2**20
# Spark's conv() uses the base32hex alphabet, while WARC digests use the standard RFC 4648 base32 alphabet.
_BASE32HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "header": pa.string(),
        "http_header": pa.binary(),
        "payload": pa.binary(),
    }
)


def build_deduplicated_records(
    pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Build one record per row of ``pages`` (page_id, url, html), with the full html (string or binary) as payload.

    Payloads of at least ``min_bytes`` are deduplicated: the row with the largest ``page_id`` is the response, and the
    others have no ``payload`` and reference it in ``original``. Null ids rank lowest and the larger url breaks ties.
    Duplicate rows produce identical records. Null html becomes empty and a null url becomes about:blank.
    Other columns are ignored.
    """
    captures = pages.select(
        F.col("page_id").cast("bigint"),
        _sanitize_header_url(F.coalesce("url", F.lit(UNKNOWN_URL))).alias("url"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    ).selectExpr(
        "*", "sha1(payload) AS digest", "bigint(length(payload)) AS payload_bytes"
    )

    headers = checkpoint_rows(
        captures.drop("payload").filter(F.col("payload_bytes") >= min_bytes)
    )
    originals = (
        headers.groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
        .drop("copies")
    )
    revisits = headers.join(prepare_lookup_table(originals), "digest").filter(
        "struct(page_id, url) < original"
    )
    join_keys = {name: F.col(name) for name in ("page_id", "url", "digest")}
    return filter_by_keys(captures, revisits, join_keys, "left_anti").unionByName(
        revisits, allowMissingColumns=True
    )


def _sanitize_header_url(url: Column) -> Column:
    """Percent-encode CR and LF, which would otherwise terminate the header line."""
    return F.replace(
        F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )


def write_archives(
    records: DataFrame,
    path: str,
    date: str = UNKNOWN_DATE,
    archive_bytes: int = ARCHIVE_BYTES,
    compression_level: int = 1,
) -> None:
    """Write :func:`build_deduplicated_records` output to new archives, with generated headers and the capture ``date``.

    Records are gzipped at ``compression_level``, and the writer rolls over to a new archive after the record that
    brings its compressed size to ``archive_bytes``. Empty input produces no archives.
    """
    folder = ShardFolder(records.sparkSession, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            gzip.compress(record.as_py(), compression_level, mtime=0)
            for batch in batches
            for record in batch["record"]
        )
        for archive_idx, first_member in enumerate(members):
            file_name = folder.new_name(archive_idx, ".warc.gz")
            bytes_written = 0
            record_count = 0
            with folder.create(file_name) as stream:
                for member in chain([first_member], members):
                    bytes_written, record_count = (
                        bytes_written + stream.write(member),
                        record_count + 1,
                    )
                    if bytes_written >= archive_bytes:
                        break
            yield pa.RecordBatch.from_pylist(
                [{"file": file_name, "bytes": bytes_written, "records": record_count}]
            )

    serialized = records.select(_serialize_record(date).alias("record"))
    folder.commit(
        serialized.mapInArrow(
            write_partition, "file string, bytes bigint, records bigint"
        )
    )


def _serialize_record(date: str) -> Column:
    is_revisit = F.col("original").isNotNull()
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.col("payload_bytes"),
    }
    http_header = _serialize_header("HTTP/1.1 200 OK", http_fields)
    payload = F.coalesce("payload", F.lit(b""))
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id", "url"),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("url"),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _hex_to_base32("digest")),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit, _record_id("original.page_id", "original.url")
        ),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "WARC-Truncated": F.when(is_revisit, "length"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + F.length(payload),
    }
    return F.concat(
        _serialize_header("WARC/1.1", warc_fields),
        http_header,
        payload,
        F.lit(_SECTION_END),
    )


def _serialize_header(first_line: str, fields: Mapping[str, Column]) -> Column:
    """Serialize a header to bytes, including the terminating blank line. Null fields are omitted."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws(_LINE_END, F.lit(first_line), *lines, F.lit(_LINE_END)).cast(
        "binary"
    )


def _record_id(page_id_col: str, url_col: str) -> Column:
    """Build a name-based UUID, so that revisits can reference their original and task retries write the same id."""
    name_hash = F.md5(F.concat_ws("\n", "digest", url_col, page_id_col))
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _hex_to_base32(sha1_col: str) -> Column:
    """Convert a hex SHA-1 digest to base32, mapping each chunk of 10 hex digits to 8 base32 digits."""
    chunks = (
        F.lpad(F.conv(F.substring(sha1_col, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return F.translate(F.concat(*chunks), _BASE32HEX_DIGITS, _BASE32_DIGITS)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read all records written by :func:`write_archives`: main fields, ``header``, ``http_header`` and ``payload``.

    A corrupt or truncated archive fails the job rather than silently dropping records.
    """
    return _read_records(ShardFolder(spark, path).manifest(spark))


def read_warc_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read plain or gzipped archives from any tool, like :func:`read_archives`. Third-party records have no page id."""
    files = spark.read.format("binaryFile").load(pattern)
    return _read_records(
        files.selectExpr("_metadata.file_path AS file", "length AS bytes")
    )


def _read_records(files: DataFrame) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for uri in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
            with pa.input_stream(
                open_file(uri), "gzip" if uri.endswith(".gz") else None
            ) as stream:
                for header, block in _split_records(io.BufferedReader(stream, 2**20)):
                    is_http = block.startswith(b"HTTP/")
                    http_header, _, payload = (
                        block.partition(_SECTION_END)
                        if is_http
                        else (None, None, block)
                    )
                    rows.append(
                        {
                            "file": uri,
                            "header": header,
                            "http_header": http_header,
                            "payload": payload,
                        }
                    )
                    buffered_bytes += len(header) + len(block)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    def extract_header_field(name: str) -> Column:
        remainder = F.get(F.split("header", f"(?i){_LINE_END}{name}: *", 2), 1)
        return F.substring_index(remainder, _LINE_END, 1)

    schema = "file string, header string, http_header binary, payload binary"
    return (
        files.select("file")
        .repartition(reader_count(files))
        .mapInArrow(read_partition, schema)
        .select(
            extract_header_field("WARC-Type").alias("record_type"),
            extract_header_field("WARC-Record-ID").alias("record_id"),
            extract_header_field("WARC-Page-ID").try_cast("bigint").alias("page_id"),
            extract_header_field("WARC-Target-URI").alias("url"),
            extract_header_field("WARC-Payload-Digest").alias("stated_digest"),
            extract_header_field("WARC-Refers-To").alias("original_record_id"),
            "*",
        )
    )


def _split_records(stream: io.BufferedReader) -> Iterator[tuple[str, bytes]]:
    """Yield each record's header and block. Blocks are delimited by Content-Length, regardless of their content."""
    while header := stream.readline():
        while (line := stream.readline()).strip(b"\r\n"):
            header += line
        length_match = re.search(
            rb"^content-length: *(\d+)", header, re.IGNORECASE | re.MULTILINE
        )
        block = stream.read(int(length_match[1])) if length_match else b""
        if (
            not header.startswith(b"WARC/")
            or stream.read(len(_SECTION_END)) != _SECTION_END
        ):
            raise ValueError(f"damaged WARC record: {header[:200]!r}")
        yield header.decode(errors="replace"), block


def resolve_revisits(
    records: DataFrame, response_cols: tuple[str, ...] = ("payload",)
) -> DataFrame:
    """Copy ``response_cols`` to each revisit from its response, and add the response's page id as ``refers_to``.

    The join key is the payload digest, so revisits need not reference a record id. If several responses share a
    digest, the one with the largest page id is used. Unmatched revisits get nulls. Other records are not shuffled.
    """
    revisits = records.filter("record_type = 'revisit'")
    non_revisits = records.filter("NOT record_type <=> 'revisit'")
    responses = records.filter("record_type = 'response'").selectExpr(
        "stated_digest", "page_id AS refers_to", *response_cols
    )
    join_keys = {"stated_digest": F.col("stated_digest")}
    referenced_responses = filter_by_keys(
        responses,
        revisits.select(*join_keys).dropna().distinct(),
        join_keys,
        "left_semi",
    )
    originals = prepare_lookup_table(
        last_per_key(referenced_responses, list(join_keys), ["refers_to"])
    )
    resolved = revisits.drop("refers_to", *response_cols).join(
        originals, list(join_keys), "left"
    )
    return non_revisits.withColumn("refers_to", F.lit(None).cast("bigint")).unionByName(
        resolved
    )


def run_warc_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, storing duplicate payloads as revisits, then read the archives and resolve the revisits."""
    path = create_scratch_dir(spark, "archives")
    write_archives(
        build_deduplicated_records(read_texts(spark, data_dir, "pages")), path
    )
    payload_metrics = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": F.sha1("payload"),
    }
    id_cols = ["record_type", "page_id", "stated_digest"]
    records = checkpoint_rows(
        read_archives(spark, path)
        .withColumns(payload_metrics)
        .select(*id_cols, *payload_metrics)
    )
    return resolve_revisits(records, tuple(payload_metrics)).select(
        "page_id", *payload_metrics, "record_type", "refers_to"
    )
