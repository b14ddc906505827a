"""Fetch a date range from the source API into a landing directory."""

import http.client
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbline.schema import COLUMNS
from kerbline.sources.api_pages import PAGE_SCHEMA

Response = tuple[int | None, str | None]

# Bit widths of the fields packed into a page id: download id, day within the download, attempt within the day.
_DOWNLOAD_BITS = 23
_DAY_BITS = 16
_ATTEMPT_BITS = 24


class IncompleteDownload(Exception):
    """Raised when pagination did not reach the final empty page for some days. Fetched pages are still written."""


def http_get(url: str) -> Response:
    """Send a GET request and return the status and body, or ``(None, None)`` if no response was received."""
    try:
        with urllib.request.urlopen(url, timeout=60) as response:
            return response.status, response.read().decode(errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode(errors="replace")
    except (OSError, http.client.HTTPException):
        return None, None


@dataclass(frozen=True)
class SourceApi:
    """API endpoint, rate limit and retry settings. The backoff delay doubles with each consecutive failure."""

    url: str
    page_size: int = 50_000
    connections: int = 4
    attempts_per_page: int = 4
    pause_seconds: float = 0.25
    get: Callable[[str], Response] = http_get

    def page_url(self, day: date, offset: int) -> str:
        # Use the key as a sort tiebreaker so that pages neither overlap nor skip records.
        query_params = {
            "$select": ",".join(COLUMNS),
            "$where": f"created_date >= '{day}' AND created_date < '{day + date.resolution}'",
            "$order": "created_date,unique_key",
            "$limit": self.page_size,
            "$offset": offset,
        }
        return f"{self.url}?{urllib.parse.urlencode(query_params)}"

    def attempts(self, day: date) -> Iterator[dict]:
        """Paginate through one day, yielding every attempt until a page is empty or its retries are exhausted."""
        offset = failures = 0
        while failures < self.attempts_per_page:
            status, body = self.get(self.page_url(day, offset))
            yield {
                "fetched_at": datetime.now(),
                "page_offset": offset,
                "http_status": status,
                "body": body,
            }
            record_count = _count_records(status, body)
            if record_count == 0:
                return
            offset, failures = (
                (offset, failures + 1)
                if record_count is None
                else (offset + record_count, 0)
            )
            time.sleep(self.pause_seconds * 2**failures)


def fetch_pages(
    spark: SparkSession,
    api: SourceApi,
    start_date: date,
    end_date: date,
    download_id: int,
) -> DataFrame:
    """Return all page fetch attempts for a date range, including failures, ready to be written as JSON Lines.

    Days are fetched in parallel, each as a separate run, so the pagination audit can identify the days to
    refetch. ``download_id`` must increase with each download, as it determines page ids and therefore load order.
    """
    num_days = (end_date - start_date).days + 1
    if not (0 <= download_id < 2**_DOWNLOAD_BITS and 0 < num_days <= 2**_DAY_BITS):
        raise ValueError("the download number or the number of days is out of range")
    schema = StructType.fromDDL(PAGE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in (run for batch in batches for run in batch.to_pylist()):
            for attempt_no, attempt in enumerate(api.attempts(run["start_date"])):
                page = {
                    "page_id": (run["run_id"] << _ATTEMPT_BITS) + attempt_no,
                    "page_limit": api.page_size,
                }
                yield pa.RecordBatch.from_pylist(
                    [{**run, **page, **attempt}], arrow_schema
                )

    day = F.date_add(F.lit(start_date), F.col("id").cast("int"))
    runs = spark.range(num_days, numPartitions=min(api.connections, num_days)).select(
        (F.col("id") + (download_id << _DAY_BITS)).alias("run_id"),
        day.alias("start_date"),
        day.alias("end_date"),
    )
    return runs.mapInArrow(fetch_partition, schema)


def land_download(
    spark: SparkSession,
    api: SourceApi,
    start_date: date,
    end_date: date,
    download_id: int,
    landing_dir: str,
) -> None:
    """Append fetched pages to ``landing_dir``, then raise :class:`IncompleteDownload` if any day is incomplete."""
    observation = Observation()
    complete_days = F.expr(
        r"collect_set(if(http_status = 200 AND body RLIKE r'\A\s*\[\s*\]\s*\z', start_date, NULL))"
    )
    pages = fetch_pages(spark, api, start_date, end_date, download_id)
    pages.observe(observation, complete_days.alias("days")).write.json(
        landing_dir, mode="append"
    )
    expected_days = {
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    }
    if incomplete_days := sorted(expected_days - set(observation.get["days"])):
        raise IncompleteDownload(
            f"fetch these days again: {', '.join(map(str, incomplete_days))}"
        )


def _count_records(status: int | None, body: str | None) -> int | None:
    try:
        records = json.loads(body or "") if status == 200 else None
    except ValueError:
        return None
    return len(records) if isinstance(records, list) else None
