"""Tests for fetching pages from a fake source API. The URL and responses are synthetic."""

import json
from datetime import date
from urllib.parse import parse_qs, urlparse

import pytest

from kerbline.plans.api_load import load_pages
from kerbline.plans.request_table import REQUESTS
from kerbline.quality.api_audits import paging_audit
from kerbline.sources.api_fetch import IncompleteDownload, SourceApi, land_download
from kerbline.sources.api_pages import read_landed_pages
from tests.support import collect_sorted_rows


def test_incomplete_download_reports_failed_day_and_fetched_pages_still_load(
    spark, store, tmp_path
):
    requested_urls = set()

    def flaky_get(url: str) -> tuple:
        """Serve five records per day, at most two per page. First attempts fail; later pages of 3 January time out."""
        query_params = {
            name: value for name, (value,) in parse_qs(urlparse(url).query).items()
        }
        day = date.fromisoformat(query_params["$where"].split("'")[1])
        offset = int(query_params["$offset"])
        if url not in requested_urls:
            requested_urls.add(url)
            return (429, "{}") if offset else (200, '[{"unique')
        if day.day == 3 and offset:
            return None, None
        return 200, json.dumps(
            [{"unique_key": f"{day.day}{n}"} for n in range(5)][offset : offset + 2]
        )

    api_config = SourceApi(
        "https://city.example/requests.json",
        page_size=3,
        pause_seconds=0,
        get=flaky_get,
    )
    with pytest.raises(IncompleteDownload, match="again: 2024-01-03$"):
        land_download(
            spark,
            api_config,
            date(2024, 1, 1),
            date(2024, 1, 3),
            7,
            str(tmp_path / "pages"),
        )
    pages_df = read_landed_pages(spark, str(tmp_path / "pages"))
    load_pages(store, pages_df)

    assert [
        key for (key,) in collect_sorted_rows(store.read(REQUESTS), "unique_key")
    ] == [*range(10, 15), *range(20, 25), 30, 31]
    audit_df = (
        paging_audit(pages_df)
        .orderBy("run_id")
        .select("failed_attempts", "lost_offsets", "reached_end")
    )
    assert [tuple(row) for row in audit_df.collect()] == [
        (4, 0, True),
        (4, 0, True),
        (5, 1, False),
    ]
