"""Report tests on small datasets, with hand-calculated expected results."""

import json
from datetime import date, timedelta
from decimal import Decimal

import pytest

from kerbline.analytics import areas, dashboard, incidents, maps, response_times, trends
from kerbline.functions.rules import HEAT_COMPLAINT_TYPE
from kerbline.plans import history
from kerbline.quality import api_audits, staged, stored
from tests.support import (
    assert_same_rows,
    parse_datetime,
    collect_sorted_rows,
    make_feed_row,
    write_data_folder,
)

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
APRIL = date(2024, 4, 1)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a job on the given tables and collects its rows. Request keys start at 1."""

    def run_job(job, requests=(), **tables) -> list[tuple]:
        keyed_requests = [
            {"unique_key": key, **row} for key, row in enumerate(requests, start=1)
        ]
        return collect_sorted_rows(
            job(
                spark,
                write_data_folder(tmp_path, service_requests=keyed_requests, **tables),
            )
        )

    return run_job


def request(
    borough="A", complaint_type="Noise", filed="2024-01-01", hours=None, **values
) -> dict:
    closed_date = (
        None if hours is None else parse_datetime(filed) + timedelta(hours=hours)
    )
    timestamps = {
        "created_date": parse_datetime(filed) if filed else None,
        "closed_date": closed_date,
    }
    return {
        "borough": borough,
        "complaint_type": complaint_type,
        **timestamps,
        **values,
    }


def page(page_id: int, *records: dict) -> dict:
    return {
        "page_id": page_id,
        "run_id": 1,
        "http_status": 200,
        "body": json.dumps(records),
    }


def staged_rows(*rows: dict) -> list[dict]:
    return [{"row_no": row_no, **row} for row_no, row in enumerate(rows, start=1)]


def test_borough_options(report):
    requests = [
        request("b"),
        request("B", ""),
        request("Z", filed=None),
        *map(request, ("Unspecified", "", None)),
    ]
    assert report(dashboard.run_borough_options, requests) == [
        ("top_types", "Z", 1, True),
        ("top_types", "b", 2, False),
        ("volume", "B", 1, True),
        ("volume", "Unspecified", 2, False),
        ("volume", "b", 3, True),
    ]


def test_top_25_overrepresented_types_breaks_ties_by_borough_and_type(report):
    pairs = [
        (borough, f"{borough}{number:02d}") for borough in "BA" for number in range(14)
    ]
    result = report(
        dashboard.run_overrepresented_types, [request(*pair) for pair in pairs] * 501
    )
    assert result == [
        (*pair, Decimal("7.14"), Decimal("3.57"), 2) for pair in sorted(pairs)[:25]
    ]


def test_borough_scorecard(report):
    requests = [
        request("A", HEAT_COMPLAINT_TYPE, hours=24),
        request("A", hours=48),
        request("A", hours=720),
    ]
    requests += [request("B", ""), request("")]
    assert report(areas.run_borough_scorecard, requests) == [
        ("A", 3, 75, "Noise", Decimal("33.33"), Decimal("1.5"), None),
        ("B", 1, 25, None, 0, None, None),
    ]


def test_monthly_borough_ranking(report):
    requests = [
        request("A", HEAT_COMPLAINT_TYPE),
        request("B"),
        request("A", filed="2024-04-01"),
    ]
    requests += [request("A", filed="2024-02-29")] * 3
    assert report(areas.run_monthly_borough_ranking, requests) == [
        (JANUARY, "A", 1, 1, 50, None, 100),
        (JANUARY, "B", 1, 1, 50, None, 0),
        (FEBRUARY, "A", 3, 1, 100, 2, 0),
        (APRIL, "A", 1, 1, 100, None, 0),
    ]


def test_complaint_family_share(report):
    requests = [
        request("A", "Noise - Car - Horn", descriptor="loud"),
        request("A", descriptor="Loud"),
    ]
    requests += [request("A", "Noise-Car", descriptor=""), request("B")]
    assert report(areas.run_complaint_family_share, requests) == [
        ("A", "Noise", 2, 2, Decimal("66.67"), Decimal("0.89"), "Loud"),
        ("A", "Noise-Car", 1, 1, Decimal("33.33"), Decimal("1.33"), None),
        ("B", "Noise", 1, 1, 100, Decimal("1.33"), None),
    ]


def test_zip_overrepresentation(report):
    groups = [("00001", "Noise", 10), ("00001", "Rats", 9), ("00001", None, 1)]
    groups += [("00002", "Rats", 10), ("1", "Noise", 50)]
    requests = [
        request("A", complaint_type, incident_zip=zip_code)
        for zip_code, complaint_type, count in groups
        for _ in range(count)
    ]
    assert report(areas.run_zip_overrepresentation, requests) == [
        ("00001", "Noise", 10, Decimal("1.5"), 1),
        ("00002", "Rats", 10, Decimal("1.58"), 1),
    ]


def test_per_capita_volume(report):
    boroughs = [
        {"borough": "A", "population": 50_000},
        {"borough": "B", "population": 0},
    ]
    requests = [request("A"), request("A"), request("a", filed="2024-02-01")]
    result = report(areas.run_per_capita_volume, requests, boroughs=boroughs)
    assert result == [(JANUARY, "A", 2, 50_000, 4), (JANUARY, "B", 0, 0, None)]


def test_zip_rate_map(report):
    zip_areas = [
        {"zip": "00001", "borough": "A", "population": 500},
        {"zip": "00002", "borough": "B"},
    ]
    requests = [
        request("B", HEAT_COMPLAINT_TYPE, incident_zip="00001"),
        request(incident_zip="00001"),
        request(incident_zip="2"),
    ]
    result = report(areas.run_zip_rate_map, requests, zip_areas=zip_areas)
    assert result == [
        ("00001", "A", 500, 2, 4, 50),
        ("00002", "B", None, 0, None, None),
    ]


def test_map_grid_density(report):
    requests = [
        request("A", HEAT_COMPLAINT_TYPE, latitude=1.0, longitude=-0.0005),
        request(latitude=1.001, longitude=-0.0005),
    ]
    assert report(
        maps.run_map_grid_density, [*requests, request(latitude=0.0, longitude=0.0)]
    ) == [
        (16, 16, -1, 2, 1, HEAT_COMPLAINT_TYPE),
        (128, 128, -1, 2, 1, HEAT_COMPLAINT_TYPE),
        (1024, 1024, -1, 1, 1, HEAT_COMPLAINT_TYPE),
        (1024, 1025, -1, 1, 0, "Noise"),
    ]


def test_hotspot_regions(report):
    # With 18 requests across 9 cells, a cell with 4 requests just meets the density threshold.
    cells = [(1, 5), (2, 4), (2, 7)] * 4 + [(2, 6), *((9, x) for x in range(5))]
    requests = [request(latitude=y / 256, longitude=x / 256) for y, x in cells]
    result = report(maps.run_hotspot_regions, requests)
    assert result == [
        (1, 5, 4, 1, 5, 2, 8),
        (2, 4, 4, 1, 5, 2, 8),
        (2, 7, 4, 2, 7, 1, 4),
    ]


def test_repeat_location_episodes(report):
    timings = [
        ("2024-01-01", 7 * 24),
        ("2024-01-08", -1),
        ("2024-01-09", 1),
        ("2024-01-16 00:00:01", None),
    ]
    requests = [
        request(filed=filed, hours=hours, latitude=1.0, longitude=2.0)
        for filed, hours in timings
    ]
    result = report(incidents.run_repeat_location_episodes, requests)
    assert result == [
        (
            1,
            1.0,
            2.0,
            "Noise",
            parse_datetime("2024-01-01"),
            parse_datetime("2024-01-09"),
            3,
            1,
        )
    ]


def test_volume_cube(report):
    requests = [
        request("A", hours=1),
        request("A", hours=2),
        request(None, hours=10),
        request(None),
    ]
    by_borough = [(0, "A", 2, 2, 1.5), (0, None, 2, 1, 10.0), (2, None, 4, 3, 2.0)]
    expected = [
        (month_bit + borough_bit + type_bit, month, borough, complaint_type, *metrics)
        for month_bit, month in [(0, JANUARY), (4, None)]
        for borough_bit, borough, *metrics in by_borough
        for type_bit, complaint_type in [(0, "Noise"), (1, None)]
    ]
    assert_same_rows(report(response_times.run_volume_cube, requests), expected)


def test_response_exclusion_audit(report):
    requests = [request(filed=None, status="Closed"), request()]
    requests += [request(hours=hours) for hours in (-1, 0, 719.9, 720)]
    result = report(response_times.run_response_exclusion_audit, requests)
    assert result == [(None, 6, 1, 1, 1, 1, 2, 1, 1, Decimal("33.33"))]


def test_borough_response_gap(report):
    requests = [
        request("A", hours=1),
        request("A", hours=4),
        request("B", hours=9),
        request("Unspecified", hours=99),
    ]
    result = report(response_times.run_borough_response_gap, requests)
    assert result == [("A", "Noise", 2, 2.5, 4, -1.5, 0), ("B", "Noise", 1, 9, 4, 5, 1)]


def test_open_backlog_daily(report):
    requests = [
        request(hours=24),
        request(hours=500),
        request(hours=-1),
        request(filed="2024-01-03", hours=0),
    ]
    assert report(response_times.run_open_backlog_daily, requests) == [
        (None, date(2024, 1, 1), 2, 0, 2),
        (None, date(2024, 1, 2), 0, 1, 1),
        (None, date(2024, 1, 3), 1, 1, 1),
    ]


def test_closure_curve(report):
    # The last request sets the cut-off, so it is censored (still open) at day 0 and the third at day 4.
    requests = [
        request(hours=23),
        request(hours=48),
        request(hours=500),
        request(filed="2024-01-05"),
    ]
    result = report(response_times.run_closure_curve, requests)
    assert_same_rows(result, [(None, 0, 4, 1, 0.75), (None, 2, 2, 1, 0.375)])


def test_hourly_demand_profile(report):
    # January 7-15 includes two Sundays, two Mondays and one of each remaining weekday.
    timestamps = [
        "2024-01-07",
        "2024-01-08 09:00",
        "2024-01-08 09:59:59",
        "2024-01-15 09:30",
        "2024-01-10 23:00",
    ]
    requests = [
        *(request(filed=ts) for ts in timestamps),
        request("", filed="2020-01-01"),
    ]
    result = report(trends.run_hourly_demand_profile, requests)
    assert len(result) == 168
    nonzero_hours = [row[2:] for row in result if row[4:] != (0, 0, 0)]
    assert nonzero_hours == [(1, 9, 3, 1.5, 2), (3, 23, 1, 1, 1), (7, 0, 1, 0.5, 1)]


def test_weekdays_outside_date_range_have_null_mean(report):
    result = report(
        trends.run_hourly_demand_profile, [request(filed="2024-01-02 05:00")]
    )
    assert {row[2] for row in result if row[4:] == (0, None, None)} == {
        1,
        3,
        4,
        5,
        6,
        7,
    }


def test_status_history_and_transitions(report):
    observations = [
        (1, "Open"),
        (2, "Open"),
        (2, "Open"),
        (3, "On Hold"),
        (3, "Closed"),
        (7, "Open"),
    ]
    feed = [
        make_feed_row(
            n, 9, observed_at=parse_datetime(f"2024-02-0{day}"), status=status
        )
        for n, (day, status) in enumerate(observations)
    ]
    assert report(history.run_request_status_history, request_feed=feed) == [
        (
            9,
            1,
            "Open",
            None,
            parse_datetime("2024-02-01"),
            parse_datetime("2024-02-03"),
            2,
        ),
        (
            9,
            2,
            "Closed",
            None,
            parse_datetime("2024-02-03"),
            parse_datetime("2024-02-07"),
            1,
        ),
        (9, 3, "Open", None, parse_datetime("2024-02-07"), None, 1),
    ]
    transitions = report(history.run_status_transitions, request_feed=feed)
    assert transitions == [
        ("Closed", "Open", False, 1, 96, 96),
        ("Open", "Closed", False, 1, 48, 48),
    ]


def test_source_table_reconcile(report):
    matching_fields = {
        "created_date": "2024-01-01T00:00:00.000",
        "borough": "A",
        "complaint_type": "Noise",
    }
    pages = [
        page(
            1,
            {"unique_key": "1", "borough": "outdated"},
            {"unique_key": "9", **matching_fields},
        ),
        page(
            2,
            {"unique_key": "1", **matching_fields},
            {"unique_key": "2", **matching_fields, "agency": "", "status": "Closed"},
        ),
    ]
    requests = [request(), request(), request(), request(filed="2024-02-01")]
    result = report(api_audits.run_source_table_reconcile, requests, api_pages=pages)
    assert result == [
        (2, "different", "agency,status"),
        (3, "missing_in_source", None),
        (9, "missing_in_table", None),
    ]


def test_api_field_drift(report):
    pages = [
        page(
            1,
            {"unique_key": "", "status": None, "Place": {"borough": "A"}},
            {"unique_key": 2},
        )
    ]
    result = {
        field: tuple(rest)
        for _, field, *rest in report(api_audits.run_api_field_drift, api_pages=pages)
    }
    assert len(result) == 13
    assert [
        result[field] for field in ("unique_key", "status", "Place", "borough")
    ] == [
        (2, 2, 0, "none"),
        (2, 0, 1, "absent"),
        (2, 1, 0, "unexpected"),
        (2, 0, 0, "absent"),
    ]


def test_profile_staged_columns(report):
    rows = staged_rows(
        *(
            {"agency": value}
            for value in (None, "", "\t\xa0\n", "\x1c \x1f", "NA", " é😀 ")
        )
    )
    result = report(staged.run_profile_staged_columns, staged_rows=rows)
    assert len(result) == 12 and {
        ("agency", 4, 6, 4, 4),
        ("longitude", 12, 6, 6, 0),
    } <= set(result)


def test_cleaning_loss_report(report):
    rows = staged_rows(
        *(
            {"unique_key": value}
            for value in (None, " ", " 7 ", "7.0", "NA", "NA", "7.5", "7.5", "\t")
        )
    )
    result = report(staged.run_cleaning_loss_report, staged_rows=rows)
    assert len(result) == 5 and {
        ("unique_key", 2, 2, 5, "7.5", 2),
        ("latitude", 9, 0, 0, None, 0),
    } <= set(result)


def test_duplicate_key_conflicts(report):
    closed_fields = {"closed_date": "2024-01-02 00:00:00"}
    rows = [
        {"unique_key": "7"},
        {"unique_key": "007", "agency": ""},
        {"unique_key": "7.0", **closed_fields},
    ]
    rows += [
        {"unique_key": "8", **closed_fields},
        {"unique_key": "8"},
        {"unique_key": "9"},
        *[{"unique_key": "NA"}] * 2,
    ]
    result = report(staged.run_duplicate_key_conflicts, staged_rows=staged_rows(*rows))
    assert result == [(7, 3, 2, 1, 3, True), (8, 2, 2, 4, 5, False)]


def test_stored_table_audit(report):
    valid_fields = {
        "agency": "X",
        "status": "Closed",
        "incident_zip": "00001",
        "latitude": 1.0,
        "longitude": 2.0,
    }
    requests = [
        request(hours=1, **valid_fields),
        request("B", hours=-1, **valid_fields),
        request(**valid_fields),
        request("b", **valid_fields),
    ]
    lookups = {
        "boroughs": [{"borough": "A"}, {"borough": "B"}],
        "zip_areas": [{"zip": "00001", "borough": "A"}],
    }
    assert [
        row[1:]
        for row in report(stored.run_stored_table_audit, requests, **lookups)
        if row[2]
    ] == [
        ("closed_before_filed", 1, 4, 25),
        ("closed_without_date", 2, 4, 50),
        ("unlisted_borough", 1, 4, 25),
        ("zip_of_other_borough", 1, 4, 25),
    ]


def test_spelling_variants(report):
    requests = [
        request(borough)
        for borough in ("TULLEN ISLE", "TULLEN ISLE", " Tullen  Islé", "TULLEN ISLES")
    ]
    assert report(stored.run_spelling_variants, requests) == [
        ("borough", " Tullen  Islé", 1, "TULLEN ISLE", 2)
    ]
