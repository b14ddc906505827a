"""Tests for dashboard dataset boundaries, tie-breaking, ordering and parameters, using hand-computed results."""

from datetime import date, timedelta
from decimal import Decimal

from kerbline.analytics import dashboard
from kerbline.analytics.response_times import (
    median_response_days,
    median_response_hours,
)
from tests.support import parse_datetime, make_requests_df, collect_sorted_rows


def make_complaints_df(spark, *groups):
    """Build a DataFrame of requests created in January 2024 from (borough, complaint_type, count) tuples."""
    rows = [
        {
            "borough": borough,
            "complaint_type": complaint_type,
            "created_date": parse_datetime("2024-01-31 23:59:59"),
        }
        for borough, complaint_type, count in groups
        for _ in range(count)
    ]
    return make_requests_df(spark, rows)


def collect_rows(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def test_handles_null_empty_and_unspecified_boroughs(spark):
    requests_df = make_complaints_df(
        spark,
        (None, "x", 1),
        ("", "x", 2),
        ("Unspecified", "x", 4),
        ("UNSPECIFIED", "x", 3),
    )
    assert collect_sorted_rows(
        dashboard.summary_kpis(requests_df), "total_requests", "borough_count"
    ) == [(10, 1)]
    january = date(2024, 1, 1)
    assert collect_rows(dashboard.monthly_volume(requests_df)) == [
        (january, "Unspecified", 4),
        (january, "UNSPECIFIED", 3),
    ]
    assert collect_sorted_rows(
        dashboard.selected_borough_volume(requests_df), "borough"
    ) == [("UNSPECIFIED",)]
    assert collect_sorted_rows(
        dashboard.selected_borough_volume(requests_df, ["", "Unspecified"]), "borough"
    ) == [("Unspecified",)]
    assert dashboard.selected_borough_volume(requests_df, []).isEmpty()


def test_top_ten_breaks_ties_by_complaint_type_ascending(spark):
    tied_groups = [("B", complaint_type, 1) for complaint_type in "kjihgfedcba"]
    requests_df = make_complaints_df(
        spark, *tied_groups, ("B", "z", 2), ("A", "y", 1), ("A", "", 5)
    )
    expected_borough_b = [
        ("B", "z", 2),
        *(("B", complaint_type, 1) for complaint_type in "abcdefghi"),
    ]
    assert collect_rows(dashboard.top_complaint_types(requests_df)) == [
        ("A", "y", 1),
        *expected_borough_b,
    ]
    assert collect_rows(dashboard.selected_borough_top_types(requests_df)) == [
        ("A", "y", 1)
    ]
    assert (
        collect_rows(dashboard.selected_borough_top_types(requests_df, "B"))
        == expected_borough_b
    )


def test_heat_share_counts_null_types_and_omits_boroughs_without_heat_complaints(spark):
    heat_type = "HEAT/HOT WATER"
    requests_df = make_complaints_df(
        spark,
        ("A", heat_type, 1),
        ("A", None, 31),
        ("B", heat_type, 1),
        ("C", heat_type.lower(), 1),
    )
    assert collect_rows(dashboard.heat_share(requests_df)) == [
        ("B", 1, 1, 100),
        ("A", 1, 32, Decimal("3.13")),
    ]
    assert collect_sorted_rows(
        dashboard.heat_share(requests_df, heat_type.lower()), "borough"
    ) == [("C",)]


def test_overrepresented_types_filters_to_counts_above_500_after_computing_totals(
    spark,
):
    requests_df = make_complaints_df(
        spark,
        ("A", "x", 501),
        ("A", None, 999),
        ("B", "x", 500),
        ("B", "", 2000),
        ("", "x", 900),
    )
    assert collect_rows(dashboard.overrepresented_types(requests_df)) == [
        ("B", "", 80, 50, Decimal("1.60")),
        ("A", "x", Decimal("33.40"), Decimal("25.03"), Decimal("1.33")),
    ]


def test_medians_interpolate_and_round_only_once(spark):
    created_date = parse_datetime("2024-01-01")
    seconds_by_agency = {
        None: [0, 36],
        "": [431],
        "HSGB": [-1, 3600, 7200, 86_400, 30 * 86_400],
    }
    rows = [
        {
            "agency": agency,
            "created_date": created_date,
            "closed_date": created_date + timedelta(seconds=duration),
        }
        for agency, durations in seconds_by_agency.items()
        for duration in durations
    ]
    requests_df = make_requests_df(
        spark, [*rows, {"agency": "OPEN", "created_date": created_date}]
    )
    assert collect_rows(median_response_hours(requests_df)) == [
        ("HSGB", 2),
        ("", Decimal("0.12")),
        (None, Decimal("0.01")),
    ]
    assert collect_rows(median_response_days(requests_df)) == [
        ("HSGB", Decimal("0.08")),
        (None, 0),
        ("", 0),
    ]
