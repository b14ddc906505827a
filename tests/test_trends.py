"""Boundary tests for the time series analytics, with hand-calculated expected results."""

from datetime import date, timedelta

from kerbline.analytics import trends
from tests.support import parse_datetime, make_requests_df, collect_sorted_rows


def make_daily_requests_df(spark, daily_counts):
    """Build a requests DataFrame with the given number of rows per day, starting on 2024-01-01."""
    days = [
        parse_datetime("2024-01-01") + timedelta(offset)
        for offset, count in enumerate(daily_counts)
        for _ in range(count)
    ]
    return make_requests_df(
        spark,
        [{"created_date": day, "borough": "A", "complaint_type": "x"} for day in days],
    )


def test_gap_requires_volume_strictly_below_half_of_neighbouring_days(spark):
    gaps_df = trends.load_gap_days(
        make_daily_requests_df(spark, [10, 10, 5, 10, 4, 10, 0, 10, 10])
    )
    assert collect_sorted_rows(gaps_df) == [
        (date(2024, 1, 5), 4, 10),
        (date(2024, 1, 7), 0, 10),
    ]
    assert trends.load_gap_days(make_daily_requests_df(spark, [1])).isEmpty()


def test_spike_requires_full_window_and_volume_above_three_times_baseline(spark):
    def collect_spikes(daily_counts):
        return collect_sorted_rows(
            trends.daily_volume_spikes(make_daily_requests_df(spark, daily_counts)),
            "day",
            "baseline",
        )

    assert collect_spikes([2] * 28 + [7]) == [(date(2024, 1, 29), 2)]
    assert collect_spikes([2] * 28 + [6]) == collect_spikes([2] * 27 + [50]) == []


def test_seasonal_component_requires_trend_on_all_seven_weekdays(spark):
    def collect_seasonal_values(num_days: int):
        return set(
            collect_sorted_rows(
                trends.trend_decomposition(
                    make_daily_requests_df(spark, [3] * num_days)
                ),
                "seasonal",
            )
        )

    assert (collect_seasonal_values(12), collect_seasonal_values(13)) == (
        {(None,)},
        {(0,)},
    )


def test_mistyped_year_reports_year_over_year_drop_to_zero(spark):
    created_dates = [
        parse_datetime("0023-05-05"),
        parse_datetime("2023-05-05"),
        parse_datetime("2024-05-01"),
        parse_datetime("2024-05-31"),
    ]
    requests_df = make_requests_df(
        spark,
        [
            {"created_date": ts, "borough": "A", "complaint_type": "x"}
            for ts in created_dates
        ],
    )
    assert collect_sorted_rows(
        trends.year_over_year_volume(requests_df), "month", "change_pct"
    ) == [
        (date(24, 5, 1), -100),
        (date(2023, 5, 1), None),
        (date(2024, 5, 1), 100),
    ]
