"""Tests that sketch- and sample-based estimates stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from kerbline.analytics import estimates
from kerbline.quality.staged import profile_sample, run_profile_sample_estimates
from kerbline.schema import COLUMNS
from tests.support import (
    compute_closure_hours,
    filter_valid_coordinates,
    read_pandas,
    make_requests_df,
    collect_sorted_rows,
    run_reference_sql,
)


def test_approx_quantiles_are_within_rank_error_bound(spark, city):
    closures_pdf = compute_closure_hours(read_pandas(city)).fillna({"agency": "(none)"})
    closures_pdf["month"] = closures_pdf.created_date.dt.to_period(
        "M"
    ).dt.start_time.dt.date
    hours_by_group = {
        key: group.hours for key, group in closures_pdf.groupby(["agency", "month"])
    }
    hours_by_group |= {
        (agency, None): group.hours for agency, group in closures_pdf.groupby("agency")
    }

    result = (
        estimates.run_approx_response_quantiles(spark, city)
        .fillna({"agency": "(none)"})
        .collect()
    )
    assert len(result) == len(hours_by_group)
    for row in result:
        hours = hours_by_group[row.agency, row.month]
        assert row.closures == len(hours)
        for quantile, estimate in ((0.5, row.p50_hours), (0.9, row.p90_hours)):
            assert (hours < estimate).sum() <= (quantile + 0.005) * len(hours) + 1
            assert (hours <= estimate).sum() >= (quantile - 0.005) * len(hours) - 1


def test_approx_distinct_locations_are_within_three_percent(spark, city):
    valid_pdf = filter_valid_coordinates(read_pandas(city)).dropna(
        subset=["created_date", "borough"]
    )
    valid_pdf = valid_pdf[~valid_pdf.borough.isin(["", "Unspecified"])]
    valid_pdf["month"] = valid_pdf.created_date.dt.to_period("M").dt.start_time.dt.date
    groups = {
        (None, None): valid_pdf,
        **dict(iter(valid_pdf.groupby(["borough", "month"]))),
    }
    groups |= {
        (borough, None): group for borough, group in valid_pdf.groupby("borough")
    }

    result = estimates.run_approx_distinct_locations(spark, city).collect()
    assert len(result) == len(groups)
    for row in result:
        group = groups[row.borough, row.month]
        assert row.requests == len(group)
        assert row.locations == pytest.approx(
            len(group[["latitude", "longitude"]].drop_duplicates()), rel=0.03
        )


def test_finds_frequent_locations_in_long_tailed_data(spark):
    coordinates = (
        [(31 + n / 1e5, -44.0) for n in range(20_000)]
        + [(31.5, -44.0)] * 9_938
        + [(31.6, -44.0)] * 31
    )
    coordinates += (
        [(0.0, 5.0)] * 16
        + [(-0.0, 5.0)] * 15
        + [(0.0, 0.0), (float("nan"), 1.0), (None, 1.0)] * 100
    )
    shuffled_indices = np.random.default_rng(0).permutation(len(coordinates))
    requests_df = make_requests_df(
        spark,
        [
            dict(zip(("latitude", "longitude"), coordinates[n]))
            for n in shuffled_indices
        ],
    ).repartition(5)
    assert collect_sorted_rows(estimates.approx_frequent_locations(requests_df)) == [
        (0.0, 5.0, 31, 30_000),
        (31.5, -44.0, 9_938, 30_000),
        (31.6, -44.0, 31, 30_000),
    ]


def test_sample_profile_is_exact_for_small_input(spark, odd_city):
    _, exact_profile = run_reference_sql("quality/staged_column_profile", odd_city)
    expected = sorted(
        (name, row_count, row_count, blank_count / row_count, max_length)
        for name, _, row_count, blank_count, max_length in exact_profile
    )
    assert (
        collect_sorted_rows(run_profile_sample_estimates(spark, odd_city)) == expected
    )


def test_sample_is_representative_and_independent_of_partitioning(spark):
    def compute_profile(num_partitions: int) -> pd.DataFrame:
        blank_tail_exprs = [
            f"if(id >= 800000, ' ', 'text') AS {name}" for name in COLUMNS
        ]
        return profile_sample(
            spark.range(0, 10**6, 1, num_partitions).selectExpr(
                "id AS row_no", *blank_tail_exprs
            )
        ).toPandas()

    profile_pdf = compute_profile(3)
    assert profile_pdf.equals(compute_profile(8))
    assert (profile_pdf.table_rows == 10**6).all()
    assert profile_pdf.sample_rows.between(198_000, 202_000).all()
    assert profile_pdf.blank_share.between(0.195, 0.205).all()
