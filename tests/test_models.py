"""Model tests using holdout requests, exact solutions and synthetic data with known signals."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kerbline.models import (
    agency_routing,
    borough_imputation,
    closing_time,
    seasonal,
    zip_segments,
)
from kerbline.models.demand_centers import demand_centers
from kerbline.models.zip_effects import estimate_zip_response_effects
from kerbline.sources.tables import read_requests, read_table
from tests.support import (
    parse_datetime,
    compute_closure_hours,
    filter_valid_coordinates,
    read_pandas,
    make_requests_df,
    collect_sorted_rows,
)

TRAINING_END = "2023-10-01"


def test_predicted_hours_halve_median_baseline_error(spark, city):
    closures = compute_closure_hours(read_pandas(city)).set_index("unique_key")
    is_training = closures.created_date < TRAINING_END
    result = (
        closing_time.run_predict_response_hours(spark, city)
        .toPandas()
        .set_index("unique_key")
        .sort_index()
    )

    assert result.actual_hours.equals(closures.hours[~is_training].sort_index())
    assert result.predicted_hours.between(0, 720).all()
    actual_log_hours = np.log1p(result.actual_hours)
    baseline_error = (
        (actual_log_hours - np.log1p(closures.hours[is_training].median())).abs().mean()
    )
    assert (
        actual_log_hours - np.log1p(result.predicted_hours)
    ).abs().mean() <= baseline_error / 2


def test_slow_closure_risk_meets_auc_threshold_and_beats_baseline(spark, city):
    eligible = read_pandas(city).query(
        "created_date < '2024-01-01' and not closed_date < created_date"
    )
    eligible = eligible.set_index("unique_key")
    is_slow = ~(eligible.closed_date - eligible.created_date <= timedelta(days=7))
    is_training = eligible.created_date < TRAINING_END
    result = (
        closing_time.run_predict_slow_closure(spark, city)
        .toPandas()
        .set_index("unique_key")
        .sort_index()
    )

    assert result.is_slow.equals(is_slow[~is_training].sort_index())
    num_slow = result.is_slow.sum()
    num_fast = (~result.is_slow).sum()
    assert (
        result.risk.rank()[result.is_slow].sum() - num_slow * (num_slow + 1) / 2
    ) / (num_slow * num_fast) >= 0.8
    baseline_error = np.square(is_slow[is_training].mean() - result.is_slow).mean()
    assert np.square(result.risk - result.is_slow).mean() < baseline_error


def test_holdout_labels_do_not_leak_into_predictions(spark, odd_city, tmp_path):
    is_holdout = F.expr(f"created_date >= TIMESTAMP_NTZ '{TRAINING_END}'")
    masked_df = read_requests(spark, odd_city).withColumn(
        "closed_date", F.when(~is_holdout, F.col("closed_date"))
    )
    masked_df.repartition(3).write.parquet(str(tmp_path / "service_requests.parquet"))
    original_risks, masked_risks = (
        dict(
            collect_sorted_rows(
                closing_time.run_predict_slow_closure(spark, folder),
                "unique_key",
                "risk",
            )
        )
        for folder in (odd_city, str(tmp_path))
    )
    assert original_risks and all(
        0 <= risk == masked_risks[key] <= 1 for key, risk in original_risks.items()
    )


def test_agency_predictions_meet_accuracy_threshold(spark, city):
    requests = read_pandas(city)
    is_training = (requests.created_date < TRAINING_END) & (
        requests.agency.fillna("") != ""
    )
    result = agency_routing.run_predict_agency(spark, city).toPandas()

    assert sorted(result.unique_key) == sorted(requests.unique_key[~is_training])
    assert set(result.predicted_agency) <= set(requests.agency[is_training])
    labelled = result[result.agency.fillna("") != ""]
    assert (labelled.agency == labelled.predicted_agency).mean() >= 0.85


def test_agency_predictions_ignore_case_and_do_not_truncate_text(spark):
    examples = [{"descriptor": "Deep hole", "agency": "RDWY"}] * 5 + [
        {"descriptor": "No heat", "agency": "HSGB"}
    ] * 6
    model = agency_routing.fit_agency(make_requests_df(spark, examples))
    texts = [
        "DEEP HOLE",
        "- " * 20_000 + "deep hole",
        "no HEAT",
        None,
        "",
        "never seen",
    ]
    scored_df = agency_routing.score_agency(
        model, make_requests_df(spark, [{"descriptor": text} for text in texts])
    )
    predicted = [
        agency
        for _, agency in collect_sorted_rows(
            scored_df, "unique_key", "predicted_agency"
        )
    ]
    assert predicted[:3] == ["RDWY", "RDWY", "HSGB"]
    assert predicted[3] == predicted[4] and set(predicted) == {"RDWY", "HSGB"}


def test_borough_imputation_meets_accuracy_threshold(spark, city):
    requests = read_pandas(city)
    borough_names = set(read_pandas(city, "boroughs").borough)
    has_zip = requests.incident_zip.str.fullmatch("[0-9]{5}", na=False)
    eligible = requests[
        has_zip | requests.index.isin(filter_valid_coordinates(requests).index)
    ]
    is_training = (eligible.created_date < TRAINING_END) & eligible.borough.isin(
        borough_names
    )
    result = borough_imputation.run_impute_borough(spark, city).toPandas()

    assert sorted(result.unique_key) == sorted(eligible.unique_key[~is_training])
    assert set(result.predicted_borough) <= borough_names
    assert result.labelled.equals(result.borough.isin(borough_names))
    assert (result.borough == result.predicted_borough)[result.labelled].mean() >= 0.95


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline_without_leakage(
    spark, data_root, scale
):
    city = str(data_root / scale)
    requests = read_pandas(city)
    counts = requests.groupby(["borough", requests.created_date.dt.date]).size()
    result = seasonal.run_forecast_daily_volume(spark, city).collect()

    assert len(result) == 5 * 28
    assert all(
        row.actual == counts.get((row.borough, row.day), 0) and row.forecast >= 0
        for row in result
    )
    last_week_counts = [
        counts.get((row.borough, date(2023, 12, 25 + row.day.weekday())), 0)
        for row in result
    ]
    baseline_error = sum(
        abs(row.actual - baseline) for row, baseline in zip(result, last_week_counts)
    )
    assert sum(abs(row.actual - row.forecast) for row in result) < baseline_error

    history_df = read_requests(spark, city).where("year(created_date) < 2024")
    history_only_forecast_df = seasonal.forecast_daily_volume(
        history_df, read_table(spark, city, "boroughs")
    )
    forecasts = sorted((row.borough, row.day, row.forecast) for row in result)
    assert (
        collect_sorted_rows(history_only_forecast_df, "borough", "day", "forecast")
        == forecasts
    )


def test_forecast_tracks_recent_level_shift(spark):
    daily_df = spark.range(400).selectExpr(
        "id", "explode(sequence(1, if(id < 380, 1000, 1500)))"
    )
    requests_df = daily_df.selectExpr(
        "'A' AS borough",
        "to_timestamp_ntz(DATE '2024-01-01' - int(400 - id)) AS created_date",
    )
    boroughs_df = spark.createDataFrame([("A",), ("QUIET",)], "borough string")
    forecasts = (
        seasonal.forecast_daily_volume(requests_df, boroughs_df)
        .toPandas()
        .set_index("borough")
        .forecast
    )
    assert np.allclose(forecasts["A"], 1500, rtol=0.05)
    assert forecasts["QUIET"].tolist() == [0] * 28


@pytest.mark.parametrize(
    "first_day, resumed", [("2020-01-01", "2023-10-01"), ("2021-01-01", "2023-12-04")]
)
def test_seasonal_model_fits_both_sides_of_long_gap(spark, first_day, resumed):
    days = [
        *pd.date_range(first_day, periods=730).repeat(20),
        *pd.date_range(resumed, "2023-12-31").repeat(100),
    ]
    requests_df = make_requests_df(
        spark,
        [
            {"borough": "A", "complaint_type": "Noise", "created_date": day}
            for day in days
        ],
    )
    forecasts = seasonal.forecast_daily_volume(
        requests_df, requests_df.select("borough").limit(1)
    ).toPandas()
    assert np.allclose(forecasts.forecast, 100, rtol=0.05)

    components = seasonal.decompose_daily_volume(requests_df).toPandas()
    observed = components[components.complaint_count > 0]
    assert set(observed.day_kind) == {"normal"} and set(
        components.drop(observed.index).day_kind
    ) <= {"lost"}
    assert (
        np.allclose(observed.trend, observed.complaint_count, rtol=0.05)
        and components.converged.all()
    )


def test_fit_reports_non_convergence_at_max_steps(spark, city, caplog):
    requests_df = read_requests(spark, city)
    one_step_settings = seasonal.FitSettings(max_steps=1)
    heat_df = seasonal.decompose_daily_volume(
        requests_df.where("complaint_type = 'HEAT/HOT WATER'"), one_step_settings
    )
    assert not heat_df.where("NOT converged").isEmpty()
    seasonal.forecast_daily_volume(
        requests_df, read_table(spark, city, "boroughs"), settings=one_step_settings
    )
    closing_time.fit_slow_closure(requests_df, max_steps=1)
    assert caplog.text.count("had not converged after 1 steps") == 2


def test_decomposition_recovers_seasonality_despite_outliers_and_missing_days(spark):
    days = np.arange(800)
    trend = 60 * np.exp(days / 2000)
    yearly = 1 + 0.3 * np.cos(2 * np.pi * days / 365.25)
    weekly = np.where(days % 7 < 5, 1.1, 0.75)
    counts = np.random.default_rng(0).poisson(trend * yearly * weekly)
    outlier_days = [100, 101, 400, 650]
    missing_days = [200, 201, 202, 500]
    counts[outlier_days], counts[missing_days] = 2000, 0
    created_dates = (
        parse_datetime("2022-01-01") + timedelta(int(day))
        for day in np.repeat(days, counts)
    )
    rows = [
        {"borough": "A", "complaint_type": "Noise", "created_date": timestamp}
        for timestamp in created_dates
    ]
    rows += [
        {**rows[0], "complaint_type": "Rare"},
        {**rows[0], "borough": None},
        {**rows[0], "created_date": None},
    ]
    rows += [{**rows[0], "created_date": parse_datetime("1923-05-05")}]

    result = (
        seasonal.decompose_daily_volume(make_requests_df(spark, rows))
        .toPandas()
        .sort_values("day")
    )
    assert len(result) == 2 * len(days) + 1
    assert (result.day.iloc[0], result.day_kind.iloc[0]) == (date(1923, 5, 5), "stray")
    assert np.allclose(
        result.trend + result.yearly + result.weekly + result.remainder,
        result.complaint_count,
    )
    noise_complaints = result[result.complaint_type == "Noise"].iloc[1:]
    assert np.array_equal(noise_complaints.complaint_count, counts)
    assert np.allclose(noise_complaints.trend, trend, rtol=0.05)
    assert np.allclose(noise_complaints.yearly, trend * (yearly - 1), atol=4)
    assert np.allclose(noise_complaints.weekly, trend * yearly * (weekly - 1), atol=4)
    assert set(noise_complaints.day_kind.iloc[outlier_days]) == {"outlier"}
    assert np.flatnonzero(noise_complaints.day_kind == "lost").tolist() == missing_days


@pytest.mark.parametrize("types_are_local", [False, True])
def test_zip_effects_match_exact_least_squares_solution(spark, city, types_are_local):
    requests_df = read_requests(spark, city)
    if types_are_local:
        requests_df = requests_df.withColumn(
            "complaint_type",
            F.concat("complaint_type", F.substring("incident_zip", 1, 3)),
        )
    closures = compute_closure_hours(requests_df.toPandas())
    closures = closures[
        closures.incident_zip.str.fullmatch("[0-9]{5}", na=False)
        & (closures.complaint_type.fillna("") != "")
    ]
    type_dummies, zip_dummies = (
        pd.get_dummies(closures[name], dtype=float)
        for name in ("complaint_type", "incident_zip")
    )
    design = np.hstack([type_dummies, zip_dummies])
    penalty = np.diag([0.0] * type_dummies.shape[1] + [10.0] * zip_dummies.shape[1])
    effects = np.linalg.solve(
        design.T @ design + penalty, design.T @ np.log1p(closures.hours)
    )[type_dummies.shape[1] :]

    result = (
        estimate_zip_response_effects(requests_df)
        .toPandas()
        .sort_values("incident_zip")
    )
    assert result.incident_zip.tolist() == zip_dummies.columns.tolist()
    assert result.closures.tolist() == zip_dummies.sum().tolist()
    assert np.allclose(result.factor, np.exp(effects), rtol=1e-4, atol=0)


def assert_centres_fit(centres: pd.DataFrame, points: np.ndarray) -> None:
    centroids = centres[["latitude", "longitude"]].to_numpy()
    assert centres.center_id.tolist() == list(range(1, 21))
    assert list(map(tuple, centroids)) == sorted(set(map(tuple, centroids)))
    squared_distances = np.square(points[:, None] - centroids).sum(axis=2)
    assignments = squared_distances.argmin(axis=1)
    assert centres.requests.tolist() == np.bincount(assignments).tolist()
    assert np.allclose(
        centres.squared_error,
        np.bincount(assignments, squared_distances.min(axis=1)),
        atol=0,
    )
    assert all(
        np.linalg.norm(points[assignments == n].mean(axis=0) - centroids[n]) <= 0.002
        for n in range(20)
    )
    assert (
        centres.squared_error.sum()
        <= 0.06 * np.square(points - points.mean(axis=0)).sum()
    )


def test_demand_centres_fit_data_regardless_of_partitioning(spark, city):
    points = read_pandas(city).query(
        "30.9 <= latitude <= 31.5 and -44.4 <= longitude <= -43.6"
    )
    requests_df = read_requests(spark, city)
    centres = demand_centers(requests_df).orderBy("center_id").toPandas()
    repartitioned_centres = (
        demand_centers(requests_df.repartition(7)).orderBy("center_id").toPandas()
    )
    assert_centres_fit(centres, points[["latitude", "longitude"]].to_numpy())
    assert centres.drop(columns="squared_error").equals(
        repartitioned_centres.drop(columns="squared_error")
    )


def test_demand_centres_fit_tightly_clustered_points(spark):
    points = np.random.default_rng(0).uniform(0, 0.001, (2000, 2)) * [1, 0.5] + [
        31.201,
        -44.004,
    ]
    requests_df = make_requests_df(
        spark, [{"latitude": y, "longitude": x} for y, x in points]
    )
    assert_centres_fit(
        demand_centers(requests_df).orderBy("center_id").toPandas(), points
    )


def test_few_distinct_points_yield_one_centre_each(spark):
    points = [(31.2, -44.0)] * 3 + [
        (31.2000001, -44.0),
        (30.9, -43.6),
        (0.0, 0.0),
        (None, -44.0),
    ]
    result_df = demand_centers(
        make_requests_df(spark, [{"latitude": y, "longitude": x} for y, x in points])
    )
    assert collect_sorted_rows(result_df) == [
        (1, 30.9, -43.6, 1, 0),
        (2, 31.2, -44.0, 3, 0),
        (3, 31.2000001, -44.0, 1, 0),
    ]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_zip_clustering_converges(spark, data_root, scale):
    city = str(data_root / scale)
    requests = read_pandas(city)
    eligible = requests[
        requests.incident_zip.isin(read_pandas(city, "zip_areas").zip)
        & (requests.complaint_type != "")
    ]
    counts = pd.crosstab(eligible.incident_zip, eligible.complaint_type)
    counts = counts[counts.sum(axis=1) >= 20]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    result = (
        zip_segments.run_zip_complaint_segments(spark, city)
        .toPandas()
        .set_index("zip")
        .sort_index()
    )

    assert result.requests.to_dict() == counts.sum(axis=1).to_dict()
    assert result.segment.drop_duplicates().tolist() == [1, 2, 3, 4, 5]
    centroids = profiles.groupby(result.segment).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert np.allclose(
        result.distance,
        distances[np.arange(len(result)), result.segment - 1],
        atol=1e-7,
    )
    assert (result.distance <= distances.min(axis=1) + 0.001).all()
    assert (
        np.square(result.distance).sum()
        <= 0.8 * np.square(profiles - profiles.mean()).to_numpy().sum()
    )


def test_small_zips_get_segments_when_many_larger_zips_share_a_profile(spark):
    zips_df = spark.range(1200).selectExpr(
        "lpad(id, 5, '0') AS zip", "if(id < 1000, 8, id % 8) AS kind"
    )
    explode_expr = "explode(sequence(1, 20 + kind))"
    requests_df = zips_df.selectExpr(
        "zip AS incident_zip", "string(kind) AS complaint_type", explode_expr
    )
    result_df = zip_segments.cluster_zips_by_complaint_mix(requests_df, zips_df)
    assert collect_sorted_rows(result_df.select("segment").distinct()) == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]


def test_equal_profiles_share_a_segment(spark):
    mixes = {
        "00001": ["b"] * 20,
        "00002": ["a", "b"] * 10,
        "00003": ["b"] * 30,
        "00004": ["a"] * 19 + ["", None],
    }
    rows = [
        {"incident_zip": zip_code, "complaint_type": name}
        for zip_code, mix in mixes.items()
        for name in mix
    ]
    areas_df = spark.createDataFrame([(zip_code,) for zip_code in mixes], "zip string")
    result_df = zip_segments.cluster_zips_by_complaint_mix(
        make_requests_df(spark, rows), areas_df
    )
    assert collect_sorted_rows(result_df) == [
        ("00001", 20, 1, 0),
        ("00002", 20, 2, 0),
        ("00003", 30, 1, 0),
    ]
