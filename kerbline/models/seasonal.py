"""Seasonal-trend decomposition and forecasting of daily request volume.

Spark aggregates daily counts and distributes the series across tasks; each series has at most one row per
day. Each is fitted with a Poisson regression whose log rate is the sum of a piecewise linear trend, weekday
effects and yearly Fourier terms. Days with ingestion data loss are excluded, and outliers such as storms
are downweighted. A new intercept is fitted after a citywide gap of several weeks.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.analytics.trends import daily_counts
from kerbline.functions.rules import has_known_borough, has_text
from kerbline.sources.scratch import checkpoint_with_metrics
from kerbline.sources.tables import read_requests, read_table

logger = logging.getLogger(__name__)

_EPOCH = date(1970, 1, 1)
_DAYS_PER_YEAR = 365.25
_YEARLY_FOURIER_ORDER = 6
# Prior standard deviation of a log-rate intercept, wide enough to be uninformative.
_LEVEL_PRIOR_STD = 20

# This many days without any request citywide are treated as missing data rather than zero demand.
_GAP_DAYS = 28
# Groups of fewer dates than this, over a year from all other data, are assumed to have mistyped years.
_FEWEST_DAYS, _ISOLATION_DAYS = 7, 365

# Residual thresholds in robust standard deviations: full weight up to the first, zero weight beyond the second.
_USUAL, _EXTREME = 2.5, 4.0

# Lower bound on the noise standard deviation as a fraction of the rate, however large the counts.
_MIN_NOISE_STD = 0.04

# Forecasts are adjusted to the recent level: the lookback window, and that level's expected deviation from the fit.
_RECENT_DAYS = 21
_LEVEL_DRIFT = 0.03


class _DesignMatrix(NamedTuple):
    """Regression features, one row per day, and the prior standard deviation of each coefficient."""

    columns: np.ndarray
    spread: np.ndarray


class FitSettings(NamedTuple):
    """Settings for the seasonal regression.

    The trend has one changepoint per ``days_per_bend`` observed days. With fewer than ``days_for_yearly_season``
    observed days, yearly seasonality is 0 because it can't be separated from the trend. A fit that needs more
    than ``max_steps`` iterations is reported as not ``converged``.
    """

    days_per_bend: int = 365
    days_for_yearly_season: int = 548
    max_steps: int = 200


class _SeriesCalendar(NamedTuple):
    """The epoch days to model, with masks for gaps and for all days with data loss, including gaps."""

    days: np.ndarray
    in_gap: np.ndarray
    is_lost: np.ndarray


class _FitResult(NamedTuple):
    """Each term's contribution to the log rate, each day's weight, and the convergence status."""

    effects: dict[str, np.ndarray]
    weights: np.ndarray
    converged: bool


def decompose_daily_volume(
    requests: DataFrame, settings: FitSettings = FitSettings()
) -> DataFrame:
    """Decompose daily counts per known borough and named complaint type into ``trend + yearly + weekly + remainder``.

    ``day_kind`` is 'lost' for a day with citywide ingestion data loss, 'outlier' for a day whose residual is large
    enough to get zero weight, 'stray' for one of a few isolated dates over a year from all others, and 'normal'
    otherwise. The first three affect only the remainder. Gaps longer than a year produce no rows.
    """
    group_cols = ["borough", "complaint_type"]
    daily = daily_counts(
        requests.where(has_known_borough() & has_text("complaint_type")), *group_cols
    )
    calendar = _build_calendar(daily, settings)
    days, _, is_lost = calendar

    def decompose_series(key: tuple, series: pd.DataFrame) -> pd.DataFrame:
        counts = _reindex_daily_counts(days, series)
        fit = _fit_poisson_regression(
            counts,
            _build_seasonal_terms(days, calendar, settings),
            (~is_lost).astype(float),
            settings,
        )
        trend, yearly, weekly = (
            np.exp(fit.effects[name]) for name in ("trend", "yearly", "weekly")
        )
        # Normalize each seasonal factor to a mean of 1 over a full cycle, and rescale the trend to compensate.
        year_mean = yearly[-round(_DAYS_PER_YEAR) :].mean()
        week_mean = weekly[-7:].mean()
        trend = trend * year_mean * week_mean
        yearly = yearly / year_mean
        weekly = weekly / week_mean
        components = pd.DataFrame(
            {
                "day": days,
                "complaint_count": counts,
                "trend": trend,
                "yearly": trend * (yearly - 1),
                "weekly": trend * yearly * (weekly - 1),
                "remainder": counts - trend * yearly * weekly,
                "day_kind": np.select(
                    [is_lost, fit.weights == 0], ["lost", "outlier"], "normal"
                ),
            }
        )
        isolated_rows = series[~series["day"].isin(days)]
        if len(isolated_rows):
            remainder_only = {
                "trend": 0.0,
                "yearly": 0.0,
                "weekly": 0.0,
                "remainder": isolated_rows["complaint_count"],
            }
            components = pd.concat(
                [components, isolated_rows.assign(**remainder_only, day_kind="stray")]
            )
        return components.assign(**dict(zip(group_cols, key)), converged=fit.converged)

    schema = """borough string, complaint_type string, day int, complaint_count bigint,
        trend double, yearly double, weekly double, remainder double, day_kind string, converged boolean"""
    return _apply_per_series(daily, group_cols, decompose_series, schema)


def forecast_daily_volume(
    requests: DataFrame,
    boroughs: DataFrame,
    start_date: date = date(2024, 1, 1),
    horizon: int = 28,
    settings: FitSettings = FitSettings(),
) -> DataFrame:
    """Return each borough's ``forecast`` and ``actual`` counts for ``horizon`` days from ``start_date``.

    The model is trained only on earlier days. The most recent of those are always included, even after a long gap.
    Logs a warning if a fit does not converge.
    """
    borough_names = boroughs.select("borough")
    daily = daily_counts(requests, "borough").join(borough_names, "borough")
    history = daily.where(F.col("day") < start_date)
    train_calendar = _build_calendar(history, settings, keep_newest=True)
    future_days = (start_date - _EPOCH).days + np.arange(horizon)

    def forecast_series(key: tuple, series: pd.DataFrame) -> pd.DataFrame:
        rates, converged = _forecast_counts(
            _reindex_daily_counts(train_calendar.days, series),
            train_calendar,
            future_days,
            settings,
        )
        return pd.DataFrame(
            {
                "borough": key[0],
                "day": future_days,
                "forecast": rates.round(6),
                "converged": converged,
            }
        )

    schema = "borough string, day int, forecast double, converged boolean"
    forecasts = _apply_per_series(history, ["borough"], forecast_series, schema)
    forecasts, unconverged_boroughs = checkpoint_with_metrics(
        forecasts, F.expr("collect_set(if(converged, NULL, borough))")
    )
    if unconverged_boroughs:
        logger.warning(
            "The fits of %s had not converged after %d steps",
            sorted(unconverged_boroughs),
            settings.max_steps,
        )
    forecast_dates = F.sequence(
        F.lit(start_date), F.lit(start_date + timedelta(days=horizon - 1))
    )
    return (
        borough_names.withColumn("day", F.explode(forecast_dates))
        .join(
            daily.withColumnRenamed("complaint_count", "actual"),
            ["borough", "day"],
            "left",
        )
        .join(forecasts.drop("converged"), ["borough", "day"], "left")
        .fillna(0)
    )


def _apply_per_series(
    daily: DataFrame, group_cols: Sequence[str], func: Callable, schema: str
) -> DataFrame:
    """Apply ``func`` to each series, with dates as epoch days.

    Repartitions explicitly because fitting is far more expensive than the small data size suggests.
    """
    num_partitions = daily.sparkSession.sparkContext.defaultParallelism
    partitioned = daily.withColumn("day", F.unix_date("day")).repartition(
        num_partitions, *group_cols
    )
    return (
        partitioned.groupBy(*group_cols)
        .applyInPandas(func, schema)
        .withColumn("day", F.date_from_unix_date("day"))
    )


def _build_calendar(
    daily: DataFrame, settings: FitSettings, keep_newest: bool = False
) -> _SeriesCalendar:
    """Build a calendar of all periods with requests, skipping isolated dates so that a mistyped year can't extend it.

    A day is flagged as lost if its citywide count is below half the expected count for its season and weekday,
    and the shortfall is statistically significant.
    """
    totals = daily.groupBy(F.unix_date("day").alias("day")).agg(
        F.sum("complaint_count").alias("complaint_count")
    )
    totals_pdf = totals.toArrow().to_pandas().sort_values("day")
    if totals_pdf.empty:
        return _SeriesCalendar(np.arange(0), *np.zeros((2, 0), dtype=bool))
    active_days = totals_pdf["day"].to_numpy()
    periods = np.split(
        active_days, np.flatnonzero(np.diff(active_days) > _ISOLATION_DAYS) + 1
    )
    min_days = min(_FEWEST_DAYS, max(map(len, periods)))
    valid_periods = [
        days
        for days in periods
        if len(days) >= min_days or (keep_newest and days is periods[-1])
    ]
    days = np.concatenate(
        [np.arange(period[0], period[-1] + 1) for period in valid_periods]
    )
    in_gap = (
        active_days[np.searchsorted(active_days, days)]
        - active_days[np.searchsorted(active_days, days, "right") - 1]
        > _GAP_DAYS
    )

    counts = _reindex_daily_counts(days, totals_pdf)
    terms = _build_seasonal_terms(days, _SeriesCalendar(days, in_gap, in_gap), settings)
    expected = np.exp(
        sum(
            _fit_poisson_regression(
                counts, terms, (~in_gap).astype(float), settings
            ).effects.values()
        )
    )
    return _SeriesCalendar(
        days,
        in_gap,
        in_gap | (expected - counts > np.maximum(expected / 2, 3 * np.sqrt(expected))),
    )


def _reindex_daily_counts(days: np.ndarray, series: pd.DataFrame) -> np.ndarray:
    return (
        series.set_index("day")["complaint_count"]
        .reindex(days, fill_value=0)
        .to_numpy()
    )


def _forecast_counts(
    counts: np.ndarray,
    calendar: _SeriesCalendar,
    future_days: np.ndarray,
    settings: FitSettings,
) -> tuple[np.ndarray, bool]:
    """Return expected counts for ``future_days`` and whether the fit converged. Sample weights have a two-year half-life."""
    sample_weights = ~calendar.is_lost * 0.5 ** (
        (calendar.days[-1] - calendar.days) / (2 * _DAYS_PER_YEAR)
    )
    terms = _build_seasonal_terms(
        np.concatenate([calendar.days, future_days]), calendar, settings, swing=0.1
    )
    fit = _fit_poisson_regression(
        np.pad(counts, (0, len(future_days))),
        terms,
        np.pad(sample_weights, (0, len(future_days))),
        settings,
    )
    fitted, forecast = np.split(np.exp(sum(fit.effects.values())), [len(calendar.days)])
    # Shrink the recent level adjustment when the counts are too small to distinguish it from noise.
    actual = counts[~calendar.is_lost][-_RECENT_DAYS:]
    expected = fitted[~calendar.is_lost][-_RECENT_DAYS:]
    adjustment_weight = 1 / (1 + np.pi / 2 / (_LEVEL_DRIFT**2 * expected.sum()))
    return (
        forecast * (1 + adjustment_weight * (np.median(actual / expected) - 1)),
        fit.converged,
    )


def _build_seasonal_terms(
    days: np.ndarray,
    calendar: _SeriesCalendar,
    settings: FitSettings,
    swing: float = 0.5,
) -> dict[str, _DesignMatrix]:
    """Build the trend and seasonal design matrices. ``swing`` is the prior scale of seasonal effects on the log rate.

    The trend has one intercept per contiguous run of observed days, and its time index does not advance during gaps.
    """
    observed_days = calendar.days[~calendar.in_gap]
    run_starts = observed_days[1:][np.diff(observed_days) > 1]
    intercepts = np.searchsorted(run_starts, days, "right")[:, None] == np.arange(
        len(run_starts) + 1
    )
    years = (
        np.searchsorted(observed_days, days, "right")
        - len(observed_days)
        + np.maximum(days - observed_days[-1], 0)
    ) / _DAYS_PER_YEAR
    changepoints = np.linspace(
        years[0], 0, round(len(observed_days) / settings.days_per_bend) + 1
    )[1:-1]
    trend = np.column_stack(
        [intercepts, years, np.minimum(years[:, None] - changepoints, 0)]
    )
    harmonics = np.arange(
        1,
        (
            _YEARLY_FOURIER_ORDER + 1
            if len(observed_days) >= settings.days_for_yearly_season
            else 1
        ),
    )
    angles = 2 * np.pi * days[:, None] / _DAYS_PER_YEAR * harmonics
    return {
        "trend": _DesignMatrix(
            trend,
            np.array(
                [
                    *[_LEVEL_PRIOR_STD] * intercepts.shape[1],
                    swing,
                    *[0.05] * len(changepoints),
                ]
            ),
        ),
        "yearly": _DesignMatrix(
            np.hstack([np.sin(angles), np.cos(angles)]),
            np.tile(swing / harmonics**2, 2),
        ),
        "weekly": _DesignMatrix(days[:, None] % 7 == np.arange(7), np.full(7, swing)),
    }


def _fit_poisson_regression(
    counts: np.ndarray,
    terms: Mapping[str, _DesignMatrix],
    sample_weights: np.ndarray,
    settings: FitSettings,
) -> _FitResult:
    """Fit a robust Poisson regression by iteratively reweighted least squares."""
    design = np.hstack([term.columns for term in terms.values()])
    precision = np.concatenate([term.spread for term in terms.values()]) ** -2.0
    is_observed = sample_weights > 0
    coefficients = np.zeros(design.shape[1])
    for intercept_index in np.flatnonzero(terms["trend"].spread == _LEVEL_PRIOR_STD):
        if len(run_counts := counts[is_observed & (design[:, intercept_index] > 0)]):
            # Cap the counts so that outliers such as storms don't skew the initial intercept.
            coefficients[intercept_index] = np.log(
                (
                    np.minimum(run_counts, 2 * np.quantile(run_counts, 0.9) + 2).sum()
                    + 0.5
                )
                / len(run_counts)
            )
    converged = False
    for _ in range(settings.max_steps):
        rates = np.exp(design @ coefficients)
        abs_residuals = 2 * np.abs(np.sqrt(counts + 3 / 8) - np.sqrt(rates + 3 / 8))
        scale = np.maximum(
            max(1.4826 * np.median(abs_residuals[is_observed]), 1),
            _MIN_NOISE_STD * np.sqrt(rates),
        )
        weights = sample_weights * np.clip(
            (_EXTREME - abs_residuals / scale) / (_EXTREME - _USUAL), 0, 1
        )
        hessian = design.T @ (design * (weights * rates)[:, None]) + np.diag(precision)
        step = np.linalg.solve(
            hessian, design.T @ (weights * (counts - rates)) - precision * coefficients
        )
        max_change = np.abs(design @ step).max()
        coefficients += step / max(max_change, 1)
        if converged := bool(max_change < 1e-3):
            break
    term_coefficients = np.split(
        coefficients, np.cumsum([len(term.spread) for term in terms.values()])
    )
    return _FitResult(
        {
            name: term.columns @ coefs
            for (name, term), coefs in zip(terms.items(), term_coefficients)
        },
        weights,
        converged,
    )


def run_robust_seasonal_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose daily volume into trend and seasonality for each borough and complaint type."""
    return decompose_daily_volume(read_requests(spark, data_dir))


def run_forecast_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a four-week volume forecast for staffing, alongside the actual counts."""
    return forecast_daily_volume(
        read_requests(spark, data_dir), read_table(spark, data_dir, "boroughs")
    )
