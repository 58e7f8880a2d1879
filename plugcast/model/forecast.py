"""Forecasts from daily demand with fixed settings, prediction intervals and recursive forecasting."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plugcast.functions.hours import DAY_HOURS
from plugcast.model.fitting import fit_models, build_model_days, with_settings
from plugcast.model.scoring import (
    build_horizon_days,
    hours_ahead,
    minutes_per_effect,
    score,
    join_models,
)
from plugcast.model.spec import ModelSpec, Settings
from plugcast.model.supplied import with_external_regressors
from plugcast.operators.series import LAG_DAYS, downsample_future_hours
from plugcast.schemas import SERIES_KEY

_YEAR_HOURS = 365 * DAY_HOURS


@dataclass(frozen=True)
class Forecaster:
    """Fits and scores one model with fixed settings for each row of ``series``.

    ``daily`` holds their demand. ``series`` needs ``cap_minutes`` for a logistic trend and for
    ``recursive_horizon``. Models are trained on data from ``start`` onwards, and unreported days count as
    zero demand unless ``fill`` is false. ``supplied`` holds any external regressors and conditions that
    ``spec`` requires, including their future values; see ``with_external_regressors``.
    """

    series: DataFrame
    daily: DataFrame
    calendar: DataFrame
    spec: ModelSpec = ModelSpec()
    settings: Settings = Settings()
    start: date | None = None
    fill: bool = True
    supplied: DataFrame | None = None

    def models(self) -> DataFrame:
        """Return the fitted models, one row per series with history."""
        return self._fit(self._days())

    def history_and_horizon(
        self, end_date: date | None = None, step_hours: int = 1
    ) -> DataFrame:
        """Score each series' hourly history, then forecast every ``step_hours`` through ``end_date``."""
        days = self._days(end_date)
        return _at_step_size(
            score(join_models(days, self._fit(days)), self.spec), step_hours
        )

    def horizon(self, end_date: date, step_hours: int = 1) -> DataFrame:
        """Forecast the hours after each series' last day. Lags that fall within the horizon are treated as 0."""
        days = build_horizon_days(self.models(), self.calendar, F.lit(end_date))
        return _at_step_size(
            score(with_external_regressors(days, self.supplied, self.spec), self.spec),
            step_hours,
        )

    def recursive_horizon(self, end_date: date) -> DataFrame:
        """Like ``horizon``, but predictions are clipped to capacity and fed back as lags for later hours."""
        return forecast_recursively(self.horizon(end_date), self.spec)

    def _days(self, end_date: date | None = None) -> DataFrame:
        days = build_model_days(
            self.daily, self.calendar, end_date, self.start, self.fill
        )
        return with_external_regressors(days, self.supplied, self.spec)

    def _fit(self, days: DataFrame) -> DataFrame:
        return fit_models(days, with_settings(self.series, self.settings), self.spec)


def _at_step_size(scored: DataFrame, step_hours: int) -> DataFrame:
    return downsample_future_hours(scored, hours_ahead(), step_hours)


def credibility_weight(history_hours: Column) -> Column:
    """Return a forecast's credibility weight from its history length, given that the longest seasonality is yearly.

    The weight rises smoothly with the history: 1% at five weeks, 50% at one year and 80% at two years.
    """
    return 1 - 1 / (1 + (history_hours / _YEAR_HOURS) ** 2)


def with_intervals(
    scored: DataFrame, width: float = 0.8, pooling_days: float = 7.0
) -> DataFrame:
    """Add ``yhat_lower`` and ``yhat_upper`` from percentiles of each series' in-sample residuals.

    Nights are far more predictable than rush hours, but per-hour estimates from a few days are noisy. Each
    bound therefore averages the percentile for that hour of day, weighted by its number of days, and the
    percentile over all hours, weighted by ``pooling_days``. The interval does not widen with the horizon.
    """
    if not 0 < width < 1:
        raise ValueError(f"width must lie between 0 and 1, got {width}")
    percentiles = F.percentile(
        F.col("y") - F.col("yhat"), [(1 - width) / 2, (1 + width) / 2]
    )
    hour_window = Window.partitionBy(*SERIES_KEY, "hour")
    series_window = Window.partitionBy(*SERIES_KEY)
    pooling_weight = pooling_days / (pooling_days + F.count("y").over(hour_window))
    bounds = {
        name: F.expr(f"yhat + ((1 - pooling) * own[{i}] + pooling * pooled[{i}])")
        for i, name in enumerate(["yhat_lower", "yhat_upper"])
    }
    return (
        scored.withColumns(
            {"own": percentiles.over(hour_window), "pooling": pooling_weight}
        )
        .withColumn("pooled", percentiles.over(series_window))
        .withColumns(bounds)
        .drop("own", "pooled", "pooling")
    )


def forecast_recursively(
    horizon: DataFrame, spec: ModelSpec, carry: Sequence[str] = ()
) -> DataFrame:
    """Recompute a scored horizon day by day, feeding each day's clipped predictions back as lags.

    Each day depends on the previous result, which a window function cannot express. The 24 hours of
    a day are independent and are vectorised. The columns in ``carry`` are passed through.
    """
    weights = {
        name: F.get("regressor_weights", i) for i, name in enumerate(spec.regressors)
    }
    gains = {
        f"{name}_gain": weights.get(name, 0.0) * minutes_per_effect()
        for name in LAG_DAYS
    }
    result = horizon.select(*SERIES_KEY, "ds", *LAG_DAYS, "yhat", *carry)
    inputs = horizon.withColumns(gains).select(
        *result.columns, F.col("cap_minutes").alias("limit"), *gains
    )
    return inputs.groupBy(*SERIES_KEY).applyInArrow(
        _forecast_series_recursively, result.schema
    )


def _forecast_series_recursively(hours: pa.Table) -> pa.Table:
    hours = hours.sort_by("ds")

    def reshape_by_day(name: str) -> np.ndarray:
        return hours[name].to_numpy().reshape(-1, DAY_HOURS).copy()

    yhat = reshape_by_day("yhat")
    cap = hours["limit"][0].as_py()
    lags = {
        name: (offset, reshape_by_day(name), reshape_by_day(f"{name}_gain"))
        for name, offset in LAG_DAYS.items()
    }
    for day, predicted in enumerate(yhat):
        for offset, lag, gain in lags.values():
            if day >= offset:
                lag[day] = yhat[day - offset]
                predicted += gain[day] * lag[day]
        np.clip(predicted, 0, cap, out=predicted)
    values = {name: lag for name, (_, lag, _) in lags.items()} | {"yhat": yhat}
    output = hours.drop_columns(["limit", *(f"{name}_gain" for name in lags)])
    columns = dict(zip(output.column_names, output.columns))
    updated_columns = {
        name: pa.array(matrix.ravel(), from_pandas=True)
        for name, matrix in values.items()
    }
    return pa.table(columns | updated_columns)
