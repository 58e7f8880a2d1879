"""Forecasts and diagnostics from models with fixed hyperparameters for each series in the charger master."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugcast.cluster import new_scratch_path
from plugcast.model import reports
from plugcast.model.forecast import Forecaster, with_intervals
from plugcast.model.hierarchy import reconciled_forecast
from plugcast.model.spec import ModelSpec, Seasonality, Settings
from plugcast.operators.inventory import get_master_capacity
from plugcast.plans.models import ModelTable
from plugcast.queries.common import (
    CUTOFF,
    MONTH_START,
    YEAR_END,
    load_master_daily,
    materialize_master_daily,
)
from plugcast.schemas import SERIES_KEY
from plugcast.sources.dataset import Dataset

HALF_WEEK_SEASONALITY = Seasonality("custom", period_days=3.5, order=3)
WEEKEND_SEASONALITY = Seasonality(
    "weekend", period_days=1, order=3, mode="multiplicative", condition="is_weekend"
)


def _build_forecaster(
    data: Dataset, cutoff: date | None = None, **options
) -> Forecaster:
    return Forecaster(
        get_master_capacity(data.chargers),
        load_master_daily(data, cutoff),
        data.calendar,
        **options,
    )


def model_fit_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save one additive model per series, and report goodness of fit."""
    data = Dataset(spark, data_dir)
    daily = materialize_master_daily(data)
    models = Forecaster(
        get_master_capacity(data.chargers), daily, data.calendar
    ).models()
    model_table = ModelTable.save(models, new_scratch_path(spark, "models"))
    return reports.fit_report(model_table.score(daily, data.calendar))


def stored_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score December's hours using actual lag values and saved models trained through November."""
    data = Dataset(spark, data_dir)
    daily = materialize_master_daily(data)
    training_data = daily.filter(F.col("std_date") <= CUTOFF)
    models = Forecaster(
        get_master_capacity(data.chargers), training_data, data.calendar
    ).models()
    model_table = ModelTable.save(models, new_scratch_path(spark, "models"))
    model_table.report_unmodelled(
        daily, MONTH_START, new_scratch_path(spark, "unmodelled-series")
    )
    scored = model_table.score(daily, data.calendar, start=MONTH_START)
    return scored.select(*SERIES_KEY, "ds", "y", "prev_day", "prev_week", "yhat")


def forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each hourly forecast into trend, seasonal, holiday and lag components."""
    forecast = _build_forecaster(Dataset(spark, data_dir), CUTOFF).horizon(YEAR_END)
    seasonal_exprs = (
        f"season_{name} AS {name}" for name in ["daily", "weekly", "yearly"]
    )
    return forecast.selectExpr(
        *SERIES_KEY, "ds", "trend", *seasonal_exprs, "holidays", "regressors", "yhat"
    )


def forecast_multiplicative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with seasonal, holiday and lag effects that scale with the trend."""
    settings = Settings(seasonality_mode="multiplicative")
    forecaster = _build_forecaster(Dataset(spark, data_dir), CUTOFF, settings=settings)
    return forecaster.history_and_horizon(YEAR_END).select(
        *SERIES_KEY, "ds", "y", "trend", "effect", "yhat"
    )


def forecast_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with a logistic trend bounded by zero and the series' capacity."""
    forecaster = _build_forecaster(
        Dataset(spark, data_dir), CUTOFF, spec=ModelSpec(growth="logistic")
    )
    scored = forecaster.history_and_horizon(YEAR_END)
    return scored.select(*SERIES_KEY, "ds", "y", "cap_minutes", "trend", "yhat")


def forecast_custom_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with a half-week seasonality in place of the three default extra seasonalities."""
    spec = ModelSpec(extra_seasonalities=(HALF_WEEK_SEASONALITY,))
    scored = _build_forecaster(
        Dataset(spark, data_dir), CUTOFF, spec=spec
    ).history_and_horizon(YEAR_END)
    return scored.selectExpr(*SERIES_KEY, "ds", "y", "season_custom AS custom", "yhat")


def forecast_conditional_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with an additive model plus a multiplicative daily seasonality on weekends."""
    spec = ModelSpec(extra_seasonalities=(WEEKEND_SEASONALITY,))
    scored = _build_forecaster(
        Dataset(spark, data_dir), CUTOFF, spec=spec
    ).history_and_horizon(YEAR_END)
    component_exprs = ["trend", "season_weekend AS conditional", "effect AS additive"]
    return scored.selectExpr(*SERIES_KEY, "ds", "y", *component_exprs, "yhat")


def forecast_chosen_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with a weekend regressor instead of lag features, which are unavailable beyond one week."""
    spec = ModelSpec(extra_seasonalities=(), regressors=("is_weekend",))
    forecast = _build_forecaster(Dataset(spark, data_dir), CUTOFF, spec=spec).horizon(
        YEAR_END
    )
    return forecast.select(*SERIES_KEY, "ds", "is_weekend", "regressors", "yhat")


def forecast_observed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with models trained on observed days only, so outages are not treated as zero demand."""
    scored = _build_forecaster(
        Dataset(spark, data_dir), CUTOFF, fill=False
    ).history_and_horizon(YEAR_END)
    return scored.select(*SERIES_KEY, "ds", "y", "trend", "yhat")


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly fitted and forecast values with 80% prediction intervals."""
    scored = _build_forecaster(Dataset(spark, data_dir), CUTOFF).history_and_horizon(
        YEAR_END
    )
    return with_intervals(scored).select(
        *SERIES_KEY, "ds", "y", "yhat", "yhat_lower", "yhat_upper"
    )


def forecast_recursive_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast recursively to year end, using earlier predictions as lag features."""
    return _build_forecaster(Dataset(spark, data_dir), CUTOFF).recursive_horizon(
        YEAR_END
    )


def forecast_hierarchy_reconciled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast December independently at series, operator and network level, then reconcile the levels."""
    data = Dataset(spark, data_dir)
    daily = load_master_daily(data, CUTOFF)
    capacity = get_master_capacity(data.chargers)
    return reconciled_forecast(daily, capacity, data.calendar, CUTOFF, YEAR_END)


def holiday_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effect of each holiday and its surrounding days on each series, in minutes per hour."""
    data = Dataset(spark, data_dir)
    return reports.holiday_effects(_build_forecaster(data).models(), data.calendar)


def trend_changepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate trend changepoints and their slope changes for each series."""
    return reports.changepoints(_build_forecaster(Dataset(spark, data_dir)).models())


def residual_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with unusually large model residuals for each series."""
    return reports.daily_anomalies(
        _build_forecaster(Dataset(spark, data_dir)).history_and_horizon()
    )
