"""Baseline forecasts used as benchmarks and fallbacks for the per-series model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugcast.cluster import materialize, new_scratch_path
from plugcast.model.pooled import PooledModel, pooled_features
from plugcast.operators import baselines
from plugcast.operators.features import build_hourly_features
from plugcast.operators.inventory import get_master_capacity, get_master_members
from plugcast.plans.forecast import Run, RunOptions, publish_fallback
from plugcast.queries.common import (
    CUTOFF,
    MONTH_START,
    RESULT_TABLE,
    RUN_DATE,
    YEAR_END,
    load_master_daily,
)
from plugcast.schemas import DEFAULT_SCHEMA
from plugcast.sources.dataset import Dataset
from plugcast.sources.results import ResultTables

HOLDOUT_START = date(2025, 11, 1)


def lag_baseline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the accuracy of the previous-day and previous-week baselines for each series."""
    return baselines.lag_accuracy(
        build_hourly_features(load_master_daily(Dataset(spark, data_dir)))
    )


def lag_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each series' hourly demand on its one-day and one-week lags."""
    return baselines.lag_regression(
        build_hourly_features(load_master_daily(Dataset(spark, data_dir)))
    )


def naive_backtest_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the weekly seasonal naive forecast 1 to 60 days ahead from every hourly origin."""
    return baselines.naive_backtest(load_master_daily(Dataset(spark, data_dir)))


def baseline_forecast_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fallback forecast through year end to a new result table and return its rows."""
    dataset = Dataset(spark, data_dir)
    results = ResultTables(spark, new_scratch_path(spark, "results"))
    run = Run(
        spark, new_scratch_path(spark, "run"), RunOptions(RUN_DATE, RUN_DATE.month)
    )
    publish_fallback(
        dataset.usage, get_master_members(dataset.chargers), run, results, RESULT_TABLE
    )
    return results.table(DEFAULT_SCHEMA, RESULT_TABLE).read()


def cold_start_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast December demand for series without history, using other series of the same charger type."""
    dataset = Dataset(spark, data_dir)
    capacity = get_master_capacity(dataset.chargers)
    return baselines.cold_start_forecast(
        load_master_daily(dataset, CUTOFF), capacity, MONTH_START, YEAR_END
    )


def pooled_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-ahead predictions from November onward, using one model trained on all earlier hours."""
    dataset = Dataset(spark, data_dir)
    features = pooled_features(
        load_master_daily(dataset),
        get_master_capacity(dataset.chargers),
        dataset.calendar,
    )
    features = materialize(features, "pooled-features")
    model = PooledModel.train(features, before=HOLDOUT_START)
    return model.predict(features.filter(F.col("std_date") >= HOLDOUT_START))
