"""Queries that run each streaming job until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from plugcast.cluster import new_scratch_path
from plugcast.queries.common import RUN_DATE
from plugcast.sources.dataset import Dataset
from plugcast.streaming.demand import HourlyDemandJob, WeeklyDemandJob
from plugcast.streaming.inventory import InventoryUpsertJob
from plugcast.streaming.monitoring import ForecastMonitorJob, ReportingSessionsJob


def stream_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate hourly demand per series from the usage stream."""
    data = Dataset(spark, data_dir)
    job = HourlyDemandJob(data.chargers, new_scratch_path(spark, "hourly-demand"))
    return job.catch_up(data.usage_stream())


def stream_inventory_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of inventory entries and return the current inventory."""
    job = InventoryUpsertJob(spark, new_scratch_path(spark, "current-inventory"))
    return job.catch_up(Dataset(spark, data_dir).inventory_stream())


def stream_reporting_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each charger's usage reports into sessions and flag whether the latest is still open."""
    job = ReportingSessionsJob(
        spark, new_scratch_path(spark, "reporting-spells"), RUN_DATE
    )
    return job.catch_up(Dataset(spark, data_dir).usage_stream())


def stream_weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the usage stream and aggregate demand per station over a sliding seven-day window."""
    job = WeeklyDemandJob(spark, new_scratch_path(spark, "weekly-demand"))
    return job.catch_up(Dataset(spark, data_dir).usage_stream())


def stream_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare incoming usage with the latest published forecast and flag days with large errors."""
    data = Dataset(spark, data_dir)
    job = ForecastMonitorJob(
        data.chargers, data.published, new_scratch_path(spark, "forecast-monitor")
    )
    return job.catch_up(data.usage_stream())
