"""Queries that serve and audit published forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugcast.cluster import new_scratch_path
from plugcast.operators import published
from plugcast.operators.inventory import get_master_capacity, get_master_members
from plugcast.plans.serving import ServingTable
from plugcast.queries.common import MONTH_START
from plugcast.sources.dataset import Dataset


def _load_actual_demand(data: Dataset) -> DataFrame:
    return published.get_actual_demand(
        data.published, data.usage, get_master_members(data.chargers)
    )


def published_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving table after loading pre-December runs and upserting the remaining runs."""
    forecasts = Dataset(spark, data_dir).published
    serving_table = ServingTable(spark, new_scratch_path(spark, "serving"))
    is_before_december = F.col("reg_dt") < MONTH_START.isoformat()
    serving_table.upsert(forecasts.filter(is_before_december), "before-december")
    serving_table.upsert(forecasts.filter(~is_before_december), "december")
    return serving_table.read()


def published_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each published forecast run against actual demand."""
    data = Dataset(spark, data_dir)
    return published.compute_run_accuracy(data.published, _load_actual_demand(data))


def published_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for published forecasts by lead time."""
    data = Dataset(spark, data_dir)
    return published.compute_error_by_lead(data.published, _load_actual_demand(data))


def published_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure forecast revisions between consecutive runs of each series."""
    return published.compute_revisions(Dataset(spark, data_dir).published)


def published_over_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each published forecast run exceeds its series' charging capacity."""
    data = Dataset(spark, data_dir)
    return published.compute_capacity_exceedance(
        data.published, get_master_capacity(data.chargers)
    )


def published_demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the latest forecasts to daily totals at station, operator and network level."""
    return published.rollup_forecast_demand(Dataset(spark, data_dir).published)
