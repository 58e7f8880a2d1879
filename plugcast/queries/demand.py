"""Historical demand reports."""

from pyspark.sql import DataFrame, SparkSession

from plugcast.model.clusters import cluster_profiles, day_profiles
from plugcast.operators import demand, holidays
from plugcast.operators.inventory import get_master_capacity
from plugcast.queries.common import load_master_daily, load_master_usage
from plugcast.sources.dataset import Dataset


def monthly_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly charging minutes, utilisation and the year-over-year ratio for each series."""
    data = Dataset(spark, data_dir)
    return demand.monthly_utilisation(
        load_master_daily(data), get_master_capacity(data.chargers)
    )


def weekly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean, median, 90th percentile and maximum demand per series, weekday and hour."""
    return demand.weekly_profile(load_master_daily(Dataset(spark, data_dir)))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hours by demand for each series and year."""
    data = Dataset(spark, data_dir)
    return demand.get_peak_hours(
        load_master_daily(data), get_master_capacity(data.chargers)
    )


def saturation_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of three or more consecutive hours at or above 90% of capacity."""
    data = Dataset(spark, data_dir)
    return demand.find_saturation_episodes(
        load_master_daily(data), get_master_capacity(data.chargers)
    )


def network_demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily total and peak demand by operator and charger type, with subtotals and network totals."""
    return demand.rollup_network_demand(load_master_daily(Dataset(spark, data_dir)))


def holiday_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare demand on each holiday with a baseline from the same weekday in nearby weeks."""
    data = Dataset(spark, data_dir)
    return holidays.compute_holiday_lift(load_master_usage(data), data.calendar)


def lag_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each series at lags of 1 to 168 hours."""
    return demand.compute_autocorrelation(load_master_daily(Dataset(spark, data_dir)))


def approx_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of hourly demand per operator, charger type and hour of day."""
    return demand.estimate_demand_quantiles(load_master_daily(Dataset(spark, data_dir)))


def approx_active_chargers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of active chargers and stations per operator and month, with totals."""
    return demand.active_chargers(Dataset(spark, data_dir).usage)


def load_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the series into four clusters by daily load profile."""
    return cluster_profiles(day_profiles(load_master_usage(Dataset(spark, data_dir))))
