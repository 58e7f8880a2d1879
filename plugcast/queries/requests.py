"""Queries that validate, run and track queued forecast requests."""

from pyspark.sql import DataFrame, SparkSession

from plugcast.cluster import new_scratch_path
from plugcast.operators import requests
from plugcast.operators.inventory import get_inventory_members
from plugcast.operators.series import join_usage_to_series
from plugcast.plans.requests import RequestQueue, load_histories
from plugcast.queries.common import RESULT_TABLE
from plugcast.sources.dataset import Dataset
from plugcast.sources.results import ResultTables


def usage_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each request's raw usage history through the end of the month before its run month."""
    data = Dataset(spark, data_dir)
    report_path = new_scratch_path(spark, "unserved-requests")
    return load_histories(data.requests, data.inventory, data.usage, report_path)


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request before any model is fitted."""
    data = Dataset(spark, data_dir)
    series_usage = join_usage_to_series(
        data.usage, get_inventory_members(data.inventory)
    )
    validation_results = requests.validate_requests(
        data.requests, data.inventory, series_usage
    )
    return validation_results.select(
        "request_id", "status", "cutoff", "last_day", "horizon_hours"
    )


def request_resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check requests for missing, partial or duplicate published output, and report where to resume."""
    data = Dataset(spark, data_dir)
    return requests.build_resume_plan(data.requests, data.published, RESULT_TABLE)


def forecast_requests_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every valid request and return the forecasts appended to the target tables."""
    data = Dataset(spark, data_dir)
    result_tables = ResultTables(spark, new_scratch_path(spark, "results"))
    queue = RequestQueue(spark, new_scratch_path(spark, "queue"), result_tables)
    return queue.run(data.requests, data.inventory, data.usage, data.calendar)
