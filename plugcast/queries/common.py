"""Run parameters and input loaders shared by the predefined queries."""

from datetime import date

from pyspark.sql import DataFrame

from plugcast.cluster import materialize
from plugcast.operators.inventory import get_master_members
from plugcast.operators.series import aggregate_daily_demand, join_usage_to_series
from plugcast.schemas import SERIES_DAY_KEY
from plugcast.sources.dataset import Dataset

RUN_DATE = date(2025, 12, 10)
MONTH_START = date(2025, 12, 1)
CUTOFF = date(2025, 11, 30)
YEAR_END = date(2025, 12, 31)
RESULT_TABLE = "demand_forecast"


def load_master_usage(dataset: Dataset) -> DataFrame:
    """Load the usage rows for each series in the charger master."""
    return join_usage_to_series(dataset.usage, get_master_members(dataset.chargers))


def load_master_daily(dataset: Dataset, cutoff: date | None = None) -> DataFrame:
    """Load the daily demand for each series in the charger master."""
    return aggregate_daily_demand(
        dataset.usage, get_master_members(dataset.chargers), cutoff
    )


def materialize_master_daily(dataset: Dataset) -> DataFrame:
    """Materialize ``load_master_daily`` for queries that would otherwise scan the usage several times."""
    return materialize(
        load_master_daily(dataset).select(*SERIES_DAY_KEY, "y"), "history"
    )
