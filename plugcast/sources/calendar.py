"""Fallback holiday calendar for networks without a calendar table."""

import importlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from plugcast.schemas import CALENDAR_SCHEMA


def load_public_holidays(
    spark: SparkSession, country: str, years: Iterable[int]
) -> DataFrame:
    """Load public holidays for a country (e.g. ``KR``) from the optional ``holidays`` package.

    The package is required only on the driver, not on the executors.
    """
    try:
        holidays = importlib.import_module("holidays")
    except ImportError as error:
        raise RuntimeError(
            "install the holidays package or supply a holiday calendar table"
        ) from error
    holidays_by_date = holidays.country_holidays(country, years=list(years))
    return spark.createDataFrame(sorted(holidays_by_date.items()), CALENDAR_SCHEMA)
