"""Date parsing, validation and data quality checks for raw usage rows."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugcast.functions.days import (
    DAY_FORMAT,
    is_valid_day,
    to_year_month,
    parse_day,
    to_day,
)
from plugcast.functions.hours import hour_total, reported_minutes
from plugcast.operators.keyed import lookup_join
from plugcast.schemas import CHARGER_KEY, CHARGER_DAY_KEY, MEASURE_COLUMNS

UNKNOWN_MONTH = "none"
TOTAL_TOLERANCE = 0.001
LATE_AFTER_DAYS = 2
# Maximum number of distinct malformed dates to push down to a scan as an IN filter.
MAX_IN_FILTER_DAYS = 1000


def filter_through_date(usage: DataFrame, cutoff: date | None) -> DataFrame:
    """Keep rows on or before ``cutoff``, comparing dates as strings to allow predicate pushdown."""
    if cutoff is None:
        return usage
    return usage.filter(F.col("crtr_ymd") <= F.date_format(F.lit(cutoff), DAY_FORMAT))


def filter_from_date(usage: DataFrame, start: date | None) -> DataFrame:
    """Keep rows on or after ``start``, comparing dates as strings like ``filter_through_date``."""
    if start is None:
        return usage
    return usage.filter(F.col("crtr_ymd") >= F.date_format(F.lit(start), DAY_FORMAT))


def dated(usage: DataFrame) -> DataFrame:
    """Keep rows with a valid date and add the parsed date as ``std_date``."""
    return usage.filter(is_valid_day("crtr_ymd")).withColumn(
        "std_date", to_day("crtr_ymd")
    )


def filter_invalid_dates(usage: DataFrame) -> DataFrame:
    """Return the rows with a null or malformed date, which ``dated`` drops.

    No file format supports data skipping by pattern, so the date column alone is first scanned for
    malformed values. The other columns are then read only in the row groups that contain one. If there
    are too many distinct values for an IN filter, all row groups are read, with the same result.
    """
    day = F.col("crtr_ymd")
    malformed_dates = (
        usage.select(day)
        .filter(~is_valid_day("crtr_ymd"))
        .distinct()
        .take(MAX_IN_FILTER_DAYS + 1)
    )
    if len(malformed_dates) > MAX_IN_FILTER_DAYS:
        return usage.filter(_has_invalid_date())
    return usage.filter(
        day.isNull() | day.isin([row.crtr_ymd for row in malformed_dates])
    )


def _has_invalid_date() -> Column:
    return F.isnull("crtr_ymd") | ~is_valid_day("crtr_ymd")


def _has_ids() -> Column:
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in CHARGER_KEY))


def filter_valid_usage(usage: DataFrame) -> DataFrame:
    """Keep rows with a valid date and non-null operator, station and charger ids, adding ``std_date``."""
    return dated(usage.filter(_has_ids()))


def rejection_reason() -> Column:
    """Return a row's rejection reason: ``missing_id``, ``bad_day``, or null if the row is valid."""
    return F.when(~_has_ids(), "missing_id").when(_has_invalid_date(), "bad_day")


def get_invalid_usage(usage: DataFrame) -> DataFrame:
    """Return the rows that ``filter_valid_usage`` drops, unchanged, with the rejection ``reason``."""
    return usage.withColumn("reason", rejection_reason()).filter("reason IS NOT NULL")


def get_unassigned_usage(usage: DataFrame, chargers: DataFrame) -> DataFrame:
    """Return invalid rows and rows with no match in the charger master, with the rejection ``reason``."""
    known_chargers = (
        chargers.select(*CHARGER_KEY).distinct().withColumn("known", F.lit(True))
    )
    reason = F.coalesce(
        rejection_reason(), F.when(F.col("known").isNull(), "unknown_charger")
    )
    validated = lookup_join(usage, known_chargers, CHARGER_KEY).select(
        *usage.columns, reason.alias("reason")
    )
    return validated.filter("reason IS NOT NULL")


def get_latest_reports(usage: DataFrame) -> DataFrame:
    """Deduplicate usage to the latest report per charger and day, with the report count.

    Ties on ``loaded_ts`` are broken by the greater measures, so the result is independent of input order.
    """
    latest_report = F.max(F.struct("loaded_ts", *MEASURE_COLUMNS))
    return (
        filter_valid_usage(usage)
        .groupBy(*CHARGER_DAY_KEY)
        .agg(F.count("*").alias("reports"), latest_report.alias("report"))
        .select(*CHARGER_DAY_KEY, "reports", "report.*")
    )


def audit_usage_quality(usage: DataFrame) -> DataFrame:
    """Count the data quality issues that distort forecasts, per operator and month."""
    total_diff = F.abs(F.expr("nanvl(dd_charg_hr, NULL)") - reported_minutes())
    delay_days = F.datediff(F.col("loaded_ts").cast("date"), parse_day("crtr_ymd"))
    checks = {
        "missing_hours": hour_total("int({column} IS NULL OR isnan({column}))"),
        "impossible_hours": hour_total(
            "if({column} < 0 OR nanvl({column}, 0d) > 60, 1, 0)"
        ),
        "wrong_totals": F.when(total_diff > TOTAL_TOLERANCE, 1).otherwise(0),
        "late_rows": F.when(delay_days >= LATE_AFTER_DAYS, 1).otherwise(0),
    }
    charger_days = usage.groupBy(*CHARGER_DAY_KEY).agg(
        F.count("*").alias("reports"),
        *(F.sum(expr).alias(name) for name, expr in checks.items()),
    )
    month = F.when(is_valid_day("crtr_ymd"), to_year_month("crtr_ymd")).otherwise(
        UNKNOWN_MONTH
    )
    return charger_days.groupBy("busi_id", month.alias("usage_month")).agg(
        F.sum("reports").alias("row_count"),
        F.sum(F.col("reports") - 1).alias("surplus_rows"),
        *(F.sum(name).alias(name) for name in checks),
    )


def reconcile_chargers(
    chargers: DataFrame, usage: DataFrame, run_date: date, max_inactive_days: int = 7
) -> DataFrame:
    """Classify each charger in the master or usage as ``unlisted``, ``never_used``, ``silent`` or ``active``."""
    master_counts = (
        chargers.filter(_has_ids())
        .groupBy(*CHARGER_KEY)
        .agg(F.count("*").alias("master_rows"))
    )
    usage_stats = (
        filter_valid_usage(usage)
        .groupBy(*CHARGER_KEY)
        .agg(
            F.count("*").alias("usage_rows"),
            F.max("std_date").alias("last_day"),
            F.sum(reported_minutes()).alias("minutes"),
        )
    )
    status = (
        F.when(F.col("master_rows").isNull(), "unlisted")
        .when(F.col("usage_rows").isNull(), "never_used")
        .when(
            F.col("last_day") < F.date_sub(F.lit(run_date), max_inactive_days), "silent"
        )
        .otherwise("active")
    )
    return (
        master_counts.join(usage_stats, CHARGER_KEY, "full")
        .select(
            *CHARGER_KEY,
            status.alias("status"),
            "master_rows",
            "usage_rows",
            "last_day",
            "minutes",
        )
        .fillna({"master_rows": 0, "usage_rows": 0, "minutes": 0.0})
    )
