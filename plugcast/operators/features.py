"""Hourly demand feature tables with calendar features, lags and future rows for scoring."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugcast.functions.days import calendar_features, hours_after, hours_spanned
from plugcast.functions.hours import DAY_HOURS, fill_null_hours, hour_array
from plugcast.operators.holidays import count_holidays
from plugcast.operators.series import (
    LAG_DAYS,
    downsample_future_hours,
    series_day_window,
    fill_gaps,
    to_hours,
    with_lags,
)
from plugcast.schemas import SERIES_KEY, SERIES_DAY_KEY

FEATURE_COLUMNS = ["weekday", "is_weekend", "hour", "month", *LAG_DAYS]

# Grouping columns for mean imputation, in addition to series and hour of day, from finest to coarsest.
IMPUTATION_GROUPS = [["weekday", "month"], ["weekday"], []]


def _expand_to_hourly_features(days: DataFrame) -> DataFrame:
    return to_hours(with_lags(days).withColumns(calendar_features()), "y", *LAG_DAYS)


def build_hourly_features(daily: DataFrame, start: date | None = None) -> DataFrame:
    """Build gap-filled hourly series with calendar and lag features.

    The ``start`` filter is applied after gap filling and before computing lags, so a series may
    begin inside a gap and its initial lag values are zero.
    """
    days = fill_gaps(daily)
    if start is not None:
        days = days.filter(F.col("std_date") >= start)
    return _expand_to_hourly_features(days).select(
        *SERIES_KEY, "ds", "y", *FEATURE_COLUMNS
    )


def build_observed_features(daily: DataFrame, start: date | None = None) -> DataFrame:
    """Build features for observed days only. Lags are row-based, so they skip missing days."""
    if start is not None:
        daily = daily.filter(F.col("std_date") >= start)
    return _expand_to_hourly_features(daily).select(
        *SERIES_KEY, "ds", "y", "dd_charg_hr", *FEATURE_COLUMNS
    )


def build_future_frame(
    daily: DataFrame, capacity: DataFrame, run_date: date, step_hours: int = 1
) -> DataFrame:
    """Build the scoring input: all history, then a row every ``step_hours`` to the end of the run year.

    Lags use actual demand only and are 0 when they refer to a future hour.
    """
    days = fill_gaps(daily, through=date(run_date.year, 12, 31))
    days = days.withColumns(
        {
            "is_future": F.col("y").isNull(),
            "days_ahead": F.count_if(F.col("y").isNull()).over(series_day_window()),
        }
    )
    hours_ahead = (F.col("days_ahead") - 1) * DAY_HOURS + F.col("hour") + 1
    hourly = downsample_future_hours(
        _expand_to_hourly_features(days.join(capacity, SERIES_KEY)),
        hours_ahead,
        step_hours,
    )
    return hourly.select(
        *SERIES_KEY, "ds", "is_future", *FEATURE_COLUMNS, "cap_minutes", "floor_minutes"
    )


def impute_with_means(series_usage: DataFrame) -> DataFrame:
    """Impute missing hourly demand with the means of progressively coarser groups.

    Each level's means include values imputed by earlier levels; remaining nulls become 0.
    ``fill_level`` is 0 for an observed hour, otherwise the level that imputed it.
    """
    daily = series_usage.groupBy(*SERIES_DAY_KEY).agg(
        hour_array("sum(nanvl({column}, NULL))").alias("y")
    )
    null_hours = F.array_repeat(F.lit(None).cast("double"), DAY_HOURS)
    days = fill_gaps(daily, filler=null_hours).withColumns(calendar_features())
    days = days.withColumnRenamed("y", "level_0")
    level_cols = ["level_0"]
    for group_cols in IMPUTATION_GROUPS:
        previous_col = level_cols[-1]
        partition_by = ", ".join([*SERIES_KEY, *group_cols])
        level_cols.append(f"level_{len(level_cols)}")
        means = hour_array(
            f"avg({previous_col}[{{hour}}]) OVER (PARTITION BY {partition_by})"
        )
        days = days.withColumn("means", means).withColumn(
            level_cols[-1], fill_null_hours(previous_col, "means")
        )
    when_clauses = " ".join(
        f"WHEN {name} IS NOT NULL THEN {level}" for level, name in enumerate(level_cols)
    )
    return to_hours(days, *level_cols).select(
        *SERIES_KEY,
        "ds",
        F.coalesce(level_cols[-1], F.lit(0.0)).alias("y"),
        F.expr(f"CASE {when_clauses} ELSE {len(level_cols)} END").alias("fill_level"),
    )


def count_rows_by_stage(
    series: DataFrame, daily: DataFrame, calendar: DataFrame, horizon_end: date
) -> DataFrame:
    """Return each series' date range and its row count at every preprocessing stage."""
    observed = daily.groupBy(*SERIES_KEY).agg(
        F.min("std_date").alias("first_day"),
        F.max("std_date").alias("last_day"),
        F.sum("usage_rows").alias("usage_rows"),
        F.count("*").alias("observed_days"),
    )
    series_counts = series.select(*SERIES_KEY).join(observed, SERIES_KEY, "left")
    return (
        count_holidays(series_counts, calendar)
        .fillna({"usage_rows": 0, "observed_days": 0})
        .select(
            *observed.columns,
            (F.col("observed_days") * DAY_HOURS).alias("observed_hours"),
            hours_spanned("first_day", "last_day").alias("grid_hours"),
            "holidays",
            hours_after("last_day", F.lit(horizon_end)).alias("horizon_hours"),
        )
    )
