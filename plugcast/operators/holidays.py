"""Public holiday windows and their effect on demand.

The calendar is an input table with one row per date (``ds``, ``holiday``). Windows are exploded to
one row per day on the calendar side, so matching them to demand is an equi-join on the date.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugcast.cluster import broadcast_if_small
from plugcast.functions.days import FRIDAY, MONDAY, SATURDAY, SUNDAY
from plugcast.functions.hours import reported_minutes
from plugcast.schemas import SERIES_KEY, SERIES_DAY_KEY

# Inclusive window bounds as day offsets, keyed by the holiday's weekday. Other weekdays use (0, 0).
WINDOW_OFFSETS_BY_WEEKDAY = {
    MONDAY: (-2, 0),
    FRIDAY: (-1, 2),
    SATURDAY: (-1, 1),
    SUNDAY: (-1, 0),
}

# Day offsets from a holiday used to compute baseline demand for the same weekday.
COMPARISON_OFFSETS = [-14, -7, 7, 14]


def with_holiday_windows(calendar: DataFrame) -> DataFrame:
    """Add ``lower_window`` and ``upper_window`` offsets that extend a holiday over its long weekend."""
    lower, upper = zip(
        *(WINDOW_OFFSETS_BY_WEEKDAY.get(weekday, (0, 0)) for weekday in range(7))
    )
    weekday = F.weekday("ds")
    return calendar.withColumns(
        {
            "lower_window": F.lit(list(lower))[weekday],
            "upper_window": F.lit(list(upper))[weekday],
        }
    )


def explode_holiday_windows(calendar: DataFrame) -> DataFrame:
    """Explode each holiday window to one row per day; ``label`` is ``<holiday>:<day_offset>``."""
    offsets = F.explode(F.sequence("lower_window", "upper_window"))
    return (
        with_holiday_windows(broadcast_if_small(calendar))
        .withColumn("day_offset", offsets)
        .selectExpr(
            "date_add(ds, day_offset) AS std_date",
            "holiday",
            "day_offset",
            "concat(holiday, ':', day_offset) AS label",
        )
    )


def with_holiday_labels(days: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``is_holiday`` and the sorted ``labels`` of the windows that cover each ``std_date``."""
    labels_by_date = (
        explode_holiday_windows(calendar)
        .groupBy("std_date")
        .agg(
            F.bool_or(F.col("day_offset") == 0).alias("is_holiday"),
            F.sort_array(F.collect_list("label")).alias("labels"),
        )
    )
    return days.join(labels_by_date, "std_date", "left").withColumns(
        {
            "is_holiday": F.coalesce("is_holiday", F.lit(False)),
            "labels": F.coalesce("labels", F.array().cast("array<string>")),
        }
    )


def years_spanned() -> Column:
    """Return an array of the years from ``first_day`` to ``last_day``, inclusive."""
    return F.sequence(F.year("first_day"), F.year("last_day"))


def get_series_holiday_windows(
    bounds: DataFrame, calendar: DataFrame, years: Sequence[int] | None = None
) -> DataFrame:
    """Return each series' holiday windows in ``years``, defaulting to the years its history spans."""
    target_years = (
        years_spanned()
        if years is None
        else F.lit(sorted(set(years))).cast("array<int>")
    )
    holidays = with_holiday_windows(broadcast_if_small(calendar)).withColumn(
        "year", F.year("ds")
    )
    return (
        bounds.select(*SERIES_KEY, F.explode(target_years).alias("year"))
        .join(holidays, "year")
        .drop("year")
    )


def count_holidays(bounds: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the number of ``holidays`` in the years each series spans, or 0 if its date bounds are null."""
    yearly_counts = (
        broadcast_if_small(calendar).groupBy(F.year("ds").alias("year")).count()
    )
    return (
        bounds.withColumn("year", F.explode_outer(years_spanned()))
        .join(yearly_counts, "year", "left")
        .groupBy(*bounds.columns)
        .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("holidays"))
    )


def compute_holiday_lift(series_usage: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute the ratio of holiday demand to the same series' baseline on that weekday in nearby weeks.

    A series is included only if it has data for the holiday and a non-holiday comparison day.
    """
    calendar = broadcast_if_small(calendar)
    holiday_days = calendar.withColumn("std_date", F.col("ds"))
    comparison_days = (
        calendar.withColumn("offset", F.explode(F.lit(COMPARISON_OFFSETS)))
        .selectExpr("ds", "holiday", "date_add(ds, offset) AS std_date")
        .join(holiday_days.select("std_date"), "std_date", "left_anti")
    )
    target_days = broadcast_if_small(holiday_days.unionByName(comparison_days))
    daily_totals = (
        series_usage.join(target_days, "std_date", "left_semi")
        .groupBy(*SERIES_DAY_KEY)
        .agg(F.sum(reported_minutes()).alias("minutes"))
    )
    holiday_vs_baseline = (
        daily_totals.join(target_days, "std_date")
        .groupBy(*SERIES_KEY, "ds", "holiday")
        .agg(
            F.expr("max(minutes) FILTER (WHERE std_date = ds) AS on_holiday"),
            F.expr("avg(minutes) FILTER (WHERE std_date != ds) AS usual"),
        )
        .filter("on_holiday IS NOT NULL AND usual IS NOT NULL")
    )
    return holiday_vs_baseline.groupBy("ds", "chrgr_typ", "holiday").agg(
        F.count("*").alias("n_series"),
        F.sum("on_holiday").alias("holiday_minutes"),
        F.sum("usual").alias("usual_minutes"),
        F.try_divide(F.sum("on_holiday"), F.sum("usual")).alias("lift"),
    )
