"""Build demand time series from per-charger usage.

Usage is summed per series and day before anything is grouped by series. However many chargers or
duplicate rows a station has, its series then has at most one row per calendar day, which prevents
hot keys in downstream windows and model fits.

DataFrames named ``daily`` hold only the reported days, and those named ``days`` hold every day. In
both, ``y`` is an array of the minutes charged in each of the day's 24 hours.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from plugcast.functions.days import hour_start, to_day
from plugcast.functions.hours import hour_array, zero_day_array, sum_raw_usage
from plugcast.operators.usage import dated, filter_through_date
from plugcast.schemas import HOUR_COLUMNS, SERIES_KEY, SERIES_DAY_KEY, STATION

# How many days each lag feature looks back.
LAG_DAYS = {"prev_day": 1, "prev_week": 7}


def series_day_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by date."""
    return Window.partitionBy(*SERIES_KEY).orderBy("std_date")


def join_usage_to_series(
    usage: DataFrame, members: DataFrame, cutoff: date | None = None
) -> DataFrame:
    """Join each usage row with a valid date to every series that its charger belongs to.

    ``members`` must list a charger at most once per type.

    The join key is the station plus the charger id without its last two characters. A typical station
    thus stays in one task, where the next partial aggregation collapses its days, while a very large one
    is split into buckets of about 100 chargers. The full id is matched with a range predicate because
    Spark would add any equality predicate to the shuffle key.
    """
    bucket_cols = {"hundred": F.expr("left(chrgr_id, length(chrgr_id) - 2)")}
    members = members.withColumns(bucket_cols).withColumnRenamed(
        "chrgr_id", "member_id"
    )
    joined = (
        dated(filter_through_date(usage, cutoff))
        .withColumns(bucket_cols)
        .join(members, [*STATION, *bucket_cols])
    )
    return joined.filter("chrgr_id >= member_id AND chrgr_id <= member_id").drop(
        "member_id", *bucket_cols
    )


def aggregate_daily_demand(
    usage: DataFrame, members: DataFrame, cutoff: date | None = None
) -> DataFrame:
    """Sum usage over chargers to one row per series and reported day, treating null and NaN as 0."""
    return (
        join_usage_to_series(usage, members, cutoff)
        .groupBy(*SERIES_KEY, "crtr_ymd")
        .agg(
            to_day("crtr_ymd").alias("std_date"),
            F.count("*").alias("usage_rows"),
            F.expr("sum(nanvl(coalesce(dd_charg_hr, 0d), 0d))").alias("dd_charg_hr"),
            sum_raw_usage().alias("y"),
        )
        .drop("crtr_ymd")
    )


def to_hour_columns(daily: DataFrame) -> DataFrame:
    """Replace the ``y`` array with the columns ``h00`` to ``h23``."""
    hour_exprs = (f"y[{hour}] AS {name}" for hour, name in enumerate(HOUR_COLUMNS))
    return daily.selectExpr("*", *hour_exprs).drop("y")


def get_day_bounds(daily: DataFrame) -> DataFrame:
    """Return the ``first_day`` and ``last_day`` of each series."""
    return daily.groupBy(*SERIES_KEY).agg(
        F.min("std_date").alias("first_day"), F.max("std_date").alias("last_day")
    )


def fill_gaps(
    daily: DataFrame, through: date | None = None, filler: Column | None = None
) -> DataFrame:
    """Fill the missing days within each series with ``filler`` or zeros, flagging them as ``is_gap``.

    If ``through`` is set, future days up to that date are appended with a null ``y``. Each reported
    day is exploded to cover the gap after it, which avoids building and joining a date spine.
    """
    reported = daily.select(
        *SERIES_DAY_KEY,
        "y",
        F.lead("std_date").over(series_day_window()).alias("next_day"),
    )
    n_future_days = F.greatest(
        F.datediff(F.lit(through).cast("date"), "std_date"), F.lit(0)
    )
    n_fill_days = F.coalesce(F.datediff("next_day", "std_date") - 1, n_future_days)
    is_gap = F.expr("offset > 0 AND next_day IS NOT NULL")
    y = F.when(F.col("offset") == 0, F.col("y")).when(
        is_gap, zero_day_array() if filler is None else filler
    )
    return reported.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), n_fill_days))
    ).select(
        *SERIES_KEY,
        F.date_add("std_date", "offset").alias("std_date"),
        y.alias("y"),
        is_gap.alias("is_gap"),
    )


def with_lags(days: DataFrame) -> DataFrame:
    """Add ``prev_day`` and ``prev_week``: ``y`` lagged by one and seven rows, or zeros if missing."""
    window = series_day_window()
    return days.withColumns(
        {
            name: F.coalesce(F.lag("y", n).over(window), zero_day_array())
            for name, n in LAG_DAYS.items()
        }
    )


def to_hours(days: DataFrame, *array_cols: str) -> DataFrame:
    """Explode days into hourly rows with ``hour``, start time ``ds`` and that hour's ``array_cols`` values."""
    hours = days.withColumn("hour", F.explode(hour_array("{hour}")))
    values = {name: F.expr(f"{name}[hour]") for name in array_cols}
    return hours.withColumns({"ds": hour_start(), **values})


def downsample_future_hours(
    hours: DataFrame, hours_ahead: Column, step_hours: int
) -> DataFrame:
    """Keep all historical hours, and future hours where ``hours_ahead`` is a multiple of ``step_hours``."""
    if step_hours < 1:
        raise ValueError(f"step_hours must be at least 1, got {step_hours}")
    return (
        hours
        if step_hours == 1
        else hours.filter((hours_ahead <= 0) | (hours_ahead % step_hours == 0))
    )


def find_gap_runs(daily: DataFrame) -> DataFrame:
    """Find the ranges of unreported days within each series, which a model would treat as zero demand."""
    next_day = F.lead("std_date").over(series_day_window())
    return daily.select(
        *SERIES_KEY,
        F.date_add("std_date", 1).alias("gap_start"),
        F.date_sub(next_day, 1).alias("gap_end"),
        (F.datediff(next_day, "std_date") - 1).alias("gap_days"),
    ).filter("gap_days > 0")
