"""Format the result table, select its latest forecasts and evaluate their accuracy.

The table is append-only. A *run* is identified by series and run date (``reg_dt``); runs may overlap,
be incomplete or be appended twice. A run's value for an hour is the mean of its rows for that hour.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plugcast.functions import metrics
from plugcast.functions.days import RUN_DATE_FORMAT, parse_hour
from plugcast.functions.hours import hour_array
from plugcast.operators.series import aggregate_daily_demand
from plugcast.operators.usage import filter_from_date
from plugcast.schemas import (
    RESULT_HOUR_KEY,
    RESULT_RUN_KEY,
    RESULT_SERIES_KEY,
    SERIES_KEY,
    STATION,
)

PUBLISHED_DECIMALS = 4

SERVING_SCHEMA = (
    "busi_id string, sta_id string, charg_typ string, crtr_ymd date, crtr_hr string, "
    "reg_dt string, total double, row_count bigint, run_dates array<string>"
)

_RESULT_DAY_KEY = [*RESULT_SERIES_KEY, "crtr_ymd"]
_RESULT_COLUMN_MAPPING = {"chrgr_typ": "charg_typ", "std_date": "crtr_ymd"}


def published_minutes() -> Column:
    """Round ``yhat`` for publishing, with negatives and NaN as 0. The value is not capped at capacity."""
    minutes = F.abs(F.greatest(F.nanvl("yhat", F.lit(0.0)), F.lit(0.0)))
    scale = 10.0**PUBLISHED_DECIMALS
    # ``round`` converts every number to a string first, so use it only for very large values and near-ties.
    scaled = minutes * scale
    can_use_rint = (scaled < 1e10) & (F.abs(scaled - F.rint(scaled)) < 0.499)
    return F.when(can_use_rint, F.rint(scaled) / scale).otherwise(
        F.round(minutes, PUBLISHED_DECIMALS)
    )


def format_run_date(run_date: Column) -> Column:
    """Format a run date as a ``reg_dt`` string."""
    return F.date_format(run_date, RUN_DATE_FORMAT)


def format_results(
    forecast: DataFrame, run_date: Column, *leading_cols: str
) -> DataFrame:
    """Convert hourly predictions to the seven result columns, preceded by any ``leading_cols``."""
    return select_result_columns(
        forecast.withColumn("reg_dt", format_run_date(run_date)), *leading_cols
    )


def select_result_columns(forecast: DataFrame, *leading_cols: str) -> DataFrame:
    """Like ``format_results``, for predictions that already have a ``reg_dt`` column."""
    return forecast.select(
        *leading_cols,
        F.col("ds").cast("date").alias("crtr_ymd"),
        F.lpad(F.hour("ds").cast("string"), 2, "0").alias("crtr_hr"),
        *STATION,
        F.col("chrgr_typ").alias("charg_typ"),
        published_minutes().alias("charg_hr"),
        "reg_dt",
    )


def run_values(published: DataFrame) -> DataFrame:
    """Average duplicates into one row per run and hour, reducing the data before any join or window."""
    return published.groupBy(*RESULT_HOUR_KEY, "reg_dt").agg(
        F.avg("charg_hr").alias("charg_hr")
    )


def get_latest_forecasts(published: DataFrame) -> DataFrame:
    """Return the forecast for each series and hour from the latest run that covers it."""
    recency_rank = F.row_number().over(
        Window.partitionBy(*RESULT_HOUR_KEY).orderBy(F.desc("reg_dt"))
    )
    # Partitioning by day rather than by hour lets callers aggregate by day without another shuffle.
    partitioned = run_values(published).repartition(*_RESULT_DAY_KEY)
    return partitioned.withColumn("age", recency_rank).filter("age = 1").drop("age")


def get_latest_forecasts_by_day(published: DataFrame) -> DataFrame:
    """Return ``get_latest_forecasts`` as daily rows with the demand column names.

    The ``forecast`` array holds null for hours without a forecast.
    """
    forecast = hour_array("max(charg_hr) FILTER (WHERE crtr_hr = '{hour:02d}')")
    days = (
        get_latest_forecasts(published)
        .groupBy(*_RESULT_DAY_KEY)
        .agg(forecast.alias("forecast"))
    )
    return days.withColumnsRenamed(
        {
            result_col: demand_col
            for demand_col, result_col in _RESULT_COLUMN_MAPPING.items()
        }
    )


def to_serving_rows(published: DataFrame) -> DataFrame:
    """Aggregate results to ``SERVING_SCHEMA``: per hour, the latest run's sum and count, and all run dates."""
    runs = published.groupBy(*RESULT_HOUR_KEY, "reg_dt").agg(
        F.sum("charg_hr").alias("total"), F.count("*").alias("row_count")
    )
    return merge_serving_rows(runs.withColumn("run_dates", F.array("reg_dt")))


def merge_serving_rows(rows: DataFrame) -> DataFrame:
    """Merge serving rows into one per series and hour. The result is independent of load order."""
    is_latest = F.col("reg_dt") == F.max("reg_dt").over(
        Window.partitionBy(*RESULT_HOUR_KEY)
    )
    return (
        rows.withColumn("is_newest", is_latest)
        .groupBy(*RESULT_HOUR_KEY)
        .agg(
            F.max("reg_dt").alias("reg_dt"),
            F.expr("sum(total) FILTER (WHERE is_newest) AS total"),
            F.expr("sum(row_count) FILTER (WHERE is_newest) AS row_count"),
            # A run forecasts only its own year, so an hour has at most 366 run dates.
            F.array_distinct(F.flatten(F.collect_list("run_dates"))).alias("run_dates"),
        )
    )


def serving_rows_to_results(serving: DataFrame) -> DataFrame:
    """Convert serving rows to the result schema, plus the number of ``runs`` that cover each hour."""
    return serving.selectExpr(
        "crtr_ymd",
        "crtr_hr",
        *RESULT_SERIES_KEY,
        "total / row_count AS charg_hr",
        "reg_dt",
        "bigint(size(run_dates)) AS runs",
    )


def get_actual_demand(
    published: DataFrame, usage: DataFrame, members: DataFrame
) -> DataFrame:
    """Return actual daily demand for the series in ``published``, reading only usage in its date range."""
    first_day, last_day = published.agg(F.min("crtr_ymd"), F.max("crtr_ymd")).first()
    series = published.select(*RESULT_SERIES_KEY).toDF(*SERIES_KEY).distinct()
    return aggregate_daily_demand(
        filter_from_date(usage, first_day),
        members.join(series, SERIES_KEY, "left_semi"),
        last_day,
    )


def _with_actuals(published: DataFrame, daily: DataFrame) -> DataFrame:
    """Join each run's hourly forecasts to the actual ``y``, which is null on unreported days."""
    actuals = daily.withColumnsRenamed(_RESULT_COLUMN_MAPPING).select(
        *_RESULT_DAY_KEY, "y"
    )
    hours = run_values(published).join(actuals, _RESULT_DAY_KEY, "left")
    return hours.withColumn("y", F.get("y", parse_hour("crtr_hr")))


def compute_run_accuracy(published: DataFrame, daily: DataFrame) -> DataFrame:
    """Compute each run's accuracy metrics over the hours that have actuals."""
    return (
        _with_actuals(published, daily)
        .filter("y IS NOT NULL")
        .groupBy(*RESULT_RUN_KEY)
        .agg(
            F.count("*").alias("n_hours"),
            F.sum("y").alias("actual_minutes"),
            F.sum("charg_hr").alias("forecast_minutes"),
            *metrics.fit_metrics("charg_hr"),
        )
    )


def compute_error_by_lead(published: DataFrame, daily: DataFrame) -> DataFrame:
    """Compute forecast error across runs by charger type and ``lead_day`` (1 on a run's first day)."""
    run_days = (
        _with_actuals(published, daily)
        .groupBy(*RESULT_RUN_KEY, "crtr_ymd")
        .agg(
            F.count("y").alias("n_hours"),
            F.sum("y").alias("actual_minutes"),
            F.expr("sum(charg_hr) FILTER (WHERE y IS NOT NULL) AS forecast_minutes"),
            F.expr("sum((charg_hr - y) * (charg_hr - y)) AS squared"),
            F.expr("sum(abs(charg_hr - y)) AS absolute"),
        )
    )
    first_day = F.min("crtr_ymd").over(Window.partitionBy(*RESULT_RUN_KEY))
    return (
        run_days.withColumn("lead_day", F.datediff("crtr_ymd", first_day) + 1)
        .filter("n_hours > 0")
        .groupBy("charg_typ", "lead_day")
        .agg(
            F.count("*").alias("n_runs"),
            *(
                F.sum(name).alias(name)
                for name in ["n_hours", "actual_minutes", "forecast_minutes"]
            ),
            F.sqrt(F.sum("squared") / F.sum("n_hours")).alias("rmse"),
            (F.sum("absolute") / F.sum("n_hours")).alias("mae"),
        )
    )


def compute_revisions(published: DataFrame) -> DataFrame:
    """Compute the change between consecutive runs of a series over their overlapping hours.

    Each hour is compared with its own previous value. The overlapping hours are those whose previous
    value came from the immediately preceding run, which avoids a self-join.
    """
    hour_window = Window.partitionBy(*RESULT_HOUR_KEY).orderBy("reg_dt")
    abs_change = F.abs(F.col("charg_hr") - F.col("previous"))
    run_pairs = (
        run_values(published)
        .withColumns(
            {
                "source": F.lag("reg_dt").over(hour_window),
                "previous": F.lag("charg_hr").over(hour_window),
            }
        )
        .groupBy(*RESULT_RUN_KEY, "source")
        .agg(
            F.struct(
                F.count("*").alias("shared_hours"),
                F.sum("previous").alias("prev_minutes"),
                F.sum("charg_hr").alias("new_minutes"),
                F.avg(abs_change).alias("mean_abs_change"),
                F.max(abs_change).alias("max_abs_change"),
            ).alias("moved")
        )
    )
    prev_run_date = F.lag("reg_dt").over(
        Window.partitionBy(*RESULT_SERIES_KEY).orderBy("reg_dt")
    )
    return (
        run_pairs.repartition(*RESULT_SERIES_KEY)
        .groupBy(*RESULT_RUN_KEY)
        .agg(
            F.max("source").alias("source"), F.max_by("moved", "source").alias("moved")
        )
        .withColumn("prev_reg_dt", prev_run_date)
        .filter("prev_reg_dt IS NOT NULL")
        .withColumn("moved", F.expr("if(source = prev_reg_dt, moved, NULL)"))
        .select(*RESULT_RUN_KEY, "prev_reg_dt", "moved.*")
        .fillna({"shared_hours": 0})
    )


def compute_capacity_exceedance(published: DataFrame, capacity: DataFrame) -> DataFrame:
    """Compute how often and by how much each run exceeds its series' capacity; null for unknown series."""
    limits = capacity.withColumnsRenamed(_RESULT_COLUMN_MAPPING).select(
        *RESULT_SERIES_KEY, "cap_minutes"
    )
    excess = F.col("charg_hr") - F.col("cap_minutes")
    return (
        run_values(published)
        .join(limits, RESULT_SERIES_KEY, "left")
        .groupBy(*RESULT_RUN_KEY)
        .agg(
            F.count("*").alias("n_hours"),
            F.max("charg_hr").alias("peak_minutes"),
            F.max("cap_minutes").alias("cap_minutes"),
            F.sum((excess > 0).cast("int")).alias("hours_over"),
            F.sum(F.when(excess <= 0, 0.0).otherwise(excess)).alias("excess_minutes"),
            F.min(F.when(excess > 0, F.col("crtr_ymd"))).alias("first_day_over"),
        )
    )


def rollup_forecast_demand(published: DataFrame) -> DataFrame:
    """Roll up the latest forecasts to daily totals and peaks per type at station, operator and network level."""
    is_first_hour = (
        F.row_number().over(Window.partitionBy(*_RESULT_DAY_KEY).orderBy("crtr_hr"))
        == 1
    )
    hours = get_latest_forecasts(published).withColumn(
        "n_series", is_first_hour.cast("long")
    )
    group_cols = ["charg_typ", "crtr_ymd", "crtr_hr"]
    level = F.lit(["station", "operator", "network"])[
        F.grouping("busi_id") + F.grouping("sta_id")
    ]
    totals = hours.groupingSets(
        [[*STATION, *group_cols], ["busi_id", *group_cols], group_cols],
        *STATION,
        *group_cols,
    ).agg(
        level.alias("level"),
        F.sum("n_series").alias("n_series"),
        F.sum("charg_hr").alias("minutes"),
    )
    return totals.groupBy("level", *_RESULT_DAY_KEY).agg(
        F.sum("n_series").alias("n_series"),
        F.sum("minutes").alias("minutes"),
        F.max("minutes").alias("peak_minutes"),
    )
