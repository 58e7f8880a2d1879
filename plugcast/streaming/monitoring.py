"""Streaming jobs that monitor usage for charger reporting gaps and forecast drift."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plugcast.cluster import materialize
from plugcast.functions.hours import reported_minutes, sum_by_hour
from plugcast.operators.inventory import get_master_members
from plugcast.operators.published import get_latest_forecasts_by_day
from plugcast.operators.series import aggregate_daily_demand
from plugcast.operators.usage import filter_valid_usage
from plugcast.schemas import CHARGER_KEY, CHARGER_FIELDS, SERIES_DAY_KEY, SERIES_FIELDS
from plugcast.sources.tables import KeyedTable
from plugcast.streaming.job import StreamJob

# Alert when the absolute error of a day's forecast total exceeds both thresholds.
ALERT_THRESHOLD_MINUTES = 60.0
ALERT_THRESHOLD_RATIO = 0.5


class ReportingSessionsJob(StreamJob):
    """Sessionize each charger's usage into runs of reported days at most ``max_step_days`` apart.

    A late row can merge two sessions, so a batch rewrites all sessions of the chargers it contains.
    A session is open if a report on ``run_date`` (default: today) would still extend it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        run_date: date | None = None,
        max_step_days: int = 3,
    ):
        super().__init__(path)
        self.run_date = run_date
        self.max_step_days = max_step_days
        schema = f"{CHARGER_FIELDS}, first_day date, last_day date, usage_rows bigint, minutes double"
        self.spells = KeyedTable(spark, f"{path}/spells", schema, CHARGER_KEY)

    def process(self, batch: DataFrame, load_id: str) -> None:
        daily_usage = (
            filter_valid_usage(batch)
            .groupBy(*CHARGER_KEY, F.col("std_date").alias("first_day"))
            .agg(
                F.count("*").alias("usage_rows"),
                F.sum(reported_minutes()).alias("minutes"),
            )
            .withColumn("last_day", F.col("first_day"))
        )
        self.spells.merge(self._join_spells(daily_usage), self._join_spells, load_id)

    def result(self) -> DataFrame:
        days_since_report = F.datediff(F.lit(self.run_date or date.today()), "last_day")
        return self.spells.current().withColumn(
            "is_open", days_since_report <= self.max_step_days
        )

    def _join_spells(self, sessions: DataFrame) -> DataFrame:
        charger_window = Window.partitionBy(*CHARGER_KEY).orderBy("first_day")
        max_prev_end = F.max("last_day").over(
            charger_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            sessions.withColumn(
                "after_break",
                F.datediff("first_day", max_prev_end) > self.max_step_days,
            )
            .withColumn("spell_no", F.count_if("after_break").over(charger_window))
            .groupBy(*CHARGER_KEY, "spell_no")
            .agg(
                F.min("first_day").alias("first_day"),
                F.max("last_day").alias("last_day"),
                F.sum("usage_rows").alias("usage_rows"),
                F.sum("minutes").alias("minutes"),
            )
        )


def _with_error_metrics(days: DataFrame) -> DataFrame:
    """Add daily totals, MAE and an alert flag, using only the hours that have a forecast."""

    def sum_over_hours(sql_expr: str) -> Column:
        return F.expr(f"aggregate(scored, 0d, (total, hour) -> total + {sql_expr})")

    scored_hours = F.expr(
        "filter(arrays_zip(y, forecast), hour -> hour.forecast IS NOT NULL)"
    )
    metrics = {
        "n_hours": F.size("scored").cast("long"),
        "actual_minutes": sum_over_hours("hour.y"),
        "forecast_minutes": sum_over_hours("hour.forecast"),
        "mae": sum_over_hours("abs(hour.forecast - hour.y)") / F.size("scored"),
    }
    abs_error = F.abs(F.col("forecast_minutes") - F.col("actual_minutes"))
    alert = (abs_error > ALERT_THRESHOLD_MINUTES) & (
        abs_error > ALERT_THRESHOLD_RATIO * F.col("actual_minutes")
    )
    return (
        days.withColumn("scored", scored_hours)
        .withColumns(metrics)
        .withColumn("alert", alert)
    )


def _merge_daily_errors(days: DataFrame) -> DataFrame:
    forecast = F.max_by("forecast", "is_new").alias("forecast")
    return _with_error_metrics(
        days.groupBy(*SERIES_DAY_KEY).agg(sum_by_hour("y").alias("y"), forecast)
    )


class ForecastMonitorJob(StreamJob):
    """Compare each reported day's demand with the latest published forecast, updating on late data.

    Forecasts are materialized once, when the job is initialized, rather than for every micro-batch.
    """

    def __init__(self, chargers: DataFrame, published: DataFrame, path: str):
        super().__init__(path)
        self.members = get_master_members(chargers)
        forecasts = get_latest_forecasts_by_day(published).filter(
            "array_max(forecast) IS NOT NULL"
        )
        self.forecasts = materialize(forecasts, "newest-forecasts")
        schema = (
            f"{SERIES_FIELDS}, std_date date, n_hours bigint, actual_minutes double, "
            "forecast_minutes double, mae double, alert boolean, y array<double>, forecast array<double>"
        )
        self.days = KeyedTable(
            chargers.sparkSession, f"{path}/days", schema, SERIES_DAY_KEY, "std_date"
        )

    def process(self, batch: DataFrame, load_id: str) -> None:
        updates = aggregate_daily_demand(batch, self.members).join(
            self.forecasts, SERIES_DAY_KEY
        )
        self.days.merge(_with_error_metrics(updates), _merge_daily_errors, load_id)

    def result(self) -> DataFrame:
        return self.days.current().drop("y", "forecast")
