"""Usage history, validation and completion status of forecast requests.

A request specifies one series, a month, a trial budget and a target table. The date of its
``requested_ts`` is its run date.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plugcast.functions.chargers import has_chargers, station_id
from plugcast.functions.days import (
    DAY_FORMAT,
    history_cutoff,
    hour_start,
    hours_after,
    hours_spanned,
    month_start,
    parse_hour,
    year_end,
)
from plugcast.functions.hours import DAY_HOURS
from plugcast.operators.inventory import get_inventory_capacity, get_inventory_members
from plugcast.operators.keyed import lookup_join
from plugcast.schemas import CHARGER_KEY, DEFAULT_SCHEMA, MEASURE_COLUMNS, SERIES_KEY


def run_date() -> Column:
    """Return the date on which a request was made."""
    return F.col("requested_ts").cast("date")


def target() -> Column:
    """Return the ``<schema>.<table>`` that a request's results are appended to."""
    return F.concat_ws(
        ".", F.coalesce("target_schema", F.lit(DEFAULT_SCHEMA)), "target_table"
    )


def _request_cutoff() -> Column:
    return history_cutoff(run_date(), F.col("run_month"))


def _is_invalid_month() -> Column:
    return F.expr("(run_month NOT BETWEEN 1 AND 12) IS TRUE")


def get_requested_chargers(requests: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return each request's inventory chargers and ``cutoff`` string, skipping invalid months."""
    return (
        requests.filter(~_is_invalid_month())
        .select(
            "request_id",
            *SERIES_KEY,
            F.date_format(_request_cutoff(), DAY_FORMAT).alias("cutoff"),
        )
        .join(get_inventory_members(inventory), SERIES_KEY)
    )


def request_history(chargers: DataFrame, usage: DataFrame) -> DataFrame:
    """Return unvalidated usage for ``get_requested_chargers`` through each cutoff, compared as strings."""
    history = usage.join(chargers, CHARGER_KEY).filter(
        "cutoff IS NULL OR crtr_ymd <= cutoff"
    )
    return history.select(
        "request_id",
        station_id().alias("station_id"),
        F.col("crtr_ymd").alias("std_date"),
        *MEASURE_COLUMNS,
    )


def get_unservable_requests(requests: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return the requests that ``request_history`` cannot serve, with the rejection ``reason``."""
    known_series = get_inventory_capacity(inventory).select(*SERIES_KEY, "entries")
    reason = F.when(_is_invalid_month(), "bad_month").when(
        F.col("entries").isNull(), "unknown_series"
    )
    validated = lookup_join(requests, known_series, SERIES_KEY).select(
        *requests.columns, reason.alias("reason")
    )
    return validated.filter("reason IS NOT NULL")


def _get_last_reported_days(cutoffs: DataFrame, reported_days: DataFrame) -> DataFrame:
    """Return the latest reported day per (series, ``cutoff``), using a running maximum as an as-of join.

    Cutoffs are month ends, so only the last reported day of each month has to be sorted with them.
    """
    month_ends = reported_days.groupBy(
        *SERIES_KEY, F.last_day("std_date").alias("cutoff")
    ).agg(F.max("std_date").alias("last_day"))
    requested_cutoffs = (
        cutoffs.select(*SERIES_KEY, "cutoff")
        .distinct()
        .withColumn("asked", F.lit(True))
    )
    running_window = Window.partitionBy(*SERIES_KEY).orderBy(F.asc_nulls_last("cutoff"))
    return (
        month_ends.unionByName(requested_cutoffs, allowMissingColumns=True)
        .withColumn("last_day", F.max("last_day").over(running_window))
        .filter("asked")
        .drop("asked")
    )


def validate_requests(
    requests: DataFrame, inventory: DataFrame, reported_days: DataFrame
) -> DataFrame:
    """Add each request's ``status`` (``ok`` or the first failed check), cutoff, last day and horizon.

    ``reported_days`` holds the series and ``std_date`` of the inventory chargers' usage. It may
    contain duplicates.
    """
    with_cutoff = requests.withColumn("cutoff", _request_cutoff())
    counts = get_inventory_capacity(inventory).select(
        *SERIES_KEY, "entries", "chrgr_cnt"
    )
    series_stats = _get_last_reported_days(with_cutoff, reported_days).join(
        counts, SERIES_KEY, "left"
    )
    horizon = hours_after("last_day", year_end(run_date()))
    status = (
        F.when(_is_invalid_month(), "bad_month")
        .when(F.col("n_trials") < 1, "bad_trials")
        .when(F.col("target_table") == "", "bad_target")
        .when(F.col("entries").isNull(), "unknown_series")
        .when(~has_chargers(), "bad_count")
        .when(F.col("last_day").isNull(), "no_history")
        .when(horizon == 0, "no_horizon")
        .otherwise("ok")
    )
    has_history = F.col("status").isin("ok", "no_horizon")
    return (
        lookup_join(with_cutoff, series_stats, [*SERIES_KEY, "cutoff"], null_safe=True)
        .withColumn("status", status)
        .select(
            *requests.columns,
            "status",
            "cutoff",
            F.when(has_history, F.col("last_day")).alias("last_day"),
            F.when(has_history, horizon).alias("horizon_hours"),
        )
    )


def build_resume_plan(
    requests: DataFrame, published: DataFrame, table: str, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Report output completeness and the resume point for each monthly request that targets ``table``.

    ``published`` holds the rows of that table. A request is expected to cover every hour from the
    start of its month to the end of the year. Duplicate requests are checked once, against one
    bitmask of hours per run and day.
    """
    run_key = [*SERIES_KEY, "reg_dt"]
    run_range_key = [*run_key, "first_day", "last_day"]
    matches_target = (F.col("target_table") == table) & (
        target() == f"{schema}.{table}"
    )
    monthly_requests = requests.filter(
        matches_target & F.col("run_month").between(1, 12)
    ).select(
        "request_id",
        *SERIES_KEY,
        run_date().cast("string").alias("reg_dt"),
        month_start(run_date(), F.col("run_month")).alias("first_day"),
        year_end(run_date()).alias("last_day"),
    )
    run_days = (
        published.withColumnRenamed("charg_typ", "chrgr_typ")
        .withColumn("hour", parse_hour("crtr_hr"))
        .filter("hour IS NOT NULL")
        .groupBy(*run_key, "crtr_ymd")
        .agg(
            F.expr("bit_or(shiftleft(1, hour)) AS hours"),
            F.count("*").alias("row_count"),
        )
    )
    # A day extends the output's contiguous prefix if no earlier hour is missing. It then
    # contributes its leading hours, which are the trailing one bits of its bitmask.
    found_hours = F.bit_count("hours")
    found_before = (
        F.sum(found_hours).over(Window.partitionBy(*run_range_key).orderBy("crtr_ymd"))
        - found_hours
    )
    expected_before = F.datediff("crtr_ymd", "first_day") * DAY_HOURS
    leading_hours = F.expr("bit_count(hours & ~(hours + 1))")
    contiguous_hours = F.when(
        found_before == expected_before, expected_before + leading_hours
    )
    progress = (
        run_days.join(monthly_requests.select(*run_range_key).distinct(), run_key)
        .filter("crtr_ymd BETWEEN first_day AND last_day")
        .withColumn("unbroken_hours", contiguous_hours)
        .groupBy(*run_range_key)
        .agg(
            F.sum(found_hours).alias("found_hours"),
            F.sum(F.col("row_count") - found_hours).alias("surplus_rows"),
            F.max("unbroken_hours").alias("unbroken_hours"),
        )
    )
    is_complete = F.col("found_hours") == F.col("expected_hours")
    status = (
        F.when(is_complete, "complete")
        .when(F.col("found_hours") > 0, "partial")
        .otherwise("missing")
    )
    return (
        lookup_join(monthly_requests, progress, run_range_key)
        .fillna(0, ["found_hours", "surplus_rows", "unbroken_hours"])
        .withColumn("expected_hours", hours_spanned("first_day", "last_day"))
        .select(
            "request_id",
            status.alias("status"),
            "expected_hours",
            "found_hours",
            "surplus_rows",
            F.when(~is_complete, hour_start("first_day", "unbroken_hours")).alias(
                "resume_from"
            ),
        )
    )
