"""Historical demand statistics: volume, timing and capacity utilisation."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plugcast.cluster import repartition_for_compute
from plugcast.functions.days import to_year_month
from plugcast.functions.hours import (
    DAY_HOURS,
    WEEK_HOURS,
    hourly_exprs,
    hour_array,
    hour_total,
    sum_by_hour,
)
from plugcast.operators.series import fill_gaps, to_hours
from plugcast.operators.usage import filter_valid_usage
from plugcast.schemas import (
    CHARGER_KEY,
    SERIES_KEY,
    SERIES_DAY_KEY,
    SERIES_FIELDS,
    STATION,
)


def _grouping_level(*labels: str) -> Column:
    """Label the grouping sets of a two-column cube, in order: both columns, first, second, neither."""
    return F.lit(list(labels))[F.grouping_id().bitwiseAND(3).cast("int")].alias("level")


def monthly_utilisation(daily: DataFrame, capacity: DataFrame) -> DataFrame:
    """Compute monthly charging minutes, capacity utilisation and year-over-year ratio per series."""
    monthly = (
        fill_gaps(daily)
        .groupBy(*SERIES_KEY, F.trunc("std_date", "month").alias("month_start"))
        .agg(
            (F.count("*") * DAY_HOURS).alias("n_hours"),
            F.sum(hour_total("y[{hour}]")).alias("minutes"),
            F.sum(hour_total("int(y[{hour}] = 0)")).alias("idle_hours"),
        )
    )
    hourly_mean = F.col("minutes") / F.col("n_hours")
    # Gap filling makes the months contiguous, so a 12-row lag is exactly one year.
    prior_year_mean = F.lag(hourly_mean, 12).over(
        Window.partitionBy(*SERIES_KEY).orderBy("month_start")
    )
    return monthly.join(capacity, SERIES_KEY).select(
        *monthly.columns,
        (hourly_mean / F.col("cap_minutes")).alias("utilisation"),
        F.try_divide(hourly_mean, prior_year_mean).alias("year_ratio"),
    )


def weekly_profile(daily: DataFrame) -> DataFrame:
    """Compute mean, exact median, exact p90 and peak demand per series and hour of week."""
    weekday_stats = (
        fill_gaps(daily)
        .groupBy(*SERIES_KEY, F.weekday("std_date").alias("weekday"))
        .agg(
            F.count("*").alias("n_hours"),
            hour_array("avg(y[{hour}])").alias("mean_y"),
            hour_array("percentile(y[{hour}], array(0.5, 0.9, 1.0))").alias("places"),
        )
    )
    return weekday_stats.select(
        "*", F.posexplode("places").alias("hour", "place")
    ).selectExpr(
        *SERIES_KEY,
        "weekday",
        "hour",
        "n_hours",
        "mean_y[hour] AS mean_y",
        "place[0] AS median_y",
        "place[1] AS p90_y",
        "place[2] AS max_y",
    )


def get_peak_hours(daily: DataFrame, capacity: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` busiest hours per series and year, breaking ties by earliest hour."""
    year_window = Window.partitionBy(*SERIES_KEY, "usage_year")
    # The top N hours fall within the N days with the highest peaks, so explode only those days.
    peak_days = (
        daily.select(*SERIES_DAY_KEY, "y", F.year("std_date").alias("usage_year"))
        .withColumn(
            "day_rank",
            F.row_number().over(
                year_window.orderBy(F.array_max("y").desc(), "std_date")
            ),
        )
        .filter(F.col("day_rank") <= top_n)
    )
    return (
        to_hours(peak_days, "y")
        .filter("y > 0")
        .withColumn(
            "peak_rank", F.row_number().over(year_window.orderBy(F.desc("y"), "ds"))
        )
        .filter(F.col("peak_rank") <= top_n)
        .join(capacity, SERIES_KEY)
        .selectExpr(
            *SERIES_KEY,
            "usage_year",
            "peak_rank",
            "ds",
            "y",
            "y / cap_minutes AS utilisation",
        )
    )


def find_saturation_episodes(
    daily: DataFrame,
    capacity: DataFrame,
    busy_minutes: float = 54.0,
    min_hours: int = 3,
) -> DataFrame:
    """Find runs of ``min_hours`` or more hours with at least ``busy_minutes`` (must be > 0) per charger."""
    threshold = F.col("chrgr_cnt") * busy_minutes
    candidate_days = daily.join(capacity, SERIES_KEY).filter(
        F.array_max("y") >= threshold
    )
    epoch_hour = F.unix_date("std_date") * DAY_HOURS + F.col("hour")
    episode_id = epoch_hour - F.row_number().over(
        Window.partitionBy(*SERIES_KEY).orderBy("ds")
    )
    return (
        to_hours(candidate_days, "y")
        .filter(F.col("y") >= threshold)
        .withColumn("episode", episode_id)
        .groupBy(*SERIES_KEY, "episode")
        .agg(
            F.min("ds").alias("start_ds"),
            F.max("ds").alias("end_ds"),
            F.count("*").alias("n_hours"),
            F.sum("y").alias("minutes"),
            F.max("y").alias("peak_y"),
        )
        .filter(F.col("n_hours") >= min_hours)
        .drop("episode")
    )


def rollup_network_demand(daily: DataFrame) -> DataFrame:
    """Aggregate daily demand and coincident peak by operator and charger type, with all subtotals."""
    by_operator_type = daily.groupBy("std_date", "busi_id", "chrgr_typ").agg(
        F.count("*").alias("n_series"),
        sum_by_hour("y").alias("y"),
        F.sum(F.array_max("y")).alias("sum_of_peaks"),
    )
    grouping_sets = [["busi_id", "chrgr_typ"], ["busi_id"], ["chrgr_typ"], []]
    totals = by_operator_type.groupingSets(
        [["std_date", *cols] for cols in grouping_sets],
        "std_date",
        "busi_id",
        "chrgr_typ",
    ).agg(
        _grouping_level("operator_type", "operator", "type", "network"),
        F.sum("n_series").alias("n_series"),
        sum_by_hour("y").alias("y"),
        F.sum("sum_of_peaks").alias("sum_of_peaks"),
    )
    return totals.withColumn("minutes", hour_total("y[{hour}]")).selectExpr(
        "level",
        "busi_id",
        "chrgr_typ",
        "std_date",
        "n_series",
        "minutes",
        "array_max(y) AS peak_minutes",
        "int(array_position(y, array_max(y)) - 1) AS peak_hour",
        "sum_of_peaks",
    )


def estimate_demand_quantiles(daily: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute approximate percentiles of reported demand per operator, charger type and hour of day."""
    percentiles = hour_array(
        f"percentile_approx(y[{{hour}}], array(0.5, 0.9, 0.99), {round(1 / rank_error)})"
    )
    return (
        daily.groupBy("busi_id", "chrgr_typ")
        .agg(F.count("*").alias("n_hours"), percentiles.alias("by_hour"))
        .select("*", F.posexplode("by_hour").alias("hour", "p"))
        .selectExpr(
            "busi_id",
            "chrgr_typ",
            "hour",
            "n_hours",
            "p[0] p50",
            "p[1] p90",
            "p[2] p99",
        )
    )


def active_chargers(usage: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct active chargers and stations per operator and month, with totals.

    Each charger-month is sketched once and the sketches are merged for the totals. A theta sketch keeps
    the ``2 ** sketch_bits`` smallest hashes, so row order and duplicates do not affect the estimates.
    """
    metric_keys = {"active_chargers": CHARGER_KEY, "active_stations": STATION}
    sketches = (
        filter_valid_usage(usage)
        .filter(f"greatest({', '.join(hourly_exprs('nanvl({column}, 0d)'))}) > 0")
        .groupBy(*CHARGER_KEY, to_year_month("crtr_ymd").alias("usage_month"))
        .count()
        .groupBy("busi_id", "usage_month")
        .agg(
            F.sum("count").alias("active_rows"),
            *(
                F.theta_sketch_agg(F.xxhash64(*keys), sketch_bits).alias(name)
                for name, keys in metric_keys.items()
            ),
        )
    )
    totals = sketches.cube("busi_id", "usage_month").agg(
        _grouping_level("operator_month", "operator", "month", "network"),
        F.sum("active_rows").alias("active_rows"),
        *(
            F.theta_sketch_estimate(F.theta_union_agg(name, sketch_bits)).alias(name)
            for name in metric_keys
        ),
    )
    return totals.select("level", *sketches.columns)


def compute_autocorrelation(
    daily: DataFrame, max_lag_hours: int = WEEK_HOURS
) -> DataFrame:
    """Compute each series' Pearson autocorrelation at lags of 1 to ``max_lag_hours`` hours.

    The correlation is null with fewer than two pairs of hours, or when either side is constant.
    """

    def autocorrelate(days: pa.Table) -> pa.Table:
        y = days.sort_by("std_date")["y"].combine_chunks().flatten().to_numpy()
        lags = np.arange(1, max_lag_hours + 1, dtype=np.int32)
        n_pairs, correlation = _compute_lagged_correlations(y, max_lag_hours)
        key_cols = {
            name: pa.repeat(days[name][0], max_lag_hours) for name in SERIES_KEY
        }
        values = pa.array(correlation, mask=np.isnan(correlation))
        return pa.table(
            {**key_cols, "lag_hours": lags, "n_pairs": n_pairs, "correlation": values}
        )

    days = fill_gaps(
        repartition_for_compute(daily.select(*SERIES_DAY_KEY, "y"), SERIES_KEY)
    )
    schema = f"{SERIES_FIELDS}, lag_hours int, n_pairs bigint, correlation double"
    return days.groupBy(*SERIES_KEY).applyInArrow(autocorrelate, schema)


def _compute_lagged_correlations(
    y: np.ndarray, max_lag: int
) -> tuple[np.ndarray, np.ndarray]:
    # Centre on the median to keep the raw sums small, even with an extreme outlier.
    y = y - np.median(y)
    n_pairs = np.maximum(len(y) - np.arange(1, max_lag + 1), 0)
    end_idx = np.maximum(n_pairs - 1, 0)

    def compute_prefix_stats(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        total = np.cumsum(values)[end_idx]
        has_variance = np.cumsum(values != values[0])[end_idx] > 0
        return total, np.where(
            has_variance, n_pairs * np.cumsum(values**2)[end_idx] - total**2, np.nan
        )

    with np.errstate(all="ignore"):
        (head_sum, head_scaled_var), (tail_sum, tail_scaled_var) = compute_prefix_stats(
            y
        ), compute_prefix_stats(y[::-1])
        cross_products = np.correlate(np.append(y, np.zeros(max_lag)), y)[1:]
        correlation = (n_pairs * cross_products - head_sum * tail_sum) / np.sqrt(
            head_scaled_var * tail_scaled_var
        )
    return n_pairs, np.clip(correlation, -1, 1)
