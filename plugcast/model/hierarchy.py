"""Hierarchical forecast reconciliation across series, operators and the network.

Every node of the hierarchy is forecast from its own history. The forecasts are then reconciled by
weighted least squares (Wickramasuriya, Athanasopoulos and Hyndman, 2019). On a tree this needs no matrix:
totals are aggregated bottom-up, and each parent-child discrepancy is distributed top-down in proportion to variance.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugcast.cluster import materialize, hint_shuffle_join
from plugcast.functions.hours import zero_day_array, sum_by_hour
from plugcast.model.forecast import Forecaster, credibility_weight, forecast_recursively
from plugcast.schemas import SERIES_KEY, SERIES_DAY_KEY

_NETWORK_HOUR_KEYS = ["chrgr_typ", "ds"]
_OPERATOR_HOUR_KEYS = ["busi_id", *_NETWORK_HOUR_KEYS]


def reconciled_forecast(
    daily: DataFrame,
    capacity: DataFrame,
    calendar: DataFrame,
    cutoff: date,
    end_date: date,
) -> DataFrame:
    """Return each node's ``base`` forecast and reconciled ``yhat`` for the hours after ``cutoff``.

    ``daily`` must end on or before the cutoff. Operator rows have a null ``sta_id``; network rows have both IDs null.
    Series that stopped reporting count as zero demand up to the cutoff, so all nodes share the same horizon.
    """
    daily = materialize(daily.select(*SERIES_DAY_KEY, "y"), "history")
    series = capacity.join(daily.select(*SERIES_KEY).distinct(), SERIES_KEY)
    padded_daily = daily.union(
        series.select(*SERIES_KEY, F.lit(cutoff), zero_day_array())
    )
    nodes = _aggregate_all_levels(series, [], F.sum("cap_minutes").alias("cap_minutes"))
    histories = _aggregate_all_levels(
        padded_daily, ["std_date"], sum_by_hour("y").alias("y")
    )

    forecaster = Forecaster(nodes, histories, calendar)
    forecasts = forecast_recursively(
        forecaster.horizon(end_date), forecaster.spec, carry=["rmse", "n_hours"]
    )
    # Models overfit short histories and extrapolate poorly, so count part of their forecast as error.
    variance = (
        F.col("rmse") ** 2
        + ((1 - credibility_weight(F.col("n_hours"))) ** 2 * F.col("yhat")) ** 2
    )
    forecasts = forecasts.select(
        *SERIES_KEY, "ds", F.col("yhat").alias("base"), variance.alias("variance")
    )
    return reconcile(materialize(forecasts, "base-forecasts"))


def reconcile(forecasts: DataFrame) -> DataFrame:
    """Reconcile hourly ``base`` forecasts using their ``variance``, adding ``level``, ``n_series`` and ``yhat``.

    Series forecasts are floored at zero, and higher levels are the sums of their series. A node with no
    base forecast does not affect the reconciliation; if it is a series, it counts as zero.
    """
    series = forecasts.filter("sta_id IS NOT NULL")
    operators = _join_child_totals(
        forecasts.filter("sta_id IS NULL AND busi_id IS NOT NULL"),
        series,
        _OPERATOR_HOUR_KEYS,
    )
    operator_estimates = operators.selectExpr(
        *_NETWORK_HOUR_KEYS,
        "parts + parts_variance * pull AS base",
        "parts_variance * give AS variance",
    )
    network = _join_child_totals(
        forecasts.filter("busi_id IS NULL"), operator_estimates, _NETWORK_HOUR_KEYS
    )
    adjustments = operators.join(
        network.selectExpr(*_NETWORK_HOUR_KEYS, "pull AS network_pull"),
        _NETWORK_HOUR_KEYS,
    )
    adjustments = adjustments.selectExpr(
        *_OPERATOR_HOUR_KEYS, "pull + give * network_pull AS pull"
    )
    yhat = F.expr("if(pull IS NULL, NULL, greatest(base + variance * pull, 0d))")
    reconciled = series.join(
        hint_shuffle_join(adjustments), _OPERATOR_HOUR_KEYS, "left"
    ).withColumn("yhat", yhat)

    # Series rows make up nearly all of the output and are already final, so only parent levels are grouped.
    n_series = F.count(F.when(F.isnotnull("pull"), F.col("sta_id"))).alias("n_series")
    totals = reconciled.groupingSets(
        [_OPERATOR_HOUR_KEYS, _NETWORK_HOUR_KEYS], *_OPERATOR_HOUR_KEYS
    )
    totals = totals.agg(n_series, F.sum("yhat").alias("yhat")).filter("n_series > 0")
    parents = totals.unionByName(
        forecasts.filter("sta_id IS NULL"), allowMissingColumns=True
    ).groupBy(*SERIES_KEY, "ds")
    parents = parents.agg(
        *(F.max(name).alias(name) for name in ("n_series", "base", "yhat"))
    )
    nodes = parents.union(
        reconciled.withColumn("n_series", F.expr("nvl2(pull, 1L, NULL)")).select(
            parents.columns
        )
    )
    level = (
        F.when(F.isnull("busi_id"), "network")
        .when(F.isnull("sta_id"), "operator")
        .otherwise("series")
    )
    return nodes.select(level.alias("level"), "*")


def _aggregate_all_levels(
    df: DataFrame, keys: list[str], *agg_exprs: Column
) -> DataFrame:
    grouping_sets = [
        [*ids, "chrgr_typ", *keys] for ids in (["busi_id", "sta_id"], ["busi_id"], [])
    ]
    return df.groupingSets(grouping_sets, *SERIES_KEY, *keys).agg(*agg_exprs)


def _join_child_totals(
    parents: DataFrame, children: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join each parent to its children's totals, and add ``pull`` (the adjustment per unit of child variance)
    and ``give`` (the fraction of a higher-level adjustment that is passed down to the children).
    """
    totals = children.groupBy(*join_keys).agg(
        F.sum("base").alias("parts"), F.sum("variance").alias("parts_variance")
    )
    return parents.join(totals, join_keys).selectExpr(
        *totals.columns,
        "coalesce(try_divide(base - parts, parts_variance + variance), 0d) AS pull",
        "coalesce(try_divide(variance, parts_variance + variance), 1d) AS give",
    )
