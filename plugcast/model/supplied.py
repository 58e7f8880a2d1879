"""External regressors and seasonality conditions from a user-supplied table, such as tariffs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from plugcast.cluster import hint_shuffle_join
from plugcast.functions.hours import DAY_HOURS
from plugcast.model.spec import ModelSpec
from plugcast.operators.keyed import lookup_join
from plugcast.schemas import SERIES_KEY, SERIES_DAY_KEY, STATION


def with_external_regressors(
    days: DataFrame, external_df: DataFrame | None, spec: ModelSpec
) -> DataFrame:
    """Add an array of hourly values for each column that ``spec`` requires from ``external_df``.

    The table is daily (``std_date``) or hourly (``ds``) and may include any of the series key columns.
    Without them, values apply to the whole network. The job fails if any hour in ``days`` has a missing,
    conflicting or non-finite value, or if a condition is neither true nor false.
    """
    if not spec.supplied:
        return days
    types = (
        {field.name: field.dataType for field in external_df.schema}
        if external_df
        else {}
    )
    invalid_cols = [
        name
        for name in spec.supplied
        if not isinstance(types.get(name), NumericType | BooleanType)
    ]
    if invalid_cols:
        raise ValueError(
            f"the supplied table has no numeric or boolean columns {invalid_cols}"
        )

    keys = [name for name in SERIES_KEY if name in types]
    is_hourly = "ds" in types
    values = {
        column: F.struct("*")[name].cast("double")
        for name, column in spec.supplied.items()
    }
    projected = external_df.select(
        *keys,
        F.col("ds" if is_hourly else "std_date").cast("date").alias("std_date"),
        (F.hour("ds") if is_hourly else F.lit(0)).alias("hour"),
        *(value.alias(column) for column, value in values.items()),
    )
    by_day = projected.groupBy(*keys, "std_date").agg(
        *(_aggregate_day_value(name, is_hourly).alias(name) for name in values)
    )
    if set(keys) & set(STATION):
        # Avoid a broadcast: slowly changing values compress to small files, even with a row per series and day.
        by_day = hint_shuffle_join(by_day)
    days = lookup_join(days, by_day, [*keys, "std_date"], null_safe=True)
    if not is_hourly:
        days = days.withColumns(
            {name: F.array_repeat(name, DAY_HOURS) for name in values}
        )
    return days.withColumns(
        {
            column: _validate_regressor(name, spec)
            for name, column in spec.supplied.items()
        }
    )


def _aggregate_day_value(column: str, is_hourly: bool) -> Column:
    """Aggregate a day's rows to one value, or to an hourly array. Conflicting values become null."""

    def unique_or_null(value: Column) -> Column:
        return F.when(F.min(value) == F.max(value), F.min(value))

    if not is_hourly:
        return unique_or_null(F.col(column))
    return F.array(
        *(
            unique_or_null(F.when(F.col("hour") == hour, F.col(column)))
            for hour in range(DAY_HOURS)
        )
    )


def _validate_regressor(name: str, spec: ModelSpec) -> Column:
    hourly_values = F.col(spec.supplied[name])
    if any(seasonality.condition == name for seasonality in spec.extra_seasonalities):
        is_valid = F.forall(hourly_values, lambda value: value.isin(0, 1))
        reason = "is neither true nor false"
    else:
        is_valid = F.forall(hourly_values, lambda value: F.abs(value) < float("inf"))
        reason = "lacks a single value"
    error_message = F.concat_ws(" ", F.lit(f"{name!r} {reason} for"), *SERIES_DAY_KEY)
    return F.when(is_valid, hourly_values).otherwise(F.raise_error(error_message))
