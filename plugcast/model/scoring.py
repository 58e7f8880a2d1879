"""Score a table of models with native column expressions, avoiding per-row Python execution.

Failed fits are not filtered out: their hourly rows have a null ``yhat`` and keep their ``fit_error``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugcast.cluster import repartition_for_compute
from plugcast.functions.days import calendar_features, ascending_sequence
from plugcast.functions.hours import DAY_HOURS, WEEK_HOURS, zero_day_array
from plugcast.model.spec import ModelSpec
from plugcast.operators.holidays import with_holiday_labels
from plugcast.operators.keyed import null_safe_join
from plugcast.operators.series import LAG_DAYS, downsample_future_hours, to_hours
from plugcast.schemas import SERIES_KEY


def get_stored_spec(models: DataFrame) -> ModelSpec:
    """Return the spec that a stored model table was fitted with."""
    specs = models.select("model_spec").distinct().take(2)
    if len(specs) > 1:
        raise ValueError(
            "the table mixes models of different specs; score them separately"
        )
    return ModelSpec.from_json(specs[0].model_spec) if specs else ModelSpec()


def filter_successful_models(models: DataFrame) -> DataFrame:
    """Return the models that were fitted without error."""
    return models.filter("fit_error IS NULL")


def last_history_day() -> Column:
    """Return the last date in a model's training history."""
    return F.expr(f"date_add(first_day, int((n_hours - 1) div {DAY_HOURS}))")


def join_models(
    days: DataFrame, models: DataFrame, null_safe: bool = False
) -> DataFrame:
    """Join daily rows to models on the series key. Set ``null_safe`` if a series' type may be null."""
    # Use a sort-merge join: both sides grow with the network, and days is already partitioned and sorted by series.
    models = models.hint("merge")
    return (
        null_safe_join(days, models, SERIES_KEY)
        if null_safe
        else days.join(models, SERIES_KEY)
    )


def build_horizon_days(
    models: DataFrame,
    calendar: DataFrame,
    end_date: Column,
    keys: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Explode each model into one row per forecast day through ``end_date``, ready for ``score``.

    Lags come from the model's stored ``last_week``, which avoids rereading the history.
    Models must have been trained on complete days. Because each expands into many rows, they are first
    repartitioned across all cores by their identifying ``keys``.
    """
    days_ahead = F.col("days_ahead")
    days = repartition_for_compute(models, keys).withColumn(
        "days_ahead",
        F.explode(ascending_sequence(1, F.datediff(end_date, last_history_day()))),
    )
    lags = {
        name: F.when(
            days_ahead <= lag_days,
            F.slice("last_week", (days_ahead - lag_days - 1) * DAY_HOURS, DAY_HOURS),
        ).otherwise(zero_day_array())
        for name, lag_days in LAG_DAYS.items()
    }
    null_array = F.lit(None).cast("array<double>")
    days = days.withColumns(
        {
            "std_date": F.date_add(last_history_day(), days_ahead),
            "y": null_array,
            **lags,
        }
    )
    return with_holiday_labels(days, calendar)


def hours_ahead() -> Column:
    """Return the forecast lead time, in hours since the model's last training hour."""
    return F.expr("t - n_hours + 1")


def score(
    days: DataFrame,
    spec: ModelSpec = ModelSpec(),
    mask_future_lags: bool = False,
    step_hours: int = 1,
) -> DataFrame:
    """Generate hourly predictions from daily rows joined to their models.

    Adds ``ds``, ``t`` (hours since the model's first day), ``trend``, one ``season_<name>`` per
    seasonality, ``holidays``, ``regressors`` and the unclamped ``yhat``. ``effect`` sums the components
    that inherit the model's seasonality mode, which excludes seasonalities that set their own.

    With ``mask_future_lags``, lags that fall after the training history are 0, as in a real forecast.
    ``step_hours`` sets the interval between future rows, whose lags are measured in rows rather than hours.
    """
    # Unpack the weights into non-nullable columns once per daily row. This keeps the generated code
    # for hourly rows small enough for the JVM to compile.
    weights = {
        f"{name}_{i}": F.expr(f"coalesce(wave_{name}s[{i}], 0d)")
        for name in ["amplitude", "phase"]
        for i in range(len(spec.waves))
    }
    holidays = F.expr(
        "aggregate(labels, 0d, (total, label) -> total + coalesce(holiday_weights[label], 0d))"
    )
    midnight = F.expr(f"coalesce(datediff(std_date, first_day), 0) * {DAY_HOURS}L")
    days = days.withColumns(
        {**calendar_features(), **weights, "holidays": holidays, "t": midnight}
    )
    hours = to_hours(days, "y", *LAG_DAYS, *spec.supplied.values()).withColumn(
        "t", F.expr("t + hour")
    )
    if step_hours != 1:
        lags = {name: _lag_value(name, step_hours) for name in LAG_DAYS}
        hours = downsample_future_hours(hours, hours_ahead(), step_hours).withColumns(
            lags
        )
    if mask_future_lags:
        hours = hours.withColumns(
            {
                name: F.expr(f"if(t - {lag_days * DAY_HOURS} < n_hours, {name}, 0d)")
                for name, lag_days in LAG_DAYS.items()
            }
        )
    components = {**_seasonal_components(spec), "regressors": _regressor_effect(spec)}
    mode_overrides = {
        f"season_{name}": season.mode
        for name, season in spec.cycles.items()
        if season.mode
    }
    override_terms = (
        F.expr(name if mode == "additive" else f"trend * {name}")
        for name, mode in mode_overrides.items()
    )
    effect_cols = [
        name for name in ["holidays", *components] if name not in mode_overrides
    ]
    return (
        hours.withColumn("segment", _trend_segment_index())
        .withColumns({"trend": _trend(spec), **components})
        .withColumn("effect", F.expr(" + ".join(effect_cols)))
        .withColumn(
            "yhat",
            sum(
                override_terms, F.col("trend") + F.col("effect") * minutes_per_effect()
            ),
        )
        .drop(*weights, "segment")
    )


def external_regressor_effect(spec: ModelSpec, name: str) -> Column:
    """Return the contribution of external regressor ``name`` to an hourly prediction, in minutes."""
    column = spec.supplied[name]
    i = spec.regressor_columns.index(column)
    return (
        F.expr(f"regressor_weights[{i}] * ({column} - regressor_centres[{i}])")
        * minutes_per_effect()
    )


def minutes_per_effect() -> Column:
    """Return the factor that converts ``effect`` to minutes for a scored hour."""
    return F.expr("if(seasonality_mode = 'multiplicative', trend, 1d)")


def _lag_value(name: str, step_hours: int) -> Column:
    index = (
        WEEK_HOURS
        - 1
        + (hours_ahead() / step_hours).cast("int")
        - LAG_DAYS[name] * DAY_HOURS
    )
    return F.when(
        hours_ahead() > 0, F.coalesce(F.get("last_week", index), F.lit(0.0))
    ).otherwise(F.col(name))


def _trend_segment_index() -> Column:
    # Knots are evenly spaced up to rounding, and the trend is continuous at each knot.
    last = "(size(knot_hours) - 1)"
    return F.expr(
        f"int(least({last}, greatest(t, 0) * {last} div greatest(knot_hours[{last}], 1)))"
    )


def _trend(spec: ModelSpec) -> Column:
    linear = F.expr(
        "knot_levels[segment] + knot_slopes[segment] * (t - knot_hours[segment])"
    )
    return (
        F.col("cap_minutes") / (1 + F.exp(-linear))
        if spec.growth == "logistic"
        else linear
    )


def _seasonal_components(spec: ModelSpec) -> dict[str, Column]:
    fourier_terms: dict[str, list[str]] = {}
    for i, (name, angular_freq) in enumerate(spec.waves):
        term = f"amplitude_{i} * coalesce(cos({angular_freq!r}d * t - phase_{i}), 0d)"
        fourier_terms.setdefault(name, []).append(term)
    sums = {name: " + ".join(terms) for name, terms in fourier_terms.items()}
    sums |= {
        name: f"if({column} = 1, {sums[name]}, 0d)"
        for name, column in spec.condition_columns.items()
    }
    return {f"season_{name}": F.expr(total) for name, total in sums.items()}


def _regressor_effect(spec: ModelSpec) -> Column:
    terms = (
        f"get(regressor_weights, {i}) * {name}"
        for i, name in enumerate(spec.regressor_columns)
    )
    return F.expr(" + ".join(["regressor_offset", *terms]))
