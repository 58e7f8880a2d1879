"""A pooled day-ahead model for the whole network, so new stations benefit from other stations' data.

Every feature is a historical average of the same series at the same hour, in minutes. One set of
weights for these averages therefore applies at any scale, from a single charger to a depot.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugcast.cluster import repartition_for_compute
from plugcast.functions.days import calendar_features
from plugcast.functions.hours import DAY_HOURS, fill_null_hours, hour_array
from plugcast.operators.holidays import with_holiday_labels
from plugcast.operators.series import (
    LAG_DAYS,
    series_day_window,
    get_day_bounds,
    fill_gaps,
    to_hours,
    with_lags,
)
from plugcast.schemas import SERIES_KEY, SERIES_DAY_KEY

# Window for each moving average: (extra partition columns, number of preceding rows).
AVERAGES = {
    "recent_days": ([], "7"),
    "like_days": (["is_weekend"], "UNBOUNDED"),
    "like_weekdays": (["is_weekend", "weekday"], "4"),
}

# The weight of each basis is a linear combination of these series-level and day-level features.
MODIFIERS = [
    "1d",
    "1 / sqrt(chrgr_cnt)",
    "1 / sqrt(age_days)",
    "double(is_holiday AND chrgr_typ = 'S')",
    "double(is_holiday AND chrgr_typ != 'S')",
]

# Hourly arrays combined into a prediction. ``newcomer`` is a flat cold-start term that decays with series age.
BASES = [*AVERAGES, *LAG_DAYS, "newcomer"]

# With little or no data the model falls back on the first basis. The weight is in squared minutes.
_PRIOR_WEIGHT = 3600.0
# Sentinel cell index for the skipped-day count, emitted alongside the normal equations.
_SKIPPED = -1
# A task sorts its daily rows once per moving average, using about 3 KB of memory per row.
_DAYS_PER_TASK = 100_000


def pooled_features(
    daily: DataFrame, capacity: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Build daily rows with the target ``y`` and all features available one day ahead.

    Counts the days first, including gaps, so task count scales with the network and task size stays bounded.
    """
    n_days = (
        get_day_bounds(daily)
        .agg(F.sum(F.datediff("last_day", "first_day") + 1))
        .first()[0]
        or 0
    )
    daily = repartition_for_compute(
        daily.select(*SERIES_DAY_KEY, "y"),
        SERIES_KEY,
        min_tasks=-(-n_days // _DAYS_PER_TASK),
    )
    days = with_lags(fill_gaps(daily)).withColumns(
        {**calendar_features(), "age_days": F.row_number().over(series_day_window())}
    )
    # When a series has too little history for an average, fall back to the previous feature.
    fallback = "prev_day"
    for name, (partition_cols, lookback) in AVERAGES.items():
        window_spec = (
            f"PARTITION BY {', '.join([*SERIES_KEY, *partition_cols])} ORDER BY std_date "
            f"ROWS BETWEEN {lookback} PRECEDING AND 1 PRECEDING"
        )
        means = hour_array(f"avg(y[{{hour}}]) OVER ({window_spec})")
        days = days.withColumn(name, means).withColumn(
            name, fill_null_hours(name, fallback)
        )
        fallback = name
    return with_holiday_labels(days.join(capacity, SERIES_KEY), calendar).selectExpr(
        *SERIES_DAY_KEY,
        "y",
        *AVERAGES,
        *LAG_DAYS,
        f"array_repeat(chrgr_cnt / age_days, {DAY_HOURS}) AS newcomer",
        f"array({', '.join(MODIFIERS)}) AS modifiers",
    )


@dataclass(frozen=True)
class PooledModel:
    """A linear model with one weight per modifier for each of ``BASES``.

    ``skipped_days`` counts the training days excluded because they contain a non-finite value.
    """

    weights: list[list[float]]
    skipped_days: int = field(default=0, compare=False)

    @classmethod
    def train(cls, features: DataFrame, before: date) -> "PooledModel":
        """Fit a ridge regression on the hourly values of all series before the cutoff date.

        Tasks aggregate the normal equations in one pass; only that small matrix is collected to the driver.
        """
        training = features.filter(F.col("std_date") < before).select(
            "y", *BASES, "modifiers"
        )
        partial_sums = training.mapInArrow(
            _normal_equations, "cell bigint, part double"
        )
        sums = dict(partial_sums.groupBy("cell").sum("part").collect())
        size = len(BASES) * len(MODIFIERS)
        equations = np.reshape(
            [sums.get(cell, 0.0) for cell in range(size * (size + 1))], (size, -1)
        )
        prior = _PRIOR_WEIGHT * np.eye(size)
        weights = np.linalg.solve(
            equations[:, :-1] + prior, equations[:, -1] + prior[0]
        )
        # Summation order is nondeterministic, so round the weights to make reruns reproducible.
        return cls(
            weights.round(6).reshape(len(BASES), -1).tolist(),
            int(sums.get(_SKIPPED, 0)),
        )

    def predict(self, features: DataFrame) -> DataFrame:
        """Return ``y`` and the non-negative prediction ``yhat`` for every hour of ``features``.

        Non-finite features, such as an average over an infinite reading, are treated as 0.
        """
        basis_weights = {
            f"{name}_share": F.expr(
                " + ".join(f"{w!r}d * modifiers[{i}]" for i, w in enumerate(weights))
            )
            for name, weights in zip(BASES, self.weights)
        }
        total = " + ".join(
            f"{name}_share * if(abs({name}) < double('inf'), {name}, 0d)"
            for name in BASES
        )
        hours = to_hours(features.withColumns(basis_weights), "y", *BASES)
        return hours.selectExpr(
            *SERIES_KEY, "ds", "y", f"greatest({total}, 0d) AS yhat"
        )


def _normal_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the flattened ``[X'X, X'y]`` for each batch. ``X`` has one column per basis-modifier pair."""
    for batch in batches:
        *arrays, modifiers = (
            batch[name].flatten().to_numpy().reshape(len(batch), -1)
            for name in [*BASES, "y", "modifiers"]
        )
        # Zero out days with non-finite values so one series cannot corrupt the shared weights.
        hours = np.stack(arrays, axis=1)
        is_invalid = ~np.isfinite(hours).all(axis=(1, 2))
        hours[is_invalid] = 0
        products = hours[:, :-1] @ hours.mT
        xx = np.einsum(
            "dab,dm,dn->ambn", products[..., :-1], modifiers, modifiers, optimize=True
        )
        xy = (products[..., -1].T @ modifiers).ravel()
        cells = np.column_stack([xx.reshape(len(xy), -1), xy]).ravel()
        partial_sums = np.append(is_invalid.sum(), cells)
        yield pa.record_batch(
            {"cell": np.arange(_SKIPPED, len(cells)), "part": partial_sums}
        )
