"""Per-series hyperparameter search.

Each trial is a row. Hyperparameters are sampled by hashing the seed and trial ID, so a search is
reproducible and a smaller budget runs a prefix of a larger budget's trials.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from plugcast.cluster import materialize
from plugcast.functions.days import ascending_sequence
from plugcast.functions.draws import normal_draw, uniform_draw
from plugcast.model.fitting import PILOT_MODE, fit_models
from plugcast.model.scoring import filter_successful_models
from plugcast.model.spec import ModelSpec
from plugcast.schemas import SERIES_KEY

DEFAULT_TRIALS = 50

# A series with more trials than this is split across multiple tasks.
TRIALS_PER_TASK = 64

# History lengths vary by 100x; running more tasks than cores mitigates the skew.
TASKS_PER_CORE = 4


@dataclass(frozen=True)
class Range:
    """A numeric hyperparameter sampled uniformly or log-uniformly between two bounds."""

    low: float
    high: float
    log: bool = False

    def at(self, quantile: Column) -> Column:
        """Return the value at ``quantile`` (0 to 1) of the range."""
        if isinstance(self.low, int):
            value = F.floor(self.low + quantile * (self.high - self.low + 1)).cast(
                "int"
            )
        elif self.log:
            value = self.low * F.pow(self.high / self.low, quantile)
        else:
            value = self.low + quantile * (self.high - self.low)
        return F.least(value, F.lit(self.high))

    def near(self, value: Column, radius: float, *keys: Column | str) -> Column:
        """Perturb ``value`` with Gaussian noise scaled to ``radius`` times the range, reflected at the bounds."""
        if self.log:
            quantile = F.ln(value / self.low) / math.log(self.high / self.low)
        else:
            quantile = (value - self.low) / (self.high - self.low)
        return self.at(
            F.acos(F.cos(math.pi * (quantile + radius * normal_draw(*keys)))) / math.pi
        )


@dataclass(frozen=True)
class Choice:
    """A categorical hyperparameter sampled uniformly from ``values``."""

    values: tuple

    def at(self, quantile: Column) -> Column:
        return F.lit(list(self.values))[
            F.floor(quantile * len(self.values)).cast("int")
        ]

    def near(self, value: Column, radius: float, *keys: Column | str) -> Column:
        """Resample with probability ``2 * radius``; otherwise return ``value``."""
        should_resample = uniform_draw(*keys, F.lit("redraw")) < 2 * radius
        return F.when(should_resample, self.at(uniform_draw(*keys))).otherwise(value)


# Sampling distribution for each hyperparameter.
SEARCH_SPACE = {
    "changepoint_prior_scale": Range(0.005, 0.2, log=True),
    "seasonality_prior_scale": Range(0.5, 5.0, log=True),
    "holidays_prior_scale": Range(0.1, 5.0, log=True),
    "changepoint_range": Range(0.75, 0.95),
    "n_changepoints": Range(10, 30),
    "seasonality_mode": Choice(("additive", "multiplicative")),
    "yearly_seasonality": Choice((True, False)),
    "weekly_seasonality": Choice((True, False)),
    "daily_seasonality": Choice((True, False)),
}


def _draw_keys(seed: int, param_name: str) -> tuple[Column | str, ...]:
    return F.lit(seed), F.lit(param_name), "trial_id"


def with_trials(series: DataFrame, n_trials: int | Column, seed: int = 0) -> DataFrame:
    """Expand each row into ``n_trials`` random candidates with a zero-based ``trial_id``.

    All series use the same candidates, so trials are comparable across the network. The ``share`` column
    identifies one task's batch of trials. IDs are generated per batch to bound the array size in a row.
    """
    last_trial_id = F.lit(n_trials).cast("long") - 1
    series = series.withColumn(
        "share",
        F.explode(ascending_sequence(0, F.floor(last_trial_id / TRIALS_PER_TASK))),
    )
    batch_start = F.col("share") * TRIALS_PER_TASK
    trial_ids = F.explode(
        F.sequence(
            batch_start, F.least(batch_start + TRIALS_PER_TASK - 1, last_trial_id)
        )
    )
    settings = {
        name: space.at(uniform_draw(*_draw_keys(seed, name)))
        for name, space in SEARCH_SPACE.items()
    }
    return series.withColumn("trial_id", trial_ids).withColumns(settings)


def random_search(
    days: DataFrame,
    series: DataFrame,
    n_trials: int | Column = DEFAULT_TRIALS,
    seed: int = 0,
    spec: ModelSpec = ModelSpec(),
    split_by: Sequence[str] = (),
    **fit_options: bool | str,
) -> DataFrame:
    """Fit one model per row of ``series`` and random trial (Bergstra and Bengio, 2012).

    ``split_by`` and ``fit_options`` are passed to ``fit_models``.
    """
    if not (isinstance(n_trials, int) and n_trials <= TRIALS_PER_TASK):
        split_by = [*split_by, "share"]
    return fit_models(
        days, with_trials(series, n_trials, seed), spec, split_by, **fit_options
    ).drop("share")


def adaptive_search(
    days: DataFrame,
    series: DataFrame,
    n_trials: int = DEFAULT_TRIALS,
    seed: int = 0,
    spec: ModelSpec = ModelSpec(),
    radii: Sequence[float] = (0.25, 0.15, 0.08),
    n_parents: int = 3,
    keep: Callable[[DataFrame, str], DataFrame] = materialize,
) -> DataFrame:
    """Run an evolutionary search, using ``random_search`` for the first 40% of the trials.

    The remaining trials run in one ``generation`` per radius, sampled around each series' ``n_parents``
    best trials so far; ``parent_trial_id`` records the parent. ``keep`` materializes each generation
    under a name so later ones do not refit it. Child trials inherit the series' ``PILOT_MODE``.
    """
    series = series.withColumn(PILOT_MODE, F.lit(None).cast("array<double>"))
    generation_size = (3 * n_trials // 5) // len(radii)
    n_sampled = n_trials - generation_size * len(radii)
    lineage_cols = {"generation": F.lit(0), "parent_trial_id": F.lit(None).cast("long")}
    trials = keep(
        random_search(days, series.withColumns(lineage_cols), n_sampled, seed, spec),
        "generation-0",
    )
    for generation, radius in enumerate(radii if generation_size else (), start=1):
        parents = (
            filter_successful_models(trials)
            .withColumn("place", F.row_number().over(_rmse_rank_window()))
            .filter(F.col("place") <= n_parents)
            .withColumn("parents", F.count("*").over(Window.partitionBy(*SERIES_KEY)))
            .filter(F.col("place") <= generation_size)
        )
        child_ids = F.expr(
            f"explode(sequence({n_sampled}L + place - 1, {n_sampled + generation_size - 1}L, parents))"
        )
        candidates = parents.select(
            *series.columns,
            *SEARCH_SPACE,
            F.lit(generation).alias("generation"),
            F.col("trial_id").alias("parent_trial_id"),
            child_ids.alias("trial_id"),
        ).withColumns(
            {
                name: space.near(F.col(name), radius, *_draw_keys(seed, name))
                for name, space in SEARCH_SPACE.items()
            }
        )
        trials = trials.unionByName(
            keep(fit_models(days, candidates, spec), f"generation-{generation}")
        )
        n_sampled += generation_size
    return trials.drop(PILOT_MODE)


def _rmse_rank_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEY).orderBy(F.asc_nulls_last("rmse"), "trial_id")


def mark_best(trials: DataFrame) -> DataFrame:
    """Add ``is_best`` to flag each series' lowest in-sample RMSE, breaking ties by lowest trial ID."""
    return trials.withColumn("is_best", F.row_number().over(_rmse_rank_window()) == 1)


def best_models(trials: DataFrame) -> DataFrame:
    """Return the best trial per series. Rows include their coefficients, so no refit is needed.

    If all trials for a series failed, one of them is returned with its ``fit_error``.
    """
    return (
        trials.withColumn("place", F.row_number().over(_rmse_rank_window()))
        .filter("place = 1")
        .drop("place")
    )


def best_by_budget(trials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the best trials across all budgets, so smaller searches need not be run separately.

    A row is the best for budgets above its ``trial_id`` and up to ``max_trials`` (null if unbounded).
    """
    trial_window = Window.partitionBy(*keys).orderBy("trial_id")
    previous_best_rmse = F.min("rmse").over(
        trial_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        filter_successful_models(trials)
        .withColumn("to_beat", previous_best_rmse)
        .filter("to_beat IS NULL OR rmse < to_beat")
        .withColumn("max_trials", F.lead("trial_id").over(trial_window))
        .drop("to_beat")
    )
