"""Distributed model fitting: turns a DataFrame of candidates into a DataFrame of fitted models.

A *candidate* describes one fit: a series with the nine ``Settings`` columns, an optional
``cutoff`` (the last training hour) and, for a logistic trend, ``cap_minutes``. Its model row
keeps those columns and adds ``MODEL_FIELDS``, which hold everything needed for scoring.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import asdict, fields
from datetime import date, datetime, time, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from plugcast.cluster import repartition_for_compute
from plugcast.functions.days import calendar_features
from plugcast.functions.hours import DAY_HOURS, WEEK_HOURS
from plugcast.model import solver
from plugcast.model.design import DesignMatrix, pack_day_array
from plugcast.model.spec import SEASONALITY_MODES, REGRESSORS, ModelSpec, Settings
from plugcast.operators.holidays import with_holiday_labels
from plugcast.operators.keyed import null_safe_join
from plugcast.operators.series import fill_gaps, with_lags
from plugcast.schemas import SERIES_KEY, SERIES_DAY_KEY

SETTING_NAMES = [field.name for field in fields(Settings)]

# Hours are offsets from midnight on first_day, and the history spans n_hours. Weights are in
# minutes, or fractions of the trend in multiplicative mode. A logistic model's levels and slopes are
# logits of the fraction of capacity. fit_status is converged, not_converged (the solver hit its iteration
# limit or stalled), constant (constant history), mean (no fit beat the mean) or failed (see fit_error).
MODEL_FIELDS = pa.schema(
    {
        "first_day": pa.date32(),
        "n_hours": pa.int64(),
        "rmse": pa.float64(),
        "fit_status": pa.string(),
        "fit_error": pa.string(),
        "knot_hours": pa.list_(pa.int64()),
        "knot_levels": pa.list_(pa.float64()),
        "knot_slopes": pa.list_(pa.float64()),
        "wave_amplitudes": pa.list_(pa.float64()),
        "wave_phases": pa.list_(pa.float64()),
        "holiday_weights": pa.map_(pa.string(), pa.float64()),
        "regressor_weights": pa.list_(pa.float64()),
        "regressor_centres": pa.list_(pa.float64()),
        "regressor_offset": pa.float64(),
        "last_week": pa.list_(pa.float64()),
    }
)

_SQL_TYPES = {float: "double", int: "int", str: "string", bool: "boolean"}
# DDL schema of a model row, excluding the series key and any candidate-specific columns.
MODEL_COLUMNS = ", ".join(
    [
        *(f"{field.name} {_SQL_TYPES[field.type]}" for field in fields(Settings)),
        *(
            f"{field.name} {field.dataType.simpleString()}"
            for field in from_arrow_schema(MODEL_FIELDS)
        ),
        "model_spec string",
    ]
)

# A multiplicative posterior can be multimodal, so each such fit is initialised twice: from a flat trend
# and from the trend of a pilot fit with these mid-range settings. The more probable solution is kept.
_PILOT_SETTINGS = Settings(0.03, 1.6, 0.7, seasonality_mode="multiplicative")

# Optional array<double> candidate column that is populated with the pilot fit's noise and trend. Later
# candidates with the same history and spec can pass it in to avoid refitting the pilot.
PILOT_MODE = "pilot_mode"

# Approximate limit on the number of values (128 MB) in the per-knot moment sums of one batch of trials.
_BATCH_CELLS = 2**24


def build_model_days(
    daily: DataFrame,
    calendar: DataFrame,
    end_date: date | None = None,
    start_date: date | None = None,
    fill_missing: bool = True,
    tasks_per_core: int = 1,
) -> DataFrame:
    """Build the daily rows used for training and scoring, with lags and holiday labels.

    Future days extend through ``end_date``. Days before ``start_date`` are dropped, as are unreported days
    if ``fill_missing`` is false; lags are then computed over the remaining rows. Gap filling, lags,
    fitting and the join to the models all reuse a single shuffle by series.
    """
    days = fill_gaps(
        repartition_for_compute(
            daily.select(*SERIES_DAY_KEY, "y"), SERIES_KEY, tasks_per_core
        ),
        end_date,
    )
    if start_date is not None:
        days = days.where(F.col("std_date") >= start_date)
    return with_holiday_labels(
        with_lags(days if fill_missing else days.where("NOT is_gap")), calendar
    )


def with_settings(series: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Add ``settings`` as literal columns, turning each row into a candidate."""
    return series.withColumns(
        {name: F.lit(value) for name, value in asdict(settings).items()}
    )


def fit_models(
    days: DataFrame,
    candidates: DataFrame,
    spec: ModelSpec = ModelSpec(),
    split_by: Sequence[str] = (),
    null_safe: bool = False,
    leaders_only: bool = False,
    ends_on: str | None = None,
) -> DataFrame:
    """Fit every candidate whose series has history in ``days``.

    A series' candidates are fitted together, so its history is shuffled and aggregated once. If there may
    be many, list candidate columns in ``split_by`` to distribute them across tasks, and set ``null_safe``
    if a series' type may be null. A failed fit returns a row with ``fit_error`` and a null ``rmse`` without
    affecting other fits. With ``leaders_only``, each task returns only the trials that improve on all its
    earlier ones, since no others can be selected under any trial budget. If a ``split_by`` column holds the
    last day of its candidates' history, pass it as ``ends_on`` to avoid replicating later days.
    """
    keys = [*SERIES_KEY, *split_by]
    input_cols = dict.fromkeys(
        ["y", *spec.regressor_columns, *spec.condition_columns.values()]
    )
    history = days.where("y IS NOT NULL").withColumns(calendar_features())
    history = history.select(
        *SERIES_DAY_KEY,
        "labels",
        *(pack_day_array(REGRESSORS.get(x, x)).alias(x) for x in input_cols),
    )
    if split_by:
        splits = candidates.select(*keys).distinct()
        replicated = (
            null_safe_join(history, splits, SERIES_KEY)
            if null_safe
            else history.join(splits, SERIES_KEY)
        )
        if ends_on:
            replicated = replicated.where(F.col("std_date") <= F.col(ends_on))
        history = repartition_for_compute(replicated, keys, tasks_per_core=2)

    def fit_group(days: pa.Table, candidates: pa.Table) -> pa.Table:
        if not days.num_rows or not candidates.num_rows:
            return pa.table({})
        return _fit_series(days, candidates, spec, leaders_only)

    # toDF assigns new column IDs, avoiding self-join ambiguity when both sides share lineage.
    grouped = [df.toDF(*df.columns).groupBy(*keys) for df in (history, candidates)]
    schema = StructType(
        [*candidates.schema.toNullable(), *from_arrow_schema(MODEL_FIELDS)]
    )
    models = grouped[0].cogroup(grouped[1]).applyInArrow(fit_group, schema)
    return models.withColumn("model_spec", F.lit(spec.to_json()))


def _filter_running_best(trials: pa.Table) -> pa.Table:
    running_min = np.minimum.accumulate(trials["rmse"].fill_null(math.inf).to_numpy())
    return trials.filter(np.append(True, running_min[1:] < running_min[:-1]))


def _fit_series(
    days: pa.Table, candidates: pa.Table, spec: ModelSpec, leaders_only: bool
) -> pa.Table:
    days = days.sort_by("std_date")
    if leaders_only:
        candidates = candidates.sort_by("trial_id")
    first_day = days["std_date"][0].as_py()
    last_day = days["std_date"][-1].as_py()
    total_hours = ((last_day - first_day).days + 1) * DAY_HOURS
    models, trial_groups = [], defaultdict(list)
    for candidate in candidates.to_pylist():
        model = {"first_day": first_day, "n_hours": total_hours}
        if candidate.get("cutoff"):
            elapsed = candidate["cutoff"] - datetime.combine(first_day, time())
            model["n_hours"] = min(
                max(elapsed // timedelta(hours=1) + 1, 0), total_hours
            )
        try:
            settings = Settings(*(candidate[name] for name in SETTING_NAMES))
            pilot = tuple(candidate.get(PILOT_MODE) or ())
            trial_groups[model["n_hours"], candidate.get("cap_minutes"), pilot].append(
                (model, settings)
            )
        except ValueError as error:
            model |= _failure_result(error)
        models.append(model)
    for (n_hours, cap, pilot), group in trial_groups.items():
        pending_models, settings = zip(*group)
        fits = _fit_with_failure_isolation(
            days, n_hours, spec, settings, cap, pilot, leaders_only
        )
        for model, fit in zip(pending_models, fits):
            model |= fit
    if PILOT_MODE in candidates.column_names:
        pilots = pa.array(
            [model.get(PILOT_MODE) for model in models], candidates[PILOT_MODE].type
        )
        candidates = candidates.set_column(
            candidates.column_names.index(PILOT_MODE), PILOT_MODE, pilots
        )
    fitted = pa.Table.from_pylist(models, MODEL_FIELDS)
    names = [*candidates.column_names, *fitted.column_names]
    result = pa.table([*candidates.columns, *fitted.columns], names=names)
    return _filter_running_best(result) if leaders_only else result


def _fit_with_failure_isolation(
    days: pa.Table,
    n_hours: int,
    spec: ModelSpec,
    trials: Sequence[Settings],
    cap: float | None,
    pilot: tuple,
    leaders_only: bool,
) -> list[dict]:
    """Fit the trials as a batch, bisecting on error so that failing trials do not affect the rest."""
    try:
        with np.errstate(over="raise", invalid="raise", divide="raise"):
            fitter = HistoryFitter(DesignMatrix(days, n_hours, spec), spec, pilot)
            return [
                fit | {PILOT_MODE: fitter.pilot}
                for fit in fitter.fit_all(trials, cap, leaders_only)
            ]
    except (ValueError, ArithmeticError) as error:
        if len(trials) == 1:
            return [_failure_result(error)]
    halves = (trials[: len(trials) // 2], trials[len(trials) // 2 :])
    left, right = (
        _fit_with_failure_isolation(days, n_hours, spec, half, cap, pilot, leaders_only)
        for half in halves
    )
    return left + right


def _failure_result(error: Exception) -> dict:
    return {"fit_status": "failed", "fit_error": f"{type(error).__name__}: {error}"}


class HistoryFitter:
    """Fits models to one history. Each fit depends only on its own settings, not on the other trials.

    ``pilot`` is the history's ``PILOT_MODE`` value. If empty, it is computed when a fit first needs it.
    """

    def __init__(
        self, design: DesignMatrix, spec: ModelSpec, pilot: tuple[float, ...] = ()
    ):
        self.design = design
        self.spec = spec
        self.pilot = pilot
        self.mean = design.minutes.mean / design.scale
        self.variance = design.minutes.squares / design.n_rows / design.scale**2
        self.last_week = design.last_minutes(WEEK_HOURS)
        n_other_terms = len(spec.regressor_columns) + len(design.labels)
        self._term_counts = np.array([2] * len(spec.waves) + [n_other_terms])
        self._scaled = {mode: self._scaled_terms(mode) for mode in SEASONALITY_MODES}
        self._knot_cache: dict[tuple[int, int], np.ndarray] = {}
        self._pilot_knots = self._knots(_PILOT_SETTINGS)

    def fit(self, settings: Settings, cap: float | None) -> dict:
        """Fit one model and return its ``MODEL_FIELDS``."""
        return self.fit_all([settings], cap)[0]

    def fit_all(
        self, trials: Sequence[Settings], cap: float | None, leaders_only: bool = False
    ) -> list[dict]:
        """Fit the trials in batches, which is faster than one at a time, and return their ``MODEL_FIELDS``.

        With ``leaders_only``, all are still fitted, but any that do not lower the best error so far return ``{}``.
        """
        if self.spec.growth == "linear":
            cap = None
        elif not (cap or 0) > 0:
            raise ValueError("a logistic trend needs a positive cap_minutes")
        if not self.variance:
            return [self._model(settings, cap, None) for settings in trials]
        best_modes = {
            settings: min(modes, key=lambda mode: mode.cost)
            for batch in self._batches(trials)
            for settings, modes in zip(
                batch, self._search(self._form(batch, cap), batch, cap)
            )
        }
        fits, best_error = [], math.inf
        for settings in trials:
            mode = best_modes[settings]
            should_skip = leaders_only and mode.squared_error >= best_error
            fits.append({} if should_skip else self._model(settings, cap, mode))
            best_error = min(best_error, mode.squared_error)
        return fits

    def _batches(self, trials: Sequence[Settings]) -> Iterator[list[Settings]]:
        """Deduplicate the trials and yield batches that can share a ``ModelForm``."""
        groups = defaultdict(list)
        cells_per_knot = 2 * self.design.n_dense * self.design.width
        for settings in dict.fromkeys(trials):
            groups[
                settings.seasonality_mode, solver.padded_size(self._knots(settings))
            ].append(settings)
        for (_, size), group in groups.items():
            batch_size = max(_BATCH_CELLS // (size * cells_per_knot), 1)
            yield from (
                group[first : first + batch_size]
                for first in range(0, len(group), batch_size)
            )

    def _model(
        self, settings: Settings, cap: float | None, mode: solver.Point | None
    ) -> dict:
        """Convert a posterior mode from scaled units to minutes and hours. ``mode`` is None for a constant history."""
        design, knots = self.design, self._knots(settings)
        mse = mode.squared_error / design.n_rows if mode else 0.0
        # When demand is nearly constant, the priors can make the posterior mode fit worse than the mean.
        if mode and (cap or mse < self.variance):
            status = "converged" if mode.converged else "not_converged"
            trend = mode.trend[: len(knots) + 1] * (1 if cap else design.scale)
            offset = 0.0
            weights = mode.weights * np.where(
                self._scaled[settings.seasonality_mode], 1, design.scale
            )
        else:
            status = "mean" if mode else "constant"
            level, offset = _flat_trend_level(
                self.mean * design.scale, cap, settings.multiplicative
            )
            trend = np.append(level, 0.0 * knots)
            weights = 0 * self._variances(settings)
            mse = self.variance

        slope_deltas = trend[1:] * design.tick
        n_wave_terms = 2 * len(self.spec.waves)
        wave_weights = weights[:n_wave_terms].view(complex)
        other_weights = weights[n_wave_terms:]
        regressor_weights = other_weights[: len(design.spreads)] / design.spreads
        return {
            "rmse": design.scale * math.sqrt(mse),
            "fit_status": status,
            "knot_hours": knots,
            "knot_levels": trend[0]
            + slope_deltas.cumsum() * knots
            - (slope_deltas * knots).cumsum(),
            "knot_slopes": slope_deltas.cumsum(),
            "wave_amplitudes": np.abs(wave_weights),
            "wave_phases": np.angle(wave_weights),
            "holiday_weights": list(
                zip(design.labels, other_weights[len(design.spreads) :].tolist())
            ),
            "regressor_weights": regressor_weights,
            "regressor_centres": design.centres,
            "regressor_offset": offset - regressor_weights @ design.centres,
            "last_week": self.last_week,
        }

    def _knots(self, settings: Settings) -> np.ndarray:
        """Return hour 0 and the changepoints, evenly spaced over the first ``changepoint_range`` of the history."""
        last_hour = max(int(self.design.span * settings.changepoint_range) - 1, 0)
        n_changepoints = min(settings.n_changepoints, last_hour)
        if (last_hour, n_changepoints) not in self._knot_cache:
            hours = np.arange(n_changepoints + 1) * last_hour / max(n_changepoints, 1)
            self._knot_cache[last_hour, n_changepoints] = np.rint(hours).astype(
                np.int64
            )
        return self._knot_cache[last_hour, n_changepoints]

    def _variances(self, settings: Settings) -> np.ndarray:
        return self._by_term(
            self.spec.wave_variances(settings), settings.holidays_prior_scale**2
        )

    def _scaled_terms(self, seasonality_mode: str) -> np.ndarray:
        """Return a mask of the multiplicative terms, which scale with the trend."""
        modes = [
            self.spec.cycles[wave.name].mode or seasonality_mode
            for wave in self.spec.waves
        ]
        return self._by_term(
            [mode == "multiplicative" for mode in modes],
            seasonality_mode == "multiplicative",
        )

    def _by_term(self, wave_values: list, other_value: float | bool) -> np.ndarray:
        return np.array([*wave_values, other_value]).repeat(self._term_counts)

    def modes(
        self,
        settings: Settings,
        cap: float | None = None,
        tolerance: float = solver.TOLERANCE,
    ) -> list[solver.Point]:
        """Return the posterior mode found from each initialisation, starting with the flat trend."""
        return self._search(self._form([settings], cap), [settings], cap, tolerance)[0]

    def _form(
        self, trials: Sequence[Settings], cap: float | None = None
    ) -> solver.ModelForm:
        design = self.design
        is_multiplicative = self._scaled[trials[0].seasonality_mode]
        knots = [self._knots(settings) for settings in trials]
        if cap or is_multiplicative.any() != is_multiplicative.all():
            return solver.GeneralForm(
                design, knots, cap and cap / design.scale, is_multiplicative
            )
        return (
            solver.MultiplicativeForm
            if is_multiplicative.all()
            else solver.AdditiveForm
        )(design, knots)

    def _search(
        self,
        form: solver.ModelForm,
        trials: Sequence[Settings],
        cap: float | None = None,
        tolerance: float = solver.TOLERANCE,
        piloted: bool = True,
    ) -> list[list[solver.Point]]:
        """Find the posterior modes of each trial in one batch from ``_batches``; see ``modes``."""
        design = self.design
        knots = [form.knots[trial] for trial in form.trials]
        n_starts = 2 if piloted and isinstance(form, solver.MultiplicativeForm) else 1
        form = form.take(np.arange(len(trials)).repeat(n_starts))
        trends = np.zeros((len(form.trials), form.size))
        noises = np.full(len(form.trials), self.variance)
        trends[:, 0] = (
            _logit(np.clip(self.mean * design.scale / cap, 1e-4, 0.99))
            if cap
            else self.mean
        )
        if n_starts == 2:
            self.pilot = self.pilot or self._fit_pilot(form)
            noises[1::2] = self.pilot[0]
            for trend, trial_knots in zip(trends[1::2], knots):
                trend[: len(trial_knots) + 1] = self._pilot_trend_at(trial_knots)
        variances = np.repeat(
            [self._variances(settings) for settings in trials], n_starts, axis=0
        )
        changepoint_scales = np.repeat(
            [settings.changepoint_prior_scale for settings in trials], n_starts
        )
        modes = solver.posterior_modes(
            form, variances, changepoint_scales, trends, noises, tolerance
        )
        return [
            [*map(modes.take, indices)]
            for indices in np.arange(len(trends)).reshape(-1, n_starts).tolist()
        ]

    def _fit_pilot(self, form: solver.ModelForm) -> tuple[float, ...]:
        """Fit the pilot with the default changepoints, reusing the moment sums of any trial with the same knots."""
        knots_match = [
            np.array_equal(form.knots[trial], self._pilot_knots)
            for trial in form.trials
        ]
        pilot_form = (
            form.take([knots_match.index(True)])
            if any(knots_match)
            else self._form([_PILOT_SETTINGS])
        )
        ((mode,),) = self._search(pilot_form, [_PILOT_SETTINGS], piloted=False)
        return mode.noise, *mode.trend

    def _pilot_trend_at(self, knots: np.ndarray) -> np.ndarray:
        """Return coefficients that interpolate the pilot trend at ``knots`` and at the end of the history."""
        tick = self.design.tick
        pilot_knots = self._pilot_knots
        times = np.append(knots, self.design.span) * tick
        levels = (
            solver.hinge_basis(times, pilot_knots * tick)
            @ self.pilot[1 : len(pilot_knots) + 2]
        )
        return np.linalg.solve(solver.hinge_basis(times, knots * tick), levels).round(9)


def _logit(fraction: float) -> float:
    return math.log(fraction / (1 - fraction))


def _flat_trend_level(
    minutes: float, cap: float | None, multiplicative: bool
) -> tuple[float, float]:
    """Return the level of a flat trend at ``minutes``, and an offset for any part a capped trend cannot reach."""
    if cap is None:
        return minutes, 0.0
    fraction = np.clip(minutes / cap, 1e-12, 1 - 1e-12)
    return _logit(fraction), (
        minutes / (cap * fraction) - 1 if multiplicative else minutes - cap * fraction
    )
