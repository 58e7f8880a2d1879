"""Tests that compare fitted models with a brute-force reference implementation of the posterior.

The reference builds the full design matrix, with separate columns for each seasonality, and checks
that perturbing any single coefficient does not noticeably increase the posterior probability.
"""

import tracemalloc
from dataclasses import asdict
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from plugcast import schemas
from plugcast.model import design as design_module
from plugcast.model import solver
from plugcast.model.design import DesignMatrix
from plugcast.model.fitting import HistoryFitter, fit_models, build_model_days
from plugcast.model.scoring import score, join_models
from plugcast.model.spec import BUILT_IN_SEASONALITIES, ModelSpec, Seasonality, Settings
from plugcast.operators.series import LAG_DAYS
from tests.support import make_daily_df, table

START = date(2025, 3, 3)
HOLIDAY_DAY_OFFSETS = [9, 30]
CAP = 120.0

TRIALS = [
    Settings(),
    Settings(seasonality_mode="multiplicative"),
    Settings(0.2, 0.5, 0.1, 0.95, 30, "additive", False, False, False),
    Settings(0.2, 0.01, 0.05, 1.0, 7, "multiplicative", True, False, False),
    Settings(n_changepoints=0),
]


def generate_histories() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(3)
    t = np.arange(200 * 24)
    level = 10 + np.minimum(t, 1500) / 60 - np.maximum(t - 3000, 0) / 100
    return {
        "bending": level * (1 + 0.5 * np.sin(t * np.pi / 12))
        + rng.normal(0, 2, len(t)),
        "sparse": (rng.random(45 * 24) < 0.03) * 60.0,
        "short": rng.integers(0, 60, 3 * 24).astype(float),
    }


def build_reference_columns(y: np.ndarray, settings: Settings, spec: ModelSpec):
    """Build the trend columns, term columns and term prior scales directly from the model definition."""
    n, t = len(y), np.arange(len(y))
    last_knot = int(n * settings.changepoint_range) - 1
    knots = np.round(
        np.linspace(0, last_knot, min(settings.n_changepoints, last_knot) + 1)
    )
    hinges = np.column_stack([np.ones(n), np.maximum(t[:, None] - knots, 0) / (n - 1)])
    terms = []
    enabled_seasonalities = [
        seasonality
        for seasonality in BUILT_IN_SEASONALITIES
        if getattr(settings, f"{seasonality.name}_seasonality")
    ]
    epoch_days = (START - date(1970, 1, 1)).days + t / 24
    for seasonality in [*enabled_seasonalities, *spec.extra_seasonalities]:
        for order in range(1, seasonality.order + 1):
            angle = 2 * np.pi * order * epoch_days / seasonality.period_days
            terms += [(np.sin(angle), settings.seasonality_prior_scale)]
            terms += [(np.cos(angle), settings.seasonality_prior_scale)]
    terms.append(
        (np.isin(t // 24, HOLIDAY_DAY_OFFSETS) * 1.0, settings.holidays_prior_scale)
    )
    for lag_hours in (24, 168):
        lag = np.concatenate([np.zeros(lag_hours), y])[:n]
        terms.append(
            ((lag - lag.mean()) / (lag.std(ddof=1) or 1), settings.holidays_prior_scale)
        )
    columns, scales = zip(*terms)
    return hinges, np.column_stack(columns), np.array(scales)


@pytest.mark.parametrize("growth", ["linear", "logistic"])
def test_fits_are_posterior_modes_and_scoring_reproduces_them(spark, growth):
    spec = ModelSpec(growth)
    histories = generate_histories()
    calendar_df = table(
        spark,
        [(START + timedelta(day), "Fair") for day in HOLIDAY_DAY_OFFSETS],
        schemas.CALENDAR_SCHEMA,
    )
    candidates_df = spark.createDataFrame(
        {
            "busi_id": "B1",
            "sta_id": name,
            "chrgr_typ": "S",
            "trial": i,
            "cap_minutes": CAP,
            **asdict(trial),
        }
        for name in histories
        for i, trial in enumerate(TRIALS)
    )
    days_df = build_model_days(make_daily_df(spark, histories, START), calendar_df)
    scored_df = score(
        join_models(days_df, fit_models(days_df, candidates_df, spec)), spec
    )
    fits = (
        scored_df.select("sta_id", "trial", "t", "trend", "yhat", "rmse")
        .toArrow()
        .to_pandas()
    )
    fits = fits.sort_values("t").groupby(["sta_id", "trial"])
    assert len(fits) == len(histories) * len(TRIALS)
    for (name, trial), predictions in fits:
        assert_is_posterior_mode(histories[name], TRIALS[trial], spec, predictions)


def assert_is_posterior_mode(
    minutes: np.ndarray, settings: Settings, spec: ModelSpec, predictions
) -> None:
    scale = np.abs(minutes).max()
    y, n = minutes / scale, len(minutes)
    hinges, terms, prior_scales = build_reference_columns(minutes, settings, spec)
    is_logistic = spec.growth == "logistic"

    def fit_terms_given_trend(
        a: np.ndarray, noise_variance: float
    ) -> tuple[float, np.ndarray]:
        trend = CAP / scale / (1 + np.exp(-hinges @ a)) if is_logistic else hinges @ a
        x = (
            terms * trend[:, None]
            if settings.seasonality_mode == "multiplicative"
            else terms
        )
        b = np.linalg.solve(
            x.T @ x + np.diag(noise_variance / prior_scales**2), x.T @ (y - trend)
        )
        fitted = trend + x @ b
        sum_of_squares = (
            np.sum((y - fitted) ** 2) / noise_variance
            + np.sum((b / prior_scales) ** 2)
            + a[:2] @ a[:2] / 25
        )
        return (
            sum_of_squares / 2 + np.abs(a[2:]).sum() / settings.changepoint_prior_scale,
            fitted,
        )

    squared_error = np.sum((y - predictions.yhat / scale) ** 2)
    noise_variance = max(np.roots([1 / 0.5**2, n, -squared_error]))
    linear_trend = (
        np.log(predictions.trend / (CAP - predictions.trend))
        if is_logistic
        else predictions.trend / scale
    )
    a = np.linalg.lstsq(hinges, linear_trend)[0]
    cost, fitted = fit_terms_given_trend(a, noise_variance)

    assert_allclose(hinges @ a, linear_trend, atol=1e-8)
    assert_allclose(predictions.yhat / scale, fitted, atol=2e-3)
    assert predictions.rmse.iloc[0] == pytest.approx(
        scale * np.sqrt(squared_error / n), rel=1e-6
    )
    perturbations = [
        step * direction
        for direction in np.eye(len(a))
        for step in (-0.02, -0.001, 0.001, 0.02)
    ]
    assert (
        min(
            fit_terms_given_trend(a + delta, noise_variance)[0]
            for delta in perturbations
        )
        > cost - 0.05
    )


def test_disabling_built_in_seasonality_keeps_extra_seasonality_with_same_period():
    spec = ModelSpec()
    variances = np.array(spec.wave_variances(Settings(daily_seasonality=False)))
    names = np.array([name for name, _ in spec.waves])
    assert variances[names == "daily"].tolist() == [100, 100, 100, 0]
    assert variances[names == "weekly"].tolist() == [200, 200, 200, 100, 100]


def make_history(y: np.ndarray, spec: ModelSpec = ModelSpec()) -> HistoryFitter:
    days = y.reshape(-1, 24)
    lags = {
        name: np.vstack([np.zeros((n, 24)), days])[: len(days)]
        for name, n in LAG_DAYS.items()
    }
    columns = {name: list(values) for name, values in {"y": days, **lags}.items()}
    return HistoryFitter(
        DesignMatrix(make_day_table(len(days), columns), y.size, spec), spec
    )


def make_day_table(n_days: int, arrays: dict) -> pa.Table:
    dates = pa.array(np.arange(n_days, dtype=np.int32), pa.date32())
    return pa.table(
        {
            "std_date": dates,
            "labels": pa.array([[]] * n_days, pa.list_(pa.string())),
            **arrays,
        }
    )


@pytest.mark.parametrize("n_days", [3, 9, 28, 90])
def test_fit_is_no_worse_than_flat_initialization_or_tighter_tolerance(n_days):
    rng = np.random.default_rng(n_days)
    t = np.arange(n_days * 24)
    fitter = make_history(
        rng.poisson((1 + 4 * t / t.size) * (1.1 + np.sin(t * np.pi / 12))) * 10.0
    )
    for _ in range(12):
        scales = np.exp(rng.uniform(np.log([0.005, 0.5, 0.1]), np.log([0.2, 5, 5])))
        settings = Settings(
            *scales, rng.uniform(0.75, 0.95), rng.integers(10, 31), "multiplicative"
        )
        rmse, (flat_start_mode, other_mode) = fitter.fit(settings, None)[
            "rmse"
        ], fitter.modes(settings)
        squared_error = t.size * (rmse / fitter.design.scale) ** 2
        selected_mode = min(
            flat_start_mode,
            other_mode,
            key=lambda mode: abs(mode.squared_error - squared_error),
        )
        assert selected_mode.converged and selected_mode.cost <= flat_start_mode.cost
        assert (
            selected_mode.cost
            < min(mode.cost for mode in fitter.modes(settings, tolerance=1e-9)) + 0.05
        )


def test_newton_steps_reach_same_modes_in_fewer_iterations(monkeypatch):
    rng = np.random.default_rng(1)
    step_counts = []
    original_tangent = solver.MultiplicativeForm.tangent
    noisy_histories = [
        (rng.random(24 * n_days) < 0.2) * 60.0 for n_days in (30, 60, 90)
    ]
    trials = [
        Settings(scale, 2.0, 1.0, seasonality_mode="multiplicative")
        for scale in (0.01, 0.05, 0.2)
    ]

    def tangent_spy(form, a, b):
        step_counts[-1] += 1
        return original_tangent(form, a, b)

    def compute_costs() -> list[float]:
        step_counts.append(0)
        return [
            mode.cost
            for y in noisy_histories
            for trial in trials
            for mode in make_history(y).modes(trial)
        ]

    monkeypatch.setattr(solver.MultiplicativeForm, "tangent", tangent_spy)
    newton_costs = compute_costs()
    monkeypatch.setattr(solver, "_NEARBY", -np.inf)
    assert newton_costs == pytest.approx(compute_costs(), abs=0.01)
    assert step_counts[0] < 0.9 * step_counts[1]


@pytest.mark.parametrize("settings", TRIALS[:2])
@pytest.mark.parametrize(
    "spec",
    [
        ModelSpec("logistic"),
        ModelSpec("linear", (Seasonality("shift", 2, 3, mode="multiplicative"),)),
    ],
)
def test_cached_design_rows_are_built_once_and_match_chunked_fit(
    monkeypatch, spec, settings
):
    reads = []
    original_at = design_module.PackedHourlyArray.at
    fitter = make_history(generate_histories()["bending"], spec)
    monkeypatch.setattr(
        design_module.PackedHourlyArray,
        "at",
        lambda *args: reads.append(args[0]) or original_at(*args),
    )
    cached_fit = fitter.fit(settings, CAP)
    assert reads.count(fitter.design.minutes) == 1
    monkeypatch.setattr(design_module, "_KEPT_CELLS", 0)
    chunked_fit = make_history(generate_histories()["bending"], spec).fit(settings, CAP)
    assert chunked_fit["rmse"] == pytest.approx(cached_fit["rmse"], rel=1e-7)


def test_batched_trials_share_solver_steps_and_match_individual_fits_exactly(
    monkeypatch,
):
    calls = []
    original_tangent = solver.MultiplicativeForm.tangent
    monkeypatch.setattr(
        solver.MultiplicativeForm,
        "tangent",
        lambda *args: calls.append(1) or original_tangent(*args),
    )
    trials = [
        *TRIALS,
        *(
            Settings(n / 150, 2.0, 1.0, 0.9, n, "multiplicative")
            for n in range(3, 40, 2)
        ),
    ]
    individual_rmses = [
        make_history(generate_histories()["bending"]).fit(trial, None)["rmse"]
        for trial in trials
    ]
    n_individual_calls = len(calls)
    assert [
        fit["rmse"]
        for fit in make_history(generate_histories()["bending"]).fit_all(trials, None)
    ] == individual_rmses
    assert len(calls) - n_individual_calls < n_individual_calls / 4


def test_changepoint_selection_solves_are_batched_across_trials(monkeypatch):
    batch_sizes, original_solve = [], np.linalg.solve
    monkeypatch.setattr(
        np.linalg,
        "solve",
        lambda a, b: batch_sizes.append(a[..., 0, 0].size) or original_solve(a, b),
    )
    trials = [
        Settings(0.005 + n / 250, 2.0, 1.0, 0.75 + n / 250, 10 + n % 21)
        for n in range(50)
    ]
    batched_rmses = [
        fit["rmse"]
        for fit in make_history(generate_histories()["bending"]).fit_all(trials, None)
    ]
    assert len(batch_sizes) < sum(batch_sizes) / 3
    assert batched_rmses == [
        make_history(generate_histories()["bending"]).fit(trial, None)["rmse"]
        for trial in trials
    ]


@pytest.mark.parametrize("kept_cells", [0, 2**22])
@pytest.mark.parametrize("columns", [(0,), (0, 1, 7, 41)])
def test_moments_match_direct_sums_for_history_with_gaps(
    monkeypatch, columns, kept_cells
):
    monkeypatch.setattr(design_module, "_KEPT_CELLS", kept_cells)
    rng = np.random.default_rng(0)
    knot_sets = [np.array([0]), np.arange(0, 1000, 37), np.array([0, 999])]
    days = make_day_table(
        45, {name: list(rng.random((45, 24))) for name in ["y", *LAG_DAYS]}
    )
    design = DesignMatrix(days.filter(np.arange(45) % 4 != 2), 1000, ModelSpec())
    ((time, z),) = design.chunks()
    for knots in knot_sets:
        moments = np.empty((2 * len(knots) + 1, len(columns), design.width))
        design.sum_moments(knots, columns, moments)
        ones, *hinges = solver.hinge_basis(time, knots * design.tick).T
        weights = [ones, *(hinge**power for hinge in hinges for power in (1, 2))]
        assert_allclose(
            moments.mT,
            [(z.T * weight) @ z[:, columns] for weight in weights],
            atol=1e-9,
        )


@pytest.mark.parametrize("kind", ["additive", "multiplicative", "mixed", "capped"])
def test_normal_equations_match_dense_matrix_with_overlapping_and_disjoint_holidays(
    kind,
):
    rng = np.random.default_rng(0)
    knots = np.array([0, 100, 333])
    days = make_day_table(
        30, {name: list(rng.random((30, 24))) for name in ["y", *LAG_DAYS]}
    )
    labels = [["a", "b"], ["b"], ["b", "c"], ["d"], [], ["e"]] * 5
    design = DesignMatrix(days.set_column(1, "labels", [labels]), 700, ModelSpec())
    ((time, z),), n_terms = design.chunks(), design.width - 2
    is_multiplicative = rng.random(n_terms) < {"additive": 0, "mixed": 0.5}.get(kind, 1)
    form_class = {
        "additive": solver.AdditiveForm,
        "multiplicative": solver.MultiplicativeForm,
    }.get(kind)
    cap = 2.0 if kind == "capped" else None
    form = (
        form_class(design, [knots])
        if form_class
        else solver.GeneralForm(design, [knots], cap, is_multiplicative)
    )
    a = np.zeros((1, form.size))
    b = rng.random((1, n_terms))
    penalties = 1 + rng.random((1, n_terms))
    a[0, :4] = 0.5, 0.2, 0, -0.4

    trend_basis = np.pad(
        solver.hinge_basis(time, knots * design.tick), [(0, 0), (0, form.size - 4)]
    )
    trend = cap / (1 + np.exp(-trend_basis @ a[0])) if cap else trend_basis @ a[0]
    x = z[:, 1:-1] * np.where(is_multiplicative, trend[:, None], 1)
    e = z[:, -1] - trend
    j = (
        trend_basis.T
        * (trend * (1 - trend / cap) if cap else 1)
        * (1 + z[:, 1:-1] @ (b[0] * is_multiplicative))
    )
    ridge_matrix = x.T @ x + np.diag(penalties[0])
    *xx, xe, ee = form.terms(a)
    ridge, (jj, jx, je) = solver.Ridge.of(*xx, penalties), form.tangent(a, b)
    assert ridge.diagonal.size == 4
    actual_values = [ridge.solve(xe), ee, jj, je, ridge.explained(jx)]
    expected_values = [
        np.linalg.solve(ridge_matrix, e @ x),
        e @ e,
        j @ j.T,
        j @ e,
        j @ x @ np.linalg.solve(ridge_matrix, x.T @ j.T),
    ]
    for (actual,), expected in zip(actual_values, expected_values):
        assert_allclose(actual, expected, rtol=1e-7, atol=1e-9)


def test_model_reports_fit_status(monkeypatch):
    def get_fit_status(y: np.ndarray) -> str:
        return make_history(y).fit(Settings(), None)["fit_status"]

    assert get_fit_status(generate_histories()["bending"]) == "converged"
    assert get_fit_status(np.full(48, 0.1)) == "constant"
    assert get_fit_status(60_000 - 0.5 * np.eye(216)[30]) == "mean"
    monkeypatch.setattr(solver, "_MAX_STEPS", 1)
    assert get_fit_status(generate_histories()["bending"]) == "not_converged"


def test_gram_matrix_covers_very_long_history_with_bounded_memory():
    n_days = (date(2025, 1, 1) - date(225, 1, 1)).days + 1
    y = pa.array(
        [list(range(24)), *[[0.0]] * (n_days - 2), [23.0]], pa.list_(pa.float64())
    )
    days = make_day_table(n_days, dict.fromkeys(["y", "prev_day", "prev_week"], y))
    tracemalloc.start()
    design = DesignMatrix(days, 24 * n_days, ModelSpec())
    n_hours = design.gram[0, 0]
    total_minutes = design.gram[0, -1] * design.scale
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (n_hours, total_minutes) == (24 * n_days, pytest.approx(23 * 36))
    assert peak_bytes < 100 * 2**20
