"""Tests that model fitting skips computation that cannot affect the fitted models."""

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from plugcast import schemas
from plugcast.cluster import materialize
from plugcast.model import solver
from plugcast.model import design as design_module
from plugcast.model.design import DesignMatrix
from plugcast.model.fitting import (
    SETTING_NAMES,
    HistoryFitter,
    fit_models,
    build_model_days,
)
from plugcast.model.spec import SEASONALITY_MODES, ModelSpec, Settings
from plugcast.model.tuning import adaptive_search
from plugcast.operators.series import LAG_DAYS
from plugcast.schemas import SERIES_KEY
from tests.support import NAN, make_daily_df, collect_sorted_rows, table
from tests.test_solver import START, make_day_table, generate_histories, make_history

MULTIPLICATIVE = Settings(seasonality_mode="multiplicative")


def record_calls(monkeypatch, target, name: str) -> list[tuple]:
    """Spy on a callable and return a list that records the positional arguments of each call."""
    calls, original = [], getattr(target, name)
    monkeypatch.setattr(
        target,
        name,
        lambda *args, **kwargs: calls.append(args) or original(*args, **kwargs),
    )
    return calls


def test_sum_moments_reads_only_rows_between_knot_and_block_boundary(monkeypatch):
    design = make_history(generate_histories()["bending"]).design
    knots = np.arange(4) * 5 * design._block_rows + [0, 3, -2, 0]
    read_calls = record_calls(monkeypatch, DesignMatrix, "_rows")
    design.sum_moments(knots, (0, 1), np.empty((9, 2, design.width)))
    assert sum(row_indices.size for _, row_indices in read_calls) == 5


def test_cached_pilot_is_not_refitted(monkeypatch):
    fitter = make_history(generate_histories()["sparse"])
    rmse = fitter.fit(MULTIPLICATIVE, None)["rmse"]
    solver_calls = record_calls(monkeypatch, solver, "posterior_modes")
    assert (
        HistoryFitter(fitter.design, fitter.spec, fitter.pilot).fit(
            MULTIPLICATIVE, None
        )["rmse"]
        == rmse
    )
    assert len(solver_calls) == 1


def test_generations_reuse_pilot_and_match_fresh_fits(spark):
    def materialize_with_corrupt_pilot(df, name):
        return materialize(df.withColumn("pilot_mode", F.lit([NAN])), name)

    daily_df = make_daily_df(spark, {"sparse": generate_histories()["sparse"]}, START)
    days_df = build_model_days(daily_df, table(spark, [], schemas.CALENDAR_SCHEMA))
    series_df = daily_df.select(*SERIES_KEY).distinct()
    trials_df = adaptive_search(days_df, series_df, 15, radii=[0.25])
    refitted_df = fit_models(
        days_df, trials_df.select(*SERIES_KEY, "trial_id", *SETTING_NAMES)
    )
    assert collect_sorted_rows(trials_df, "trial_id", "rmse") == collect_sorted_rows(
        refitted_df, "trial_id", "rmse"
    )
    assert "pilot_mode" not in trials_df.columns
    failed_df = adaptive_search(
        days_df, series_df, 15, radii=[0.25], keep=materialize_with_corrupt_pilot
    ).filter("rmse IS NULL")
    assert set(collect_sorted_rows(failed_df, "generation", "seasonality_mode")) == {
        (1, "multiplicative")
    }


def make_design_with_holidays() -> DesignMatrix:
    """Build a multi-chunk design matrix with gaps and overlapping, recurring holidays, ending partway through one."""
    rng = np.random.default_rng(0)
    days = make_day_table(
        260, {name: list(rng.random((260, 24))) for name in ["y", *LAG_DAYS]}
    )
    labels = {
        0: ["a"],
        12: ["b", "c"],
        13: ["c"],
        100: ["d"],
        230: ["d"],
        231: ["a"],
        259: ["e"],
    }
    days = days.set_column(1, "labels", [[labels.get(day, []) for day in range(260)]])
    return DesignMatrix(days.filter(np.arange(260) % 7 != 3), 259 * 24 + 5, ModelSpec())


def inject_nan_on_non_holidays(design: DesignMatrix) -> None:
    """Set holiday indicators to NaN for some hours far from any holiday, so any sum that reads them is NaN."""
    ((_, z),) = design.chunks()
    z[1000:1500, design.n_dense : -1] = NAN


@pytest.mark.parametrize("kept_cells", [0, 2**22])
def test_logistic_trend_weights_holiday_columns_only_on_holiday_rows(
    monkeypatch, kept_cells
):
    ((time, z),) = make_design_with_holidays().chunks()
    monkeypatch.setattr(design_module, "_KEPT_CELLS", kept_cells)
    design = make_design_with_holidays()
    if kept_cells:
        inject_nan_on_non_holidays(design)
    form = solver.GeneralForm(
        design, [np.array([0])], 2.0, np.ones(design.width - 2, bool)
    )
    (rows,), (diagonal,), *_ = form.terms(np.eye(form.size)[1:2])
    x = z[:, 1:-1] * 2 / (1 + np.exp(-time[:, None]))
    assert_allclose(rows, (x.T @ x)[: len(rows)], atol=1e-9)
    assert_allclose(diagonal, (x * x).sum(0)[len(rows) :])


@pytest.mark.parametrize("rows", [(0,), (0, 1, 2, 41)])
def test_block_sums_read_holiday_columns_only_on_holiday_rows(rows):
    ((time, z),), design = (
        make_design_with_holidays().chunks(),
        make_design_with_holidays(),
    )
    inject_nan_on_non_holidays(design)
    moments = np.empty((3, len(rows), design.width))
    design.sum_moments(np.array([0]), rows, moments)
    assert_allclose(
        moments, [(z[:, rows].T * time**power) @ z for power in range(3)], atol=1e-9
    )


def test_logistic_trend_is_evaluated_once_per_terms_call(monkeypatch):
    tanh_calls = record_calls(monkeypatch, np, "tanh")
    terms_calls = record_calls(monkeypatch, solver.GeneralForm, "terms")
    fit = make_history(generate_histories()["bending"], ModelSpec("logistic")).fit(
        Settings(), 120.0
    )
    assert fit["fit_status"] == "converged"
    assert len(tanh_calls) == len(terms_calls)


def test_pilot_shares_moments_with_trial_that_has_same_changepoints(monkeypatch):
    single_fitter = make_history(generate_histories()["bending"])
    batch_fitter = make_history(generate_histories()["bending"])
    other_settings = Settings(n_changepoints=7, seasonality_mode="multiplicative")
    single_fitter.fit(other_settings, None)
    moment_calls = record_calls(monkeypatch, DesignMatrix, "sum_moments")
    batch_fitter.fit_all([other_settings, MULTIPLICATIVE], None)
    assert len(moment_calls) == 2
    assert batch_fitter.pilot == single_fitter.pilot


def test_leaders_only_fits_all_trials_but_builds_models_only_when_rmse_improves(
    monkeypatch,
):
    scales = (0.02, 0.01, 0.2, 0.05, 0.2)
    fitter = make_history(generate_histories()["bending"])
    trials = [
        Settings(scale, seasonality_mode=mode)
        for scale in scales
        for mode in SEASONALITY_MODES
    ]
    rmses = [fit["rmse"] for fit in fitter.fit_all(trials, None)]
    expected_rmses = [
        x if x < min(rmses[:i], default=np.inf) else None for i, x in enumerate(rmses)
    ]
    search_calls = record_calls(monkeypatch, HistoryFitter, "_search")
    assert [
        fit.get("rmse") for fit in fitter.fit_all(trials, None, leaders_only=True)
    ] == expected_rmses
    assert None in expected_rmses
    assert {settings for _, _, batch, _ in search_calls for settings in batch} == set(
        trials
    )


def test_cholesky_factorization_runs_in_small_batches(monkeypatch):
    rng = np.random.default_rng(0)
    factors = rng.random((21, 6, 9))
    cross = rng.random((21, 4, 6))
    ridge = factors @ factors.mT
    cholesky_calls = record_calls(monkeypatch, np.linalg, "cholesky")
    assert_allclose(
        solver._inverse_quadratic_form(ridge, cross),
        cross @ np.linalg.solve(ridge, cross.mT),
    )
    assert [len(systems) for (systems,) in cholesky_calls] == [8, 8, 5]
    ridge[17] *= -1
    assert_allclose(
        solver._inverse_quadratic_form(ridge, cross),
        cross @ np.linalg.solve(ridge, cross.mT),
    )
