"""Tests for the forecasting models on synthetic series with known ground truth and on degenerate series."""

from dataclasses import replace
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from plugcast import schemas
from plugcast.cluster import materialize
from plugcast.model import tuning
from plugcast.model.clusters import cluster_profiles, day_profiles
from plugcast.model.fitting import SETTING_NAMES, build_model_days
from plugcast.model.forecast import Forecaster, with_intervals
from plugcast.model.hierarchy import reconcile
from plugcast.model.pooled import PooledModel, pooled_features
from plugcast.model.spec import ModelSpec, Settings
from plugcast.schemas import SERIES_KEY
from tests.support import (
    DAILY_SCHEMA,
    make_daily_df,
    collect_sorted_rows,
    table,
    make_usage_row,
)

START = date(2023, 1, 2)
T = np.arange(790 * 24)
HISTORY_HOURS = 730 * 24
END = START + timedelta(days=789)
HOLIDAY_DAY_OFFSETS = [100, 401, 750]
NO_LAGS = ModelSpec(regressors=())


def sine_wave(period_days: float) -> np.ndarray:
    return np.sin(2 * np.pi * T / (24 * period_days))


def add_noise(signal: np.ndarray) -> np.ndarray:
    return signal + np.random.default_rng(1).normal(0, 1, len(signal))


@pytest.fixture(scope="module")
def calendar(spark):
    return table(
        spark,
        [(START + timedelta(days=day), "Fair") for day in HOLIDAY_DAY_OFFSETS],
        schemas.CALENDAR_SCHEMA,
    )


@pytest.fixture
def forecaster(spark, calendar):
    def build_forecaster(histories, spec=ModelSpec(), settings=Settings()):
        daily_df = make_daily_df(spark, histories, START)
        series_df = daily_df.select(
            *SERIES_KEY, F.lit(120.0).alias("cap_minutes")
        ).distinct()
        return Forecaster(series_df, daily_df, calendar, spec, settings)

    return build_forecaster


def to_sorted_pandas(df) -> pd.DataFrame:
    scalar_columns = [name for name, dtype in df.dtypes if "<" not in dtype]
    return (
        df.select(*scalar_columns)
        .toArrow()
        .to_pandas()
        .sort_values(["sta_id", "ds"], ignore_index=True)
    )


def test_fit_can_exclude_missing_days_and_days_before_start(spark, calendar):
    y_true = (
        20
        + T / 1000
        - np.maximum(T - 9000, 0) / 600
        + 8 * sine_wave(1)
        + 3 * sine_wave(7)
    )
    history = np.where(T < 30 * 24, 0, add_noise(y_true))[:HISTORY_HOURS]
    observed_df = make_daily_df(spark, {"S1": history}, START).where(
        "day(std_date) NOT BETWEEN 9 AND 20"
    )
    start = START + timedelta(days=30)
    series_df = observed_df.select(*SERIES_KEY).distinct()
    fitted = Forecaster(
        series_df, observed_df, calendar, NO_LAGS, start=start, fill=False
    )
    predictions = to_sorted_pandas(fitted.history_and_horizon(END))
    assert (
        predictions.y.count()
        == 24 * observed_df.where(F.col("std_date") >= start).count()
    )
    assert_allclose(predictions.yhat, y_true[30 * 24 + predictions.t], atol=0.5)
    assert predictions.rmse[0] == pytest.approx(
        ((predictions.y - predictions.yhat) ** 2).mean() ** 0.5
    )


def test_weekend_regressor_recovers_true_effect(forecaster):
    is_weekend = T // 24 % 7 >= 5
    spec = ModelSpec(extra_seasonalities=(), regressors=("is_weekend",))
    horizon = to_sorted_pandas(
        forecaster(
            {"S1": add_noise(20 + 8 * sine_wave(1) + 7 * is_weekend)[:HISTORY_HOURS]},
            spec,
        ).horizon(END)
    )
    assert_allclose(horizon.regressors, 7 * is_weekend[HISTORY_HOURS:], atol=0.2)


def test_interval_width_is_stable_when_one_day_is_added(spark):
    errors = np.random.default_rng(2).normal(
        0, np.where(np.arange(24) < 6, 1, 12), (400, 24)
    )
    rows = [
        ("B1", str(n), "S", t % 24, y, 0.0)
        for n in (27, 28, 400)
        for t, y in enumerate(errors[:n].flat)
    ]
    intervals_df = with_intervals(
        table(spark, rows, f"{schemas.SERIES_FIELDS}, hour int, y double, yhat double")
    )
    widths = dict(
        intervals_df.where("hour = 3")
        .selectExpr("sta_id", "yhat_upper - yhat_lower")
        .collect()
    )
    assert widths["28"] == pytest.approx(widths["27"], rel=0.1)
    assert widths["400"] == pytest.approx(2.56, rel=0.3)


def test_reconciliation_matches_weighted_least_squares(spark):
    rng = np.random.default_rng(0)
    series = [("B1", "S1"), ("B1", "S2"), ("B1", "S3"), ("B2", "S1"), ("B2", "S2")]
    nodes = [(None, None), ("B1", None), *series[:3], ("B2", None), *series[3:]]
    summing_matrix = np.array(
        [
            [
                float(b in (None, busi_id) and s in (None, sta_id))
                for busi_id, sta_id in series
            ]
            for b, s in nodes
        ]
    )
    base = summing_matrix @ np.full(5, 50) + rng.normal(0, 5, 8)
    variance = rng.uniform(1, 9, 8)
    rows = [
        (*node, "S", datetime(2025, 12, 1), *values)
        for node, *values in zip(nodes, base, variance)
    ]
    base_df = table(
        spark,
        rows,
        f"{schemas.SERIES_FIELDS}, ds timestamp_ntz, base double, variance double",
    )
    *_, n_series, yhat = zip(
        *collect_sorted_rows(
            reconcile(base_df), "busi_id", "sta_id", "n_series", "yhat"
        )
    )
    assert list(n_series) == summing_matrix.sum(axis=1).tolist()
    assert_allclose(
        yhat,
        summing_matrix
        @ np.linalg.lstsq(
            summing_matrix / variance[:, None] ** 0.5, base / variance**0.5
        )[0],
    )


def test_logistic_trend_saturates_at_capacity(forecaster):
    trend = 120 / (1 + np.exp(3 - T / 2500))
    fitted = forecaster(
        {"S1": add_noise(trend + 5 * sine_wave(1))[:HISTORY_HOURS]},
        ModelSpec("logistic", regressors=()),
    )
    assert_allclose(
        to_sorted_pandas(fitted.horizon(END)).trend, trend[HISTORY_HOURS:], atol=0.3
    )


def test_tuning_selects_true_seasonality_mode(spark, calendar):
    level = 10 + T / 300
    histories = {
        "additive": level + 9 * sine_wave(1),
        "multiplicative": level * (1 + 0.5 * sine_wave(1)),
    }
    daily_df = make_daily_df(
        spark, {name: add_noise(y) for name, y in histories.items()}, START
    )
    trials_df = tuning.random_search(
        build_model_days(daily_df, calendar),
        daily_df.select(*SERIES_KEY).distinct(),
        12,
    )
    best_models = tuning.best_models(trials_df).collect()
    assert {(row.sta_id, row.seasonality_mode) for row in best_models} == {
        (name, name) for name in histories
    }
    assert [row.rmse for row in best_models] == pytest.approx([1, 1], abs=0.02)


def generate_autoregressive_series(n_hours: int) -> np.ndarray:
    y = add_noise(np.full(n_hours + 168, 6.0))
    y[:168] = 30
    for t in range(168, len(y)):
        y[t] += 0.5 * y[t - 24] + 0.3 * y[t - 168]
    return y[168:]


@pytest.mark.parametrize("growth", ["linear", "logistic"])
@pytest.mark.parametrize("mode", ["additive", "multiplicative"])
def test_degenerate_series_are_fitted_independently(forecaster, growth, mode):
    constants = {"zero": 0.0, "flat": 45.0, "negative": -5.0, "over capacity": 200.0}
    histories = {name: np.full(72, value) for name, value in constants.items()}
    histories |= {
        "one day": np.arange(24.0),
        "spike": np.eye(240)[239] * 60,
        "infinite": np.full(24, np.inf),
    }
    fitted = forecaster(histories, ModelSpec(growth), Settings(seasonality_mode=mode))

    assert collect_sorted_rows(
        fitted.models().where("rmse IS NULL"), "sta_id", "fit_error"
    ) == [("infinite", "ValueError: the history holds values that are not finite")]
    scored_df = fitted.history_and_horizon(START + timedelta(days=400))
    predictions = to_sorted_pandas(
        scored_df.select("sta_id", "ds", "yhat", "fit_error")
    )
    assert predictions.groupby("sta_id").size().to_dict() == dict.fromkeys(
        histories, 401 * 24
    )
    assert (np.isfinite(predictions.yhat) == (predictions.sta_id != "infinite")).all()
    assert (predictions.yhat.isna() == predictions.fit_error.notna()).all()
    for name, value in constants.items():
        assert_allclose(predictions.yhat[predictions.sta_id == name], value, atol=1e-6)


def test_fit_succeeds_with_mistyped_century(spark, calendar):
    rows = [
        ("B1", "S1", "S", day, [30.0] * 24)
        for day in (date(1925, 1, 1), date(2025, 1, 1))
    ]
    daily_df = table(spark, rows, DAILY_SCHEMA)
    model = (
        Forecaster(daily_df.select(*SERIES_KEY).distinct(), daily_df, calendar)
        .models()
        .first()
    )
    assert (model.n_hours, model.fit_error) == (36526 * 24, None)


def test_trials_are_independent_of_budget_and_other_series(spark, calendar):
    def run_search(histories, n_trials, seed=0):
        daily_df = make_daily_df(spark, histories, START).repartition(
            len(histories) + 1
        )
        days_df = build_model_days(daily_df, calendar)
        series_df = daily_df.select(*SERIES_KEY).distinct()
        trials_df = tuning.random_search(days_df, series_df, n_trials, seed)
        return collect_sorted_rows(
            trials_df.where("sta_id = 'S1'"), "trial_id", *SETTING_NAMES, "rmse"
        )

    single_series_trials = run_search(
        {"S1": generate_autoregressive_series(30 * 24)}, 6
    )
    multi_series_trials = run_search(
        {
            "S0": generate_autoregressive_series(48),
            "S1": generate_autoregressive_series(30 * 24),
        },
        tuning.TRIALS_PER_TASK + 6,
    )
    assert len(multi_series_trials) == tuning.TRIALS_PER_TASK + 6
    assert multi_series_trials[:6] == single_series_trials
    assert (
        run_search({"S1": generate_autoregressive_series(30 * 24)}, 6, seed=1)
        != single_series_trials
    )


@pytest.mark.parametrize("n_trials", [1, 6])
def test_adaptive_search_runs_exactly_n_trials(spark, calendar, n_trials):
    daily_df = make_daily_df(spark, {"S1": generate_autoregressive_series(240)}, START)
    trials_df = tuning.adaptive_search(
        build_model_days(daily_df, calendar),
        daily_df.select(*SERIES_KEY).distinct(),
        n_trials,
    )
    assert collect_sorted_rows(trials_df, "trial_id") == [(n,) for n in range(n_trials)]


def test_pooled_model_does_not_leak_future_data(spark, calendar):
    def train_and_predict(y, split_day):
        daily_df = make_daily_df(
            spark, {"S1": y, "S2": generate_autoregressive_series(len(y))[::-1]}, START
        )
        capacity_df = daily_df.select(
            *SERIES_KEY, F.lit(2).alias("chrgr_cnt")
        ).distinct()
        features_df = materialize(
            pooled_features(daily_df, capacity_df, calendar), "features"
        )
        model = PooledModel.train(features_df, before=START + timedelta(days=split_day))
        return model, to_sorted_pandas(model.predict(features_df)).yhat[: len(y)]

    y = generate_autoregressive_series(40 * 24)
    (model, yhat), (perturbed_model, perturbed_yhat) = (
        train_and_predict(history, 30)
        for history in (y, np.where(np.arange(len(y)) >= 30 * 24, 3 * y, y))
    )
    assert model == perturbed_model
    assert (yhat != perturbed_yhat).idxmax() == 31 * 24
    assert_allclose(train_and_predict(y, 0)[1][24:48], y[:24])


def test_pooled_model_and_clustering_skip_infinite_values(spark, calendar):
    def train_model(histories):
        daily_df = make_daily_df(spark, histories, START)
        capacity_df = daily_df.select(
            *SERIES_KEY, F.lit(2).alias("chrgr_cnt")
        ).distinct()
        features_df = materialize(
            pooled_features(daily_df, capacity_df, calendar), "features"
        )
        model = PooledModel.train(features_df, before=END)
        assert np.isfinite(to_sorted_pandas(model.predict(features_df)).yhat).all()
        return model

    model_with_inf = train_model(
        {"S1": generate_autoregressive_series(480), "S2": np.full(48, np.inf)}
    )
    clean_model = train_model({"S1": generate_autoregressive_series(480)})
    assert model_with_inf == clean_model and (
        model_with_inf.skipped_days,
        clean_model.skipped_days,
    ) == (2, 0)
    rows = [
        make_usage_row(START, {9: value}, ("B1", name, "01"))
        for name, value in [("S1", 5), ("S2", np.inf)]
    ]
    profiles_df = day_profiles(
        table(spark, rows, schemas.USAGE_SCHEMA).withColumn("chrgr_typ", F.lit("S"))
    )
    clusters = collect_sorted_rows(
        cluster_profiles(profiles_df), "sta_id", "cluster_id", "distance"
    )
    assert clusters == [("S1", 0, 0.0), ("S2", None, None)]


def test_clusters_are_non_empty_and_independent_of_partitioning(spark):
    def assign_clusters(n_shapes, n_partitions):
        rows = [
            ("B1", f"S{n}", "S", np.eye(24)[n % n_shapes].tolist()) for n in range(20)
        ]
        profiles_df = table(
            spark, rows, f"{schemas.SERIES_FIELDS}, profile array<double>"
        )
        return dict(
            collect_sorted_rows(
                cluster_profiles(profiles_df.repartition(n_partitions)),
                "sta_id",
                "cluster_id",
            )
        )

    assert set(assign_clusters(2, 1).values()) == {0, 1}
    assert set(assign_clusters(9, 1).values()) == {0, 1, 2, 3}
    assert assign_clusters(9, 1) == assign_clusters(9, 5)
