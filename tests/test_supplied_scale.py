"""Tests that an external regressor table with one row per series and day is not broadcast."""

from datetime import date

from plugcast.cluster import materialize
from plugcast.model.spec import ModelSpec
from plugcast.model.supplied import with_external_regressors
from plugcast.schemas import SERIES_DAY_KEY
from tests.support import make_daily_df, get_executed_plan, collect_sorted_rows


def test_series_day_regressors_are_not_broadcast_even_when_files_are_small(spark):
    daily_df = make_daily_df(spark, {"S1": [1] * 48, "S2": [2] * 24}, date(2025, 1, 1))
    regressors_df = materialize(
        daily_df.selectExpr(*SERIES_DAY_KEY, "y[0] * 10 + day(std_date) AS tariff"),
        "tariffs",
    )
    joined_df = with_external_regressors(
        daily_df, regressors_df, ModelSpec(supplied_regressors=("tariff",))
    )
    assert "Broadcast" not in get_executed_plan(joined_df)
    expected = [("S1", [11] * 24), ("S1", [12] * 24), ("S2", [21] * 24)]
    assert collect_sorted_rows(joined_df, "sta_id", "supplied_0") == expected
