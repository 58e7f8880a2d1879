"""Tests for feature preparation: worked examples and property-based checks against a Python reference."""

from collections import Counter
from datetime import date, datetime, time, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plugcast import schemas
from plugcast.operators import features, holidays
from plugcast.operators.inventory import get_master_capacity, get_master_members
from plugcast.operators.series import (
    aggregate_daily_demand,
    get_day_bounds,
    join_usage_to_series,
)
from plugcast.operators.usage import MAX_IN_FILTER_DAYS, filter_invalid_dates
from tests.support import (
    NAN,
    get_executed_plan,
    collect_sorted_rows,
    table,
    make_usage_row,
)

MASTER_ROWS = [
    ("B1", "S1", "01", "02"),
    ("B1", "S1", "02", "08"),
    ("B1", "S2", "01", "02"),
]
SECOND_CHARGER = ("B1", "S1", "02")
WEEK_USAGE_ROWS = [
    make_usage_row("20240101", {0: 10, 9: 30}, total=40.0),
    make_usage_row("20240101", {9: 15}, SECOND_CHARGER, 15.0),
    make_usage_row("20240103", {9: 20}, total=20.0),
    make_usage_row("20240108", {23: 60}, SECOND_CHARGER, 60.0),
    make_usage_row("20240101", {9: 59}, ("B1", "S1", "unlisted")),
    make_usage_row("20240230", {9: 59}),
]

usage_rows = st.builds(
    make_usage_row,
    day=st.dates(date(2024, 2, 20), date(2024, 3, 20)),
    hours=st.dictionaries(
        st.sampled_from([0, 9, 23]), st.sampled_from([NAN, -5.0, 0.0, 12.5, 90.0])
    ),
    charger=st.sampled_from([row[:3] for row in MASTER_ROWS]),
)


@pytest.fixture(scope="module")
def chargers(spark):
    return table(spark, MASTER_ROWS, schemas.CHARGERS_SCHEMA)


@pytest.fixture(scope="module")
def week(spark, chargers):
    return aggregate_daily_demand(
        table(spark, WEEK_USAGE_ROWS, schemas.USAGE_SCHEMA),
        get_master_members(chargers),
    )


def totals(df, *columns):
    return tuple(df.agg(F.count("*"), *map(F.sum, columns)).first())


def test_feature_totals_match_worked_example(week, chargers):
    measures = ("y", "prev_day", "prev_week")
    assert totals(features.build_hourly_features(week), *measures, "is_weekend") == (
        192,
        135,
        75,
        55,
        48,
    )
    assert totals(features.build_observed_features(week), *measures) == (72, 135, 75, 0)
    assert totals(
        features.build_hourly_features(week, date(2024, 1, 3)), *measures
    ) == (144, 80, 20, 0)
    assert totals(
        features.build_observed_features(week, date(2024, 1, 2)), *measures
    ) == (48, 80, 20, 0)
    future_df = features.build_future_frame(
        week, get_master_capacity(chargers), date(2024, 5, 5)
    ).filter("is_future")
    assert totals(future_df, "prev_day", "prev_week", "cap_minutes") == (
        8592,
        60,
        80,
        8592 * 120,
    )


@pytest.mark.parametrize("step_hours", [5, 24, 168, 9000])
def test_future_frame_stops_at_year_end_for_any_step(week, chargers, step_hours):
    result_df = features.build_future_frame(
        week, get_master_capacity(chargers), date(2024, 5, 5), step_hours
    )
    expected = [
        (datetime(2024, 1, 8, 23) + timedelta(hours=n),)
        for n in range(step_hours, 8593, step_hours)
    ]
    assert collect_sorted_rows(result_df.filter("is_future"), "ds") == expected
    assert result_df.filter("NOT is_future").count() == 192


def test_past_run_year_adds_no_future_rows(week, chargers):
    assert (
        features.build_future_frame(
            week, get_master_capacity(chargers), date(2023, 5, 5)
        ).count()
        == 192
    )


@pytest.mark.parametrize("n_spellings", [0, 20, MAX_IN_FILTER_DAYS + 1])
def test_invalid_date_filter_is_pushed_down_unless_over_limit(
    spark, tmp_path, n_spellings
):
    invalid_dates = [None, *(f"day {n}" for n in range(n_spellings))] * 2
    rows = [make_usage_row(day, {9: 1}) for day in ["20240101", *invalid_dates]]
    table(spark, rows, schemas.USAGE_SCHEMA).write.parquet(str(tmp_path / "usage"))
    invalid_df = filter_invalid_dates(spark.read.parquet(str(tmp_path / "usage")))
    assert Counter(row.crtr_ymd for row in invalid_df.collect()) == Counter(
        invalid_dates
    )
    assert ("IsNull(crtr_ymd)" in get_executed_plan(invalid_df)) == (
        n_spellings <= MAX_IN_FILTER_DAYS
    )
    assert ("In(crtr_ymd" in get_executed_plan(invalid_df)) == (n_spellings == 20)


def test_each_imputation_level_includes_previously_imputed_values(spark, chargers):
    observed = {date(2024, 1, 22): 10, date(2024, 2, 5): 40, date(2024, 3, 6): 70}
    usage_df = table(
        spark,
        [make_usage_row(day, {9: y}) for day, y in observed.items()],
        schemas.USAGE_SCHEMA,
    )
    imputed_df = features.impute_with_means(
        join_usage_to_series(usage_df, get_master_members(chargers))
    )
    by_timestamp = {
        ds: (y, level)
        for ds, y, level in collect_sorted_rows(imputed_df, "ds", "y", "fill_level")
    }
    assert by_timestamp[datetime(2024, 1, 29, 9)] == (10, 1)
    assert by_timestamp[datetime(2024, 3, 4, 9)] == ((2 * 10 + 4 * 40) / 6, 2)
    assert by_timestamp[datetime(2024, 3, 5, 9)] == ((7 * 30 + 7 * 70) / 14, 3)
    assert by_timestamp[datetime(2024, 3, 5, 10)] == (0, 4)


def test_holiday_windows_extend_over_weekend(spark, week):
    names = "Mon Tue Wed Thu Fri Sat Sun".split()
    calendar_df = table(
        spark,
        [(date(2025, 3, 3 + n), name) for n, name in enumerate(names)],
        schemas.CALENDAR_SCHEMA,
    )
    assert holidays.get_series_holiday_windows(
        get_day_bounds(week), calendar_df
    ).isEmpty()
    assert holidays.get_series_holiday_windows(
        get_day_bounds(week), calendar_df, years=[]
    ).isEmpty()
    windows_df = holidays.get_series_holiday_windows(
        get_day_bounds(week), calendar_df, years=[2025, 2025, 2030]
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(windows_df, "ds", "lower_window", "upper_window")
    ] == [
        (-2, 0),
        (0, 0),
        (0, 0),
        (0, 0),
        (-1, 2),
        (-1, 1),
        (-1, 0),
    ]


def compute_reference_features(rows: list[tuple]) -> list[tuple]:
    minutes = Counter()
    for _, station, _, day, _, *hourly_values, _ in rows:
        for hour, value in enumerate(hourly_values):
            has_value = value is not None and value == value
            minutes[station, datetime.combine(date.fromisoformat(day), time(hour))] += (
                value if has_value else 0
            )
    result = []
    for station in sorted({station for station, _ in minutes}):
        timestamps = [ds for station_id, ds in minutes if station_id == station]
        for n in range((max(timestamps) - min(timestamps)) // timedelta(hours=1) + 1):
            ds = min(timestamps) + timedelta(hours=n)
            result.append(
                (
                    station,
                    ds,
                    *(minutes[station, ds - timedelta(days=lag)] for lag in (0, 1, 7)),
                )
            )
    return result


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(rows=st.lists(usage_rows, max_size=12), partitions=st.integers(1, 5))
def test_features_match_reference_implementation(spark, chargers, rows, partitions):
    usage_df = table(spark, rows, schemas.USAGE_SCHEMA).repartition(partitions)
    hourly_df = features.build_hourly_features(
        aggregate_daily_demand(usage_df, get_master_members(chargers))
    )
    assert collect_sorted_rows(
        hourly_df, "sta_id", "ds", "y", "prev_day", "prev_week"
    ) == compute_reference_features(rows)
