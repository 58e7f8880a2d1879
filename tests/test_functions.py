"""Tests for column expressions on edge cases where engines and libraries often differ."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from plugcast.functions import days
from plugcast.functions.chargers import strip_whitespace
from plugcast.functions.draws import normal_draw, uniform_draw
from plugcast.operators.published import published_minutes, format_results
from plugcast.schemas import SERIES_FIELDS
from tests.support import NAN, collect_sorted_rows, table


def test_parse_day_matches_python_date(spark):
    def parse_reference_date(text: str) -> date | None:
        try:
            return date(int(text[:4]), int(text[4:6]), int(text[6:]))
        except ValueError:
            return None

    date_strings = [
        f"{year:04d}{month_day:04d}"
        for year in (0, 1, 1582, 2024, 2025, 9999)
        for month_day in range(1400)
    ]
    date_strings += [f"{year:04d}0229" for year in range(10_000)]
    parsed_df = table(spark, [(text,) for text in date_strings], "text string").select(
        "text", days.parse_day("text")
    )
    assert dict(parsed_df.collect()) == {
        text: parse_reference_date(text) for text in date_strings
    }


def test_parse_day_requires_exactly_eight_ascii_digits(spark):
    invalid_dates = [
        None,
        "",
        "2025061",
        "202506011",
        "2025-6-1",
        " 2025061",
        "20250601\n",
        "２０２５0601",
    ]
    invalid_df = table(spark, [(text,) for text in invalid_dates], "text string")
    assert dict(
        invalid_df.select("text", days.parse_day("text")).collect()
    ) == dict.fromkeys(invalid_dates)


def test_history_cutoff_is_end_of_previous_month(spark):
    months_df = table(
        spark, [(month,) for month in (None, 0, 1, 3, 12, 13)], "month int"
    )
    cutoff = days.history_cutoff(F.lit(date(2024, 7, 4)), F.col("month"))
    assert dict(months_df.select("month", cutoff).collect()) == {
        None: None,
        0: None,
        1: date(2023, 12, 31),
        3: date(2024, 2, 29),
        12: date(2024, 11, 30),
        13: None,
    }


def test_dst_transition_day_has_24_hours(spark):
    hours_df = spark.range(24).select(
        days.hour_start(F.lit(date(2025, 9, 7)), "id").alias("ds")
    )
    assert collect_sorted_rows(hours_df) == [
        (datetime(2025, 9, 7, hour),) for hour in range(24)
    ]


def test_strip_whitespace_trims_tabs_and_preserves_inner_spaces(spark):
    assert (
        spark.range(1).select(strip_whitespace(F.lit("\t 0 1 \n"))).first()[0] == "0 1"
    )


def test_format_results_clamps_at_zero_without_upper_bound(spark):
    values = [-3.2, NAN, 12.345678, 130.5, 0.00015]
    rows = [
        ("B1", "S1", "S", datetime(2025, 12, 1, hour), yhat)
        for hour, yhat in enumerate(values, start=7)
    ]
    forecast_df = table(spark, rows, f"{SERIES_FIELDS}, ds timestamp_ntz, yhat double")
    result_df = format_results(forecast_df, F.lit(date(2025, 12, 10)))
    assert collect_sorted_rows(result_df)[0] == (
        date(2025, 12, 1),
        "07",
        "B1",
        "S1",
        "S",
        0.0,
        "2025-12-10",
    )
    assert [row[5] for row in collect_sorted_rows(result_df)] == [
        0,
        0,
        12.3457,
        130.5,
        0.0002,
    ]


def test_published_minutes_matches_decimal_rounding_and_rarely_falls_back_to_it(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    ties = (np.floor(10 ** rng.uniform(0, 13, 2000)) + 0.5) / 1e4
    typical_values = rng.uniform(-10, 5000, 2000)
    near_ties = [*np.nextafter(ties, 0), *np.nextafter(ties, np.inf)]
    edge_cases = [*ties, *near_ties, -0.0, 1e308, np.inf, -np.inf, NAN, None]
    forecast_df = table(
        spark, [(yhat,) for yhat in [*typical_values, *edge_cases]], "yhat double"
    )
    pairs = forecast_df.select(
        published_minutes(), F.expr("round(greatest(nanvl(yhat, 0d), 0d), 4)")
    ).collect()
    assert [repr(actual) for actual, _ in pairs] == [
        repr(expected) for _, expected in pairs
    ]

    monkeypatch.setattr(F, "round", lambda *_: F.lit(None))
    fallback_df = table(
        spark, [(yhat,) for yhat in typical_values], "yhat double"
    ).filter(published_minutes().isNull())
    assert fallback_df.count() < len(typical_values) / 100


def test_random_draws_follow_expected_distributions(spark):
    draws = (
        spark.range(20_000)
        .select(uniform_draw("id").alias("u"), normal_draw("id").alias("z"))
        .toArrow()
    )
    u = draws["u"].to_numpy()
    z = draws["z"].to_numpy()
    assert np.histogram(u, 10, (0, 1))[0] == pytest.approx([2000] * 10, rel=0.08)
    assert (z.mean(), z.std()) == pytest.approx((0, 1), abs=0.03)
