"""Tests for the forecast job and request queue: options, rejected records, resuming and idempotent publishing."""

import logging
import sys
from datetime import date
from types import SimpleNamespace

import pytest

from plugcast import schemas
from plugcast.plans.requests import load_histories
from plugcast.sources.calendar import load_public_holidays
from plugcast.sources.dataset import Dataset
from tests.support import collect_sorted_rows, table, make_usage_row

RUN_DATE = date(2025, 12, 10)


class FailingSink:
    def append(self, *_):
        raise OSError("the result table is unreachable")


@pytest.fixture
def data(spark, odd_dir):
    return Dataset(spark, odd_dir)


def with_infinite_usage(dataset):
    row = make_usage_row("20251115", {3: float("inf")}, ("B1", "flat", "01"))
    return dataset.usage.union(table(dataset.spark, [row], schemas.USAGE_SCHEMA))


def test_requests_without_history_source_are_reported(spark, data, tmp_path):
    load_histories(data.requests, data.inventory, data.usage, tmp_path / "report")
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "report")), "reason", "run_month", "chrgr_typ"
    ) == [
        ("bad_month", 0, "S"),
        ("bad_month", 13, "S"),
        ("unknown_series", 12, ""),
        ("unknown_series", 12, "s"),
    ]


def test_public_holidays_are_loaded_from_optional_package(spark, monkeypatch):
    # Stub the holidays package with a fake holiday.
    holidays_stub = SimpleNamespace(
        country_holidays=lambda country, years: {date(y, 3, 1): country for y in years}
    )
    monkeypatch.setitem(sys.modules, "holidays", holidays_stub)
    assert collect_sorted_rows(load_public_holidays(spark, "XX", [2025])) == [
        (date(2025, 3, 1), "XX")
    ]
    monkeypatch.setitem(sys.modules, "holidays", None)
    with pytest.raises(RuntimeError, match="calendar table"):
        load_public_holidays(spark, "XX", [2025])
