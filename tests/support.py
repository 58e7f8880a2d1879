"""Helpers for building small tables and comparing results."""

import os
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from plugcast import schemas

NAN = float("nan")
DAILY_SCHEMA = f"{schemas.SERIES_FIELDS}, std_date date, y array<double>"


def sample_dir(name: str) -> Path:
    """Return the directory of the named sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"]) / name


def make_usage_row(
    day: date | str | None,
    hours: dict[int, float] | list[float] | None = None,
    charger: tuple[str | None, str | None, str | None] = ("B1", "S1", "01"),
    total: float | None = None,
    loaded: datetime | None = None,
) -> tuple:
    """Build a usage table row. Unspecified hours are null."""
    by_hour = hours if isinstance(hours, dict) else dict(enumerate(hours or []))
    values = [
        None if by_hour.get(hour) is None else float(by_hour[hour])
        for hour in range(24)
    ]
    date_str = day.strftime("%Y%m%d") if isinstance(day, date) else day
    return (*charger, date_str, total, *values, loaded)


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it does not require a Python worker."""
    return spark.createDataFrame(make_arrow_table(spark, rows, schema), schema)


def make_arrow_table(spark: SparkSession, rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = (
        spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>))")
        .toArrow()
        .schema
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_daily_df(
    spark: SparkSession, histories: dict[str, np.ndarray], start_date: date
) -> DataFrame:
    """Build daily demand from hourly values, with one slow-charger series per station of operator B1."""
    rows = [
        (
            "B1",
            station,
            "S",
            start_date + timedelta(days=offset),
            hourly_values.tolist(),
        )
        for station, y in histories.items()
        for offset, hourly_values in enumerate(np.asarray(y, float).reshape(-1, 24))
    ]
    return table(spark, rows, DAILY_SCHEMA)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in the dataset directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def _sort_for_comparison(arrow_table: pa.Table) -> pa.Table:
    """Sort by non-float scalar columns, then by rounded floats, so equivalent tables have the same row order."""
    exact_columns, float_columns = [], []
    for column in arrow_table.columns:
        if pa.types.is_floating(column.type):
            float_columns.append(pc.round(column, 5))
        elif not pa.types.is_nested(column.type):
            exact_columns.append(column)
    sort_keys = pa.table(
        {str(i): column for i, column in enumerate(exact_columns + float_columns)}
    )
    return arrow_table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_for_comparison(actual), _sort_for_comparison(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_nested(actual_col.type):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
            continue
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(), expected_col.to_numpy(), 1e-8, 1e-6, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), name


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().partition("== Initial Plan ==")[0]


def fail_on_read(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that raises an error when any row is read."""
    return df.filter("rand() < 0 OR raise_error('the source is down') IS NULL")
