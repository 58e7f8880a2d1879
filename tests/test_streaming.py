"""Tests that streaming jobs give the same result regardless of batching, row order or replays."""

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from plugcast import schemas
from plugcast.queries import streams_sql
from plugcast.sources.dataset import Dataset
from plugcast.sources.tables import KeyedTable
from plugcast.streaming.demand import HourlyDemandJob, WeeklyDemandJob
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
    table,
    make_usage_row,
)


def write_input_batches(source_path: str, input_dir: Path, n_batches: int):
    """Write the source rows to `input_dir` in random order, one file per iteration, yielding each batch index."""
    rows = pq.read_table(source_path)
    shuffled_indices = random.Random(5).sample(range(len(rows)), len(rows))
    input_dir.mkdir()
    for n in range(n_batches):
        pq.write_table(
            rows.take(shuffled_indices[n::n_batches]), input_dir / f"part-{n}.parquet"
        )
        yield n


def test_auto_compaction_bounds_files_read_and_preserves_results(
    spark, odd_dir, tmp_path, monkeypatch
):
    job = WeeklyDemandJob(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    files_read = []

    def current_spy(keyed_table, keys=None, original_current=KeyedTable.current):
        df = original_current(keyed_table, keys)
        files_per_month = Counter(Path(file).parent.name for file in df.inputFiles())
        files_read.append(max(files_per_month.values(), default=0))
        return df

    monkeypatch.setattr(KeyedTable, "current", current_spy)
    for n in write_input_batches(
        Dataset(spark, odd_dir).path("charger_usage"), input_dir, 20
    ):
        job.process(
            spark.read.parquet(str(input_dir / f"part-{n}.parquet")), f"batch-{n}"
        )
    assert max(files_read) == job.windows.max_loads
    assert_same_rows(
        job.result(),
        connect_duckdb(odd_dir).sql(streams_sql.STREAM_WEEKLY_DEMAND).to_arrow_table(),
    )


def test_invalid_rows_are_quarantined_with_reason(spark, tmp_path):
    job = HourlyDemandJob(
        table(spark, [("B1", "S1", "01", "02")] * 2, schemas.CHARGERS_SCHEMA),
        str(tmp_path),
    )
    invalid_rows = {
        "missing_id": make_usage_row("20250230", {9: 1}, ("B1", None, "01")),
        "bad_day": make_usage_row("20250230", {9: 2}),
        "unknown_charger": make_usage_row("20250228", {9: 3}, ("B1", "S1", "02")),
    }
    job.process(
        table(
            spark,
            [make_usage_row("20250228", {9: 4}), *invalid_rows.values()],
            schemas.USAGE_SCHEMA,
        ),
        "only",
    )
    assert collect_sorted_rows(job.quarantine.read()) == [
        (*row, reason) for reason, row in invalid_rows.items()
    ]
    assert collect_sorted_rows(job.result().filter("y != 0"), "y", "usage_rows") == [
        (4.0, 1)
    ]
