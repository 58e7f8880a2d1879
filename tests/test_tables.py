"""Tests for folders and tables: atomic writes, idempotent loads, upserts and the shared scratch directory."""

from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from plugcast import cluster, schemas
from plugcast.plans.serving import ServingTable
from plugcast.sources.folders import Folder
from plugcast.sources.tables import AppendTable, KeyedTable
from tests.odd_dataset import make_published_rows
from tests.support import (
    assert_same_rows,
    fail_on_read,
    get_executed_plan,
    collect_sorted_rows,
    table,
)

SCHEMA = "id string, day date, n int"
JANUARY = date(2025, 1, 5)
MARCH = date(2025, 3, 5)


def test_folder_write_is_atomic(spark, tmp_path):
    df = table(spark, [("a", JANUARY, 1)], SCHEMA)
    folder = Folder(spark, tmp_path / "out")
    with pytest.raises((PySparkException, Py4JJavaError), match="source is down"):
        folder.stage(fail_on_read(df))
    assert not list(tmp_path.glob("[!_]*"))
    folder.stage(df)
    assert collect_sorted_rows(folder.stage(fail_on_read(df))) == [("a", JANUARY, 1)]
    with pytest.raises(FileExistsError):
        folder.write_new(df)


def test_append_is_idempotent_and_uncommitted_loads_are_ignored(spark, tmp_path):
    df = table(spark, [("a", JANUARY, 1)], SCHEMA)
    append_table = AppendTable(spark, tmp_path, SCHEMA)
    assert append_table.read().isEmpty()
    df.write.parquet(str(tmp_path / "_draft-of-a-killed-job"))
    for load_id in ["z", "z", "a"]:
        append_table.append(df, load_id)
    assert append_table.load_ids() == ["z", "a"]
    assert (append_table.read().count(), append_table.read("a").count()) == (2, 1)
    assert spark.read.parquet(str(tmp_path)).count() == 2
    with pytest.raises(ValueError):
        append_table.append(df, "../elsewhere")


def test_upserts_replace_rows_by_key_before_and_after_compaction(spark, tmp_path):
    keyed_table = KeyedTable(spark, tmp_path, SCHEMA, ["id", "day"], "day")
    keyed_table.append(
        table(spark, [("a", JANUARY, 1), (None, MARCH, 1), ("b", MARCH, 1)], SCHEMA),
        "one",
    )
    keyed_table.append(
        table(spark, [(None, MARCH, 2), ("c", MARCH, 2)], SCHEMA), "compacted-input"
    )
    expected = [(None, 2), ("a", 1), ("b", 1), ("c", 2)]
    assert collect_sorted_rows(keyed_table.current(), "id", "n") == expected

    keyed_table.compact()
    keyed_table.append(table(spark, [("a", JANUARY, 9)], SCHEMA), "one")
    assert collect_sorted_rows(keyed_table.current(), "id", "n") == expected
    assert "Exchange" not in get_executed_plan(keyed_table.current())

    matched_df = keyed_table.current(keys=table(spark, [(None, MARCH, 0)], SCHEMA))
    assert collect_sorted_rows(matched_df) == [(None, MARCH, 2)]
    assert (
        "= 202503)]" in get_executed_plan(matched_df).partition("PartitionFilters")[2]
    )


@pytest.mark.parametrize("day_column", ["day", None])
def test_merge_reads_bounded_number_of_files_as_loads_accumulate(
    spark, tmp_path, day_column
):
    keyed_table = KeyedTable(
        spark, tmp_path, SCHEMA, ["id", "day"], day_column, max_loads=3
    )
    days = [JANUARY + timedelta(days=30 * n) for n in range(22)]
    files_read = []

    def sum_by_key(df):
        files_read.append(len(df.inputFiles()))
        return (
            df.groupBy("id", "day")
            .sum("n")
            .selectExpr("id", "day", "int(`sum(n)`) AS n")
        )

    for batch_id, day in enumerate(days):
        keyed_table.merge(
            table(spark, [("new", day, 1), ("late", JANUARY, 1)], SCHEMA),
            sum_by_key,
            f"batch-{batch_id}",
        )
    assert 0 < min(files_read) and max(files_read) <= 2 * 3
    assert collect_sorted_rows(keyed_table.current()) == [
        ("late", JANUARY, 22),
        *(("new", day, 1) for day in days),
    ]
    assert len(keyed_table.load_ids()) == 22 < len(keyed_table.loads())


def test_serving_table_upsert_is_idempotent_and_order_independent(spark, tmp_path):
    rows = make_published_rows()
    loads = {"odd": rows[1::2], "even": rows[::2]}
    full_load_table = ServingTable(spark, tmp_path / "whole")
    incremental_table = ServingTable(spark, tmp_path / "parts")
    full_load_table.upsert(table(spark, rows, schemas.RESULTS_SCHEMA), "all")
    for load_id in ["odd", "even", "odd"]:
        incremental_table.upsert(
            table(spark, loads[load_id], schemas.RESULTS_SCHEMA), load_id
        )
    assert_same_rows(incremental_table.read(), full_load_table.read())


def make_session_stub(master: str, checkpoint_dir: str | None):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(
        conf={cluster.CHECKPOINT_SETTING: checkpoint_dir}, sparkContext=context
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = make_session_stub("yarn", "hdfs://shared/checkpoints/")
    first_path, second_path = (
        cluster.new_scratch_path(session, "run") for _ in range(2)
    )
    assert (
        first_path.startswith("hdfs://shared/checkpoints/plugcast/run-")
        and first_path != second_path
    )


def test_checkpoint_dir_is_required_outside_local_mode():
    assert (
        Path(cluster.new_scratch_path(make_session_stub("local[2]", None), "run"))
        .parents[1]
        .is_dir()
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match=cluster.CHECKPOINT_SETTING):
            cluster.new_scratch_path(make_session_stub(master, None), "run")
