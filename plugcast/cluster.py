"""Spark utilities for local sessions, checkpointing, caching, partitioning and join hints."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugcast.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_MAX_ROWS = 50_000


def create_local_session(cores: int | str = "*", memory: str = "4g") -> SparkSession:
    """Create a local session with one shuffle partition per core, for tests and experiments."""
    spark_conf = {
        "spark.driver.memory": memory,
        "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.enabled": False,
        "spark.ui.showConsoleProgress": False,
        # On small data, query planning and code generation dominate the runtime.
        "spark.python.sql.dataFrameDebugging.enabled": False,
        "spark.sql.codegen.cache.maxEntries": 2000,
        "spark.sql.codegen.useIdInClassName": False,
    }
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .config(map=spark_conf)
        .getOrCreate()
    )
    spark.conf.set(
        "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    )
    return spark


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory, ``spark.checkpoint.dir``.

    Only local sessions fall back to a temporary directory, because executors on other nodes
    could not read it.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="plugcast-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/plugcast/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Truncate lineage by writing to a scratch table that is deleted when the application exits."""
    spark = rows.sparkSession
    scratch_dir = Folder(spark, new_scratch_path(spark, purpose))
    materialized_df = scratch_dir.stage(rows)
    scratch_dir.filesystem.deleteOnExit(scratch_dir.hadoop_path)
    return materialized_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def repartition_for_compute(
    rows: DataFrame, keys: Sequence[str], tasks_per_core: int = 1, min_tasks: int = 1
) -> DataFrame:
    """Repartition by ``keys`` for work that is compute-heavy relative to its input size.

    Adaptive query execution (AQE) coalesces small partitions, which would limit model fitting to a
    few cores. Setting an explicit partition count prevents this.
    """
    spark = rows.sparkSession
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    shuffle_partitions = int(
        initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    cores = spark.sparkContext.defaultParallelism
    return rows.repartition(
        max(shuffle_partitions, tasks_per_core * cores, min_tasks), *keys
    )


def hint_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is collected to the driver for a broadcast.

    Spark broadcasts either side based on its file size, regardless of the compression ratio or how
    many rows are generated from those files.
    """
    return rows.hint("merge")


def broadcast_if_small(
    rows: DataFrame, max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Hint a broadcast join for up to ``max_rows`` rows, otherwise a shuffle join. Triggers a count."""
    return F.broadcast(rows) if rows.count() <= max_rows else hint_shuffle_join(rows)
