"""Append-only and upsert tables with idempotent writes.

Each write is a *load*: one new partition directory, ``load=<sequence>-<id>``. Reusing a load ID
is a no-op, so a resumed job or a replayed micro-batch cannot duplicate rows.
"""

import json
import re
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plugcast.cluster import cached
from plugcast.operators.keyed import null_safe_join
from plugcast.sources.folders import Folder

_LOAD_PREFIX = "load="
_LOAD_ID_PATTERN = re.compile(r"[A-Za-z0-9_.-]+")
# Reserved load ID; it does not match _LOAD_ID_PATTERN, so callers cannot use it.
_COMPACTION = "~compaction"
_LIVE_LOADS_FILE = "_live.json"


def _parse_load_sequence(load: str) -> int:
    return int(load.partition("-")[0])


def _parse_load_id(load: str) -> str:
    return load.partition("-")[2]


class AppendTable:
    """An append-only table, created by its first load and readable by any Spark reader.

    If ``day_column`` is set, each load is subpartitioned by that column's ``year_month``.
    """

    file_format = "parquet"
    options: dict[str, str] = {}

    def __init__(
        self, spark: SparkSession, path: str, schema: str, day_column: str | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.day_column = day_column
        self.partition: dict[str, Column] = {}
        if day_column:
            self.partition = {
                "year_month": F.year(day_column) * 100 + F.month(day_column)
            }
        self._empty = spark.createDataFrame([], schema).limit(0)
        self.columns = self._empty.columns

    def loads(self) -> list[str]:
        """Return the values of the ``load`` partition column, oldest first."""
        return self.folder.names(_LOAD_PREFIX)

    def load_ids(self) -> list[str]:
        """Return the IDs of committed loads, oldest first, excluding compactions."""
        return [
            _parse_load_id(load)
            for load in self.loads()
            if _parse_load_id(load) != _COMPACTION
        ]

    def load_folder(self, load_id: str) -> Folder:
        """Return the load's existing directory, or the one it would use if written next."""
        if not _LOAD_ID_PATTERN.fullmatch(load_id):
            raise ValueError(
                f"a load id must match {_LOAD_ID_PATTERN.pattern}, got {load_id!r}"
            )
        matches = (load for load in self.loads() if _parse_load_id(load) == load_id)
        return self.folder / (
            _LOAD_PREFIX + (next(matches, None) or self._upcoming(load_id))
        )

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append ``df`` atomically; no-op if ``load_id`` is already committed."""
        self.load_folder(load_id).create_once(
            lambda path: self._write(df, path, load_id)
        )

    def read(self, load_id: str | None = None) -> DataFrame:
        """Read a single load, or all loads if ``load_id`` is omitted."""
        load_ids = set(self.load_ids()) if load_id is None else {load_id}
        return self._scan(
            [load for load in self.loads() if _parse_load_id(load) in load_ids]
        ).select(*self.columns)

    def _upcoming(self, load_id: str) -> str:
        loads = self.loads()
        return f"{_parse_load_sequence(loads[-1]) + 1 if loads else 0:08d}-{load_id}"

    def _write(self, df: DataFrame, path: str, load_id: str) -> None:
        writer = (
            self._arranged(df).write.format(self.file_format).options(**self.options)
        )
        writer.save(path, partitionBy=list(self.partition) or None)

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df.select(*self.columns).withColumns(self.partition)

    def _scan(self, loads: Sequence[str]) -> DataFrame:
        """Read the given loads, each optionally narrowed to a partition subdirectory."""
        empty_df = self._empty.withColumns({"load": F.lit(""), **self.partition})
        if not loads:
            return empty_df
        reader = self.spark.read.format(self.file_format).schema(empty_df.schema)
        paths = [f"{self.folder.path}/{_LOAD_PREFIX}{load}" for load in loads]
        return reader.load(paths, basePath=self.folder.path, **self.options)


class KeyedTable(AppendTable):
    """A merge-on-read upsert table: rows in a later load replace earlier rows with the same key.

    The table is partitioned by the month of ``day_column``, which must be part of the key, or otherwise
    hash-partitioned by key into ``buckets``. An upsert writes only the changed keys and reads only the
    affected partitions. Any partition spanning at least ``max_loads`` loads is compacted first, so the
    cost of an upsert does not grow with the table's history. Each load stores a manifest of the live
    loads per partition. Only one writer at a time is supported, and ``buckets`` must never change.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        day_column: str | None = None,
        buckets: int = 16,
        max_loads: int = 8,
    ):
        super().__init__(spark, path, schema, day_column)
        self.key, self.max_loads = list(key), max_loads
        self.partition = self.partition or {
            "key_bucket": F.pmod(F.xxhash64(*key), F.lit(buckets))
        }
        (self._part,) = self.partition

    def append(self, df: DataFrame, load_id: str) -> None:
        """Upsert ``df`` atomically; no-op if ``load_id`` is already committed."""
        if not self.load_folder(load_id).exists():
            self.compact(self.max_loads)
            super().append(df, load_id)

    def versions(self) -> DataFrame:
        """Return all row versions not yet dropped by compaction, with their ``load`` column."""
        return self._scan_parts(self._live_loads())

    def current(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current snapshot, optionally filtered to rows whose key is in ``keys``."""
        live_loads = self._live_loads()
        if keys is None:
            return self._newest(self._scan_parts(live_loads), live_loads.values())
        # Safe to collect: these sets are bounded by the number of calendar days or buckets.
        pruning_columns = (
            [self._part, self.day_column] if self.day_column else [self._part]
        )
        pruning_values = (
            keys.withColumns(self.partition)
            .agg(*map(F.collect_set, pruning_columns))
            .first()
        )
        live_loads = {
            part: live_loads[part]
            for part in map(str, pruning_values[0])
            if part in live_loads
        }
        df = self._scan_parts(live_loads)
        for column, values in zip(pruning_columns, pruning_values):
            df = df.filter(F.col(column).isin(values))
        df = null_safe_join(df, keys.select(*self.key), self.key, "left_semi")
        return self._newest(df, live_loads.values())

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        load_id: str,
    ) -> None:
        """Apply ``merge_fn`` to ``updates`` and the existing rows with matching keys, then upsert.

        ``merge_fn`` receives the union of both, with an ``is_new`` flag. The first load skips it, so
        ``updates`` must already be a valid table that ``merge_fn`` would leave unchanged.
        """
        load_ids = self.load_ids()
        if not load_ids:
            self.append(updates, load_id)
        elif load_id not in load_ids:
            with cached(updates.select(*self.columns)) as new_df:
                existing_df = self.current(new_df).withColumn("is_new", F.lit(False))
                self.append(
                    merge_fn(
                        existing_df.union(new_df.withColumn("is_new", F.lit(True)))
                    ),
                    load_id,
                )

    def compact(self, min_loads: int = 2) -> None:
        """Compact partitions spanning at least ``min_loads`` loads; readers skip the superseded files."""
        to_compact = {
            part: loads
            for part, loads in self._live_loads().items()
            if len(loads) >= min_loads
        }
        if to_compact:
            latest_df = self._newest(self._scan_parts(to_compact), to_compact.values())
            folder = self.folder / (_LOAD_PREFIX + self._upcoming(_COMPACTION))
            folder.create_once(lambda path: self._write(latest_df, path, _COMPACTION))

    def _live_loads(self) -> dict[str, list[str]]:
        """Read the latest manifest, which maps each partition to the loads that readers must scan."""
        loads = self.loads()
        if not loads:
            return {}
        return json.loads(
            (self.folder / f"{_LOAD_PREFIX}{loads[-1]}/{_LIVE_LOADS_FILE}").read_text()
        )

    def _scan_parts(self, live_loads: dict[str, list[str]]) -> DataFrame:
        return self._scan(
            [
                f"{load}/{self._part}={part}"
                for part, loads in live_loads.items()
                for load in loads
            ]
        )

    def _newest(
        self, df: DataFrame, loads_by_partition: Collection[list[str]]
    ) -> DataFrame:
        if any(len(loads) > 1 for loads in loads_by_partition):
            version_rank = F.rank().over(
                Window.partitionBy(*self.key).orderBy(F.desc("load"))
            )
            df = df.withColumn("age", version_rank).filter("age = 1")
        return df.select(*self.columns)

    def _write(self, df: DataFrame, path: str, load_id: str) -> None:
        super()._write(df, path, load_id)
        staging_dir = Folder(self.spark, path)
        live_loads = self._live_loads()
        load = self._upcoming(load_id)
        for part in staging_dir.names(f"{self._part}="):
            live_loads[part] = (
                [load] if load_id == _COMPACTION else [*live_loads.get(part, []), load]
            )
        (staging_dir / _LIVE_LOADS_FILE).create_text_once(json.dumps(live_loads))

    def _arranged(self, df: DataFrame) -> DataFrame:
        # The input is hash-partitioned by key, so without a rebalance every task would write a file
        # to every partition. Sorting by day lets readers skip row groups when filtering on date.
        rebalanced = super()._arranged(df).hint("rebalance", self._part)
        return (
            rebalanced.sortWithinPartitions(self._part, self.day_column)
            if self.day_column
            else rebalanced
        )
