"""Readers for a charging network's input tables, using explicit schemas."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from plugcast import schemas


def stream_parquet(
    spark: SparkSession, path: str, schema: str, max_bytes_per_batch: int = 256 * 2**30
) -> DataFrame:
    """Stream the Parquet file or directory at ``path`` in size-limited micro-batches."""
    # The file source rejects a single file path but accepts a glob that matches only that file.
    parent, separator, name = str(path).rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_bytes_per_batch
    )
    # The default maxFileAge of one week would skip files that arrive with an old modification time.
    return reader.option("maxFileAge", "36500d").parquet(
        f"{parent}{separator}{{{name}}}"
    )


@dataclass(frozen=True)
class Dataset:
    """A directory of input tables, each stored as a ``<name>.parquet`` file or directory."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))

    @cached_property
    def chargers(self) -> DataFrame:
        """Charger master data, expected to have one row per charger."""
        return self._read("chargers", schemas.CHARGERS_SCHEMA)

    @cached_property
    def usage(self) -> DataFrame:
        """Charging minutes per hour, expected to have one row per charger and day."""
        return self._read("charger_usage", schemas.USAGE_SCHEMA)

    @cached_property
    def corrections(self) -> DataFrame:
        """Manual corrections to daily totals; a higher ``correction_id`` is more recent."""
        return self._read("usage_corrections", schemas.CORRECTIONS_SCHEMA)

    @cached_property
    def inventory(self) -> DataFrame:
        """Stored inventory entries, possibly several per series; a higher ``entry_no`` is more recent."""
        return self._read("station_inventory", schemas.INVENTORY_ENTRIES_SCHEMA)

    @cached_property
    def inventory_files(self) -> DataFrame:
        """Raw text of legacy inventory files."""
        return self._read("inventory_files", schemas.INVENTORY_FILES_SCHEMA)

    @cached_property
    def calendar(self) -> DataFrame:
        """Public holidays, one row per date."""
        return self._read("holiday_calendar", schemas.CALENDAR_SCHEMA)

    @cached_property
    def requests(self) -> DataFrame:
        """The queue of requested forecast runs."""
        return self._read("forecast_requests", schemas.REQUESTS_SCHEMA)

    @cached_property
    def published(self) -> DataFrame:
        """The append-only table of forecasts published by previous runs."""
        return self._read("published_forecasts", schemas.RESULTS_SCHEMA)

    def usage_stream(self) -> DataFrame:
        return stream_parquet(
            self.spark, self.path("charger_usage"), schemas.USAGE_SCHEMA
        )

    def inventory_stream(self) -> DataFrame:
        return stream_parquet(
            self.spark, self.path("station_inventory"), schemas.INVENTORY_ENTRIES_SCHEMA
        )
