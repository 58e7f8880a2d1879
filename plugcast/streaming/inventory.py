"""Streaming upserts of inventory entries into a current inventory table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugcast.schemas import SERIES_KEY, SERIES_FIELDS
from plugcast.sources.tables import KeyedTable
from plugcast.streaming.job import StreamJob


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*SERIES_KEY).agg(
        F.max("entry_no").alias("entry_no"),
        F.max_by("chrgr_cnt", "entry_no").alias("chrgr_cnt"),
        F.max_by("chrgr_list", "entry_no").alias("chrgr_list"),
        F.sum("entries").alias("entries"),
    )


class InventoryUpsertJob(StreamJob):
    """Maintain each series' entry count and latest entry by ``entry_no``, regardless of arrival order."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path)
        schema = f"{SERIES_FIELDS}, entry_no bigint, chrgr_cnt bigint, chrgr_list string, entries bigint"
        self.inventory = KeyedTable(spark, f"{path}/inventory", schema, SERIES_KEY)

    def process(self, batch: DataFrame, load_id: str) -> None:
        updates = _get_latest_entries(batch.withColumn("entries", F.lit(1)))
        self.inventory.merge(updates, _get_latest_entries, load_id)

    def result(self) -> DataFrame:
        return self.inventory.current()
