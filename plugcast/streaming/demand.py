"""Hourly and weekly demand aggregations over the usage stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugcast import schemas
from plugcast.cluster import cached
from plugcast.functions.hours import reported_minutes, sum_by_hour
from plugcast.operators.inventory import get_master_members
from plugcast.operators.series import aggregate_daily_demand, to_hours
from plugcast.operators.usage import dated, get_unassigned_usage
from plugcast.schemas import SERIES_KEY, SERIES_DAY_KEY, STATION
from plugcast.sources.tables import AppendTable, KeyedTable
from plugcast.streaming.job import StreamJob

_WINDOW_KEY = [*STATION, "window_start"]
_DEDUP_KEY = [*STATION, "std_date", "digest"]


def _sum_by_day(days: DataFrame) -> DataFrame:
    return days.groupBy(*SERIES_DAY_KEY).agg(
        F.sum("usage_rows").alias("usage_rows"), sum_by_hour("y").alias("y")
    )


class HourlyDemandJob(StreamJob):
    """Aggregate hourly demand per series for each reported day, including late and duplicate rows.

    Rows that cannot be assigned to a series are written to ``quarantine`` with a reason.
    """

    def __init__(self, chargers: DataFrame, path: str):
        super().__init__(path)
        spark = chargers.sparkSession
        self.chargers = chargers
        schema = f"{schemas.SERIES_FIELDS}, std_date date, usage_rows bigint, y array<double>"
        self.demand = KeyedTable(
            spark, f"{path}/demand", schema, SERIES_DAY_KEY, "std_date"
        )
        self.quarantine = AppendTable(
            spark, f"{path}/quarantine", schemas.QUARANTINED_USAGE_SCHEMA
        )

    def process(self, batch: DataFrame, load_id: str) -> None:
        self.quarantine.append(get_unassigned_usage(batch, self.chargers), load_id)
        self.demand.merge(
            aggregate_daily_demand(batch, get_master_members(self.chargers)),
            _sum_by_day,
            load_id,
        )

    def result(self) -> DataFrame:
        return to_hours(self.demand.current(), "y").select(
            *SERIES_KEY, "ds", "y", "usage_rows"
        )


def _sum_by_window(windows: DataFrame) -> DataFrame:
    return windows.groupBy(*_WINDOW_KEY).agg(
        F.sum("usage_rows").alias("usage_rows"), F.sum("minutes").alias("minutes")
    )


class WeeklyDemandJob(StreamJob):
    """Aggregate demand per station over sliding windows of ``window_days`` with a one-day slide.

    Exact duplicates are counted once, however far apart they arrive: ``delivered`` stores a hash
    of each distinct row, and each batch is deduplicated against the hashes for the dates it contains.
    """

    def __init__(self, spark: SparkSession, path: str, window_days: int = 7):
        super().__init__(path)
        self.window_days = window_days
        digest_schema = "busi_id string, sta_id string, std_date date, digest bigint, minutes double"
        self.delivered = KeyedTable(
            spark, f"{path}/delivered", digest_schema, _DEDUP_KEY, "std_date"
        )
        schema = "busi_id string, sta_id string, window_start date, usage_rows bigint, minutes double"
        self.windows = KeyedTable(
            spark, f"{path}/windows", schema, _WINDOW_KEY, "window_start"
        )

    def process(self, batch: DataFrame, load_id: str) -> None:
        # xxhash64 skips nulls, so include a null flag per column to capture their positions.
        digest = F.xxhash64(*batch.columns, *map(F.isnull, batch.columns)).alias(
            "digest"
        )
        usage = dated(batch.dropna(subset=STATION)).withColumn(
            "minutes", reported_minutes()
        )
        # Deduplicate before the anti join to avoid skew: its shuffle would send all copies to one task.
        deduplicated = usage.groupBy(*STATION, "std_date", digest).agg(
            F.max("minutes").alias("minutes")
        )
        with cached(deduplicated) as usage:
            self.delivered.append(
                usage.join(self.delivered.current(usage), _DEDUP_KEY, "left_anti"),
                load_id,
            )

        daily_totals = (
            self.delivered.read(load_id)
            .groupBy(*STATION, "std_date")
            .agg(F.count("*").alias("usage_rows"), F.sum("minutes").alias("minutes"))
        )
        windows = daily_totals.withColumn(
            "back", F.explode(F.lit(list(range(self.window_days))))
        ).withColumn("window_start", F.date_sub("std_date", "back"))
        self.windows.merge(_sum_by_window(windows), _sum_by_window, load_id)

    def result(self) -> DataFrame:
        return self.windows.current()
