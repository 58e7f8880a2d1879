"""Tests that the pooled model's features are built in partitions of bounded size."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from plugcast import schemas
from plugcast.model import pooled
from tests.support import DAILY_SCHEMA, table


def test_feature_partition_size_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(pooled, "_DAYS_PER_TASK", 100, raising=False)
    boundary_dates = [date(2025, 1, 1) + timedelta(offset) for offset in (0, 9)]
    rows = [
        ("B1", f"S{n}", "S", day, [1.0] * 24)
        for n in range(200)
        for day in boundary_dates
    ]
    daily_df = table(spark, rows, DAILY_SCHEMA)
    capacity_df = daily_df.select(
        *schemas.SERIES_KEY, F.lit(2).alias("chrgr_cnt")
    ).distinct()
    features_df = pooled.pooled_features(
        daily_df, capacity_df, table(spark, [], schemas.CALENDAR_SCHEMA)
    )
    partition_sizes = (
        features_df.withColumn("task", F.spark_partition_id())
        .toPandas()
        .task.value_counts()
    )
    assert partition_sizes.sum() == 2000 and partition_sizes.max() <= 250
