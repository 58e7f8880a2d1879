"""Test skew handling in the shared join helpers, using a hot key with a third of all rows."""

import pytest
from pyspark.sql import functions as F

from plugcast.cluster import materialize
from plugcast.llm.frames import join_lookup, join_aggregate
from tests.support import get_executed_plan


@pytest.mark.parametrize("join", [join_lookup, join_aggregate])
def test_skewed_key_is_split_across_tasks(no_broadcasts, join):
    no_broadcasts.conf.set("spark.sql.shuffle.partitions", 24)
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        no_broadcasts.conf.set(f"spark.sql.adaptive.{setting}", "1k")
    skewed_df = no_broadcasts.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "rand(0)"
    )
    key_counts = skewed_df.groupBy("key").count()
    if join is join_lookup:
        lookup_df = materialize(key_counts, "totals")
        joined = join_lookup(
            skewed_df, F.col("key"), lookup_df, lambda row: {"count": row["count"]}
        )
    else:
        joined = join_aggregate(skewed_df, key_counts, ["key"])
    assert "skew=true" in get_executed_plan(joined)
    assert joined.filter("count = 10000").count() == 10_000
