"""Key-based table operations: null-safe joins, deduplication, upserts and updates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_aliases = {name: f"_right_{name}" for name in keys}
    join_condition = " AND ".join(
        f"`{name}` <=> `{alias}`" for name, alias in right_aliases.items()
    )
    joined = left.join(
        right.withColumnsRenamed(right_aliases), F.expr(join_condition), how
    )
    return joined.drop(*right_aliases.values())


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Left-join ``df``, whose keys may be skewed, to a lookup table with one row per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle.
    A lookup that was just aggregated by the join key would not, so it is rebalanced first.
    """
    lookup = lookup.hint("rebalance")
    if null_safe:
        return null_safe_join(df, lookup, keys, "left")
    return df.join(lookup, list(keys), "left")


def keep_latest_by_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order``. Null keys are grouped too.

    Uses an aggregate rather than a window, so partial aggregation reduces hot keys before the shuffle.
    """
    values = F.struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(F.max_by(values, order).alias("last"))
    return latest.select(*keys, "last.*").select(*df.columns)


def upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Upsert whole ``source`` rows into ``target``; unmatched target keys keep their latest row by ``order``."""
    versions = target.withColumn("is_fresh", F.lit(False)).unionByName(
        source.withColumn("is_fresh", F.lit(True)), allowMissingColumns=True
    )
    ranked = versions.withColumn("precedence", F.struct("is_fresh", order)).drop(
        "is_fresh", order
    )
    return keep_latest_by_key(ranked, keys, "precedence").drop("precedence")


def update_column(
    df: DataFrame, updates: DataFrame, keys: Sequence[str], column: str, order: str
) -> DataFrame:
    """Update ``column`` in rows that match ``updates`` on ``keys``, without inserting new rows.

    The update with the greatest ``order`` is applied, even if its value is null. ``order`` is added
    to the result and is null for unmatched rows. Null keys never match.
    """
    latest_updates = keep_latest_by_key(
        updates.select(*keys, order, F.col(column).alias("new_value")), keys, order
    )
    value = F.when(F.col(order).isNotNull(), F.col("new_value")).otherwise(
        F.col(column)
    )
    updated = lookup_join(df, latest_updates, keys).withColumn(column, value)
    return updated.select(*df.columns, order)
