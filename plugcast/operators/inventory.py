"""Station inventory: charger membership and counts for each series.

Membership has two sources. The charger *master* is the current source of truth. The stored *inventory*
is the result of earlier refreshes and manual edits, and may contain multiple entries per series.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugcast.functions.chargers import (
    capacity_bounds,
    charger_type,
    has_chargers,
    strip_whitespace,
)
from plugcast.operators.keyed import keep_latest_by_key, upsert
from plugcast.schemas import CHARGER_KEY, SERIES_KEY


def _with_charger_type(chargers: DataFrame) -> DataFrame:
    return chargers.select(*CHARGER_KEY, charger_type().alias("chrgr_typ"))


def build_inventory(chargers: DataFrame) -> DataFrame:
    """Build one inventory record per series from the charger master.

    ``chrgr_cnt`` counts every row; ``chrgr_list`` concatenates the non-null IDs in code point order.
    """
    id_list = F.expr("listagg(chrgr_id, ',') WITHIN GROUP (ORDER BY chrgr_id)")
    by_series = _with_charger_type(chargers).groupBy(*SERIES_KEY)
    return by_series.agg(F.count("*").alias("chrgr_cnt"), id_list.alias("chrgr_list"))


def refresh_inventory(inventory: DataFrame, chargers: DataFrame) -> DataFrame:
    """Upsert master records into the inventory; series missing from the master keep their latest entry."""
    return upsert(inventory, build_inventory(chargers), SERIES_KEY, order="entry_no")


def get_master_members(chargers: DataFrame) -> DataFrame:
    """Return the distinct combinations of charger key and charger type in the master."""
    return _with_charger_type(chargers).distinct()


def get_master_capacity(chargers: DataFrame) -> DataFrame:
    """Return the charger count and hourly capacity bounds for each series in the master."""
    counts = (
        _with_charger_type(chargers)
        .groupBy(*SERIES_KEY)
        .agg(F.count("*").alias("chrgr_cnt"))
    )
    return counts.withColumns(capacity_bounds())


def _explode_charger_lists(inventory: DataFrame) -> DataFrame:
    """Explode each series' latest charger list; a null list produces one row with a null ID."""
    latest = keep_latest_by_key(inventory, SERIES_KEY, "entry_no")
    exploded_ids = F.posexplode_outer(F.split("chrgr_list", ",")).alias(
        "place", "piece"
    )
    return latest.select(*SERIES_KEY, "chrgr_cnt", exploded_ids).withColumn(
        "chrgr_id", strip_whitespace("piece")
    )


def get_inventory_members(inventory: DataFrame) -> DataFrame:
    """Return the distinct chargers in each series' latest entry, with the ``get_master_members`` schema."""
    members = _explode_charger_lists(inventory).filter("chrgr_id IS NOT NULL")
    return members.select(*CHARGER_KEY, "chrgr_typ").distinct()


def get_inventory_capacity(inventory: DataFrame) -> DataFrame:
    """Return the charger count and capacity bounds from each series' first inventory entry.

    ``count_conflict`` flags series whose latest entry has a different count.
    """
    first_count = F.min_by("chrgr_cnt", "entry_no")
    last_count = F.max_by("chrgr_cnt", "entry_no")
    counts = inventory.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("entries"),
        first_count.alias("chrgr_cnt"),
        last_count.alias("last_cnt"),
    )
    has_conflict = ~F.col("chrgr_cnt").eqNullSafe(F.col("last_cnt"))
    derived_cols = {
        "is_valid": has_chargers(),
        **capacity_bounds(),
        "count_conflict": has_conflict,
    }
    return counts.withColumns(derived_cols).drop("last_cnt")


def audit_members(inventory: DataFrame, chargers: DataFrame) -> DataFrame:
    """Report each inventory charger's list position and whether it still exists in the master."""
    members = (
        _explode_charger_lists(inventory)
        .filter("chrgr_id IS NOT NULL")
        .groupBy(*SERIES_KEY, "chrgr_id")
        .agg(
            (F.min("place") + 1).alias("list_position"),
            F.count("*").alias("times_listed"),
        )
    )
    master_keys = (
        chargers.select(*CHARGER_KEY).distinct().withColumn("known", F.lit(True))
    )
    return members.join(master_keys, CHARGER_KEY, "left").selectExpr(
        *SERIES_KEY,
        "chrgr_id",
        "list_position",
        "times_listed",
        "known IS NOT NULL AS in_master"
    )


def compute_inventory_drift(inventory: DataFrame, chargers: DataFrame) -> DataFrame:
    """Compute per-series differences between the stored inventory and the master.

    IDs are compared individually, so even for a large depot only the differences are collected in one task.
    """
    stored = _explode_charger_lists(inventory).selectExpr(
        *SERIES_KEY, "nullif(chrgr_id, '') AS chrgr_id", "chrgr_cnt", "true AS stored"
    )
    master = _with_charger_type(chargers).selectExpr(
        "*", "1L AS master_rows", "false AS stored"
    )
    by_charger = (
        stored.unionByName(master, allowMissingColumns=True)
        .groupBy(*SERIES_KEY, "chrgr_id")
        .agg(
            F.max("stored").alias("stored"),
            F.max("chrgr_cnt").alias("chrgr_cnt"),
            F.sum("master_rows").alias("master_rows"),
        )
    )
    by_series = by_charger.groupBy(*SERIES_KEY).agg(
        F.max("stored").alias("is_stored"),
        F.max("chrgr_cnt").alias("stored_cnt"),
        F.sum("master_rows").alias("master_cnt"),
        F.expr("sort_array(collect_list(if(stored, NULL, chrgr_id))) AS added_ids"),
        F.expr(
            "sort_array(collect_list(if(master_rows > 0, NULL, chrgr_id))) AS removed_ids"
        ),
    )
    status_expr = """CASE
        WHEN NOT is_stored THEN 'new'
        WHEN master_cnt IS NULL THEN 'gone'
        WHEN stored_cnt = master_cnt AND size(added_ids) + size(removed_ids) = 0 THEN 'same'
        ELSE 'changed' END AS status"""
    return by_series.selectExpr(
        *SERIES_KEY, status_expr, "stored_cnt", "master_cnt", "added_ids", "removed_ids"
    )
