"""Queries that build, refresh and audit the station inventory."""

from pyspark.sql import DataFrame, SparkSession

from plugcast.cluster import new_scratch_path
from plugcast.operators import inventory
from plugcast.plans.inventory import import_inventory_files, refresh_inventory
from plugcast.sources.dataset import Dataset
from plugcast.sources.inventory_json import InventoryStore


def inventory_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial inventory, with one JSON record per series in the charger master."""
    chargers = Dataset(spark, data_dir).chargers
    return refresh_inventory(chargers, new_scratch_path(spark, "inventory")).drop(
        "entry_no"
    )


def inventory_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored inventory as JSON, then refresh it from the charger master."""
    data = Dataset(spark, data_dir)
    path = new_scratch_path(spark, "inventory")
    InventoryStore(spark, path).append(data.inventory, "stored")
    return refresh_inventory(data.chargers, path).drop("entry_no")


def inventory_json_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records from legacy inventory files, flagging and quarantining unreadable files."""
    files = Dataset(spark, data_dir).inventory_files
    return import_inventory_files(files, new_scratch_path(spark, "inventory-files"))


def inventory_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each charger in the stored inventory and flag whether it is still in the charger master."""
    data = Dataset(spark, data_dir)
    return inventory.audit_members(data.inventory, data.chargers)


def series_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the charger count and hourly capacity bounds for each series in the stored inventory."""
    return inventory.get_inventory_capacity(Dataset(spark, data_dir).inventory)


def inventory_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored inventory with the current charger master."""
    data = Dataset(spark, data_dir)
    return inventory.compute_inventory_drift(data.inventory, data.chargers)
