"""Queries that ingest, correct and audit raw usage data."""

from pyspark.sql import DataFrame, SparkSession

from plugcast.cluster import new_scratch_path
from plugcast.operators import usage
from plugcast.plans.usage import UsageIngest, correct_usage
from plugcast.queries.common import RUN_DATE
from plugcast.schemas import CHARGER_DAY_KEY
from plugcast.sources.dataset import Dataset


def usage_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest usage into monthly partitions, quarantine invalid rows, and summarise what was written."""
    ingest = UsageIngest(spark, new_scratch_path(spark, "usage-ingest"))
    return ingest.catch_up(Dataset(spark, data_dir).usage_stream())


def usage_keyed_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply manual corrections to a copy of the usage data and return each row's daily total."""
    data = Dataset(spark, data_dir)
    corrected = correct_usage(
        data.usage, data.corrections, new_scratch_path(spark, "corrected-usage")
    )
    return corrected.select(
        *CHARGER_DAY_KEY, "loaded_ts", "dd_charg_hr", "correction_id"
    )


def usage_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usage data quality issues per operator and month."""
    return usage.audit_usage_quality(Dataset(spark, data_dir).usage)


def usage_latest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest usage report for each charger and day."""
    return usage.get_latest_reports(Dataset(spark, data_dir).usage)


def charger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the charger master with usage, labelling chargers unlisted, never used, silent or active."""
    data = Dataset(spark, data_dir)
    return usage.reconcile_chargers(data.chargers, data.usage, RUN_DATE)
