"""The serving table, which applications read instead of the append-only result table."""

from pyspark.sql import DataFrame, SparkSession

from plugcast.operators import published
from plugcast.schemas import RESULT_HOUR_KEY
from plugcast.sources.tables import KeyedTable


class ServingTable:
    """Stores the latest forecast for each series and hour.

    Loads may arrive in any order, and an incomplete run replaces only the hours it covers.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, path, published.SERVING_SCHEMA, RESULT_HOUR_KEY, "crtr_ymd"
        )

    def upsert(self, result_rows: DataFrame, load_id: str) -> None:
        """Upsert rows from the result table. Repeating a ``load_id`` is a no-op."""
        self.table.merge(
            published.to_serving_rows(result_rows),
            published.merge_serving_rows,
            load_id,
        )

    def read(self) -> DataFrame:
        """Return one row per series and hour in the result schema, plus the number of ``runs`` seen."""
        return published.serving_rows_to_results(self.table.current())
