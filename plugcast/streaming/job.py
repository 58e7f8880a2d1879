"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under one shared directory.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. Every write derives its
    load ID from it, so tables that already committed the batch skip it and the others apply it.
    """

    def __init__(self, path: str):
        self.checkpoint = f"{path}/checkpoint"

    @abstractmethod
    def process(self, batch: DataFrame, load_id: str) -> None:
        """Write one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the job's tables."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. ``"5 minutes"``) or else ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream.writeStream.foreachBatch(
            lambda batch, batch_id: self.process(batch, f"batch-{batch_id}")
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then return ``result``."""
        self.start(stream).awaitTermination()
        return self.result()
