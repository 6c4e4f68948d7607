"""Base class that manages the root directory and triggers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


class StreamingJob(ABC):
    """A streaming job that stores its checkpoint and output under `root`, on storage shared by all executors.

    Spark replays an interrupted micro-batch with the same batch ID, and every sink here is idempotent on
    that ID. A restart therefore neither loses nor duplicates rows.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query that triggers every `interval`, or, if omitted, processes all available data and stops."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self._writer(stream)
            .option("checkpointLocation", f"{self.root}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data and block until it is written."""
        self.start(stream).awaitTermination()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the results written so far."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter: ...
