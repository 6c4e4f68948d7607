"""Streaming aggregation of demand statistics by cell and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, count, lit, stddev_samp
from pyspark.sql.streaming import DataStreamWriter

from lanetide.operators.panel import TARGET
from lanetide.operators.temporal import with_clock_parts
from lanetide.sources.versioned import KeyedTable
from lanetide.streaming.job import StreamingJob


class CellHourStatistics(StreamingJob):
    """Maintains the count, mean and sample standard deviation of demand per cell and hour.

    State holds a few running moments per group, and rows are partially aggregated before the shuffle, so
    hot keys do not cause skew. There is no watermark, so late-arriving rows are always included.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.table = KeyedTable(
            spark, f"{root}/statistics", ["geohash", "hour"], bucket_by="geohash"
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        stats_df = (
            with_clock_parts(stream)
            .dropna(subset="hour")
            .groupBy(*self.table.keys)
            .agg(
                count(TARGET).alias("gh_hour_cnt"),
                avg(TARGET).alias("gh_hour_mean"),
                coalesce(stddev_samp(TARGET), lit(0.0)).alias("gh_hour_std"),
            )
        )
        return stats_df.writeStream.outputMode("update").foreachBatch(self._store)

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            # This replayed batch is already written, but Spark commits its state only if it is fully consumed.
            updates_df.write.format("noop").mode("append").save()
        self.table.upsert(updates_df, batch_id)
