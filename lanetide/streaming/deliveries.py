"""Streaming ingestion of CSV deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from lanetide.operators.panel import PANEL_KEY
from lanetide.runtime import run_in_parallel, materialise
from lanetide.sources.deliveries import accepted, parse_lines, rejected
from lanetide.sources.schemas import OBSERVATIONS
from lanetide.sources.versioned import AppendLog, KeyedTable
from lanetide.streaming.job import StreamingJob


class DeliveryLoader(StreamingJob):
    """Upserts the latest version of each delivered row and appends invalid lines to `quarantine`.

    The input columns are `line_id`, `side`, `file_name`, `line_no` and `line_text`. Rows are deduplicated by
    keeping the highest `line_id` per key, regardless of arrival order.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.table = KeyedTable(
            spark, f"{root}/rows", PANEL_KEY, precedence=["line_id"]
        )
        self.quarantine = AppendLog(spark, f"{root}/quarantine")

    def read(self) -> DataFrame:
        return self.table.read().drop("line_id")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return parse_lines(stream).writeStream.foreachBatch(self._store)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        df = materialise(batch_df)
        valid_df = accepted(df).select("side", *OBSERVATIONS.names, "line_id")
        run_in_parallel(
            self.spark,
            [
                lambda: self.table.upsert(valid_df, batch_id),
                lambda: self.quarantine.append(rejected(df), batch_id),
            ],
        )
