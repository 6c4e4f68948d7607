"""Per-cell lag and rolling features, updated incrementally for the next forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    flatten,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from lanetide.operators.history import (
    FULL_HISTORY,
    History,
    rolling,
    compute_history_features,
)
from lanetide.operators.ordering import top_n_per_group
from lanetide.operators.panel import SERIES_ORDER, TRAIN, with_series_order
from lanetide.operators.reshape import with_sql_columns
from lanetide.operators.temporal import with_clock_parts
from lanetide.runtime import materialise
from lanetide.sources.versioned import KeyedTable
from lanetide.streaming.job import StreamingJob

RECENT_HISTORY = History(
    FULL_HISTORY.lags,
    (*rolling("mean", 3, 6, 12, 24), *rolling("std", 3, 6, 24)),
    expanding=True,
)


class RecentHistory(StreamingJob):
    """Maintains the history features for the row that would follow each cell's latest observation.

    Per-cell state holds the row count, total demand and most recent rows. States merge exactly, so
    late-arriving rows are ordered correctly. Each micro-batch is pre-aggregated to this form before the
    shuffle; a per-key state function would instead process all rows for a hot key in a single task.
    """

    def __init__(
        self, spark: SparkSession, root: str, history: History = RECENT_HISTORY
    ) -> None:
        super().__init__(spark, root)
        self.history = history
        self.table = KeyedTable(spark, f"{root}/cells", ["geohash"])

    def read(self) -> DataFrame:
        return self.table.read().select(
            "geohash", "row_count", "last_row_id", *self.history.columns
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        series_df = with_series_order(
            with_clock_parts(stream).withColumn("side", lit(TRAIN))
        )
        values_df = series_df.select(
            "geohash",
            *SERIES_ORDER,
            col(self.history.target).cast("double").alias("value"),
        )
        return values_df.writeStream.foreachBatch(self._store)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            return
        lookback = self.history.reach
        batch_df = materialise(batch_df)
        totals_df = batch_df.groupBy("geohash").agg(
            count("*").alias("row_count"), F.sum("value").alias("total")
        )
        latest_df = top_n_per_group(
            batch_df, ["geohash"], [desc(name) for name in SERIES_ORDER], lookback
        )
        entries_df = latest_df.select(
            "geohash", array(struct(*SERIES_ORDER, "value")).alias("newest")
        )
        state_df = totals_df.unionByName(entries_df, allowMissingColumns=True)
        if self.table.next_version():
            previous_state_df = self.table.read_near(batch_df).join(
                totals_df, "geohash", "semi"
            )
            state_df = state_df.unionByName(previous_state_df.select(*state_df.columns))
        merged_df = state_df.groupBy("geohash").agg(
            F.sum("row_count").alias("row_count"),
            F.sum("total").alias("total"),
            F.slice(
                sort_array(flatten(collect_list("newest")), asc=False), 1, lookback
            ).alias("newest"),
        )
        lag_exprs = {
            name: f"get(newest, {lag - 1}).value"
            for lag, name in self.history.earlier_values.items()
        }
        lags_df = with_sql_columns(
            merged_df, {"last_row_id": "newest[0].row_id", **lag_exprs}
        )
        self.table.upsert(
            compute_history_features(lags_df, self.history, "total / row_count"),
            batch_id,
        )
