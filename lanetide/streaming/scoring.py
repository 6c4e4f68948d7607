"""Streaming inference for forecast requests."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from lanetide.functions.numeric import clip
from lanetide.models.boosting import Forecaster
from lanetide.models.persistence import load_step, save_step
from lanetide.models.saved_work import SavedWork, fingerprint
from lanetide.operators.audits import UNIT_RANGE
from lanetide.operators.groupings import CELL_DAY_HOUR, CELL_HOUR
from lanetide.operators.panel import TARGET
from lanetide.operators.statistics import GroupStatistics
from lanetide.operators.temporal import with_clock_parts
from lanetide.runtime import materialise
from lanetide.sources.outputs import VersionedOutput
from lanetide.sources.versioned import AppendLog
from lanetide.streaming.job import StreamingJob


class RequestScorer(StreamingJob):
    """Appends one prediction per request to the `answers` table.

    Large lookup tables are partitioned, so each micro-batch reads only the partitions that contain its keys.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.answers = AppendLog(spark, f"{root}/answers")

    @abstractmethod
    def answer(self, requests: DataFrame) -> DataFrame:
        """Return `row_id` and predicted `demand` for each request in a materialised DataFrame."""

    def read(self) -> DataFrame:
        return self.answers.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._store)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.answers.append(self.answer(materialise(batch_df)), batch_id)


class MeanScorer(RequestScorer):
    """Predicts the mean demand at the most granular level that has data, and records that level in `basis`.

    The means are saved under `root` and reused on restart if the observations are unchanged.
    """

    def __init__(self, spark: SparkSession, root: str, observations: DataFrame) -> None:
        super().__init__(spark, root)
        step = GroupStatistics([CELL_HOUR.only("mean", "cnt"), CELL_DAY_HOUR])
        df = with_clock_parts(observations).select(*CELL_DAY_HOUR.keys, TARGET)
        cache = SavedWork(VersionedOutput(spark, root))
        path = cache.folder(
            "means",
            (step, fingerprint(df)),
            lambda out_dir: save_step(spark, step.fit(df), out_dir),
        )
        self.means = load_step(spark, path)

    def answer(self, requests: DataFrame) -> DataFrame:
        aggregation_level = (
            when(col("gh_day_hour_cnt") > 0, "cell_day_hour")
            .when(col("gh_hour_cnt") > 0, "cell_hour")
            .otherwise("global")
        )
        features_df = with_clock_parts(requests)
        means_df = self.means.for_rows(features_df).transform(features_df)
        return means_df.select(
            "row_id",
            col("gh_day_hour_mean").alias(TARGET),
            aggregation_level.alias("basis"),
        )


class ModelScorer(RequestScorer):
    """Scores requests with the forecaster saved at `model_path`, so that restarts use the same model."""

    def __init__(self, spark: SparkSession, root: str, model_path: str) -> None:
        super().__init__(spark, root)
        self.model = load_step(spark, model_path)

    def answer(self, requests: DataFrame) -> DataFrame:
        return score_requests(self.model.for_rows(with_clock_parts(requests)), requests)

    def compare_with(self, model: Forecaster, requests: DataFrame) -> DataFrame:
        """Full outer join the stored predictions with `batch_demand`, the batch predictions from `model`."""
        return self.read().join(
            score_requests(model, requests).withColumnRenamed(TARGET, "batch_demand"),
            "row_id",
            "full",
        )


def score_requests(model: Forecaster, requests: DataFrame) -> DataFrame:
    return model.transform(with_clock_parts(requests)).select(
        "row_id", clip(col("prediction"), *UNIT_RANGE).alias(TARGET)
    )
