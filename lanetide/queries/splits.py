"""Queries that sample and split the observations deterministically, regardless of row order."""

from pyspark.sql import DataFrame, SparkSession

from lanetide.operators import splits
from lanetide.sources.tables import read_table


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random sample of 3000 observations for model explanation."""
    return splits.sample_rows(read_table(spark, data_dir, "road_obs"))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a random 20% of the observations as the holdout set."""
    return splits.with_holdout(read_table(spark, data_dir, "road_obs").select("row_id"))


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign the observations to five folds that all models can share."""
    return splits.with_shuffled_folds(
        read_table(spark, data_dir, "road_obs").select("row_id")
    )
