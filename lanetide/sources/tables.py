"""Readers for the named Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lanetide.operators.panel import build_panel
from lanetide.sources import schemas

# Explicit schemas avoid a schema inference job on every read.
TABLES = {
    "road_obs": schemas.OBSERVATIONS.table_schema,
    "road_requests": schemas.REQUESTS.table_schema,
    "landmark_sites": schemas.LANDMARKS.table_schema,
    "obs_csv_lines": "line_id bigint, file_name string, side string, line_no bigint, line_text string",
    "hourly_counts": schemas.HOURLY_COUNTS.table_schema,
    "hourly_requests": schemas.HOURLY_REQUESTS.table_schema,
    "hourly_template": schemas.TEMPLATE.table_schema,
    "member_oof": "row_id bigint, fold int, demand double, pred_a double, pred_b double, pred_c double",
    "member_scores": "row_id bigint, pred_a double, pred_b double, pred_c double",
    "submission_lines": "file_name string, line_no bigint, row_id bigint, demand double",
    "tuning_trials": (
        "study string, trial bigint, score double, rounds int, learning_rate double, max_depth int, "
        "min_leaf_rows int, row_fraction double"
    ),
}

# Maps each external model to its prediction column in `member_oof` and `member_scores`.
MEMBERS = {"a": "pred_a", "b": "pred_b", "c": "pred_c"}
MEMBER_COLUMNS = tuple(MEMBERS.values())


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory `<data_dir>/<name>.parquet` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def road_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read road observations and forecast requests as a panel indexed by day number and time-of-day string."""
    return build_panel(*read_tables(spark, data_dir, "road_obs", "road_requests"))


def read_hourly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read hourly vehicle counts and forecast requests as a panel indexed by timestamp."""
    return build_panel(
        *read_tables(spark, data_dir, "hourly_counts", "hourly_requests")
    )


def read_member_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the external models' out-of-fold predictions and their predictions for unlabelled rows as a panel."""
    return build_panel(*read_tables(spark, data_dir, "member_oof", "member_scores"))
