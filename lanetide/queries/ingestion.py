"""Queries that validate, upsert and export incoming data.

Queries that write accept an `output`, which defaults to a new scratch directory on the cluster's shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanetide.operators.panel import with_sequence_number
from lanetide.operators.temporal import with_clock_parts
from lanetide.plans.ingestion import ObservationStore
from lanetide.sources.deliveries import infer_column_types, parse_lines, rejected
from lanetide.sources.outputs import VersionedOutput
from lanetide.sources.tables import read_table, road_panel


def csv_quarantine(
    spark: SparkSession, data_dir: str, output: VersionedOutput | None = None
) -> DataFrame:
    """Quarantine and return invalid CSV lines with their rejection reasons, so that the sender can correct them."""
    lines_df = read_table(spark, data_dir, "obs_csv_lines")
    return (output or VersionedOutput.scratch(spark)).table(
        "quarantine", rejected(parse_lines(lines_df))
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each incoming CSV file to detect schema drift."""
    return infer_column_types(read_table(spark, data_dir, "obs_csv_lines"))


def observation_upsert(
    spark: SparkSession, data_dir: str, output: VersionedOutput | None = None
) -> DataFrame:
    """Upsert late-arriving and corrected records into a stored copy of the observations, and read it back."""
    store = ObservationStore(spark, (output or VersionedOutput.scratch(spark)).root)
    store.create(read_table(spark, data_dir, "road_obs"))
    store.merge(read_table(spark, data_dir, "obs_csv_lines"))
    return store.read()


def ordered_panel_export(
    spark: SparkSession, data_dir: str, output: VersionedOutput | None = None
) -> DataFrame:
    """Write observations and requests as one table in cell and time order, numbered by `seq_no`."""
    numbered_df = with_sequence_number(with_clock_parts(road_panel(spark, data_dir)))
    export_df = numbered_df.select(
        "seq_no", "side", "row_id", "geohash", "day", "hour", "minute", "demand"
    )
    return (output or VersionedOutput.scratch(spark)).table("panel", export_df)
