"""Categorical encoding queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, min_by, struct

from lanetide.operators.cell_statistics import with_group_statistics
from lanetide.operators.cleaning import (
    CONTEXT_CATEGORIES,
    clean_categories,
    fill_missing_categories,
)
from lanetide.operators.encoding import (
    ENCODED_KEYS,
    LabelEncoder,
    build_encoding_groupings,
    ordered_target_encoding,
)
from lanetide.operators.groupings import get_output_columns
from lanetide.operators.lookup import Lookup
from lanetide.operators.panel import PANEL_KEY, TARGET, get_train_rows, with_id_folds
from lanetide.operators.ranking import top_rows
from lanetide.operators.spatial import build_cell_lookup, with_prefixes
from lanetide.operators.splits import id_fold
from lanetide.operators.statistics import GroupStatistics, GroupStatisticsModel
from lanetide.runtime import run_in_parallel
from lanetide.sources.tables import read_hourly_panel, read_table, road_panel


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode seven categorical columns by their relative frequency in the training rows."""
    return _encode_keys(spark, data_dir, "freq")


def oof_target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode seven categorical columns with smoothed mean demand, out of fold for training rows."""
    return _encode_keys(spark, data_dir, "target_enc")


def frequency_encode_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each cell as its training row count divided by that of the most frequent cell."""
    panel = read_hourly_panel(spark, data_dir)
    encoded_df = (
        GroupStatistics(build_encoding_groupings(["geohash"], "peak_freq"))
        .fit(get_train_rows(panel))
        .transform(panel)
    )
    return encoded_df.select(*PANEL_KEY, col("geohash_peak_freq").alias("geohash_freq"))


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode cells with consecutive integers, using one mapping for training and scoring rows."""
    panel = read_hourly_panel(spark, data_dir).select(*PANEL_KEY, "geohash")
    return LabelEncoder("geohash").fit(panel).transform(panel)


def align_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode request geohashes, nulling those absent from training so that models get no unseen categories."""
    encoder_model = LabelEncoder("geohash").fit(
        read_table(spark, data_dir, "hourly_counts")
    )
    requests_df = read_table(spark, data_dir, "hourly_requests").select(
        "row_id", "geohash"
    )
    return encoder_model.restrict(requests_df).withColumnRenamed(
        "geohash_encoded", "geohash_code"
    )


def ordered_target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode five raw categorical columns with the smoothed mean demand of preceding rows in a pseudorandom order."""
    columns = ["geohash", *CONTEXT_CATEGORIES]
    return ordered_target_encoding(
        fill_missing_categories(road_panel(spark, data_dir), columns), columns
    )


def encoding_summary(spark: SparkSession, data_dir: str, top_n: int = 8) -> DataFrame:
    """Return the top cells by mean demand, with the target encoding of each cell's earliest row."""
    counts_df = read_table(spark, data_dir, "hourly_counts").withColumn(
        "fold", id_fold()
    )
    cell_stats_df = counts_df.groupBy("geohash").agg(
        avg(TARGET).alias("mean_demand"),
        min_by("fold", struct("ts", "row_id")).alias("fold"),
    )
    top_cells_df = top_rows(cell_stats_df, [-col("mean_demand"), col("geohash")], top_n)
    encoded_df = (
        GroupStatistics(build_encoding_groupings(["geohash"], "target_enc"))
        .fit(counts_df)
        .transform(top_cells_df)
    )
    return encoded_df.select(
        "place", "geohash", "mean_demand", col("geohash_target_enc").alias("target_enc")
    )


def _encode_keys(spark: SparkSession, data_dir: str, measure: str) -> DataFrame:
    """Encode each column in `ENCODED_KEYS` with the given measure.

    Only the landmark type requires a join to the cell lookup, so the other keys are fitted without it.
    """
    panel = with_id_folds(
        with_prefixes(
            clean_categories(road_panel(spark, data_dir), ["road_type", "weather"])
        )
    )
    *panel_groupings, landmark_grouping = groupings = build_encoding_groupings(
        ENCODED_KEYS, measure
    )

    def fit_landmark_encoding() -> tuple[Lookup, GroupStatisticsModel]:
        cell_lookup = build_cell_lookup(
            panel, read_table(spark, data_dir, "landmark_sites"), landmark_grouping.keys
        )
        return cell_lookup, GroupStatistics([landmark_grouping]).fit(
            cell_lookup.attach(get_train_rows(panel))
        )

    encoded_df, (cell_lookup, landmark_model) = run_in_parallel(
        spark,
        [lambda: with_group_statistics(panel, panel_groupings), fit_landmark_encoding],
    )
    return landmark_model.transform(cell_lookup.attach(encoded_df)).select(
        *PANEL_KEY, *get_output_columns(groupings)
    )
