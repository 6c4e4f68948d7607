"""Queries that return one row per geohash cell in the observations and requests."""

from pyspark.sql import DataFrame, SparkSession

from lanetide.operators.spatial import (
    build_cell_locations,
    with_landmarks,
    with_prefixes,
)
from lanetide.sources.tables import read_table, road_panel


def cell_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's coordinates, geohash prefixes and distance from the city centre."""
    return with_prefixes(build_cell_locations(road_panel(spark, data_dir))).select(
        *(
            "geohash",
            "is_valid",
            "lat",
            "lon",
            "geo_prefix3",
            "geo_prefix4",
            "geo_prefix5",
        ),
        *("dist_city_centre_km", "log_dist_city_centre"),
    )


def landmark_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's landmark proximity score."""
    return _load_cells_with_landmarks(spark, data_dir).select(
        "geohash", "landmark_prox_score"
    )


def nearest_landmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's nearest landmark, with its type and distance."""
    cells = _load_cells_with_landmarks(spark, data_dir)
    return cells.select(
        "geohash",
        "landmark_order",
        "nearest_landmark_type",
        "nearest_landmark_km",
        "log_landmark_km",
    )


def _load_cells_with_landmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_landmarks(
        build_cell_locations(road_panel(spark, data_dir)),
        read_table(spark, data_dir, "landmark_sites"),
    )
