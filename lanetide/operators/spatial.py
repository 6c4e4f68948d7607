"""Spatial features, computed once per distinct cell and then joined back to the input rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    lit,
    log1p,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from lanetide.functions.geo import (
    geohash_centre,
    great_circle_km,
    is_geohash,
    spatial_grid_cell,
)
from lanetide.operators.lookup import SUPPORT, Lookup
from lanetide.operators.panel import count_by_keys
from lanetide.runtime import materialise

# Latitude and longitude of the default city centre, also used as the fallback location for invalid cells.
CITY_CENTRE = (3.1579, 101.7116)
# Gaussian kernel bandwidth for landmark proximity, and the distance reported when no landmark is closer.
SIGMA_KM = 2.0
NO_LANDMARK_KM = 9999.0

# Inline up to this many landmarks as a single array; larger sets use a grid-based spatial join.
MAX_INLINE_LANDMARKS = 512
# Beyond this many sigmas a landmark adds less than 2e-22 to a score.
INFLUENCE_SIGMAS = 10
GRID_SALTS = 16

SPATIAL_FEATURES = (
    *("lat", "lon", "landmark_prox_score", "nearest_landmark_km", "log_landmark_km"),
    *("dist_city_centre_km", "log_dist_city_centre"),
)


def with_prefixes(df: DataFrame, lengths: Sequence[int] = (3, 4, 5)) -> DataFrame:
    """Add a parent cell column `geo_prefix<length>` for each geohash prefix length."""
    return df.withColumns(
        {f"geo_prefix{length}": substring("geohash", 1, length) for length in lengths}
    )


def build_cell_locations(
    df: DataFrame, centre: tuple[float, float] = CITY_CENTRE
) -> DataFrame:
    """Return one row per geohash with its validity, coordinates and distance from the city centre.

    If `df` is already the output of `count_by_keys`, it is not aggregated again.
    """
    centre_lat, centre_lon = (lit(float(degrees)) for degrees in centre)
    lat = coalesce("_point.lat", centre_lat)
    lon = coalesce("_point.lon", centre_lon)
    return (
        (df if SUPPORT in df.columns else count_by_keys(df, ["geohash"]))
        .withColumn("is_valid", is_geohash(col("geohash")))
        .withColumn("_point", when(col("is_valid"), geohash_centre(col("geohash"))))
        .withColumns(
            {
                "lat": lat,
                "lon": lon,
                "dist_city_centre_km": great_circle_km(
                    lat, lon, centre_lat, centre_lon
                ),
            }
        )
        .withColumn("log_dist_city_centre", log1p("dist_city_centre_km"))
        .drop("_point")
    )


def with_landmarks(
    cells: DataFrame,
    landmarks: DataFrame,
    sigma_km: float = SIGMA_KM,
    max_inline: int = MAX_INLINE_LANDMARKS,
) -> DataFrame:
    """Add the proximity score and nearest landmark to cells with coordinates. Break ties by lowest `landmark_order`.

    `landmarks` has the columns `landmark_order`, `landmark_type`, `lat` and `lon`.
    """
    sites = landmarks.select(
        struct("landmark_order", "landmark_type", "lat", "lon").alias("site")
    )
    search = _search_inline if sites.count() <= max_inline else _search_grid
    nearest = when(col("_nearest.km") < NO_LANDMARK_KM, col("_nearest"))
    distance = coalesce(nearest["km"], lit(NO_LANDMARK_KM))
    columns = {
        "landmark_prox_score": coalesce("_score", lit(0.0)),
        "landmark_order": nearest["landmark_order"],
        "nearest_landmark_type": coalesce(nearest["landmark_type"], lit("none")),
        "nearest_landmark_km": distance,
        "log_landmark_km": log1p(distance),
    }
    return (
        search(cells, sites, sigma_km).withColumns(columns).drop("_score", "_nearest")
    )


def build_cell_lookup(
    df: DataFrame,
    landmarks: DataFrame,
    columns: Sequence[str],
    centre: tuple[float, float] = CITY_CENTRE,
) -> Lookup:
    """Build a lookup of the selected spatial columns for every cell in `df`, keyed by geohash."""
    cells = with_landmarks(build_cell_locations(df, centre), landmarks)
    return Lookup.build(cells.select("geohash", SUPPORT, *columns), ["geohash"])


def _site_distance_struct(site: Column) -> Column:
    """Return a struct of the cell-to-site distance and the landmark's order and type, which sorts nearest first."""
    km = great_circle_km(col("lat"), col("lon"), site["lat"], site["lon"])
    return struct(
        km.alias("km"),
        *(site[name].alias(name) for name in ("landmark_order", "landmark_type")),
    )


def _gaussian_weight(distance: Column, sigma_km: float) -> Column:
    return exp(F.pow(distance["km"] / sigma_km, 2) / -2)


def _search_inline(cells: DataFrame, sites: DataFrame, sigma_km: float) -> DataFrame:
    cells_with_sites = cells.withColumn(
        "_sites", sites.agg(sort_array(collect_list("site"))).scalar()
    )
    return cells_with_sites.withColumn(
        "_trips", transform("_sites", _site_distance_struct)
    ).select(
        *cells.columns,
        aggregate(
            "_trips",
            lit(0.0),
            lambda acc, distance: acc + _gaussian_weight(distance, sigma_km),
        ).alias("_score"),
        array_min("_trips").alias("_nearest"),
    )


def _search_grid(cells: DataFrame, sites: DataFrame, sigma_km: float) -> DataFrame:
    """Search within the kernel's cutoff radius, then repeatedly expand the radius for unmatched cells."""
    cells = materialise(cells)
    unmatched_df = cells.select("geohash", "lat", "lon")
    radius_km = INFLUENCE_SIGMAS * sigma_km
    matched_dfs = []
    join_condition = col("geohash").eqNullSafe(col("_cell"))
    while True:
        matched_dfs.append(
            materialise(_search_within_radius(unmatched_df, sites, radius_km, sigma_km))
        )
        unmatched_df = materialise(
            unmatched_df.join(matched_dfs[-1], join_condition, "left_anti")
        )
        if radius_km >= NO_LANDMARK_KM or unmatched_df.isEmpty():
            return cells.join(
                reduce(DataFrame.union, matched_dfs), join_condition, "left"
            ).drop("_cell")
        radius_km *= 4


def _search_within_radius(
    cells: DataFrame, sites: DataFrame, radius_km: float, sigma_km: float
) -> DataFrame:
    """Return the proximity score and nearest site for each cell that has a site within the radius.

    A city spans only a few grid cubes, so the join key is salted with `GRID_SALTS` values to reduce skew.
    """
    neighbour_offsets = explode(
        lit([list(offset) for offset in product((-1, 0, 1), repeat=3)])
    ).alias("step")
    site_cube = spatial_grid_cell(col("site.lat"), col("site.lon"), radius_km).alias(
        "home"
    )
    replicated_sites = sites.select("site", site_cube, neighbour_offsets).select(
        "site",
        zip_with("home", "step", lambda index, offset: index + offset).alias("cube"),
        explode(lit(list(range(GRID_SALTS)))).alias("salt"),
    )
    salted_cells = cells.withColumns(
        {
            "cube": spatial_grid_cell(col("lat"), col("lon"), radius_km),
            "salt": pmod(F.hash("geohash"), lit(GRID_SALTS)),
        }
    )
    return (
        salted_cells.join(replicated_sites.hint("merge"), ["cube", "salt"])
        .select(
            col("geohash").alias("_cell"),
            _site_distance_struct(col("site")).alias("trip"),
        )
        .filter(col("trip.km") <= radius_km)
        .groupBy("_cell")
        .agg(
            F.sum(_gaussian_weight(col("trip"), sigma_km)).alias("_score"),
            F.min("trip").alias("_nearest"),
        )
    )
