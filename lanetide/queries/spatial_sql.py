"""DuckDB reference SQL for the queries in `spatial`."""

from lanetide.queries.shared_sql import ROAD_PANEL, distance_km

_GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def _decode_coordinate(first_bit: int, half_range: int) -> str:
    """Return SQL that decodes one coordinate from alternating geohash bits, halving the signed offset at each bit."""
    bit = (
        f"((strpos('{_GEOHASH_ALPHABET}', geohash[n // 5 + 1]) - 1) >> (4 - n % 5)) & 1"
    )
    offset = f"(2 * ({bit}) - 1) * {half_range} / 2 ** (n // 2 + 1)"
    return f"list_sum([{offset} FOR n IN range({first_bit}, 5 * len(geohash), 2)])"


def cells(panel: str) -> str:
    """Return a subquery with the coordinates and landmark features of each distinct cell in `panel`."""
    return f"""(
        WITH located AS (
            SELECT geohash, regexp_full_match(geohash, '[{_GEOHASH_ALPHABET}]+') AS is_valid,
                CASE WHEN is_valid THEN {_decode_coordinate(1, 90)} ELSE 3.1579 END AS lat,
                CASE WHEN is_valid THEN {_decode_coordinate(0, 180)} ELSE 101.7116 END AS lon
            FROM (SELECT DISTINCT geohash FROM {panel})
        ), trips AS (
            SELECT c.*, s.landmark_order AS listed, s.landmark_type,
                CASE WHEN s.lat IS NOT NULL THEN {distance_km("c.lat", "c.lon", "s.lat", "s.lon")} END AS km
            FROM located c LEFT JOIN landmark_sites s ON true
        )
        SELECT geohash, is_valid, lat, lon,
            {distance_km("lat", "lon", "3.1579::DOUBLE", "101.7116::DOUBLE")} AS dist_city_centre_km,
            ln(1 + dist_city_centre_km) AS log_dist_city_centre,
            coalesce(sum(exp(-km * km / 8)), 0) AS landmark_prox_score,
            first(listed ORDER BY km, listed) FILTER (km < 9999) AS landmark_order,
            coalesce(first(landmark_type ORDER BY km, listed) FILTER (km < 9999), 'none') AS nearest_landmark_type,
            least(min(km), 9999) AS nearest_landmark_km,
            ln(1 + nearest_landmark_km) AS log_landmark_km
        FROM trips GROUP BY geohash, is_valid, lat, lon
    )"""


ROAD_CELLS = cells(ROAD_PANEL)

CELL_DIMENSION = f"""
SELECT geohash, is_valid, lat, lon,
    left(geohash, 3) AS geo_prefix3, left(geohash, 4) AS geo_prefix4, left(geohash, 5) AS geo_prefix5,
    dist_city_centre_km, log_dist_city_centre
FROM {ROAD_CELLS}
"""

LANDMARK_PROXIMITY = f"SELECT geohash, landmark_prox_score FROM {ROAD_CELLS}"

NEAREST_LANDMARK = f"""
SELECT geohash, landmark_order, nearest_landmark_type, nearest_landmark_km, log_landmark_km FROM {ROAD_CELLS}
"""
