"""DuckDB SQL equivalents of the queries in `encoding`."""

from lanetide.queries.shared_sql import (
    CLEAN_PANEL,
    HOURLY_PANEL,
    ROAD_PANEL,
    out_of_fold_window,
    smoothed_mean,
)
from lanetide.queries.spatial_sql import ROAD_CELLS

_KEYS = (
    "geohash",
    "geo_prefix3",
    "geo_prefix4",
    "geo_prefix5",
    "road_type",
    "weather",
    "nearest_landmark_type",
)
_RAW_CATEGORIES = ("geohash", "road_type", "large_vehicles", "landmarks", "weather")


def _preceding_shuffle_window(column: str) -> str:
    return f"""(
        PARTITION BY coalesce({column}, 'Unknown')
        ORDER BY side DESC, ((row_id % 2147483648 + 42) * 2654435761) % 4294967296, row_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )"""


FREQUENCY_ENCODE = f"""
SELECT side, row_id,
    {", ".join(f"count(demand) OVER (PARTITION BY {key}) / count(demand) OVER () AS {key}_freq" for key in _KEYS)}
FROM {CLEAN_PANEL} JOIN {ROAD_CELLS} USING (geohash)
"""

OOF_TARGET_ENCODE = f"""
SELECT side, row_id, {", ".join(f"{smoothed_mean(out_of_fold_window(key))} AS {key}_target_enc" for key in _KEYS)}
FROM {CLEAN_PANEL} JOIN {ROAD_CELLS} USING (geohash)
"""

FREQUENCY_ENCODE_MAX = f"""
SELECT side, row_id, seen / max(seen) OVER () AS geohash_freq
FROM (SELECT *, count(demand) OVER (PARTITION BY geohash) AS seen FROM {HOURLY_PANEL})
"""

LABEL_ENCODE = f"""
SELECT side, row_id, geohash, dense_rank() OVER (ORDER BY geohash) - 1 AS geohash_encoded FROM {HOURLY_PANEL}
"""

ALIGN_CATEGORIES = """
SELECT row_id, known.geohash, geohash_code
FROM hourly_requests LEFT JOIN (
    SELECT DISTINCT geohash, dense_rank() OVER (ORDER BY geohash) - 1 AS geohash_code FROM hourly_counts
) known ON known.geohash = hourly_requests.geohash
"""

ORDERED_TARGET_ENCODE = f"""
SELECT side, row_id, {", ".join(f"{smoothed_mean(_preceding_shuffle_window(name))} AS {name}_enc" for name in _RAW_CATEGORIES)}
FROM {ROAD_PANEL}
"""

ENCODING_SUMMARY = f"""
SELECT (row_number() OVER (ORDER BY avg(demand) DESC, geohash))::INT AS place, geohash,
    avg(demand) AS mean_demand, first(encoded ORDER BY ts, row_id) AS target_enc
FROM (SELECT *, {smoothed_mean(out_of_fold_window("geohash"))} AS encoded FROM {HOURLY_PANEL} WHERE side = 'train')
GROUP BY geohash ORDER BY place LIMIT 8
"""
