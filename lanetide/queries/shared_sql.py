"""Shared panel subqueries and expressions for the DuckDB reference SQL.

The SQL favours clarity and correctness over performance. It uses the unpartitioned windows and
cross joins that the Spark code has to avoid.
"""

_WHITESPACE_PATTERN = r"[\t\n\v\f\r\x{85}\p{Z}]"


def clean_category(column: str) -> str:
    return f"regexp_replace(coalesce({column}, 'Unknown'), '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def r2(prediction: str) -> str:
    return f"CASE WHEN var_pop(demand) > 1e-8 THEN 1 - avg((demand - ({prediction})) ** 2) / var_pop(demand) END"


def distance_km(lat: str, lon: str, to_lat: str, to_lon: str) -> str:
    return f"""2 * 6371 * asin(sqrt(least(1, sin(radians({to_lat} - {lat}) / 2) ** 2
        + cos(radians({lat})) * cos(radians({to_lat})) * sin(radians({to_lon} - {lon}) / 2) ** 2)))"""


ROAD_PANEL = """(
    SELECT * EXCLUDE (h, m, shaped),
        CASE WHEN shaped AND h < 24 AND m < 60 THEN h END AS hour,
        CASE WHEN shaped AND h < 24 AND m < 60 THEN m END AS minute
    FROM (
        SELECT * REPLACE (CASE WHEN NOT isnan(temperature) THEN temperature END AS temperature),
            regexp_full_match(clock, '[0-9]{1,2}(:[0-9]{1,2})?') AS shaped,
            try_cast(split_part(clock, ':', 1) AS INT) AS h,
            coalesce(try_cast(split_part(clock, ':', 2) AS INT), 0) AS m,
            CASE WHEN side = 'train' THEN row_id % 5 END::INT AS fold,
            left(geohash, 3) AS geo_prefix3, left(geohash, 4) AS geo_prefix4, left(geohash, 5) AS geo_prefix5
        FROM (
            SELECT 'train' AS side, * FROM road_obs
            UNION ALL BY NAME SELECT 'score' AS side, * FROM road_requests
        )
    )
)"""

CLEAN_PANEL = f"""(
    SELECT * REPLACE (
        {clean_category("road_type")} AS road_type,
        {clean_category("large_vehicles")} AS large_vehicles,
        {clean_category("landmarks")} AS landmarks,
        {clean_category("weather")} AS weather,
        coalesce(temperature, (SELECT median(temperature) FROM road_obs WHERE NOT isnan(temperature))) AS temperature
    )
    FROM {ROAD_PANEL}
)"""

HOURLY_PANEL = """(
    SELECT * REPLACE (CASE WHEN NOT isnan(temperature) THEN temperature END AS temperature),
        hour(ts)::INT AS hour, CASE WHEN side = 'train' THEN row_id % 5 END::INT AS fold
    FROM (
        SELECT 'train' AS side, * FROM hourly_counts
        UNION ALL BY NAME SELECT 'score' AS side, * FROM hourly_requests
    )
)"""

MEAN_DEMAND = "avg(demand) OVER ()"
IS_RUSH_HOUR = "(hour BETWEEN 7 AND 9 OR hour BETWEEN 17 AND 19)"
ALL_FINITE = "isfinite(pred_a) AND isfinite(pred_b) AND isfinite(pred_c)"


def group_mean(keys: str, fallback: str = MEAN_DEMAND) -> str:
    """Return SQL for mean demand partitioned by `keys`. Rows with a null key or no group mean use `fallback`."""
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys.split(", "))
    return f"coalesce(CASE WHEN {keys_not_null} THEN avg(demand) OVER (PARTITION BY {keys}) END, {fallback})"


def out_of_fold_window(keys: str = "NULL") -> str:
    """Return a window specification partitioned by `keys` that excludes the current row's fold."""
    return f"(PARTITION BY {keys} ORDER BY fold ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP)"


def smoothed_mean(window: str) -> str:
    return f"(coalesce(sum(demand) OVER {window}, 0) + 10 * {MEAN_DEMAND}) / (count(demand) OVER {window} + 10)"


def unpivot_predictions(table: str) -> str:
    return f"(SELECT *, unnest(['a', 'b', 'c']) AS model, unnest([pred_a, pred_b, pred_c]) AS pred FROM {table})"
