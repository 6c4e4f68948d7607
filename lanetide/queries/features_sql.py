"""DuckDB SQL equivalents of the queries in `features`."""

from lanetide.queries import encoding_sql, history_sql, statistics_sql
from lanetide.queries.shared_sql import (
    CLEAN_PANEL,
    HOURLY_PANEL,
    ROAD_PANEL,
    IS_RUSH_HOUR,
    out_of_fold_window,
    smoothed_mean,
)
from lanetide.queries.spatial_sql import ROAD_CELLS, cells


def _cyclical_encoding_sql(prefix: str, expr: str, period: int | str) -> str:
    return f"sin(2 * pi() * {expr} / {period}) AS {prefix}_sin, cos(2 * pi() * {expr} / {period}) AS {prefix}_cos"


def _flag_sql(condition: str) -> str:
    return f"coalesce({condition}, false)::INT"


def _scaled(column: str) -> str:
    train_window = "FILTER (side = 'train') OVER ()"
    scale = f"coalesce(nullif(stddev_pop({column}) {train_window}, 0), 1)"
    return f"({column} - avg({column}) {train_window}) / {scale} AS {column}_scaled"


def _join_on_panel_key(*statements: str) -> str:
    first, *others = statements
    return f"({first}) " + " ".join(
        f"JOIN ({statement}) USING (side, row_id)" for statement in others
    )


CLEAN_OBSERVATIONS = f"""
SELECT side, row_id, geohash, day, clock, demand, road_type, lanes, large_vehicles, landmarks, temperature, weather
FROM {CLEAN_PANEL}
"""

COMPLETE_ROWS = """
SELECT * FROM road_obs
WHERE road_type IS NOT NULL AND lanes IS NOT NULL AND large_vehicles IS NOT NULL AND landmarks IS NOT NULL
    AND NOT isnan(temperature) AND weather IS NOT NULL
"""

IMPUTE_AND_SCALE = f"""
SELECT side, row_id, {_scaled("temperature")}, {_scaled("num_lanes")}, {_scaled("hour")}
FROM (
    SELECT side, row_id, hour,
        coalesce(temperature, median(temperature) FILTER (side = 'train') OVER ()) AS temperature,
        coalesce(num_lanes, median(num_lanes) FILTER (side = 'train') OVER ()) AS num_lanes
    FROM {HOURLY_PANEL}
)
"""

TIME_FEATURES = f"""
SELECT side, row_id, hour, minute, 60 * hour + minute AS time_of_day_min,
    {_cyclical_encoding_sql("hour", "hour", 24)}, {_cyclical_encoding_sql("min", "minute", 60)}, {_cyclical_encoding_sql("tod", "time_of_day_min", 1440)},
    {_cyclical_encoding_sql("day", "day", "(SELECT greatest(max(day), 7) FROM road_obs)")},
    (hour BETWEEN 7 AND 9)::INT AS is_morning_rush, (hour BETWEEN 17 AND 19)::INT AS is_evening_rush,
    {IS_RUSH_HOUR}::INT AS is_rush_hour, (hour IN (12, 13))::INT AS is_lunch_hour,
    (hour NOT BETWEEN 6 AND 21)::INT AS is_night, (hour BETWEEN 8 AND 18)::INT AS is_business,
    1 - is_rush_hour - is_night AS is_off_peak,
    (hour >= 6)::INT + (hour >= 12)::INT + (hour >= 17)::INT AS time_shift, time_of_day_min // 15 AS time_block,
    hour ** 2 AS hour_sq, hour ** 3 AS hour_cub
FROM {ROAD_PANEL}
"""

CALENDAR_FEATURES = f"""
SELECT side, row_id, hour, minute(ts)::INT AS minute, day(ts)::INT AS day, month(ts)::INT AS month,
    (isodow(ts) - 1)::INT AS dayofweek, (isodow(ts) > 5)::INT AS is_weekend,
    (hour BETWEEN 7 AND 9)::INT AS is_morning_rush, (hour BETWEEN 17 AND 19)::INT AS is_evening_rush,
    hour // 6 AS time_bucket,
    {_cyclical_encoding_sql("hour", "hour", 24)}, {_cyclical_encoding_sql("minute", "minute(ts)", 60)}, {_cyclical_encoding_sql("dow", "(isodow(ts) - 1)", 7)}
FROM {HOURLY_PANEL}
"""

WEATHER_FEATURES = f"""
SELECT side, row_id, temperature,
    (weather = 'Sunny')::INT AS is_sunny, (weather = 'Rainy')::INT AS is_rainy,
    (weather = 'Foggy')::INT AS is_foggy, (weather = 'Snowy')::INT AS is_snowy,
    is_rainy + is_foggy + is_snowy AS bad_weather,
    {_flag_sql("temperature > 35")} AS is_hot, {_flag_sql("temperature < 15")} AS is_cold,
    {" + ".join(f"(temperature > {edge})::INT" for edge in (5, 15, 25, 35))} AS temp_bin,
    (temperature - avg(temperature) FILTER (side = 'train') OVER ())
        / (stddev_samp(temperature) FILTER (side = 'train') OVER () + 1e-6) AS temp_norm
FROM {CLEAN_PANEL}
"""

HOURLY_WEATHER_FEATURES = f"""
SELECT side, row_id, {_flag_sql("weather ILIKE '%rain%'")} AS is_rainy, {_flag_sql("weather ILIKE '%fog%'")} AS is_foggy,
    {_flag_sql("temperature > 35")} AS is_hot, {_flag_sql("temperature < 15")} AS is_cold,
    CASE
        WHEN temperature > 60 THEN 'nan' WHEN temperature > 38 THEN 'extreme' WHEN temperature > 32 THEN 'hot'
        WHEN temperature > 25 THEN 'warm' WHEN temperature > 15 THEN 'mild' WHEN temperature > 0 THEN 'cold'
        ELSE 'nan'
    END AS temp_bin,
    is_rainy * {IS_RUSH_HOUR}::INT AS rain_x_rush, temperature * (hour // 6) AS temp_x_shift
FROM {HOURLY_PANEL}
"""

ROAD_FEATURES = f"""
SELECT side, row_id,
    CASE
        WHEN road_type = 'Residential' THEN 1 WHEN road_type IN ('Collector', 'Arterial') THEN 3
        WHEN road_type IN ('Highway', 'Expressway') THEN 4 ELSE 2
    END AS road_capacity_score,
    road_capacity_score * coalesce(lanes, 1)::DOUBLE AS road_capacity_proxy,
    (landmarks = 'Yes')::INT AS has_landmarks, (large_vehicles = 'Allowed')::INT AS large_vehicles_allowed,
    road_capacity_proxy * (1 + has_landmarks) * (1 + large_vehicles_allowed) AS road_complexity
FROM {CLEAN_PANEL}
"""

HOURLY_ROAD_FEATURES = f"""
WITH typed AS (SELECT *, coalesce(lower(road_type), 'unknown') AS kind FROM {HOURLY_PANEL})
SELECT side, row_id,
    CASE kind WHEN 'secondary' THEN 2 WHEN 'primary' THEN 3 WHEN 'highway' THEN 4 ELSE 1 END AS road_capacity_score,
    road_capacity_score * num_lanes::DOUBLE AS road_capacity_proxy, road_type_encoded
FROM typed LEFT JOIN (
    SELECT DISTINCT kind, dense_rank() OVER (ORDER BY kind) - 1 AS road_type_encoded FROM typed WHERE side = 'train'
) USING (kind)
"""

INTERACTION_FEATURES = f"""
SELECT side, row_id,
    is_rainy * is_rush_hour AS rain_x_rush, is_foggy * is_rush_hour AS fog_x_rush,
    bad_weather * is_rush_hour AS bad_wx_x_rush, bad_weather * is_night AS bad_wx_x_night,
    temperature * hour AS temp_x_hour, temperature * is_rush_hour AS temp_x_rush,
    road_capacity_proxy * is_rush_hour AS capacity_x_rush, coalesce(lanes, 1)::DOUBLE * is_rush_hour AS lanes_x_rush,
    road_capacity_proxy * hour AS capacity_x_hour,
    landmark_prox_score * is_rush_hour AS prox_x_rush, landmark_prox_score * hour AS prox_x_hour
FROM {_join_on_panel_key(TIME_FEATURES, WEATHER_FEATURES, ROAD_FEATURES)}
JOIN (SELECT side, row_id, geohash, lanes FROM {ROAD_PANEL}) USING (side, row_id)
JOIN {ROAD_CELLS} USING (geohash)
"""

_HOURLY_BASE = f"""
SELECT side, row_id, demand, num_lanes, temperature, lat AS latitude, lon AS longitude,
    landmark_prox_score AS landmark_proximity_score, nearest_landmark_km,
    {smoothed_mean(out_of_fold_window("geohash"))} AS geohash_target_enc
FROM {HOURLY_PANEL} JOIN {cells(HOURLY_PANEL)} USING (geohash)
"""
_HOURLY_PARTS = _join_on_panel_key(
    *(_HOURLY_BASE, CALENDAR_FEATURES, HOURLY_WEATHER_FEATURES, HOURLY_ROAD_FEATURES),
    *(
        encoding_sql.LABEL_ENCODE,
        encoding_sql.FREQUENCY_ENCODE_MAX,
        history_sql.HOURLY_HISTORY_FEATURES,
    ),
)

DATETIME_FEATURES = f"SELECT * EXCLUDE (month, temp_bin, geohash), time_bucket AS shift FROM {_HOURLY_PARTS}"

_ROAD_BASE = f"""
SELECT side, row_id, demand, day, lanes, lat, lon, landmark_prox_score, nearest_landmark_km, log_landmark_km,
    dist_city_centre_km, log_dist_city_centre
FROM {ROAD_PANEL} JOIN {ROAD_CELLS} USING (geohash)
"""

FULL_FEATURES = "SELECT * FROM " + _join_on_panel_key(
    *(_ROAD_BASE, TIME_FEATURES, WEATHER_FEATURES, ROAD_FEATURES, INTERACTION_FEATURES),
    *(
        statistics_sql.TIME_MEANS,
        statistics_sql.CELL_HOUR_STATS,
        statistics_sql.CELL_DAY_STATS,
    ),
    *(
        statistics_sql.CELL_DAY_HOUR_STATS,
        statistics_sql.PREFIX_STATS,
        statistics_sql.CONTEXT_HOUR_MEANS,
    ),
    *(statistics_sql.RELATIVE_DEMAND, history_sql.HISTORY_FEATURES),
    *(encoding_sql.OOF_TARGET_ENCODE, encoding_sql.FREQUENCY_ENCODE),
)

REDUCED_FEATURES = f"""
SELECT * EXCLUDE (
    is_business, time_block, log_landmark_km, hour_global_mean, day_global_mean, block_global_mean,
    gh_hour_q25, gh_hour_q75, gh_day_hour_mean, gh_day_hour_cnt, roadtype_hour_mean, weather_hour_mean,
    geo_prefix3_hour_mean, geo_prefix3_day_mean, geo_prefix4_hour_mean, geo_prefix4_day_mean,
    demand_lag_12, demand_lag_48, demand_roll_mean_12, demand_roll_max_12, demand_roll_median_6, demand_cv_6,
    bad_wx_x_night, capacity_x_hour, prox_x_hour, temp_x_rush, gh_hour_vs_global, gh_day_vs_global
), temperature * time_shift AS temp_x_shift
FROM ({FULL_FEATURES})
"""

FEATURE_AUDIT = f"""
WITH numbers AS (SELECT side, COLUMNS(* EXCLUDE (side, row_id))::DOUBLE FROM ({FULL_FEATURES}))
SELECT side, feature, count(*) AS row_count,
    count(*) FILTER (x IS NULL OR isnan(x)) AS missing_count, count(*) FILTER (isinf(x)) AS infinite_count,
    CASE
        WHEN infinite_count > 0 OR (missing_count > 0 AND (side = 'score' OR feature = 'demand')) THEN 'FAIL'
        WHEN feature = 'demand' AND (min(x) < 0 OR max(x) > 1) THEN 'FAIL'
        WHEN missing_count > 0 THEN 'WARN' ELSE 'PASS'
    END AS status
FROM numbers UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE side)))
WHERE side = 'train' OR feature <> 'demand' GROUP BY side, feature
"""

FEATURE_MATRIX = f"""
SELECT side, row_id, demand, list_transform([
    temperature, num_lanes, hour, minute, day, month, dayofweek, is_weekend, is_morning_rush, is_evening_rush,
    time_bucket, hour_sin, hour_cos, minute_sin, minute_cos, dow_sin, dow_cos
], lambda x: coalesce(x, 0)) AS features
FROM {_join_on_panel_key(f"SELECT side, row_id, demand, temperature, num_lanes FROM {HOURLY_PANEL}", CALENDAR_FEATURES)}
"""
