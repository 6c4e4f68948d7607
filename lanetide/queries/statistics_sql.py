"""DuckDB reference SQL for the queries in `statistics`."""

from lanetide.queries.shared_sql import (
    CLEAN_PANEL,
    MEAN_DEMAND,
    ROAD_PANEL,
    group_mean,
    out_of_fold_window,
    r2,
)

_TIMED_DEMAND = "CASE WHEN hour IS NOT NULL THEN demand END"
_OUT_OF_FOLD_MEAN = f"avg(demand) OVER {out_of_fold_window()}"

TIME_MEANS = f"""
SELECT side, row_id, {group_mean("hour")} AS hour_global_mean, {group_mean("day")} AS day_global_mean,
    {group_mean("4 * hour + minute // 15")} AS block_global_mean
FROM {ROAD_PANEL}
"""

CELL_HOUR_STATS = f"""
SELECT side, row_id, {group_mean("geohash, hour")} AS gh_hour_mean,
    coalesce(stddev_samp({_TIMED_DEMAND}) OVER cell_hour, 0) AS gh_hour_std,
    count({_TIMED_DEMAND}) OVER cell_hour AS gh_hour_cnt,
    coalesce(quantile_cont({_TIMED_DEMAND}, 0.25) OVER cell_hour, {MEAN_DEMAND}) AS gh_hour_q25,
    coalesce(quantile_cont({_TIMED_DEMAND}, 0.75) OVER cell_hour, {MEAN_DEMAND}) AS gh_hour_q75
FROM {ROAD_PANEL} WINDOW cell_hour AS (PARTITION BY geohash, hour)
"""

CELL_DAY_STATS = f"""
SELECT side, row_id, {group_mean("geohash, day")} AS gh_day_mean,
    coalesce(stddev_samp(demand) OVER (PARTITION BY geohash, day), 0) AS gh_day_std
FROM {ROAD_PANEL}
"""

CELL_DAY_HOUR_STATS = f"""
SELECT side, row_id, {group_mean("geohash, day, hour", group_mean("geohash, hour"))} AS gh_day_hour_mean,
    count({_TIMED_DEMAND}) OVER (PARTITION BY geohash, day, hour) AS gh_day_hour_cnt
FROM {ROAD_PANEL}
"""

PREFIX_STATS = f"""
SELECT side, row_id,
    {group_mean("geo_prefix3, hour")} AS geo_prefix3_hour_mean,
    {group_mean("geo_prefix3, day")} AS geo_prefix3_day_mean,
    {group_mean("geo_prefix4, hour")} AS geo_prefix4_hour_mean,
    {group_mean("geo_prefix4, day")} AS geo_prefix4_day_mean
FROM {ROAD_PANEL}
"""

CONTEXT_HOUR_MEANS = f"""
SELECT side, row_id, {group_mean("road_type, hour")} AS roadtype_hour_mean,
    {group_mean("weather, hour")} AS weather_hour_mean
FROM {CLEAN_PANEL}
"""

RELATIVE_DEMAND = f"""
SELECT side, row_id,
    {group_mean("geohash, hour")} / ({group_mean("hour")} + 1e-6) AS gh_hour_vs_global,
    {group_mean("geohash, day")} / ({group_mean("day")} + 1e-6) AS gh_day_vs_global
FROM {ROAD_PANEL}
"""

FOLD_SAFE_CELL_STATS = f"""
SELECT side, row_id, fold,
    coalesce(avg({_TIMED_DEMAND}) OVER {out_of_fold_window("geohash, hour")}, {_OUT_OF_FOLD_MEAN}) AS gh_hour_mean,
    count({_TIMED_DEMAND}) OVER {out_of_fold_window("geohash, hour")} AS gh_hour_cnt,
    coalesce(avg(demand) OVER {out_of_fold_window("geohash, day")}, {_OUT_OF_FOLD_MEAN}) AS gh_day_mean,
    coalesce(avg({_TIMED_DEMAND}) OVER {out_of_fold_window("geohash, day, hour")}, gh_hour_mean) AS gh_day_hour_mean
FROM {ROAD_PANEL}
"""

CELL_HOUR_BACKTEST = f"""
WITH marked AS (
    SELECT *, day > max(day) OVER () - 2 AS tested FROM {ROAD_PANEL} WHERE side = 'train'
), means AS (
    SELECT geohash, hour, avg(demand) AS cell_mean FROM marked WHERE NOT tested GROUP BY ALL
), forecasts AS (
    SELECT coalesce(hour, -1) AS hour, demand,
        coalesce(cell_mean, (SELECT avg(demand) FROM marked WHERE NOT tested)) AS forecast
    FROM marked LEFT JOIN means USING (geohash, hour) WHERE tested
)
SELECT hour, count(*) AS row_count, avg(demand) AS mean_demand, avg(forecast) AS mean_forecast,
    sqrt(avg((demand - forecast) ** 2)) AS rmse, {r2("forecast")} AS r2
FROM forecasts GROUP BY hour
"""
