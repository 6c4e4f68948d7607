"""DuckDB reference SQL for the queries in `profiling`."""

from lanetide.queries.shared_sql import ROAD_PANEL

_NUMBER_TYPES = {
    "row_id": "bigint",
    "day": "int",
    "demand": "double",
    "lanes": "int",
    "temperature": "double",
}
_TEXT_COLUMNS = (
    "geohash",
    "clock",
    "road_type",
    "large_vehicles",
    "landmarks",
    "weather",
)
_TRAIN_ROWS = f"(SELECT * FROM {ROAD_PANEL} WHERE side = 'train')"

NULL_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{side}' AS side, '{name}' AS column_name, '{dtype}' AS data_type, count(*) AS row_count,
        count(*) FILTER ({name} IS NULL {f"OR isnan({name})" if dtype == "double" else ""}) AS missing_count
    FROM {table}
    """
    for side, table in (("train", "road_obs"), ("score", "road_requests"))
    for name, dtype in (_NUMBER_TYPES | dict.fromkeys(_TEXT_COLUMNS, "string")).items()
    if (side, name) != ("score", "demand")
)

DESCRIBE_NUMBERS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value,
        min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
        quantile_cont(x, 0.75) AS p75, max(x) AS max_value
    FROM (SELECT {name}::DOUBLE AS x FROM road_obs) WHERE NOT isnan(x)
    """ for name in _NUMBER_TYPES)

DESCRIBE_TEXT = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, coalesce(sum(n), 0)::BIGINT AS value_count, count(*) AS distinct_count,
        first(x ORDER BY n DESC, x) AS top_value, max(n) AS top_count
    FROM (SELECT {name} AS x, count(*) AS n FROM road_obs WHERE {name} IS NOT NULL GROUP BY ALL)
    """ for name in _TEXT_COLUMNS)

DEMAND_HISTOGRAM = """
WITH extent AS (
    SELECT if(min(demand) = max(demand), 0.5, 0) AS margin, min(demand) - margin AS lo, max(demand) + margin AS hi
    FROM road_obs HAVING count(*) > 0
)
SELECT n::INT AS bin_no, lo + n * (hi - lo) / 60 AS lower_edge, lo + (n + 1) * (hi - lo) / 60 AS upper_edge,
    count(*) FILTER (least(floor((demand - lo) * 60 / (hi - lo)), 59) = n) AS row_count
FROM range(60) bins(n), extent, road_obs GROUP BY ALL
"""

DEMAND_PROFILE = f"""
SELECT dimension, bucket, count(*) AS row_count, avg(demand) AS mean_demand
FROM (
    SELECT demand, unnest(['hour', 'day', 'rain']) AS dimension,
        unnest([hour, day, coalesce(weather ILIKE '%rain%', false)::INT]) AS bucket
    FROM {_TRAIN_ROWS}
)
WHERE bucket IS NOT NULL GROUP BY ALL
"""

VALUE_COUNTS = """
SELECT column_name, category, count(*) AS row_count,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) AS place
FROM road_obs UNPIVOT (category FOR column_name IN (weather, road_type, geohash))
GROUP BY column_name, category
"""

BUSIEST_CELLS = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, geohash))::INT AS place, geohash, count(*) AS row_count
FROM road_obs GROUP BY geohash ORDER BY place LIMIT 10
"""

DISTINCT_DAYS = f"SELECT DISTINCT side, day FROM {ROAD_PANEL}"


def _bin(axis: str) -> str:
    low = f"min({axis}) OVER (PARTITION BY plot)"
    high = f"max({axis}) OVER (PARTITION BY plot)"
    return f"if({low} = {high}, 0, least(floor(({axis} - {low}) * 60 / ({high} - {low})), 59))::INT AS {axis}_bin"


PAIR_DENSITY = f"""
WITH points AS (
    SELECT 'temperature_demand' AS plot, temperature AS x, demand AS y FROM road_obs
    UNION ALL SELECT 'actual_predicted', demand, pred_a FROM member_oof
)
SELECT *, count(*) AS row_count
FROM (SELECT plot, {_bin("x")}, {_bin("y")} FROM points WHERE isfinite(x) AND isfinite(y)) GROUP BY ALL
"""
