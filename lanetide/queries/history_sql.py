"""DuckDB SQL equivalents of the queries in `history`."""

from lanetide.queries.shared_sql import HOURLY_PANEL, ROAD_PANEL, group_mean

_SERIES_WINDOW = "WINDOW series AS (PARTITION BY geohash ORDER BY day, hour NULLS LAST, minute, side DESC, row_id)"


def _rolling_aggregate_sql(aggregate: str, window_size: int | str) -> str:
    return f"{aggregate}(demand) OVER (series ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)"


_LAGS = {
    f"demand_lag_{n}": f"lag(demand, {n}) OVER series" for n in (1, 2, 3, 6, 12, 24, 48)
}
_ROLLING = {
    **{
        f"demand_roll_mean_{n}": _rolling_aggregate_sql("avg", n)
        for n in (3, 6, 12, 24)
    },
    **{
        f"demand_roll_std_{n}": f"coalesce({_rolling_aggregate_sql('stddev_samp', n)}, 0)"
        for n in (3, 6, 24)
    },
    **{
        f"demand_roll_{aggregate}_{n}": _rolling_aggregate_sql(aggregate, n)
        for aggregate, n in (("median", 6), ("max", 6), ("min", 6), ("max", 12))
    },
    "demand_cv_6": f"coalesce({_rolling_aggregate_sql('stddev_samp', 6)}, 0) / (abs({_rolling_aggregate_sql('avg', 6)}) + 1e-6)",
    "demand_expanding_mean": _rolling_aggregate_sql("avg", "UNBOUNDED"),
}
_HOURLY = {
    **{f"demand_lag_{n}h": f"lag(demand, {n}) OVER series" for n in (1, 24, 168)},
    **{f"demand_roll_mean_{n}h": _rolling_aggregate_sql("avg", n) for n in (3, 24)},
    "demand_roll_std_24h": f"coalesce({_rolling_aggregate_sql('stddev_samp', 24)}, 0)",
}


def _select_over_series(columns: dict[str, str]) -> str:
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in columns.items())
    return f"SELECT side, row_id, {select_list} FROM {ROAD_PANEL} {_SERIES_WINDOW}"


DEMAND_LAGS = _select_over_series(_LAGS)

ROLLING_STATS = _select_over_series(_ROLLING)

HISTORY_FEATURES = f"""
WITH history AS MATERIALIZED ({_select_over_series(_LAGS | _ROLLING)})
SELECT side, row_id,
    {", ".join(f"coalesce({name}, median({name}) FILTER (side = 'train') OVER ()) AS {name}" for name in _LAGS | _ROLLING)}
FROM history
"""

HOURLY_HISTORY_FEATURES = f"""
SELECT side, row_id,
    {", ".join(f"if(side = 'train', {expr}, {group_mean('geohash')}) AS {name}" for name, expr in _HOURLY.items())},
    avg(demand) OVER (PARTITION BY geohash, hour) AS geohash_hour_mean_demand
FROM {HOURLY_PANEL} WINDOW series AS (PARTITION BY side, geohash ORDER BY ts, row_id)
"""

SAVED_HISTORY_FEATURES = (
    f"SELECT * EXCLUDE (side) FROM ({HISTORY_FEATURES}) WHERE side = 'score'"
)

SERIES_AUDIT = f"""
WITH timed AS (
    SELECT geohash, row_id, demand, 1440 * day::BIGINT + 60 * hour + minute AS time, floor(time / 15)::BIGINT AS slot
    FROM {ROAD_PANEL} WHERE side = 'train'
), compared AS (
    SELECT *, count(*) OVER (PARTITION BY geohash, slot) AS in_slot,
        time < max(time) OVER (PARTITION BY geohash ORDER BY row_id) AS is_late,
        row_number() OVER series - row_number() OVER (PARTITION BY geohash, demand ORDER BY time, row_id) AS run,
        {", ".join(f"slot - lag(slot, {n}) OVER series AS step_{n}" for n in (1, 2, 3, 6, 12, 24, 48))}
    FROM timed WHERE time IS NOT NULL WINDOW series AS (PARTITION BY geohash ORDER BY time, row_id)
), described AS (
    SELECT *, count(*) OVER (PARTITION BY geohash, demand, run) AS run_rows FROM compared
    UNION ALL BY NAME SELECT * FROM timed WHERE time IS NULL
)
SELECT geohash, count(*) AS row_count, count(*) - count(time) AS unreadable_count,
    count(DISTINCT slot) AS filled_slots, count(DISTINCT slot) FILTER (in_slot > 1) AS shared_slots,
    count(*) FILTER (step_1 > 1) AS gap_count, greatest(max(step_1) - 1, 0) AS longest_gap,
    count(*) FILTER (is_late) AS late_count, coalesce(max(run_rows), 0) AS longest_flat_run,
    {", ".join(f"count(*) FILTER (step_{n} = {n}) AS aligned_lag_{n}" for n in (1, 2, 3, 6, 12, 24, 48))}
FROM described GROUP BY geohash
"""
