"""DuckDB SQL equivalents of the queries in `ingestion`."""

from lanetide.queries.shared_sql import ROAD_PANEL

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"][^,]*|)'
_INTEGER_PATTERN = " *[+-]?[0-9]+ *"
_DECIMAL_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"

_SPLIT_LINES = f"""(
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '({_FIELD_PATTERN},)+') THEN [
        CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1)
    ] END AS fields
    FROM obs_csv_lines
)"""


def _parse_number_sql(expr: str, sql_type: str) -> str:
    pattern = _DECIMAL_PATTERN if sql_type == "DOUBLE" else _INTEGER_PATTERN
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast(trim({expr}) AS {sql_type}) END"


OBSERVATION_COLUMNS = "row_id, geohash, day, clock, demand, road_type, lanes, large_vehicles, landmarks, temperature, weather"

PARSED_LINES = f"""(
    SELECT line_id, file_name, line_no, line_text, side,
        {_parse_number_sql("f[1]", "BIGINT")} AS row_id, f[2] AS geohash, {_parse_number_sql("f[3]", "INT")} AS day, f[4] AS clock,
        {_parse_number_sql("f[5]", "DOUBLE")} AS demand, f[6] AS road_type, {_parse_number_sql("f[7]", "INT")} AS lanes,
        f[8] AS large_vehicles, f[9] AS landmarks, {_parse_number_sql("f[10]", "DOUBLE")} AS temperature, f[11] AS weather,
        CASE
            WHEN len(fields) IS DISTINCT FROM if(side = 'train', 11, 10) THEN 'field_count'
            WHEN (f[1] IS NOT NULL AND row_id IS NULL) OR (f[3] IS NOT NULL AND day IS NULL)
                OR (f[7] IS NOT NULL AND lanes IS NULL) OR (trim(f[5], ' ') <> 'NaN' AND demand IS NULL)
                OR (trim(f[10], ' ') <> 'NaN' AND temperature IS NULL) THEN 'bad_number'
            WHEN row_id IS NULL OR geohash IS NULL OR day IS NULL OR clock IS NULL
                OR (side = 'train' AND demand IS NULL) THEN 'missing_value'
        END AS reason
    FROM (
        SELECT *, [nullif(x, '') FOR x IN if(side = 'train', fields, fields[:4] || [''] || fields[5:])] AS f
        FROM {_SPLIT_LINES} WHERE line_no <> 0 AND line_text <> ''
    )
)"""

CSV_QUARANTINE = f"SELECT file_name, line_no, line_text, reason FROM {PARSED_LINES} WHERE reason IS NOT NULL"

CSV_SCHEMA_INFERENCE = f"""
WITH headers AS (
    SELECT file_name, len(fields) AS width, unnest(fields) AS column_name, generate_subscripts(fields, 1) AS place
    FROM {_SPLIT_LINES} WHERE line_no = 0
), cells AS (
    SELECT h.file_name, place, column_name, line_no, nullif(nullif(fields[place], ''), 'NaN') AS cell
    FROM headers h LEFT JOIN {_SPLIT_LINES} l ON l.file_name = h.file_name AND line_no > 0 AND len(fields) = width
)
SELECT file_name, (place - 1)::INT AS column_no, column_name,
    CASE
        WHEN count(cell) > 0 AND count({_parse_number_sql("cell", "BIGINT")}) = count(line_no) THEN 'bigint'
        WHEN coalesce(bool_and(regexp_full_match(cell, '{_DECIMAL_PATTERN}')), true) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(line_no) AS row_count, count(line_no) - count(cell) AS missing_count
FROM cells GROUP BY file_name, place, column_name
"""

OBSERVATION_UPSERT = f"""
WITH newest AS (
    SELECT {OBSERVATION_COLUMNS} FROM {PARSED_LINES} WHERE reason IS NULL AND side = 'train'
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY line_id DESC) = 1
)
SELECT *, if(row_id IN (SELECT row_id FROM road_obs), 'updated', 'inserted') AS outcome FROM newest
UNION ALL
SELECT {OBSERVATION_COLUMNS}, 'kept' FROM {ROAD_PANEL} ANTI JOIN newest USING (row_id) WHERE side = 'train'
"""

ORDERED_PANEL_EXPORT = f"""
SELECT row_number() OVER (ORDER BY geohash, day, hour NULLS LAST, minute, side DESC, row_id) - 1 AS seq_no,
    side, row_id, geohash, day, hour, minute, demand
FROM {ROAD_PANEL}
"""
