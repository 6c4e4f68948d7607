"""DuckDB reference SQL for the queries in `submissions`."""

from lanetide.queries.ensembling_sql import BEST_BLEND, BEST_WEIGHTS
from lanetide.queries.shared_sql import (
    ALL_FINITE,
    HOURLY_PANEL,
    unpivot_predictions,
    group_mean,
)

_FILES = "(SELECT DISTINCT file_name FROM submission_lines)"
_REQUEST_COUNT = "(SELECT count(*) FROM member_scores)"
_NUMBERED_LINES = """(
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS place FROM submission_lines
)"""

BLEND_SUBMISSION = f"""
SELECT row_id, least(greatest({BEST_BLEND}, 0), 1) AS demand, weight_a, weight_b, weight_c
FROM member_scores, {BEST_WEIGHTS} WHERE {ALL_FINITE}
"""

PER_MODEL_SINK = f"""
SELECT model, row_id, CASE WHEN NOT isnan(pred) THEN least(greatest(pred, 0), 1) END AS demand
FROM {unpivot_predictions("member_scores")}
"""

SUBMISSION_REPAIR = """
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY row_id) - 1 AS line_no, row_id,
    least(greatest(demand, 0), 1) AS demand
FROM submission_lines WHERE file_name IN (
    SELECT file_name FROM submission_lines GROUP BY file_name
    HAVING list(row_id ORDER BY row_id) IS NOT DISTINCT FROM (SELECT list(row_id ORDER BY row_id) FROM member_scores)
        AND count(*) FILTER (demand IS NULL OR isnan(demand)) = 0
)
"""

TEMPLATE_MEAN_FORECAST = f"""
SELECT row_id, geohash, ts, if(forecast < 0, 0, forecast) AS demand
FROM hourly_template LEFT JOIN (
    SELECT row_id, {group_mean("geohash, hour", group_mean("geohash"))} AS forecast
    FROM {HOURLY_PANEL} QUALIFY side = 'score'
) USING (row_id)
"""

PREDICTION_AUDIT = f"""
SELECT model, count(*) AS row_count,
    count(*) FILTER (pred IS NULL OR isnan(pred)) AS missing_count, count(*) FILTER (isinf(pred)) AS infinite_count,
    count(*) FILTER (x < 0) AS negative_count, count(*) FILTER (x > 1) AS above_one_count,
    count(*) FILTER (x = 0) AS zero_count,
    min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, stddev_pop(x) AS std_value,
    if(count(x) = count(*), 'PASS', 'FAIL') AS status
FROM (SELECT *, CASE WHEN isfinite(pred) THEN pred END AS x FROM {unpivot_predictions("member_scores")}) GROUP BY model
"""

ALIGNMENT_AUDIT = f"""
WITH expected AS (
    SELECT file_name, row_id AS expected_id, row_number() OVER (PARTITION BY file_name ORDER BY row_id) - 1 AS place
    FROM {_FILES}, member_scores
), compared AS (
    SELECT *, (row_id = expected_id) IS NOT TRUE AS differs
    FROM {_NUMBERED_LINES} FULL JOIN expected USING (file_name, place)
)
SELECT file_name, count(line_no) AS line_count, count(expected_id) AS expected_count,
    count(*) FILTER (differs) AS mismatch_count,
    coalesce((list(place ORDER BY place) FILTER (differs))[:10], []) AS first_mismatches,
    if(mismatch_count = 0, 'PASS', 'FAIL') AS status
FROM compared GROUP BY file_name
"""

ID_COMPLETENESS = f"""
WITH wanted AS (
    SELECT file_name, row_number() OVER (PARTITION BY file_name) - 1 AS row_id FROM {_FILES}, member_scores
),
held AS (SELECT file_name, row_id FROM submission_lines WHERE row_id IS NOT NULL),
absent AS (SELECT file_name, list(row_id ORDER BY row_id) AS ids FROM (FROM wanted EXCEPT FROM held) GROUP BY ALL),
extra AS (SELECT file_name, list(row_id ORDER BY row_id) AS ids FROM (FROM held EXCEPT FROM wanted) GROUP BY ALL)
SELECT file_name, coalesce(len(absent.ids), 0) AS missing_count, coalesce(len(extra.ids), 0) AS extra_count,
    coalesce(absent.ids[:20], []) AS first_missing, coalesce(extra.ids[:20], []) AS first_extra,
    if(missing_count + extra_count = 0, 'PASS', 'FAIL') AS status
FROM {_FILES} LEFT JOIN absent USING (file_name) LEFT JOIN extra USING (file_name)
"""

OUTPUT_CONTRACT = f"""
SELECT *, if(violations = 0, 'PASS', 'FAIL') AS status
FROM (
    SELECT file_name, abs(count(*) - {_REQUEST_COUNT}) AS row_count,
        count(*) FILTER (row_id IS DISTINCT FROM place) AS id_sequence,
        count(*) FILTER (demand IS NULL OR isnan(demand)) AS missing, count(*) FILTER (isinf(demand)) AS infinite,
        count(*) FILTER (demand < 0) AS negative, count(*) FILTER (demand > 1 AND NOT isnan(demand)) AS above_one
    FROM {_NUMBERED_LINES} GROUP BY file_name
) UNPIVOT (violations FOR check_name IN (row_count, id_sequence, missing, infinite, negative, above_one))
"""

KS_DRIFT = f"""
WITH pooled AS (
    SELECT file_name, demand, 1 AS handed_in FROM submission_lines WHERE isfinite(demand)
    UNION ALL SELECT file_name, demand, 0 FROM {_FILES}, member_oof
), gaps AS (
    SELECT *, abs(
        sum(handed_in) OVER so_far / nullif(sum(handed_in) OVER whole, 0)
        - sum(1 - handed_in) OVER so_far / nullif(sum(1 - handed_in) OVER whole, 0)
    ) AS gap
    FROM pooled WINDOW whole AS (PARTITION BY file_name), so_far AS (PARTITION BY file_name ORDER BY demand)
), distances AS (
    SELECT file_name, count(*) FILTER (handed_in = 1) AS value_count, count(*) FILTER (handed_in = 0) AS target_count,
        max(gap) AS statistic, statistic * sqrt(value_count * target_count / count(*)) AS z
    FROM gaps GROUP BY file_name
)
SELECT file_name, value_count, target_count, statistic,
    if(z = 0, 1, 2 * sum((-1) ** (k - 1) * exp(-2 * k * k * z * z))) AS p_value,
    if(p_value >= 0.01, 'PASS', 'WARN') AS status
FROM distances, range(1, 1001) terms(k) GROUP BY file_name, value_count, target_count, statistic, z
"""

PERCENTILE_COMPARE = """
SELECT file_name, unnest([10, 25, 50, 75, 90]) AS pct,
    unnest((SELECT quantile_cont(demand, [0.1, 0.25, 0.5, 0.75, 0.9]) FROM member_oof)) AS target_value,
    unnest(quantile_cont(demand, [0.1, 0.25, 0.5, 0.75, 0.9]) FILTER (isfinite(demand))) AS predicted_value
FROM submission_lines GROUP BY file_name
"""
