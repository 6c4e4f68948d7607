"""DuckDB SQL equivalents of the queries in `ensembling`."""

from lanetide.queries.shared_sql import ALL_FINITE, unpivot_predictions, r2

_RMSE = "sqrt(avg((demand - pred) ** 2))"
_BLEND = "(pct_a * pred_a + pct_b * pred_b + pct_c * pred_c) / 100"

_SIMPLEX = f"""(
    SELECT pct_a, pct_b, pct_c, {r2(_BLEND)} AS r2, {r2(f"greatest({_BLEND}, 0)")} AS r2_clipped,
        avg((demand - {_BLEND}) ** 2) AS mse
    FROM (
        SELECT a::INT AS pct_a, b::INT AS pct_b, (100 - a - b)::INT AS pct_c
        FROM range(0, 101, 5) AS first_share(a), range(0, 101, 5) AS second_share(b) WHERE a + b <= 100
    ) LEFT JOIN member_oof ON {ALL_FINITE}
    GROUP BY pct_a, pct_b, pct_c
)"""

BEST_WEIGHTS = f"""(
    SELECT pct_a / 100 AS weight_a, pct_b / 100 AS weight_b, pct_c / 100 AS weight_c
    FROM {_SIMPLEX} ORDER BY mse, pct_a, pct_b LIMIT 1
)"""
BEST_BLEND = "weight_a * pred_a + weight_b * pred_b + weight_c * pred_c"


def _determinant(first: str, second: str, third: str) -> str:
    """Build SQL for the determinant of the 3x3 matrix of the named moments (columns) against predictions a, b and c."""
    (a, d, g), (b, e, h), (c, f, i) = (
        [f"{name}_{row}" for row in "abc"] for name in (first, second, third)
    )
    return f"({a} * ({e} * {i} - {f} * {h}) - {b} * ({d} * {i} - {f} * {g}) + {c} * ({d} * {h} - {e} * {g}))"


_MOMENTS = ", ".join(
    f"count(*) * covar_pop({column}, pred_{row}) + {int(name == row)} AS {name}_{row}"
    for name, column in (
        ("a", "pred_a"),
        ("b", "pred_b"),
        ("c", "pred_c"),
        ("y", "demand"),
    )
    for row in "abc"
)

RIDGE_STACK = f"""
WITH usable AS (
    SELECT * FROM (
        SELECT 'train' AS side, * FROM member_oof UNION ALL BY NAME SELECT 'score' AS side, * FROM member_scores
    )
    WHERE {ALL_FINITE}
), moments AS (
    SELECT left_out, avg(pred_a) AS mean_a, avg(pred_b) AS mean_b, avg(pred_c) AS mean_c, avg(demand) AS mean_y,
        {_MOMENTS}
    FROM (SELECT DISTINCT fold AS left_out FROM usable) JOIN usable ON fold <> left_out GROUP BY left_out
)
SELECT side, row_id, avg(mean_y + (
    {_determinant("y", "b", "c")} * (pred_a - mean_a) + {_determinant("a", "y", "c")} * (pred_b - mean_b)
    + {_determinant("a", "b", "y")} * (pred_c - mean_c)
) / {_determinant("a", "b", "c")}) AS prediction
FROM usable LEFT JOIN moments ON side = 'score' OR fold = left_out GROUP BY side, row_id
"""

REGRESSION_METRICS = f"""
SELECT model, count(pred) AS row_count, avg((demand - pred) ** 2) AS mse, {_RMSE} AS rmse, {r2("pred")} AS r2,
    {r2("greatest(pred, 0)")} AS r2_clipped, if(r2 < 0, 0, 100 * r2) AS score
FROM unnest(['a', 'b', 'c']) AS models(model)
LEFT JOIN (SELECT * FROM {unpivot_predictions("member_oof")} WHERE isfinite(pred)) USING (model) GROUP BY model
"""

FOLD_REPORT = f"""
WITH usable AS (SELECT * FROM {unpivot_predictions("member_oof")} WHERE isfinite(pred)),
folds AS (SELECT model, fold::VARCHAR AS scope, {r2("pred")} AS r2, {_RMSE} AS rmse FROM usable GROUP BY model, fold)
SELECT * FROM folds
UNION ALL SELECT model, 'mean', avg(r2), avg(rmse) FROM folds GROUP BY model
UNION ALL SELECT model, 'std', stddev_pop(r2), stddev_pop(rmse) FROM folds GROUP BY model
UNION ALL SELECT model, 'pooled', {r2("pred")}, {_RMSE} FROM usable GROUP BY model
"""

MODEL_LEADERBOARD = f"""
WITH contenders AS (
    SELECT demand, unnest(range(5)) AS listed, unnest(['blend', 'ridge', 'b', 'a', 'c']) AS model,
        unnest([{BEST_BLEND}, prediction, pred_b, pred_a, pred_c]) AS pred
    FROM member_oof JOIN ({RIDGE_STACK}) USING (row_id), {BEST_WEIGHTS} WHERE side = 'train'
)
SELECT (row_number() OVER (ORDER BY r2 DESC NULLS LAST, listed))::INT AS place, model, r2, 100 * r2 AS score
FROM (SELECT listed, model, {r2("pred")} AS r2 FROM contenders GROUP BY listed, model)
"""

BLEND_SEARCH_PAIR = f"""
SELECT *, r2 IS NOT NULL AND row_number() OVER (ORDER BY r2 DESC, step) = 1 AS is_best
FROM (
    SELECT n::INT AS step, n / 40 AS alpha, {r2("n / 40 * pred_a + (1 - n / 40) * pred_b")} AS r2
    FROM range(41) steps(n) LEFT JOIN member_oof ON isfinite(pred_a) AND isfinite(pred_b) GROUP BY n
)
"""

BLEND_SEARCH_SIMPLEX = f"""
SELECT * EXCLUDE mse,
    r2 IS NOT NULL AND row_number() OVER (ORDER BY r2 DESC, pct_a, pct_b) = 1 AS is_best,
    r2 IS NOT NULL AND row_number() OVER (ORDER BY r2_clipped DESC, pct_a, pct_b) = 1 AS is_best_clipped
FROM {_SIMPLEX}
"""

TRIAL_HISTORY = """
SELECT *, max(score) OVER (PARTITION BY study ORDER BY trial) AS best_so_far,
    max(score) OVER (PARTITION BY study) AS study_best,
    row_number() OVER (PARTITION BY study ORDER BY score DESC, trial) = 1 AS is_best
FROM (SELECT DISTINCT study, trial, score, rounds, learning_rate, max_depth FROM tuning_trials WHERE NOT isnan(score))
"""
