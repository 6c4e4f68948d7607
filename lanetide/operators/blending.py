"""Weighted blending of model predictions, with a grid search for the best weights.

When the weights sum to 1, a blend's residual is the weighted sum of the models' residuals. Its MSE can be
computed from the mean pairwise products of those residuals, so a single pass scores the whole weight grid.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations, combinations_with_replacement, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    get,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
    var_pop,
)

from lanetide.functions.numeric import (
    all_finite,
    constant_array,
    r_squared,
    weighted_sum,
)
from lanetide.operators.panel import TARGET

# Grid resolution: weights are multiples of 1 / steps.
PAIR_STEPS = 40
SIMPLEX_STEPS = 20
# Errors within this relative tolerance differ only by rounding and are treated as tied.
TIE_TOLERANCE = 1e-13


def blend(columns: Sequence[str], weights: Sequence[float]) -> Column:
    return weighted_sum(map(col, columns), weights)


def weight_grid(num_models: int, steps: int) -> list[list[int]]:
    """Return all lists of `num_models` non-negative integers that sum to `steps`, in lexicographic order."""
    num_slots = steps + num_models - 1
    return [
        [right - left - 1 for left, right in pairwise((-1, *separators, num_slots))]
        for separators in combinations(range(num_slots), num_models - 1)
    ]


def search_blends(
    df: DataFrame,
    columns: Sequence[str],
    steps: int,
    floor: bool = False,
    target: str = TARGET,
) -> DataFrame:
    """Grid-search the blend weights, using only rows where all prediction columns are finite.

    Returns one row per weight combination: `shares` (the weights times `steps`), `r2`, and `is_best`, which flags
    the first combination with the lowest MSE. With `floor`, negative blended predictions are clipped to 0.
    """
    return _search(df, columns, steps, target, {"": floor})


def search_blends_with_clipping(
    df: DataFrame, columns: Sequence[str], steps: int, target: str = TARGET
) -> DataFrame:
    """Return unclipped `search_blends` results, plus `r2_clipped` and `is_best_clipped` from the same moments."""
    return _search(df, columns, steps, target, {"": False, "_clipped": True})


def _search(
    df: DataFrame,
    columns: Sequence[str],
    steps: int,
    target: str,
    floors: Mapping[str, bool],
) -> DataFrame:
    """Score the weight grid. `floors` maps each `r2` and `is_best` suffix to whether blends are clipped at 0."""
    valid_df = df.filter(all_finite(columns)).select(
        col(target).cast("double"), *columns
    )
    grid = constant_array(weight_grid(len(columns), steps), "array<int>")
    residuals = [col(target) - col(name) for name in columns]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    moments_df = valid_df.agg(
        count("*").alias("rows"),
        var_pop(target).alias("variance"),
        *(
            coalesce(avg(residuals[i] * residuals[j]), lit(0.0)).alias(
                f"product_{i}_{j}"
            )
            for i, j in pairs
        ),
    )
    if any(floors.values()):
        moments_df = moments_df.withColumn(
            "savings",
            _clipping_error_reduction(valid_df, columns, target, grid, steps).scalar(),
        )

    def compute_mse(shares: Column) -> Column:
        scaled_mse = sum(
            col(f"product_{i}_{j}") * shares[i] * shares[j] * (1 if i == j else 2)
            for i, j in pairs
        )
        return scaled_mse / steps**2

    def adjust_for_clipping(mse: Column, position: Column) -> Column:
        return mse - coalesce(try_divide(get("savings", position), "rows"), lit(0.0))

    raw_mse = col("raw")
    position = col("position")
    scores = []
    mse_cols = {
        f"mse{suffix}": transform(raw_mse, adjust_for_clipping) if floor else raw_mse
        for suffix, floor in floors.items()
    }
    for suffix, mse_col in zip(floors, mse_cols, strict=True):
        scores.append(
            r_squared(col(mse_col)[position], col("variance")).alias(f"r2{suffix}")
        )
        scores.append((position == col(f"best_{mse_col}")).alias(f"is_best{suffix}"))
    return (
        moments_df.withColumn("raw", transform(grid, compute_mse))
        .withColumns(mse_cols)
        .withColumns({f"least_{mse_col}": array_min(mse_col) for mse_col in mse_cols})
        .withColumns(
            {
                f"best_{mse_col}": _first_min_index(mse_col, col(f"least_{mse_col}"))
                for mse_col in mse_cols
            }
        )
        .select("*", posexplode(grid).alias("position", "shares"))
        .select("shares", *scores)
    )


def _first_min_index(mse_col: str, min_mse: Column) -> Column:
    """Return the zero-based index of the first MSE within `TIE_TOLERANCE` of the minimum."""
    return (
        array_position(
            transform(
                mse_col, lambda mse: mse <= min_mse + F.abs(min_mse) * TIE_TOLERANCE
            ),
            True,
        )
        - 1
    )


def _clipping_error_reduction(
    df: DataFrame, columns: Sequence[str], target: str, grid: Column, steps: int
) -> DataFrame:
    """Return one row with an array of the squared error reduction from clipping at 0, per weight combination.

    Only the few rows with a negative prediction can have a negative blend, so the grid is exploded only for those.
    """
    blended = (
        weighted_sum(map(col, columns), (col("shares")[i] for i in range(len(columns))))
        / steps
    )
    negative_part = least(blended, lit(0.0))
    return (
        df.filter(least(*columns) < 0)
        .select("*", posexplode(grid).alias("position", "shares"))
        .groupBy("position")
        .agg(F.sum(negative_part * (negative_part - col(target) * 2)).alias("saving"))
        .agg(sort_array(collect_list(struct("position", "saving")))["saving"])
    )


def best_weights(results_df: DataFrame) -> list[float]:
    """Return the best weights from a `search_blends` result, normalised to sum to 1."""
    shares = results_df.filter("is_best").select("shares").first()[0]
    return [share / sum(shares) for share in shares]
