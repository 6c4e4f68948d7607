"""Deterministic sampling, holdout splits and cross-validation folds.

Assignments are a function of the row id and a seed, so they are independent of partitioning and
stable across task retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftrightunsigned, xxhash64

SEED = 42
FOLDS = 5
MAX_FOLDS = 1000


def uniform_draw(purpose: str, seed: int = SEED) -> Column:
    """Hash each row id to a uniform value in [0, 1). Each `purpose` yields independent values."""
    return (
        shiftrightunsigned(
            xxhash64(lit(f"{purpose}:{seed}"), col("row_id").cast("long")), 11
        )
        / 2.0**53
    )


def id_fold(folds: int = FOLDS) -> Column:
    """Assign folds round-robin by row id, so that other systems can reproduce the split."""
    return pmod("row_id", lit(folds)).cast("int")


def shuffled_fold(
    folds: int = FOLDS, seed: int = SEED, purpose: str = "fold"
) -> Column:
    return (uniform_draw(purpose, seed) * folds).cast("int")


def with_shuffled_folds(
    frame: DataFrame, folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a random `fold` column. Tiny tables get fewer folds, to average at least two rows per fold."""
    return frame.withColumn(
        "fold", shuffled_fold(max(1, min(folds, frame.count() // 2)), seed)
    )


def collect_folds(per_fold_df: DataFrame) -> list[Row]:
    """Collect a table with one row per `fold`, sorted by fold. Raise if it exceeds `MAX_FOLDS` rows."""
    rows = per_fold_df.take(MAX_FOLDS + 1)
    if len(rows) > MAX_FOLDS:
        raise ValueError(f"`fold` has more than {MAX_FOLDS} values")
    return sorted(rows, key=lambda row: row.fold)


def with_holdout(frame: DataFrame, share: float = 0.2, seed: int = SEED) -> DataFrame:
    """Add a `held_out` flag that is true for a random fraction (`share`) of the rows."""
    return frame.withColumn("held_out", uniform_draw("holdout", seed) < share)


def with_last_days_held_out(frame: DataFrame, days: int = 2) -> DataFrame:
    """Flag the last `days` days as `held_out`. Unlike a random holdout, this avoids leaking future data."""
    last_day = frame.agg(F.max("day")).first()[0] or 0
    return frame.withColumn("held_out", col("day") > last_day - days)


def sample_rows(frame: DataFrame, size: int = 3000, seed: int = SEED) -> DataFrame:
    """Sample the `size` rows with the lowest random keys, or return all rows if there are fewer.

    Rows are prefiltered by key so that only likely candidates are sorted. The probability that the
    filter leaves too few rows is below 1e-80.
    """
    random_key = uniform_draw("sample", seed)
    return (
        frame.filter(random_key < (2 * size + 200) / max(frame.count(), 1))
        .orderBy(random_key, "row_id")
        .limit(size)
    )
