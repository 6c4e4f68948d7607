"""Cross-validated ridge regression for stacking a small number of models.

A single aggregation computes each fold's means and covariances. Each fold's model is then solved from a small
linear system built from the other folds' moments, so the data is scanned only once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    lit,
    map_from_arrays,
    try_element_at,
)

from lanetide.functions.numeric import all_finite, weighted_sum
from lanetide.operators.base import FittedStep, Step
from lanetide.operators.panel import TARGET
from lanetide.operators.splits import collect_folds


@dataclass(eq=False)
class RidgeStackModel(FittedStep):
    """Adds out-of-fold predictions. Rows without a fold use the mean of the fold models.

    `coefficients` maps each fold to one weight per column, followed by the intercept.
    """

    columns: Sequence[str]
    coefficients: Mapping[int, Sequence[float]]
    output: str

    def _transform(self, df: DataFrame) -> DataFrame:
        if not self.coefficients:
            return df.withColumn(self.output, lit(None).cast("double"))
        coefficients = lit(np.mean(list(self.coefficients.values()), axis=0).tolist())
        if "fold" in df.columns:
            by_fold = map_from_arrays(
                lit(list(self.coefficients)), lit(list(self.coefficients.values()))
            )
            coefficients = coalesce(try_element_at(by_fold, col("fold")), coefficients)
        features: list[Column] = [*map(col, self.columns), lit(1.0)]
        prediction = weighted_sum(
            features, (col("_coefficients")[i] for i in range(len(features)))
        )
        return (
            df.withColumn("_coefficients", coefficients)
            .withColumn(self.output, prediction)
            .drop("_coefficients")
        )


@dataclass(eq=False)
class RidgeStack(Step):
    """Fits one model per `fold`, minimising the sum of squared errors plus `alpha` times the sum of squared weights.

    The intercept is not penalised and the features are not scaled. Rows with a non-finite feature are
    ignored. With fewer than two folds there is no training data, and predictions are null.
    """

    columns: Sequence[str]
    target: str = TARGET
    alpha: float = 1.0
    output: str = "prediction"

    def _fit(self, train_df: DataFrame) -> RidgeStackModel:
        cols = [*self.columns, self.target]
        fold_stats = collect_folds(
            train_df.filter(all_finite(self.columns))
            .groupBy("fold")
            .agg(
                count("*").alias("rows"),
                array(*map(avg, cols)).alias("means"),
                array(
                    *(array(*(covar_pop(*sorted((a, b))) for b in cols)) for a in cols)
                ).alias("covariance"),
            )
        )
        train_folds = {
            held_out.fold: [fold for fold in fold_stats if fold is not held_out]
            for held_out in fold_stats
        }
        return RidgeStackModel(
            self.columns,
            {fold: self._solve(stats) for fold, stats in train_folds.items() if stats},
            self.output,
        )

    def _solve(self, folds: Sequence[Row]) -> list[float]:
        mean = np.average(
            [fold.means for fold in folds],
            axis=0,
            weights=[fold.rows for fold in folds],
        )
        scatter = sum(
            fold.rows
            * (fold.covariance + np.outer(fold.means - mean, fold.means - mean))
            for fold in folds
        )
        weights = np.linalg.solve(
            scatter[:-1, :-1] + self.alpha * np.eye(len(self.columns)), scatter[:-1, -1]
        )
        return [*weights.tolist(), float(mean[-1] - weights @ mean[:-1])]
