"""Gradient-boosted trees with squared error and early stopping. Small sets use MLlib, large ones `fit_binned`."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Estimator, Model
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from lanetide.errors import DataCheckError
from lanetide.models.binned_boosting import fit_binned
from lanetide.models.binning import TrainingView
from lanetide.models.inputs import ENCODING_FOLD, Encoder, Inputs, with_encoding_folds
from lanetide.operators.base import FittedStep
from lanetide.operators.splits import SEED
from lanetide.runtime import (
    discard,
    run_in_parallel,
    materialise,
    materialise_columns,
    small_table,
)

# Datasets with at least this many rows, including validation rows, use columnar storage and binned training. Below
# this threshold, the overhead of starting a Python task per tree level outweighs the savings.
BINNED_ROWS_SETTING = "spark.lanetide.binnedRows"
BINNED_ROWS = 300_000
# Smaller datasets use the configured partition count, subject to a minimum row count and a maximum byte size per
# partition. The count is independent of cluster size, so a given seed produces the same model on any cluster.
TRAINING_PARTITIONS_SETTING = "spark.lanetide.trainingPartitions"
TRAINING_PARTITIONS = 64
MIN_PARTITION_ROWS = 40_000
MAX_PARTITION_BYTES = 128 * 1024 * 1024
# The startup overhead of each block of rounds is about the cost of a few rounds.
MIN_BLOCK_ROUNDS = 10
# Relative error increases below this tolerance are floating-point noise from summation order.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class TreeSettings:
    """Boosting hyperparameters. With `patience`, training stops after that many rounds without validation improvement.

    MLlib fits the first tree to the target at full weight; `learning_rate` applies from the second.
    `column_fraction` is the fraction of features sampled at each node.
    """

    rounds: int = 100
    learning_rate: float = 0.1
    max_depth: int = 6
    min_leaf_rows: int = 20
    row_fraction: float = 1.0
    column_fraction: float = 1.0
    max_bins: int = 32
    min_gain: float = 0.0
    patience: int | None = None
    seed: int = SEED

    @property
    def block_rounds(self) -> int:
        """The number of rounds trained per block, which bounds the extra rounds trained past an early stop."""
        return (
            max(2 * self.patience, MIN_BLOCK_ROUNDS) if self.patience else self.rounds
        )

    @property
    def first_block(self) -> TreeSettings:
        return replace(self, rounds=min(self.block_rounds, self.rounds))

    def estimator(self) -> GBTRegressor:
        return GBTRegressor(
            maxIter=self.rounds,
            # MLlib's trees learn the gradient of the squared error, which is twice the residual.
            stepSize=self.learning_rate / 2,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            subsamplingRate=self.row_fraction,
            featureSubsetStrategy=(
                str(self.column_fraction) if self.column_fraction < 1 else "all"
            ),
            maxBins=self.max_bins,
            minInfoGain=self.min_gain,
            seed=self.seed,
        )


@dataclass(eq=False)
class Forecaster(FittedStep):
    """A regressor with the imputation and encoding steps it was trained with. `transform` adds `prediction`."""

    encoder: Encoder
    regressor: Model

    @property
    def rounds(self) -> int:
        return self.regressor.getNumTrees

    def for_rows(self, df: DataFrame) -> Forecaster:
        return replace(self, encoder=self.encoder.for_rows(df))

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Like `transform`, but write the prediction to `output_col`."""
        return (
            self.regressor.transform(self.encoder.transform(df))
            .drop("features")
            .withColumnRenamed("prediction", output_col)
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.predict(df, "prediction")


@dataclass(frozen=True)
class TrainingSet:
    """Encoded, materialised training data that can be reused across model fits.

    `matrix` has `row_id`, `label`, `features` and `held_out`. Held-out (validation) rows are not used to fit the
    encoder or the trees. If `is_large`, training uses binned blocks. If `labels` is set, it provides the matrix's
    labels without the lookup joins, and the matrix is not materialised: each fit recomputes the features.
    """

    encoder: Encoder
    matrix: DataFrame
    has_held_out: bool
    is_large: bool = False
    labels: DataFrame | None = None

    @classmethod
    def prepare(
        cls,
        df: DataFrame,
        inputs: Inputs,
        extra_cols: Sequence[str] = (),
        stored: bool = False,
        once: bool = False,
    ) -> TrainingSet:
        """Fit the encoder and encode `df`, which may have a boolean `held_out` column.

        A large dataset is read in place if it is already `stored` in columnar format and needs no lookups. If it has
        no validation rows and will be fitted only `once`, it is binned directly without being materialised.
        """
        df = df if "held_out" in df.columns else df.withColumn("held_out", lit(False))
        is_train = ~col("held_out")
        encoder, (total_count, train_count) = run_in_parallel(
            df.sparkSession,
            [
                lambda: inputs.fit(df.filter(is_train)),
                df.agg(count("*"), count_if(is_train)).first,
            ],
        )
        if not train_count:
            raise DataCheckError("no rows are left to fit a model on")
        folds_df = with_encoding_folds(df).withColumn(
            ENCODING_FOLD, when(is_train, col(ENCODING_FOLD))
        )
        is_large = should_use_binned_training(df.sparkSession, total_count)
        bin_directly = is_large and once and train_count == total_count
        if is_large:
            feature_cols = (*inputs.encoded_columns, *inputs.number_columns)
            in_place = stored and not inputs.encoded_columns
            encoded_df = encoder.with_lookups(folds_df).select(
                "row_id", label_column(inputs), "held_out", *extra_cols, *feature_cols
            )
            matrix = encoder.assemble(
                encoded_df
                if in_place or bin_directly
                else materialise_columns(encoded_df)
            )
        else:
            matrix = encoder.transform(folds_df).select(
                "row_id", label_column(inputs), "features", "held_out", *extra_cols
            )
            matrix = store_for_training(matrix, total_count, len(encoder.names))
        return cls(
            encoder,
            matrix,
            train_count < total_count,
            is_large,
            df.select(label_column(inputs)) if bin_directly else None,
        )

    @property
    def fitted_rows(self) -> DataFrame:
        return self.matrix.filter("NOT held_out")

    @property
    def held_out_rows(self) -> DataFrame:
        return self.matrix.filter("held_out")

    def fit(
        self,
        learner: TreeSettings | Estimator,
        initial_model: GBTRegressionModel | None = None,
    ) -> Forecaster:
        """Fit boosted trees, or any other MLlib regressor. Early stopping keeps the best round.

        If there are validation rows, `initial_model` can supply the trees already fitted for `learner.first_block`.
        """
        if isinstance(learner, Estimator):
            return Forecaster(self.encoder, learner.copy().fit(self.fitted_rows))
        if learner.patience is None or not self.has_held_out:
            return Forecaster(
                self.encoder, initial_model or self._grow(learner, self.fitted_rows)
            )
        model, valid_errors = self._grow_until_stale(learner, initial_model)
        return Forecaster(self.encoder, truncate_model(model, best_round(valid_errors)))

    def fit_with_curve(self, settings: TreeSettings) -> tuple[Forecaster, DataFrame]:
        """Return the model at its best round, and the training and validation RMSE per round until training stops."""
        if not self.has_held_out:
            raise DataCheckError("a learning curve needs held-out rows")
        model, valid_errors = self._grow_until_stale(settings)
        best = best_round(valid_errors)
        train_errors = _rmse_by_round(model, self.fitted_rows)
        curve_df = small_table(
            self.matrix.sparkSession,
            [
                (i + 1, train_errors[i], error, i + 1 == best, settings.rounds)
                for i, error in enumerate(valid_errors)
            ],
            "round_no int, train_rmse double, valid_rmse double, is_best boolean, max_rounds int",
        )
        return Forecaster(self.encoder, truncate_model(model, best)), curve_df

    def _grow(self, settings: TreeSettings, df: DataFrame) -> GBTRegressionModel:
        estimator = settings.estimator()
        views = [TrainingView(self.encoder.slots)]
        return (
            fit_binned(estimator, df, views, self.labels)[0]
            if self.is_large
            else estimator.fit(df)
        )

    def _residuals(
        self, blocks: Sequence[GBTRegressionModel], previous_df: DataFrame
    ) -> DataFrame:
        """Replace labels with residuals. Large sets are read only a few times per block, so are not rematerialised."""
        model, df = (
            (_concat_models(blocks), self.matrix)
            if self.is_large
            else (blocks[-1], previous_df)
        )
        residuals_df = (
            model.transform(df)
            .withColumn("label", expr("label - prediction"))
            .drop("prediction")
        )
        return (
            residuals_df
            if self.is_large
            else materialise(residuals_df.select("label", "features", "held_out"))
        )

    def _grow_until_stale(
        self, settings: TreeSettings, initial_model: GBTRegressionModel | None = None
    ) -> tuple[GBTRegressionModel, list[float]]:
        """Return a model trained up to or just past the early stop, and the validation RMSE per round up to the stop.

        MLlib has no patience parameter and cannot resume training. Each block of rounds is therefore fitted
        separately to the residuals of the previous blocks, so no tree is trained twice.
        """
        patience = settings.patience or settings.rounds
        blocks, errors, df = [], [], self.matrix
        while df is not None:
            rounds = min(settings.block_rounds, settings.rounds - len(errors))
            train_df = df.filter("NOT held_out")
            block_settings = replace(
                settings, rounds=rounds, seed=settings.seed + len(errors)
            )
            block = (
                initial_model
                if initial_model and not blocks
                else self._grow(block_settings, train_df)
            )
            blocks.append(
                _rescale_continuation(block, settings.learning_rate, train_df)
                if blocks
                else block
            )
            errors = truncate_at_early_stop(
                [*errors, *_rmse_by_round(blocks[-1], df.filter("held_out"))], patience
            )
            should_continue = len(errors) < min(
                settings.rounds, best_round(errors) + patience
            )
            previous_df = df
            df = self._residuals(blocks, df) if should_continue else None
            if previous_df is not self.matrix and not self.is_large:
                discard(previous_df)
        return _concat_models(blocks), errors


def label_column(inputs: Inputs) -> Column:
    return col(inputs.target).cast("double").alias("label")


def should_use_binned_training(spark: SparkSession, num_rows: int) -> bool:
    return num_rows >= int(spark.conf.get(BINNED_ROWS_SETTING, str(BINNED_ROWS)))


def store_for_training(
    matrix: DataFrame, num_rows: int, num_features: int
) -> DataFrame:
    """Materialise `matrix`. MLlib samples by position, so partitioning and sorting by ID makes fits reproducible."""
    if should_use_binned_training(matrix.sparkSession, num_rows):
        return materialise_columns(matrix)
    partitioned_df = matrix.repartition(
        _choose_partition_count(matrix.sparkSession, num_rows, num_features), "row_id"
    )
    return materialise(partitioned_df.sortWithinPartitions("row_id"))


def best_round(errors: Sequence[float]) -> int:
    """Return the first round (1-based) with the lowest error."""
    return errors.index(min(errors)) + 1


def truncate_at_early_stop(errors: Sequence[float], patience: int) -> list[float]:
    """Truncate `errors` after the first run of `patience` consecutive rounds without improvement."""
    best_index = 0
    for i, error in enumerate(errors):
        best_index = i if error < errors[best_index] else best_index
        if i - best_index == patience:
            return list(errors[: i + 1])
    return list(errors)


def truncate_model(model: GBTRegressionModel, rounds: int) -> GBTRegressionModel:
    """Return the model truncated to its first `rounds` trees."""
    return _build_weighted_model([model], model.treeWeights[:rounds])


def _rescale_continuation(
    block: GBTRegressionModel, learning_rate: float, train_df: DataFrame
) -> GBTRegressionModel:
    """Reweight a block fitted to a model's residuals so that it can be appended to that model.

    MLlib gives the first tree full weight. This reduces it to the learning rate, leaving the remaining residual to the
    next block. Later trees assumed the full weight, so the block is truncated before any that increases the error.
    """
    rescaled = _build_weighted_model([block], [learning_rate, *block.treeWeights[1:]])
    errors = _rmse_by_round(rescaled, train_df)
    worsening_rounds = (
        i
        for i in range(1, len(errors))
        if errors[i] > errors[i - 1] * (1 + _ROUNDING_TOLERANCE)
    )
    return truncate_model(rescaled, next(worsening_rounds, len(errors)))


def _concat_models(blocks: Sequence[GBTRegressionModel]) -> GBTRegressionModel:
    return _build_weighted_model(
        blocks, [weight for block in blocks for weight in block.treeWeights]
    )


def _build_weighted_model(
    models: Sequence[GBTRegressionModel], weights: Sequence[float]
) -> GBTRegressionModel:
    """Build a model from the first `len(weights)` trees of `models`. Only MLlib's JVM class can be built from trees."""
    first_model = models[0]
    jvm = SparkSession.active()._jvm
    if list(weights) == first_model.treeWeights:
        return first_model
    trees = [tree for model in models for tree in model._java_obj.trees()][
        : len(weights)
    ]
    regression_package = jvm.org.apache.spark.ml.regression
    java_model = regression_package.GBTRegressionModel(
        first_model.uid,
        first_model._new_java_array(
            trees, regression_package.DecisionTreeRegressionModel
        ),
        first_model._new_java_array(list(map(float, weights)), jvm.double),
        first_model.numFeatures,
    )
    return first_model._copyValues(GBTRegressionModel._from_java(java_model))


def _rmse_by_round(model: GBTRegressionModel, df: DataFrame) -> list[float]:
    return [math.sqrt(mse) for mse in model.evaluateEachIteration(df, "squared")]


def _choose_partition_count(
    spark: SparkSession, num_rows: int, num_features: int
) -> int:
    configured = int(
        spark.conf.get(TRAINING_PARTITIONS_SETTING, str(TRAINING_PARTITIONS))
    )
    return max(
        1,
        min(configured, num_rows // MIN_PARTITION_ROWS),
        math.ceil(num_rows * (8 * num_features + 100) / MAX_PARTITION_BYTES),
    )
