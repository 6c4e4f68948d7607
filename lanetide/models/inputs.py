"""Encode DataFrame columns and assemble the feature vector for MLlib's tree models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lanetide.functions.numeric import sql_double
from lanetide.operators.base import FittedStep, Step
from lanetide.operators.cleaning import (
    UNKNOWN,
    Fill,
    MedianImputer,
    Rescale,
    Standardiser,
)
from lanetide.operators.encoding import (
    POOLED,
    Codes,
    PooledLabelEncoder,
    build_encoding_groupings,
)
from lanetide.operators.groupings import get_output_columns
from lanetide.operators.panel import TARGET
from lanetide.operators.reshape import without_whole_stage_codegen
from lanetide.operators.splits import shuffled_fold
from lanetide.operators.statistics import GroupStatistics

# Sentinel for missing numeric values. It is below every real value, so a single split can isolate it.
MISSING_SENTINEL = -1e15
# Fold column for out-of-fold target encoding. Rows with a fold are encoded without that fold's targets.
ENCODING_FOLD = "_encoding_fold"
# In every nominal slot, 0 is reserved for unseen values and 1 for pooled rare values.
_RESERVED_BINS = 2


@dataclass(eq=False)
class Inputs(Step):
    """Specifies a model's input columns and how they are encoded.

    `numbers` are passed through, with null and non-finite values replaced by `missing`. With `standardise`,
    missing values are imputed with the median and all values are converted to z-scores.

    `categories` use smoothed target encoding, which orders them as a regression tree would and works for
    any cardinality. Null is its own category, and unseen categories get the global mean.

    `nominal` columns are label-encoded for categorical splits. A vector slot holds at most `nominal_bins`
    distinct values, so each code is split into digits with one slot per digit. Values with fewer than
    `nominal_min_rows` training rows share one code, and unseen values share another.
    """

    numbers: Sequence[str] = ()
    categories: Sequence[str] = ()
    nominal: Sequence[str] = ()
    missing: float = MISSING_SENTINEL
    standardise: bool = False
    nominal_bins: int = 32
    nominal_min_rows: int = 10
    target: str = TARGET

    @property
    def names(self) -> list[str]:
        return [*self.categories, *self.nominal, *self.numbers]

    @property
    def learns(self) -> bool:
        """Whether encoding depends on the training data, and so must be refitted for each fold."""
        return bool(self.categories or self.nominal or self.standardise)

    @property
    def category_means(self) -> GroupStatistics:
        """The step that target-encodes the working copies of the `categories`."""
        groupings = build_encoding_groupings(
            list(_working_column_names("category", self.categories)), "target_enc"
        )
        return GroupStatistics(groupings, self.target, ENCODING_FOLD)

    @property
    def encoded_columns(self) -> list[str]:
        """The names of the working columns added by lookups."""
        nominal_cols = (
            f"{col}_encoded" for col in _working_column_names("nominal", self.nominal)
        )
        return [*get_output_columns(self.category_means.groupings), *nominal_cols]

    @property
    def number_columns(self) -> list[str]:
        """The names of the working copies of the `numbers`."""
        return list(_working_column_names("number", self.numbers))

    def with_working_copies(self, df: DataFrame) -> DataFrame:
        """Copy the input columns so that imputation and scaling do not overwrite the originals."""
        string_cols = _working_column_names(
            "category", self.categories
        ) | _working_column_names("nominal", self.nominal)
        return df.selectExpr(
            "*",
            *(
                f"coalesce(string(`{name}`), '{UNKNOWN}') AS {alias}"
                for alias, name in string_cols.items()
            ),
            *(
                f"double(`{name}`) AS {alias}"
                for alias, name in _working_column_names("number", self.numbers).items()
            ),
        )

    def _fit(self, train_df: DataFrame) -> Encoder:
        return self.fit_with(train_df, None)

    def fit_with(self, train_df: DataFrame, median_imputer: Fill | None) -> Encoder:
        """Like `fit`, but reuse a fitted `median_imputer` for the `number_columns` if one is given."""
        steps: list[Step] = [
            PooledLabelEncoder(col, self.nominal_min_rows)
            for col in _working_column_names("nominal", self.nominal)
        ]
        if self.categories:
            steps.append(self.category_means)
        if self.standardise:
            steps += [
                median_imputer or MedianImputer(self.number_columns),
                Standardiser(self.number_columns),
            ]
        df = self.with_working_copies(with_encoding_folds(train_df))
        fitted_steps = Pipeline(stages=steps).fit(df).stages
        return Encoder(
            self,
            fitted_steps,
            [self._digits(step) for step in fitted_steps[: len(self.nominal)]],
        )

    def _digits(self, label_encoder: Codes) -> int:
        max_code = (
            label_encoder.vocabulary.table.agg(
                F.max(f"{label_encoder.column}_encoded")
            ).first()[0]
            or 0
        )
        return next(
            digits
            for digits in range(1, 64)
            if max_code < (self.nominal_bins - _RESERVED_BINS) ** digits
        )


def with_encoding_folds(train_df: DataFrame) -> DataFrame:
    """Assign folds to an `Encoder`'s training rows so that no row is encoded with its own target."""
    return train_df.withColumn(ENCODING_FOLD, shuffled_fold(purpose="encoding"))


@dataclass(eq=False)
class Encoder(FittedStep):
    """Adds the vector column `features`, whose values are always finite."""

    inputs: Inputs
    steps: Sequence[FittedStep]
    nominal_digits: Sequence[int]

    @property
    def names(self) -> list[str]:
        """The feature names in vector order. A nominal column's digits after the first get a numeric suffix."""
        digit_counts = zip(self.inputs.nominal, self.nominal_digits, strict=True)
        digit_names = [
            f"{name}_{i}" if i else name
            for name, count in digit_counts
            for i in range(count)
        ]
        return [*self.inputs.categories, *digit_names, *self.inputs.numbers]

    @property
    def codes(self) -> list[Codes]:
        return [step for step in self.steps if isinstance(step, Codes)]

    def for_rows(self, df: DataFrame) -> Encoder:
        return replace(
            self,
            steps=[
                step.for_rows(self.inputs.with_working_copies(df))
                for step in self.steps
            ],
        )

    def with_lookups(self, df: DataFrame) -> DataFrame:
        """Add the inputs' `encoded_columns` and their unimputed `number_columns`."""
        lookup_steps = [
            step for step in self.steps if not isinstance(step, Fill | Rescale)
        ]
        return PipelineModel(lookup_steps).transform(
            self.inputs.with_working_copies(df)
        )

    def assemble(self, df: DataFrame) -> DataFrame:
        """Add `features` to a DataFrame that has the inputs' `encoded_columns` and their unimputed `number_columns`."""
        scaling_steps = [
            step for step in self.steps if isinstance(step, Fill | Rescale)
        ]
        codegen_barrier = {
            name: expr(without_whole_stage_codegen(name))
            for name in self.inputs.number_columns[:1]
            if scaling_steps
        }
        return (
            PipelineModel(scaling_steps)
            .transform(df)
            .withColumns(codegen_barrier)
            .withColumn("features", self._vector())
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.assemble(self.with_lookups(df)).selectExpr(
            *(f"`{name}`" for name in df.columns), "features"
        )

    @property
    def slots(self) -> list[str]:
        """One SQL expression per feature vector slot, to be evaluated on the output of `assemble`."""
        return self.slots_with("")

    def slots_with(self, suffix: str) -> list[str]:
        """Return the `slots` expressions with `suffix` appended to the names of the `encoded_columns`."""
        inputs = self.inputs
        missing = sql_double(self.inputs.missing)
        category_exprs = [
            f"{col}_target_enc{suffix}"
            for col in _working_column_names("category", inputs.categories)
        ]
        digit_counts = zip(
            _working_column_names("nominal", inputs.nominal),
            self.nominal_digits,
            strict=True,
        )
        nominal_exprs = [
            self._digit(f"{col}_encoded{suffix}", i)
            for col, count in digit_counts
            for i in range(count)
        ]
        number_exprs = [
            f"if(abs({col}) < double('inf'), {col}, {missing})"
            for col in _working_column_names("number", inputs.numbers)
        ]
        return category_exprs + nominal_exprs + number_exprs

    def _vector(self) -> Column:
        inputs, (first_expr, *other_exprs) = self.inputs, self.slots
        # MLlib's trees use this metadata to identify unordered categorical features.
        nominal_indices = (
            len(inputs.categories) + i for i in range(sum(self.nominal_digits))
        )
        nominal_attrs = [
            {"idx": index, "num_vals": inputs.nominal_bins} for index in nominal_indices
        ]
        ml_attr = {"num_attrs": len(self.names)} | (
            {"attrs": {"nominal": nominal_attrs}} if nominal_attrs else {}
        )
        feature_array = expr(
            f"array({', '.join([without_whole_stage_codegen(first_expr), *other_exprs])})"
        )
        return array_to_vector(feature_array).alias(
            "features", metadata={"ml_attr": ml_attr}
        )

    def _digit(self, col: str, position: int) -> str:
        base = self.inputs.nominal_bins - _RESERVED_BINS
        return f"double(coalesce(if({col} = {POOLED}, 1, {_RESERVED_BINS} + {col} DIV {base**position} % {base}), 0))"


def _working_column_names(role: str, columns: Sequence[str]) -> dict[str, str]:
    """Map each working column name to its source column name."""
    return {f"_{role}_{i}": name for i, name in enumerate(columns)}
