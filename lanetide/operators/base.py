"""Base classes for using dataclasses as `pyspark.ml.Pipeline` stages."""

from typing import Self

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame


class Step(Estimator):
    """An estimator fitted on training data: `fit(train)` returns a `FittedStep`."""

    def __post_init__(self) -> None:
        super().__init__()


class FittedStep(Model):
    """The model produced by fitting a `Step`. `transform` accepts both batch and streaming DataFrames."""

    def __post_init__(self) -> None:
        super().__init__()

    def for_rows(self, batch_df: DataFrame) -> Self:
        """Return this step with any large lookups pruned to what the given materialised batch needs."""
        return self
