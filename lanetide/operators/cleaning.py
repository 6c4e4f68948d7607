"""Data cleaning: missing categories, whitespace trimming, median imputation and standardisation."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType

from lanetide.functions.numeric import EPSILON, nan_to_null, sql_double
from lanetide.functions.text import strip
from lanetide.operators.base import FittedStep, Step
from lanetide.operators.quantiles import column_quantiles, subset_quantiles
from lanetide.operators.reshape import with_sql_columns

UNKNOWN = "Unknown"
CONTEXT_CATEGORIES = ("road_type", "large_vehicles", "landmarks", "weather")
CONTEXT_COLUMNS = (*CONTEXT_CATEGORIES, "lanes", "temperature")


def fill_missing_categories(
    df: DataFrame, columns: Sequence[str] = CONTEXT_CATEGORIES
) -> DataFrame:
    """Fill null categories with `UNKNOWN`, leaving other values unchanged."""
    return df.fillna(UNKNOWN, list(columns))


def clean_categories(
    df: DataFrame, columns: Sequence[str] = CONTEXT_CATEGORIES
) -> DataFrame:
    """Fill null categories and trim whitespace. Case is preserved; whitespace-only strings become empty."""
    return fill_missing_categories(df, columns).withColumns(
        {name: strip(col(name)) for name in columns}
    )


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column, so that aggregates skip it."""
    return df.withColumns(
        {
            name: nan_to_null(col(name))
            for name, dtype in df.dtypes
            if dtype in ("float", "double")
        }
    )


def drop_incomplete_rows(
    df: DataFrame, columns: Sequence[str] = CONTEXT_COLUMNS
) -> DataFrame:
    """Drop rows with a null or NaN in any of the given columns."""
    return df.dropna(subset=list(columns))


def numeric_columns(
    df: DataFrame, exclude: Collection[str] = (), among: Sequence[str] | None = None
) -> list[str]:
    """Return the numeric column names not in `exclude`. If given, `among` restricts and orders the result."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return [
        name
        for name in (numeric_cols if among is None else among)
        if name in numeric_cols and name not in exclude
    ]


@dataclass(eq=False)
class Fill(FittedStep):
    """Replaces null and NaN with a constant per column. A constant of None leaves them as null."""

    values: Mapping[str, float | None]

    def _transform(self, df: DataFrame) -> DataFrame:
        fill_exprs = {
            name: f"coalesce(nanvl(double(`{name}`), NULL), {sql_double(value)})"
            for name, value in self.values.items()
        }
        return with_sql_columns(df, fill_exprs)


@dataclass(eq=False)
class MedianImputer(Step):
    """Computes each column's exact median for imputing missing values."""

    columns: Sequence[str]

    def _fit(self, train: DataFrame) -> Fill:
        return Fill(
            {
                name: median
                for name, (median,) in column_quantiles(
                    train, self.columns, [0.5]
                ).items()
            }
        )

    def fit_subsets(self, df: DataFrame, predicates: Sequence[str]) -> list[Fill]:
        """Fit an imputer on the rows matching each SQL predicate, at little more than the cost of a single fit."""
        subset_medians = subset_quantiles(df, self.columns, [0.5], predicates)
        return [
            Fill({name: median for name, (median,) in medians.items()})
            for medians in subset_medians
        ]


@dataclass(eq=False)
class Rescale(FittedStep):
    """Writes `(value - centre) / scale` of each column to `<column><suffix>`."""

    centres: Mapping[str, float | None]
    scales: Mapping[str, float | None]
    suffix: str

    def _transform(self, df: DataFrame) -> DataFrame:
        scale_exprs = {
            name
            + self.suffix: f"(`{name}` - {sql_double(centre)}) / {sql_double(self.scales[name])}"
            for name, centre in self.centres.items()
        }
        return with_sql_columns(df, scale_exprs)


@dataclass(eq=False)
class Standardiser(Step):
    """Computes each column's mean and standard deviation for z-score scaling.

    By default the scale is the population standard deviation, or 1 for a constant column. With `sample`
    it is the sample standard deviation plus `EPSILON`.
    """

    columns: Sequence[str]
    suffix: str = ""
    sample: bool = False

    def _fit(self, train: DataFrame) -> Rescale:
        value_exprs = [f"nanvl(double(`{name}`), NULL)" for name in self.columns]
        agg_funcs = ("avg", "stddev_samp" if self.sample else "stddev_pop")
        agg_exprs = (
            f"array({', '.join(f'{func}({expr})' for expr in value_exprs)})"
            for func in agg_funcs
        )
        means, stddevs = train.selectExpr(*agg_exprs).first()
        scales = [self._scale(stddev) for stddev in stddevs]
        return Rescale(
            dict(zip(self.columns, means, strict=True)),
            dict(zip(self.columns, scales, strict=True)),
            self.suffix,
        )

    def _scale(self, stddev: float | None) -> float | None:
        if stddev is None:
            return None
        return stddev + EPSILON if self.sample else stddev or 1.0
