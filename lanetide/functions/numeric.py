"""Numeric expressions with explicit handling of null, NaN and infinity.

Spark orders NaN above every number, so a plain `value > 35` or `least(value, 1)` would treat a
failed reading as a large value.
"""

from __future__ import annotations

import json
import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    exp,
    floor,
    from_json,
    greatest,
    isnan,
    least,
    lit,
    sin,
    try_divide,
    when,
)

# Added to denominators to avoid division by zero.
EPSILON = 1e-6
# At or below this variance, the target is treated as constant and R-squared is undefined.
MIN_VARIANCE = 1e-8


def sql_double(value: float | None) -> str:
    """Format a value as a SQL double without losing precision. `None` becomes a typed null."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def constant_array(values: Iterable, element_type: str = "double") -> Column:
    """Build an array literal in one JVM call; `lit` needs several calls per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def nan_to_null(value: Column) -> Column:
    return when(~isnan(value), value)


def is_missing(value: Column) -> Column:
    return value.isNull() | isnan(value)


def is_infinite(value: Column) -> Column:
    return F.abs(value).eqNullSafe(math.inf)


def is_finite(value: Column) -> Column:
    return value.isNotNull() & (F.abs(value) < math.inf)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def all_finite(columns: Iterable[str]) -> Column:
    return all_of(is_finite(col(name)) for name in columns)


def weighted_sum(values: Iterable[Column], weights: Iterable[Column | float]) -> Column:
    return reduce(
        operator.add,
        (value * weight for value, weight in zip(values, weights, strict=True)),
    )


def to_indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def clip(value: Column, low: float = 0.0, high: float = math.inf) -> Column:
    """Clip a value to [low, high]. Null and NaN are preserved so audits can still detect them."""
    return when(is_missing(value), value).otherwise(
        least(greatest(value, lit(low)), lit(high))
    )


def band(
    value: Column, upper_edges: Sequence[float], labels: Sequence | None = None
) -> Column:
    """Return the label of the first bin whose upper edge is at least `value`, or null if there is none.

    Labels default to zero-based bin indices.
    """
    bins = zip(upper_edges, labels or range(len(upper_edges)), strict=True)
    return coalesce(*(when(value <= edge, label) for edge, label in bins))


def equal_width_bin(value: Column, low: float, high: float, num_bins: int) -> Column:
    """Return the zero-based index of the value's bin in [low, high]. The last bin includes `high`."""
    if high == low:
        return lit(0)
    return least(
        floor((value - low) * num_bins / (high - low)), lit(num_bins - 1)
    ).cast("int")


def cyclical_encoding(name: str, value: Column, period: float) -> dict[str, Column]:
    """Encode a periodic value as `<name>_sin` and `<name>_cos`, which are continuous across period boundaries."""
    angle = value * (2 * math.pi) / period
    return {f"{name}_sin": sin(angle), f"{name}_cos": cos(angle)}


def r_squared(mean_squared_error: Column, variance: Column) -> Column:
    return when(variance > MIN_VARIANCE, 1 - try_divide(mean_squared_error, variance))


def kolmogorov_tail(z: Column, terms: int = 6) -> Column:
    """Evaluate the survival function of the Kolmogorov distribution, P(K > z).

    The alternating series converges slowly for `z < 1`, so the equivalent theta-function series is used there.
    Six terms of either series are enough for double precision.
    """
    ks = range(1, terms + 1)
    alternating_sum = weighted_sum(
        (exp(z * z * (-2 * k * k)) for k in ks), (2 * (-1) ** (k - 1) for k in ks)
    )
    theta_sum = sum(
        exp(F.pow(z, -2) * (-(((2 * k - 1) * math.pi) ** 2) / 8)) for k in ks
    )
    return (
        when(z == 0, 1.0)
        .when(z < 1, 1 - try_divide(theta_sum * math.sqrt(2 * math.pi), z))
        .otherwise(alternating_sum)
    )
