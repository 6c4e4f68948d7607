from math import inf, nan

import numpy as np
import pandas as pd
import pytest

from lanetide.operators.quantiles import column_quantiles

PROBABILITIES = (0, 0.1, 0.25, 0.5, 0.9, 1)


def test_quantiles_are_exact_for_pathological_distributions(spark):
    rng, size = np.random.default_rng(0), 60_001
    columns = {
        "normal": rng.normal(size=size),
        "crowded": 1e12 + rng.integers(0, 10**6, size),
        "crowded_with_outlier": np.append(1 + rng.random(size - 1) * 1e-9, 1.004),
        "mostly_zero": np.where(rng.random(size) < 0.7, 0.0, rng.normal(size=size)),
        "every_magnitude": rng.choice([-1, 1], size)
        * 10.0 ** rng.uniform(-30, 30, size),
    }
    actual = column_quantiles(
        spark.createDataFrame(pd.DataFrame(columns)),
        list(columns),
        (*PROBABILITIES, 1 / 7),
    )
    for name, values in columns.items():
        assert actual[name] == pytest.approx(
            np.quantile(values, (*PROBABILITIES, 1 / 7)), rel=1e-15, abs=0
        ), name


def test_quantiles_ignore_null_and_nan(table):
    rows = [
        (1.0, None, 4),
        (2.0, nan, None),
        (3.0, None, None),
        (15.0, None, None),
        (None, None, None),
        (nan, None, None),
    ]
    actual = column_quantiles(
        table(rows, "some double, none double, one int"), ["some", "none", "one"], [0.5]
    )
    assert actual == {"some": [2.5], "none": [None], "one": [4]}


def test_quantiles_include_infinite_values(table):
    df = table([(value,) for value in (-inf, -0.0, 0.0, 2.0, inf)], "x double")
    assert column_quantiles(df, ["x"], (0, 0.5, 0.75, 1)) == {"x": [-inf, 0, 2, inf]}
