"""Check that randomised and sketch-based queries stay within their error bounds."""

import math

import pandas as pd
import pytest

from lanetide.operators import profiling, splits
from lanetide.queries import profiling as profiling_queries, splits as split_queries

ROWS = 20_000


@pytest.fixture(scope="module")
def ids(spark):
    return spark.range(2**40, 2**40 + 5 * ROWS, 5).withColumnRenamed("id", "row_id")


def is_near_one_fifth(count, total):
    return abs(count - total / 5) <= 2 * math.sqrt(total) + 1


def test_folds_are_balanced_and_independent_of_id_order(ids):
    folds = splits.with_shuffled_folds(ids).toPandas().sort_values("row_id").fold
    assert sorted(folds.unique()) == [0, 1, 2, 3, 4]
    assert all(is_near_one_fifth(count, ROWS) for count in folds.value_counts())
    assert is_near_one_fifth((folds.diff() == 0).sum(), ROWS)


@pytest.mark.parametrize(("rows", "folds"), [(1, 1), (3, 1), (7, 3)])
def test_tiny_tables_get_fewer_folds(ids, rows, folds):
    assert {
        row.fold for row in splits.with_shuffled_folds(ids.limit(rows)).collect()
    } <= set(range(folds))


def test_sample_has_exact_size_and_is_unbiased(ids):
    sample = splits.sample_rows(ids).toPandas().row_id
    assert sample.nunique() == len(sample) == 3000
    assert (sample < 2**40 + 5 * ROWS / 2).mean() == pytest.approx(0.5, abs=0.05)


@pytest.mark.parametrize(
    "draw", [splits.sample_rows, splits.with_holdout, splits.with_shuffled_folds]
)
def test_sampling_depends_on_seed_not_partitioning(ids, draw):
    baseline = set(draw(ids).collect())
    assert set(draw(ids.repartition(7)).collect()) == baseline
    assert set(draw(ids, seed=1).collect()) != baseline


def test_split_queries_return_expected_row_counts(spark, data_dir):
    num_rows = len(pd.read_parquet(f"{data_dir}/road_obs.parquet"))
    held_out = split_queries.holdout_split(spark, data_dir).toPandas().held_out
    assert (
        len(held_out)
        == split_queries.kfold_assign(spark, data_dir).dropna().count()
        == num_rows
    )
    assert is_near_one_fifth(held_out.sum(), num_rows)
    assert split_queries.sample_rows(spark, data_dir).count() == min(num_rows, 3000)


def test_approximate_percentiles_are_within_rank_error_bound(spark, data_dir):
    observations = pd.read_parquet(f"{data_dir}/road_obs.parquet")
    estimates = profiling_queries.approx_percentiles(spark, data_dir).collect()
    assert len(estimates) == 15
    for name, pct, count, estimate in estimates:
        values = observations[name].dropna()
        assert count == len(values)
        assert (values < estimate).sum() <= (pct / 100 + 0.001) * count + 1
        assert (values <= estimate).sum() >= (pct / 100 - 0.001) * count - 1


def test_approximate_cell_coverage_matches_exact_counts(spark, data_dir):
    observations = pd.read_parquet(f"{data_dir}/road_obs.parquet")
    periods = {
        "all": observations,
        **{str(day): rows for day, rows in observations.groupby("day")},
    }
    expected = {
        (
            period,
            len(rows),
            rows.geohash.nunique(),
            len(rows.drop_duplicates(["geohash", "day", "clock"])),
        )
        for period, rows in periods.items()
    }
    assert (
        set(
            map(
                tuple, profiling_queries.approx_cell_coverage(spark, data_dir).collect()
            )
        )
        == expected
    )


def test_high_cardinality_coverage_is_within_tolerance_and_ignores_duplicates(spark):
    cells_df = spark.range(300_000).selectExpr("id % 2 AS day", "string(id) AS cell")
    baseline, with_duplicates = (
        dict(
            profiling.approximate_coverage(df, "day", {"cells": ["cell"]})
            .select("period", "cells")
            .collect()
        )
        for df in (cells_df, cells_df.union(cells_df).repartition(3))
    )
    assert (
        baseline
        == with_duplicates
        == pytest.approx({"0": 150_000, "1": 150_000, "all": 300_000}, rel=0.05)
    )
