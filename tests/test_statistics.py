import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.sql.functions import col, count, count_if, expr, spark_partition_id

from lanetide.errors import DataCheckError
from lanetide.models.persistence import load_step, save_step
from lanetide.operators.cell_statistics import (
    split_groupings_by_lookup_size,
    with_group_statistics,
)
from lanetide.operators.cleaning import MedianImputer, Standardiser, numeric_columns
from lanetide.operators.encoding import (
    LabelEncoder,
    PooledLabelEncoder,
    build_encoding_groupings,
)
from lanetide.operators.groupings import CELL_HOUR, Grouping
from lanetide.operators.lookup import Lookup, join_lookups
from lanetide.operators.panel import count_by_keys, get_train_rows, split_panel
from lanetide.operators.statistics import GroupStatistics
from tests.comparing import assert_same_rows

PANEL_SCHEMA = (
    "side string, row_id bigint, geohash string, hour int, fold int, demand double"
)


def test_group_statistics_with_fallbacks_for_unseen_and_null_keys(table):
    train = table(
        [
            (0, "a", 10.0),
            (1, "a", 12.0),
            (2, "a", 14.0),
            (3, "b", 4.0),
            (4, None, 20.0),
        ],
        "row_id bigint, key string, demand double",
    )
    model = GroupStatistics([Grouping("by", ("key",), CELL_HOUR.measures)]).fit(train)
    assert_same_rows(
        model.transform(
            table([("a",), ("b",), ("new",), (None,)], "key string")
        ).collect(),
        [
            ("a", 12.0, 2.0, 3, 11.0, 13.0),
            ("b", 4.0, 0.0, 1, 4.0, 4.0),
            ("new", 12.0, 0.0, 0, 12.0, 12.0),
            (None, 12.0, 0.0, 0, 12.0, 12.0),
        ],
    )


def test_frequency_and_target_encodings(table):
    schema = "key string, fold int, demand double"
    train = table([("a", 0, 1.0), ("a", 1, 3.0), ("b", 2, 8.0)], schema)
    model = GroupStatistics(
        build_encoding_groupings(["key"], "freq", "peak_freq", "target_enc")
    ).fit(train)
    encoded = model.transform(
        train.union(table([(key, None, None) for key in "abc"], schema))
    ).drop("demand")
    assert_same_rows(
        encoded.collect(),
        [
            *(
                ("a", 0, 2 / 3, 1.0, 43 / 11),
                ("a", 1, 2 / 3, 1.0, 41 / 11),
                ("b", 2, 1 / 3, 0.5, 4.0),
            ),
            *(
                ("a", None, 2 / 3, 1.0, 44 / 12),
                ("b", None, 1 / 3, 0.5, 48 / 11),
                ("c", None, 0.0, 0.0, 4.0),
            ),
        ],
    )


def test_rejects_unknown_measures():
    with pytest.raises(ValueError, match="mode"):
        Grouping("by", ("key",), ("mode",))


@pytest.fixture(scope="module")
def panel_rows():
    rng = random.Random(5)
    cells = ["hot"] * 12 + [f"cell{n}" for n in range(24)]
    train = [
        (
            "train",
            n,
            rng.choice(cells),
            rng.choice([7, 7, 8, None]),
            n % 5,
            round(rng.random(), 1),
        )
        for n in range(500)
    ]
    return train + [
        ("score", n, rng.choice([*cells, "new"]), rng.choice([7, 9]), None, None)
        for n in range(60)
    ]


def brute_force_statistics(rows):
    for side, row_id, cell, hour, fold, _ in rows:
        out_of_fold_rows = [row for row in rows if row[0] == "train" and row[4] != fold]
        group = [
            row[5]
            for row in out_of_fold_rows
            if hour is not None and row[2:4] == (cell, hour)
        ]
        values = group or [np.mean([row[5] for row in out_of_fold_rows])]
        stddev = np.std(group, ddof=1) if len(group) > 1 else 0.0
        yield side, row_id, float(np.mean(values)), float(stddev), len(
            group
        ), *np.quantile(values, (0.25, 0.75)).tolist()


@pytest.mark.parametrize("route", ["salted lookup", "in place"])
def test_out_of_fold_statistics_match_brute_force(large_table, panel_rows, route):
    panel = large_table(panel_rows, PANEL_SCHEMA)
    groupings = [replace(CELL_HOUR, out_of_fold=True)]
    if route == "in place":
        result = with_group_statistics(panel, groupings)
    else:
        result = GroupStatistics(groupings).fit(get_train_rows(panel)).transform(panel)
    assert_same_rows(
        result.select("side", "row_id", *CELL_HOUR.columns).collect(),
        brute_force_statistics(panel_rows),
    )


def test_only_large_panels_compute_in_place(table, large_table, panel_rows):
    by_hour = Grouping("hourly", ("hour",))
    assert split_groupings_by_lookup_size(
        table(panel_rows, PANEL_SCHEMA), [by_hour, CELL_HOUR]
    ) == ([], [by_hour, CELL_HOUR])
    assert split_groupings_by_lookup_size(
        large_table(panel_rows, PANEL_SCHEMA), [by_hour, CELL_HOUR]
    ) == ([CELL_HOUR], [by_hour])


def test_salted_join_spreads_skewed_key_across_partitions(large_spark):
    session = large_spark.newSession()
    session.conf.set("spark.lanetide.broadcastBytes", "0")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(6000).selectExpr(
        "id AS row_id", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    joined = Lookup.build(
        count_by_keys(df, ["key"]).withColumn("twice", col("key") * 2), ["key"]
    ).attach(df)
    tasks = (
        joined.groupBy(spark_partition_id())
        .agg(count("*"), count_if(expr("twice <=> key * 2")))
        .collect()
    )
    assert (
        sum(num_correct for _, _, num_correct in tasks)
        == sum(size for _, size, _ in tasks)
        == 6000
    )
    assert max(size for _, size, _ in tasks) < 1500


def test_only_rows_with_rare_keys_are_shuffled(spark):
    session = spark.newSession()
    session.conf.set("spark.lanetide.broadcastBytes", "5000")
    df = session.range(60_000).selectExpr(
        "id AS row_id",
        "if(id % 50 = 0, id, -(id % 3)) AS a",
        "CASE id % 70 WHEN 0 THEN id WHEN 1 THEN NULL ELSE -1 END AS b",
    )
    lookups = [
        Lookup.build(
            count_by_keys(df, [key]).withColumn(f"twice_{key}", col(key) * 2), [key]
        )
        for key in "ab"
    ]
    assert [lookup.head.table.count() for lookup in lookups] == [3, 2]
    joined = join_lookups(df, lookups)
    assert tuple(
        joined.selectExpr(
            "count(*)", "count_if(twice_a <=> a * 2 AND twice_b <=> b * 2)"
        ).first()
    ) == (60_000, 60_000)


def test_rejects_out_of_range_folds(table):
    with pytest.raises(DataCheckError, match="outside 0 to 4"):
        GroupStatistics(build_encoding_groupings(["key"], "target_enc")).fit(
            table([("a", 5, 1.0)], "key string, fold int, demand double")
        )


def test_lookup_size_includes_key_length(table):
    assert (
        Lookup.build(
            count_by_keys(table([("x" * 100_000,)], "key string"), ["key"]), ["key"]
        ).size_bytes
        > 100_000
    )


def test_label_encoders(table):
    train = table(
        [(key,) for key in ("b", "b", "b", "a", "C", "C", None)], "key string"
    )
    score_df = table([(key,) for key in ("C", "a", "b", "new", None)], "key string")
    assert_same_rows(
        LabelEncoder("key").fit(train).restrict(score_df).collect(),
        [("C", 0), ("a", 1), ("b", 2), (None, None), (None, None)],
    )
    assert_same_rows(
        PooledLabelEncoder("key", 2).fit(train).transform(score_df).dropna().collect(),
        [("C", 0), ("b", 1), ("a", -1)],
    )


def test_imputer_and_scaler_pipeline_save_load_round_trip(spark, table, tmp_path):
    schema = "varied double, constant int, empty double"
    train = table([(1.0, 3, None), (None, 3, None), (5.0, None, float("nan"))], schema)
    fitted_model = Pipeline(
        stages=[MedianImputer(train.columns), Standardiser(train.columns)]
    ).fit(train)
    save_step(spark, fitted_model, str(tmp_path))
    for model in (fitted_model, load_step(spark, str(tmp_path))):
        scaled = model.transform(table([(7.0, 5, 1.0), (None, None, None)], schema))
        assert_same_rows(scaled.collect(), [(6**0.5, 2.0, None), (0.0, 0.0, None)])


def test_selects_numeric_columns(table):
    df = table([], PANEL_SCHEMA)
    assert numeric_columns(df, exclude=["row_id"]) == ["hour", "fold", "demand"]
    assert numeric_columns(df, among=["demand", "geohash", "absent", "hour"]) == [
        "demand",
        "hour",
    ]


def test_split_panel_uses_side_column_or_falls_back_to_target(table):
    panel = table(
        [("train", 1, 0.5), ("train", 2, None), ("score", 1, None)],
        "side string, row_id int, demand double",
    )
    assert [df.count() for df in split_panel(panel)] == [2, 1]
    labelled, unlabelled = split_panel(panel.drop("side"))
    assert (labelled.count(), unlabelled.count(), unlabelled.columns) == (
        1,
        2,
        ["row_id"],
    )
