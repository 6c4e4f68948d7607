import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, desc, explode, length, lit, spark_partition_id

from lanetide.operators.lookup import Lookup
from lanetide.operators.ordering import (
    top_n_per_group,
    ordered_groups,
    running_count,
    running_max,
    running_sum,
)
from lanetide.operators.panel import count_by_keys
from lanetide.operators.ranking import sort_and_number, top_rows, with_group_row_number
from tests.comparing import assert_same_rows

SCHEMA = "key string, step int, value int"


@pytest.fixture(scope="module")
def series():
    """Return skewed values by key: two hot keys, one of them null, and many small groups."""
    rng = random.Random(3)
    group_sizes = {"heavy": 700, None: 200, **{f"light{n}": n for n in range(1, 12)}}
    return {
        key: [rng.choice([None, *range(-50, 50)]) for _ in range(size)]
        for key, size in group_sizes.items()
    }


@pytest.fixture(scope="module")
def frame(large_table, series):
    rows = [
        (key, step, value)
        for key, values in series.items()
        for step, value in enumerate(values)
    ]
    return large_table(random.Random(4).sample(rows, len(rows)), SCHEMA)


@pytest.fixture(scope="module", params=[0, 2000], ids=["large sample", "small sample"])
def groups(request, frame):
    conf = frame.sparkSession.conf
    conf_key = "spark.lanetide.smallSampleRows"
    original_value = conf.get(conf_key)
    conf.set(conf_key, str(request.param))
    try:
        return ordered_groups(frame, ["key"], ["step"])
    finally:
        conf.set(conf_key, original_value)


def drop_nulls(values):
    return [value for value in values if value is not None]


def test_only_skewed_groups_are_split(groups):
    slice_counts = groups.sliced.groupBy("key", "_slice").count().collect()
    assert max(row["count"] for row in slice_counts) < 150
    assert (
        len([row for row in slice_counts if (row.key or "").startswith("light")]) == 11
    )


@pytest.fixture
def sampling_plans(spark, plan_of, monkeypatch):
    """Provide a function that slices 30,000 rows, a third of them under one hot key.

    The function checks the slice sizes and returns the query plans used to choose the slice boundaries.
    """

    def slice_and_capture_plans(small_sample_rows, estimated_rows=None):
        session = spark.newSession()
        session.conf.set("spark.sql.adaptive.enabled", "false")
        session.conf.set("spark.sql.shuffle.partitions", "50")
        session.conf.set("spark.lanetide.smallSampleRows", str(small_sample_rows))
        skewed_df = session.range(30_000).selectExpr(
            "if(id % 3 = 0, -1, id % 500) AS key", "id AS step"
        )
        collected_dfs = []
        original_collect = type(skewed_df).collect
        monkeypatch.setattr(
            type(skewed_df),
            "collect",
            lambda frame: collected_dfs.append(frame) or original_collect(frame),
        )
        sliced_groups = ordered_groups(skewed_df, ["key"], ["step"], estimated_rows)
        plans = list(map(plan_of, collected_dfs))
        slice_counts = sliced_groups.sliced.groupBy("key", "_slice").count().collect()
        assert max(row["count"] for row in slice_counts) < 2500
        assert len([row for row in slice_counts if row.key >= 0]) == 500
        return plans

    return slice_and_capture_plans


def test_skewed_group_is_split_evenly_using_distributed_sample(sampling_plans):
    (plan,) = sampling_plans(small_sample_rows=100)
    assert "rangepartitioning(_group" in plan and "Window" not in plan


def test_small_sample_avoids_shuffle(sampling_plans):
    (plan,) = sampling_plans(small_sample_rows=2000)
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_sample_larger_than_estimated_is_not_truncated(sampling_plans):
    limit_plan, distributed_plan = sampling_plans(
        small_sample_rows=100, estimated_rows=2000
    )
    assert (
        "TakeOrderedAndProject" in limit_plan
        and "rangepartitioning(_group" in distributed_plan
    )


def test_long_keys_are_excluded_from_slice_boundaries_and_broadcast(large_table):
    group_sizes = {"hot" * 1000: 400, **{f"{n:03d}" * 1000: 50 for n in range(8)}}
    rows = [(key, step, 1) for key, size in group_sizes.items() for step in range(size)]
    sliced_groups = ordered_groups(large_table(rows, SCHEMA), ["key"], ["step"])
    assert len(sliced_groups.cuts.points) > len(group_sizes)
    assert max(map(len, sliced_groups.cuts.points)) < 60
    counts_df = sliced_groups.accumulate({"rows": running_sum(col("value"))}).rows
    assert_same_rows(
        counts_df.collect(), [(*row, row[1], group_sizes[row[0]]) for row in rows]
    )


def test_running_aggregates_carry_across_slices(groups, series):
    value_col = col("value")
    result = groups.accumulate(
        {
            "sum": running_sum(value_col),
            "count": running_count(value_col),
            "max": running_max(value_col),
        }
    )
    expected = [
        (
            key,
            step,
            values[step],
            *(
                agg_fn(drop_nulls(window_values))
                for agg_fn in (sum, len, lambda items: max(items, default=None))
                for window_values in (values[:step], values)
            ),
        )
        for key, values in series.items()
        for step in range(len(values))
    ]
    assert_same_rows(result.rows.collect(), expected)


def test_lags_span_multiple_slices(groups, series):
    offsets = (1, 31, 32, 33, 168, 400)
    value_col = col("value")
    result = groups.lag(
        value_col,
        {offset: f"back{offset}" for offset in offsets},
        {"sum": running_sum(value_col)},
    )
    expected = [
        (
            key,
            step,
            values[step],
            *(values[step - offset] if offset <= step else None for offset in offsets),
            sum(drop_nulls(values[:step])),
        )
        for key, values in series.items()
        for step in range(len(values))
    ]
    assert_same_rows(result.rows.collect(), expected)


def test_lags_and_running_totals_are_planned_without_materialization(
    groups, stored_plans
):
    groups.lag(col("value"), {40: "earlier"}, {"sum": running_sum(col("value"))})
    assert stored_plans() == ""


def test_non_broadcast_lookup_joins_to_every_slice(frame, groups, series):
    lookup = Lookup.build(
        count_by_keys(frame, ["key"]).withColumn("length", length("key")), ["key"]
    )
    assert not lookup.fits_broadcast
    counts_df = groups.attach(lookup).rows.groupBy("key", "length").count()
    assert_same_rows(
        counts_df.collect(),
        [(key, key and len(key), len(values)) for key, values in series.items()],
    )


def test_ordering_preserves_microsecond_precision(large_table):
    rows = [
        ("cell", datetime(2025, 3, 9, 2, 30) + timedelta(microseconds=n), n)
        for n in range(400)
    ]
    lagged = ordered_groups(
        large_table(rows, "key string, ts timestamp_ntz, n int"), ["key"], ["ts"]
    ).lag(col("n"), {70: "earlier"})
    assert_same_rows(
        lagged.rows.select("n", "earlier").collect(),
        [(n, n - 70 if n >= 70 else None) for n in range(400)],
    )


def test_group_row_numbers_are_consecutive(frame):
    assert (
        with_group_row_number(
            frame.withColumn("sparse", col("step") * 7), ["key"], ["sparse"]
        )
        .filter("place != step")
        .isEmpty()
    )


def test_row_numbers_follow_code_point_order_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    words = sorted(
        f"{prefix}{n}" for prefix in ("a", "B", " ", "ｗ", "😀") for n in range(40)
    )
    numbered_df = sort_and_number(
        session.range(1).select(explode(lit(words[::-1])).alias("word")), ["word"]
    )
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1
    assert [tuple(row) for row in numbered_df.collect()] == [
        (word, index) for index, word in enumerate(words)
    ]


def test_empty_input_returns_empty_output(table):
    empty_df = table([], SCHEMA)
    assert with_group_row_number(empty_df, ["key"], ["step"]).isEmpty()
    assert sort_and_number(empty_df, ["step"]).isEmpty()
    assert top_rows(empty_df, [col("step")], 3).isEmpty()


def test_top_n_per_group_and_overall(table):
    df = table([("a", 1, 5), ("a", 2, 9), ("a", 3, 9), ("b", 4, 1)], SCHEMA)
    assert_same_rows(
        top_n_per_group(df, ["key"], [desc("step")], 2).select("step").collect(),
        [(2,), (3,), (4,)],
    )
    assert [
        (row.place, row.step)
        for row in top_rows(df, [-col("value"), col("step")], 3).collect()
    ] == [(1, 2), (2, 3), (3, 1)]
