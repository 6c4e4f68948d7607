"""Tests for the physical plan properties that determine whether a query scales on a large cluster."""

import math
import re

import pytest
from pyspark.sql.functions import col, count, count_if, expr, spark_partition_id

from lanetide.models.persistence import load_step, save_step
from lanetide.operators import lookup
from lanetide.operators.history import HOURLY_HISTORY, build_hourly_series, with_history
from lanetide.operators.lookup import SUPPORT, Lookup
from lanetide.operators.panel import count_by_keys
from lanetide.operators.spatial import build_cell_lookup
from lanetide.plans.features import REDUCED, road_features
from lanetide.queries import (
    encoding,
    ensembling,
    features,
    history,
    spatial,
    statistics,
    submissions,
)
from lanetide.sources.tables import read_hourly_panel, read_table, road_panel
from tests.comparing import assert_same_rows
from tests.plans import count_partitions_read, count_shuffled_rows


def count_main_path_shuffles(plan: str) -> int:
    """Count the exchanges between the plan root and its first scan. Lookups and other side inputs appear later."""
    return len(re.findall(r"- Exchange ", plan[: plan.index("Scan ")]))


@pytest.mark.parametrize(
    "query",
    [
        spatial.nearest_landmark,
        encoding.label_encode,
        ensembling.blend_search_simplex,
        submissions.ks_drift,
        features.weather_features,
        features.full_features,
        history.history_features,
        encoding.ordered_target_encode,
    ],
)
def test_no_cross_join_python_udf_or_unpartitioned_window(
    plan_of, stored_plans, large_spark, data_dir, query
):
    plan = plan_of(query(large_spark, data_dir)) + stored_plans()
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan)
    assert not re.search(r"windowspecdefinition\((\S+ (ASC|DESC)|specified)", plan)


@pytest.mark.parametrize(
    "query",
    [
        history.rolling_stats,
        history.hourly_history_features,
        statistics.fold_safe_cell_stats,
    ],
)
@pytest.mark.parametrize("slice_rows", [1, 10**6], ids=["with heavy cells", "without"])
def test_per_cell_operations_share_one_shuffle(
    plan_of, spark, data_dir, query, slice_rows
):
    session = spark.newSession()
    session.conf.set("spark.lanetide.minSliceRows", str(slice_rows))
    session.conf.set("spark.lanetide.broadcastBytes", "100000")
    assert count_main_path_shuffles(plan_of(query(session, data_dir))) == 1


@pytest.mark.parametrize(
    "cell", ["geohash", "string(row_id)"], ids=["with heavy cells", "without"]
)
def test_large_cell_lookup_join_reuses_history_shuffle(
    plan_of, large_spark, data_dir, cell
):
    panel = read_hourly_panel(large_spark, data_dir).withColumn("geohash", expr(cell))
    cell_lookup = build_cell_lookup(
        panel, read_table(large_spark, data_dir, "landmark_sites"), ["lat"]
    )
    series = with_history(build_hourly_series(panel), HOURLY_HISTORY)
    plan = plan_of(series.attach(cell_lookup).rows)
    assert "SortMergeJoin" in plan
    assert count_main_path_shuffles(plan) == 1


def test_small_lookups_need_no_shuffle(plan_of, spark, data_dir):
    assert (
        count_main_path_shuffles(plan_of(statistics.prefix_stats(spark, data_dir))) == 0
    )


def test_scans_prune_unused_columns(plan_of, spark, data_dir):
    assert set(
        re.findall(
            r"ReadSchema: (.*)", plan_of(spatial.cell_dimension(spark, data_dir))
        )
    ) == {"struct<geohash:string>"}
    assert "weather" not in plan_of(history.demand_lags(spark, data_dir))


def test_large_lookup_is_filtered_to_batch_keys_before_shuffle(
    large_spark, monkeypatch
):
    lookup_df = large_spark.range(50_000).selectExpr(
        "id AS key", "id * 2 AS twice", f"1L AS {SUPPORT}"
    )
    batch = large_spark.range(3000).selectExpr(
        "id AS row_id", "if(id % 3 = 0, -1, id % 10) AS key"
    )
    full_lookup = Lookup.build(lookup_df, ["key"])
    shuffled_rows = []
    monkeypatch.setattr(
        lookup,
        "materialise",
        lambda df: shuffled_rows.append(count_shuffled_rows(df)) or df,
    )
    filtered_lookup = full_lookup.for_rows(batch)
    assert sum(shuffled_rows) < 500
    joined = filtered_lookup.attach(batch)
    assert joined.where("twice <=> if(key < 0, NULL, key * 2)").count() == 3000
    assert filtered_lookup.table.where("key = -1").first()[SUPPORT] == 1000


@pytest.mark.parametrize(
    "heavy_key", ["-1", "5", "NULL"], ids=["unknown", "known but rare", "null"]
)
def test_key_skewed_only_in_requests_is_split_without_aqe(spark, heavy_key):
    session = spark.newSession()
    session.conf.set("spark.lanetide.broadcastBytes", "0")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    df = session.range(0, 300_000, 1, 8).selectExpr(
        "id AS row_id", f"int(if(id % 3 = 0, {heavy_key}, id)) AS key"
    )
    key_counts = count_by_keys(session.range(300_000).toDF("key"), ["key"])
    joined = Lookup.build(
        key_counts.withColumn("twice", col("key") * 2), ["key"]
    ).attach(df)
    num_correct = count_if(expr("twice <=> if(key < 0, NULL, key * 2)"))
    tasks = (
        joined.groupBy(spark_partition_id())
        .agg(count("*").alias("rows"), num_correct.alias("right"))
        .collect()
    )
    assert (
        sum(task.rows for task in tasks) == sum(task.right for task in tasks) == 300_000
    )
    assert max(task.rows for task in tasks) < 2 * 300_000 / 16


def test_saved_lookup_prunes_partitions_by_batch_keys(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.lanetide.broadcastBytes", "10000")
    session.conf.set("spark.lanetide.bucketBytes", "200000")
    table = session.range(48_000).selectExpr(
        "id DIV 24 AS cell", "id % 24 AS hour", "id AS value", f"1L AS {SUPPORT}"
    )
    save_step(session, Lookup.build(table, ["cell", "hour"]), str(tmp_path / "saved"))
    assert len(list(tmp_path.glob("saved/*/_bucket=*"))) == 16

    batch = session.range(30).selectExpr("id AS row_id", "7 AS cell", "int(id) AS hour")
    partitions_read = []
    monkeypatch.setattr(
        lookup,
        "materialise",
        lambda df: partitions_read.append(count_partitions_read(df)) or df,
    )
    joined = load_step(session, str(tmp_path / "saved")).for_rows(batch).attach(batch)
    assert partitions_read == [1]
    assert joined.columns == ["cell", "hour", "row_id", "value"]
    assert joined.where("value <=> if(hour < 24, 7 * 24 + hour, NULL)").count() == 30


def test_feature_table_scans_input_four_times(spark, data_dir):
    """Expect one scan each for the cells, the series sample, the slice tails of skewed cells, and the output rows."""
    session = spark.newSession()
    rows_scanned = spark.sparkContext.accumulator(0)
    session.conf.set("spark.lanetide.minSliceRows", "1")

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    panel = road_panel(session, data_dir)
    table = road_features(
        panel.mapInArrow(count_rows, panel.schema),
        read_table(session, data_dir, "landmark_sites"),
    )
    table.write.format("noop").mode("append").save()
    assert rows_scanned.value == 4 * panel.count()


def test_large_panel_history_uses_fixed_size_tasks_and_one_shuffle(
    spark, data_dir, stored_plans
):
    session = spark.newSession()
    num_tasks = spark.sparkContext.defaultParallelism + 3
    panel = road_panel(session, data_dir)
    landmarks = read_table(session, data_dir, "landmark_sites")
    session.conf.set(
        "spark.lanetide.historyTaskRows", str(math.ceil(panel.count() / num_tasks))
    )
    session.conf.set("spark.lanetide.minSliceRows", "1")
    session.conf.set("spark.lanetide.broadcastBytes", "100000")
    table = road_features(panel, landmarks, REDUCED).drop("fold")
    (plan,) = (
        plan
        for plan in stored_plans().split("== Physical Plan ==")
        if "demand_lag_1" in plan
    )
    assert re.search(rf"hashpartitioning\(geohash#\d+, _slice#\d+, {num_tasks}\)", plan)
    assert count_main_path_shuffles(plan) == 1
    assert_same_rows(
        table.collect(), features.reduced_features(spark, data_dir).collect()
    )


@pytest.mark.parametrize(
    "query", [features.full_features, features.reduced_features, features.feature_audit]
)
def test_codegen_methods_stay_within_jit_size_limit(spark, data_dir, capsys, query):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.lanetide.broadcastBytes", "100000")
    query(session, data_dir).explain("codegen")
    method_sizes = list(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))
    )
    assert [size for size in method_sizes if size > 8000] == [] != method_sizes
