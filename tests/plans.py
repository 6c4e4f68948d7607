"""Helpers for reading metrics from executed Spark physical plans."""

from __future__ import annotations

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute `df` and return the total number of shuffle records written."""
    return _sum_plan_metric(df, "Exchange", "shuffleRecordsWritten")


def count_partitions_read(df: DataFrame) -> int:
    """Execute `df` and return the number of Parquet partition directories scanned."""
    return _sum_plan_metric(df, "Scan parquet", "numPartitions")


def _sum_plan_metric(df: DataFrame, operator: str, metric: str) -> int:
    df.collect()
    nodes = (
        node
        for node in _walk_plan(df._jdf.queryExecution().executedPlan())
        if node.nodeName().strip() == operator
    )
    return sum(
        node.metrics().apply(metric).value()
        for node in nodes
        if node.metrics().contains(metric)
    )


def _walk_plan(node: JavaObject) -> Iterator[JavaObject]:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    for i in range(node.children().size()):
        yield from _walk_plan(node.children().apply(i))
