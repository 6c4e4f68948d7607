"""Validate and repair submitted prediction files.

`lines` has one row per line across any number of files, with columns `file_name`, `line_no`, `row_id` and `demand`.
`requests` has the `row_id` of every row that a file must contain a prediction for.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    when,
)

from lanetide.functions.numeric import clip, is_missing
from lanetide.operators.audits import (
    UNIT_RANGE,
    summarise_violations,
    status,
    value_violations,
)
from lanetide.operators.lookup import SUPPORT, Lookup
from lanetide.operators.ordering import top_n_per_group
from lanetide.operators.panel import TARGET
from lanetide.operators.ranking import sort_and_number, with_group_row_number
from lanetide.operators.reshape import record
from lanetide.runtime import run_in_parallel, materialise

FILE = "file_name"
# Ids are compared in blocks of size 2**_BLOCK_BITS.
_BLOCK_BITS = 10


def validate_submissions(
    lines: DataFrame, requests: DataFrame, bounds: tuple[float, float] = UNIT_RANGE
) -> DataFrame:
    """Check that each file has the expected row count, sequential ids from 0, and finite values within `bounds`."""
    numbered_df, expected_count = run_in_parallel(
        lines.sparkSession, [lambda: _with_line_positions(lines), requests.count]
    )
    violations = {
        "row_count": F.abs(F.count("*") - expected_count),
        "id_sequence": count_if(~col("row_id").eqNullSafe(col("place"))),
        **{
            name: count_if(condition)
            for name, condition in value_violations(col(TARGET), bounds).items()
        },
    }
    return summarise_violations(numbered_df, [FILE], violations)


def audit_alignment(
    lines: DataFrame, requests: DataFrame, shown: int = 10
) -> DataFrame:
    """Compare each file's ids, by position, with the request ids in ascending order.

    A consumer that matches predictions to requests by position would assign each mismatched value to the wrong row.
    """
    numbered_df, expected_df, expected_count = run_in_parallel(
        lines.sparkSession,
        [
            lambda: _with_line_positions(lines),
            lambda: _expected_positions(requests),
            requests.count,
        ],
    )
    comparison_df = numbered_df.join(
        expected_df.withColumnRenamed("row_id", "expected_id"), "place", "left"
    )
    is_mismatch = ~coalesce(col("row_id") == col("expected_id"), lit(False))
    comparison_df = materialise(
        comparison_df.select(FILE, when(is_mismatch, col("place")).alias("mismatch"))
    )
    totals = comparison_df.groupBy(FILE).agg(
        F.count("*").alias("line_count"), F.count("mismatch").alias("mismatches")
    )
    first_mismatches = _lowest_values_per_file(
        comparison_df.dropna(), "mismatch", shown
    )

    length = col("line_count")
    expected_length = lit(expected_count).cast("long")
    missing_positions = _id_range(length, least(length + shown, expected_length))
    return (
        totals.join(first_mismatches, FILE, "left")
        .select(
            FILE,
            length,
            expected_length.alias("expected_count"),
            (col("mismatches") + greatest(expected_length - length, lit(0))).alias(
                "mismatch_count"
            ),
            F.slice(
                concat(coalesce("mismatch", _empty_id_array()), missing_positions),
                1,
                shown,
            ).alias("first_mismatches"),
        )
        .withColumn("status", status(col("mismatch_count") == 0))
    )


def audit_ids(lines: DataFrame, expected_count: int, shown: int = 20) -> DataFrame:
    """Count each file's missing and extra ids against 0 to `expected_count - 1`, and list the lowest `shown` of each.

    Ids are grouped into fixed-size blocks and compared with each block's expected range. Only the first block in a
    run of entirely missing blocks is inspected, so the cost scales with file length rather than `expected_count`.
    """
    block, ids = col("block"), col("ids")
    ids_by_block = lines.groupBy(
        FILE, shiftright("row_id", _BLOCK_BITS).alias("block")
    ).agg(collect_set("row_id").alias("ids"))
    candidate_blocks = [
        {"block": block, "ids": ids},
        {"block": block + 1, "ids": _empty_id_array()},
        {"block": 0, "ids": _empty_id_array()},
    ]
    block_start = when(
        block.between(0, expected_count >> _BLOCK_BITS), shiftleft(block, _BLOCK_BITS)
    )
    expected_ids = _id_range(
        block_start, least(block_start + (1 << _BLOCK_BITS), lit(expected_count))
    )
    extra_ids = array_except(ids, expected_ids)
    block_stats = materialise(
        ids_by_block.select(FILE, inline(array(*map(record, candidate_blocks))))
        .groupBy(FILE, "block")
        .agg(F.max(ids).alias("ids"))
        .select(
            FILE,
            (size(ids) - size(extra_ids)).alias("found_count"),
            size(extra_ids).alias("extra_count"),
            F.slice(array_except(expected_ids, ids), 1, shown).alias("first_missing"),
            F.slice(sort_array(extra_ids), 1, shown).alias("first_extra"),
        )
    )
    report = block_stats.groupBy(FILE).agg(
        (expected_count - F.sum("found_count")).alias("missing_count"),
        F.sum("extra_count").alias("extra_count"),
    )
    for name in ("first_missing", "first_extra"):
        lowest_ids = _lowest_values_per_file(
            block_stats.select(FILE, explode(name).alias(name)), name, shown
        )
        report = report.join(lowest_ids, FILE, "left").withColumn(
            name, coalesce(name, _empty_id_array())
        )
    return report.withColumn(
        "status", status(col("missing_count") + col("extra_count") == 0)
    )


@dataclass(frozen=True)
class RepairResult:
    """Repaired rows of the accepted files (`lines`) and failed checks of the rejected files (`refused`)."""

    lines: DataFrame
    refused: DataFrame


def repair_submissions(
    lines: DataFrame, requests: DataFrame, bounds: tuple[float, float] = UNIT_RANGE
) -> RepairResult:
    """Renumber each file's lines in id order and clip its values to `bounds`.

    Missing, duplicate or unknown ids and missing values cannot be repaired, so the entire file is rejected.
    """
    value = col(TARGET)
    predictions = lines.groupBy(FILE, "row_id").agg(
        F.count("*").alias("lines"),
        count_if(is_missing(value)).alias("gaps"),
        F.max(clip(value, *bounds)).alias(TARGET),
    )
    predictions = materialise(
        predictions.join(_expected_positions(requests), "row_id", "left")
    )
    violations = {
        "absent_id": requests.count() - F.count("place"),
        "repeated_id": count_if((col("lines") > 1) & col("row_id").isNotNull()),
        "unknown_id": count_if(isnull("place")),
        "missing": F.sum("gaps"),
    }
    file_stats = predictions.groupBy(FILE).agg(
        F.count("*").alias(SUPPORT),
        *(count.alias(name) for name, count in violations.items()),
    )
    violation_lookup = Lookup.build(file_stats, [FILE])
    accepted_df = violation_lookup.attach(predictions).filter(
        greatest(*violations) == 0
    )
    checks = summarise_violations(
        violation_lookup.table, [FILE], {name: F.sum(name) for name in violations}
    )
    return RepairResult(
        accepted_df.select(FILE, col("place").alias("line_no"), "row_id", TARGET),
        checks.filter("violations > 0"),
    )


def _with_line_positions(lines: DataFrame) -> DataFrame:
    """Number each file's lines from 0, closing any gaps in `line_no`."""
    return with_group_row_number(lines, [FILE], ["line_no"])


def _expected_positions(requests: DataFrame) -> DataFrame:
    return sort_and_number(requests.select("row_id"), ["row_id"])


def _lowest_values_per_file(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Return the lowest `limit` values of `column` for each file, as an ascending array."""
    return (
        top_n_per_group(df, [FILE], [column], limit)
        .groupBy(FILE)
        .agg(sort_array(collect_list(column)).alias(column))
    )


def _empty_id_array() -> Column:
    return array().cast("array<bigint>")


def _id_range(start: Column, stop: Column) -> Column:
    return when(start < stop, sequence(start, stop - 1)).otherwise(_empty_id_array())
