"""Readers and writers for CSV files with a header and a declared layout."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    input_file_block_start,
    input_file_name,
    lit,
    monotonically_increasing_id,
    raise_error,
    when,
)

from lanetide.errors import DataCheckError
from lanetide.operators.cleaning import replace_nan_with_null
from lanetide.operators.lookup import SUPPORT, Lookup, support_aggregate
from lanetide.operators.ranking import sort_and_number
from lanetide.runtime import materialise
from lanetide.sources.schemas import Field, CsvLayout

# Use a header row, escape quotes by doubling them, and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(
    spark: SparkSession,
    path: str,
    layout: CsvLayout,
    partition_by: Sequence[str] = (),
    multiline: bool = False,
) -> DataFrame:
    """Read trusted CSV files, failing on a header mismatch or malformed line. Empty fields and NaN become null.

    `partition_by` lists the string partition columns, stored as `<column>=<value>` directories. `multiline`
    allows line breaks in quoted fields, but each file is then read by a single task. For files that may
    contain malformed lines, see `lanetide.sources.deliveries`.
    """
    schema = ", ".join(
        [layout.file_schema, *(f"`{name}` string" for name in partition_by)]
    )
    df = spark.read.options(**CSV_OPTIONS).csv(
        path, schema, mode="FAILFAST", enforceSchema=False, multiLine=multiline
    )
    return replace_nan_with_null(df.toDF(*layout.names, *partition_by))


def read_input(
    spark: SparkSession, path: str, layout: CsvLayout, multiline: bool = False
) -> DataFrame:
    """Read externally produced CSV files with `read_csv` and conform them to `layout`.

    Columns are matched by header name. Unknown columns are ignored, missing optional columns are null, and
    integers may be written as `2.0`. If the ID column is missing, rows are numbered from 0 in file order.
    """
    headings = spark.read.options(**CSV_OPTIONS).csv(path, multiLine=multiline).columns
    missing_fields = [field for field in layout.fields if field.heading not in headings]
    if missing_required := [
        field.heading
        for field in missing_fields
        if field.required and field.name != "row_id"
    ]:
        raise DataCheckError(f"{path} lacks the columns {missing_required}")

    int_fields = [
        field
        for field in layout.without("row_id").fields
        if field.data_type in ("int", "bigint")
    ]
    fields_by_heading = {
        field.heading: (
            replace(field, data_type="double") if field in int_fields else field
        )
        for field in layout.fields
    }
    file_layout = CsvLayout(
        tuple(
            fields_by_heading.get(heading, Field(f"_{i}", heading, "string"))
            for i, heading in enumerate(headings)
        )
    )
    df = read_csv(spark, path, file_layout, multiline=multiline)
    df = df.withColumns(
        {field.name: lit(None).cast(field.data_type) for field in missing_fields}
    )
    if "row_id" in layout.names and "row_id" not in file_layout.names:
        position_cols = {
            "_file": input_file_name(),
            "_block": input_file_block_start(),
            "_serial": monotonically_increasing_id(),
        }
        df = sort_and_number(
            df.withColumns(position_cols), list(position_cols), "row_id"
        )
    return df.withColumns(
        {field.name: _parse_integer(field) for field in int_fields}
    ).select(*layout.names)


def _parse_integer(field: Field) -> Column:
    value = col(field.name)
    parsed = value.try_cast(field.data_type)
    return when(parsed.eqNullSafe(value), parsed).otherwise(
        raise_error(f"{field.heading} must be a whole number")
    )


def infer_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with schema inference, which requires an extra pass over the data."""
    return replace_nan_with_null(
        spark.read.options(**CSV_OPTIONS).csv(path, inferSchema=True)
    )


def write_csv(
    df: DataFrame,
    path: str,
    layout: CsvLayout,
    partition_by: Sequence[str] = (),
    parts: int | None = None,
) -> None:
    """Write CSV to a new directory, sorted by `row_id` within and across part files. Nulls become empty fields.

    The output is partitioned by `partition_by`. Use `parts=1` to write a small output as a single file.
    """
    keys = [*partition_by, "row_id"]
    sorted_df = (
        df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
        if parts
        else df.orderBy(*keys)
    )
    output_df = sorted_df.select(*partition_by, *map(as_written, layout.fields))
    output_df.write.partitionBy(*partition_by).options(**CSV_OPTIONS).csv(path)


def has_line_breaks(df: DataFrame) -> bool:
    """Return whether any string contains a line break, which requires a non-splittable `multiline` CSV read."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return (
        bool(string_cols)
        and df.filter(concat_ws("", *string_cols).rlike(r"[\r\n]")).count() > 0
    )


def as_written(field: Field) -> Column:
    """Cast a field and alias it to its header name. Timestamps use `2025-03-17 08:00:00`, plus any fraction."""
    data_type = "string" if field.data_type == "timestamp_ntz" else field.data_type
    return col(field.name).cast(data_type).alias(field.heading)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under `path` as `file_name` (full path), `line_no` (zero-based) and `line_text`.

    Large files are read in multiple blocks. Lines are numbered within each block, then offset by the
    line counts of the file's preceding blocks, which avoids shuffling the text.
    """
    lines_df = materialise(
        spark.read.text(path, recursiveFileLookup=True).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        )
    )
    cumulative_count = F.sum(SUPPORT).over(
        Window.partitionBy("file_name").orderBy("block")
    )
    blocks_df = lines_df.groupBy("file_name", "block").agg(
        support_aggregate(), F.max("serial").alias("last_serial")
    )
    offsets_df = blocks_df.withColumn(
        "shift", cumulative_count - 1 - col("last_serial")
    ).drop("last_serial")
    joined_df = Lookup.build(offsets_df, ["file_name", "block"]).attach(lines_df)
    return joined_df.select(
        "file_name", (col("serial") + col("shift")).alias("line_no"), "line_text"
    )
