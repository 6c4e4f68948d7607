"""Tests for CSV I/O and job outputs. All file contents, including the malformed ones, are synthetic."""

from datetime import datetime
from math import inf, nan
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from lanetide.errors import DataCheckError
from lanetide.operators.submissions import validate_submissions
from lanetide.plans.handin import resubmit_repaired, submit_blend
from lanetide.sources import schemas
from lanetide.sources.csv_files import (
    infer_csv,
    read_csv,
    read_input,
    read_lines,
    write_csv,
)
from lanetide.sources.tables import TABLES
from tests.comparing import assert_same_rows

SUBMISSION_SCHEMA = schemas.SUBMISSION.table_schema


def read_part_lines(directory) -> list[str]:
    return [
        line
        for part_file in sorted(Path(directory).glob("part-*"))
        for line in part_file.read_text().splitlines()
    ]


def test_csv_round_trip_preserves_strings_timestamps_and_precision(
    spark, table, tmp_path
):
    rows = [
        (
            2**40,
            " w283\t",
            datetime(2025, 3, 9, 2, 30, 0, 250),
            7,
            'a, "b"\\',
            0.1 + 0.2,
            "高架路\nup",
            None,
        ),
        (1, "w2", datetime(2025, 3, 17), 0, None, None, None, 2),
    ]
    write_csv(
        table(rows, schemas.HOURLY_COUNTS.table_schema),
        str(tmp_path / "csv"),
        schemas.HOURLY_COUNTS,
    )
    assert [
        tuple(row)
        for row in read_csv(
            spark, str(tmp_path / "csv"), schemas.HOURLY_COUNTS, multiline=True
        ).collect()
    ] == rows[::-1]


@pytest.mark.parametrize("content", ["demand,Index\n1,2\n", "Index,demand\n1,much\n"])
def test_read_csv_enforces_schema(spark, tmp_path, content):
    (tmp_path / "file.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path / "file.csv"), schemas.SUBMISSION).collect()


def test_read_input_maps_columns_by_header(spark, tmp_path):
    header = "note,demand,timestamp,geohash\n"
    (tmp_path / "a.csv").write_text(f"{header}x,12.0,2025-03-17 08:00:00,w2\n")
    (tmp_path / "b.csv").write_text(
        f"{header}y,7,2025-03-17 09:00:00,w3\nz,8,2025-03-17 10:00:00,w4\n"
    )
    df = read_input(spark, str(tmp_path), schemas.HOURLY_COUNTS)
    assert df.dtypes == [
        (field.name, field.data_type) for field in schemas.HOURLY_COUNTS.fields
    ]
    expected = [
        (n, f"w{n + 2}", datetime(2025, 3, 17, 8 + n), demand, *[None] * 4)
        for n, demand in enumerate((12, 7, 8))
    ]
    assert_same_rows(df.collect(), expected)


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("geohash,demand\nw2,1\n", "lacks.*timestamp"),
        ("geohash,timestamp,demand\nw2,2025-03-17,1.5\n", "whole number"),
    ],
)
def test_read_input_rejects_invalid_files(spark, tmp_path, content, complaint):
    (tmp_path / "file.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        read_input(spark, str(tmp_path), schemas.HOURLY_COUNTS).collect()


def test_csv_schema_inference(spark, tmp_path):
    (tmp_path / "file.csv").write_text("n,x,text\n1,NaN,a\n2,0.5,\n")
    assert_same_rows(
        infer_csv(spark, str(tmp_path / "file.csv")).collect(),
        [(1, None, "a"), (2, 0.5, None)],
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    for name, num_lines in (("long.txt", 1000), ("short.txt", 3)):
        (tmp_path / name).write_text("".join(f"{n}\n" for n in range(num_lines)))
    lines_df = read_lines(session, str(tmp_path))
    assert lines_df.select(spark_partition_id()).distinct().count() > 3
    assert lines_df.filter("line_no = line_text").count() == lines_df.count() == 1003


@pytest.mark.parametrize(
    ("fault", "answers"),
    [
        ("absent_id", [(0, 0.5)]),
        ("repeated_id", [(0, 0.5), (1, 0.5), (1, 0.5)]),
        ("unknown_id", [(0, 0.5), (1, 0.5), (None, 0.5)]),
        ("missing", [(0, 0.5), (1, nan)]),
        ("above_one", [(0, 0.5), (1, 1.01)]),
    ],
)
def test_invalid_submission_is_not_written(table, output, fault, answers):
    with pytest.raises(DataCheckError, match=fault):
        output.submission(
            table(answers, SUBMISSION_SCHEMA), table([(0,), (1,)], "row_id bigint")
        )
    assert not Path(output.folder("submission")).exists()


def test_blend_quarantines_rows_with_invalid_predictions(spark, table, output):
    oof_df = table(
        [(0.2, 0.2, 0.9), (0.8, 0.8, 0.1)], "demand double, x double, y double"
    )
    scores_df = table(
        [(2, 1.5, 0.0), (1, 0.5, nan), (0, 0.25, 0.0)],
        "row_id bigint, x double, y double",
    )
    submit_blend(oof_df, scores_df, {"a": "x", "b": "y"}, output)
    assert read_part_lines(output.current("submission")) == [
        "Index,demand",
        "0,0.25",
        "2,1.0",
    ]
    assert [
        row.row_id for row in spark.read.parquet(output.current("quarantine")).collect()
    ] == [1]


def test_rerun_overwrites_model_submissions(table, output):
    schema = "row_id bigint, x double, y double"
    model_columns = {"a": "x", "b": "y"}
    output.model_submissions(
        table([(n, 0.1, 0.1) for n in range(5)], schema), model_columns
    )
    output.model_submissions(
        table([(1, inf, nan), (0, -inf, None)], schema), model_columns
    )
    assert read_part_lines(Path(output.current("fallbacks"), "model=a")) == [
        "Index,demand",
        "0,0.0",
        "1,1.0",
    ]
    assert read_part_lines(Path(output.current("fallbacks"), "model=b")) == [
        "Index,demand",
        "0,",
        "1,",
    ]
    assert (
        output.spark.read.csv(
            output.folder("fallbacks"), header=True, recursiveFileLookup=True
        ).count()
        == 4
    )


def test_failed_rerun_keeps_previous_output_current(spark, output):
    output.table("report", spark.range(3))
    with pytest.raises(DataCheckError), output.replacing("report") as path:
        spark.range(2).write.parquet(path)
        raise DataCheckError("made to fail")
    assert spark.read.parquet(output.current("report")).count() == 3
    output.table("report", spark.range(1))
    assert spark.read.parquet(output.current("report")).count() == 1


def test_filled_template_preserves_rows_and_replaces_placeholders(table, output):
    template_df = table(
        [(n, "w2", datetime(2025, 3, 17, 8), 0.0) for n in (2, 0, 1)],
        schemas.TEMPLATE.table_schema,
    )
    output.filled_template(
        template_df, table([(0, 3.5), (2, 4.0), (9, 1.0)], SUBMISSION_SCHEMA)
    )
    assert read_part_lines(output.current("submission")) == [
        "geohash,timestamp,demand",
        "w2,2025-03-17 08:00:00,3.5",
        "w2,2025-03-17 08:00:00,",
        "w2,2025-03-17 08:00:00,4.0",
    ]


def test_only_repairable_files_are_rewritten(spark, table, output):
    rows_by_file = {
        "swapped": [(30, 2.0), (10, 0.5)],
        "doubled": [(10, 0.1), (10, nan)],
    }
    lines_df = table(
        [
            (name, n, *line)
            for name, rows in rows_by_file.items()
            for n, line in enumerate(rows)
        ],
        TABLES["submission_lines"],
    )
    repaired_df = resubmit_repaired(
        lines_df, table([(30,), (10,)], "row_id bigint"), output
    )
    assert_same_rows(
        repaired_df.collect(), [("swapped", 0, 10, 0.5), ("swapped", 1, 30, 1.0)]
    )
    assert read_part_lines(Path(output.current("repaired"), "file_name=swapped")) == [
        "Index,demand",
        "10,0.5",
        "30,1.0",
    ]
    assert not Path(output.current("repaired"), "file_name=doubled").exists()
    rejected_df = spark.read.parquet(output.current("refused")).select(
        "file_name", "check_name"
    )
    assert_same_rows(
        rejected_df.collect(),
        [("doubled", check) for check in ("absent_id", "repeated_id", "missing")],
    )
