import pytest
from pyspark.errors import PySparkException

from lanetide.llm.stages import fingerprint, funnel, resume_stages
from tests.comparing import assert_same_rows


def test_run_resumes_from_failed_stage(spark, output):
    calls = []

    def make_filter_stage(name, condition):
        return name, lambda _, docs, __: calls.append(name) or docs.filter(condition)

    first_stage = make_filter_stage("even", "id % 2 = 0")
    last_stage = make_filter_stage("small", "id < 15")
    with pytest.raises(PySparkException):
        resume_stages(
            [
                first_stage,
                make_filter_stage("third", "assert_true(id < 9) IS NULL"),
                last_stage,
            ],
            spark.range(20),
            "",
            output,
        )
    for _ in range(2):
        results = resume_stages(
            [first_stage, make_filter_stage("third", "id % 3 = 0"), last_stage],
            spark.range(20),
            "",
            output,
        )
        assert sorted(row.id for row in results["small"].collect()) == [0, 6, 12]
    assert calls == ["even", "third", "third", "small"]


def test_fingerprint_changes_only_when_input_files_change(spark, tmp_path):
    path, fingerprints = str(tmp_path / "table"), []
    for n_rows in (0, 3, 3):
        spark.range(n_rows).write.parquet(path, mode="append")
        fingerprints.append(fingerprint([spark.read.parquet(path)]))
    assert len(set(fingerprints)) == 3
    assert fingerprint([spark.read.parquet(path)]) == fingerprints[-1]


def test_funnel_counts_by_stage_and_source(table):
    docs = table(
        [("a", 5), ("a", 7), (None, 2), ("b", None)], "source string, n_chars long"
    )
    report = funnel(
        {
            "input": docs,
            "long": docs.filter("n_chars > 5"),
            "none": docs.filter("false"),
        }
    )
    expected = [
        (0, "input", "a", 2, 12),
        (0, "input", None, 1, 2),
        (0, "input", "b", 1, None),
        (1, "long", "a", 1, 7),
    ]
    assert_same_rows(report.collect(), expected)
