"""Tests for the queries and the corpus pipeline on sample, synthetic and empty tables."""

import re
from hashlib import sha256
from random import Random
from zlib import crc32

import duckdb
import pytest

import corpus_pipeline
from lanetide.llm import queries, queries_sql
from lanetide.runtime import materialise_columns
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    collect_sorted_by_id,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}
NATIVE_QUERIES = [
    queries.secret_scan,
    queries.host_quality,
    queries.source_mix,
    queries.benchmark_overlap,
]
PYTHON_UDF_QUERIES = [
    queries.token_counts,
    queries.chunk_dedup,
    queries.toxicity_scores,
    queries.suffix_dedup,
]
PYTHON_UDF_QUERIES += [
    queries.license_scan,
    queries.source_divergence,
    queries.fill_in_middle,
]
SQL_BY_QUERY = {
    queries.near_duplicates: queries_sql.NEAR_DUPLICATES_SQL,
    queries.license_scan: queries_sql.LICENSE_PHRASES_SQL,
    queries.source_divergence: queries_sql.SOURCE_DIVERGENCE_SQL,
    queries.fill_in_middle: queries_sql.FILL_IN_MIDDLE_SQL,
}


@pytest.fixture
def folder_with(table, tmp_path_factory):
    def write_corpus(texts=(), **rows_by_table):
        rows_by_table["documents"] = [
            (n, text, None, f"source{n % 2}", len(text or ""))
            for n, text in enumerate(texts)
        ]
        path = tmp_path_factory.mktemp("corpus")
        for name, schema in SCHEMAS.items():
            table(rows_by_table.get(name, []), schema).write.parquet(
                str(path / f"{name}.parquet")
            )
        return str(path)

    return write_corpus


@pytest.mark.parametrize(
    "query",
    [
        *NATIVE_QUERIES,
        *PYTHON_UDF_QUERIES,
        queries.near_duplicates,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_empty_result(spark, folder_with, query):
    assert query(spark, folder_with()).collect() == []


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_no_python_runs_on_executors(spark, data_dir, plan_of, stored_plans, query):
    result_df = query(spark, data_dir)
    assert (
        len(result_df.collect()) == queries.read_corpus_table(spark, data_dir).count()
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", plan_of(result_df) + stored_plans()
    )


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_queries_match_reference_sql(spark, data_dir, query):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        expected = conn.sql(SQL_BY_QUERY[query])
        assert_same_rows(
            query(spark, data_dir).select(*expected.columns).collect(),
            expected.fetchall(),
        )


def test_secret_scan_reports_spans_hash_and_counts(spark, folder_with):
    # The token is a dummy value.
    clean_row, flagged_row = collect_sorted_by_id(
        queries.secret_scan(spark, folder_with([None, "é token=0000000000000000"]))
    )
    assert (clean_row["spans"], flagged_row["spans"]) == ("", "assign:2:24,hex:8:24")
    assert all(
        row["base_sha256"] == sha256(row["spans"].encode()).hexdigest()
        for row in (clean_row, flagged_row)
    )
    assert (flagged_row["n_assign"], flagged_row["n_access"], flagged_row["n_hex"]) == (
        1,
        0,
        1,
    )


def test_held_out_labels_do_not_leak_into_toxicity_scores(spark, folder_with):
    held_out = [crc32(str(n).encode()) % 4 == 2 for n in range(120)]
    texts = [
        f"{generate_text(Random(n), 30)} {'zorb zorb' * is_held_out}"
        for n, is_held_out in enumerate(held_out)
    ]
    corpus_dir = folder_with(
        texts,
        labels=[(n, 1, int(is_held_out)) for n, is_held_out in enumerate(held_out)],
    )
    rows = collect_sorted_by_id(queries.toxicity_scores(spark, corpus_dir))
    assert [row["held_out"] for row in rows] == held_out
    assert not any(row["predicted"] for row in rows)


def test_each_pipeline_stage_produces_expected_output(spark, folder_with):
    rng = Random(1)
    original = generate_text(rng, 200)
    passage = generate_text(rng, 25)
    # The insults and the password are synthetic test data.
    texts = [
        f"{original} You stupid idiot, you worthless moron.",
        original,
        f"{original} again",
        f"so {passage}",
    ]
    texts += [
        "my password = Zq8xT3mW9kLp2v, fine",
        None,
        "",
        *(generate_text(rng, 40) for _ in range(20)),
    ]
    corpus_dir = folder_with(texts, benchmark=[(0, passage)])
    docs = input_df = with_conflicting_columns(
        queries.read_corpus_table(spark, corpus_dir)
    )
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialise_columns(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_df.dtypes
        dropped_ids.append(
            set(range(len(texts)))
            - {row["doc_id"] for row in collect_sorted_by_id(docs)}
        )
    assert dropped_ids == [{0}, {0, 2}, {0, 2, 3}, {0, 2, 3}]
    assert docs.where("doc_id = 4").select("text", "n_chars").first() == (
        "my [SECRET], fine",
        17,
    )
    assert preserves_conflicting_columns(collect_sorted_by_id(docs))

    def count_words(df):
        return sum(len((row["text"] or "").split()) for row in collect_sorted_by_id(df))

    assert count_words(corpus_pipeline.run(spark, corpus_dir)) == pytest.approx(
        1.5 * count_words(docs), abs=120
    )


def test_pipeline_handles_edge_case_rows_and_reports_funnel(
    spark, table, folder_with, tmp_path
):
    rng = Random(2)
    corpus_dir = folder_with(
        labels=[(None, 1, 1), (1, None, None)], benchmark=[(None, None), (1, "")]
    )
    short_text = generate_text(rng, 40)
    unique_text = generate_text(rng, 40)
    long_text = generate_text(rng, 30_000)
    rows = [
        (None, short_text, None, None, None),
        (2, short_text, "en", "a", 0),
        (2, short_text, "en", "a", 0),
    ]
    rows += [
        (None, unique_text, None, None, None),
        (3, long_text, "en", "b", 1),
        (3, f"{long_text} too", "en", "b", 1),
    ]
    rows += [(4, None, "en", "a", None), (5, "", "en", "a", 0), (None,) * 5]
    docs = with_conflicting_columns(table(rows, SCHEMAS["documents"]))
    docs.write.parquet(f"{corpus_dir}/documents.parquet", mode="overwrite")

    output = corpus_pipeline.run_with_checkpoints(spark, corpus_dir, str(tmp_path))
    cleaned_df, mixed_df, funnel_df = (
        spark.read.parquet(output.current(name))
        for name in ("secret_scan", "mixing", "funnel")
    )
    assert [row["doc_id"] for row in collect_sorted_by_id(cleaned_df)] == [
        2,
        3,
        4,
        5,
        None,
        None,
    ]
    assert all(
        row["n_chars"] == (None if row["text"] is None else len(row["text"]))
        for row in collect_sorted_by_id(cleaned_df)
    )
    assert sorted(
        row["text"] for row in collect_sorted_by_id(mixed_df) if row["source"] != "b"
    ) == sorted([short_text, unique_text] * 2)
    assert preserves_conflicting_columns(collect_sorted_by_id(mixed_df))
    doc_counts = [
        count
        for _, count in sorted(funnel_df.groupBy("step").sum("documents").collect())
    ]
    assert doc_counts == [9, 9, 6, 6, 6, mixed_df.count()]
