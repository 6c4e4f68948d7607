"""Build a training mix: filter toxicity, deduplicate, decontaminate, redact secrets and resample by source.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `documents`, `labels` and `benchmark` tables.
Every stage except the last returns the same columns as its input. Null and empty texts pass the filters but are
excluded from the mix. Duplicate rows are reduced to one. Null ids sort last, a null source is treated as its own
source, and texts are never truncated. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lanetide.llm.decontamination import drop_contaminated
from lanetide.llm.jaccard_join import JaccardJoin
from lanetide.llm.mixing import cyclic_weights, mix
from lanetide.llm.queries import SOURCE_WEIGHTS, fit_toxicity, read_corpus_table
from lanetide.llm.secret_scan import redact_secrets
from lanetide.llm.stages import fingerprint, funnel, resume_stages
from lanetide.runtime import materialise_columns, workspace
from lanetide.session import build_session
from lanetide.sources.outputs import VersionedOutput

INPUT_TABLES = ("documents", "labels", "benchmark")


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the toxicity grammar on the labelled documents in `sf_dir` and drop the documents it flags."""
    return fit_toxicity(spark, sf_dir).drop_toxic(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, including duplicate rows, keeping the lowest id in each group."""
    return JaccardJoin().keep_one(docs)


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap with a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars`."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. `copy` indexes a document's repeats."""
    return mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("toxicity", without_toxic),
    ("jaccard_join", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("secret_scan", without_secrets),
    ("mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each result as Parquet in the shared directory.

    Intermediate results are deleted on return.
    """
    docs, (*cleaning_stages, (_, last_stage)) = read_corpus_table(spark, sf_dir), STAGES
    with workspace(spark) as materialise:
        for _, stage in cleaning_stages:
            docs = materialise(stage(spark, docs, sf_dir))
        return materialise_columns(last_stage(spark, docs, sf_dir))


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> VersionedOutput:
    """Like `run`, but checkpoint each stage and write a `funnel` retention report to a subdirectory of `output_dir`.

    The subdirectory is named after a fingerprint of the input files. A rerun with the same inputs resumes after the
    last completed stage; changed inputs start a new run.
    """
    tables = {name: read_corpus_table(spark, sf_dir, name) for name in INPUT_TABLES}
    output = VersionedOutput(spark, f"{output_dir}/{fingerprint(tables.values())}")
    results = resume_stages(STAGES, tables["documents"], sf_dir, output)
    output.table("funnel", funnel({"input": tables["documents"], **results}))
    return output


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="folder for the results; name it again to go on after a stop"
    )
    arguments = parser.parse_args()
    written = run_with_checkpoints(build_session(), arguments.tables, arguments.output)
    print(f"mix: {written.current('mixing')}\nfunnel: {written.current('funnel')}")
