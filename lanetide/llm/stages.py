"""Run the stages of a corpus pipeline with resumable checkpoints, and report how much data each stage retains."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, lit, xxhash64

from lanetide.operators.reshape import union_all
from lanetide.sources.outputs import VersionedOutput

# A stage takes the current documents and the input data directory, and returns the documents for the next stage.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def resume_stages(
    stages: Sequence[tuple[str, Stage]],
    docs: DataFrame,
    data_dir: str,
    output: VersionedOutput,
) -> dict[str, DataFrame]:
    """Resume from the first stage missing from `output`, and return the persisted result of every stage.

    A partially written result is treated as missing.
    """
    results = {}
    with suppress(FileNotFoundError):
        for name, _ in stages:
            docs = results[name] = output.spark.read.parquet(output.current(name))
    for name, stage in stages[len(results) :]:
        docs = results[name] = output.table(name, stage(output.spark, docs, data_dir))
    return results


def fingerprint(tables: Iterable[DataFrame]) -> str:
    """Hash the metadata of the tables' source files. The hash changes if a file is added, removed or rewritten."""
    file_hash = xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    files = union_all(
        table.select(file_hash.alias("stamp")) for table in tables
    ).distinct()
    return f"{(files.agg(bit_xor('stamp')).first()[0] or 0) % 2**64:016x}"


def funnel(results: Mapping[str, DataFrame]) -> DataFrame:
    """Return `documents` and `n_chars` totals per `stage` and `source`, with `step` as the zero-based stage index.

    The text column is not read. A null source forms its own group, and a source with no remaining documents has no row.
    """
    totals = count("*").alias("documents"), F.sum("n_chars").alias("n_chars")
    return union_all(
        docs.groupBy("source")
        .agg(*totals)
        .select(lit(step).alias("step"), lit(name).alias("stage"), "*")
        for step, (name, docs) in enumerate(results.items())
    )
