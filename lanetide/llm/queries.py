"""Queries that apply each corpus operator to a full table. Each takes `(spark, data_dir)`."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from lanetide.llm import frames
from lanetide.llm.chunk_dedup import dedup_chunks
from lanetide.llm.decontamination import find_contamination, find_skipped_items
from lanetide.llm.divergence import GROUP, SourceProfiles
from lanetide.llm.expressions import text_or_empty
from lanetide.llm.fill_in_middle import FillInMiddle
from lanetide.llm.jaccard_join import JaccardJoin
from lanetide.llm.license_scan import scan_licenses
from lanetide.llm.license_templates import PHRASE
from lanetide.llm.mixing import cyclic_weights, plan_mix
from lanetide.llm.quality import evaluate_quality
from lanetide.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from lanetide.llm.suffix_dedup import dedup_substrings
from lanetide.llm.token_counts import count_tokens
from lanetide.llm.toxicity import THRESHOLD, ToxicityModel
from lanetide.runtime import frugally, materialise_columns

CONTEXT_TOKENS = 2048
SOURCE_WEIGHTS = (3, 1, 2)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file. `directory` defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match counts per known secret pattern, a digest of those matches, and all findings as `kind:start:end`."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and `kept` flag, using `source` as the host."""
    evaluated = evaluate_quality(
        read_corpus_table(spark, data_dir), host=col("source")
    ).documents
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", "host_failure_rate"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `CONTEXT_TOKENS`."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir),
        tokenizer_path("word_bpe_49k.json", tokenizer_dir),
    )
    n_bytes = octet_length(text_or_empty()).cast("long").alias("n_bytes")
    return counts.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of chunks, returning repeated and removed byte counts and a digest of the remaining text."""
    return dedup_chunks(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_repeated",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def fit_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labels that are not held out."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return ToxicityModel.fit(read_corpus_table(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted class, and whether it was held out of training."""
    scored = fit_toxicity(spark, data_dir).score(read_corpus_table(spark, data_dir))
    score = col("toxicity.score")
    predicted = (score >= THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), score, predicted)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct 5-word shingle count and the minimum id in its connected component.

    Two documents are linked when their Jaccard similarity is at least 0.75.
    """
    return (
        JaccardJoin()
        .components(read_corpus_table(spark, data_dir))
        .select("doc_id", "n_shingles", "component_id")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a 1.5-epoch mix, with source weights cycling 3, 1, 2."""
    docs = read_corpus_table(spark, data_dir)
    mix_plan = plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "rate", "copies"
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings, returning removed byte and span counts and a digest of the remainder."""
    return dedup_substrings(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, overlapping word count and first matching benchmark item.

    `n_unchecked_items` is the same on every row and counts the benchmark items that are too short to check.
    """
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    flagged = find_contamination(read_corpus_table(spark, data_dir), benchmark)
    n_unchecked = (
        lit(find_skipped_items(benchmark).count())
        .cast("long")
        .alias("n_unchecked_items")
    )
    return flagged.select(
        "doc_id", "contaminated", "n_overlap_words", "item_id", n_unchecked
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positions and labels of the most common license names, plus labels for all matched names and notices."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches.label)), ",")

    phrases = F.filter("licenses", lambda match: match.kind == PHRASE)
    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(phrases).cast("long").alias("n_base"),
        array_min(phrases.start).cast("long").alias("first_word"),
        array_max(phrases.start).cast("long").alias("last_word"),
        format_labels(phrases).alias("base_labels"),
        format_labels(col("licenses")).alias("labels"),
        col("license_score").alias("score"),
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked distances to other sources and the 50 most overrepresented terms, per language and source."""
    profiles = SourceProfiles.of(read_corpus_table(spark, data_dir))
    pairs = profiles.distances().selectExpr(
        *GROUP, "'pair' AS part", "other AS item", "distance AS value", "rank"
    )
    terms = profiles.distinctive_terms().selectExpr(
        *GROUP, "'term' AS part", "term AS item", "excess AS value", "rank"
    )
    return pairs.unionByName(terms)


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the fill-in-the-middle output, and return digests of that output and the text restored from it."""
    operator = FillInMiddle()
    metadata_cols = ("doc_id", "n", "form", "prefix_chars", "middle_chars")
    transformed = operator.transform(operator.pack(read_corpus_table(spark, data_dir)))
    with frugally(spark):
        materialised = materialise_columns(transformed.select(*metadata_cols, "output"))
    digests = (
        frames.sha256(name).alias(f"{name}_sha256") for name in ("output", "restored")
    )
    return operator.restore(materialised).select(*metadata_cols, *digests)


def _is_held_out() -> Column:
    """Check whether `doc_id` falls in the deterministic 25% holdout split."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
