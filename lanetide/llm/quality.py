"""Rule-based quality filtering for documents and their hosts.

If most of a host's pages fail the rules, its remaining pages are unlikely to be worth keeping. Raw failure rates
would reject any host whose only page fails, so each rate is shrunk towards a beta prior fitted across all hosts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    avg,
    col,
    concat_ws,
    count_if,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    var_samp,
)

from lanetide.llm.expressions import WORD_PATTERN, bind_once, text_or_empty, words
from lanetide.operators.lookup import SUPPORT, Lookup
from lanetide.runtime import materialise, materialise_columns

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3
# The within-host correlation is clamped to this range, giving a prior strength of 1 to 10,000 pages.
CORRELATION_RANGE = (1 / 10_001, 1 / 2)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two reject a document outright; every rule counts towards host failure rates."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.3
    mean_word_length: tuple[float, float] = (3, 12)
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Return the failure condition for each rule, based on the `compute_text_metrics` columns."""
        n_words, (min_length, max_length) = col("n_words"), self.mean_word_length
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbol_heavy": col("n_symbols") > self.max_symbols_per_word * n_words,
            "duplicate_lines": col("n_dup_lines")
            > self.max_duplicate_line_share * col("n_lines"),
            "odd_word_length": ~col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on a host's failure rate, defined by its `mean` and `strength` (a pseudo-count of pages)."""

    mean: float
    strength: float

    @classmethod
    def from_moments(
        cls,
        mean: float | None,
        variance: float | None,
        mean_inverse_pages: float | None,
    ) -> BetaPrior:
        """Fit the prior to raw host failure rates by the method of moments, correcting for sampling variance.

        `mean_inverse_pages` is the mean of 1 / page count across hosts. If the rates give no evidence that hosts
        differ, the prior has maximum strength.
        """
        min_correlation, max_correlation = CORRELATION_RANGE
        correlation = min_correlation
        if variance and mean_inverse_pages < 1:
            correlation = (variance / (mean * (1 - mean)) - mean_inverse_pages) / (
                1 - mean_inverse_pages
            )
        return cls(
            mean or 0.0, 1 / min(max(correlation, min_correlation), max_correlation) - 1
        )

    def shrink(self, failures: Column, pages: Column) -> Column:
        return (failures + self.mean * self.strength) / (pages + self.strength)


@dataclass(frozen=True)
class QualityReport:
    """Per-document results, per-host smoothed failure rates for each rule, and the fitted priors."""

    documents: DataFrame
    hosts: DataFrame
    priors: Mapping[str, BetaPrior]


def evaluate_quality(
    docs: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> QualityReport:
    """Compute document metrics, evaluate each host, and join the host results back to the documents.

    The report's documents have `doc_id`, `host`, the `compute_text_metrics` columns, a flag per rule, `any_rule`,
    `base_failed`, `host_failure_rate`, `host_rejected` and `kept`; other input columns are ignored. A document is
    kept unless it is too short or repetitive, or its host is rejected.

    Null text has no words and is too short. A document with a null host gets the prior rate and always passes the
    host filter. Duplicate rows are counted separately, and empty input returns an empty report. Texts are read once
    and never truncated or shuffled. Skewed hosts are handled by map-side aggregation and a broadcast or salted join.
    """
    failures = rules.failures()
    metrics = materialise_columns(
        docs.select(
            "doc_id",
            host.cast("string").alias("host"),
            inline(array(compute_text_metrics(text_or_empty()))),
        )
        .withColumns(failures)
        .withColumns(
            {
                "any_rule": greatest(*failures),
                "base_failed": col("too_short") | col("repetitive"),
            }
        )
    )
    hosts, priors = _smooth_host_rates(metrics, [*failures, "any_rule"])
    hosts = hosts.withColumn(
        "host_rejected", col("any_rule_rate") > rules.max_host_failure_rate
    )
    host_results = hosts.select(
        "host",
        col("any_rule_rate").alias("host_failure_rate"),
        "host_rejected",
        col("pages").alias(SUPPORT),
    )
    evaluated = (
        Lookup.of_stored(host_results, ["host"])
        .attach(metrics)
        .fillna({"host_failure_rate": priors["any_rule"].mean, "host_rejected": False})
        .select(*metrics.columns, "host_failure_rate", "host_rejected")
    )
    return QualityReport(
        evaluated.withColumn("kept", ~col("base_failed") & ~col("host_rejected")),
        hosts,
        priors,
    )


def url_host(url: Column | str) -> Column:
    """Return the URL's lowercase host without a leading `www.` or `m.`, or null if it has no host."""
    return regexp_replace(
        lower(try_parse_url(url, lit("HOST"))), r"^(www|m)\.(?=.*\.)", ""
    )


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of the counts used by the quality rules. Line counts exclude lines with no words."""

    def build_metrics(parsed: Column) -> Column:
        metrics = {
            "n_words": size(parsed.words),
            "word_chars": length(array_join(parsed.words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(parsed.lines) - size(array_distinct(parsed.lines)),
            "n_repeat_words": _count_repeated_words(parsed.words),
            "n_lines": size(parsed.lines),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in metrics.items())
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        struct(words(text).alias("words"), lines.alias("lines")), build_metrics
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by n-grams that occur more than once. Sorting makes duplicate n-grams adjacent."""

    def build_ngram(_: Column, start: Column) -> Column:
        phrase = concat_ws(
            " ", *(tokens[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return struct(phrase.alias("phrase"), start.alias("at"))

    def count_covered_words(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.phrase == get(ngrams, i - 1).phrase) | (
                ngram.phrase == get(ngrams, i + 1).phrase
            )

        positions = transform(
            F.filter(ngrams, is_duplicate),
            lambda x: sequence(x.at, x.at + REPEAT_WINDOW - 1),
        )
        return size(array_distinct(flatten(positions)))

    start_tokens = F.slice(
        tokens, 1, greatest(size(tokens) - REPEAT_WINDOW + 1, lit(0))
    )
    return bind_once(
        sort_array(transform(start_tokens, build_ngram)), count_covered_words
    )


def _smooth_host_rates(
    metrics: DataFrame, rules: Sequence[str]
) -> tuple[DataFrame, dict[str, BetaPrior]]:
    """Return each host's `pages`, per-rule failure counts and smoothed `<rule>_rate`, along with the fitted priors."""
    counts = [
        F.count("*").alias("pages"),
        *(count_if(rule).alias(rule) for rule in rules),
    ]
    hosts = materialise(metrics.filter(isnotnull("host")).groupBy("host").agg(*counts))
    pages = col("pages")
    moments = [
        array(avg(col(rule) / pages), var_samp(col(rule) / pages), avg(1 / pages))
        for rule in rules
    ]
    fitted = (
        BetaPrior.from_moments(*rule_moments)
        for rule_moments in hosts.agg(*moments).first()
    )
    priors = dict(zip(rules, fitted, strict=True))
    return (
        hosts.withColumns(
            {f"{rule}_rate": priors[rule].shrink(col(rule), pages) for rule in rules}
        ),
        priors,
    )
