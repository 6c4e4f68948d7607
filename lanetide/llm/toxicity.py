"""Score document toxicity from the clauses matched by `toxicity_grammar`.

Labelled data is used to learn additional insult stems, which extends the grammar to other languages and jargon, and
to calibrate the mapping from a document's total clause weight to a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    concat,
    count_if,
    explode,
    flatten,
    get,
    isnotnull,
    left,
    lit,
    log,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    sort_array,
    startswith,
    struct,
    transform,
    xxhash64,
)

from lanetide.llm.expressions import bind_once, text_or_empty
from lanetide.llm.toxicity_grammar import TOKEN_PATTERN, WORD_END, ClauseMatcher
from lanetide.runtime import materialise, ship_package

THRESHOLD = 0.3
# Intercept, clause weight and weight density coefficients. Used as the defaults, and as the prior mean when fitting.
PRIOR_COEFFICIENTS = (-4.0, 2.0, 1.25)
STEM_LENGTHS = range(4, 9)
STEM_PROBABILITIES = (1.0, 0.5, 0.25)
# Maximum stems evaluated per pass. Passes repeat over the texts not yet flagged until no new stem is selected.
MAX_CANDIDATE_STEMS = 500
# Minimum log-likelihood gain needed to select a stem: roughly the log of the number of candidates.
MIN_GAIN = 6.0

_SCORE_SCHEMA = "score double, weight double, n_words long, clauses array<struct<start: int, end: int, weight: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier that supports English by default. Use `fit` to adapt it to a labelled corpus."""

    stems: Mapping[str, float] = field(default_factory=dict)
    coefficients: Sequence[float] = PRIOR_COEFFICIENTS

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_documents: int = 10_000
    ) -> ToxicityModel:
        """Fit on a hash-based sample of at most `max_documents` texts, using `doc_id` and `toxic` from `labels`.

        Null labels and ids are ignored. Identical texts are deduplicated and treated as toxic if any label is toxic.
        """
        sample = materialise(_sample_labelled_docs(docs, labels, max_documents))
        stems = {}
        while True:
            candidates = [
                stem
                for stem in _find_candidate_stems(cls(stems).drop_toxic(sample))
                if stem not in stems
            ]
            new_stems = (
                _select_stems(candidates, cls(stems)._evidence(sample, candidates))
                if candidates
                else {}
            )
            if not new_stems:
                break
            stems |= new_stems
        return cls(
            stems,
            tuple(
                _calibrate(*_to_numpy_arrays(cls(stems)._evidence(sample, []))).tolist()
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace `toxicity`, a struct of `score` (0 to 1), `clauses`, their total `weight`, and `n_words`.

        The result depends only on the text. Null or empty text gets the lowest score, and long text is scored in full.
        All rows are preserved, empty input produces empty output, and no shuffle is needed.
        """
        ship_package(docs.sparkSession)

        @arrow_udf(_SCORE_SCHEMA)
        def score_texts(texts: pa.Array) -> pa.Array:
            matcher = ClauseMatcher(self.stems)
            clauses = []
            n_words = []
            for text in texts:
                data = text.as_py()
                clauses.append(matcher.clauses(data.decode(errors="replace")))
                n_words.append(len(data.split()))
            weights = np.array(
                [
                    sum(clause.weight for clause in doc_clauses)
                    for doc_clauses in clauses
                ],
                float,
            )
            scores = _sigmoid(
                _build_features(weights, np.array(n_words)) @ self.coefficients
            )
            clause_type = pa.struct(
                {"start": pa.int32(), "end": pa.int32(), "weight": pa.float64()}
            )
            columns = (
                scores,
                weights,
                pa.array(n_words, pa.int64()),
                pa.array(clauses, pa.list_(clause_type)),
            )
            return pa.StructArray.from_arrays(
                columns, ["score", "weight", "n_words", "clauses"]
            )

        return docs.withColumn("toxicity", score_texts(text_or_empty().cast("binary")))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows of `docs` that score below `threshold`."""
        scored = self.score(docs.select("text", struct("*").alias("document")))
        return scored.filter(F.col("toxicity.score") < threshold).select("document.*")

    def _evidence(self, sample: DataFrame, stems: Sequence[str]) -> pa.Table:
        """Collect each sampled text's label, weight, word count and stem counts (`uses`) in deterministic order."""

        @arrow_udf("array<int>")
        def count_stems(texts: pa.Array) -> pa.Array:
            return pa.array(
                [_count_stems(text, stems) for text in texts.to_pylist()],
                pa.list_(pa.int32()),
            )

        columns = (
            "digest",
            "toxic",
            "toxicity.weight",
            "toxicity.n_words",
            count_stems("text").alias("uses"),
        )
        return self.score(sample).select(*columns).toArrow().sort_by("digest")


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    valid_labels = labels.filter(isnotnull("doc_id") & isnotnull("toxic"))
    labels_by_id = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sampled_labels = labels_by_id.orderBy(xxhash64("doc_id")).limit(max_documents)
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    deduped = texts.groupBy(make_valid_utf8("text").alias("text")).agg(
        F.max("toxic").alias("toxic")
    )
    # `docs` may contain duplicate ids, so apply the limit again.
    deduped = materialise(deduped.withColumn("digest", xxhash64("text")))
    return deduped.join(
        broadcast(deduped.select("digest").orderBy("digest").limit(max_documents)),
        "digest",
    )


def _find_candidate_stems(sample: DataFrame) -> list[str]:
    """Return the stems most associated with the toxic label, ranked by likelihood ratio, longest first on ties.

    Repeated use of a stem is tested separately from its presence, since a harmless word may share a prefix with insults.
    """
    base_rate = sample.agg(avg(F.col("toxic").cast("int"))).first()[0]
    if not base_rate or base_rate == 1:
        return []

    def extract_stem_features(words: Column) -> Column:
        def encode_word(word: Column, i: Column) -> Column:
            def encode_stem(length: Column) -> Column:
                stem = left(word, length)
                is_repeat = coalesce(startswith(get(words, i - 1), stem), lit(False))
                return concat(is_repeat.cast("int").cast("string"), stem)

            return transform(lit(list(STEM_LENGTHS)), encode_stem)

        return array_distinct(flatten(transform(words, encode_word)))

    words = regexp_extract_all(lower("text"), lit(r"(?U)\w+"), 0)
    sorted_words = sort_array(
        transform(words, lambda word: concat(word, lit(WORD_END)))
    )
    counts = (
        sample.select(
            "toxic",
            explode(bind_once(sorted_words, extract_stem_features)).alias("use"),
        )
        .groupBy("use")
        .agg(count_if("toxic").alias("toxic"), count_if(~F.col("toxic")).alias("clean"))
    )
    n_toxic, n_clean = F.col("toxic"), F.col("clean")
    rate = n_toxic / (n_toxic + n_clean)
    log_ratio = n_toxic * log(rate / base_rate) + coalesce(
        n_clean * log((1 - rate) / (1 - base_rate)), lit(0)
    )
    ranked = counts.filter((n_toxic > 1) & (rate > base_rate)).orderBy(
        log_ratio.desc(), F.length("use").desc(), "use"
    )
    return list(
        dict.fromkeys(
            row.use[1:] for row in ranked.limit(MAX_CANDIDATE_STEMS).collect()
        )
    )


def _count_stems(text: str, stems: Sequence[str]) -> list[int]:
    prefixes = {stem[: STEM_LENGTHS[0]] for stem in stems}
    min_length = STEM_LENGTHS[0]
    words = (
        word + WORD_END for word in TOKEN_PATTERN.findall(text.lower() if stems else "")
    )
    counts = Counter(
        stem
        for word in words
        if word[:min_length] in prefixes
        for stem in {word[:length] for length in STEM_LENGTHS}
    )
    return [counts[stem] for stem in stems]


def _select_stems(
    candidates: Sequence[str], training_data: pa.Table
) -> dict[str, float]:
    """Run forward selection, adding the stem with the highest log-likelihood gain until none reaches `MIN_GAIN`."""
    labels, weights, n_words = _to_numpy_arrays(training_data)
    stem_counts = (
        training_data["uses"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(labels), len(candidates))
    )
    postings = {
        stem: (np.flatnonzero(col), col[col > 0])
        for stem, col in zip(candidates, stem_counts.T, strict=True)
    }
    selected = {}

    def compute_gain(candidate: tuple[str, float]) -> float:
        (rows, counts), prob = postings[candidate[0]], candidate[1]
        before, after = (
            _log_likelihood(
                labels[rows], _build_features(row_weights, n_words[rows]), coefficients
            )
            for row_weights in (weights[rows], weights[rows] + prob * counts)
        )
        return after - before

    while postings:
        coefficients = _calibrate(labels, weights, n_words)
        stem, prob = max(
            ((stem, prob) for stem in postings for prob in STEM_PROBABILITIES),
            key=compute_gain,
        )
        if compute_gain((stem, prob)) < MIN_GAIN:
            break
        rows, counts = postings[stem]
        weights[rows] += prob * counts
        selected[stem] = prob
        postings = {
            other: entry
            for other, entry in postings.items()
            if not (other.startswith(stem) or stem.startswith(other))
        }
    return selected


def _to_numpy_arrays(training_data: pa.Table) -> list[np.ndarray]:
    return [
        training_data[name].to_numpy().astype(float)
        for name in ("toxic", "weight", "n_words")
    ]


def _build_features(weights: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    per_hundred_words = 100 * weights / np.maximum(n_words, 1)
    return np.column_stack(
        [np.ones(len(weights)), np.log1p(weights), np.log1p(per_hundred_words)]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _log_likelihood(
    labels: np.ndarray, features: np.ndarray, coefficients: np.ndarray
) -> float:
    return -np.logaddexp(0, (1 - 2 * labels) * (features @ coefficients)).sum()


def _calibrate(
    labels: np.ndarray, weights: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression (damped Newton, unit normal prior), clipped so more weight never lowers a score."""
    features = _build_features(weights, n_words)
    coefficients = np.array(PRIOR_COEFFICIENTS)
    for _ in range(100):
        scores = _sigmoid(features @ coefficients)
        gradient = features.T @ (labels - scores) - (coefficients - PRIOR_COEFFICIENTS)
        step = np.linalg.solve(
            features.T * (scores * (1 - scores)) @ features + np.eye(len(gradient)),
            gradient,
        )
        coefficients += step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < 1e-9:
            break
    return np.maximum(coefficients, [-np.inf, 0, 0])
