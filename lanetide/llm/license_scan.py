"""Approximate matching of license names and notices by diagonal voting.

A word k-gram at position i in a document and position j in a template votes for diagonal i - j. An exact copy of the
template puts all its votes on one diagonal, and each inserted or deleted word shifts later votes to an adjacent one.
Nearby diagonals are therefore merged into bands, and only bands with enough votes are aligned with the template.

There are no false negatives: e edits affect at most k * e of a template's k-grams and spread the rest over at most
e + 1 diagonals (Jokinen and Ukkonen, 1991), and k is chosen per template so that some k-grams always stay intact.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_repeat,
    array_size,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    lag,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lanetide.llm.documents import IDENTITY_COLUMNS, annotate, identity_columns, project
from lanetide.llm.expressions import bind_once, text_or_empty, lower_ascii
from lanetide.llm.license_templates import build_default_templates
from lanetide.operators.key_filter import KeyBloomFilter
from lanetide.operators.lookup import Lookup, support_aggregate
from lanetide.runtime import frugally, materialise_columns, ship_package

# Runs of letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GRAM_WORDS = 3
# Score smoothing: count this many extra unmatched words per match, so that a bare name ranks below a full notice.
DOUBT_WORDS = 2

_MATCHES_SCHEMA = "array<struct<start: int, end: int, label: string, kind: string, edits: int, template_words: int>>"


class LicenseMatch(NamedTuple):
    start: int
    end: int
    label: str
    kind: str
    edits: int
    template_words: int

    @property
    def agreement(self) -> int:
        return self.template_words - 2 * self.edits


def scan_licenses(
    docs: DataFrame, templates: DataFrame | None = None, gram_words: int = GRAM_WORDS
) -> DataFrame:
    """Detect licenses in each document, adding or replacing `n_words`, `licenses` and `license_score`.

    `templates` has `label`, `kind`, `text` and `edit_percent`, the percentage of its words that may be substituted,
    deleted or inserted. It defaults to `build_default_templates`. Matching ignores ASCII case, punctuation and line
    breaks. Templates without a label or words are skipped, and a null percentage is treated as 0.

    `licenses` lists each `LicenseMatch` in order, with zero-based word offsets. An inexact match is dropped if a
    better one covers its midpoint, so that a notice does not also match near-duplicate templates. `license_score` is
    the highest smoothed fraction of matching words. It is always below 1, and 0 if there is no match.

    All rows are preserved, including duplicates and rows without an id. Null and empty texts have no words, long
    texts are not truncated, and empty input gives an empty result. `docs` is scanned twice.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with frugally(spark):
        template_lookup = _build_template_lookup(
            build_default_templates(spark) if templates is None else templates,
            gram_words,
        )
        candidates = materialise_columns(
            _find_candidate_bands(
                _count_diagonal_votes(docs, template_lookup), template_lookup
            )
        )

    def add_matches(df: DataFrame) -> DataFrame:
        # Only texts that may have a candidate band need to be carried through the join.
        pruned_columns = {
            "n_words": regexp_count("text", lit(WORD_PATTERN)),
            "text": when(col("voted"), col("text")),
        }
        df = (
            KeyBloomFilter(candidates, IDENTITY_COLUMNS)
            .marked(df, "voted")
            .withColumns(pruned_columns)
        )
        return df.join(candidates, list(IDENTITY_COLUMNS), "left").withColumn(
            "licenses", _verify_candidates("text", "bands")
        )

    scores = transform(
        "licenses",
        lambda match: 1
        - (match.edits + DOUBT_WORDS) / (match.template_words + DOUBT_WORDS),
    )
    outputs = {
        "n_words": col("n_words").cast("long"),
        "licenses": col("licenses"),
        "license_score": coalesce(array_max(scores), lit(0.0)),
    }
    return annotate(
        docs, {**identity_columns(), "text": text_or_empty()}, add_matches, outputs
    )


def _tokenize(text: Column | str) -> Column:
    return regexp_extract_all(lower_ascii(text_or_empty(text)), lit(WORD_PATTERN), 0)


def _gram_hashes(words: Column, widths: Collection[int]) -> Column:
    """Return the cyclic polynomial hash of the k-gram at every position, for each width in ascending order.

    K-grams that run past the end are null. Each hash extends the (k-1)-gram hash, so each word is hashed only once.
    """

    def extend_hash(gram_hash: Column, word_hash: Column) -> Column:
        return (
            shiftleft(gram_hash, 1)
            .bitwiseOR(shiftrightunsigned(gram_hash, 63))
            .bitwiseXOR(word_hash)
        )

    def build_from_width(grams: Column, width: int, hashes: Column) -> Column:
        current = array(*([grams] if width in widths else []))
        if width >= max(widths):
            return current
        extended = zip_with(
            grams, F.slice(hashes, width + 1, size(hashes)), extend_hash
        )
        return concat(
            current,
            bind_once(
                extended,
                lambda next_grams: build_from_width(next_grams, width + 1, hashes),
            ),
        )

    return bind_once(
        transform(words, lambda word: xxhash64(word)),
        lambda hashes: build_from_width(hashes, 1, hashes),
    )


def _build_template_lookup(templates: DataFrame, gram_words: int) -> Lookup:
    """Build a lookup of normalised text (`wording`), word count (`size`), max edits (`slack`) and k-gram `width`."""
    tokenized = templates.select(
        "label",
        text_or_empty("kind").alias("kind"),
        "edit_percent",
        _tokenize("text").alias("words"),
    )
    normalised = tokenized.where("label IS NOT NULL AND size(words) > 0").selectExpr(
        "label",
        "kind",
        "array_join(words, ' ') AS wording",
        "size(words) AS size",
        "int(least(greatest(size * edit_percent DIV 100, 0), size - 1)) AS slack",
        f"int(least(size DIV (slack + 1), {gram_words})) AS width",
    )
    grouped = normalised.groupBy(
        xxhash64(*normalised.columns).alias("template"), *normalised.columns
    )
    return Lookup.build(grouped.agg(support_aggregate()), ["template"])


def _count_diagonal_votes(docs: DataFrame, template_lookup: Lookup) -> DataFrame:
    """Count the `votes` per document, `template` and `diagonal`."""
    widths = [
        row.width for row in template_lookup.table.select("width").distinct().collect()
    ] or [1]
    template_grams = _gram_hashes(split("wording", " "), range(1, max(widths) + 1))[
        col("width") - 1
    ]
    positions = template_lookup.table.select(
        "template", posexplode(template_grams).alias("start", "gram")
    ).dropna()
    postings = collect_list(struct("template", "start"))
    index = Lookup.build(
        positions.groupBy("gram").agg(
            postings.template.alias("template"),
            postings.start.alias("start"),
            support_aggregate(),
        ),
        ["gram"],
    )

    texts = project(docs, {**identity_columns(), "text": col("text")})
    grams_by_width = texts.select(
        *IDENTITY_COLUMNS,
        explode(_gram_hashes(_tokenize("text"), widths)).alias("grams"),
    )
    doc_grams = grams_by_width.select(
        *IDENTITY_COLUMNS, posexplode("grams").alias("place", "gram")
    )
    if not index.fits_broadcast:
        doc_grams = materialise_columns(
            KeyBloomFilter(index.table, index.keys).possible(doc_grams)
        )
    hits = index.attach(doc_grams).dropna(subset="template")
    pairs = hits.select(
        *IDENTITY_COLUMNS, "place", inline(arrays_zip("template", "start"))
    )
    return pairs.groupBy(
        *IDENTITY_COLUMNS, "template", expr("place - start AS diagonal")
    ).agg(count("*").alias("votes"))


def _find_candidate_bands(votes: DataFrame, template_lookup: Lookup) -> DataFrame:
    """Return each document's candidate `bands`: a template and the word range from `start` to `end` to verify."""
    template_sizes = Lookup.of_stored(
        template_lookup.table.drop("label", "kind", "wording"), template_lookup.keys
    )
    window = Window.partitionBy(*IDENTITY_COLUMNS, "template").orderBy("diagonal")
    is_new_band = col("diagonal") - lag("diagonal").over(window) > col("slack")
    banded_votes = (
        template_sizes.attach(votes)
        .withColumn("apart", is_new_band)
        .withColumn("band", count_if("apart").over(window))
    )
    bands = banded_votes.groupBy(*IDENTITY_COLUMNS, "template", "band").agg(
        expr("greatest(min(diagonal - slack), 0) AS start"),
        expr("max(diagonal + size + slack) AS end"),
        expr("sum(votes) > max(size - width * (slack + 1)) AS elected"),
    )
    band = struct("start", "end", "label", "kind", "wording", "slack")
    return (
        template_lookup.attach(bands.where("elected"))
        .groupBy(*IDENTITY_COLUMNS)
        .agg(collect_list(band).alias("bands"))
    )


def _verify_candidates(text_col: str, bands_col: str) -> Column:
    """Return a document's verified matches. Only the words within its bands are sent to the Python UDF."""
    return_type = DataType.fromDDL(_MATCHES_SCHEMA)

    @arrow_udf(return_type)
    def align(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_match_bands(doc_bands.as_py() or []) for doc_bands in batch],
            to_arrow_type(return_type),
        )

    def with_words(band: Column, words: Column) -> Column:
        return band.withField(
            "seen",
            array_join(F.slice(words, band.start + 1, band.end - band.start), " "),
        )

    # The repeated elements share one array. `bind_once` would nest lambdas, which Spark cannot pass to a Python UDF.
    shared_words = array_repeat(_tokenize(text_col), array_size(bands_col))
    return align(
        when(isnotnull(bands_col), zip_with(bands_col, shared_words, with_words))
    )


def _match_bands(bands: Sequence[Mapping]) -> list[LicenseMatch]:
    matches = set()
    for band in bands:
        template = band["wording"].split(" ")
        offset = band["start"]
        for start, end, edits in _find_approximate_matches(
            template, band["seen"].split(" "), band["slack"]
        ):
            matches.add(
                LicenseMatch(
                    offset + start,
                    offset + end,
                    band["label"],
                    band["kind"],
                    edits,
                    len(template),
                )
            )
    if any(match.edits for match in matches):
        best_agreement = np.empty(max(match.end for match in matches), np.int32)
        for match in sorted(matches, key=lambda match: match.agreement):
            best_agreement[match.start : match.end] = match.agreement
        matches = [
            m
            for m in matches
            if not m.edits or best_agreement[(m.start + m.end) // 2] <= m.agreement
        ]
    return sorted(matches)


def _find_approximate_matches(
    template: Sequence[str], words: Sequence[str], max_edits: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, end, edits) for the best span in each run of consecutive end positions within `max_edits`.

    Evaluates the edit distance recurrence of Sellers (1980) row by row. Each cost encodes the number of edits, with
    the span length in words as a tie-breaker.
    """
    vocabulary = {word: word_id for word_id, word in enumerate(template)}
    word_ids = np.array([vocabulary.get(word, -1) for word in words])
    edit_cost = len(words) + 1
    insertion_costs = np.arange(len(words) + 1) * (edit_cost + 1)
    costs = np.zeros_like(insertion_costs)
    for word in template:
        next_costs = costs + edit_cost
        next_costs[1:] = np.minimum(
            next_costs[1:], costs[:-1] + 1 + edit_cost * (word_ids != vocabulary[word])
        )
        costs = np.minimum.accumulate(next_costs - insertion_costs) + insertion_costs
    edits, lengths = np.divmod(costs, edit_cost)
    ends = np.flatnonzero(edits <= max_edits)
    for run in filter(len, np.split(ends, np.flatnonzero(np.diff(ends) > 1) + 1)):
        end = int(run[edits[run].argmin()])
        yield end - int(lengths[end]), end, int(edits[end])
