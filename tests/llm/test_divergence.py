import re
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import permutations
from random import Random

import pytest
from pyspark.sql.functions import greatest, lit

from lanetide.llm.divergence import SourceProfiles
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_words, with_conflicting_columns

SCHEMA = "text string, lang string, source string"
MIN_DOCUMENTS = 3


def corpus():
    """Generate a synthetic corpus with edge cases.

    Includes a skewed source, a source with no terms, a language where no term reaches `MIN_DOCUMENTS`,
    and a language with a single source.
    """
    rng = Random(1)
    vocabulary = [*generate_words(rng, 700), "The", "THE", "É", "é", "😀", "ｗ", "x1y"]
    weights = [1 / rank for rank in range(len(vocabulary), 0, -1)]
    sources = [None, "", "é", "Z", "😀", "ｗ", *"abc", *["heavy"] * 5]

    def sample_text(num_words):
        return " ".join(rng.choices(vocabulary, weights, k=num_words))

    rows = [
        (sample_text(rng.randrange(6000)), lang, rng.choice(sources))
        for lang in ["en", "en", None] * 50
    ]
    rows += (
        [(text, "en", "odd") for text in EDGE_CASE_TEXTS]
        + [rows[0]] * 3
        + [(sample_text(100_000), "en", "a")]
    )
    rows += [
        (None, "en", "silent"),
        ("", "en", "mute"),
        ("rare", "de", "a"),
        (None, "de", "b"),
    ]
    return rows + [("alone", "fr", "a")] * 4


class ReferenceTermStats:
    """Pure-Python reference for each source's count and relative frequency of every vocabulary term."""

    def __init__(self, rows, smoothing=5):
        counts = defaultdict(lambda: defaultdict(Counter))
        doc_freqs = defaultdict(Counter)
        for text, lang, source in rows:
            lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
            terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowercased)
            counts[lang or ""][source or ""].update(terms)
            doc_freqs[lang or ""].update(set(terms))
        self.counts, self.smoothing = counts, smoothing
        self.kept = {
            lang: [term for term, n in doc_freqs[lang].items() if n >= MIN_DOCUMENTS]
            for lang in counts
        }
        self.pairs = [
            (lang, *pair) for lang in counts for pair in permutations(counts[lang], 2)
        ]

    def shares(self, lang, source=None):
        counts = (
            sum(self.counts[lang].values(), Counter())
            if source is None
            else self.counts[lang][source]
        )
        total = sum(counts[term] + self.smoothing for term in self.kept[lang])
        return {
            term: 1 + 10**9 * (counts[term] + self.smoothing) // total
            for term in self.kept[lang]
        }

    def distances(self, cost_fn):
        return [
            (
                lang,
                source,
                other,
                sum(
                    map(
                        cost_fn,
                        self.shares(lang, source).values(),
                        self.shares(lang, other).values(),
                    )
                ),
            )
            for lang, source, other in self.pairs
        ]


def rank_within_source(rows):
    ranks = Counter()
    for lang, source, item, value in sorted(
        rows, key=lambda row: (-row[3], row[2].encode())
    ):
        ranks[lang, source] += 1
        yield lang, source, item, value, ranks[lang, source]


@pytest.fixture(scope="module")
def expected():
    return ReferenceTermStats(corpus())


@pytest.fixture(scope="module")
def profiles(table):
    docs = with_conflicting_columns(table(corpus(), SCHEMA)).selectExpr(
        "*", "1 AS term", "2 AS count"
    )
    return SourceProfiles.of(docs.repartition(3), MIN_DOCUMENTS)


@pytest.mark.parametrize(("terms", "sources"), [(10_000, 32), (40, 3)])
def test_joint_tables_match_reference_regardless_of_tile_size(
    profiles, expected, terms, sources
):
    joint_counts = Counter(
        (
            lang,
            source,
            other,
            expected.counts[lang][source][term],
            expected.counts[lang][other][term],
        )
        for lang, source, other in expected.pairs
        for term in expected.kept[lang]
    )
    joint_df = replace(profiles, tile_terms=terms, tile_sources=sources).joint_tables()
    assert sorted(map(tuple, joint_df.collect())) == sorted(
        (*key, count) for key, count in joint_counts.items()
    )


def test_distances_sum_over_full_vocabulary(profiles, expected):
    assert_same_rows(
        profiles.distances().collect(),
        rank_within_source(expected.distances(lambda p, q: abs(p - q))),
    )
    asymmetric_df = profiles.distances(lambda p, q: greatest(p - 2 * q, lit(0)))
    assert_same_rows(
        asymmetric_df.collect(),
        rank_within_source(expected.distances(lambda p, q: max(p - 2 * q, 0))),
    )


def test_distinctive_terms_are_ranked_by_excess_over_language_baseline(
    profiles, expected
):
    overrepresented = []
    for lang, sources in expected.counts.items():
        baseline = expected.shares(lang)
        for source, counts in sources.items():
            excess = {
                term: share - baseline[term]
                for term, share in expected.shares(lang, source).items()
            }
            overrepresented += [
                (lang, source, term, value)
                for term, value in excess.items()
                if value > 0 and counts[term]
            ]
    assert_same_rows(
        profiles.distinctive_terms(40).collect(),
        (row for row in rank_within_source(overrepresented) if row[4] <= 40),
    )


def test_shares_stay_exact_beyond_int64_range_without_broadcast(large_table):
    rows = [("a a b", "en", "x"), ("a b b b", "en", "y"), ("b a", "en", "y")]
    profiles = SourceProfiles.of(
        large_table(rows, SCHEMA), MIN_DOCUMENTS, smoothing=10**11
    )
    assert_same_rows(
        profiles.distances().collect(),
        rank_within_source(
            ReferenceTermStats(rows, 10**11).distances(lambda p, q: abs(p - q))
        ),
    )
