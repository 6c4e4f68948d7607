"""Finding credentials in texts: by their known shapes, and by passing a battery of randomness tests.

Every long run of key-like characters is a candidate, and so are its parts between separators, since a key often stands
in a path or behind a prefix. A candidate is dismissed only if the tests show structure in it. With millions of them
some real keys fail a test by chance, so dismissals are controlled for false discoveries by the Benjamini-Hochberg
procedure. It runs per band of lengths, because the tests' power depends on the length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    flatten,
    floor,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    log10,
    log2,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from lanetide.llm.expressions import (
    between,
    bind_once,
    text_or_empty,
    concat_byte_spans,
    find_match_spans,
    running,
    span,
    merge_spans,
)
from lanetide.llm.randomness import run_randomness_tests

RANDOM_KIND = "random"
PLACEHOLDER = "[SECRET]"
# Evidence against randomness is a p-value in whole decibels, up to this many.
MAX_EVIDENCE = 300
# Lengths double from one band to the next, so this many hold any string.
BANDS = 32

# The signs that a key may hold beside letters and digits, by its encoding.
_KEY_SYMBOLS = ("", "+/", "_-")
# A word, a version or a short number, as paths and prefixes are made of.
_IDENTIFIER_PATTERN = "(?:[A-Z]?[a-z]{0,24}[0-9]{0,2}|[A-Z]{2,12}|[0-9]{3,12})"


@dataclass(frozen=True)
class SecretPattern:
    """A pattern whose matches count if the given group of theirs is long enough."""

    pattern: str
    min_length: int
    group: int = 0


# The known shapes, in the order in which findings with the same start are listed.
SECRET_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        group=2,
    ),
    "access": SecretPattern(r"AKIA[A-Z0-9]{14,}", 18),
    "hex": SecretPattern(r"[0-9a-f]{16,}", 16),
}
SECRET_KINDS = (*SECRET_PATTERNS, RANDOM_KIND)


@dataclass(frozen=True)
class SecretScanner:
    """Finds and redacts secrets with built-in functions only, and without a shuffle of texts.

    `false_discovery_rate` is the share of dismissed candidates that may really be random, for the shortest band of
    lengths. It halves whenever the length doubles: long structured tokens fail the tests by a wide margin, so less
    risk of dismissing a key need be taken. Until `fit` has seen a corpus, each candidate is judged as if it were
    the only one.
    """

    min_length: int = 20
    false_discovery_rate: float = 0.05
    dismissed_from: Mapping[int, int] = field(default_factory=dict)

    def fit(self, docs: DataFrame) -> SecretScanner:
        """Set each band's threshold from all candidates of `docs`. Only a histogram of fixed size is collected."""
        runs = docs.select(
            explode(
                regexp_extract_all(text_or_empty(), lit(self._run_of("+/_-")), 0)
            ).alias("run")
        )
        tokens = runs.select(explode(self._candidates(col("run")).text).alias("token"))
        graded = tokens.select(
            self._band(col("token")).alias("band"),
            _evidence(col("token")).alias("evidence"),
        )
        histograms = defaultdict(dict)
        for band, evidence, count in (
            graded.groupBy("band", "evidence").count().collect()
        ):
            if evidence is not None:
                histograms[band][evidence] = count
        return replace(
            self,
            dismissed_from={
                band: self._step_up(band, each) for band, each in histograms.items()
            },
        )

    def find(
        self, text: Column | str = "text", measure: Callable[[Column], Column] = length
    ) -> Column:
        """The findings as spans of code points with their `kind`, by start and then in the order of `KINDS`.

        Findings of different kinds may overlap. A null or empty text has none.
        """

        def of_kind(kind: str, found: Column) -> Column:
            rank = lit(SECRET_KINDS.index(kind)).alias("rank")
            return transform(
                found,
                lambda match: struct(
                    match.start.alias("start"), rank, match.end.alias("end")
                ),
            )

        def of_shape(kind: str, shape: SecretPattern) -> Column:
            def is_long_enough(match: Column) -> Column:
                return (
                    length(regexp_extract(match.text, shape.pattern, shape.group))
                    >= shape.min_length
                )

            return of_kind(
                kind,
                F.filter(
                    find_match_spans(text_or_empty(text), shape.pattern, measure),
                    is_long_enough,
                ),
            )

        def random_parts(run: Column) -> Column:
            parts = merge_spans(
                F.filter(
                    self._candidates(run.text),
                    lambda each: self._looks_random(each.text),
                )
            )
            return transform(
                parts, lambda part: span(run.start + part.start, run.start + part.end)
            )

        random = flatten(
            transform(
                find_match_spans(text_or_empty(text), self._run_of("+/_-"), measure),
                random_parts,
            )
        )
        found = concat(
            *map(of_shape, SECRET_PATTERNS, SECRET_PATTERNS.values()),
            of_kind(RANDOM_KIND, random),
        )
        kinds = lit(list(SECRET_KINDS))
        return transform(
            sort_array(found),
            lambda each: span(each.start, each.end, kind=kinds[each.rank]),
        )

    def redact(
        self, text: Column | str = "text", placeholder: str = PLACEHOLDER
    ) -> Column:
        """The text with `placeholder` for each run of findings that touch or overlap. Null stays null."""

        def cut(valid: Column) -> Column:
            def kept(found: Column) -> Column:
                reaches = running(found.end, greatest)
                ascending = zip_with(
                    found, reaches, lambda each, reach: span(each.start, reach)
                )
                stretches = between(ascending, octet_length(valid))
                return F.filter(
                    stretches,
                    lambda each, at: (each.end > each.start) | at.isin(0, size(found)),
                )

            return concat_byte_spans(
                valid, bind_once(self.find(valid, octet_length), kept), placeholder
            )

        return when(isnotnull(text), bind_once(make_valid_utf8(text), cut))

    def _run_of(self, signs: str) -> str:
        return f"[A-Za-z0-9{signs}]{{{self.min_length},}}"

    def _candidates(self, run: Column) -> Column:
        """A run's long spans that one encoding can write, and what is left of it without names at either end."""

        def without_names(ends: Column) -> Column:
            start, end = ends[0], length(run) - ends[1]
            return array(span(start, end, text=substring(run, start + 1, end - start)))

        names = (
            f"^(?>{_IDENTIFIER_PATTERN}[+/_-]){{0,32}}",
            f"(?>[+/_-]{_IDENTIFIER_PATTERN}(?![A-Za-z0-9])){{1,32}}$",
        )
        core = bind_once(
            array(*(length(regexp_extract(run, pattern, 0)) for pattern in names)),
            without_names,
        )
        spans = concat(
            core,
            *(find_match_spans(run, self._run_of(signs)) for signs in _KEY_SYMBOLS),
        )

        def distinct(ordered: Column) -> Column:
            def is_new(each: Column, at: Column) -> Column:
                return (each.end - each.start >= self.min_length) & ~each.eqNullSafe(
                    get(ordered, at - 1)
                )

            return F.filter(ordered, is_new)

        return bind_once(sort_array(spans), distinct)

    def _band(self, token: Column) -> Column:
        return log2(length(token) / self.min_length).cast("int")

    def _looks_random(self, token: Column) -> Column:
        thresholds = [
            self.dismissed_from.get(band) or self._step_up(band, {MAX_EVIDENCE: 1})
            for band in range(BANDS)
        ]
        return _evidence(token) < lit(thresholds)[self._band(token)]

    def _step_up(self, band: int, histogram: Mapping[int, int]) -> int:
        """The least evidence that the Benjamini-Hochberg procedure dismisses in a band."""
        level = self.false_discovery_rate / 2**band
        candidates = sum(histogram.values())
        dismissed = candidates
        for evidence in range(MAX_EVIDENCE):
            if _evidence_to_p_value(evidence) <= level * max(dismissed, 1) / candidates:
                return evidence
            dismissed -= histogram.get(evidence, 0)
        return MAX_EVIDENCE


def scan_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Add or replace `secrets`, the findings of a scanner fitted to `docs`.

    Every row stays, repeated ones too. A null text has no findings, a long one is searched whole, and an empty table
    stays empty.
    """
    return docs.withColumn("secrets", scanner.fit(docs).find())


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """`docs` with what `scan_secrets` finds replaced in `text`."""
    return docs.withColumn("text", scanner.fit(docs).redact())


def _evidence(token: Column) -> Column:
    """Rounded down, so that the p-value it stands for is never too small. Null for a token of no encoding."""
    return floor(
        -10
        * log10(
            run_randomness_tests(token).p_value + _evidence_to_p_value(MAX_EVIDENCE)
        )
    ).cast("int")


def _evidence_to_p_value(evidence: int) -> float:
    return 10 ** (-evidence / 10)
