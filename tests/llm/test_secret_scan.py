"""Secret scan tests. All keys and passwords are synthetic."""

import math
import re
from collections import Counter
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import col

from lanetide.llm.randomness import ALPHABETS, RANDOMNESS_TESTS, run_randomness_tests
from lanetide.llm.secret_scan import (
    RANDOM_KIND,
    SecretScanner,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
NON_RANDOM_TOKENS = [
    "internationalisierungsbeauftragter",
    "AbstractSingletonProxyFactoryBean",
    "usr/local/share/applications/viewer",
    "MAXIMUM_NUMBER_OF_OPEN_CONNECTIONS",
    "ghijklmnopqrstuvwxyz0123456789",
    "x1y2x1y2x1y2x1y2x1y2x1y2",
    "-" * 40,
]


def plain_findings(text):
    findings = [
        (match.start(), rank, match.end(), kind)
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [
        {"start": start, "end": end, "kind": kind}
        for start, _, end, kind in sorted(findings)
    ]


def generate_fuzz_texts(rng, n_texts, n_fragments):
    fragments = [
        "token",
        "API_KEY",
        "Secret",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "QRS7TUV",
        "0123abcd",
    ]
    fragments += ["ſecret=", "😀", "\n", "."]
    return [
        "".join(
            rng.choices(
                fragments, [2, 1, 1, 3, 1, 1, 2, 2, 3, 6, 1, 1, 1, 1], k=n_fragments
            )
        )
        for _ in range(n_texts)
    ]


def test_pattern_findings_match_reference_regexes(spark):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "token=secret: abcdefghijklmnop",
        *generate_fuzz_texts(rng, 200, 40),
        *generate_fuzz_texts(rng, 1, 100_000),
    ]
    rows = collect_sorted_by_id(
        scan_secrets(with_conflicting_columns(documents(spark, texts)))
    )
    pattern_findings = [
        [finding for finding in row["secrets"] if finding["kind"] != RANDOM_KIND]
        for row in rows
    ]
    assert pattern_findings == list(map(plain_findings, texts))
    assert {finding["kind"] for row in rows for finding in row["secrets"]} >= set(
        REFERENCE_RULES
    )
    assert preserves_conflicting_columns(rows)


def test_redaction_replaces_exactly_the_detected_spans(spark):
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, *generate_fuzz_texts(Random(3), 100, 30)]
    )
    for scanned, redacted in zip(
        collect_sorted_by_id(scan_secrets(docs)),
        collect_sorted_by_id(redact_secrets(docs)),
        strict=True,
    ):
        secret_offsets = {
            i
            for finding in scanned["secrets"]
            for i in range(finding["start"], finding["end"])
        }
        masked_text = "".join(
            "\a" if i in secret_offsets else char
            for i, char in enumerate(scanned["text"] or "")
        )
        assert redacted["text"] == (
            None if scanned["text"] is None else re.sub("\a+", "[SECRET]", masked_text)
        )


def test_flags_random_keys_but_not_structured_tokens(spark):
    rng = Random(4)
    keys = [
        "".join(rng.choices(alphabet, k=k))
        for alphabet in ALPHABETS.values()
        for k in [24, 44, 100] * 20
    ]
    rows = collect_sorted_by_id(
        scan_secrets(
            documents(
                spark, (f"see {token} here" for token in keys + NON_RANDOM_TOKENS * 30)
            )
        )
    )
    flagged = [
        any(finding["kind"] == RANDOM_KIND for finding in row["secrets"])
        for row in rows
    ]
    assert sum(flagged[: len(keys)]) > 0.97 * len(keys)
    assert not any(flagged[len(keys) :])


def test_redacts_keys_in_urls_paths_and_prefixed_tokens(spark):
    rng = Random(5)
    templates = [
        "https://example.com/api_v2/{}",
        "/services/incoming/webhooks/{}",
        "é made_up_{}",
        "my-app/{}/a_b.txt",
    ]
    keys = [
        "".join(rng.choices(ALPHABETS[name], k=40))
        for name in ["base62", "base64", "base64url", "base32"] * 25
    ]
    benign_texts = [
        template.format(token) for template in templates for token in NON_RANDOM_TOKENS
    ]
    rows = collect_sorted_by_id(
        redact_secrets(
            documents(
                spark,
                [template.format(key) for template in templates for key in keys]
                + benign_texts,
            )
        )
    )
    for start in range(0, 400, 100):
        redacted = zip(keys, rows[start : start + 100], strict=True)
        assert (
            sum(
                any(key[i : i + 12] in row["text"] for i in range(29))
                for key, row in redacted
            )
            <= 10
        )
    assert [row["text"] for row in rows[400:]] == benign_texts


def reference_p_values(token, alphabet):
    def chi_squared_p_value(categorize):
        category_sizes = Counter(map(categorize, alphabet))
        observed = Counter(map(categorize, token))
        expected = {
            key: category_size * len(token) / len(alphabet)
            for key, category_size in category_sizes.items()
        }
        x = (
            sum((observed[key] - mean) ** 2 / mean for key, mean in expected.items())
            / 2
        )
        a = (len(category_sizes) - 1) / 2
        return (
            1
            - sum(
                math.exp((a + n) * math.log(x) - x - math.lgamma(a + n + 1))
                for n in range(500)
            )
            if x
            else 1
        )

    size = len(alphabet)
    adjacent_pairs = list(pairwise(map(alphabet.index, token)))
    median_crossings = sum((a < size / 2) != (b < size / 2) for a, b in adjacent_pairs)
    covariance = sum(
        (a - (size - 1) / 2) * (b - (size - 1) / 2) for a, b in adjacent_pairs
    )
    scores = max(abs(2 * median_crossings - len(adjacent_pairs)) - 1, 0), abs(
        covariance
    ) * 12 / (size**2 - 1)
    tail_probs = (
        math.erfc(score / math.sqrt(2 * len(adjacent_pairs))) for score in scores
    )
    return (
        chi_squared_p_value(str),
        chi_squared_p_value(
            lambda char: (char.isdigit(), char.isupper(), char.islower())
        ),
        *tail_probs,
    )


def test_p_values_match_exact_distributions(spark):
    rng = Random(6)
    tokens = [
        "".join(rng.choices(ALPHABETS[name], k=k))
        for name in ("base62", "base64")
        for k in range(24, 124)
    ]
    for token, result in (
        documents(spark, tokens)
        .select("text", run_randomness_tests(col("text")))
        .collect()
    ):
        actual = [result[name] for name in RANDOMNESS_TESTS]
        expected = reference_p_values(token, ALPHABETS[result.encoding])
        assert actual[:2] == pytest.approx(expected[:2], abs=0.015)
        assert actual[2:] == pytest.approx(expected[2:], rel=0.004)


@pytest.mark.parametrize(
    ("token", "encoding", "failed"),
    [
        ("0f0f00ff0fff000f0ff0f00f", "hex", "symbol_uniformity"),
        ("thequickbrownfoxjumpsover", "base62", "class_uniformity"),
        ("7A8B9C6D5E4F38291A0B7C6D", "upper_hex", "runs"),
        ("234567ABCDEFGHIJKLMNOPQRSTUVWXYZ", "base32", "serial_correlation"),
    ],
)
def test_each_randomness_test_detects_its_target_pattern(
    spark, token, encoding, failed
):
    result = (
        documents(spark, [token]).select(run_randomness_tests(col("text"))).first()[0]
    )
    assert result.encoding == encoding
    assert result[failed] < 0.01


def test_thresholds_follow_benjamini_hochberg_procedure():
    scanner = SecretScanner(false_discovery_rate=0.05)
    # 50 of 100 p-values at 0.01 fall below 0.05 * 50 / 100 and are rejected as non-random; a single one is not.
    assert (
        scanner._step_up(0, {0: 50, 20: 50}) <= 20 < scanner._step_up(0, {0: 99, 20: 1})
    )
    assert scanner._step_up(2, {0: 50, 20: 50}) > 20
