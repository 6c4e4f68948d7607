"""License scan tests. All documents and edits to the license notices are synthetic."""

import re
from random import Random

import pytest

from lanetide.llm.license_scan import scan_licenses
from lanetide.llm.license_templates import NOTICES, PHRASES, TEMPLATE_SCHEMA
from lanetide.runtime import small_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

LONG_NOTICES = [(label, text) for label, text in NOTICES if len(text.split()) >= 10]


def words_of(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def prefix_edit_distances(template, words):
    """Return the edit distance between `template` and each prefix of `words`."""
    row = list(range(len(words) + 1))
    for template_word in template:
        prev_row, row = row, [row[0] + 1]
        for i, word in enumerate(words):
            row.append(
                min(
                    prev_row[i] + (word != template_word),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return row


def min_edit_distance(template, words):
    window_size = 2 * len(template)
    return min(
        min(prefix_edit_distances(template, words[i : i + window_size]))
        for i in range(len(words) + 1)
    )


def labels(row):
    return {match["label"] for match in row["licenses"]}


def test_finds_every_phrase_occurrence(spark):
    rng = Random(1)
    fragments = [
        "GNU",
        "general",
        "Public",
        "license",
        "LICENSE",
        "apache",
        "cc",
        "BY",
        "mit",
        "mİt",
        "licenseé",
        "9",
    ]
    fragments += list(PHRASES.values())
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice([*" \n-_\xa0", ""]) for _ in range(n)
        )
        for n in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "cc by " * 3000,
        f"{generate_text(rng, 50_000)} MIT License",
    ]
    for text, row in zip(
        texts, collect_sorted_by_id(scan_licenses(documents(spark, texts))), strict=True
    ):
        words = words_of(text)
        expected = [
            (start, label)
            for label, phrase in zip(
                PHRASES, map(words_of, PHRASES.values()), strict=True
            )
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
        phrase_matches = [
            (match["start"], match["label"])
            for match in row["licenses"]
            if match["kind"] == "phrase"
        ]
        assert phrase_matches == sorted(expected)
        assert row["n_words"] == len(words)
        assert (
            (0 < row["license_score"] < 1)
            if row["licenses"]
            else row["license_score"] == 0
        )


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_candidate_voting_finds_spans_within_max_edit_distance(request, session):
    spark = request.getfixturevalue(session)
    rng = Random(2)
    # Templates use small, disjoint vocabularies, so chance matches are common but templates never compete.
    template_specs = {
        "a": (12, 25),
        "b": (5, 20),
        "c": (20, 10),
        "d": (3, 40),
        "e": (4, 0),
    }
    templates = {
        label: [f"{label}{rng.randrange(5)}" for _ in range(size)]
        for label, (size, _) in template_specs.items()
    }
    cases = []
    for label, template in [*templates.items()] * 30:
        prefix, suffix = (
            " ".join(rng.choices(template, k=rng.randrange(8))) for _ in range(2)
        )
        cases.append(
            (
                label,
                f"{prefix} {apply_random_edits(rng, ' '.join(template), rng.randrange(7))} {suffix}",
            )
        )
    template_rows = [
        (label, "notice", " ".join(templates[label]), percent)
        for label, (_, percent) in template_specs.items()
    ]
    scanned_df = scan_licenses(
        documents(spark, [text for _, text in cases]),
        small_table(spark, template_rows, TEMPLATE_SCHEMA),
    )

    edit_margins = set()
    for (label, text), row in zip(cases, collect_sorted_by_id(scanned_df), strict=True):
        words = words_of(text)
        max_edits = template_specs[label][0] * template_specs[label][1] // 100
        min_distance = min_edit_distance(templates[label], words)
        assert min((match["edits"] for match in row["licenses"]), default=None) == (
            min_distance if min_distance <= max_edits else None
        )
        for match in row["licenses"]:
            assert (
                prefix_edit_distances(
                    templates[label], words[match["start"] : match["end"]]
                )[-1]
                == match["edits"]
            )
        edit_margins.add(min(min_distance, max_edits + 1) - max_edits)
    assert {-1, 0, 1} <= edit_margins


def test_notice_is_not_labeled_as_a_similar_license(spark):
    rng = Random(3)
    texts = [
        f"{generate_text(rng, 20)}\n# {text}\n{generate_text(rng, 20)}"
        for _, text in LONG_NOTICES
    ]
    reworded = [re.sub(r"# (\S+ \S+) ", r"# \1 hereby\n# ", text) for text in texts]
    rows = collect_sorted_by_id(scan_licenses(documents(spark, texts + reworded)))
    assert list(map(labels, rows)) == [{label} for label, _ in LONG_NOTICES] * 2
    assert all(
        rows[i]["license_score"] > rows[i + len(texts)]["license_score"]
        for i in range(len(texts))
    )


def test_matches_each_repeated_notice_and_ignores_scattered_words(spark):
    notice = dict(LONG_NOTICES)["bsd"]
    n_words = len(words_of(notice))
    scattered_text = notice.replace(",", f" {generate_text(Random(4), 9)} ")
    repeated_row, scattered_row = collect_sorted_by_id(
        scan_licenses(documents(spark, [f"{notice} " * 3, scattered_text]))
    )
    spans = [(match["start"], match["end"]) for match in repeated_row["licenses"]]
    assert spans == [(0, n_words), (n_words, 2 * n_words), (2 * n_words, 3 * n_words)]
    assert scattered_row["licenses"] == []


def test_handles_edge_case_rows_and_templates(table):
    rows = [
        (None, "CC BY"),
        (None, None),
        (1, "MIT license"),
        (1, "MIT license"),
        (1, "no mit"),
    ]
    docs = with_conflicting_columns(table(rows, "doc_id long, text string")).selectExpr(
        "*", "0 AS licenses", "0 AS bands"
    )
    scanned_rows = collect_sorted_by_id(scan_licenses(docs))
    counts = sorted((str(row["text"]), len(row["licenses"])) for row in scanned_rows)
    assert counts == [
        ("CC BY", 1),
        ("MIT license", 1),
        ("MIT license", 1),
        ("None", 0),
        ("no mit", 0),
    ]
    assert preserves_conflicting_columns(scanned_rows)

    edge_case_templates = [
        (None, "x", "mit", 0),
        ("blank", "x", " - ", 0),
        ("null", "x", None, 0),
        *[("mit", None, "MIT", None)] * 2,
    ]
    scanned_rows = collect_sorted_by_id(
        scan_licenses(docs, table(edge_case_templates, TEMPLATE_SCHEMA))
    )
    assert [len(row["licenses"]) for row in scanned_rows] == [1, 1, 1, 0, 0]
    assert not any(
        row["licenses"]
        for row in collect_sorted_by_id(scan_licenses(docs, table([], TEMPLATE_SCHEMA)))
    )
