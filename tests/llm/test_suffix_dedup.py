from collections import Counter
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lanetide.llm.suffix_dedup import BLOCK_WINDOWS, dedup_substrings
from lanetide.llm.suffix_sort import Suffixes
from tests.comparing import collect_records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    preserves_conflicting_columns,
    generate_text,
    find_true_spans,
    with_conflicting_columns,
)


def assert_matches_brute_force(docs, min_length, **options):
    rows = collect_records(dedup_substrings(docs, min_length, **options))
    assert len(rows) == docs.count()
    texts = [(row["text"] or "").encode() for row in rows]
    counts = Counter(
        text[i : i + min_length]
        for text in texts
        for i in range(len(text) - min_length + 1)
    )
    for row, text in zip(rows, texts, strict=True):
        duplicate_mask = np.zeros(len(text), bool)
        for i in range(len(text) - min_length + 1):
            duplicate_mask[i : i + min_length] |= counts[text[i : i + min_length]] > 1
        assert row["removed"] == find_true_spans(duplicate_mask)
        assert (
            row["kept_bytes"]
            == np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        )
        assert (row["n_bytes"], row["n_removed"]) == (len(text), duplicate_mask.sum())
    return rows


def build_suffixes(groups):
    strings = [string for group in groups for string in group]
    lengths = np.array(list(map(len, strings)))
    positions_in_group = np.concatenate([np.arange(len(group)) for group in groups])
    return strings, Suffixes(
        np.frombuffer(b"".join(strings), np.uint8),
        np.cumsum(lengths) - lengths,
        lengths,
        positions_in_group,
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.text("ab\0", min_size=1, max_size=9).map(str.encode),
            min_size=1,
            max_size=20,
        ),
        min_size=1,
    )
)
def test_sort_returns_order_and_lcp_lengths_per_group(groups):
    strings, suffixes = build_suffixes(groups)
    order, lcp_lengths = suffixes.sort()
    assert [strings[i] for i in order] == [
        string for group in groups for string in sorted(group)
    ]
    assert list(lcp_lengths) == [
        len(commonprefix(sorted(group)[i - 1 : i + 1])) if i else -1
        for group in groups
        for i in range(len(group))
    ]


def test_sort_detects_hash_collision_and_retries_with_next_base():
    # With base 1 the hash is the sum of the bytes, so these two strings collide.
    strings, suffixes = build_suffixes([[b"ba", b"ab"]])
    with pytest.raises(ArithmeticError):
        suffixes.sort(bases=[1])
    assert [strings[i] for i in suffixes.sort(bases=[1, 257])[0]] == [b"ab", b"ba"]


def test_dedup_handles_duplicates_shared_passages_and_edge_cases(spark):
    rng = Random(1)
    original = generate_text(rng, 300)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, BLOCK_WINDOWS // 2)
    texts = [
        *EDGE_CASE_TEXTS,
        original,
        original,
        apply_random_edits(rng, original, 6),
        long_text,
        long_text[30_000:40_000] + " " + passage,
    ]
    texts += [
        f"{generate_text(rng, 40)} {passage} {generate_text(rng, 40)}" for _ in range(5)
    ]
    at_threshold, below_threshold = (
        "".join(rng.choices("abcdef", k=length)) for length in (200, 199)
    )
    texts += [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
    ]
    texts += [
        at_threshold[:100],
        at_threshold[100:],
        generate_text(rng, 50) * 2,
        "é" + original,
        "©" + original,
    ]
    assert preserves_conflicting_columns(
        assert_matches_brute_force(
            with_conflicting_columns(documents(spark, texts)), 200
        )
    )


@pytest.mark.parametrize(("length", "max_group"), [(12, 2), (14, 1000), (1, 1)])
def test_splitting_skewed_anchor_groups_preserves_results(
    large_spark, length, max_group
):
    rng = Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(40)]
    assert_matches_brute_force(
        documents(large_spark, [*texts, "xyz"]), length, max_group=max_group
    )


def test_dedup_is_independent_of_doc_ids(table):
    first, second, third = (generate_text(Random(seed), 80) for seed in range(3))
    rows = [
        (1, first),
        (1, first),
        (2, second),
        (2, third),
        (None, generate_text(Random(9), 80)),
        (None, second[:250]),
    ]
    assert_matches_brute_force(table(rows, "doc_id long, text string"), 200)
