from functools import cache
from pathlib import Path
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lanetide.llm.queries import tokenizer_path
from lanetide.llm.token_counts import TokenCounter, count_merges, count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    " ",
    "\n",
    "\x1f",
    "\x85",
    "'s",
    "'LL",
    "́",
    "Σ",
]


@cache
def both_counters(name):
    return TokenCounter(Path(tokenizer_path(name)).read_text()), Tokenizer.from_file(
        tokenizer_path(name)
    )


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert (
        count_merges(list("abc"), {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    )
    assert (
        count_merges(list("abc"), {("b", "c"): 1, ("a", "b"): 0, ("ab", "c"): 2}) == 2
    )
    assert count_merges(list("aaa"), {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert count_merges([], {}) == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.text(max_size=8)
        | st.sampled_from(EDGE_CASE_FRAGMENTS)
        | st.text("aeinrst1", max_size=20)
    ).map("".join)
)
def test_counts_match_reference_tokenizer(name, text):
    counter, tokenizer = both_counters(name)
    assert counter.count(text.encode()) == len(
        tokenizer.encode(text, add_special_tokens=False)
    )


def test_count_tokens_handles_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(Random(1), 30_000),
        generate_text(Random(2), 20_000).replace(" ", ""),
    ]
    _, tokenizer = both_counters("word_bpe_49k.json")
    rows = collect_sorted_by_id(
        count_tokens(
            with_conflicting_columns(documents(spark, texts)),
            tokenizer_path("word_bpe_49k.json"),
        )
    )
    assert [row["n_tokens"] for row in rows] == [
        len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts
    ]
    assert preserves_conflicting_columns(rows)
