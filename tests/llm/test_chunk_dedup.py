from itertools import pairwise
from random import Random

import numpy as np

from lanetide.llm import chunk_dedup
from lanetide.llm.chunk_dedup import (
    GEAR,
    GEAR_SHIFT,
    MIN_RUN_BYTES,
    Chunker,
    dedup_chunks,
    gear_hashes,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    preserves_conflicting_columns,
    generate_text,
    find_true_spans,
    with_conflicting_columns,
)


def split_into_chunks(text):
    data = (text or "").encode()
    return [data[start:end] for start, end in pairwise(Chunker().cuts(data))]


def reference_duplicate_spans(texts):
    seen = set()
    for text in texts:
        flags = []
        for chunk in split_into_chunks(text):
            flags += [chunk in seen] * len(chunk)
            seen.add(chunk)
        yield [
            span
            for span in find_true_spans(flags)
            if span["end"] - span["start"] >= min(MIN_RUN_BYTES, len(flags))
        ]


def test_gear_hashes_match_sequential_rolling_hash():
    data = Random(1).randbytes(100)
    rolling_hash = 0
    expected = []
    for byte in data:
        expected.append(
            rolling_hash := ((rolling_hash << GEAR_SHIFT) + int(GEAR[byte])) % 2**32
        )
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


def test_chunks_are_size_bounded_valid_utf8_and_lossless():
    for text in [
        *EDGE_CASE_TEXTS,
        "😀" * 500,
        "日本語の文章" * 200,
        generate_text(Random(2), 500),
    ]:
        chunks = split_into_chunks(text)
        assert "".join(chunk.decode() for chunk in chunks) == (text or "")
        assert all(0 < len(chunk) <= Chunker().max_bytes + 3 for chunk in chunks)


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(Random(3), 2000)
    assert (
        len(
            set(split_into_chunks(text))
            - set(split_into_chunks(f"x {text[:5000]}inserted{text[5000:]}"))
        )
        <= 8
    )


def test_chunk_boundaries_are_independent_of_block_size(monkeypatch):
    text = generate_text(Random(4), 2000)
    expected = split_into_chunks(text)
    monkeypatch.setattr(chunk_dedup, "BLOCK_BYTES", 100)
    assert split_into_chunks(text) == expected


def test_detects_fifty_word_duplicates_and_ignores_short_phrases():
    rng = Random(5)
    for _ in range(500):
        for num_words, should_detect in ((50, True), (10, False)):
            passage = generate_text(rng, num_words)
            first, second = reference_duplicate_spans(
                f"{generate_text(rng, 20)} {passage} {generate_text(rng, 20)}"
                for _ in "ab"
            )
            assert (bool(first), bool(second)) == (False, should_detect)


def test_dedup_chunks_matches_sequential_reference(large_spark):
    rng = Random(6)
    original = generate_text(rng, 400)
    passage = generate_text(rng, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        original,
        generate_text(rng, 60_000),
        apply_random_edits(rng, original, 5),
        original,
        generate_text(rng, 60) * 3,
    ]
    texts += [
        f"{generate_text(rng, 30)} {passage} {generate_text(rng, 30)}"
        for _ in range(10)
    ]
    rows = collect_sorted_by_id(
        dedup_chunks(with_conflicting_columns(documents(large_spark, texts)))
    )
    assert [row["removed"] for row in rows] == list(reference_duplicate_spans(texts))
    for row in rows:
        remaining = bytearray((row["text"] or "").encode())
        for span in reversed(row["removed"]):
            del remaining[span["start"] : span["end"]]
        assert (row["kept_text"], row["n_bytes"] - row["n_removed"]) == (
            remaining.decode(),
            len(remaining),
        )
    first_copy = rows[len(EDGE_CASE_TEXTS)]
    assert (first_copy["n_removed"], first_copy["n_repeated"]) == (
        0,
        first_copy["n_bytes"],
    )
    assert preserves_conflicting_columns(rows)


def test_removes_exact_duplicate_texts_regardless_of_length(spark):
    rng = Random(9)
    originals = ["x", "naïve 😀", generate_text(rng, 15)]
    sizes = [len(text.encode()) for text in originals]
    assert max(sizes) < MIN_RUN_BYTES
    others = [
        "",
        "",
        None,
        f"{originals[-1]} and more",
        f"{generate_text(rng, 30)} {originals[-1]} {generate_text(rng, 30)}",
    ]
    rows = collect_sorted_by_id(
        dedup_chunks(documents(spark, [*originals, *originals, *others]))
    )
    assert [row["n_removed"] for row in rows] == [0] * len(sizes) + sizes + [0] * len(
        others
    )
    assert [row["n_repeated"] for row in rows] == sizes + sizes + [0] * len(others)
    assert [row["kept_text"] for row in rows] == [
        *originals,
        "",
        "",
        "",
        *(text or "" for text in others),
    ]


def test_duplicate_rows_get_same_result_and_null_ids_rank_last(table):
    text = generate_text(Random(7), 80)
    other_text = generate_text(Random(8), 80)
    docs = table(
        [(None, text), (4, text), (4, text), (4, other_text)],
        "doc_id long, text string",
    )
    assert [row["n_removed"] for row in collect_sorted_by_id(dedup_chunks(docs))] == [
        0,
        0,
        0,
        len(text.encode()),
    ]
