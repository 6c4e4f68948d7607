from itertools import combinations
from random import Random

import pytest
import regex

from lanetide.llm import decontamination
from lanetide.llm.decontamination import (
    STRETCH_WORDS,
    TOKEN,
    SpacedSeeds,
    drop_contaminated,
    find_contamination,
)
from lanetide.operators import key_filter
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    preserves_conflicting_columns,
    generate_words,
    generate_text,
    find_true_spans,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def brute_force_overlaps(text, items, seeds):
    """Return the word spans that overlap benchmark items and the smallest matching item ID."""

    def tokenize(content):
        return regex.findall(
            TOKEN,
            regex.sub(r"\p{Han}|\p{Hiragana}", r" \g<0> ", (content or "").lower()),
        )

    def get_ngrams(content, length=seeds.window):
        words = tokenize(content)
        return [words[pos : pos + length] for pos in range(len(words) - length + 1)]

    item_ngrams = [
        (item_id, ngram) for item_id, item in items for ngram in get_ngrams(item)
    ]
    overlap_positions, matched_ids = set(), set()
    for pos, ngram in enumerate(get_ngrams(text)):
        for item_id, item_ngram in item_ngrams:
            if sum(map(str.__ne__, ngram, item_ngram)) <= seeds.substitutions:
                overlap_positions.update(range(pos, pos + seeds.window))
                matched_ids.add(item_id)
    for item_id, item in items:
        if seeds.min_words <= len(item_words := tokenize(item)) < seeds.window:
            for pos, ngram in enumerate(get_ngrams(text, len(item_words))):
                if sum(map(str.__ne__, ngram, item_words)) <= seeds.allowed(
                    len(item_words)
                ):
                    overlap_positions.update(range(pos, pos + len(item_words)))
                    matched_ids.add(item_id)
    return find_true_spans(
        pos in overlap_positions for pos in range(max(overlap_positions, default=0) + 1)
    ), min(matched_ids, default=None)


def test_matches_with_two_substitutions_but_not_three(spark, table):
    rng = Random(1)
    item = generate_words(rng, 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    passages = (
        " ".join("0" if pos in positions else word for pos, word in enumerate(item))
        for positions in substitutions
    )
    docs = documents(
        spark,
        (f"{generate_text(rng, rng.randrange(3))} {passage}" for passage in passages),
    )
    benchmark = table([(7, ", ".join(item).title().replace("Ss", "ß"))], ITEM_SCHEMA)
    assert [
        row["contaminated"]
        for row in collect_sorted_by_id(find_contamination(docs, benchmark))
    ] == [len(s) == 2 for s in substitutions]
    assert drop_contaminated(docs, benchmark).count() == sum(
        len(positions) == 3 for positions in substitutions
    )


@pytest.mark.parametrize(
    ("filter_words", "contexts"),
    [(key_filter.MAX_WORDS, 16), (1, 16), (key_filter.MAX_WORDS, 0)],
)
def test_overlaps_match_brute_force(
    large_spark, large_table, monkeypatch, filter_words, contexts
):
    monkeypatch.setattr(decontamination, "MAX_CONTEXTS", contexts)
    monkeypatch.setattr(key_filter, "MAX_WORDS", filter_words)
    rng, seeds = Random(2), SpacedSeeds()
    passage = generate_text(rng, 30)
    short_passage = generate_text(rng, 12)
    items = [
        (3, passage),
        (2, passage),
        (4, None),
        (5, short_passage),
        (6, " ".join(rng.choices("xy", k=25))),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        short_passage,
        passage,
        passage,
        *(" ".join(rng.choices("xy", k=30)) for _ in range(30)),
    ]
    texts += [
        f"{generate_text(rng, STRETCH_WORDS + offset)} {passage}"
        for offset in (-30, -13, -7, 0, 1)
    ]
    docs = with_conflicting_columns(documents(large_spark, texts))
    rows = collect_sorted_by_id(
        find_contamination(docs, large_table(items, ITEM_SCHEMA), seeds)
    )
    assert [(row["overlaps"], row["item_id"]) for row in rows] == [
        brute_force_overlaps(t, items, seeds) for t in texts
    ]
    assert rows[-1]["n_overlap_words"] == 30
    assert preserves_conflicting_columns(rows)


def test_items_shorter_than_window_use_length_based_substitution_limit(spark, table):
    rng = Random(4)
    items = [(length, generate_text(rng, length)) for length in range(6, 13)]
    assert [SpacedSeeds().allowed(length) for length, _ in items] == [
        -1,
        0,
        0,
        0,
        1,
        1,
        1,
    ]
    assert [
        row.item_id
        for row in decontamination.find_skipped_items(
            table(items, ITEM_SCHEMA)
        ).collect()
    ] == [6]
    cases = []
    for length, item in items:
        for prefix_len, suffix_len in ((0, 0), (3, 20), (STRETCH_WORDS - 1, 0)):
            expected_match = (
                ([{"start": prefix_len, "end": prefix_len + length}], length)
                if length >= 7
                else ([], None)
            )
            cases.append(
                (
                    f"{generate_text(rng, prefix_len)} {item} {generate_text(rng, suffix_len)}",
                    expected_match,
                )
            )
        cases += [
            (item.rpartition(" ")[0], ([], None)),
            (item.partition(" ")[2], ([], None)),
        ]
        for positions in (
            *combinations(range(length), 1),
            *combinations(range(length), 2),
        ):
            expected_match = (
                ([{"start": 0, "end": length}], length)
                if len(positions) == 1 and length >= 10
                else ([], None)
            )
            cases.append(
                (
                    " ".join(
                        "0" if pos in positions else word
                        for pos, word in enumerate(item.split())
                    ),
                    expected_match,
                )
            )
    texts, expected = zip(*cases, strict=True)
    docs = documents(spark, texts)
    benchmark = table(items, ITEM_SCHEMA)
    assert (
        tuple(
            (row["overlaps"], row["item_id"])
            for row in collect_sorted_by_id(find_contamination(docs, benchmark))
        )
        == expected
    )
    assert drop_contaminated(docs, benchmark).count() == expected.count(([], None))


def test_chinese_text_is_matched_by_character(spark, table):
    item = "下列哪一个城市是法国的首都，请选择正确答案。"
    docs = documents(spark, [item, f"问题{item.replace('法', '德')}", item[::-1]])
    assert [
        row["n_overlap_words"]
        for row in collect_sorted_by_id(
            find_contamination(docs, table([(0, item)], ITEM_SCHEMA))
        )
    ] == [20, 20, 0]


def test_thai_text_is_matched_by_syllable(spark, table):
    # The exam question is synthetic. The last text shares only a common phrase with it.
    item = "ข้อใดต่อไปนี้คือเมืองหลวงของประเทศฝรั่งเศสกรุณาเลือกคำตอบที่ถูกต้องที่สุดเพียงข้อเดียว"
    texts = [
        item,
        f"แบบทดสอบ{item}ครับ",
        item.replace("หลวง", "เอก"),
        "ผมอยากไปเมืองหลวงของประเทศฝรั่งเศสกับครอบครัว",
    ]
    rows = collect_sorted_by_id(
        find_contamination(documents(spark, texts), table([(0, item)], ITEM_SCHEMA))
    )
    assert [row["contaminated"] for row in rows] == [True, True, True, False]


def test_shared_template_avoids_all_pairs_comparison(spark, table, monkeypatch):
    original_compare = decontamination._compared
    pair_counts = []
    rng = Random(6)

    def compare_spy(hits, benchmark_seeds, seeds):
        pair_counts.append(hits.join(benchmark_seeds, "seed").count())
        return original_compare(hits, benchmark_seeds, seeds)

    monkeypatch.setattr(decontamination, "_compared", compare_spy)
    template = generate_text(rng, 13)
    items = [(item_id, f"{template} {generate_text(rng, 8)}") for item_id in range(60)]
    texts = [
        f"{template.split(' ', offset % 6)[-1]} {generate_text(rng, 8)}"
        for offset in range(60)
    ]
    texts += [
        " ".join(item.split()[offset : offset + 11]) + " 0 0"
        for offset, item in items[:8]
    ]
    rows = collect_sorted_by_id(
        find_contamination(documents(spark, texts), table(items, ITEM_SCHEMA))
    )
    expected = [brute_force_overlaps(text, items, SpacedSeeds()) for text in texts]
    assert [(row["overlaps"], row["item_id"]) for row in rows] == expected
    assert pair_counts[0] < len(texts)


def test_nested_short_item_does_not_truncate_longer_overlap(spark, table):
    words = generate_words(Random(5), 13)
    benchmark = table([(2, " ".join(words)), (1, " ".join(words[2:10]))], ITEM_SCHEMA)
    (row,) = collect_sorted_by_id(
        find_contamination(documents(spark, [" ".join(words)]), benchmark)
    )
    assert (row["overlaps"], row["n_overlap_words"], row["item_id"]) == (
        [{"start": 0, "end": 13}],
        13,
        1,
    )


def test_lower_min_words_requires_compatible_mask(spark, table):
    with pytest.raises(ValueError, match="an item of 3 words"):
        SpacedSeeds(min_words=3)
    docs = documents(spark, ["a b c d", "b c a d"])
    seeds = SpacedSeeds(masks=("111",), min_words=3)
    rows = collect_sorted_by_id(
        find_contamination(docs, table([(1, "b c d")], ITEM_SCHEMA), seeds)
    )
    assert [row["n_overlap_words"] for row in rows] == [3, 0]


def test_rows_with_duplicate_or_null_ids_are_filtered_independently(table):
    passage = generate_text(Random(3), 20)
    docs = table(
        [(1, passage), (1, passage), (1, "fine"), (None, passage), (None, "ok")],
        "doc_id long, text string",
    )
    assert {
        row.text
        for row in drop_contaminated(
            docs, table([(None, passage)], ITEM_SCHEMA)
        ).collect()
    } == {"fine", "ok"}
    assert drop_contaminated(docs, table([], ITEM_SCHEMA)).count() == 5


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        SpacedSeeds(masks=("111111",))
