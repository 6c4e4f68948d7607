import math
from collections import Counter, defaultdict
from random import Random

import pytest

from lanetide.llm.mixing import MixtureConfig, cyclic_weights, mix, plan_mix
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    preserves_conflicting_columns,
    split_words,
    with_conflicting_columns,
)

DOCS = "doc_id long, text string, source string"
WEIGHTS = "source string, weight double"


def corpus(table):
    rng = Random(1)
    sources = (
        ["B"] * 15
        + ["a"] * 400
        + ["é"] * 120
        + ["￿"] * 200
        + ["😀"] * 90
        + [None] * 150
    )
    texts = [*EDGE_CASE_TEXTS, *("w " * int(rng.lognormvariate(4, 1)) for _ in sources)]
    rows = [
        (doc_id, text, source)
        for doc_id, (text, source) in enumerate(zip(texts, sources, strict=False))
    ]
    return table(
        [*rows, (None, "w " * 9, "a"), (5000, "", "😀😀"), *rows[100:110]], DOCS
    )


def test_targets_are_capped_and_excess_is_redistributed(table):
    docs = table(
        [
            (0, "w " * 10, "a"),
            (1, "w " * 100, "b"),
            (2, "w " * 50, "c"),
            (3, "w " * 240, None),
        ],
        DOCS,
    )
    # Of the 600-word budget, source a is capped at 20 and c at 100; the remaining 480 are split 1:3.
    targets = [
        row["target"]
        for row in collect_sorted_by_id(plan_mix(docs, cyclic_weights(docs, (3, 1, 2))))
    ]
    assert targets == pytest.approx([20, 120, 100, 360])


def solve_by_bisection(increasing_fn, target, low, high):
    for _ in range(100):
        mid = (low + high) / 2
        low, high = (mid, high) if increasing_fn(mid) < target else (low, mid)
    return high


def reference_rates(sizes, target):
    def compute_rates(tilt):
        return [2 / (1 + math.exp(-tilt * math.sqrt(size))) for size in sizes]

    return compute_rates(
        solve_by_bisection(
            lambda tilt: math.sumprod(sizes, compute_rates(tilt)), target, -40, 40
        )
    )


def reference_copy_counts(sizes, rates, draws, target):
    """Return the copy counts that best meet `target`, trying every round-up cutoff in Pareto sampling order."""
    odds_ratios = {
        i: draws[i] / (1 - draws[i]) * (1 / (rate % 1) - 1)
        for i, rate in enumerate(rates)
        if rate % 1
    }
    ranked = sorted(odds_ratios, key=odds_ratios.get)
    candidates = (
        [int(rate) + (i in ranked[:cutoff]) for i, rate in enumerate(rates)]
        for cutoff in range(len(ranked), -1, -1)
    )
    return min(candidates, key=lambda copies: abs(math.sumprod(sizes, copies) - target))


@pytest.mark.parametrize("seed", [1, 2])
def test_mix_plan_matches_brute_force_on_random_corpus(large_table, seed):
    rng = Random(seed)
    weights = {source: rng.uniform(0.2, 3) for source in "abcde"}
    doc_rows = [
        (doc_id, "w " * rng.randint(1, 200), rng.choice("aaaabbcde"))
        for doc_id in range(300)
    ]
    plan_df = plan_mix(
        large_table(doc_rows, DOCS), large_table(weights.items(), WEIGHTS)
    )
    rows = collect_sorted_by_id(
        plan_df.withColumn("draw", MixtureConfig()._inputs["draw"])
    )
    word_counts = {
        source: sum(
            len(text.split())
            for _, text, doc_source in doc_rows
            if doc_source == source
        )
        for source in weights
    }

    def compute_targets(scale):
        return {
            source: min(scale * weight, 2 * word_counts[source])
            for source, weight in weights.items()
        }

    scale = solve_by_bisection(
        lambda scale: sum(compute_targets(scale).values()),
        1.5 * sum(word_counts.values()),
        0,
        10**7,
    )
    for source, target in compute_targets(scale).items():
        source_plan = {
            name: [row[name] for row in rows if row["source"] == source]
            for name in rows[0]
        }
        assert source_plan["target"][0] == pytest.approx(target)
        assert source_plan["rate"] == pytest.approx(
            reference_rates(source_plan["size"], target), abs=1e-3
        )
        assert source_plan["copies"] == reference_copy_counts(
            source_plan["size"], source_plan["rate"], source_plan["draw"], target
        )


def test_mix_overwrites_existing_copy_column(table):
    docs = table([(0, "w w", "a")], DOCS).selectExpr("*", "'mine' AS copy")
    mixed_df = mix(docs, table([("a", 1.0)], WEIGHTS), MixtureConfig(budget=2))
    assert (
        mixed_df.columns,
        sorted(row["copy"] for row in collect_sorted_by_id(mixed_df)),
    ) == (docs.columns, [0, 1])


def test_sampling_rates_and_copy_counts_approximate_targets(large_table):
    docs = corpus(large_table)
    weights = cyclic_weights(docs, (3, 1, 2))
    assert dict(weights.collect()) == {
        "B": 3,
        "a": 1,
        "é": 2,
        "￿": 3,
        "😀": 1,
        "😀😀": 2,
        None: 3,
    }
    rows = collect_sorted_by_id(plan_mix(with_conflicting_columns(docs), weights))
    rows_by_source = defaultdict(list)
    for row in rows:
        assert row["size"] == len(split_words(row["text"]))
        assert math.floor(row["rate"]) <= row["copies"] <= math.ceil(row["rate"]) <= 2
        rows_by_source[row["source"]].append(row)
    for source_rows in rows_by_source.values():
        target = source_rows[0]["target"]
        assert sum(row["rate"] * row["size"] for row in source_rows) == pytest.approx(
            target, abs=0.2
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
        tilts = [
            math.log(r["rate"] / (2 - r["rate"])) / r["size"] ** 0.5
            for r in source_rows
            if 0 < r["rate"] < 1.99
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
    budget = 1.5 * sum(row["size"] for row in rows)
    assert sum(
        source_rows[0]["target"] for source_rows in rows_by_source.values()
    ) == pytest.approx(budget)
    assert preserves_conflicting_columns(rows, replaced=["size"])

    mixed_rows = collect_sorted_by_id(
        mix(with_conflicting_columns(docs.repartition(7)), weights)
    )
    assert Counter(row["doc_id"] for row in mixed_rows) == Counter(
        r["doc_id"] for r in rows for _ in range(r["copies"])
    )
    assert {row["copy"] for row in mixed_rows} == {0, 1}
    assert preserves_conflicting_columns(mixed_rows)


def test_custom_config_meets_budget_and_excludes_unweighted_sources(table):
    weights = table([("a", 1.0), ("é", 0.0), ("B", None), ("absent", 5.0)], WEIGHTS)
    rows = collect_sorted_by_id(
        plan_mix(
            corpus(table), weights, MixtureConfig(budget=1, max_copies=4, size_power=1)
        )
    )
    assert {row["source"] for row in rows if row["copies"]} == {"a"}
    assert sum(row["taken"] for row in rows) == pytest.approx(
        sum(row["size"] for row in rows), rel=0.01
    )
