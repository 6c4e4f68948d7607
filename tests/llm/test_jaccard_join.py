from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import array_repeat, lit

from lanetide.llm import pigeonhole
from lanetide.llm.components import connected_components
from lanetide.llm.jaccard_join import JaccardJoin
from lanetide.llm.pigeonhole import LIKELY_PARTNERS, SKETCH_WORDS
from lanetide.runtime import small_table, workspace
from tests.comparing import collect_records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return (
        {
            tuple(words[pos : pos + width])
            for pos in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def brute_force_similar_pairs(texts, join):
    shingle_sets = [shingles(text, join.width) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    return {
        (a, b)
        for (a, x), (b, y) in pairs
        if x and 100 * len(x & y) >= join.percent * len(x | y)
    }


def find_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def generate_near_duplicates(rng):
    """Generate near-duplicates on both sides of the similarity threshold and the size band boundaries.

    Also includes a chain of successive edits and texts that share boilerplate.
    """
    texts = []
    for length in (3, 7, 8, 12, 20, 36, 68, 75, 140, 600):
        original = generate_text(rng, length)
        texts += [original, original.upper(), original.replace(" ", "\t\n")]
        texts += [
            apply_random_edits(rng, original, rng.randint(1, 1 + length // 12))
            for _ in range(10)
        ]
        texts += [
            f"{original} {generate_text(rng, (length - 4) // 3 + extra_words)}"
            for extra_words in (0, 1)
        ]
    texts.append(generate_text(rng, 150))
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 3))
    boilerplate = generate_text(rng, 60)
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randrange(40))}" for _ in range(30)
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rng.shuffle(texts)
    return texts


def test_components_match_brute_force(large_spark):
    texts = generate_near_duplicates(Random(1))
    join = JaccardJoin()
    rows = collect_sorted_by_id(
        join.components(with_conflicting_columns(documents(large_spark, texts)))
    )
    assert [row["n_shingles"] for row in rows] == [
        len(shingles(text, 5)) for text in texts
    ]
    assert [row["component_id"] for row in rows] == find_connected_components(
        len(texts), brute_force_similar_pairs(texts, join)
    )
    assert preserves_conflicting_columns(rows)


@pytest.mark.parametrize(
    "join", [JaccardJoin(), JaccardJoin(40, 1), JaccardJoin(100, 2)]
)
def test_index_finds_all_similar_pairs(spark, monkeypatch, join):
    monkeypatch.setattr(pigeonhole, "TILE_SETS", 4)
    rng = Random(join.percent)
    small_vocab_texts = [
        " ".join(rng.choices("abcdefghijklmnop", k=rng.randint(1, 14)))
        for _ in range(60)
    ]
    texts = list(dict.fromkeys([*generate_near_duplicates(rng), *small_vocab_texts]))
    actual = [
        tuple(sorted((row["doc_id"], row["other_id"])))
        for row in collect_records(join.links(documents(spark, texts)))
    ]
    assert sorted(actual) == sorted(brute_force_similar_pairs(texts, join))


@pytest.fixture
def verified(monkeypatch):
    """Record the number of candidate pairs verified in each pass."""
    original_verify = JaccardJoin._verify
    pair_counts = []

    def verify_spy(join, pairs, texts):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs, texts)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    return pair_counts


def test_large_near_duplicate_cluster_across_two_bands_avoids_all_pairs_verification(
    spark, verified
):
    rng = Random(3)
    original = generate_text(rng, 130)
    texts = [apply_random_edits(rng, original, rng.randint(1, 3)) for _ in range(600)]
    texts += [apply_random_edits(rng, original, rng.randint(6, 12)) for _ in range(40)]
    rows = collect_sorted_by_id(JaccardJoin().components(documents(spark, texts)))
    assert [row["component_id"] for row in rows] == find_connected_components(
        len(texts), brute_force_similar_pairs(texts, JaccardJoin())
    )
    assert sum(verified) < (LIKELY_PARTNERS + 2) * len(texts)


def test_long_texts_just_below_threshold_avoid_all_pairs_verification(spark, verified):
    rng = Random(5)
    shared_prefix = generate_text(rng, 3180)
    passages = [generate_text(rng, 30) for _ in range(150)]
    texts = [
        " ".join([shared_prefix, *rng.sample(passages, rng.randint(29, 33))])
        for _ in range(40)
    ]
    texts.append(" ".join([*texts[1].split()[:3700], *rng.sample(passages, 14)]))
    rows = collect_sorted_by_id(JaccardJoin().components(documents(spark, texts)))
    assert [row["component_id"] for row in rows] == find_connected_components(
        len(texts), brute_force_similar_pairs(texts, JaccardJoin())
    )
    assert sum(verified) < (LIKELY_PARTNERS + 2) * len(texts)


def test_components_are_exact_with_uninformative_sketches(spark, monkeypatch, verified):
    zero_sketch = array_repeat(lit(0).cast("long"), SKETCH_WORDS).alias("sketch")
    monkeypatch.setattr(
        JaccardJoin, "_sketches", lambda _, df: df.select("set_id", zero_sketch)
    )
    texts = generate_near_duplicates(Random(4))
    rows = collect_sorted_by_id(JaccardJoin().components(documents(spark, texts)))
    assert [row["component_id"] for row in rows] == find_connected_components(
        len(texts), brute_force_similar_pairs(texts, JaccardJoin())
    )
    assert len(verified) == 3


def test_keeps_one_row_per_component(table):
    first, second, third = (generate_text(Random(seed), 100) for seed in range(3))
    rows = [
        (5, first),
        (3, first + " more"),
        (3, first + " more"),
        (None, first),
        (3, second),
        (None, third),
    ]
    docs = table(
        [*rows, (None, third), (8, None), (9, ""), (9, "")], "doc_id long, text string"
    )
    deduplicated_df = JaccardJoin().keep_one(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(3, first + " more"), (3, second), (None, third), (8, None), (9, "")]
    assert sorted(map(tuple, deduplicated_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize("block_links", [40, 1000], ids=["several blocks", "one block"])
def test_connected_components_of_path_star_and_self_loop(spark, block_links):
    path = Random(2).sample(range(200), 200)
    stored_dfs = []
    edges = [
        *zip(path, path[1:], strict=False),
        *((299, leaf) for leaf in range(200, 299)),
        (300, 300),
        (299, 200),
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with workspace(session) as store:
        edges_df = small_table(session, edges, "a long, b long")
        components_df = connected_components(
            edges_df, lambda df: stored_dfs.append(df) or store(df), block_links
        )
        roots = dict(components_df.collect())
    assert roots == {
        node: root
        for node, root in enumerate(find_connected_components(301, edges))
        if node != root
    }
    assert (len(stored_dfs) == 2) == (block_links > len(edges))
