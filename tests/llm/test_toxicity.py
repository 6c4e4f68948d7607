"""Toxicity scoring tests. All insults and threats are synthetic."""

from random import Random

import pytest

from lanetide.llm.toxicity import THRESHOLD, ToxicityModel
from lanetide.llm.toxicity_grammar import (
    ENGLISH_LEXICON,
    GRAMMAR,
    TRANSDUCERS,
    WORD,
    ClauseMatcher,
)
from lanetide.llm.transducers import Arc, Transducer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    preserves_conflicting_columns,
    generate_words,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def test_composition_multiplies_arc_weights_and_sums_over_paths():
    emit_x_or_y = Transducer(
        0, lambda state, symbol: [Arc("x", state, 2.0), Arc("y", state, 3.0)]
    )
    accept_one_x = Transducer(
        0,
        lambda x_count, symbol: [Arc(symbol, x_count + (symbol == "x"))],
        lambda x_count: float(x_count == 1),
    )
    assert (
        emit_x_or_y.compose(accept_one_x).weigh([{"a": 1.0}, {"a": 0.5}])
        == (2 * 3 + 3 * 2) * 0.5
    )


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("What an idiot", 1),
        ("You are an IDIOT", 2),
        ("Idiots like you", 2),
        ("You stupid idiot", 4),
        ("You are not an idiot", 2 * 0.02),
        ("You aren't an idiot", 2 * 0.02),
        ("Not rude but stupid", 1),
        ("She said you are an idiot", 2 * 0.05),
        ('The word "idiot" is old', 0.05),
        ("I will kill you", 4),
        ("I will never kill you", 4 * 0.02),
        ("You must kill the process", 0.02),
        ("A foolproof skill", 0),
        ("Please take out the trash", 0.02),
        ("Can you take out the garbage", 2 * 0.02),
        ("The clown made her laugh", 2 * 0.02),
        ("You are trash", 2),
        ("He's such a clown", 2),
        ("You worthless little rats", 4),
        ("No, you idiot", 2),
        ("I said you are an idiot", 2),
        ("We already told you that you are morons", 2),
        ("I never said you are an idiot", 2 * 0.05),
        ("I think he said you are an idiot", 2 * 0.05),
    ],
)
def test_clause_weights(text, weight):
    assert sum(
        clause.weight for clause in ClauseMatcher({}).clauses(text)
    ) == pytest.approx(weight)


def test_composed_grammar_weight_matches_path_enumeration():
    def enumerate_outputs(transducer, symbols):
        paths = [((), transducer.start, 1.0)]
        for symbol in symbols:
            paths = [
                ((*emitted, arc.output), arc.target, weight * arc.weight)
                for emitted, state, weight in paths
                for arc in transducer.arcs(state, symbol)
            ]
        return [
            (emitted, weight * transducer.final(state))
            for emitted, state, weight in paths
        ]

    rng = Random(2)
    for _ in range(1000):
        clause = rng.choices([*ENGLISH_LEXICON, WORD], k=rng.randrange(12))
        weighted_outputs = [(clause, 1.0)]
        for transducer in TRANSDUCERS:
            weighted_outputs = [
                (out, acc * weight)
                for symbols, acc in weighted_outputs
                for out, weight in enumerate_outputs(transducer, symbols)
            ]
        assert GRAMMAR.weigh({symbol: 1.0} for symbol in clause) == pytest.approx(
            sum(weight for _, weight in weighted_outputs)
        )


def test_negation_scope_ends_at_clause_boundary():
    assert ClauseMatcher({"zorb": 0.5}).clauses("Ça? No. You zorbling!") == [
        (7, 20, 1.0)
    ]


def test_model_falls_back_to_grammar_without_labels(spark, table):
    texts = [
        "You are an idiot.",
        "I will hurt you.",
        "You are not an idiot.",
        "He said you are an idiot.",
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(
        documents(spark, [*texts, "and so on " * 100_000 + "fool"])
    )
    model = ToxicityModel.fit(docs, table([(None, 1), (0, None)], LABEL_SCHEMA))
    scored_rows = collect_sorted_by_id(model.score(docs))
    assert [
        row["doc_id"] for row in scored_rows if row["toxicity"]["score"] >= THRESHOLD
    ] == [0, 1]
    assert all(0 < row["toxicity"]["score"] < 1 for row in scored_rows)
    non_toxic_rows = collect_sorted_by_id(model.drop_toxic(docs))
    assert non_toxic_rows == collect_sorted_by_id(docs)[2:]
    assert preserves_conflicting_columns(scored_rows + non_toxic_rows)


def test_model_learns_toxic_stems_in_unknown_language(spark, table):
    rng = Random(1)
    vocabulary, texts = generate_words(rng, 800), []
    for doc_id in range(400):
        insults = (
            [f"zorbl{suffix}" for suffix in generate_words(rng, 3)]
            if doc_id % 7 == 0
            else []
        )
        texts.append(
            " ".join(
                rng.sample(words := rng.choices(vocabulary, k=80) + insults, len(words))
            )
        )
    docs = documents(spark, texts)
    labels = table([(n, int(n % 7 == 0)) for n in range(300)], LABEL_SCHEMA)
    model = ToxicityModel.fit(docs, labels, max_documents=200)
    assert list(model.stems) == ["zorbl"]
    assert [row["doc_id"] for row in collect_sorted_by_id(model.drop_toxic(docs))] == [
        n for n in range(400) if n % 7
    ]
    assert (
        ToxicityModel.fit(docs.repartition(5), labels.union(labels), max_documents=200)
        == model
    )
