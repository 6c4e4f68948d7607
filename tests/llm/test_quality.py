from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from lanetide.llm.quality import evaluate_quality, url_host
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    split_words,
    with_conflicting_columns,
)

PAGE_SCHEMA = "doc_id long, text string, site string"
GOOD = generate_text(Random(0), 60)
BAD = "buy now"


def plain_measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    }


def test_metrics_match_brute_force(spark):
    rng = Random(1)
    texts = [
        "".join(rng.choices("aAé😀#<  \n\r", k=rng.randrange(400))) for _ in range(100)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 100_000),
        generate_text(rng, 49),
        generate_text(rng, 50),
    ]
    rows = collect_sorted_by_id(
        evaluate_quality(
            with_conflicting_columns(documents(spark, texts)), lit("one")
        ).documents
    )
    assert [{name: row[name] for name in plain_measures("")} for row in rows] == list(
        map(plain_measures, texts)
    )


def test_drops_low_quality_host_but_not_small_sample_host(large_table):
    texts_by_site = {f"fine{n}": [BAD] * (n % 4) + [GOOD] * 30 for n in range(40)}
    texts_by_site |= {
        "spam": [BAD] * 300 + [GOOD] * 50,
        "unlucky": [BAD, BAD, GOOD],
        None: [BAD] * 50 + [GOOD],
    }
    docs = large_table(
        [(None, text, site) for site, texts in texts_by_site.items() for text in texts],
        PAGE_SCHEMA,
    )
    report = evaluate_quality(docs, col("site"))
    kept_counts = Counter(
        row["host"] for row in collect_sorted_by_id(report.documents) if row["kept"]
    )
    assert kept_counts == {
        site: texts.count(GOOD)
        for site, texts in texts_by_site.items()
        if site != "spam"
    }
    prior = report.priors["any_rule"]
    small_sample_host = report.hosts.filter("host = 'unlucky'").first()
    assert small_sample_host.any_rule_rate == pytest.approx(
        (2 + prior.mean * prior.strength) / (3 + prior.strength)
    )


def test_recovers_beta_prior_from_host_failure_rates(table):
    rng = Random(2)
    failure_rates = [rng.betavariate(2, 8) for _ in range(600)]
    pages = [
        (0, BAD if rng.random() < rate else GOOD, str(n))
        for n, rate in enumerate(failure_rates)
        for _ in range(12)
    ]
    prior = evaluate_quality(table(pages, PAGE_SCHEMA), col("site")).priors["too_short"]
    assert (prior.mean, prior.strength) == (
        pytest.approx(0.2, abs=0.02),
        pytest.approx(10, rel=0.3),
    )


def test_url_host_extracts_normalized_host(spark):
    urls = documents(
        spark,
        [
            "https://WWW.Example.org/a?b#c",
            "http://m.example.org:80",
            "http://m.test",
            ": :",
            None,
        ],
    )
    assert [
        row["host"]
        for row in collect_sorted_by_id(urls.withColumn("host", url_host("text")))
    ] == [
        *["example.org"] * 2,
        "m.test",
        *[None] * 2,
    ]
