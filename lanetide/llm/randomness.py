"""Column expressions that test whether a token was drawn uniformly at random from its encoding's alphabet."""

from __future__ import annotations

import math
from functools import reduce
from operator import add
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_remove,
    cbrt,
    coalesce,
    create_map,
    exp,
    get,
    greatest,
    instr,
    least,
    lit,
    regexp_count,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from lanetide.llm.expressions import bind_once, total

# Alphabets of common encodings, smallest first.
ALPHABETS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
}
CHARACTER_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[^0-9A-Za-z]")
RANDOMNESS_TESTS = (
    "symbol_uniformity",
    "class_uniformity",
    "runs",
    "serial_correlation",
)


def infer_encoding(token: Column) -> Column:
    """Return the encoding with the smallest alphabet that covers the token, or null if none does.

    Letter-only tokens are classified as base62, since ordinary words would otherwise match single-case encodings.
    """
    matches = (
        when(token.rlike(f"^[{alphabet}]+$"), name)
        for name, alphabet in ALPHABETS.items()
    )
    return coalesce(when(token.rlike("^[A-Za-z]+$"), "base62"), *matches)


def run_randomness_tests(token: Column) -> Column:
    """Return a struct of the `encoding`, a p-value per test in `RANDOMNESS_TESTS`, and a Bonferroni-combined `p_value`.

    Small p-values are evidence against randomness. Returns null if the token matches no encoding or has fewer than
    two characters.
    """
    alphabets = create_map(
        *(lit(part) for entry in ALPHABETS.items() for part in entry)
    )

    def run_for_encoding(encoding: Column) -> Column:
        alphabet = alphabets[encoding]

        def run_tests(symbols: Column) -> Column:
            radix = F.length(alphabet)
            uniformity_p_values = _symbol_uniformity(symbols, radix), _class_uniformity(
                token, alphabet
            )
            return array(
                *uniformity_p_values,
                _runs(symbols, radix),
                _serial_correlation(symbols, radix),
            )

        def to_struct(p_values: Column) -> Column:
            p_value_cols = (
                p_values[i].alias(name) for i, name in enumerate(RANDOMNESS_TESTS)
            )
            combined = least(len(RANDOMNESS_TESTS) * array_min(p_values), lit(1.0))
            return struct(
                encoding.alias("encoding"), *p_value_cols, combined.alias("p_value")
            )

        symbols = transform(
            split(token, ""), lambda character: instr(alphabet, character) - 1
        )
        return when(
            encoding.isNotNull() & (F.length(token) > 1),
            bind_once(bind_once(symbols, run_tests), to_struct),
        )

    return bind_once(infer_encoding(token), run_for_encoding)


def _symbol_uniformity(symbols: Column, radix: Column) -> Column:
    """Return the p-value of a chi-squared test that all symbols are equally frequent."""
    length = size(symbols)
    squared_counts = transform(
        array_distinct(symbols),
        lambda x: (length - size(array_remove(symbols, x))) ** 2,
    )
    return _chi_squared_tail(
        total(squared_counts, "double") * radix / length - length, radix - 1
    )


def _class_uniformity(token: Column, alphabet: Column) -> Column:
    """Return the chi-squared p-value over character classes: digits, uppercase, lowercase and punctuation.

    Pooling symbols into classes preserves statistical power on short tokens.
    """
    terms, class_indicators = [], []
    for pattern in map(lit, CHARACTER_CLASSES):
        expected = (
            regexp_count(alphabet, pattern) / F.length(alphabet) * F.length(token)
        )
        terms.append(
            coalesce(
                try_divide((regexp_count(token, pattern) - expected) ** 2, expected),
                lit(0),
            )
        )
        class_indicators.append((expected > 0).cast("int"))
    return _chi_squared_tail(
        reduce(add, terms), greatest(reduce(add, class_indicators) - 1, lit(1))
    )


def _runs(symbols: Column, radix: Column) -> Column:
    """Return the p-value of a runs test that each transition crosses the alphabet's midpoint with probability 0.5."""
    n_transitions = size(symbols) - 1
    crossings = F.filter(
        symbols,
        lambda symbol, i: (2 * symbol < radix) != (2 * get(symbols, i + 1) < radix),
    )
    deviation = greatest(F.abs(size(crossings) - n_transitions / 2) - 0.5, lit(0.0))
    return 2 * _normal_tail(deviation / sqrt(n_transitions / 4))


def _serial_correlation(symbols: Column, radix: Column) -> Column:
    """Return the p-value of a lag-1 autocorrelation test on the symbols."""
    mean = (radix - 1) / 2
    variance = (radix * radix - 1) / 12

    def lag_product(symbol: Column, i: Column) -> Column:
        return coalesce((symbol - mean) * (get(symbols, i + 1) - mean), lit(0.0))

    product_sum = total(transform(symbols, lag_product), "double")
    return 2 * _normal_tail(F.abs(product_sum) / (variance * sqrt(size(symbols) - 1)))


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the chi-squared survival function with the cube-root transform of Wilson and Hilferty (1931)."""

    def to_z_score(dof: Column) -> Column:
        variance = 2 / (9 * dof)
        return (cbrt(statistic / dof) - 1 + variance) / sqrt(variance)

    return _normal_tail(bind_once(degrees_of_freedom, to_z_score))


def _normal_tail(z_score: Column) -> Column:
    """Approximate the standard normal survival function (Börjesson and Sundberg, 1979).

    The relative error stays within 0.3%, even in the extreme tail.
    """

    def upper_tail(z: Column) -> Column:
        tail_prob = (
            exp(-z * z / 2)
            / math.sqrt(2 * math.pi)
            / (0.661 * F.abs(z) + 0.339 * sqrt(z * z + 5.51))
        )
        return when(z >= 0, tail_prob).otherwise(1 - tail_prob)

    return bind_once(z_score, upper_tail)
