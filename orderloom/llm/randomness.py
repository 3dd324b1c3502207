"""Randomness tests that distinguish secret keys from other long tokens, implemented as Spark expressions.

A token's encoding is the smallest known alphabet that contains all of its symbols. Three tests compare
the token with uniform samples from that alphabet:

- a chi-squared uniformity test, decomposed between and within character classes (digit, uppercase, lowercase);
- a runs test on the number of class transitions;
- a serial correlation test on adjacent symbols.

The combined test statistic is bounded by a chi-squared distribution for a key of any length, but grows with
length for names, paths and other non-random tokens. Passing is therefore weak evidence for a short token
and strong evidence for a long one. Each token's p-value is the probability that a non-random token of the
same length has a statistic this small, and the Benjamini-Hochberg procedure selects keys from these p-values.
"""

import re
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    cbrt,
    coalesce,
    exp,
    expr,
    get,
    greatest,
    instr,
    least,
    lit,
    octet_length,
    replace,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from orderloom.llm.arrays import let, total, zip_with_next

# Alphabets of common encodings, smallest first.
ENCODINGS = (
    ("hex", digits + "abcdef"),
    ("hex", digits + "ABCDEF"),
    ("base32", ascii_uppercase + "234567"),
    ("base32", ascii_lowercase + "234567"),
    ("base36", digits + ascii_lowercase),
    ("base36", digits + ascii_uppercase),
    ("base62", digits + ascii_letters),
    ("base64", digits + ascii_letters + "+/"),
    ("base64url", digits + ascii_letters + "-_"),
)

# Approximate lower bound on each symbol's contribution to the test statistic of a non-random token.
DEPARTURE_PER_SYMBOL = 0.75

# Tokens with ``p_key`` below this significance level are rejected outright.
_MIN_KEY_PROBABILITY = 1e-4


def with_randomness_tests(df: DataFrame, column: str) -> DataFrame:
    """Test each token in ``column``, an array of structs with a ``value`` field, and add the results to its struct.

    The added fields are ``encoding``, the chi-squared statistic ``between_classes``, the z-scores
    ``within_classes``, ``runs`` and ``serial``, and two p-values: ``p_key`` is small when a token is too regular
    to be a key, and ``p_made`` when it is too random to be anything else. All are null if no encoding matches.
    """
    for step in (
        _infer_encoding,
        _decode_symbols,
        _classify_symbols,
        _run_tests,
        _combine_test_scores,
    ):
        df = df.withColumn(column, transform(column, step))
    return df


def distinct_token_p_values(tokens: Column) -> Column:
    """Return the p-values of each distinct tested token, so that duplicates count as a single hypothesis test."""

    def deduplicate(results: Column) -> Column:
        return F.filter(
            results,
            lambda result, i: ~result["value"].eqNullSafe(get(results, i - 1)["value"]),
        )

    def select_p_values(token: Column) -> Column:
        return struct(
            *(token[name].alias(name) for name in ("value", "p_key", "p_made"))
        )

    return let(
        sort_array(
            transform(
                F.filter(tokens, lambda token: token["p_key"].isNotNull()),
                select_p_values,
            )
        ),
        deduplicate,
    )


def select_keys_by_fdr(
    tokens: Column, false_discovery_rate: float, family: Column | None = None
) -> Column:
    """Select keys from an array of tested tokens using Benjamini-Hochberg over ``family`` (default: all tokens)."""

    def get_p_value(token: Column) -> Column:
        return when(token["p_key"] >= _MIN_KEY_PROBABILITY, token["p_made"]).otherwise(
            1.0
        )

    def find_cutoff(p_values: Column) -> Column:
        return array_max(
            F.filter(
                p_values,
                lambda p, i: p * F.size(p_values) <= (i + 1) * false_discovery_rate,
            )
        )

    p_values = sort_array(transform(tokens if family is None else family, get_p_value))
    return let(
        let(p_values, find_cutoff),
        lambda cutoff: F.filter(tokens, lambda token: get_p_value(token) <= cutoff),
    )


def _with_fields(token: Column, **fields: Column) -> Column:
    for name, value in fields.items():
        token = token.withField(name, value)
    return token


def _infer_encoding(token: Column) -> Column:
    """Add the first matching encoding, with its alphabet, each symbol's zero-based class id and the class sizes."""

    def match_encoding(name: str, alphabet: str) -> Column:
        case_flags = [(symbol.isupper(), symbol.islower()) for symbol in alphabet]
        distinct_flags = sorted(set(case_flags))
        classes = tuple(map(distinct_flags.index, case_flags))
        sizes = tuple(map(case_flags.count, distinct_flags))
        fields = f"'{name}' AS name, '{alphabet}' AS alphabet, array{classes} AS classes, array{sizes} AS sizes"
        return when(
            token["value"].rlike(f"^[{re.escape(alphabet)}]+$"),
            expr(f"struct({fields})"),
        )

    return _with_fields(
        token, encoding=coalesce(*(match_encoding(*encoding) for encoding in ENCODINGS))
    )


def _decode_symbols(token: Column) -> Column:
    symbols = split(token["value"], "")
    alphabet = token["encoding"]["alphabet"]
    return _with_fields(
        token, numbers=transform(symbols, lambda symbol: instr(alphabet, symbol) - 1)
    )


def _classify_symbols(token: Column) -> Column:
    return _with_fields(
        token,
        classes=transform(token["numbers"], lambda n: token["encoding"]["classes"][n]),
    )


def _run_tests(token: Column) -> Column:
    alphabet = token["encoding"]["alphabet"]
    class_sizes = token["encoding"]["sizes"]
    length = octet_length(token["value"])
    base = octet_length(alphabet)

    def chi2_term(observed: Column, probability: Column) -> Column:
        return (observed - length * probability) ** 2 / (length * probability)

    def symbol_chi2_term(symbol: Column) -> Column:
        return chi2_term(
            length - octet_length(replace(token["value"], symbol)), 1 / base
        )

    def class_chi2_term(size: Column, class_id: Column) -> Column:
        return chi2_term(
            F.size(F.filter(token["classes"], lambda x: x == class_id)), size / base
        )

    chi2_between = total(transform(class_sizes, class_chi2_term))
    chi2_within = total(transform(split(alphabet, ""), symbol_chi2_term)) - chi2_between

    p_same_pair = total(transform(class_sizes, lambda size: (size / base) ** 2))
    p_same_triple = total(transform(class_sizes, lambda size: (size / base) ** 3))
    transitions = total(
        zip_with_next(token["classes"], lambda left, right: (left != right).cast("int"))
    )
    variance = (length - 1) * p_same_pair * (1 - p_same_pair) + 2.0 * (length - 2) * (
        p_same_triple - p_same_pair**2
    )

    mean = (base - 1) / 2
    lag_product_sum = total(
        zip_with_next(
            token["numbers"], lambda left, right: (left - mean) * (right - mean)
        )
    )
    return _with_fields(
        token.dropFields("numbers", "classes"),
        between_classes=chi2_between,
        within_classes=_as_z_score(chi2_within, base - array_size(class_sizes)),
        runs=try_divide(transitions - (length - 1) * (1 - p_same_pair), sqrt(variance)),
        serial=try_divide(12 * lag_product_sum, (base**2 - 1) * sqrt(length - 1)),
    )


def _combine_test_scores(token: Column) -> Column:
    """Combine the test scores into one statistic and add the ``p_key`` and ``p_made`` p-values.

    For a non-random token the statistic is noncentral chi-squared, so its square root is approximately
    normal with unit variance.
    """
    # Use one-sided scores: better-than-chance mixing doesn't indicate ordinary text and is common in hand-typed keys.
    uniformity_z = greatest(token["within_classes"], lit(0))
    runs_z = least(token["runs"], lit(0))
    statistic = (
        token["between_classes"] + uniformity_z**2 + runs_z**2 + token["serial"] ** 2
    )
    dof = array_size(token["encoding"]["sizes"]) + 2
    nonrandom_mean = sqrt(DEPARTURE_PER_SYMBOL * octet_length(token["value"]) + dof - 1)
    p_key = _normal_cdf(-_as_z_score(statistic, dof))
    p_nonrandom = _normal_cdf(sqrt(statistic) - nonrandom_mean)
    return _with_fields(token, p_key=p_key, p_made=p_nonrandom)


def _as_z_score(chi2: Column, dof: Column) -> Column:
    """Convert a chi-squared statistic to a z-score using the Wilson-Hilferty (1931) approximation."""
    variance = 2 / (9 * dof)
    return (cbrt(chi2 / dof) - 1 + variance) / sqrt(variance)


def _normal_cdf(z_score: Column) -> Column:
    """Approximate the standard normal CDF to within 0.00014 using the logistic fit of Bowling et al. (2009)."""
    return let(z_score, lambda z: 1 / (1 + exp(-1.5976 * z - 0.07056 * z**3)))
