"""Tests for secret scanning against a Python regex reference. All credentials in this file are fake."""

import base64
import random
import re
from collections import Counter

import numpy as np
import pytest

from orderloom.llm.randomness import (
    ENCODINGS,
    select_keys_by_fdr,
    with_randomness_tests,
)
from orderloom.llm.secret_scan import redact_secrets, scan_secrets
from orderloom.sources.tables import create_local_dataframe
from tests.llm.corpus import collect_by_id, make_documents

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
HEX = "9f86d081884c7d659a2feaa0c55ad015"
KEY = "q7Zk2LmX9vTb4RwY8cHn3JdP6sGf1AeU5oNi0KxB"
TEXTS_WITH_SECRETS = [
    f'😀 é token = "{HEX}" and again {HEX}',
    "PassWord:'hunter2' api_key=short APIKEY\" : longer.one ſecret=notfolded",
    "token=token = swallowed, secret=secret=nested",
    f"AKIA{'A' * 15} AKIA{'A' * 16} xAKIAAKIA{'7' * 30} token=AKIA{'B' * 16}",
    f"{'a' * 23} {'a' * 24} {HEX}{HEX}",
    "secret=abcdef 😀" * 3000,
]
NON_RANDOM_TOKENS = [
    "AbstractSingletonProxyFactoryBean",
    "getElementsByTagNameNS2",
    "test_that_the_reader_skips_blank_lines",
    "usr/local/share/applications/defaults",
    "2024-03-15-quarterly-report-final-v2",
    "Donaudampfschifffahrtsgesellschaft",
    "INTERNATIONALIZATIONS",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "0123456789ABCDEF0123456789ABCDEF",
    "A1B2A1B2A1B2A1B2A1B2A1B2A1B2",
    "123456789012345678901234",
    "-" * 40,
]


def find_secrets_by_regex(text):
    spans = [
        (*match.span(), 0)
        for match in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(match[2]) >= 6
    ]
    spans += [
        (*match.span(), 1)
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        (*match.span(), 2)
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return [
        (("assign", "access", "hex")[kind], start, end)
        for start, end, kind in sorted(spans, key=lambda s: s[::2])
    ]


def random_keys(length, count=40):
    rng = random.Random(length)
    return [
        "".join(rng.choices(alphabet, k=length))
        for _, alphabet in ENCODINGS
        for _ in range(count)
    ]


def run_randomness_tests(spark, tokens):
    tokens_df = create_local_dataframe(
        spark,
        "tokens array<struct<value: string>>",
        [[[{"value": token}]] for token in tokens],
    )
    return [
        row.tokens[0] for row in with_randomness_tests(tokens_df, "tokens").collect()
    ]


def test_spans_match_python_regex(spark, sample_texts):
    texts = [*sample_texts, *TEXTS_WITH_SECRETS]
    result = collect_by_id(scan_secrets(make_documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert result[doc_id].spans == find_secrets_by_regex(text or "")


def test_assignment_span_starts_at_name_and_requires_min_value_length(spark):
    (row,) = scan_secrets(
        make_documents(spark, [f"😀 Token: 'abcdef' password=short secret={KEY}"])
    ).collect()
    assert row.spans == [("assign", 2, 16), ("assign", 33, 80)]


def test_randomness_statistics_for_hex_key(spark):
    (result,) = run_randomness_tests(spark, [HEX])
    values = np.array([int(symbol, 16) for symbol in HEX])
    n_digits = (values < 10).sum()
    n_transitions = np.count_nonzero(np.diff(values < 10))
    chi2_between = (n_digits - 20) ** 2 / 20 + (32 - n_digits - 12) ** 2 / 12
    chi2_within = (
        sum((Counter(values)[value] - 2) ** 2 / 2 for value in range(16)) - chi2_between
    )
    p_same_pair = 0.625**2 + 0.375**2
    p_same_triple = 0.625**3 + 0.375**3
    assert result.encoding.name == "hex"
    assert result.between_classes == pytest.approx(chi2_between)
    assert result.within_classes == pytest.approx(
        ((chi2_within / 14) ** (1 / 3) - 1 + 1 / 63) * 63**0.5
    )
    variance = 31 * p_same_pair * (1 - p_same_pair) + 2 * 30 * (
        p_same_triple - p_same_pair**2
    )
    assert result.runs == pytest.approx(
        (n_transitions - 31 * (1 - p_same_pair)) / variance**0.5
    )
    assert result.serial == pytest.approx(
        (values[1:] - 7.5) @ (values[:-1] - 7.5) / np.var(range(16)) / 31**0.5
    )


def test_random_key_scores_are_standardized(spark):
    results = run_randomness_tests(spark, random_keys(64))
    for statistic in ("within_classes", "runs", "serial"):
        scores = [token[statistic] for token in results]
        assert (np.mean(scores), np.std(scores)) == pytest.approx((0, 1), abs=0.17)
    for alpha in (0.05, 0.2, 0.5):
        assert 0 < np.mean([token.p_key < alpha for token in results]) <= alpha


@pytest.mark.parametrize(
    ("length", "least_share"), [(20, 0.75), (32, 0.95), (64, 0.99)]
)
def test_recall_increases_with_key_length(spark, length, least_share):
    rows = scan_secrets(
        make_documents(spark, [f"é use {key}." for key in random_keys(length)])
    ).collect()
    assert (
        np.mean(
            [any(span[1:] == (6, 6 + length) for span in row.spans) for row in rows]
        )
        >= least_share
    )


def test_detects_prefixed_and_long_keys_but_ignores_non_random_tokens(spark):
    blob = base64.b64encode(random.Random(0).randbytes(30_000)).decode()
    texts = [f"see files/2024-report/{KEY}/view", blob, *NON_RANDOM_TOKENS]
    result = collect_by_id(scan_secrets(make_documents(spark, texts)))
    assert result[0].spans == [("random", 22, 62)]
    assert ("random", 0, len(blob)) in result[1].spans
    assert [
        texts[i]
        for i in range(2, len(texts))
        if any(span.kind == "random" for span in result[i].spans)
    ] == []


def test_repeated_identifiers_and_untested_paths_do_not_affect_detection(spark):
    paths = [f"docs/user-guide/chapter_{i}/index" for i in range(100)]
    short_suffix = " ".join(NON_RANDOM_TOKENS[:4])
    long_suffix = " ".join(NON_RANDOM_TOKENS[:4] * 25 + paths)
    keys = random_keys(20, count=5)
    result = collect_by_id(
        scan_secrets(
            make_documents(
                spark,
                [
                    f"{key} {key} {suffix}"
                    for suffix in (short_suffix, long_suffix)
                    for key in keys
                ],
            )
        )
    )
    spans = [result[doc_id].spans for doc_id in range(2 * len(keys))]
    assert spans[: len(keys)] == spans[len(keys) :]
    assert [("random", 0, 20), ("random", 21, 41)] in spans


def test_fdr_selection_uses_step_up_procedure(spark):
    families = [[0.04], [0.04, 0.9], [0.04, 0.03], [0.001, 0.04, 0.9], []]
    rows = [
        [[{"p_key": 0.5, "p_made": p_value} for p_value in family]]
        for family in families
    ]
    tokens_df = create_local_dataframe(
        spark, "tokens array<struct<p_key: double, p_made: double>>", rows
    )
    selected = tokens_df.select(
        select_keys_by_fdr(tokens_df.tokens, 0.05)["p_made"]
    ).collect()
    assert [row[0] for row in selected] == [[0.04], [], [0.04, 0.03], [0.001], []]


def test_redaction_replaces_only_secrets(spark):
    cases = {
        None: None,
        "": "",
        "nothing here": "nothing here",
        HEX: "[SECRET]",
        f"😀 {KEY} é": "😀 [SECRET] é",
        f"token = 'x-{HEX}-y', {HEX}": "token = '[SECRET]', [SECRET]",
        f"{'a' * 24}AKIA{'A' * 16}!": "[SECRET]!",
        "secret=abcdef 😀" * 3000: "secret=[SECRET] 😀" * 3000,
    }
    docs = make_documents(spark, list(cases))
    assert redact_secrets(docs).columns == docs.columns
    assert (
        redact_secrets(docs).collect()
        == make_documents(spark, list(cases.values())).collect()
    )


def test_handles_edge_case_ids_and_empty_input_without_python_udfs_or_shuffles(spark):
    scanned = scan_secrets(make_documents(spark, [HEX] * 3, ids=[1, 1, None]))
    assert scanned.collect() == [(doc_id, [("hex", 0, 32)]) for doc_id in (1, 1, None)]
    assert not re.search(
        "Python|Arrow|Exchange", scanned._jdf.queryExecution().executedPlan().toString()
    )
    assert scan_secrets(make_documents(spark, [])).collect() == []
