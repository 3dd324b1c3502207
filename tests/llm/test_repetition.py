"""Tests for the repetition rules against brute-force n-gram counting."""

from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderloom.llm.ragged import Ragged
from orderloom.llm.repetition import evaluate_repetition
from orderloom.llm.suffix_array import find_maximal_repeats, build_suffix_array
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    random_text,
    split_on_whitespace,
)

SEQUENCES = st.lists(st.integers(0, 2), max_size=25)


def repeated_ngram_positions(words, n):
    """Return the positions of words covered by an n-gram that occurs more than once."""
    ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }


@given(SEQUENCES)
def test_suffix_array_matches_naive_sort(symbols):
    symbols = [*symbols, 3]
    suffixes, lcp = build_suffix_array(np.array(symbols))
    assert suffixes.tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:])
    assert lcp[1:].tolist() == [
        len(commonprefix([symbols[a:], symbols[b:]])) for a, b in pairwise(suffixes)
    ]


@given(st.lists(SEQUENCES, min_size=1, max_size=4))
def test_maximal_repeats_match_brute_force(rows):
    sequences = Ragged.of_lists(rows, np.int64)
    expected = []
    for row, row_offset in zip(rows, sequences.offsets):
        spans = [
            (start, end)
            for start in range(len(row))
            for end in range(start + 1, len(row) + 1)
        ]
        counts = Counter(tuple(row[start:end]) for start, end in spans)
        repeats = {
            (start, end) for start, end in spans if counts[tuple(row[start:end])] > 1
        }
        expected += sorted(
            (row_offset + a, b - a)
            for a, b in repeats
            if not {(a - 1, b), (a, b + 1)} & repeats
        )
    assert list(zip(*find_maximal_repeats(sequences))) == expected


def test_metrics_on_sample_texts_match_brute_force(spark, sample_texts):
    result = collect_by_id(evaluate_repetition(make_documents(spark, sample_texts)))
    for doc_id, text in enumerate(text or "" for text in sample_texts):
        row, words = result[doc_id], split_on_whitespace(text)
        lines = [line for line in text.split("\n") if split_on_whitespace(line)]
        repeated_words = [words[i] for i in sorted(repeated_ngram_positions(words, 5))]
        assert (row.n_words, row.word_chars) == (len(words), len("".join(words)))
        assert row.n_symbols == sum(character in "#*$%&|<>" for character in text)
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(repeated_ngram_positions(words, 3))
        assert row.base_failed == (
            len(words) < 50 or 2 * row.n_repeat_words > len(words)
        )
        assert row.covered_fraction == pytest.approx(
            len("".join(repeated_words)) / max(row.word_chars, 1)
        )
        assert [
            word
            for start, end in row.repeated_spans
            for word in split_on_whitespace(text[start:end])
        ] == repeated_words
        assert not repeated_ngram_positions(words, row.longest_repeat + 1)
        assert row.longest_repeat == 0 or repeated_ngram_positions(
            words, row.longest_repeat
        )


def test_threshold_boundaries(spark):
    def make_text_with_repeat(repeat_length, filler_length):
        passage = " ".join(f"r{i:04d}" for i in range(repeat_length))
        return " ".join(
            [passage, *(f"w{i:04d}" for i in range(filler_length)), passage]
        )

    cases = {
        random_text(49): (True, False),
        random_text(50): (False, True),
        make_text_with_repeat(15, 70): (False, True),
        make_text_with_repeat(15, 69): (False, False),
        make_text_with_repeat(25, 50): (False, False),
        make_text_with_repeat(25, 49): (True, False),
        make_text_with_repeat(200, 5000): (False, True),
        make_text_with_repeat(201, 5000): (False, False),
    }
    result = collect_by_id(evaluate_repetition(make_documents(spark, list(cases))))
    assert [(result[i].base_failed, result[i].kept) for i in range(len(cases))] == list(
        cases.values()
    )


def test_duplicate_ids_null_ids_and_empty_input(spark):
    rows = evaluate_repetition(
        make_documents(spark, [random_text(60)] * 3, ids=[1, 1, None])
    ).collect()
    assert [(row.doc_id, row.n_repeat_words, row.kept) for row in rows] == [
        (1, 0, True),
        (1, 0, True),
        (None, 0, True),
    ]
    assert evaluate_repetition(make_documents(spark, [])).collect() == []
