"""Tests for exact deduplication and its Patricia trie."""

import hashlib
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderloom.llm.exact_dedup import (
    TRIE_BYTES,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from orderloom.llm.patricia import PatriciaTrie
from tests.llm.corpus import collect_by_id, make_documents, split_on_whitespace


@given(st.lists(st.text("ab", max_size=6).map(str.encode), min_size=1))
def test_trie_behaves_like_sorted_dict(keys):
    trie, expected = PatriciaTrie(), {}
    for index, key in enumerate(keys):
        assert trie.setdefault(key, index) == expected.setdefault(key, index)
    assert list(trie.spill(keep=keys[0])) == sorted(
        item for item in expected.items() if item[0] != keys[0]
    )
    assert list(trie.spill()) == [(keys[0], 0)]
    assert trie.size == 0


@pytest.mark.parametrize("trie_bytes", [TRIE_BYTES, 1])
def test_duplicate_groups_match_reference_regardless_of_spills(
    spark, configure, sample_texts, trie_bytes
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    texts = [*sample_texts, *["hot text", "hot  text", "hot test"] * 100]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups["".join(split_on_whitespace(text))].append((-len(text or ""), doc_id))
    expected = {
        doc_id: (
            doc_id,
            min(rows)[1],
            len(rows),
            doc_id == min(rows)[1],
            hashlib.sha256(content.encode()).digest(),
        )
        for content, rows in groups.items()
        for _, doc_id in rows
    }
    assert (
        collect_by_id(
            find_exact_duplicates(make_documents(spark, texts), trie_bytes=trie_bytes)
        )
        == expected
    )


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    docs = make_documents(spark, ["ab", "a b", "a\tb", "AB"], ids=[-5, 9, 7, 1])
    assert {
        row.doc_id: row.keep_id for row in find_exact_duplicates(docs).collect()
    } == {-5: 7, 9: 7, 7: 7, 1: 1}
    assert (
        collect_by_id(find_exact_duplicates(docs, prefer_longest=False))[9].keep_id
        == -5
    )
    assert all(row.kept for row in find_exact_duplicates(docs, ignored="").collect())


def test_counts_identical_rows_and_keeps_one(spark):
    docs = make_documents(
        spark, ["a"] * 20 + ["a", "b", "a"], ids=[1] * 20 + [2, 3, None]
    )
    actual = [row[:3] for row in find_exact_duplicates(docs).collect()]
    assert sorted(actual) == [(1, 1, 21)] * 20 + [(2, 1, 21), (3, 3, 1)]
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(str(row.doc_id) for row in deduplicated_df.collect()) == [
        "1",
        "3",
        "None",
    ]


@pytest.mark.parametrize("broadcasts", [True, False])
def test_keeps_distinct_text_sharing_id_with_dropped_duplicate(
    spark, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    expected = [
        (0, "é \x00a"),
        (1, "only here"),
        (2, "b \t\n\x0b\x0c\r"),
        (2, "c"),
        (5, " "),
    ]
    rows = [(1, "é\x00a"), (2, "b"), (3, "b"), (4, "c"), (5, None), *expected]
    deduplicated_df = drop_exact_duplicates(
        make_documents(
            spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
        )
    )
    assert (
        sorted((row.doc_id, row.text) for row in deduplicated_df.collect()) == expected
    )


def test_deduplicates_with_custom_ignored_characters(spark):
    docs = make_documents(spark, ["a-b", "ab", "a b", "a b"])
    assert collect_by_id(drop_exact_duplicates(docs, ignored="-")).keys() == {0, 2}
    assert collect_by_id(drop_exact_duplicates(docs, ignored="")).keys() == {0, 1, 2}


def test_handles_empty_input(spark):
    assert find_exact_duplicates(make_documents(spark, [])).collect() == []
