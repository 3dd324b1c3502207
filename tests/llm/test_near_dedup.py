"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm import near_dedup
from orderloom.llm.near_dedup import (
    BLOCK_SHINGLES,
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from orderloom.llm.shingles import ShingleSets
from tests.llm.corpus import collect_by_id, make_documents, random_text


def shingles_of(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_duplicate_groups(texts):
    sets = list(map(shingles_of, texts))
    labels = np.arange(len(texts))
    for left, right in combinations(range(len(texts)), 2):
        overlap = len(sets[left] & sets[right])
        if overlap and 100 * overlap >= 75 * (
            len(sets[left]) + len(sets[right]) - overlap
        ):
            labels[labels == max(labels[left], labels[right])] = min(
                labels[left], labels[right]
            )
    return {
        doc_id: (doc_id, len(sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    }


def make_near_duplicates(text, count, seed):
    """Yield copies with up to five words replaced, so that similarities fall on both sides of the threshold."""
    rng = random.Random(seed)
    for _ in range(count):
        words = text.split()
        for i in rng.sample(range(0, len(words), 9), rng.randint(1, 5)):
            words[i] = "changed"
        yield " ".join(words)


def test_sample_texts_match_brute_force(spark, sample_texts):
    assert collect_by_id(
        find_near_duplicates(make_documents(spark, sample_texts))
    ) == brute_force_duplicate_groups(sample_texts)


@pytest.mark.parametrize("block_shingles", [BLOCK_SHINGLES, 500])
def test_groups_near_threshold_match_brute_force(
    spark, many_partitions, block_shingles
):
    texts = [
        text
        for seed in range(4)
        for text in make_near_duplicates(random_text(70 + 10 * seed, seed), 30, seed)
    ]
    expected = brute_force_duplicate_groups(texts)
    assert 4 < sum(row[3] for row in expected.values()) < 60
    assert (
        collect_by_id(
            find_near_duplicates(
                make_documents(spark, texts), block_shingles=block_shingles
            )
        )
        == expected
    )


def test_links_bucket_members_that_do_not_match_pivot(spark):
    single_band_config = SimilarityConfig(bands=1, band_rows=1)
    base = random_text(300)
    triples = (
        [base, f"{base} {random_text(150, seed)}", f"{base} {random_text(151, seed)}"]
        for seed in range(1, 30)
    )
    texts = next(
        triple
        for triple in triples
        if len(np.unique(ShingleSets.of(pa.array(triple), 5).sketches(1))) == 1
    )
    groups = collect_by_id(
        find_near_duplicates(make_documents(spark, texts), single_band_config)
    )
    assert [groups[doc_id].component_id for doc_id in range(3)] == [0, 1, 1]


def test_inclusive_threshold_with_duplicate_and_null_ids(spark):
    texts = [
        "a b c d e f g",
        "A b c d e f g h",
        "p q r s t u",
        "p q r s t u v",
        "a b c d e f g",
        "a b c d e f g",
    ]
    docs = make_documents(spark, texts, ids=[4, 2, 5, 6, 4, None])
    groups = sorted(find_near_duplicates(docs).collect())
    assert groups == [
        (2, 4, 2, True),
        (4, 3, 2, False),
        (5, 2, 5, True),
        (6, 3, 6, True),
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert {row.doc_id for row in deduplicated.collect()} == {2, 5, 6, None}


def test_duplicates_and_shared_passage_skip_tiling(spark, monkeypatch):
    passage = random_text(100, 1)
    original = random_text(100, 2)
    member_counts = []
    texts = [
        text
        for seed in range(3, 103)
        for text in (f"{passage} {random_text(30, seed)}", f"{original} {seed}")
    ] * 2
    original_tiles = near_dedup._tiles

    def spy_tiles(members, block_shingles):
        member_counts.append(members.count())
        return original_tiles(members, block_shingles)

    monkeypatch.setattr(near_dedup, "_tiles", spy_tiles)
    assert collect_by_id(
        find_near_duplicates(make_documents(spark, texts))
    ) == brute_force_duplicate_groups(texts)
    assert member_counts == [0]


def test_empty_input(spark):
    assert find_near_duplicates(make_documents(spark, [])).collect() == []


def test_sketches_are_fully_populated_and_batch_independent():
    texts = ["one", random_text(6), random_text(30), random_text(5000)]
    batch_sketches = ShingleSets.of(pa.array(texts), 5).sketches(200)
    assert batch_sketches.max() < np.iinfo(np.uint64).max
    for text, sketch in zip(texts, batch_sketches, strict=True):
        assert (ShingleSets.of(pa.array([text]), 5).sketches(200)[0] == sketch).all()


@pytest.mark.parametrize("size", [4, 40, 2000])
def test_jaccard_estimate_is_unbiased_with_variance_no_worse_than_independent_hashes(
    size,
):
    pairs = [
        (text, " ".join(text.split()[size // 4 :]))
        for text in (random_text(size + 4, seed) for seed in range(200))
    ]
    left, right = (
        ShingleSets.of(pa.array(texts), 5).sketches(200)
        for texts in zip(*pairs, strict=True)
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.01)
    assert estimates.std() < 1.15 * (0.75 * 0.25 / 200) ** 0.5
