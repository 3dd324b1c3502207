"""Test nearest-neighbor search against brute force and toxicity scores on held-out labels. Insults are synthetic."""

import numpy as np
import pytest

from orderloom.llm.block_max import BlockMaxIndex, Vectors
from orderloom.llm.plans import read_corpus_table, toxicity_scores
from orderloom.llm.ragged import Ragged
from orderloom.llm.toxicity import (
    ToxicityConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from orderloom.sources.tables import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, make_documents, random_text

INSULTS = ("Grobbuck!", "ZWÖMPH", "grobbuck zwömph")
TEXTS = [
    f"{random_text(30, seed, 'sea')} {INSULTS[seed % 3] if seed % 8 == 0 else ''}"
    for seed in range(400)
]


def make_labels(spark, rows):
    return create_local_dataframe(spark, "doc_id bigint, toxic int", rows)


@pytest.fixture(scope="module")
def labels(spark):
    return make_labels(spark, [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(300)])


@pytest.fixture(scope="module")
def model(spark, labels):
    return fit_toxicity(make_documents(spark, TEXTS), labels)


def random_vectors(num_vectors, num_terms, seed):
    """Return random vectors in sparse and dense form, with few distinct weights so cosine similarities often tie."""
    rng = np.random.default_rng(seed)
    weights = rng.integers(1, 3, (num_vectors, num_terms)) * (
        rng.random((num_vectors, num_terms)) < 2 / num_terms
    )
    rows, columns = weights.nonzero()
    vectors = Vectors.normalized(
        Ragged.grouped(columns, rows, num_vectors), weights[rows, columns].astype(float)
    )
    dense = np.zeros((num_vectors, num_terms))
    dense[rows, columns] = vectors.weights
    return vectors, dense


@pytest.mark.parametrize(("count", "terms"), [(20, 30), (3000, 6), (3000, 400)])
def test_nearest_neighbors_match_brute_force(count, terms):
    (examples, dense), (queries, dense_queries) = random_vectors(
        count, terms, 1
    ), random_vectors(2500, terms, 2)
    cosines = dense_queries @ dense.T
    top_indices = np.argsort(-cosines, axis=1, kind="stable")[:, :7]
    expected = np.take_along_axis(cosines, top_indices, axis=1)
    indices, actual = BlockMaxIndex(examples, terms).nearest(queries, 7)
    assert (actual == expected).all() and (
        indices == np.where(expected > 0, top_indices, -1)
    ).all()


def test_scores_include_nearest_examples_as_evidence(spark, model):
    result = collect_by_id(score_toxicity(make_documents(spark, TEXTS), model))
    assert {doc_id for doc_id, row in result.items() if row.score >= 0.3} == set(
        range(0, 400, 8)
    )
    nearest = result[312].evidence[0]
    assert (nearest.doc_id, nearest.cosine, nearest.toxic) == (
        0,
        pytest.approx(1),
        True,
    )
    assert all(
        example.doc_id < 300 for row in result.values() for example in row.evidence
    )


def test_idf_includes_unlabeled_documents(model):
    doc_frequency = sum("grobbuck" in text.lower() for text in TEXTS)
    assert model.idf[model.vocabulary.to_pylist().index("grobbuck")] == pytest.approx(
        np.log(401 / (1 + doc_frequency)) + 1
    )


def test_drop_toxic_keeps_edge_case_texts_and_detects_trailing_insult(spark, model):
    texts = [*EDGE_CASE_TEXTS, f"{EDGE_CASE_TEXTS[-1]} grobbucks", "zwömph", "zwömph"]
    docs = make_documents(spark, texts, ids=[*range(len(EDGE_CASE_TEXTS)), 1, 1, None])
    assert (
        drop_toxic(docs, model).collect()
        == make_documents(spark, EDGE_CASE_TEXTS).collect()
    )
    assert score_toxicity(make_documents(spark, []), model).collect() == []


def test_fit_respects_max_examples_and_max_postings(spark, labels):
    assert (
        0
        < len(
            fit_toxicity(
                make_documents(spark, TEXTS), labels, ToxicityConfig(max_examples=80)
            ).example_ids
        )
        < 25
    )
    assert (
        0
        < len(
            fit_toxicity(
                make_documents(spark, TEXTS), labels, ToxicityConfig(max_postings=20)
            ).example_ids
        )
        <= 5
    )


def test_fit_handles_empty_null_and_conflicting_labels(spark):
    docs = make_documents(spark, ["a", "a", "b", None], ids=[1, 1, 2, 3])

    def fit_and_score(docs, label_rows):
        return {
            row.score
            for row in score_toxicity(
                docs, fit_toxicity(docs, make_labels(spark, label_rows))
            ).collect()
        }

    assert (
        fit_and_score(docs, [])
        == fit_and_score(docs, [(1, 0), (2, None), (None, 1), (9, 1)])
        == {0}
    )
    assert fit_and_score(docs, [(1, 0), (1, 1), (3, 1)]) == {1}
    assert fit_and_score(make_documents(spark, []), [(1, 1)]) == set()


def test_precision_recall_and_calibration_on_held_out_documents(spark, large_dir):
    scored_df = toxicity_scores(spark, large_dir).join(
        read_corpus_table(spark, large_dir, "labels"), "doc_id"
    )
    held_out = scored_df.where("held_out").toPandas()
    true_positives = (held_out.predicted & held_out.toxic).sum()
    assert (
        true_positives / held_out.toxic.sum() > 0.9
        and true_positives / held_out.predicted.sum() > 0.9
    )
    assert held_out.score.mean() == pytest.approx(held_out.toxic.mean(), abs=0.015)
    assert not {
        example["doc_id"] for evidence in held_out.evidence for example in evidence
    } & set(held_out.doc_id)
