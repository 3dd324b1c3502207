"""Toxicity scoring with a k-nearest-neighbours classifier over labelled examples.

Toxic words make up a small part of a toxic text, so neighbours over the full vocabulary would only share
its topic. The vocabulary is therefore restricted to terms associated with toxic labels. Each text becomes a
TF-IDF vector over these terms, using document frequencies from the whole corpus, and a block-max index finds
its exact nearest neighbours. Their votes are weighted by squared cosine similarity, and a logistic curve
fitted to the examples' leave-one-out votes converts the result to a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    desc,
    size,
    sqrt,
    struct,
    xxhash64,
)

from orderloom.llm.block_max import BlockMaxIndex, Vectors
from orderloom.llm.ragged import Ragged, lengths_to_offsets
from orderloom.llm.tasks import map_chunks, iter_chunks, select_texts, sanitize_text
from orderloom.llm.tfidf import TermCounts, compute_idf
from orderloom.operators.joins import join_lookup
from orderloom.workspace import materialize, ship_package

THRESHOLD = 0.3

_PREDICTION_SCHEMA = "struct<score: double, evidence: array<struct<doc_id: bigint, cosine: double, toxic: boolean>>>"
_COUNT_BATCH_BYTES = 4 * 2**20
_WILSON_Z_SCORE = 2.0
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class ToxicityConfig:
    """Training parameters. The three ``max_*`` limits cap the collected and broadcast data at about 50 MB.

    A term enters the vocabulary if it multiplies the odds of toxicity by more than ``min_lift``, measured at
    the lower confidence bound (two standard errors) over all labelled texts. The examples are a uniform sample
    of those texts, limited to ``max_examples`` texts and ``max_postings`` terms in total.
    """

    neighbours: int = 15
    min_lift: float = 8.0
    max_terms: int = 8192
    max_examples: int = 30_000
    max_postings: int = 4_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted k-NN model. ``blank_score`` is the fallback for texts that share no term with any indexed example."""

    vocabulary: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    toxic: np.ndarray
    neighbours: int
    base_rate: float
    blank_score: float
    curve: tuple[float, float] = (1.0, 0.0)

    def votes(self, neighbour_indices: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Return the log odds of each row's weighted vote, using the base rate as a prior worth one exact match."""
        weights = cosines**2
        is_toxic = np.append(self.toxic, False)[neighbour_indices]
        toxic_weight = weights.sum(axis=1, where=is_toxic)
        non_toxic_weight = weights.sum(axis=1, where=~is_toxic)
        return np.log(
            (toxic_weight + self.base_rate) / (non_toxic_weight + 1 - self.base_rate)
        )

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's toxicity ``score``, with its nearest neighbours as ``evidence``."""
        indices, cosines = self.index.nearest(
            TermCounts.of(texts, self.vocabulary).vectors(self.idf), self.neighbours
        )
        found = indices >= 0
        scores = np.where(
            found[:, 0],
            _sigmoid(np.polyval(self.curve, self.votes(indices, cosines))),
            self.blank_score,
        )
        columns = [
            self.example_ids[indices[found]],
            cosines[found],
            self.toxic[indices[found]],
        ]
        examples = pa.StructArray.from_arrays(columns, ["doc_id", "cosine", "toxic"])
        evidence = pa.ListArray.from_arrays(
            lengths_to_offsets(found.sum(axis=1)).astype(np.int32), examples
        )
        return pa.StructArray.from_arrays([scores, evidence], ["score", "evidence"])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: ToxicityConfig = ToxicityConfig()
) -> ToxicityModel:
    """Fit a toxicity model on ``docs``, using the ``doc_id`` and ``toxic`` columns of ``labels``.

    Null labels and labels with no matching document are ignored. A document with conflicting labels is treated
    as toxic. If there are no toxic labels, or no labels at all, every text scores 0.
    """
    texts = select_texts(docs)
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(bool_or(col("toxic").cast("boolean")).alias("toxic"))
        .dropna()
    )
    labelled = join_lookup(texts, doc_labels, ["doc_id"])
    labelled_count, toxic_count = labelled.agg(count("*"), count_if("toxic")).first()
    base_rate = (toxic_count + 0.5) / (labelled_count + 1)
    vocabulary = _select_vocabulary(labelled, base_rate, config)
    idf = _corpus_idf(texts, vocabulary)

    doc_ids, is_toxic, term_counts = _sample_examples(labelled, vocabulary, config)
    is_empty = term_counts.terms.lengths == 0
    blank_score = (is_toxic[is_empty].sum() + toxic_count / max(labelled_count, 1)) / (
        is_empty.sum() + 1
    )
    sort_order = np.array(
        sorted(
            np.flatnonzero(~is_empty), key=lambda row: term_counts.terms[row].tolist()
        ),
        np.int64,
    )
    vectors = term_counts.vectors(idf).take(sort_order)
    index = BlockMaxIndex(vectors, len(vocabulary))
    examples = doc_ids[sort_order], is_toxic[sort_order]
    model = ToxicityModel(
        vocabulary, idf, index, *examples, config.neighbours, base_rate, blank_score
    )
    return replace(model, curve=_calibrate(model, vectors))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, toxicity ``score`` from 0 to 1 and nearest neighbours as ``evidence``.

    The score depends only on the text, so rows with a null or duplicate id are scored normally. A null or empty
    text has no neighbours and falls back to the toxicity rate of the examples with no vocabulary terms.
    Ties between neighbours are broken by index order. Empty input returns an empty DataFrame.
    """
    return docs.select(
        "doc_id", _predict_toxicity(docs.sparkSession, model).alias("verdict")
    ).select("doc_id", "verdict.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return docs.where(_predict_toxicity(docs.sparkSession, model)["score"] < threshold)


def _predict_toxicity(spark: SparkSession, model: ToxicityModel) -> Column:
    ship_package(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_chunks(
            pa.record_batch({"text": texts}) for texts in text_batches
        ):
            yield broadcast_model.value.judge(batch["text"])

    return predict(sanitize_text())


def _select_vocabulary(
    labelled: DataFrame, base_rate: float, config: ToxicityConfig
) -> pa.Array:
    """Select the terms most associated with toxicity, ranked by the Wilson score lower bound of their toxicity rate."""

    def count_docs_per_term(batch: pa.RecordBatch) -> dict:
        term_counts = TermCounts.of(batch["text"])
        term_ids = term_counts.terms.values
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[
            term_counts.terms.owners
        ]
        toxic_counts = np.bincount(
            term_ids[is_toxic], minlength=len(term_counts.vocabulary)
        )
        return {
            "term": term_counts.vocabulary,
            "docs": np.bincount(term_ids),
            "hits": toxic_counts,
        }

    num_docs = F.sum("docs")
    num_toxic = F.sum("hits")
    z = _WILSON_Z_SCORE
    lower_bound = (
        num_toxic
        + z**2 / 2
        - z * sqrt(num_toxic * (1 - num_toxic / num_docs) + z**2 / 4)
    ) / (num_docs + z**2)
    min_odds = config.min_lift * base_rate / (1 - base_rate)
    counts = map_chunks(
        labelled,
        count_docs_per_term,
        "term string, docs int, hits int",
        _COUNT_BATCH_BYTES,
    )
    candidates = (
        counts.groupBy("term")
        .agg(lower_bound.alias("share"))
        .where(col("share") > min_odds / (1 + min_odds))
    )
    top_terms = candidates.orderBy(desc("share"), "term").take(config.max_terms)
    return pa.array([row.term for row in top_terms], pa.large_string())


def _corpus_idf(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    def count_docs_per_term(batch: pa.RecordBatch) -> dict:
        doc_counts = np.bincount(TermCounts.of(batch["text"], vocabulary).terms.values)
        return {"place": np.flatnonzero(doc_counts), "docs": doc_counts[doc_counts > 0]}

    doc_frequencies = np.zeros(len(vocabulary))
    for term_id, num_docs in (
        map_chunks(texts, count_docs_per_term, "place int, docs int")
        .groupBy("place")
        .sum("docs")
        .collect()
    ):
        doc_frequencies[term_id] = num_docs
    return compute_idf(doc_frequencies, texts.count())


def _sample_examples(
    labelled: DataFrame, vocabulary: pa.Array, config: ToxicityConfig
) -> tuple[np.ndarray, np.ndarray, TermCounts]:
    """Sample labelled texts in ``doc_id`` hash order and return their ids, labels and term counts."""

    def count_terms(batch: pa.RecordBatch) -> dict:
        term_counts = TermCounts.of(batch["text"], vocabulary)
        counts = Ragged(term_counts.counts, term_counts.terms.offsets).to_lists()
        return {
            "doc_id": batch["doc_id"],
            "toxic": batch["toxic"],
            "terms": term_counts.terms.to_lists(),
            "counts": counts,
        }

    schema = "doc_id bigint, toxic boolean, terms array<bigint>, counts array<bigint>"
    deduplicated = (
        map_chunks(labelled, count_terms, schema)
        .groupBy("doc_id")
        .agg(F.max(struct("*")).alias("example"))
    )
    examples = materialize(deduplicated.select("example.*"))
    sort_keys = xxhash64("doc_id"), "doc_id"
    candidates = (
        examples.select("doc_id", size("terms").alias("size"))
        .orderBy(*sort_keys)
        .limit(config.max_examples)
    )
    flagged = candidates.withColumn(
        "fits", F.sum("size").over(Window.orderBy(*sort_keys)) <= config.max_postings
    )
    sample = (
        examples.join(broadcast(flagged.where("fits")), "doc_id", "left_semi")
        .toArrow()
        .sort_by("doc_id")
    )
    terms, counts = (
        Ragged.of_arrow(sample[name].combine_chunks()) for name in ("terms", "counts")
    )
    return (
        sample["doc_id"].to_numpy(),
        sample["toxic"].to_numpy(),
        TermCounts(vocabulary, terms, counts.values),
    )


def _calibrate(model: ToxicityModel, examples: Vectors) -> tuple[float, float]:
    """Fit Platt scaling on leave-one-out votes. With few examples, regularization keeps scores near the raw vote."""
    indices, cosines = model.index.nearest(examples, model.neighbours + 1)
    is_not_self = indices != np.arange(len(examples))[:, None]
    cosines *= is_not_self & (is_not_self.cumsum(axis=1) <= model.neighbours)
    features = np.column_stack([model.votes(indices, cosines), np.ones(len(examples))])
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        scores = _sigmoid(features @ coefficients)
        gradient = features.T @ (scores - model.toxic) + coefficients - model.curve
        coefficients -= np.linalg.solve(
            features.T * (scores * (1 - scores)) @ features + np.eye(2), gradient
        )
    return tuple(coefficients)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
