"""BM25 retrieval (Robertson and Zaragoza, 2009) over a single shard, using corpus-wide statistics."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from orderloom.llm.ragged import (
    Ragged,
    count_distinct,
    downcast_integers,
    lengths_to_offsets,
    run_start_mask,
)
from orderloom.llm.words import SEARCH_TERMS, WordBatch

# Number of hash buckets for document frequencies, which keeps the table size independent of the corpus.
TERM_SLOTS = 2**20

_SATURATION, _LENGTH_WEIGHT = 1.2, 0.75
_DOC_BITS = 24

# Weights are quantized to this step, so sums are exact in any order and identical texts tie in every shard.
_WEIGHT_STEP = 2.0**-30

# The most frequent query terms are scored by matrix multiplication, and the rest through their posting lists.
_COMMON_TERMS = 256
QUERIES_PER_BLOCK = 32

# Each matrix multiplication copies the shard's weights, so amortize that cost over several blocks.
_QUERIES_PER_MATMUL = 4 * QUERIES_PER_BLOCK


@dataclass(frozen=True)
class Postings:
    """Per-document term frequencies, sorted by term. A term is a 40-bit hash of a word."""

    terms: np.ndarray
    docs: np.ndarray
    counts: np.ndarray
    doc_lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Postings":
        """Build postings from ``texts``, ignoring ASCII case and punctuation."""
        words = WordBatch(texts, SEARCH_TERMS)
        keys, counts = count_distinct(
            words.hashes().view(np.int64) >> _DOC_BITS << _DOC_BITS | words.owners
        )
        return cls(keys >> _DOC_BITS, keys & (2**_DOC_BITS - 1), counts, words.counts)

    @property
    def slots(self) -> np.ndarray:
        """The document frequency hash bucket of each posting's term."""
        return self.terms & (TERM_SLOTS - 1)


@dataclass(frozen=True)
class CorpusStatistics:
    """Statistics shared by all shards: inverse document frequencies (4 MB) and mean document length in words."""

    idf: np.ndarray
    mean_length: float

    @classmethod
    def of(
        cls, doc_freqs: np.ndarray, doc_count: int, word_count: int
    ) -> "CorpusStatistics":
        """Compute statistics from corpus counts. Terms in at least half the documents get an IDF of 0."""
        odds = (doc_count - doc_freqs + 0.5) / (doc_freqs + 0.5)
        return cls(
            np.log(np.maximum(odds, 1)).astype(np.float32),
            max(word_count, 1) / max(doc_count, 1),
        )


class QueryBatch:
    """A batch of queries, each a row of distinct terms, preprocessed once and reused across shards."""

    def __init__(self, terms: Ragged):
        self.vocabulary, term_ids, query_counts = np.unique(
            terms.values, return_inverse=True, return_counts=True
        )
        self.common = np.argsort(-query_counts, kind="stable")[:_COMMON_TERMS]
        columns = np.full(len(self.vocabulary), -1, np.int16)
        columns[self.common] = np.arange(len(self.common))
        query_ids = terms.owners
        is_common = columns[term_ids] >= 0
        self.has_common = np.zeros((len(terms), len(self.common)), bool)
        self.has_common[query_ids[is_common], columns[term_ids[is_common]]] = True
        self.rare = Ragged.grouped(
            term_ids[~is_common].astype(np.int32), query_ids[~is_common], len(terms)
        )

    def __len__(self) -> int:
        return len(self.rare)


@dataclass(frozen=True)
class Candidates:
    """A set of ``width`` documents to score, with a weighted posting list for each of the sorted ``terms``."""

    terms: np.ndarray
    postings: Ragged
    width: int

    @classmethod
    def merged(cls, parts: Sequence["Candidates"]) -> "Candidates":
        """Merge ``parts`` into one candidate set, renumbering their documents consecutively."""
        terms = np.concatenate([part.terms for part in parts])
        postings = [part.postings for part in parts]
        stacked = Ragged.stacked(postings)
        doc_offsets = lengths_to_offsets([part.width for part in parts])
        stacked.values["doc"] += np.repeat(
            doc_offsets[:-1].astype(np.int32), [len(p.values) for p in postings]
        )
        order = np.argsort(terms, kind="stable")
        starts = np.flatnonzero(run_start_mask(terms[order]))
        return cls(
            terms[order[starts]],
            stacked.take(order).merge(np.append(starts, len(terms))),
            int(doc_offsets[-1]),
        )

    @property
    def size(self) -> int:
        """The number of weights in memory during scoring: the postings plus the dense common-term matrix."""
        return len(self.postings.values) + _COMMON_TERMS * self.width

    def search(self, query_batches: Sequence[QueryBatch]) -> Iterator[np.ndarray]:
        """Yield a query-by-document score matrix for each block of each query batch."""
        for queries in query_batches:
            yield from self._score(queries)

    def _score(self, queries: QueryBatch) -> Iterator[np.ndarray]:
        # Terms missing from these documents map to an extra, empty posting list.
        postings = self.postings.merge(np.append(np.arange(len(self.terms) + 1), -1))
        doc_count = self.width
        list_ids = np.full(len(queries.vocabulary), len(self.terms))
        if len(list_ids):
            vocab_indices = np.minimum(
                np.searchsorted(queries.vocabulary, self.terms), len(list_ids) - 1
            )
            matched = np.flatnonzero(queries.vocabulary[vocab_indices] == self.terms)
            list_ids[vocab_indices[matched]] = matched
        common = postings.take(list_ids[queries.common])
        weights = np.zeros((len(queries.common), doc_count))
        weights[common.owners, common.values["doc"]] = common.values["weight"]
        concat_postings = postings.joiner()
        lengths = postings.lengths[list_ids]
        for block_start in range(0, len(queries), QUERIES_PER_BLOCK):
            if block_start % _QUERIES_PER_MATMUL == 0:
                product = (
                    queries.has_common[
                        block_start : block_start + _QUERIES_PER_MATMUL
                    ].astype(float)
                    @ weights
                )
            scores = product[:QUERIES_PER_BLOCK]
            product = product[QUERIES_PER_BLOCK:]
            term_offsets = queries.rare.offsets[
                block_start : block_start + QUERIES_PER_BLOCK + 1
            ]
            terms = queries.rare.values[term_offsets[0] : term_offsets[-1]]
            counts = lengths.take(terms)
            rare_postings = concat_postings(list_ids.take(terms.compress(counts > 0)))
            posting_offsets = lengths_to_offsets(counts)[
                term_offsets - term_offsets[0]
            ].tolist()
            docs = rare_postings["doc"]
            rare_weights = rare_postings["weight"]
            for row, start, end in zip(scores, posting_offsets, posting_offsets[1:]):
                row += np.bincount(docs[start:end], rare_weights[start:end], doc_count)
            yield scores


class ShardIndex:
    """An inverted index of all terms with a positive IDF, compact enough to persist."""

    def __init__(self, texts: pa.Array, statistics: CorpusStatistics):
        postings = Postings.of(texts)
        mask = statistics.idf[postings.slots] > 0
        self._terms, lengths = count_distinct(postings.terms[mask])
        self._idf = statistics.idf[self._terms & (TERM_SLOTS - 1)]
        self._list_lengths = downcast_integers(lengths)
        self._docs = downcast_integers(postings.docs[mask])
        self._counts = downcast_integers(postings.counts[mask])
        relative_lengths = postings.doc_lengths / statistics.mean_length
        self._norms = _SATURATION * (
            1 - _LENGTH_WEIGHT + _LENGTH_WEIGHT * relative_lengths
        )

    def __len__(self) -> int:
        return len(self._norms)

    def terms_of(self, doc_mask: np.ndarray) -> Ragged:
        """Return the terms of each document selected by ``doc_mask``."""
        _, list_ids, docs = self._postings_of(doc_mask)
        order = np.argsort(docs, kind="stable")
        return Ragged.grouped(self._terms[list_ids[order]], docs[order], doc_mask.sum())

    def scores(self, query_doc: int) -> np.ndarray:
        """Score every document in the shard, using the document at index ``query_doc`` as the query."""
        queries = QueryBatch(self.terms_of(np.arange(len(self)) == query_doc))
        return next(self.search([queries], np.ones(len(self), bool)))[0]

    def search(
        self, query_batches: Sequence[QueryBatch], doc_mask: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the scores of the documents selected by ``doc_mask`` for each block of each query batch."""
        return self.candidates(doc_mask).search(query_batches)

    def candidates(self, doc_mask: np.ndarray) -> Candidates:
        """Build BM25-weighted postings for the documents selected by ``doc_mask``."""
        indices, list_ids, docs = self._postings_of(doc_mask)
        tf = self._counts.take(indices).astype(float)
        weights = (
            self._idf.take(list_ids)
            * tf
            * (_SATURATION + 1)
            / (tf + self._norms[doc_mask].take(docs))
        )
        postings = np.empty(len(indices), [("doc", np.int32), ("weight", np.float32)])
        postings["doc"], postings["weight"] = (
            docs,
            np.rint(weights / _WEIGHT_STEP) * _WEIGHT_STEP,
        )
        starts = np.flatnonzero(run_start_mask(list_ids))
        postings_by_term = Ragged(postings, np.append(starts, len(list_ids)))
        return Candidates(
            self._terms[list_ids[starts]], postings_by_term, int(doc_mask.sum())
        )

    def _postings_of(
        self, doc_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the selected documents' posting indices, posting list IDs and indices within the selection."""
        indices = np.flatnonzero(doc_mask.take(self._docs))
        list_ids = np.repeat(np.arange(len(self._terms)), self._list_lengths).take(
            indices
        )
        return (
            indices,
            list_ids,
            (np.cumsum(doc_mask) - 1).take(self._docs.take(indices)),
        )
