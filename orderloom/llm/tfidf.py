"""TF-IDF vectorization of texts over a given vocabulary."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.block_max import Vectors
from orderloom.llm.ragged import Ragged, count_distinct, lengths_to_offsets
from orderloom.llm.words import SEARCH_TERMS, WordBatch

# Each word also emits prefixes of these lengths followed by "*", so that inflected forms share terms.
STEM_LENGTHS = (3, 5, 7)


@dataclass(frozen=True)
class TermCounts:
    """Sparse term frequencies: each text's distinct terms, as indices into ``vocabulary``, and their counts."""

    vocabulary: pa.Array
    terms: Ragged
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: pa.Array | None = None) -> "TermCounts":
        """Count the terms in each text, restricted to ``vocabulary`` if given.

        Terms are lowercase words without punctuation, plus their stems.
        """
        words = WordBatch(texts, SEARCH_TERMS)
        word_ids, distinct_words = words.numbered()
        terms = pa.concat_arrays(_expand_with_stems(pc.utf8_lower(distinct_words)))
        if vocabulary is None:
            vocabulary = terms.unique()
        term_ids = pc.index_in(terms, value_set=vocabulary).fill_null(-1).to_numpy()
        word_terms = term_ids.reshape(len(STEM_LENGTHS) + 1, len(distinct_words)).T
        doc_terms = (
            Ragged(
                word_terms[word_terms >= 0],
                lengths_to_offsets((word_terms >= 0).sum(axis=1)),
            )
            .take(word_ids)
            .merge(words.offsets)
        )
        keys, counts = count_distinct(doc_terms.owners << 32 | doc_terms.values)
        return cls(
            vocabulary,
            Ragged.grouped(keys & (2**32 - 1), keys >> 32, len(texts)),
            counts,
        )

    def vectors(self, idf: np.ndarray) -> Vectors:
        """Return unit-length TF-IDF vectors weighted by ``(1 + ln count) * idf``."""
        return Vectors.normalized(
            self.terms, (1 + np.log(self.counts)) * idf[self.terms.values]
        )


def compute_idf(doc_frequencies: np.ndarray, num_docs: int) -> np.ndarray:
    """Compute inverse document frequencies, smoothed so that every term has a finite, positive weight."""
    return np.log((1 + num_docs) / (1 + doc_frequencies)) + 1


def _expand_with_stems(words: pa.Array) -> list[pa.Array]:
    wildcard = pa.scalar("*", words.type)
    separator = pa.scalar("", words.type)
    stems = (pc.utf8_slice_codeunits(words, 0, length) for length in STEM_LENGTHS)
    return [
        words,
        *(pc.binary_join_element_wise(stem, wildcard, separator) for stem in stems),
    ]
