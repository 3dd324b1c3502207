"""Quality filters for repetitive text.

A word-level suffix array finds each document's maximal repeats of any length. Overlapping spans are merged,
and a document is rejected if they cover too much of its text or if any single repeat is too long.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderloom.llm.ragged import Ragged, lengths_to_offsets
from orderloom.llm.suffix_array import find_maximal_repeats
from orderloom.llm.tasks import map_chunks, select_texts, to_utf8_bytes
from orderloom.llm.words import WordBatch

SYMBOLS = b"#*$%&|<>"

_SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "longest_repeat bigint, covered_fraction double, repeated_spans array<struct<start: int, end: int>>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filter. Lengths are in words.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of them in repeated
    n-grams of length ``window_words``. In addition, repeats of ``min_repeat`` or more words may cover at most a
    ``max_covered`` fraction of the word characters, and no repeat may be longer than ``max_repeat``.
    """

    min_words: int = 50
    window_words: int = 3
    max_repeat_percent: int = 50
    min_repeat: int = 5
    max_covered: float = 0.3
    max_repeat: int = 200


def evaluate_repetition(
    docs_df: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Compute repetition metrics for each document and flag whether it is ``kept``. No shuffle is required.

    Words are split on ASCII whitespace and compared exactly. The output contains ``doc_id`` and:

    - ``n_words``, their total code points (``word_chars``) and the count of `SYMBOLS` (``n_symbols``);
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words in repeated n-grams, including first occurrences;
    - ``longest_repeat``, ``covered_fraction`` and the merged ``repeated_spans`` as code point offsets;
    - ``base_failed`` and ``kept``.

    Null or empty text has all-zero metrics and fails the minimum word count. Thresholds are inclusive.
    Rows with null or duplicate ids are evaluated normally. Empty input gives empty output.
    """
    metrics_df = map_chunks(
        select_texts(docs_df),
        partial(_compute_repetition_metrics, rules=rules),
        _SCHEMA,
    )
    too_short = col("n_words") < rules.min_words
    base_failed = too_short | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    within_limits = (col("covered_fraction") <= rules.max_covered) & (
        col("longest_repeat") <= rules.max_repeat
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_limits}
    )


def _compute_repetition_metrics(batch: pa.RecordBatch, rules: RepetitionRules) -> dict:
    texts = to_utf8_bytes(batch["text"])
    words = WordBatch(batch["text"])
    word_starts, word_ends = words.code_point_spans()
    char_offsets = lengths_to_offsets(word_ends - word_starts)
    word_chars = np.diff(char_offsets[words.offsets])

    starts, lengths = find_maximal_repeats(Ragged(words.numbered()[0], words.offsets))
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, words.owners[starts], lengths)

    def sum_by_doc(
        word_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(words.owners[word_indices], weights, len(texts)).astype(
            np.int64
        )

    ngram_starts, ngram_ends = _merge_overlapping_repeats(
        starts, lengths, rules.window_words
    )
    span_starts, span_ends = _merge_overlapping_repeats(
        starts, lengths, rules.min_repeat
    )
    spans = pa.StructArray.from_arrays(
        [word_starts[span_starts], word_ends[span_ends - 1]], ["start", "end"]
    )
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
        "n_repeat_words": sum_by_doc(ngram_starts, ngram_ends - ngram_starts),
        "longest_repeat": longest_repeat,
        "covered_fraction": sum_by_doc(
            span_starts, char_offsets[span_ends] - char_offsets[span_starts]
        )
        / np.maximum(word_chars, 1),
        "repeated_spans": pa.ListArray.from_arrays(
            lengths_to_offsets(sum_by_doc(span_starts)).astype(np.int32), spans
        ),
    }


def _merge_overlapping_repeats(
    starts: np.ndarray, lengths: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping repeats of at least ``min_length``. Repeats are never nested, so their ends are sorted."""
    meets_min_length = lengths >= min_length
    starts, ends = starts[meets_min_length], (starts + lengths)[meets_min_length]
    is_span_start = starts >= np.append(0, ends)[:-1]
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
