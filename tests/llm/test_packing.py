"""Tests for BM25 scoring and retrieval-based sequence packing."""

import math
import pickle
import tracemalloc
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm import neighbours, packing
from orderloom.llm.bm25 import (
    TERM_SLOTS,
    CorpusStatistics,
    Postings,
    QueryBatch,
    ShardIndex,
)
from orderloom.llm.packing import assemble_sequences, pack_by_retrieval
from orderloom.llm.plans import END_ID
from orderloom.llm.ragged import Ragged
from tests.llm.corpus import make_documents, unpack_token_ids, random_text


def reference_scores(query, texts, corpus):
    mean_length = np.mean([len(text.split()) for text in corpus])
    doc_freqs = Counter(word for text in corpus for word in set(text.split()))

    def score_term(word, words):
        idf = max(
            math.log((len(corpus) - doc_freqs[word] + 0.5) / (doc_freqs[word] + 0.5)), 0
        )
        return (
            idf
            * words.count(word)
            * 2.2
            / (words.count(word) + 1.2 * (0.25 + 0.75 * len(words) / mean_length))
        )

    return [
        sum(score_term(word, text.split()) for word in set(query.split()))
        for text in texts
    ]


def make_topic_texts(count):
    return [
        f"the {random_text(20 + seed % 30, seed, topic=('sea', 'law', 'art', 'war')[seed % 4])}"
        for seed in range(count)
    ]


def test_shard_scores_use_global_corpus_statistics():
    corpus = make_topic_texts(60)
    postings = Postings.of(pa.array(corpus))
    statistics = CorpusStatistics.of(
        np.bincount(postings.slots, minlength=TERM_SLOTS),
        60,
        postings.doc_lengths.sum(),
    )
    scores = ShardIndex(pa.array(corpus[:20]), statistics).scores(0)
    assert scores[1:] == pytest.approx(
        reference_scores(corpus[0], corpus[1:20], corpus), rel=1e-5
    )


@pytest.mark.parametrize(
    "lists", [[[], [], []], [[1], [], [2]], [list(range(9000)), [], [5]]]
)
def test_joiner_concatenates_ragged_rows_in_requested_order(lists):
    concat_rows = Ragged.of_lists(lists, np.int64).joiner()
    for rows in ([], [1], [2, 0, 1, 0]):
        assert concat_rows(np.array(rows, int)).tolist() == [
            value for row in rows for value in lists[row]
        ]


def test_batched_query_scores_match_single_query_scores():
    texts = pa.array([*make_topic_texts(299), ""])
    all_docs_mask = np.ones(300, bool)
    postings = Postings.of(texts)
    statistics = CorpusStatistics.of(
        np.bincount(postings.slots, minlength=TERM_SLOTS),
        300,
        postings.doc_lengths.sum(),
    )
    index = ShardIndex(texts, statistics)
    batch_scores = np.concatenate(
        list(index.search([QueryBatch(index.terms_of(all_docs_mask))], all_docs_mask))
    )
    assert np.array_equal(batch_scores, [index.scores(query) for query in range(300)])


def test_small_shards_are_batched_without_changing_hits(monkeypatch):
    texts = [*make_topic_texts(20), *[""] * 10, *make_topic_texts(30)]
    postings = Postings.of(pa.array(texts))
    statistics = CorpusStatistics.of(
        np.bincount(postings.slots, minlength=TERM_SLOTS),
        60,
        postings.doc_lengths.sum(),
    )
    full_index = ShardIndex(pa.array(texts), statistics)
    candidate_mask = np.arange(60) % 3 > 0
    shard_docs = {
        shard: range(10 * shard, 10 * shard + 10) for shard in (4, 3, 5, 0, 2, 1)
    }
    payloads = {-1: ([0, 1, 2], QueryBatch(full_index.terms_of(np.arange(60) < 3)))}
    payloads |= {
        shard: ShardIndex(pa.array(texts).take(list(docs)), statistics)
        for shard, docs in shard_docs.items()
    }
    batch = pa.record_batch(
        {"shard": list(payloads), "chunk": list(map(pickle.dumps, payloads.values()))}
    )
    original_add = neighbours._TopKHits.add
    batch_sizes = []

    def spy_add(top_k, scores, docs):
        batch_sizes.append(len(docs))
        original_add(top_k, scores, docs)

    def run_search():
        (result,) = neighbours._search(
            [batch], shard_docs, SimpleNamespace(value=np.packbits(candidate_mask)), 5
        )
        return np.frombuffer(result["hits"][0], neighbours._HIT).tolist()

    ranked = [
        sorted(
            (-full_index.scores(query)[doc], doc)
            for doc in np.flatnonzero(candidate_mask)
        )[:5]
        for query in range(3)
    ]
    expected = [
        (query, doc, -score) for query in range(3) for score, doc in ranked[query]
    ]
    monkeypatch.setattr(neighbours._TopKHits, "add", spy_add)
    assert run_search() == expected and batch_sizes == [40]
    monkeypatch.setattr(neighbours, "_WEIGHTS_AT_ONCE", 3000)
    assert run_search() == expected and batch_sizes[1:] == [13, 13, 14]


def test_each_token_is_packed_once_and_sequences_are_full(
    spark, sample_texts, tokenizer_path, library_ids
):
    texts = [*sample_texts, *["one very common text"] * 100]
    pieces = pack_by_retrieval(
        make_documents(spark, texts), tokenizer_path, END_ID, 512, shard_bytes=100_000
    ).collect()
    tokens_by_doc = defaultdict(list)
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (
            piece.start == len(tokens_by_doc[piece.doc_id])
            and piece.length == len(unpack_token_ids(piece.token_ids)) > 0
        )
        tokens_by_doc[piece.doc_id] += unpack_token_ids(piece.token_ids)
    assert tokens_by_doc == dict(enumerate(map(library_ids, texts)))
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (piece.offset, piece.doc_tokens) == (
            sequence_lengths[piece.sequence_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        sequence_lengths[piece.sequence_id] += piece.length
    shards = {sequence_id >> 32 for sequence_id in sequence_lengths}
    assert (
        max(sequence_lengths.values()) == 512
        and sum(length < 512 for length in sequence_lengths.values()) <= len(shards) > 3
    )


def test_seed_is_followed_by_top_scoring_unused_neighbours(spark, tokenizer_path):
    texts = make_topic_texts(80)
    pieces = pack_by_retrieval(
        make_documents(spark, texts), tokenizer_path, END_ID, 400
    )
    unused = set(range(len(texts)))
    for piece in pieces.orderBy("sequence_id", "offset").collect():
        if piece.offset == 0:
            seed, scores = piece.doc_id, reference_scores(
                texts[piece.doc_id], texts, texts
            )
            assert piece.seed_score is None
        else:
            assert piece.seed_score == pytest.approx(scores[piece.doc_id], rel=1e-5)
            assert piece.seed_score == pytest.approx(
                max(scores[doc_id] for doc_id in unused), rel=1e-5
            )
            assert piece.doc_id % 4 == seed % 4 or all(
                doc_id % 4 != seed % 4 for doc_id in unused
            )
        unused.discard(piece.doc_id)
    assert not unused


@pytest.mark.parametrize("short_lists", [False, True])
def test_retrieves_top_unused_neighbours_across_shards(
    spark, tokenizer_path, monkeypatch, short_lists
):
    if short_lists:
        monkeypatch.setattr(packing, "_HITS_PER_SEARCH", 64)
        monkeypatch.setattr(packing, "_LEAST_DEPTH", 2)
    texts = [*make_topic_texts(40), *["one very common text"] * 12, ""]
    pieces = pack_by_retrieval(
        make_documents(spark, texts), tokenizer_path, END_ID, 300, shard_bytes=1500
    ).collect()
    unused = set(range(len(texts)))
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        if piece.offset == 0:
            scores = reference_scores(texts[piece.doc_id], texts, texts)
        else:
            assert piece.doc_id == min(
                unused, key=lambda doc_id: (-round(scores[doc_id], 9), doc_id)
            )
            assert piece.seed_score == pytest.approx(scores[piece.doc_id], rel=1e-5)
        if piece.start + piece.length == piece.doc_tokens:
            unused.remove(piece.doc_id)
    assert not unused


def test_index_read_count_does_not_grow_with_corpus_size(
    spark, tokenizer_path, monkeypatch
):
    original_chunk_rows = neighbours._chunk_rows
    read_counts = []

    def spy_chunk_rows(shards):
        read_counts[-1] += 1
        return original_chunk_rows(shards)

    monkeypatch.setattr(neighbours, "_chunk_rows", spy_chunk_rows)
    monkeypatch.setattr(neighbours, "_TOKENS_PER_PASS", 20_000)
    monkeypatch.setattr(packing, "_HITS_PER_SEARCH", 500)
    monkeypatch.setattr(packing, "_LEAST_DEPTH", 10)
    for count in (100, 500):
        read_counts.append(0)
        # Synthetic texts in identical pairs; each pair fills one context window.
        texts = [" ".join(f"{doc // 2:03d}" for _ in range(3)) for doc in range(count)]
        pieces = pack_by_retrieval(
            make_documents(spark, texts), tokenizer_path, END_ID, 20
        ).collect()
        assert sorted((piece.doc_id, piece.sequence_id) for piece in pieces) == [
            (n, n // 2) for n in range(count)
        ]
    assert read_counts[1] <= read_counts[0]


def test_retrieves_top_unused_neighbours_across_passes_and_pages(
    spark, tokenizer_path, monkeypatch
):
    original_pages, page_sizes = neighbours._pages, []

    def spy_pages(hit_lists):
        for page in original_pages(hit_lists):
            page_sizes.append(sum(map(len, page.values())))
            yield page

    monkeypatch.setattr(neighbours, "_pages", spy_pages)
    monkeypatch.setattr(neighbours, "_HITS_PER_PAGE", 400)
    monkeypatch.setattr(neighbours, "_TOKENS_PER_PASS", 20_000)
    monkeypatch.setattr(packing, "_HITS_PER_SEARCH", 4000)
    texts = [*make_topic_texts(60), ""]
    pieces = pack_by_retrieval(
        make_documents(spark, texts), tokenizer_path, END_ID, 300, shard_bytes=1500
    ).collect()
    unused = set(range(len(texts)))
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        if piece.offset == 0:
            scores = reference_scores(texts[piece.doc_id], texts, texts)
        else:
            assert piece.doc_id == min(
                unused, key=lambda doc_id: (-round(scores[doc_id], 9), doc_id)
            )
        if piece.start + piece.length == piece.doc_tokens:
            unused.remove(piece.doc_id)
    assert not unused and len(page_sizes) > 10 and max(page_sizes) <= 400


def test_search_reads_indexes_in_small_batches(
    spark, tokenizer_path, configure, monkeypatch
):
    docs = make_documents(spark, make_topic_texts(300))
    expected = sorted(
        pack_by_retrieval(docs, tokenizer_path, END_ID, shard_bytes=30_000).collect()
    )
    original_map_tasks = neighbours.map_tasks

    def check_batch_size(batch):
        if batch.nbytes > 2000:
            raise MemoryError(f"A batch of {batch.nbytes} bytes")
        return batch

    def map_tasks_with_size_check(df, task, schema):
        return original_map_tasks(
            df, lambda batches: task(map(check_batch_size, batches)), schema
        )

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr(neighbours, "map_tasks", map_tasks_with_size_check)
    assert (
        sorted(
            pack_by_retrieval(
                docs, tokenizer_path, END_ID, shard_bytes=30_000
            ).collect()
        )
        == expected
    )


def test_terms_of_long_seeds_are_not_collected_to_driver(
    spark, tokenizer_path, monkeypatch
):
    # Synthetic texts with 3,000 distinct words each; their terms total 4.8 MB.
    texts = [
        " ".join(f"w{(doc * 97 + position) % 20_000}" for position in range(3000))
        for doc in range(200)
    ]
    original_search = neighbours.CorpusIndex.neighbours
    peak_bytes = []

    def search_with_memory_tracing(*args):
        tracemalloc.start()
        try:
            return original_search(*args)
        finally:
            peak_bytes.append(tracemalloc.get_traced_memory()[1])
            tracemalloc.stop()

    monkeypatch.setattr(
        neighbours.CorpusIndex, "neighbours", search_with_memory_tracing
    )
    pieces = pack_by_retrieval(
        make_documents(spark, texts), tokenizer_path, END_ID, shard_bytes=500_000
    )
    assert (
        pieces.where("start = 0").count() == len(texts) and max(peak_bytes) < 4_800_000
    )


def test_result_is_independent_of_query_batching(spark, tokenizer_path, monkeypatch):
    docs = make_documents(
        spark, [*make_topic_texts(100), "", random_text(400, 1, topic="sea")]
    )
    expected = sorted(
        pack_by_retrieval(docs, tokenizer_path, END_ID, 256, shard_bytes=5000).collect()
    )
    monkeypatch.setattr(neighbours, "_TERMS_PER_SET", 60)
    monkeypatch.setattr(
        neighbours, "_TOKENS_PER_PASS", sum(piece.length for piece in expected) // 3
    )
    assert (
        sorted(
            pack_by_retrieval(
                docs, tokenizer_path, END_ID, 256, shard_bytes=5000
            ).collect()
        )
        == expected
    )


def test_result_is_independent_of_input_partitioning(
    spark, many_partitions, tokenizer_path
):
    docs = make_documents(spark, make_topic_texts(100))
    single_partition_df, multi_partition_df = (
        pack_by_retrieval(
            docs.repartition(n), tokenizer_path, END_ID, 256, shard_bytes=5000
        )
        for n in (1, 7)
    )
    assert sorted(single_partition_df.collect()) == sorted(multi_partition_df.collect())


def test_tie_breaking_and_padding_with_duplicate_and_null_ids(
    spark, tokenizer_path, library_ids
):
    docs = make_documents(
        spark,
        ["c", "a", "b", "a", "b", "lost", "d", "e"],
        ids=[3, 1, 2, 2, 2, None, 4, 5],
    )
    all_tokens = [token for text in "aabcde" for token in library_ids(text)]
    for window, last_sequence in ((8, all_tokens[8:]), (7, [*all_tokens[7:], 0, 0])):
        sequences = assemble_sequences(
            pack_by_retrieval(docs, tokenizer_path, END_ID, window),
            pad_id=0,
            window=window,
        )
        assert [
            unpack_token_ids(row.token_ids) for row in sorted(sequences.collect())
        ] == [all_tokens[:window], last_sequence]


def test_texts_with_skewed_id_are_all_packed_across_shards(
    spark, tokenizer_path, library_ids
):
    texts = make_topic_texts(90)
    pieces = pack_by_retrieval(
        make_documents(spark, texts, [7] * 90), tokenizer_path, END_ID, shard_bytes=2000
    ).collect()
    assert sorted(unpack_token_ids(piece.token_ids) for piece in pieces) == sorted(
        map(library_ids, texts)
    )
    assert len({piece.sequence_id >> 32 for piece in pieces}) > 10


def test_empty_input_and_blank_texts(spark, tokenizer_path):
    assert (
        pack_by_retrieval(make_documents(spark, []), tokenizer_path, END_ID).collect()
        == []
    )
    pieces = pack_by_retrieval(
        make_documents(spark, [None, " "]), tokenizer_path, END_ID
    ).collect()
    assert [piece[:6] for piece in pieces] == [(0, 0, 1, 1, 0, 0), (1, 0, 1, 1, 0, 1)]
