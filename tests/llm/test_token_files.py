"""Tests for tokenization, Elias-Fano sequences and token file round trips."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderloom.llm.elias_fano import EliasFano
from orderloom.llm.memo import WordCache
from orderloom.llm.plans import END_ID, get_tokenizer_path
from orderloom.llm.ragged import Ragged
from orderloom.llm.token_files import TokenShard, read_token_files, write_token_files
from orderloom.llm.tokenizer import TextEncoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    unpack_token_ids,
)

FRAGMENTS = st.sampled_from(
    [*"aAsStİéÉßÿ×'.,!<|>/ \n ̸́=7", "'ll", "<|endoftext|>", "</w>"]
) | st.text(max_size=2)


@pytest.fixture(scope="module")
def encoder(tokenizer_path):
    return TextEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))


@settings(max_examples=500)
@given(st.lists(st.lists(FRAGMENTS).map("".join), min_size=1, max_size=5))
def test_per_word_encoding_matches_reference(encoder, library_ids, texts):
    assert encoder.encode(pa.array(texts), END_ID).to_lists().to_pylist() == list(
        map(library_ids, texts)
    )


def test_whitespace_sensitive_tokenizer_encodes_whole_texts():
    tokenizer_json = Path(get_tokenizer_path("byte_bpe_50k.json")).read_text(
        encoding="utf-8"
    )
    texts = EDGE_CASE_TEXTS[1:]
    reference = Tokenizer.from_str(tokenizer_json)
    expected = [
        [*reference.encode(text, add_special_tokens=False).ids, 0] for text in texts
    ]
    assert (
        TextEncoder(tokenizer_json).encode(pa.array(texts), 0).to_lists().to_pylist()
        == expected
    )


def test_full_cache_evicts_all_but_latest_words():
    cache_misses = []

    def encode_words(words):
        cache_misses.extend(words.to_pylist())
        return Ragged.of_lists([word.encode() for word in words.to_pylist()], np.int32)

    cache = WordCache(encode_words, capacity=1)
    for words in (["a", "bc"], ["d", "bc"], ["a", "d"]):
        assert cache(pa.array(words, pa.large_string())).to_lists().to_pylist() == [
            list(w.encode()) for w in words
        ]
    assert cache_misses == ["a", "bc", "d", "a"]


@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)).map(sorted))
def test_elias_fano_round_trip(values):
    data = b"pad" + EliasFano.encode(np.array(values, np.uint64)).to_bytes()
    sequence, end = EliasFano.parse(data, 3)
    assert (sequence.take(np.arange(len(values))).tolist(), end) == (values, len(data))


def test_elias_fano_has_near_optimal_size_and_selects_across_gaps():
    lengths = np.random.default_rng(0).integers(1, 2000, 100_000)
    lengths[500] = 50_000_000
    offsets = lengths.cumsum()
    sequence = EliasFano.encode(offsets)
    assert (sequence.take(np.arange(len(offsets))[::-1]) == offsets[::-1]).all()
    assert (
        8 * len(sequence.to_bytes()) / len(offsets)
        < np.log2(offsets[-1] / len(offsets)) + 2.2
    )
    with pytest.raises(ValueError):
        EliasFano.encode(offsets[::-1])
    with pytest.raises(IndexError):
        sequence.take(np.array([len(offsets)]))


def test_files_contain_all_tokens_in_doc_id_order(
    spark, many_partitions, tmp_path, sample_texts, tokenizer_path, library_ids
):
    doc_ids = [
        -(2**63),
        2**63 - 1,
        *(i * 7919 % 1009 for i in range(len(sample_texts) - 2)),
    ]
    expected = {
        doc_id: library_ids(text) for doc_id, text in sorted(zip(doc_ids, sample_texts))
    }
    output_dir = tmp_path / "token files"
    write_token_files(
        make_documents(spark, sample_texts, doc_ids),
        str(output_dir),
        tokenizer_path,
        END_ID,
        shard_tokens=10_000,
    )

    files = sorted(output_dir.glob("*.bin"))
    all_tokens = np.concatenate([np.fromfile(file, "<u2") for file in files]).tolist()
    assert len(files) > 8 and all_tokens == [
        token for tokens in expected.values() for token in tokens
    ]
    rows = collect_by_id(read_token_files(spark, str(output_dir)))
    assert {
        doc_id: unpack_token_ids(row.token_ids) for doc_id, row in rows.items()
    } == expected
    end_offsets = np.cumsum([len(tokens) for tokens in expected.values()])
    assert [
        rows[doc_id].start + rows[doc_id].n_tokens for doc_id in expected
    ] == end_offsets.tolist()

    shards = [TokenShard(file.with_suffix("").as_uri()) for file in files]
    for doc_id in doc_ids[:6]:
        assert [
            token_ids.tolist()
            for shard in shards
            if (token_ids := shard.find(doc_id)) is not None
        ] == [expected[doc_id]]


def test_large_token_ids_edge_case_rows_and_failed_task_files(
    spark, tmp_path, tokenizer_path, library_ids
):
    docs = make_documents(
        spark, ["b", "a", None, "lost"], ids=[2**63 - 1, 2**63 - 1, -(2**63), None]
    )
    (tmp_path / "part-0000000-0000000-unfinished.bin").write_bytes(
        b"left by a lost task"
    )
    write_token_files(docs, str(tmp_path), tokenizer_path, end_id=70_000)
    rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [-(2**63), 2**63 - 1, 2**63 - 1]
    assert [unpack_token_ids(row.token_ids) for row in rows] == [
        [*library_ids(text)[:-1], 70_000] for text in ("", "a", "b")
    ]
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path), tokenizer_path, END_ID)


def test_empty_input(spark, tmp_path, tokenizer_path):
    write_token_files(make_documents(spark, []), str(tmp_path), tokenizer_path, END_ID)
    assert read_token_files(spark, str(tmp_path)).collect() == []
