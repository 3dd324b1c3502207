"""Tests for the SentencePiece transducer against the ``sentencepiece`` library."""

import struct
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from orderloom.llm.piece_model import PieceType, PieceModel
from orderloom.llm.pieces import decode_pieces, encode_pieces
from orderloom.llm.plans import PIECE_MODEL, get_tokenizer_path
from orderloom.llm.ragged import Ragged
from orderloom.llm.transducer import PieceTransducer
from orderloom.sources.tables import create_local_dataframe
from tests.llm.corpus import collect_by_id, make_documents

TEXTS = st.lists(st.text("aeinrst   ▁=-.\n0é😀") | st.text(), min_size=1, max_size=6)

# Serialized settings in the model file, and the replacements that the tests patch in.
BPE = b"\x18\x02 \x80\xfa\x01"
UNIGRAM = b"\x18\x01 \x80\xfa\x01"
PREFIX, SQUEEZE, NEITHER = (
    b"identity\x12\x00\x18" + flags
    for flags in (b"\x01 \x00", b"\x01 \x01", b"\x00 \x00")
)

USER_PIECES = ["<A>", "<A>>", ">b", "ﬁ", "▁▁", "\n"]
FRAGMENTS = [
    *"aabbe  ▁<>Aé\u0301\u0338ｂﬃ¨㍿\t\x00\x01\u200b\u3000\u1100\u1161\u11a8😀",
    *USER_PIECES,
]
MAPPED_TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
    min_size=1,
)


def patch_model_bytes(old, new):
    model_bytes = Path(get_tokenizer_path(PIECE_MODEL)).read_bytes()
    assert model_bytes.count(old) == 1
    return model_bytes.replace(old, new)


def encode_proto_field(field_number, payload):
    """Encode a length-delimited Protocol Buffers field."""
    size, varint_prefix = len(payload), b""
    while size > 127:
        size, varint_prefix = size >> 7, varint_prefix + bytes([size & 127 | 128])
    return bytes([field_number << 3 | 2, *varint_prefix, size]) + payload


def encode_piece_proto(text, piece_type=PieceType.NORMAL, score=0):
    return encode_proto_field(
        1,
        encode_proto_field(1, text.encode())
        + b"\x15"
        + struct.pack("<f", score)
        + bytes([0x18, piece_type]),
    )


def build_small_model(is_bpe, byte_fallback, squeeze, rules, score_step=2**-12):
    """Build a synthetic model of all short words over a small alphabet, using one of the library's character maps.

    The random scores are multiples of ``score_step``, whose default lets the library sum them without rounding error.
    """
    words = [
        "".join(letters)
        for length in (1, 2, 3)
        for letters in product("abé<", repeat=length)
    ]
    vocab = ["▁", ">", *words, *(f"▁{word}" for word in words)]
    scores = (
        np.random.default_rng(0).uniform(-9, -1, len(vocab)) // score_step * score_step
    )
    pieces = [
        encode_piece_proto("<s>", PieceType.CONTROL),
        encode_piece_proto("<unk>", PieceType.UNKNOWN),
    ]
    pieces += [encode_piece_proto(text, PieceType.USER_DEFINED) for text in USER_PIECES]
    pieces += [
        encode_piece_proto(f"<0x{byte:02X}>", PieceType.BYTE)
        for byte in range(256 * byte_fallback)
    ]
    pieces += [
        encode_piece_proto(text, score=score)
        for text, score in zip(vocab, scores, strict=True)
    ]
    trainer_spec = encode_proto_field(
        2, bytes([0x18, 1 + is_bpe, 0x98, 0x02, byte_fallback])
    )
    whitespace_spec = encode_proto_field(3, bytes([0x18, 1, 0x20, squeeze, 0x28, 1]))
    return b"".join(
        [
            *pieces,
            trainer_spec,
            SentencePieceNormalizer(rule_name=rules).serialized_model_proto(),
            whitespace_spec,
        ]
    )


def build_encoders(model_bytes):
    return PieceTransducer(PieceModel.parse(model_bytes)), SentencePieceProcessor(
        model_proto=model_bytes
    )


@pytest.fixture(scope="module")
def standard():
    return build_encoders(patch_model_bytes(PREFIX, PREFIX))


@pytest.fixture(
    scope="module",
    params=[PREFIX, SQUEEZE, NEITHER],
    ids=["prefix", "squeeze", "neither"],
)
def any_normalizer(request):
    return build_encoders(patch_model_bytes(PREFIX, request.param))


@pytest.fixture(
    scope="module",
    params=list(product([0, 1], [0, 1], [0, 1], ["nmt_nfkc", "nfkc_cf"])),
    ids=str,
)
def any_features(request):
    return build_encoders(build_small_model(*request.param))


@settings(max_examples=150)
@given(MAPPED_TEXTS)
@example(["a▁▁<b", "\x01", "😀", "😀"])
def test_character_maps_user_pieces_and_unknown_characters_match_reference(
    any_features, texts
):
    transducer, reference = any_features
    ids = transducer.encode(pa.array(texts))
    expected = list(map(reference.encode, texts))
    assert ids.to_lists().to_pylist() == expected
    assert transducer.decode(ids).to_pylist() == [
        reference.decode(row) or "" for row in expected
    ]


def test_tie_prefers_longer_final_piece_when_reference_depends_on_rounding():
    transducer, reference = build_encoders(
        build_small_model(False, False, False, "nmt_nfkc", score_step=2**-40)
    )
    [ids] = transducer.encode(pa.array(["a" * 10])).to_lists().to_pylist()
    assert list(map(reference.id_to_piece, ids)) == ["▁aa", "aa", "aaa", "aaa"]
    assert sorted(ids) == sorted(reference.encode("a" * 10))


def test_round_trip_flag_reports_lossy_encoding(spark, sample_texts):
    transducer, reference = build_encoders(
        build_small_model(
            is_bpe=True, byte_fallback=False, squeeze=True, rules="nmt_nfkc"
        )
    )
    texts = ["ab <A>ﬁ", "ａｂ", "ab 😀😀", *sample_texts]
    result = collect_by_id(encode_pieces(make_documents(spark, texts), transducer))
    assert [result[i].piece_ids for i in range(len(texts))] == [
        reference.encode(text or "") for text in texts
    ]
    assert [result[i].round_trip for i in range(3)] == [True, False, False]


@settings(max_examples=300)
@given(TEXTS)
def test_encoding_matches_reference(any_normalizer, texts):
    transducer, reference = any_normalizer
    assert transducer.encode(pa.array(texts)).to_lists().to_pylist() == list(
        map(reference.encode, texts)
    )


@settings(max_examples=300)
@given(
    st.lists(
        st.integers(0, 270)
        | st.sampled_from([0, 1, 35, 259, 28705])
        | st.integers(0, 31_999),
        max_size=8,
    )
)
def test_decoding_arbitrary_ids_matches_reference(any_normalizer, ids):
    transducer, reference = any_normalizer
    assert transducer.decode(Ragged.of_lists([ids], np.int32)).to_pylist() == [
        reference.decode(ids) or ""
    ]


def test_unigram_model_finds_optimal_segmentation(sample_texts):
    transducer, reference = build_encoders(patch_model_bytes(BPE, UNIGRAM))

    @cache
    def compute_best_score(text):
        splits = (
            (reference.piece_to_id(text[:i]), text[i:]) for i in range(1, len(text) + 1)
        )
        return max(
            (
                reference.get_score(piece) + compute_best_score(suffix)
                for piece, suffix in splits
                if piece
            ),
            default=0,
        )

    words = sorted(
        {
            word
            for text in sample_texts[:20]
            for word in text.split()
            if word.isascii() and word.isalpha()
        }
    )
    for word, ids in zip(
        words, transducer.encode(pa.array(words)).to_lists().to_pylist(), strict=True
    ):
        assert reference.decode(ids) == word
        assert sum(map(reference.get_score, ids)) == compute_best_score(f"▁{word}")


def test_corpus_round_trip(spark, standard, sample_texts):
    transducer, reference = standard
    texts = [
        *sample_texts,
        " " * 100 + "indented" + " " * 37,
        "漢字かな" * 50_000,
        "a▁mark",
    ]
    encoded = encode_pieces(make_documents(spark, texts), transducer)
    assert collect_by_id(encoded) == {
        i: (i, reference.encode(text or ""), text != "a▁mark")
        for i, text in enumerate(texts)
    }
    decoded = collect_by_id(decode_pieces(encoded, transducer))
    assert [decoded[i].text for i in range(len(texts))] == [
        (text or "").replace("▁", " ") for text in texts
    ]


def test_duplicate_ids_nulls_and_empty_input(spark, standard):
    transducer, reference = standard
    rows = encode_pieces(
        make_documents(spark, ["a"] * 3, ids=[1, 1, None]), transducer
    ).collect()
    assert rows == [(doc_id, reference.encode("a"), True) for doc_id in (1, 1, None)]
    piece_ids_df = create_local_dataframe(
        spark,
        "doc_id bigint, piece_ids array<int>",
        [(1, None), (2, []), (3, [None, 264])],
    )
    assert decode_pieces(piece_ids_df, transducer).collect() == [
        (1, ""),
        (2, ""),
        (3, "a"),
    ]
    assert (
        decode_pieces(
            encode_pieces(make_documents(spark, []), transducer), transducer
        ).collect()
        == []
    )


def test_rejects_unsupported_features_and_out_of_range_ids(standard):
    unsupported_features = {
        "unused pieces": encode_piece_proto("spare", PieceType.UNUSED),
        "unmarked spaces in pieces": encode_piece_proto("a b", PieceType.USER_DEFINED),
        "a character map for decoding": encode_proto_field(
            5, encode_proto_field(2, b"map")
        ),
    }
    for feature, proto_field in unsupported_features.items():
        with pytest.raises(ValueError, match=feature):
            PieceModel.parse(patch_model_bytes(BPE, BPE) + proto_field)
    with pytest.raises(ValueError, match="outside"):
        standard[0].decode(Ragged.of_lists([[32_000]], np.int32))
