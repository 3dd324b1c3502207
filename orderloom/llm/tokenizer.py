"""Tokenize texts in Spark tasks using a Hugging Face ``tokenizers`` file."""

import json
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from orderloom.llm.memo import WordCache
from orderloom.llm.ragged import Ragged
from orderloom.llm.words import WordBatch

# Operators output token ids as binary columns of little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"

# The config of a tokenizer that lowercases, drops whitespace and encodes each run of letters independently.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Latin-1 letters, whose normalization and lowercasing are the same in every Unicode version.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_WORDS_PER_CALL = 128


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], "TextEncoder"]:
    """Broadcast a tokenizer file and return a function that tasks call to get their Python worker's encoder.

    The encoder and its word cache are stored on the broadcast value, so a worker releases them as soon as it
    runs a task that doesn't use the encoder.
    """
    broadcast_file = spark.sparkContext.broadcast(
        _TokenizerFile(Path(tokenizer_path).read_text(encoding="utf-8"))
    )
    return lambda: broadcast_file.value.encoder


@dataclass
class _TokenizerFile:
    definition: str

    @cached_property
    def encoder(self) -> "TextEncoder":
        return TextEncoder(self.definition)


class TextEncoder:
    """Encodes texts to the same ids as ``tokenizers``, without added special tokens, truncation or padding.

    If the tokenizer is configured to encode words independently of their context, each distinct word is
    tokenized only once, which is about ten times faster.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.highest_id = max(vocabulary.values())
        self._word_end = _word_end_suffix(json.loads(definition))
        if self._word_end:
            ends_word = np.zeros(self.highest_id + 1, bool)
            ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(self._word_end)
                ]
            ] = True
            # A bound method would create a reference cycle and keep a discarded encoder in memory.
            self._memo = WordCache(partial(_encode_words, self._tokenizer, ends_word))

    def encode(self, texts: pa.Array, end_id: int) -> Ragged:
        """Return the token ids of each text, with ``end_id`` appended."""
        ids = (
            self._encode_by_word(texts)
            if self._word_end
            else _encode_each(self._tokenizer, texts.to_pylist())
        )
        return Ragged(
            np.insert(ids.values, ids.offsets[1:], end_id),
            ids.offsets + np.arange(len(ids) + 1),
        )

    def _encode_by_word(self, texts: pa.Array) -> Ragged:
        words = WordBatch(texts)
        word_ids, distinct_words = words.numbered()
        parts = pa.concat_arrays(
            _split_trailing_punctuation(distinct_words)
        ).dictionary_encode()
        interleaved = parts.indices.to_numpy().reshape(2, -1).T.ravel()
        tokens_by_word = (
            self._memo(parts.dictionary)
            .take(interleaved)
            .merge(np.arange(0, len(interleaved) + 1, 2))
        )
        return tokens_by_word.take(word_ids).merge(words.offsets)


def _encode_each(tokenizer: Tokenizer, texts: list[str]) -> Ragged:
    """Encode one text per tokenizer call, so that a task uses only one core."""
    encode = tokenizer.encode_batch_fast
    return Ragged.of_lists(
        [encode([text], add_special_tokens=False)[0].ids for text in texts], np.int32
    )


def _encode_words(
    tokenizer: Tokenizer, ends_word: np.ndarray, words: pa.Array
) -> Ragged:
    """Encode each word. Alphabetic words can be batched because each has exactly one end-of-word token."""
    is_alpha = pc.match_substring_regex(words, f"^[{_LETTERS}]+$").to_numpy(
        zero_copy_only=False
    )
    word_strings = words.to_numpy(zero_copy_only=False)
    alpha_words = word_strings[is_alpha]
    lines = [
        " ".join(alpha_words[i : i + _WORDS_PER_CALL])
        for i in range(0, len(alpha_words), _WORDS_PER_CALL)
    ]
    ids = _encode_each(tokenizer, lines).values
    alpha_token_ids = Ragged(ids, np.append(0, np.flatnonzero(ends_word[ids]) + 1))
    positions = (
        np.where(is_alpha, np.cumsum(is_alpha), len(alpha_words) + np.cumsum(~is_alpha))
        - 1
    )
    return Ragged.stacked(
        [alpha_token_ids, _encode_each(tokenizer, word_strings[~is_alpha].tolist())]
    ).take(positions)


def _word_end_suffix(config: dict) -> str | None:
    """Return the end-of-word suffix if the tokenizer encodes words independently, otherwise None."""
    words_are_independent = (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and all(
            _has_special_token_format(token["content"])
            for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )
    return config["model"].get("end_of_word_suffix") if words_are_independent else None


def _has_special_token_format(token: str) -> bool:
    return token.startswith("<|") and token.endswith("|>") and token[2:-2].isalpha()


def _split_trailing_punctuation(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split ``Word,`` into ``word`` and ``,``. Words of any other form are unchanged and get an empty suffix."""
    is_splittable = pc.match_substring_regex(words, f"^[{_LETTERS}]+[[:punct:]]*$")
    normalized = pc.utf8_lower(pc.ascii_rtrim(words, string.punctuation))
    empty = pa.scalar("", words.type)
    return pc.if_else(is_splittable, normalized, words), pc.if_else(
        is_splittable, pc.utf8_ltrim(words, _LETTERS), empty
    )
