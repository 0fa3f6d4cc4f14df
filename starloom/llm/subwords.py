"""Subword encoding with a byte-level BPE tokenizer file, cached to avoid re-encoding repeated words."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from starloom.llm.batches import (
    to_binary_array,
    to_utf8_bytes,
    counts_to_offsets,
    from_binary_array,
    concat_ranges,
)

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
ID_TYPE = "<u4"
SLICE_BYTES = 2**22
MAX_REMEMBERED_WORDS = 690_000
MAX_CACHE_BYTES = 2**24

Encode = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
"""A function that returns the token ids of all texts as one flat array, plus the per-text offsets."""


def _byte_set(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_IS_WHITESPACE = _byte_set(b" \n")
_IS_TRAILING_PUNCTUATION = _byte_set(b".,;:!?")
_IS_ALPHANUMERIC = _byte_set(bytes(code for code in range(128) if chr(code).isalnum()))
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_IS_MULTIBYTE_SPACE_PART = _byte_set(b"\x80\x81\x9a\xc2")
_WORDS_PER_CALL = 1024


def read_tokenizer(path: str | None = None) -> str:
    """Read and validate a byte-level BPE file in ``tokenizers`` format, by default from ``$TOKENIZER_DIR``."""
    file = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    definition = file.read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if config["normalizer"] or not is_supported:
        raise ValueError(
            f"{file} is not a byte-level tokenizer that leaves its input as it is"
        )
    return definition


def broadcast_encoder(spark: SparkSession, definition: str) -> Encode:
    """Return an encoder for use in tasks. Each worker builds it once and caches it with the broadcast value."""
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        worker_cache = broadcast.value
        if "encoder" not in worker_cache:
            worker_cache["encoder"] = SubwordEncoder(worker_cache["definition"])
        return worker_cache["encoder"].encode(texts)

    return encode


class SubwordEncoder:
    """A caching encoder that produces exactly the tokenizer's ids, without adding special tokens.

    Texts are split only where the tokenizer's own pattern is guaranteed to split, so the resulting words can be encoded
    independently and cached.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._words = pa.array([], pa.large_binary())
        self._ids = np.empty(0, ID_TYPE)
        self._sizes = np.empty(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, plus the per-text offsets. Null texts yield no ids."""
        data, text_offsets = from_binary_array(texts, np.uint8)
        split_points = _find_safe_split_points(data, text_offsets)
        words = pc.dictionary_encode(
            to_binary_array(data, split_points), memory_pool=pa.system_memory_pool()
        )
        cache_indices = self._remember(words.dictionary.cast(pa.large_binary()))[
            words.indices.to_numpy()
        ]
        token_counts = self._sizes[cache_indices]
        ids = self._ids[
            concat_ranges(counts_to_offsets(self._sizes)[cache_indices], token_counts)
        ]
        if (
            len(self._words) > MAX_REMEMBERED_WORDS
            or self._words.nbytes > MAX_CACHE_BYTES
        ):
            self._forget_latest()
        return (
            ids,
            counts_to_offsets(token_counts)[
                np.searchsorted(split_points, text_offsets)
            ],
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding and caching any misses."""
        # Arrow's default pool would retain the hash tables' memory, making it unavailable to NumPy.
        pool = pa.system_memory_pool()
        # The hash table is rebuilt on every call, so build it from the smaller side.
        input_indices = (
            pc.index_in(self._words, words, memory_pool=pool).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1, np.int32)
        cache_indices[input_indices[cache_hits]] = cache_hits
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = np.arange(len(new_words)) + len(self._words)
        encoded = [
            self._tokenize(new_words[i : i + _WORDS_PER_CALL])
            for i in range(0, len(new_words), _WORDS_PER_CALL)
        ]
        self._ids, self._sizes = (
            np.concatenate(parts) for parts in zip((self._ids, self._sizes), *encoded)
        )
        self._words = pa.concat_arrays([self._words, new_words], pool)
        return cache_indices

    def _forget_latest(self) -> None:
        """Evict the newest cache entries. Frequent words are seen early, so the newest are least likely to recur."""
        words_within_limit = np.searchsorted(
            np.cumsum(pc.binary_length(self._words).to_numpy() + 8), MAX_CACHE_BYTES
        )
        num_retained = min(words_within_limit, MAX_REMEMBERED_WORDS) * 7 // 8
        self._words, self._sizes = (
            self._words[:num_retained],
            self._sizes[:num_retained],
        )
        self._ids = self._ids[: self._sizes.sum()]

    def _tokenize(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all words and each word's token count, derived from the tokens' byte lengths.

        The tokenizer has a high per-string overhead, so words are concatenated wherever it will split them again.
        """
        word_offsets = counts_to_offsets(pc.binary_length(words))
        data = np.frombuffer(b"".join(to_utf8_bytes(words)), np.uint8)
        forced_splits = np.setdiff1d(
            word_offsets,
            _find_safe_split_points(data, word_offsets[:0]),
            assume_unique=True,
        )
        texts = [
            to_binary_array(data, forced_splits)
            .cast(pa.string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        ]
        (encoding,) = self._tokenizer.encode_batch_fast(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        token_offsets = np.searchsorted(
            counts_to_offsets(self._token_bytes[ids]), word_offsets
        )
        return ids, np.diff(token_offsets).astype(np.int32)


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no token spans: starts of whitespace, punctuation after a word, and text boundaries."""
    candidates = (
        np.flatnonzero((_IS_WHITESPACE | _IS_TRAILING_PUNCTUATION)[data[2:]]) + 2
    )
    prev_bytes = data[candidates - 1]
    after_space = (prev_bytes <= ord(" ")) | (
        (prev_bytes > 127) & _IS_MULTIBYTE_SPACE_PART[data[candidates - 2]]
    )
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[candidates] = np.where(
        _IS_WHITESPACE[data[candidates]], ~after_space, _IS_ALPHANUMERIC[prev_bytes]
    )
    is_split_point[text_offsets] = True
    return np.flatnonzero(is_split_point)
