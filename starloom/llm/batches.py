"""Vectorized helpers for processing text batches on executors, with words, hashes and lists as flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2**20

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32

# Tokenization modes, defined as ``bytes.translate`` tables that map every separator to a space.
BY_WHITESPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
BY_WHITESPACE_LOWER = BY_WHITESPACE.lower()
BY_PUNCTUATION_LOWER = bytes(
    code if code > 127 or chr(code).isalnum() else _SPACE for code in range(256)
).lower()


def slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string array into slices of roughly ``max_bytes`` to bound a task's working memory."""
    slice_ids = (
        np.cumsum(pc.binary_length(values).fill_null(0).to_numpy() + 1) // max_bytes
    )
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(values)]
    return (slice(start, end) for start, end in pairwise(boundaries) if end > start)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping[str, Any]],
    schema: str,
    size_column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to small row slices of ``df``. It must return the columns of ``schema``, keyed by name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices(batch[size_column], max_bytes):
                yield pa.RecordBatch.from_pydict(func(batch[row_slice]), arrow_schema)

    return df.mapInArrow(process_batches, schema)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def counts_to_offsets(counts: Any) -> np.ndarray:
    """Return the cumulative sum of ``counts`` with a leading 0."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count into one array."""
    offsets = counts_to_offsets(counts)
    indices = np.repeat(starts - offsets[:-1], counts)
    indices += np.arange(offsets[-1])
    return indices


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of the ``values`` between consecutive ``offsets``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def from_binary_array(array: pa.Array, dtype: Any) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary array into values and offsets. This is the inverse of ``to_binary_array``."""
    parts = to_utf8_bytes(array)
    return (
        np.frombuffer(b"".join(parts), dtype),
        counts_to_offsets([len(part) for part in parts]) // np.dtype(dtype).itemsize,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each shingle of ``width`` consecutive words, indexed by start position."""
    num_shingles = max(len(word_hashes) - width + 1, 0)
    combined = np.full(num_shingles, width, np.uint64)
    for offset in range(width):
        combined *= np.uint64(0x9E3779B97F4A7C15)
        combined += word_hashes[offset : offset + num_shingles]
    return mix64(combined)


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized into words, stored as offsets into one byte buffer.

    Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` begins at ``data[origins[t]]`` and contains the words from
    ``bounds[t]`` up to, but excluding, ``bounds[t + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> Words:
        """Tokenize ``texts`` using one of the ``BY_*`` translation tables. A null text has no words."""
        parts = to_utf8_bytes(texts)
        # The padding lets the last word be read eight bytes at a time.
        data = b" ".join([b"", *parts, b" " * 8]).translate(translation_table)
        in_word = np.frombuffer(data, np.uint8) != _SPACE
        starts, ends = np.ascontiguousarray(
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
        )
        text_offsets = counts_to_offsets([len(part) + 1 for part in parts]) + 1
        return cls(
            data, starts, ends, text_offsets, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        u64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        prefixes = u64_view[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        hashes = mix64(
            prefixes + lengths.view(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        )
        for offset in range(8, _LONG_WORD_BYTES, 8):
            active = np.flatnonzero(lengths > offset)
            chunk = u64_view[self.starts[active] + offset] & _LOW_BYTE_MASKS.take(
                lengths[active] - offset, mode="clip"
            )
            hashes[active] = mix64(hashes[active] ^ chunk)
        for word_index in np.flatnonzero(lengths > _LONG_WORD_BYTES):
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes
