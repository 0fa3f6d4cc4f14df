"""License notice detection: MinHash LSH over sliding windows finds candidate templates, and containment verifies them.

A short notice has a low Jaccard similarity to a long window, so templates are grouped by length and each group has its
own window size. Windows overlap enough that every notice is fully contained in one. This gives a lower bound on the
similarity of a true match, which determines the number of LSH bands.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    arrow_udf,
    lit,
    sort_array,
    try_element_at,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from starloom.llm.batches import (
    BY_PUNCTUATION_LOWER,
    Words,
    mix64,
    shingle_hashes,
    slices,
)
from starloom.llm.columns import empty_if_null
from starloom.llm.license_templates import TEMPLATES, TERMS, LicenseTemplate

_NOTICES_SCHEMA = "array<struct<license: string, terms: string, start: int, end: int, containment: double>>"
_WINDOWS_PER_SHINGLE = 3
_TABLE_BITS = 20


@dataclass(frozen=True)
class ScanSettings:
    """Scan parameters. A window matches if it has at least ``min_containment`` of a template's ``width``-word shingles."""

    width: int = 2
    min_containment: float = 0.8
    rows_per_band: int = 2
    max_miss: float = 1e-4
    """Maximum probability that LSH misses a true match (false negative rate)."""

    def bands(self, jaccard: float) -> int:
        """Return the number of bands needed to miss sets of this similarity with probability at most ``max_miss``."""
        return math.ceil(
            math.log(self.max_miss) / math.log1p(-(jaccard**self.rows_per_band))
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Add the ``notices`` in each ``text``, their distinct ``licenses`` and the most restrictive of their ``terms``.

    Each notice has a ``license``, ``terms``, ``start`` and ``end`` offsets in code points, and the ``containment`` of
    its template. Among overlapping matches the best is kept, with ties broken by template order. Matching ignores ASCII
    case, punctuation and line breaks. A null or empty text has no notices and null terms. All rows and columns are
    preserved, except that existing columns with those three names are overwritten. No shuffle is required.
    """
    scanner = LicenseScanner(templates, settings)
    arrow_type = to_arrow_type(DataType.fromDDL(_NOTICES_SCHEMA))

    @arrow_udf(_NOTICES_SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                notices
                for rows in slices(texts)
                for notices in scanner.scan(texts[rows])
            ],
            arrow_type,
        )

    scanned = docs.withColumn("notices", scan(empty_if_null("text")))
    licenses = sort_array(array_distinct("notices.license"))
    terms = try_element_at(array_intersect(lit(list(TERMS)), "notices.terms"), lit(-1))
    return scanned.withColumns({"licenses": licenses, "terms": terms})


class _Match(NamedTuple):
    """A template match covering the word range ``[first, first + length)``. Matches sort from best to worst."""

    penalty: int
    length: int
    template: int
    first: int
    containment: float


class _LengthGroup:
    """LSH band index for templates with at most ``max_shingles`` shingles."""

    def __init__(
        self,
        max_shingles: int,
        templates: dict[int, np.ndarray],
        settings: ScanSettings,
    ) -> None:
        self._settings = settings
        self._stride = max_shingles // 2
        self._window = _WINDOWS_PER_SHINGLE * self._stride
        self._sets = {
            template_id: set(shingles.tolist())
            for template_id, shingles in templates.items()
        }
        self._needed = {
            i: math.ceil(round(settings.min_containment * len(shingles), 9))
            for i, shingles in self._sets.items()
        }
        min_jaccard = min(
            min_shared / (self._window + len(self._sets[i]) - min_shared)
            for i, min_shared in self._needed.items()
        )
        self._seeds = mix64(
            np.arange(
                settings.bands(min_jaccard) * settings.rows_per_band, dtype=np.uint64
            )
            + np.uint64(1)
        )

        self._known = np.zeros(2**_TABLE_BITS, bool)
        self._buckets: dict[int, list[int]] = {}
        for template_id, shingles in templates.items():
            self._known[_hash_table_slots(shingles)] = True
            for band in self._bands(shingles):
                self._buckets.setdefault(band, []).append(template_id)

    def matches(
        self, words: Words, shingles: np.ndarray, slots: np.ndarray
    ) -> Iterator[_Match]:
        for start, end in self._windows(words, np.flatnonzero(self._known[slots])):
            window = shingles[start:end]
            window_list = window.tolist()
            for template_id in {
                i
                for band in self._buckets.keys() & self._bands(window)
                for i in self._buckets[band]
            }:
                template = self._sets[template_id]
                shared = template.intersection(window_list)
                if len(shared) >= self._needed[template_id]:
                    first, last = _find_shortest_span(window_list, shared)
                    penalty = 2 * (len(template) - len(shared)) - len(shared)
                    length = last - first + self._settings.width
                    yield _Match(
                        penalty,
                        length,
                        template_id,
                        start + first,
                        len(shared) / len(template),
                    )

    def _windows(
        self, words: Words, hit_positions: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the bounds of windows with enough template shingles to match, so the rest can skip MinHash."""
        text_starts = words.bounds[words.text_of(hit_positions)]
        last_window_starts = (
            hit_positions - (hit_positions - text_starts) % self._stride
        )
        starts = last_window_starts[:, None] - self._stride * np.arange(
            _WINDOWS_PER_SHINGLE
        )
        starts, counts = np.unique(
            starts[starts >= text_starts[:, None]], return_counts=True
        )
        starts = starts[counts >= min(self._needed.values())]
        ends = np.minimum(
            starts + self._window,
            words.bounds[words.text_of(starts) + 1] - self._settings.width + 1,
        )
        return zip(starts[starts < ends].tolist(), ends[starts < ends].tolist())

    def _bands(self, shingles: np.ndarray) -> list[int]:
        signature = mix64(shingles[:, None] ^ self._seeds).min(axis=0)
        return signature.reshape(-1, self._settings.rows_per_band).sum(axis=1).tolist()


class LicenseScanner:
    """Index of license templates that is sent to every task."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], settings: ScanSettings
    ) -> None:
        self._names = [(template.license, template.terms) for template in templates]
        self._width = settings.width
        words = Words.of(
            pa.array([template.text for template in templates], pa.string()),
            BY_PUNCTUATION_LOWER,
        )
        if (words.counts < settings.width).any():
            raise ValueError(f"a template needs at least {settings.width} words")
        hashes = words.hashes()
        by_length: dict[int, dict[int, np.ndarray]] = defaultdict(dict)
        for template_id, (start, end) in enumerate(pairwise(words.bounds)):
            shingles = shingle_hashes(hashes[start:end], settings.width)
            by_length[2 ** len(shingles).bit_length()][template_id] = shingles
        self._groups = [
            _LengthGroup(max_shingles, members, settings)
            for max_shingles, members in by_length.items()
        ]

    def scan(self, texts: pa.Array) -> list[list[tuple[Any, ...]]]:
        """Return the license notices in each text, ordered by start offset."""
        words = Words.of(texts, BY_PUNCTUATION_LOWER)
        shingles = shingle_hashes(words.hashes(), self._width)
        slots = _hash_table_slots(shingles)
        covered = np.zeros(len(words.starts), bool)
        accepted_matches = []
        for match in sorted(
            {
                match
                for group in self._groups
                for match in group.matches(words, shingles, slots)
            }
        ):
            span = covered[match.first : match.first + match.length]
            if 2 * span.sum() < match.length:
                span[:] = True
                accepted_matches.append(match)

        notices: list[list[tuple[Any, ...]]] = [[] for _ in range(len(texts))]
        continuation_offsets = np.flatnonzero(
            (np.frombuffer(words.data, np.uint8) & 0xC0) == 0x80
        )
        for match in sorted(accepted_matches, key=lambda match: match.first):
            text_index = words.text_of(match.first)
            last_word = match.first + match.length - 1
            byte_offsets = np.array(
                [
                    words.origins[text_index],
                    words.starts[match.first],
                    words.ends[last_word],
                ]
            )
            text_start, start, end = (
                byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            ).tolist()
            notices[text_index].append(
                (
                    *self._names[match.template],
                    start - text_start,
                    end - text_start,
                    match.containment,
                )
            )
        return notices


def _hash_table_slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - _TABLE_BITS)).view(np.int64)


def _find_shortest_span(window: list[int], required: set[int]) -> tuple[int, int]:
    """Return the first and last index of the shortest span of ``window`` that contains all ``required`` shingles."""
    last_seen: dict[int, int] = {}
    spans = []
    for index, shingle in enumerate(window):
        if shingle in required:
            last_seen[shingle] = index
            if len(last_seen) == len(required):
                spans.append((min(last_seen.values()), index))
    return min(spans, key=lambda span: span[1] - span[0])
