"""Exact substring deduplication using one FM-index per shard.

Querying every shard with every document would take quadratic time, so text is partitioned by content. A window's anchor
is its minimum shingle hash (a minimizer), so identical windows share an anchor. Each anchor is assigned to the shard of
the first text block that contains it. Consecutive windows of a duplicated passage therefore go to the same shard, which
indexes its passages and matches them against that index. Text with a unique anchor has no duplicate and is not routed.

Hot anchors (too frequent for a single shard) are first deduplicated locally, using an index of each task's own
passages. The remaining windows are routed by their content hashes. Hashes are only used for routing; duplicates are
always confirmed by the index.
"""

from __future__ import annotations

import math
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_set,
    count,
    expr,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starloom.llm.batches import (
    BY_WHITESPACE,
    Words,
    to_binary_array,
    to_utf8_bytes,
    to_list_array,
    counts_to_offsets,
    from_binary_array,
    map_slices,
    concat_ranges,
    shingle_hashes,
    slices,
)
from starloom.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    select_keyed_documents,
    join_documents,
)
from starloom.llm.fm_index import SEPARATOR, FMIndex
from starloom.llm.hash_filter import BloomFilter
from starloom.operators.aggregates import summarize
from starloom.operators.projection import project
from starloom.plans.scratch import materialize, materialized

WINDOW_WORDS = 20
SHARD_WORDS = 300_000
MAX_ANCHOR_COPIES = 1_000
MAX_LOT_COPIES = 1_000

_BLOCK_WORDS = 512
_SIFTED_BYTES = 2**23
_INTERVAL_SCHEMA = "doc_id long, doc_key long, start long, end long"
# Fields are in sort order: identical windows sort together, earliest occurrence first.
_HASHED_WINDOW_DTYPE = np.dtype(
    [
        ("content", "<i8"),
        ("has_id", "?"),
        ("doc_id", "<i8"),
        ("doc_key", "<i8"),
        ("start", "<i4"),
    ]
)


def deduplicate_substrings(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also starts earlier in the corpus.

    "Earlier" means a smaller ``doc_id`` or an earlier position in the same text, always based on the original input.
    Words are split on ASCII whitespace and compared without normalization. Returns each row's ``doc_id``, ``n_words``,
    ``n_removed``, the ``removed`` intervals (``start`` and ``end`` word offsets) and the remaining ``text``.

    Null text is treated as empty. Null ids sort first, and different texts with the same id are ordered by hash. Rows
    with the same id and text count as one document and get the same result. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("a window needs a word")
    texts = select_keyed_documents(docs)
    routes = _build_routes(texts, window)
    local_duplicates, remaining_routes = _prefilter_duplicates(
        texts, routes.filter("hot"), window
    )
    duplicates = local_duplicates.unionByName(
        _find_duplicates_in_shards(
            texts, routes.filter("NOT hot").unionByName(remaining_routes), window
        )
    )
    by_document = summarize(
        duplicates, DOCUMENT_KEY_COLUMNS, repeats=collect_set(struct("start", "end"))
    )
    schema = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string"
    return map_slices(
        join_documents(texts, by_document, "left").drop("doc_key"), _cut, schema
    )


def _build_routes(texts: DataFrame, window: int) -> DataFrame:
    """Collect each document's ``runs`` of windows with a non-unique anchor, with a separate row for ``hot`` anchors."""
    schema = "doc_id long, doc_key long, anchors array<long>, starts array<int>, windows array<int>"
    with materialized(
        map_slices(texts, lambda batch: _anchor_runs(batch, window), schema)
    ) as anchored:
        runs = anchored.select(
            *DOCUMENT_KEY_COLUMNS, inline(arrays_zip("anchors", "starts", "windows"))
        )
        runs = runs.toDF(*DOCUMENT_KEY_COLUMNS, "anchor", "start", "windows")
        block_id = expr(
            f"shiftleft(coalesce(doc_id, 0), 22) | start div {_BLOCK_WORDS}"
        )
        anchor_counts = summarize(
            runs, ["anchor"], owner=F.min(block_id), copies=count("*")
        ).filter("copies > 1")
        is_hot = col("copies") > MAX_ANCHOR_COPIES
        owner = when(is_hot, 0).otherwise(col("owner"))
        with materialized(
            project(anchor_counts, "anchor", owner=owner, hot=is_hot)
        ) as repeated:
            return _runs_to_routes(
                BloomFilter.of(repeated, "anchor")
                .maybe(runs, "anchor")
                .join(repeated, "anchor")
            )


def _runs_to_routes(runs: DataFrame) -> DataFrame:
    sorted_runs = sort_array(collect_set(struct("start", "windows", "owner")))
    return materialize(
        summarize(
            runs,
            [*DOCUMENT_KEY_COLUMNS, "hot"],
            runs=sorted_runs,
            windows=F.sum("windows"),
        )
    )


def _anchor_runs(batch: pa.RecordBatch, window: int) -> dict[str, Any]:
    """Split each text's windows into runs that share an anchor position, so no run contains two identical windows."""
    words = Words.of(batch["text"], BY_WHITESPACE)
    shingle_size = min(window, max(5, window // 4))
    shingles = shingle_hashes(words.hashes(), shingle_size)
    shingles_per_window = window - shingle_size + 1
    anchors, covered = shingles, 1
    while covered < shingles_per_window:
        step = min(covered, shingles_per_window - covered)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        covered = covered + step

    is_run_start = shingles[shingles_per_window - 1 :] == anchors
    is_run_start[1:] |= (shingles[: len(anchors)] == anchors)[:-1]
    window_counts = np.maximum(words.counts - window + 1, 0)
    is_run_start[words.bounds[:-1][window_counts > 0]] = True
    starts = np.flatnonzero(is_run_start)
    text_indices = words.text_of(starts)
    ends = np.minimum(
        np.append(starts, len(anchors))[1:],
        (words.bounds[:-1] + window_counts)[text_indices],
    )
    starts, ends, text_indices = (
        starts[starts < ends],
        ends[starts < ends],
        text_indices[starts < ends],
    )
    run_offsets = np.searchsorted(starts, words.bounds)
    return {
        **_identity(batch),
        "anchors": to_list_array(anchors[starts].view(np.int64), run_offsets),
        "starts": to_list_array(starts - words.bounds[text_indices], run_offsets),
        "windows": to_list_array(ends - starts, run_offsets),
    }


class _Passages(NamedTuple):
    """Spans of ``windows`` consecutive windows from word ``start`` of the text in ``row``, sharded by ``owner``."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    owner: np.ndarray


def _passages(runs: pa.Array) -> _Passages:
    """Merge adjacent runs that belong to the same text and have the same owner."""
    row = np.repeat(np.arange(len(runs)), runs.value_lengths())
    start, windows, owner = (field.to_numpy() for field in runs.flatten().flatten())
    extends_previous = (
        (row[1:] == row[:-1])
        & (owner[1:] == owner[:-1])
        & (start[1:] == (start + windows)[:-1])
    )
    first_runs = np.flatnonzero(np.concatenate([[True], ~extends_previous]))
    return _Passages(
        row[first_runs],
        start[first_runs],
        np.add.reduceat(windows, first_runs),
        owner[first_runs],
    )


def _extract_passages(batch: pa.RecordBatch, window: int) -> dict[str, Any]:
    """Merge each document's ``runs`` into passages and extract their ``text``."""
    words = Words.of(batch["text"], BY_WHITESPACE)
    passages = _passages(batch["runs"])
    first_word = words.bounds[passages.row] + passages.start
    byte_ranges = zip(
        words.starts[first_word].tolist(),
        words.ends[first_word + passages.windows + window - 2].tolist(),
    )
    text = [words.data[start:end] for start, end in byte_ranges]
    return {
        **_identity(batch, passages.row),
        "start": passages.start,
        "owner": passages.owner,
        "text": text,
    }


class _Shard:
    """A shard's passages, matched against their own FM-index. Each passage is terminated by a separator."""

    def __init__(self, passages: pa.RecordBatch, window: int) -> None:
        self._passages, self._window = passages, window
        self._words = words = Words.of(passages["text"], BY_WHITESPACE)
        self._bounds = counts_to_offsets(words.counts + 1)
        data = np.frombuffer(words.data, np.uint8)
        word_bytes = to_binary_array(
            data[data != ord(" ")], counts_to_offsets(words.ends - words.starts)
        )
        symbols = np.insert(
            word_bytes.dictionary_encode().indices.to_numpy() + 1,
            words.bounds[1:],
            SEPARATOR,
        )

        doc_ranks = np.unique(
            _document_sort_keys(passages), axis=0, return_inverse=True
        )[1].ravel()
        corpus_positions = concat_ranges(
            (doc_ranks << 32) + passages["start"].to_numpy(), words.counts + 1
        )
        match_lengths, earliest_matches = FMIndex(
            symbols, corpus_positions, window
        ).matching_statistics(symbols)
        self._whole = match_lengths >= window
        self._came_before = earliest_matches < corpus_positions

    def repeats(self) -> pa.Table:
        """Return the word intervals covered by a full-window match with an earlier occurrence."""
        run_start, end = _find_true_runs(self._whole & self._came_before)
        row, start = self._located(run_start)
        end = start + (end - run_start) + self._window - 1
        return pa.table({**_identity(self._passages, row), "start": start, "end": end})

    def earliest_windows(self) -> np.ndarray:
        """Return the hashes and positions of the windows with no earlier occurrence in this shard."""
        positions = np.flatnonzero(self._whole & ~self._came_before)
        row, start = self._located(positions)
        content_hashes = shingle_hashes(self._words.hashes(), self._window)[
            positions - row
        ].view(np.int64)
        columns = [content_hashes, *_document_sort_keys(self._passages)[row].T, start]
        return np.asarray(np.rec.fromarrays(columns, _HASHED_WINDOW_DTYPE))

    def _located(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each shard position to its passage index and its word offset in the source document."""
        row = np.searchsorted(self._bounds, positions, "right") - 1
        return row, self._passages["start"].to_numpy()[row] + (
            positions - self._bounds[row]
        )


def _find_duplicates_in_shards(
    texts: DataFrame, routes: DataFrame, window: int
) -> DataFrame:
    def find_duplicates(shard: pa.Table) -> pa.Table:
        return _Shard(shard.combine_chunks().to_batches()[0], window).repeats()

    num_shards = _shard_count(routes)
    routed = join_documents(texts, routes.select(*DOCUMENT_KEY_COLUMNS, "runs"))
    schema = "doc_id long, doc_key long, start int, owner long, text binary"
    passages = map_slices(
        routed, lambda batch: _extract_passages(batch, window), schema
    )
    sharded = passages.withColumn(
        "shard", pmod(xxhash64("owner"), lit(num_shards)).cast("int")
    ).drop("owner")
    by_shard = sharded.repartitionById(num_shards, "shard").groupBy("shard")
    return by_shard.applyInArrow(find_duplicates, _INTERVAL_SCHEMA)


def _prefilter_duplicates(
    texts: DataFrame, routes: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return the duplicates found locally within each task, and routes for the remaining candidate windows."""
    num_shards = _shard_count(routes)

    def prefilter_batch(batch: pa.RecordBatch) -> dict[str, Any]:
        batch = batch.take(
            np.unique(_document_sort_keys(batch), axis=0, return_index=True)[1]
        )
        passages = [
            pa.record_batch(_extract_passages(batch[rows], window))
            for rows in slices(batch["text"])
        ]
        shard = _Shard(pa.concat_batches(passages), window)
        earliest = shard.earliest_windows()
        earliest = earliest[np.argsort(earliest["content"] % num_shards)]
        shard_ids, counts = np.unique(
            earliest["content"] % num_shards, return_counts=True
        )
        packed_windows = to_binary_array(
            earliest.view(np.uint8), counts_to_offsets(counts) * earliest.itemsize
        )
        outputs = {
            "settled": shard.repeats(),
            "packs": pa.table({"shard": shard_ids, "pack": packed_windows}),
        }
        return {name: _to_single_list_array(table) for name, table in outputs.items()}

    def route_candidates(shard: pa.Table) -> pa.Table:
        return _route_duplicate_hashes(
            from_binary_array(shard["pack"].combine_chunks(), _HASHED_WINDOW_DTYPE)[0]
        )

    routed = join_documents(
        BloomFilter.of(routes, "doc_key").maybe(texts, "doc_key"),
        routes.select(*DOCUMENT_KEY_COLUMNS, "runs"),
    )
    schema = f"settled array<struct<{_INTERVAL_SCHEMA}>>, packs array<struct<shard int, pack binary>>"
    prefiltered = materialize(
        map_slices(routed, prefilter_batch, schema, max_bytes=_SIFTED_BYTES)
    )
    by_shard = (
        prefiltered.select(inline("packs"))
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
    )
    runs = by_shard.applyInArrow(
        route_candidates, "doc_id long, doc_key long, start int, owner long"
    )
    return prefiltered.select(inline("settled")), _runs_to_routes(
        runs.withColumns({"windows": lit(1), "hot": lit(False)})
    )


def _route_duplicate_hashes(windows: np.ndarray) -> pa.Table:
    """Route windows that share a hash to shards in bounded chunks, replicating the earliest window to every chunk."""
    windows = windows[
        np.lexsort([windows[name] for name in reversed(_HASHED_WINDOW_DTYPE.names)])
    ]
    _, first_indices, counts = np.unique(
        windows["content"], return_index=True, return_counts=True
    )
    later = concat_ranges(first_indices + 1, counts - 1)
    earliest = np.repeat(first_indices, counts - 1)
    chunk_id, offset = np.divmod(later - earliest - 1, MAX_LOT_COPIES)
    owner = (
        windows["doc_key"][earliest]
        + (chunk_id << 32)
        + windows["start"][earliest] // _BLOCK_WORDS
    )
    routed_indices = np.concatenate([later, earliest[offset == 0]])
    owner = np.concatenate([owner, owner[offset == 0]])
    doc_id, doc_key, start, has_id = (
        windows[name][routed_indices]
        for name in (*DOCUMENT_KEY_COLUMNS, "start", "has_id")
    )
    return pa.table(
        {
            "doc_id": pa.array(doc_id, mask=~has_id),
            "doc_key": doc_key,
            "start": start,
            "owner": owner,
        }
    )


def _to_single_list_array(table: pa.Table) -> pa.Array:
    rows = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in table.columns], table.column_names
    )
    return to_list_array(rows, np.array([0, len(rows)]))


def _shard_count(routes: DataFrame) -> int:
    total_windows = routes.agg(F.sum("windows")).first()[0] or 0
    return max(
        math.ceil(total_windows / SHARD_WORDS),
        int(routes.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def _cut(batch: pa.RecordBatch) -> dict[str, Any]:
    """Remove the words in each text's ``repeats`` intervals, along with their trailing whitespace."""
    words = Words.of(batch["text"], BY_WHITESPACE)
    texts = to_utf8_bytes(batch["text"])
    # Pad each text by one position so that intervals from adjacent texts do not merge.
    text_offsets = counts_to_offsets(words.counts + 1)
    shifts = np.repeat(text_offsets[:-1], batch["repeats"].value_lengths().fill_null(0))
    start_counts, end_counts = (
        np.bincount(shifts + endpoints, minlength=text_offsets[-1])
        for endpoints in batch["repeats"].flatten().flatten()
    )
    start, end = _find_true_runs(np.cumsum(start_counts - end_counts) > 0)
    interval_offsets = np.searchsorted(start, text_offsets)
    shifts = np.repeat(text_offsets[:-1], np.diff(interval_offsets))
    start, end = start - shifts, end - shifts

    for row in np.flatnonzero(np.diff(interval_offsets)):
        text, row_intervals = texts[row], slice(
            interval_offsets[row], interval_offsets[row + 1]
        )
        word_starts = np.append(
            words.starts[words.bounds[row] : words.bounds[row + 1]]
            - words.origins[row],
            len(text),
        )
        retained_ranges = zip(
            [0, *word_starts[end[row_intervals]]],
            [*word_starts[start[row_intervals]], len(text)],
        )
        texts[row] = b"".join(
            text[byte_start:byte_end] for byte_start, byte_end in retained_ranges
        )
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "n_removed": np.diff(counts_to_offsets(end - start)[interval_offsets]),
        "removed": to_list_array(
            pa.StructArray.from_arrays([start, end], ["start", "end"]), interval_offsets
        ),
        "text": texts,
    }


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def _identity(
    batch: pa.RecordBatch, rows: np.ndarray | None = None
) -> dict[str, pa.Array]:
    return {
        name: batch[name] if rows is None else batch[name].take(rows)
        for name in DOCUMENT_KEY_COLUMNS
    }


def _document_sort_keys(batch: pa.RecordBatch) -> np.ndarray:
    """Return the ``(has_id, doc_id, doc_key)`` sort key for each row."""
    ids = batch["doc_id"]
    return np.column_stack(
        [ids.is_valid().cast(pa.int64()), ids.fill_null(0), batch["doc_key"]]
    )
