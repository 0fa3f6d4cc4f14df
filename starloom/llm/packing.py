"""Best-fit packing of documents into training sequences, planned from a histogram of their lengths.

The plan lists each layout and the number of sequences that use it. Its size depends only on the sequence length, not
on the number of documents. Each piece is then assigned a slot by its rank among pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starloom.llm import subwords
from starloom.llm.batches import (
    to_binary_array,
    counts_to_offsets,
    map_slices,
    concat_ranges,
)
from starloom.llm.documents import select_keyed_documents
from starloom.operators.running import row_number, with_running_measures
from starloom.plans.scratch import materialize

SEQUENCE_LENGTH = 2048

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "repeats",
    "first_sequence",
    "offset",
)


class PackingLayout(NamedTuple):
    """A layout shared by ``sequences`` sequences: ``runs`` of (length, repeats) followed by ``free`` unused tokens."""

    free: int
    sequences: int
    runs: tuple[tuple[int, int], ...]


def tokenize_pieces(
    docs: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    tokenizer_file: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result into pieces only if it exceeds ``sequence_length``.

    Every piece after the first fills a whole sequence. Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token
    offset in the document), ``length`` and ``ids`` (little-endian unsigned 32-bit integers). A null or empty text is
    encoded as just ``end_id``. Rows with null or duplicate ids are included; other columns are ignored.
    """
    encode = subwords.broadcast_encoder(
        docs.sparkSession, subwords.read_tokenizer(tokenizer_file)
    )

    def tokenize_and_split(batch: pa.RecordBatch) -> dict[str, Any]:
        ids, offsets = encode(batch["text"])
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // sequence_length)
        row_index = np.repeat(np.arange(len(batch)), piece_counts)
        piece_index = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        end = (
            token_counts[row_index]
            - (piece_counts[row_index] - 1 - piece_index) * sequence_length
        )
        start = np.maximum(end - sequence_length, 0)
        return {
            "doc_id": batch["doc_id"].take(row_index),
            "piece": piece_index,
            "start": start,
            "length": end - start,
            "ids": to_binary_array(
                np.insert(ids, offsets[1:], end_id), counts_to_offsets(end - start)
            ),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_slices(
        select_keyed_documents(docs).drop("doc_key"),
        tokenize_and_split,
        schema,
        max_bytes=subwords.SLICE_BYTES,
    )


def pack_pieces(pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` based on its ``length``, leaving no gaps between pieces.

    Existing columns with those two names are overwritten. Rows of equal length are ranked by a hash of all columns
    except ``ids``, so the result is independent of input order and partitioning; duplicate rows each get their own
    slot. Empty input gives an empty result.
    Raises ``ValueError`` if a length is null, less than 1 or greater than ``sequence_length``.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, sequence_length), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {sequence_length}"
        )
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_layouts(histogram, sequence_length))
    )

    tie_break = xxhash64(*(pieces[name] for name in pieces.columns if name != "ids"))
    rows = pieces.select(
        "length", tie_break.alias("tie_break"), struct("*").alias("row")
    )
    ranked = with_running_measures(
        rows,
        {"rank": row_number(start=0)},
        partition_by=["length"],
        order_by=["tie_break"],
    )
    # Safe to broadcast: each length adds at most four layouts, each with fewer than sqrt(2 * sequence_length) runs.
    assigned = ranked.join(broadcast(slots), "length").filter(
        "first_rank <= rank AND rank < end_rank"
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div repeats AS sequence_id",
        "offset + (rank - first_rank) % repeats * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and piece ``lengths`` for the attention mask."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    grouped = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return grouped.select(
        "sequence_id", ids.alias("ids"), col("pieces.length").alias("lengths")
    )


def plan_layouts(
    histogram: Mapping[int, int], sequence_length: int
) -> list[PackingLayout]:
    """Run best-fit decreasing bin packing on a length histogram, processing identical sequences in one step."""
    layouts: list[PackingLayout] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_fit = bisect_left(layouts, (length,))
            free, sequences, runs = (
                layouts.pop(best_fit)
                if best_fit < len(layouts)
                else PackingLayout(sequence_length, remaining, ())
            )
            # The best-fit sequence remains the best fit after each piece, so fill it until no more pieces fit.
            repeats = min(free // length, remaining)
            filled = min(sequences, remaining // repeats)
            insort(
                layouts,
                PackingLayout(
                    free - repeats * length, filled, (*runs, (length, repeats))
                ),
            )
            if runs and filled < sequences:
                insort(layouts, PackingLayout(free, sequences - filled, runs))
            remaining -= filled * repeats
    return layouts


def _build_slot_table(layouts: list[PackingLayout]) -> pa.Table:
    """Build a lookup table with the range of piece ranks assigned to each run of each layout."""
    rows = []
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for layout in layouts:
        offset = 0
        for length, repeats in layout.runs:
            first_rank = next_rank[length]
            next_rank[length] += repeats * layout.sequences
            rows.append(
                (length, first_rank, next_rank[length], repeats, first_sequence, offset)
            )
            offset += repeats * length
        first_sequence += layout.sequences
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS
    )
