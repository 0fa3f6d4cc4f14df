"""Shared column expressions for strings and arrays."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    concat,
    crc32,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    zip_with,
)

_BLOCK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once even if it is used in a higher-order function."""
    return transform(array(value), lambda x: body(x))[0]


def empty_if_null(column: Column | str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(
        (col(column) if isinstance(column, str) else column).cast("string"), lit("")
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def in_fold(doc_id: Column, num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id string, modulo ``num_folds``, equals ``fold``. A null id is in no fold."""
    return (crc32(doc_id.cast("string")) % num_folds).eqNullSafe(fold)


def array_sum(numbers: Column) -> Column:
    """Sum an array of integers, returning 0 if it is empty."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def lengths_to_offsets(lengths: Column) -> Column:
    """Return the prefix sums of ``lengths`` with a leading 0: each part's start offset, then the final end offset.

    Appending to an array copies it, so long arrays are summed in blocks.
    """

    def cumsum(numbers: Column, start: Column) -> Column:
        return aggregate(
            numbers,
            array(start),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def blocks_to_offsets(blocks: Column) -> Column:
        zero = lit(0).cast("long")
        starts = F.slice(cumsum(transform(blocks, array_sum), zero), 1, size(blocks))
        ends = zip_with(
            blocks,
            starts,
            lambda block, start: F.slice(cumsum(block, start), 2, _BLOCK_SIZE),
        )
        return concat(array(zero), flatten(ends)).cast("array<int>")

    def split_into_blocks(numbers: Column) -> Column:
        starts = sequence(lit(1), size(numbers) + 1, lit(_BLOCK_SIZE))
        return transform(starts, lambda start: F.slice(numbers, start, _BLOCK_SIZE))

    return let(let(lengths, split_into_blocks), blocks_to_offsets)


def gaps_between(spans: Column, length: Column) -> Column:
    """Return the intervals of ``0..length`` before, between and after ``spans`` (structs of ``start`` and ``end``).

    Gap ``i`` ends at the ``i``-th smallest span start. Overlapping spans produce gaps of negative length.
    """
    starts = array_prepend(sort_array(spans["end"]), 0)
    ends = array_append(sort_array(spans["start"]), length)
    return zip_with(
        starts, ends, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )
