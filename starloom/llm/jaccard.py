"""Exact n-gram Jaccard self-join of a corpus, and the resulting near-duplicate groups.

Documents with identical shingle sets collapse into one node. Nodes are joined in metric space (see ``metric_join``),
but not starting from a single corpus-wide region: unrelated texts are all at a distance of nearly 1, so every document
would fall in the window of every random pivot. Instead, the initial regions form around pivots that a document overlaps
with. Each set is hash-partitioned into more parts than a matching set can differ in, so matching sets share at least
one whole part, and the first document with that part is the pivot of a region that contains both.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    struct,
    when,
    xxhash64,
)

from starloom.llm.batches import (
    BY_WHITESPACE_LOWER,
    Words,
    to_list_array,
    counts_to_offsets,
    map_slices,
    mix64,
    shingle_hashes,
)
from starloom.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    select_keyed_documents,
    drop_flagged_documents,
)
from starloom.llm.hash_filter import BloomFilter
from starloom.llm.metric_join import join_regions
from starloom.operators.aggregates import summarize
from starloom.operators.graphs import connected_components
from starloom.operators.joins import enrich
from starloom.operators.projection import project
from starloom.plans.scratch import materialize, materialized


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their ``width``-word shingles is at least ``threshold``.

    Words are split on ASCII whitespace, and A to Z are case-insensitive. A text with fewer words is a single shingle.
    A text that is null or has no words has no shingles and no matches. Shingles are compared by 64-bit hashes.
    """

    width: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Rows with a null or duplicate id are each compared using their own text; a group with only null ids has a null
    ``component_id``. Other columns are ignored, and empty input gives empty output.
    """
    grouped = _assign_groups(docs, config)
    min_ids = summarize(grouped, ["group"], least=F.min("doc_id"))
    component_id = when(col("n_shingles") > 0, col("least")).otherwise(col("doc_id"))
    return project(
        grouped.join(materialize(min_ids), "group"),
        "doc_id",
        "n_shingles",
        component_id=component_id,
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id (nulls last) in each near-duplicate group, preserving all columns.

    Ties on id are broken by a hash of the text, and exact duplicate rows are reduced to one. Rows without words belong
    to no group and are all kept.
    """
    grouped = _assign_groups(docs, config).filter("n_shingles > 0")
    sort_key = struct(isnull("doc_id").alias("nameless"), *DOCUMENT_KEY_COLUMNS)
    duplicate_groups = summarize(
        grouped, ["group"], best=F.min(sort_key), size=count("*")
    ).filter("size > 1")
    flagged = project(
        grouped.join(materialize(duplicate_groups), "group"),
        *DOCUMENT_KEY_COLUMNS,
        keep_one=sort_key == col("best"),
    )
    return drop_flagged_documents(docs, flagged.distinct())


def jaccard_join(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Find all matching pairs, without expanding documents with identical shingle sets into pairs.

    The first DataFrame maps each row's ``doc_id`` to its ``representative_id``, the minimum id with the same shingles;
    rows without shingles are excluded. The second has a ``left_id`` and ``right_id`` per matching representative pair.
    """
    doc_nodes, pairs = _find_similar_pairs(docs, config, spanning=False)
    nodes = materialize(
        summarize(
            doc_nodes.filter("n_shingles > 0"),
            ["node"],
            representative_id=F.min("doc_id"),
        )
    )
    pairs = project(
        pairs, node=least("node", "other"), other=greatest("node", "other")
    ).distinct()
    pairs = enrich(pairs, nodes, "node", {"one": "representative_id"})
    pairs = enrich(pairs, nodes, {"other": "node"}, {"two": "representative_id"})
    id_pairs = project(
        pairs, left_id=least("one", "two"), right_id=greatest("one", "two")
    )
    return doc_nodes.join(nodes, "node").select("doc_id", "representative_id"), id_pairs


def _assign_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``DOCUMENT_KEY_COLUMNS``, ``n_shingles`` and ``group``."""
    doc_nodes, edges = _find_similar_pairs(docs, config, spanning=True)
    doc_nodes = doc_nodes.join(connected_components(edges), "node", "left")
    return materialize(
        project(
            doc_nodes,
            *DOCUMENT_KEY_COLUMNS,
            "n_shingles",
            group=coalesce("component", "node"),
        )
    )


def _find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig, spanning: bool
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``DOCUMENT_KEY_COLUMNS``, ``n_shingles`` and ``node``, and node pairs from ``join_regions``."""
    with materialized(_compute_sketches(docs, config)) as sketches:
        doc_nodes, members = materialize(sketches.drop("parts")), materialize(
            _build_initial_regions(sketches)
        )
    nodes = materialize(
        summarize(
            doc_nodes, ["node"], doc_key=F.min("doc_key"), size=F.max("n_shingles")
        )
    )
    shared_regions = materialize(members.groupBy("region").count().filter("count > 1"))
    members = members.join(shared_regions, "region", "left_semi").join(
        nodes.drop("doc_key"), "node"
    )

    def shingle_batch(batch: pa.RecordBatch) -> dict[str, Any]:
        sets = shingle_sets(batch["text"], config.width)
        return {
            "node": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "elements": to_list_array(
                np.concatenate(sets).view(np.int64),
                counts_to_offsets([len(shingles) for shingles in sets]),
            ),
        }

    def recompute_sets(requested_nodes: DataFrame) -> DataFrame:
        """Recompute shingle sets for the requested nodes. Sets are larger than their texts, so they are not stored."""
        representative_filter = BloomFilter.of(
            nodes.join(requested_nodes, "node", "left_semi"), "doc_key"
        )
        texts = representative_filter.maybe(
            select_keyed_documents(docs), "doc_key"
        ).select("text")
        return map_slices(
            texts, shingle_batch, "node binary, elements array<long>"
        ).dropDuplicates(["node"])

    return doc_nodes, join_regions(members, recompute_sets, config.threshold, spanning)


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> dict[str, Any]:
        sets = shingle_sets(batch["text"], config.width)
        signatures = [
            partition_signatures(shingles, config.threshold) for shingles in sets
        ]
        return {
            "doc_id": batch["doc_id"],
            "doc_key": batch["doc_key"],
            "n_shingles": [len(shingles) for shingles in sets],
            "node": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "parts": to_list_array(
                mix64(np.concatenate(signatures)).view(np.int64),
                counts_to_offsets([len(hashes) for hashes in signatures]),
            ),
        }

    schema = (
        "doc_id long, doc_key long, n_shingles long, node binary, parts array<long>"
    )
    return map_slices(select_keyed_documents(docs), sketch_batch, schema)


def _build_initial_regions(sketches: DataFrame) -> DataFrame:
    """Assign nodes to regions so that every matching pair shares at least one region."""
    signatures = project(sketches, "doc_id", "node", part=explode("parts"))
    pivots = summarize(
        signatures,
        ["part"],
        region=F.min(coalesce("doc_id", xxhash64("node"))),
        holders=count("*"),
    )
    pivots = materialize(pivots.filter("holders > 1").drop("holders"))
    return (
        BloomFilter.of(pivots, "part")
        .maybe(signatures, "part")
        .join(pivots, "part")
        .select("region", "node")
        .distinct()
    )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted hashes of each text's distinct shingles."""
    words = Words.of(texts, BY_WHITESPACE_LOWER)
    word_hashes = words.hashes()
    shingles = shingle_hashes(word_hashes, width)

    def get_distinct_shingles(start: int, end: int) -> np.ndarray:
        if end - start < width:
            return shingle_hashes(word_hashes[start:end], max(end - start, 1))
        sorted_shingles = np.sort(shingles[start : end - width + 1])
        return sorted_shingles[
            np.concatenate([[True], sorted_shingles[1:] != sorted_shingles[:-1]])
        ]

    return [
        get_distinct_shingles(start, end)
        for start, end in pairwise(words.bounds.tolist())
    ]


def partition_signatures(shingles: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return partition hashes of a sorted set, such that any matching set shares at least one of them.

    The partition count depends on the bit length of the larger set's size. A matching set differs in at most
    ``max_diff`` elements, so the largest shared partition is among the ``max_diff + 1`` largest of either set.
    """

    def max_diff(size: int) -> int:
        return (
            size * (threshold.denominator - threshold.numerator) // threshold.numerator
        )

    size = len(shingles)
    if max_diff(size) == 0:
        return shingles[:0]
    prefix_sums = np.zeros(size + 1, np.uint64)
    shingles.cumsum(out=prefix_sums[1:])
    signatures = []
    for bits in range(size.bit_length(), (size + max_diff(size)).bit_length() + 1):
        # Extra partitions let even the largest sets skip their smallest ones, which unrelated sets would share.
        num_partitions = max_diff(2**bits) * 9 // 8 + 1
        lower_bounds = np.arange(num_partitions, dtype=np.uint64) * np.uint64(
            (2**64 - 1) // num_partitions
        )
        offsets = np.concatenate([shingles.searchsorted(lower_bounds), [size]])
        largest = (offsets[:-1] - offsets[1:]).argsort(kind="stable")[
            : max_diff(size) + 1
        ]
        signatures.append(
            prefix_sums[offsets[largest + 1]]
            - prefix_sums[offsets[largest]]
            + lower_bounds[largest]
            + np.uint64(bits)
        )
    return np.concatenate(signatures)
