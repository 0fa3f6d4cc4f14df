"""Exact set similarity join on Jaccard distance, based on QuickJoin (Jacox and Samet, 2008) and MRSimJoin.

Pivots partition a region into Voronoi cells. If two sets within distance ``r`` have different nearest pivots, by the
triangle inequality each is at most ``2r`` farther from the other's pivot than from its own. Each set is therefore
replicated to the lower-indexed cells within that window, and each cell becomes a region that is joined recursively.
Spark splits the regions that are too large for one task; smaller regions are split within the task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from starloom.llm.columns import let
from starloom.operators.aggregates import summarize, summarize_for_lookup
from starloom.operators.projection import project
from starloom.plans.scratch import materialize, materialized

NUM_PIVOTS = 8
TASK_SETS = 2048
MAX_TASK_ELEMENTS = 2**21
MAX_LEAF_SETS = 32

# A split is used only if at most this fraction of the candidate pairs remains, so regions shrink geometrically.
_MAX_REMAINING_PAIR_RATIO = 0.75
_EPSILON = 1e-9
_MAX_MATRIX_CELLS = 2**22


def join_regions(
    members: DataFrame,
    fetch_sets: Callable[[DataFrame], DataFrame],
    threshold: Fraction,
    spanning: bool,
) -> DataFrame:
    """Return the (``node``, ``other``) pairs within each region whose Jaccard similarity is at least ``threshold``.

    ``members`` has a ``region``, a binary ``node`` and the ``size`` of its set. The sets themselves are fetched only to
    compute distances: ``fetch_sets`` returns one row of ``elements`` per node, covering at least the nodes in its
    input. The result may contain duplicate pairs. With ``spanning``, the pairs only preserve the connected components
    of the similarity graph, giving about one pair per member regardless of the graph's density.
    """
    tasks, core_pairs = [], []
    for depth in count():
        members = materialize(members)
        oversized = materialize(
            summarize(members, ["region"], load=F.sum(_load())).filter("load > 1")
        )
        if oversized.isEmpty():
            tasks.append(members)
            break
        tasks.append(members.join(oversized, "region", "left_anti"))
        members_to_split = members.join(oversized, "region")
        with materialized(
            members_to_split.join(fetch_sets(members_to_split), "node")
        ) as with_elements:
            assigned = materialize(
                _assign_cells(with_elements, threshold, depth).drop("elements")
            )
        splittable = materialize(_find_splittable_regions(assigned))

        unsplittable = assigned.join(splittable, "region", "left_anti").withColumn(
            "core", col("core") & lit(spanning)
        )
        unsplittable = materialize(unsplittable)
        core_pairs.append(
            project(unsplittable.filter("core"), "node", other=col("first_pivot"))
        )
        tasks.append(_build_block_pairs(unsplittable))
        if splittable.isEmpty():
            break
        cells = assigned.join(splittable, "region").withColumn("cell", explode("cells"))
        members = _select_members(cells, xxhash64("region", "cell"))

    def self_join_region(region: pa.Table) -> pa.Table:
        nodes = region["node"]
        pairs = np.hstack(
            [
                np.empty((2, 0), int),
                *join_sets(Sets.of(region["elements"]), threshold, spanning),
            ]
        )
        return pa.table({"node": nodes.take(pairs[0]), "other": nodes.take(pairs[1])})

    task_members = reduce(DataFrame.unionByName, tasks).drop("size")
    regions = task_members.join(fetch_sets(task_members), "node").groupBy("region")
    return reduce(
        DataFrame.unionByName,
        core_pairs,
        regions.applyInArrow(self_join_region, "node binary, other binary"),
    )


def _load() -> Column:
    """Return the fraction of a task's capacity that a set uses, capped so that any two sets fit."""
    return least(
        greatest(col("size") / MAX_TASK_ELEMENTS, lit(1 / TASK_SETS)), lit(0.5)
    )


def _select_members(df: DataFrame, region: Column) -> DataFrame:
    return df.select(region.alias("region"), "node", "size")


def _assign_cells(members: DataFrame, threshold: Fraction, depth: int) -> DataFrame:
    """Add each member's assigned ``cells`` and a ``core`` flag for whether it matches the ``first_pivot``."""
    bucket = pmod(xxhash64("node", lit(depth)), lit(NUM_PIVOTS))
    sampled = summarize(
        members.withColumn("lot", bucket),
        ["region", "lot"],
        pivot=F.min(struct("node", "elements")),
    )
    pivots = summarize_for_lookup(
        sampled, ["region"], pivots=sort_array(collect_list("pivot"))
    )

    def jaccard_similarity(pivot: Column) -> Column:
        total_size = size("elements") + size(pivot["elements"])
        return let(
            size(array_intersect("elements", pivot["elements"])),
            lambda overlap: overlap / (total_size - overlap),
        )

    with_similarities = members.join(pivots, "region").withColumn(
        "similar", transform("pivots", jaccard_similarity)
    )
    window = 2 * float(1 - threshold) + _EPSILON
    candidate_cells = (
        "sequence(0, int(array_position(similar, array_max(similar))) - 1)"
    )
    return project(
        with_similarities,
        *members.columns,
        cells=expr(
            f"filter({candidate_cells}, cell -> array_max(similar) - similar[cell] <= {window}D)"
        ),
        first_pivot=col("pivots")[0]["node"],
        core=col("similar")[0] >= float(threshold),
    )


def _find_splittable_regions(assigned: DataFrame) -> DataFrame:
    load_fractions = project(
        assigned, "region", cell=explode("cells"), share=_load() / col("load")
    )
    cells = summarize(load_fractions, ["region", "cell"], share=F.sum("share"))
    regions = summarize(cells, ["region"], pairs_left=F.sum(col("share") ** 2))
    return regions.filter(col("pairs_left") <= _MAX_REMAINING_PAIR_RATIO).select(
        "region"
    )


def _build_block_pairs(unsplittable: DataFrame) -> DataFrame:
    """Hash-partition regions that pivots cannot split into blocks, and create one task per pair of blocks.

    Core members are already connected, so core blocks are only paired with non-core (fringe) blocks.
    """

    def count_blocks(condition: Column) -> Column:
        return ceil(2 * F.sum(_load() * condition.cast("int")))

    is_core = col("core")
    block_counts = summarize_for_lookup(
        unsplittable,
        ["region"],
        cores=count_blocks(is_core),
        fringes=count_blocks(~is_core),
    )
    block_expr = (
        "if(core, fringes + pmod(xxhash64(node), cores), pmod(xxhash64(node), fringes))"
    )
    partners_expr = (
        "array_remove(sequence(0L, if(core, fringes, fringes + cores) - 1), block)"
    )
    blocked = unsplittable.join(
        block_counts.filter("fringes > 0"), "region"
    ).withColumn("block", expr(block_expr))
    paired = blocked.withColumn("partner", explode(expr(partners_expr)))
    return _select_members(
        paired,
        xxhash64("region", least("block", "partner"), greatest("block", "partner")),
    )


@dataclass(frozen=True)
class Sets:
    """Sparse representation of one task's sets: set ``holders[i]`` contains ``elements[i]``, sorted by element.

    ``numbers`` are the sets' row indices in the task's input. ``sizes`` still include the elements that were pruned
    because they occur in only one set.
    """

    numbers: np.ndarray
    sizes: np.ndarray
    holders: np.ndarray
    elements: np.ndarray

    @classmethod
    def of(cls, lists: pa.ChunkedArray) -> Sets:
        """Build the sets from a list column. Each list must have distinct elements."""
        lists = lists.combine_chunks()
        indices = np.arange(len(lists))
        sizes = lists.value_lengths().to_numpy().astype(np.int64)
        elements = lists.flatten().to_numpy()
        order = np.argsort(elements)
        return cls(indices, sizes, np.repeat(indices, sizes)[order], elements[order])

    def only(self, mask: np.ndarray) -> Sets:
        """Return the sets selected by a boolean mask."""
        element_mask = mask[self.holders]
        set_indices = (np.cumsum(mask) - 1)[self.holders[element_mask]]
        return Sets(
            self.numbers[mask],
            self.sizes[mask],
            set_indices,
            self.elements[element_mask],
        )

    def linkable(self, threshold: Fraction) -> Sets:
        """Keep only shared elements, renumbered from 0, and prune sets with too few of them to reach ``threshold``."""
        is_first = np.ones(len(self.elements) + 1, bool)
        is_first[1:-1] = self.elements[1:] != self.elements[:-1]
        is_shared = ~(is_first[:-1] & is_first[1:])
        sets = Sets(
            self.numbers,
            self.sizes,
            self.holders[is_shared],
            np.cumsum(is_first[:-1][is_shared]) - 1,
        )
        counts = np.bincount(sets.holders, minlength=len(self.sizes))
        return sets.only(
            counts * threshold.denominator >= self.sizes * threshold.numerator
        )

    def similarities(self, others: np.ndarray | slice) -> np.ndarray:
        """Return the Jaccard similarity matrix between all sets (rows) and those selected by ``others`` (columns).

        The counts are small enough that comparing their floating-point ratio with a threshold is exact.
        """
        overlap = np.zeros((len(self.sizes), len(self.sizes[others])))
        chunk_size = max(_MAX_MATRIX_CELLS // len(self.sizes), 1)
        for chunk_start in range(0, self.elements[-1] + 1, chunk_size):
            start, end = np.searchsorted(
                self.elements, [chunk_start, chunk_start + chunk_size]
            )
            incidence = np.zeros(
                (len(self.sizes), min(chunk_size, self.elements[-1] + 1 - chunk_start)),
                np.float32,
            )
            incidence[
                self.holders[start:end], self.elements[start:end] - chunk_start
            ] = 1
            overlap += incidence @ incidence[others].T
        return np.divide(
            overlap, self.sizes[:, None] - overlap + self.sizes[others], out=overlap
        )


def join_sets(sets: Sets, threshold: Fraction, spanning: bool) -> Iterator[np.ndarray]:
    """Self-join one region, yielding pairs of set indices as arrays of shape ``(2, n)``."""
    sets = sets.linkable(threshold)
    num_sets = len(sets.numbers)
    if num_sets < 2:
        return
    if num_sets > MAX_LEAF_SETS:
        cells = _cell_membership(sets, threshold)
        if (cells.sum(axis=0) ** 2).sum() <= _MAX_REMAINING_PAIR_RATIO * num_sets**2:
            for cell in cells.T:
                yield from join_sets(sets.only(cell), threshold, spanning)
            return
    adjacency = sets.similarities(slice(None)) >= float(threshold)
    yield sets.numbers[
        (
            _star_edges(adjacency)
            if spanning
            else np.array(np.nonzero(np.triu(adjacency, 1)))
        )
    ]


def _cell_membership(sets: Sets, threshold: Fraction) -> np.ndarray:
    """Return a boolean matrix of whether each set (row) is in the cell or window of each pivot (column)."""
    pivots = np.random.default_rng(len(sets.numbers)).permutation(len(sets.numbers))[
        :NUM_PIVOTS
    ]
    similarities = sets.similarities(pivots)
    in_window = (
        similarities.max(axis=1, keepdims=True) - similarities
        <= 2 * float(1 - threshold) + _EPSILON
    )
    return in_window & (
        np.arange(len(pivots)) <= similarities.argmax(axis=1, keepdims=True)
    )


def _star_edges(adjacency: np.ndarray) -> np.ndarray:
    """Return edges from the lowest-indexed set of each connected component to the component's other sets."""
    roots = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    non_roots = np.flatnonzero(roots != np.arange(len(adjacency)))
    return np.array([roots[non_roots], non_roots])
