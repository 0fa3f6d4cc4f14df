"""Exact item co-occurrence counts for baskets of any size.

An ordinary basket is stored as a short array, so generating its pairs grows the data by only a small constant factor.
A bulk basket, such as a stock transfer booked as one checkout, is never collected or expanded into pairs. Its items
are instead grouped into *profiles*: sets of items that appear in exactly the same bulk baskets. Two items share as
many bulk baskets as their profiles do, so a bulk basket of a million items is one profile rather than 10^12 pairs.

When bulk baskets overlap randomly, nearly every item has its own profile. Profiles are therefore hashed into blocks
and compared per block pair, which spreads each basket across many tasks. Each task counts the co-occurrences in its
block pairs and immediately reduces them to the requested result, so they are never shuffled or materialized.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starloom.functions.values import zero_if_null
from starloom.operators.aggregates import (
    summarize,
    summarize_for_lookup,
    with_group_aggregates,
)
from starloom.operators.joins import enrich
from starloom.operators.projection import project, union_by_name
from starloom.operators.ranking import top_n_per_group
from starloom.plans.scratch import materialize

MAX_ORDINARY_ROWS = 32
PROFILES_PER_BLOCK = 256


class Baskets:
    """The distinct items in each basket.

    ``ordinary`` has one sorted array of ``items`` per ordinary basket. ``bulk`` has one row per ``basket`` and
    ``item`` for bulk baskets, or is None if there are none.
    """

    def __init__(self, rows: DataFrame, basket: Sequence[str], item: str) -> None:
        """Group ``rows`` by the ``basket`` key columns, which must not be null."""
        line_items = project(rows, *basket, item=item)
        # One row over the limit is enough to detect a bulk basket, which is then re-read in full.
        capped_items = top_n_per_group(
            line_items, basket, ["item"], MAX_ORDINARY_ROWS + 1
        )
        grouped = summarize(
            capped_items,
            basket,
            items=sort_array(collect_set("item")),
            rows=F.count("*"),
        )
        is_bulk = col("rows") > MAX_ORDINARY_ROWS
        self._all = materialize(
            project(
                grouped,
                items=when(~is_bulk, col("items")),
                basket=when(is_bulk, struct(*basket)),
            )
        )
        self.ordinary = self._all.select("items").dropna()
        self.bulk: DataFrame | None = None
        bulk_baskets = self._all.select("basket").dropna()
        if not bulk_baskets.isEmpty():
            bulk_items = project(line_items, basket=struct(*basket), item="item").join(
                bulk_baskets, "basket", "left_semi"
            )
            # Without the hint, ``distinct`` would reuse the join's shuffle and keep a whole basket in one task.
            self.bulk = materialize(
                bulk_items.hint("rebalance", "basket", "item").distinct()
            )

    def count(self) -> int:
        """Return the number of baskets."""
        return self._all.count()

    def item_counts(self) -> DataFrame:
        """Count the ``baskets`` that contain each ``item``."""
        items = self.ordinary.selectExpr("explode(items) AS item")
        items = items if self.bulk is None else items.union(self.bulk.select("item"))
        return summarize_for_lookup(items, ["item"], baskets=F.count("*"))

    def ordinary_pairs(self) -> DataFrame:
        """Return (``item``, ``other``) pairs in both directions, with their ordinary basket count as ``together``."""
        exploded = self.ordinary.selectExpr(
            "items", "posexplode(items) AS (position, item)"
        )
        pairs = exploded.selectExpr(
            "item", "explode(slice(items, position + 2, size(items))) AS other"
        )
        pair_counts = summarize(pairs, ["item", "other"], together=F.count("*"))
        return pair_counts.selectExpr(
            "stack(2, item, other, other, item) AS (item, other)", "together"
        )

    def top_partners(self, count: int) -> DataFrame:
        """Return the top ``count`` co-occurring items per ``item``, ranked in ``place``. The lower item wins ties."""
        candidates = self._pairs_with_bulk()
        if self.bulk is not None:
            # Bulk-only partners rank the same for a whole profile. Take one extra, as one may be the item itself.
            lowest_items = top_n_per_group(
                self._profiles, ["profile"], ["item"], count + 1
            )
            overlap_order = [desc("shared"), "other_profile"]
            top_overlaps = top_n_per_group(
                self._overlaps(), ["profile"], overlap_order, count + 1
            )
            bulk_candidates = top_overlaps.join(
                project(lowest_items, other_profile="profile", other="item"),
                "other_profile",
            )
            top_bulk = materialize(
                top_n_per_group(
                    bulk_candidates, ["profile"], [desc("shared"), "other"], count + 1
                )
            )
            candidates = _add_bulk_only_pairs(
                candidates, self._profiles.join(top_bulk, "profile")
            )
        ranked = top_n_per_group(
            candidates, ["item"], [desc("together"), "other"], count
        )
        return ranked.select("item", "place", "other", "together")

    def frequent_pairs(self, min_count: int) -> DataFrame:
        """Return the pairs, in both directions, that occur ``together`` in at least ``min_count`` baskets."""
        pairs = self._pairs_with_bulk()
        if self.bulk is not None:
            other_items = project(self._profiles, other_profile="profile", other="item")
            frequent_overlaps = self._overlaps(min_count)
            pairs = _add_bulk_only_pairs(
                pairs,
                self._profiles.join(frequent_overlaps, "profile").join(
                    other_items, "other_profile"
                ),
            )
        return pairs.filter(col("together") >= min_count).select(
            "item", "other", "together"
        )

    def partner_counts(self) -> DataFrame:
        """Count the distinct co-occurring items (``partners``) of each ``item`` that has any."""
        counts = project(
            self._pairs_with_bulk().filter("shared = 0"), "item", partners=lit(1)
        )
        if self.bulk is not None:
            bulk_counts = summarize_for_lookup(
                self._overlaps(), ["profile"], partners=F.sum("other_size") - 1
            )
            counts = union_by_name(
                [
                    counts,
                    self._profiles.join(bulk_counts, "profile").select(
                        "item", "partners"
                    ),
                ]
            )
        return summarize(counts, ["item"], partners=F.sum("partners")).filter(
            "partners > 0"
        )

    def _pairs_with_bulk(self) -> DataFrame:
        """Return ``ordinary_pairs`` with the number of ``shared`` bulk baskets added to ``together``."""
        pairs = self.ordinary_pairs()
        if self.bulk is None:
            return pairs.withColumn("shared", lit(0))
        pairs = materialize(pairs.filter("item < other"))
        # Join on the less frequent item first to avoid fanning out over all of a popular item's baskets.
        with_counts = pairs.join(self._profiles.select("item", "baskets"), "item")
        with_counts = with_counts.join(
            project(self._profiles, other="item", other_baskets="baskets"), "other"
        )
        rarer_first_expr = (
            "if(baskets <= other_baskets, array(item, other), array(other, item))"
        )
        probes = with_counts.selectExpr(
            "item",
            "other",
            f"{rarer_first_expr}[0] AS rarer",
            f"{rarer_first_expr}[1] AS commoner",
        )
        matches = probes.join(project(self.bulk, "basket", rarer="item"), "rarer")
        matches = matches.join(
            project(self.bulk, "basket", commoner="item"),
            ["basket", "commoner"],
            "left_semi",
        )
        pair_counts = enrich(
            pairs,
            summarize(matches, ["item", "other"], shared=F.count("*")),
            ["item", "other"],
            "shared",
        )
        totals = pair_counts.withColumns(
            {
                "together": col("together") + zero_if_null("shared"),
                "shared": zero_if_null("shared"),
            }
        )
        return totals.selectExpr(
            "stack(2, item, other, other, item) AS (item, other)", "together", "shared"
        )

    @cached_property
    def _profiles(self) -> DataFrame:
        """Each bulk ``item`` with its ``baskets`` count, ``profile`` id (the lowest member) and profile ``size``."""
        hashes = [
            bit_xor(xxhash64(lit(salt), "basket")).alias(salt)
            for salt in ("high", "low")
        ]
        items = summarize(
            self.bulk, ["item"], fingerprint=struct(*hashes), baskets=F.count("*")
        )
        item_profiles = with_group_aggregates(
            items, ["fingerprint"], profile=F.min("item"), size=F.count("*")
        )
        return materialize(item_profiles.drop("fingerprint"))

    def _overlaps(self, min_shared: int = 1) -> DataFrame:
        """Return (``profile``, ``other_profile``) pairs sharing at least ``min_shared`` baskets, with self-pairs."""
        profiles = self._profiles.filter(f"item = profile AND baskets >= {min_shared}")
        num_blocks = profiles.count() // PROFILES_PER_BLOCK + 1
        memberships = self.bulk.join(profiles, "item").withColumn(
            "block", pmod(xxhash64("profile"), lit(num_blocks))
        )
        block_members = summarize(
            memberships,
            ["basket", "block"],
            members=collect_list(struct("profile", "size")),
        )
        block_members = materialize(block_members)
        basket_blocks = summarize_for_lookup(
            block_members, ["basket"], blocks=collect_list("block")
        )
        rebalanced = block_members.join(basket_blocks, "basket").hint(
            "rebalance", "basket", "block"
        )
        exploded = project(
            rebalanced, "basket", "block", "members", other_block=explode("blocks")
        )
        block_pairs = exploded.join(
            project(block_members, "basket", other_block="block", others="members"),
            ["basket", "other_block"],
        )

        # Block pairs are small until exploded, so set the partition count explicitly instead of relying on AQE.
        num_partitions = min(
            num_blocks**2,
            int(block_pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        block_keys = ["block", "other_block"]
        pairs = block_pairs.repartition(num_partitions, *block_keys).selectExpr(
            *block_keys, "others", "explode(members.profile) AS profile"
        )
        pairs = pairs.selectExpr(
            *block_keys, "profile", "inline(others) AS (other_profile, other_size)"
        )
        return (
            summarize(pairs, pairs.columns, shared=F.count("*"))
            .filter(col("shared") >= min_shared)
            .drop(*block_keys)
        )


def _add_bulk_only_pairs(pairs: DataFrame, bulk_pairs: DataFrame) -> DataFrame:
    """Merge ``bulk_pairs`` into ``pairs``. A pair in both keeps the higher, complete count from ``pairs``."""
    bulk_counts = project(
        bulk_pairs.filter("item <> other"), "item", "other", together="shared"
    )
    return summarize(
        union_by_name([pairs, bulk_counts]),
        ["item", "other"],
        together=F.max("together"),
    )
