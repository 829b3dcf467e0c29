"""Cluster similar items into connected components, given candidate buckets of any size.

Two items are linked if they share a bucket and pass an exact similarity check. The result is the same as comparing
every such pair, but pairs are never materialized as rows. Items are shuffled into tiles (comparison groups of bounded
size), and each tile skips pairs that are already connected.

1. Assign each item to its largest bucket and split that bucket into tiles, replicating its first item (the pivot) to
   each tile. This resolves small clusters and merges large numbers of near-duplicates in linear time.
2. If a bucket still spans several components and tiles, split its items into blocks, giving large components dedicated
   blocks. Two blocks are paired in a tile only if they hold items from the same bucket but different components.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.operators.core.components import connected_components
from logloom.operators.core.groups import map_sorted_groups
from logloom.operators.core.joins import null_safe_join
from logloom.session import Scratch, get_shuffle_partitions

BLOCK_ITEMS = 512
_BLOCK_BYTES = 16 << 20


class Comparison(Protocol):
    """Exact similarity check over the payloads of one tile."""

    def similar(
        self, item: int, candidates: np.ndarray, groups: np.ndarray
    ) -> Sequence[int]:
        """Return the ``candidates`` that are similar to ``item``. One match per group is sufficient."""


def cluster_items(
    items: DataFrame,
    compare: Callable[[Sequence[bytes]], Comparison],
    scratch: Scratch,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return the ``component`` of every ``node`` that is linked to another.

    ``items`` must be materialized, with a unique ``node``, its ``buckets`` (a numeric array) and a binary ``payload``.
    """
    tiled_items = scratch.store(
        _assign_tiles(items, block_items).join(items.select("node", "payload"), "node")
    )
    pivots = tiled_items.select("tile", F.col("pivot").alias("node"))
    assignments = tiled_items.select("tile", "node").union(pivots).distinct()
    null_bigint = F.lit(None).cast("bigint")
    assignments = assignments.withColumns(
        {"side": null_bigint, "met": null_bigint, "component": F.col("node")}
    )
    links = scratch.store(_find_links_in_tiles(assignments, tiled_items, compare))
    components = scratch.store(connected_components(links))

    unresolved, num_unresolved = scratch.store_counted(
        _find_unresolved_items(tiled_items, components)
    )
    if not num_unresolved:
        return components
    blocks = scratch.store(_split_into_blocks(unresolved))
    return connected_components(
        links.union(
            _find_links_in_tiles(_pair_candidate_blocks(blocks), tiled_items, compare)
        )
    )


def _assign_block(total_bytes_column: str) -> Column:
    """Hash-partition nodes across the number of blocks needed for the size in ``total_bytes_column``."""
    return F.pmod(F.xxhash64("node"), F.ceil(F.col(total_bytes_column) / _BLOCK_BYTES))


def _explode_buckets(items: DataFrame) -> DataFrame:
    return items.withColumn("bucket", F.explode("buckets")).drop("buckets")


def _assign_tiles(items: DataFrame, block_items: int) -> DataFrame:
    """Return items that share a bucket, with those ``buckets``, the largest as ``home``, its ``pivot`` and a ``tile``."""
    item_bytes = F.greatest(
        F.octet_length("payload"), F.lit(_BLOCK_BYTES // block_items)
    )
    members = _explode_buckets(
        items.select("node", "buckets", item_bytes.alias("load"))
    )
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.sum("load").alias("home_load"),
        F.min("node").alias("pivot"),
    )
    candidates = null_safe_join(members, bucket_stats.filter("size > 1"), ["bucket"])
    largest_bucket = F.max(
        F.struct("home_load", "pivot", F.col("bucket").alias("home"))
    ).alias("largest")
    item_buckets = candidates.groupBy("node", "load").agg(
        F.collect_list("bucket").alias("buckets"), largest_bucket
    )
    return item_buckets.select("node", "load", "buckets", "largest.*").withColumn(
        "tile", F.xxhash64("home", _assign_block("home_load"))
    )


def _find_unresolved_items(tiled_items: DataFrame, components: DataFrame) -> DataFrame:
    """Return items in buckets that span multiple components and tiles, keeping only those buckets."""
    labelled = tiled_items.drop("payload").join(components, "node", "left")
    members = _explode_buckets(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )
    is_unresolved = (F.min("component") != F.max("component")) & (
        F.min("tile") != F.max("tile")
    )
    unresolved_buckets = (
        members.groupBy("bucket").agg(is_unresolved.alias("spans")).filter("spans")
    )
    unresolved = null_safe_join(members, unresolved_buckets, ["bucket"], "left_semi")
    by_item = unresolved.groupBy(
        "node", "load", "home", "component", F.col("tile").alias("met")
    )
    return by_item.agg(F.collect_list("bucket").alias("buckets"))


def _split_into_blocks(items: DataFrame) -> DataFrame:
    """Split items into blocks per blocking key (``crowd``): the component if it is large, else the ``home`` bucket."""
    sized = null_safe_join(
        items,
        items.groupBy("component").agg(F.sum("load").alias("component_load")),
        ["component"],
    )
    blocking_key = F.when(
        F.col("component_load") > _BLOCK_BYTES // 2, F.xxhash64("component")
    ).otherwise(F.col("home"))
    keyed = sized.withColumn("crowd", blocking_key)
    keyed = null_safe_join(
        keyed, keyed.groupBy("crowd").agg(F.sum("load").alias("crowd_load")), ["crowd"]
    )
    block_id = F.xxhash64("crowd", _assign_block("crowd_load"))
    return keyed.select(
        "node", "component", "met", "buckets", "crowd", block_id.alias("block")
    )


def _pair_candidate_blocks(blocks: DataFrame) -> DataFrame:
    """Assign each item to one tile per block that may hold an item from the same bucket but another component.

    Blocking keys are pruned before being expanded into blocks, so blocks of a single component are never paired.
    """
    members = _explode_buckets(blocks)
    others = members.select(
        "bucket",
        F.col("crowd").alias("their_crowd"),
        F.col("block").alias("theirs"),
        "component",
    )
    single_component = F.when(
        F.min("component") == F.max("component"), F.min("component")
    )
    keys = others.groupBy("bucket", "their_crowd").agg(
        single_component.alias("only_component")
    )
    candidates = null_safe_join(members, keys, ["bucket"]).filter(
        ~F.col("component").eqNullSafe(F.col("only_component"))
    )
    block_pairs = null_safe_join(
        candidates, others.drop("component").distinct(), ["bucket", "their_crowd"]
    )
    return block_pairs.select(
        F.xxhash64(F.least("block", "theirs"), F.greatest("block", "theirs")).alias(
            "tile"
        ),
        "node",
        F.nullif("block", "theirs").alias("side"),
        "met",
        "component",
    ).distinct()


def _find_links_in_tiles(
    assignments: DataFrame,
    items: DataFrame,
    compare: Callable[[Sequence[bytes]], Comparison],
) -> DataFrame:
    """Return links between components. Each tile emits fewer links than it has items.

    Pairs with the same ``side`` or the same previous tile (``met``) are skipped. Nulls never exclude a pair.
    """

    def link_tile(rows: Iterator[tuple]) -> Iterator[tuple]:
        _, sides, previous_tiles, components, buckets, payloads = zip(*rows)
        groups = _first_occurrence_indices(components)
        if not groups.any():
            return
        sides = _first_occurrence_indices(sides)
        previous_tiles = _first_occurrence_indices(previous_tiles)
        bucket_bitsets = defaultdict(int)
        comparison = compare(payloads)
        for item, item_buckets in enumerate(buckets):
            candidate_bitset = 0
            for bucket in item_buckets:
                candidate_bitset |= bucket_bitsets[bucket]
                bucket_bitsets[bucket] |= 1 << item
            candidates = _set_bit_indices(candidate_bitset)
            for labels in (groups, sides, previous_tiles):
                candidates = candidates[labels[candidates] != labels[item]]
            for other in (
                comparison.similar(item, candidates, groups[candidates])
                if len(candidates)
                else ()
            ):
                if groups[other] != groups[item]:
                    groups[groups == groups[item]] = groups[other]
                    yield components[item], components[other]

    tile_rows = null_safe_join(
        assignments, items.select("node", "buckets", "payload"), ["node"]
    )
    tile_rows = tile_rows.select(
        "tile", "side", "met", "component", "buckets", "payload"
    )
    schema = assignments.select(
        F.col("node").alias("a"), F.col("node").alias("b")
    ).schema
    return map_sorted_groups(
        tile_rows,
        ["tile"],
        [],
        link_tile,
        schema,
        get_shuffle_partitions(assignments.sparkSession),
    )


def _first_occurrence_indices(values: Sequence) -> np.ndarray:
    """Return the index of each value's first occurrence, treating every null as distinct."""
    first_seen = {}
    return np.array(
        [
            i if value is None else first_seen.setdefault(value, i)
            for i, value in enumerate(values)
        ]
    )


def _set_bit_indices(bits: int) -> np.ndarray:
    data = np.frombuffer(bits.to_bytes(bits.bit_length() // 8 + 1, "little"), np.uint8)
    return np.flatnonzero(np.unpackbits(data, bitorder="little"))
