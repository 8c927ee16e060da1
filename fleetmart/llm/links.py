"""Verify and cluster similarity candidates without materialising a row per pair.

A similarity search produces groups of candidate nodes. Groups overlap, and one may hold a third of
all nodes. To verify each candidate pair exactly once, every node is assigned to one *block*: its
*home group* is keyed by the smallest node id it shares a candidate group with, and large home
groups are split into blocks of bounded size. A pair belongs to the *tile* of its two blocks, and a
node is replicated only to the tiles of home groups it shares a candidate group with. A task
computes a tile's similarity matrix and returns one row per linked node: its link count in that tile
and an edge of a spanning forest.

Each large home group is first compared with its *pivot*, the member with the most duplicates.
Members within half the distance threshold of the pivot form its *core*. By the triangle inequality
they are all linked to one another, so a core of any size needs no internal tiles.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from fleetmart.llm.arrays import label_connected_components
from fleetmart.llm.frames import stored
from fleetmart.operators.components import connected_components
from fleetmart.operators.joins import lookup

BLOCK_BYTES = 2 * 1024**2
BLOCK_NODES = 1024

# Split home groups into small blocks for parallelism; blocks grow only after _SMALL_BLOCKS is hit.
_SMALL_BLOCK_NODES = 64
_SMALL_BLOCKS = 32
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class SimilarityMeasure:
    """A similarity function, its link threshold, and its value at half the threshold distance.

    ``between`` takes a payload table and two arrays of row indices, and returns their pairwise
    similarity matrix.
    """

    between: Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]
    threshold: float
    halfway: float


def assign_node_ids(items: DataFrame) -> DataFrame:
    """Add a unique ``node`` id to already distinct items and materialise the result.

    Sorting keeps the ids deterministic across task retries.
    """
    sorted_items = items.sortWithinPartitions("digest")
    return stored(sorted_items.withColumn("node", monotonically_increasing_id()))


def cluster_candidates(
    nodes: DataFrame, groups: DataFrame, payloads: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Verify each group's pairs and return ``digest``, ``n_links`` and ``class_id`` per node.

    ``nodes`` has one row per distinct item: a non-negative ``node`` id, ``digest``, its size in
    ``bytes``, its number of ``copies`` and their smallest id, ``first_id``. Copies are linked to
    one another, and a link to a node counts once per copy. ``groups`` has ``group``, ``node`` and
    the group's smallest node id as ``leader``. ``payloads`` has ``node``, ``copies`` and the
    columns that the measure needs. All three inputs are read several times.
    """

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, measure)

    assignments = _assign_home_groups(nodes, groups, payloads, measure)
    tiles = _assign_tiles(assignments, groups).join(payloads, "node").groupBy("tile")
    tile_links = stored(tiles.applyInArrow(verify, "node long, root long, links long"))
    core_links = assignments.filter(_is_core()).select(
        "node", "pivot", col("rows") - col("copies")
    )
    verified = tile_links.union(core_links)

    link_counts = verified.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(verified.select("node", "root"))
    members = stored(
        nodes.select("node", "first_id")
        .join(link_counts, "node")
        .join(components, "node")
    )
    class_ids = members.groupBy("component").agg(F.min("first_id").alias("class_id"))
    linked_nodes = lookup(members.drop("first_id"), class_ids, ["component"])
    return stored(
        nodes.join(linked_nodes, "node", "left").select(
            "digest",
            (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
            coalesce("class_id", "first_id").alias("class_id"),
        )
    )


def _is_core() -> Column:
    """Return whether a node is in a core.

    A core is a separate home group whose id is the bitwise complement of the original group's id.
    """
    return col("home") < 0


def _node_block_id() -> Column:
    return pmod(xxhash64("node"), "blocks")


def _assign_home_groups(
    nodes: DataFrame, groups: DataFrame, payloads: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Assign each candidate to a home group, splitting the cores out of multi-block groups."""

    def split_core(block: pa.Table) -> pa.Table:
        pivot_idx = np.flatnonzero(
            block["node"].to_numpy() == block["pivot"].to_numpy()
        )
        similarity = measure.between(block, np.arange(len(block)), pivot_idx)[:, 0]
        home_ids = block["home"].to_numpy()
        home_ids = np.where(
            similarity > measure.halfway + _ROUNDING_MARGIN, ~home_ids, home_ids
        )
        members = block.select(["node", "copies", "bytes"]).append_column(
            "home", [home_ids]
        )
        return members.filter(block["is_own"])

    home_groups = groups.groupBy("node").agg(F.min("leader").alias("home"))
    assignments = _with_home_group_stats(
        nodes.select("node", "copies", "bytes").join(home_groups, "node")
    )
    pivot_blocks = when(
        col("node") == col("pivot"), sequence(lit(0), col("blocks") - 1)
    )
    split_groups = (
        assignments.filter(col("blocks") > 1)
        .withColumn("block", explode(coalesce(pivot_blocks, array(_node_block_id()))))
        .withColumn("is_own", col("block") == _node_block_id())
        .join(payloads.drop("copies"), "node")
        .groupBy("home", "block")
        .applyInArrow(split_core, "node long, copies long, bytes long, home long")
    )
    return assignments.filter(col("blocks") == 1).unionByName(
        _with_home_group_stats(stored(split_groups))
    )


def _with_home_group_stats(members: DataFrame) -> DataFrame:
    """Add each home group's ``blocks`` and ``rows`` counts and ``pivot`` (most duplicated node)."""
    block_fraction = greatest(col("bytes") / BLOCK_BYTES, lit(1 / BLOCK_NODES))
    blocks_for_memory = ceil(F.sum(least(block_fraction, lit(1))))
    blocks_for_parallelism = least(
        ceil(count("*") / _SMALL_BLOCK_NODES), lit(_SMALL_BLOCKS)
    )
    group_stats = members.groupBy("home").agg(
        greatest(blocks_for_memory, blocks_for_parallelism).alias("blocks"),
        F.sum("copies").alias("rows"),
        F.max(struct("copies", "node"))["node"].alias("pivot"),
    )
    return stored(lookup(members, group_stats, ["home"]))


def _assign_tiles(assignments: DataFrame, groups: DataFrame) -> DataFrame:
    """Replicate each node to its tiles, flagged as in their ``first`` or ``second`` block."""
    home_groups = groups.join(assignments, "node").select(
        "group", struct("home", "blocks").alias("host")
    )
    targets = (
        lookup(groups, home_groups.distinct(), ["group"])
        .select("node", "host")
        .distinct()
    )
    node_block = array("home", _node_block_id())
    target_block = array("host.home", "host_block")
    return (
        targets.join(assignments, "node")
        .filter(~_is_core() | (col("home") != col("host.home")))
        .withColumn("host_block", explode(sequence(lit(0), col("host.blocks") - 1)))
        .select(
            "node",
            concat(
                least(node_block, target_block), greatest(node_block, target_block)
            ).alias("tile"),
            (node_block <= target_block).alias("first"),
            (node_block >= target_block).alias("second"),
        )
    )


def _verify_tile(tile: pa.Table, measure: SimilarityMeasure) -> pa.Table:
    tile = tile.sort_by("node")
    node_ids = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    first, second = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("first", "second")
    )
    adjacency = measure.between(tile, first, second) >= measure.threshold
    left, right = np.nonzero(
        np.triu(adjacency, 1) if np.array_equal(first, second) else adjacency
    )
    left, right = first[left], second[right]

    link_counts = np.zeros(len(node_ids), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    roots = node_ids[label_connected_components(len(node_ids), left, right)]
    return pa.table({"node": node_ids, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )
