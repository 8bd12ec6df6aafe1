"""Exact Hamming-distance self-join using a hierarchical index in Gray code order (Tang et al., EDBT 2015).

Fingerprints that are adjacent in Gray code order share many bits. Each index node covers a range of fingerprints and
stores their common bits as a pattern and a mask. If two patterns differ in too many masked bits, no fingerprint in one
subtree can match any in the other, so the pair is pruned.

The upper levels are DataFrames, traversed pairwise with joins. Leaves have a fixed size regardless of data density,
and the task that processes a leaf pair continues the search with the same index structure in memory.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    collect_list,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
)

from stocktide.functions.numbers import integer_divide
from stocktide.llm.components import EDGE_SCHEMA, spanning_stars
from stocktide.operators.partitioning import add_global_row_number
from stocktide.sources.scratch import Materializer, materialize

FANOUT = 8
LEAF_SIZE = 16_384

_PROBE_BATCH_SIZE = 512
_SIGN_BIT = -(2**63)

Level = tuple[np.ndarray, np.ndarray]


def link_similar_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    leaf_size: int = LEAF_SIZE,
    store: Materializer = materialize,
) -> DataFrame:
    """Return `node, root` edges connecting all `fingerprint, node` rows within Hamming distance `max_distance`.

    Fingerprints must be distinct. The edges give the same connected components as listing every matching pair would.
    """
    ranked = add_global_row_number(with_gray_rank(fingerprints), ["gray_rank"], "place")
    leaves = ranked.groupBy(
        integer_divide(col("place") - 1, lit(leaf_size)).alias("id")
    ).agg(
        bit_and("fingerprint").alias("in_all"),
        bit_or("fingerprint").alias("in_any"),
        sort_array(collect_list(struct("place", "fingerprint", "node"))).alias(
            "members"
        ),
    )
    leaves = store(
        leaves.withColumn(
            "members", transform("members", lambda m: m.dropFields("place"))
        ),
        "leaves",
    )
    pairs = _find_candidate_leaf_pairs(
        leaves.drop("members"), leaves.count(), max_distance
    )

    def may_match(member: Column) -> Column:
        differing_bits = (
            member["fingerprint"]
            .bitwiseXOR(col("right_pattern"))
            .bitwiseAND(col("right_mask"))
        )
        return bit_count(differing_bits) <= max_distance

    with_left = pairs.join(leaves.select(col("id").alias("left"), "members"), "left")
    probes = with_left.select("right", F.filter("members", may_match).alias("probes"))
    joined = probes.join(
        leaves.select(col("id").alias("right"), "members"), "right"
    ).select("probes", "members")
    return joined.mapInArrow(partial(_link_leaves, max_distance), EDGE_SCHEMA)


def with_gray_rank(fingerprints: DataFrame) -> DataFrame:
    """Add `gray_rank`: the fingerprint's rank in the reflected Gray code, offset so that it sorts as a signed long."""
    rank = col("gray_rank")
    ranked = fingerprints.withColumn("gray_rank", col("fingerprint"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "gray_rank", rank.bitwiseXOR(shiftrightunsigned(rank, shift))
        )
    return ranked.withColumn("gray_rank", rank.bitwiseXOR(lit(_SIGN_BIT)))


def _find_candidate_leaf_pairs(
    leaves: DataFrame, num_leaves: int, max_distance: int
) -> DataFrame:
    """Return the leaf pairs `left <= right` not pruned at any level, with the right leaf's pattern and mask."""
    levels = [leaves.withColumn("parent", integer_divide(col("id"), lit(FANOUT)))]
    while FANOUT ** len(levels) < num_leaves:
        parents = levels[-1].groupBy(col("parent").alias("id"))
        parents = parents.agg(
            bit_and("in_all").alias("in_all"), bit_or("in_any").alias("in_any")
        )
        levels.append(
            parents.withColumn("parent", integer_divide(col("id"), lit(FANOUT)))
        )

    shared_mask = col("left_mask").bitwiseAND(col("right_mask"))
    min_distance = bit_count(
        col("left_pattern").bitwiseXOR(col("right_pattern")).bitwiseAND(shared_mask)
    )
    pairs = leaves.sparkSession.range(1).select(
        col("id").alias("left"), col("id").alias("right")
    )
    for level in reversed(levels):
        parent_pairs = pairs.select(
            col("left").alias("left_parent"), col("right").alias("right_parent")
        )
        child_pairs = parent_pairs.join(
            _alias_join_side(level, "left"), "left_parent"
        ).join(_alias_join_side(level, "right"), "right_parent")
        pairs = child_pairs.filter(
            (col("left") <= col("right")) & (min_distance <= max_distance)
        )
    return pairs.select("left", "right", "right_pattern", "right_mask")


def _alias_join_side(level: DataFrame, side: str) -> DataFrame:
    mask = bitwise_not(col("in_all").bitwiseXOR(col("in_any")))
    return level.select("id", "parent", "in_all", mask).toDF(
        side, f"{side}_parent", f"{side}_pattern", f"{side}_mask"
    )


def _link_leaves(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for probes, members in zip(*batch.columns):
            probe_bits, probe_nodes = (
                field.to_numpy() for field in probes.values.flatten()
            )
            member_bits, member_nodes = (
                field.to_numpy() for field in members.values.flatten()
            )
            levels = _build_levels(member_bits.view(np.uint64))
            nodes = roots = np.empty(0, np.int64)
            for offset in range(0, len(probe_bits), _PROBE_BATCH_SIZE):
                probe_batch = probe_bits[offset : offset + _PROBE_BATCH_SIZE].view(
                    np.uint64
                )
                probe_idx, member_idx = _search_levels(
                    levels, probe_batch, max_distance
                )
                src = probe_nodes[offset + probe_idx]
                dst = member_nodes.take(member_idx, mode="clip")
                nodes, roots = spanning_stars(
                    np.append(nodes, src), np.append(roots, dst)
                )
            yield pa.record_batch({"node": nodes, "root": roots})


def _build_levels(fingerprints: np.ndarray) -> list[Level]:
    """Return each level's patterns and masks, root first, with one row of children per parent.

    Short rows are padded with their last child. A mask holds only the bits that no ancestor covers, so each
    root-to-leaf path tests every bit exactly once.
    """
    levels, in_all, in_any = [], fingerprints, fingerprints
    while not levels or len(in_all) > 1:
        patterns, unions = (
            np.pad(x, (0, -len(x) % FANOUT), "edge").reshape(-1, FANOUT)
            for x in (in_all, in_any)
        )
        in_all, in_any = np.bitwise_and.reduce(patterns, axis=1), np.bitwise_or.reduce(
            unions, axis=1
        )
        masks = ~(patterns ^ unions)
        levels.append(
            (patterns, masks & (in_all ^ in_any)[:, None] if len(in_all) > 1 else masks)
        )
    return levels[::-1]


def _search_levels(
    levels: list[Level], probes: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of probe/member pairs within `max_distance`, accumulating Hamming distance level by level."""
    probe_idx = np.arange(len(probes))
    node_idx = np.zeros_like(probe_idx)
    distances = np.zeros(len(probes), np.uint8)
    for patterns, masks in levels:
        node_idx = np.minimum(node_idx, len(patterns) - 1)
        child_distances = distances[:, None] + np.bitwise_count(
            (probes[probe_idx, None] ^ patterns[node_idx]) & masks[node_idx]
        )
        row, child = np.nonzero(child_distances <= max_distance)
        probe_idx = probe_idx[row]
        node_idx = node_idx[row] * FANOUT + child
        distances = child_distances[row, child]
    return probe_idx, node_idx
