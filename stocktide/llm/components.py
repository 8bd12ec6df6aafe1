"""Connected components of a duplicate graph.

Each iteration alternates the small-star and large-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The small-star step merges all edges a task holds in memory at once, which eliminates most iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

from stocktide.llm.batches import batch_by_size
from stocktide.operators.partitioning import repartition_small_output
from stocktide.sources.scratch import materialize

EDGE_SCHEMA = "node long, root long"
LINKS_IN_MEMORY = 500_000


def connected_components(links: DataFrame) -> DataFrame:
    """Return `node, root` for every non-root node, where `root` is the smallest node in its component.

    `links` is an edge list with the same columns and `node > root`. Duplicate edges are allowed. No iteration produces
    more rows than `links` has.
    """
    while True:
        by_node = (
            links.select("node", "root")
            .repartition("node")
            .sortWithinPartitions("node")
        )
        stars = materialize(
            repartition_small_output(by_node.mapInArrow(_merge_edges, EDGE_SCHEMA)),
            "stars",
        )
        if _has_converged(stars):
            return stars
        grandparents = stars.groupBy(col("node").alias("parent")).agg(
            F.min("root").alias("grandparent")
        )
        joined = stars.withColumnRenamed("root", "parent").join(
            grandparents, "parent", "left"
        )
        links = joined.select("node", coalesce("grandparent", "parent").alias("root"))


def spanning_stars(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges `(src[i], dst[i])` to a spanning forest that links each node to its component's minimum."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    is_non_root = nodes[parent] != nodes
    return nodes[is_non_root], nodes[parent[is_non_root]]


def _merge_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge edges sorted by node. A chunk's last node may continue in the next chunk, so its edge is carried over."""
    carryover = []
    for chunk in batch_by_size(batches, len, LINKS_IN_MEMORY):
        nodes, roots = (
            column.to_numpy()
            for column in pa.Table.from_batches(carryover + chunk).columns
        )
        stars = pa.record_batch(
            list(spanning_stars(nodes, roots)), schema=chunk[0].schema
        )
        is_last = stars["node"].to_numpy() == nodes[-1]
        carryover = [stars.filter(is_last)]
        yield stars.filter(~is_last)
    yield from carryover


def _has_converged(stars: DataFrame) -> bool:
    """Return whether every linked node has exactly one root and no root has a root of its own."""
    as_node = struct(col("node"), lit(1).alias("roots"), lit(0).alias("is_root"))
    as_root = struct(
        col("root").alias("node"), lit(0).alias("roots"), lit(1).alias("is_root")
    )
    roles = stars.select(inline(array(as_node, as_root))).groupBy("node")
    return (
        roles.agg((F.sum("roots") + F.max("is_root")).alias("roles"))
        .filter("roles > 1")
        .count()
        == 0
    )
