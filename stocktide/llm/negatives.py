"""Exact hard negative mining: find rows with another label that score nearly as high with an anchor as its positives.

Both positives and negatives are the top-k rows within a score window. Each row stores its angular coordinates in
`bearing` (see `angles`), and a pair is scored only if the bounds derived from their coordinates overlap a window. This
pruning happens at three levels: anchor group against block, before the block is shuffled; anchor against block; and
anchor against row. A window's floor rises once it holds k rows, so later blocks are pruned more aggressively.

Pruning is most effective when vectors cluster or norms vary. For uniformly distributed directions in high dimensions it
eliminates few pairs, and the cost approaches anchors times rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    desc_nulls_first,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    size,
    struct,
)
from pyspark.sql.types import IntegralType

from stocktide.errors import InputError
from stocktide.functions.numbers import integer_divide
from stocktide.llm.angles import (
    Region,
    angular_coordinates,
    fit_reference_directions,
    score_bounds,
)
from stocktide.llm.batches import lengths_to_offsets
from stocktide.llm.vectors import as_matrix, is_valid_vector
from stocktide.operators.partitioning import add_global_row_number, repartition_by_keys
from stocktide.session import task_count
from stocktide.sources.scratch import Materializer, materialize, temporary_tables

_BLOCKS_PER_SHARD = 16
_LOWEST_SCORE = -(2**63)
_HIGHEST_SCORE = 2**63 - 1
_MATCH_SCHEMA = (
    "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
)


@dataclass(frozen=True)
class MiningSettings:
    """How many positives and negatives to mine, and the negatives' score window as percentages of a positive's score.

    The other fields only affect performance: the number of reference directions, the sample size used to choose them,
    and the number of rows or anchors per block.
    """

    positives: int = 5
    negatives: int = 5
    window: tuple[int, int] = (80, 100)
    references: int = 16
    sample_rows: int = 4096
    block_size: int = 4096


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Return `anchor_id, positive_id, rank, negative_id, positive_score, negative_score` for every anchor in `rows`.

    `rows` has `vec_id`, `label` and an integer `embedding`, and scores are inner products. An anchor's positives are the
    top-scoring other rows with the same label. A positive's negatives are the top-scoring rows with a different label
    within its score window, ranked from 1; a positive that scores below zero has none. Ties go to the smaller id.

    Rows without an id, a label or a valid vector are dropped, and shorter vectors are zero-padded. Rows are deduplicated
    by id, keeping the smallest by label and vector. Other columns are only used by `is_anchor`, and empty input
    returns no rows. The search fails if a required score overflows a long.
    """
    if not isinstance(rows.schema["embedding"].dataType.elementType, IntegralType):
        raise InputError("Mining needs vectors of whole numbers; quantize them first.")
    with temporary_tables(rows.sparkSession) as store:
        index = _BlockIndex(
            store(_clean_embeddings(rows, is_anchor), "vectors"), settings, store
        )
        unbounded = _score_window_struct(
            lit(None), lit(None), lit(_LOWEST_SCORE), lit(_HIGHEST_SCORE)
        )
        positives = index.search(
            index.anchors.withColumn("windows", array(unbounded)),
            True,
            settings.positives,
        )

        low, high = (
            col("score").cast("decimal(19, 0)") * percent / 100
            for percent in settings.window
        )
        with_windows = positives.withColumn(
            "window",
            _score_window_struct(col("vec_id"), col("score"), ceil(low), F.floor(high)),
        )
        by_anchor = with_windows.filter("window.floor <= window.ceiling").groupBy(
            col("anchor_id").alias("vec_id")
        )
        anchors = index.anchors.join(
            by_anchor.agg(collect_list("window").alias("windows")), "vec_id"
        )
        negatives = index.search(anchors, False, settings.negatives)
        triplets = negatives.select(
            "anchor_id", "positive_id", "rank", "vec_id", "positive_score", "score"
        )
        return materialize(
            triplets.withColumnsRenamed(
                {"vec_id": "negative_id", "score": "negative_score"}
            ),
            "negatives",
        )


class _BlockIndex:
    """An index of row blocks and anchor groups, both sorted by label, nearest reference direction and the angle to it.

    Both are split by row number, so a heavily skewed label or vector just spans more blocks or groups.
    """

    def __init__(
        self, vectors: DataFrame, settings: MiningSettings, store: Materializer
    ):
        self._settings, self._store = settings, store
        n_rows, n_anchors, width = vectors.agg(
            F.count("*"), count_if("is_anchor"), F.max(size("vector"))
        ).first()
        self._width = max(width or 0, 1)
        references = fit_reference_directions(
            vectors, self._width, settings.references, settings.sample_rows
        )
        angles = F.slice("bearing", 2, settings.references)
        sort_keys = [
            "label",
            array_position(angles, array_min(angles)),
            array_min(angles),
            "vec_id",
        ]
        numbered = add_global_row_number(
            vectors.withColumn("bearing", angular_coordinates("vector", references)),
            sort_keys,
            "place",
            store,
        )
        self.anchors = add_global_row_number(
            numbered.filter("is_anchor").drop("place"), sort_keys, "place", store
        )
        self._blocks = self._packed(numbered)

        # Shard each group's blocks by `lane` to avoid stragglers and keep the cluster busy even with few groups.
        n_blocks, n_groups = (
            max(1, -(-count // settings.block_size)) for count in (n_rows, n_anchors)
        )
        tasks_per_group = -(-task_count(vectors.sparkSession) // n_groups)
        self._lanes = min(
            n_blocks, max(tasks_per_group, -(-n_blocks // _BLOCKS_PER_SHARD))
        )

    def search(self, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
        """Return the top `k` rows, with their `rank`, in each of the anchors' score `windows`."""
        floor = F.min(array_min("windows.floor"))
        ceiling = F.max(array_max("windows.ceiling"))
        groups = self._packed(anchors, floor.alias("floor"), ceiling.alias("ceiling"))
        sharded_groups = groups.withColumn(
            "lane", explode(sequence(lit(0).cast("long"), lit(self._lanes - 1)))
        )
        sharded_groups = sharded_groups.withColumnsRenamed(
            {"block": "group", "reach": "wanted"}
        )
        candidates = self._meetings(sharded_groups.drop("members"), same_label)
        # Force a sort-merge join: the planner sizes an array as a single value, so it would broadcast oversized blocks.
        candidates = candidates.join(self._blocks.drop("reach").hint("merge"), "block")
        partitioned = repartition_by_keys(
            sharded_groups.drop("wanted").unionByName(
                candidates, allowMissingColumns=True
            ),
            "group",
            "lane",
        )
        anchors_first = partitioned.sortWithinPartitions(
            "group", "lane", desc_nulls_first("promise"), "block"
        )
        search = partial(_search_shards, self._width, same_label, k)
        matches = anchors_first.select("group", "lane", "members").mapInArrow(
            search, _MATCH_SCHEMA
        )
        rank = row_number().over(
            Window.partitionBy("anchor_id", "positive_id").orderBy(
                desc("score"), "vec_id"
            )
        )
        return matches.withColumn("rank", rank).filter(col("rank") <= k)

    def _packed(self, numbered: DataFrame, *extra_stats: Column) -> DataFrame:
        """Group rows into blocks of `members`, with min/max labels and coordinates plus `extra_stats` in `reach`."""
        coordinates = [col("bearing")[i] for i in range(1 + self._settings.references)]
        label_range = [
            F.min("label").alias("first_label"),
            F.max("label").alias("last_label"),
        ]
        region = [
            array(*map(F.min, coordinates)).alias("least"),
            array(*map(F.max, coordinates)).alias("most"),
        ]
        members = collect_list(struct(*numbered.drop("place", "is_anchor").columns))
        blocks = numbered.groupBy(
            integer_divide(col("place") - 1, lit(self._settings.block_size)).alias(
                "block"
            )
        )
        stats = struct(*label_range, *region, *extra_stats)
        return self._store(
            blocks.agg(stats.alias("reach"), members.alias("members")), "blocks"
        )

    def _meetings(self, groups: DataFrame, same_label: bool) -> DataFrame:
        """Return the candidate blocks for each anchor group, with the upper bound on their scores as `promise`."""
        block_stats = self._blocks.select(
            "block", "reach", (col("block") % self._lanes).alias("lane")
        )
        min_labels, max_labels = (
            ("wanted." + bound, "reach." + bound)
            for bound in ("first_label", "last_label")
        )
        label_filter = (
            greatest(*min_labels) <= least(*max_labels)
            if same_label
            else least(*min_labels) < greatest(*max_labels)
        )
        bounds = arrow_udf(
            _region_bounds, "low double, high double"
        ).asNondeterministic()("wanted", "reach")
        pairs = (
            groups.join(block_stats, "lane")
            .filter(label_filter)
            .withColumn("bounds", bounds)
        )
        overlapping = pairs.filter(
            "bounds.high >= wanted.floor AND bounds.low <= wanted.ceiling"
        )
        return overlapping.select(
            "group", "lane", "block", col("bounds.high").alias("promise")
        )


class _VectorBlock(NamedTuple):
    """A row block or anchor group held as NumPy arrays within a task. `bearings` has one column per member."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    bearings: np.ndarray


class _TopKSearch:
    """The running top-k rows in each score window of an anchor group, updated one block at a time."""

    def __init__(
        self, anchors: _VectorBlock, windows: pa.ListArray, same_label: bool, k: int
    ):
        self._anchors = anchors
        self._windows = windows.flatten()
        self._same_label = same_label
        self._k = k
        counts = windows.value_lengths().to_numpy()
        self._owner = np.arange(len(counts)).repeat(counts)
        self._first = lengths_to_offsets(counts)
        self._floors, self._ceilings = (
            self._windows.field(bound).to_numpy().copy()
            for bound in ("floor", "ceiling")
        )
        self._best = [np.empty((2, 0), np.int64)] * len(self._windows)

    def visit(self, block: _VectorBlock) -> None:
        block_region = Region(
            block.bearings.min(axis=1, keepdims=True),
            block.bearings.max(axis=1, keepdims=True),
        )
        low, high = score_bounds(
            Region(self._anchors.bearings, self._anchors.bearings), block_region
        )
        overlaps_window = (high[self._owner] >= self._floors) & (
            low[self._owner] <= self._ceilings
        )
        for anchor_idx in np.unique(self._owner[overlaps_window]):
            is_eligible = (
                block.labels == self._anchors.labels[anchor_idx]
            ) == self._same_label
            if is_eligible.any():
                self._compare(
                    anchor_idx,
                    block,
                    is_eligible & (block.ids != self._anchors.ids[anchor_idx]),
                )

    def results(self) -> pa.RecordBatch:
        window_indices = np.arange(len(self._best)).repeat(
            [top_k.shape[1] for top_k in self._best]
        )
        (ids, scores), windows = np.hstack(self._best), self._windows.take(
            window_indices
        )
        positives = {
            name: windows.field(name) for name in ("positive_id", "positive_score")
        }
        anchor_ids = self._anchors.ids[self._owner[window_indices]]
        return pa.record_batch(
            {"anchor_id": anchor_ids, **positives, "vec_id": ids, "score": scores}
        )

    def _compare(
        self, anchor_idx: int, block: _VectorBlock, is_eligible: np.ndarray
    ) -> None:
        window_slice = slice(*self._first[anchor_idx : anchor_idx + 2])
        point = self._anchors.bearings[:, [anchor_idx]]
        floors = self._floors[window_slice, None]
        ceilings = self._ceilings[window_slice, None]
        low, high = score_bounds(
            Region(point, point), Region(block.bearings, block.bearings)
        )
        candidates = np.flatnonzero(
            is_eligible & ((high >= floors) & (low <= ceilings)).any(axis=0)
        )
        may_overflow = (
            max(-low[candidates].min(initial=0), high[candidates].max(initial=0))
            > _HIGHEST_SCORE // 2
        )
        scores = exact_scores(
            block.vectors[candidates], self._anchors.vectors[anchor_idx], may_overflow
        )
        for window, in_window in enumerate(
            (scores >= floors) & (scores <= ceilings), window_slice.start
        ):
            if in_window.any():
                self._keep(
                    window,
                    np.hstack(
                        [
                            self._best[window],
                            [block.ids[candidates[in_window]], scores[in_window]],
                        ]
                    ),
                )

    def _keep(self, window: int, matches: np.ndarray) -> None:
        if matches.shape[1] >= self._k:
            self._floors[window] = np.partition(matches[1], -self._k)[-self._k]
            matches = matches[:, matches[1] >= self._floors[window]]
        self._best[window] = matches[
            :, np.lexsort((matches[0], ~matches[1]))[: self._k]
        ]


def exact_scores(
    vectors: np.ndarray, anchor: np.ndarray, may_overflow: bool
) -> np.ndarray:
    """Compute each vector's inner product with `anchor` in exact integer arithmetic."""
    try:
        return (
            (vectors.astype(object) @ anchor.astype(object)).astype(np.int64)
            if may_overflow
            else vectors @ anchor
        )
    except OverflowError:
        raise InputError("The score of two vectors does not fit 64 bits.") from None


def _clean_embeddings(rows: DataFrame, is_anchor: Column) -> DataFrame:
    valid_rows = rows.filter(
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & is_valid_vector("embedding")
    )
    row = struct(
        "label",
        col("embedding").cast("array<long>").alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    by_id = valid_rows.groupBy(col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min(row).alias("row")).select("vec_id", "row.*")


def _score_window_struct(*fields: Column) -> Column:
    names = ("positive_id", "positive_score", "floor", "ceiling")
    return struct(
        *(field.cast("long").alias(name) for field, name in zip(fields, names))
    )


def _region_bounds(one: pa.Array, other: pa.Array) -> pa.Array:
    regions = (
        Region(
            _to_coordinate_matrix(stats.field("least")),
            _to_coordinate_matrix(stats.field("most")),
        )
        for stats in (one, other)
    )
    return pa.StructArray.from_arrays(score_bounds(*regions), ["low", "high"])


def _to_coordinate_matrix(coordinates: pa.ListArray) -> np.ndarray:
    return np.ascontiguousarray(
        coordinates.flatten().to_numpy().reshape(len(coordinates), -1).T
    )


def _search_shards(
    width: int, same_label: bool, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_vector_block(members: pa.StructArray) -> _VectorBlock:
        ids, labels = (
            members.field(name).to_numpy(zero_copy_only=False)
            for name in ("vec_id", "label")
        )
        return _VectorBlock(
            ids,
            labels,
            as_matrix(members.field("vector"), width),
            _to_coordinate_matrix(members.field("bearing")),
        )

    rows = (row for batch in batches for row in zip(*batch.columns))
    for _, shard_rows in groupby(rows, lambda row: (row[0].as_py(), row[1].as_py())):
        anchors = next(shard_rows)[2].values
        search = _TopKSearch(
            to_vector_block(anchors), anchors.field("windows"), same_label, k
        )
        for *_, block in shard_rows:
            search.visit(to_vector_block(block.values))
        yield search.results()
