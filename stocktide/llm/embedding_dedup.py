"""Find near-duplicate embeddings with multi-pass sorted LSH (Charikar 2002; Ravichandran, Pantel and Hovy 2005).

Each pass sorts the vectors by an LSH key: the concatenated sign bits of random projections. Vectors with the same key
prefix form a bucket. Rows are partitioned by segment (a range of adjacent buckets, stored in the `stretch` column), so
a pass takes one shuffle. Each segment is split into windows, and each window is compared with itself, the next window,
and any later windows that its last bucket spans.

A skewed bucket is hashed into blocks instead, and each pair of blocks becomes its own segment. This way the window
size costs no recall in a dense cluster, and the cluster is still spread across tasks.

Windows hold a 32-byte signature per vector (the sign bits of additional projections) rather than the vector itself.
A vector is fetched for exact comparison only where its signature is close to another.

Pairs are counted during verification rather than materialized. Each pair is attributed to the first pass in which its
key prefixes match. Only the rare pairs found without a prefix match in any pass are written out, to be deduplicated
across passes.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    exists,
    explode_outer,
    greatest,
    ifnull,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from stocktide.errors import InputError
from stocktide.llm.components import connected_components, spanning_stars
from stocktide.llm.vectors import as_matrix, is_valid_vector
from stocktide.operators.partitioning import join_salted
from stocktide.sources.scratch import Materializer, materialize, temporary_tables

KEY_BITS = 48
SIGNATURE_BITS = 256
SAMPLE_ROWS = 512
BROADCAST_BUCKETS = 100_000

_SCREEN_MISS_FRACTION = (
    0.1  # Fraction of the miss rate budgeted for signature screening.
)
_WINDOWS_PER_PASS = 4  # Sorting a vector once more costs about as much as comparing it with this many windows.
_WINDOWS_PER_BLOCK = 8  # Buckets larger than this many windows are treated as skewed.
_SEGMENT_BITS = (
    3  # Buckets share a segment if they differ only in this many low-order bits.
)
_PASSES_PER_BATCH = 9  # Shuffle files are freed between batches, so disk usage does not grow with the pass count.

_BUCKET_COLUMNS = ["pass_no", "bucket"]
_SEGMENT_COLUMNS = ["pass_no", "stretch", "low", "high"]
_SORT_COLUMNS = [*_SEGMENT_COLUMNS, "block", "key", "node"]
_SIGNATURE_COLUMNS = [f"signs_{i}" for i in range(SIGNATURE_BITS // 64)]
_KEYED_COLUMNS = ["pass_no", "key", "node", *_SIGNATURE_COLUMNS]
_MATCH_SCHEMA = "node long, root long, n_links long, may_repeat boolean"


@dataclass(frozen=True)
class Passes:
    """LSH parameters: `count` passes over vectors of dimension `width`, bucketed by the first `leading_bits` key bits.

    Two signatures are close if their Hamming distance is at most `tolerance`.
    """

    count: int
    leading_bits: int
    tolerance: int
    width: int
    seed: int

    @classmethod
    def plan(
        cls,
        num_vectors: int,
        width: int,
        threshold: float,
        window: int,
        miss_rate: float,
        seed: int,
        usual_cosines: Sequence[float] = (0.0,),
    ) -> "Passes":
        """Choose the key prefix length with the lowest estimated cost, and enough passes to stay within `miss_rate`.

        If unrelated vectors have high similarity (`usual_cosines`), each bit separates few of them, so a longer prefix
        is needed.
        """
        mismatch_prob = math.acos(threshold) / math.pi
        collision_probs = 1 - np.arccos(usual_cosines) / math.pi

        def count_passes(bits: int) -> int:
            return math.ceil(
                math.log(miss_rate * (1 - _SCREEN_MISS_FRACTION))
                / math.log1p(-((1 - mismatch_prob) ** bits))
            )

        def estimate_cost(bits: int) -> float:
            return count_passes(bits) * (
                _WINDOWS_PER_PASS * window
                + num_vectors * np.mean(collision_probs**bits)
            )

        min_bits = max(1, math.ceil(math.log2(max(num_vectors, 1) / window)))
        bits = min(range(min_bits, KEY_BITS + 1), key=estimate_cost)
        return cls(
            count_passes(bits),
            bits,
            _hamming_threshold(mismatch_prob, miss_rate * _SCREEN_MISS_FRACTION),
            width,
            seed,
        )

    def planes(self) -> np.ndarray:
        return np.rint(
            1024
            * np.random.default_rng(self.seed).standard_normal(
                (self.count, KEY_BITS, self.width)
            )
        )

    def signature_planes(self) -> np.ndarray:
        return np.rint(
            1024
            * np.random.default_rng([self.seed, 1]).standard_normal(
                (SIGNATURE_BITS, self.width)
            )
        )


class _Window(NamedTuple):
    nodes: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray

    def part(self, rows: slice) -> "_Window":
        return _Window(*(values[rows] for values in self))


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    window: int = 256,
    miss_rate: float = 1e-4,
    seed: int = 42,
) -> DataFrame:
    """Return `vec_id, n_links, component_id, kept` for each input row of `vec_id, embedding`.

    Two vectors are linked if their cosine similarity, in double precision, is at least `threshold`. A pair exactly at
    the threshold is missed with probability at most `miss_rate` regardless of table size, and closer pairs less often.
    `component_id` is the smallest ID in the connected component, and that vector is marked `kept`. The passes are
    planned from the similarities among `SAMPLE_ROWS` sampled vectors; the miss rate bound holds for any sample.

    Identical vectors, including duplicate rows, are searched once and all link to each other. Vectors that are null,
    empty or zero, or contain null or non-finite components, are never linked. Shorter vectors are zero-padded.
    Rows with a null `vec_id` are dropped, other columns are ignored, and empty input returns no rows.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1):
        raise InputError(
            "The threshold and the miss rate must lie strictly between 0 and 1."
        )
    is_valid_nonzero = is_valid_vector("embedding") & exists(
        "embedding", lambda component: component != 0
    )
    with_ids = embeddings.filter(col("vec_id").isNotNull())
    rows = with_ids.select(
        col("vec_id").cast("long"),
        when(is_valid_nonzero, col("embedding")).alias("vector"),
    )
    deduped = (
        rows.dropna()
        .groupBy("vector")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    with temporary_tables(embeddings.sparkSession) as store:
        deduped = store(deduped, "vectors")
        count, width = deduped.agg(
            F.count("*"), coalesce(F.max(F.size("vector")), lit(1))
        ).first()
        passes = Passes.plan(
            count,
            width,
            threshold,
            window,
            miss_rate,
            seed,
            _sample_pairwise_cosines(deduped, width),
        )

        candidates = _repartition_and_sort(
            _find_candidates(deduped, passes, window, store).join(deduped, "node")
        )
        matches = store(
            candidates.mapInArrow(
                partial(_compare, passes, window, threshold), _MATCH_SCHEMA
            ),
            "links",
        )
        return materialize(_label_components(rows, deduped, matches), "duplicates")


def _label_components(
    rows: DataFrame, deduped: DataFrame, matches: DataFrame
) -> DataFrame:
    unique_matches = matches.filter(~col("may_repeat")).union(
        matches.filter("may_repeat").distinct()
    )
    degrees = unique_matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    roots = connected_components(matches.filter("node > root"))
    labels = (
        deduped.join(degrees, "node", "left")
        .join(roots, "node", "left")
        .filter("copies > 1 OR n_links > 0")
    )
    n_links = coalesce("n_links", lit(0)) + coalesce("copies", lit(1)) - 1
    component_id = coalesce("root", "node", "vec_id").alias("component_id")
    labelled = join_salted(rows, labels, ["vector"], "vec_id", "left")
    labelled = labelled.select("vec_id", n_links.alias("n_links"), component_id)
    return labelled.withColumn("kept", col("vec_id") == col("component_id"))


def _sample_pairwise_cosines(vectors: DataFrame, width: int) -> np.ndarray:
    sample_table = (
        vectors.orderBy(xxhash64("node"), "node")
        .limit(SAMPLE_ROWS)
        .select("vector")
        .toArrow()
    )
    if len(sample_table) < 2:
        return np.zeros(1)
    sample = _rescale_vectors(sample_table["vector"].combine_chunks(), width)
    return _cosine_similarities(sample, sample)[np.triu_indices(len(sample), 1)].clip(
        -1, 1
    )


def _hamming_threshold(mismatch_prob: float, miss_rate: float) -> int:
    """Return the Hamming distance exceeded with probability at most `miss_rate`, given the per-bit `mismatch_prob`."""
    pmf = np.polynomial.polynomial.polypow(
        [1 - mismatch_prob, mismatch_prob], SIGNATURE_BITS
    )
    return int(np.count_nonzero(pmf[::-1].cumsum() > miss_rate)) - 1


def _find_candidates(
    deduped: DataFrame, passes: Passes, window: int, store: Materializer
) -> DataFrame:
    """Return each vector's sort columns for every segment in which its signature is close to another."""
    vectors = deduped.select("node", "vector")
    counts = vectors.mapInArrow(
        partial(_count_buckets, passes), _long_columns_ddl([*_BUCKET_COLUMNS, "n"])
    )
    num_blocks = ceil(F.sum("n") / (window * _WINDOWS_PER_BLOCK)).alias("blocks")
    skewed_buckets = store(
        counts.groupBy(_BUCKET_COLUMNS).agg(num_blocks).filter("blocks > 1"), "crowded"
    )
    can_broadcast = skewed_buckets.count() <= BROADCAST_BUCKETS

    def screen_passes(pass_numbers: np.ndarray) -> DataFrame:
        keys = vectors.mapInArrow(
            partial(_emit_lsh_keys, passes, pass_numbers),
            _long_columns_ddl(_KEYED_COLUMNS),
        )
        keys = keys.withColumn(
            "bucket", shiftright("key", KEY_BITS - passes.leading_bits)
        )
        if can_broadcast:
            keys = keys.join(broadcast(skewed_buckets), _BUCKET_COLUMNS, "left")
        else:
            keys = join_salted(keys, skewed_buckets, _BUCKET_COLUMNS, "node", "left")
        ordered = _repartition_and_sort(
            _assign_segments(keys).select(*_SORT_COLUMNS, *_SIGNATURE_COLUMNS)
        )
        return store(
            ordered.mapInArrow(
                partial(_screen_candidates, passes, window),
                _long_columns_ddl(_SORT_COLUMNS),
            ),
            "suspects",
        )

    pass_batches = np.array_split(
        np.arange(passes.count), math.ceil(passes.count / _PASSES_PER_BATCH)
    )
    return reduce(DataFrame.union, map(screen_passes, pass_batches))


def _assign_segments(keys: DataFrame) -> DataFrame:
    """Assign rows to segments. A row in a skewed bucket is replicated to each pair `low, high` containing its block."""
    block = ifnull(pmod(xxhash64("node"), "blocks"), lit(-1))
    replicated = keys.withColumn(
        "other", explode_outer(sequence(lit(0), col("blocks") - 1))
    )
    segment = when(
        col("blocks").isNull(), shiftright("bucket", _SEGMENT_BITS)
    ).otherwise(col("bucket"))
    block_pair = {"low": least(block, "other"), "high": greatest(block, "other")}
    return replicated.withColumns({"stretch": segment, "block": block} | block_pair)


def _repartition_and_sort(rows: DataFrame) -> DataFrame:
    return rows.repartition(*_SEGMENT_COLUMNS).sortWithinPartitions(_SORT_COLUMNS)


def _long_columns_ddl(names: Sequence[str]) -> str:
    return ", ".join(f"{name} long" for name in names)


def _rescale_vectors(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Scale each vector by a power of two to magnitude near 1, so squares cannot overflow. Cosines are unchanged."""
    matrix = as_matrix(vectors, width).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def _projection_signs(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Return one sign bit per plane and vector. Projections sum integers, so they are deterministic across machines."""
    return planes @ np.rint(vectors.T * 2**20) > 0


def _compute_lsh_keys(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Return one LSH key per pass and vector."""
    return (1 << np.arange(planes.shape[1])[::-1]) @ _projection_signs(vectors, planes)


def compute_signatures(vectors: np.ndarray, passes: Passes) -> np.ndarray:
    """Return each row's signature as 64-bit words. Rows must be scaled so that their largest component is near 1."""
    return np.ascontiguousarray(
        np.packbits(_projection_signs(vectors, passes.signature_planes()).T, axis=1)
    ).view(np.uint64)


def are_signatures_close(
    left: np.ndarray, right: np.ndarray, passes: Passes
) -> np.ndarray:
    """Return a boolean matrix marking the left/right signature pairs within Hamming distance `passes.tolerance`."""
    distances = np.zeros((len(left), len(right)), np.uint16)
    for left_words, right_words in zip(left.T, np.ascontiguousarray(right.T)):
        distances += np.bitwise_count(left_words[:, None] ^ right_words)
    return distances <= passes.tolerance


def _count_buckets(
    passes: Passes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    prefix_planes = passes.planes()[:, : passes.leading_bits]
    for batch in batches:
        vectors = _rescale_vectors(batch["vector"], passes.width)
        for pass_no in range(passes.count):
            buckets, sizes = np.unique(
                _compute_lsh_keys(vectors, prefix_planes[[pass_no]]), return_counts=True
            )
            yield pa.record_batch(
                {
                    "pass_no": np.full(len(buckets), pass_no),
                    "bucket": buckets,
                    "n": sizes,
                }
            )


def _emit_lsh_keys(
    passes: Passes, pass_numbers: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    planes = passes.planes()
    for batch in batches:
        vectors = _rescale_vectors(batch["vector"], passes.width)
        signatures = np.ascontiguousarray(
            compute_signatures(vectors, passes).view(np.int64).T
        )
        for pass_no in pass_numbers:
            keys = _compute_lsh_keys(vectors, planes[[pass_no]])[0]
            yield pa.record_batch(
                [np.full(len(keys), pass_no), keys, batch["node"], *signatures],
                _KEYED_COLUMNS,
            )


def _batch_by_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into one batch per segment."""

    def split_batches() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            segment_keys = np.column_stack(batch.select(_SEGMENT_COLUMNS).columns)
            boundaries = np.flatnonzero(np.diff(segment_keys, axis=0).any(axis=1)) + 1
            for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield segment_keys[start].tolist(), batch[start:stop]

    for _, group in groupby(split_batches(), key=lambda item: item[0]):
        yield pa.concat_batches([rows for _, rows in group])


def _meetings(
    stretch: pa.RecordBatch, passes: Passes, size: int
) -> Iterator[tuple[slice, slice]]:
    """Yield window pairs to compare. Across a pass's segments, rows that share a bucket are compared exactly once."""

    def make_windows(start: int, stop: int) -> list[slice]:
        return [
            slice(offset, min(offset + size, stop))
            for offset in range(start, stop, size)
        ]

    (low, high), num_rows = (stretch[name][0].as_py() for name in ("low", "high")), len(
        stretch
    )
    if low < high:
        boundary = stretch["block"].to_numpy().searchsorted(high)
        yield from product(make_windows(0, boundary), make_windows(boundary, num_rows))
        return
    buckets = stretch["key"].to_numpy() >> (KEY_BITS - passes.leading_bits)
    for window in make_windows(0, num_rows):
        end = max(
            min(window.stop + size, num_rows),
            buckets.searchsorted(buckets[window.stop - 1], side="right"),
        )
        yield from product([window], make_windows(window.start, end))


def _screen_candidates(
    passes: Passes, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segment in _batch_by_segment(batches):
        signatures = np.column_stack(segment.select(_SIGNATURE_COLUMNS).columns).view(
            np.uint64
        )
        is_candidate = np.zeros(len(segment), bool)
        for left, right in _meetings(segment, passes, size):
            is_close = are_signatures_close(signatures[left], signatures[right], passes)
            if left == right:
                np.fill_diagonal(is_close, False)
            is_candidate[left] |= is_close.any(axis=1)
            is_candidate[right] |= is_close.any(axis=0)
        yield segment.select(_SORT_COLUMNS).filter(is_candidate)


def _compare(
    passes: Passes, size: int, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    prefix_planes = passes.planes()[:, : passes.leading_bits]
    for segment in _batch_by_segment(batches):
        pass_no = segment["pass_no"][0].as_py()
        vectors = _rescale_vectors(segment["vector"], passes.width)
        members = _Window(
            segment["node"].to_numpy(), segment["copies"].to_numpy(), vectors
        )
        for left, right in _meetings(segment, passes, size):
            window = members.part(left)
            yield from _verify_candidates(
                window,
                window if left == right else members.part(right),
                threshold,
                prefix_planes,
                pass_no,
            )


def _verify_candidates(
    left: _Window,
    right: _Window,
    threshold: float,
    prefix_planes: np.ndarray,
    pass_no: int,
) -> Iterator[pa.RecordBatch]:
    is_close = _cosine_similarities(left.vectors, right.vectors) >= threshold
    i, j = np.nonzero(np.triu(is_close, 1) if left is right else is_close)
    if not len(i):
        return
    same_bucket = (
        _compute_lsh_keys(left.vectors, prefix_planes)[:, i]
        == _compute_lsh_keys(right.vectors, prefix_planes)[:, j]
    )
    first_pass = np.tile(
        np.where(same_bucket.any(axis=0), same_bucket.argmax(axis=0), -1), 2
    )
    nodes = np.append(left.nodes[i], right.nodes[j])
    neighbours = np.append(right.nodes[j], left.nodes[i])
    copies = np.append(right.copies[j], left.copies[i])

    unassigned = first_pass == -1
    in_this_pass = first_pass == pass_no
    yield _build_match_batch(
        nodes[unassigned], neighbours[unassigned], copies[unassigned], may_repeat=True
    )
    linked, node_idx = np.unique(nodes[in_this_pass], return_inverse=True)
    roots, (leaves, centres) = linked.copy(), spanning_stars(
        nodes[in_this_pass], neighbours[in_this_pass]
    )
    roots[linked.searchsorted(leaves)] = centres
    yield _build_match_batch(
        linked,
        roots,
        np.bincount(node_idx, copies[in_this_pass]).astype(np.int64),
        may_repeat=False,
    )


def _build_match_batch(
    nodes: np.ndarray, roots: np.ndarray, n_links: np.ndarray, may_repeat: bool
) -> pa.RecordBatch:
    flags = np.full(len(nodes), may_repeat)
    return pa.record_batch(
        {"node": nodes, "root": roots, "n_links": n_links, "may_repeat": flags}
    )
