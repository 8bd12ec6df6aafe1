"""Exact top-k maximum inner product search, based on LEMP (Teflioudi et al. 2015) and FEXIPRO (Li et al. 2017).

Candidates are scanned in descending order of norm. A query terminates early once its norm times the next candidate's
norm falls below its k-th best score. Until then, pairs are pruned by rotating vectors onto the candidates' singular
vectors: the inner product of the leading components plus the product of the two residual norms is an upper bound on
the score (Cauchy-Schwarz), and only pairs whose bound reaches the k-th best score are scored exactly.

Query blocks are joined with candidate blocks in rounds of increasing size. Between rounds, the top-k results are
merged and finished queries are filtered out.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    hypot,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from stocktide.errors import InputError
from stocktide.functions.numbers import integer_divide
from stocktide.llm.vectors import as_matrix, is_valid_vector
from stocktide.operators.partitioning import add_global_row_number
from stocktide.sources.scratch import materialize, temporary_tables

_LEADING_ENERGY_RATIO = 0.9
_ROUND_GROWTH_FACTOR = 16
_QUERIES_PER_BLOCK = 2048
_QUERY_BLOCKS_PER_SALT = 16
_TILE_SIZE = 256
_PAIR_BATCH_SIZE = 8192

# Bounds are widened by this fraction of the product of the two norms, which far exceeds any rounding error.
_BOUND_TOLERANCE = 1e-9


class _VectorBlock(NamedTuple):
    """A block of vectors held by one task.

    The inner product of a query's and a candidate's rows in `bounding` is an upper bound on their score.
    """

    ids: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    bounding: np.ndarray


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 20, block_size: int = 4096
) -> DataFrame:
    """Return `query_id, rank, vec_id, score` for each query's top `k` candidates, or all of them if there are fewer.

    Both inputs have columns `vec_id, embedding`. A candidate with the same id as the query is skipped, and ties are
    broken by the smaller id. Scores are exact longs if both inputs have integer embeddings, otherwise doubles.

    Rows with a null id, a null vector, or null or non-finite components are ignored. Shorter vectors are zero-padded,
    and duplicate rows count once. The search fails if any query-candidate score overflows the score type.
    """
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, candidates)
    )
    score_type = "long" if is_integral else "double"
    schema = f"query_id long, vec_id long, score {score_type}"
    with temporary_tables(candidates.sparkSession) as materialize_temp:
        blocks = materialize_temp(
            _build_blocks_by_norm(_prepare_vectors(candidates, score_type), block_size),
            "candidates",
        )
        all_queries = materialize_temp(
            _prepare_vectors(queries, score_type), "queries"
        ).withColumn("floor", lit(-np.inf))
        num_blocks, dim = blocks.agg(count("*"), F.max("width")).first()
        dim = max(dim or 0, 1)
        search = partial(_search_blocks, k, *_compute_singular_vectors(blocks, dim))
        top_k, start = (
            _select_top_k(candidates.sparkSession.createDataFrame([], schema), k),
            0,
        )
        while start < num_blocks:
            stop = min(num_blocks, max(1, start * _ROUND_GROWTH_FACTOR))
            round_blocks = blocks.filter(col("block").between(start, stop - 1))
            max_norm = round_blocks.agg(F.max("longest")).first()[0]
            thresholds = top_k.filter(col("rank") == k).select(
                col("query_id").alias("vec_id"), "score"
            )
            active = all_queries.join(thresholds, "vec_id", "left").withColumn(
                "floor", coalesce("score", "floor")
            )
            active = active.filter(
                col("length") * (max_norm * (1 + _BOUND_TOLERANCE)) >= col("floor")
            )
            matches = _join_block_pairs(
                active, round_blocks, start, stop, dim
            ).mapInArrow(search, schema)
            materializer = materialize_temp if stop < num_blocks else materialize
            top_k, start = (
                materializer(
                    _select_top_k(matches.unionByName(top_k.drop("rank")), k), "best"
                ),
                stop,
            )
    return top_k


def _prepare_vectors(df: DataFrame, score_type: str) -> DataFrame:
    valid_rows = df.filter(col("vec_id").isNotNull() & is_valid_vector("embedding"))
    vector = col("embedding").cast(f"array<{score_type}>").alias("vector")
    vectors = valid_rows.select(col("vec_id").cast("long"), vector)
    norm = aggregate("vector", lit(0.0), lambda acc, x: hypot(acc, x.cast("double")))
    return vectors.distinct().withColumn("length", norm)


def _build_blocks_by_norm(candidates: DataFrame, block_size: int) -> DataFrame:
    ranked = add_global_row_number(candidates, [desc("length"), "vec_id"], "place")
    return ranked.groupBy(
        integer_divide(col("place") - 1, lit(block_size)).alias("block")
    ).agg(
        F.max("length").alias("longest"),
        F.max(size("vector")).alias("width"),
        sort_array(collect_list(struct("place", "vec_id", "vector"))).alias(
            "candidates"
        ),
    )


def _compute_singular_vectors(blocks: DataFrame, dim: int) -> tuple[np.ndarray, int]:
    """Return the candidates' right singular vectors as columns, and the number of leading components.

    Columns are sorted by descending singular value. They are the eigenvectors of the Gram matrix, which is aggregated
    on the executors so that only `dim` squared values are collected to the driver.
    """

    def compute_partial_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = as_matrix(batch["vector"].flatten(), dim) / scale
            yield pa.record_batch(
                {"cell": np.arange(dim * dim), "part": (vectors.T @ vectors).ravel()}
            )

    scale = blocks.agg(F.max("longest")).first()[0] or 1.0
    partial_grams = blocks.select("candidates.vector").mapInArrow(
        compute_partial_grams, "cell long, part double"
    )
    cells = partial_grams.groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
    gram = np.zeros(dim * dim)
    gram[cells["cell"].to_numpy()] = cells["total"].to_numpy()
    eigenvalues, eigenvectors = np.linalg.eigh(gram.reshape(dim, dim))
    cumulative_energy = np.cumsum(eigenvalues[::-1].clip(0))
    return eigenvectors[:, ::-1], 1 + int(
        cumulative_energy.searchsorted(_LEADING_ENERGY_RATIO * cumulative_energy[-1])
    )


def _join_block_pairs(
    queries: DataFrame, candidate_blocks: DataFrame, start: int, stop: int, dim: int
) -> DataFrame:
    """Return one row per pair of query and candidate blocks. Salting spreads a candidate block's pairs across tasks."""
    num_query_blocks = max(1, -(-queries.count() // _QUERIES_PER_BLOCK))
    num_salts = -(-num_query_blocks // _QUERY_BLOCKS_PER_SALT)
    query = struct("floor", "vec_id", F.slice("vector", 1, dim).alias("vector"))
    grouped = queries.groupBy(
        pmod(xxhash64("vec_id"), lit(num_query_blocks)).alias("group")
    )
    grouped = grouped.agg(collect_list(query).alias("queries")).withColumn(
        "lane", col("group") % num_salts
    )
    replicated_queries = grouped.withColumn(
        "block", explode(sequence(lit(start), lit(stop - 1)))
    )
    salted_candidates = candidate_blocks.withColumn(
        "lane", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return replicated_queries.join(salted_candidates, ["block", "lane"]).select(
        "queries", "candidates"
    )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _search_blocks(
    k: int, basis: np.ndarray, num_leading: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_block(records: pa.StructArray) -> _VectorBlock:
        vectors = as_matrix(records.field("vector"), len(basis))
        rotated = vectors @ basis
        norms, residual_norms = (
            np.hypot.reduce(x, axis=1, dtype=float)
            for x in (vectors, rotated[:, num_leading:])
        )
        bound_vectors = np.column_stack(
            [rotated[:, :num_leading], residual_norms, norms * _BOUND_TOLERANCE**0.5]
        )
        return _VectorBlock(
            records.field("vec_id").to_numpy(), vectors, norms, bound_vectors
        )

    for batch in batches:
        for queries, candidates in zip(*batch.columns):
            thresholds = queries.values.field("floor").to_numpy().copy()
            yield _search_block_pair(
                to_block(queries.values), to_block(candidates.values), thresholds, k
            )


def _search_block_pair(
    queries: _VectorBlock, candidates: _VectorBlock, thresholds: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return each query's top `k` candidates that score at or above its threshold.

    `candidates` must be sorted by descending norm. Pairs whose score might overflow or whose bound is NaN are always
    scored.
    """
    safe_max = (np.iinfo if candidates.vectors.dtype.kind == "i" else np.finfo)(
        candidates.vectors.dtype
    ).max / 2
    top_k = (
        np.empty(0, np.int64),
        np.empty(0, np.int64),
        np.empty(0, candidates.vectors.dtype),
    )
    for start in range(0, len(candidates.ids), _TILE_SIZE):
        tile = slice(start, start + _TILE_SIZE)
        norm_bounds = (
            queries.lengths * candidates.lengths[start] * (1 + _BOUND_TOLERANCE)
        )
        active = np.flatnonzero(~(norm_bounds < thresholds))
        if not len(active):
            break
        bounds = queries.bounding[active] @ candidates.bounding[tile].T
        may_overflow = ~(norm_bounds < safe_max)
        row, offset = np.nonzero(
            ~(bounds < thresholds[active, None]) | may_overflow[active, None]
        )
        query_idx, cand_idx = active[row], start + offset
        ids = candidates.ids[cand_idx]
        scores = _exact_scores(queries.vectors, query_idx, candidates.vectors, cand_idx)
        not_self = queries.ids[query_idx] != ids
        for pair in np.flatnonzero(
            not_self
            & ~(queries.lengths[query_idx] * candidates.lengths[cand_idx] < safe_max)
        ):
            scores[pair] = _checked_score(
                queries, query_idx[pair], candidates, cand_idx[pair]
            )
        eligible = (scores >= thresholds[query_idx]) & not_self
        top_k = _update_top_k(
            k,
            thresholds,
            *map(
                np.append, top_k, (query_idx[eligible], ids[eligible], scores[eligible])
            ),
        )
    return pa.record_batch(
        {"query_id": queries.ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
    )


def _exact_scores(
    queries: np.ndarray,
    query_idx: np.ndarray,
    candidates: np.ndarray,
    cand_idx: np.ndarray,
) -> np.ndarray:
    scores = np.empty(len(query_idx), candidates.dtype)
    for start in range(0, len(query_idx), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        scores[batch] = np.einsum(
            "ij,ij->i", queries[query_idx[batch]], candidates[cand_idx[batch]]
        )
    return scores


def _checked_score(
    queries: _VectorBlock, query_idx: int, candidates: _VectorBlock, cand_idx: int
) -> np.number:
    """Compute a score in arbitrary precision to avoid intermediate overflow."""
    pairs = zip(
        queries.vectors[query_idx].tolist(), candidates.vectors[cand_idx].tolist()
    )
    try:
        if candidates.vectors.dtype.kind == "i":
            return np.int64(sum(a * b for a, b in pairs))
        return np.float64(sum(Fraction(a) * Fraction(b) for a, b in pairs))
    except OverflowError:
        pair_label = (
            f"query {queries.ids[query_idx]} and vector {candidates.ids[cand_idx]}"
        )
        raise InputError(f"The score of {pair_label} does not fit 64 bits.") from None


def _update_top_k(
    k: int,
    thresholds: np.ndarray,
    query_idx: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
) -> tuple:
    """Return each query's top `k` entries and raise its threshold in place to the k-th best score, if it has one."""
    order = np.lexsort(
        (ids, ~scores if scores.dtype.kind == "i" else -scores, query_idx)
    )
    query_idx = query_idx[order]
    ids = ids[order]
    scores = scores[order]
    rank = np.arange(1, len(query_idx) + 1) - query_idx.searchsorted(query_idx)
    thresholds[query_idx[rank == k]] = scores[rank == k]
    return query_idx[rank <= k], ids[rank <= k], scores[rank <= k]
