"""Exact substring deduplication with sharded suffix arrays (Lee et al., "Deduplicating Training Data", 2022).

Duplicates are detected with one suffix array per shard. Spark co-locates identical windows in the same shard:

1. Count anchors (see `shards`) across the corpus. Windows with a unique anchor cannot be duplicates and are pruned.
2. Split the remaining text into passages with content-defined chunking, and send similar passages to the same shard.
   This finds most duplicates while sorting each byte about once.
3. Repartition each shard's first occurrences by anchor, which co-locates them with all identical windows.
4. Salt anchors that are too frequent for one shard. The first occurrences in each salted group are processed again
   with longer anchors, up to the full window, until every window is resolved.

Hashes are only used to route text, never to test string equality, so the result is exact.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    length,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stocktide.errors import InputError
from stocktide.llm.batches import (
    batch_by_size,
    lengths_to_offsets,
    rows,
    encode_utf8,
    values,
)
from stocktide.llm.shards import Piece, Shard, WindowRuns, content_offsets, find_runs
from stocktide.operators.partitioning import (
    column,
    repartition_small_output,
    repartition_by_keys,
)
from stocktide.sources.scratch import Materializer, materialize, temporary_tables

WINDOW_BYTES = 100
SHARD_BYTES = 1 << 20

_SCAN_BYTES = 1 << 16
_RUNS_PER_PASSAGE = 32
_GROUPS_PER_SHARD = 8

# Rows with content are unresolved pieces. Rows with null content are confirmed repeated spans.
_RESULT_SCHEMA = "doc_id long, start long, end long, key long, content binary"


def find_repeated_spans(
    documents: DataFrame, window: int = WINDOW_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return `doc_id, spans` for each document (`doc_id, text`) that contains repeated text.

    Spans are the sorted, maximal UTF-8 byte ranges `start, end` covered by substrings of `window` bytes that also
    occur earlier: in a document with a smaller id, or at a lower offset in the same document. Matches may overlap
    but never cross document boundaries. `shard_bytes` bounds per-task memory and does not affect the result.

    Null text is treated as empty. Rows with the same `doc_id` must have the same text and count as one document.
    Rows with a null `doc_id` are ignored.
    """
    if not 0 < window <= shard_bytes // (4 * _GROUPS_PER_SHARD):
        raise InputError(
            f"A window of {window} bytes needs to be positive and fit many times into a shard."
        )
    valid_docs = documents.filter(col("doc_id").isNotNull())
    texts = valid_docs.select(
        col("doc_id").cast("long"), encode_utf8("text").alias("text")
    )
    anchor_lengths = chain(
        [_initial_anchor_length(window), _long_anchor_length(window)], repeat(window)
    )
    with temporary_tables(documents.sparkSession) as materialize_temp:
        pieces, results = (
            materialize_temp(_find_candidate_passages(texts, window), "passages"),
            [],
        )
        while not results or not pieces.isEmpty():
            grouped = _group_pieces(
                pieces,
                shard_bytes // _GROUPS_PER_SHARD,
                bool(results),
                materialize_temp,
            )
            search = partial(_search_shards, window, shard_bytes, next(anchor_lengths))
            result = grouped.mapInArrow(search, _RESULT_SCHEMA)
            results.append(
                materialize_temp(
                    repartition_small_output(result) if results else result, "repeats"
                )
            )
            pieces = results[-1].filter(col("key").isNotNull())
        spans = reduce(DataFrame.union, results).filter(col("key").isNull())
        # Hint a sort-merge join: span lists compress so well that a broadcast would be many times the file size.
        return materialize(repartition_small_output(_merge_spans(spans)), "spans").hint(
            "merge"
        )


def annotate_repeated_spans(
    documents: DataFrame, window: int = WINDOW_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return `doc_id, n_bytes, spans, kept` for each row.

    `spans` comes from `find_repeated_spans` and may be empty. `kept` holds the bytes outside those spans.
    """
    texts = documents.select("doc_id", encode_utf8("text").alias("text"))
    with_spans = texts.join(
        find_repeated_spans(documents, window, shard_bytes), "doc_id", "left"
    )
    return with_spans.select(
        "doc_id",
        length("text").cast("long").alias("n_bytes"),
        coalesce("spans", array()).alias("spans"),
        _remove_spans(col("text"), col("spans"), whole_characters=False).alias("kept"),
    )


def remove_repeated_spans(
    documents: DataFrame, window: int = WINDOW_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return `documents` with the spans from `find_repeated_spans` removed from `text`.

    A character split by a span boundary is removed entirely. Documents fully covered by a span are dropped.
    Documents without repeated spans are unchanged, including those with null or empty text.
    """
    spans = find_repeated_spans(documents, window, shard_bytes)
    nested = documents.select(
        "doc_id", struct(*map(column, documents.columns)).alias("document")
    )
    text = col("document.text")
    deduped = _remove_spans(
        encode_utf8(when(col("spans").isNotNull(), text)),
        col("spans"),
        whole_characters=True,
    )
    with_spans = nested.join(spans, "doc_id", "left").filter(
        ~_covers_entire_text(col("spans"), text)
    )
    updated = col("document").withField(
        "text", when(col("spans").isNull(), text).otherwise(deduped.cast("string"))
    )
    return with_spans.select(updated.alias("document")).select("document.*")


def _covers_entire_text(spans: Column, text: Column) -> Column:
    first_span = get(spans, 0)
    return coalesce(
        first_span["end"] - first_span["start"] == octet_length(text), lit(False)
    )


def _initial_anchor_length(window: int) -> int:
    """Return an anchor length that makes chance matches rare but still lets many windows share an anchor."""
    return min(32, -(-window // 3))


def _long_anchor_length(window: int) -> int:
    """Return an anchor length that exceeds most boilerplate lines shared by unrelated documents."""
    return window - window // 10


def _find_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return passages covering all windows whose anchor occurs more than once in the corpus."""
    anchors = texts.mapInArrow(
        partial(_emit_anchors, window), "key long, doc_id long, start int"
    )
    # The minimum of a single-row group is that row, so unique anchors keep their location without a join.
    location_aggs = [F.min(name).alias(name) for name in ("doc_id", "start")]
    anchor_counts = anchors.groupBy("key").agg(*location_aggs, count("*").alias("n"))
    unique_anchors = (
        anchor_counts.filter("n = 1").select("doc_id", "start").repartition("doc_id")
    )
    unique_anchors = unique_anchors.groupBy("doc_id").agg(
        collect_list("start").alias("lone_starts")
    )
    joined = texts.join(unique_anchors, "doc_id", "left").withColumn(
        "lone_starts", coalesce("lone_starts", array())
    )
    return joined.mapInArrow(partial(_extract_passages, window), _RESULT_SCHEMA)


def _group_pieces(
    pieces: DataFrame, group_bytes: int, by_anchor: bool, materialize_temp: Materializer
) -> DataFrame:
    """Repartition pieces by key, salting skewed keys that exceed `group_bytes`.

    `is_complete` marks groups guaranteed to contain all remaining occurrences of their windows.
    """
    salt_counts = pieces.groupBy("key").agg(
        ceil(F.sum(col("end") - col("start")) / group_bytes).alias("parts")
    )
    joined = pieces.join(
        materialize_temp(salt_counts.filter("parts > 1").hint("rebalance"), "crowded"),
        "key",
        "left",
    )
    salt = pmod(xxhash64("doc_id", "start"), col("parts"))
    is_complete = (col("parts").isNull() & lit(by_anchor)).alias("is_complete")
    salted = joined.select(
        xxhash64("key", salt).alias("group"), is_complete, "doc_id", "start", "content"
    )
    return repartition_by_keys(salted, "group").sortWithinPartitions("group")


def _merge_spans(spans: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gaps = spans.select(
        "doc_id", "start", "end", (col("start") > prev_max_end).alias("after_gap")
    )
    with_span_ids = with_gaps.withColumn(
        "span", count_if("after_gap").over(window_spec)
    )
    merged = with_span_ids.groupBy("doc_id", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def _remove_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    def remove_ranges(data: bytes, ranges: list[dict] | None) -> bytes:
        bounds = [
            0,
            *(bound for span in ranges or () for bound in (span["start"], span["end"])),
            len(data),
        ]
        parts = [data[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
        return b"".join(
            part.decode(errors="ignore").encode() if whole_characters else part
            for part in parts
        )

    @arrow_udf("binary")
    def remove_ranges_udf(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        return pa.array(map(remove_ranges, values(texts), values(ranges)), pa.binary())

    return remove_ranges_udf(text, spans)


def _split_into_pieces(doc_id: int, text: bytes, window: int) -> Iterator[Piece]:
    """Split text of any length into overlapping pieces so that each window falls in exactly one piece."""
    for start in range(0, len(text) - window + 1, _SCAN_BYTES):
        yield Piece(doc_id, start, text[start : start + _SCAN_BYTES + window - 1])


def _emit_anchors(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pieces = (
        piece
        for doc_id, text in rows(batches)
        for piece in _split_into_pieces(doc_id, text, window)
    )
    for batch in batch_by_size(pieces, lambda piece: len(piece.content), _SCAN_BYTES):
        shard = Shard.of(batch, window)
        runs = shard.stretches(shard.windows(), _initial_anchor_length(window))
        doc_ids, starts = shard.origins(runs.firsts)
        yield pa.record_batch(
            {"key": runs.keys, "doc_id": doc_ids, "start": starts.astype(np.int32)}
        )


def _extract_passages(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batch_by_size(
        _with_unique_anchor_starts(window, batches),
        lambda item: len(item[0].content),
        _SCAN_BYTES,
    ):
        pieces, unique_starts = zip(*batch)
        shard = Shard.of(pieces, window)
        is_unique = np.zeros(len(shard.data), bool)
        for offset, positions in zip(
            lengths_to_offsets([len(piece.content) for piece in pieces]), unique_starts
        ):
            is_unique[offset + positions] = True
        runs = shard.stretches(shard.windows(), _initial_anchor_length(window))
        starts, stops, keys = (field[~is_unique[runs.firsts]] for field in runs)
        if len(keys):
            is_boundary = (keys[1:] % _RUNS_PER_PASSAGE == 0) & (keys[1:] != keys[:-1])
            splits = np.flatnonzero(
                np.append(True, is_boundary | (starts[1:] != stops[:-1]))
            )
            passages = WindowRuns(
                starts[splits],
                np.maximum.reduceat(stops, splits),
                np.minimum.reduceat(keys, splits),
            )
            yield _build_result_batch(shard, *passages)


def _with_unique_anchor_starts(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[Piece, np.ndarray]]:
    for batch in batches:
        for doc_id, text, unique_starts in zip(
            values(batch["doc_id"]), values(batch["text"]), batch["lone_starts"]
        ):
            starts = np.sort(unique_starts.values.to_numpy())
            for piece in _split_into_pieces(doc_id, text, window):
                low, high = starts.searchsorted(
                    [piece.start, piece.start + len(piece.content)]
                )
                yield piece, starts[low:high] - piece.start


def _search_shards(
    window: int,
    shard_bytes: int,
    next_anchor_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pack whole groups into shards and yield each shard's repeated spans and unresolved window runs."""
    splits = (
        _split_local_candidates(groups, window)
        for groups in _rebatch_by_group(batches, min(shard_bytes, 2 * _SCAN_BYTES))
    )
    for batch in batch_by_size(
        splits, lambda split: split[0].nbytes + split[1].nbytes, shard_bytes
    ):
        candidates, deferred = map(pa.concat_batches, zip(*batch))
        if len(deferred):
            shard = Shard(deferred, window)
            yield _build_result_batch(
                shard, *shard.stretches(shard.windows(), next_anchor_bytes)
            )
        if len(candidates):
            candidates = _sort_and_deduplicate(candidates)
            shard = Shard(candidates, window)
            is_incomplete = ~_is_complete(candidates)
            repeated = shard.repeated_windows()
            yield _build_result_batch(shard, *find_runs(repeated))
            if is_incomplete.any():
                yield _build_result_batch(
                    shard,
                    *shard.stretches(
                        shard.windows(is_incomplete) & ~repeated, next_anchor_bytes
                    ),
                )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch pieces to about `target_bytes` per batch without splitting a group. Input must be sorted by group."""
    remainder = []
    for batch in batches:
        pieces = pa.concat_batches([*remainder, batch])
        starts = np.append(0, 1 + np.flatnonzero(np.diff(pieces["group"].to_numpy())))
        bounds = starts[
            np.unique(
                content_offsets(pieces)[starts] // target_bytes, return_index=True
            )[1]
        ].tolist()
        yield from (pieces[start:stop] for start, stop in pairwise(bounds))
        remainder = [pieces[bounds[-1] :]]
    yield from remainder


def _split_local_candidates(
    pieces: pa.RecordBatch, window: int
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split pieces into local duplicate candidates and pieces deferred to the next round.

    Candidates have a long anchor that repeats in this batch. Deferred pieces do not, but may have duplicates elsewhere.
    """
    pieces = pieces.filter(
        _is_duplicated(pieces["group"].to_numpy()) | ~_is_complete(pieces)
    )
    if not len(pieces):
        return pieces, pieces
    shard = Shard(pieces, window)
    is_candidate = np.zeros(len(pieces), bool)
    starts, _, keys = shard.stretches(shard.windows(), _long_anchor_length(window))
    is_candidate[shard.pieces_at(starts[_is_duplicated(keys)])] = True
    return pieces.filter(is_candidate), pieces.filter(
        ~is_candidate & ~_is_complete(pieces)
    )


def _is_duplicated(keys: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def _is_complete(pieces: pa.RecordBatch) -> np.ndarray:
    return pieces["is_complete"].to_numpy(zero_copy_only=False)


def _sort_and_deduplicate(pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Sort pieces by `doc_id, start` and drop the duplicates caused by repeated input rows."""
    ordered = pieces.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    key_changed = (np.diff(ordered["doc_id"].to_numpy()) != 0) | (
        np.diff(ordered["start"].to_numpy()) != 0
    )
    return ordered.filter(np.append(True, key_changed))


def _build_result_batch(
    shard: Shard, starts: np.ndarray, stops: np.ndarray, keys: np.ndarray | None = None
) -> pa.RecordBatch:
    """Build one row per window run: an unresolved piece if `keys` is given, otherwise a repeated span."""
    (doc_ids, doc_offsets), ends = shard.origins(starts), stops + shard.window - 1
    if keys is None:
        keys = contents = [None] * len(starts)
    else:
        contents = [
            shard.data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
    locations = {
        "doc_id": doc_ids,
        "start": doc_offsets,
        "end": doc_offsets + ends - starts,
    }
    return pa.record_batch(
        locations
        | {
            "key": pa.array(keys, pa.int64()),
            "content": pa.array(contents, pa.binary()),
        }
    )
