"""Pack tokenized documents into fixed-length training sequences with little padding and few splits.

Spark builds a histogram of piece lengths, and `cutting_stock` turns it into packing patterns. The pieces of each length
are then ranked and assigned in order to that length's positions in the patterns. No pairwise comparison is needed.

Token ids are stored in `token_ids`, a binary column of little-endian uint32 values, the format training loaders read.
"""

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from stocktide.errors import InputError
from stocktide.functions.numbers import integer_divide
from stocktide.llm.batches import lengths_to_offsets
from stocktide.llm.cutting_stock import Pattern, solve_integer_patterns
from stocktide.llm.word_tokens import TextEncoder
from stocktide.operators.partitioning import repartition_small_output
from stocktide.session import task_count
from stocktide.sources.scratch import materialize

ID_BYTES = 4
_TEXT_BATCH_BYTES = 8 << 20
_SHARDS_PER_TASK = 4
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, token_ids binary"
)
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "n_pieces",
    "origin",
    "side_by_side",
    "stride",
)


def tokenize_documents(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the result into pieces of at most `capacity` tokens.

    Returns `doc_id, start, length, doc_tokens, token_ids`.

    `tokenizer_path` points to a `tokenizers` file, which only needs to exist on the driver. A null or empty text yields
    just `end_id`, and a long text yields as many pieces as needed. Duplicate rows and rows with a null `doc_id` are kept.
    Columns other than `doc_id` and `text` are ignored.
    """
    # Workers reuse a broadcast value across tasks, which preserves the encoder's word cache.
    encoder = documents.sparkSession.sparkContext.broadcast(
        TextEncoder(Path(tokenizer_path).read_text("utf-8"))
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sub_batch_ids = (
                pc.binary_length(batch["text"]).to_numpy().cumsum() // _TEXT_BATCH_BYTES
            )
            for offset, count in zip(
                *np.unique(sub_batch_ids, return_index=True, return_counts=True)[1:]
            ):
                sub_batch = batch.slice(offset, count)
                yield _chunk_token_ids(
                    sub_batch["doc_id"],
                    encoder.value.encode(sub_batch["text"]),
                    end_id,
                    capacity,
                )

    texts = documents.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    return texts.mapInArrow(tokenize, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, cut_cost: float = 20
) -> DataFrame:
    """Assign each piece from `tokenize_documents` a `sequence_id` and an `offset` within it, both contiguous from 0.

    `cut_cost` is the cost of one extra document split, measured in padding tokens. Pieces that fit no pattern with less
    padding than that are concatenated after the patterns, and a piece that crosses a sequence boundary is split into
    two rows. As a result, only the last sequence can have more than `cut_cost` padding tokens, regardless of the piece
    lengths. With `cut_cost` set to `capacity` squared, no piece is ever split.

    Pieces of equal length are ranked by a hash of `doc_id` and `start`, so the layout is the same on any cluster.
    Duplicate rows are each packed, and empty input returns no rows. Adjacent sequences share a pattern, so
    shuffle them before training.
    """
    piece_hash = xxhash64("doc_id", "start")
    shard_bits = (_SHARDS_PER_TASK * task_count(pieces.sparkSession)).bit_length()
    projected = pieces.select("doc_id", "start", "length", "doc_tokens", "token_ids")
    # Shard by hash range (`lane`) to spread out skewed lengths without changing the ranks.
    sharded = materialize(projected, "pieces").withColumn(
        "lane", shiftright(piece_hash, 64 - shard_bits)
    )
    shard_counts = materialize(
        repartition_small_output(
            sharded.groupBy("length", "lane").agg(F.count("*").alias("n"))
        ),
        "lengths",
    )
    histogram = Counter(dict(shard_counts.groupBy("length").agg(F.sum("n")).collect()))
    if not all(0 < length <= capacity for length in histogram):
        raise InputError(f"A piece must have 1 to {capacity} tokens.")

    placements = _plan_placements(
        histogram, solve_integer_patterns(histogram, capacity, cut_cost), capacity
    )
    shard_offset = F.sum("n").over(Window.partitionBy("length").orderBy("lane")) - col(
        "n"
    )
    rank_in_shard = row_number().over(
        Window.partitionBy("length", "lane").orderBy(piece_hash, *projected.columns)
    )
    ranked = sharded.withColumn("in_lane", rank_in_shard).join(
        shard_counts.withColumn("earlier", shard_offset), ["length", "lane"]
    )
    rank_in_run = col("earlier") + col("in_lane") - 1 - col("first_rank")
    joined = ranked.join(
        broadcast(pieces.sparkSession.createDataFrame(placements)), "length"
    )
    offset_in_run = integer_divide(rank_in_run, col("side_by_side")) * col(
        "stride"
    ) + rank_in_run % col("side_by_side") * col("length")
    return _split_at_sequence_boundaries(
        joined.filter((rank_in_run >= 0) & (rank_in_run < col("n_pieces"))),
        col("origin") + offset_in_run,
        capacity,
    )


def build_packed_sequences(
    packed_pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Build one row per sequence from `pack_pieces`: `n_tokens`, padded `token_ids`, and `pieces` for an attention mask.

    Each sequence is padded to `capacity` with `pad_id`, unless its length is a power of two.
    """
    metadata_cols = ("offset", "doc_id", "start", "length")
    parts = sort_array(collect_list(struct(*metadata_cols, "token_ids"))).alias("parts")
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        capacity - col("n_tokens")
    )
    padding = substring(
        lit(pad_id.to_bytes(ID_BYTES, "little") * capacity), 1, pad_length * ID_BYTES
    )
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    pieces = transform("parts", lambda part: part.dropFields("token_ids")).alias(
        "pieces"
    )
    return sequences.select(
        "sequence_id", "n_tokens", concat(token_ids, padding).alias("token_ids"), pieces
    )


def _chunk_token_ids(
    doc_ids: pa.Array, encoded: pa.LargeListArray, end_id: int, capacity: int
) -> pa.RecordBatch:
    sizes = encoded.value_lengths().to_numpy()
    ids = np.insert(encoded.flatten().to_numpy(), sizes.cumsum(), end_id).astype(
        "<u4", copy=False
    )
    sizes = sizes + 1
    n_pieces = -(-sizes // capacity)
    doc_indices = np.arange(len(sizes)).repeat(n_pieces)
    starts = (
        np.arange(len(doc_indices)) - lengths_to_offsets(n_pieces)[doc_indices]
    ) * capacity
    lengths = np.minimum(sizes[doc_indices] - starts, capacity)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * ID_BYTES),
        pa.py_buffer(ids),
    ]
    token_ids = pa.Array.from_buffers(
        pa.large_binary(), len(doc_indices), buffers
    ).cast(pa.binary())
    metadata = {
        "doc_id": doc_ids.take(doc_indices),
        "start": starts,
        "length": lengths,
        "doc_tokens": sizes[doc_indices],
    }
    return pa.record_batch(metadata | {"token_ids": token_ids})


def _plan_placements(
    histogram: Counter[int], patterns: Counter[Pattern], capacity: int
) -> pa.Table:
    """Return the position of each run of equal-length pieces in the concatenation of all sequences.

    A run is laid out in groups of `side_by_side` adjacent pieces, starting at token `origin` and spaced `stride` tokens
    apart. The size of the table depends only on `capacity`.
    """
    runs, placed_counts, end = [], Counter(), 0
    for pattern, n_sequences in sorted(patterns.items(), reverse=True):
        origin, end = end, end + n_sequences * capacity
        for length, count in Counter(pattern).items():
            runs.append(
                (
                    length,
                    placed_counts[length],
                    n_sequences * count,
                    origin,
                    count,
                    capacity,
                )
            )
            placed_counts[length] += n_sequences * count
            origin += length * count
    for length, n_remaining in sorted(
        (histogram - placed_counts).items(), reverse=True
    ):
        runs.append((length, placed_counts[length], n_remaining, end, 1, length))
        end += length * n_remaining
    return pa.table(
        list(np.array(runs, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T),
        _PLACEMENT_COLUMNS,
    )


def _split_at_sequence_boundaries(
    pieces: DataFrame, position: Column, capacity: int
) -> DataFrame:
    """Split pieces at sequence boundaries, given their start `position` in the concatenation of all sequences."""
    begin = col("position")
    end = col("position") + col("length")
    sequence_ids = sequence(
        integer_divide(begin, lit(capacity)), integer_divide(end - 1, lit(capacity))
    )
    sequence_start = col("sequence_id") * capacity
    offset_in_piece = greatest(begin, sequence_start) - begin
    length = least(end, sequence_start + capacity) - begin - offset_in_piece
    return (
        pieces.withColumn("position", position)
        .withColumn("sequence_id", explode(sequence_ids))
        .select(
            "doc_id",
            (col("start") + offset_in_piece).alias("start"),
            length.alias("length"),
            "doc_tokens",
            substring(
                "token_ids", offset_in_piece * ID_BYTES + 1, length * ID_BYTES
            ).alias("token_ids"),
            "sequence_id",
            (begin + offset_in_piece - sequence_start).alias("offset"),
        )
    )
