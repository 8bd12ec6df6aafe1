"""Distributed SentencePiece encoding and decoding.

Texts are split into words at boundaries that no piece can cross, and each distinct word in the corpus is segmented
once, in `piece_lattice`. Token ids for a bounded number of the most frequent words are broadcast. Ids for the remaining
words are joined to the documents that contain them, with salting for frequent long words. This avoids hot keys and
avoids shuffling one row per word occurrence.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from operator import eq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    lit,
    log2,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from stocktide.llm.batches import batch_by_size, lengths_to_offsets, encode_utf8, values
from stocktide.llm.piece_lattice import (
    SHORT_WORD_BYTES,
    SPAN_CHARS,
    segment_words,
    word_key,
)
from stocktide.llm.piece_model import PieceModel, TextRules
from stocktide.operators.partitioning import column, repartition_small_output
from stocktide.session import task_count
from stocktide.sources.scratch import materialize, temporary_tables

MAX_BROADCAST_WORDS = 1 << 19

_SLICE_SIZE = 1 << 21
_COUNT_BATCH_SIZE = 1 << 19


def encode_pieces(
    documents: DataFrame,
    model: PieceModel,
    verify: bool = False,
    shared_words: int = MAX_BROADCAST_WORDS,
    stretch: int = SPAN_CHARS,
) -> DataFrame:
    """Replace the `text` column of `documents` with its SentencePiece `token_ids`.

    If `verify` is set, the ids are also decoded, and `round_trips` indicates whether the result matches the text. At
    most `shared_words` short words are broadcast, and words longer than `stretch` characters are segmented in spans of
    that length. Neither setting affects the result.

    Null and empty texts produce no ids, and invalid UTF-8 is treated as U+FFFD. Duplicate rows are preserved regardless
    of `doc_id`, and existing columns with the same names as the output columns are replaced. Texts and words are never
    truncated, and empty input returns no rows.
    """
    spark, rules = documents.sparkSession, model.rules
    new_fields = StructType.fromDDL(
        "token_ids array<int>" + (", round_trips boolean" if verify else "")
    )
    passthrough_cols = [
        column(name) for name in documents.drop("text", *new_fields.names).columns
    ]
    # Hash collisions on `owner` are harmless: the colliding rows just share a word list.
    keyed = documents.select(
        xxhash64("doc_id", "text").alias("owner"),
        struct(*passthrough_cols).alias("others"),
        encode_utf8(make_valid_utf8("text")).alias("text"),
    )
    with temporary_tables(spark) as materialize_temp:
        counts = keyed.select("text").mapInArrow(
            partial(_count_words, rules), "word string, n long"
        )
        words = materialize_temp(
            repartition_small_output(counts.groupBy("word").agg(F.sum("n").alias("n"))),
            "words",
        )
        lexicon = materialize_temp(
            segment_words(words, model, materialize_temp, stretch), "lexicon"
        )
        is_frequent = _is_frequent_word(lexicon, shared_words)
        shared = spark.sparkContext.broadcast(
            lexicon.filter(is_frequent).select("key", "ids").toArrow().combine_chunks()
        )
        doc_words = keyed.select("owner", "text").mapInArrow(
            partial(_emit_rare_words, rules, shared), "owner long, word string"
        )
        encoded_words = join_token_ids(
            doc_words, lexicon.filter(~is_frequent)
        ).repartition("owner")
        words_by_doc = encoded_words.groupBy("owner").agg(
            collect_set(struct("word", "ids")).alias("rare")
        )
        rare_words = materialize(words_by_doc, "rare")
    joined = (
        keyed.withColumn("text", _compress_text("text"))
        .join(rare_words, "owner", "left")
        .drop("owner")
    )
    schema = StructType([keyed.schema["others"], *new_fields])
    return joined.mapInArrow(
        partial(_encode_batches, rules, shared, verify), schema
    ).select("others.*", *new_fields.names)


def decode_pieces(token_ids: Column | str, model: PieceModel) -> Column:
    """Decode token ids to text, matching SentencePiece.

    Control ids are dropped, and null or out-of-vocabulary ids are treated as unknown. Invalid UTF-8 is replaced with
    U+FFFD. A null list decodes to an empty string.
    """
    rules = model.rules

    @arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        sizes = id_lists.value_lengths().fill_null(0).to_numpy()
        return pa.array(
            (
                text
                for row_slice in _iter_row_slices(sizes)
                for text in _decode_token_ids(rules, id_lists[row_slice])
            ),
            pa.binary(),
        )

    ids = col(token_ids) if isinstance(token_ids, str) else token_ids
    return make_valid_utf8(decode_batch(ids).cast("string"))


def join_token_ids(doc_words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Join `owner, word` rows to a `key, n, ids` lexicon and return `owner, word, ids`.

    To limit skew, each word gets one salt bucket for every task that its `n` occurrences would fill.
    """
    words_per_task = (lexicon.agg(F.sum("n")).first()[0] or 0) // task_count(
        doc_words.sparkSession
    ) + 1
    with_salt_counts = lexicon.withColumn("parts", ceil(col("n") / words_per_task))
    # Safe to broadcast: each hot key exceeds one task's share, so there are fewer hot keys than tasks.
    hot_keys = broadcast(with_salt_counts.filter("parts > 1").select("key", "parts"))
    keyed = doc_words.withColumn("key", word_key("word")).join(hot_keys, "key", "left")
    salted = keyed.withColumn("salt", coalesce(pmod("owner", "parts"), lit(0)))
    salted_lexicon = with_salt_counts.select(
        "key", "ids", explode(sequence(lit(0), col("parts") - 1)).alias("salt")
    )
    return salted.join(salted_lexicon, ["key", "salt"]).select("owner", "word", "ids")


def _is_frequent_word(lexicon: DataFrame, limit: int) -> Column:
    """Return a predicate matching at most `limit` of the most frequent short words."""
    is_short = octet_length("key") <= SHORT_WORD_BYTES
    frequency_bucket = floor(4 * log2("n"))
    histogram = lexicon.filter(is_short).groupBy(frequency_bucket).count().collect()
    for bucket, count in sorted(histogram, reverse=True):
        limit -= count
        if limit < 0:
            return is_short & (frequency_bucket > bucket)
    return is_short


def _compress_text(text: str) -> Column:
    """Compress text for its only shuffle. Zstandard output is a third smaller than that of Spark's default codec."""

    @arrow_udf("binary")
    def compress_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(zstandard.ZstdCompressor().compress, values(texts)), pa.binary()
        )

    return compress_batch(text)


def _iter_row_slices(sizes: Iterable[int]) -> Iterator[slice]:
    """Yield row slices small enough to process as one batch."""
    offsets = lengths_to_offsets(sizes)[:-1]
    slice_starts = np.unique(offsets // _SLICE_SIZE, return_index=True)[1]
    return (
        slice(*bounds) for bounds in pairwise([*slice_starts.tolist(), len(offsets)])
    )


def _split_words(
    rules: TextRules, texts: Iterable[bytes]
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into words and return a flat word array with each text's offsets into it."""
    normalized = [rules.normalize(text) for text in texts]
    data = b"".join(normalized)
    text_offsets = lengths_to_offsets([len(text) for text in normalized])
    is_boundary = np.ones(len(data) + 1, bool)
    if data:
        is_boundary[1:-1] = ~rules.joinable[
            np.ndarray(len(data) - 1, ">u2", data, strides=1)
        ]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words.dictionary_encode(), boundaries.searchsorted(text_offsets)


def _iter_text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in _iter_row_slices(
                pc.binary_length(batch["text"]).to_numpy()
            )
        )


def _count_words(
    rules: TextRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, _ = _split_words(rules, values(batch["text"]))
        return pa.record_batch(
            {"word": words.dictionary, "n": np.bincount(words.indices)}
        )

    for counts in batch_by_size(
        map(count_batch, _iter_text_slices(batches)), len, _COUNT_BATCH_SIZE
    ):
        totals = (
            pa.Table.from_batches(counts)
            .group_by("word", use_threads=False)
            .aggregate([("n", "sum")])
        )
        yield from totals.rename_columns({"n_sum": "n"}).select(
            ["word", "n"]
        ).to_batches()


def _emit_rare_words(
    rules: TextRules, shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _iter_text_slices(batches):
        words, offsets = _split_words(rules, values(batch["text"]))
        is_rare = np.ones(len(words.dictionary), bool)
        is_rare[
            pc.index_in(shared.value["key"], words.dictionary).drop_null().to_numpy()
        ] = False
        word_indices = words.indices.to_numpy()
        rare_positions = np.flatnonzero(is_rare[word_indices])
        unique_pairs = np.unique(
            (offsets.searchsorted(rare_positions, side="right") - 1) << 32
            | word_indices[rare_positions]
        )
        row_indices = unique_pairs >> 32
        rare_word_indices = unique_pairs & 0xFFFFFFFF
        yield pa.record_batch(
            {
                "owner": batch["owner"].take(row_indices),
                "word": words.dictionary.take(rare_word_indices),
            }
        )


def _encode_batches(
    rules: TextRules, shared: Broadcast, verify: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    decompress = zstandard.ZstdDecompressor().decompress
    for input_batch in batches:
        for row_slice in _iter_row_slices(
            [zstandard.frame_content_size(text) for text in values(input_batch["text"])]
        ):
            batch = input_batch[row_slice]
            texts = list(map(decompress, values(batch["text"])))
            ids = _lookup_token_ids(rules, texts, shared.value, batch["rare"].flatten())
            checks = (
                {"round_trips": list(map(eq, _decode_token_ids(rules, ids), texts))}
                if verify
                else {}
            )
            yield pa.record_batch(
                {"others": batch["others"], "token_ids": ids, **checks}
            )


def _lookup_token_ids(
    rules: TextRules, texts: list[bytes], shared: pa.Table, rare_entries: pa.StructArray
) -> pa.ListArray:
    (words, offsets), (rare_words, rare_ids) = (
        _split_words(rules, texts),
        rare_entries.flatten(),
    )
    frequent_entries = shared.filter(pc.is_in(shared["key"], words.dictionary))
    lookup_indices = pc.index_in(
        words.dictionary,
        pa.concat_arrays([*frequent_entries["key"].chunks, rare_words]),
    )
    lookup_ids = pa.concat_arrays(
        [*frequent_entries["ids"].cast(rare_ids.type).chunks, rare_ids]
    )
    ids_by_word = lookup_ids.take(lookup_indices).take(words.indices)
    return _collapse_unknown_runs(
        ids_by_word.flatten().to_numpy(),
        ids_by_word.offsets.to_numpy()[offsets],
        rules.unknown_id,
    )


def _collapse_unknown_runs(
    ids: np.ndarray, offsets: np.ndarray, unknown_id: int
) -> pa.ListArray:
    """Return each text's token ids, collapsing consecutive unknown ids into one."""
    unknown_positions = np.flatnonzero(ids == unknown_id)
    drop_positions = np.setdiff1d(
        unknown_positions[1:][np.diff(unknown_positions) == 1], offsets
    )
    return pa.ListArray.from_arrays(
        offsets - drop_positions.searchsorted(offsets), np.delete(ids, drop_positions)
    )


def _decode_token_ids(rules: TextRules, id_lists: pa.ListArray) -> Iterator[bytes]:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(rules.spellings)), ids, rules.unknown_id)
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    control_positions = np.flatnonzero(rules.is_control[ids])
    ids = np.delete(ids, control_positions)
    offsets = offsets - control_positions.searchsorted(offsets)
    texts = pc.binary_join(
        pa.ListArray.from_arrays(offsets, rules.spellings.take(ids)), b""
    )
    for text, start in zip(values(texts), offsets):
        yield (
            text[1:]
            if text and rules.adds_space and rules.starts_word[ids[start]]
            else text
        )
