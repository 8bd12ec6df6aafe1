"""Pipeline from raw documents to training tokens: quality filtering, two deduplication passes, mixing and tokenization.

Each stage is a function of `(spark, docs, sf_dir)`. All but the last return the `documents` schema. Every stage
processes texts without truncation, preserves extra columns of any name, and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from stocktide.llm.batches import use_small_batches
from stocktide.llm.mixing import build_mixed_documents
from stocktide.llm.piece_model import load_piece_model
from stocktide.llm.pieces import encode_pieces
from stocktide.llm.quality import filter_by_quality
from stocktide.llm.queries import (
    piece_model_path,
    train_quality_model,
    read_table,
    plan_weighted_mix,
)
from stocktide.llm.repeats import remove_repeated_spans
from stocktide.llm.simhash import drop_near_duplicates
from stocktide.llm.stored_order import add_storage_row_number
from stocktide.sources.scratch import materialize, temporary_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the compression classifier rejects.

    Null and empty texts are scored as providing no evidence, and duplicate rows get the same classification.
    """
    return filter_by_quality(docs, train_quality_model(docs, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates.

    Null and empty texts form one cluster, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate spans of 100 bytes or more, keeping the first occurrence.

    Documents that become empty are dropped. Null and already empty texts pass through unchanged.
    """
    return _with_char_count(remove_repeated_spans(docs, window=100))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target proportion; upsampled documents keep their ids.

    Rows are returned in training order, and every contiguous range approximates the target proportions.
    Texts without words are never sampled, null is treated as a regular source, and duplicate input rows count once.
    """
    return _with_char_count(build_mixed_documents(docs, plan_weighted_mix(docs)))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ids. Null and empty texts have no tokens; duplicate rows are kept.

    Encoding shuffles the rows, so `mix_position` records their original storage order, starting at 1.
    """
    use_small_batches(spark)
    encoded_df = encode_pieces(
        add_storage_row_number(docs, "mix_position"),
        load_piece_model(piece_model_path()),
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_tokens),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with temporary_tables(spark) as materialize_temp:
        for name, stage in STAGES[:-1]:
            docs = materialize_temp(stage(spark, docs, sf_dir), name)
        name, stage = STAGES[-1]
        return materialize(stage(spark, docs, sf_dir), name)


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))
