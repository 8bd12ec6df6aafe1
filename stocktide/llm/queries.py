"""Queries that run the corpus operators with production settings. Each takes `(spark, data_dir)`.

`data_dir` contains the Parquet tables `documents` (`doc_id, text, lang, source, n_chars`),
`labels` (`doc_id, quality`), `embeddings` (`vec_id, embedding`) and `pages` (`page_id, url, html`).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, sha2, size

from stocktide.errors import InputError
from stocktide.llm.batches import use_small_batches
from stocktide.llm.embedding_dedup import find_near_duplicate_vectors
from stocktide.llm.main_text import extract_main_text
from stocktide.llm.mixing import (
    MixPlan,
    assign_cyclic_weights,
    plan_mix,
    count_sampled_words,
)
from stocktide.llm.packing import pack_pieces, tokenize_documents
from stocktide.llm.piece_model import load_piece_model
from stocktide.llm.pieces import encode_pieces
from stocktide.llm.quality import QualityModel, fit_quality_model, score_quality
from stocktide.llm.repeats import annotate_repeated_spans
from stocktide.llm.simhash import cluster_by_simhash
from stocktide.llm.top_k import top_inner_products
from stocktide.llm.vectors import quantize_strict

SOURCE_WEIGHTS = (5, 2, 1)
PIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's number of links at cosine similarity >= 0.95, its connected component and a keep flag."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document, with source weights cycling through 5, 2 and 1."""
    return count_sampled_words(
        plan_weighted_mix(read_table(spark, data_dir, "documents"))
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its cluster at Hamming distance <= 2."""
    clusters = cluster_by_simhash(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's spans of 100+ bytes that duplicate earlier text, and hash the remaining text."""
    annotated = annotate_repeated_spans(
        read_table(spark, data_dir, "documents"), window=100
    )
    return annotated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def piece_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to the original text."""
    use_small_batches(spark)
    model = load_piece_model(piece_model_path(tokenizer_dir))
    encoded = encode_pieces(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        model,
        verify=True,
    )
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


def nearest_by_inner_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th vector, with components quantised to 1/64 steps."""
    embeddings = read_table(spark, data_dir, "embeddings").filter(
        col("vec_id").isNotNull()
    )
    vectors = embeddings.select(
        "vec_id", quantize_strict("embedding", 64, "vec_id").alias("embedding")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model trained with a third of the labels held out."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_quality(documents, train_quality_model(documents, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and token id checksum."""
    documents = read_table(spark, data_dir, "documents")
    tokenizer = tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    packed = pack_pieces(
        tokenize_documents(documents, tokenizer, end_id=1, capacity=2048), capacity=2048
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate matching the third of documents held out for classifier evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def train_quality_model(documents: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels in `data_dir`, excluding the held-out set."""
    return fit_quality_model(
        documents,
        read_table(documents.sparkSession, data_dir, "labels").filter(~is_held_out()),
    )


def plan_weighted_mix(documents: DataFrame) -> MixPlan:
    """Plan a weighted mix the same size as the corpus, with at most three epochs per source."""
    return plan_mix(
        documents,
        assign_cyclic_weights(documents, SOURCE_WEIGHTS),
        share=1.0,
        max_epochs=3,
    )


def piece_model_path(tokenizer_dir: str | None = None) -> str:
    return tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a file in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise InputError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(directory, name)
