"""Near-duplicate document detection with SimHash fingerprints (Charikar 2002)."""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col

from stocktide.llm.batches import encode_utf8, values
from stocktide.llm.components import connected_components
from stocktide.llm.gray_index import LEAF_SIZE, link_similar_fingerprints
from stocktide.operators.partitioning import join_salted
from stocktide.sources.scratch import materialize, temporary_tables

HASH_SEED = 42

# The largest batch whose per-bit counts are guaranteed to fit in uint16.
_SHINGLE_BATCH_SIZE = 65_535


def cluster_by_simhash(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id, fingerprint, component_id` for each `doc_id, text` row.

    Fingerprints within Hamming distance `max_distance` are linked, with no false negatives. `component_id` is the
    smallest `doc_id` in the connected component. Fingerprints are deduplicated before indexing.

    Null and blank texts get fingerprint 0, which is matched like any other. Duplicate rows get identical results, and
    rows with a null `doc_id` are dropped.
    """
    valid_docs = documents.filter(col("doc_id").isNotNull())
    hashed = valid_docs.select(
        col("doc_id").cast("long"), simhash("text", shingle_words).alias("fingerprint")
    )
    hashed = materialize(hashed, "fingerprints")
    nodes = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    with temporary_tables(documents.sparkSession) as materialize_temp:
        components = connected_components(
            link_similar_fingerprints(nodes, max_distance, leaf_size, materialize_temp)
        )
    labels = nodes.join(components, "node", "left").withColumn(
        "component_id", coalesce("root", "node")
    )
    return join_salted(hashed, labels, ["fingerprint"], "doc_id").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row with the smallest `doc_id` from each `cluster_by_simhash` cluster, preserving all columns."""
    clusters = cluster_by_simhash(documents, shingle_words, max_distance)
    canonical_ids = clusters.filter(col("doc_id") == col("component_id")).select(
        "doc_id"
    )
    return documents.join(canonical_ids, "doc_id", "left_semi").dropDuplicates(
        ["doc_id"]
    )


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of `text`. A bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Text is tokenized on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a shingle is counted.
    Text with fewer than `shingle_words` words is treated as a single shingle.
    """

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        fingerprints = b"".join(
            _compute_fingerprint(text.lower().split(), shingle_words)
            for text in values(texts)
        )
        return pa.array(np.frombuffer(fingerprints, ">i8").astype(np.int64))

    return simhash_udf(encode_utf8(text))


def _compute_fingerprint(words: list[bytes], shingle_words: int) -> bytes:
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        shingles = zip(
            *(
                words[start : start + _SHINGLE_BATCH_SIZE]
                for start in range(offset, offset + width)
            )
        )
        digests = b"".join(
            [
                xxhash.xxh64_digest(shingle, HASH_SEED)
                for shingle in map(b" ".join, shingles)
            ]
        )
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > num_shingles).tobytes()
