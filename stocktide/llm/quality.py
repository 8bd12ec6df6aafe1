"""Compression-based text quality classifier.

One Zstandard dictionary is trained on good text and one on bad. Text that compresses better with the good dictionary
is more likely to be good, and logistic regression maps the normalised size difference to a probability.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, length, xxhash64

from stocktide.llm.batches import encode_utf8, values

BAD, GOOD = 0, 1

# Long texts compress mostly through back-references to themselves. Short segments force reliance on the dictionary.
SEGMENT_BYTES = 256

_COMPRESSION_LEVEL = 3
_FEWEST_TRAINABLE_BYTES = 4096
_SMALLEST_DICTIONARY = 512


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionaries for bad and good text, and calibration weights for the output of `_extract_features`."""

    dictionaries: tuple[bytes, bytes]
    weights: tuple[float, ...]

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is good. Null and empty texts get the intercept-only score."""

        @arrow_udf("double")
        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(
                    (
                        _extract_features(values(texts), self.dictionaries)
                        * self.weights
                    ).sum(axis=1)
                )
            )

        return score_batch(encode_utf8(text))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 4000,
    sample_bytes: int = 8 << 20,
    dictionary_bytes: int = 110 << 10,
) -> QualityModel:
    """Fit a model on `doc_id, text` documents and `doc_id, quality` labels. Labels other than 0 and 1 are ignored.

    Each class contributes a deterministic random sample of full texts, capped at `sample_rows` rows and `sample_bytes`
    total bytes. Calibration uses out-of-fold features, and duplicate rows count once. With no labelled text, all scores
    are 0.5. With only one class, all scores are biased towards that class.
    """
    samples = _sample_texts(documents, labels, sample_rows, sample_bytes)
    features, classes = [], []
    for fold in (0, 1):
        dictionaries = _train_dictionaries(
            [texts[1 - fold :: 2] for texts in samples], dictionary_bytes
        )
        for quality, texts in enumerate(samples):
            features.append(_extract_features(texts[fold::2], dictionaries))
            classes += [quality] * len(features[-1])
    weights = _fit_platt_scaling(np.concatenate(features), np.array(classes))
    return QualityModel(_train_dictionaries(samples, dictionary_bytes), tuple(weights))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id, score, predicted` for each row, where `predicted` is 1 if the score is at least 0.5.

    Texts are never truncated, duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    scored = documents.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def filter_by_quality(
    documents: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows of `documents` whose text scores at least `min_score`."""
    return documents.filter(model.score("text") >= min_score)


def _sample_texts(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> list[list[bytes]]:
    """Sample texts for each class. Ids are sampled first, so only the selected texts are processed, and only once."""
    matched_labels = (
        labels.select("doc_id", "quality")
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .distinct()
    )
    hash_order = [xxhash64("doc_id"), "doc_id"]
    bad, good = (
        matched_labels.filter(col("quality") == quality)
        .orderBy(*hash_order)
        .limit(max_rows)
        for quality in (BAD, GOOD)
    )
    candidates = documents.select("doc_id", encode_utf8("text").alias("text")).join(
        broadcast(bad.union(good)), "doc_id"
    )
    eligible = candidates.filter(length("text") <= max_bytes).distinct()
    cumulative_bytes = F.sum(length("text")).over(
        Window.partitionBy("quality").orderBy(*hash_order, "text")
    )
    sample = (
        eligible.select(cumulative_bytes.alias("so_far"), "text", "quality")
        .filter(col("so_far") <= max_bytes)
        .collect()
    )
    return [
        [bytes(row.text) for row in sorted(sample) if row.quality == quality]
        for quality in (BAD, GOOD)
    ]


def _split_into_segments(text: bytes) -> Iterator[bytes]:
    return (
        text[start : start + SEGMENT_BYTES]
        for start in range(0, len(text), SEGMENT_BYTES)
    )


def _train_dictionaries(
    samples: Sequence[list[bytes]], size: int
) -> tuple[bytes, bytes]:
    """Train one dictionary per class, using the same size to avoid bias towards the class with more text.

    Lines common to both classes, such as boilerplate, are removed as they would favour whichever dictionary held them.
    """
    lines = [[text.splitlines(keepends=True) for text in texts] for texts in samples]
    common_lines = set.intersection(
        *({line.strip() for text in texts for line in text} for texts in lines)
    )
    samples = [
        [
            b"".join(line for line in text if line.strip() not in common_lines)
            for text in texts
        ]
        for texts in lines
    ]
    size = min(len(_train_dictionary(texts, size)) for texts in samples)
    return _train_dictionary(samples[BAD], size), _train_dictionary(samples[GOOD], size)


def _train_dictionary(texts: list[bytes], size: int) -> bytes:
    """Train a Zstandard dictionary. The trainer rejects very small samples, so segments are repeated as needed."""
    segments = [
        segment for text in texts for segment in _split_into_segments(text)
    ] or [bytes(SEGMENT_BYTES)]
    total_bytes = sum(map(len, segments))
    repeated = segments * -(-_FEWEST_TRAINABLE_BYTES // total_bytes)
    size = max(min(size, total_bytes), _SMALLEST_DICTIONARY)
    return zstandard.train_dictionary(
        size, repeated, k=64, d=6, level=_COMPRESSION_LEVEL, split_point=1.0
    ).as_bytes()


def _extract_features(
    texts: Iterable[bytes], dictionaries: tuple[bytes, bytes]
) -> np.ndarray:
    """Return each text's normalised difference in compressed size, log compression ratio and intercept term.

    Repetitive text compresses well without either dictionary, so the ratio helps the calibration interpret a small
    difference. Both features are smoothed towards zero for short texts, which provide little evidence.
    """
    compressors = [
        zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, zstandard.ZstdCompressionDict(data), write_dict_id=False
        ).compress
        for data in dictionaries
    ]
    sizes = [
        [
            len(text),
            *(
                sum(map(len, map(compress, _split_into_segments(text))))
                for compress in compressors
            ),
        ]
        for text in texts
    ]
    raw_size, size_with_bad, size_with_good = (
        np.reshape(sizes, (-1, 3)).T + SEGMENT_BYTES / 4
    )
    difference = (size_with_bad - size_with_good) / (size_with_bad + size_with_good)
    return np.column_stack(
        [difference, np.log(size_with_good / raw_size), np.ones_like(raw_size)]
    )


def _fit_platt_scaling(features: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Fit logistic regression with Platt's (1999) smoothed targets, which keep weights finite for separable classes."""
    num_good = classes.sum()
    num_bad = len(classes) - classes.sum()
    targets = np.where(
        classes == GOOD, (num_good + 1) / (num_good + 2), 1 / (num_bad + 2)
    )
    ridge = 1e-6 * np.eye(features.shape[1])

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + weights @ ridge @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    while True:
        scores = _sigmoid(features @ weights)
        hessian = features.T * (scores * (1 - scores)) @ features + ridge
        step = np.linalg.solve(
            hessian, features.T @ (targets - scores) - ridge @ weights
        )
        next_weights = min(
            (weights + step / 2**halvings for halvings in range(12)), key=loss
        )
        if loss(next_weights) > loss(weights) - 1e-9:
            return weights
        weights = next_weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
