import math
import random
from operator import mul

import pytest
import zstandard

from stocktide.llm.quality import fit_quality_model, filter_by_quality, score_quality
from tests.llm.support import make_dataframe, generate_text

LABEL_SCHEMA = "doc_id long, quality int"


def make_synthetic_text(doc_id):
    """Generate a document's text, corrupting every fourth document in one of three ways."""
    words = generate_text(doc_id, random.Random(doc_id).randint(60, 300)).split()
    corrupted_texts = [
        "!! ".join(words).upper(),
        "### ".join(words),
        " ".join(words[:1] * len(words)),
    ]
    return " ".join(words) if doc_id % 4 else corrupted_texts[doc_id % 3]


def make_corpus(spark, ids):
    documents = make_dataframe(
        spark, [(doc_id, make_synthetic_text(doc_id)) for doc_id in ids]
    )
    return documents, make_dataframe(
        spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in ids], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(*make_corpus(spark, range(200)))


def test_classifies_unseen_documents(spark, model):
    documents, _ = make_corpus(spark, range(1000, 1200))
    actual = score_quality(documents, model).collect()
    assert all(
        row.predicted == (row.doc_id % 4 > 0) == (row.score >= 0.5) for row in actual
    )
    filtered_df = filter_by_quality(documents, model)
    assert filtered_df.columns == documents.columns and filtered_df.count() == 150


def test_scores_match_reference_computed_from_dictionaries(spark, model):
    def compressed_size(text, dictionary):
        compress = zstandard.ZstdCompressor(
            3, zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
        ).compress
        return 64 + sum(
            len(compress(text[start : start + 256]))
            for start in range(0, len(text), 256)
        )

    for doc_id, score, _ in score_quality(
        make_corpus(spark, range(1000, 1020))[0], model
    ).collect():
        text = make_synthetic_text(doc_id).encode()
        bad_size, good_size = (
            compressed_size(text, dictionary) for dictionary in model.dictionaries
        )
        features = [
            (bad_size - good_size) / (bad_size + good_size),
            math.log(good_size / (64 + len(text))),
            1,
        ]
        assert score == pytest.approx(
            1 / (1 + math.exp(-sum(map(mul, features, model.weights))))
        )


def test_scoring_handles_edge_cases_and_uses_full_text(spark, model):
    corrupted = generate_text(1, 2000) + "### ".join(generate_text(2, 100_000).split())
    rows = [
        (1, None),
        (2, ""),
        (3, "\x00"),
        (4, generate_text(1, 100_000)),
        (5, corrupted),
        (5, corrupted),
        (None, "x"),
    ]
    actual = score_quality(make_dataframe(spark, rows), model).collect()
    scores = {row.doc_id: row.score for row in actual}
    assert len(actual) == 7 and all(
        0 <= row.score == scores[row.doc_id] <= 1 for row in actual
    )
    assert scores[1] == scores[2] and scores[5] < 0.5 < scores[4]


def test_model_is_independent_of_row_order_and_duplicates(spark, model):
    documents, labels = make_corpus(spark, [*reversed(range(200)), *range(50)])
    assert fit_quality_model(documents.repartition(3), labels) == model


def test_dictionaries_respect_sample_bytes_limit(spark):
    small_model = fit_quality_model(*make_corpus(spark, range(200)), sample_bytes=3000)
    assert all(0 < len(dictionary) <= 3000 for dictionary in small_model.dictionaries)


def test_dictionaries_exclude_boilerplate_shared_by_both_classes(spark):
    documents = make_dataframe(
        spark,
        [
            (doc_id, f"Subscribe today!\n{make_synthetic_text(doc_id)}")
            for doc_id in range(100)
        ],
    )
    fitted_model = fit_quality_model(documents, make_corpus(spark, range(100))[1])
    assert not any(
        b"Subscribe" in dictionary for dictionary in fitted_model.dictionaries
    )


def test_missing_labels_and_classes_produce_valid_scores(spark):
    documents = make_dataframe(
        spark, [(1, generate_text(1, 2000)), (2, None), (3, ""), (4, "a" * 9000)]
    )

    def fit_and_score(labels):
        fitted_model = fit_quality_model(
            documents, make_dataframe(spark, labels, LABEL_SCHEMA)
        )
        return [row.score for row in score_quality(documents, fitted_model).collect()]

    assert fit_and_score([(1, None), (None, 1), (2, 7)]) == [0.5] * 4
    assert min(fit_and_score([(1, 1), (2, 1), (4, 1)])) > 0.5
    assert all(0 <= score <= 1 for score in fit_and_score([(1, 1), (3, 0), (4, 0)]))
    empty_documents, empty_labels = make_corpus(spark, [])
    assert (
        score_quality(
            empty_documents, fit_quality_model(empty_documents, empty_labels)
        ).collect()
        == []
    )
