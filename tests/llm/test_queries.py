"""Tests for the corpus queries and pipeline on the sample tables."""

import html
import re
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
import sentencepiece

import corpus_pipeline
from stocktide.llm import queries, queries_sql
from stocktide.llm.main_text import extract_article_text
from tests.llm.support import make_dataframe
from tests.llm.test_vectors import INVALID_VECTORS, clustered_vectors


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.embedding_duplicates, queries_sql.EMBEDDING_DUPLICATES_SQL),
        (queries.nearest_by_inner_product, queries_sql.NEAREST_BY_INNER_PRODUCT_SQL),
    ],
    ids=["duplicates", "nearest"],
)
def test_vector_queries_match_reference_sql(spark, tmp_path, query, sql):
    rows = [*enumerate(clustered_vectors().tolist()), *INVALID_VECTORS]
    embeddings = (
        make_dataframe(spark, rows, "vec_id long, embedding array<float>")
        .select("vec_id", "embedding")
        .toArrow()
    )
    pq.write_table(embeddings, tmp_path / "embeddings.parquet")
    expected = duckdb.connect().register("embeddings", embeddings).sql(sql)
    actual = query(spark, str(tmp_path))
    assert actual.columns == expected.columns and sorted(actual.collect()) == sorted(
        expected.fetchall()
    )


def test_search_never_silently_drops_finite_vectors(spark, tmp_path):
    def find_nearest(component):
        rows = [
            (0, [0.5, 0.5]),
            (1, [component, 0.0]),
            (2, [0.25, 0.0]),
            *INVALID_VECTORS,
        ]
        embeddings = make_dataframe(
            spark, rows, "vec_id long, embedding array<float>"
        ).toArrow()
        pq.write_table(embeddings, tmp_path / "embeddings.parquet")
        return sorted(queries.nearest_by_inner_product(spark, str(tmp_path)).collect())

    assert find_nearest(1e8) == [(0, 1, 1, 32 * 64 * 10**8), (0, 2, 2, 32 * 16)]
    with pytest.raises(Exception, match="vector 1 does not fit"):
        find_nearest(1e30)


def test_held_out_recall_meets_per_class_thresholds(sample, sample_dir):
    scores = {row["doc_id"]: row for row in sample(queries.quality_scores).to_pylist()}
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scores.items()
    )
    held_out = [
        label
        for label in table(sample_dir, "labels")
        if scores[label["doc_id"]]["held_out"]
    ]
    for quality, min_recall in ((0, 0.85), (1, 0.97)):
        hits = [
            scores[label["doc_id"]]["predicted"] == quality
            for label in held_out
            if label["quality"] == quality
        ]
        assert sum(hits) >= min_recall * len(hits)


def test_page_text_matches_article_element(sample, sample_dir):
    def reference_article_text(page_html):
        article_html = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        blocks = re.split(r"</?(?:p|h1|br)>", article_html.replace("<b>", ""))
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    actual = {
        row["page_id"]: row["text"] for row in sample(queries.page_texts).to_pylist()
    }
    assert actual == {
        page["page_id"]: reference_article_text(page["html"])
        for page in table(sample_dir, "pages")
    }
    for page in table(sample_dir, "pages"):
        assert (
            extract_article_text(page["html"].replace("article>", "div>"))
            == actual[page["page_id"]]
        )


@pytest.mark.parametrize(
    ("query", "holds"),
    [
        (
            queries.simhash_duplicates,
            "fingerprint RLIKE '^[0-9a-f]{16}$' AND component_id <= doc_id",
        ),
        (
            queries.repeated_passages,
            "n_removed BETWEEN 100 * n_spans AND n_bytes AND length(kept_sha256) = 64",
        ),
        (queries.source_mix, "taken <= 3 * size AND target <= 3 * source_size"),
        (queries.piece_tokens, "round_trips AND n_tokens = size(token_ids)"),
    ],
    ids=["simhash", "repeats", "mix", "pieces"],
)
def test_returns_one_valid_row_per_document(spark, small_dir, query, holds):
    actual = query(spark, small_dir).selectExpr("doc_id", holds).collect()
    assert sorted(actual) == sorted(
        (row["doc_id"], True) for row in table(small_dir, "documents")
    )


def test_each_pipeline_stage_transforms_its_input(spark, sample_dir, tmp_path):
    docs = queries.read_table(spark, sample_dir, "documents")
    schema, outputs = docs.dtypes, [docs.collect()]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == schema and all(
            row.n_chars == len(row.text) for row in outputs[-1]
        )
        stage(spark, docs, sample_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        outputs.append(docs.collect())
    raw, filtered, deduplicated, trimmed, mixed, encoded = outputs

    assert set(filtered) < set(raw) and len(filtered) > 0.8 * len(raw)
    assert set(deduplicated) < set(filtered) and len(
        {row.text for row in deduplicated}
    ) == len(deduplicated)
    assert sum(row.n_chars for row in trimmed) < sum(
        row.n_chars for row in deduplicated
    )
    word_counts = [
        sum(len(row.text.split()) for row in rows) for rows in (trimmed, mixed)
    ]
    assert abs(word_counts[0] - word_counts[1]) <= 10 and len(
        {row.doc_id for row in mixed}
    ) < min(len(mixed), len(trimmed))
    reference = sentencepiece.SentencePieceProcessor(
        model_file=queries.piece_model_path()
    )
    expected = sorted((row.doc_id, reference.encode(row.text)) for row in mixed)
    assert sorted((row.doc_id, row.token_ids) for row in encoded) == expected
    files = sorted((tmp_path / "source_mixing").glob("*.parquet"))
    ids_in_mix_order = (
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    )
    assert sorted((row.mix_position, row.doc_id) for row in encoded) == list(
        enumerate(ids_in_mix_order, start=1)
    )
    assert sorted(corpus_pipeline.run_pipeline(spark, sample_dir).collect()) == sorted(
        encoded
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None, None, None, None), (2, "", "en", "a", 0), (2, "", "en", "a", 0)]],
)
def test_pipeline_handles_corpus_without_words(spark, tmp_path, rows):
    documents = make_dataframe(
        spark,
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    pq.write_table(documents.toArrow(), tmp_path / "documents.parquet")
    pq.write_table(
        make_dataframe(spark, [], "doc_id long, quality int").toArrow(),
        tmp_path / "labels.parquet",
    )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
