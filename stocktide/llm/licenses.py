"""Detect the licence of each file in a collection of repositories, using only DataFrame operations.

Passages that mention licensing are matched against templates by cosine similarity of sparse TF-IDF vectors. A file
that declares no licence inherits one from the nearest ancestor directory that contains a licence file.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_union,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    greatest,
    ifnull,
    inline,
    instr,
    least,
    lit,
    log,
    lower,
    nullif,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from stocktide.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from stocktide.operators.partitioning import (
    join_null_safe,
    join_salted,
    repartition_by_keys,
)
from stocktide.sources.scratch import materialize, temporary_tables

UNRECOGNISED = "NOASSERTION"

_CUE_PATTERN = r"licen[cs]|copyright|rights reserved|public domain|\bcc0\b|(?:released|distributed) under"
# A dot is only allowed in a version or before a text file extension, so license_check.py does not match.
_LICENSE_FILE_PATTERN = r"(?i)^(?:(?:un)?licen[cs]e|copying)(?:[-_](?:[\w-]|\.\d)*+)?(?:\.(?:txt|md|rst|lesser|lib))?$"
_NEGATION_PATTERN = (
    r"(?:\bnot|n't|\bnever|\bno longer)\s++(?:\w++\s++)?(?:licen[cs]ed|released|distributed|available)\s++under"
    r"(?:(?!\bbut\b)[^.,;\n]|[.,]\s?(?=\d|v))*+"
)
_SPDX_TAG = "spdx-license-identifier:"
_SPDX_EXPRESSION_PATTERN = (
    _SPDX_TAG + r"[ \t(]*+([\w.+-]++(?:[ \t)]++(?:and|or)[ \t(]++[\w.+-]++)*+)"
)
_SPDX_OPERATOR_PATTERN = r"[ \t)]++(?:and|or)[ \t(]++"
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n"
_COMMENT_BLOCK = r"(?m)(?:^[ \t]*+(?:#|//|/?\*|--|;|%).*+\R?)++"
_SENTENCE_BREAK = r"(?<=[.!?;])\s++(?!\p{N})"
# A word and its trailing separators. Includes hyphenated parts and a version so windows never truncate "BY-NC-SA 3.0".
_WINDOW_WORD = (
    r"[\p{L}\p{N}]++(?:-[\p{L}\p{N}]++|\.\p{N}++)*+"
    r"(?:[^\p{L}\p{N}]++(?:v(?:ersion)?[^\p{L}\p{N}]*+)?\p{N}(?:\.\p{N}++)*+(?![\p{L}\p{N}]))?+[^\p{L}\p{N}]*+"
)
_SALT_BUCKETS = 64

# Overlapping passages of one notice can resemble related licences, so additional licences need a stricter threshold.
_ADDITIONAL_LICENSE_MIN_SIMILARITY = 0.9


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Resolve the licence of each file, given rows of `doc_id, repository, path, text`.

    Returns `doc_id, repository, path, license, similarity, origin, license_path, licenses, conflict`.

    `origin` is `own` if the file declares the licence, or `inherited` if it comes from the licence file at
    `license_path`. If no licence applies, `license`, `similarity`, `origin` and `license_path` are null. A licence file
    that matches no template is `NOASSERTION` and still overrides ancestor directories. An SPDX tag with no matching
    template is also `NOASSERTION`. Multiple licences in one directory are joined with ` AND `. Negated statements such
    as "not licensed under" are ignored.

    `licenses` lists every licence declared by the file or its licence files, and `conflict` is true if there is more
    than one. Filter on these two columns, since `license` is only the best match. Outside licence files, "all rights
    reserved" counts as a licence.

    Null texts declare no licence, files without a path inherit none, and null repositories are treated as one
    repository. Duplicate rows get identical results. Texts are never truncated, extra columns are ignored, and empty
    input produces empty output.
    """
    path_parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    parsed_files = files.select(
        "doc_id",
        "repository",
        "path",
        "text",
        F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0))).alias(
            "directory"
        ),
        coalesce(
            try_element_at(path_parts, lit(-1)).rlike(_LICENSE_FILE_PATTERN), lit(False)
        ).alias("is_license_file"),
    )
    parsed_files = parsed_files.withColumn(
        "file", struct("doc_id", "repository", "path")
    )
    declared = parsed_files.drop("text").join(
        _detect_declared_licenses(parsed_files, templates, min_similarity),
        "file",
        "left",
    )
    own_license = coalesce("license", when(col("is_license_file"), UNRECOGNISED))
    salt = pmod(xxhash64("file"), lit(_SALT_BUCKETS))
    own_licenses = coalesce(
        "licenses", when(own_license.isNotNull(), array(own_license))
    )
    declared = materialize(
        declared.withColumns(
            {"license": own_license, "licenses": own_licenses, "salt": salt}
        ).drop("file"),
        "stated",
    )

    resolved = join_null_safe(
        declared,
        _resolve_inherited_licenses(declared),
        ["repository", "directory", "salt"],
        "left",
    )
    has_own_license = col("license").isNotNull()
    inherited = col("above")
    licenses = coalesce("licenses", inherited["licenses"], array())
    return resolved.select(
        "doc_id",
        "repository",
        "path",
        coalesce("license", inherited["license"]).alias("license"),
        when(has_own_license, col("similarity"))
        .otherwise(inherited["similarity"])
        .alias("similarity"),
        when(has_own_license, "own")
        .when(inherited.isNotNull(), "inherited")
        .alias("origin"),
        when(has_own_license, col("path"))
        .otherwise(inherited["path"])
        .alias("license_path"),
        licenses.alias("licenses"),
        (size(licenses) > 1).alias("conflict"),
    )


def match_templates(
    passages: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES
) -> DataFrame:
    """Return `key, license, similarity, evidence` for the template most similar to each `key, passage` row.

    Terms are unigrams and bigrams, and passages that share none with any template are dropped. IDF is computed over the
    template licences, so a file's result never depends on other files. Ties go to the licence that sorts last by name.
    `evidence` is the L2 norm of the template's vector. A template that includes its licence version only matches
    passages that also include it.
    """
    vocabulary, postings, unseen_idf = _index_templates(
        passages.sparkSession, templates
    )
    # Both tables are safe to broadcast: their size depends on the templates, not on the number of files.
    terms = _count_terms(passages, ["key"]).join(broadcast(vocabulary), "term", "left")
    weighted = terms.select(
        "key", "term", (col("tf") * coalesce("idf", unseen_idf)).alias("weight")
    )
    norms = weighted.groupBy("key").agg(sqrt(F.sum(col("weight") ** 2)).alias("norm"))
    shared_terms = weighted.join(broadcast(postings), "term").groupBy(
        "key", "template", "license", "evidence"
    )
    dot_product = F.sum(col("weight") * col("unit_weight")).alias("product")
    candidates = (
        shared_terms.agg(dot_product, bool_or("confirms").alias("confirmed"))
        .filter("confirmed")
        .join(norms, "key")
    )
    similarity = F.round(col("product") / col("norm"), 9).alias("similarity")
    best_matches = candidates.groupBy("key").agg(
        F.max(struct(similarity, "license", "evidence")).alias("best")
    )
    return best_matches.select(
        "key", "best.license", "best.similarity", "best.evidence"
    )


def _detect_declared_licenses(
    files: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return `file, license, similarity, licenses` for files with at least one matching passage.

    Candidate passages are the sentences, lines, paragraphs, comment blocks and windows around cues (licensing keywords)
    anywhere in a file, plus the full text of a licence file. Only the most similar window per cue is kept. "All rights
    reserved" is the best match only if no licence is granted. In a licence file the earliest match is preferred, so the
    title outranks licences cited later. In other files, and for ties on position, the highest `evidence` is preferred.
    """
    text = col("text")
    expressions = regexp_extract_all(text, lit(_SPDX_EXPRESSION_PATTERN), 1)
    tags = array_distinct(
        flatten(
            transform(expressions, lambda expr: split(expr, _SPDX_OPERATOR_PATTERN))
        )
    )
    files_with_cues = files.withColumn("text", lower("text")).filter(
        text.rlike(_CUE_PATTERN)
    )
    files_with_cues = files_with_cues.withColumns(
        {
            "tags": when(text.contains(_SPDX_TAG), tags),
            "text": _strip_tags_and_negations(text),
        }
    )
    candidates = concat(
        array(when(col("is_license_file"), text)),
        regexp_extract_all(text, lit(_COMMENT_BLOCK), 0),
        split(text, _PARAGRAPH_BREAK),
        split(text, "\n"),
        split(text, _SENTENCE_BREAK),
    )

    def add_position_score(passage: Column) -> Column:
        position_score = when(col("is_license_file"), -instr(text, passage))
        return struct(passage.alias("passage"), position_score.alias("earliness"))

    cue_passages = array_distinct(
        F.filter(candidates, lambda passage: passage.rlike(_CUE_PATTERN))
    )
    tag_passages = transform(
        coalesce("tags", array()), lambda spdx: concat(lit(f"{_SPDX_TAG} "), spdx)
    )
    passages = files_with_cues.select(
        "file",
        inline(transform(concat(cue_passages, tag_passages), add_position_score)),
    )
    passages = passages.unionByName(
        _windows(files_with_cues, templates), allowMissingColumns=True
    )
    with temporary_tables(files.sparkSession) as create_temp_table:
        passages = create_temp_table(
            passages.withColumn("key", unhex(sha2("passage", 256))), "passages"
        )
        unique_passages = repartition_by_keys(
            passages.select("key", "passage").distinct(), "key"
        )
        matches = match_templates(unique_passages, templates).filter(
            col("similarity") >= min_similarity
        )
        flagged = passages.withColumn("is_tag", col("passage").startswith(_SPDX_TAG))
        joined = join_salted(
            flagged, create_temp_table(matches, "matches"), ["key"], "file", "left"
        )
        is_unknown_tag = col("is_tag") & (zeroifnull("similarity") < 1)
        overrides = {
            "license": lit(UNRECOGNISED),
            "similarity": lit(None),
            "evidence": lit(None),
        }
        joined = joined.withColumns(
            {k: when(is_unknown_tag, v).otherwise(col(k)) for k, v in overrides.items()}
        )
        valid_matches = joined.filter(
            array_contains(coalesce("cut_for", array("license")), col("license"))
        )
        passage_key = when(col("cue").isNull(), col("key")).alias("place")
        best_match = F.max(
            struct("similarity", "evidence", "license", "earliness")
        ).alias("closest")
        declared = (
            valid_matches.groupBy("file", "cue", passage_key)
            .agg(best_match)
            .select("file", "cue", "closest.*")
        )
        return materialize(_aggregate_matches(declared), "licenses")


def _aggregate_matches(matches: DataFrame) -> DataFrame:
    """Return each file's best match and all its high-confidence licences. `earliness` is null outside licence files."""
    is_granted = col("license") != ALL_RIGHTS_RESERVED
    ranking = struct(is_granted, "earliness", "evidence", "similarity", "license")
    is_confident = ifnull("similarity", lit(1)) >= when(
        col("cue").isNull(), 1
    ).otherwise(_ADDITIONAL_LICENSE_MIN_SIMILARITY)
    confident_licenses = collect_set(
        when(is_confident & (is_granted | col("earliness").isNull()), col("license"))
    )
    files = matches.groupBy("file").agg(
        F.max(ranking).alias("best"), confident_licenses.alias("others")
    )
    licenses = sort_array(array_union("others", array("best.license"))).alias(
        "licenses"
    )
    return files.select("file", "best.license", "best.similarity", licenses)


def _strip_tags_and_negations(text: Column) -> Column:
    """Remove SPDX tags and negated licence statements, running the full regex only if a cheap pre-check passes."""
    may_match = text.contains(_SPDX_TAG) | text.contains("under") & text.rlike(
        r"no[t ]|n't|never"
    )
    return when(
        may_match,
        regexp_replace(text, f"{_SPDX_EXPRESSION_PATTERN}|{_NEGATION_PATTERN}", ""),
    ).otherwise(text)


def _windows(files: DataFrame, templates: Sequence[tuple[str, str]]) -> DataFrame:
    """Return `file, cue, passage, earliness, cut_for` for template-sized word windows aligned on a shared cue.

    This keeps names, years and other words around a notice out of its vector norm. `cut_for` lists the licences whose
    templates have the window's cue, offset and length. A template that starts with "... under" is also aligned without
    its leading verb, which varies between notices.
    """
    radius = max(len(re.findall(r"[^\W_]+", text)) for _, text in templates)
    template_texts = _create_template_table(files.sparkSession, templates).withColumn(
        "text", lower("passage")
    )
    skip_counts = sequence(lit(0), col("text").rlike(r"^\w+ under ").cast("int"))
    template_cues = _extract_cue_windows(
        template_texts, ["license", "text"], radius
    ).withColumn("skipped", explode(skip_counts))
    cue_offset = col("cue") - col("skipped")
    length = size("around") - col("skipped")
    window_bounds = template_cues.groupBy(
        "pair", cue_offset.alias("before"), length.alias("length")
    )
    window_bounds = window_bounds.agg(collect_set("license").alias("cut_for"))

    license_text = when(col("is_license_file"), col("text"))
    file_cues = _extract_cue_windows(
        files.withColumn("license_text", license_text), ["file", "license_text"], radius
    )
    start = least("cue", lit(radius)) - col("before")
    words = F.slice(
        "around", greatest(start, lit(0)) + 1, col("length") + least(start, lit(0))
    )
    # The window bounds are safe to broadcast: their size depends on the templates, not on the number of files.
    windows = file_cues.join(broadcast(window_bounds), "pair").withColumn(
        "passage", array_join(words, "")
    )
    position_score = -instr("license_text", col("passage"))
    return windows.select(
        "file", "cue", "passage", position_score.alias("earliness"), "cut_for"
    )


def _extract_cue_windows(texts: DataFrame, keys: list[str], radius: int) -> DataFrame:
    """Return `keys, cue, pair, around`: the position and text of each cue bigram, and the words within `radius`."""
    tokenized = texts.select(
        *keys, regexp_extract_all("text", lit(_WINDOW_WORD), 0).alias("words")
    )
    tokenized = tokenized.withColumn(
        "stems", transform("words", lambda word: regexp_extract(word, r"^\p{L}*+", 0))
    )

    def build_cue_window(word: Column, position: Column) -> Column:
        bigram = concat_ws(" ", get("stems", position), get("stems", position + 1))
        context = F.slice("words", greatest(position - radius, lit(0)) + 1, 2 * radius)
        cue = struct(
            position.alias("cue"), bigram.alias("pair"), context.alias("around")
        )
        return when(concat(word, bigram).rlike(_CUE_PATTERN), cue)

    return tokenized.select(
        *keys, inline(array_compact(transform("words", build_cue_window)))
    )


def _create_template_table(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Create a `template, license, passage` DataFrame, where `template` is a zero-based index."""
    licenses, texts = map(list, zip(*templates))
    template_ids = spark.range(len(templates), numPartitions=1).select(
        col("id").cast("int").alias("template")
    )
    columns = {
        "license": get(lit(licenses), "template"),
        "passage": get(lit(texts), "template"),
    }
    return template_ids.withColumns(columns)


def _index_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> tuple[DataFrame, DataFrame, Column]:
    """Return the IDF per term, an inverted index of the templates' unit vectors, and the IDF for unseen terms."""
    terms = materialize(
        _count_terms(_create_template_table(spark, templates), ["template", "license"]),
        "templates",
    )

    def compute_idf(license_count: Column) -> Column:
        return log((len(dict(templates)) + 2) / (license_count + 1))

    vocabulary = terms.groupBy("term").agg(
        compute_idf(size(collect_set("license"))).alias("idf")
    )
    weighted = terms.join(vocabulary, "term").withColumn(
        "weight", col("tf") * col("idf")
    )
    version = regexp_extract("license", r"-(\d+\.\d+)$", 1).try_cast("double")
    is_version = (
        regexp_extract("term", r"^\p{L}*+([\d.]++)$", 1).try_cast("double") == version
    )
    weighted = weighted.withColumn("is_version", ifnull(is_version, lit(False)))
    norm = F.round(sqrt(F.sum(col("weight") ** 2)), 10).alias("evidence")
    template_norms = weighted.groupBy("template").agg(
        norm, bool_or("is_version").alias("has_version")
    )
    unit_weight = (col("weight") / col("evidence")).alias("unit_weight")
    confirms_version = (col("is_version") | ~col("has_version")).alias("confirms")
    postings = weighted.join(template_norms, "template")
    postings = postings.select(
        "term", "template", "license", "evidence", unit_weight, confirms_version
    )
    return vocabulary, postings, compute_idf(lit(0))


def _count_terms(passages: DataFrame, keys: list[str]) -> DataFrame:
    """Return `keys, term, tf` for unigrams and bigrams, using sublinear TF so repeated words do not dominate."""
    words = regexp_extract_all(
        lower("passage"), lit(r"[\p{L}\p{N}]++(?:\.\p{N}++)*+"), 0
    )
    tokenized = passages.select(*keys, words.alias("words"))
    bigrams = zip_with(
        "words", F.slice("words", 2, size("words")), lambda a, b: concat(a, lit(" "), b)
    )
    terms = tokenized.select(
        *keys, explode(concat("words", bigrams)).alias("term")
    ).filter(col("term").isNotNull())
    return terms.groupBy(*keys, "term").agg((1 + log(count("*"))).alias("tf"))


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Return `repository, directory, salt, above`: the nearest licence at or above each directory, per salt in use.

    Ancestors are looked up once per directory rather than per file. That join is also salted to avoid skew, since every
    directory in a repository joins to its root.
    """
    directory_keys = ["repository", "directory"]
    recognised = collect_set(nullif(col("license"), lit(UNRECOGNISED)))
    license_expr = coalesce(
        nullif(array_join(sort_array(recognised), " AND "), lit("")), lit(UNRECOGNISED)
    )
    directory_licenses = files.filter("is_license_file").groupBy(
        "repository", col("directory").alias("ancestor")
    )
    licenses = sort_array(array_distinct(flatten(collect_set("licenses")))).alias(
        "licenses"
    )
    min_aggs = (F.min(name).alias(name) for name in ("similarity", "path"))
    directory_licenses = directory_licenses.agg(
        license_expr.alias("license"), licenses, *min_aggs
    )

    directories = (
        files.filter(col("directory").isNotNull())
        .groupBy(*directory_keys)
        .agg(collect_set("salt").alias("salts"))
    )
    ancestors = directories.withColumn(
        "depth", explode(sequence(lit(0), size("directory")))
    ).withColumns(
        {
            "ancestor": F.slice("directory", 1, col("depth")),
            "lane": pmod(xxhash64(*directory_keys), lit(_SALT_BUCKETS)),
        }
    )
    salted_licenses = directory_licenses.withColumn(
        "lane", explode(sequence(lit(0).cast("long"), lit(_SALT_BUCKETS - 1)))
    )
    joined = join_null_safe(
        ancestors, salted_licenses, ["repository", "ancestor", "lane"]
    )
    nearest = F.max(struct("depth", "license", "similarity", "path", "licenses")).alias(
        "above"
    )
    return (
        joined.groupBy(*directory_keys, "salts")
        .agg(nearest)
        .select(*directory_keys, explode("salts").alias("salt"), "above")
    )
