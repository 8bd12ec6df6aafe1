"""Segment words into subword pieces with a join-based lattice, using only Spark expressions.

Each word's substrings, up to the maximum piece length, are joined to the vocabulary. The matches form the edges of the
word's lattice. A Viterbi pass selects the best edge ending at each position, then backtracks from the end of the word.

In a unigram model, the best edge ends the path with the highest total score. BPE scores are merge ranks and cannot be
summed meaningfully. Instead, a longer edge wins if its merge would be applied: its right half is the current best edge,
and its left half is not consumed first by a merge further left. This is exact because every prefix of a BPE encoding is
the encoding of its own text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).

A word can be as long as a document, and its lattice is hundreds of times larger, so long words are split into spans,
one row each. Only the best edges for the last few positions are carried from one span to the next.
"""

from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    regexp_extract_all,
    reverse,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from stocktide.llm.piece_model import SINGLE_CHAR_TAIL, PieceModel
from stocktide.operators.partitioning import TASKS_PER_SMALL_FILE
from stocktide.session import task_count
from stocktide.sources.scratch import Materializer

SHORT_WORD_BYTES = 48
SPAN_CHARS = 1 << 15

_CHARACTERS_PER_TASK = 200_000

# Spans are sliced and folded in chunks of this many positions or edges, so no step copies or scans an entire span.
_SCAN_CHUNK_SIZE = 512


def word_key(word: Column | str) -> Column:
    """Return a bounded-size join key: the word if short, otherwise its SHA-256, which cannot equal a short word."""
    word = col(word) if isinstance(word, str) else word
    return when(octet_length(word) <= SHORT_WORD_BYTES, word).otherwise(sha2(word, 256))


def segment_words(
    words: DataFrame,
    model: PieceModel,
    materialize: Materializer,
    span_chars: int = SPAN_CHARS,
) -> DataFrame:
    """Return `key, n, ids` for each `word, n` row. Words must be normalised, distinct and non-empty.

    Each row holds the lattice for at most `span_chars` characters. One Spark job runs per span of the longest word.
    """
    spark = words.sparkSession
    length = F.length("word")
    span_chars = max(span_chars, model.longest_piece)
    total_chars, max_word_length = (
        stat or 0 for stat in words.agg(F.sum(length), F.max(length)).first()
    )
    num_tasks = max(task_count(spark), total_chars // _CHARACTERS_PER_TASK)
    # Safe to broadcast: the vocabulary comes from the model file, so its size is independent of the corpus.
    pieces = broadcast(spark.createDataFrame(model.pieces))

    single_spans = _split_into_spans(
        words.filter(length <= span_chars), model, span_chars
    ).repartition(num_tasks, "key")
    lexicon = _build_lattices(single_spans, pieces, model).select(
        "key", "n", _path_ids(_best_edges(model), model).alias("ids")
    )
    if max_word_length > span_chars:
        spans = _split_into_spans(words.filter(length > span_chars), model, span_chars)
        folded_spans = _fold_spans_sequentially(
            materialize(spans.sortWithinPartitions("start"), "stretches"),
            pieces,
            model,
            materialize,
        )
        lexicon = lexicon.unionByName(
            _join_paths(reduce(DataFrame.union, folded_spans), model)
        )
    return lexicon.repartition(
        max(spark.sparkContext.defaultParallelism, num_tasks // TASKS_PER_SMALL_FILE)
    )


def _split_into_spans(
    words: DataFrame, model: PieceModel, span_chars: int
) -> DataFrame:
    """Return `key, n, start, stop, text` per span. `text` includes left context for pieces beginning before `start`."""
    length, start = F.length("word"), col("start")
    keyed = words.withColumn("key", word_key("word"))
    spans = keyed.withColumn(
        "start", explode(sequence(lit(0), length - 1, lit(span_chars)))
    )
    prefix_length = _unreachable_prefix_length(start, model)
    stop = least(start + span_chars, length)
    text = substring("word", prefix_length + 1, stop - prefix_length)
    return spans.select("key", "n", "start", stop.alias("stop"), text.alias("text"))


def _unreachable_prefix_length(position: Column, model: PieceModel) -> Column:
    """Return the number of leading characters that cannot belong to any piece ending after `position`."""
    return greatest(position - model.longest_piece, lit(0))


def _fold_spans_sequentially(
    spans: DataFrame, pieces: DataFrame, model: PieceModel, materialize: Materializer
) -> Iterator[DataFrame]:
    """Yield `key, n, start, best` for the first span of every word, then the second span, and so on."""
    previous = None
    for start, count in sorted(spans.groupBy("start").count().collect()):
        lattices = _build_lattices(
            spans.filter(col("start") == start).repartition(count, "key"), pieces, model
        )
        if previous is None:
            folded = lattices.select("key", "n", _best_edges(model).alias("best"))
        else:
            last_edges = F.slice(
                "best", -model.longest_piece, model.longest_piece
            ).alias("carried")
            # The planner sizes an array as a single value, so it might broadcast the lattices without this hint.
            joined = lattices.join(
                previous.select("key", last_edges).hint("shuffle_hash"), "key"
            )
            folded = joined.select(
                "key", "n", _best_edges(model, col("carried")).alias("best")
            )
        previous = materialize(folded, "folds")
        yield previous.withColumn("start", lit(start))


def _join_paths(folded_spans: DataFrame, model: PieceModel) -> DataFrame:
    """Combine the `best` edges of each word's spans into `key, n, ids`.

    A span's overhang is the number of trailing characters that belong to a piece ending in the next span. Each span
    builds a small lookup from its possible overhangs to the resulting overhang of the previous span. Only these lookups
    are resolved sequentially, from the end of the word. All spans then backtrack in parallel.
    """
    max_piece_length = model.longest_piece

    def update_overhangs(acc: Column, size: Column) -> Column:
        return F.slice(array_prepend(acc, acc[size - 1]), 1, max_piece_length)

    def resolve_overhang(acc: Column, lookup: Column) -> Column:
        return array_append(acc, lookup["overhangs"][element_at(acc, -1)])

    lookup = struct(
        "start",
        aggregate(
            "best.size", lit(list(range(max_piece_length))), update_overhangs
        ).alias("overhangs"),
    )
    words = folded_spans.groupBy("key").agg(
        sort_array(collect_list(lookup), asc=False).alias("links")
    )
    resolved = words.withColumn(
        "overhang", aggregate("links", lit([0]), resolve_overhang)
    )
    overhangs = resolved.select("key", inline(arrays_zip("links.start", "overhang")))
    trimmed_edges = F.slice("best", 1, F.size("best") - col("overhang"))
    path = struct("start", _path_ids(trimmed_edges, model).alias("ids"))
    paths = folded_spans.join(overhangs.hint("shuffle_hash"), ["key", "start"]).groupBy(
        "key", "n"
    )
    return paths.agg(flatten(sort_array(collect_list(path))["ids"]).alias("ids"))


def _build_lattices(
    spans: DataFrame, pieces: DataFrame, model: PieceModel
) -> DataFrame:
    """Return `key, n, edges` for each span. Expects at most one span per word."""
    edges = _build_edges(spans, pieces, model)
    return edges.groupBy("key", "n").agg(
        sort_array(collect_list("edge")).alias("edges")
    )


def _best_edges(model: PieceModel, previous_edges: Column | None = None) -> Column:
    """Select the best of `edges` ending at each position, continuing from `previous_edges` if provided."""
    relax = _relax_by_merges if model.merges_pairs else _relax_by_scores
    best = _scan_edges(col("edges"), relax, model.longest_piece, previous_edges)
    return (
        best
        if previous_edges is None
        else F.slice(best, F.size(previous_edges) + 1, F.size("edges"))
    )


def _path_ids(best_edges: Column, model: PieceModel) -> Column:
    path = reverse(_scan_edges(reverse(best_edges), _backtrack, memory=0))
    return flatten(transform(path, lambda edge: _edge_token_ids(edge, model)))


def _build_edges(spans: DataFrame, pieces: DataFrame, model: PieceModel) -> DataFrame:
    """Return one row per piece ending in a span, plus one per out-of-vocabulary character."""
    max_piece_length = model.longest_piece
    prefix_length = _unreachable_prefix_length(col("done"), model)
    chunks = spans.withColumn(
        "done", explode(sequence("start", col("stop") - 1, lit(_SCAN_CHUNK_SIZE)))
    )
    chunks = chunks.select(
        "key",
        "n",
        prefix_length.alias("skipped"),
        substring(
            "text",
            prefix_length - _unreachable_prefix_length(col("start"), model) + 1,
            _SCAN_CHUNK_SIZE + max_piece_length,
        ).alias("chunk"),
        sequence(col("done") + 1, least(col("done") + _SCAN_CHUNK_SIZE, "stop")).alias(
            "ends"
        ),
    )
    end, size = col("end"), col("size")
    candidates = chunks.withColumn("end", explode("ends"))
    candidates = candidates.withColumn(
        "size", explode(sequence(lit(1), least(end, lit(max_piece_length))))
    )
    substrings = candidates.withColumn(
        "piece", substring("chunk", end - size - col("skipped") + 1, size)
    )

    matched = substrings.join(pieces, "piece", "left")
    if model.merges_pairs:
        weights = [
            "rank",
            "right_size",
            "right_formed",
            coalesce("tails", lit(SINGLE_CHAR_TAIL)).alias("tails"),
        ]
    else:
        weights = [coalesce("score", lit(model.unknown_score)).alias("score")]
    unknown = when(col("id").isNull(), col("piece")).alias("unknown")
    edges = matched.filter(col("id").isNotNull() | (size == 1))
    return edges.select(
        "key", "n", struct("end", "size", "id", unknown, *weights).alias("edge")
    )


def _relax_by_scores(state: Column, edge: Column) -> Column:
    """Relax an edge using unigram scores. The state holds cumulative path scores.

    To match SentencePiece, sums are kept in single precision and ties go to the longer piece.
    """
    predecessor = when(_starts_new_position(state, edge), state["best"]).otherwise(
        try_element_at(state["settled"], -edge["size"])
    )
    score = coalesce(predecessor["score"].cast("float"), lit(0)) + edge["score"]
    return _relax_edge(
        state,
        edge.withField("score", score),
        score.cast("float") >= state["best"]["score"],
    )


def _relax_by_merges(state: Column, edge: Column) -> Column:
    """Relax an edge using BPE merge ranks. A settled edge is the last BPE piece of the text up to that position.

    The edge's left half must be a tail of the piece preceding its right half, must still exist when the right half is
    formed, and must otherwise be waiting on a later merge than this one. Rank ties go to the leftmost merge.
    """
    tails = element_at(state["settled"], -edge["right_size"])["tails"]
    merged_at, max_rank = (
        get(tails, (edge["size"] - edge["right_size"]) * 2 - offset)
        for offset in (2, 1)
    )
    extends_best = edge["right_size"] == state["best"]["size"]
    return _relax_edge(
        state,
        edge,
        extends_best & (edge["rank"] < max_rank) & (edge["right_formed"] < merged_at),
    )


def _starts_new_position(state: Column, edge: Column) -> Column:
    return edge["end"] > state["best"]["end"]


def _relax_edge(state: Column, edge: Column, is_better: Column) -> Column:
    """Update a position's best edge. Edges arrive shortest first, so a single character initialises each position."""
    on_new_position = when(
        _starts_new_position(state, edge), _advance_state(state, edge)
    )
    return on_new_position.when(
        is_better, _make_state(state["settled"], edge)
    ).otherwise(state)


def _backtrack(state: Column, edge: Column) -> Column:
    """Extend the path backwards with `edge` if it ends where the current edge starts."""
    is_predecessor = state["best"]["end"] - state["best"]["size"] == edge["end"]
    return when(is_predecessor, _advance_state(state, edge)).otherwise(state)


def _make_state(settled: Column, best: Column) -> Column:
    return struct(settled.alias("settled"), best.alias("best"))


def _advance_state(state: Column, edge: Column) -> Column:
    return _make_state(array_append(state["settled"], state["best"]), edge)


def _edge_token_ids(edge: Column, model: PieceModel) -> Column:
    """Return an edge's token ids. Unknown characters use byte fallback if available, otherwise the unknown id."""
    fallback = array(lit(model.rules.unknown_id))
    if model.byte_ids:
        hex_bytes = regexp_extract_all(F.hex(edge["unknown"]), lit(".."), 0)
        fallback = transform(
            hex_bytes, lambda byte: lit(model.byte_ids)[conv(byte, 16, 10).cast("int")]
        )
    return when(edge["id"].isNotNull(), array(edge["id"])).otherwise(fallback)


def _scan_edges(
    edges: Column,
    step: Callable[[Column, Column], Column],
    memory: int,
    initial_edges: Column | None = None,
) -> Column:
    """Fold `step` over `edges` and return the selected edges, starting from `initial_edges` or else the first edge.

    `step` must only read the last `memory` settled edges.
    """

    def fold_all(items: Column) -> Column:
        def fold_chunk(state: Column, chunk_start: Column) -> Column:
            settled = state["settled"]
            window_start = greatest(F.size(state["settled"]) - memory, lit(0))
            return aggregate(
                F.slice(items, chunk_start, _SCAN_CHUNK_SIZE),
                _make_state(F.slice(settled, window_start + 1, memory), state["best"]),
                step,
                lambda acc: _make_state(
                    concat(F.slice(settled, 1, window_start), acc["settled"]),
                    acc["best"],
                ),
            )

        def finish(state: Column) -> Column:
            return array_append(state["settled"], state["best"])

        seed_edges = F.slice(items, 1, 1) if initial_edges is None else initial_edges
        initial_state = _make_state(
            F.slice(seed_edges, 1, F.size(seed_edges) - 1), element_at(seed_edges, -1)
        )
        chunked_fold = aggregate(
            sequence(lit(1), F.size(items), lit(_SCAN_CHUNK_SIZE)),
            initial_state,
            fold_chunk,
            finish,
        )
        return when(
            F.size(items) <= _SCAN_CHUNK_SIZE,
            aggregate(items, initial_state, step, finish),
        ).otherwise(chunked_fold)

    # Bind the edges to a lambda variable so they are evaluated once, however often the folds reference them.
    return transform(array(edges), fold_all)[0]
