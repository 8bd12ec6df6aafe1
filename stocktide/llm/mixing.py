"""Mix sources to target weights on a low-discrepancy schedule, using only DataFrame operations.

Each source is a stream of documents, reshuffled every epoch and split into blocks with a fixed word count.
The mix is a sequence of slots, one per block. Slots are assigned to sources by mapping golden-ratio points through the
sources' cumulative shares, so any contiguous range of the mix approximates the target proportions. A source's n-th slot
holds its n-th block.

No step shuffles a whole source into one task: prefix sums and ranks are computed within runs (contiguous ranges of the
sort order) and then offset by the totals of the preceding runs.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from stocktide.functions.numbers import integer_divide
from stocktide.operators.partitioning import (
    column,
    expand_counts,
    repartition_small_output,
    join_null_safe,
    join_salted,
)
from stocktide.session import task_count
from stocktide.sources.scratch import materialize

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_GOLDEN_SECTION = (math.sqrt(5) - 1) / 2
_NUM_RUNS = 1024
_POINTS_PER_BUCKET = 256


class MixPlan(NamedTuple):
    """The document sizes, source targets and block schedule of a mix.

    - `sizes`: `doc_id, source, size`, one row per document.
    - `sources`: `source, source_size, weight, target`, and `words`, the rounded target.
    - `schedule`: `slot, source, doc_id, epoch, place, first_word, n_words`, one row per document and block that it
      overlaps. `place` orders the rows within a slot, and `first_word` is zero-based.
    """

    sizes: DataFrame
    sources: DataFrame
    schedule: DataFrame


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 42,
) -> MixPlan:
    """Plan a mix of `doc_id, source, text`, weighted by `source, weight`, with `share` times the corpus word count.

    Each target is capped at `max_epochs` times the source size, and the excess is redistributed to the other sources by
    weight. Each source contributes exactly its rounded target, so its last block may be short and its last document
    truncated.

    Null is treated as a regular source, and a source without a weight contributes nothing. Null and blank texts have no
    words and are never sampled. Duplicate rows count once, and rows with a null `doc_id` are dropped. The result is
    deterministic. Long texts span as many blocks as needed, other columns are ignored, and empty input gives an empty mix.
    """
    valid_documents = documents.filter(col("doc_id").isNotNull())
    sizes = valid_documents.select(
        "doc_id", "source", word_count("text").alias("size")
    ).distinct()
    sizes = materialize(repartition_small_output(sizes), "sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = join_null_safe(
        totals, weights.select("source", "weight"), ["source"], "left"
    ).fillna({"weight": 0})
    sources = _allocate_targets(materialize(weighted, "sources"), share, max_epochs)
    blocks = _split_into_blocks(sizes, sources, max_epochs, block_words, seed)
    schedule = join_null_safe(
        blocks, _assign_slots(sources, block_words), ["source", "block"]
    )
    return MixPlan(
        sizes,
        sources,
        schedule.select(
            "slot", "source", "doc_id", "epoch", "place", "first_word", "n_words"
        ),
    )


def count_sampled_words(plan: MixPlan) -> DataFrame:
    """Return `doc_id, size, source_size, target, taken, source, first_slot` for each document.

    `taken` is the number of sampled words, including repeats. `first_slot` is the first slot that contains the document,
    or null if it is never sampled.
    """
    sampled_counts = plan.schedule.groupBy("doc_id").agg(
        F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
    )
    with_targets = join_salted(plan.sizes, plan.sources, ["source"], "doc_id")
    joined = with_targets.join(sampled_counts, "doc_id", "left").fillna({"taken": 0})
    return joined.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
    )


def build_mixed_documents(documents: DataFrame, plan: MixPlan) -> DataFrame:
    """Return each row of `documents` once per epoch that samples it, with `text` truncated after the last sampled word.

    Rows are ordered by the scheduled position of their first word, and files written from them preserve that order.
    Slots have equal word counts, so equal slot ranges give balanced partitions without sampling the texts.
    """
    first_position = F.min(struct("slot", "place")).alias("due")
    n_tasks = task_count(documents.sparkSession)
    samples = plan.schedule.groupBy("doc_id", "epoch").agg(
        F.sum("n_words").alias("taken"), first_position
    )
    samples = samples.join(plan.sizes, "doc_id").select(
        "doc_id", "size", "taken", "due.*"
    )
    samples = materialize(repartition_small_output(samples), "uses")
    n_slots = (samples.agg(F.max("slot")).first()[0] or 0) + 1

    document_structs = documents.select(
        "doc_id", struct(*map(column, documents.columns)).alias("document")
    )
    partition_id = integer_divide(col("slot") * n_tasks, lit(n_slots)).cast("int")
    sort_keys = ["task", "slot", "place"]
    partitioned = (
        document_structs.join(samples, "doc_id")
        .withColumn("task", partition_id)
        .repartitionById(n_tasks, "task")
    )
    ordered = partitioned.dropDuplicates(sort_keys).sortWithinPartitions(sort_keys)
    text = col("document.text")
    truncated = when(
        col("taken") < col("size"),
        _slice_words(_split_keeping_whitespace(text), lit(0), col("taken")),
    )
    document = col("document").withField("text", truncated.otherwise(text))
    return ordered.select(document.alias("document")).select("document.*")


def build_mixed_blocks(documents: DataFrame, plan: MixPlan) -> DataFrame:
    """Return `slot, source, n_words, parts`, one row per block, for a trainer to read in ascending `slot` order.

    `parts` lists the block's `doc_id, text` in order. A document that continues in a later block is split after a word,
    and its parts within one epoch concatenate to the sampled text, including whitespace. Duplicate rows count once.
    """
    span = struct("slot", "source", "place", "first_word", "n_words")
    spans = materialize(
        plan.schedule.groupBy("doc_id").agg(collect_list(span).alias("cuts")), "cuts"
    )
    texts = (
        documents.select("doc_id", "text")
        .join(spans, "doc_id")
        .dropDuplicates(["doc_id"])
    )

    def extract_parts(words: Column) -> Column:
        return transform(
            "cuts",
            lambda span: span.withField(
                "text", _slice_words(words, span.first_word, span.n_words)
            ),
        )

    # Bind the words to a lambda argument so each text is split only once, however many blocks it spans.
    parts = texts.select(
        "doc_id",
        inline(
            transform(array(_split_keeping_whitespace(col("text"))), extract_parts)[0]
        ),
    )
    sorted_parts = sort_array(collect_list(struct("place", "doc_id", "text")))
    return parts.groupBy("slot", "source").agg(
        F.sum("n_words").alias("n_words"),
        transform(sorted_parts, lambda part: part.dropFields("place")).alias("parts"),
    )


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return `source, weight`, assigning the weights in `cycle` round-robin to sources in code point order, nulls last."""
    ranked = _with_source_prefix_sum(
        documents.select("source").distinct(), lit(1), "rank"
    )
    weight = get(
        array(*(lit(float(weight)) for weight in cycle)),
        (col("rank") % len(cycle)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(f"[^{_WHITESPACE_CHARS}]+")), lit(0)).cast(
        "long"
    )


def golden_ratio_stride(n_slots: int) -> int:
    """Return a stride that is coprime with `n_slots` and close to its golden section.

    `slot * stride % n_slots` then takes every value once, which makes each source's slot count exact. Among the nearest
    candidates, the one whose continued fraction has the smallest sum of terms spreads the points most evenly.
    """

    def sum_continued_fraction_terms(stride: int) -> int:
        total, dividend = 0, n_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal = round(n_slots * _GOLDEN_SECTION)
    candidates = sorted(
        range(max(1, ideal - 500), ideal + 500), key=lambda stride: abs(stride - ideal)
    )
    return min(
        (stride for stride in candidates if math.gcd(stride, n_slots) == 1),
        key=sum_continued_fraction_terms,
    )


def _split_keeping_whitespace(text: Column) -> Column:
    """Split text into words that keep their leading whitespace. The last word also keeps its trailing whitespace."""
    return split(
        text,
        f"(?<=[^{_WHITESPACE_CHARS}])(?=[{_WHITESPACE_CHARS}]++[^{_WHITESPACE_CHARS}])",
    )


def _slice_words(words: Column, first_word: Column, n_words: Column) -> Column:
    return array_join(
        F.slice(words, first_word.cast("int") + 1, n_words.cast("int")), ""
    )


def _allocate_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess of capped sources until no more reach their cap."""
    cap = col("source_size") * max_epochs
    weight = col("weight")
    allocation, prev_n_capped = lit(0.0), -1
    while True:
        is_capped = allocation > cap
        n_capped, remaining_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * share - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            target = least(allocation, cap.cast("double"))
            return sources.withColumns(
                {"target": target, "words": F.round(target).cast("long")}
            )
        allocation = weight * remaining_words / uncapped_weight
        prev_n_capped = n_capped


def _assign_slots(sources: DataFrame, block_words: int) -> DataFrame:
    """Assign each slot to a source. Return `slot, source, block`, where `block` counts the source's earlier slots."""
    n_blocks = integer_divide(col("words") + (block_words - 1), lit(block_words))
    quotas = sources.filter("words > 0").select("source", n_blocks.alias("blocks"))
    n_slots = quotas.agg(F.sum("blocks")).first()[0] or 1
    ranges = _with_source_prefix_sum(quotas, col("blocks"), "low").withColumn(
        "high", col("low") + col("blocks") - 1
    )

    def to_bucket(point_col: str) -> Column:
        return integer_divide(col(point_col), lit(_POINTS_PER_BUCKET))

    range_buckets = expand_counts(
        ranges.withColumn("buckets", to_bucket("high") - to_bucket("low") + 1),
        ["low"],
        "buckets",
        "nth",
    )
    range_buckets = range_buckets.select(
        "source", "low", "high", (to_bucket("low") + col("nth") - 1).alias("bucket")
    )
    point = (
        col("slot").cast("decimal(38, 0)") * golden_ratio_stride(n_slots) % n_slots
    ).cast("long")
    points = sources.sparkSession.range(n_slots).toDF("slot").withColumn("point", point)
    assigned = (
        points.withColumn("bucket", to_bucket("point"))
        .join(range_buckets, "bucket")
        .filter("point BETWEEN low AND high")
    )
    with_runs = assigned.select(
        "slot",
        "source",
        integer_divide(col("slot") * _NUM_RUNS, lit(n_slots)).alias("run"),
    )
    return _with_prefix_sum(with_runs, ["source"], ["slot"], lit(1), "block").select(
        "slot", "source", "block"
    )


def _split_into_blocks(
    sizes: DataFrame, sources: DataFrame, max_epochs: int, block_words: int, seed: int
) -> DataFrame:
    """Split each source's shuffled documents into blocks up to its word target, returning one row per document part."""
    copies = sizes.filter("size > 0").withColumn(
        "epoch", explode(sequence(lit(0), lit(max_epochs - 1)))
    )
    hashed = copies.withColumn("draw", xxhash64(lit(seed), "epoch", "doc_id"))
    with_runs = hashed.withColumn(
        "run", col("epoch") * _NUM_RUNS + pmod("draw", lit(_NUM_RUNS))
    )
    offsets = join_null_safe(
        _run_offsets(with_runs, ["source"], col("size")), sources, ["source"]
    )
    needed_offsets = offsets.filter("offset < words")
    with_starts = _with_prefix_sum(
        with_runs, ["source"], ["draw", "doc_id"], col("size"), "start", needed_offsets
    )

    start = col("start")
    end = least(col("start") + col("size"), col("words"))
    block_ids = sequence(
        integer_divide(start, lit(block_words)),
        integer_divide(end - 1, lit(block_words)),
    )
    block_start = col("block") * block_words
    part_start = greatest(start, block_start)
    part_end = least(end, block_start + block_words)
    parts = with_starts.filter("start < words").withColumn("block", explode(block_ids))
    return parts.withColumns(
        {
            "place": part_start - block_start,
            "first_word": part_start - start,
            "n_words": part_end - part_start,
        }
    )


def _with_source_prefix_sum(
    sources: DataFrame, value: Column, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of `value` in source order. Scales to any number of sources."""
    order_by = asc_nulls_last("source")
    with_runs = materialize(
        sources.repartitionByRange(order_by).withColumn("run", spark_partition_id()),
        "ordered",
    )
    return _with_prefix_sum(with_runs, [], [order_by], value, output_col)


def _with_prefix_sum(
    df: DataFrame,
    keys: list[str],
    order_by: list[Column | str],
    value: Column,
    output_col: str,
    offsets: DataFrame | None = None,
) -> DataFrame:
    """Add the exclusive prefix sum of `value` per key, by `run` and then `order_by`, keeping only the runs in `offsets`."""
    offsets = _run_offsets(df, keys, value) if offsets is None else offsets
    run_window = (
        Window.partitionBy(*keys, "run")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = join_null_safe(df, offsets, [*keys, "run"])
    return joined.withColumn(
        output_col, col("offset") + F.sum(value).over(run_window) - value
    ).drop("run", "offset")


def _run_offsets(df: DataFrame, keys: list[str], value: Column) -> DataFrame:
    totals = df.groupBy(*keys, "run").agg(F.sum(value).alias("total"))
    running_total = F.sum("total").over(Window.partitionBy(*keys).orderBy("run"))
    return totals.select(*keys, "run", (running_total - col("total")).alias("offset"))
