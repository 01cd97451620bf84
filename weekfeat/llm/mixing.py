"""Mix sources to target weights, interleaved so that the weights hold over any interval of training.

Each source is a stream of its documents, reshuffled every epoch and split into blocks with a fixed word count. The
mix is a sequence of slots. Golden-ratio points, mapped through the cumulative targets, assign each slot to a source,
and a source's r-th slot gets its r-th block. Only DataFrame operations are used.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekfeat.llm.documents import (
    join_selected_rows,
    deduplicate_by_id,
    add_content_version,
    word_count,
)
from weekfeat.llm.execution import stored

_CONTENT_COLUMNS = ("text", "source")
_RANGE_BITS = 12
_POINTS_PER_CELL = 256
_STRIDE_CANDIDATES = 200


@dataclass(frozen=True)
class Mix:
    """A mix of ``docs``, represented as three tables.

    ``sizes`` has one row per document and ``sources`` one per source. ``spans`` lists the contents of each slot:
    ``slot``, ``doc_id``, ``epoch`` (the pass over the source), ``first_word`` (the span's offset in the document)
    and ``words`` (its length).
    """

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's ``doc_id``, ``size``, ``source_size``, source ``target`` and words ``taken``."""
        doc_usage = self.spans.groupBy("doc_id").agg(
            F.sum("words").alias("taken"), F.min("slot").alias("first_slot")
        )
        joined = self.sizes.join(self.sources.drop("source"), "stream").join(
            doc_usage, "doc_id", "left"
        )
        sampled_words = F.coalesce("taken", F.lit(0)).alias("taken")
        return joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "source",
            "first_slot",
        )

    def documents(self) -> DataFrame:
        """Return the input rows, each repeated as many times as the mix samples it.

        Texts are never truncated: the document that reaches a source's target counts if at least half is sampled.
        """
        doc_epochs = (
            self.spans.groupBy("doc_id", "epoch")
            .agg(F.sum("words").alias("words"))
            .join(self.sizes, "doc_id")
        )
        copy_counts = (
            doc_epochs.filter("2 * words >= size")
            .groupBy("doc_id", "version")
            .agg(F.count("*").alias("copies"))
        )
        selected_docs = join_selected_rows(
            self.docs, stored(copy_counts, "copies"), _CONTENT_COLUMNS
        )
        return selected_docs.select(
            F.inline(F.array_repeat("row", F.col("copies").cast("int")))
        )


def weights_by_name(weights: Mapping[str | None, float]) -> Column:
    """Look up each source's weight by name; unlisted sources are excluded from the mix."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(0.0))


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to the sources, in code point order with nulls last."""
    return F.get(
        F.array(*(F.lit(float(weight)) for weight in weights)),
        (F.col("place") % len(weights)).cast("int"),
    )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 512,
    seed: int = 0,
) -> Mix:
    """Build a mix of ``share`` times the word count of ``docs``, allocated by the ``weight`` of each ``source``.

    The weight may depend on ``source``, ``source_size`` and ``place``, the source's zero-based rank in code point
    order with nulls last. No task holds all sources, so ``source`` can have high cardinality, like a crawl's hosts.

    Targets are capped at ``max_epochs`` times the source's size, and the excess is redistributed to the other sources
    by weight. Each source contributes exactly its rounded target, so only its last block is partial, and no document
    repeats until all others in its source have been sampled. The result depends on the rows and the seed, not on
    row order.

    A null source is treated as a separate source. A text that is null or has no words has size 0 and is never
    sampled. Rows with a null id are dropped, and rows that share an id are deduplicated (see ``deduplicate_by_id``).
    """
    versioned_docs = add_content_version(
        docs, "source", word_count("text").alias("size"), content=_CONTENT_COLUMNS
    )
    doc_sizes = stored(
        deduplicate_by_id(versioned_docs).withColumn("stream", F.xxhash64("source")),
        "sizes",
    )
    source_totals = stored(
        _rank_sources(doc_sizes).withColumn("weight", weight), "source-weights"
    )
    sources = _with_targets(source_totals, share, max_epochs).withColumn(
        "quota", F.round("target").cast("long")
    )
    sources = sources.withColumn(
        "n_blocks", F.expr(f"(quota + {block_words - 1}) div {block_words}")
    )
    sources = sources.withColumn("range", F.shiftright("stream", 64 - _RANGE_BITS))
    sources = _with_prefix_sum(
        sources, "end_point", F.col("n_blocks"), [], ["stream"]
    ).drop("range", "place")
    sources = stored(
        sources.withColumn("end_point", F.expr("end_point + n_blocks")), "sources"
    )
    spans = _schedule_slots(sources).join(
        _split_into_blocks(doc_sizes, sources, block_words, seed), ["stream", "block"]
    )
    return Mix(
        docs,
        doc_sizes,
        sources,
        spans.select("slot", "doc_id", "epoch", "first_word", "words"),
    )


def golden_ratio_stride(n_slots: int) -> int:
    """Return the stride near ``n_slots`` / golden ratio whose multiples cover every point once, most uniformly.

    The discrepancy of such points is bounded by the sum of the continued fraction terms of stride / ``n_slots``.
    """

    def discrepancy_bound(stride: int) -> int:
        total, dividend = 0, n_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal_stride = (math.isqrt(5 * n_slots**2) - n_slots) // 2
    candidates = range(
        max(ideal_stride - _STRIDE_CANDIDATES, 1), ideal_stride + _STRIDE_CANDIDATES
    )
    coprime_strides = (
        stride for stride in candidates if math.gcd(stride, n_slots) == 1
    )
    return min(
        coprime_strides,
        key=lambda stride: (discrepancy_bound(stride), abs(stride - ideal_stride)),
    )


def _rank_sources(doc_sizes: DataFrame) -> DataFrame:
    """Return one row per source, with its ``source_size`` and its zero-based rank as ``place``."""
    source_totals = doc_sizes.groupBy("stream", "source").agg(
        F.sum("size").alias("source_size")
    )
    order_cols = ["is_null", "source"]
    partitioned = source_totals.withColumn(
        "is_null", F.isnull("source")
    ).repartitionByRange(*order_cols)
    # Range boundaries come from a sample, so materialize them to give both downstream steps the same partition ids.
    partitioned = stored(
        partitioned.withColumn("range", F.spark_partition_id()), "source-sizes"
    )
    return _with_prefix_sum(partitioned, "place", F.lit(1), [], order_cols).drop(
        "range", "is_null"
    )


def _with_targets(source_totals: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the ``level`` of words per unit weight until no more sources are capped.

    Each iteration is one aggregation over the sources. This is Newton's method on the allocated word count, so it
    converges in a few iterations.
    """
    weight = F.col("weight")
    cap = F.when(weight > 0, F.col("source_size") * max_epochs).otherwise(0)

    def compute_next_level(level: float) -> float:
        is_below_cap = cap > level * weight
        remaining_words = F.sum("source_size") * share - F.sum(
            F.when(is_below_cap, 0).otherwise(cap)
        )
        # Sum as decimals, because a sum of doubles would depend on the order in which tasks finish.
        remaining_weight = F.sum(
            F.when(is_below_cap & (weight > 0), weight).cast("decimal(38, 18)")
        ).cast("double")
        return (
            source_totals.agg(F.try_divide(remaining_words, remaining_weight)).first()[
                0
            ]
            or 0.0
        )

    level = 0.0
    while (next_level := compute_next_level(level)) > level:
        level = next_level
    return source_totals.withColumn(
        "target", F.least(cap.cast("double"), level * weight)
    )


def _schedule_slots(sources: DataFrame) -> DataFrame:
    """Assign each ``slot`` to a ``stream``, with its rank among that stream's slots as ``block``.

    The points are a permutation of the slots, so each source gets exactly as many slots as it has blocks.
    """
    n_slots = sources.agg(F.sum("n_blocks")).first()[0] or 0
    modulus = max(n_slots, 1)
    point = F.expr(
        f"CAST(CAST(slot AS decimal(18)) * {golden_ratio_stride(modulus)} % {modulus} AS long)"
    )
    points = sources.sparkSession.range(n_slots).toDF("slot").withColumn("point", point)
    # Binning the intervals into cells turns the range join into an equi-join, with many join keys for a large source.
    cells = F.expr(
        f"sequence((end_point - n_blocks) div {_POINTS_PER_CELL}, (end_point - 1) div {_POINTS_PER_CELL})"
    )
    intervals = sources.filter("n_blocks > 0").select(
        "stream", "end_point", "n_blocks", F.explode(cells).alias("cell")
    )
    slots = points.withColumn("cell", F.expr(f"point div {_POINTS_PER_CELL}")).join(
        intervals, "cell"
    )
    slots = slots.filter("point >= end_point - n_blocks AND point < end_point").select(
        "slot", "stream"
    )
    bucketed = slots.withColumn(
        "range", F.expr(f"slot div {(n_slots >> _RANGE_BITS) + 1}")
    )
    return _with_prefix_sum(bucketed, "block", F.lit(1), ["stream"], ["slot"])


def _split_into_blocks(
    doc_sizes: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Return the document spans in each ``block`` of each ``stream``, up to the stream's quota."""
    docs = doc_sizes.filter("size > 0").join(
        sources.filter("quota > 0").select("stream", "source_size", "quota"), "stream"
    )
    epochs = F.explode(F.expr("sequence(0, (quota - 1) div source_size)")).alias(
        "epoch"
    )
    doc_epochs = docs.select("stream", "doc_id", "size", "source_size", "quota", epochs)
    doc_epochs = doc_epochs.withColumn(
        "turn", F.xxhash64(F.lit(seed), "epoch", "doc_id")
    )
    bucketed = doc_epochs.withColumn("range", F.shiftright("turn", 64 - _RANGE_BITS))
    doc_offsets = _with_prefix_sum(
        bucketed, "start", F.col("size"), ["stream", "epoch"], ["turn", "doc_id"]
    )
    doc_offsets = doc_offsets.withColumn(
        "start", F.expr("epoch * source_size + start")
    ).filter("start < quota")
    doc_offsets = doc_offsets.withColumn("stop", F.expr("least(start + size, quota)"))
    block_ids = F.expr(
        f"sequence(start div {block_words}, (stop - 1) div {block_words})"
    )
    span_start = F.greatest("start", F.col("block") * block_words)
    span_length = F.least("stop", (F.col("block") + 1) * block_words) - span_start
    return doc_offsets.withColumn("block", F.explode(block_ids)).select(
        "stream",
        "block",
        "doc_id",
        "epoch",
        (span_start - F.col("start")).alias("first_word"),
        span_length.alias("words"),
    )


def _with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_cols: list[str],
    order_cols: list[str],
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` within each group, without sorting a whole group in one task.

    The ``range`` column splits the sort order into buckets. Each bucket is summed independently, then offset by the
    total of the preceding buckets.
    """

    def sum_preceding(
        column: Column, partition_by: list[str], order_by: list[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    bucket_keys = [*group_cols, "range"]
    bucket_totals = df.groupBy(bucket_keys).agg(F.sum(value).alias("total"))
    bucket_offsets = bucket_totals.select(
        *bucket_keys, sum_preceding(F.col("total"), group_cols, ["range"]).alias("base")
    )
    return (
        df.join(bucket_offsets, bucket_keys)
        .withColumn(
            output_col, F.col("base") + sum_preceding(value, bucket_keys, order_cols)
        )
        .drop("base")
    )
