"""Stupid Backoff language model scoring (Brants et al., 2007).

A word's score is the relative frequency of the longest known n-gram ending in it, multiplied by ``alpha`` for each
context word dropped. An out-of-vocabulary word backs off one more step, to a frequency of 1 / corpus word count.

The model is a hash-partitioned table of n-gram counts and is never broadcast. To score documents, their n-grams are
exploded, joined to that table partition by partition, and aggregated per document. Two optimizations keep the
shuffles small. Documents are processed in blocks, and each block emits only its distinct n-grams, which avoids hot
keys. A block's keys for each partition are also packed into one binary value, which the JVM only has to copy.

Text is split on ASCII whitespace and lowercased. Words and n-grams are represented as 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekfeat.llm.arrays import (
    CodePointBatch,
    lower_case,
    hash_ngrams,
    lengths_to_offsets,
    mark_run_starts,
)
from weekfeat.llm.documents import WHITE_SPACE
from weekfeat.llm.execution import Batches, map_batches, stored
from weekfeat.operators.joins import union_by_name

_PACKED_SCHEMA = "partition long, keys binary, counts binary"
_KEYS_PER_ROW = 20_000


@dataclass(frozen=True)
class TokenizedCorpus:
    """Documents tokenized once and materialized as ``blocks``, because counting and scoring read them many times.

    Every input row is a separate document, even if it is a duplicate or has a null id. A null text has no words.
    """

    blocks: DataFrame

    @classmethod
    def of(cls, docs: DataFrame) -> TokenizedCorpus:
        """Tokenize ``docs``, reading only the ``doc_id`` and ``text`` columns."""
        texts = docs.select(F.col("doc_id").cast("long"), "text")
        schema = (
            "doc_ids array<long>, lengths array<long>, vocabulary binary, words binary"
        )
        blocks = map_batches(texts, lambda batches: map(_encode_block, batches), schema)
        return cls(
            stored(blocks.withColumn("block", F.monotonically_increasing_id()), "words")
        )

    def n_words(self) -> int:
        return (
            self.blocks.select(F.explode("lengths").alias("length"))
            .agg(F.sum("length"))
            .first()[0]
            or 0
        )

    def split(self, n_shards: int) -> list[TokenizedCorpus]:
        """Shard the corpus by block range, so that reading one shard skips the files of the others."""
        step = (self.blocks.agg(F.max("block")).first()[0] or 0) // n_shards + 1
        range_filters = (
            F.col("block").between(shard * step, (shard + 1) * step - 1)
            for shard in range(n_shards)
        )
        return [
            TokenizedCorpus(self.blocks.filter(in_range)) for in_range in range_filters
        ]

    def exploded(
        self, order: int, n_partitions: int, partition_range: range | None = None
    ) -> DataFrame:
        """Return the distinct n-gram ``keys`` and their ``counts`` per ``block`` and ``partition``.

        If ``partition_range`` is given, only those partitions are included.
        """
        partition_range = (
            range(n_partitions) if partition_range is None else partition_range
        )
        lower_bound, upper_bound = (
            _partition_lower_bound(partition, n_partitions)
            for partition in (partition_range.start, partition_range.stop)
        )

        def explode_ngrams(batches: Batches) -> Batches:
            for block in (row for batch in batches for row in batch.to_struct_array()):
                keys = np.concatenate(
                    [
                        hashes[(hashes >= lower_bound) & (hashes < upper_bound)]
                        for hashes in _compute_ngram_keys(block, order)
                    ]
                )
                keys.sort()
                run_starts = np.flatnonzero(mark_run_starts(keys))
                packed = _pack_partitions(
                    keys[run_starts],
                    np.diff(run_starts, append=len(keys)),
                    n_partitions,
                )
                yield packed.append_column(
                    "block", pa.repeat(block["block"], len(packed))
                )

        return map_batches(self.blocks, explode_ngrams, f"{_PACKED_SCHEMA}, block long")


@dataclass(frozen=True)
class BackoffModel:
    """A fitted Stupid Backoff model.

    The ``counts`` table holds the ``keys`` and ``counts`` of known n-grams of up to ``order`` words, by ``partition``.
    """

    counts: DataFrame
    n_partitions: int
    n_words: int
    order: int
    alpha: float

    def score(self, corpus: TokenizedCorpus, n_passes: int = 6) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``log_score`` (natural log) and ``perplexity`` for each document.

        A document without words has log score 0 and null perplexity. The blocks are scored in ``n_passes`` jobs,
        each of which needs scratch space only for its own shard.
        """
        order = self.order
        n_words = self.n_words
        alpha = self.alpha
        n_partitions = self.n_partitions

        def score_block(block: pa.Table, matches: pa.Table) -> pa.Table:
            counts = _unpack(matches.sort_by("partition")["counts"].combine_chunks())
            return _compute_log_scores(
                block.to_struct_array()[0], counts, order, n_words, alpha
            )

        scores = []
        for shard in corpus.split(n_passes):
            join_input = union_by_name(
                [self.counts, shard.exploded(order, n_partitions).drop("counts")]
            )
            build_side_first = join_input.repartition("partition").sortWithinPartitions(
                "partition", "block"
            )
            matches = map_batches(
                build_side_first,
                _join_partitions,
                "block long, partition long, counts binary",
            )
            cogrouped = shard.blocks.groupBy("block").cogroup(matches.groupBy("block"))
            shard_scores = cogrouped.applyInArrow(
                score_block, "doc_id long, n_words long, log_score double"
            )
            scores.append(stored(shard_scores, "log-scores"))
        return union_by_name(scores).withColumn(
            "perplexity", F.exp(-F.try_divide("log_score", "n_words"))
        )


def fit_backoff(
    corpus: TokenizedCorpus,
    order: int = 3,
    alpha: float = 0.4,
    leave_one_out: bool = False,
    partition_ngrams: int = 2_000_000,
    n_passes: int = 3,
) -> BackoffModel:
    """Fit a model by counting all n-grams of up to ``order`` words, at most about ``partition_ngrams`` per partition.

    Use ``leave_one_out`` to score the training corpus: it decrements every count, so a word does not contribute to
    its own score and singleton n-grams need not be stored. The partitions are counted in ``n_passes`` jobs.
    """
    discount = int(leave_one_out)
    n_words = corpus.n_words()
    n_partitions = max(1, math.ceil(order * n_words / partition_ngrams))

    def aggregate_counts(batches: Batches) -> Batches:
        for partition_batches in _group_by_partition(batches):
            keys, counts = _sum_counts_by_key(partition_batches, partition_ngrams)
            retained_indices = np.flatnonzero(counts > discount)
            for chunk in np.array_split(
                retained_indices, len(retained_indices) // _KEYS_PER_ROW + 1
            ):
                yield _pack_partitions(
                    keys[chunk], counts[chunk] - discount, n_partitions
                )

    count_tables = []
    for pass_index in range(n_passes):
        partition_range = range(
            pass_index * n_partitions // n_passes,
            (pass_index + 1) * n_partitions // n_passes,
        )
        exploded = corpus.exploded(order, n_partitions, partition_range).drop("block")
        partitioned = exploded.repartition("partition").sortWithinPartitions(
            "partition"
        )
        count_tables.append(
            stored(
                map_batches(partitioned, aggregate_counts, _PACKED_SCHEMA),
                "ngram-counts",
            )
        )
    return BackoffModel(
        union_by_name(count_tables),
        n_partitions,
        max(n_words - discount, 1),
        order,
        alpha,
    )


def _encode_block(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Encode a batch of documents as one row, dictionary-encoding words against a per-block vocabulary of hashes."""
    code_points = CodePointBatch(docs["text"])
    words = code_points.runs(lambda character: character not in WHITE_SPACE)
    vocabulary, word_ids = np.unique(
        code_points.span_hasher(lower_case)(words.starts, words.ends),
        return_inverse=True,
    )
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
            "lengths": [np.bincount(words.owners, minlength=len(docs))],
            "vocabulary": [vocabulary.tobytes()],
            "words": [word_ids.astype(np.min_scalar_type(len(vocabulary))).tobytes()],
        }
    )


def _compute_ngram_keys(block: pa.StructScalar, order: int) -> list[np.ndarray]:
    """Return a block's n-gram keys in text order, as one array per n-gram size."""
    vocabulary = np.frombuffer(block["vocabulary"].as_py(), np.uint64)
    doc_lengths = block["lengths"].values.to_numpy()
    word_hashes = vocabulary[
        np.frombuffer(block["words"].as_py(), np.min_scalar_type(len(vocabulary)))
    ]
    doc_indices = np.repeat(np.arange(len(doc_lengths)), doc_lengths)
    return [
        hash_ngrams(word_hashes, doc_indices, ngram_size)[0].view(np.int64)
        for ngram_size in range(1, order + 1)
    ]


def _assign_partitions(keys: np.ndarray, n_partitions: int) -> np.ndarray:
    """Assign keys to partitions by hash range, so sorted keys are also sorted by partition."""
    return ((keys >> 32) + (1 << 31)) * n_partitions >> 32


def _partition_lower_bound(partition: int, n_partitions: int) -> int:
    return (-(-(partition << 32) // n_partitions) - (1 << 31)) << 32


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the 64-bit integers between each pair of consecutive offsets into one binary value."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack(packed: pa.Array) -> np.ndarray:
    """Unpack binary values into a single int64 array, preserving order."""
    concatenated = pc.binary_join(
        pa.ListArray.from_arrays([0, len(packed)], packed.cast(pa.binary())), b""
    )
    return np.frombuffer(concatenated[0].as_buffer(), np.int64)


def _pack_partitions(
    keys: np.ndarray, counts: np.ndarray, n_partitions: int
) -> pa.RecordBatch:
    """Pack keys and counts into one row per run of consecutive keys in the same partition."""
    partitions = _assign_partitions(keys, n_partitions)
    run_starts = np.flatnonzero(mark_run_starts(partitions))
    keys, counts = (
        _pack(values, np.append(run_starts, len(values))) for values in (keys, counts)
    )
    return pa.record_batch(
        {"partition": partitions[run_starts], "keys": keys, "counts": counts}
    )


def _group_by_partition(batches: Batches) -> Iterator[Batches]:
    """Return one iterator of batches per partition. The input must be sorted by partition."""

    def split_batch(batch: pa.RecordBatch) -> Batches:
        run_starts = np.flatnonzero(mark_run_starts(batch["partition"].to_numpy()))
        return map(batch.slice, run_starts, np.diff(run_starts, append=len(batch)))

    chunks = (chunk for batch in batches for chunk in split_batch(batch))
    return (
        group
        for _, group in groupby(chunks, lambda chunk: chunk["partition"][0].as_py())
    )


def _sum_counts_by_key(
    partition_batches: Batches, max_buffered: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a partition's distinct keys in ascending order, and the total count for each."""

    def merge_counts(
        partial_counts: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = map(np.concatenate, zip(*partial_counts, strict=True))
        order = np.argsort(keys)
        run_starts = np.flatnonzero(mark_run_starts(keys[order]))
        return keys[order[run_starts]], np.add.reduceat(counts[order], run_starts)

    partial_counts, n_buffered = [], 0
    for batch in partition_batches:
        partial_counts.append((_unpack(batch["keys"]), _unpack(batch["counts"])))
        n_buffered += len(partial_counts[-1][0])
        if n_buffered > max_buffered:
            partial_counts, n_buffered = [merge_counts(partial_counts)], 0
    return merge_counts(partial_counts)


def _join_partitions(batches: Batches) -> Batches:
    """Left join each block's keys to the model's counts, one partition at a time.

    Model rows (null ``block``) are the in-memory build side, and the blocks' keys are streamed as the probe side.
    """
    for partition_batches in _group_by_partition(batches):
        # End the table with a max-int64 sentinel key, so every binary search stays in bounds.
        keys = np.array([np.iinfo(np.int64).max])
        counts = np.array([0])
        for batch in partition_batches:
            n_build_rows = batch["block"].null_count
            if n_build_rows:
                keys = np.append(_unpack(batch["keys"][:n_build_rows]), keys)
                counts = np.append(_unpack(batch["counts"][:n_build_rows]), counts)
                order = np.argsort(keys, kind="stable")
                keys, counts = keys[order], counts[order]
            probe_rows = batch.slice(n_build_rows)
            probe_keys = _unpack(probe_rows["keys"])
            positions = np.searchsorted(keys, probe_keys)
            offsets = (
                lengths_to_offsets(pc.binary_length(probe_rows["keys"]).to_numpy())
                // probe_keys.itemsize
            )
            matched_counts = _pack(
                counts[positions] * (keys[positions] == probe_keys), offsets
            )
            yield pa.record_batch(
                {
                    "block": probe_rows["block"],
                    "partition": probe_rows["partition"],
                    "counts": matched_counts,
                }
            )


def _compute_log_scores(
    block: pa.StructScalar, counts: np.ndarray, order: int, n_words: int, alpha: float
) -> pa.Table:
    """Score a block's documents, given the ``counts`` of its distinct n-grams sorted by key."""
    keys = _compute_ngram_keys(block, order)
    doc_lengths = block["lengths"].values.to_numpy()
    doc_indices = np.repeat(np.arange(len(doc_lengths)), doc_lengths)
    max_sizes = np.minimum(
        np.arange(len(doc_indices)) - lengths_to_offsets(doc_lengths)[doc_indices] + 1,
        order,
    )
    counts_in_text_order = counts[
        np.unique(np.concatenate(keys), return_inverse=True)[1]
    ]
    frequencies = np.full(len(doc_indices), 1 / n_words)
    backoff_steps = max_sizes.copy()
    context_counts = np.full(len(doc_indices), n_words)
    for ngram_size, ngram_counts in enumerate(
        np.split(
            counts_in_text_order,
            lengths_to_offsets([len(hashes) for hashes in keys])[1:-1],
        ),
        start=1,
    ):
        counts_by_end = np.zeros(len(doc_indices), dtype=np.int64)
        counts_by_end[max_sizes >= ngram_size] = ngram_counts
        matched = np.flatnonzero((counts_by_end > 0) & (context_counts > 0))
        frequencies[matched], backoff_steps[matched] = (
            counts_by_end[matched] / context_counts[matched],
            max_sizes[matched] - ngram_size,
        )
        context_counts = np.roll(counts_by_end, 1)
    log_scores = np.bincount(
        doc_indices,
        np.log(frequencies) + backoff_steps * math.log(alpha),
        minlength=len(doc_lengths),
    )
    return pa.table(
        {
            "doc_id": block["doc_ids"].values,
            "n_words": doc_lengths,
            "log_score": log_scores.astype(float),
        }
    )
