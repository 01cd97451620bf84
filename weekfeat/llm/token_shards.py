"""Binary shards of token ids, stored in training order for sequential reads.

The documents' tokens are concatenated into one stream and split into fixed-length sequences. A keyed Feistel
permutation assigns each sequence a *slot*, its position in training order, and each range of slots forms a shard.
Records have a fixed stride, so a trainer can resume at any slot with one seek. The output directory contains:

- ``shards/shard=N/part-*``: one file of records, each a sequence's little-endian ids followed by one zero id;
- ``index``: Parquet rows that map each document's token ranges to slots and positions;
- ``manifest.json``: the layout. It is written last, so output without it is incomplete.
"""

from __future__ import annotations

import hashlib
import json
import logging
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekfeat.llm.arrays import decode_texts, lengths_to_offsets
from weekfeat.llm.documents import salt_texts
from weekfeat.llm.execution import Batches, compact_write_conf, map_batches, stored
from weekfeat.llm.feistel import permute
from weekfeat.llm.tokenizer import Encoder, Vocabulary
from weekfeat.sources.folders import Folder

log = logging.getLogger(__name__)

MANIFEST = "manifest.json"
INDEX_SCHEMA = "slot long, sequence long, position long, doc_id long, first_token long, n_tokens long"

# The stream has at most _N_LANES * 2 ** _RANGE_BITS buckets, which bounds the size of the broadcast offset table.
_RANGE_BITS = 15
_N_LANES = 4
_REPEATS_PER_SALT = 256


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to locate and decode the record at a slot."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_of_text: int
    key: str
    vocabulary_sha256: str

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def token_bytes(self) -> int:
        return np.dtype(self.dtype).itemsize

    @property
    def stride(self) -> int:
        """Record size in bytes, including the trailing zero id."""
        return (self.sequence_length + 1) * self.token_bytes


def write_shards(
    docs: DataFrame,
    location: str,
    vocabulary: Vocabulary,
    key: str = "",
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    n_passes: int = 2,
) -> ShardLayout:
    """Tokenize the full ``text`` of each document and write the shards to ``location``, which must be new or empty.

    Each text is followed by the end-of-text id, which also pads the last sequence. Null and empty texts are
    skipped. Duplicate rows are kept and spread across the stream, rows with a null ``doc_id`` are kept, and other
    columns are ignored. The output bytes depend on the rows and the key, not on row order or partitioning.

    The shards are written in ``n_passes`` jobs, each of which needs scratch space only for its own shards.
    """
    spark = docs.sparkSession
    folder = Folder(spark, location)
    if folder.names():
        raise FileExistsError(location)
    stream, n_tokens = _build_token_stream(docs, vocabulary, key)
    digest = hashlib.sha256(vocabulary.ranks).hexdigest()
    dtype = vocabulary.dtype.str
    end_of_text = vocabulary.end_of_text
    layout = ShardLayout(
        n_tokens, sequence_length, sequences_per_shard, dtype, end_of_text, key, digest
    )
    chunks = _split_into_sequences(stream, layout)
    shards_per_pass = max(1, math.ceil(layout.n_shards / n_passes))
    shard_folder = Folder(spark, f"{folder.path}/shards").ensure()
    with compact_write_conf(spark):
        chunks.drop("tokens").write.parquet(f"{folder.path}/index")
        for start in range(0, layout.n_shards, shards_per_pass):
            _write_records(
                chunks,
                layout,
                range(start, min(start + shards_per_pass, layout.n_shards)),
                shard_folder,
            )
    folder.create_text(MANIFEST, json.dumps(asdict(layout), indent=2))
    log.info(
        "wrote %d sequences in %d shards to %s",
        layout.n_sequences,
        layout.n_shards,
        location,
    )
    return layout


def read_index(spark: SparkSession, location: str) -> DataFrame:
    """Read the index: one row per document chunk, with its ``slot``, ``position`` and token range in the document."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{location}/index")


def read_shards(spark: SparkSession, location: str) -> DataFrame:
    """Read every record as a row of ``slot``, ``shard``, ``byte_offset`` and binary ``tokens``."""
    layout = ShardLayout(**json.loads(Folder(spark, location).read_text(MANIFEST)))

    def parse_records(batches: Batches) -> Batches:
        for batch in batches:
            for shard, content in zip(
                batch["shard"].to_pylist(), batch["content"], strict=True
            ):
                records = np.frombuffer(content.as_buffer(), np.uint8).reshape(
                    -1, layout.stride
                )
                for indices in np.array_split(
                    np.arange(len(records)), (records.size >> 20) + 1
                ):
                    tokens = [
                        records[i, : -layout.token_bytes].tobytes() for i in indices
                    ]
                    yield pa.record_batch(
                        {
                            "slot": shard * layout.sequences_per_shard + indices,
                            "shard": np.full(len(indices), shard),
                            "byte_offset": indices * layout.stride,
                            "tokens": pa.array(tokens, pa.binary()),
                        }
                    )

    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(f"{location}/shards")
    )
    shards = files.select(
        F.regexp_extract("path", r"shard=(\d+)/[^/]*$", 1).cast("long").alias("shard"),
        "content",
    )
    return map_batches(
        shards, parse_records, "slot long, shard long, byte_offset long, tokens binary"
    )


def iterate_sequences(local_folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield training sequences from a locally mounted output directory, starting at ``first_slot``."""
    layout = ShardLayout(**json.loads(Path(local_folder, MANIFEST).read_text()))
    first_shard, records_to_skip = divmod(first_slot, layout.sequences_per_shard)
    for shard in range(first_shard, layout.n_shards):
        (path,) = Path(local_folder, "shards", f"shard={shard}").glob("part-*")
        with path.open("rb") as file:
            file.seek(records_to_skip * layout.stride if shard == first_shard else 0)
            while record := file.read(layout.stride):
                yield np.frombuffer(record, layout.dtype, layout.sequence_length)


def _build_token_stream(
    docs: DataFrame, vocabulary: Vocabulary, key: str
) -> tuple[DataFrame, int]:
    """Return each document's ``tokens`` with their ``start`` offset in the stream, and the total token count.

    The stream consists of consecutive sections (lanes), each sorted by document hash. Duplicate rows are assigned
    to lanes round-robin, and each salt gives them a different hash.
    """
    sort_key = F.xxhash64(F.lit(key), "doc_id", "text", "salt").alias("turn")
    texts = (
        salt_texts(docs, _REPEATS_PER_SALT)
        .filter(F.col("text") != "")
        .select("doc_id", sort_key, "text")
    )
    with_range = _tokenize(texts, vocabulary).withColumn(
        "range", F.shiftright("turn", 64 - _RANGE_BITS)
    )
    duplicate_index = (
        F.row_number().over(Window.partitionBy("range", "turn").orderBy("doc_id")) - 1
    )
    with_lane = with_range.repartition("range").withColumn(
        "lane", duplicate_index % _N_LANES
    )
    window = (
        Window.partitionBy("range", "lane")
        .orderBy("turn", "doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_end = stored(
        with_lane.withColumn("end", F.sum("n_tokens").over(window)).drop("turn"),
        "tokens",
    )

    bucket_totals = with_end.groupBy("lane", "range").agg(
        F.sum("n_tokens").alias("total")
    )
    base_offset = F.sum("total").over(Window.orderBy("lane", "range")) - F.col("total")
    offsets = stored(bucket_totals.withColumn("base", base_offset), "token-offsets")
    start = (F.col("base") + F.col("end") - F.col("n_tokens")).alias("start")
    stream = with_end.join(F.broadcast(offsets), ["lane", "range"]).select(
        "doc_id", start, "n_tokens", "tokens"
    )
    return stream, offsets.agg(F.sum("total")).first()[0] or 0


def _tokenize(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def encode_batches(batches: Batches) -> Batches:
        encoder = Encoder(vocabulary)
        for batch in batches:
            tokens = [
                encoder.encode(text).tobytes() for text in decode_texts(batch["text"])
            ]
            yield batch.drop_columns("text").append_column(
                "tokens", pa.array(tokens, pa.binary())
            )

    encoded = map_batches(
        texts, encode_batches, "doc_id long, turn long, tokens binary"
    )
    return encoded.withColumn(
        "n_tokens", F.expr(f"length(tokens) div {vocabulary.dtype.itemsize}")
    )


def _split_into_sequences(stream: DataFrame, layout: ShardLayout) -> DataFrame:
    """Split documents at sequence boundaries and return the index columns and ``tokens`` of each chunk."""
    seq_len = layout.sequence_length
    token_bytes = layout.token_bytes

    def split_documents(batches: Batches) -> Batches:
        for batch in batches:
            starts = batch["start"].to_numpy()
            ends = starts + batch["n_tokens"].to_numpy()
            n_chunks = (ends - 1) // seq_len - starts // seq_len + 1
            doc_idx = np.repeat(np.arange(len(batch)), n_chunks)
            sequences = (
                starts[doc_idx] // seq_len
                + np.arange(len(doc_idx))
                - lengths_to_offsets(n_chunks)[doc_idx]
            )
            chunk_starts = np.maximum(starts[doc_idx], sequences * seq_len)
            chunk_sizes = (
                np.minimum(ends[doc_idx], (sequences + 1) * seq_len) - chunk_starts
            )
            # The chunks are already in this order within the batch, so only their byte offsets need computing.
            byte_offsets = pa.py_buffer(
                lengths_to_offsets(chunk_sizes * token_bytes).astype(np.int32)
            )
            token_buffer = pa.py_buffer(b"".join(batch["tokens"].to_pylist()))
            yield pa.record_batch(
                {
                    "slot": permute(sequences, layout.n_sequences, layout.key),
                    "sequence": sequences,
                    "position": chunk_starts % seq_len,
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "first_token": chunk_starts - starts[doc_idx],
                    "n_tokens": chunk_sizes,
                    "tokens": pa.Array.from_buffers(
                        pa.binary(), len(doc_idx), [None, byte_offsets, token_buffer]
                    ),
                }
            )

    return map_batches(stream, split_documents, f"{INDEX_SCHEMA}, tokens binary")


def _write_records(
    chunks: DataFrame, layout: ShardLayout, shards: range, folder: str
) -> None:
    """Write each shard in a single task. Slots are contiguous, so partition ranges are known without sampling.

    Spark's text writer copies bytes unchanged, and its commit protocol keeps retried tasks from leaving partial
    files on any file system. It requires a line separator, which is the zero id that terminates each record.
    """
    shard = F.expr(f"CAST(slot div {layout.sequences_per_shard} AS int)")
    with_shard = chunks.select(shard.alias("shard"), "slot", "position", "tokens")
    partitioned = with_shard.filter(
        F.col("shard").between(shards[0], shards[-1])
    ).repartitionById(len(shards), "shard")
    ordered = F.sort_array(F.collect_list(F.struct("position", "tokens")))["tokens"]
    padding = F.lit(np.array(layout.end_of_text, layout.dtype).tobytes())
    record = F.rpad(
        F.reduce(ordered, F.lit(b""), _concat),
        layout.sequence_length * layout.token_bytes,
        padding,
    )
    records = partitioned.groupBy("shard", "slot").agg(
        record.cast("string").alias("value")
    )
    records = records.sortWithinPartitions("shard", "slot").select("shard", "value")
    records.write.mode("append").partitionBy("shard").text(
        folder, "none", lineSep="\0" * layout.token_bytes
    )


def _concat(front: Column, back: Column) -> Column:
    return F.concat(front, back)
