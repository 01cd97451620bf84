"""Recursively list and read large numbers of small files on a file system mounted on all executors.

Spark's built-in readers collect every file status on the driver and take milliseconds to open each file. This module
keeps the listing in a DataFrame and reads thousands of files per task.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from weekfeat.operators.joins import union_by_name
from weekfeat.session import materialize

PIECE_BYTES = 1 << 20
_TASK_BYTES = 64 << 20
_OPEN_COST_BYTES = 4 << 10
_FOLDERS_PER_TASK = 20_000
_BATCH_BYTES = 2 << 20

_ENTRY_SCHEMA = pa.schema(
    {"file": pa.string(), "length": pa.int64(), "modified": pa.int64()}
)
_SPLIT_SCHEMA = pa.schema(
    {"file": pa.string(), "piece": pa.int64(), "lines": pa.list_(pa.binary())}
)

# The characters that Spark escapes in a file's URI.
_URI_ESCAPE_PATTERN = re.compile(r'[\x00-\x20\x7f-\x9f\s"#%<>?\[\\\]^`{|}]')


@dataclass(frozen=True)
class MountedFiles:
    """Distributed reader for the files under the ``file:`` URI ``root`` whose name is in ``names``."""

    spark: SparkSession
    root: str
    names: frozenset[str]

    def listing(self) -> DataFrame:
        """List files breadth-first as ``file``, ``length`` and ``modified``, skipping paths Spark treats as hidden."""
        names = self.names

        def list_entries(dir_uri: str) -> Iterator[tuple[tuple, int]]:
            with suppress(FileNotFoundError), os.scandir(
                unquote(dir_uri.removeprefix("file:"))
            ) as entries:
                for entry in entries:
                    name = entry.name
                    if (
                        name[0] == "."
                        or (name[0] == "_" and "=" not in name)
                        or name.endswith("._COPYING_")
                    ):
                        continue
                    uri = f"{dir_uri}/{_URI_ESCAPE_PATTERN.sub(lambda match: quote(match[0]), name)}"
                    if entry.is_dir():
                        yield (uri, None, None), len(uri)
                    elif name in names:
                        with suppress(FileNotFoundError):
                            status = entry.stat()
                            yield (
                                uri,
                                status.st_size,
                                status.st_mtime_ns // 1_000_000,
                            ), len(uri)

        level_dfs = []
        dirs_df = self.spark.range(1, numPartitions=1).select(
            F.lit(self.root).alias("file")
        )
        while True:
            level_dfs.append(
                materialize(
                    _flat_map_rows(dirs_df, list_entries, _ENTRY_SCHEMA),
                    "delivered-files",
                )
            )
            subdirs_df = level_dfs[-1].where("length IS NULL").select("file")
            subdir_count = subdirs_df.count()
            if not subdir_count:
                return union_by_name(level_dfs).where("length IS NOT NULL")
            dirs_df = subdirs_df.repartition(
                self._tasks(subdir_count // _FOLDERS_PER_TASK), "file"
            )

    def text(self, listing_df: DataFrame) -> DataFrame:
        """Read each line as ``value``, with its ``file`` and the byte offset (``piece``) of the split it starts in.

        An unreadable split yields no lines, so the file is detected as shorter than its listed length.
        """
        split_bytes = PIECE_BYTES

        def read_split(uri: str, offset: int) -> Iterator[tuple[tuple, int]]:
            with suppress(OSError), open(
                unquote(uri.removeprefix("file:")), "rb"
            ) as file:
                if offset:
                    file.seek(offset - 1)
                    file.readline(split_bytes + 1)
                content = file.read(offset + split_bytes - file.tell())
                if content and not content.endswith(b"\n"):
                    content += file.readline()
                if not offset:
                    content = content.removeprefix(codecs.BOM_UTF8)
                if content:
                    yield (uri, offset, content.removesuffix(b"\n").split(b"\n")), len(
                        uri
                    ) + len(content)

        non_empty_df = listing_df.where("length > 0")
        cost_bytes = non_empty_df.agg(
            F.zeroifnull(F.sum(F.col("length") + _OPEN_COST_BYTES))
        ).collect()[0][0]
        splits_df = non_empty_df.selectExpr(
            "file", f"explode(sequence(0L, length - 1, {split_bytes:d}L)) AS piece"
        )
        repartitioned_df = splits_df.repartition(
            self._tasks(cost_bytes // _TASK_BYTES), "file", "piece"
        )
        lines_df = _flat_map_rows(
            repartitioned_df, read_split, _SPLIT_SCHEMA
        ).withColumn("file_name", F.substring_index("file", "/", -1))
        return lines_df.selectExpr(
            "file",
            "file_name",
            "piece",
            "explode(CAST(lines AS ARRAY<STRING>)) AS value",
        )

    def _tasks(self, estimated_tasks: int) -> int:
        return max(estimated_tasks + 1, self.spark.sparkContext.defaultParallelism)


def _flat_map_rows(
    df: DataFrame, func: Callable[..., Iterator[tuple[tuple, int]]], schema: pa.Schema
) -> DataFrame:
    """Flat-map ``func`` over each row's values. It yields ``(row, size_bytes)`` pairs, used to limit Arrow batch size."""

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [list(column) for column in zip(*rows, strict=True)], schema=schema
        )

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            for values in zip(*batch.to_pydict().values(), strict=True):
                for row, size_bytes in func(*values):
                    buffer.append(row)
                    buffer_bytes += size_bytes
                    if buffer_bytes >= _BATCH_BYTES:
                        yield to_record_batch(buffer)
                        buffer, buffer_bytes = [], 0
        if buffer:
            yield to_record_batch(buffer)

    return df.mapInArrow(flat_map_batches, from_arrow_schema(schema))
