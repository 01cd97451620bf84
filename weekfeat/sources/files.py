"""Read raw CSV and NDJSON files from disk or an object store.

All readers handle lines the same way: only LF or CRLF terminates a line, a leading byte order mark is stripped,
and ``line_no`` is the 1-based position among all lines in the file.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from weekfeat.functions.dates import to_utc_ntz
from weekfeat.operators.joins import lookup_join, union_by_name
from weekfeat.session import default_settings, materialize
from weekfeat.sources.folders import Folder
from weekfeat.sources.mounted import MountedFiles
from weekfeat.sources.records import read_records
from weekfeat.specs import SPECS, DatasetSpec

_BYTE_ORDER_MARK_SIZE = 3


@dataclass(frozen=True)
class Deliveries:
    """A set of delivery directories, with one DataFrame of ``lines`` per dataset.

    ``listed`` has one row per ``delivery_id``; if it is ``None``, deliveries are inferred from ``lines``. ``files``
    lists all files, including empty ones, by ``dataset`` and ``delivery_id`` with a nullable ``read_error``;
    if it is ``None``, only files with at least one line are considered present.
    """

    listed: DataFrame | None
    lines: Mapping[str, DataFrame]
    files: DataFrame | None = None

    @classmethod
    def of_lines(cls, lines: Mapping[str, DataFrame]) -> Deliveries:
        """Create an instance containing every delivery that appears in ``lines``."""
        return cls(None, lines)

    @property
    def ids(self) -> DataFrame:
        """A DataFrame with one row per delivery."""
        if self.listed is not None:
            return self.listed
        return union_by_name(
            df.select("delivery_id") for df in self.lines.values()
        ).distinct()

    def restricted_to(self, ids: DataFrame) -> Deliveries:
        """Filter to the deliveries in ``ids``, which must have one row per delivery."""
        lines = {
            name: lookup_join(df, ids, ["delivery_id"], "left_semi")
            for name, df in self.lines.items()
        }
        return replace(self, listed=ids, lines=lines)

    def renumbered(self, delivery_id: Column) -> Deliveries:
        """Return a copy with the existing IDs remapped by the ``delivery_id`` expression."""

        def remap_ids(df: DataFrame | None) -> DataFrame | None:
            return None if df is None else df.withColumn("delivery_id", delivery_id)

        lines = {name: remap_ids(df) for name, df in self.lines.items()}
        return Deliveries(remap_ids(self.listed), lines, remap_ids(self.files))


def read_files(spark: SparkSession, location: str, spec: DatasetSpec) -> DataFrame:
    """Read typed records from a CSV or NDJSON file, directory or glob, with the source path in ``file``."""
    lines, _ = _copy_lines(_scan_text(spark.read, location))
    records = read_records(
        lines.selectExpr("file AS delivery_id", "line_no", "line"), spec
    )
    return records.drop("dataset").withColumnRenamed("delivery_id", "file")


def read_deliveries(
    spark: SparkSession, location: str, specs: Sequence[DatasetSpec] = SPECS
) -> Deliveries:
    """Read each directory at or below ``location`` that contains a file named in ``specs`` as one delivery.

    ``delivery_id`` is the directory path, ``feed_id`` is its parent path, and ``landed_at`` is the latest
    modification time of its files, in UTC.

    Lines are staged in the shared directory once, so the load uses exactly the lines that were validated, even
    if a producer replaces a file in between. A partially read file does not fail the job: it is detected by
    comparing the bytes read with the file length and flagged with a ``read_error``.
    """
    dataset_by_file = F.create_map(
        *[F.lit(name) for spec in specs for name in (spec.file_name, spec.name)]
    )
    dataset = dataset_by_file[F.substring_index("file", "/", -1)]
    delivery_id = _parent("file").alias("delivery_id")
    listing, staged_lines, bytes_read = _copy_files(
        spark, location, [spec.file_name for spec in specs]
    )
    read_error = F.expr(
        f"CASE WHEN zeroifnull(size) + {_BYTE_ORDER_MARK_SIZE} < length "
        "THEN format_string('only %d of %d bytes could be read', zeroifnull(size), length) END AS read_error"
    )
    files = listing.join(bytes_read, "file", "left").select(
        dataset.alias("dataset"), delivery_id, read_error
    )
    lines = {
        spec.name: staged_lines.filter(F.col("file_name") == spec.file_name).select(
            delivery_id, "line_no", "line"
        )
        for spec in specs
    }
    ids = listing.groupBy(delivery_id, _parent(delivery_id).alias("feed_id")).agg(
        to_utc_ntz(F.timestamp_millis(F.max("modified"))).alias("landed_at")
    )
    return Deliveries(ids, lines, files)


def _copy_files(
    spark: SparkSession, location: str, names: Sequence[str]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Recursively stage files matching ``names`` in ``location``; return their listing, lines and bytes read."""
    root = Folder(spark, location).mounted_uri()
    if root is not None:
        mounted = MountedFiles(spark, root, frozenset(names))
        listing = _list_files(mounted)
        return listing, *_copy_lines(mounted.text(listing))
    read_options = {
        "recursiveFileLookup": "true",
        "pathGlobFilter": "{" + ",".join(names) + "}",
    }
    # By default, Spark launches one listing task per directory and one read task per 32 small files.
    small_file_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            4 * spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": "64k",
    }
    with default_settings(spark, small_file_settings):
        listing = _list_files(
            spark.read.format("binaryFile").options(**read_options).load(location)
        )
        lenient_reader = spark.read.options(
            **read_options, ignoreCorruptFiles="true", ignoreMissingFiles="true"
        )
        return listing, *_copy_lines(_scan_text(lenient_reader, location))


def _list_files(scan: DataFrame | MountedFiles) -> DataFrame:
    """Return ``file``, ``length`` and ``modified`` per file, including empty files that Spark lists but never scans."""
    if isinstance(scan, MountedFiles):
        return scan.listing()
    spark = scan.sparkSession
    metadata = scan.selectExpr(
        "_metadata.file_path AS file",
        "length",
        "unix_millis(modificationTime) AS modified",
    )
    non_empty_df = materialize(metadata, "delivered-files")
    paths = spark.createDataFrame(
        [(re.sub(":///", ":/", uri, count=1),) for uri in scan.inputFiles()],
        "file string",
    )
    unscanned_paths = [
        row.file for row in paths.join(non_empty_df, "file", "left_anti").collect()
    ]
    empty_files = [
        (file, 0, Folder(spark, unquote(file)).modified_millis())
        for file in unscanned_paths
    ]
    return (
        non_empty_df.union(spark.createDataFrame(empty_files, non_empty_df.schema))
        if empty_files
        else non_empty_df
    )


def _scan_text(reader: DataFrameReader, location: str) -> DataFrame:
    return reader.text(location, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_name AS file_name",
        "_metadata.file_block_start AS piece",
        "value",
    )


def _copy_lines(text_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the staged lines with ``file``, ``file_name`` and ``line_no``, and the bytes read per file (``size``).

    Large files are read in input splits, and row IDs are consecutive within each split. One offset per split
    is therefore enough to number all lines without shuffling a whole file into one partition.
    """
    lines = text_df.selectExpr(
        "file",
        "file_name",
        "piece",
        "monotonically_increasing_id() AS row_id",
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
        "octet_length(value) + 1 AS size",
    )
    staged_lines = materialize(lines, "delivered-lines")
    splits = staged_lines.groupBy("file", "piece").agg(
        F.expr("max(row_id) AS last_id"),
        F.expr("count(*) AS line_count"),
        F.expr("sum(size) AS size"),
    )
    offset = F.sum("line_count").over(
        Window.partitionBy("file").orderBy("piece")
    ) - F.col("last_id")
    splits = materialize(
        splits.select("file", "piece", "size", offset.alias("shift")), "file-pieces"
    )
    lines_with_offsets = staged_lines.join(splits.drop("size"), ["file", "piece"])
    bytes_read = splits.groupBy("file").agg(F.expr("sum(size) AS size"))
    return (
        lines_with_offsets.selectExpr(
            "file", "file_name", "row_id + shift AS line_no", "line"
        ),
        bytes_read,
    )


def _parent(path: Column | str) -> Column:
    return F.left(path, F.length(path) - F.length(F.substring_index(path, "/", -1)) - 1)
