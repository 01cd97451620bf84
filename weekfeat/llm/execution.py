"""Execution helpers that limit Arrow batch sizes and clean up shuffle files after materializing a result."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekfeat.session import default_settings, materialize

Batches = Iterator[pa.RecordBatch]

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "1m"

_COMPACT_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.dictionary.page.size": str(8 << 20),
}


def compact_write_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which writes compress well and delete their shuffle files.

    Retries no longer need the shuffle files once the result is written.
    """
    return default_settings(spark, _COMPACT_WRITE_CONF)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as a table in the shared directory, so that it survives executor loss."""
    with compact_write_conf(df.sparkSession):
        return materialize(df, purpose)


def make_batch_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to one batch of values at a time."""
    _limit_batch_size(spark)
    return F.arrow_udf(lambda values: func(values), return_type)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` over batches of bounded size."""
    _limit_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def _limit_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size, unless the session already sets it.

    Per-character arrays take about 60 times the memory of their text, so Spark's default is far too high. The setting
    is not restored, because plans run lazily, after the call that builds them.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
