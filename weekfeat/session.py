"""Utilities for Spark session configuration, the shared working directory and concurrent actions."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def session_builder(app_name: str = "weekfeat") -> SparkSession.Builder:
    """Return a builder with the configuration the jobs require. The caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(
        map={
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            "spark.sql.session.timeZone": "UTC",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.enabled": "false",
        }
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of the given settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder that lasts as long as the process. On a
    cluster the setting is required, because one machine's disk would be lost with that machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    checkpoint_dir = tempfile.mkdtemp(prefix="weekfeat-")
    atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def unique_name(prefix: str | int) -> str:
    """Generate a directory name that is unique across runs and attempts."""
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{unique_name(prefix)}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to the shared directory as Parquet and read it back, so it is computed only once.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = work_folder(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so that large tables don't block small ones."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
