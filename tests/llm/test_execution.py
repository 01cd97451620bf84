"""Test the serialization and batching behavior that the operators rely on when running on a cluster."""

import subprocess
import sys

import pyarrow as pa
from pyspark import cloudpickle

from tests.llm.corpus import documents
from weekfeat.llm.execution import make_batch_udf
from weekfeat.llm.ftrl import Ftrl


def test_task_code_unpickles_without_library_installed():
    script = "import pickle, sys; sys.modules['weekfeat'] = None; pickle.load(sys.stdin.buffer).weights(1.0, 1.0)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(Ftrl()), check=True
    )


def test_udf_batches_respect_byte_limit(spark):
    docs = documents(spark, [(doc_id, "x" * 300_000) for doc_id in range(20)]).coalesce(
        1
    )
    batch_size_udf = make_batch_udf(
        spark, lambda texts: pa.array([len(texts)] * len(texts)), "long"
    )
    assert max(row[0] for row in docs.select(batch_size_udf("text")).collect()) <= 4
