"""Pipeline that turns raw documents into token shards in training order.

Each stage consumes the output of the previous stage. All stages but the last return unmodified rows of their input.
When run as a script, it checkpoints each stage's output to a directory so that an interrupted run can resume.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from weekfeat.llm.decontamination import drop_contaminated
from weekfeat.llm.execution import compact_write_conf, stored
from weekfeat.llm.near_duplicates import drop_near_duplicates
from weekfeat.llm.queries import (
    QUALITY_THRESHOLD,
    train_quality_model,
    build_token_sequences,
    build_weighted_mix,
)
from weekfeat.llm.token_shards import write_shards
from weekfeat.llm.tokenizer import Vocabulary
from weekfeat.session import session_builder, unique_name
from weekfeat.sources.folders import Folder
from weekfeat.sources.tables import read_table

log = logging.getLogger(__name__)

_INPUT_MARKER = "input.txt"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the ``labels`` table and drop documents that score too low or have no words."""
    return train_quality_model(docs, sf_dir).keep(docs, QUALITY_THRESHOLD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (five-word shingles, similarity threshold 0.8), keeping the smallest id per cluster."""
    return drop_near_duplicates(docs, width=5)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Each document appears zero to three times."""
    return build_weighted_mix(docs).documents()


def write_token_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write shards to a new ``token-shards-*`` directory in the shared directory and return per-sequence metadata."""
    return build_token_sequences(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_to_weights),
    ("sequences", write_token_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def publish_corpus(
    spark: SparkSession,
    sf_dir: str,
    location: str,
    vocabulary: Vocabulary,
    key: str = "",
) -> str:
    """Write each stage's output to ``<location>/<stage name>`` and return the path of the shard directory.

    Output is staged in ``_attempts`` and moved into place only once complete. Completed stages are skipped, so an
    interrupted run resumes; its partial output stays in ``_attempts``. Raises ``ValueError`` if ``location`` was
    initialized from a different input directory.
    """
    folder = Folder(spark, location)
    if not folder.has(_INPUT_MARKER):
        folder.create_text(_INPUT_MARKER, sf_dir.rstrip("/"))
    if folder.read_text(_INPUT_MARKER) != sf_dir.rstrip("/"):
        raise ValueError(
            f"{location} holds the corpus of {folder.read_text(_INPUT_MARKER)}"
        )
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (shard_stage_name, _) = STAGES
    for name, stage in filter_stages:
        if not folder.has(name):
            staging_dir = f"_attempts/{unique_name(name)}"
            output_df = stage(spark, docs, sf_dir)
            with compact_write_conf(spark):
                output_df.write.parquet(f"{folder.path}/{staging_dir}")
            folder.move(staging_dir, name)
        docs = spark.read.schema(docs.schema).parquet(f"{folder.path}/{name}")
        log.info("%s: %d documents", name, docs.count())
    if not folder.has(shard_stage_name):
        staging_dir = f"_attempts/{unique_name(shard_stage_name)}"
        write_shards(docs, f"{folder.path}/{staging_dir}", vocabulary, key)
        folder.move(staging_dir, shard_stage_name)
    return f"{folder.path}/{shard_stage_name}"


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--tables",
        required=True,
        help="a folder with the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="where each stage gets a folder"
    )
    parser.add_argument(
        "--vocabulary",
        help="a file of BPE ranks; by default the multilingual one in TOKENIZER_DIR",
    )
    parser.add_argument(
        "--key", default="", help="any text; it decides the order of the sequences"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    vocabulary = Vocabulary.load(args.vocabulary)
    spark = (
        SparkSession.getActiveSession()
        or session_builder("corpus-pipeline").getOrCreate()
    )
    log.info(
        "the shards are in %s",
        publish_corpus(spark, args.tables, args.output, vocabulary, args.key),
    )


if __name__ == "__main__":
    main()
