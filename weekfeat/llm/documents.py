"""Shared helpers for document tables: word counts, deduplication by id, salting and sampling labelled examples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekfeat.functions.columns import quoted
from weekfeat.llm.execution import stored
from weekfeat.operators.joins import drop_null_rows, union_by_name

WHITE_SPACE = " \t\n\v\f\r"


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(
        F.coalesce(text, F.lit("")), F.lit(f"[^{WHITE_SPACE}]+")
    ).cast("long")


def add_content_version(
    docs: DataFrame, *columns: Column | str, content: Sequence[str] = ("text",)
) -> DataFrame:
    """Return ``doc_id``, ``version`` and the given columns for the rows with a non-null id.

    The version is a hash of the ``content`` columns, which distinguishes rows that share an id.
    """
    version = F.xxhash64(*content, *(F.isnull(name) for name in content)).alias(
        "version"
    )
    return drop_null_rows(docs, "doc_id").select(
        F.col("doc_id").cast("long"), version, *columns
    )


def deduplicate_by_id(versioned_docs: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, choosing the smallest ``version`` so that the result is deterministic."""
    min_version_row = F.min_by(F.struct(*versioned_docs.columns), "version").alias(
        "chosen"
    )
    return versioned_docs.groupBy("doc_id").agg(min_version_row).select("chosen.*")


def join_selected_rows(
    docs: DataFrame, selected: DataFrame, content: Sequence[str] = ("text",)
) -> DataFrame:
    """Join ``selected`` to ``docs`` on ``doc_id`` and ``version``, adding the matching document as the struct ``row``.

    ``selected`` must be unique on ``doc_id``. Nesting the columns of ``docs`` in a struct avoids name collisions.
    """
    versioned_docs = add_content_version(
        docs, F.struct(*map(quoted, docs.columns)).alias("row"), content=content
    )
    return versioned_docs.dropDuplicates(["doc_id", "version"]).join(
        selected, ["doc_id", "version"]
    )


def salt_texts(docs: DataFrame, repeats_per_salt: int) -> DataFrame:
    """Return every row's ``doc_id`` and ``text``, with a ``salt`` shared by at most ``repeats_per_salt`` duplicates.

    The first salt is null. Numbering duplicate rows would shuffle them to one task, so the rows of a frequent id are
    counted and then regenerated across many tasks. Finding the frequent ids reads only the id column.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").withColumn(
        "id_hash", F.xxhash64("doc_id")
    )
    hot_keys = (
        texts.groupBy("id_hash").count().filter(F.col("count") > repeats_per_salt)
    )
    hot_keys = stored(hot_keys.select("id_hash"), "frequent-ids")
    duplicate_counts = (
        texts.join(hot_keys, "id_hash", "left_semi").groupBy("doc_id", "text").count()
    )
    salts = duplicate_counts.withColumn(
        "first", F.explode(F.expr(f"sequence(0, count - 1, {repeats_per_salt}L)"))
    )
    # Without an explicit partition count, AQE would coalesce these few rows into one task before the explode.
    salts = salts.repartition(
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "text", "first"
    )
    exploded = salts.withColumn(
        "repeat",
        F.explode(F.expr(f"sequence(1, least(count - first, {repeats_per_salt}))")),
    )
    salted = exploded.selectExpr("doc_id", "text", "nullif(first, 0) AS salt")
    return union_by_name(
        [texts.join(hot_keys, "id_hash", "left_anti").drop("id_hash"), salted]
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``text`` and ``label`` for at most ``max_examples`` documents, sampled uniformly by id hash.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1, ids with conflicting labels and null texts
    are ignored. Texts are deduplicated per label, so a large group of duplicates can't dominate a model.
    """
    valid_labels = labels.filter(F.col("label").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter(F.col("label").isin(0, 1))
    )
    sampled_labels = consistent_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = drop_null_rows(docs.select("doc_id", "text"), "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return stored(
        examples.select("text", F.col("label").cast("int")).distinct(), "examples"
    )
