"""Queries that run the corpus operators with production settings on a directory of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekfeat.llm.backoff import TokenizedCorpus, fit_backoff
from weekfeat.llm.decontamination import measure_contamination
from weekfeat.llm.language import fit_languages
from weekfeat.llm.mixing import Mix, mix_sources, cyclic_weights
from weekfeat.llm.near_duplicates import find_duplicate_groups
from weekfeat.llm.quality import QualityModel, fit_quality
from weekfeat.llm.token_shards import read_index, read_shards, write_shards
from weekfeat.llm.tokenizer import Vocabulary
from weekfeat.llm.top_k import top_k
from weekfeat.llm.toxicity import fit_tagger, infer_spans
from weekfeat.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from weekfeat.session import work_folder
from weekfeat.sources.tables import read_table

URL_RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5
SOURCE_WEIGHTS = (5, 2, 1)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule, verdict and flagged URL terms."""
    classified = classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "strict_terms",
        "soft_terms",
        "soft_weight",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct bigram count and near-duplicate group at a Jaccard threshold of 0.8."""
    return find_duplicate_groups(read_table(spark, data_dir, "documents"), width=2)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality. Labels for a quarter of the documents are held out."""
    docs = read_table(spark, data_dir, "documents")
    scored = train_quality_model(docs, data_dir).score(docs)
    return scored.select(
        "doc_id", _is_quality_holdout(), "score", _predicted_label(QUALITY_THRESHOLD)
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram backoff model of the full corpus, using per-word leave-one-out counts."""
    corpus = TokenizedCorpus.of(read_table(spark, data_dir, "documents"))
    return fit_backoff(corpus, leave_one_out=True).score(corpus)


def toxic_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans. Labels for a fifth of the documents are held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(folds=5, fold=0)
    tagger = fit_tagger(
        infer_spans(docs, _read_training_labels(spark, data_dir, "toxic", held_out))
    )
    tagged = tagger.tag(docs, TOXICITY_THRESHOLD)
    return tagged.select(
        "doc_id", held_out, "score", _predicted_label(TOXICITY_THRESHOLD), "spans"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, its source's size and target, and the number of words it contributes to the mix."""
    return build_weighted_mix(read_table(spark, data_dir, "documents")).usage()


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards, then read them back and return metadata for each record."""
    return build_token_sequences(read_table(spark, data_dir, "documents"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's most likely language. A third of the documents are held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(folds=3, fold=1)
    return (
        fit_languages(docs.filter(~held_out))
        .predict(docs)
        .select("doc_id", held_out, "lang_pred", "score")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every 50th vector by inner product, after quantizing to steps of 1 / 256."""

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * 256
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", F.transform("embedding", quantize).alias("embedding")
    )
    return top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for a 13-gram from a benchmark item, allowing up to two word substitutions."""
    return measure_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on ``docs``, excluding the holdout fold."""
    return fit_quality(
        docs,
        _read_training_labels(
            docs.sparkSession, data_dir, "quality", _is_quality_holdout()
        ),
    )


def build_weighted_mix(docs: DataFrame) -> Mix:
    """Build a weighted source mix targeting the word count of ``docs``, using each document at most three times."""
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS), share=1.0, max_epochs=3)


def build_token_sequences(docs: DataFrame, location: str | None = None) -> DataFrame:
    """Write ``docs`` as token shards, by default in the shared folder, and return one row per stored record.

    Each row has the record's location, its ``sequence`` number before the permutation, its token count excluding
    padding, its ordered document ids, and a checksum of its bytes.
    """
    spark = docs.sparkSession
    location = location or work_folder(spark, "token-shards")
    write_shards(docs, location, Vocabulary.load())
    records = read_shards(spark, location).select(
        "slot", "shard", "byte_offset", F.crc32("tokens").alias("crc32")
    )
    doc_ids = F.sort_array(F.collect_list(F.struct("position", "doc_id")))[
        "doc_id"
    ].alias("doc_ids")
    by_slot = read_index(spark, location).groupBy("slot")
    slot_metadata = by_slot.agg(
        F.min("sequence").alias("sequence"),
        F.sum("n_tokens").alias("n_tokens"),
        doc_ids,
    )
    joined = records.join(slot_metadata, "slot")
    return joined.select(
        "slot", "shard", "byte_offset", "sequence", "n_tokens", "doc_ids", "crc32"
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _is_in_fold(folds: int, fold: int) -> Column:
    """Return whether the document is in the given fold. Documents with a null id belong to no fold."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _is_quality_holdout() -> Column:
    return _is_in_fold(folds=4, fold=2)


def _predicted_label(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")
