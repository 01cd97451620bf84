"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL.

Texts are split into words on whitespace. Unigrams and bigrams are extracted from both the lowercased words and
their word shapes, which generalize to words unseen in training. A feature's value is the square root of its count
divided by the text's word count, so long and short texts are scored on the same scale.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from weekfeat.llm.arrays import (
    CodePointBatch,
    Spans,
    SparseRowMatrix,
    combine_hashes,
    lower_case,
    hash_ngrams,
    mark_run_starts,
)
from weekfeat.llm.documents import sample_labelled_docs
from weekfeat.llm.execution import make_batch_udf
from weekfeat.llm.ftrl import Ftrl, Step

FEATURE_BITS = 18
NGRAM_LENGTHS = (1, 2)

_TRAINER = Ftrl()


@dataclass(frozen=True)
class QualityModel:
    """A model with one weight per hashed feature. Its size is fixed, so it is broadcast to score without a shuffle."""

    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``score`` column of ``docs`` with the predicted probability of label 1.

        The score depends only on the full ``text``. Null texts and texts without words score 0.
        """
        return docs.withColumn("score", self._score(docs.sparkSession))

    def keep(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows that score at least ``threshold``, leaving their columns unchanged."""
        return docs.filter(self._score(docs.sparkSession) >= threshold)

    def _score(self, spark: SparkSession) -> Column:
        broadcast_weights = spark.sparkContext.broadcast(self.weights)

        def score_batch(texts: pa.Array) -> pa.Array:
            features = extract_word_features(texts)
            has_words = np.bincount(features.rows, minlength=features.n_rows) > 0
            return pa.array(_sigmoid(features.dot(broadcast_weights.value)) * has_words)

        return make_batch_udf(spark, score_batch, "double")("text")


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    trainer: Ftrl = _TRAINER,
) -> QualityModel:
    """Train on a sample of at most ``max_examples`` documents labelled by ``labels`` (``doc_id``, ``label``).

    See ``sample_labelled_docs`` for edge-case handling. With no training examples, every text with words scores 0.5.
    """
    return QualityModel(
        trainer.fit(
            sample_labelled_docs(docs, labels, max_examples),
            _training_steps,
            1 << FEATURE_BITS,
        )
    )


def extract_word_features(texts: pa.Array | pa.ChunkedArray) -> SparseRowMatrix:
    """Return one sparse feature row per text. Every word also increments feature 0, which acts as the intercept."""
    characters = CodePointBatch(texts)
    words = characters.runs(lambda character: not character.isspace())
    word_hashes = characters.span_hasher(lower_case)(words.starts, words.ends)
    feature_groups = [(np.zeros_like(word_hashes), words.owners)]
    for hashes in (word_hashes, _hash_word_shapes(characters, words, word_hashes)):
        feature_groups += [
            hash_ngrams(hashes, words.owners, length) for length in NGRAM_LENGTHS
        ]
    hashes, text_indices = map(np.concatenate, zip(*feature_groups, strict=True))
    counts = SparseRowMatrix.counting(
        characters.n_texts, text_indices, hashes >> (64 - FEATURE_BITS), FEATURE_BITS
    )
    return replace(
        counts, values=np.sqrt(counts.values / np.bincount(words.owners)[counts.rows])
    )


def _hash_word_shapes(
    characters: CodePointBatch, words: Spans, word_hashes: np.ndarray
) -> np.ndarray:
    """Hash the classes of each word's first character and last two, and whether it repeats the previous word."""
    char_classes = characters.map(_character_class, np.uint32)
    shapes = (mark_run_starts(word_hashes) | mark_run_starts(words.owners)).astype(
        np.uint64
    )
    for position in (
        words.starts,
        np.maximum(words.ends - 2, words.starts),
        words.ends - 1,
    ):
        shapes = combine_hashes(shapes, char_classes[position])
    return shapes


def _character_class(character: str) -> int:
    """Return the code point of "A" or "a" for a letter, "0" for a digit, or otherwise the character itself."""
    if character.isalpha():
        return ord("A" if character.isupper() else "a")
    return ord("0" if character.isdigit() else character)


def _training_steps(shard: pa.Table) -> Iterator[Step]:
    features = extract_word_features(shard["text"])
    for row_slice, label in zip(
        features.row_slices(), shard["label"].to_pylist(), strict=True
    ):
        yield features.columns[row_slice], partial(
            _log_loss_gradient, features.values[row_slice], label
        )


def _log_loss_gradient(
    values: np.ndarray, label: int, weights: np.ndarray
) -> np.ndarray:
    return (_sigmoid((values * weights).sum()) - label) * values


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
