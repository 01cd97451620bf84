"""Language identification by multinomial naive Bayes over hashed character n-grams.

N-grams are extracted from lowercased words padded with a boundary marker on each side, so digits, punctuation and
layout are not used as features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekfeat.llm.arrays import CodePointBatch, SparseRowMatrix, lower_case
from weekfeat.llm.execution import Batches, make_batch_udf, map_batches
from weekfeat.operators.joins import drop_null_rows

UNDETERMINED = "und"
FEATURE_BITS = 17
LONGEST_NGRAM = 4


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model: the languages in ascending order, their log priors and their feature log likelihoods."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its posterior ``score`` to ``docs``, replacing any columns with those names.

        Both depend only on the full ``text``, and ties go to the first language. The result is ``und`` with score 0
        if the text is null or has no letters, or if the model has no languages.
        """
        labels = np.array([*self.languages, UNDETERMINED], dtype=object)
        log_priors = self.log_priors
        broadcast_log_likelihoods = docs.sparkSession.sparkContext.broadcast(
            self.log_likelihoods
        )

        def predict_batch(texts: pa.Array) -> pa.Array:
            label_indices = np.full(len(texts), len(labels) - 1)
            scores = np.zeros(len(texts))
            if len(log_priors):
                counts = SparseRowMatrix.counting(
                    len(texts), *extract_character_ngrams(texts), FEATURE_BITS
                )
                has_letters = np.bincount(counts.rows, minlength=len(texts)) > 0
                log_joint = (
                    np.column_stack(
                        [counts.dot(row) for row in broadcast_log_likelihoods.value]
                    )
                    + log_priors
                )[has_letters]
                label_indices[has_letters] = log_joint.argmax(axis=1)
                scores[has_letters] = 1 / np.exp(
                    log_joint - log_joint.max(axis=1, keepdims=True)
                ).sum(axis=1)
            return pa.StructArray.from_arrays(
                [pa.array(labels[label_indices], pa.string()), scores],
                ["lang_pred", "score"],
            )

        prediction = make_batch_udf(
            docs.sparkSession, predict_batch, "struct<lang_pred: string, score: double>"
        )("text")
        return docs.withColumns(
            {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
        )


def fit_languages(
    docs: DataFrame, smoothing: float = 0.01, max_languages: int = 256
) -> LanguageIdentifier:
    """Fit a model on the n-gram counts of all rows with a non-null ``text`` and ``lang``, including duplicates.

    A fraction ``smoothing`` of each language's probability mass is distributed uniformly over all features, so an
    unseen n-gram favours no language. The matrix takes 0.5 MB per language; to bound its size, more than
    ``max_languages`` languages raise a ``ValueError``.
    """
    examples = drop_null_rows(docs.select("text", "lang"), "text", "lang")
    doc_counts = dict(examples.groupBy("lang").count().take(max_languages + 1))
    if len(doc_counts) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    languages = tuple(sorted(doc_counts))
    totals = _count_features(examples, languages).toArrow()
    counts = np.zeros((len(languages), 1 << FEATURE_BITS), dtype=np.float32)
    counts.flat[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    log_priors = np.log(
        [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    )
    return LanguageIdentifier(
        languages,
        log_priors,
        np.log((1 - smoothing) * frequencies + smoothing / counts.shape[1]),
    )


def extract_character_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and the hashed feature index of every character n-gram in ``texts``."""
    characters = CodePointBatch(texts)
    codes = characters.map(
        lambda character: lower_case(character) if character.isalpha() else 1, np.uint32
    )
    is_letter = codes != 1
    text_indices, features = [], []
    hashes = np.zeros(len(codes) + 1, dtype=np.uint32)
    for length in range(1, LONGEST_NGRAM + 1):
        hashes = (hashes[:-1] + codes[length - 1 :]) * np.uint32(0x9E3779B1)
        starts = np.flatnonzero(_is_within_word(is_letter, length))
        text_indices.append(characters.owners(starts))
        features.append(hashes[starts] >> (32 - FEATURE_BITS))
    return np.concatenate(text_indices), np.concatenate(features)


def _is_within_word(is_letter: np.ndarray, length: int) -> np.ndarray:
    """Return whether the n-gram at each position contains a letter and has word boundaries only at its ends."""
    n_positions = max(len(is_letter) - length + 1, 0)
    shifted_masks = [
        is_letter[offset : offset + n_positions] for offset in range(length)
    ]
    return (
        np.all(shifted_masks[1:-1], axis=0)
        if length > 2
        else np.any(shifted_masks, axis=0)
    )


def _count_features(examples: DataFrame, languages: tuple[str, ...]) -> DataFrame:
    """Return the nonzero cells of the count matrix. Each task pre-aggregates its partition before the shuffle."""

    def count_partition(batches: Batches) -> Batches:
        totals = np.zeros((len(languages), 1 << FEATURE_BITS))
        for batch in batches:
            text_indices, features = extract_character_ngrams(batch["text"])
            language_indices = pc.index_in(
                batch["lang"], pa.array(languages, pa.string())
            ).to_numpy()[text_indices]
            counts = SparseRowMatrix.counting(
                len(languages), language_indices, features, FEATURE_BITS
            )
            totals[counts.rows, counts.columns] += counts.values
        cells = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": cells, "total": totals.flat[cells].astype(np.int64)}
        )

    return (
        map_batches(examples, count_partition, "cell long, total long")
        .groupBy("cell")
        .agg(F.sum("total").alias("total"))
    )
