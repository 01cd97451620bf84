"""Toxic span tagging with a linear-chain conditional random field (CRF).

Tokens are lowercased alphanumeric runs. The CRF is trained on texts with labelled spans. If only document-level
labels are available, ``infer_spans`` first derives span labels from them by weak supervision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekfeat.llm import crf
from weekfeat.llm.arrays import (
    CodePointBatch,
    combine_hashes,
    lower_case,
    mark_run_starts,
)
from weekfeat.llm.documents import sample_labelled_docs
from weekfeat.llm.execution import Batches, make_batch_udf, map_batches, stored
from weekfeat.llm.ftrl import Ftrl, Step
from weekfeat.operators.joins import lookup_join

FEATURE_BITS = 20
STEM_LENGTHS = (4, 5, 6, 7)
SPANS_SCHEMA = "array<struct<start: int, end: int, probability: double>>"

_TRANSITION_INDICES = np.arange(4) + (1 << FEATURE_BITS)
_TOKENS_PER_STEP = 4096
_TRAINER = Ftrl(rate=0.5, l1=0.05)


class Tokens:
    """A tokenized batch of texts. ``cues`` holds the hashes of each full token and of its prefixes."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        characters = CodePointBatch(texts)
        words = characters.runs(str.isalnum)
        hash_span = characters.span_hasher(lower_case)
        cue_ends = [
            words.ends,
            *(np.minimum(words.starts + length, words.ends) for length in STEM_LENGTHS),
        ]
        self.cues = np.stack(
            [
                combine_hashes(hash_span(words.starts, end), kind)
                for kind, end in enumerate(cue_ends)
            ]
        )
        self.n_texts = characters.n_texts
        self.owners = words.owners
        self.begins = mark_run_starts(words.owners)
        self.starts, self.ends = (
            bound - characters.offsets[words.owners] - 1
            for bound in (words.starts, words.ends)
        )

    def features(self) -> np.ndarray:
        """Return hashed feature indices, one column per token: intercept, left and right bigrams, and cues."""
        prev_hashes = np.where(self.begins, 0, np.roll(self.cues[0], 1))
        next_hashes = np.where(np.roll(self.begins, -1), 0, np.roll(self.cues[0], -1))
        bigrams = [
            combine_hashes(combine_hashes(neighbour, side), self.cues[0])
            for side, neighbour in enumerate((prev_hashes, next_hashes))
        ]
        hashes = np.vstack([np.zeros_like(prev_hashes), *bigrams, self.cues])
        return (hashes >> (64 - FEATURE_BITS)).astype(np.int32)

    def tags(self, spans: list[list[dict] | None]) -> np.ndarray:
        """Return a boolean mask of the tokens that overlap a span in their text."""
        tags = np.zeros(len(self.owners), dtype=bool)
        bounds = np.searchsorted(self.owners, np.arange(self.n_texts + 1))
        for lo, hi, text_spans in zip(bounds[:-1], bounds[1:], spans, strict=True):
            for span in text_spans or ():
                start = np.searchsorted(self.ends[lo:hi], span["start"], side="right")
                tags[
                    lo + start : lo + np.searchsorted(self.starts[lo:hi], span["end"])
                ] = True
        return tags

    def spans(self, probabilities: np.ndarray, threshold: float) -> pa.ListArray:
        """Return each text's spans of consecutive tokens at or above ``threshold``, with their max probability."""
        tagged = probabilities >= threshold
        continues = tagged & np.roll(tagged, 1) & ~self.begins
        first_idx = np.flatnonzero(tagged & ~continues)
        last_idx = np.flatnonzero(tagged & ~np.roll(continues, -1))
        max_probs = np.maximum.reduceat(probabilities, first_idx)
        fields = [
            self.starts[first_idx].astype(np.int32),
            self.ends[last_idx].astype(np.int32),
            max_probs,
        ]
        offsets = np.searchsorted(
            self.owners[first_idx], np.arange(self.n_texts + 1)
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, ["start", "end", "probability"])
        )


@dataclass(frozen=True)
class SpanTagger:
    """A trained CRF: hashed feature weights, then four transition weights. Its size is fixed, so it is broadcast."""

    weights: np.ndarray

    def tag(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``score`` and ``spans`` to every row of ``docs``, overwriting existing columns with those names.

        The score is the maximum marginal probability over all tokens in ``text``, so surrounding clean text neither
        dilutes the score nor accumulates into a high one. Spans are runs of tokens at or above ``threshold``, as
        zero-based, end-exclusive character offsets. A null text, or one without tokens, has score 0 and no spans.
        """
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def tag_batch(texts: pa.Array) -> pa.Array:
            tokens = Tokens(texts)
            emissions = weights.value[tokens.features()].sum(axis=0, dtype=float)
            marginals = crf.compute_marginals(
                emissions,
                weights.value[_TRANSITION_INDICES].reshape(2, 2),
                tokens.begins,
            )
            # Round off floating-point noise, which depends on the text's position in the batch.
            marginals = marginals.round(9)
            scores = np.zeros(len(texts))
            np.maximum.at(scores, tokens.owners, marginals)
            return pa.StructArray.from_arrays(
                [scores, tokens.spans(marginals, threshold)], ["score", "spans"]
            )

        result = make_batch_udf(
            docs.sparkSession,
            tag_batch,
            f"struct<score: double, spans: {SPANS_SCHEMA}>",
        )("text")
        return docs.withColumns({"score": result["score"], "spans": result["spans"]})


def fit_tagger(examples: DataFrame, trainer: Ftrl = _TRAINER) -> SpanTagger:
    """Train a tagger on all ``examples``, each a ``text`` and its toxic ``spans`` (``start``, ``end``).

    Tokens outside the spans are labelled clean, and spans with a null bound are ignored. A tagger trained on no
    tokens tags nothing.
    """
    spans = F.filter("spans", lambda span: span["start"] < span["end"]).alias("spans")
    weights = trainer.fit(
        examples.select("text", spans), _training_steps, _TRANSITION_INDICES[-1] + 1
    )
    if not weights.any():
        weights[0] = -np.inf
    return SpanTagger(weights)


def infer_spans(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    min_documents: int = 3,
    min_precision: float = 0.8,
    min_credit: float = 0.3,
    max_cues: int = 100_000,
) -> DataFrame:
    """Build ``fit_tagger`` examples from up to ``max_examples`` documents with ``labels`` (``doc_id``, ``label``).

    A cue (token or prefix hash) is a candidate if it occurs in at least ``min_documents`` toxic documents (its
    support) and these make up at least ``min_precision`` of the documents containing it. Rare words can qualify by
    chance, but then co-occur with much more frequent candidates. A candidate's credit, its support relative to the
    highest support in the same document, must therefore average at least ``min_credit``. The ``max_cues`` most
    frequent remaining cues label the spans of toxic documents; toxic documents without a match are dropped.
    """
    examples = sample_labelled_docs(docs, labels, max_examples)
    cues = _extract_document_cues(examples)
    cue_stats = cues.groupBy("cue").agg(
        F.sum("label").alias("support"), F.avg("label").alias("precision")
    )
    candidates = cue_stats.filter(
        (F.col("support") >= min_documents) & (F.col("precision") >= min_precision)
    )
    doc_credits = lookup_join(
        _extract_document_cues(examples.filter("label = 1")),
        candidates,
        ["cue"],
        "inner",
    ).withColumn(
        "credit",
        F.col("support") / F.max("support").over(Window.partitionBy("example")),
    )
    avg_credits = doc_credits.groupBy("cue", "support").agg(
        F.round(F.avg("credit"), 9).alias("credit")
    )
    top_cues = (
        avg_credits.filter(F.col("credit") >= min_credit)
        .orderBy(F.desc("support"), "cue")
        .limit(max_cues)
    )
    toxic_hashes = (
        stored(top_cues.select("cue"), "cues")
        .toArrow()["cue"]
        .to_numpy()
        .view(np.uint64)
    )

    def label_spans(texts: pa.Array) -> pa.Array:
        tokens = Tokens(texts)
        return tokens.spans(
            np.isin(tokens.cues, toxic_hashes).any(axis=0).astype(float), 1.0
        )

    toxic = examples.filter("label = 1").withColumn(
        "spans", make_batch_udf(docs.sparkSession, label_spans, SPANS_SCHEMA)("text")
    )
    clean = examples.filter("label = 0").withColumn(
        "spans", F.array().cast(SPANS_SCHEMA)
    )
    return (
        stored(toxic, "spans")
        .filter("size(spans) > 0")
        .unionByName(clean)
        .select("text", "spans")
    )


def _extract_document_cues(examples: DataFrame) -> DataFrame:
    """Return one row per example and distinct cue."""

    def explode_cues(batches: Batches) -> Batches:
        for batch in batches:
            tokens = Tokens(batch["text"])
            cues = tokens.cues.ravel()
            text_idx = np.tile(tokens.owners, len(tokens.cues))
            _, unique_idx = np.unique(
                combine_hashes(cues, text_idx.astype(np.uint64)), return_index=True
            )
            rows = batch.select(["example", "label"]).take(text_idx[unique_idx])
            yield rows.append_column("cue", pa.array(cues[unique_idx].view(np.int64)))

    keyed = examples.select("text", "label", F.xxhash64("text").alias("example"))
    return map_batches(keyed, explode_cues, "example long, label int, cue long")


def _training_steps(shard: pa.Table) -> Iterator[Step]:
    """Yield one training step per mini-batch, never splitting a text across batches."""
    tokens = Tokens(shard["text"])
    features = tokens.features()
    tags = tokens.tags(shard["spans"].to_pylist())
    text_starts = np.flatnonzero(tokens.begins)
    bounds = [*text_starts[mark_run_starts(text_starts // _TOKENS_PER_STEP)], len(tags)]
    for batch in map(slice, bounds[:-1], bounds[1:]):
        feature_ids, inverse = np.unique(features[:, batch], return_inverse=True)
        yield np.append(feature_ids, _TRANSITION_INDICES), partial(
            _gradient, inverse, tokens.begins[batch], tags[batch]
        )


def _gradient(
    places: np.ndarray, begins: np.ndarray, tags: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute the gradient. ``places`` indexes each token's features in ``weights``, where transitions come last."""
    emissions = weights[places].sum(axis=0, dtype=float)
    emission_grad, transition_grad = crf.compute_gradients(
        emissions, weights[-4:].reshape(2, 2), begins, tags
    )
    return np.append(
        np.bincount(places.ravel(), np.tile(emission_grad, len(places))),
        transition_grad,
    )
