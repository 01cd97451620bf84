"""Tests for the conditional random field (CRF) and toxic span tagging. The insults are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from tests.helpers import read_table_rows, to_tuples
from tests.llm.corpus import (
    TEXTS_WITHOUT_WORDS,
    documents,
    labels,
    generate_text,
    with_conflicting_columns,
    words,
)
from weekfeat.llm import crf
from weekfeat.llm.queries import toxic_spans
from weekfeat.llm.toxicity import fit_tagger, infer_spans

INSULTS = ("blorg", "snarfle", "grubnik")


def compute_path_weights(emissions, transitions):
    """Return the unnormalised probability of every possible tag sequence for one chain."""
    return {
        tags: np.exp(
            np.dot(tags, emissions)
            + sum(transitions[pair] for pair in zip((0, *tags), tags, strict=False))
        )
        for tags in product((0, 1), repeat=len(emissions))
    }


@pytest.mark.parametrize("lengths", [(1,), (2,), (7,), (3, 1, 8, 5)])
def test_marginals_match_brute_force(lengths):
    rng = np.random.default_rng(len(lengths))
    chains = [rng.normal(0, 3, length) for length in lengths]
    transitions = rng.normal(0, 2, (2, 2))
    expected = []
    for chain in chains:
        weights = compute_path_weights(chain, transitions)
        expected.extend(
            np.average(list(weights), axis=0, weights=list(weights.values()))
        )
    is_chain_start = np.concatenate([np.arange(length) == 0 for length in lengths])
    np.testing.assert_allclose(
        crf.compute_marginals(np.concatenate(chains), transitions, is_chain_start),
        expected,
    )


def test_gradients_match_finite_differences():
    tags = (1, 1, 0, 0, 1)
    parameters = np.random.default_rng(0).normal(size=9)

    def loss(values):
        weights = compute_path_weights(values[:5], values[5:].reshape(2, 2))
        return -np.log(weights[tags] / sum(weights.values()))

    actual = crf.compute_gradients(
        parameters[:5],
        parameters[5:].reshape(2, 2),
        np.arange(5) == 0,
        np.array(tags, dtype=bool),
    )
    expected = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-6
        for step in np.eye(9) * 1e-6
    ]
    np.testing.assert_allclose(np.append(*actual), expected, atol=1e-6)


@pytest.fixture(scope="module")
def tagger(spark):
    """Train a tagger on document-level labels. Every fourth document contains one insult."""

    def make_document_text(doc_id):
        tokens = words(doc_id, 60)
        if doc_id % 4 == 0:
            tokens.insert(random.Random(doc_id).randrange(60), INSULTS[doc_id % 3])
        return " ".join(tokens)

    docs_df = documents(
        spark, [(doc_id, make_document_text(doc_id)) for doc_id in range(800)]
    )
    return fit_tagger(
        infer_spans(
            docs_df,
            labels(spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(800)]),
        )
    )


def test_spans_locate_insults_at_any_offset(spark, tagger):
    long_text = generate_text("long", 200_000)
    cases = {
        f"😀 İ {generate_text(1)} BLORG! {generate_text(2)} (grubnik)": [
            "BLORG",
            "grubnik",
        ],
        "Snarfle": ["Snarfle"],
        f"{long_text} snarfle": ["snarfle"],
        long_text: [],
        "?!": [],
        **{text: [] for text in TEXTS_WITHOUT_WORDS},
    }
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in [*cases, *cases]])
    )
    tagged_rows = tagger.tag(docs_df).collect()
    assert len(tagged_rows) == 2 * len(cases)
    for row in tagged_rows:
        assert [row.text[span.start : span.end] for span in row.spans] == cases[
            row.text
        ]
        assert (
            row.score == max(span.probability for span in row.spans)
            if row.spans
            else 0 <= row.score < 0.5
        )


def test_learns_toxic_phrases_of_benign_words_from_span_labels(spark):
    rows = []
    for seed in range(600):
        prefix = generate_text(seed, 20)
        suffix = generate_text(-seed, 20)
        if seed % 2:
            rows.append(
                (
                    f"{prefix} wet sock {suffix}",
                    [(len(prefix) + 1, len(prefix) + 9), (None, 3)],
                )
            )
        else:
            rows.append((f"{prefix} wet {suffix} sock {prefix}", None))
    train_df = spark.createDataFrame(
        [*rows, (None, [])], "text string, spans array<struct<start: int, end: int>>"
    )
    tagged_df = fit_tagger(train_df).tag(
        documents(spark, [(1, "ka wet sock tu"), (2, "ka wet tu sock ri")])
    )
    assert to_tuples(tagged_df.select("spans.start", "spans.end")) == [
        ((3,), (11,)),
        ((), ()),
    ]


def test_tagger_flags_nothing_with_empty_training_set(spark):
    empty_df = documents(spark, [])
    tagger = fit_tagger(infer_spans(empty_df, labels(spark, [])))
    assert tagger.tag(empty_df).collect() == []
    assert to_tuples(
        tagger.tag(documents(spark, [(1, "blorg")])).select("score", "spans")
    ) == [(0, ())]


def test_held_out_accuracy_on_sample_corpus(spark, sample_root):
    folder = str(sample_root / "sf0.1")
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(folder, "labels")
    }
    rows = toxic_spans(spark, folder).filter("held_out").collect()
    predictions_by_label = {
        label: [row.predicted for row in rows if true_labels.get(row.doc_id) == label]
        for label in (0, 1)
    }
    assert (
        np.mean(predictions_by_label[1]) > 0.9
        and np.mean(predictions_by_label[0]) < 0.02
    )
