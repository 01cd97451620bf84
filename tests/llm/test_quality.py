"""Test the quality classifier and its FTRL trainer."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_schema, read_table_rows, to_tuples
from tests.llm.corpus import (
    TEXTS_WITHOUT_WORDS,
    documents,
    labels,
    generate_text,
    with_conflicting_columns,
    words,
)
from weekfeat.llm.documents import sample_labelled_docs
from weekfeat.llm.ftrl import Ftrl
from weekfeat.llm.quality import fit_quality, extract_word_features
from weekfeat.llm.queries import quality_scores

SMALL_SHARD_FTRL = Ftrl(shard_bytes=20_000)


def make_document_text(doc_id):
    """Generate a document's text. Every third id gets low-quality text: a repeated word or all-caps exclamations."""
    if doc_id % 3:
        return generate_text(doc_id)
    return (
        " ".join(words(doc_id, 1) * 50)
        if doc_id % 2
        else "!! ".join(words(doc_id, 50)).upper()
    )


@pytest.fixture(scope="module")
def examples(spark):
    doc_ids = range(200)
    return documents(spark, [(i, make_document_text(i)) for i in doc_ids]), labels(
        spark, [(i, int(i % 3 > 0)) for i in doc_ids]
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_quality(*examples, trainer=SMALL_SHARD_FTRL)


def test_model_trained_on_many_shards_classifies_unseen_documents(spark, model):
    unseen_docs = documents(
        spark, [(i, make_document_text(i)) for i in range(1000, 1100)]
    )
    assert sorted(row.doc_id for row in model.keep(unseen_docs, 0.7).collect()) == [
        i for i in range(1000, 1100) if i % 3
    ]


def test_training_does_not_depend_on_partitioning(examples, model):
    retrained_model = fit_quality(
        *(df.repartition(5) for df in examples), trainer=SMALL_SHARD_FTRL
    )
    np.testing.assert_allclose(retrained_model.weights, model.weights, atol=1e-5)


def test_scores_edge_case_rows_using_full_text(spark, model):
    long_spam_text = generate_text(1, 2_000) + " spam" * 300_000
    texts = [
        *TEXTS_WITHOUT_WORDS,
        generate_text(1),
        generate_text(1),
        generate_text(2, 300_000),
        long_spam_text,
    ]
    docs = with_conflicting_columns(documents(spark, [(None, text) for text in texts]))
    scores = [row.score for row in model.score(docs).select("score").collect()]
    assert (
        scores[:3] == [0, 0, 0]
        and scores[3] == scores[4] > 0.7
        and scores[5] > 0.7 > scores[6]
    )
    assert to_tuples(model.keep(docs, 0.7).select("score")) == [("extra",)] * 3


def test_returns_neutral_score_without_training_data(spark):
    empty_docs = documents(spark, [])
    model = fit_quality(empty_docs, labels(spark, []))
    assert model.score(empty_docs).collect() == []
    assert model.score(documents(spark, [(1, "word")])).first().score == 0.5


def test_sampling_respects_max_examples_and_ignores_invalid_labels(spark, examples):
    assert sample_labelled_docs(*examples, max_examples=10).count() == 10
    docs = documents(
        spark,
        [
            (1, "a"),
            (1, "a"),
            (2, "a"),
            (3, "c"),
            (4, "d"),
            (5, None),
            (6, "f"),
            (None, "g"),
        ],
    )
    labels_df = labels(
        spark,
        [
            (1, 1),
            (1, 1),
            (2, 1),
            (3, 0),
            (3, 1),
            (4, None),
            (5, 0),
            (6, 7),
            (None, 1),
            (99, 1),
        ],
    )
    assert to_tuples(sample_labelled_docs(docs, labels_df, 100)) == [("a", 1)]


def test_features_do_not_depend_on_other_rows_in_batch():
    single = extract_word_features(pa.array(["b c"]))
    batch = extract_word_features(pa.array(["a b", "b c", None, "c"]))
    row_slice = batch.row_slices()[1]
    assert (list(single.columns), list(single.values)) == (
        list(batch.columns[row_slice]),
        list(batch.values[row_slice]),
    )


def test_ftrl_without_regularization_matches_adagrad():
    trainer = Ftrl(rate=0.5, smoothing=1, l1=0, l2=0)
    state = np.zeros((2, 1))
    weight = 0.0
    squared_grad_sum = 0.0
    for gradient in (0.3, -1.2, 0.7, 2.0):
        trainer.update(
            state, (np.array([0]), lambda _, gradient=gradient: np.array([gradient]))
        )
        squared_grad_sum += gradient**2
        weight -= 0.5 / (1 + math.sqrt(squared_grad_sum)) * gradient
        assert trainer.weights(*state)[0] == pytest.approx(weight)
    assert Ftrl(l1=abs(state[0, 0])).weights(*state)[0] == 0


def test_held_out_accuracy_on_sample_corpus(spark, sample_root):
    sf_dir = str(sample_root / "sf0.01")
    scored = quality_scores(spark, sf_dir)
    assert_schema(
        scored, "doc_id bigint, held_out boolean, score double, predicted int"
    )
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sf_dir, "labels")
    }
    is_correct = [
        row.predicted == true_labels[row.doc_id]
        for row in scored.collect()
        if row.held_out and row.doc_id in true_labels
    ]
    assert len(is_correct) > 50 and sum(is_correct) / len(is_correct) > 0.97
