"""Test language identification against a naive Bayes reference with unhashed n-grams, and on held-out documents."""

import math
import re
from collections import Counter

import pytest

from tests.helpers import assert_schema, read_table_rows, to_tuples
from tests.llm.corpus import (
    SYLLABLES,
    TEXTS_WITHOUT_WORDS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from weekfeat.llm.language import FEATURE_BITS, fit_languages
from weekfeat.llm.queries import predicted_languages


def labelled(spark, rows):
    return documents(spark, [(None, *row) for row in rows], "lang string")


def extract_reference_ngrams(text):
    padded_words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    ngrams = [
        word[i : i + n]
        for word in padded_words
        for n in range(1, 5)
        for i in range(len(word) - n + 1)
    ]
    return [ngram for ngram in ngrams if ngram.strip()]


def test_posterior_matches_reference_naive_bayes(spark):
    training_rows = [("Abba, cab!", "x"), ("bab 7 a", "x"), ("baba ca bac b", "y")]
    joint_probs = {}
    for language, prior in (("x", 2 / 3), ("y", 1 / 3)):
        counts = Counter(
            ngram
            for text, lang in training_rows
            if lang == language
            for ngram in extract_reference_ngrams(text)
        )
        likelihoods = [
            0.99 * counts[ngram] / counts.total() + 0.01 / 2**FEATURE_BITS
            for ngram in extract_reference_ngrams("BA")
        ]
        joint_probs[language] = prior * math.prod(likelihoods)
    prediction = (
        fit_languages(labelled(spark, training_rows))
        .predict(documents(spark, [(1, "BA")]))
        .first()
    )
    assert prediction.lang_pred == max(joint_probs, key=joint_probs.get)
    assert (
        0.99
        > prediction.score
        == pytest.approx(
            max(joint_probs.values()) / sum(joint_probs.values()), rel=1e-4
        )
    )


def test_classifies_edge_case_rows_using_full_text(spark):
    training_rows = [
        (generate_text(seed, 40, language), language)
        for seed in range(20)
        for language in SYLLABLES
    ]
    model = fit_languages(
        labelled(spark, [*training_rows, (None, "none"), ("ka", None), ("", "east")])
    )
    cases = {
        **{generate_text("new", 8, language): language for language in SYLLABLES},
        generate_text(1, 2_000, "south") + generate_text(2, 200_000, "north"): "north",
        **dict.fromkeys([*TEXTS_WITHOUT_WORDS, "12 + 3 = 15 😀"], "und"),
    }
    docs = with_conflicting_columns(
        documents(spark, [(1, text) for text in [*cases, *cases]])
    )
    rows = model.predict(docs).collect()
    assert [row.lang_pred for row in rows] == [*cases.values()] * 2
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.9 < row.score <= 1
        for row in rows
    )


def test_breaks_ties_alphabetically_and_enforces_max_languages(spark):
    docs = labelled(spark, [("same", "y"), ("same", "x")])
    assert (
        to_tuples(fit_languages(docs).predict(docs).select("lang_pred", "score"))
        == [("x", 0.5)] * 2
    )
    with pytest.raises(ValueError, match="more than 1 values"):
        fit_languages(docs, max_languages=1)


def test_predicts_undetermined_without_training_data(spark):
    model = fit_languages(labelled(spark, []))
    assert model.predict(labelled(spark, [])).collect() == []
    assert model.predict(documents(spark, [(1, "word")])).first().lang_pred == "und"


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    predictions = predicted_languages(spark, sample_dir)
    assert_schema(
        predictions, "doc_id bigint, held_out boolean, lang_pred string, score double"
    )
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    is_correct = [
        row.lang_pred == true_labels[row.doc_id]
        for row in predictions.collect()
        if row.held_out
    ]
    assert len(is_correct) > 50 and sum(is_correct) / len(is_correct) > 0.97
