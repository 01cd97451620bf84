"""Test Stupid Backoff scores against a recursive reference implementation."""

import math
import random
from collections import Counter

import pytest

from tests.helpers import assert_same_rows, settings
from tests.llm.corpus import TEXTS_WITHOUT_WORDS, documents, with_conflicting_columns
from weekfeat.llm.backoff import TokenizedCorpus, fit_backoff


def compute_reference_scores(training_rows, rows, order, own):
    counts = Counter()
    for _, text in training_rows:
        words = (text or "").lower().split()
        counts[()] += len(words)
        for length in range(1, order + 1):
            counts.update(
                zip(*(words[start:] for start in range(length)), strict=False)
            )

    def score(ngram):
        if not ngram:
            return 1 / (counts[()] - own)
        if counts[ngram] > own:
            return (counts[ngram] - own) / (counts[ngram[:-1]] - own)
        return 0.4 * score(ngram[1:])

    for doc_id, text in rows:
        words = tuple((text or "").lower().split())
        log_score = sum(
            math.log(score(words[max(end - order, 0) : end]))
            for end in range(1, len(words) + 1)
        )
        yield doc_id, len(words), float(log_score), (
            math.exp(-log_score / len(words)) if words else None
        )


def generate_skewed_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(n_words))


def test_leave_one_out_scores_match_reference(spark):
    texts = [
        *(generate_skewed_text(seed, seed) for seed in range(40)),
        *TEXTS_WITHOUT_WORDS,
        "W1\nw1",
        generate_skewed_text(0, 100_000),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (3, "once only"), (None, "w1 w2 w1")]
    with settings(spark, execution_arrow_maxRecordsPerBatch=7):
        corpus = TokenizedCorpus.of(with_conflicting_columns(documents(spark, rows)))
        scored = fit_backoff(corpus, leave_one_out=True, partition_ngrams=5_000).score(
            corpus
        )
    assert_same_rows(scored, list(compute_reference_scores(rows, rows, order=3, own=1)))


def test_scores_unseen_documents(spark):
    training_corpus = TokenizedCorpus.of(documents(spark, [(1, "a b a c"), (2, "a b")]))
    scored = (
        fit_backoff(training_corpus, order=2)
        .score(TokenizedCorpus.of(documents(spark, [(7, "a b c new")])))
        .first()
    )
    assert scored.log_score == pytest.approx(
        math.log(3 / 6 * 2 / 3 * (0.4 * 1 / 6) * (0.4 * 0.4 / 6))
    )


def test_empty_corpus_returns_no_scores(spark):
    corpus = TokenizedCorpus.of(documents(spark, []))
    assert (
        fit_backoff(corpus, order=2, leave_one_out=True).score(corpus).collect() == []
    )
