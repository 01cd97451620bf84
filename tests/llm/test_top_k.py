"""Tests for top-k search against a brute-force reference."""

import math
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_same_rows
from tests.llm.corpus import with_conflicting_columns
from weekfeat.llm.queries import nearest_embeddings
from weekfeat.llm.top_k import EUCLIDEAN, INNER_PRODUCT, search_block, top_k


def vectors(spark, rows, element_type="long"):
    return spark.createDataFrame(
        list(rows), f"vec_id long, embedding array<{element_type}>"
    )


def brute_force_top_k(queries, candidates, k, metric):
    def score(left, right):
        pairs = zip_longest(left, right, fillvalue=0)
        return sum(
            a * b if metric == INNER_PRODUCT else -((a - b) ** 2) for a, b in pairs
        )

    for query_id, query in queries:
        ranked = sorted(
            (-score(query, vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        )


@pytest.mark.parametrize("metric", [INNER_PRODUCT, EUCLIDEAN])
@pytest.mark.parametrize("kind", ["long", "double"])
def test_block_search_matches_brute_force_with_duplicate_vectors(spark, metric, kind):
    rng = np.random.default_rng(3)
    embeddings = (
        rng.integers(-2, 3, (1500, 19))
        if kind == "long"
        else rng.normal(size=(1500, 19))
    )
    embeddings[::3] = embeddings[0]
    rows = list(zip(rng.permutation(1500).tolist(), embeddings.tolist(), strict=True))
    actual_df = top_k(
        vectors(spark, rows[:30], kind),
        vectors(spark, rows, kind),
        4,
        metric,
        block_rows=700,
    )
    assert_same_rows(actual_df, list(brute_force_top_k(rows[:30], rows, 4, metric)))


def test_matches_brute_force_with_multiple_query_blocks(spark):
    rows = [(vec_id, [vec_id % 5, -vec_id % 3]) for vec_id in range(12)]
    actual_df = top_k(vectors(spark, rows), vectors(spark, rows), 3, block_rows=2)
    assert_same_rows(actual_df, list(brute_force_top_k(rows, rows, 3, INNER_PRODUCT)))


def test_bounds_prune_most_pairs_of_smooth_vectors():
    random_walks = np.random.default_rng(0).normal(size=(6000, 64)).cumsum(axis=1)
    table = pa.table(
        {"vec_id": np.arange(len(random_walks)), "embedding": random_walks.tolist()}
    )
    _, n_scored = search_block(table.slice(0, 50), table, 5, EUCLIDEAN)
    assert n_scored < 0.1 * 50 * len(random_walks)


def test_ignores_invalid_vectors_and_deduplicates_ids(spark):
    valid_rows = [
        (1, [3_000_000_001, 1]),
        (2, [3_000_000_001]),
        (3, []),
        (4, [3_000_000_001, 1, 5]),
    ]
    ignored_rows = [
        (5, None),
        (6, [1, None]),
        (7, [2**40]),
        (None, [1]),
        valid_rows[1],
        (2, [3_000_000_002]),
    ]
    vectors_df = with_conflicting_columns(vectors(spark, valid_rows + ignored_rows))
    assert_same_rows(
        top_k(vectors_df, vectors_df, 5),
        list(brute_force_top_k(valid_rows, valid_rows, 5, INNER_PRODUCT)),
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    non_empty_df = vectors(spark, [(1, [1])])
    empty_df = vectors(spark, [])
    assert (
        top_k(non_empty_df, empty_df, 1).collect()
        == top_k(empty_df, non_empty_df, 1).collect()
        == []
    )


def test_components_are_rounded_down_and_must_be_finite(spark, tmp_path):
    rows = [
        (-50, [1.0, -0.001]),
        (1, [0.999, 0.5]),
        (2, [math.nan, 1.0]),
        (3, [math.inf, 1.0]),
        (0, [None, 1.0]),
    ]
    vectors(spark, rows, "float").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_same_rows(
        nearest_embeddings(spark, str(tmp_path)), [(-50, 1, 1, 256 * 255 - 128)]
    )
