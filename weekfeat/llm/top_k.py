"""Exact top-k vector search with coarse-to-fine pruning based on segment statistics.

Split two vectors into segments of n components, with means m and standard deviations s. Their squared distance is at
least the sum of n * ((m - m')^2 + (s - s')^2), and their inner product is at most the sum of n * (m * m' + s * s').
Shorter segments give tighter bounds. A pair is scored exactly only if no bound excludes it from its query's top k.

Neither side is broadcast. Both are hash-partitioned into blocks of bounded size, each pair of blocks is searched in
one call, and only its top k rows per query are shuffled for the final ranking.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from weekfeat.llm.execution import stored

INNER_PRODUCT = "inner_product"
EUCLIDEAN = "euclidean"
SEGMENT_LENGTHS = (16, 4, 2)

# Maximum squared norms for which every score fits in a long or a double without overflow.
_MAX_SQUARED_NORM = {("long", INNER_PRODUCT): 9.2e18, ("long", EUCLIDEAN): 2.3e18}
_MAX_SQUARED_NORM_DOUBLE = 1e300
_ROUNDING_MARGIN = 1e-9
_VECTORS_PER_STEP = 256
_COMPONENTS_PER_STEP = 1 << 16


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    metric: str = INNER_PRODUCT,
    block_rows: int = 8192,
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the inner product or the
    negative squared distance: an exact long if both sides hold integers, otherwise a double. Ties go to the smaller
    ``vec_id``, and the vector with the query's own id is excluded.

    A row is dropped if its id or vector is null, a component is null or not finite, or the vector is so large
    that a score could overflow. Shorter vectors are zero-padded, and rows are deduplicated by id, keeping the
    lexicographically smallest vector.
    """
    if metric not in (INNER_PRODUCT, EUCLIDEAN) or k < 1:
        raise ValueError(f"can't search for the top {k} by {metric!r}")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    ]
    dtype = (
        "long"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )
    max_squared_norm = _MAX_SQUARED_NORM.get((dtype, metric), _MAX_SQUARED_NORM_DOUBLE)
    queries, vectors = (
        stored(_filter_valid_vectors(df, dtype, max_squared_norm), "vectors")
        for df in (queries, vectors)
    )
    n_query_blocks, n_vector_blocks = (
        max(1, math.ceil(df.count() / block_rows)) for df in (queries, vectors)
    )

    def assign_block(n_blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")

    def explode_blocks(n_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))

    def search(query_rows: pa.Table, vector_rows: pa.Table) -> pa.Table:
        return search_block(query_rows, vector_rows, k, metric)[0]

    keys = ["query_block", "vector_block"]
    query_blocks = queries.select(
        "*",
        assign_block(n_query_blocks).alias(keys[0]),
        explode_blocks(n_vector_blocks).alias(keys[1]),
    )
    vector_blocks = vectors.select(
        "*",
        explode_blocks(n_query_blocks).alias(keys[0]),
        assign_block(n_vector_blocks).alias(keys[1]),
    )
    block_pairs = query_blocks.groupBy(keys).cogroup(vector_blocks.groupBy(keys))
    candidates = block_pairs.applyInArrow(
        search, f"query_id long, vec_id long, score {dtype}"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


@dataclass(frozen=True)
class VectorBlock:
    """Vectors with their squared norms and, per segment length, their scaled segment means and standard deviations."""

    ids: np.ndarray
    values: np.ndarray
    squares: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, table: pa.Table, width: int) -> VectorBlock:
        """Build a block padded to ``width``, which must fit every vector and be a multiple of every segment length."""
        lengths = pc.list_value_length(table["embedding"]).to_numpy()
        components = pc.list_flatten(table["embedding"]).to_numpy()
        values = np.zeros((len(table), width), dtype=components.dtype)
        values[np.arange(width) < lengths[:, None]] = components
        levels = []
        for length in SEGMENT_LENGTHS:
            segments = values.reshape(len(table), width // length, length)
            levels.append(
                math.sqrt(length)
                * np.hstack([segments.mean(axis=2), segments.std(axis=2)])
            )
        return cls(
            table["vec_id"].to_numpy(),
            values,
            np.square(values, dtype=float).sum(axis=1),
            levels,
        )


def search_block(
    query_rows: pa.Table, vector_rows: pa.Table, k: int, metric: str
) -> tuple[pa.Table, int]:
    """Return the top ``k`` vectors per query for one pair of blocks, and the number of exact scores computed."""
    max_dim = max(
        pc.max(pc.list_value_length(table["embedding"])).as_py() or 1
        for table in (query_rows, vector_rows)
    )
    width = math.ceil(max_dim / SEGMENT_LENGTHS[0]) * SEGMENT_LENGTHS[0]
    queries = VectorBlock.of(query_rows, width)
    vectors = VectorBlock.of(vector_rows, width)
    query_idx = np.zeros(0, dtype=np.intp)
    vec_ids = vectors.ids[:0]
    scores = np.zeros(0, dtype=vectors.values.dtype)
    thresholds = np.full(len(queries.ids), -np.inf)
    n_scored = 0
    for start in range(0, len(vectors.ids), _VECTORS_PER_STEP):
        batch_idx = np.arange(start, min(start + _VECTORS_PER_STEP, len(vectors.ids)))
        rows, columns = _prune_candidates(
            queries, vectors, batch_idx, thresholds, metric
        )
        batch_scores = _exact_scores(
            queries.values, rows, vectors.values, columns, metric
        )
        n_scored += len(batch_scores)
        meets_threshold = batch_scores >= thresholds[rows]
        query_idx = np.append(query_idx, rows[meets_threshold])
        vec_ids = np.append(vec_ids, vectors.ids[columns[meets_threshold]])
        scores = np.append(scores, batch_scores[meets_threshold])
        order = np.lexsort((vec_ids, -scores, query_idx))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        kth_idx = order[ranks == k - 1]
        top_idx = order[ranks < k]
        thresholds[query_idx[kth_idx]] = scores[kth_idx]
        query_idx = query_idx[top_idx]
        vec_ids = vec_ids[top_idx]
        scores = scores[top_idx]
    return (
        pa.table(
            {"query_id": queries.ids[query_idx], "vec_id": vec_ids, "score": scores}
        ),
        n_scored,
    )


def _prune_candidates(
    queries: VectorBlock,
    vectors: VectorBlock,
    columns: np.ndarray,
    thresholds: np.ndarray,
    metric: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, vector) index pairs whose upper bound meets the query's threshold at every level.

    Queries and vectors with no remaining candidate pairs are skipped at subsequent levels.
    """
    rows = np.arange(len(queries.ids))
    mask = queries.ids[:, None] != vectors.ids[columns]
    for query_level, vector_level in zip(queries.levels, vectors.levels, strict=True):
        products = query_level[rows] @ vector_level[columns].T
        squared_norm_sums = queries.squares[rows, None] + vectors.squares[columns]
        upper_bounds = (
            products if metric == INNER_PRODUCT else 2 * products - squared_norm_sums
        )
        mask &= (
            upper_bounds + _ROUNDING_MARGIN * squared_norm_sums
            >= thresholds[rows, None]
        )
        active_rows = mask.any(axis=1)
        active_columns = mask.any(axis=0)
        rows = rows[active_rows]
        columns = columns[active_columns]
        mask = mask[active_rows][:, active_columns]
    row_idx, column_idx = np.nonzero(mask)
    return rows[row_idx], columns[column_idx]


def _exact_scores(
    queries: np.ndarray,
    rows: np.ndarray,
    vectors: np.ndarray,
    columns: np.ndarray,
    metric: str,
) -> np.ndarray:
    scores = np.zeros(len(rows), dtype=vectors.dtype)
    batch_size = max(1, _COMPONENTS_PER_STEP // vectors.shape[1])
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(rows), batch_size)
    ):
        left = queries[rows[batch]]
        right = vectors[columns[batch]]
        if metric == EUCLIDEAN:
            left, right = left - right, right - left
        scores[batch] = np.einsum("ij,ij->i", left, right)
    return scores


def _filter_valid_vectors(
    df: DataFrame, dtype: str, max_squared_norm: float
) -> DataFrame:
    """Drop invalid rows, cast the components to ``dtype`` and deduplicate by ``vec_id``.

    A null or non-finite component makes the squared norm null, NaN or infinite, all of which fail the norm check.
    """
    squared_norm = F.aggregate(
        F.col("embedding").cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    valid = df.filter(F.col("vec_id").isNotNull() & (squared_norm <= max_squared_norm))
    typed = valid.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{dtype}>")
    )
    return typed.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
