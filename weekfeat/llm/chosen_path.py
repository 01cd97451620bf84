"""Candidate generation for a set similarity join using Chosen Path trees (Christiani, Pagh and Sivertsen, 2018).

Each tree node hashes its own path to select a few MinHash signature positions, and splits its documents by their
tokens at those positions. A node selects 1 / threshold positions on average, so two sets at the threshold share one
child in expectation, while less similar sets are quickly separated. Small nodes are compared exhaustively, and
independent trees recover the pairs that a single tree misses. A large node is split again, unless its members are
so similar that splitting would only duplicate them.

The output is candidate clusters (the ``crowd`` column) rather than pairs: similar documents share at least one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekfeat.llm.execution import Batches, map_batches, stored
from weekfeat.operators.joins import lookup_join, union_by_name

_PROBABILITY_RESOLUTION = 1 << 20
_MERGE_STEPS = 2


@dataclass(frozen=True)
class ForestConfig:
    """Parameters for a forest that finds a pair at the similarity threshold ``percent`` with probability ``recall``.

    This holds even for a pair that stays in large nodes down to ``max_depth``; most pairs reach a node of at most
    ``leaf_size`` documents much earlier and are almost always found. A larger node also becomes a leaf if its
    average similarity is at least ``density`` times the threshold.
    """

    percent: int = 80
    recall: float = 0.999
    n_tokens: int = 128
    leaf_size: int = 64
    density: float = 0.6
    max_depth: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not (0 < self.percent <= 100 and 0 < self.recall < 1)
            or self.min_agreement == 0
        ):
            raise ValueError(
                f"{self.n_tokens} tokens can't find a similarity of {self.percent}% at this recall"
            )

    @property
    def min_agreement(self) -> int:
        """The minimum number of matching tokens for a pair. This filter uses up to 1% of the false-negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_chances()), (1 - self.recall) / 100
            )
        )

    @property
    def n_trees(self) -> int:
        """The fewest trees that reach the target recall, modeling a pair's shared nodes as a branching process."""
        match_counts = np.arange(self.n_tokens + 1)
        min_branches, extra_branch_prob = divmod(100 / self.percent, 1)
        miss_prob = np.zeros(len(match_counts))
        for _ in range(self.max_depth):
            branch_miss_prob = 1 - match_counts / self.n_tokens * (1 - miss_prob)
            miss_prob = branch_miss_prob**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * branch_miss_prob
            )
        miss_prob[match_counts < self.min_agreement] = 1
        match_pmf, n_trees = self._agreement_chances(), 1
        while match_pmf @ miss_prob**n_trees > 1 - self.recall:
            n_trees += 1
        return n_trees

    def _agreement_chances(self) -> np.ndarray:
        """Return the binomial PMF of the number of matching tokens for a pair at the threshold."""
        n, p = self.n_tokens, self.percent / 100
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )


def find_candidate_clusters(signatures: DataFrame, config: ForestConfig) -> DataFrame:
    """Return ``crowd`` (the cluster id), ``doc_id`` and ``centrality``, which is highest for the most typical members.

    ``signatures`` is a materialized table of distinct sets with ``doc_id`` and the columns of ``with_signatures``. A
    large leaf holds many near-duplicates and becomes a cluster without pairwise comparison.
    """
    leaves = grow_trees(signatures, config)
    small_leaves = leaves.filter(F.col("size") <= config.leaf_size)
    large_leaves = leaves.filter(F.col("size") > config.leaf_size).select(
        F.col("first").alias("crowd"), "doc_id", "size"
    )
    candidates = _compare_small_nodes(small_leaves, signatures, config).unionByName(
        large_leaves
    )
    clusters = stored(
        candidates.groupBy("crowd", "doc_id").agg(F.sum("size").alias("centrality")),
        "crowds",
    )
    # The trees yield many overlapping clusters for one group of duplicates. Merging them avoids repeated verification,
    # and a fixed number of steps keeps a long chain of groups from collapsing into one cluster.
    for _ in range(_MERGE_STEPS):
        merge_targets = (
            clusters.groupBy("doc_id")
            .agg(F.min("crowd").alias("leader"))
            .withColumnRenamed("doc_id", "crowd")
        )
        merged = lookup_join(clusters, merge_targets, ["crowd"]).groupBy(
            F.col("leader").alias("crowd"), "doc_id"
        )
        clusters = stored(merged.agg(F.sum("centrality").alias("centrality")), "crowds")
    return clusters


def grow_trees(signatures: DataFrame, config: ForestConfig) -> DataFrame:
    """Return ``node``, ``doc_id``, and the node's ``size`` and minimum id (``first``) for all non-singleton leaves.

    All trees are built together, level by level. Node statistics use partial aggregation, so no node has to fit in
    a single task.
    """
    tokens = signatures.select("doc_id", "tokens", "bits")
    roots = F.array(
        *(F.xxhash64(F.lit(config.seed), F.lit(tree)) for tree in range(config.n_trees))
    )
    members = tokens.withColumn("node", F.explode(roots))
    leaves = []
    for depth in range(1, config.max_depth + 1):
        level = stored(_with_node_stats(_split_nodes(members, config)), "tree-level")
        large_nodes = level.filter(F.col("size") > config.leaf_size)
        if depth == config.max_depth or large_nodes.isEmpty():
            break
        is_dense = (F.avg("similarity") >= config.density * config.percent / 100).alias(
            "is_dense"
        )
        large_nodes = stored(
            lookup_join(
                large_nodes, large_nodes.groupBy("node").agg(is_dense), ["node"]
            ),
            "large-nodes",
        )
        leaves += [
            level.filter(F.col("size") <= config.leaf_size),
            large_nodes.filter("is_dense"),
        ]
        members = (
            large_nodes.filter("NOT is_dense")
            .select("node", "doc_id")
            .join(tokens, "doc_id")
        )
    return union_by_name([*leaves, level]).select("node", "doc_id", "size", "first")


def _with_node_stats(children: DataFrame) -> DataFrame:
    """Drop singleton nodes, and add node statistics and each member's estimated ``similarity`` to the lowest-id member.

    Unrelated sets differ in half of their 64 bits on average, and identical sets in none.
    """
    aggregations = [
        F.expr("count(*) AS size"),
        F.expr("min(doc_id) AS first"),
        F.expr("min_by(bits, doc_id) AS first_bits"),
    ]
    with_stats = lookup_join(
        children,
        children.groupBy("node").agg(*aggregations).filter("size > 1"),
        ["node"],
        "inner",
    )
    return with_stats.selectExpr(
        "node",
        "doc_id",
        "size",
        "first",
        "1 - bit_count(bits ^ first_bits) / 32 AS similarity",
    )


def _split_nodes(members: DataFrame, config: ForestConfig) -> DataFrame:
    """Assign each member to one child per position its node selects, keyed by the member's token at that position."""
    uniform_draw = (
        F.pmod(F.xxhash64("node"), F.lit(_PROBABILITY_RESOLUTION))
        / _PROBABILITY_RESOLUTION
    )
    branches = members.withColumn(
        "branch",
        F.explode(F.sequence(F.lit(1), F.floor(uniform_draw + 100 / config.percent))),
    )
    position = F.pmod(F.xxhash64("node", "branch"), F.lit(config.n_tokens)).cast("int")
    return branches.select(
        F.xxhash64("node", "branch", F.get("tokens", position)).alias("node"),
        "doc_id",
        "bits",
    )


def _compare_small_nodes(
    leaves: DataFrame, signatures: DataFrame, config: ForestConfig
) -> DataFrame:
    """Compare sketches pairwise within each node.

    Each connected component of candidate pairs becomes a cluster, identified by its minimum ``doc_id``.
    """
    percent = config.percent
    n_tokens = config.n_tokens
    min_agreement = config.min_agreement

    def compare_sketches(batches: Batches) -> Batches:
        for batch in batches:
            nodes = batch["members"].value_parent_indices().to_numpy()
            members = batch["members"].flatten()
            doc_ids = members.field("doc_id").to_numpy()
            set_sizes = members.field("n_shingles").to_numpy()
            sketches = np.frombuffer(
                b"".join(members.field("sketch").to_pylist()), np.uint8
            ).reshape(-1, n_tokens)
            labels = np.arange(len(doc_ids))
            left = np.arange(len(doc_ids))
            offset = 0
            while len(left):
                # Members are sorted by set size, so one that fails the length filter can't match any later member.
                offset += 1
                left = left[left + offset < len(doc_ids)]
                right = left + offset
                left = left[
                    (nodes[left] == nodes[right])
                    & (100 * set_sizes[left] >= percent * set_sizes[right])
                ]
                unmerged = left[labels[left] != labels[left + offset]]
                matched = unmerged[
                    (sketches[unmerged] == sketches[unmerged + offset]).sum(axis=1)
                    >= min_agreement
                ]
                labels = _union_labels(labels, matched, matched + offset)
            min_doc_ids = doc_ids.copy()
            np.minimum.at(min_doc_ids, labels, doc_ids)
            cluster_sizes = np.bincount(labels)[labels]
            yield pa.record_batch(
                {"crowd": min_doc_ids[labels], "doc_id": doc_ids, "size": cluster_sizes}
            ).filter(cluster_sizes > 1)

    with_sketches = leaves.select("node", "doc_id").join(
        signatures.select("doc_id", "n_shingles", "sketch"), "doc_id"
    )
    members = F.sort_array(
        F.collect_list(F.struct("n_shingles", "doc_id", "sketch"))
    ).alias("members")
    nodes = with_sketches.repartition("node").groupBy("node").agg(members)
    return map_batches(
        nodes.select("members"), compare_sketches, "crowd long, doc_id long, size long"
    )


def _union_labels(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge each (left, right) pair using vectorized union-find. A label is the smallest index in its component."""
    while (labels[left] != labels[right]).any():
        pair_labels = labels[left], labels[right]
        np.minimum.at(labels, np.maximum(*pair_labels), np.minimum(*pair_labels))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
