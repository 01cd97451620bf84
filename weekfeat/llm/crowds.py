"""Exact verification of candidate clusters on full shingle sets, without materializing candidate pairs.

Each cluster is hash-partitioned into blocks of bounded size, and its most central document, the *pivot*, is
replicated to every block. Members connected to the pivot within their block need no comparison with each other, so
the cost of a group of near-duplicates is linear in its size. The remaining *unmatched* members are then compared
against every block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekfeat.llm.execution import stored
from weekfeat.operators.joins import lookup_join

# Fixed cost per member, added to its shingle count so that blocks of very short texts also stay small.
_MEMBER_OVERHEAD = 50


def verify_candidate_clusters(
    clusters: DataFrame,
    shingle_sets: DataFrame,
    threshold_percent: int,
    block_shingles: int,
) -> DataFrame:
    """Return edges (``doc_id``, ``label``) with the same connected components as the similar pairs in each cluster.

    ``clusters`` has ``crowd`` (the cluster id), ``doc_id`` and ``centrality``; ``shingle_sets`` has ``doc_id``,
    ``n_shingles`` and ``shingles``.
    """
    sized_members = clusters.join(shingle_sets.select("doc_id", "n_shingles"), "doc_id")
    pivot = F.max_by("doc_id", F.struct("centrality", "doc_id")).alias("pivot")
    layouts = sized_members.groupBy("crowd").agg(
        pivot, _n_blocks(block_shingles).alias("n_blocks")
    )
    members = stored(
        lookup_join(sized_members, layouts, ["crowd"]).withColumn(
            "block", _assign_block("n_blocks")
        ),
        "crowd-members",
    )

    is_pivot = F.col("doc_id") == F.col("pivot")
    block_ids = F.explode(
        F.when(is_pivot, _all_block_ids("n_blocks")).otherwise(F.array("block"))
    )
    blocks = members.withColumn("block", block_ids)
    initial_columns = {
        "stray_block": F.lit(0),
        "label": F.col("doc_id"),
        "probes": F.lit(True),
    }
    intra_block_edges = stored(
        _compare_within_tiles(
            blocks.withColumns(initial_columns), shingle_sets, threshold_percent
        ),
        "links",
    )

    multi_block_members = members.filter("n_blocks > 1").join(
        intra_block_edges, ["crowd", "doc_id"], "left"
    )
    multi_block_members = stored(
        multi_block_members.withColumn("label", F.coalesce("label", "doc_id")),
        "crowd-members",
    )
    is_unmatched = F.col("label") != F.col("pivot")
    unmatched_layouts = (
        multi_block_members.filter(is_unmatched)
        .groupBy("crowd")
        .agg(_n_blocks(block_shingles).alias("n_stray_blocks"))
    )
    unresolved = lookup_join(multi_block_members, unmatched_layouts, ["crowd"], "inner")
    probe_side = unresolved.filter(is_unmatched).withColumn(
        "block", F.explode(_all_block_ids("n_blocks"))
    )
    probe_side = probe_side.withColumns(
        {"stray_block": _assign_block("n_stray_blocks"), "probes": F.lit(True)}
    )
    build_side = unresolved.withColumn(
        "stray_block", F.explode(_all_block_ids("n_stray_blocks"))
    ).withColumn("probes", F.lit(False))
    cross_block_edges = _compare_within_tiles(
        probe_side.unionByName(build_side), shingle_sets, threshold_percent
    )
    return intra_block_edges.unionByName(cross_block_edges).select("doc_id", "label")


def _n_blocks(block_shingles: int) -> Column:
    return F.least(
        F.ceil(F.sum(F.col("n_shingles") + _MEMBER_OVERHEAD) / block_shingles),
        F.count("*"),
    )


def _assign_block(n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(n_blocks_col))


def _all_block_ids(n_blocks_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(n_blocks_col) - 1)


def _compare_within_tiles(
    tiles: DataFrame, shingle_sets: DataFrame, threshold_percent: int
) -> DataFrame:
    """Compare the members flagged by ``probes`` with all others in their tile, and return the labels that change.

    Members that share a label are known to be connected, and the pivot's label takes precedence in a merge. A member
    that already has it can skip probing, because every member without it will probe.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        doc_ids = tile["doc_id"].to_numpy()
        initial_labels = tile["label"].to_numpy()
        pivot = tile["pivot"][0].as_py()
        shingles = tile["shingles"].combine_chunks()
        sizes = shingles.value_lengths().to_numpy().astype(np.int64)
        offsets = np.cumsum(sizes) - sizes
        unique_shingles, shingle_indices = np.unique(
            shingles.flatten().to_numpy(), return_inverse=True
        )
        labels = initial_labels.copy()
        for probe in sorted(
            np.flatnonzero(tile["probes"].to_numpy()), key=lambda i: doc_ids[i] != pivot
        ):
            if labels[probe] == pivot and doc_ids[probe] != pivot:
                continue
            in_probe = np.zeros(len(unique_shingles), dtype=np.int32)
            in_probe[
                shingle_indices[offsets[probe] : offsets[probe] + sizes[probe]]
            ] = 1
            intersection_sizes = np.add.reduceat(
                in_probe[shingle_indices], offsets, dtype=np.int32
            ).astype(np.int64)
            matched_labels = labels[
                100 * intersection_sizes
                >= threshold_percent * (sizes + sizes[probe] - intersection_sizes)
            ]
            labels[np.isin(labels, matched_labels)] = (
                pivot if pivot in matched_labels else matched_labels.min()
            )
        return pa.table(
            {"crowd": tile["crowd"], "doc_id": doc_ids, "label": labels}
        ).filter(labels != initial_labels)

    tile_keys = ["crowd", "stray_block", "block"]
    with_shingles = tiles.select(*tile_keys, "doc_id", "pivot", "label", "probes").join(
        shingle_sets.select("doc_id", "shingles"), "doc_id"
    )
    return with_shingles.groupBy(tile_keys).applyInArrow(
        compare_tile, "crowd long, doc_id long, label long"
    )
