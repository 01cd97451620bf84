"""Near-duplicate detection: the connected components of a similarity join on the documents' word shingle sets.

Documents with identical sets are deduplicated first. Chosen-path trees over MinHash signatures then find candidate
clusters, whose edges are verified on the full sets. Only the candidates' sets are ever materialized.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekfeat.llm.chosen_path import ForestConfig, find_candidate_clusters
from weekfeat.llm.components import connected_components
from weekfeat.llm.crowds import verify_candidate_clusters
from weekfeat.llm.documents import (
    join_selected_rows,
    deduplicate_by_id,
    add_content_version,
)
from weekfeat.llm.execution import make_batch_udf, stored
from weekfeat.llm.shingles import shingle_sets, with_signatures
from weekfeat.operators.joins import lookup_join

_FOREST = ForestConfig()


def find_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    forest: ForestConfig = _FOREST,
    block_shingles: int = 250_000,
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Two documents share an edge if the Jaccard similarity of their ``width``-word shingles is at least
    ``forest.percent``. ``component_id`` is the smallest id in the connected component, and that document is the one
    kept. There are no false positive edges, and each true edge is found with at least the forest's recall. A task
    compares about twice ``block_shingles`` shingles at a time.

    A text that is null or has no words never matches and is kept. Rows with a null id are dropped, rows that share
    an id are deduplicated (see ``deduplicate_by_id``), and columns other than ``doc_id`` and ``text`` are ignored.
    """
    return _find_versioned_groups(docs, width, forest, block_shingles).drop("version")


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    forest: ForestConfig = _FOREST,
    block_shingles: int = 250_000,
) -> DataFrame:
    """Return the full row of each document that ``find_duplicate_groups`` marks as ``kept``."""
    canonical_keys = (
        _find_versioned_groups(docs, width, forest, block_shingles)
        .filter("kept")
        .select("doc_id", "version")
    )
    return join_selected_rows(docs, stored(canonical_keys, "kept-documents")).select(
        "row.*"
    )


def _find_versioned_groups(
    docs: DataFrame, width: int, forest: ForestConfig, block_shingles: int
) -> DataFrame:
    signatures = with_signatures(
        add_content_version(docs, "text"), width, forest.n_tokens, forest.seed
    )
    signatures = stored(deduplicate_by_id(signatures), "signatures")
    min_id_row = F.min_by(F.struct(*signatures.columns), "doc_id").alias("first")
    distinct_signatures = (
        signatures.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(min_id_row)
        .select("first.*")
    )
    distinct_signatures = stored(distinct_signatures, "distinct-signatures")

    clusters = find_candidate_clusters(distinct_signatures, forest)
    candidate_keys = distinct_signatures.select("doc_id", "version", "n_shingles").join(
        clusters, "doc_id", "left_semi"
    )
    candidates = join_selected_rows(
        docs.select("doc_id", "text"), stored(candidate_keys, "candidates")
    )
    shingles = make_batch_udf(
        docs.sparkSession, partial(shingle_sets, width=width), "array<long>"
    )("row.text")
    candidate_shingles = stored(
        candidates.select("doc_id", "n_shingles", shingles.alias("shingles")),
        "shingles",
    )
    components = connected_components(
        verify_candidate_clusters(
            clusters, candidate_shingles, forest.percent, block_shingles
        )
    )

    representatives = distinct_signatures.select(
        "fingerprint", F.col("doc_id").alias("node")
    ).join(components, "node", "left")
    doc_components = lookup_join(
        signatures.select("doc_id", "version", "n_shingles", "fingerprint"),
        representatives,
        ["fingerprint"],
    )
    component_id = F.coalesce("root", "node", "doc_id")
    is_canonical = (component_id == F.col("doc_id")).alias("kept")
    return doc_components.select(
        "doc_id",
        "version",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical,
    )
