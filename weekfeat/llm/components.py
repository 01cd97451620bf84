"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekfeat.llm.execution import stored
from weekfeat.operators.joins import lookup_join


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return every non-root ``node`` with its ``root``, the smallest node in its component.

    ``input_edges`` has two columns of node ids. The number of jobs is logarithmic in the longest path length, no step
    increases the edge count, and a node's neighbours are never collected in a single task.
    """
    src_col, dst_col = input_edges.columns
    edges = input_edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    edges = stored(edges.filter("node != root").distinct(), "edges")
    while not _is_star_forest(edges):
        edges = stored(_small_star(stored(_large_star(edges), "edges")), "edges")
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.stack(F.lit(2), "node", F.lit(True), "root", F.lit(False)).alias(
            "end", "is_larger"
        )
    )
    degrees = endpoints.groupBy("end").agg(
        F.bool_or("is_larger").alias("is_larger"), F.count("*").alias("degree")
    )
    return degrees.filter("is_larger AND degree > 1").count() == 0


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    with_min_neighbour = lookup_join(
        edges, _find_min_neighbours(edges).withColumnRenamed("node", "root"), ["root"]
    )
    return with_min_neighbour.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    with_min_neighbour = lookup_join(edges, _find_min_neighbours(edges), ["node"])
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return with_min_neighbour.select(
        node.alias("node"), F.col("lowest").alias("root")
    ).distinct()
