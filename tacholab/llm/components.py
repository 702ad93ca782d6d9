"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacholab.operators.skew import salted_join
from tacholab.runtime.scratch import materialize, materialize_with_total


def components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the smallest node in its component as `root`. The roots themselves get no row.

    Input edges are `(node, root)` with `root < node`. Each iteration makes a node's smallest neighbour its parent
    (`hook`) and replaces each edge's lower endpoint with that endpoint's parent, halving path lengths. To handle skew,
    the edges of high-degree nodes are aggregated map-side, and the parent joins are salted on both endpoints.
    """
    edges, n_changed = materialize_with_total(
        edges.select("node", "root").distinct(), "links"
    )
    while n_changed:
        lower_endpoint = F.coalesce("root_hook", "root")
        is_parent_edge = F.col("root") == F.col("hook")
        other_endpoint = F.when(is_parent_edge, F.col("node")).otherwise(F.col("hook"))
        new_edges = _add_min_neighbours(edges).select(
            F.greatest(lower_endpoint, other_endpoint).alias("node"),
            F.least(lower_endpoint, other_endpoint).alias("root"),
            (~is_parent_edge | F.col("root_hook").isNotNull())
            .cast("int")
            .alias("moved"),
        )
        new_edges = (
            new_edges.where(F.col("node") != F.col("root"))
            .groupBy("node", "root")
            .agg(F.max("moved").alias("moved"))
        )
        edges, n_changed = materialize_with_total(new_edges, "links", F.col("moved"))
    return edges.select("node", "root")


def _add_min_neighbours(edges: DataFrame) -> DataFrame:
    """Add each endpoint's smallest lower neighbour: `hook` for `node`, and `root_hook` for `root` (null if none)."""
    endpoints = edges.select("node", "root").union(edges.select("root", F.lit(None)))
    degrees = (
        F.count("root").alias("n_down"),
        F.count_if(F.isnull("root")).alias("n_up"),
    )
    parents = materialize(
        endpoints.groupBy("node").agg(F.min("root").alias("hook"), *degrees), "hooks"
    )
    node_parents = parents.where(F.col("n_down") > 0).select("node", "hook", "n_down")
    root_parents = (
        parents.where(F.col("n_up") > 0)
        .select("node", "hook", "n_up")
        .toDF("root", "root_hook", "n_up")
    )
    return salted_join(
        salted_join(edges, node_parents, "node", "n_down", "root"),
        root_parents,
        "root",
        "n_up",
        "node",
    )
