"""Connected components by iterative graph contraction.

In each pass every node merges into the lowest-ranked node among itself and its neighbours. With a
fresh pseudo-random ranking, a pass removes a constant fraction of the nodes on average, so even a
long chain takes a logarithmic number of progressively smaller passes (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, min_by, when, xxhash64

from shopwright.operators.joins import lookup_join
from shopwright.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute connected components from undirected edges (`node`, `other`) with no self-loops.

    Returns each `node` that has an edge with its `component`, which is the id of a member node.
    """
    merges = []
    edges = materialize(edges.select("node", "other"))
    while not edges.isEmpty():
        merges.append(_choose_merge_targets(edges, seed=len(merges)))
        edges = materialize(_contract_graph(edges, merges[-1]))
    if not merges:
        return edges.withColumnRenamed("other", "component")

    labels = merges.pop()
    while merges:
        final_labels = labels.selectExpr("node AS component", "component AS final")
        joined = lookup_join(merges.pop(), final_labels, "component")
        labels = materialize(
            joined.selectExpr("node", "coalesce(final, component) AS component")
        )
    return labels


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def rank(node: Column) -> Column:
        # The first pass ranks by id, which collapses a star graph centred on its minimum id at once.
        return xxhash64(node, lit(seed)) if seed else node

    node, neighbour = col("node"), col("other")
    symmetric_edges = edges.union(edges.select("other", "node"))
    min_neighbours = symmetric_edges.groupBy("node").agg(
        min_by(neighbour, rank(neighbour)).alias("other")
    )
    target = when(rank(neighbour) < rank(node), neighbour).otherwise(node)
    return min_neighbours.select("node", target.alias("component"))


def _contract_graph(edges: DataFrame, targets: DataFrame) -> DataFrame:
    remapped = lookup_join(edges, targets.toDF("node", "one"), "node", "inner")
    remapped = lookup_join(
        remapped, targets.toDF("other", "two"), "other", "inner", origin=edges
    )
    cross_edges = remapped.where("one != two")
    return cross_edges.selectExpr(
        "least(one, two) AS node", "greatest(one, two) AS other"
    ).distinct()
