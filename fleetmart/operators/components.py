"""Connected components by randomised contraction.

Implements Bögeholz, Brand and Todor, "In-database connected component analysis"
(ICDE 2020). Each iteration maps every node to the member of its neighbourhood with the lowest hash.
The graph shrinks by a constant factor in expectation, so the number of iterations is logarithmic
even for a long chain. Fully contracted components are excluded from later iterations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from fleetmart.operators.joins import lookup
from fleetmart.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph given as two columns of non-null node ids.

    Returns ``node`` and ``component``, the id of a deterministically chosen member of the node's
    component. Nodes that only have self-loops are omitted.
    """
    edges = _normalize_edges(edges.toDF("a", "b"))
    mappings = []
    while not edges.isEmpty():
        mapping = materialize(_min_neighbours(edges, pass_no=len(mappings)))
        mappings.append(mapping)
        edges = _normalize_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
        )
    if not mappings:
        return edges.toDF("node", "component")

    # Later mappings are smaller, so composing in reverse joins the full node list only once.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _relabel_nodes(mapping, "component", labels)
    return labels


def with_component_label(
    df: DataFrame, node_col: str, memberships: DataFrame, output_col: str
) -> DataFrame:
    """Add a component label shared by all directly or transitively connected nodes.

    ``memberships`` contains ``node_col`` plus the columns of a group key; nodes in the same group
    are connected. Each node gets one edge to its group's smallest node to avoid all-pairs edges.
    """
    group_cols = [column for column in memberships.columns if column != node_col]
    deduped = memberships.distinct()
    hubs = deduped.groupBy(*group_cols).agg(F.min(node_col).alias("_hub"))
    labels = connected_components(
        lookup(deduped, hubs, group_cols).select(node_col, "_hub")
    )
    return _relabel_nodes(df.withColumn(output_col, col(node_col)), output_col, labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.filter(col("a") != col("b"))
    ordered = non_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(ordered.distinct())


def _min_neighbours(edges: DataFrame, pass_no: int) -> DataFrame:
    """Map each node to the lowest-hash node among itself and its neighbours.

    The first iteration orders by id instead, which contracts any star centred on its smallest node.
    """

    def sort_key(node_col: str) -> Column:
        priority = xxhash64(lit(pass_no), node_col) if pass_no else lit(0)
        return struct(priority.alias("priority"), col(node_col).alias("id"))

    min_endpoint = least(sort_key("a"), sort_key("b")).alias("lower")
    return (
        edges.select(min_endpoint, explode(array("a", "b")).alias("node"))
        .groupBy("node")
        .agg(F.min("lower")["id"].alias("component"))
    )


def _relabel_nodes(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    return (
        lookup(df, mapping.toDF(node_col, "_target"), [node_col])
        .withColumn(node_col, coalesce("_target", node_col))
        .drop("_target")
    )
