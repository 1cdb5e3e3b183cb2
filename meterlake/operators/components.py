"""Find connected components of nodes that are linked by shared labels.

The input has one row per ``scope``, ``node`` and ``label``. Each node belongs to one scope, edges
never cross scopes, and null labels create no edges. The result has one row per ``node`` with its
``component``, identified by the smallest node ID in that component.
"""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators.lookup import attach
from meterlake.operators.skew import transform_by_group_size
from meterlake.workspace import materialize


def connected_components(memberships: DataFrame) -> DataFrame:
    """Find components using single-task union-find for small scopes and distributed contraction for large ones."""
    return transform_by_group_size(
        memberships, ["scope"], light=_union_find, heavy=_build_star_edges
    )


def _union_find(memberships: DataFrame) -> DataFrame:
    def assign_components(nodes, labels):
        parent = {node: node for node in nodes}

        def find_root(node):
            while parent[node] != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        first_node_by_label = {}
        for node, label in zip(nodes, labels):
            if label is not None:
                low, high = sorted(
                    (
                        find_root(node),
                        find_root(first_node_by_label.setdefault(label, node)),
                    )
                )
                parent[high] = low
        return [[node, find_root(node)] for node in parent]

    @F.pandas_udf("array<array<string>>")
    def assign_components_udf(nodes: pd.Series, labels: pd.Series) -> pd.Series:
        return pd.Series(map(assign_components, nodes, labels))

    return (
        memberships.groupBy("scope")
        .agg(F.collect_list(F.struct("node", "label")).alias("members"))
        .select(
            F.explode(assign_components_udf("members.node", "members.label")).alias(
                "pair"
            )
        )
        .select(F.col("pair")[0].alias("node"), F.col("pair")[1].alias("component"))
    )


def _with_min_per_key(df: DataFrame, keys: list[str], column: str) -> DataFrame:
    """Add the per-key minimum of ``column`` as ``least``, without shuffling a hot key's rows to one task."""
    return attach(df, df.groupBy(*keys).agg(F.min(column).alias("least")), keys)


def _build_edges(df: DataFrame, high_col: str, low_col: str) -> DataFrame:
    edges = df.select(F.col(high_col).alias("high"), F.col(low_col).alias("low"))
    return materialize(edges.where(F.col("high") != F.col("low")).distinct())


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    edges_with_min = attach(edges, min_neighbors, ["low"], "left")
    return _build_edges(
        edges_with_min.withColumn("least", F.coalesce("least", "low")), "high", "least"
    )


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of those neighbors."""
    edges_with_min = _with_min_per_key(edges, ["high"], "low")
    return _build_edges(
        edges_with_min.withColumn("node", F.explode(F.array("high", "low"))),
        "node",
        "least",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has no other edges."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("points", "node")
    )
    has_extra_edges = (F.max("points") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(has_extra_edges.alias("tangled"))
        .where("tangled")
        .isEmpty()
    )


def find_connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each linked ``node`` to the smallest node in its ``component``, omitting that smallest node's own row.

    Alternates large-star and small-star steps, which shortens paths geometrically. See Kiveris et
    al., "Connected Components in MapReduce and Beyond" (2014).
    """
    endpoints = input_edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = _build_edges(endpoints, "high", "low")
    while not _is_star_forest(edges):
        edges = _small_star_step(_large_star_step(edges))
    return edges.toDF("node", "component")


def _build_star_edges(memberships: DataFrame) -> DataFrame:
    """Build a star graph for each label and return every node's connected component.

    Nodes are linked only to the smallest node with the same label, so edges never outnumber memberships.
    """
    labeled = memberships.where(F.col("label").isNotNull())
    components = find_connected_components(
        _with_min_per_key(labeled, ["scope", "label"], "node"), "node", "least"
    )
    nodes = memberships.select("node").distinct()
    return nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
