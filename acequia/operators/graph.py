"""Reachability and connected components over edge lists, in a number of iterations logarithmic in path length."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acequia.operators.skew import join_lookup
from acequia.runtime import materialize, checkpoint_df

# Once contraction leaves at most this many edges, finishing in a single task is faster than further shuffles.
REMAINDER_LINKS = 200_000


def find_reachable_nodes(
    edges_df: DataFrame, keys: Sequence[str], node: str, successor: str, start: int
) -> DataFrame:
    """Return the nodes in each group that are reachable from ``start`` by following successor edges.

    The graph must be acyclic. Uses pointer jumping: each iteration doubles the distance that an edge spans.
    """
    node_keys = [*keys, node]
    reached_df = edges_df.where(F.col(node) == start).select(*node_keys)
    jumps_df = materialize(
        edges_df.select(*node_keys, successor).dropna(subset=[successor]), "jumps"
    )
    while not jumps_df.isEmpty():
        newly_reached_df = jumps_df.join(reached_df, node_keys, "left_semi").select(
            *keys, F.col(successor).alias(node)
        )
        reached_df = materialize(reached_df.unionByName(newly_reached_df), "reached")
        next_hop_df = jumps_df.select(
            *keys, F.col(node).alias(successor), F.col(successor).alias("_onward")
        )
        two_hop_df = jumps_df.join(next_hop_df, [*keys, successor]).select(
            *node_keys, F.col("_onward").alias(successor)
        )
        jumps_df = materialize(two_hop_df, "jumps")
    return reached_df


def _compute_local_components(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    edges = pd.concat(list(batches))
    codes, nodes = pd.factorize(pd.concat([edges["a"], edges["b"]]))
    a, b = np.split(codes, 2)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    yield pd.DataFrame({"node": nodes, "component": nodes[root]})


def _relabel_nodes(df: DataFrame, name: str, labels: DataFrame) -> DataFrame:
    """Replace each node in column ``name`` with its component label, leaving unlabelled nodes unchanged."""
    lookup_df = labels.select(
        F.col("node").alias(name), F.col("component").alias("_label")
    )
    return (
        join_lookup(df, lookup_df, [name])
        .withColumn(name, F.coalesce("_label", name))
        .drop("_label")
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to its ``component``, identified by a representative node.

    Each iteration relabels every node with the lowest-hashing node among itself and its neighbours, then drops
    self-loops. Rehashing shrinks even a path graph by a constant factor per iteration (Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020). Label selection is an aggregation and
    relabelling is a salted join, so high-degree nodes do not cause stragglers.
    """
    edges_df = checkpoint_df(edges_df.select("a", "b"))
    label_mappings = []
    while True:
        a_has_lower_hash = F.xxhash64("a", F.lit(len(label_mappings))) < F.xxhash64(
            "b", F.lit(len(label_mappings))
        )
        candidates_df = edges_df.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.when(a_has_lower_hash, F.col("a")).otherwise(F.col("b")).alias("offer"),
        )
        representative = F.min_by(
            "offer", F.xxhash64("offer", F.lit(len(label_mappings)))
        )
        mapping_df = checkpoint_df(
            candidates_df.groupBy("node").agg(representative.alias("component"))
        )
        label_mappings.append(mapping_df)
        relabelled_df = _relabel_nodes(
            _relabel_nodes(edges_df, "a", mapping_df), "b", mapping_df
        ).where("a != b")
        contracted_df = relabelled_df.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
        edges_df = materialize(contracted_df, "links")
        edge_count = edges_df.count()
        if edge_count <= REMAINDER_LINKS:
            break

    if edge_count:
        label_mappings.append(
            edges_df.coalesce(1).mapInPandas(
                _compute_local_components, mapping_df.schema
            )
        )
    labels = label_mappings.pop()
    for previous_mapping_df in reversed(label_mappings):
        labels = _relabel_nodes(previous_mapping_df, "component", labels)
    return labels
