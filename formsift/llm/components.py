"""Connected components of a graph stored as a DataFrame of edges."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formsift.llm.runtime import Columns, Store, map_partitions

EDGES_PER_TASK = 500_000


def build_star_forest(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest connecting each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(np.r_[src, dst], return_inverse=True)
    src, dst = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    is_leaf = nodes != nodes[parent]
    return nodes[is_leaf], nodes[parent[is_leaf]]


def compute_component_labels(
    edges: DataFrame, store: Store, links_per_task: int = EDGES_PER_TASK, depth: int = 0
) -> DataFrame:
    """Compute labels for `join_component_labels` from materialised (`one`, `other`) edges.

    Each round contracts every node into the neighbour with the smallest hash. This shrinks the
    node count by a constant factor, on both paths and stars, and never adds an edge. High-degree
    nodes are partially aggregated before the shuffle, and their skewed joins can be split.
    Contraction repeats until the remaining edges fit in one task.
    """
    if edges.count() <= links_per_task:
        return store(
            map_partitions(
                edges.coalesce(1), _label_remaining_edges, "node long, label long"
            )
        )
    leader = F.least(
        *[
            F.struct(F.xxhash64(col, F.lit(depth)), F.col(col).alias("id"))
            for col in edges.columns
        ]
    )
    labels = store(
        edges.select(
            F.explode(F.array("one", "other")).alias("node"), leader.alias("leader")
        )
        .groupBy("node")
        .agg(F.min("leader")["id"].alias("label"))
    )
    relabelled = join_component_labels(
        join_component_labels(edges, labels, "one", "one"), labels, "other", "other"
    )
    contracted = (
        relabelled.filter("one != other")
        .select(
            F.least("one", "other").alias("one"),
            F.greatest("one", "other").alias("other"),
        )
        .distinct()
    )
    parent_labels = compute_component_labels(
        store(contracted), store, links_per_task, depth + 1
    )
    return store(join_component_labels(labels, parent_labels, "label", "label"))


def join_component_labels(
    df: DataFrame, labels: DataFrame, node_col: str = "node", output_col: str = "label"
) -> DataFrame:
    """Left join component labels on `node_col`. An unmatched node is labelled with its own id."""
    lookup = labels.select(
        F.col("node").alias(node_col), F.col("label").alias("_label")
    )
    joined = df.join(lookup, node_col, "left")
    return joined.withColumn(output_col, F.coalesce("_label", node_col)).drop("_label")


def _label_remaining_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    if edge_batches := list(batches):
        edges = pa.concat_batches(edge_batches)
        yield build_star_forest(edges["one"].to_numpy(), edges["other"].to_numpy())
