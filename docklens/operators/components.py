"""Distributed connected components over multiple graphs, none of which has to fit in one task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklens.session import register_module_by_value
from docklens.sources.scratch import materialize, materialize_with_metrics

register_module_by_value(__name__)

# Large graphs are partitioned across tasks by node ID ranges spanning this many bits.
_ID_RANGE_BITS = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node ID in its ``component``.

    ``edges`` has integer columns ``(graph, a, b)``. Components are first computed locally for each
    batch. Local components that share a node are linked by a new edge, and that much smaller graph
    is solved recursively. This converges fastest when nearby nodes have nearby IDs.
    """
    id_range = F.shiftright(F.least("a", "b"), _ID_RANGE_BITS).alias("stretch")
    rebalanced = edges.select("graph", "a", "b", id_range).hint(
        "rebalance", "graph", "stretch"
    )
    batches = rebalanced.drop("stretch")
    local_components = materialize(
        batches.sortWithinPartitions("graph", F.least("a", "b")).mapInArrow(
            _find_local_components, "graph long, node long, component long"
        )
    )
    labels = local_components.groupBy("graph", "node").agg(
        F.min("component").alias("component"), F.max("component").alias("highest")
    )
    boundary_nodes = labels.filter(F.col("component") < F.col("highest"))
    component_edges, metrics = materialize_with_metrics(
        boundary_nodes.select("graph", "node", F.col("component").alias("a"))
        .join(local_components.withColumnRenamed("component", "b"), ["graph", "node"])
        .filter(F.col("a") < F.col("b"))
        .select("graph", "a", "b")
        .distinct(),
        edges=F.count("*"),
    )
    if metrics["edges"]:
        merged = connected_components(component_edges).toDF(
            "graph", "component", "merged"
        )
        labels = labels.join(merged, ["graph", "component"], "left").withColumn(
            "component", F.coalesce("merged", "component")
        )
    return labels.select("graph", "node", "component")


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        graph, a, b = (column.to_numpy() for column in batch.columns)
        endpoints = np.column_stack([np.tile(graph, 2), np.concatenate([a, b])])
        nodes, node_indices = np.unique(endpoints, axis=0, return_inverse=True)
        root = label_connected_components(len(nodes), *node_indices.reshape(2, -1))
        yield pa.record_batch(
            {"graph": nodes[:, 0], "node": nodes[:, 1], "component": nodes[root, 1]}
        )


def label_connected_components(
    num_nodes: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the smallest node ID in the component of each node in ``range(num_nodes)``.

    Uses vectorized union-find: link each edge's higher root to its lower root, compress the paths,
    and repeat until convergence.
    """
    root = np.arange(num_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root
