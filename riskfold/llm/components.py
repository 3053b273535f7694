"""Connected components by iterative contraction, for graphs of any size and topology."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, coalesce, col, collect_set, count, explode

from riskfold.llm.corpus import store
from riskfold.operators.joins import skew_aware_left_join

EDGE_SCHEMA = "left long, right long"
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node, component`` for each node, labelling components by their smallest node id.

    In each round, every task contracts a range partition of the edges into stars, and stars that
    share a node are connected for the next round. The edges of a high-degree node are spread over
    as many tasks as needed. If node ids are in random order, as hashes are, the number of rounds
    grows only logarithmically.
    """
    edges, round_labels = store(edges, "links"), []
    while num_edges := edges.count():
        symmetric_edges = edges.union(edges.select("right", "left"))
        partitioned = symmetric_edges.repartitionByRange(
            -(-2 * num_edges // edges_per_task), "left", "right"
        )
        stars = partitioned.mapInArrow(_contract_edges, "node long, root long")
        # Each task contributes at most one root per node.
        roots = store(
            stars.groupBy("node").agg(collect_set("root").alias("roots")), "roots"
        )
        round_labels.append(roots.select("node", array_min("roots").alias("component")))
        root_edges = roots.select(
            array_min("roots").alias("left"), explode("roots").alias("right")
        )
        edges = store(
            root_edges.filter(col("left") != col("right")).distinct(), "links"
        )

    labels = round_labels.pop() if round_labels else edges.toDF("node", "component")
    for earlier_labels in reversed(round_labels):
        component_sizes = earlier_labels.groupBy("component").agg(
            count("*").alias("size")
        )
        later_labels = labels.toDF("component", "last")
        joined = skew_aware_left_join(
            earlier_labels, later_labels, "component", "node", component_sizes
        )
        final_component = coalesce("last", "component").alias("component")
        labels = store(joined.select("node", final_component), "components")
    return labels


def union_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run vectorized union-find on index pairs, labelling each set by its smallest index."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if endpoints := [np.stack([batch["left"], batch["right"]]) for batch in batches]:
        nodes, node_indices = np.unique(
            np.concatenate(endpoints, axis=1), return_inverse=True
        )
        labels = union_components(np.arange(len(nodes)), *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "root": nodes[labels]})
