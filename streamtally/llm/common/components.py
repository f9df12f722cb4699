"""Connected components of a graph given as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from streamtally.llm.common.workspace import Workspace
from streamtally.llm.kernels.arrays import label_components

EDGE_SCHEMA = "left bigint, right bigint"

# A single task processes this many edges in about one second, using about 100 MB.
MAX_EDGES_PER_TASK = 1_000_000


def build_spanning_forest(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Reduce a task's edges to a forest with fewer edges than nodes and the same connectivity."""
    nodes, roots = label_components(left, right)
    return pa.table({"left": roots[nodes != roots], "right": nodes[nodes != roots]})


def connected_components(
    edges: DataFrame, workspace: Workspace, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each non-isolated `node` with the minimum id reachable from it, as `component`.

    The graph is contracted in parallel by merging each node into its lowest-hash neighbour, until
    at most `max_edges_per_task` edges remain for a single task (Łącki, Mirrokni and
    Włodarczyk, 2018). Each pass shrinks the graph by a constant factor, even for a path graph.
    """
    edges = workspace.table(edges.filter(col("left") != col("right")))
    mappings = []
    while edges.count() > max_edges_per_task:
        mappings.append(workspace.table(_choose_neighbours(edges, seed=len(mappings))))
        edges = workspace.table(_contract_edges(edges, mappings[-1]))
    labels = workspace.table(
        edges.coalesce(1).mapInArrow(
            _compute_local_components, "node bigint, component bigint"
        )
    )
    if not mappings:
        return labels

    for mapping in reversed(mappings):
        labels = workspace.table(_relabel(mapping, labels))
    min_ids = labels.groupBy("component").agg(F.min("node")).toDF("node", "component")
    return workspace.table(_relabel(labels, workspace.table(min_ids)))


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        edges = pa.Table.from_batches(edge_batches)
        nodes, roots = label_components(
            edges["left"].to_numpy(), edges["right"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "component": roots})


def _choose_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def node_hash(name: str):
        return xxhash64(lit(seed), name)

    target = when(node_hash("left") < node_hash("right"), col("left")).otherwise(
        col("right")
    )
    candidates = edges.select(
        explode(array("left", "right")).alias("node"), target.alias("to")
    )
    return candidates.groupBy("node").agg(
        min_by("to", node_hash("to")).alias("component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    remapped = edges.join(mapping.toDF("left", "one"), "left").join(
        mapping.toDF("right", "two"), "right"
    )
    return (
        remapped.filter(col("one") != col("two"))
        .select(
            least("one", "two").alias("left"), greatest("one", "two").alias("right")
        )
        .distinct()
    )


def _relabel(labels: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each component id with its label in `mapping`, leaving unmatched ids unchanged."""
    return labels.join(mapping.toDF("component", "newer"), "component", "left").select(
        "node", coalesce("newer", "component").alias("component")
    )
