"""Iterative graph algorithms on an edge list with `source` and `target` columns.

Each iteration is checkpointed to the shared scratch directory, which truncates the query plan and
limits recomputation after an executor loss to one iteration. High-degree nodes are split across
tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, min_by, xxhash64

from streamtally.operators.skew import SLICE, HotKeySlices, salted_join
from streamtally.sinks.folders import ManagedDirectory
from streamtally.sinks.scratch import materialize, create_scratch_directory


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute the PageRank `score` of every `node` in the edge list. The scores sum to 1.

    A node distributes its score over its outgoing edges in proportion to their `weight`. A dangling
    node (one with no outgoing edges) distributes its score uniformly over all nodes.
    """
    edges = materialize(edges.select("source", "target", "weight"))
    endpoints = edges.select(col("source").alias("node"), "weight").unionByName(
        edges.select(col("target").alias("node")), allowMissingColumns=True
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(F.sum("weight").alias("out_weight"))
    )
    node_count = max(nodes.count(), 1)

    # Partition the edges once, so each iteration's join shuffles only the scores.
    slices = HotKeySlices(edges, ["source"], ["target"])
    join_keys = ["source", SLICE]
    partitioned_edges = (
        slices.assign(edges)
        .repartition(*join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    try:
        scores, checkpoint_dir = nodes.withColumn("score", lit(1 / node_count)), None
        for _ in range(iterations):
            score_per_weight = scores.select(
                col("node").alias("source"),
                (damping * col("score") / col("out_weight")).alias("offer"),
            )
            contributions = partitioned_edges.join(
                slices.replicate(score_per_weight), join_keys
            ).select(
                col("target").alias("node"),
                (col("weight") * col("offer")).alias("received"),
            )
            previous_dir, checkpoint_dir = checkpoint_dir, create_scratch_directory(
                edges.sparkSession, "scores"
            )
            scores = _compute_next_scores(
                nodes, contributions, node_count, checkpoint_dir
            )
            if previous_dir:
                previous_dir.remove()
    finally:
        partitioned_edges.unpersist()
    return scores.select("node", "score")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected `node` with a `component` id, which is one of that component's nodes.

    Edges are treated as undirected. Uses randomised contraction (Bögeholz, Brand and Todor, 2020):
    every node merges into the neighbour with the smallest hash until no edges remain. This takes a
    logarithmic number of iterations, even for a long chain.
    """
    undirected_edges = edges.select("source", "target")
    undirected_edges = _materialize_edges(
        undirected_edges.union(undirected_edges.select("target", "source"))
    )
    mappings = []
    while not mappings or not undirected_edges.isEmpty():
        mappings.append(_choose_representatives(undirected_edges, seed=len(mappings)))
        undirected_edges = _materialize_edges(
            _contract_edges(undirected_edges, mappings[-1])
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.select(
            col("node").alias("component"), col("component").alias("final")
        )
        labels = salted_join(
            mapping, final_labels, ["component"], ["node"], "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return labels


def _compute_next_scores(
    nodes: DataFrame,
    contributions: DataFrame,
    node_count: int,
    checkpoint_dir: ManagedDirectory,
) -> DataFrame:
    """Sum each node's contributions and add a uniform share of the teleport and dangling mass."""
    contribution_sums = materialize(
        nodes.withColumn("received", lit(0.0))
        .unionByName(contributions, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.sum("received").alias("received"), F.max("out_weight").alias("out_weight")
        ),
        checkpoint_dir,
    )
    propagated_mass = contribution_sums.agg(F.sum("received")).first()[0] or 0.0
    return contribution_sums.withColumn(
        "score", col("received") + (1 - propagated_mass) / node_count
    )


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter(col("source") != col("target")).distinct())


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.select(
        col("source").alias("node"),
        explode(array("source", "target")).alias("candidate"),
    )
    representative = min_by("candidate", xxhash64(lit(seed), "candidate"))
    return materialize(
        candidates.groupBy("node").agg(representative.alias("component"))
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their representatives."""
    # Edges are stored in both directions, so the same hot-key slices apply to both endpoints.
    slices = HotKeySlices(edges, ["source"], ["target"])
    component_lookup = representatives.withColumnRenamed("node", "source")
    reversed_edges = slices.join(edges, component_lookup).select(
        col("target").alias("source"),
        col("source").alias("target"),
        col("component").alias("other_component"),
    )
    return slices.join(reversed_edges, component_lookup).select(
        col("component").alias("source"), col("other_component").alias("target")
    )
