"""Graph algorithms over a ``node`` column of string ids and ``source, target`` edges between those nodes.

Each algorithm runs to convergence, with no iteration limit. State is materialized to the shared folder between
passes, so losing an executor costs at most one pass.
"""

from functools import partial
from itertools import pairwise

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.operators import subgraphs
from cinelake.operators.grouping import explode_both_directions, lookup_join
from cinelake.workspace import materialize

cloudpickle.register_pickle_by_value(subgraphs)

LINKS_PER_TASK = subgraphs.MAX_EDGES_PER_CHUNK // 4

_ITERATIONS_PER_PASS = 8
_PASSES_PER_REPARTITION = 12


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute each node's ``in_links``, ``out_links`` and ``pagerank`` (scaled to a mean of 1). Assumes low out-degree.

    Solves ``rank = 1 - damping + damping * (incoming rank)``. Redistributing the rank of dangling nodes uniformly is
    equivalent to the final scaling. If every residual is within some fraction of ``1 - damping``, every rank's relative
    error is within that fraction, so the convergence check guarantees that ``tolerance`` is met.
    """
    outgoing = edges.groupBy(F.col("source").alias("node")).agg(
        F.collect_list("target").alias("targets")
    )
    receivers = F.concat(F.array("node"), F.coalesce("targets", F.array())).alias(
        "receivers"
    )
    graph = materialize(
        nodes.join(outgoing, "node", "left").select("node", receivers), "graph"
    )

    ranks = graph.select("node", F.lit(1.0).alias("step_0"))
    converged = False
    while not converged:
        iterates = materialize(_run_power_iterations(graph, ranks, damping), "ranks")
        rank_estimate, min_residual, max_residual, mean_rank = _extrapolate_ranks(
            iterates
        )
        ranks = iterates.select("node", rank_estimate.alias("step_0"))
        undershoot = max(max_residual, 0)
        overshoot = max(-min_residual, 0)
        converged = undershoot + overshoot < tolerance * (1 - damping - undershoot)

    incoming = (
        graph.select(F.explode("receivers").alias("node")).groupBy("node").count()
    )
    return (
        graph.join(incoming, "node")
        .join(ranks, "node")
        .select(
            "node",
            (F.col("count") - 1).alias("in_links"),
            (F.size("receivers") - 1).alias("out_links"),
            (F.col("step_0") / mean_rank).alias("pagerank"),
        )
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node's ``component`` (its smallest node id) and ``component_size``, treating edges as undirected."""
    labels = nodes.join(find_component_roots(edges), "node", "left").select(
        "node", F.coalesce("root", "node").alias("root")
    )
    labels = materialize(labels, "labels")
    components = labels.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return lookup_join(labels, components, "root").drop("root")


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the materialized ``edges`` to its component's ``root``. Ids may be strings or integers.

    Each partition contracts its edges to roots using union-find. A node assigned different roots in different
    partitions connects those roots, giving a smaller graph for the next pass. Choosing roots at random shrinks it by
    a constant factor (Lacki et al., "Connected components at scale via local contractions", 2018). The final pass runs
    once at most :data:`LINKS_PER_TASK` edges remain.
    """
    id_type = edges.schema["source"].dataType.simpleString()
    levels = []

    def contract_partitions(partitioned_edges: DataFrame) -> DataFrame:
        find_roots = partial(subgraphs.local_components, seed=len(levels))
        return materialize(
            partitioned_edges.mapInArrow(find_roots, f"node {id_type}, root {id_type}"),
            "roots",
        )

    while edges.count() > LINKS_PER_TASK:
        # Rebalancing keeps a node's edges in one partition unless there are too many for one task.
        roots = contract_partitions(
            edges.select(explode_both_directions("source", "target")).hint(
                "rebalance", "source"
            )
        )
        parents = roots.groupBy("node").agg(F.min("root").alias("parent"))
        levels.append(parents)
        conflicting_roots = lookup_join(roots, parents, "node").filter(
            F.col("root") != F.col("parent")
        )
        edges = materialize(
            conflicting_roots.select("root", "parent")
            .toDF("source", "target")
            .distinct(),
            "links",
        )

    labels = contract_partitions(edges.select("source", "target").repartition(1))
    for level in reversed(levels):
        parent_labels = lookup_join(
            level, labels.withColumnRenamed("node", "parent"), "parent", "left"
        )
        labels = materialize(
            parent_labels.select("node", F.coalesce("root", "parent").alias("root")),
            "labels",
        )
    return labels


def find_nearest_origins(
    nodes: DataFrame, edges: DataFrame, origins: DataFrame
) -> DataFrame:
    """Return each node's nearest ``origin`` (smallest id on ties) and its distance in ``hops``; null if unreachable.

    Each pass traverses from the nodes whose distance improved in the previous pass, as far as each partition's edges
    allow. Edges into nodes with a final distance are pruned, so the passes get smaller. After many passes only long
    chains remain; partitioning by component then lets one task traverse each chain to its end.
    """
    start_nodes = nodes.join(origins, "node", "left_semi")
    distances = start_nodes.select(
        "node",
        F.lit(0).alias("hops"),
        F.col("node").alias("origin"),
        F.lit(True).alias("improved"),
    )
    distances = materialize(distances, "distances")
    settled_hops = 0
    pass_count = 0
    edges = edges.withColumn("component", F.col("source"))
    while settled_hops is not None:
        pass_count += 1
        settled_nodes = distances.filter(F.col("hops") <= settled_hops).select(
            F.col("node").alias("target")
        )
        edges = materialize(
            lookup_join(edges, settled_nodes, "target", "left_anti"), "links"
        )
        if pass_count % _PASSES_PER_REPARTITION == 0:
            edges = _with_components(edges.drop("component"))
        distances = materialize(_relax_edges(edges, distances), "distances")
        settled_hops = distances.filter("improved").agg(F.min("hops")).first()[0]
    return nodes.join(distances.drop("improved"), "node", "left")


def _with_components(edges: DataFrame) -> DataFrame:
    components = connected_components(
        edges.select(F.col("source").alias("node")).distinct(), edges
    )
    return materialize(
        lookup_join(
            edges,
            components.select(F.col("node").alias("source"), "component"),
            "source",
        ),
        "links",
    )


def _relax_edges(edges: DataFrame, distances: DataFrame) -> DataFrame:
    frontier = distances.filter("improved").select(
        F.col("node").alias("source"), "hops", "origin"
    )
    partitioned_edges = (
        lookup_join(edges, frontier, "source", "left")
        .hint("rebalance", "component")
        .drop("component")
    )
    new_distances = partitioned_edges.mapInArrow(
        subgraphs.local_distances, "node string, hops int, origin string"
    )
    candidates = distances.withColumn("improved", F.lit(False)).unionByName(
        new_distances.withColumn("improved", F.lit(True))
    )
    shortest = candidates.groupBy("node").agg(
        F.min(F.struct("hops", "origin", "improved")).alias("least")
    )
    return shortest.select("node", "least.*")


def _run_power_iterations(
    graph: DataFrame, ranks: DataFrame, damping: float
) -> DataFrame:
    """Add one rank column per iteration. Each node is its own first receiver, which preserves its earlier iterates."""
    is_self_edge = F.col("pos") == 0
    for step in range(_ITERATIONS_PER_PASS):
        step_cols = ranks.columns[1:]
        contribution = F.try_divide(step_cols[-1], F.size("receivers") - 1).alias(
            "share"
        )
        contributions = ranks.join(graph, "node").select(
            *step_cols, contribution, F.posexplode("receivers").alias("pos", "node")
        )
        incoming_rank = F.zeroifnull(F.sum(F.when(~is_self_edge, F.col("share"))))
        ranks = contributions.groupBy("node").agg(
            *(
                F.max(F.when(is_self_edge, F.col(name))).alias(name)
                for name in step_cols
            ),
            (1 - damping + damping * incoming_rank).alias(f"step_{step + 1}"),
        )
    return ranks


def _extrapolate_ranks(iterates: DataFrame) -> tuple[Column, float, float, float]:
    """Return the residual-minimizing weighted mean of the iterates, with its min residual, max residual and mean rank.

    This is reduced rank extrapolation (Sidi, 2008), which needs about a third as many steps as plain power iteration.
    It is used only if its residual is smaller than the last iterate's, so it cannot slow convergence.
    """
    ranks = [F.col(name) for name in iterates.columns[1:]]
    residuals = [current - previous for previous, current in pairwise(ranks)]
    row_idx, col_idx = np.triu_indices(len(residuals))
    gram_matrix = np.zeros((len(residuals), len(residuals)))
    dot_products = iterates.agg(
        *(
            F.zeroifnull(F.sum(residuals[i] * residuals[j]))
            for i, j in zip(row_idx, col_idx)
        )
    ).first()
    gram_matrix[row_idx, col_idx] = gram_matrix[col_idx, row_idx] = dot_products
    ridge = 1e-14 * (np.trace(gram_matrix) or 1.0) * np.eye(len(residuals))
    weights = np.linalg.solve(gram_matrix + ridge, np.ones(len(residuals)))

    def weighted_mean(values: list[Column]) -> Column:
        return sum(
            value * float(weight)
            for value, weight in zip(values, weights / weights.sum())
        )

    candidates = [
        (ranks[-1], residuals[-1]),
        (weighted_mean(ranks[1:]), weighted_mean(residuals)),
    ]
    metrics = [
        F.array(F.sum(F.abs(residual)), F.min(residual), F.max(residual), F.avg(rank))
        for rank, residual in candidates
    ]
    baseline, extrapolated = iterates.agg(*metrics).first()
    if baseline[0] is None:
        return ranks[-1], 0.0, 0.0, 1.0
    return (
        (candidates[1][0], *extrapolated[1:])
        if extrapolated[0] < baseline[0]
        else (candidates[0][0], *baseline[1:])
    )
