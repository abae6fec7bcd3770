import random
from collections import defaultdict
from itertools import pairwise

import pytest

from cinelake.operators.graph import (
    connected_components,
    find_nearest_origins,
    page_rank,
)
from tests.support import brute_force_components, exact_page_rank, collect_sorted_rows


def make_random_graph():
    """Build a sparse random graph with a hub, dangling nodes, a cycle with no exit and isolated nodes."""
    rng = random.Random(6)
    nodes = [str(i) for i in range(300)] + [""]
    edges = {
        (rng.choice(nodes[:250]), rng.choice([*rng.choices(nodes[:250], k=2), "7"]))
        for _ in range(330)
    }
    edges |= set(pairwise(["1", *nodes[260:267], "260"]))
    return nodes, sorted(
        (source, target) for source, target in edges if source != target
    )


def make_graph_dfs(spark, nodes, edges):
    edges_df = spark.createDataFrame(edges, "source string, target string")
    return spark.createDataFrame(zip(nodes), "node string"), edges_df


def brute_force_distances(nodes, edges, origins):
    nearest = frontier = {origin: (0, origin) for origin in origins if origin in nodes}
    while frontier:
        candidates = defaultdict(list)
        for source, target in edges:
            if source in frontier and target not in nearest:
                candidates[target].append((nearest[source][0] + 1, nearest[source][1]))
        frontier = {node: min(labels) for node, labels in candidates.items()}
        nearest = nearest | frontier
    return sorted((node, *nearest.get(node, (None, None))) for node in nodes)


def test_page_rank_matches_exact_solution_within_tolerance(spark, like_a_cluster):
    nodes, edges = make_random_graph()
    ranks_df = page_rank(*make_graph_dfs(spark, nodes, edges), tolerance=0.001)
    assert dict(collect_sorted_rows(ranks_df, "node", "pagerank")) == pytest.approx(
        exact_page_rank(nodes, edges), rel=0.001
    )


def test_components_match_brute_force_across_partitions(spark, like_a_cluster):
    nodes, edges = make_random_graph()
    chain = [f"c{i:03}" for i in range(400)]
    nodes = nodes + chain
    edges = edges + list(pairwise(chain))
    assert collect_sorted_rows(
        connected_components(*make_graph_dfs(spark, nodes, edges))
    ) == brute_force_components(nodes, edges)


def test_distances_match_brute_force_across_partitions(spark, like_a_cluster):
    nodes, edges = make_random_graph()
    origins = [*nodes[:250:12], "1", "not a node"]
    distances_df = find_nearest_origins(
        *make_graph_dfs(spark, nodes, edges), make_graph_dfs(spark, origins, [])[0]
    )
    assert collect_sorted_rows(distances_df) == brute_force_distances(
        nodes, edges, origins
    )


def test_long_chain_does_not_require_one_iteration_per_edge(spark, like_a_cluster):
    chain = [str(i) for i in range(3000)]
    distances_df = find_nearest_origins(
        *make_graph_dfs(spark, chain, list(pairwise(chain))),
        make_graph_dfs(spark, ["0"], [])[0],
    )
    assert collect_sorted_rows(distances_df) == sorted(
        (node, int(node), "0") for node in chain
    )


def test_handles_graph_without_edges(spark):
    graph = make_graph_dfs(spark, ["a", "b"], [])
    assert collect_sorted_rows(page_rank(*graph)) == [
        ("a", 0, 0, 1.0),
        ("b", 0, 0, 1.0),
    ]
    assert collect_sorted_rows(connected_components(*graph)) == [
        ("a", "a", 1),
        ("b", "b", 1),
    ]
    assert collect_sorted_rows(find_nearest_origins(*graph, graph[0].limit(0))) == [
        ("a", None, None),
        ("b", None, None),
    ]
