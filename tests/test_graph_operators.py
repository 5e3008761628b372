"""Compare graph operators with brute-force results under both default and very small per-task row limits."""

import logging
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from brandweave.operators import paths
from brandweave.operators.communities import find_affinity_communities
from brandweave.operators.components import connected_components
from brandweave.operators.merging import find_connected_sets, merge_sets
from brandweave.operators.paths import find_bridges, shortest_path_tree
from brandweave.operators.triangles import triangles_per_edge, triangles_per_vertex
from brandweave.workspace import ROWS_PER_TASK_SETTING
from tests import brute_force
from tests.support import bag, create_df, rows

SMALL_TASK_SETTINGS = {
    ROWS_PER_TASK_SETTING: 60,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}
parametrize_task_sizes = pytest.mark.parametrize(
    "settings", [{}, SMALL_TASK_SETTINGS], ids=["large tasks", "small tasks"]
)


def generate_mixed_graph(seed):
    """Generate edges for a hub, a dense core, a sorted chain containing a cycle, and many small components."""
    rng = random.Random(seed)
    hub = [("", f"leaf{i}") for i in range(150)]
    core = [(f"leaf{rng.randrange(60)}", f"é{rng.randrange(60)}") for _ in range(110)]
    chain = [
        ("leaf0", "c000"),
        ("c010", "c015"),
        *((f"c{i:03d}", f"c{i + 1:03d}") for i in range(28)),
    ]
    sparse_edges = [
        (f"😀{rng.randrange(150)}", f"😀{rng.randrange(150)}") for _ in range(60)
    ]
    return sorted(
        {
            tuple(sorted(edge))
            for edge in hub + core + chain + sparse_edges
            if edge[0] != edge[1]
        }
    )


def rooted_arcs(spark, edges):
    roots = {
        vertex: max(component)
        for component in brute_force.groups(edges)
        for vertex in component
    }
    arcs = [(*endpoints, roots[a]) for a, b in edges for endpoints in ((a, b), (b, a))]
    return create_df(spark, arcs, "src string, dst string, root string"), roots


@parametrize_task_sizes
def test_components_ignore_direction_duplicates_and_nulls(spark, configure, settings):
    configure(settings)
    edges = [*generate_mixed_graph(1), ("alone", "alone"), ("leaf1", "")]
    noisy_edges_df = create_df(
        spark, [*edges, *edges[:50], (None, "x"), ("y", None)], "a string, b string"
    )
    expected = [
        (vertex, min(component), len(component))
        for component in brute_force.groups(edges)
        for vertex in component
    ]
    assert rows(connected_components(noisy_edges_df, "a", "b")) == bag(expected)


@pytest.mark.parametrize("adaptive", [True, False])
def test_components_of_long_chains_stay_within_their_scope(spark, configure, adaptive):
    configure({ROWS_PER_TASK_SETTING: 500, "spark.sql.adaptive.enabled": adaptive})
    chain = spark.range(3000).selectExpr("id AS a", "id + 1 AS b")
    edges = chain.selectExpr("explode(array(1000, 3001)) AS gap", "*").filter(
        "b % gap > 0"
    )
    actual = (
        connected_components(edges, "a", "b", ["gap"])
        .groupBy("gap", "component", "size")
        .agg(F.max("vertex"))
    )
    assert rows(actual) == bag(
        [
            (3001, 0, 3001, 3000),
            *((1000, start, 1000, start + 999) for start in (0, 1000, 2000)),
        ]
    )


@parametrize_task_sizes
def test_shortest_paths_break_ties_by_smallest_predecessor(
    spark, configure, monkeypatch, settings
):
    configure(settings)
    if settings:
        monkeypatch.setattr(paths, "FRONTIERS_BETWEEN_MERGES", 3)
    edges = generate_mixed_graph(2)
    arcs, roots = rooted_arcs(spark, edges)
    adjacency = brute_force.neighbours(edges)
    hops = {
        vertex: distance
        for root in set(roots.values())
        for vertex, distance in brute_force.hop_distances(adjacency, root).items()
    }
    expected = [
        (
            vertex,
            roots[vertex],
            distance,
            min(
                (
                    neighbour
                    for neighbour in adjacency[vertex]
                    if hops[neighbour] < distance
                ),
                default=None,
            ),
        )
        for vertex, distance in hops.items()
    ]
    assert rows(shortest_path_tree(arcs)) == bag(expected)


@parametrize_task_sizes
def test_bridges_are_edges_whose_removal_disconnects_a_component(
    spark, configure, settings
):
    configure(settings)
    edges = generate_mixed_graph(3)
    arcs, roots = rooted_arcs(spark, edges)
    adjacency = brute_force.neighbours(edges)
    reachable_without_edge = {
        (a, b): brute_force.hop_distances(adjacency, a, without=(a, b))
        for a in adjacency
        for b in adjacency[a]
    }
    expected = [
        (a, b, roots[a], len(reachable))
        for (a, b), reachable in reachable_without_edge.items()
        if roots[a] not in reachable
    ]
    assert rows(find_bridges(arcs)) == bag(expected)


def test_shortest_paths_on_long_chain_from_hub_converge_in_few_iterations(
    spark, caplog
):
    chain = spark.range(20_000).selectExpr("id AS src", "id + 1 AS dst")
    edges = chain.union(
        spark.range(1, 20_001).selectExpr("if(id % 2 = 0, 0, id)", "-id")
    )
    arcs = edges.union(edges.select("dst", "src")).withColumn(
        "root", lit(0).cast("long")
    )
    with caplog.at_level(logging.INFO, paths.__name__):
        tree = rows(shortest_path_tree(arcs), "vertex", "hops", "via")
    leaves = [(-i, i + 1, i) if i % 2 else (-i, 1, 0) for i in range(1, 20_001)]
    assert tree == bag(
        [(0, 0, None), *((i, i, i - 1) for i in range(1, 20_001)), *leaves]
    )
    assert len(caplog.records) <= 20


def test_triangles_around_hubs_and_in_cliques(spark):
    edges = sorted(
        {*generate_mixed_graph(4), *combinations([f"leaf{i}" for i in range(7)], 2)}
    )
    adjacency = brute_force.neighbours(edges)
    expected = [
        (
            vertex,
            len(neighbours),
            sum(b in adjacency[a] for a, b in combinations(neighbours, 2)),
        )
        for vertex, neighbours in adjacency.items()
    ]
    edges_df = create_df(spark, edges, "a string, b string")
    assert rows(triangles_per_vertex(edges_df)) == bag(expected)
    common_neighbour_counts = [
        (a, b, len(adjacency[a] & adjacency[b])) for a, b in edges
    ]
    assert rows(triangles_per_edge(edges_df)) == bag(
        edge for edge in common_neighbour_counts if edge[2]
    )


def test_weak_edges_do_not_merge_communities(spark):
    clique_edges = [
        (10 * group + a, 10 * group + b, 3, 3)
        for group in range(5)
        for a, b in combinations(range(6), 2)
    ]
    weak_edges = [(10 * group + 5, 10 * group + 10, 1, 1) for group in range(4)]
    actual = find_affinity_communities(
        create_df(
            spark,
            clique_edges + weak_edges,
            "src long, dst long, weight long, affinity long",
        ),
        0.05,
    )
    assert rows(actual) == bag(
        (10 * group + i, 10 * group) for group in range(5) for i in range(6)
    )


def test_connected_sets_exclude_singletons_and_oversized_groups_without_id_gaps(spark):
    edges = create_df(
        spark, map(tuple, ["zy", "aa", "bc", "cd", "fe"]), "a string, b string"
    )
    assert rows(find_connected_sets(edges, "a", "b", after_id=7, max_size=2)) == bag(
        [(8, "e"), (8, "f"), (9, "y"), (9, "z")]
    )


def test_sets_merge_only_through_overlap_between_old_and_new(spark):
    def create_members_df(sets):
        return create_df(
            spark,
            [(set_id, member) for set_id in sets for member in sets[set_id]],
            "id long, member string",
        )

    old_df = create_members_df({1: "ab", 2: "bc", 3: "de", 4: "ef"})
    new_df = create_members_df({5: "eg", 6: "xy", 7: "yz"})
    result = merge_sets(old_df, new_df, "id", "member")
    changes = [
        (1, "ab", "kept"),
        (2, "bc", "kept"),
        (3, "de", "kept"),
        (3, "f", "moved"),
        (3, "g", "added"),
    ]
    changes += [(6, "xy", "fresh"), (7, "yz", "fresh")]
    assert rows(result.members) == bag(
        (set_id, member, change)
        for set_id, members, change in changes
        for member in members
    )
    assert rows(result.survivors) == bag([(3, 3), (4, 3), (5, 3)])
