"""Shortest-path trees from given roots, and bridge detection in connected components."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    count,
    explode,
    expr,
    lit,
    struct,
    xxhash64,
)

from brandweave.functions.keys import explode_both_directions
from brandweave.operators.relational import skew_aware_join, greatest_value, union_all
from brandweave.sources.keyed import look_up, store_by_key
from brandweave.workspace import materialize, release

log = logging.getLogger(__name__)

FRONTIERS_BETWEEN_MERGES = 16


def shortest_path_tree(arcs: DataFrame) -> DataFrame:
    """Build BFS trees with columns `vertex`, `root`, `hops` and `via`, the minimum neighbour one hop nearer the root.

    `arcs` holds each edge of some connected components in both directions, as `src`, `dst` and the component's `root`.
    It is read several times and should be materialized.

    No shortest path passes through a leaf, and a chain of degree-2 vertices is equivalent to one weighted edge. The
    search therefore runs on the remaining junctions, in one round per junction on the longest path; a chain of length n
    takes only O(log n) rounds. Every step is a join or an aggregation, so no task has to hold a whole component.
    """
    leaves = (
        arcs.filter("src != root")
        .groupBy("src")
        .count()
        .filter("count = 1")
        .select("src")
    )
    core_arcs = materialize(
        skew_aware_join(
            skew_aware_join(arcs, leaves, "src", "anti"),
            leaves.toDF("dst"),
            "dst",
            "anti",
        )
    )
    roots = materialize(
        arcs.filter("src = root").selectExpr("root AS vertex", "0L AS hops").distinct()
    )
    chain_paths, chain_dfs = _find_chain_endpoints(core_arcs)
    chain_arcs = chain_paths.selectExpr("back AS src", "vertex AS dst", "end", "length")
    junction_arcs = skew_aware_join(
        core_arcs, chain_paths.selectExpr("vertex AS src"), "src", "anti"
    )
    shortcuts = junction_arcs.join(chain_arcs, ["src", "dst"], "left")
    junction_distances = _compute_junction_distances(
        shortcuts.selectExpr(
            "src", "nvl(end, dst) AS dst", "nvl(length, 0) + 1 AS length"
        ),
        roots,
    )

    chain_distances = skew_aware_join(
        chain_paths, junction_distances.toDF("end", "hops"), "end"
    ).selectExpr("vertex", "hops + length AS hops")
    parent_candidates = skew_aware_join(
        arcs.filter("dst != root"),
        junction_distances.union(_get_min_hops(chain_distances)).toDF("src", "hops"),
        "src",
    )
    parents = parent_candidates.groupBy("dst", "root").agg(
        F.min(struct("hops", "src")).alias("step")
    )
    parents = parents.selectExpr(
        "dst AS vertex", "root", "step.hops + 1 AS hops", "step.src AS via"
    )
    tree = materialize(
        parents.union(roots.selectExpr("vertex", "vertex", "hops", "NULL"))
    )
    release(core_arcs, roots, junction_distances, *chain_dfs)
    return tree


def find_bridges(arcs: DataFrame) -> DataFrame:
    """Return the edges whose removal splits a component: `vertex`, `via`, `root` and the `size` of `vertex`'s side.

    See `shortest_path_tree` for `arcs`. Only a tree edge can be a bridge, and it is one unless a non-tree edge leaves
    the subtree below it. Each non-tree edge XORs the same 128-bit hash into both endpoints, so the hashes in a subtree
    cancel out exactly when no such edge leaves it (Pritchard and Thurimella, 2011).
    """
    tree = shortest_path_tree(arcs)
    tree_edges = tree.filter("hops > 0").selectExpr(
        "least(vertex, via) AS src", "greatest(vertex, via) AS dst"
    )
    xor_hashes = (
        arcs.filter("src < dst")
        .join(tree_edges, ["src", "dst"], "anti")
        .select(explode(array("src", "dst")).alias("vertex"), "src", "dst")
        .groupBy("vertex")
        .agg(
            *(
                bit_xor(xxhash64(lit(half), "src", "dst")).alias(half)
                for half in ("upper", "lower")
            )
        )
    )
    totals = materialize(
        tree.join(xor_hashes, "vertex", "left")
        .fillna(0, ["upper", "lower"])
        .selectExpr("vertex", "via AS ancestor", "1L AS size", "upper", "lower")
    )
    for _ in range(greatest_value(tree, "hops").bit_length()):
        totals, previous_totals = materialize(_double_subtree_depth(totals)), totals
        release(previous_totals)
    bridge_subtrees = totals.filter("upper = 0 AND lower = 0").select("vertex", "size")
    return (
        tree.filter("hops > 0")
        .join(bridge_subtrees, "vertex")
        .select("vertex", "via", "root", "size")
    )


def _find_chain_endpoints(core_arcs: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Find the `end` junction and path `length` from each chain `vertex`, heading away from each neighbour `back`.

    Uses pointer jumping: each round doubles every unfinished path by appending the path that continues from its end.
    Also returns the materialized DataFrames backing the result, for the caller to release.
    """
    neighbours = (
        core_arcs.filter("src != root")
        .groupBy("src")
        .agg(F.min("dst"), F.max("dst"), count("*"))
    )
    chain_vertices = neighbours.toDF("vertex", "one", "other", "degree").filter(
        "degree = 2"
    )
    paths = chain_vertices.select(
        "vertex", explode_both_directions("one", "other", ("back", "end"))
    )
    round_dfs = [
        materialize(
            paths.selectExpr("*", "vertex AS last", "1L AS length", "false AS arrived")
        )
    ]
    while not (active_paths := round_dfs[-1].filter("NOT arrived")).isEmpty():
        log.info("shortest paths: doubling chain rays, round %d", len(round_dfs))
        known_paths = union_all(
            [active_paths, *(df.filter("arrived") for df in round_dfs)]
        )
        known_paths = known_paths.selectExpr(
            "vertex AS end",
            "back AS last",
            "struct(end, last, length, arrived) AS rest",
        )
        extended_paths = active_paths.join(
            known_paths, ["end", "last"], "left"
        ).selectExpr(
            "vertex",
            "back",
            "nvl(rest.end, end) AS end",
            "nvl(rest.last, last) AS last",
            "length + nvl(rest.length, 0) AS length",
            "nvl(rest.arrived, true) AS arrived",
        )
        round_dfs.append(materialize(extended_paths))
    return union_all(df.filter("arrived") for df in round_dfs), round_dfs


def _compute_junction_distances(shortcuts: DataFrame, roots: DataFrame) -> DataFrame:
    """Compute the `hops` to each junction. A round reads only the edges of junctions whose distance just improved."""
    shortcuts = store_by_key(shortcuts, ["src"])
    frontiers = [roots.select("*")]
    while not (frontier := frontiers[-1].toDF("src", "hops")).isEmpty():
        log.info("shortest paths: advancing the frontier")
        outgoing_arcs = skew_aware_join(
            look_up(shortcuts, frontier.select("src")), frontier, "src"
        )
        tentative_distances = _get_min_hops(
            outgoing_arcs.selectExpr("dst AS vertex", "hops + length AS hops")
        )
        known_distances = union_all(frontiers).toDF("known_vertex", "known_hops")
        improved_distances = tentative_distances.join(
            known_distances,
            expr("vertex = known_vertex AND hops >= known_hops"),
            "anti",
        )
        frontiers.append(materialize(improved_distances))
        if len(previous_frontiers := frontiers[:-1]) >= FRONTIERS_BETWEEN_MERGES:
            frontiers = [
                materialize(_get_min_hops(union_all(previous_frontiers))),
                frontiers[-1],
            ]
            release(*previous_frontiers)
    distances = materialize(_get_min_hops(union_all(frontiers)))
    release(shortcuts, *frontiers)
    return distances


def _get_min_hops(distances: DataFrame) -> DataFrame:
    return distances.groupBy("vertex").agg(F.min("hops").alias("hops"))


def _double_subtree_depth(totals: DataFrame) -> DataFrame:
    """Extend each vertex's subtree totals and ancestor pointer from k levels to 2k levels."""
    next_ancestors = totals.selectExpr("vertex AS ancestor", "ancestor AS farther")
    vertex_totals = skew_aware_join(totals, next_ancestors, "ancestor", "left").drop(
        "ancestor"
    )
    descendant_totals = totals.filter("ancestor IS NOT NULL").selectExpr(
        "ancestor AS vertex", "size", "upper", "lower"
    )
    return (
        vertex_totals.unionByName(descendant_totals, allowMissingColumns=True)
        .groupBy("vertex")
        .agg(
            F.max("farther").alias("ancestor"),
            F.sum("size").alias("size"),
            *(bit_xor(half).alias(half) for half in ("upper", "lower")),
        )
    )
