"""Triangle listing and counting that avoids enumerating the neighbour pairs of high-degree vertices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    collect_list,
    count,
    explode,
    size,
    sort_array,
)

from brandweave.operators.relational import skew_aware_join
from brandweave.workspace import materialize


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """Return each `vertex` with its `degree`, given a two-column DataFrame of distinct edges."""
    endpoints = edges.select(explode(array(*edges.columns)).alias("vertex"))
    return endpoints.groupBy("vertex").agg(count("*").alias("degree"))


def triangles(edges: DataFrame) -> DataFrame:
    """Return each triangle once as the sorted array `corners`, given distinct two-column edges, smaller vertex first.

    Each edge is oriented towards its higher-degree endpoint. Hubs then have few outgoing edges, and no out-degree
    exceeds sqrt(2 * edges), which bounds the size of the adjacency lists. Each common out-neighbour of an edge's two
    endpoints forms a triangle.
    """
    degrees = vertex_degrees(edges)
    edges = edges.toDF("src", "dst")
    for endpoint in ("src", "dst"):
        edges = skew_aware_join(
            edges, degrees.toDF(endpoint, f"{endpoint}_degree"), endpoint
        )
    oriented_edges = edges.selectExpr(
        "if(src_degree <= dst_degree, src, dst) AS src",
        "if(src_degree <= dst_degree, dst, src) AS dst",
    )
    adjacency = materialize(
        oriented_edges.groupBy("src").agg(collect_list("dst").alias("src_targets"))
    )
    candidate_edges = adjacency.filter(size("src_targets") > 1).withColumn(
        "dst", explode("src_targets")
    )
    joined = skew_aware_join(
        candidate_edges, adjacency.toDF("dst", "dst_targets"), "dst"
    )
    triples = joined.select(
        "src",
        "dst",
        explode(array_intersect("src_targets", "dst_targets")).alias("third"),
    )
    return triples.select(sort_array(array("src", "dst", "third")).alias("corners"))


def triangles_per_vertex(edges: DataFrame) -> DataFrame:
    """Return each `vertex` with its `degree` and its number of `triangles`."""
    triangle_vertices = triangles(edges).select(explode("corners").alias("vertex"))
    counts = triangle_vertices.groupBy("vertex").agg(count("*").alias("triangles"))
    return vertex_degrees(edges).join(counts, "vertex", "left").fillna(0, "triangles")


def triangles_per_edge(edges: DataFrame) -> DataFrame:
    """Count the `triangles` of each edge (the common neighbours of its endpoints), omitting edges with none."""
    edges_expr = "stack(3, corners[0], corners[1], corners[0], corners[2], corners[1], corners[2]) AS (low, high)"
    return (
        triangles(edges)
        .selectExpr(edges_expr)
        .groupBy("low", "high")
        .count()
        .toDF(*edges.columns, "triangles")
    )
