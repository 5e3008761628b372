"""Audit the brand graph's structure to find what connects oversized groups and where to split them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    lit,
    struct,
    when,
)

from brandweave.entities.links import build_brand_links, build_weighted_links
from brandweave.entities.master import MAX_PLAUSIBLE_CLUSTER_SIZE
from brandweave.functions.keys import explode_both_directions, canonical_pair
from brandweave.functions.likeness import shared_bigrams
from brandweave.operators.communities import find_affinity_communities
from brandweave.operators.components import connected_components
from brandweave.operators.paths import find_bridges, shortest_path_tree
from brandweave.operators.relational import skew_aware_join, with_group_size
from brandweave.operators.triangles import triangles_per_vertex
from brandweave.sources.tables import Data, read_table
from brandweave.workspace import materialize

ENDPOINT_COLUMNS = ("brand_low", "brand_high")

# A match between entirely different spellings gets DISSIMILAR_SPELLING_PCT of the weight of one between identical ones.
# A community merges into a neighbour only if at least MIN_AFFINITY_PCT of its matches, weighted this way, link to it.
DISSIMILAR_SPELLING_PCT = 10
MIN_AFFINITY_PCT = 5


def cluster_link_paths(
    spark: SparkSession, data: Data, *, max_size: int = MAX_PLAUSIBLE_CLUSTER_SIZE
) -> DataFrame:
    """Explain why each brand is in an oversized group: following `via` gives a shortest path to the main hub."""
    links = materialize(build_brand_links(read_table(spark, data, "staged_matches")))
    directed_edges, _ = _find_oversized_groups(links, max_size)
    return shortest_path_tree(directed_edges).withColumnRenamed("vertex", "brand")


def cluster_bridge_links(
    spark: SparkSession, data: Data, *, max_size: int = MAX_PLAUSIBLE_CLUSTER_SIZE
) -> DataFrame:
    """Find the bridges whose removal would split an oversized group, with their supporting product pair counts.

    Bridges that isolate a single brand are expected for rare spellings and are excluded.
    """
    links = materialize(build_weighted_links(read_table(spark, data, "staged_matches")))
    directed_edges, hubs = _find_oversized_groups(links, max_size)
    bridges = skew_aware_join(find_bridges(directed_edges), hubs, "root").filter(
        "size > 1 AND group_size - size > 1"
    )
    side_sizes = bridges.select(
        *canonical_pair("vertex", "via", "brand"),
        expr("if(vertex < via, size, group_size - size) AS low_side"),
        expr("if(vertex < via, group_size - size, size) AS high_side"),
    )
    return side_sizes.join(links, list(ENDPOINT_COLUMNS))


def brand_hub_scores(spark: SparkSession, data: Data) -> DataFrame:
    """Score brands to detect placeholders, which have high degree and low `cohesion` (local clustering coefficient)."""
    links = materialize(build_brand_links(read_table(spark, data, "staged_matches")))
    cohesion_expr = "2 * triangles / (double(degree) * (degree - 1)) AS cohesion"
    triangle_counts = triangles_per_vertex(links).filter("degree > 1")
    return triangle_counts.selectExpr(
        "vertex AS brand", "degree", "triangles", cohesion_expr
    )


def abnormal_cluster_split(
    spark: SparkSession, data: Data, *, max_size: int = MAX_PLAUSIBLE_CLUSTER_SIZE
) -> DataFrame:
    """Split oversized groups into components of at most `max_size`, doubling the link weight threshold as needed.

    The subgraphs for all thresholds are nested, so they are clustered together and each brand takes the component at
    the lowest threshold that satisfies the size limit. A link is replicated once per doubling that it passes, so it
    has fewer extra copies than matches.
    """
    links = build_weighted_links(read_table(spark, data, "staged_matches"))
    thresholds_expr = "explode(transform(sequence(0, length(bin(product_pairs)) - 1), step -> shiftleft(1L, step)))"
    components = connected_components(
        links.withColumn("min_weight", expr(thresholds_expr)),
        *ENDPOINT_COLUMNS,
        scope=["min_weight"],
    )
    eligible_component = when(
        col("size") <= max_size, struct("min_weight", "component", "size")
    )
    singleton = expr(
        "struct(2 * max(min_weight) AS min_weight, vertex AS component, 1L AS size)"
    )
    return (
        components.groupBy("vertex")
        .agg(coalesce(F.min(eligible_component), singleton).alias("piece"))
        .selectExpr(
            "vertex AS brand",
            "piece.component AS piece_name",
            "piece.size AS piece_size",
            "piece.min_weight",
        )
    )


def brand_communities(
    spark: SparkSession, data: Data, *, max_size: int = MAX_PLAUSIBLE_CLUSTER_SIZE
) -> DataFrame:
    """Split each oversized group into densely connected communities that are likely to be single brands.

    Matches between dissimilar spellings are down-weighted, so a placeholder such as "Generic" does not merge its
    neighbours. Returns each brand in an oversized group with the minimum name and the size of both its group and its
    community.
    """
    links = materialize(build_weighted_links(read_table(spark, data, "staged_matches")))
    groups = connected_components(links, *ENDPOINT_COLUMNS).toDF(
        "brand", "group_name", "group_size"
    )
    members = groups.filter(col("group_size") > max_size)
    similarity_pct = greatest(
        floor(100 * F.pow(shared_bigrams(*ENDPOINT_COLUMNS), 2)),
        lit(DISSIMILAR_SPELLING_PCT),
    )
    group_links = skew_aware_join(
        links, members.selectExpr("brand AS brand_low"), "brand_low", "semi"
    )
    weighted_links = group_links.withColumn(
        "affinity", col("product_pairs") * similarity_pct
    )
    communities = find_affinity_communities(
        weighted_links.toDF("src", "dst", "weight", "affinity"), MIN_AFFINITY_PCT
    )
    assignments = materialize(
        members.join(communities.toDF("brand", "community_name"), "brand")
    )
    return with_group_size(assignments, "community_name", "community_size")


def _find_oversized_groups(
    links: DataFrame, max_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the directed edges (`src`, `dst`, `root`) of oversized groups, and each `root` with its `group_size`.

    A group's root is its highest-degree brand.
    """
    members = (
        connected_components(links, *ENDPOINT_COLUMNS)
        .filter(col("size") > max_size)
        .toDF("src", "component", "group_size")
    )
    directed_edges = links.select(explode_both_directions(*ENDPOINT_COLUMNS))
    hubs = materialize(
        members.join(
            directed_edges.groupBy("src").agg(count("*").alias("degree")), "src"
        )
        .groupBy("component", "group_size")
        .agg(expr("min(struct(-degree, src)).src AS root"))
    )
    member_roots = skew_aware_join(
        members.drop("group_size"), hubs, "component"
    ).select("src", "root")
    return materialize(
        skew_aware_join(directed_edges, member_roots, "src")
    ), hubs.select("root", "group_size")
