"""Audits that trace oversized clusters back to the product matches that formed them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from brandweave.entities.links import BRAND_COLUMNS
from brandweave.entities.master import (
    MAX_PLAUSIBLE_CLUSTER_SIZE,
    find_oversized_clusters,
    find_intra_cluster_pairs,
)
from brandweave.entities.matches import (
    HAS_BOTH_KEYS,
    join_on_side,
    join_on_both_sides,
    newest_per_segment,
)
from brandweave.entities.products import (
    get_product_brands,
    get_normalized_product_brands,
)
from brandweave.functions.keys import sku_uuid, canonical_pair
from brandweave.operators.components import connected_components
from brandweave.operators.relational import skew_aware_join, top_n_per_key
from brandweave.schemas import SKU_PAIR_COLUMNS
from brandweave.sources.files import replace_parquet
from brandweave.sources.tables import FEED_COLUMNS, Data, read_table, read_tables
from brandweave.workspace import materialize, resolve_output_folder

EVIDENCE_COLUMNS = ("brand", "product_url", "image_url")


def abnormal_cluster_members(
    spark: SparkSession, data: Data, *, max_size: int = MAX_PLAUSIBLE_CLUSTER_SIZE
) -> DataFrame:
    """List the members of match clusters with more than `max_size` names."""
    master = read_table(spark, data, "brand_master")
    return find_oversized_clusters(master, max_size).withColumnRenamed(
        "size", "cluster_size"
    )


def abnormal_cluster_audit(
    spark: SparkSession,
    data: Data,
    *,
    output_dir: str | None = None,
    max_size: int = MAX_PLAUSIBLE_CLUSTER_SIZE,
    either_side: bool = False,
    audit_table: str = "abnormal_cluster_matches",
) -> DataFrame:
    """List the matches in clusters with more than `max_size` names, with each side's brand, product URL and image URL.

    A match is assigned to a cluster by the brand of its first product, or of either product if `either_side` is set.
    The result overwrites a Parquet folder, registered in the session catalog as `audit_table` for curators to query.
    """
    master, snapshots, crawled_products = read_tables(
        spark,
        data,
        "brand_master",
        "match_snapshots",
        "crawled_products",
        without=FEED_COLUMNS,
    )
    products = (
        crawled_products.filter("uuid IS NOT NULL")
        .select(sku_uuid("uuid").alias("sku_uuid"), *EVIDENCE_COLUMNS)
        .distinct()
    )
    oversized_clusters = find_oversized_clusters(master, max_size).selectExpr(
        "crawled_name AS brand", "cluster_id"
    )
    cluster_products = skew_aware_join(products, oversized_clusters, "brand")
    pairs = snapshots.select(*SKU_PAIR_COLUMNS).distinct()

    def audit_side(side: str, other_side: str) -> DataFrame:
        enriched_pairs = join_on_side(
            join_on_side(pairs, cluster_products, "sku_uuid", side),
            products,
            "sku_uuid",
            other_side,
        )
        evidence_columns = (
            f"{name}_{suffix}" for suffix in "ab" for name in EVIDENCE_COLUMNS
        )
        return enriched_pairs.select(
            col(f"cluster_id_{side}").alias("cluster_id"),
            *SKU_PAIR_COLUMNS,
            *evidence_columns,
        )

    audit = (
        audit_side("a", "b").union(audit_side("b", "a")).distinct()
        if either_side
        else audit_side("a", "b")
    )
    folder = resolve_output_folder(spark, output_dir, "abnormal_cluster_audit")
    return replace_parquet(audit, f"{folder}/abnormal_cluster_matches", audit_table)


def weakest_cluster_matches(
    spark: SparkSession,
    data: Data,
    *,
    limit: int = 20,
    max_size: int = MAX_PLAUSIBLE_CLUSTER_SIZE,
) -> DataFrame:
    """Rank the lowest-scoring matches between different names within each oversized cluster."""
    master, snapshots, products = read_tables(
        spark, data, "brand_master", "match_snapshots", "product_dim"
    )
    members = materialize(find_oversized_clusters(master, max_size))
    cluster_brands = members.selectExpr("crawled_name AS brand").distinct()
    cluster_products = skew_aware_join(
        get_normalized_product_brands(products), cluster_brands, "brand", "semi"
    )
    pairs = (
        snapshots.filter("score BETWEEN 0 AND 1")
        .groupBy(*SKU_PAIR_COLUMNS)
        .agg(F.min("score").alias("score"))
    )
    intra_cluster_pairs = find_intra_cluster_pairs(
        join_on_both_sides(pairs, cluster_products, "sku_uuid").filter(
            "brand_a != brand_b"
        ),
        members,
    )
    lowest_scoring_pairs = top_n_per_key(
        intra_cluster_pairs, ["cluster_id"], ["score", *SKU_PAIR_COLUMNS], limit
    )
    return lowest_scoring_pairs.select(
        "cluster_id", "place", *SKU_PAIR_COLUMNS, *BRAND_COLUMNS, "score"
    )


def score_threshold_sweep(
    spark: SparkSession,
    data: Data,
    *,
    thresholds_pct: Sequence[int] = (70, 80, 90, 95),
    max_size: int = MAX_PLAUSIBLE_CLUSTER_SIZE,
) -> DataFrame:
    """Report cluster counts and sizes for each score threshold, ignoring matches that score below it.

    Matches are aggregated once to the maximum score per brand pair, and all thresholds are clustered in one run.
    """
    snapshots, products = read_tables(spark, data, "match_snapshots", "product_dim")
    max_score = F.max("score").alias("score")
    pairs = (
        snapshots.filter(col("score").between(min(thresholds_pct) / 100, 1))
        .groupBy(*SKU_PAIR_COLUMNS)
        .agg(max_score)
    )
    links = (
        join_on_both_sides(pairs, get_product_brands(products), "sku_uuid")
        .filter("brand_a != brand_b")
        .groupBy(*canonical_pair(*BRAND_COLUMNS, "brand"))
        .agg(max_score)
        .withColumn("threshold_pct", explode(lit(list(thresholds_pct))))
        .filter("score >= threshold_pct / 100")
    )
    clusters = connected_components(
        links, "brand_low", "brand_high", ["threshold_pct"]
    ).filter("vertex = component")

    def build_threshold_stats(threshold_pct: int) -> Column:
        cluster_size = when(col("threshold_pct") == threshold_pct, col("size"))
        return struct(
            lit(threshold_pct).alias("threshold_pct"),
            count(cluster_size).alias("clusters"),
            zeroifnull(F.sum(cluster_size)).alias("clustered_brands"),
            count_if(cluster_size > max_size).alias("abnormal"),
            zeroifnull(F.max(cluster_size)).alias("largest"),
        )

    return clusters.agg(
        array(*map(build_threshold_stats, thresholds_pct)).alias("all")
    ).select(inline("all"))


def product_match_groups(spark: SparkSession, data: Data) -> DataFrame:
    """Group products by the connected components of each segment's latest matches.

    A group with many brands indicates over-merging through transitive matches.
    """
    snapshots, products = read_tables(spark, data, "match_snapshots", "product_dim")
    groups = connected_components(
        newest_per_segment(snapshots).filter(HAS_BOTH_KEYS),
        *SKU_PAIR_COLUMNS,
        scope=["segment"],
    )
    groups = groups.toDF("segment", "sku_uuid", "group_key", "group_size")
    brand_counts = (
        groups.join(get_product_brands(products), "sku_uuid")
        .groupBy("segment", "group_key")
        .agg(count_distinct("brand").alias("group_brands"))
    )
    return skew_aware_join(
        groups, brand_counts, ["segment", "group_key"], "left"
    ).fillna(0, "group_brands")
