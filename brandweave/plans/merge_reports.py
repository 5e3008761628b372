"""Dry-run reports that preview each step of merging the staged matches into the existing clusters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from brandweave.entities.dictionary import get_dictionary_names
from brandweave.entities.links import get_distinct_brands, build_dictionary_links
from brandweave.entities.master import get_distinct_cluster_members
from brandweave.operators.relational import skew_aware_join
from brandweave.plans.match_clusters import merge_into_master, build_new_clusters
from brandweave.sources.tables import Data, read_tables


def brand_clusters(spark: SparkSession, data: Data) -> DataFrame:
    """Return the clusters formed by the staged matches alone, with their pre-merge ids."""
    return build_new_clusters(*_load_links_and_master(spark, data))


def cluster_merge_trace(spark: SparkSession, data: Data) -> DataFrame:
    """List the overlaps between new and existing clusters, with a summary of the shared names and the surviving id."""
    links, master = _load_links_and_master(spark, data)
    merge_result = merge_into_master(links, master)
    overlaps = (
        skew_aware_join(
            get_distinct_cluster_members(master).toDF("old_id", "crawled_name"),
            merge_result.new,
            "crawled_name",
        )
        .groupBy("cluster_id", "old_id")
        .agg(
            count("*").alias("shared_names"),
            F.min("crawled_name").alias("least_shared_name"),
        )
    )
    return skew_aware_join(
        overlaps, merge_result.survivors, "cluster_id"
    ).withColumnRenamed("cluster_id", "new_id")


def merged_cluster_state(spark: SparkSession, data: Data) -> DataFrame:
    """Return all clusters as they would be after merging the staged matches, with each member's change type."""
    return merge_into_master(*_load_links_and_master(spark, data)).members


def cluster_id_redirects(spark: SparkSession, data: Data) -> DataFrame:
    """Map each existing cluster id that merging the staged matches would retire to its surviving id."""
    links, master = _load_links_and_master(spark, data)
    merge_result = merge_into_master(links, master)
    existing_sizes = (
        get_distinct_cluster_members(master)
        .groupBy("cluster_id")
        .agg(count("*").alias("retired_size"))
    )
    merged_sizes = merge_result.members.groupBy(
        col("cluster_id").alias("survivor_id")
    ).agg(count("*").alias("merged_size"))
    retired_clusters = merge_result.survivors.filter("cluster_id != survivor_id").join(
        existing_sizes, "cluster_id"
    )
    return skew_aware_join(
        retired_clusters, merged_sizes, "survivor_id"
    ).withColumnRenamed("cluster_id", "retired_id")


def unclustered_brands(spark: SparkSession, data: Data) -> DataFrame:
    """List the dictionary names that would remain unclustered after the merge, for clustering by spelling.

    Every linked name ends up in a cluster, so the clusters themselves do not need to be computed.
    """
    matches, crawled_brands, master = read_tables(
        spark, data, "staged_matches", "crawled_brands", "brand_master"
    )
    dictionary_names = get_dictionary_names(crawled_brands)
    clustered_names = (
        get_distinct_cluster_members(master)
        .select("crawled_name")
        .union(get_distinct_brands(build_dictionary_links(matches, dictionary_names)))
    )
    return dictionary_names.join(clustered_names.distinct(), "crawled_name", "anti")


def _load_links_and_master(
    spark: SparkSession, data: Data
) -> tuple[DataFrame, DataFrame]:
    matches, crawled_brands, master = read_tables(
        spark, data, "staged_matches", "crawled_brands", "brand_master"
    )
    return build_dictionary_links(matches, get_dictionary_names(crawled_brands)), master
