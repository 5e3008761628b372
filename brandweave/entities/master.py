"""Views of the master table: clusters, names and curator decisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from brandweave.entities.matches import join_on_both_sides
from brandweave.operators.relational import skew_aware_join, with_group_size
from brandweave.schemas import BY_MATCH, BY_SPELLING

# No real brand has more spellings than this; a larger cluster was merged by an incorrect match.
MAX_PLAUSIBLE_CLUSTER_SIZE = 30

IS_CLUSTERED = f"source IN ('{BY_MATCH}', '{BY_SPELLING}') AND cluster_id > 0"
IS_CURATED = "standard_name != ''"


def get_cluster_rows(master: DataFrame, source: str = BY_MATCH) -> DataFrame:
    """Return the (`cluster_id`, `crawled_name`) rows for one source, including duplicates."""
    clustered = master.filter(col("source") == source).filter(
        "cluster_id > 0 AND crawled_name IS NOT NULL"
    )
    return clustered.select("cluster_id", "crawled_name")


def get_distinct_cluster_members(
    master: DataFrame, source: str = BY_MATCH
) -> DataFrame:
    """Return the distinct (`cluster_id`, `crawled_name`) rows for one source.

    A name may belong to several clusters if the master table contains dirty data.
    """
    return get_cluster_rows(master, source).distinct()


def find_oversized_clusters(
    master: DataFrame, max_size: int = MAX_PLAUSIBLE_CLUSTER_SIZE
) -> DataFrame:
    """Return the members of match clusters with more than `max_size` names, along with the cluster `size`."""
    return with_group_size(get_distinct_cluster_members(master), "cluster_id").filter(
        col("size") > max_size
    )


def get_master_names(master: DataFrame) -> DataFrame:
    """Return the distinct non-null names in the master table."""
    return master.select("crawled_name").filter("crawled_name IS NOT NULL").distinct()


def get_curated_standard_names(master: DataFrame) -> DataFrame:
    """Return the `standard_name` for each curated `crawled_name`, taking the minimum if there are several."""
    curated = master.filter(IS_CURATED).filter("crawled_name IS NOT NULL")
    return curated.groupBy("crawled_name").agg(
        F.min("standard_name").alias("standard_name")
    )


def find_intra_cluster_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Return each row of `pairs` once per cluster containing both `brand_a` and `brand_b`, with `cluster_id`.

    The brand with fewer clusters is joined first, so a placeholder name that appears in many clusters does not
    cause join fan-out for all of its matches.
    """
    members = members.select("cluster_id", "crawled_name")
    cluster_counts = members.groupBy(col("crawled_name").alias("brand")).agg(
        count("*").alias("clusters")
    )
    with_counts = join_on_both_sides(pairs, cluster_counts, "brand")
    keyed_pairs = with_counts.withColumn(
        "crawled_name", expr("if(clusters_a <= clusters_b, brand_a, brand_b)")
    )
    candidates = skew_aware_join(keyed_pairs, members, "crawled_name").withColumn(
        "crawled_name", expr("if(clusters_a <= clusters_b, brand_b, brand_a)")
    )
    return skew_aware_join(
        candidates, members, ["cluster_id", "crawled_name"], "semi"
    ).select("cluster_id", *pairs.columns)
