"""Spelling-based clustering of brands that were not clustered by product matches."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lit,
    when,
)

from brandweave.entities.changes import (
    NEW_MATCH_CLUSTERS,
    NEW_SPELLING_CLUSTERS,
    SUBFOLDERS,
    UNCLUSTERED_BRANDS,
    prepare_for_publishing,
    read_result_folders,
    with_query_type,
    write_result_folders,
)
from brandweave.entities.dictionary import get_dictionary_entries, get_unmatched_names
from brandweave.entities.master import get_distinct_cluster_members
from brandweave.operators.claims import build_greedy_clusters
from brandweave.operators.components import connected_components
from brandweave.operators.key_filter import KeyFilter
from brandweave.operators.numbering import number_rows
from brandweave.operators.relational import (
    skew_aware_join,
    greatest_value,
    with_group_size,
)
from brandweave.operators.similarity_join import best_matches, find_spanning_edges
from brandweave.plans.staging import load_staged_tables
from brandweave.schemas import (
    BY_SPELLING,
    LONG,
    NO_CLUSTER,
    TEXT,
    UNCLUSTERED,
    build_schema,
)
from brandweave.sources.tables import Data, read_parquet, read_tables
from brandweave.sources.text_formats import read_csv, replace_csv
from brandweave.workspace import (
    materialize,
    materialize_with_cleanup,
    resolve_output_folder,
    run_concurrently,
)

CLUSTER_SIZE, CUTOFF = 3, 0.6
STRICT_CLUSTER_SIZE, STRICT_CUTOFF = 10, 0.8

# Intermediate output read by the publish job: folder names, schema, and the `source` value for unclustered names.
RAW_CLUSTERS = "raw_string_cluster"
RAW_LEFTOVERS = "raw_unclustered_brands"
RAW_CLUSTER_SCHEMA = build_schema(cluster_id=LONG, crawled_name=TEXT, source=TEXT)
NO_SOURCE = "None"


def build_spelling_clusters(
    names_df: DataFrame, cluster_size: int, cutoff: float
) -> DataFrame:
    """Group similar names into disjoint clusters.

    Returns (`cluster_id`, `crawled_name`) rows. IDs start at 1, ordered by each cluster's minimum name.
    """
    assignments = build_greedy_clusters(names_df, cluster_size, cutoff)
    clusters = assignments.groupBy("owner").agg(collect_list("member").alias("members"))
    numbered = number_rows(clusters, ["owner"], "cluster_id", 1)
    return numbered.select("cluster_id", explode("members").alias("crawled_name"))


def build_neighbour_sets(
    names_df: DataFrame, id_offset: int, cluster_size: int, cutoff: float
) -> DataFrame:
    """Group each name with its nearest neighbours and deduplicate the resulting sets.

    Returns (`cluster_id`, `crawled_name`) rows. Names that belong to no set get ID -1.
    """
    neighbours = materialize_with_cleanup(
        names_df.sparkSession, partial(best_matches, names_df, cutoff, cluster_size - 1)
    )
    neighbour_sets = neighbours.groupBy("name").agg(
        expr("sort_array(array_append(collect_list(candidate), name)) AS names")
    )
    numbered = number_rows(
        neighbour_sets.select("names").distinct(),
        ["names"],
        "cluster_id",
        id_offset + 1,
    )
    members = numbered.select("cluster_id", explode("names").alias("crawled_name"))
    unclustered = names_df.join(
        members.select("crawled_name").distinct(), "crawled_name", "anti"
    )
    return members.unionByName(unclustered.withColumn("cluster_id", lit(NO_CLUSTER)))


def renumber_new_clusters(
    clusters: DataFrame, existing_clusters: DataFrame, id_offset: int
) -> DataFrame:
    """Drop clusters whose members exactly match an existing cluster and assign new IDs to the rest.

    `clusters` must be disjoint. IDs start at `id_offset + 1`, ordered by each cluster's minimum name.
    """
    clusters = clusters.selectExpr("cluster_id AS raw_id", "crawled_name")
    cluster_stats = clusters.groupBy("raw_id").agg(
        F.min("crawled_name").alias("least"), count("*").alias("size")
    )
    overlaps = skew_aware_join(
        with_group_size(existing_clusters, "cluster_id"), clusters, "crawled_name"
    )
    contained_clusters = (
        overlaps.groupBy("raw_id", "cluster_id", "size").count().filter("count = size")
    )
    new_clusters = cluster_stats.join(
        contained_clusters.select("raw_id", "size").distinct(),
        ["raw_id", "size"],
        "anti",
    )
    id_mapping = number_rows(new_clusters, ["least"], "cluster_id", id_offset + 1)
    return skew_aware_join(clusters, id_mapping, "raw_id").select(
        "cluster_id", "crawled_name"
    )


def string_cluster_job(
    spark: SparkSession,
    data: Data,
    *,
    output_dir: str | None = None,
    pool_dir: str | None = None,
    cluster_size: int = CLUSTER_SIZE,
    cutoff: float = CUTOFF,
) -> DataFrame:
    """Group unmatched brands into small disjoint spelling clusters and list the unclustered names.

    Input names are read from the Parquet folder `pool_dir`, such as a cluster job's `unmatched_brands` output. The
    default input is the dictionary names with no match cluster in the master. Cluster IDs are provisional.
    """
    if pool_dir:
        unmatched_names = (
            read_parquet(spark, pool_dir, build_schema(crawled_name=TEXT))
            .dropna()
            .distinct()
        )
    else:
        unmatched_names = get_unmatched_names(
            *read_tables(spark, data, "crawled_brands", "brand_master")
        )
    assignments = unmatched_names.join(
        build_spelling_clusters(unmatched_names, cluster_size, cutoff),
        "crawled_name",
        "left",
    )
    source = when(isnull("cluster_id"), NO_SOURCE).otherwise(BY_SPELLING)
    result_df = materialize(
        assignments.withColumn("source", source)
        .fillna(NO_CLUSTER, "cluster_id")
        .select(*RAW_CLUSTER_SCHEMA.names)
    )

    folder = resolve_output_folder(spark, output_dir, "string_cluster_job")
    run_concurrently(
        spark,
        partial(
            replace_csv,
            result_df.filter(col("source") == BY_SPELLING),
            f"{folder}/{RAW_CLUSTERS}",
        ),
        partial(
            replace_csv,
            result_df.filter(col("source") == NO_SOURCE),
            f"{folder}/{RAW_LEFTOVERS}",
        ),
    )
    return result_df


def leftover_publish_job(
    spark: SparkSession,
    data: Data,
    *,
    output_dir: str | None = None,
    raw_dir: str | None = None,
    staging_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Publish spelling clusters that are not yet in the master, along with the unclustered names.

    `raw_dir` is the output of `string_cluster_job`; if omitted, that job runs first. If `staging_dir` is set, the
    dictionary is read from that staging run. Final IDs start after the highest ID in the master and in any new
    match clusters already published to `output_dir`.
    """
    data = load_staged_tables(spark, staging_dir, data) if staging_dir else data
    crawled_brands, master = read_tables(spark, data, "crawled_brands", "brand_master")
    folder = resolve_output_folder(spark, output_dir, "leftover_publish_job")
    if raw_dir is None:
        raw_dir = folder
        string_cluster_job(spark, data, output_dir=raw_dir)
    clusters, unclustered = (
        read_csv(spark, f"{raw_dir}/{name}", RAW_CLUSTER_SCHEMA)
        for name in (RAW_CLUSTERS, RAW_LEFTOVERS)
    )

    match_clusters = read_result_folders(spark, folder, [NEW_MATCH_CLUSTERS])
    existing_ids = master.select("cluster_id").union(
        match_clusters.select("cluster_id")
    )
    new_clusters = renumber_new_clusters(
        clusters,
        get_distinct_cluster_members(master, BY_SPELLING),
        greatest_value(existing_ids, "cluster_id"),
    )
    assignments = _with_source_and_folder(
        new_clusters, BY_SPELLING, NEW_SPELLING_CLUSTERS
    ).union(_with_source_and_folder(unclustered, UNCLUSTERED, UNCLUSTERED_BRANDS))
    name_filter = KeyFilter(clusters.union(unclustered).select("crawled_name"))
    changes = with_query_type(assignments, name_filter.passing(master), hot_names=False)
    published = materialize(
        prepare_for_publishing(
            changes,
            get_dictionary_entries(crawled_brands, name_filter),
            run_time,
            hot_names=False,
        )
    )
    write_result_folders(published, folder, (NEW_SPELLING_CLUSTERS, UNCLUSTERED_BRANDS))
    return published.drop("folder")


def string_cluster_strict(
    spark: SparkSession,
    data: Data,
    *,
    output_dir: str | None = None,
    cluster_size: int = STRICT_CLUSTER_SIZE,
    cutoff: float = STRICT_CUTOFF,
) -> DataFrame:
    """Build larger spelling clusters with a stricter cutoff and export their inserts and updates as CSV."""
    crawled_brands, master = read_tables(spark, data, "crawled_brands", "brand_master")
    clusters = build_spelling_clusters(
        get_unmatched_names(crawled_brands, master), cluster_size, cutoff
    )
    changes = materialize(with_query_type(clusters, master))
    folder = resolve_output_folder(spark, output_dir, "string_cluster_strict")
    exports = {
        subfolder: changes.filter(col("query_type") == query_type)
        for query_type, subfolder in SUBFOLDERS.items()
    }
    run_concurrently(
        spark,
        *(
            partial(replace_csv, df, f"{folder}/{subfolder}")
            for subfolder, df in exports.items()
        ),
    )
    return changes


def neighbour_set_job(
    spark: SparkSession,
    data: Data,
    *,
    cluster_size: int = CLUSTER_SIZE,
    cutoff: float = CUTOFF,
) -> DataFrame:
    """Build overlapping spelling clusters from each unmatched name and its nearest neighbours.

    Identical sets are deduplicated, and IDs start after the highest ID in the master. Names in no set are unclustered.
    """
    crawled_brands, master = read_tables(spark, data, "crawled_brands", "brand_master")
    max_cluster_id = greatest_value(master, "cluster_id")
    return build_neighbour_sets(
        get_unmatched_names(crawled_brands, master),
        max_cluster_id,
        cluster_size,
        cutoff,
    )


def similarity_components(
    spark: SparkSession, data: Data, *, cutoff: float = STRICT_CUTOFF
) -> DataFrame:
    """Group unmatched names into connected components by spelling similarity.

    Components are independent of traversal order and have no size limit.
    """
    unmatched_names = get_unmatched_names(
        *read_tables(spark, data, "crawled_brands", "brand_master")
    )
    components = connected_components(
        find_spanning_edges(unmatched_names, cutoff), "name", "candidate"
    )
    return unmatched_names.join(
        components.withColumnRenamed("vertex", "crawled_name"), "crawled_name", "left"
    ).selectExpr(
        "crawled_name",
        "coalesce(component, crawled_name) AS group_name",
        "coalesce(size, 1) AS group_size",
    )


def _with_source_and_folder(members: DataFrame, source: str, folder: str) -> DataFrame:
    return members.select(
        "cluster_id",
        "crawled_name",
        lit(source).alias("source"),
        lit(folder).alias("folder"),
    )
