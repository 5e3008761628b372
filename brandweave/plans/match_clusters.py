"""Cluster brands by their product matches and merge the result into the existing clusters.

Two spellings belong to the same cluster if their products were matched. Ids are stable: a cluster keeps its id
as it grows, and merged clusters keep the lowest of their ids. New ids start after the maximum id across all
sources, so match clusters and spelling clusters never collide.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, when

from brandweave.entities.changes import (
    UPDATED_MATCH_CLUSTERS,
    NEW_MATCH_CLUSTERS,
    SUBFOLDERS,
    prepare_for_publishing,
    with_query_type,
    write_result_folders,
)
from brandweave.entities.dictionary import (
    get_dictionary_entries,
    get_dictionary_names,
    normalize_dictionary,
)
from brandweave.entities.links import (
    BRAND_COLUMNS,
    build_dictionary_links,
    build_links_via_products,
    normalize_match_brands,
)
from brandweave.entities.master import get_cluster_rows
from brandweave.entities.matches import (
    DEFAULT_MATCH_SOURCES,
    DEFAULT_SEGMENT,
    distinct_dates,
    feed,
)
from brandweave.entities.products import get_products_by_brand_name
from brandweave.functions.dates import date_partition_filter
from brandweave.operators.key_filter import KeyFilter
from brandweave.operators.merging import (
    FRESH,
    KEPT,
    MergeResult,
    find_connected_sets,
    merge_sets,
)
from brandweave.operators.relational import skew_aware_join, greatest_value
from brandweave.plans.staging import load_staged_tables
from brandweave.schemas import BY_MATCH, INSERT, MASTER_SCHEMA
from brandweave.sources.files import create_empty_df, replace_parquet
from brandweave.sources.tables import Data, read_tables
from brandweave.workspace import materialize, resolve_output_folder, run_concurrently

UNMATCHED_BRANDS = "unmatched_brands"
MEMBER_COLUMNS = ("cluster_id", "crawled_name")


def build_new_clusters(
    links: DataFrame, master: DataFrame, max_size: int | None = None
) -> DataFrame:
    """Build clusters of at most `max_size` names from (`brand_a`, `brand_b`) links, with ids above the master's."""
    return find_connected_sets(
        links, *BRAND_COLUMNS, greatest_value(master, "cluster_id"), max_size
    ).toDF(*MEMBER_COLUMNS)


def merge_into_master(
    links: DataFrame, master: DataFrame, max_size: int | None = None
) -> MergeResult:
    """Cluster the links with `build_new_clusters` and merge the result into the master's match clusters."""
    return merge_sets(
        get_cluster_rows(master),
        build_new_clusters(links, master, max_size),
        *MEMBER_COLUMNS,
    )


def publish_match_clusters(
    members: DataFrame,
    dictionary: DataFrame,
    master: DataFrame | None,
    folder: str,
    run_time: datetime | None,
) -> tuple[DataFrame, DataFrame]:
    """Write the members changed by a merge and the names left unclustered, and return both.

    `members` is read several times and should be materialized. `dictionary` may be normalized or raw. If `master` is
    None, every change is an insert.
    """
    spark = members.sparkSession
    changed_members = members.filter(col("change") != KEPT).withColumn(
        "source", lit(BY_MATCH)
    )
    name_filter = KeyFilter(changed_members.select("crawled_name"))
    changes = with_query_type(
        changed_members,
        (
            create_empty_df(spark, MASTER_SCHEMA)
            if master is None
            else name_filter.passing(master)
        ),
    ).withColumn(
        "folder",
        when(col("change") == FRESH, NEW_MATCH_CLUSTERS).otherwise(
            UPDATED_MATCH_CLUSTERS
        ),
    )
    clustered_names = members.select("crawled_name").distinct()
    unmatched_names = get_dictionary_names(dictionary).join(
        clustered_names, "crawled_name", "anti"
    )
    published_changes, unmatched_names = run_concurrently(
        spark,
        partial(
            materialize,
            prepare_for_publishing(
                changes.drop("change"),
                get_dictionary_entries(dictionary, name_filter),
                run_time,
            ),
        ),
        partial(replace_parquet, unmatched_names, f"{folder}/{UNMATCHED_BRANDS}"),
    )
    write_result_folders(
        published_changes, folder, (NEW_MATCH_CLUSTERS, UPDATED_MATCH_CLUSTERS)
    )
    return published_changes, unmatched_names


def brand_cluster_job(
    spark: SparkSession,
    data: Data,
    *,
    output_dir: str | None = None,
    staging_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Merge a batch of matches into the existing clusters and publish the changes as inserts and updates.

    If `staging_dir` is set, the matches and the dictionary are read from that staging run. Dictionary names that
    remain unclustered are written to `unmatched_brands` for clustering by spelling.
    """
    data = load_staged_tables(spark, staging_dir, data) if staging_dir else data
    matches, crawled_brands, master = read_tables(
        spark, data, "staged_matches", "crawled_brands", "brand_master"
    )
    name_filter = KeyFilter(
        normalize_match_brands(matches).select(
            explode(array(*BRAND_COLUMNS)).alias("crawled_name")
        )
    )
    links = build_dictionary_links(
        matches, get_dictionary_entries(crawled_brands, name_filter)
    )
    members = materialize(merge_into_master(links, master).members)
    folder = resolve_output_folder(spark, output_dir, "brand_cluster_job")
    return publish_match_clusters(members, crawled_brands, master, folder, run_time)[0]


def brand_cluster_first_run(
    spark: SparkSession,
    data: Data,
    *,
    output_dir: str | None = None,
    segment: str = DEFAULT_SEGMENT,
    match_sources: Sequence[str] = DEFAULT_MATCH_SOURCES,
    run_time: datetime | None = None,
) -> DataFrame:
    """Build the initial clusters from the full latest snapshot when no master exists yet; ids start at 1.

    Returns every dictionary name with its cluster, if any, and the folder that it was written to.
    """
    snapshots, products, crawled_brands = read_tables(
        spark, data, "match_snapshots", "product_dim", "crawled_brands"
    )
    matches = feed(snapshots, segment, match_sources)
    dictionary, snapshot_dates = run_concurrently(
        spark,
        partial(materialize, normalize_dictionary(crawled_brands)),
        partial(distinct_dates, matches),
    )
    product_brands = skew_aware_join(
        get_products_by_brand_name(products), dictionary, "crawled_name", "semi"
    ).toDF("brand", "sku_uuid")
    links, _ = build_links_via_products(
        matches.filter(date_partition_filter(max(snapshot_dates, default=None))),
        product_brands,
        "sku_uuid",
    )
    members = find_connected_sets(links, *BRAND_COLUMNS, after_id=0).toDF(
        *MEMBER_COLUMNS
    )

    folder = resolve_output_folder(spark, output_dir, "brand_cluster_first_run")
    published_changes, unmatched_names = publish_match_clusters(
        members.withColumn("change", lit(FRESH)), dictionary, None, folder, run_time
    )
    inserted_members = published_changes.select("crawled_name", "cluster_id")
    return inserted_members.withColumn(
        "folder", lit(f"{NEW_MATCH_CLUSTERS}/{SUBFOLDERS[INSERT]}")
    ).unionByName(
        unmatched_names.withColumn("folder", lit(UNMATCHED_BRANDS)),
        allowMissingColumns=True,
    )
