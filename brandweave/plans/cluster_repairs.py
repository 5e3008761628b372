"""Undo incorrect merges by publishing the splits caused by rejections or rebuilding all match clusters."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, desc, isnull, lit, when

from brandweave.entities.changes import (
    SUBFOLDERS,
    apply_changes,
    prepare_for_publishing,
)
from brandweave.entities.dictionary import normalize_dictionary
from brandweave.entities.links import BRAND_COLUMNS, build_links_via_products
from brandweave.entities.master import get_distinct_cluster_members
from brandweave.entities.matches import (
    DEFAULT_MATCH_SOURCES,
    newest_per_segment,
    product_pairs,
)
from brandweave.entities.products import get_products_by_brand_name
from brandweave.functions.dates import change_time
from brandweave.operators.components import connected_components
from brandweave.operators.merging import ADDED, FRESH, KEPT, MOVED
from brandweave.operators.numbering import number_rows
from brandweave.operators.relational import (
    skew_aware_join,
    first_row_per_key,
    greatest_value,
)
from brandweave.plans.cluster_history import recluster_after_rejections
from brandweave.plans.master_updates import store_next_master
from brandweave.plans.match_clusters import MEMBER_COLUMNS, publish_match_clusters
from brandweave.schemas import (
    BY_MATCH,
    URL_COLUMNS,
    NO_CLUSTER,
    SKU_PAIR_COLUMNS,
    UNCLUSTERED,
    UPDATE,
)
from brandweave.sources.files import replace_parquet
from brandweave.sources.tables import Data, read_table, read_tables
from brandweave.workspace import materialize, resolve_output_folder, run_concurrently

SPLIT_CLUSTERS = "split_brand_cluster"
DROPPED = "dropped"


def rejection_publish_job(
    spark: SparkSession,
    data: Data,
    *,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Publish the cluster splits caused by customer rejections as updates, and write the resulting master table.

    The largest component of a split cluster keeps its id, so only names in the other components are updated. Each
    gets its lowest remaining cluster id, or becomes unclustered. Names and URLs are preserved exactly as stored.
    """
    master = read_table(spark, data, "brand_master")
    reclustered = materialize(recluster_after_rejections(spark, data))
    affected_ids = reclustered.selectExpr("old_cluster_id AS cluster_id").distinct()
    unaffected_members = skew_aware_join(
        get_distinct_cluster_members(master), affected_ids, "cluster_id", "anti"
    )
    memberships = reclustered.selectExpr(
        f"nullif(new_cluster_id, {NO_CLUSTER}) AS id",
        "crawled_name",
        "new_cluster_id != old_cluster_id AS lost",
    ).union(unaffected_members.select(*MEMBER_COLUMNS, lit(False)))
    name_summary = memberships.groupBy("crawled_name").agg(
        F.min("id").alias("least_id"), bool_or("lost").alias("lost")
    )
    reassignments = name_summary.filter("lost").select(
        coalesce("least_id", lit(NO_CLUSTER)).alias("cluster_id"),
        "crawled_name",
        when(isnull("least_id"), UNCLUSTERED).otherwise(BY_MATCH).alias("source"),
        lit(UPDATE).alias("query_type"),
    )
    urls = master.withColumnRenamed("image_url", "image_url_1").select(
        "crawled_name", *URL_COLUMNS
    )
    published = prepare_for_publishing(
        reassignments, first_row_per_key(urls, ["crawled_name"], URL_COLUMNS), run_time
    )

    folder = resolve_output_folder(spark, output_dir, "rejection_publish_job")
    published = replace_parquet(
        published, f"{folder}/{SPLIT_CLUSTERS}/{SUBFOLDERS[UPDATE]}"
    )
    updates = published.withColumnRenamed("image_url_1", "image_url").withColumns(
        {"updated_date": change_time("updated_date"), "standard_name": lit("")}
    )
    store_next_master(apply_changes(master, updates), folder)
    return published


def cluster_rebuild_job(
    spark: SparkSession,
    data: Data,
    *,
    output_dir: str | None = None,
    match_sources: Sequence[str] = DEFAULT_MATCH_SOURCES,
    run_time: datetime | None = None,
) -> DataFrame:
    """Rebuild all match clusters from each segment's latest unrejected matches, discarding stale links.

    A new cluster inherits an existing cluster's id if each is the other's largest overlap. Returns every name in an old
    or new cluster with its `change`: kept, moved, added, or dropped if it is no longer clustered. Moved and added names
    are published, and unclustered dictionary names are written to `unmatched_brands`.
    """
    snapshots, rejections, products, crawled_brands, master = read_tables(
        spark,
        data,
        "match_snapshots",
        "match_rejections",
        "product_dim",
        "crawled_brands",
        "brand_master",
    )
    dictionary, old_members, latest_matches, max_id = run_concurrently(
        spark,
        partial(materialize, normalize_dictionary(crawled_brands)),
        partial(materialize, get_distinct_cluster_members(master)),
        partial(
            newest_per_segment,
            snapshots.filter(col("match_source").isin(*match_sources)),
        ),
        partial(greatest_value, master, "cluster_id"),
    )
    active_pairs = (
        product_pairs(latest_matches)
        .join(product_pairs(rejections), ["sku_low", "sku_high"], "anti")
        .toDF(*SKU_PAIR_COLUMNS)
    )
    listings = skew_aware_join(
        get_products_by_brand_name(products), dictionary, "crawled_name", "semi"
    ).toDF("brand", "sku_uuid")
    links, _ = build_links_via_products(active_pairs, listings, "sku_uuid")
    components = (
        connected_components(links, *BRAND_COLUMNS)
        .filter("size > 1")
        .selectExpr("vertex AS crawled_name", "component")
    )
    new_members = skew_aware_join(
        components, _resolve_cluster_ids(components, old_members, max_id), "component"
    )

    memberships = new_members.select(*MEMBER_COLUMNS).unionByName(
        old_members.withColumnRenamed("cluster_id", "old_id"), allowMissingColumns=True
    )
    name_summary = memberships.groupBy("crawled_name").agg(
        F.max("cluster_id").alias("cluster_id"), count("old_id").alias("homes")
    )
    change_type = (
        when(isnull("cluster_id"), DROPPED)
        .when(col("stays"), KEPT)
        .when(col("homes") > 0, MOVED)
    )
    comparison = name_summary.join(
        old_members.withColumn("stays", lit(True)), list(MEMBER_COLUMNS), "left"
    )
    result = materialize(
        comparison.select(
            "crawled_name", "cluster_id", change_type.otherwise(ADDED).alias("change")
        )
    )

    folder = resolve_output_folder(spark, output_dir, "cluster_rebuild_job")
    members = result.filter("cluster_id IS NOT NULL")
    labeled_members = members.withColumn(
        "change", when(col("cluster_id") > max_id, FRESH).otherwise(col("change"))
    )
    run_concurrently(
        spark,
        partial(
            replace_parquet,
            members.select(*MEMBER_COLUMNS),
            f"{folder}/rebuilt_clusters",
        ),
        partial(
            publish_match_clusters,
            labeled_members,
            dictionary,
            master,
            folder,
            run_time,
        ),
    )
    return result


def _resolve_cluster_ids(
    components: DataFrame, old_members: DataFrame, max_id: int
) -> DataFrame:
    """Map each `component` to a `cluster_id`: the existing id of its mutual best match by overlap, or a new id."""
    overlaps = materialize(
        skew_aware_join(old_members, components, "crawled_name")
        .groupBy("component", "cluster_id")
        .count()
    )
    best_per_component = first_row_per_key(
        overlaps, ["component"], [desc("count"), "cluster_id"]
    )
    best_per_cluster = first_row_per_key(
        overlaps, ["cluster_id"], [desc("count"), "component"]
    )
    inherited_ids = materialize(
        best_per_component.join(
            best_per_cluster, ["component", "cluster_id"], "semi"
        ).drop("count")
    )
    unmatched_components = (
        components.filter("crawled_name = component")
        .select("component")
        .join(inherited_ids, "component", "anti")
    )
    return inherited_ids.unionByName(
        number_rows(unmatched_components, ["component"], "cluster_id", max_id + 1)
    )
