"""Rebuild clusters from the match history by replaying snapshots or removing customer-rejected matches."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    desc,
    explode,
    expr,
    get,
    lit,
)

from brandweave.entities.links import BRAND_COLUMNS, build_brand_links
from brandweave.entities.master import (
    get_distinct_cluster_members,
    find_intra_cluster_pairs,
)
from brandweave.entities.matches import (
    DEFAULT_MATCH_SOURCES,
    DEFAULT_SEGMENT,
    HAS_BOTH_KEYS,
    join_on_both_sides,
    distinct_dates,
    feed,
    product_pairs,
)
from brandweave.entities.products import (
    get_product_brands,
    get_normalized_product_brands,
)
from brandweave.functions.aggregates import collect_set_in_domain
from brandweave.functions.dates import partition_date
from brandweave.operators.components import connected_components
from brandweave.operators.merging import merge_sets
from brandweave.operators.numbering import number_rows
from brandweave.operators.relational import (
    skew_aware_join,
    first_row_per_key,
    greatest_value,
)
from brandweave.schemas import (
    DATE,
    LONG,
    NO_CLUSTER,
    SKU_PAIR_COLUMNS,
    TEXT,
    build_schema,
)
from brandweave.sources.tables import Data, read_tables
from brandweave.sources.versions import VersionedTable
from brandweave.workspace import materialize, resolve_output_folder, run_concurrently

CLUSTER_STATE_SCHEMA = build_schema(
    brand=TEXT, cluster_id=LONG, first_date=DATE, moves=LONG
)


def get_cluster_state_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the cluster state table written by `snapshot_replay`, versioned by date as yyyymmdd."""
    return VersionedTable(spark, f"{output_dir}/cluster_state", CLUSTER_STATE_SCHEMA)


def snapshot_replay(
    spark: SparkSession,
    data: Data,
    *,
    output_dir: str | None = None,
    segment: str = DEFAULT_SEGMENT,
    match_sources: Sequence[str] = DEFAULT_MATCH_SOURCES,
) -> DataFrame:
    """Rebuild the clusters from scratch by merging each snapshot's new matches in date order.

    The state is committed after each date, and a restart resumes after the last commit. Returns each brand with
    the date it was first clustered and the number of later dates on which its cluster id changed.
    """
    snapshots, products = read_tables(spark, data, "match_snapshots", "product_dim")
    matches = feed(snapshots, segment, match_sources)
    state_table = get_cluster_state_table(
        spark, resolve_output_folder(spark, output_dir, "snapshot_replay")
    )
    dates = distinct_dates(matches)
    latest_version = state_table.latest() or 0
    settings = {"segment": segment, "match_sources": list(match_sources)}
    if latest_version and state_table.facts(latest_version) != settings:
        raise ValueError(
            f"{state_table.folder} holds a replay with other settings: {state_table.facts(latest_version)}"
        )
    state = state_table.current()
    if pending_dates := [
        day for day in dates if _date_to_version(day) > latest_version
    ]:
        new_groups = _build_new_groups_by_date(
            matches, get_product_brands(products), dates, pending_dates[0]
        )
        for day in pending_dates:
            state_table.commit(
                _date_to_version(day),
                _merge_groups_for_date(
                    state, new_groups.filter(col("date") == day), day
                ),
                **settings,
            )
            state = state_table.read(_date_to_version(day))
    return state


def recluster_after_rejections(spark: SparkSession, data: Data) -> DataFrame:
    """Drop rejected matches and split the clusters that become disconnected.

    Only clusters containing both brands of a rejected match are recomputed. The largest component keeps the id,
    other components get new ids, and singletons become unclustered.
    """
    master, rejections, snapshots, products = read_tables(
        spark,
        data,
        "brand_master",
        "match_rejections",
        "match_snapshots",
        "product_dim",
    )
    members, product_brands, max_id = run_concurrently(
        spark,
        partial(materialize, get_distinct_cluster_members(master)),
        partial(materialize, get_normalized_product_brands(products)),
        partial(greatest_value, master, "cluster_id"),
    )
    rejected_pairs = product_pairs(rejections).toDF(*SKU_PAIR_COLUMNS)
    rejected_brand_pairs = (
        join_on_both_sides(rejected_pairs, product_brands, "sku_uuid")
        .select(*BRAND_COLUMNS)
        .distinct()
    )
    affected_ids = (
        find_intra_cluster_pairs(rejected_brand_pairs, members)
        .select("cluster_id")
        .distinct()
    )
    affected_members = materialize(
        skew_aware_join(members, affected_ids, "cluster_id", "semi")
    )

    affected_products = skew_aware_join(
        product_brands,
        affected_members.selectExpr("crawled_name AS brand").distinct(),
        "brand",
        "semi",
    )
    active_pairs = (
        product_pairs(snapshots)
        .toDF(*SKU_PAIR_COLUMNS)
        .join(rejected_pairs, list(SKU_PAIR_COLUMNS), "anti")
    )
    links = find_intra_cluster_pairs(
        build_brand_links(
            join_on_both_sides(active_pairs, affected_products, "sku_uuid")
        ).toDF(*BRAND_COLUMNS),
        affected_members,
    )
    self_loops = affected_members.select("cluster_id", "crawled_name", "crawled_name")
    components = connected_components(
        links.union(self_loops), *BRAND_COLUMNS, scope=["cluster_id"]
    )
    return _assign_new_cluster_ids(
        components.toDF("old_cluster_id", "crawled_name", "group_name", "group_size"),
        max_id,
    )


def _date_to_version(day: date) -> int:
    return int(day.strftime("%Y%m%d"))


def _build_new_groups_by_date(
    matches: DataFrame, brands: DataFrame, dates: list[date], start_date: date
) -> DataFrame:
    """Return the components of each date's new pairs as (`date`, `rank`, `brand`), ranked from 1 by minimum brand.

    Components do not depend on the cluster state, so all dates from `start_date` onward are computed in one pass.
    """
    dates = dates[max(dates.index(start_date) - 1, 0) :]
    pair_histories = (
        matches.filter(HAS_BOTH_KEYS)
        .filter(partition_date() >= dates[0])
        .groupBy(*SKU_PAIR_COLUMNS)
        .agg(collect_set_in_domain(partition_date(), dates).alias("present"))
    )
    previous_date = get(
        lit(dates), array_position(lit(dates), col("date")).cast("int") - 2
    )
    new_pairs = (
        join_on_both_sides(pair_histories, brands, "sku_uuid")
        .filter("brand_a != brand_b")
        .withColumn("date", explode("present"))
        .filter(
            (col("date") >= start_date)
            & (previous_date.isNull() | ~array_contains("present", previous_date))
        )
    )
    groups = connected_components(new_pairs, *BRAND_COLUMNS, scope=["date"])
    group_key = ["date", "component"]
    numbered_groups = number_rows(
        groups.filter("vertex = component").select(group_key), group_key, "number", 1
    )
    date_offsets = numbered_groups.groupBy("date").agg(
        expr("min(number) - 1 AS before")
    )
    ranks = skew_aware_join(numbered_groups, date_offsets, "date").selectExpr(
        *group_key, "number - before AS rank"
    )
    return materialize(
        skew_aware_join(groups, ranks, group_key).selectExpr(
            "date", "rank", "vertex AS brand"
        )
    )


def _merge_groups_for_date(
    state: DataFrame, new_groups: DataFrame, day: date
) -> DataFrame:
    new_clusters = new_groups.withColumn(
        "cluster_id", col("rank") + greatest_value(state, "cluster_id")
    )
    merged = merge_sets(state, new_clusters, "cluster_id", "brand").members
    return merged.join(
        state.withColumnRenamed("cluster_id", "previous_id"), "brand", "left"
    ).withColumns(
        {
            "first_date": coalesce("first_date", lit(day)),
            "moves": expr("coalesce(moves + int(cluster_id != previous_id), 0)"),
        }
    )


def _assign_new_cluster_ids(components: DataFrame, max_id: int) -> DataFrame:
    component_key = ["old_cluster_id", "group_name"]
    roots = components.filter("crawled_name = group_name AND group_size > 1")
    largest_components = first_row_per_key(
        roots, ["old_cluster_id"], [desc("group_size"), "group_name"]
    ).select(component_key)
    other_components = roots.select(component_key).join(
        largest_components, component_key, "anti"
    )
    other_components = number_rows(
        other_components, component_key, "new_cluster_id", max_id + 1
    )
    id_mapping = other_components.unionByName(
        largest_components.withColumn("new_cluster_id", col("old_cluster_id"))
    )
    return skew_aware_join(components, id_mapping, component_key, "left").fillna(
        NO_CLUSTER, "new_cluster_id"
    )
