"""Streaming jobs that maintain cluster assignments, initialized from the master table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lit, when

from brandweave.entities.changes import with_validation_error
from brandweave.entities.dictionary import get_dictionary_names
from brandweave.entities.links import (
    BRAND_COLUMNS,
    get_distinct_brands,
    build_dictionary_links,
    normalize_match_brands,
)
from brandweave.entities.master import get_distinct_cluster_members
from brandweave.functions.dates import change_time
from brandweave.functions.text import unquoted
from brandweave.operators.components import connected_components
from brandweave.operators.merging import KEPT, find_connected_sets, merge_sets
from brandweave.operators.relational import (
    skew_aware_join,
    first_row_per_key,
    greatest_value,
)
from brandweave.schemas import LONG, TEXT, TIME, build_schema
from brandweave.sources.files import replace_parquet
from brandweave.sources.keyed import look_up, store_by_key
from brandweave.sources.tables import Data, read_table, read_tables, stream_table
from brandweave.sources.versions import IncrementalTable
from brandweave.streaming.runner import BATCH_BYTES, make_upsert_reducer, update_table
from brandweave.workspace import materialize, resolve_output_folder

MEMBERSHIP_SCHEMA = build_schema(crawled_name=TEXT, cluster_id=LONG)


def get_membership_table(spark: SparkSession, output_dir: str) -> IncrementalTable:
    """Return the name-to-cluster table maintained by `stream_cluster_merge`."""
    return IncrementalTable(
        spark,
        f"{output_dir}/clusters",
        MEMBERSHIP_SCHEMA,
        make_upsert_reducer("crawled_name"),
        ["crawled_name"],
    )


def get_assignment_table(spark: SparkSession, output_dir: str) -> IncrementalTable:
    """Return the table of each name's latest assignment, maintained by `stream_master_upsert`."""
    schema = build_schema(
        crawled_name=TEXT,
        cluster_id=LONG,
        source=TEXT,
        updated_date=TIME,
        change_no=LONG,
    )
    return IncrementalTable(
        spark, f"{output_dir}/assignments", schema, _get_latest_assignments
    )


def stream_cluster_merge(
    spark: SparkSession,
    data: Data,
    *,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Merge each micro-batch of staged matches into the stored clusters, keeping cluster ids stable.

    A batch reads only the affected names and clusters, and writes only the names whose cluster changed. Ids are
    never reused. Returns each name with the minimum name in its cluster; `old_id` is the cluster id if that id
    comes from the master table.
    """
    crawled_brands, master = read_tables(spark, data, "crawled_brands", "brand_master")
    matches = stream_table(spark, data, "staged_matches", batch_bytes).select(
        *BRAND_COLUMNS
    )
    names = store_by_key(get_dictionary_names(crawled_brands), ["crawled_name"])
    folder = resolve_output_folder(spark, output_dir, "stream_cluster_merge")
    state = get_membership_table(spark, folder)
    # Secondary index by cluster id. A name leaves a cluster only when that id is retired, so no reducer is needed.
    cluster_index = IncrementalTable(
        spark, f"{folder}/cluster_members", MEMBERSHIP_SCHEMA, key=["cluster_id"]
    )

    def commit_changes(version: int, changes: DataFrame, last_id: int) -> None:
        if not cluster_index.changes.has(version):
            cluster_index.append(version, changes)
        state.append(version, changes, last_id=last_id)

    def write_batch(version: int, batch: DataFrame) -> None:
        last_id = state.changes.facts(version - 1)["last_id"]
        known_names = materialize(
            look_up(
                names,
                get_distinct_brands(normalize_match_brands(batch)).toDF("crawled_name"),
            )
        )
        new_members = find_connected_sets(
            build_dictionary_links(batch, known_names), *BRAND_COLUMNS, last_id
        )
        new_members = materialize(new_members.toDF("cluster_id", "crawled_name"))
        affected_ids = materialize(
            state.read(version - 1, new_members.select("crawled_name"))
            .select("cluster_id")
            .distinct()
        )
        affected_members = materialize(cluster_index.read(version - 1, affected_ids))
        merged_members = merge_sets(
            affected_members, new_members, "cluster_id", "crawled_name"
        ).members
        changes = materialize(merged_members.filter(col("change") != KEPT))
        commit_changes(
            version, changes, max(last_id, greatest_value(changes, "cluster_id"))
        )

    if not state.changes.has(0):
        commit_changes(
            0,
            materialize(
                _merge_overlapping_clusters(get_distinct_cluster_members(master))
            ),
            greatest_value(master, "cluster_id"),
        )
    elif not cluster_index.changes.has(0):
        raise ValueError(
            f"{folder} holds clusters that cannot be looked up by id; start in a new folder"
        )
    members = materialize(
        update_table(matches, state, folder, poll_seconds, write_batch)
    )
    group_names = members.groupBy("cluster_id").agg(
        F.min("crawled_name").alias("group_name")
    )
    old_id = when(
        col("cluster_id") <= state.changes.facts(0)["last_id"], col("cluster_id")
    ).alias("old_id")
    return skew_aware_join(members, group_names, "cluster_id").select(
        "crawled_name", "group_name", old_id, "cluster_id"
    )


def stream_master_upsert(
    spark: SparkSession,
    data: Data,
    *,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert incoming changes into the assignment table. A late-arriving change never overwrites a newer one.

    Invalid changes are written to `quarantine`, with the validation error in `defect`.
    """
    master = read_table(spark, data, "brand_master").filter("crawled_name IS NOT NULL")
    changes = with_validation_error(
        stream_table(spark, data, "pending_changes", batch_bytes),
        needs_query_type=False,
    )
    folder = resolve_output_folder(spark, output_dir, "stream_master_upsert")
    assignments = get_assignment_table(spark, folder)
    if not assignments.changes.has(0):
        assignments.append(
            0,
            _get_latest_assignments(
                master.withColumn("change_no", lit(None).cast(LONG))
            ),
        )

    def write_batch(version: int, batch: DataFrame) -> None:
        replace_parquet(
            batch.filter("defect IS NOT NULL"), f"{folder}/quarantine/batch={version}"
        )
        valid_changes = batch.filter("defect IS NULL").withColumns(
            {
                "crawled_name": unquoted("crawled_name"),
                "updated_date": change_time("updated_date"),
            }
        )
        assignments.append(version, _get_latest_assignments(valid_changes))

    return update_table(changes, assignments, folder, poll_seconds, write_batch)


def _get_latest_assignments(rows: DataFrame) -> DataFrame:
    """Return the latest row per name. Ties are broken by highest `change_no`, with master rows ranked last."""
    order_by = [
        desc_nulls_last("updated_date"),
        desc_nulls_last("change_no"),
        "cluster_id",
        "source",
    ]
    return first_row_per_key(rows, ["crawled_name"], order_by)


def _merge_overlapping_clusters(clusters: DataFrame) -> DataFrame:
    """Merge clusters that share a name under their minimum id, so that each name belongs to one cluster."""
    min_ids = clusters.groupBy("crawled_name").agg(F.min("cluster_id").alias("vertex"))
    overlaps = skew_aware_join(clusters, min_ids, "crawled_name").filter(
        "cluster_id != vertex"
    )
    joined = skew_aware_join(
        min_ids,
        connected_components(overlaps, "cluster_id", "vertex"),
        "vertex",
        "left",
    )
    return joined.selectExpr(
        "crawled_name", "coalesce(component, vertex) AS cluster_id"
    )
