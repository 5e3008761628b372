"""Jobs that run directly on the raw crawl and match deltas, without staging or a prebuilt dictionary."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from brandweave.entities.changes import (
    SUBFOLDERS,
    prepare_for_publishing,
    with_query_type,
)
from brandweave.entities.dictionary import build_dictionary_from_catalog
from brandweave.entities.links import compute_symmetric_pair_weights
from brandweave.entities.products import (
    select_store_priorities,
    prepare_catalog,
    get_store_ranks,
)
from brandweave.functions.dates import to_utc_datetime
from brandweave.operators.merging import KEPT
from brandweave.operators.relational import greatest_value
from brandweave.plans.match_clusters import (
    MEMBER_COLUMNS,
    UNMATCHED_BRANDS,
    merge_into_master,
)
from brandweave.plans.spelling_clusters import (
    CLUSTER_SIZE,
    CUTOFF,
    build_neighbour_sets,
)
from brandweave.schemas import BY_MATCH, BY_SPELLING, NO_CLUSTER, UNCLUSTERED
from brandweave.sources.files import replace_parquet
from brandweave.sources.tables import FEED_COLUMNS, Data, read_tables
from brandweave.sources.text_formats import replace_csv
from brandweave.workspace import materialize, resolve_output_folder, run_concurrently

MAX_GROUP_SIZE = 49
CSV_FOLDERS = {
    BY_MATCH: "match_cluster",
    BY_SPELLING: "string_cluster",
    UNCLUSTERED: "unclustered",
}


class _MatchStage(NamedTuple):
    master: DataFrame
    dictionary: DataFrame
    pairs: DataFrame
    merged: DataFrame

    @property
    def pool(self) -> DataFrame:
        clustered = self.merged.select("crawled_name").distinct()
        return self.dictionary.select("crawled_name").join(
            clustered, "crawled_name", "anti"
        )


def catalog_cluster_job(
    spark: SparkSession,
    data: Data,
    *,
    output_dir: str | None = None,
    stores: Sequence[str] | None = None,
    max_size: int = MAX_GROUP_SIZE,
    run_time: datetime | None = None,
) -> DataFrame:
    """Cluster the crawled brands using the match deltas, and write the remaining names to `unmatched_brands`.

    `stores` defaults to those with a priority. New clusters of more than `max_size` brands are treated as errors and
    discarded. Returns all merged clusters; `query_type` is null for rows that already exist in the master.
    """
    folder = resolve_output_folder(spark, output_dir, "catalog_cluster_job")
    stage = _cluster_by_matches(spark, data, folder, stores, max_size)
    published = prepare_for_publishing(
        stage.merged.withColumn("source", lit(BY_MATCH)),
        stage.dictionary,
        run_time,
        "left",
    )
    run_concurrently(
        spark,
        partial(replace_parquet, stage.pool, f"{folder}/{UNMATCHED_BRANDS}"),
        partial(replace_csv, stage.pairs, f"{folder}/brand_pairs"),
        *_build_csv_export_actions(published, folder, {BY_MATCH: "changes"}),
    )
    return stage.merged


def catalog_full_run(
    spark: SparkSession,
    data: Data,
    *,
    output_dir: str | None = None,
    stores: Sequence[str] | None = None,
    max_size: int = MAX_GROUP_SIZE,
    cluster_size: int = CLUSTER_SIZE,
    cutoff: float = CUTOFF,
    run_date: date | None = None,
) -> DataFrame:
    """Build the dictionary, match clusters, overlapping spelling clusters and unclustered names from the raw crawl.

    Every dictionary name is published as CSV unless it stays in an existing match cluster. Inserts and updates are
    written separately.
    """
    folder = resolve_output_folder(spark, output_dir, "catalog_full_run")
    stage = _cluster_by_matches(spark, data, folder, stores, max_size)
    unmatched, max_id = run_concurrently(
        spark,
        partial(replace_parquet, stage.pool, f"{folder}/{UNMATCHED_BRANDS}"),
        partial(
            greatest_value,
            stage.master.select(*MEMBER_COLUMNS).union(
                stage.merged.select(*MEMBER_COLUMNS)
            ),
            "cluster_id",
        ),
    )
    match_changes = stage.merged.filter("query_type IS NOT NULL").select(
        *MEMBER_COLUMNS, lit(BY_MATCH).alias("source")
    )
    source = when(col("cluster_id") == NO_CLUSTER, UNCLUSTERED).otherwise(BY_SPELLING)
    assigned = match_changes.union(
        build_neighbour_sets(unmatched, max_id, cluster_size, cutoff).select(
            *MEMBER_COLUMNS, source
        )
    )
    published = prepare_for_publishing(
        with_query_type(assigned, stage.master), stage.dictionary, None
    )
    published = materialize(
        published.withColumn(
            "updated_date", lit(f"{run_date or to_utc_datetime():%Y-%m-%d}")
        )
    )
    run_concurrently(spark, *_build_csv_export_actions(published, folder, CSV_FOLDERS))
    return published


def _cluster_by_matches(
    spark: SparkSession,
    data: Data,
    folder: str,
    stores: Sequence[str] | None,
    max_size: int,
) -> _MatchStage:
    crawls, priorities, match_deltas, master = read_tables(
        spark,
        data,
        "crawled_products",
        "store_priorities",
        "match_deltas",
        "brand_master",
        without=FEED_COLUMNS,
    )
    priorities = (
        priorities if stores is None else select_store_priorities(priorities, stores)
    )
    catalog = materialize(prepare_catalog(crawls, priorities).drop("uuid", "sku"))
    dictionary, pairs = run_concurrently(
        spark,
        partial(
            replace_parquet,
            build_dictionary_from_catalog(catalog, get_store_ranks(priorities)),
            f"{folder}/dictionary",
        ),
        partial(
            materialize,
            compute_symmetric_pair_weights(
                match_deltas, catalog.select("sku_uuid", "brand")
            ),
        ),
    )
    merged = with_query_type(
        merge_into_master(pairs, master, max_size).members, master
    ).select(
        *MEMBER_COLUMNS,
        when(col("change") != KEPT, col("query_type")).alias("query_type"),
    )
    return _MatchStage(
        master, dictionary, pairs, replace_parquet(merged, f"{folder}/merged_clusters")
    )


def _build_csv_export_actions(
    df: DataFrame, folder: str, folders_by_source: Mapping[str, str]
) -> list[partial]:
    return [
        partial(
            replace_csv,
            df.filter(f"source = '{source}' AND query_type = '{query_type}'"),
            f"{folder}/{name}/{subfolder}",
        )
        for source, name in folders_by_source.items()
        for query_type, subfolder in SUBFOLDERS.items()
    ]
