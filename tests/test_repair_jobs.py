"""Tests for jobs that revert incorrect merges or repair the master, and for the full run from the raw catalog."""

from collections import defaultdict
from datetime import date, datetime, timezone

from brandweave.entities.changes import read_result_folders
from brandweave.plans.catalog_runs import (
    CSV_FOLDERS,
    catalog_cluster_job,
    catalog_full_run,
)
from brandweave.plans.cluster_history import recluster_after_rejections
from brandweave.plans.cluster_repairs import cluster_rebuild_job, rejection_publish_job
from brandweave.plans.dictionary import brand_dictionary_build
from brandweave.plans.master_reports import master_integrity_check
from brandweave.plans.master_upkeep import master_repair_job, standard_name_inherit_job
from brandweave.plans.weekly import weekly_run
from brandweave.schemas import URL_COLUMNS
from brandweave.sources.text_formats import read_csv
from tests import brute_force
from tests.support import bag, records, rows, run_reference_sql, write_tables
from tests.test_hand_checked import (
    CRAWLS,
    REVIEWED,
    STORES,
    dictionary,
    products,
    snapshots,
    table,
)

NOON = datetime(2024, 3, 1, 12, tzinfo=timezone.utc)


def test_published_splits_match_reclustering(spark, on_all_tables):
    @on_all_tables
    def check(data, _):
        reclustered = run_reference_sql(recluster_after_rejections, data)
        assignments = rows(
            reclustered, "old_cluster_id", "crawled_name", "new_cluster_id"
        )
        new_ids = {(old_id, name): new_id for old_id, name, new_id in assignments}
        ids_by_name = defaultdict(set)
        for cluster_id, names in brute_force.stored_clusters(data).items():
            for name in names:
                ids_by_name[name].add(new_ids.get((cluster_id, name), cluster_id))
        expected = {
            (name, min(ids_by_name[name] - {-1}, default=-1))
            for old_id, name, new_id in assignments
            if old_id != new_id
        }
        assert rows(
            rejection_publish_job(spark, data), "crawled_name", "cluster_id"
        ) == bag(expected)


def current_groups(data):
    fastlane_matches = [
        row
        for row in records(data, "match_snapshots")
        if row.match_source == "fastlane"
    ]
    latest_dates = dict(
        sorted(
            (row.segment, (row.year, row.month, row.day)) for row in fastlane_matches
        )
    )
    rejected_pairs = {
        frozenset((row.sku_uuid_a, row.sku_uuid_b))
        for row in records(data, "match_rejections")
    }
    names = brute_force.dictionary_names(data)
    brands_by_sku = defaultdict(set)
    for row in records(data, "product_dim"):
        if row.uuid_n is not None:
            brands_by_sku[row.uuid_n] |= {brute_force.unquoted(row.brand)} & names
    pairs = {
        (row.sku_uuid_a, row.sku_uuid_b)
        for row in fastlane_matches
        if (row.year, row.month, row.day) == latest_dates[row.segment]
    }
    active_pairs = (pair for pair in pairs if frozenset(pair) not in rejected_pairs)
    return brute_force.groups(
        (x, y)
        for a, b in active_pairs
        for x in brands_by_sku[a]
        for y in brands_by_sku[b]
        if x != y
    )


def test_rebuilt_clusters_inherit_ids_by_mutual_best_overlap(spark, on_all_tables):
    @on_all_tables
    def check(data, output_dir):
        old_clusters = brute_force.stored_clusters(data)
        groups = current_groups(data)
        last_id = brute_force.max_master_id(data)
        id_by_name = {}
        for group in groups:
            overlaps = {
                old_id: len(old_clusters[old_id] & group)
                for old_id in sorted(old_clusters)
                if old_clusters[old_id] & group
            }
            cluster_id = max(overlaps, key=overlaps.get, default=None)
            if (
                not cluster_id
                or max(groups, key=lambda other: len(other & old_clusters[cluster_id]))
                != group
            ):
                cluster_id = last_id = last_id + 1
            id_by_name.update(dict.fromkeys(group, cluster_id))
        stored_names = set().union(*old_clusters.values())
        expected = [
            (name, None, "dropped") for name in stored_names - id_by_name.keys()
        ] + [
            (
                name,
                cluster_id,
                (
                    "kept"
                    if name in old_clusters.get(cluster_id, ())
                    else "moved" if name in stored_names else "added"
                ),
            )
            for name, cluster_id in id_by_name.items()
        ]
        assert rows(cluster_rebuild_job(spark, data, output_dir=output_dir)) == bag(
            expected
        )
        query_types = brute_force.query_types(data)
        written_df = read_result_folders(spark, output_dir)
        changes = [
            (name, cluster_id, "BC", query_types[name])
            for name, cluster_id, change_type in expected
            if change_type in ("moved", "added")
        ]
        assert rows(
            written_df, "crawled_name", "cluster_id", "source", "query_type"
        ) == bag(changes)
        assert rows(spark.read.parquet(f"{output_dir}/rebuilt_clusters")) == bag(
            zip(id_by_name.values(), id_by_name)
        )
        unmatched_brands = brute_force.dictionary_names(data) - id_by_name.keys()
        assert rows(spark.read.parquet(f"{output_dir}/unmatched_brands")) == bag(
            zip(unmatched_brands)
        )


def test_full_catalog_run_publishes_all_changed_names(spark, on_all_tables):
    @on_all_tables
    def check(data, output_dir):
        brand_dictionary = run_reference_sql(brand_dictionary_build, data)
        urls_by_name = {
            name: urls
            for name, *urls in rows(brand_dictionary, "crawled_name", *URL_COLUMNS)
        }
        merged = list(rows(run_reference_sql(catalog_cluster_job, data)))
        unmatched_brands = urls_by_name.keys() - {name for _, name, _ in merged}
        spelling_clusters = {
            tuple(
                sorted(
                    candidate
                    for _, candidate in brute_force.find_closest_matches(
                        name, unmatched_brands, 3, 0.6
                    )
                )
            )
            for name in unmatched_brands
        }
        spelling_clusters = sorted(
            names for names in spelling_clusters if len(names) > 1
        )
        first_id = (
            max(
                [
                    brute_force.max_master_id(data),
                    *(cluster_id for cluster_id, _, _ in merged),
                ]
            )
            + 1
        )
        assignments = [
            (cluster_id, name, "BC")
            for cluster_id, name, query_type in merged
            if query_type and name in urls_by_name
        ]
        assignments += [
            (cluster_id, name, "SC")
            for cluster_id, names in enumerate(spelling_clusters, first_id)
            for name in names
        ]
        assignments += [
            (-1, name, "UC") for name in unmatched_brands.difference(*spelling_clusters)
        ]
        query_types = brute_force.query_types(data)
        expected = [
            (
                *row,
                "IN_PROGRESS",
                "2024-03-01",
                *urls_by_name[row[1]],
                query_types[row[1]],
            )
            for row in assignments
        ]
        result_df = catalog_full_run(
            spark, data, output_dir=output_dir, run_date=date(2024, 3, 1)
        )
        assert rows(result_df) == bag(expected)
        assert rows(spark.read.parquet(f"{output_dir}/unmatched_brands")) == bag(
            zip(unmatched_brands)
        )
        for source, folder in CSV_FOLDERS.items():
            for query_type, subfolder in (("I", "insert"), ("U", "update")):
                expected_csv_rows = bag(
                    row for row in expected if (row[2], row[-1]) == (source, query_type)
                )
                assert (
                    rows(
                        read_csv(
                            spark,
                            f"{output_dir}/{folder}/{subfolder}",
                            result_df.schema,
                        )
                    )
                    == expected_csv_rows
                )


def test_explicit_store_list_overrides_prioritized_stores(spark, tmp_path):
    data = write_tables(tmp_path, crawled_products=CRAWLS, store_priorities=STORES)
    published_df = catalog_full_run(spark, data, stores=["closed", "south"])
    assert rows(published_df, "crawled_name", "product_url_1", "product_url_2") == bag(
        [("Acme", "s2", "c3")]
    )


def test_weekly_run_forwards_store_and_spelling_options(spark, tmp_path):
    data = write_tables(
        tmp_path,
        match_snapshots=snapshots(["12"]),
        product_dim=products("1x", "2y"),
        store_priorities=STORES,
        crawled_brands=dictionary("x", "y", "k1", "k2", "k3"),
    )
    master_df = weekly_run(spark, data, stores=["south"], cutoff=0.5, cluster_size=2)
    assert rows(master_df.filter("cluster_id > 0"), "crawled_name", "source") == bag(
        [("k1", "SC"), ("k3", "SC")]
    )


def test_clusters_with_conflicting_standard_names_are_queued_for_review(
    spark, tmp_path
):
    reviewed_rows = table(
        REVIEWED,
        ("BC", 1, "a", "A"),
        ("BC", 1, "b", "B"),
        ("BC", 2, "c", "C"),
        ("BC", 2, "d", "C"),
    )
    data = write_tables(tmp_path, brand_master=reviewed_rows)
    result_df = standard_name_inherit_job(spark, data, output_dir=f"{tmp_path}/out")
    assert rows(spark.read.parquet(f"{tmp_path}/out/standard_names")) == rows(result_df)
    assert rows(spark.read.parquet(f"{tmp_path}/out/review_queue")) == bag(
        [(1, "A", 2), (1, "B", 2)]
    )
