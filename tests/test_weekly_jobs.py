"""Compare the weekly pipeline stages with brute-force reference implementations and check their output files."""

from datetime import datetime, timezone
from operator import attrgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from brandweave.entities.changes import read_result_folders
from brandweave.plans.catalog_runs import catalog_cluster_job
from brandweave.plans.dictionary import dictionary_normalize
from brandweave.plans.match_clusters import brand_cluster_first_run, brand_cluster_job
from brandweave.plans.merge_reports import unclustered_brands
from brandweave.plans.spelling_clusters import (
    RAW_CLUSTER_SCHEMA,
    leftover_publish_job,
    string_cluster_job,
)
from brandweave.plans.staging import stage_match_delta, load_staged_tables
from brandweave.plans.weekly import ASSIGNMENT_COLUMNS, weekly_run
from brandweave.schemas import PUBLISHED_SCHEMA, SchemaError
from brandweave.sources.tables import Tables, read_table
from brandweave.sources.text_formats import read_csv
from tests import brute_force
from tests.support import (
    bag,
    date_partition_values,
    get_file_mtimes,
    records,
    rows,
    run_reference_sql,
    write_tables,
)

RUN_TIME = datetime(2024, 1, 2, 3, 4, 5, tzinfo=timezone.utc)


def to_published_rows(data, changes):
    """Expand (id, name, source) changes into published rows, including their query type."""
    urls_by_name = {
        name: urls
        for name, *urls, _ in rows(run_reference_sql(dictionary_normalize, data))
    }
    query_types = brute_force.query_types(data)
    return [
        (
            *change,
            "IN_PROGRESS",
            "2024-01-02 03:04:05",
            *urls_by_name[change[1]],
            query_types[change[1]],
        )
        for change in changes
    ]


def expected_weekly_result(data):
    staged_pairs = rows(
        run_reference_sql(stage_match_delta, data), "brand_a", "brand_b"
    )
    changes, unmatched = brute_force.match_cluster_changes(data, staged_pairs)
    max_id = max(
        [brute_force.max_master_id(data), *(cluster_id for cluster_id, _ in changes)]
    )
    changes = [(*change, "BC") for change in changes] + brute_force.spelling_changes(
        data, unmatched, max_id
    )
    changes.sort(reverse=True)
    upserts = {
        name: (cluster_id, name, "", source, "IN_PROGRESS")
        for cluster_id, name, source in changes
    }
    master = records(data, "brand_master")
    unchanged = [
        attrgetter(*ASSIGNMENT_COLUMNS)(row)
        for row in master
        if row.crawled_name not in upserts
    ]
    updated = [
        (*upserts[row.crawled_name], "", "")
        for row in master
        if row.crawled_name in upserts
    ]
    inserted = [
        (*upserts[name], None, None)
        for name in upserts.keys() - {row.crawled_name for row in master}
    ]
    return bag(unchanged + updated + inserted)


def test_staging_applies_caller_options_and_writes_loadable_tables(spark, tmp_path):
    match = {
        "sku_uuid_a": "1",
        "segment": "garden",
        "match_source": "model",
        **date_partition_values("2024-01-01"),
    }
    product = {"product_segment": "garden", "source": "north"}
    data = write_tables(
        tmp_path,
        match_snapshots=[{**match, "sku_uuid_b": "2"}, {**match, "sku_uuid_b": "3"}],
        product_dim=[
            {**product, "uuid_n": "1", "brand": " A® "},
            {**product, "uuid_n": "2"},
            {"uuid_n": "3"},
        ],
        crawled_brands=[{"crawled_name": "A'"}],
    )
    options = {
        "segment": "garden",
        "match_sources": ["manual", "model"],
        "stores": ["north"],
        "matches_table": "delta",
    }
    with pytest.raises(FileNotFoundError):
        load_staged_tables(spark, f"{tmp_path}/out", data)
    for _ in range(2):
        stage_match_delta(spark, data, output_dir=f"{tmp_path}/out", **options)
    staged_tables = load_staged_tables(spark, f"{tmp_path}/out", data)
    assert staged_tables.locate("staged_matches") == f"{tmp_path}/out/delta"
    assert rows(read_table(spark, staged_tables, "staged_matches")) == bag(
        [("1", "2", "A", None)]
    )
    assert rows(read_table(spark, staged_tables, "crawled_brands")) == bag(
        [("A'", None, None, None, None)]
    )


def test_clean_dictionary_allows_normalized_brands_to_cluster(spark, tmp_path):
    brands = ["Acme®", "ACME"]
    common_fields = {
        "segment": "pets",
        "match_source": "fastlane",
        **date_partition_values("2024-01-01"),
    }
    data = write_tables(
        tmp_path,
        match_snapshots=[
            {"sku_uuid_a": brands[0], "sku_uuid_b": brands[1], **common_fields}
        ],
        product_dim=[
            {
                "uuid_n": name,
                "brand": name,
                "product_segment": "pets",
                "source": "north",
            }
            for name in brands
        ],
        crawled_brands=[{"crawled_name": name} for name in brands],
    )
    for clean, unclustered in ((False, brands), (True, [])):
        stage_match_delta(
            spark,
            data,
            output_dir=f"{tmp_path}/out",
            stores=["north"],
            clean_dictionary=clean,
        )
        assert rows(
            unclustered_brands(
                spark, load_staged_tables(spark, f"{tmp_path}/out", data)
            )
        ) == bag(zip(unclustered))


def test_match_clusters_are_published_to_output_directories(spark, on_all_tables):
    @on_all_tables
    def check(data, output_dir):
        pairs = [(row.brand_a, row.brand_b) for row in records(data, "staged_matches")]
        changes, unmatched = brute_force.match_cluster_changes(data, pairs)
        max_id = brute_force.max_master_id(data)
        expected = [
            (*row, "new_brand_cluster" if row[0] > max_id else "update_brand_cluster")
            for row in to_published_rows(data, [(*change, "BC") for change in changes])
        ]
        assert rows(
            brand_cluster_job(spark, data, output_dir=output_dir, run_time=RUN_TIME)
        ) == bag(expected)
        assert rows(pq.read_table(f"{output_dir}/unmatched_brands")) == bag(
            zip(unmatched)
        )
        for folder in ("new_brand_cluster", "update_brand_cluster"):
            for query_type, subfolder in (("I", "insert"), ("U", "update")):
                written_rows = rows(pq.read_table(f"{output_dir}/{folder}/{subfolder}"))
                assert written_rows == bag(
                    row[:-2] for row in expected if row[-2:] == (query_type, folder)
                )


def test_first_run_only_inserts_and_empty_run_overwrites_output(
    spark, odd, empty, tmp_path
):
    without_master = Tables(odd, {"brand_master": f"{tmp_path}/missing"})
    clustered_count = (
        brand_cluster_first_run(spark, without_master, output_dir=str(tmp_path))
        .dropna()
        .count()
    )
    written_rows = rows(read_result_folders(spark, str(tmp_path)), "source", "folder")
    assert written_rows == {("BC", "new_brand_cluster/insert"): clustered_count}
    brand_cluster_job(spark, empty, output_dir=str(tmp_path))
    assert read_result_folders(spark, str(tmp_path)).isEmpty() and not pq.read_table(
        tmp_path / "unmatched_brands"
    )


def test_catalog_cluster_job_exports_changes(spark, odd, tmp_path):
    merged = rows(catalog_cluster_job(spark, odd, output_dir=str(tmp_path)))
    expected_dirs = {
        "dictionary",
        "brand_pairs",
        "changes",
        "merged_clusters",
        "unmatched_brands",
    }
    assert {path.name for path in tmp_path.iterdir()} == expected_dirs
    for query_type, subfolder in (("I", "insert"), ("U", "update")):
        exported = rows(
            read_csv(spark, f"{tmp_path}/changes/{subfolder}", PUBLISHED_SCHEMA),
            "cluster_id",
            "crawled_name",
        )
        assert exported == bag(row[:2] for row in merged if row[2] == query_type) != {}


def test_spelling_clusters_are_published_from_intermediate_csv(spark, on_all_tables):
    @on_all_tables
    def check(data, output_dir):
        unmatched = brute_force.unmatched_names(data)
        clusters = brute_force.cluster_greedily(unmatched, 3, 0.6)
        clustered = bag(
            (cluster_id, name, "SC")
            for cluster_id, cluster in enumerate(clusters, 1)
            for name in cluster
        )
        unclustered = bag(
            (-1, name, "None") for name in unmatched.difference(*clusters)
        )
        assert (
            rows(string_cluster_job(spark, data, output_dir=output_dir))
            == clustered + unclustered
        )
        assert (
            rows(
                read_csv(spark, f"{output_dir}/raw_string_cluster", RAW_CLUSTER_SCHEMA)
            )
            == clustered
        )
        assert (
            rows(
                read_csv(
                    spark, f"{output_dir}/raw_unclustered_brands", RAW_CLUSTER_SCHEMA
                )
            )
            == unclustered
        )

        result_df = leftover_publish_job(
            spark, data, output_dir=output_dir, raw_dir=output_dir, run_time=RUN_TIME
        )
        expected = bag(
            to_published_rows(
                data,
                brute_force.spelling_changes(
                    data, unmatched, brute_force.max_master_id(data)
                ),
            )
        )
        assert (
            rows(result_df)
            == rows(read_result_folders(spark, output_dir).drop("folder"))
            == expected
        )


def test_weekly_run_returns_updated_master(spark, on_all_tables):
    @on_all_tables
    def check(data, output_dir):
        assert rows(
            weekly_run(spark, data, output_dir=output_dir)
        ) == expected_weekly_result(data)
        assert (
            len(
                [*Path(output_dir).glob("*/insert"), *Path(output_dir).glob("*/update")]
            )
            == 8
        )


def test_weekly_run_writes_nothing_when_input_column_is_missing(spark, odd, tmp_path):
    invalid_tables = Tables(
        odd, {"brand_master": read_table(spark, odd, "brand_master").drop("user_id")}
    )
    with pytest.raises(SchemaError, match="user_id"):
        weekly_run(spark, invalid_tables, output_dir=str(tmp_path))
    assert not get_file_mtimes(tmp_path)
