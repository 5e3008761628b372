"""Run jobs on the edge-case tables and verify the output files they write."""

from brandweave.entities.products import CATALOG_COLUMNS
from brandweave.plans.brand_graph import brand_graph_job
from brandweave.plans.catalog import catalog_prepare, matched_extract_job
from brandweave.plans.catalog_runs import catalog_cluster_job
from brandweave.plans.dictionary import brand_dictionary_build
from brandweave.plans.master_reports import cluster_report_export
from brandweave.plans.spelling_clusters import string_cluster_strict
from brandweave.schemas import INPUT_SCHEMAS, LONG, build_schema, texts
from brandweave.sources.text_formats import read_csv
from tests.support import bag, records, rows, run_reference_sql


def test_cluster_report_export_writes_csv(spark, odd, tmp_path):
    schema = cluster_report_export(spark, odd, output_dir=str(tmp_path)).schema
    written_df = read_csv(spark, f"{tmp_path}/cluster_report", schema)
    assert rows(written_df) == rows(run_reference_sql(cluster_report_export, odd)) != {}


def test_matched_extract_writes_catalog_and_matches(spark, odd, tmp_path):
    extract_df = matched_extract_job(spark, odd, output_dir=str(tmp_path)).select(
        *CATALOG_COLUMNS
    )
    assert rows(read_csv(spark, f"{tmp_path}/catalog", extract_df.schema)) == rows(
        extract_df
    )
    known_uuids = {row.uuid for row in records(odd, "crawled_products")} - {None}
    expected_matches = [
        tuple(vars(row).values())
        for row in records(odd, "match_deltas")
        if {row.uuid_a, row.uuid_b} <= known_uuids
    ]
    assert (
        rows(read_csv(spark, f"{tmp_path}/matches", INPUT_SCHEMAS["match_deltas"]))
        == bag(expected_matches)
        != {}
    )


def test_strict_clustering_writes_inserts_and_updates(spark, odd, tmp_path):
    result_df = string_cluster_strict(spark, odd, output_dir=str(tmp_path))
    for query_type, folder in (("I", "insert"), ("U", "update")):
        written_df = read_csv(spark, f"{tmp_path}/{folder}", result_df.schema)
        assert (
            rows(written_df)
            == rows(result_df.filter(result_df.query_type == query_type))
            != {}
        )


def test_dictionary_build_writes_parquet(spark, odd, tmp_path):
    brand_dictionary_build(spark, odd, output_dir=str(tmp_path))
    assert (
        rows(spark.read.parquet(f"{tmp_path}/dictionary"))
        == rows(run_reference_sql(brand_dictionary_build, odd))
        != {}
    )


def test_brand_graph_writes_matches(spark, odd, tmp_path):
    brand_graph_job(spark, odd, output_dir=str(tmp_path))
    listings = {
        (row.uuid, row.brand, row.store_name)
        for row in records(odd, "crawled_products")
    }
    listings = [listing for listing in listings if None not in listing]
    pairs = {(row.uuid_a, row.uuid_b) for row in records(odd, "match_snapshots")}
    columns = [
        f"{name}_{side}" for side in "ab" for name in ("uuid", "brand", "store_name")
    ]
    expected = bag(
        (*a, *b) for a in listings for b in listings if (a[0], b[0]) in pairs
    )
    assert rows(spark.read.parquet(f"{tmp_path}/matches"), *columns) == expected != {}


def test_catalog_clustering_writes_brand_pairs_and_unmatched_brands(
    spark, odd, tmp_path
):
    merged_df = catalog_cluster_job(spark, odd, output_dir=str(tmp_path))
    brand_by_sku = dict(
        list(rows(run_reference_sql(catalog_prepare, odd), "sku_uuid", "brand"))
    )
    pairs = {
        (row.sku_uuid_a, row.sku_uuid_b)[::step]
        for row in records(odd, "match_deltas")
        for step in (1, -1)
    }
    weights = bag(
        (brand_by_sku[a], brand_by_sku[b])
        for a, b in pairs
        if a in brand_by_sku and b in brand_by_sku
    )
    written_df = read_csv(
        spark,
        f"{tmp_path}/brand_pairs",
        build_schema(**texts("brand_a", "brand_b"), weight=LONG),
    )
    assert (
        rows(written_df)
        == bag((*pair, weight) for pair, weight in weights.items())
        != {}
    )
    unmatched_brands = bag(zip(set(brand_by_sku.values()))) - rows(
        merged_df, "crawled_name"
    )
    assert (
        rows(spark.read.parquet(f"{tmp_path}/unmatched_brands"))
        == unmatched_brands
        != {}
    )
