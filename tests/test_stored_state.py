"""Test what stateful jobs recompute and what they leave unchanged on a rerun or restart."""

from collections import defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest

from brandweave.functions.dates import partition_date
from brandweave.plans import brand_graph
from brandweave.plans.brand_graph import brand_graph_job, vertex_id_extend
from brandweave.plans.cluster_history import snapshot_replay
from brandweave.plans.deliveries import match_delta_validate
from brandweave.plans.full_runs import (
    full_run_backfill,
    full_run_rollforward,
    get_full_run_table,
)
from brandweave.plans.snapshots import (
    reload_snapshot,
    get_snapshot_table,
    snapshot_partition_reload,
)
from brandweave.sources.tables import Tables, read_table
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


def tables_as_of(spark, data, table_name, as_of_date):
    """Return the input tables with `table_name` filtered to partitions on or before `as_of_date`."""
    return Tables(
        data,
        {
            table_name: read_table(spark, data, table_name).filter(
                partition_date() <= as_of_date
            )
        },
    )


def expected_replay_state(data):
    product_brands = [
        (row.uuid_n, row.brand)
        for row in records(data, "product_dim")
        if None not in (row.uuid_n, row.brand)
    ]
    brand_by_sku = dict(sorted(product_brands, reverse=True))
    pairs_by_day = defaultdict(set)
    for row in records(data, "match_snapshots"):
        if (row.segment, row.match_source) == ("pets", "fastlane"):
            pairs_by_day[date(int(row.year), int(row.month), int(row.day))].add(
                (row.sku_uuid_a, row.sku_uuid_b)
            )
    clusters, history, previous_pairs = {}, {}, set()
    for day in sorted(pairs_by_day):
        edges = [
            (brand_by_sku[a], brand_by_sku[b])
            for a, b in pairs_by_day[day] - previous_pairs
            if a in brand_by_sku and b in brand_by_sku
        ]
        new_clusters = brute_force.groups((a, b) for a, b in edges if a != b)
        clusters, previous_pairs = (
            brute_force.merge(
                clusters, dict(enumerate(new_clusters, max(clusters, default=0) + 1))
            ),
            pairs_by_day[day],
        )
        for cluster_id, names in clusters.items():
            for name in names:
                previous_id, first_seen, move_count = history.get(
                    name, (cluster_id, day, 0)
                )
                history[name] = (
                    cluster_id,
                    first_seen,
                    move_count + (previous_id != cluster_id),
                )
    return bag((name, *state) for name, state in history.items())


def test_replay_resumes_after_last_completed_date(spark, on_all_tables):
    @on_all_tables
    def check(data, output_dir):
        snapshot_replay(
            spark,
            tables_as_of(spark, data, "match_snapshots", date(2023, 12, 18)),
            output_dir=output_dir,
        )
        mtimes_before = get_file_mtimes(output_dir)
        assert rows(
            snapshot_replay(spark, data, output_dir=output_dir)
        ) == expected_replay_state(data)
        assert mtimes_before.items() <= get_file_mtimes(output_dir).items()


def test_backfill_resumes_after_last_completed_date(spark, on_all_tables):
    @on_all_tables
    def check(data, output_dir):
        full_run_backfill(
            spark,
            tables_as_of(spark, data, "match_deltas", date(2024, 1, 8)),
            output_dir=output_dir,
        )
        mtimes_before = get_file_mtimes(output_dir)
        resumed_df = full_run_backfill(spark, data, output_dir=output_dir)
        assert rows(resumed_df) == rows(run_reference_sql(full_run_backfill, data))
        assert {
            item for item in mtimes_before.items() if "day=" in str(item[0])
        } <= get_file_mtimes(output_dir).items()


def test_rollforward_builds_on_previous_full_run(spark, tmp_path):
    def make_match(pair, day):
        return {
            "uuid_a": pair[0],
            "uuid_b": pair[1],
            "segment": "pets",
            **date_partition_values(day),
        }

    listings = {"2024-01-08": "abcd", "2024-01-15": "bcdez"}
    data = write_tables(
        tmp_path,
        match_snapshots=[
            make_match("ab", "2024-01-01"),
            make_match("bz", "2024-01-01"),
        ],
        match_deltas=[make_match("cd", "2024-01-08"), make_match("de", "2024-01-15")],
        listed_products=[
            {"uuid": uuid, "segment": "pets", **date_partition_values(day)}
            for day in listings
            for uuid in listings[day]
        ],
    )
    root = f"{tmp_path}/runs"
    first_date = date(2024, 1, 8)
    second_date = date(2024, 1, 15)
    full_run_rollforward(spark, data, output_dir=root)
    mtimes_before = get_file_mtimes(root)
    for _ in range(2):
        full_run_rollforward(
            spark, data, output_dir=root, run_date=second_date, previous_date=first_date
        )
    expected = [("08", "a", "b"), ("08", "c", "d"), ("15", "c", "d"), ("15", "d", "e")]
    assert rows(
        get_full_run_table(spark, root).read_all(), "day", "uuid_a", "uuid_b"
    ) == bag(expected)
    assert mtimes_before.items() < get_file_mtimes(root).items()
    with pytest.raises(ValueError, match="no full run"):
        full_run_rollforward(
            spark,
            data,
            output_dir=root,
            run_date=second_date,
            previous_date=date(2024, 1, 9),
        )


def test_reload_rewrites_one_partition_and_is_idempotent(spark, odd, tmp_path):
    report = rows(snapshot_partition_reload(spark, odd, output_dir=str(tmp_path)))
    mtimes_before = get_file_mtimes(tmp_path)
    assert rows(reload_snapshot(spark, root=str(tmp_path))) == report
    changed_partitions = {
        str(path.parent)
        for path, _ in mtimes_before.items() ^ get_file_mtimes(tmp_path).items()
        if "day=" in str(path)
    }
    assert changed_partitions == {
        get_snapshot_table(spark, str(tmp_path)).path("pets", date(2024, 1, 1))
    }


def test_rerun_adds_no_vertices(spark, odd, tmp_path):
    initial_vertices = rows(
        vertex_id_extend(spark, odd, output_dir=str(tmp_path)), "id", "brand"
    )
    assert rows(vertex_id_extend(spark, odd, output_dir=str(tmp_path))) == bag(
        (*row, False) for row in initial_vertices
    )


def test_large_components_are_paginated_without_losing_members(
    spark, odd, tmp_path, monkeypatch
):
    monkeypatch.setattr(brand_graph, "BRANDS_PER_PAGE", 10)
    vertices_df = brand_graph_job(spark, odd, output_dir=str(tmp_path))
    pages = rows(pq.read_table(tmp_path / "groups"), "component", "brand_ids", "brands")
    members = [
        (component, *member)
        for component, ids, brands in pages
        for member in zip(ids, brands)
    ]
    assert (
        bag(members) == rows(vertices_df, "component", "id", "brand")
        and max(len(page[1]) for page in pages) < 25
    )


def test_every_delivered_row_is_either_stored_or_quarantined(spark, odd, tmp_path):
    verdicts = rows(
        match_delta_validate(spark, odd, output_dir=str(tmp_path)), "verdict"
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert spark.read.parquet(f"{tmp_path}/valid_matches").count() == verdicts.pop(
        ("ok",)
    )
    assert (tmp_path / "valid_matches/segment=pets/year=2024/month=01/day=08").is_dir()
    assert rows(quarantine_df, "verdict") == verdicts
    assert rows(quarantine_df.drop("verdict")) < rows(
        read_table(spark, odd, "match_deltas")
    )
