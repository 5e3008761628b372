"""Tests for query plan behaviour at scale: skew handling, scan pruning and distributed row numbering."""

import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from brandweave.entities.matches import get_added_pairs, feed, newest_per_segment
from brandweave.functions.dates import date_partition_filter
from brandweave.operators.components import connected_components
from brandweave.operators.numbering import number_rows
from brandweave.operators.relational import skew_aware_join, top_n_per_key
from brandweave.sources.tables import PARTITION_COLUMNS, Tables, read_table
from brandweave.workspace import (
    ROWS_PER_TASK_SETTING,
    materialize,
    release,
    run_concurrently,
    scratch_scope,
    get_shared_folder,
)
from tests.support import bag, rows

LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 40,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.maxMetadataStringLength": 2000,
}


def get_executed_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.fixture
def skewed(spark):
    return spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )


@pytest.fixture(scope="module")
def partitioned(spark, sample, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("partitioned") / "snapshots")
    read_table(spark, sample, "match_snapshots").write.partitionBy(
        *PARTITION_COLUMNS
    ).parquet(folder)
    return read_table(
        spark, Tables(locations={"match_snapshots": folder}), "match_snapshots"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_splits_hot_key_between_aggregations(
    spark, configure, capsys, skewed, how
):
    configure(LARGE_INPUT_SETTINGS)
    lookup_df = spark.range(90_000).groupBy(expr("id DIV 2 AS key")).count()

    def aggregate_by_key(joined_df):
        return joined_df.groupBy("key").agg(*map(F.max, joined_df.columns))

    result_df = aggregate_by_key(skew_aware_join(skewed, lookup_df, "key", how))
    assert "skew=true" in get_executed_plan(result_df, capsys)
    assert rows(result_df) == rows(aggregate_by_key(skewed.join(lookup_df, "key", how)))


def test_top_n_applies_partial_limit_before_shuffle(capsys, skewed):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(top_n_per_key(skewed, ["key"], ["payload"], 2), capsys),
    )


def test_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure(LARGE_INPUT_SETTINGS)
    numbered_df = number_rows(
        spark.range(20_000).selectExpr("string(id) AS name"), ["name"], "id", -5
    )
    assert len(numbered_df.inputFiles()) > 5
    assert rows(numbered_df, "id", "name") == bag(
        enumerate(sorted(map(str, range(20_000))), -5)
    )


def test_partition_values_preserve_leading_zeros(spark, sample, partitioned):
    unpartitioned_df = read_table(spark, sample, "match_snapshots")
    assert (
        rows(partitioned.filter(date_partition_filter(date(2024, 1, 1))))
        == rows(unpartitioned_df.filter(date_partition_filter(date(2024, 1, 1))))
        != bag([])
    )


def test_delta_scan_is_pruned_to_two_dates_and_three_columns(
    configure, capsys, partitioned
):
    configure(LARGE_INPUT_SETTINGS)
    plan = get_executed_plan(
        get_added_pairs(feed(partitioned, "pets", ["fastlane"])), capsys
    )
    assert len(re.findall(r"day#\d+ = ", plan.split("PartitionFilters")[1])) == 2
    assert "EqualTo(match_source,fastlane)" in plan
    assert (
        "ReadSchema: struct<sku_uuid_a:string,sku_uuid_b:string,match_source:string>"
        in plan
    )


def test_latest_snapshots_use_dynamic_partition_pruning(capsys, partitioned):
    assert "dynamicpruning" in get_executed_plan(
        newest_per_segment(partitioned), capsys
    )


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    def get_first_input_file(df):
        return Path(df.inputFiles()[0].removeprefix("file://"))

    unscoped_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        (scoped_file,) = run_concurrently(
            spark, lambda: get_first_input_file(materialize(spark.range(3)))
        )
        assert scoped_file.exists()
    assert (
        unscoped_file.exists()
        and unscoped_file.is_relative_to(get_shared_folder(spark))
        and not scoped_file.exists()
    )


def test_releases_intermediate_tables_but_not_inputs(spark, configure, tmp_path):
    configure({ROWS_PER_TASK_SETTING: 200})
    spark.range(1000).selectExpr("id AS a", "id + 1 AS b").write.parquet(
        str(tmp_path / "edges")
    )
    release(edges_df := spark.read.parquet(str(tmp_path / "edges")))
    with scratch_scope(spark):
        result_dir = Path(
            connected_components(edges_df, "a", "b")
            .inputFiles()[0]
            .removeprefix("file://")
        ).parent
        assert list(result_dir.parent.iterdir()) == [result_dir]


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
