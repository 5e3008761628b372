"""Streaming jobs must match the batch result regardless of micro-batch boundaries, input order, restarts or replays."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from brandweave.sources import keyed, versions
from brandweave.sources.tables import Tables
from brandweave.streaming import master_feed, match_feed
from brandweave.streaming.crawl_feed import (
    stream_brand_dictionary,
    stream_brand_relabels,
)
from brandweave.streaming.master_feed import stream_cluster_merge, stream_master_upsert
from brandweave.streaming.match_feed import (
    stream_brand_pair_counts,
    stream_match_volume,
    stream_new_pairs,
    stream_rejected_matches,
)
from brandweave.streaming.runner import STATE_PARTITIONS_SETTING
from tests import brute_force
from tests.support import rows, count_scanned_rows, run_reference_sql


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure({STATE_PARTITIONS_SETTING: 2})


def write_stream_inputs(data, base_dir, tables, parts):
    """Randomly split each table into thirds and write the given `parts` to its streaming source directory."""
    for name in tables:
        table = pq.read_table(f"{data}/{name}.parquet")
        row_indices = random.Random(name).sample(range(table.num_rows), table.num_rows)
        (base_dir / name).mkdir(exist_ok=True)
        for part in parts:
            pq.write_table(
                table.take(row_indices[part::3]), base_dir / name / f"{part}.parquet"
            )
    return Tables(data, {name: str(base_dir / name) for name in tables})


def run_with_interruption(spark, job, data, base_dir, tables, **options):
    """Run two micro-batches, delete the second one's checkpoint commit, then add a third and restart."""
    options = {"output_dir": f"{base_dir}/out", "batch_bytes": 1, **options}
    job(spark, write_stream_inputs(data, base_dir, tables, [0, 1]), **options)
    commits_dir = Path(options["output_dir"], "progress/commits")
    assert (commits_dir / "1").exists()
    for path in commits_dir.glob("*1*"):
        path.unlink()
    return job(spark, write_stream_inputs(data, base_dir, tables, [2]), **options)


@pytest.mark.parametrize(
    "job, tables",
    [
        (stream_new_pairs, ["match_deltas"]),
        (stream_brand_pair_counts, ["match_deltas"]),
        (stream_match_volume, ["match_deltas"]),
        (stream_rejected_matches, ["match_deltas", "match_rejections"]),
        (stream_brand_dictionary, ["crawled_products"]),
        (stream_brand_relabels, ["crawled_products"]),
        (stream_master_upsert, ["pending_changes"]),
    ],
)
def test_restart_does_not_lose_or_duplicate_rows(spark, odd, tmp_path, job, tables):
    assert (
        rows(run_with_interruption(spark, job, odd, tmp_path, tables))
        == rows(run_reference_sql(job, odd))
        != {}
    )


def test_batching_affects_only_new_cluster_ids(spark, odd, tmp_path):
    result_df = run_with_interruption(
        spark, stream_cluster_merge, odd, tmp_path, ["staged_matches"]
    )
    stable_columns = ("crawled_name", "group_name", "old_id")
    assert rows(result_df, *stable_columns) == rows(
        run_reference_sql(stream_cluster_merge, odd), *stable_columns
    )
    groups = rows(result_df, "group_name", "old_id", "cluster_id")
    assert (
        len(groups)
        == len({cluster_id for *_, cluster_id in groups})
        == len({name for name, *_ in groups})
    )
    max_id = brute_force.max_master_id(odd)
    assert all(
        cluster_id == old_id if old_id else cluster_id > max_id
        for _, old_id, cluster_id in groups
    )


def test_batch_failing_after_write_is_not_double_counted(
    spark, odd, tmp_path, monkeypatch
):
    def raise_storage_error(*args, **kwargs):
        raise OSError("storage lost")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage lost"
    ):
        patch.setattr(versions, "mark_finished", raise_storage_error)
        stream_brand_pair_counts(spark, odd, output_dir=str(tmp_path))
    result_df = stream_brand_pair_counts(spark, odd, output_dir=str(tmp_path))
    assert rows(result_df) == rows(run_reference_sql(stream_brand_pair_counts, odd))


@pytest.mark.parametrize(
    "job", [stream_new_pairs, stream_brand_pair_counts, stream_cluster_merge]
)
def test_small_batch_scans_fraction_of_stored_rows(
    spark, large_sample, tmp_path, monkeypatch, job
):
    scans = []

    def look_up_spy(table_df, keys_df):
        matched_df = keyed.look_up(table_df, keys_df)
        scans.append((count_scanned_rows(matched_df, keyed.BUCKET), table_df.count()))
        return matched_df

    monkeypatch.setitem(keyed.SMALL_ROW_GROUP_OPTIONS, "parquet.block.size", "4096")
    for module in (match_feed, master_feed, versions):
        monkeypatch.setattr(module, "look_up", look_up_spy)
    input_paths = {
        name: str(tmp_path / f"{name}.parquet")
        for name in ("match_deltas", "staged_matches")
    }
    for name, path in input_paths.items():
        pq.write_table(
            pq.read_table(f"{large_sample}/{name}.parquet").slice(100, 4), path
        )
    job(spark, Tables(large_sample, input_paths))
    assert any(scanned for scanned, _ in scans) and all(
        scanned < total / 3 for scanned, total in scans
    )


@pytest.mark.parametrize("job", [stream_new_pairs, stream_match_volume])
def test_stream_with_no_input_returns_no_rows(spark, odd, tmp_path, job):
    assert job(spark, Tables(odd, {"match_deltas": str(tmp_path)})).isEmpty()


def test_state_store_uses_rocksdb_and_own_partition_count_without_changing_session(
    spark, odd, tmp_path
):
    stream_match_volume(spark, odd, output_dir=str(tmp_path))
    assert len(list(tmp_path.glob("progress/state/0/[0-9]*"))) == 2
    assert "RocksDB" in (tmp_path / "progress/offsets/0").read_text()
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_invalid_changes_are_quarantined(spark, odd, tmp_path):
    stream_master_upsert(spark, odd, output_dir=str(tmp_path))
    defects = set(pq.read_table(tmp_path / "quarantine")["defect"].to_pylist())
    assert defects == {"missing_cluster_id", "missing_name", "bad_date"}
