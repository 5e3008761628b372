"""Compare approximate cardinalities and quantiles with exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date

import pytest

from brandweave.plans.estimates import (
    approx_score_quantiles,
    approx_snapshot_cardinality,
)
from brandweave.sources.tables import Tables, read_table, read_unseen_files
from tests.support import records, rows, count_scanned_rows

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["large_sample", "odd", "empty"]
)


@parametrize_datasets
def test_running_totals_update_incrementally_from_new_snapshots(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    pairs = defaultdict(set)
    for row in records(data_dir, "match_snapshots"):
        if None not in (row.sku_uuid_a, row.sku_uuid_b):
            pairs[row.segment, date(int(row.year), int(row.month), int(row.day))].add(
                (row.sku_uuid_a, row.sku_uuid_b)
            )
    for year in ("2023", "2024", "2024"):
        batch_tables = Tables(
            data_dir,
            {
                "match_snapshots": read_table(
                    spark, data_dir, "match_snapshots"
                ).filter(f"year = '{year}'")
            },
        )
        estimates = rows(
            approx_snapshot_cardinality(spark, batch_tables, output_dir=str(tmp_path))
        )

    assert sorted(row[:2] for row in estimates.elements()) == sorted(pairs)
    for segment, day, *estimated in estimates:
        cumulative_pairs = set().union(
            *(pairs[key] for key in pairs if key[0] == segment and key[1] <= day)
        )
        exact = [
            len(set().union(*pairs[segment, day])),
            len(pairs[segment, day]),
            len(cumulative_pairs),
        ]
        assert estimated == pytest.approx(exact, rel=0.03, abs=1)


@pytest.mark.parametrize("as_files", [True, False], ids=["files", "frames"])
def test_snapshot_loaded_in_batches_matches_full_load(
    spark, large_sample, tmp_path, as_files
):
    snapshots = read_table(spark, large_sample, "match_snapshots")
    landing_dir = str(tmp_path / "arrivals")
    for batch_df in (
        snapshots.filter("match_source <=> 'model'"),
        snapshots.filter("NOT match_source <=> 'model'"),
    ):
        batch_df.write.mode("append").partitionBy("segment").parquet(landing_dir)
        tables = Tables(
            locations={"match_snapshots": landing_dir if as_files else batch_df}
        )
        incremental_rows = sorted(
            approx_snapshot_cardinality(
                spark, tables, output_dir=str(tmp_path / "out")
            ).collect()
        )
    for actual, expected in zip(
        incremental_rows,
        sorted(approx_snapshot_cardinality(spark, large_sample).collect()),
        strict=True,
    ):
        assert actual[:2] == expected[:2] and actual[2:] == pytest.approx(
            expected[2:], rel=0.02
        )


def test_skips_already_processed_files(spark, sample, tmp_path):
    snapshots = read_table(spark, sample, "match_snapshots")
    tables = Tables(str(tmp_path))
    snapshots.write.parquet(tables.locate("match_snapshots"))
    _, seen_files = read_unseen_files(spark, tables, "match_snapshots", [])
    snapshots.limit(7).write.mode("append").parquet(tables.locate("match_snapshots"))
    unseen_df, seen_files = read_unseen_files(
        spark, tables, "match_snapshots", seen_files
    )
    assert count_scanned_rows(unseen_df, "score") == 7
    assert read_unseen_files(spark, tables, "match_snapshots", seen_files)[0].isEmpty()


@parametrize_datasets
def test_quantiles_are_within_rank_error_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scores = defaultdict(list)
    for row in records(data_dir, "match_snapshots"):
        if (
            None not in (row.base_source_store, row.comp_source_store, row.score)
            and 0 <= row.score <= 1
        ):
            scores[row.base_source_store, row.comp_source_store].append(row.score)
    profiles = approx_score_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in profiles) == sorted(
        (*stores, len(values)) for stores, values in scores.items()
    )
    for base_store, comp_store, count, *quantiles in profiles:
        values = sorted(scores[base_store, comp_store])
        for probability, value in zip((0.05, 0.5, 0.95), quantiles):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.002 * count + 1
            )
