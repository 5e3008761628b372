"""Data moved by the top-k search and greedy clustering must not scale with the number of name pairs."""

import pytest

from brandweave.operators import claims, similarity_join
from brandweave.operators.claims import build_greedy_clusters
from brandweave.operators.similarity_join import best_matches
from brandweave.operators.tiles import TILES_ACROSS_INPUT, get_tile_side
from brandweave.plans.spelling_clusters import leftover_publish_job
from brandweave.plans.weekly import weekly_run
from brandweave.workspace import ROWS_PER_TASK_SETTING, materialize
from tests import brute_force
from tests.support import bag, rows, write_tables
from tests.test_similarity_operators import create_names_df, spellings


def count_shuffled_rows(node):
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return count_shuffled_rows(node.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return count_shuffled_rows(node.plan())
    node_rows = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if node_type == "ShuffleExchangeExec"
        else 0
    )
    return node_rows + sum(
        count_shuffled_rows(node.children().apply(i))
        for i in range(node.children().size())
    )


@pytest.fixture
def searched(monkeypatch):
    """Record the names for which greedy clustering runs a top-k search."""
    names = set()

    def best_matches_spy(queries_df, *args, **kwargs):
        names.update(name for (name,) in rows(queries_df))
        return best_matches(queries_df, *args, **kwargs)

    monkeypatch.setattr(claims, "best_matches", best_matches_spy)
    return names


@pytest.mark.parametrize("count", [500, 3000])
def test_best_matches_shuffles_only_names_and_top_k_candidates(spark, count):
    matches_df = best_matches(
        spark.range(count).selectExpr("concat('Acme Supplies ', id)"), 0.6, 3
    )
    assert len(matches_df.collect()) == 3 * count
    assert (
        0
        < count_shuffled_rows(matches_df._jdf.queryExecution().executedPlan())
        <= (1 + 3) * count
    )


@pytest.mark.parametrize("later_only", [False, True])
def test_best_matches_is_exact_across_blocks_and_partitions(
    spark, configure, monkeypatch, later_only
):
    configure({ROWS_PER_TASK_SETTING: 30})
    monkeypatch.setattr(similarity_join, "CANDIDATE_BLOCK", 200)
    names = sorted(
        {*spellings(5), "ab" * 127, "ab" * 150, "ab" * 151 + "c", "abc\0", "abc\0\0"}
    )
    expected = []
    for name in names:
        candidates = {
            other for other in names if other > name or other < name and not later_only
        }
        ranked = enumerate(
            brute_force.find_closest_matches(name, candidates, 4, 0.6), 1
        )
        expected += [
            (name, candidate, score, rank) for rank, (score, candidate) in ranked
        ]
    assert rows(
        best_matches(create_names_df(spark, names), 0.6, 4, later_only=later_only)
    ) == bag(expected)


def test_batched_clustering_matches_sequential_and_skips_assigned_names(
    spark, monkeypatch, searched
):
    names = spellings(1)
    monkeypatch.setattr(claims, "NAMES_PER_WAVE", len(names) // 3 + 1)
    expected = [
        (min(cluster), name)
        for cluster in brute_force.cluster_greedily(names, 3, 0.6)
        for name in cluster
    ]
    assert rows(
        build_greedy_clusters(create_names_df(spark, names), 3, 0.6, spare_candidates=4)
    ) == bag(expected)
    first_batch = set(names[: len(names) // 3])
    assigned_early = {
        name for leader, name in expected if leader in first_batch
    } - first_batch
    assert assigned_early and searched.isdisjoint(assigned_early)


def test_tile_size_scales_with_millions_of_names(spark):
    assert {
        count // get_tile_side(spark, count**2) for count in (200_000, 2_000_000)
    } == {TILES_ACROSS_INPUT}


@pytest.fixture
def two_waves(tmp_path, monkeypatch):
    """Return input tables and expected clusters where the first batch assigns two names from the second."""
    monkeypatch.setattr(claims, "NAMES_PER_WAVE", 3)
    clusters = {
        "Acme": 1,
        "Birch": 2,
        "Kudzu": -1,
        "My Acme": 1,
        "My Birch": 2,
        "Zoo": -1,
    }
    return write_tables(
        tmp_path, crawled_brands=[{"crawled_name": name} for name in clusters]
    ), bag(clusters.items())


def test_leftover_publish_skips_search_for_assigned_names(spark, two_waves, searched):
    data, expected = two_waves
    assert (
        rows(leftover_publish_job(spark, data), "crawled_name", "cluster_id")
        == expected
    )
    assert searched == {"Acme", "Birch", "Kudzu", "Zoo"}


def test_weekly_run_skips_search_for_assigned_names(spark, two_waves, searched):
    data, expected = two_waves
    assert rows(weekly_run(spark, data), "crawled_name", "cluster_id") == expected
    assert searched == {"Acme", "Birch", "Kudzu", "Zoo"}


@pytest.fixture
def stored_texts(monkeypatch):
    """Record every row materialized by the top-k search and greedy clustering, as a string."""
    materialized_rows = []

    def materialize_spy(df):
        df = materialize(df)
        materialized_rows.extend(map(str, df.collect()))
        return df

    for module in (claims, similarity_join):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    return materialized_rows


def test_leftover_publish_materializes_last_name_once_across_batches(
    spark, two_waves, stored_texts
):
    data, expected = two_waves
    assert (
        rows(leftover_publish_job(spark, data), "crawled_name", "cluster_id")
        == expected
    )
    assert sum("Zoo" in row for row in stored_texts) == 1


@pytest.mark.parametrize("rows_per_task, lanes", [(1000, 1), (30, 4)])
def test_candidate_id_lists_are_exact_and_shuffled_as_single_rows(
    spark, configure, monkeypatch, rows_per_task, lanes
):
    configure({ROWS_PER_TASK_SETTING: rows_per_task})
    monkeypatch.setattr(similarity_join, "CANDIDATE_BLOCK", 200)
    names = spellings(5)
    candidates_df = materialize(
        spark.createDataFrame(list(zip(names, range(len(names))))).repartition(4)
    )
    closest = {
        name: brute_force.find_closest_matches(name, set(names) - {name}, 8, 0.6)
        for name in names
    }
    expected = {
        name: [names.index(candidate) for _, candidate in top_k]
        for name, top_k in closest.items()
        if top_k
    }
    matches_df = best_matches(
        create_names_df(spark, names), 0.6, 8, candidates_df, numbered=True
    )
    assert sorted(matches_df.collect()) == sorted(expected.items())
    assert count_shuffled_rows(matches_df._jdf.queryExecution().executedPlan()) <= (
        1 + lanes
    ) * len(names)


def test_weekly_run_materializes_last_name_once_across_batches(
    spark, two_waves, stored_texts
):
    data, expected = two_waves
    assert rows(weekly_run(spark, data), "crawled_name", "cluster_id") == expected
    assert sum("Zoo" in row for row in stored_texts) == 1
