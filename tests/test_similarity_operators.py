"""Compare similarity joins and greedy clustering with brute force, using both unsplit buckets and small tiles."""

import logging
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, length

from brandweave.functions.tokens import (
    sort_tokens_by_rarity,
    tokenize_texts,
    unranked_tokens,
)
from brandweave.operators import similarity_join
from brandweave.operators.claims import build_greedy_clusters
from brandweave.operators.similarity_join import (
    best_matches,
    count_similar_pairs,
    similar_pairs,
    find_spanning_edges,
)
from brandweave.operators.tiles import TILE_KEY, TILE_SIDE_SETTING, Tiling
from brandweave.workspace import ROWS_PER_TASK_SETTING
from tests import brute_force
from tests.brute_force import find_closest_matches, similarity
from tests.odd_tables import EDGE_CASE_STRINGS
from tests.support import bag, create_df, rows

parametrize_tile_sizes = pytest.mark.parametrize(
    "settings", [{}, {TILE_SIDE_SETTING: 25}], ids=["large tiles", "small tiles"]
)


def spellings(seed):
    """Generate test names, including one group of near-duplicates.

    The alphabet is small so that many pairs tie or score exactly at a cutoff.
    """
    rng = random.Random(seed)
    short_names = (
        "".join(rng.choices("abcd😀", k=rng.randint(1, 9))) for _ in range(130)
    )
    long_names = (
        "ab" * 15 + "".join(rng.choices("abc", k=rng.randint(0, 40))) for _ in range(10)
    )
    return sorted(
        {
            *short_names,
            *long_names,
            *EDGE_CASE_STRINGS,
            *(f"Acme {number:03d}" for number in range(40)),
        }
    )


def create_names_df(spark, names):
    return create_df(spark, [(name,) for name in names], "name string")


@parametrize_tile_sizes
@pytest.mark.parametrize("cutoff", [0.3, 0.6, 0.8])
def test_every_similar_pair_is_found_once(spark, configure, settings, cutoff):
    configure(settings)
    names = spellings(1)
    expected = [
        (a, b, similarity(a, b))
        for a, b in combinations(names, 2)
        if similarity(a, b) >= cutoff
    ]
    assert rows(similar_pairs(create_names_df(spark, names), cutoff)) == bag(expected)


@pytest.mark.parametrize("ranked_tokens", [0, 6])
def test_finds_all_pairs_with_unranked_tokens(spark, monkeypatch, ranked_tokens):
    monkeypatch.setattr(similarity_join, "RANKED_TOKENS", ranked_tokens)
    names = spellings(3)
    expected = [
        (a, b, similarity(a, b))
        for a, b in combinations(names, 2)
        if similarity(a, b) >= 0.6
    ]
    assert rows(similar_pairs(create_names_df(spark, names), 0.6)) == bag(expected)


@parametrize_tile_sizes
@pytest.mark.parametrize(
    "candidates", [None, spellings(2)], ids=["among themselves", "among others"]
)
def test_best_matches_break_ties_by_candidate_descending(
    spark, configure, settings, candidates
):
    configure(settings)
    names = spellings(1)
    expected = [
        (name, candidate, score, rank)
        for name in names
        for rank, (score, candidate) in enumerate(
            find_closest_matches(name, set(candidates or names) - {name}, 2, 0.6), 1
        )
    ]
    matches_df = best_matches(
        create_names_df(spark, names),
        0.6,
        2,
        candidates and create_names_df(spark, candidates),
    )
    assert rows(matches_df) == bag(expected)


@parametrize_tile_sizes
def test_spanning_edges_preserve_connected_components(spark, configure, settings):
    configure(settings)
    names = spellings(1)
    pairs = [
        (a, b)
        for a, b in combinations(names, 2)
        if max(similarity(a, b), similarity(b, a)) >= 0.8
    ]
    edges = rows(
        find_spanning_edges(create_names_df(spark, names), 0.8), "name", "candidate"
    )
    assert brute_force.groups(edges) == brute_force.groups(pairs)


def test_spanning_edges_stay_sparse_for_near_duplicates(spark):
    names_df = spark.range(1000, 3000).selectExpr("concat('The Same Old Brand ', id)")
    edges = rows(find_spanning_edges(names_df, 0.8), "name", "candidate")
    assert [len(component) for component in brute_force.groups(edges)] == [2000]
    assert len(edges) < 20 * 2000


@pytest.mark.parametrize(
    "size, cutoff, spare_candidates, rows_per_task",
    [
        (3, 0.6, 30, 100_000),
        (10, 0.8, 30, 100_000),
        (3, 0.6, 200, 400),
        (3, 0.6, 0, 100_000),
        (2, 0.6, 2, 200),
    ],
    ids=["usual", "strict", "many ranges", "shortlists run out", "both"],
)
def test_greedy_clusters_match_sequential_reference(
    spark, configure, size, cutoff, spare_candidates, rows_per_task
):
    configure({ROWS_PER_TASK_SETTING: rows_per_task})
    names = spellings(1)
    expected = [
        (min(cluster), name)
        for cluster in brute_force.cluster_greedily(names, size, cutoff)
        for name in cluster
    ]
    assert rows(
        build_greedy_clusters(
            create_names_df(spark, names), size, cutoff, spare_candidates
        )
    ) == bag(expected)


def test_later_passes_and_refills_process_less_data(spark, configure, caplog):
    configure({ROWS_PER_TASK_SETTING: 30})
    rng = random.Random(4)
    stems = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(120)
    ]
    variants = {
        rng.choice("bcdfgklmpqrstvwz") + stem for stem in stems for _ in range(5)
    }
    names = sorted(
        {*variants, *(f"Acme Supplies {number:02d}" for number in range(24))}
    )
    expected = [
        (min(cluster), name)
        for cluster in brute_force.cluster_greedily(names, 3, 0.8)
        for name in cluster
    ]
    with caplog.at_level(logging.INFO, "brandweave.operators.claims"):
        assert rows(
            build_greedy_clusters(
                create_names_df(spark, names), 3, 0.8, spare_candidates=3
            )
        ) == bag(expected)
    pass_sizes = [
        record.args[0] for record in caplog.records if "walking" in record.msg
    ]
    refill_sizes = [
        record.args[0] for record in caplog.records if "refilling" in record.msg
    ]
    assert (
        pass_sizes[0] >= 20
        and pass_sizes[-1] <= 2
        and sum(pass_sizes) < pass_sizes[0] * len(pass_sizes) / 2
    )
    assert refill_sizes and max(refill_sizes) < 24


def test_tiling_separates_texts_with_incompatible_lengths(spark):
    texts_df = spark.range(400).selectExpr(
        "repeat(lpad(id, 4, '0'), if(id < 200, 1, 5)) AS text"
    )
    entries_df = texts_df.selectExpr(
        "text", "0L AS bucket", "length(text) AS usable", "0.6D AS level"
    )
    entries_df = entries_df.selectExpr("*", "explode(array(true, false)) AS is_name")
    tiled_df = Tiling(entries_df, 0.6, side=50).deal(entries_df)
    pair_count = expr("count_if(is_name) * count_if(NOT is_name)")
    tile_stats_df = tiled_df.groupBy(TILE_KEY).agg(
        pair_count, count_distinct(length("text"))
    )
    assert rows(
        tile_stats_df.toDF(*TILE_KEY, "pairs", "lengths").agg(
            F.sum("pairs"), F.max("lengths")
        )
    ) == bag([(2 * 200**2, 1)])


def test_spark_and_python_tokenizers_match(spark):
    names = [name for name in spellings(1) if name]
    frequent_tokens = [ord("a") << 32, (ord("b") << 32) + 1]
    tokenized_df = create_names_df(spark, names).withColumn(
        "tokens", unranked_tokens("name")
    )
    expected = zip(
        names, map(sorted, tokenize_texts(names, frequent_tokens).to_pylist())
    )
    assert rows(
        tokenized_df.select("name", sort_tokens_by_rarity("tokens", frequent_tokens))
    ) == bag(expected)


def test_pairs_are_counted_once_across_tiles(spark, configure):
    configure({TILE_SIDE_SETTING: 60})
    names = spellings(1)
    labelled_df = create_df(
        spark,
        [(name, str(len(name) % 2)) for name in names],
        "name string, label string",
    )
    pairs = [
        (similarity(a, b), len(a) % 2 == len(b) % 2) for a, b in combinations(names, 2)
    ]
    expected = bag(
        (cutoff, same_label)
        for score, same_label in pairs
        for cutoff in (0.6, 0.8)
        if score >= cutoff
    )
    assert rows(count_similar_pairs(labelled_df, [0.6, 0.8])) == bag(
        (*key, count) for key, count in expected.items()
    )


def test_invalid_parameters_raise_value_error(spark):
    with pytest.raises(ValueError, match="cutoff"):
        similar_pairs(create_names_df(spark, ["a"]), 0)
    with pytest.raises(ValueError, match="two names"):
        build_greedy_clusters(create_names_df(spark, ["a"]), 1, 0.6)
