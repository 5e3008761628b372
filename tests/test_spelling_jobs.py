"""Compare the remaining spelling similarity jobs with brute-force reference implementations."""

import random
from collections import Counter
from itertools import combinations
from string import ascii_lowercase

from brandweave.plans.spelling_clusters import (
    neighbour_set_job,
    similarity_components,
    string_cluster_strict,
)
from brandweave.plans.spelling_reports import (
    approx_similar_names,
    close_matches,
    leftover_cluster_suggestions,
    similarity_cutoff_tuning,
)
from tests import brute_force
from tests.brute_force import find_closest_matches, similarity, unmatched_names
from tests.support import bag, records, rows, write_tables


def test_close_matches(spark, on_all_tables):
    @on_all_tables
    def check(data, _):
        names = unmatched_names(data)
        ranked = (
            (name, rank, *match)
            for name in names
            for rank, match in enumerate(find_closest_matches(name, names, 3, 0.6), 1)
        )
        assert rows(
            close_matches(spark, data),
            "crawled_name",
            "place",
            "similarity",
            "candidate",
        ) == bag(ranked)


def test_strict_clusters(spark, on_all_tables):
    @on_all_tables
    def check(data, _):
        clusters = brute_force.cluster_greedily(unmatched_names(data), 10, 0.8)
        query_types = brute_force.query_types(data)
        expected = [
            (cluster_id, name, query_types[name])
            for cluster_id, cluster in enumerate(clusters, 1)
            for name in cluster
        ]
        assert rows(string_cluster_strict(spark, data)) == bag(expected)


def test_neighbour_sets(spark, on_all_tables):
    @on_all_tables
    def check(data, _):
        unmatched = unmatched_names(data)
        neighbour_sets = {
            tuple(
                sorted(
                    candidate
                    for _, candidate in find_closest_matches(name, unmatched, 3, 0.6)
                )
            )
            for name in unmatched
        }
        neighbour_sets = sorted(names for names in neighbour_sets if len(names) > 1)
        clusters = enumerate(neighbour_sets, brute_force.max_master_id(data) + 1)
        expected = [
            (cluster_id, name) for cluster_id, names in clusters for name in names
        ]
        assert rows(neighbour_set_job(spark, data)) == bag(
            expected + [(-1, name) for name in unmatched.difference(*neighbour_sets)]
        )


def test_similarity_components(spark, on_all_tables):
    @on_all_tables
    def check(data, _):
        names = unmatched_names(data)
        components = brute_force.groups(
            (a, b) for a in names for b in names if similarity(a, b) >= 0.8
        )
        expected = [
            (name, min(component), len(component))
            for component in components
            for name in component
        ]
        assert rows(similarity_components(spark, data)) == bag(expected)


def test_cluster_suggestions(spark, on_all_tables):
    @on_all_tables
    def check(data, _):
        cluster_id_by_name = brute_force.min_cluster_ids(data)
        expected = [
            (name, candidate, score, cluster_id_by_name[candidate])
            for name in unmatched_names(data)
            for score, candidate in find_closest_matches(
                name, cluster_id_by_name, 1, 0.8
            )
        ]
        assert rows(leftover_cluster_suggestions(spark, data)) == bag(expected)


def test_cutoff_tuning(spark, on_all_tables):
    @on_all_tables
    def check(data, _):
        master = records(data, "brand_master")
        standard_names = brute_force.standard_names(
            row for row in master if row.source in ("SC", "UC")
        )
        pairs = [
            (similarity(a, b), standard_names[a] == standard_names[b])
            for a, b in combinations(sorted(standard_names), 2)
        ]
        actual_positives = sum(is_match for _, is_match in pairs)
        expected = []
        for cutoff in (60, 70, 80, 90):
            predicted = Counter(
                is_match for score, is_match in pairs if score >= cutoff / 100
            )
            precision_recall = (
                predicted[True] / total if total else None
                for total in (predicted.total(), actual_positives)
            )
            expected.append(
                (
                    cutoff,
                    predicted.total(),
                    actual_positives,
                    predicted[True],
                    *precision_recall,
                )
            )
        assert rows(similarity_cutoff_tuning(spark, data)) == bag(expected)


def test_approx_similar_names_returns_true_pairs_with_exact_scores(spark, odd):
    pairs = combinations(sorted(brute_force.dictionary_names(odd)), 2)
    expected = bag(
        (a, b, similarity(a, b)) for a, b in pairs if similarity(a, b) >= 0.8
    )
    assert rows(approx_similar_names(spark, odd)) == expected


def test_approx_similar_names_finds_single_edits_in_short_names(spark, tmp_path):
    rng = random.Random(5)
    names = ["".join(rng.choices(ascii_lowercase, k=6)) for _ in range(9000)]
    edits = [
        lambda a, b: a[:-1] + b[0] + a[-1] + b[1:],
        lambda a, b: f"{a}#{b[1:]}",
        lambda a, b: f"{a}e{b}",
    ]
    typo_pairs = [
        (name, edits[i % 3](name[: 1 + i % 5], name[1 + i % 5 :]))
        for i, name in enumerate(names)
    ]
    data = write_tables(
        tmp_path,
        crawled_brands=[{"crawled_name": name} for pair in typo_pairs for name in pair],
    )
    true_pairs = {
        (a, b, similarity(a, b))
        for a, b in map(sorted, typo_pairs)
        if a != b and similarity(a, b) >= 0.8
    }
    assert len(true_pairs) > 8000 and bag(true_pairs) <= rows(
        approx_similar_names(spark, data)
    )
