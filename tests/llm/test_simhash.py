import random
from itertools import combinations

import numpy as np
import pytest

from brandweave.llm.covering import (
    BLOCK_BITS,
    CHECK_BITS,
    COVERING_RADIUS,
    GENERATOR,
    MESSAGE_BITS,
    Anchors,
)
from brandweave.llm.queries import simhash_groups
from brandweave.llm.simhash import find_similar_fingerprint_pairs, find_near_duplicates
from tests.llm.corpora import (
    create_df_with_clashing_columns,
    fingerprint,
    find_near_duplicate_groups,
)
from tests.support import bag, create_df, records, rows


def to_signed_int64(values):
    return np.array(list(values), np.uint64).view(np.int64)


def test_anchor_lookup_returns_exactly_the_anchors_within_radius():
    codewords = np.zeros(1, np.int64)
    for shift in range(MESSAGE_BITS):
        codewords = np.append(codewords, codewords ^ (GENERATOR << shift))
    codewords, anchors = codewords[
        np.argsort(codewords >> CHECK_BITS)
    ], Anchors.for_distance(2)
    for value in to_signed_int64(
        [0, 2**64 - 1, *(random.Random(seed).getrandbits(64) for seed in range(4))]
    ):
        low, high = (
            np.bitwise_count(codewords ^ (value >> shift) % (1 << BLOCK_BITS))
            for shift in (0, BLOCK_BITS)
        )
        distances = (high[:, None] + low).ravel()
        _, anchor_ids, _ = anchors.in_reach(np.array([value]))
        assert (
            sorted(anchor_ids)
            == np.flatnonzero(distances <= COVERING_RADIUS + 2).tolist()
        )
        assert (
            distances[anchors.homes(np.array([value]))]
            == distances.min()
            <= COVERING_RADIUS
        )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_fingerprints_within_hamming_distance_share_a_cell(distance):
    anchors = Anchors.for_distance(distance)
    value = random.Random(distance).getrandbits(64)
    neighbours = to_signed_int64(
        value ^ sum(1 << bit for bit in bits)
        for bits in combinations(range(64), distance)
    )
    cells, probe_fingerprints = anchors.visited_cells(neighbours)
    assert set(
        probe_fingerprints[
            np.isin(cells, anchors.home_cells(to_signed_int64([value]))[0])
        ]
    ) == set(neighbours)


def test_similar_pairs_in_dense_region_match_brute_force(spark):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    bit_flips = (rng.sample(range(3, 64, 5), rng.randint(0, 5)) for _ in range(600))
    values = to_signed_int64(
        {centre ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    )
    expected = {
        (a, b)
        for a, b in combinations(sorted(values.tolist()), 2)
        if ((a ^ b) % 2**64).bit_count() <= 2
    }
    assert (
        set(
            rows(
                find_similar_fingerprint_pairs(
                    create_df(spark, zip(values.tolist()), "fingerprint long"), 2
                )
            )
        )
        == expected
    )


def test_simhash_groups_match_brute_force(spark, on_all_tables):
    @on_all_tables
    def check(data_dir, _):
        fingerprints = {
            row.doc_id: fingerprint(row.text) for row in records(data_dir, "documents")
        }
        expected = [
            (doc_id, f"{fingerprints[doc_id]:016x}", min(group))
            for group in find_near_duplicate_groups(fingerprints)
            for doc_id in group
        ]
        assert rows(simhash_groups(spark, data_dir)) == bag(expected)


def test_handles_null_ids_and_duplicate_rows(spark):
    documents = create_df_with_clashing_columns(
        spark,
        [(None, "a b"), (7, "A  b"), (7, "A  b"), (None, "alone"), (3, None), (2, " ")],
    )
    expected = [(None, 7), (7, 7), (7, 7), (None, None), (3, 2), (2, 2)]
    assert rows(find_near_duplicates(documents), "doc_id", "component_id") == bag(
        expected
    )
