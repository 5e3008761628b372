"""A covering code whose codewords (anchors) serve as blocking keys for similar 64-bit fingerprints.

The code is the product of two binary Golay codes over a fingerprint's low 46 bits. The Golay code is perfect: every
23-bit block is within Hamming distance 3 of exactly one of its 4,096 codewords. Each fingerprint therefore has one
nearest (home) anchor out of 16.8 million, at distance at most 6, and any fingerprint within d of it is within 6 + d of
that anchor. For d = 2 a fingerprint probes 78 anchors on average; a code over all 64 bits would need several hundred.

The other 18 bits partition each anchor into cells. A probing fingerprint at distance 6 + e from an anchor already
differs in at least e bits from every fingerprint assigned to it, so a match differs in at most d - e of the 18. If
those are split into d - e + 1 bands, at least one band must be equal, so only fingerprints that share both the anchor
and a band need to be compared.
"""

from dataclasses import dataclass

import numpy as np

from brandweave.llm.words import expand_counts

# The cyclic (23, 12) Golay code and its generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
BLOCK_BITS, CHECK_BITS, GENERATOR = 23, 11, 0xC75
MESSAGE_BITS = BLOCK_BITS - CHECK_BITS
COVERING_RADIUS = 6
SPARE_BITS = 64 - 2 * BLOCK_BITS
MAX_DISTANCE = 4


@dataclass(frozen=True)
class Anchors:
    """Finds anchors by syndrome decoding: XORing a block with an error pattern of equal syndrome gives a codeword."""

    max_distance: int
    patterns: np.ndarray
    starts: np.ndarray
    within: np.ndarray

    @staticmethod
    def for_distance(max_distance: int) -> "Anchors":
        """Index error patterns by syndrome, then weight. `within[s, w]` counts those with syndrome s, weight <= w."""
        if not 0 <= max_distance <= MAX_DISTANCE:
            raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
        num_weights = COVERING_RADIUS + max_distance + 1
        check_values = np.arange(1 << CHECK_BITS, dtype=np.int32)
        chunks = (
            message << CHECK_BITS | check_values for message in range(1 << MESSAGE_BITS)
        )
        patterns = np.concatenate(
            [chunk[np.bitwise_count(chunk) < num_weights] for chunk in chunks]
        )
        sort_keys = (
            _compute_syndromes(patterns) * num_weights + np.bitwise_count(patterns)
        ).astype(np.uint16)
        cumulative_counts = (
            np.bincount(sort_keys, minlength=num_weights << CHECK_BITS)
            .reshape(-1, num_weights)
            .cumsum(axis=1)
        )
        starts = np.cumsum(cumulative_counts[:, -1]) - cumulative_counts[:, -1]
        return Anchors(
            max_distance,
            patterns[np.argsort(sort_keys, kind="stable")],
            starts,
            cumulative_counts,
        )

    def homes(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the id of each fingerprint's nearest anchor."""
        low, high = (
            block ^ self.patterns[self.starts[_compute_syndromes(block)]]
            for block in _split_blocks(fingerprints)
        )
        return _compute_anchor_ids(low, high)

    def in_reach(
        self, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (fingerprint index, anchor id, distance) for anchors within the covering radius + `max_distance`."""
        search_radius = COVERING_RADIUS + self.max_distance
        low, high = _split_blocks(fingerprints)
        low_syndromes = _compute_syndromes(low)
        high_syndromes = _compute_syndromes(high)
        min_high_distances = np.bitwise_count(
            self.patterns[self.starts[high_syndromes]]
        )
        indices, offsets = expand_counts(
            self.within[low_syndromes, search_radius - min_high_distances]
        )
        low_errors = self.patterns[self.starts[low_syndromes[indices]] + offsets]
        low_indices, offsets = expand_counts(
            self.within[
                high_syndromes[indices], search_radius - np.bitwise_count(low_errors)
            ]
        )
        indices = indices[low_indices]
        low_errors = low_errors[low_indices]
        high_errors = self.patterns[self.starts[high_syndromes[indices]] + offsets]
        distances = (
            np.bitwise_count(low_errors) + np.bitwise_count(high_errors)
        ).astype(np.int64)
        return (
            indices,
            _compute_anchor_ids(low[indices] ^ low_errors, high[indices] ^ high_errors),
            distances,
        )

    def home_cells(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (cell id, fingerprint) pairs for each fingerprint's nearest anchor, covering every probe distance."""
        indices, remaining_distances = expand_counts(
            np.full(len(fingerprints), self.max_distance + 1)
        )
        return _compute_cell_ids(
            fingerprints[indices],
            self.homes(fingerprints)[indices],
            remaining_distances,
        )

    def visited_cells(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (cell id, fingerprint) pairs to probe, for all anchors within the search radius."""
        indices, anchors, distances = self.in_reach(fingerprints)
        return _compute_cell_ids(
            fingerprints[indices],
            anchors,
            self.max_distance - np.maximum(distances - COVERING_RADIUS, 0),
        )


def _compute_cell_ids(
    fingerprints: np.ndarray, anchors: np.ndarray, remaining_distances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (cell id, fingerprint) per band of the spare bits. The id packs the anchor, band mask and band value."""
    indices, bands = expand_counts(remaining_distances + 1)
    fingerprints = fingerprints[indices]
    band_counts = remaining_distances[indices] + 1
    masks = (1 << (SPARE_BITS * (bands + 1) // band_counts)) - (
        1 << (SPARE_BITS * bands // band_counts)
    )
    band_values = (fingerprints >> (2 * BLOCK_BITS)) & masks
    return (anchors[indices] << (2 * SPARE_BITS)) | (
        masks << SPARE_BITS
    ) | band_values, fingerprints


def _split_blocks(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mask = (1 << BLOCK_BITS) - 1
    return fingerprints & mask, (fingerprints >> BLOCK_BITS) & mask


def _compute_anchor_ids(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Concatenate the leading message bits of both codewords. In a cyclic code, these bits identify a codeword."""
    return ((high >> CHECK_BITS) << MESSAGE_BITS) | (low >> CHECK_BITS)


def _compute_syndromes(blocks: np.ndarray) -> np.ndarray:
    """Return the remainder of each block after division by the generator polynomial."""
    blocks = blocks.astype(np.int32)
    for shift in reversed(range(MESSAGE_BITS)):
        blocks ^= (blocks >> (shift + CHECK_BITS)) * (GENERATOR << shift)
    return blocks
