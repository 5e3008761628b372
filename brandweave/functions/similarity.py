"""Ratcliff-Obershelp string similarity and a cheaper upper bound based on the longest common subsequence (LCS).

Spark has no built-in for this metric, so these helpers run inside the tasks of the similarity join. The matched
characters always form a common subsequence, so the bound prunes candidate pairs with no false negatives.
"""

from collections.abc import Sequence

import numpy as np


def similarity(name: str, candidate: str) -> float:
    """Compute the Ratcliff-Obershelp similarity: twice the number of matched characters divided by the total length.

    The longest common substring is matched first, then the segments to its left and right are matched recursively.
    Ties are broken by the earliest position in `candidate`, then in `name`, so argument order matters.
    """
    matched, stack = 0, [(candidate, name, len(name))]
    while stack:
        # A match within a segment cannot be longer than its parent match, so the search can stop at that length.
        left, right, max_size = stack.pop()
        start = size = pos = 0
        while size < max_size and pos + size < len(left):
            if left[pos : pos + size + 1] in right:
                start, size = pos, size + 1
            else:
                pos += 1
        if size:
            matched += size
            prefix, _, suffix = right.partition(left[start : start + size])
            if prefix and start:
                stack.append((left[:start], prefix, size))
            if suffix and start + size < len(left):
                stack.append((left[start + size :], suffix, size))
    return 2.0 * matched / (len(name) + len(candidate)) if name or candidate else 1.0


def compute_lcs_lengths(
    names: Sequence[str],
    candidates: Sequence[str],
    name_indices: np.ndarray,
    candidate_indices: np.ndarray,
) -> np.ndarray:
    """Compute the LCS length of each pair `names[name_indices[i]]`, `candidates[candidate_indices[i]]`.

    The pairs must be sorted by candidate length. This uses the bit-vector recurrence of Crochemore et al. (2001),
    vectorized across all pairs with one machine word each; longer names fall back to Python integers.
    """
    (name_codes, name_lengths), (codes, lengths) = to_code_points(
        names
    ), to_code_points(candidates)
    alphabet, name_symbols = np.unique(name_codes, return_inverse=True)
    code_to_symbol = np.full(max(alphabet[-1], codes.max()) + 1, len(alphabet))
    code_to_symbol[alphabet] = np.arange(len(alphabet))

    # For each (symbol, name), build a bitmask of the positions where the symbol occurs in the name.
    full_mask = (1 << int(name_lengths.max())) - 1
    position_masks = np.zeros(
        (len(alphabet) + 1) * len(names), np.min_scalar_type(full_mask)
    )
    name_ids, positions = np.nonzero(
        np.arange(name_lengths.max()) < name_lengths[:, None]
    )
    np.add.at(
        position_masks,
        name_symbols * len(names) + name_ids,
        1 << positions.astype(position_masks.dtype),
    )

    mask_offsets = code_to_symbol[codes] * len(names)
    starts = (np.cumsum(lengths) - lengths)[candidate_indices]
    unmatched = np.full(len(name_indices), full_mask, position_masks.dtype)
    for pos, first_active in enumerate(
        np.searchsorted(
            lengths[candidate_indices],
            np.arange(lengths[candidate_indices[-1]]),
            side="right",
        )
    ):
        state = unmatched[first_active:]
        match_bits = state & position_masks.take(
            mask_offsets[pos:].take(starts[first_active:]) + name_indices[first_active:]
        )
        unmatched[first_active:] = (state + match_bits) | (state - match_bits)
    return np.bitwise_count(~unmatched & full_mask).astype(np.int64)


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings, and the length of each string."""
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<i4"), np.fromiter(
        map(len, texts), np.int64
    )
