"""Match selectors: the map-side step of a similarity join that decides which of a tile's similar pairs to emit.

In a cluster of near-duplicates, every pair is similar. Selecting within the task keeps the output row count and the
cost of exact scoring linear in the cluster size rather than quadratic.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from brandweave.functions.similarity import similarity
from brandweave.operators.components import compute_component_labels


class CandidatePairs(NamedTuple):
    """Potentially similar pairs (`names[row]`, `candidates[column]`), with upper `bounds` on their similarity."""

    names: np.ndarray
    candidates: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    bounds: np.ndarray


Match = tuple[str, str, float]
MatchSelector = Callable[[CandidatePairs, float], Iterator[Match]]


def every_match(pairs: CandidatePairs, cutoff: float) -> Iterator[Match]:
    """Yield all pairs with a similarity of at least `cutoff`."""
    for name, candidate in zip(
        pairs.names[pairs.rows], pairs.candidates[pairs.columns]
    ):
        if (score := similarity(name, candidate)) >= cutoff:
            yield name, candidate, score


def spanning_matches(pairs: CandidatePairs, cutoff: float) -> Iterator[Match]:
    """Yield a subset of the pairs that match in either direction, preserving their connected components.

    Each round scores each component's pair with the highest upper bound. Pairs that are already connected are skipped.
    """
    endpoints = np.stack([pairs.rows, pairs.columns + len(pairs.names)])
    labels = np.arange(len(pairs.names) + len(pairs.candidates))
    pending, accepted = np.argsort(-pairs.bounds), []
    while len(pending):
        selected = np.union1d(
            *(
                np.unique(side, return_index=True)[1]
                for side in labels[endpoints[:, pending]]
            )
        )
        for pair_idx in pending[selected]:
            name = pairs.names[pairs.rows[pair_idx]]
            candidate = pairs.candidates[pairs.columns[pair_idx]]
            if (score := similarity(name, candidate)) >= cutoff or (
                score := similarity(candidate, name)
            ) >= cutoff:
                accepted.append(pair_idx)
                yield name, candidate, score
        labels = compute_component_labels(len(labels), *endpoints[:, accepted])
        pending = np.delete(pending, selected)
        pending = pending[np.not_equal(*labels[endpoints[:, pending]])]
