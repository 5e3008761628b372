"""Compare the names and candidates of one tile within a task, pruning by the cheapest upper bound first.

Pairs only become Spark rows once they are known to be similar, and a `MatchSelector` can filter them further.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from brandweave.functions.similarity import compute_lcs_lengths
from brandweave.functions.tokens import tokenize_texts
from brandweave.operators.selections import Match, CandidatePairs, MatchSelector
from brandweave.operators.tiles import FLOAT_TOLERANCE

# Limits on how much of a tile is held in memory as a matrix at once.
CHARACTERS_PER_STRIP = 8192
CANDIDATES_PER_STRIP = 4096
MATCHES_PER_BATCH = 10_000

MATCH_SCHEMA = pa.schema(
    {"name": pa.string(), "candidate": pa.string(), "similarity": pa.float64()}
)
PAIR_COUNT_SCHEMA = pa.schema(
    {"cutoff": pa.float64(), "same_label": pa.bool_(), "pairs": pa.int64()}
)


@dataclass(frozen=True)
class TileComparator:
    """Scores the pairs in a tile with the columns `bucket`, `text`, `is_name` and `bound` (minimum similarity).

    Each pair is scored only once, in the bucket of its smallest shared token. A candidate never equals the name and,
    with `later_only`, must sort after it.
    """

    commonest: Sequence[int]
    cutoff: float
    selection: MatchSelector
    later_only: bool

    def matches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match_iter = self._compare(pa.Table.from_batches(batches))
        while matches := list(islice(match_iter, MATCHES_PER_BATCH)):
            yield pa.record_batch(list(zip(*matches)), schema=MATCH_SCHEMA)

    def tallies(self, tile: pa.Table, cutoffs: Sequence[float]) -> pa.Table:
        """Count the pairs that meet each cutoff, grouped by whether their texts have the same `label`."""
        labels = dict(zip(tile["text"].to_pylist(), tile["label"].to_pylist()))
        pair_counts = Counter(
            (score, labels[name] == labels[candidate])
            for name, candidate, score in self._compare(tile)
        )
        rows = [
            (
                cutoff,
                same_label,
                sum(
                    count
                    for (score, labels_match), count in pair_counts.items()
                    if labels_match == same_label and score >= cutoff
                ),
            )
            for cutoff in cutoffs
            for same_label in (False, True)
        ]
        return pa.table(list(map(list, zip(*rows))), schema=PAIR_COUNT_SCHEMA)

    def _compare(self, tile: pa.Table) -> Iterator[Match]:
        tile = tile.take(pc.sort_indices(pc.utf8_length(tile["text"]))).combine_chunks()
        texts, is_name, bounds = (
            tile[column].to_numpy() for column in ("text", "is_name", "bound")
        )
        ranks = pc.rank(tile["text"], tiebreaker="dense").to_numpy()
        bucket_token = tile["bucket"][0].as_py()
        if ranks.max() == 1:
            return
        tokens = tokenize_texts(texts, self.commonest)
        lengths = tokens.value_lengths().to_numpy()
        max_overlaps = np.bincount(
            tokens.value_parent_indices(), tokens.flatten().to_numpy() >= bucket_token
        )
        max_match_lengths = (2 * max_overlaps / bounds + FLOAT_TOLERANCE).astype(
            int
        ) - lengths
        for names, candidates in _iter_tile_blocks(is_name, lengths, max_match_lengths):
            rows, columns = _filter_by_token_overlap(
                tokens.take(names), tokens.take(candidates), bounds[names], bucket_token
            )
            is_eligible = (np.less if self.later_only else np.not_equal)(
                ranks[names][rows], ranks[candidates][columns]
            )
            if is_eligible.any():
                rows = rows[is_eligible]
                columns = columns[is_eligible]
                lcs_lengths = compute_lcs_lengths(
                    texts[names], texts[candidates], rows, columns
                )
                max_scores = (
                    2.0
                    * lcs_lengths
                    / (lengths[names][rows] + lengths[candidates][columns])
                )
                if (may_match := max_scores >= bounds[names][rows]).any():
                    pairs = CandidatePairs(
                        texts[names],
                        texts[candidates],
                        rows[may_match],
                        columns[may_match],
                        max_scores[may_match],
                    )
                    yield from self.selection(pairs, self.cutoff)


def _iter_tile_blocks(
    is_name: np.ndarray, lengths: np.ndarray, max_match_lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield memory-bounded index blocks of similar-length names and the candidates that pass their length filter."""
    magnitudes = np.log2(np.maximum(lengths, 16)).astype(int)
    for magnitude in np.unique(magnitudes[is_name]):
        name_indices = np.flatnonzero(is_name & (magnitudes == magnitude))
        for names in _runs(
            name_indices[np.argsort(max_match_lengths[name_indices], kind="stable")],
            max(CHARACTERS_PER_STRIP >> magnitude, 1),
        ):
            is_eligible = (
                ~is_name
                & (lengths <= max_match_lengths[names].max())
                & (max_match_lengths >= lengths[names].min())
            )
            for candidates in _runs(np.flatnonzero(is_eligible), CANDIDATES_PER_STRIP):
                yield names, candidates


def _runs(values: np.ndarray, chunk_size: int) -> Iterator[np.ndarray]:
    return (
        values[start : start + chunk_size]
        for start in range(0, len(values), chunk_size)
    )


def _filter_by_token_overlap(
    names: pa.ListArray, candidates: pa.ListArray, bounds: np.ndarray, bucket_token: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairs, in candidate order, sharing enough tokens to meet the name's bound and none below `bucket_token`."""
    vocabulary = pc.unique(names.flatten())
    name_matrix = _build_token_matrix(names, vocabulary)
    candidate_matrix = _build_token_matrix(candidates, vocabulary)
    # A shared token below `bucket_token` outweighs all others, since such a pair belongs to an earlier bucket.
    name_matrix[:, :-2] *= np.where(
        vocabulary.to_numpy() < bucket_token, -len(vocabulary), 1
    )
    # The two extra columns make the matrix product subtract each pair's required token overlap.
    min_overlap_ratio = bounds / 2 - FLOAT_TOLERANCE
    name_matrix[:, -2], candidate_matrix[:, -2] = (
        -min_overlap_ratio * names.value_lengths().to_numpy(),
        1,
    )
    name_matrix[:, -1], candidate_matrix[:, -1] = (
        -min_overlap_ratio,
        candidates.value_lengths().to_numpy(),
    )
    columns, rows = np.divmod(
        np.flatnonzero(candidate_matrix @ name_matrix.T >= 0), len(names)
    )
    return rows, columns


def _build_token_matrix(tokens: pa.ListArray, vocabulary: pa.Array) -> np.ndarray:
    """Build a multi-hot matrix with a row per text, a column per vocabulary token, and two extra columns."""
    matrix = np.zeros((len(tokens), len(vocabulary) + 2), np.float32)
    matrix[
        tokens.value_parent_indices(),
        pc.index_in(tokens.flatten(), vocabulary).fill_null(-1),
    ] = 1
    return matrix
