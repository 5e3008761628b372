"""Per-task top-k matching of names against a stream of candidate blocks.

Pairs are pruned by upper bounds, cheapest first: length, token overlap, then longest common subsequence (LCS). Once a
name's heap is full, its lowest score becomes the pruning threshold, so the search narrows with each block.
"""

import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from brandweave.functions.similarity import compute_lcs_lengths, similarity
from brandweave.functions.tokens import tokenize_texts
from brandweave.operators.comparison import MATCHES_PER_BATCH
from brandweave.operators.tiles import FLOAT_TOLERANCE

NAMES_AT_ONCE, PAIRS_AT_ONCE = 1024, 200_000
# For tokens in more than this fraction of the candidates, a dense mask counts overlaps faster than a posting list.
COMMON_TOKEN_FRACTION = 1 / 64
SIMILARITY_LIST_TYPE = pa.list_(pa.float64())


def candidate_blocks(
    batches: Iterator[pa.RecordBatch], characters: int
) -> Iterator[pa.RecordBatch]:
    """Pack (`text`, `key`) rows into blocks of sorted `texts` and their `keys`, about `characters` characters each."""
    buffered, total_chars = [], 0
    for batch in filter(len, batches):
        end_offsets = total_chars + np.cumsum(pc.utf8_length(batch["text"]).to_numpy())
        start = 0
        for stop in (
            np.flatnonzero(
                np.diff(end_offsets // characters, prepend=total_chars // characters)
            )
            + 1
        ):
            yield _build_block([*buffered, batch[start:stop]])
            buffered, start = [], stop
        if start < len(batch):
            buffered.append(batch[start:])
        total_chars = end_offsets[-1]
    if buffered:
        yield _build_block(buffered)


def _build_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(batches).sort_by("text")
    texts, keys = (
        pa.ListArray.from_arrays([0, len(table)], table[name].combine_chunks())
        for name in ("text", "key")
    )
    return pa.record_batch({"texts": texts, "keys": keys})


def find_top_matches(
    batches: Iterator[pa.RecordBatch], cutoff: float, limit: int, later_only: bool
) -> Iterator[pa.RecordBatch]:
    """Find each name's top `limit` matches from rows that pair a block of `names` with one from `candidate_blocks`.

    Emits one row per matched `name`, with the keys of its `candidates` and their `similarities`, best first.
    """
    heaps_by_block: dict[int, _TopMatchHeaps] = {}
    for batch in batches:
        schema = pa.schema(
            {
                "name": pa.string(),
                "similarities": SIMILARITY_LIST_TYPE,
                "candidates": batch["keys"].type,
            }
        )
        for block_id, names, texts, keys in zip(
            batch["block"].to_pylist(), batch["names"], batch["texts"], batch["keys"]
        ):
            if block_id not in heaps_by_block:
                heaps_by_block[block_id] = _TopMatchHeaps(names.as_py(), cutoff, limit)
            texts, keys = (
                column.values.to_numpy(zero_copy_only=False) for column in (texts, keys)
            )
            heaps_by_block[block_id].consider(_CandidateIndex(texts, keys, later_only))
    output_rows, match_count = [], 0
    for name, heap in (
        entry
        for heaps in heaps_by_block.values()
        for entry in zip(heaps.names, heaps.best)
    ):
        if heap:
            output_rows.append((name, *zip(*sorted(heap, reverse=True))))
            match_count += len(heap)
        if match_count >= MATCHES_PER_BATCH:
            yield pa.record_batch(list(zip(*output_rows)), schema=schema)
            output_rows, match_count = [], 0
    if output_rows:
        yield pa.record_batch(list(zip(*output_rows)), schema=schema)


class _CandidateIndex:
    """Inverted token index over one block of candidates, ordered by ascending length."""

    def __init__(self, sorted_texts: np.ndarray, keys: np.ndarray, later_only: bool):
        lengths = np.fromiter(map(len, sorted_texts), np.int64)
        self.ordered = sorted_texts
        self.later_only = later_only
        self.ranks = np.argsort(lengths, kind="stable")
        self.texts, self.keys, self.lengths = (
            sorted_texts[self.ranks],
            keys[self.ranks],
            lengths[self.ranks],
        )
        tokens = tokenize_texts(self.texts, [])
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy().astype(
            np.min_scalar_type(len(encoded.dictionary))
        )
        postings = tokens.value_parent_indices().to_numpy()[
            np.argsort(codes, kind="stable")
        ]
        self.masks, self.positions = {}, {}
        for token, posting_list in zip(
            encoded.dictionary.to_pylist(),
            np.split(postings, np.cumsum(np.bincount(codes))),
        ):
            if len(posting_list) > COMMON_TOKEN_FRACTION * len(sorted_texts):
                self.masks[token] = np.zeros(len(sorted_texts), np.uint8)
                self.masks[token][posting_list] = 1
            else:
                self.positions[token] = posting_list
        sizes, counts = np.unique(lengths, return_counts=True)
        self.needs = lru_cache(256)(
            lambda length, threshold: _get_overlap_thresholds(
                sizes, counts, length, threshold
            )
        )

    def sharing_enough(
        self, name: str, tokens: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return the positions of eligible candidates with enough token overlap with `name` to reach `threshold`."""
        length_slice, min_overlap = self.needs(len(name), threshold)
        overlap = np.zeros(len(self.texts), min_overlap.dtype)
        overlap_view = overlap[length_slice]
        for token in tokens.tolist():
            if token in self.masks:
                overlap_view += self.masks[token][length_slice]
            elif token in self.positions:
                overlap[self.positions[token]] += 1
        indices = (overlap_view >= min_overlap).nonzero()[0] + length_slice.start
        next_rank = self.ordered.searchsorted(np.array(name, object), side="right")
        if self.later_only:
            return indices[self.ranks[indices] >= next_rank]
        return (
            indices[self.ranks[indices] != next_rank - 1]
            if self.ordered[next_rank - 1] == name
            else indices
        )


def _get_overlap_thresholds(
    sizes: np.ndarray, counts: np.ndarray, length: int, threshold: float
) -> tuple[slice, np.ndarray]:
    """Return the slice of candidates that pass the length filter, and the token overlap each needs for `threshold`."""
    min_overlap = np.ceil(threshold * (length + sizes) / 2 - FLOAT_TOLERANCE)
    start = counts[(sizes < min_overlap) & (sizes < length)].sum()
    is_feasible = min_overlap <= np.minimum(sizes, length)
    min_overlap = np.repeat(
        min_overlap[is_feasible].astype(np.min_scalar_type(length)), counts[is_feasible]
    )
    return slice(start, start + len(min_overlap)), min_overlap


class _TopMatchHeaps:
    """One block of names by ascending length, each with a min-heap of its `best` (similarity, key) pairs so far."""

    def __init__(self, names: list[str], cutoff: float, limit: int):
        self.names = np.array(sorted(names, key=len), object)
        self.cutoff = cutoff
        self.limit = limit
        tokens = tokenize_texts(self.names, [])
        self.tokens = np.split(
            tokens.flatten().to_numpy(), tokens.offsets.to_numpy()[1:-1]
        )
        self.lengths = tokens.value_lengths().to_numpy()
        self.bounds = np.full(len(names), float(cutoff))
        self.best: list[list[tuple[float, str | int]]] = [[] for _ in names]

    def consider(self, candidates: _CandidateIndex) -> None:
        """Update the heaps with a block of candidates. Names of similar length are batched for the LCS filter."""
        batch_start, hits, pair_count = 0, [], 0
        length_buckets = np.ceil(np.log2(np.maximum(self.lengths, 16)))
        for name_idx, is_bucket_end in enumerate(
            np.diff(length_buckets, append=np.inf) > 0
        ):
            hits.append(
                candidates.sharing_enough(
                    self.names[name_idx], self.tokens[name_idx], self.bounds[name_idx]
                )
            )
            pair_count += len(hits[-1])
            if (
                is_bucket_end
                or pair_count >= PAIRS_AT_ONCE
                or len(hits) == NAMES_AT_ONCE
            ):
                if pair_count:
                    self._align(batch_start, hits, candidates)
                batch_start = name_idx + 1
                hits = []
                pair_count = 0

    def _align(
        self, batch_start: int, hits: list[np.ndarray], candidates: _CandidateIndex
    ) -> None:
        rows = np.repeat(np.arange(len(hits)), list(map(len, hits)))
        columns = np.concatenate(hits)
        columns, rows = np.divmod(np.sort(columns * len(hits) + rows), len(hits))
        is_new_column = np.diff(columns, prepend=-1) > 0
        names = self.names[batch_start : batch_start + len(hits)]
        texts = candidates.texts[columns[is_new_column]]
        lcs_lengths = compute_lcs_lengths(
            names, texts, rows, np.cumsum(is_new_column) - 1
        )
        rows += batch_start
        upper_bounds = (
            2.0 * lcs_lengths / (self.lengths[rows] + candidates.lengths[columns])
        )
        eligible = np.flatnonzero(upper_bounds >= self.bounds[rows])
        eligible = eligible[
            np.lexsort(
                (
                    -candidates.ranks[columns[eligible]],
                    -upper_bounds[eligible],
                    rows[eligible],
                )
            )
        ]
        name_indices, starts = np.unique(rows[eligible], return_index=True)
        for name_idx, pair_indices in zip(name_indices, np.split(eligible, starts[1:])):
            keys = candidates.keys[columns[pair_indices]].tolist()
            candidate_texts = candidates.texts[columns[pair_indices]]
            self._score(
                name_idx,
                zip(upper_bounds[pair_indices].tolist(), keys, candidate_texts),
            )

    def _score(
        self, name_idx: int, ranked_candidates: Iterator[tuple[float, str | int, str]]
    ) -> None:
        """Score a name's candidates by descending upper bound, stopping once none of the rest can enter its top k."""
        name = self.names[name_idx]
        heap = self.best[name_idx]
        for upper_bound, key, candidate in ranked_candidates:
            if len(heap) == self.limit and (upper_bound, key) < heap[0]:
                break
            if (score := similarity(name, candidate)) >= self.cutoff:
                (heapq.heappushpop if len(heap) == self.limit else heapq.heappush)(
                    heap, (score, key)
                )
        if len(heap) == self.limit:
            self.bounds[name_idx] = heap[0][0]
