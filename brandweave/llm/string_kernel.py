"""The gap-weighted subsequence kernel (Lodhi et al., 2002) and its Nyström approximation (Williams and Seeger, 2001).

String similarity is based on shared three-character subsequences, with each occurrence's weight decaying for every
character it skips. An inserted letter therefore weakens a match without breaking it. Strings are padded with a boundary
marker at both ends, and the kernel is normalized so that a string's similarity to itself is 1.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa

ORDER, DECAY = 3, 0.8

# Symbol 0 is the boundary marker. a-z and 0-9 each get a symbol; other characters map to 64 buckets by code point.
ALPHANUMERIC_SYMBOLS = (string.ascii_lowercase + string.digits).encode()
NUM_SYMBOLS = 1 + len(ALPHANUMERIC_SYMBOLS) + 64
SUBSEQUENCES_PER_BATCH = 1 << 18
STRINGS_PER_BATCH = 256
LETTERS_AT_ONCE, ROUNDING_SLACK = 1 << 15, 1e-3


@dataclass(frozen=True)
class Landmarks:
    """Maps strings to features whose dot products approximate the kernel and are exact for the landmarks."""

    subsequences: np.ndarray
    embeddings: np.ndarray
    whitening: np.ndarray

    @staticmethod
    def of(strings: pa.Array) -> "Landmarks":
        subsequences = np.unique(
            np.concatenate(
                [
                    codes.ravel()
                    for _, codes, _, _ in _iter_subsequence_occurrences(strings)
                ]
            )
        )
        embeddings = _embed_strings(strings, subsequences)
        eigvals, eigvecs = np.linalg.eigh(
            (embeddings @ embeddings.T).astype(np.float64)
        )
        nonzero = eigvals > 1e-4
        return Landmarks(
            subsequences,
            embeddings,
            (eigvecs[:, nonzero] / np.sqrt(eigvals[nonzero])).astype(np.float32),
        )

    def kernel(self, strings: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between the strings and the landmarks."""
        batches = (
            strings[start : start + STRINGS_PER_BATCH]
            for start in range(0, len(strings), STRINGS_PER_BATCH)
        )
        return np.concatenate(
            [
                _embed_strings(batch, self.subsequences) @ self.embeddings.T
                for batch in batches
            ]
        )

    def features(self, strings: pa.Array) -> np.ndarray:
        return self.kernel(strings) @ self.whitening

    def folded(self, weights: np.ndarray) -> np.ndarray:
        """Build the subsequence weight table that makes `compute_linear_scores` equal `features(strings) @ weights`."""
        table = np.zeros(NUM_SYMBOLS**ORDER, np.float32)
        table[self.subsequences] = (self.whitening @ weights).astype(
            np.float32
        ) @ self.embeddings
        return table


def compute_linear_scores(strings: pa.Array, table: np.ndarray) -> np.ndarray:
    """Score strings with a subsequence weight table, at a cost independent of the number of landmarks."""
    scores = np.zeros(len(strings), np.float32)
    for string_ids, codes, weights, norms in _iter_subsequence_occurrences(strings):
        scores[string_ids] = weights @ table.take(codes) / norms
    return scores


def find_candidate_spans(
    words: pa.Array,
    text_ids: np.ndarray,
    table: np.ndarray,
    thresholds: np.ndarray,
    max_letters: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and word count of each run within a text that, joined, may exceed that text's threshold.

    There are no false negatives for runs of up to `max_letters`: each run's weighted sum is computed in full and
    divided by the minimum norm for its length, which is the norm of a string without repeated letters.
    """
    symbols, offsets = _encode_symbols(words)
    word_ending_at = np.full(len(symbols) + max_letters + 1, -1, np.int32)
    word_ending_at[offsets[1:]] = np.arange(len(words))
    min_norms = [
        _compute_kernel_norms(np.arange(length + 2)[:, None])[0]
        for length in range(max_letters + 1)
    ]
    run_starts = [np.empty(0, np.int64)]
    word_counts = [np.empty(0, np.int64)]
    for start in range(0, len(symbols), LETTERS_AT_ONCE):
        word_ids = np.arange(
            *offsets[:-1].searchsorted([start, start + LETTERS_AT_ONCE])
        )
        positions = offsets[word_ids] - start
        cutoffs = thresholds[text_ids[word_ids]] - ROUNDING_SLACK
        cutoffs[cutoffs < 0] = -np.inf
        chunk = np.append(
            symbols[start : start + LETTERS_AT_ONCE + max_letters],
            np.zeros(max_letters, np.intp),
        )
        for length, raw_scores in enumerate(
            _iter_substring_scores(chunk, table, max_letters), 1
        ):
            first_words = word_ids[raw_scores[positions] >= cutoffs * min_norms[length]]
            last_words = word_ending_at[offsets[first_words] + length]
            is_valid = (last_words > first_words) & (
                text_ids[last_words] == text_ids[first_words]
            )
            run_starts.append(first_words[is_valid])
            word_counts.append((last_words - first_words + 1)[is_valid])
    return np.concatenate(run_starts), np.concatenate(word_counts)


def _iter_substring_scores(
    symbols: np.ndarray, table: np.ndarray, max_letters: int
) -> Iterator[np.ndarray]:
    """Yield the unnormalized substring scores at every position, for each length from 1 to `max_letters`.

    Uses dynamic programming: a substring's subsequences are those of its two substrings that are one letter shorter,
    plus those that include both its first and last letter.
    """
    second = symbols * NUM_SYMBOLS
    third = symbols * NUM_SYMBOLS**2
    with_both_markers = char_scores = table.take(second)
    without_end_marker = with_end_marker = ending_at_last = start_pairs = end_pairs = (
        np.zeros(len(symbols), np.float32)
    )
    yield char_scores
    for length in range(2, max_letters + 1):
        count = len(symbols) - length + 1
        endpoint_codes = symbols[:count] + third[-count:]
        spanning = np.zeros(count, np.float32)
        for middle in range(1, length - 1):
            spanning += table.take(
                endpoint_codes + second[middle : middle + count], mode="wrap"
            )
        ending_at_last = ending_at_last[1:] + DECAY ** (length - 3) * spanning
        start_pairs = start_pairs[1:] + table.take(
            second[:count] + third[-count:], mode="wrap"
        )
        end_pairs = end_pairs[:-1] + table.take(
            symbols[:count] + second[-count:], mode="wrap"
        )
        without_end_marker = (
            without_end_marker[:-1]
            + ending_at_last
            + DECAY ** (length - 2) * start_pairs
        )
        with_end_marker = with_end_marker[1:] + DECAY ** (length - 2) * end_pairs
        with_both_markers = with_both_markers[:-1] + char_scores[-count:]
        yield without_end_marker + with_end_marker + DECAY ** (
            length - 1
        ) * with_both_markers


def _embed_strings(strings: pa.Array, subsequences: np.ndarray) -> np.ndarray:
    """Return the normalized feature matrix, with one row per string and one column per given subsequence."""
    matrix = np.zeros((len(strings), len(subsequences)), np.float32)
    for string_ids, codes, weights, norms in _iter_subsequence_occurrences(strings):
        columns = np.minimum(
            np.searchsorted(subsequences, codes), len(subsequences) - 1
        )
        combo_ids, rows = np.nonzero(subsequences[columns] == codes)
        np.add.at(
            matrix,
            (string_ids[rows], columns[combo_ids, rows]),
            weights[combo_ids] / norms[rows],
        )
    return matrix


def _iter_subsequence_occurrences(
    strings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (string indices, subsequence codes, gap weights, norms) for batches of non-empty, equal-length strings.
    Each combination of positions has one gap weight, and one subsequence code per string.
    """
    symbols, offsets = _encode_symbols(strings)
    lengths = np.diff(offsets)
    for length in np.flatnonzero(np.bincount(lengths)[1:]) + 1:
        combos = np.array(list(combinations(range(length + 2), ORDER)))
        weights = (DECAY ** (combos[:, -1] - combos[:, 0] - (ORDER - 1))).astype(
            np.float32
        )
        group = np.flatnonzero(lengths == length)
        batch_size = SUBSEQUENCES_PER_BATCH // len(combos) + 1
        for string_ids in np.split(group, range(batch_size, len(group), batch_size)):
            padded = np.zeros((length + 2, len(string_ids)), np.int32)
            padded[1:-1] = symbols[offsets[string_ids] + np.arange(length)[:, None]]
            codes = padded[combos[:, 0]]
            for power in range(1, ORDER):
                codes += (padded * NUM_SYMBOLS**power)[combos[:, power]]
            yield string_ids, codes, weights, _compute_kernel_norms(padded)


def _compute_kernel_norms(symbols: np.ndarray) -> np.ndarray:
    """Compute sqrt(K(s, s)) for each column s by extending matching subsequence pairs one symbol at a time."""
    size = len(symbols)
    gaps = np.arange(size)[:, None] - np.arange(size) - 1
    decay = np.tril(DECAY**gaps, -1).astype(np.float32)
    match_weights = matches = (symbols[:, None] == symbols).astype(np.float32)
    for _ in range(ORDER - 1):
        match_weights = matches * (
            decay @ (decay @ match_weights.reshape(size, -1)).reshape(matches.shape)
        )
    return np.sqrt(match_weights.sum(axis=(0, 1)))


def _encode_symbols(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode each character by its last UTF-8 byte, and return the symbols and each string's offset into them."""
    _, offsets, data = pa.concat_arrays([strings.cast(pa.large_string())]).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1)
    data = np.frombuffer(data or b"", np.uint8, offsets[-1])
    non_final_indices = np.flatnonzero(data[1:] >> 6 == 2)
    byte_to_symbol = (NUM_SYMBOLS - 64 + np.arange(256) % 64).astype(np.uint8)
    byte_to_symbol[list(ALPHANUMERIC_SYMBOLS)] = np.arange(
        1, len(ALPHANUMERIC_SYMBOLS) + 1
    )
    return byte_to_symbol[
        np.delete(data, non_final_indices)
    ], offsets - np.searchsorted(non_final_indices, offsets)
