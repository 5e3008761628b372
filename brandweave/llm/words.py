"""Vectorized helpers for processing the words of a batch of texts within a task."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class Words:
    """Whitespace-tokenized, dictionary-encoded texts. Text i is `vocabulary[codes[offsets[i]:offsets[i + 1]]]`.

    Features that depend only on the word are computed once per vocabulary entry.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> "Words":
        word_lists = pc.utf8_split_whitespace(texts.fill_null(""))
        words = word_lists.flatten()
        is_non_empty = pc.greater(pc.binary_length(words), 0)
        empty_indices = np.flatnonzero(~is_non_empty.to_numpy(zero_copy_only=False))
        offsets = word_lists.offsets.to_numpy()
        encoded = (
            words.filter(is_non_empty) if len(empty_indices) else words
        ).dictionary_encode()
        return Words(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            offsets - np.searchsorted(empty_indices, offsets),
        )

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(
            np.arange(len(self.offsets) - 1, dtype=np.int32), np.diff(self.offsets)
        )


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Iterate over consecutive slices of whole texts, about `chunk_bytes` each, to keep intermediate arrays small."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // chunk_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs (i, j) with `0 <= j < counts[i]`, in order, as two arrays."""
    parent_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_indices,
        np.arange(len(parent_indices))
        - (np.cumsum(counts, dtype=np.int64) - counts)[parent_indices],
    )


def contains_pattern(strings: pa.Array, pattern: str) -> np.ndarray:
    """Return a boolean mask of the strings that contain a match for the regular expression."""
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)
