"""A cuckoo filter over 60-bit keys (Fan et al., "Cuckoo Filter: Practically Better Than Bloom", 2014).

Each key is stored as a 16-bit tag in one of two four-slot buckets. Either bucket can be computed from the other and
the tag, so tags can be relocated and deleted without knowing their keys. The false positive rate is about 1 in 10,000,
and there are no false negatives.
"""

import numpy as np

from brandweave.llm.words import splitmix64_mix

KEY_BITS, TAG_BITS, SLOTS = 60, 16, 4
EMPTY_SLOT = 0
INITIAL_BUCKETS = 16
MAX_LOAD_FACTOR = 0.95
MAX_EVICTIONS = 500


class CuckooFilter:
    """A fixed-capacity cuckoo filter. All operations are vectorized over an array of keys."""

    def __init__(self, slots: np.ndarray):
        self.slots = slots

    @staticmethod
    def empty(num_buckets: int = INITIAL_BUCKETS) -> "CuckooFilter":
        """Create an empty filter. `num_buckets` must be a power of two."""
        return CuckooFilter(np.zeros((num_buckets, SLOTS), "<u2"))

    @staticmethod
    def from_bytes(data: bytes) -> "CuckooFilter":
        return CuckooFilter(np.frombuffer(data, "<u2").reshape(-1, SLOTS).copy())

    def home_buckets(self, keys: np.ndarray) -> np.ndarray:
        return keys & (len(self.slots) - 1)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        buckets = self.home_buckets(keys)
        tags = _compute_tags(keys)
        return self._holds(buckets, tags) | self._holds(
            self._other(buckets, tags), tags
        )

    def insert(self, keys: np.ndarray) -> bool:
        """Insert one tag per key. Return False on overflow, after which the filter must be rebuilt."""
        if np.count_nonzero(self.slots) + len(keys) > MAX_LOAD_FACTOR * self.slots.size:
            return False
        buckets = self.home_buckets(keys)
        tags = _compute_tags(keys)
        rng = np.random.default_rng(0)
        for _ in range(MAX_EVICTIONS):
            if not len(tags):
                break
            # Insert one tag per bucket each round, using a free slot if there is one or else evicting a random tag.
            target_buckets, first_indices = np.unique(buckets, return_index=True)
            is_free = self.slots[target_buckets] == EMPTY_SLOT
            target_slots = np.where(
                is_free.any(axis=1),
                is_free.argmax(axis=1),
                rng.integers(SLOTS, size=len(first_indices)),
            )
            tags[first_indices], self.slots[target_buckets, target_slots] = (
                self.slots[target_buckets, target_slots],
                tags[first_indices],
            )
            buckets = buckets[tags != EMPTY_SLOT]
            tags = tags[tags != EMPTY_SLOT]
            buckets = self._other(buckets, tags)
        return not len(tags)

    def delete(self, keys: np.ndarray) -> None:
        """Delete one tag per key. The keys must have been inserted, or a colliding key's tag could be deleted."""
        while len(keys := keys[self.contains(keys)]):
            buckets = self.home_buckets(keys)
            tags = _compute_tags(keys)
            buckets = np.where(
                self._holds(buckets, tags), buckets, self._other(buckets, tags)
            )
            target_buckets, first_indices = np.unique(buckets, return_index=True)
            self.slots[
                target_buckets,
                (self.slots[target_buckets] == tags[first_indices, None]).argmax(
                    axis=1
                ),
            ] = EMPTY_SLOT
            keys = np.delete(keys, first_indices)

    def _holds(self, buckets: np.ndarray, tags: np.ndarray) -> np.ndarray:
        return (self.slots[buckets] == tags[:, None]).any(axis=1)

    def _other(self, buckets: np.ndarray, tags: np.ndarray) -> np.ndarray:
        return buckets ^ self.home_buckets(
            splitmix64_mix(tags.astype(np.uint64)).view(np.int64)
        )


class ResizableCuckooFilter:
    """A cuckoo filter that also stores its keys, so that it can be rebuilt with more capacity on overflow."""

    def __init__(
        self, cuckoo_filter: CuckooFilter | None = None, keys: np.ndarray | None = None
    ):
        self.filter = cuckoo_filter or CuckooFilter.empty()
        self.keys = np.empty(0, np.int64) if keys is None else keys

    def add(self, keys: np.ndarray) -> np.ndarray:
        """Add the keys and return those that the filter already reported as present when they were processed."""
        hits = [keys[:0]]
        while len(keys):
            batch, keys = np.split(keys, [self.filter.slots.size])
            is_hit = self.filter.contains(batch)
            hits.append(batch[is_hit])
            # Insert only one new key per bucket at a time, so that duplicates within a batch are detected as hits.
            misses = batch[~is_hit]
            _, first_indices = np.unique(
                self.filter.home_buckets(misses), return_index=True
            )
            self._store(misses[first_indices])
            if len(first_indices) < len(misses):
                keys = np.concatenate([np.delete(misses, first_indices), keys])
        unique_hits = np.unique(np.concatenate(hits))
        # A false positive needs its own tag; otherwise deleting either colliding key would make both appear absent.
        self._store(unique_hits[~np.isin(unique_hits, self.keys)])
        return unique_hits

    def remove(self, keys: np.ndarray) -> np.ndarray:
        """Remove the keys and return those that were present."""
        should_remove = np.isin(self.keys, keys)
        removed, self.keys = self.keys[should_remove], self.keys[~should_remove]
        self.filter.delete(removed)
        return removed

    def _store(self, keys: np.ndarray) -> None:
        self.keys = np.concatenate([self.keys, keys])
        while not self.filter.insert(keys):
            self.filter, keys = (
                CuckooFilter.empty(2 * len(self.filter.slots)),
                self.keys,
            )


def _compute_tags(keys: np.ndarray) -> np.ndarray:
    return np.maximum(keys >> (KEY_BITS - TAG_BITS), EMPTY_SLOT + 1).astype(np.uint16)
