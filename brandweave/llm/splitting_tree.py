"""Assign source blocks to output shards, with each shard computing its assignment independently.

The per-source block quotas are split recursively between the two halves of the shard range by multivariate
hypergeometric sampling. This gives each shard the same source mix as a global shuffle of all blocks would. No
communication is needed, because each node's RNG is seeded by its position in the tree. Each shard receives one range
of draw indices per source, and a keyed permutation maps draw indices to blocks, so no two shards share a block within
one epoch of a source.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from brandweave.llm.words import splitmix64_mix, expand_counts

DRAW_SCHEMA = (
    "shard long, position long, source_no long, epoch long, block long, block_size long"
)
FEISTEL_ROUNDS = 4


@dataclass(frozen=True)
class SplittingTree:
    """Allocates exactly `quotas[s]` words from source s, which has `sizes[s]` words, in blocks of `block_words`."""

    sizes: np.ndarray
    quotas: np.ndarray
    block_words: int
    shards: int
    seed: int

    def shares(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard's first draw index and draw count for each source."""
        counts = compute_block_quotas(self.sizes, self.quotas, self.block_words)
        starts = np.zeros_like(counts)
        total = int(counts.sum())
        low = 0
        high = self.shards
        while high - low > 1:
            middle = (low + high) // 2
            left_capacity = total * middle // self.shards - total * low // self.shards
            left_counts = sample_hypergeometric(
                counts, left_capacity, np.random.default_rng([self.seed, low, high])
            )
            if shard < middle:
                counts, high = left_counts, middle
            else:
                starts = starts + left_counts
                counts = counts - left_counts
                low = middle
        return starts, counts

    def draws(self, shard: int) -> dict[str, np.ndarray]:
        """Return the shard's block assignments, shuffled with a per-shard seed."""
        starts, counts = self.shares(shard)
        order = np.random.default_rng([self.seed, shard, shard + 1]).permutation(
            int(counts.sum())
        )
        source, offset = (values[order] for values in expand_counts(counts))
        source_size = self.sizes[source]
        epoch, draw_index = np.divmod(
            starts[source] + offset, -(-source_size // self.block_words)
        )
        # A source's trailing partial block stays last in each epoch, so the word offset of every draw is known.
        block = draw_index.copy()
        is_full = draw_index < source_size // self.block_words
        keys = splitmix64_mix(
            splitmix64_mix((source + (epoch << 32)).astype(np.uint64))
            + np.uint64(self.seed)
        )
        block[is_full] = feistel_permute(
            draw_index[is_full], source_size[is_full] // self.block_words, keys[is_full]
        )
        remaining = (
            np.minimum(self.quotas[source] - epoch * source_size, source_size)
            - draw_index * self.block_words
        )
        return {
            "shard": np.full(len(order), shard),
            "position": np.arange(len(order)),
            "source_no": source,
            "epoch": epoch,
            "block": block,
            "block_size": np.minimum(remaining, self.block_words),
        }

    def draw_shards(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                yield pa.record_batch(self.draws(shard))


def compute_block_quotas(
    sizes: np.ndarray, quotas: np.ndarray, block_words: int
) -> np.ndarray:
    """Convert each source's word quota to a block count, covering full epochs plus a final partial epoch."""
    full_epochs, remainder = np.divmod(quotas, np.maximum(sizes, 1))
    return full_epochs * -(-sizes // block_words) - (-remainder // block_words)


def sample_hypergeometric(
    counts: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample `sample_size` items without replacement from a population of any size and return per-category counts.

    Items are added or removed independently until the sample size is exact. Every step is uniform over items, so all
    subsets of that size are equally likely. Each step reduces the size error to roughly its square root.
    """
    sampled = np.zeros_like(counts)
    while delta := sample_size - int(sampled.sum()):
        pool = counts - sampled if delta > 0 else sampled
        sampled = sampled + np.sign(delta) * rng.binomial(pool, abs(delta) / pool.sum())
    return sampled


def feistel_permute(
    values: np.ndarray, limits: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each value through the permutation of [0, limit) selected by its key.

    A Feistel network permutes the range up to the next power of four. Out-of-range results are permuted again (cycle
    walking).
    """
    values = values.astype(np.uint64)
    limits = limits.astype(np.uint64)
    half_bits = ((np.frexp(limits)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_index in range(FEISTEL_ROUNDS):
            left, right = right, left ^ (
                splitmix64_mix(right * FEISTEL_ROUNDS + round_index + keys[pending])
                & mask
            )
        values[pending] = (left << bits) | right
        pending = pending[values[pending] >= limits[pending]]
    return values.astype(np.int64)
