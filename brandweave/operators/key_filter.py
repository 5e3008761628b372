"""Bloom filter that prunes non-matching rows before a join's shuffle.

A batch of changes touches a small part of a table, yet may be too large to broadcast. A Bloom filter of its keys has a
bounded size and filters the table without a shuffle. It has no false negatives but allows some false positives, so an
exact join must follow. Exceeding the filter's capacity only raises the false positive rate.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from brandweave.workspace import materialize

KEYS_PER_WORD = 8
BITS_PER_KEY = 4
MAX_WORDS = 1 << 20


class KeyFilter:
    """A Bloom filter over the single column of `keys`, which is read twice and should be materialized.

    The tables to be filtered must have a column of the same name and type.
    """

    def __init__(self, keys: DataFrame):
        (key_column,) = keys.columns
        hash_expr = f"xxhash64(`{key_column}`)"
        num_words = min(keys.count() // KEYS_PER_WORD + 1, MAX_WORDS)
        # The upper 32 bits of the hash select a 64-bit word, and each 6-bit group of the low bits selects a bit in it.
        bit_exprs = (
            f"shiftleft(1L, int(shiftright({hash_expr}, {6 * i}) & 63))"
            for i in range(BITS_PER_KEY)
        )
        word_index = expr(f"shiftrightunsigned({hash_expr}, 32) % {num_words}")
        mask = expr(" | ".join(bit_exprs))
        self._words = materialize(
            keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
        )
        self._passes = (col("_word") == word_index) & (
            col("_bits").bitwiseAND(mask) == mask
        )

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return the rows that may match a key, including false positives."""
        return rows.join(broadcast(self._words), self._passes, "semi")

    def rejected(self, rows: DataFrame) -> DataFrame:
        """Return the complement of `passing`: rows that are guaranteed not to match any key."""
        return rows.join(broadcast(self._words), self._passes, "anti")
