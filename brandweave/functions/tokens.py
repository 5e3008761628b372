"""Character tokenization, both as column expressions and for batches of strings inside a task.

A token encodes a character and its occurrence index, so the number of tokens two strings share is the size of their
character multiset intersection. Tokens are integers that sort from rare to common: `frequent_tokens` are ranked by
frequency and sort after all other tokens, which are rare enough that their relative order does not matter.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from brandweave.functions.similarity import to_code_points

# Unranked token = code point * TOKENS_PER_CHARACTER + number of earlier occurrences of that character.
TOKENS_PER_CHARACTER = 1 << 32
TOKEN_UPPER_BOUND = 1 << 60
CODE_POINT_BITS = 21


def unranked_tokens(text_col: str) -> Column:
    codes = (
        f"array(sort_array(transform(split({text_col}, ''), letter -> ascii(letter))))"
    )
    base_token = f"code * {TOKENS_PER_CHARACTER}"
    occurrences = f"sequence({base_token}, {base_token} + size(codes) - size(array_remove(codes, code)) - 1)"
    return expr(
        f"transform({codes}, codes -> flatten(transform(array_distinct(codes), code -> {occurrences})))[0]"
    )


def sort_tokens_by_rarity(tokens_col: str, frequent_tokens: Sequence[int]) -> Column:
    """Rank a column of `unranked_tokens` by frequency and sort each array from rare to common."""
    frequent_array = f"try_cast(split('{' '.join(map(str, frequent_tokens))}', ' ') AS array<bigint>)"
    ranked_token = f"coalesce({TOKEN_UPPER_BOUND} - nullifzero(array_position({frequent_array}, token)), token)"
    return expr(f"sort_array(transform({tokens_col}, token -> {ranked_token}))")


def bucket_of(token: Column) -> Column:
    """Return a token's bucket key, mapping all unranked tokens of a character to a single bucket.

    One bucket is enough because strings with any unranked tokens of a character share the smallest of them.
    This avoids replicating a long string across hundreds of buckets.
    """
    return when(token > TOKEN_UPPER_BOUND // 2, token).otherwise(
        token - token % TOKENS_PER_CHARACTER
    )


def tokenize_texts(
    texts: Sequence[str], frequent_tokens: Sequence[int]
) -> pa.ListArray:
    """Return the same tokens as `sort_tokens_by_rarity` for each string, in no particular order."""
    codes, lengths = to_code_points(texts)
    char_keys = np.sort(
        np.repeat(np.arange(len(texts)), lengths) << CODE_POINT_BITS | codes
    )
    positions = np.arange(len(char_keys))
    occurrences = positions - np.maximum.accumulate(
        np.where(np.diff(char_keys, prepend=-1), positions, 0)
    )
    tokens = char_keys % (1 << CODE_POINT_BITS) * TOKENS_PER_CHARACTER + occurrences
    ranks = (
        pc.index_in(tokens, pa.array(frequent_tokens, pa.int64()))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
        + 1
    )
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.where(ranks, TOKEN_UPPER_BOUND - ranks, tokens)
    )
