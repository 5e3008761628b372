"""String similarity metrics for brand names, ignoring case and punctuation. Each is between 0 and 1, or null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_intersect,
    get,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    regexp_extract_all,
    size,
    try_divide,
)

from brandweave.functions.text import to_lower_alphanumeric, words


def shared_bigrams(first: str, second: str) -> Column:
    """Compute the number of distinct shared character bigrams divided by the shorter string's bigram count."""
    return _overlap_coefficient(
        *(
            regexp_extract_all(to_lower_alphanumeric(text), lit("(?=(..))"), 1)
            for text in (first, second)
        )
    )


def spelling_features(first: str, second: str) -> dict[str, Column]:
    """Return string similarity features for use in models, keyed by feature name."""
    return {
        "edit_similarity": _edit_similarity(
            to_lower_alphanumeric(first), to_lower_alphanumeric(second)
        ),
        "first_word_similarity": _edit_similarity(
            get(words(first), 0), get(words(second), 0)
        ),
        "shared_words": _overlap_coefficient(words(first), words(second)),
        "shared_bigrams": shared_bigrams(first, second),
    }


def _edit_similarity(first: Column, second: Column) -> Column:
    return 1 - try_divide(
        levenshtein(first, second), greatest(length(first), length(second))
    )


def _overlap_coefficient(first: Column, second: Column) -> Column:
    return try_divide(
        size(array_intersect(first, second)), least(size(first), size(second))
    )
