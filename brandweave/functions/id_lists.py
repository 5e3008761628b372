"""Parse and format sets of brand IDs stored as comma-separated strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    lit,
    regexp_extract_all,
    sort_array,
)

# Matches a whole comma-delimited element of 1 to 18 digits, ignoring surrounding spaces.
ID_ELEMENT_PATTERN = r"(?<![^,]) *([0-9]{1,18}) *(?![^,])"


def parse_id_list(text: Column | str) -> Column:
    """Parse `text` into an ascending array of distinct IDs, skipping malformed elements."""
    ids = regexp_extract_all(text, lit(ID_ELEMENT_PATTERN), 1).cast("array<bigint>")
    return sort_array(array_distinct(ids))


def format_id_list(ids: Column) -> Column:
    """Format a set of IDs as a canonical comma-separated string, sorted lexicographically (10 before 7)."""
    return array_join(sort_array(ids.cast("array<string>")), ",")
