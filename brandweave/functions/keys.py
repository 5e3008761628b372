"""Column expressions for product keys, unordered pairs and sort keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    greatest,
    inline,
    instr,
    isnull,
    least,
    shiftright,
    struct,
    substr,
    when,
)

# Product uuid format: prefix<>sku<>store<>store.
UUID_SEPARATOR = "<>"


def sku_uuid(uuid: Column | str) -> Column:
    """Extract the stable product key: `uuid` without its variable prefix, or '' if it has no separator."""
    separator_pos = instr(uuid, UUID_SEPARATOR)
    return when(separator_pos == 0, "").otherwise(
        substr(uuid, separator_pos + len(UUID_SEPARATOR))
    )


def canonical_pair(first: str, second: str, prefix: str) -> list[Column]:
    """Order two non-null values as `<prefix>_low` and `<prefix>_high`, so (a, b) and (b, a) give the same result."""
    return [
        least(first, second).alias(f"{prefix}_low"),
        greatest(first, second).alias(f"{prefix}_high"),
    ]


def explode_both_directions(
    first: str, second: str, aliases: tuple[str, str] = ("src", "dst")
) -> Column:
    """Explode a pair into two rows, one per direction, scanning the input only once."""

    def pair_struct(*cols: str) -> Column:
        return struct(*(F.col(col).alias(alias) for col, alias in zip(cols, aliases)))

    return inline(array(pair_struct(first, second), pair_struct(second, first)))


def nulls_last_sort_key(*cols: str) -> Column:
    """Build a struct that sorts by `cols` in order with nulls last, for use in `min`."""
    return struct(
        *(field for col in cols for field in (isnull(col).alias(f"{col}_is_null"), col))
    )


def count_unordered_pairs(count: Column | str) -> Column:
    """Compute the number of unordered pairs among `count` items without generating the pairs."""
    count = F.col(count) if isinstance(count, str) else count
    return shiftright(count * (count - 1), 1)
