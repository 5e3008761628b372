"""Joins, rankings and unions that stay balanced under key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, expr


def skew_aware_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join (inner, left, semi or anti) where `left` may have hot keys.

    Adaptive execution splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A side that was just grouped by the key, as most lookup
    tables are, breaks the first condition and silently leaves the hot key in one task. Joining on temporary
    copies of the join keys meets both conditions. A side that Spark measures as small is still broadcast.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    # greatest(k, k) equals k, but unlike a plain alias it does not inherit the partitioning of k.
    key_copies = {
        f"_key_{key}": expr(f"greatest(`{key}`, `{key}`)") for key in join_keys
    }
    return (
        left.withColumns(key_copies)
        .join(right.withColumns(key_copies).drop(*join_keys), list(key_copies), how)
        .drop(*key_copies)
    )


def with_group_size(
    rows: DataFrame, keys: str | Sequence[str], size_column: str = "size"
) -> DataFrame:
    """Add a column with the row count for each key. Unlike with a window, no task has to hold a whole group."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return skew_aware_join(
        rows, rows.groupBy(*keys).agg(count("*").alias(size_column)), keys
    )


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows per key, ranked from 1 in `place`. Plain column names sort ascending, nulls last.

    Spark applies the limit within each input partition before the shuffle, so a hot key stays small.
    """
    order_by = [
        asc_nulls_last(column) if isinstance(column, str) else column
        for column in order_by
    ]
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(col("place") <= limit)


def first_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key deterministically, keeping the first row according to `order_by`."""
    return top_n_per_key(rows, keys, order_by, 1).drop("place")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def greatest_value(rows: DataFrame, column: str) -> int:
    """Return the maximum of `column`, or 0 if it is negative or there are no values."""
    return max(rows.agg(F.max(column)).first()[0] or 0, 0)
