"""Parquet tables optimized for selective key lookups through row group pruning.

Rows are sorted by a hash bucket of their key. A lookup converts its keys into a filter on the bucket column, which
lets Parquet skip row groups that contain none of the requested buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, pmod, xxhash64

from brandweave.operators.relational import skew_aware_join
from brandweave.workspace import materialize

BUCKET = "key_bucket"
BUCKETS = 1 << 16
BUCKETS_KEPT_TOGETHER = 16
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(1 << 20)}


def store_by_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Materialize `df` as a scratch table bucketed by key, for use with `look_up`."""
    return materialize(
        bucket_and_sort(df, key_columns), options=SMALL_ROW_GROUP_OPTIONS
    )


def bucket_and_sort(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Add a hash bucket column and sort each partition by it for writing. Hot keys are spread over several files."""
    bucketed = df.withColumn(BUCKET, _hash_bucket(key_columns)).withColumn(
        "_run", floor(col(BUCKET) / BUCKETS_KEPT_TOGETHER)
    )
    return bucketed.hint("rebalance", "_run").drop("_run").sortWithinPartitions(BUCKET)


def look_up(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of a bucketed `table` that match `keys`.

    The columns of `keys` must be the table's key columns, in the same order. `keys` is read twice, so it should be
    materialized. At most one ID per bucket is collected to the driver.
    """
    bucket_ids = [
        str(row[0])
        for row in keys.select(_hash_bucket(keys.columns))
        .distinct()
        .take(BUCKETS // 2 + 1)
    ]
    # If the keys cover most buckets, the filter prunes nothing and only adds overhead.
    if len(bucket_ids) <= BUCKETS // 2:
        table = table.filter(
            f"{BUCKET} IN ({', '.join(bucket_ids)})" if bucket_ids else "false"
        )
    return skew_aware_join(table.drop(BUCKET), keys, keys.columns, "semi")


def _hash_bucket(key_columns: Sequence[str]) -> Column:
    return pmod(xxhash64(*key_columns), lit(BUCKETS))
