"""Product matches: snapshot selection, snapshot comparison and lookup joins on both sides of a match."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, col, desc, lit, row_number

from brandweave.functions.dates import partition_date, date_partition_filter
from brandweave.functions.keys import canonical_pair
from brandweave.operators.relational import skew_aware_join
from brandweave.schemas import DATE_PARTS, SKU_PAIR_COLUMNS
from brandweave.workspace import materialize

DEFAULT_SEGMENT = "pets"
DEFAULT_MATCH_SOURCES = ("fastlane",)

HAS_BOTH_KEYS = "sku_uuid_a IS NOT NULL AND sku_uuid_b IS NOT NULL"


def feed(snapshots: DataFrame, segment: str, match_sources: Sequence[str]) -> DataFrame:
    """Filter snapshots to one segment and the given match sources."""
    return snapshots.filter(
        (col("segment") == segment) & col("match_source").isin(*match_sources)
    )


def distinct_dates(rows: DataFrame) -> list[date]:
    """Return the distinct partition dates in ascending order, collecting at most one row per day to the driver."""
    return sorted(
        row[0]
        for row in rows.select(*DATE_PARTS)
        .distinct()
        .select(partition_date())
        .collect()
    )


def build_snapshot_calendar(rows: DataFrame) -> DataFrame:
    """Return each segment's date partition values with `snapshot_date` and a `recency` rank (1 is the latest).

    The result is materialized so that Spark knows it is small and joins it without shuffling the matches by date.
    """
    dates = (
        rows.select("segment", *DATE_PARTS)
        .distinct()
        .withColumn("snapshot_date", partition_date())
    )
    recency = row_number().over(
        Window.partitionBy("segment").orderBy(desc("snapshot_date"))
    )
    return materialize(dates.withColumn("recency", recency))


def newest_per_segment(snapshots: DataFrame) -> DataFrame:
    """Return the rows of each segment's latest snapshot. If the table is partitioned, other partitions are pruned."""
    return snapshots.join(
        build_snapshot_calendar(snapshots).filter("recency = 1"),
        ["segment", *DATE_PARTS],
        "semi",
    )


def compare_latest_snapshots(rows: DataFrame) -> DataFrame:
    """Return the distinct directed pairs in the two latest snapshots, with `in_newest` and `in_previous` flags."""
    latest, previous, *_ = [*reversed(distinct_dates(rows)), None, None]
    return (
        rows.filter(HAS_BOTH_KEYS)
        .filter(date_partition_filter(latest) | date_partition_filter(previous))
        .groupBy(*SKU_PAIR_COLUMNS)
        .agg(
            bool_or(date_partition_filter(latest)).alias("in_newest"),
            bool_or(date_partition_filter(previous)).alias("in_previous"),
        )
    )


def get_added_pairs(rows: DataFrame) -> DataFrame:
    """Return the directed pairs added since the previous snapshot, or all pairs if there is only one snapshot."""
    return (
        compare_latest_snapshots(rows)
        .filter("NOT in_previous")
        .select(*SKU_PAIR_COLUMNS)
    )


def product_pairs(rows: DataFrame) -> DataFrame:
    """Return the distinct unordered product pairs (`sku_low`, `sku_high`) in matches or rejections."""
    return (
        rows.filter(HAS_BOTH_KEYS)
        .select(*canonical_pair(*SKU_PAIR_COLUMNS, "sku"))
        .distinct()
    )


def join_on_side(
    matches: DataFrame,
    lookup: DataFrame,
    key: str,
    side: str,
    how: str = "inner",
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Join `lookup` on `<key>_<side>` and `extra_keys`, adding the `_<side>` suffix to its non-key columns too."""
    suffixed = lookup.toDF(
        *(name if name in extra_keys else f"{name}_{side}" for name in lookup.columns)
    )
    return skew_aware_join(matches, suffixed, [*extra_keys, f"{key}_{side}"], how)


def join_on_both_sides(
    matches: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Join `lookup` to both sides of each match. Spark shuffles or broadcasts `lookup` only once."""
    return join_on_side(
        join_on_side(matches, lookup, key, "a", how, extra_keys),
        lookup,
        key,
        "b",
        how,
        extra_keys,
    )


def flag_known_sides(matches: DataFrame, known_keys: DataFrame, key: str) -> DataFrame:
    """Add `known_a` and `known_b`: whether each side's `key` is in the single-column DataFrame `known_keys`."""
    lookup = known_keys.toDF(key).distinct().withColumn("known", lit(True))
    return join_on_both_sides(matches, lookup, key, "left").fillna(
        False, ["known_a", "known_b"]
    )


def filter_listed_matches(
    matches: DataFrame, listed_products: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Keep the matches where both uuids are in `listed_products`."""
    return join_on_both_sides(
        matches,
        listed_products.select(*extra_keys, "uuid").distinct(),
        "uuid",
        "semi",
        extra_keys,
    )
