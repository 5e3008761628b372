"""Maintain the match warehouse's snapshots and report on their data quality and changes over time."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lag,
    lit,
    posexplode,
    row_number,
    unix_date,
)
from pyspark.sql.types import StructType

from brandweave.entities.matches import (
    DEFAULT_MATCH_SOURCES,
    DEFAULT_SEGMENT,
    HAS_BOTH_KEYS,
    build_snapshot_calendar,
    compare_latest_snapshots,
    distinct_dates,
    feed,
    flag_known_sides,
    product_pairs,
)
from brandweave.functions.aggregates import collect_set_in_domain
from brandweave.functions.dates import date_partition_values, partition_date
from brandweave.functions.keys import canonical_pair
from brandweave.operators.relational import greatest_value
from brandweave.schemas import DATE_PARTS, INPUT_SCHEMAS, SKU_PAIR_COLUMNS
from brandweave.sources.dated_folders import DatePartitionedTable
from brandweave.sources.tables import PARTITION_COLUMNS, Data, read_table, read_tables
from brandweave.workspace import materialize, resolve_output_folder

SNAPSHOT_FILE_SCHEMA = StructType(
    [
        field
        for field in INPUT_SCHEMAS["match_snapshots"]
        if field.name not in PARTITION_COLUMNS
    ]
)


def get_snapshot_table(spark: SparkSession, root: str) -> DatePartitionedTable:
    """Return the date-partitioned table of match snapshots under `root`."""
    return DatePartitionedTable(spark, root, "exact_matches", SNAPSHOT_FILE_SCHEMA)


def reload_snapshot(
    spark: SparkSession,
    *,
    root: str,
    segment: str = DEFAULT_SEGMENT,
    snapshot_date: date | None = None,
) -> DataFrame:
    """Deduplicate and overwrite one snapshot partition, by default the segment's latest, and report on all partitions.

    Other partitions are not modified, and the old files are replaced only after the new ones are fully written.
    """
    snapshot_table = get_snapshot_table(spark, root)
    in_segment = col("segment") == segment
    target_date = snapshot_date or max(
        distinct_dates(snapshot_table.read_all().filter(in_segment)), default=None
    )
    if target_date:
        partition_values = {
            name: lit(value)
            for name, value in {
                "segment": segment,
                **date_partition_values(target_date),
            }.items()
        }
        snapshot_table.write(
            materialize(
                snapshot_table.read(segment, target_date).distinct()
            ).withColumns(partition_values)
        )
    recency_rank = row_number().over(
        Window.partitionBy("segment").orderBy(partition_date().desc())
    )
    return (
        snapshot_table.read_all()
        .groupBy(*PARTITION_COLUMNS)
        .agg(count("*").alias("row_count"))
        .withColumns(
            {
                "reloaded": in_segment & partition_date().eqNullSafe(target_date),
                "recency": recency_rank.cast("long"),
            }
        )
        .withColumnRenamed("segment", "domain")
    )


def snapshot_partition_reload(
    spark: SparkSession,
    data: Data,
    *,
    output_dir: str | None = None,
    segment: str = DEFAULT_SEGMENT,
) -> DataFrame:
    """Write the match snapshots to date partitions, reload the segment's latest, and report row counts per partition."""
    root = resolve_output_folder(spark, output_dir, "snapshot_partition_reload")
    get_snapshot_table(spark, root).write(read_table(spark, data, "match_snapshots"))
    return reload_snapshot(spark, root=root, segment=segment)


def match_quality_counts(spark: SparkSession, data: Data) -> DataFrame:
    """Count, per snapshot, the matches with no null columns and those whose products are found in the catalog."""
    snapshots, crawled_products = read_tables(
        spark, data, "match_snapshots", "crawled_products"
    )
    is_complete = expr(
        " AND ".join(f"{name} IS NOT NULL" for name in snapshots.columns)
    )
    matches = snapshots.select(
        "segment",
        partition_date().alias("snapshot_date"),
        "uuid_a",
        "uuid_b",
        is_complete.alias("complete"),
    )
    snapshot_key = ["segment", "snapshot_date"]
    match_counts = (
        flag_known_sides(matches, crawled_products.select("uuid"), "uuid")
        .groupBy(snapshot_key)
        .agg(
            count("*").alias("row_count"),
            count_if("complete").alias("complete_rows"),
            count_if("known_a").alias("side_a_known"),
            expr("count_if(known_a AND known_b) AS both_known"),
        )
    )
    product_uuids = matches.select(
        *snapshot_key, explode(array("uuid_a", "uuid_b")).alias("uuid")
    )
    uuid_counts = product_uuids.groupBy(snapshot_key).agg(
        count_distinct("uuid").alias("distinct_uuids")
    )
    return match_counts.join(uuid_counts, snapshot_key).select(
        *snapshot_key,
        "row_count",
        "complete_rows",
        "distinct_uuids",
        "side_a_known",
        "both_known",
    )


def snapshot_churn(spark: SparkSession, data: Data) -> DataFrame:
    """List each feed's snapshots with the number of pairs added and removed since the previous snapshot."""
    snapshots = read_table(spark, data, "match_snapshots").filter(
        "match_source IS NOT NULL"
    )
    feed_key = ["segment", "match_source"]
    # Collect each pair's dates in one shuffle. Rows with missing keys are not counted, but their dates are still listed.
    snapshot_dates = collect_set_in_domain(partition_date(), distinct_dates(snapshots))
    pair_histories = snapshots.groupBy(*feed_key, *SKU_PAIR_COLUMNS).agg(
        snapshot_dates.alias("dates")
    )
    transition_counts = (
        pair_histories.select("*", posexplode("dates").alias("place", "snapshot_date"))
        .groupBy(*feed_key, "snapshot_date", expr("get(dates, place - 1) AS last_seen"))
        .agg(count_if(expr(HAS_BOTH_KEYS)).alias("pairs"))
    )
    # From here on there is at most one row per feed and pair of dates.
    date_window = Window.partitionBy(feed_key).orderBy(unix_date("snapshot_date"))
    preceding_window = date_window.rangeBetween(Window.unboundedPreceding, -1)
    return (
        transition_counts.withColumn(
            "previous_date", F.max("snapshot_date").over(preceding_window)
        )
        .groupBy(*feed_key, "snapshot_date", "previous_date")
        .agg(
            F.sum("pairs").alias("pairs"),
            expr("sum(if(last_seen = previous_date, pairs, 0)) AS stayed"),
        )
        .withColumn("added", expr("pairs - stayed"))
        .withColumn(
            "removed", lag("pairs", default=0).over(date_window) - col("stayed")
        )
        .drop("stayed")
    )


def flapping_matches(
    spark: SparkSession,
    data: Data,
    *,
    match_sources: Sequence[str] = DEFAULT_MATCH_SOURCES,
) -> DataFrame:
    """Find matches that disappear and reappear across snapshots, and so enter the weekly delta more than once."""
    snapshots = read_table(spark, data, "match_snapshots").filter(
        col("match_source").isin(*match_sources)
    )
    snapshot_calendar = build_snapshot_calendar(snapshots)
    return (
        snapshots.filter(HAS_BOTH_KEYS)
        .join(snapshot_calendar, ["segment", *DATE_PARTS])
        .groupBy("segment", *SKU_PAIR_COLUMNS)
        .agg(
            collect_set_in_domain(
                col("recency"),
                range(1, greatest_value(snapshot_calendar, "recency") + 1),
            ).alias("present"),
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
        )
        .selectExpr(
            "segment",
            *SKU_PAIR_COLUMNS,
            "bigint(size(array_except(present, transform(present, recency -> recency + 1)))) AS spells",
            "bigint(size(present)) AS dates_present",
            "first_date",
            "last_date",
        )
        .filter("spells > 1")
    )


def match_retractions(
    spark: SparkSession,
    data: Data,
    *,
    segment: str = DEFAULT_SEGMENT,
    match_sources: Sequence[str] = DEFAULT_MATCH_SOURCES,
) -> DataFrame:
    """Find matches removed since last week, flagging whether the reversed pair remains or a customer rejected them."""
    snapshots, rejections = read_tables(
        spark, data, "match_snapshots", "match_rejections"
    )
    pairs = compare_latest_snapshots(feed(snapshots, segment, match_sources)).select(
        "*", *canonical_pair(*SKU_PAIR_COLUMNS, "sku")
    )
    # Each window partition has at most two rows: a pair and its reverse.
    either_direction_remains = bool_or("in_newest").over(
        Window.partitionBy("sku_low", "sku_high")
    )
    removed_pairs = pairs.withColumn("mirror_remains", either_direction_remains).filter(
        "NOT in_newest"
    )
    rejected_pairs = product_pairs(rejections).withColumn("rejected", lit(True))
    flagged_pairs = removed_pairs.join(
        rejected_pairs, ["sku_low", "sku_high"], "left"
    ).fillna(False, "rejected")
    return flagged_pairs.select(*SKU_PAIR_COLUMNS, "mirror_remains", "rejected")
