"""Compute approximate statistics for the match tables using fixed-size sketches."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from brandweave.entities.links import BRAND_COLUMNS
from brandweave.entities.matches import HAS_BOTH_KEYS
from brandweave.functions.dates import partition_date
from brandweave.schemas import SKU_PAIR_COLUMNS, build_schema, texts
from brandweave.sources.tables import (
    PARTITION_COLUMNS,
    Data,
    read_table,
    read_unseen_files,
)
from brandweave.sources.versions import IncrementalTable
from brandweave.workspace import materialize, resolve_output_folder, run_concurrently

# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
SKETCH_BITS = 14
SKETCH_SCHEMA = build_schema(
    **texts(*PARTITION_COLUMNS), products=BinaryType(), pairs=BinaryType()
)

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 1000


def get_sketch_table(spark: SparkSession, output_dir: str) -> IncrementalTable:
    """Return the per-snapshot sketch table for `approx_snapshot_cardinality`. Each increment holds sketches of new rows."""

    def merge_sketches(df: DataFrame) -> DataFrame:
        return df.groupBy(*PARTITION_COLUMNS).agg(
            *(hll_union_agg(name).alias(name) for name in ("products", "pairs"))
        )

    return IncrementalTable(
        spark, f"{output_dir}/sketches", SKETCH_SCHEMA, merge_sketches
    )


def approx_snapshot_cardinality(
    spark: SparkSession, data: Data, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct products and pairs per snapshot, and cumulative distinct pairs per segment.

    Later runs with the same `output_dir` read only new or modified Parquet files and merge their rows into each date's
    sketches, so a snapshot may arrive in parts. Other source types are read in full, which is safe because sketch
    updates are idempotent. Rows cannot be removed from a sketch; to exclude them, start with a new `output_dir`.
    """
    table = get_sketch_table(
        spark, resolve_output_folder(spark, output_dir, "approx_snapshot_cardinality")
    )
    version = table.changes.next_version()
    processed_files = (
        table.changes.facts(version - 1).get("files", []) if version else []
    )
    new_matches, files = read_unseen_files(
        spark, data, "match_snapshots", processed_files
    )

    def build_sketch(*columns: str) -> Column:
        return hll_sketch_agg(xxhash64(*columns), SKETCH_BITS)

    sketches = (
        new_matches.filter(HAS_BOTH_KEYS)
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            hll_union(*map(build_sketch, SKU_PAIR_COLUMNS)).alias("products"),
            build_sketch(*SKU_PAIR_COLUMNS).alias("pairs"),
        )
    )
    table.append(version, sketches, files=files)
    cumulative_sketch = hll_union_agg("pairs").over(
        Window.partitionBy("segment").orderBy(partition_date())
    )
    return table.read().select(
        "segment",
        partition_date().alias("snapshot_date"),
        hll_sketch_estimate("products").alias("products"),
        hll_sketch_estimate("pairs").alias("pairs"),
        hll_sketch_estimate(cumulative_sketch).alias("pairs_to_date"),
    )


def approx_score_quantiles(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of the match scores for each store pair."""
    store_columns = ("base_source_store", "comp_source_store")
    scored_matches = (
        read_table(spark, data, "match_snapshots")
        .filter("score BETWEEN 0 AND 1")
        .dropna(subset=store_columns)
    )
    quantiles = percentile_approx("score", [0.05, 0.5, 0.95], QUANTILE_ACCURACY)
    return (
        scored_matches.groupBy(*store_columns)
        .agg(count("*").alias("row_count"), quantiles.alias("quantiles"))
        .selectExpr(
            *store_columns,
            "row_count",
            "quantiles[0] AS p05",
            "quantiles[1] AS p50",
            "quantiles[2] AS p95",
        )
    )


def approx_heavy_brands(
    spark: SparkSession, data: Data, *, min_share: float = 0.002
) -> DataFrame:
    """Find the heavy hitters that skew the graph: brands with at least `min_share` of the mentions in staged matches.

    A frequent-items summary of 2 / `min_share` entries has no false negatives. Only these candidates are then
    counted, so the long tail of rare brands is never shuffled.
    """
    mentions = (
        read_table(spark, data, "staged_matches")
        .select(explode(array(*BRAND_COLUMNS)).alias("brand"))
        .dropna()
    )
    frequent_items = mentions.freqItems(["brand"], min_share / 2).select(
        explode("brand_freqItems").alias("brand")
    )
    candidates, total_mentions = run_concurrently(
        spark, partial(materialize, frequent_items), mentions.count
    )
    counts = (
        mentions.join(candidates, "brand", "semi")
        .groupBy("brand")
        .agg(count("*").alias("mentions"))
    )
    return counts.filter(try_divide("mentions", lit(total_mentions)) >= min_share)
