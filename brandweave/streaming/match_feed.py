"""Streaming jobs over delivered product matches."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    lit,
    pmod,
)

from brandweave.entities.links import BRAND_COLUMNS
from brandweave.entities.matches import (
    HAS_BOTH_KEYS,
    join_on_both_sides,
    newest_per_segment,
)
from brandweave.entities.products import get_product_brands
from brandweave.functions.dates import partition_date, to_utc_date
from brandweave.functions.keys import canonical_pair
from brandweave.schemas import DATE, LONG, SKU_PAIR_COLUMNS, TIME, build_schema, texts
from brandweave.sources.keyed import look_up, store_by_key
from brandweave.sources.tables import Data, read_table, stream_table
from brandweave.sources.versions import IncrementalTable
from brandweave.streaming.runner import (
    BATCH_BYTES,
    append_to_folder,
    deduplicate_stream,
    make_upsert_reducer,
    update_table,
)
from brandweave.workspace import materialize, resolve_output_folder

VOLUME_KEY = ("match_day", "segment", "base_source_store")

# To limit join skew, each pair's matches are salted across this many buckets and its reports are replicated to each.
NUM_SALT_BUCKETS = 8


def get_edge_table(spark: SparkSession, output_dir: str) -> IncrementalTable:
    """Return the edge table maintained by `stream_brand_pair_counts`. Its deltas hold count increments."""
    schema = build_schema(
        **texts("brand_low", "brand_high"), product_pairs=LONG, last_matched_at=TIME
    )
    return IncrementalTable(
        spark,
        f"{output_dir}/brand_edges",
        schema,
        lambda rows: _aggregate_pair_stats(rows, "brand"),
    )


def get_volume_table(spark: SparkSession, output_dir: str) -> IncrementalTable:
    """Return the table of daily counts maintained by `stream_match_volume`."""
    schema = build_schema(
        match_day=DATE,
        **texts(*VOLUME_KEY[1:]),
        row_count=LONG,
        late_rows=LONG,
        keyless_rows=LONG,
    )
    return IncrementalTable(
        spark, f"{output_dir}/match_volume", schema, make_upsert_reducer(*VOLUME_KEY)
    )


def stream_new_pairs(
    spark: SparkSession,
    data: Data,
    *,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Deduplicate incoming pairs and append those missing from their segment's latest snapshot to `new_pairs`."""
    key = ["segment", *SKU_PAIR_COLUMNS]
    known_pairs = store_by_key(
        newest_per_segment(read_table(spark, data, "match_snapshots"))
        .select(key)
        .distinct(),
        key,
    )
    incoming_pairs = (
        stream_table(spark, data, "match_deltas", batch_bytes)
        .filter(HAS_BOTH_KEYS)
        .select(key)
    )

    def drop_known_pairs(batch: DataFrame) -> DataFrame:
        return batch.join(look_up(known_pairs, batch), key, "anti")

    folder = resolve_output_folder(spark, output_dir, "stream_new_pairs")
    return append_to_folder(
        deduplicate_stream(incoming_pairs),
        "new_pairs",
        folder,
        poll_seconds,
        drop_known_pairs,
    )


def stream_brand_pair_counts(
    spark: SparkSession,
    data: Data,
    *,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain the distinct product pair count and the latest match time of each brand edge."""
    brands = store_by_key(
        get_product_brands(read_table(spark, data, "product_dim")), ["sku_uuid"]
    )
    matches = stream_table(spark, data, "match_deltas", batch_bytes).filter(
        HAS_BOTH_KEYS
    )
    matches = matches.select(
        *canonical_pair(*SKU_PAIR_COLUMNS, "sku"),
        col("matched_at").alias("last_matched_at"),
    )
    # Only a pair's first occurrence increments the count, but any occurrence can advance the timestamp.
    distinct_pairs = deduplicate_stream(matches.drop("last_matched_at")).withColumn(
        "product_pairs", lit(1)
    )
    events = distinct_pairs.unionByName(
        matches.withColumn("product_pairs", lit(0)), allowMissingColumns=True
    )

    folder = resolve_output_folder(spark, output_dir, "stream_brand_pair_counts")
    edges = get_edge_table(spark, folder)

    def write_batch(version: int, batch: DataFrame) -> None:
        pairs = _aggregate_pair_stats(batch, "sku").withColumnsRenamed(
            dict(zip(("sku_low", "sku_high"), SKU_PAIR_COLUMNS))
        )
        sku_brands = materialize(
            look_up(
                brands,
                batch.selectExpr("explode(array(sku_low, sku_high)) AS sku_uuid"),
            )
        )
        enriched = join_on_both_sides(pairs, sku_brands, "sku_uuid").select(
            "*", *canonical_pair(*BRAND_COLUMNS, "brand")
        )
        edges.append(version, _aggregate_pair_stats(enriched, "brand"))

    return update_table(events, edges, folder, poll_seconds, write_batch)


def stream_match_volume(
    spark: SparkSession,
    data: Data,
    *,
    output_dir: str | None = None,
    late_after_days: int = 7,
    batch_bytes: int = BATCH_BYTES,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Count matches per day, segment and store, including how many arrived late or with missing keys."""
    volume = (
        stream_table(spark, data, "match_deltas", batch_bytes)
        .filter("matched_at IS NOT NULL AND base_source_store IS NOT NULL")
        .withColumn("match_day", to_utc_date("matched_at"))
        .groupBy(*VOLUME_KEY)
        .agg(
            count("*").alias("row_count"),
            count_if(datediff(partition_date(), "match_day") > late_after_days).alias(
                "late_rows"
            ),
            count_if(~expr(HAS_BOTH_KEYS)).alias("keyless_rows"),
        )
    )
    folder = resolve_output_folder(spark, output_dir, "stream_match_volume")
    return update_table(volume, get_volume_table(spark, folder), folder, poll_seconds)


def stream_rejected_matches(
    spark: SparkSession,
    data: Data,
    *,
    output_dir: str | None = None,
    within_hours: int = 336,
    batch_bytes: int = BATCH_BYTES,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append to `rejected_matches` each match that a customer rejects within `within_hours` of `matched_at`.

    Either side of the stream-stream join may arrive first. State is retained indefinitely, so late data is included.
    """

    def read_deduplicated_stream(
        table: str, time_column: str, *columns: str
    ) -> DataFrame:
        rows = (
            stream_table(spark, data, table, batch_bytes)
            .select(*columns, *SKU_PAIR_COLUMNS, time_column)
            .dropna()
        )
        return deduplicate_stream(rows).select(
            "*", *canonical_pair(*SKU_PAIR_COLUMNS, "sku")
        )

    matches = read_deduplicated_stream("match_deltas", "matched_at").withColumn(
        "salt", pmod(F.hash("matched_at"), NUM_SALT_BUCKETS)
    )
    reports = read_deduplicated_stream(
        "match_rejections", "reported_at", "report_id"
    ).drop(*SKU_PAIR_COLUMNS)
    reports = reports.withColumn("salt", explode(lit(list(range(NUM_SALT_BUCKETS)))))
    in_window = col("reported_at").between(
        col("matched_at"), col("matched_at") + timedelta(hours=within_hours)
    )
    rejected_matches = matches.join(reports, ["sku_low", "sku_high", "salt"]).filter(
        in_window
    )
    rejected_matches = rejected_matches.select(
        "report_id", *SKU_PAIR_COLUMNS, "matched_at", "reported_at"
    )
    folder = resolve_output_folder(spark, output_dir, "stream_rejected_matches")
    return append_to_folder(rejected_matches, "rejected_matches", folder, poll_seconds)


def _aggregate_pair_stats(rows: DataFrame, prefix: str) -> DataFrame:
    """Group by `<prefix>_low` and `<prefix>_high`, summing the pair counts and taking the latest match time."""
    return rows.groupBy(f"{prefix}_low", f"{prefix}_high").agg(
        F.sum("product_pairs").alias("product_pairs"),
        F.max("last_matched_at").alias("last_matched_at"),
    )
