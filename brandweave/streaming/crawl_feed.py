"""Streaming jobs over crawled product pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    max_by,
    min_by,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType

from brandweave.entities.products import get_store_ranks
from brandweave.functions.keys import UUID_SEPARATOR, nulls_last_sort_key, sku_uuid
from brandweave.schemas import TEXT, TIME, build_schema, texts
from brandweave.sources.tables import Data, read_table, stream_table
from brandweave.sources.versions import IncrementalTable
from brandweave.streaming.runner import BATCH_BYTES, make_upsert_reducer, update_table
from brandweave.workspace import resolve_output_folder


def get_dictionary_table(spark: SparkSession, output_dir: str) -> IncrementalTable:
    """Return the dictionary table maintained by `stream_brand_dictionary`."""
    schema = build_schema(
        crawled_name=TEXT,
        store_list=ArrayType(TEXT),
        product_url_1=TEXT,
        image_url_1=TEXT,
        last_seen=TIME,
    )
    return IncrementalTable(
        spark, f"{output_dir}/dictionary", schema, make_upsert_reducer("crawled_name")
    )


def get_label_table(spark: SparkSession, output_dir: str) -> IncrementalTable:
    """Return the table of first and last seen times per product and brand, maintained by `stream_brand_relabels`."""
    schema = build_schema(**texts("sku_uuid", "brand"), first_seen=TIME, last_seen=TIME)
    return IncrementalTable(
        spark,
        f"{output_dir}/product_labels",
        schema,
        make_upsert_reducer("sku_uuid", "brand"),
    )


def stream_brand_dictionary(
    spark: SparkSession,
    data: Data,
    *,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain a dictionary of crawled brands, with each brand's stores and an example from its top-priority store."""
    store_ranks = get_store_ranks(read_table(spark, data, "store_priorities"))
    brands = (
        stream_table(spark, data, "crawled_products", batch_bytes)
        .filter("brand IS NOT NULL")
        .join(store_ranks, "store_name")
        .groupBy(col("brand").alias("crawled_name"))
        .agg(
            sort_array(collect_set("store_name")).alias("store_list"),
            F.min(nulls_last_sort_key("priority", "product_url", "image_url")).alias(
                "example"
            ),
            F.max("crawled_at").alias("last_seen"),
        )
        .withColumns(
            {
                "product_url_1": col("example.product_url"),
                "image_url_1": col("example.image_url"),
            }
        )
        .drop("example")
    )
    folder = resolve_output_folder(spark, output_dir, "stream_brand_dictionary")
    return update_table(
        brands, get_dictionary_table(spark, folder), folder, poll_seconds
    )


def stream_brand_relabels(
    spark: SparkSession,
    data: Data,
    *,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Track products whose brand text changes between crawls, which affects the links derived from their matches.

    State is one small row per product and brand, so row size stays bounded however many brands a product has.
    """
    labels = (
        stream_table(spark, data, "crawled_products", batch_bytes)
        .filter("brand IS NOT NULL AND crawled_at IS NOT NULL")
        .filter(col("uuid").contains(UUID_SEPARATOR))
        .groupBy(sku_uuid("uuid").alias("sku_uuid"), "brand")
        .agg(
            F.min("crawled_at").alias("first_seen"),
            F.max("crawled_at").alias("last_seen"),
        )
    )
    folder = resolve_output_folder(spark, output_dir, "stream_brand_relabels")
    return (
        update_table(labels, get_label_table(spark, folder), folder, poll_seconds)
        .groupBy("sku_uuid")
        .agg(
            count("*").alias("brands"),
            min_by("brand", struct("first_seen", "brand")).alias("first_brand"),
            max_by("brand", struct("last_seen", "brand")).alias("current_brand"),
            F.max("last_seen").alias("last_seen"),
        )
        .filter("brands > 1")
    )
