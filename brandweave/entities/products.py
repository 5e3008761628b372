"""Products and their brands, from the raw crawl or the warehouse's product dimension."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from brandweave.functions.keys import sku_uuid
from brandweave.functions.text import unquoted
from brandweave.operators.relational import skew_aware_join, first_row_per_key

CATALOG_COLUMNS = ("uuid", "store_name", "brand", "sku", "image_url", "product_url")
LOWEST_PRIORITY = 1 << 62


def get_store_ranks(store_priorities: DataFrame) -> DataFrame:
    """Return one row per in-scope `store_name`, keeping the best (minimum) `priority` among duplicates."""
    return store_priorities.groupBy(col("store").alias("store_name")).agg(
        F.min("priority").alias("priority")
    )


def select_store_priorities(
    store_priorities: DataFrame, stores: Sequence[str]
) -> DataFrame:
    """Return priorities for exactly the given stores, defaulting to `LOWEST_PRIORITY`."""
    stores_df = store_priorities.sparkSession.range(1).select(
        explode(lit(list(stores))).alias("store")
    )
    return (
        stores_df.selectExpr("string(store)")
        .join(store_priorities, "store", "left")
        .fillna(LOWEST_PRIORITY, "priority")
    )


def filter_by_stores(
    df: DataFrame, store_column: str, store_priorities: DataFrame
) -> DataFrame:
    """Keep the rows whose store is in `store_priorities`."""
    return skew_aware_join(
        df,
        store_priorities.select(col("store").alias(store_column)),
        store_column,
        "semi",
    )


def filter_branded_crawls(
    crawled_products: DataFrame, store_priorities: DataFrame
) -> DataFrame:
    """Keep the crawled rows from in-scope stores that have a uuid and a brand, and add `sku_uuid`."""
    in_scope = filter_by_stores(
        crawled_products.dropna(subset=["uuid", "brand"]),
        "store_name",
        store_priorities,
    )
    return in_scope.withColumn("sku_uuid", sku_uuid("uuid"))


def prepare_catalog(
    crawled_products: DataFrame, store_priorities: DataFrame
) -> DataFrame:
    """Deduplicate in-scope branded crawls by product, keeping the row that sorts first so reruns are deterministic."""
    crawls = filter_branded_crawls(crawled_products, store_priorities).select(
        "sku_uuid", *CATALOG_COLUMNS
    )
    return first_row_per_key(
        crawls,
        ["sku_uuid"],
        ["brand", "store_name", "product_url", "image_url", "uuid", "sku"],
    )


def get_product_brands(product_dim: DataFrame) -> DataFrame:
    """Return (`sku_uuid`, `brand`) for each branded product, taking the minimum brand if there are several."""
    branded = product_dim.filter("uuid_n IS NOT NULL AND brand IS NOT NULL")
    return branded.groupBy(col("uuid_n").alias("sku_uuid")).agg(
        F.min("brand").alias("brand")
    )


def get_normalized_product_brands(product_dim: DataFrame) -> DataFrame:
    """Return `get_product_brands` with quotes stripped from each brand, as in the master table."""
    return get_product_brands(product_dim).withColumn("brand", unquoted("brand"))


def get_products_by_brand_name(product_dim: DataFrame) -> DataFrame:
    """Return the distinct (`crawled_name`, `uuid_n`) pairs. A product appears once per spelling it is listed under."""
    return (
        product_dim.select(unquoted("brand").alias("crawled_name"), "uuid_n")
        .dropna()
        .distinct()
    )
