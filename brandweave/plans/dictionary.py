"""Build, normalize and audit the brand dictionary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, isnotnull

from brandweave.entities.dictionary import (
    build_dictionary_from_catalog,
    get_dictionary_names,
    normalize_dictionary,
)
from brandweave.entities.links import get_distinct_brands, normalize_match_brands
from brandweave.entities.products import (
    filter_branded_crawls,
    prepare_catalog,
    get_store_ranks,
)
from brandweave.functions.text import clean_brand, unquoted
from brandweave.operators.relational import skew_aware_join
from brandweave.schemas import URL_COLUMNS
from brandweave.sources.files import replace_parquet
from brandweave.sources.tables import FEED_COLUMNS, Data, read_table, read_tables
from brandweave.workspace import resolve_output_folder


def brand_dictionary_build(
    spark: SparkSession, data: Data, *, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the stored dictionary from the raw crawl, with each brand's stores and preferred example URLs."""
    crawls, priorities = read_tables(
        spark, data, "crawled_products", "store_priorities", without=FEED_COLUMNS
    )
    dictionary = build_dictionary_from_catalog(
        prepare_catalog(crawls, priorities), get_store_ranks(priorities)
    )
    return replace_parquet(
        dictionary,
        f"{resolve_output_folder(spark, output_dir, 'brand_dictionary_build')}/dictionary",
    )


def dictionary_normalize(spark: SparkSession, data: Data) -> DataFrame:
    """Strip quotes from the names in the input dictionary and deduplicate by name."""
    return normalize_dictionary(read_table(spark, data, "crawled_brands"))


def dictionary_new_brands(spark: SparkSession, data: Data) -> DataFrame:
    """Find brands sold by in-scope stores that are missing from the dictionary and therefore from clustering."""
    crawls, priorities, crawled_brands = read_tables(
        spark, data, "crawled_products", "store_priorities", "crawled_brands"
    )
    branded_crawls = filter_branded_crawls(crawls, priorities).withColumn(
        "brand", unquoted("brand")
    )
    unmatched_crawls = skew_aware_join(
        branded_crawls,
        get_dictionary_names(crawled_brands).toDF("brand"),
        "brand",
        "anti",
    )
    return unmatched_crawls.groupBy("brand").agg(
        count_distinct("sku_uuid").alias("products"),
        count_distinct("store_name").alias("stores"),
        F.min("crawled_at").alias("first_seen"),
    )


def dictionary_cleaning_gaps(spark: SparkSession, data: Data) -> DataFrame:
    """Find dictionary names whose matches are dropped because staging cleans them to a name not in the dictionary.

    `products` counts the products with that spelling. Staging with `clean_dictionary` closes these gaps.
    """
    products, crawled_brands = read_tables(spark, data, "product_dim", "crawled_brands")
    dictionary_names = get_dictionary_names(crawled_brands)
    changed_names = (
        products.withColumns(
            {
                "crawled_name": unquoted("brand"),
                "staged_as": unquoted(clean_brand("brand")),
            }
        )
        .filter("crawled_name != staged_as AND uuid_n IS NOT NULL")
        .groupBy("crawled_name", "staged_as")
        .agg(count_distinct("uuid_n").alias("products"))
    )
    return skew_aware_join(
        changed_names.join(dictionary_names, "crawled_name", "semi"),
        dictionary_names.toDF("staged_as"),
        "staged_as",
        "anti",
    )


def matched_brand_attributes(spark: SparkSession, data: Data) -> DataFrame:
    """List the brand names in the staged matches, with the dictionary URLs that would be stored for them."""
    matches, crawled_brands = read_tables(
        spark, data, "staged_matches", "crawled_brands"
    )
    names = get_distinct_brands(normalize_match_brands(matches)).toDF("crawled_name")
    enriched_names = names.join(
        normalize_dictionary(crawled_brands), "crawled_name", "left"
    )
    return enriched_names.select(
        "crawled_name", isnotnull("row_count").alias("in_dictionary"), *URL_COLUMNS
    )
