"""The brand dictionary: the spellings eligible for clustering, with example URLs for curators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, sort_array, struct

from brandweave.functions.keys import nulls_last_sort_key
from brandweave.functions.text import unquoted
from brandweave.operators.key_filter import KeyFilter
from brandweave.operators.relational import skew_aware_join
from brandweave.schemas import BY_MATCH, URL_COLUMNS


def get_dictionary_names(crawled_brands: DataFrame) -> DataFrame:
    """Return the distinct dictionary names, with quotes stripped."""
    return (
        crawled_brands.select(unquoted("crawled_name").alias("crawled_name"))
        .dropna()
        .distinct()
    )


def normalize_dictionary(crawled_brands: DataFrame) -> DataFrame:
    """Deduplicate by unquoted name, keeping the URLs of the row that sorts first and adding `row_count`."""
    return (
        crawled_brands.filter("crawled_name IS NOT NULL")
        .groupBy(unquoted("crawled_name").alias("crawled_name"))
        .agg(
            F.min(nulls_last_sort_key(*URL_COLUMNS)).alias("chosen"),
            count("*").alias("row_count"),
        )
        .select(
            "crawled_name",
            *(f"chosen.{url_col}" for url_col in URL_COLUMNS),
            "row_count",
        )
    )


def get_dictionary_entries(
    crawled_brands: DataFrame, name_filter: KeyFilter
) -> DataFrame:
    """Return the `normalize_dictionary` rows that pass `name_filter`, filtering before the shuffle."""
    return normalize_dictionary(
        name_filter.passing(
            crawled_brands.withColumn("crawled_name", unquoted("crawled_name"))
        )
    )


def build_dictionary_from_catalog(
    catalog: DataFrame, store_ranks: DataFrame
) -> DataFrame:
    """Return each brand in a prepared catalog with its stores and example URLs from its two top-ranked stores."""
    per_store = catalog.groupBy("brand", "store_name").agg(
        F.min(nulls_last_sort_key("product_url", "image_url")).alias("page")
    )
    # The collected lists are bounded by the number of in-scope stores, regardless of the brand's product count.
    per_brand = (
        skew_aware_join(per_store, store_ranks, "store_name")
        .groupBy("brand")
        .agg(
            sort_array(collect_list("store_name")).alias("store_list"),
            sort_array(collect_list(struct("priority", "page"))).alias("examples"),
        )
    )
    return per_brand.selectExpr(
        "brand AS crawled_name",
        "store_list",
        "examples[0].page.product_url AS product_url_1",
        "examples[0].page.image_url AS image_url_1",
        "get(examples, 1).page.product_url AS product_url_2",
    )


def get_unmatched_names(crawled_brands: DataFrame, master: DataFrame) -> DataFrame:
    """Return the dictionary names not yet clustered by a match, which are the candidates for clustering by spelling."""
    matched = master.filter(col("source") == BY_MATCH).select("crawled_name").distinct()
    return get_dictionary_names(crawled_brands).join(matched, "crawled_name", "anti")
