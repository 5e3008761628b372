"""Jobs that load the crawled catalog, deduplicate it by product and export extracts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from brandweave.entities.matches import flag_known_sides, product_pairs
from brandweave.entities.products import CATALOG_COLUMNS, prepare_catalog
from brandweave.functions.keys import explode_both_directions, sku_uuid
from brandweave.functions.text import clean_brand
from brandweave.operators.relational import (
    skew_aware_join,
    first_row_per_key,
    with_group_size,
)
from brandweave.schemas import build_schema, texts
from brandweave.sources.files import replace_parquet
from brandweave.sources.tables import FEED_COLUMNS, Data, read_table, read_tables
from brandweave.sources.text_formats import read_csv, replace_csv
from brandweave.workspace import materialize, resolve_output_folder, run_concurrently

CATALOG_CSV_SCHEMA = build_schema(**texts(*CATALOG_COLUMNS))


def load_catalog_csv(
    spark: SparkSession,
    *,
    csv_dir: str,
    output_dir: str | None = None,
    catalog_table: str | None = None,
) -> DataFrame:
    """Load a crawl from CSV files with headers into a Parquet table, leaving text unchanged and adding the product key.

    If `catalog_table` is set, the result is also registered in the Spark catalog under that name.
    """
    crawls = read_csv(spark, csv_dir, CATALOG_CSV_SCHEMA)
    folder = resolve_output_folder(spark, output_dir, "load_catalog_csv")
    return replace_parquet(
        crawls.withColumn("sku_uuid", sku_uuid("uuid")),
        f"{folder}/catalog",
        catalog_table,
    )


def catalog_prepare(spark: SparkSession, data: Data) -> DataFrame:
    """Deduplicate the raw crawl to one branded row per product for the stores in scope."""
    return prepare_catalog(
        *read_tables(
            spark, data, "crawled_products", "store_priorities", without=FEED_COLUMNS
        )
    )


def brand_text_clean(spark: SparkSession, data: Data) -> DataFrame:
    """Report the cleaned value of each raw brand in the crawl, and the number of spellings that map to that value."""
    crawls = read_table(spark, data, "crawled_products", without=FEED_COLUMNS).filter(
        "brand IS NOT NULL"
    )
    brands = crawls.groupBy("brand").agg(
        clean_brand("brand").alias("clean_brand"), count("*").alias("row_count")
    )
    return with_group_size(materialize(brands), "clean_brand", "spellings")


def matched_extract_job(
    spark: SparkSession, data: Data, *, output_dir: str | None = None
) -> DataFrame:
    """Export a referentially consistent CSV extract of the products in the match deltas and the matches between them.

    Returns the products with their counts of kept and dropped matches. A match is dropped when its other product is
    missing from the catalog.
    """
    crawls, match_deltas = read_tables(
        spark, data, "crawled_products", "match_deltas", without=["crawled_at"]
    )
    flagged = flag_known_sides(match_deltas, crawls.select("uuid"), "uuid")
    flagged = materialize(
        flagged.selectExpr(*match_deltas.columns, "known_a AND known_b AS kept")
    )
    match_counts = (
        flagged.selectExpr(
            "explode(array_distinct(array(uuid_a, uuid_b))) AS uuid", "kept"
        )
        .groupBy("uuid")
        .agg(
            expr("count_if(kept) AS kept_matches"),
            expr("count_if(NOT kept) AS dropped_matches"),
        )
    )
    products = first_row_per_key(
        crawls.select(*CATALOG_COLUMNS), ["uuid"], CATALOG_COLUMNS[1:]
    )
    extract = materialize(products.join(match_counts, "uuid"))

    folder = resolve_output_folder(spark, output_dir, "matched_extract_job")
    run_concurrently(
        spark,
        partial(replace_csv, extract.select(*CATALOG_COLUMNS), f"{folder}/catalog"),
        partial(replace_csv, flagged.filter("kept").drop("kept"), f"{folder}/matches"),
    )
    return extract


def missing_brand_fill(spark: SparkSession, data: Data) -> DataFrame:
    """Propose a brand for each product missing one, using the most frequent brand among its matched products."""
    product_dim, snapshots = read_tables(spark, data, "product_dim", "match_snapshots")
    products = (
        product_dim.filter("uuid_n IS NOT NULL")
        .groupBy("uuid_n")
        .agg(F.min("brand").alias("brand"))
    )
    pairs = product_pairs(snapshots).select(
        explode_both_directions("sku_low", "sku_high", ("sku_uuid", "voter"))
    )
    unbranded_pairs = skew_aware_join(
        pairs,
        products.filter("brand IS NULL").toDF("sku_uuid", "brand"),
        "sku_uuid",
        "semi",
    )
    candidate_brands = skew_aware_join(
        unbranded_pairs,
        products.filter("brand IS NOT NULL").toDF("voter", "brand"),
        "voter",
    )
    return (
        candidate_brands.groupBy("sku_uuid", "brand")
        .agg(count("*").alias("votes"))
        .groupBy("sku_uuid")
        .agg(
            expr("min(struct(-votes, brand, votes)) AS winner"),
            F.sum("votes").alias("voters"),
        )
        .select("sku_uuid", "winner.brand", "winner.votes", "voters")
    )
