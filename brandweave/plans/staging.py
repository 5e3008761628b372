"""Stage the inputs of a weekly run: new matches with cleaned brands, and a snapshot of the dictionary."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode

from brandweave.entities.matches import (
    DEFAULT_MATCH_SOURCES,
    DEFAULT_SEGMENT,
    get_added_pairs,
    join_on_both_sides,
    feed,
)
from brandweave.entities.products import filter_by_stores
from brandweave.functions.text import clean_brand
from brandweave.operators.key_filter import KeyFilter
from brandweave.schemas import SKU_PAIR_COLUMNS
from brandweave.sources.files import read_metadata, replace_parquet, write_metadata
from brandweave.sources.tables import Data, Tables, read_tables
from brandweave.workspace import materialize, resolve_output_folder, run_concurrently

STAGING_MARKER = "_STAGED_TABLES"


def stage_match_delta(
    spark: SparkSession,
    data: Data,
    *,
    output_dir: str | None = None,
    segment: str = DEFAULT_SEGMENT,
    match_sources: Sequence[str] = DEFAULT_MATCH_SOURCES,
    stores: Sequence[str] | None = None,
    clean_dictionary: bool = False,
    matches_table: str = "staged_matches",
    dictionary_table: str = "staged_dictionary",
) -> DataFrame:
    """Stage the matches that are new in the latest snapshot, with the cleaned brands of both products.

    Earlier matches are already in the stored clusters, so only the delta needs clustering. `stores` defaults to
    those with a priority. Both staged tables are overwritten in `output_dir`, where downstream jobs find them
    through `load_staged_tables`. If `clean_dictionary` is set, dictionary names are cleaned too, so that brands
    changed by cleaning still join to their dictionary entries.
    """
    if (
        not (matches_table.isidentifier() and dictionary_table.isidentifier())
        or matches_table == dictionary_table
    ):
        raise ValueError("the staged tables need two different plain names")
    snapshots, products, priorities, dictionary = read_tables(
        spark,
        data,
        "match_snapshots",
        "product_dim",
        "store_priorities",
        "crawled_brands",
    )
    added_pairs = materialize(get_added_pairs(feed(snapshots, segment, match_sources)))
    sku_filter = KeyFilter(
        added_pairs.select(explode(array(*SKU_PAIR_COLUMNS)).alias("uuid_n"))
    )
    products = sku_filter.passing(products.filter(col("product_segment") == segment))
    if stores is None:
        products = filter_by_stores(products, "source", priorities)
    else:
        products = products.filter(col("source").isin(*stores))
    brands = products.select(
        col("uuid_n").alias("sku_uuid"), clean_brand("brand").alias("brand")
    ).distinct()
    delta = join_on_both_sides(added_pairs, brands, "sku_uuid")
    if clean_dictionary:
        dictionary = dictionary.withColumn("crawled_name", clean_brand("crawled_name"))

    folder = resolve_output_folder(spark, output_dir, "stage_match_delta")
    locations = {
        "staged_matches": f"{folder}/{matches_table}",
        "crawled_brands": f"{folder}/{dictionary_table}",
    }
    # Clear the previous run's marker so that partially overwritten tables don't look complete if this run fails.
    write_metadata(spark, f"{folder}/{STAGING_MARKER}", {})
    staged_matches, _ = run_concurrently(
        spark,
        partial(replace_parquet, delta, locations["staged_matches"]),
        partial(replace_parquet, dictionary, locations["crawled_brands"]),
    )
    write_metadata(spark, f"{folder}/{STAGING_MARKER}", locations)
    return staged_matches


def load_staged_tables(spark: SparkSession, staging_dir: str, data: Data) -> Tables:
    """Return the input table locations, with the matches and dictionary taken from a completed staging run."""
    locations = read_metadata(spark, f"{staging_dir}/{STAGING_MARKER}")
    if not locations:
        raise FileNotFoundError(f"{staging_dir} holds no finished staging run")
    return Tables.of(data).replacing(**locations)
