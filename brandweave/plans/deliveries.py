"""Validate match deltas and report why valid matches may still produce no brand link."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from brandweave.entities.dictionary import get_dictionary_names
from brandweave.entities.matches import join_on_both_sides
from brandweave.functions.keys import sku_uuid
from brandweave.functions.text import plain_decimal, unquoted
from brandweave.operators.relational import skew_aware_join
from brandweave.schemas import SKU_PAIR_COLUMNS
from brandweave.sources.files import replace_parquet
from brandweave.sources.tables import PARTITION_COLUMNS, Data, read_table, read_tables
from brandweave.workspace import resolve_output_folder, run_concurrently

MATCH_KEY_COLUMNS = ("uuid_a", "uuid_b", *SKU_PAIR_COLUMNS)


def match_delta_validate(
    spark: SparkSession, data: Data, *, output_dir: str | None = None
) -> DataFrame:
    """Validate the keys and score of each match delta row, recording the result in `verdict`.

    Valid rows are written to `valid_matches` with a numeric score, partitioned by segment and date. Invalid rows are
    written to `quarantine` with their original values and their verdict.
    """
    score = when(plain_decimal("score") <= 1, plain_decimal("score"))
    verdict = (
        when(
            expr(" OR ".join(f"coalesce({key}, '') = ''" for key in MATCH_KEY_COLUMNS)),
            "missing_key",
        )
        .when(
            (sku_uuid("uuid_a") != col("sku_uuid_a"))
            | (sku_uuid("uuid_b") != col("sku_uuid_b")),
            "key_mismatch",
        )
        .when(score.isNull(), "bad_score")
        .otherwise("ok")
    )
    classified_matches = read_table(spark, data, "match_deltas").withColumn(
        "verdict", verdict
    )
    typed_matches = classified_matches.withColumn("score", score)

    folder = resolve_output_folder(spark, output_dir, "match_delta_validate")
    valid_matches = (
        typed_matches.filter("verdict = 'ok'")
        .drop("verdict")
        .hint("rebalance", *PARTITION_COLUMNS)
    )
    run_concurrently(
        spark,
        partial(
            valid_matches.write.mode("overwrite")
            .partitionBy(*PARTITION_COLUMNS)
            .parquet,
            f"{folder}/valid_matches",
        ),
        partial(
            replace_parquet,
            classified_matches.filter("verdict != 'ok'"),
            f"{folder}/quarantine",
        ),
    )
    return typed_matches.select(*MATCH_KEY_COLUMNS, "score", "verdict")


def delta_loss_funnel(spark: SparkSession, data: Data) -> DataFrame:
    """Count, per segment, the delta pairs that produce a brand link and those dropped at each funnel stage."""
    deltas, products, priorities, crawled_brands = read_tables(
        spark, data, "match_deltas", "product_dim", "store_priorities", "crawled_brands"
    )
    listings = _group_listings_by_product(
        products, priorities, get_dictionary_names(crawled_brands)
    )
    enriched_pairs = join_on_both_sides(
        deltas.select("segment", *SKU_PAIR_COLUMNS).distinct(),
        listings,
        "sku_uuid",
        "left",
    )
    enriched_pairs = enriched_pairs.withColumns(
        {side: try_element_at(f"listings_{side}", "segment") for side in "ab"}
    )
    outcome = expr(
        """CASE WHEN listings_a IS NULL OR listings_b IS NULL THEN 'unknown_product'
                WHEN a IS NULL OR b IS NULL THEN 'out_of_scope'
                WHEN a.brand IS NULL OR b.brand IS NULL THEN 'no_brand'
                WHEN a.in_dictionary IS NULL OR b.in_dictionary IS NULL THEN 'not_in_dictionary'
                WHEN a.brand = b.brand THEN 'same_brand'
                ELSE 'edge' END"""
    )
    return enriched_pairs.groupBy("segment", outcome.alias("outcome")).agg(
        count("*").alias("pairs")
    )


def _group_listings_by_product(
    products: DataFrame, priorities: DataFrame, dictionary_names: DataFrame
) -> DataFrame:
    """Return each `sku_uuid` with a `listings` map from in-scope segment to (`brand`, `in_dictionary`).

    A single row per product covers every funnel stage, so the matches are shuffled only once per side.
    """
    stores = priorities.selectExpr("store AS source", "true AS in_scope").distinct()
    brands = (
        skew_aware_join(products.filter("uuid_n IS NOT NULL"), stores, "source", "left")
        .groupBy(
            col("uuid_n").alias("sku_uuid"),
            expr("if(in_scope, product_segment, NULL) AS segment"),
        )
        .agg(unquoted(F.min("brand")).alias("brand"))
    )
    flagged_brands = skew_aware_join(
        brands,
        dictionary_names.selectExpr("crawled_name AS brand", "true AS in_dictionary"),
        "brand",
        "left",
    )
    map_entry = when(
        isnotnull("segment"), struct("segment", struct("brand", "in_dictionary"))
    )
    return flagged_brands.groupBy("sku_uuid").agg(
        map_from_entries(collect_list(map_entry)).alias("listings")
    )
