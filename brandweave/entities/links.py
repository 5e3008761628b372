"""Links between brand spellings, derived from product matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, expr, inline

from brandweave.entities.matches import join_on_both_sides, product_pairs
from brandweave.functions.keys import explode_both_directions, canonical_pair
from brandweave.functions.text import unquoted
from brandweave.operators.relational import skew_aware_join
from brandweave.schemas import SKU_PAIR_COLUMNS
from brandweave.workspace import materialize

BRAND_COLUMNS = ("brand_a", "brand_b")
HAS_BOTH_BRANDS = "brand_a IS NOT NULL AND brand_b IS NOT NULL"


def normalize_match_brands(matches: DataFrame) -> DataFrame:
    """Drop matches with a null brand and strip quotes, consistent with the dictionary and the master table."""
    return matches.filter(HAS_BOTH_BRANDS).withColumns(
        {brand_col: unquoted(brand_col) for brand_col in BRAND_COLUMNS}
    )


def get_distinct_brands(matches: DataFrame) -> DataFrame:
    """Return the distinct non-null values of `brand_a` and `brand_b` as `brand`."""
    return (
        matches.select(explode(array(*BRAND_COLUMNS)).alias("brand"))
        .dropna()
        .distinct()
    )


def build_brand_links(matches: DataFrame) -> DataFrame:
    """Return the distinct unordered pairs (`brand_low`, `brand_high`) of different brands linked by a match."""
    return (
        matches.filter("brand_a != brand_b")
        .select(*canonical_pair(*BRAND_COLUMNS, "brand"))
        .distinct()
    )


def build_weighted_links(matches: DataFrame) -> DataFrame:
    """Return the `build_brand_links` pairs with `product_pairs`, the number of distinct product pairs per link."""
    pairs = matches.filter("brand_a != brand_b").select(
        *canonical_pair(*BRAND_COLUMNS, "brand"),
        *canonical_pair(*SKU_PAIR_COLUMNS, "sku"),
    )
    return (
        pairs.distinct()
        .groupBy("brand_low", "brand_high")
        .agg(count("*").alias("product_pairs"))
    )


def build_dictionary_links(
    matches: DataFrame, dictionary_names: DataFrame
) -> DataFrame:
    """Return the distinct (`brand_a`, `brand_b`) links where both brands are in `dictionary_names`."""
    links = build_brand_links(normalize_match_brands(matches)).toDF(*BRAND_COLUMNS)
    return join_on_both_sides(
        links, dictionary_names.selectExpr("crawled_name AS brand"), "brand", "semi"
    )


def compute_symmetric_pair_weights(matches: DataFrame, brands: DataFrame) -> DataFrame:
    """Count the distinct product pairs per (`brand_a`, `brand_b`) as `weight`, including reversed pairs.

    A match within one brand therefore counts twice, and a product matched with itself counts once.
    """
    branded_pairs = join_on_both_sides(
        product_pairs(matches).toDF(*SKU_PAIR_COLUMNS), brands, "sku_uuid"
    )
    directed_pairs = branded_pairs.select(
        explode_both_directions(*BRAND_COLUMNS, BRAND_COLUMNS),
        expr("if(sku_uuid_a = sku_uuid_b, 1, 2) AS halves"),
    )
    return directed_pairs.groupBy(*BRAND_COLUMNS).agg(
        expr("sum(halves) DIV 2 AS weight")
    )


def build_links_via_products(
    matches: DataFrame, listings: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return links connecting all brands of each matched product pair, along with those products' listings.

    `listings` has the product `key` and a `brand`, and may list a product under many brands. Each product's minimum
    brand is its representative. Linking the two representatives, and every other brand to its own representative,
    gives the same connected components as a cross join of the two products' brands.
    """
    representatives = listings.groupBy(key).agg(F.min("brand").alias("brand"))
    pairs = materialize(
        join_on_both_sides(
            matches.select(f"{key}_a", f"{key}_b").distinct(), representatives, key
        )
    )
    endpoints = array(
        *(
            expr(f"struct({key}_{side} AS {key}, brand_{side} AS leader)")
            for side in "ab"
        )
    )
    matched_listings = skew_aware_join(
        listings, pairs.select(inline(endpoints)).distinct(), key
    )
    return pairs.select(*BRAND_COLUMNS).union(
        matched_listings.select("brand", "leader")
    ), matched_listings.drop("leader")
