"""Predict which product matches are incorrect, using customer rejections as labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, sort_array

from brandweave.entities.matches import (
    join_on_side,
    build_snapshot_calendar,
    product_pairs,
)
from brandweave.functions.keys import canonical_pair
from brandweave.functions.likeness import spelling_features
from brandweave.learning.cross_fitting import cross_fit, score_with_saved_model
from brandweave.operators.relational import with_group_size
from brandweave.operators.triangles import triangles_per_edge, vertex_degrees
from brandweave.schemas import DATE_PARTS, SKU_PAIR_COLUMNS
from brandweave.sources.tables import Data, read_tables
from brandweave.workspace import materialize, resolve_output_folder

KEY_COLUMNS = ("sku_low", "sku_high")


def learned_rejection_risk(
    spark: SparkSession,
    data: Data,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None
) -> DataFrame:
    """Predict the `risk` of customer rejection for each matched product pair from its match history and brands.

    `label` indicates whether the pair was rejected. If `model_dir` points to the output folder of an earlier run,
    that run's model is used and training is skipped.
    """
    examples = _build_examples(
        *read_tables(spark, data, "match_snapshots", "match_rejections", "product_dim")
    )
    if model_dir:
        scored = score_with_saved_model(
            examples, _build_features(), KEY_COLUMNS, model_dir
        )
    else:
        output_folder = resolve_output_folder(
            spark, output_dir, "learned_rejection_risk"
        )
        scored = cross_fit(
            examples, _build_features(), KEY_COLUMNS, KEY_COLUMNS, output_folder
        )
    return scored.withColumnRenamed("probability", "risk")


def _build_examples(
    snapshots: DataFrame, rejections: DataFrame, product_dim: DataFrame
) -> DataFrame:
    pairs = materialize(
        snapshots.filter("sku_uuid_a != sku_uuid_b")
        .join(build_snapshot_calendar(snapshots), ["segment", *DATE_PARTS])
        .groupBy(*canonical_pair(*SKU_PAIR_COLUMNS, "sku"))
        .agg(
            expr("avg(score) FILTER (WHERE score BETWEEN 0 AND 1) AS score"),
            expr("min(recency) > 1 AS is_gone"),
            expr(
                "bool_or(sku_uuid_a < sku_uuid_b) AND bool_or(sku_uuid_a > sku_uuid_b) AS is_mirrored"
            ),
        )
    )
    listings = product_dim.groupBy(col("uuid_n").alias("sku")).agg(
        F.min("brand").alias("brand"), F.min("product_segment").alias("segment")
    )
    products = (
        vertex_degrees(pairs.select(*KEY_COLUMNS))
        .toDF("sku", "degree")
        .join(listings, "sku", "left")
    )
    pairs = (
        pairs.join(
            triangles_per_edge(pairs.select(*KEY_COLUMNS)), list(KEY_COLUMNS), "left"
        )
        .join(
            product_pairs(rejections).withColumn("label", lit(1)),
            list(KEY_COLUMNS),
            "left",
        )
        .fillna(0, ["triangles", "label"])
    )
    for side in ("low", "high"):
        pairs = join_on_side(pairs, products, "sku", side)
    pairs = materialize(
        pairs.withColumn("brands", sort_array(array("brand_low", "brand_high")))
    )
    return with_group_size(pairs, "brands", "like_matches")


def _build_features() -> dict[str, Column]:
    return {
        **spelling_features("brand_low", "brand_high"),
        "lacks_brand": expr("brand_low IS NULL OR brand_high IS NULL"),
        "crosses_segments": expr("segment_low != segment_high"),
        "rarity_of_brand_pair": expr(
            "if(brand_low != brand_high, 1 / like_matches, 0)"
        ),
        "shares_a_partner": expr("triangles > 0"),
        "unshared_partners": expr("ln(least(degree_low, degree_high) - triangles)"),
        "doubt": expr("1 - score"),
        "is_gone": col("is_gone"),
        "is_mirrored": col("is_mirrored"),
        "share_of_rarer_product": expr("1 / least(degree_low, degree_high)"),
        "share_of_commoner_product": expr("1 / greatest(degree_low, degree_high)"),
        "greater_degree": expr("ln(greatest(degree_low, degree_high))"),
    }
