"""Predict whether two matched spellings refer to the same brand, using curated standard names as labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, expr, log

from brandweave.entities.links import build_weighted_links, normalize_match_brands
from brandweave.entities.master import get_curated_standard_names
from brandweave.entities.matches import join_on_side
from brandweave.functions.likeness import spelling_features
from brandweave.learning.cross_fitting import cross_fit, score_with_saved_model
from brandweave.sources.tables import Data, read_tables
from brandweave.workspace import materialize, resolve_output_folder

KEY_COLUMNS = ("brand_low", "brand_high")


def learned_same_brand(
    spark: SparkSession,
    data: Data,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None
) -> DataFrame:
    """Score each brand link in the staged matches by the probability that both spellings refer to the same brand.

    `label` indicates whether both have the same curated standard name. If `model_dir` points to the output folder
    of an earlier run, that run's model is used and training is skipped.
    """
    examples = _build_examples(
        *read_tables(spark, data, "staged_matches", "brand_master")
    )
    if model_dir:
        return score_with_saved_model(
            examples, _build_features(), KEY_COLUMNS, model_dir
        )
    return cross_fit(
        examples,
        _build_features(),
        KEY_COLUMNS,
        KEY_COLUMNS,
        resolve_output_folder(spark, output_dir, "learned_same_brand"),
    )


def _build_examples(matches: DataFrame, master: DataFrame) -> DataFrame:
    links = materialize(build_weighted_links(normalize_match_brands(matches)))
    brands = (
        links.select(explode(array(*KEY_COLUMNS)).alias("brand"), "product_pairs")
        .groupBy("brand")
        .agg(count("*").alias("degree"), F.sum("product_pairs").alias("matches"))
        .join(
            get_curated_standard_names(master).toDF("brand", "standard"),
            "brand",
            "left",
        )
    )
    for side in ("low", "high"):
        links = join_on_side(links, brands, "brand", side)
    return links.withColumn("label", expr("int(standard_low = standard_high)"))


def _build_features() -> dict[str, Column]:
    return {
        **spelling_features(*KEY_COLUMNS),
        "product_pairs": log("product_pairs"),
        "lesser_degree": expr("ln(least(degree_low, degree_high))"),
        "greater_degree": expr("ln(greatest(degree_low, degree_high))"),
        "share_of_rarer_brand": expr(
            "product_pairs / least(matches_low, matches_high)"
        ),
        "share_of_commoner_brand": expr(
            "product_pairs / greatest(matches_low, matches_high)"
        ),
    }
