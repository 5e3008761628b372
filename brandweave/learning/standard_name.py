"""Predict which spelling in a cluster is the brand's standard name, using curated standard names as labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    initcap,
    length,
    log,
    log1p,
    size,
    try_divide,
)

from brandweave.entities.master import (
    get_curated_standard_names,
    get_distinct_cluster_members,
)
from brandweave.entities.products import get_products_by_brand_name
from brandweave.functions.text import clean_brand, to_lower_alphanumeric, words
from brandweave.learning.cross_fitting import cross_fit, score_with_saved_model
from brandweave.operators.relational import skew_aware_join, with_group_size
from brandweave.sources.tables import Data, read_tables
from brandweave.workspace import materialize, resolve_output_folder

KEY_COLUMNS = ("crawled_name", "cluster_id")


def learned_standard_name(
    spark: SparkSession,
    data: Data,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None
) -> DataFrame:
    """Score each name in a match cluster by the probability that curators would choose it as the standard name.

    `label` indicates whether they did. Folds are grouped by cluster. If `model_dir` points to the output folder of
    an earlier run, that run's model is used and training is skipped.
    """
    examples = _build_examples(*read_tables(spark, data, "brand_master", "product_dim"))
    if model_dir:
        return score_with_saved_model(
            examples, _build_features(), KEY_COLUMNS, model_dir
        )
    output_folder = resolve_output_folder(spark, output_dir, "learned_standard_name")
    return cross_fit(
        examples, _build_features(), KEY_COLUMNS, ["cluster_id"], output_folder
    )


def _build_examples(master: DataFrame, product_dim: DataFrame) -> DataFrame:
    product_counts = (
        get_products_by_brand_name(product_dim)
        .groupBy("crawled_name")
        .agg(count("*").alias("products"))
    )
    names = materialize(
        get_distinct_cluster_members(master)
        .groupBy("crawled_name")
        .agg(
            F.min("cluster_id").alias("cluster_id"),
            to_lower_alphanumeric("crawled_name").alias("plain"),
        )
        .join(product_counts, "crawled_name", "left")
        .fillna(0, "products")
        .join(get_curated_standard_names(master), "crawled_name", "left")
        .withColumn("label", expr("int(standard_name = crawled_name)"))
    )
    cluster_stats = names.groupBy("cluster_id").agg(
        count("*").alias("cluster_names"),
        F.sum("products").alias("cluster_products"),
        F.max("products").alias("most_products"),
        avg(length("crawled_name")).alias("mean_length"),
    )
    return skew_aware_join(
        with_group_size(names, ["cluster_id", "plain"], "variants"),
        cluster_stats,
        "cluster_id",
    )


def _build_features() -> dict[str, Column]:
    name = col("crawled_name")
    return {
        "products": log1p("products"),
        "share_of_products": try_divide("products", "cluster_products"),
        "has_most_products": expr("products = most_products"),
        "cluster_names": log("cluster_names"),
        "variants": log("variants"),
        "extra_length": expr("ln((length(crawled_name) + 1) / (mean_length + 1))"),
        "words": log1p(size(words(name))),
        "is_capitalized": name == initcap(name),
        "is_clean": name == clean_brand(name),
        "has_only_letters": name.rlike(r"\A[\p{L} ]+\z"),
    }
