"""Spelling similarity reports: closest matches, cluster suggestions and cutoff tuning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from brandweave.entities.dictionary import get_dictionary_names, get_unmatched_names
from brandweave.entities.master import (
    get_curated_standard_names,
    get_distinct_cluster_members,
)
from brandweave.functions.keys import count_unordered_pairs
from brandweave.operators.relational import skew_aware_join
from brandweave.operators.similarity_join import (
    best_matches,
    count_similar_pairs,
    similar_pairs,
)
from brandweave.plans.spelling_clusters import CLUSTER_SIZE, CUTOFF, STRICT_CUTOFF
from brandweave.schemas import BY_SPELLING, UNCLUSTERED
from brandweave.sources.tables import Data, read_table, read_tables
from brandweave.workspace import materialize


def close_matches(
    spark: SparkSession,
    data: Data,
    *,
    limit: int = CLUSTER_SIZE,
    cutoff: float = CUTOFF
) -> DataFrame:
    """Rank the closest spellings for each unmatched name. The name itself always ranks first."""
    unmatched_names = get_unmatched_names(
        *read_tables(spark, data, "crawled_brands", "brand_master")
    )
    self_matches = unmatched_names.selectExpr(
        "crawled_name", "crawled_name AS candidate", "1D AS similarity", "1 AS place"
    )
    other_matches = best_matches(unmatched_names, cutoff, limit - 1)
    return self_matches.union(
        other_matches.selectExpr("name", "candidate", "similarity", "place + 1")
    )


def leftover_cluster_suggestions(
    spark: SparkSession, data: Data, *, cutoff: float = STRICT_CUTOFF
) -> DataFrame:
    """For each unmatched name, suggest the existing match cluster that contains the most similar name."""
    crawled_brands, master = read_tables(spark, data, "crawled_brands", "brand_master")
    members = get_distinct_cluster_members(master).withColumnRenamed(
        "crawled_name", "candidate"
    )
    cluster_lookup = members.groupBy("candidate").agg(
        F.min("cluster_id").alias("cluster_id")
    )
    top_matches = best_matches(
        get_unmatched_names(crawled_brands, master),
        cutoff,
        1,
        cluster_lookup.select("candidate"),
    )
    return skew_aware_join(
        top_matches.drop("place"), cluster_lookup, "candidate"
    ).withColumnRenamed("name", "crawled_name")


def approx_similar_names(
    spark: SparkSession, data: Data, *, cutoff: float = STRICT_CUTOFF
) -> DataFrame:
    """Find all pairs of similar names in the dictionary, with their exact similarity scores.

    Most pairs are pruned before comparison. Pruning is lossless, so no matches are missed at any input size.
    """
    names = get_dictionary_names(read_table(spark, data, "crawled_brands"))
    return similar_pairs(names, cutoff).toDF("name_low", "name_high", "similarity")


def similarity_cutoff_tuning(
    spark: SparkSession, data: Data, *, cutoffs_pct: Sequence[int] = (60, 70, 80, 90)
) -> DataFrame:
    """Compute pairwise precision and recall for each cutoff, using curated standard names as ground truth."""
    master = read_table(spark, data, "brand_master")
    curated_names = materialize(
        get_curated_standard_names(
            master.filter(col("source").isin(BY_SPELLING, UNCLUSTERED))
        )
    )
    predicted_counts = count_similar_pairs(
        curated_names, [cutoff_pct / 100 for cutoff_pct in cutoffs_pct]
    )
    expected_counts = (
        curated_names.groupBy("standard_name")
        .agg(count_unordered_pairs(count("*")).alias("expected"))
        .select("expected")
    )

    def aggregate_pair_counts(cutoff_pct: int) -> Column:
        pairs_at_cutoff = when(col("cutoff") == cutoff_pct / 100, col("pairs"))
        return struct(
            lit(cutoff_pct).alias("cutoff_pct"),
            zeroifnull(F.sum(pairs_at_cutoff)).alias("similar_pairs"),
            zeroifnull(F.sum("expected")).alias("standard_pairs"),
            zeroifnull(F.sum(when(col("same_label"), pairs_at_cutoff))).alias(
                "agreeing_pairs"
            ),
        )

    summary = predicted_counts.unionByName(
        expected_counts, allowMissingColumns=True
    ).agg(array(*map(aggregate_pair_counts, cutoffs_pct)).alias("all"))
    return summary.select(inline("all")).withColumns(
        {
            "pair_precision": try_divide("agreeing_pairs", "similar_pairs"),
            "pair_recall": try_divide("agreeing_pairs", "standard_pairs"),
        }
    )
