"""Master table maintenance: repair integrity violations and propagate curated standard names within clusters."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    desc_nulls_last,
    expr,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from brandweave.entities.master import (
    IS_CLUSTERED,
    IS_CURATED,
    get_curated_standard_names,
    get_distinct_cluster_members,
)
from brandweave.operators.numbering import number_rows
from brandweave.operators.relational import (
    skew_aware_join,
    first_row_per_key,
    greatest_value,
)
from brandweave.plans.master_updates import store_next_master
from brandweave.schemas import (
    BY_MATCH,
    BY_SPELLING,
    MASTER_SCHEMA,
    NO_CLUSTER,
    UNCLUSTERED,
)
from brandweave.sources.files import replace_parquet
from brandweave.sources.tables import Data, read_table
from brandweave.workspace import materialize, resolve_output_folder, run_concurrently

CLUSTER_KEY = ["source", "cluster_id"]


def master_repair_job(
    spark: SparkSession, data: Data, *, output_dir: str | None = None
) -> DataFrame:
    """Write a master deduplicated by name, with no singleton clusters, id collisions or invalid codes.

    Each name keeps its highest-priority clustered row: match clusters before spelling clusters, then the latest row,
    then the lowest id. It also keeps its latest standard name. Spelling clusters that share an id with a match cluster
    get new ids. Rows with a null name and the original rows of every `repaired` name are written to `quarantine`.
    The repair is idempotent.
    """
    master = read_table(spark, data, "brand_master")
    named_rows = master.filter("crawled_name IS NOT NULL")
    latest_first = desc_nulls_last("updated_date")
    priority_order = [
        when(expr(IS_CLUSTERED), col("source")).asc_nulls_last(),
        latest_first,
        *MASTER_SCHEMA.names,
    ]
    deduplicated_rows = materialize(
        first_row_per_key(named_rows, ["crawled_name"], priority_order)
    )
    clusters = materialize(
        deduplicated_rows.filter(IS_CLUSTERED)
        .groupBy(CLUSTER_KEY)
        .count()
        .filter("count > 1")
        .select(CLUSTER_KEY)
    )
    match_ids = clusters.filter(col("source") == BY_MATCH).select("cluster_id")
    colliding_clusters = clusters.filter(col("source") == BY_SPELLING).join(
        match_ids, "cluster_id", "semi"
    )
    new_ids = number_rows(
        colliding_clusters,
        ["cluster_id"],
        "new_id",
        greatest_value(master, "cluster_id") + 1,
    )
    final_ids = clusters.join(new_ids, CLUSTER_KEY, "left").selectExpr(
        *CLUSTER_KEY, "nvl(new_id, cluster_id) AS final_id"
    )

    standard_names = first_row_per_key(
        named_rows.filter(IS_CURATED), ["crawled_name"], [latest_first, "standard_name"]
    )
    cluster_id = coalesce("final_id", lit(NO_CLUSTER))
    source = when(isnull("final_id"), UNCLUSTERED).otherwise(col("source"))
    is_unchanged = (
        (col("count") == 1)
        & cluster_id.eqNullSafe(col("cluster_id"))
        & source.eqNullSafe(col("source"))
    )
    repaired_master = materialize(
        skew_aware_join(
            deduplicated_rows.drop("standard_name"), final_ids, CLUSTER_KEY, "left"
        )
        .join(named_rows.groupBy("crawled_name").count(), "crawled_name")
        .join(
            standard_names.select("crawled_name", "standard_name"),
            "crawled_name",
            "left",
        )
        .fillna("", "standard_name")
        .withColumns(
            {"repaired": ~is_unchanged, "cluster_id": cluster_id, "source": source}
        )
    )

    folder = resolve_output_folder(spark, output_dir, "master_repair_job")
    quarantined_rows = skew_aware_join(
        master,
        repaired_master.filter("NOT repaired").select("crawled_name"),
        "crawled_name",
        "anti",
    )
    replace_parquet(quarantined_rows, f"{folder}/quarantine")
    store_next_master(repaired_master, folder)
    return repaired_master.select(
        "crawled_name", "cluster_id", "source", "standard_name", "repaired"
    )


def standard_name_inherit_job(
    spark: SparkSession, data: Data, *, output_dir: str | None = None
) -> DataFrame:
    """Propagate curated standard names to the unreviewed members of their match clusters.

    A name inherits a standard name only if all curated names in its clusters agree; `standards` counts their distinct
    standard names. The result overwrites the `standard_names` lookup table, and `review_queue` lists the standard names
    of each cluster that has more than one. The master is not modified.
    """
    master = read_table(spark, data, "brand_master")
    members, curated_names = run_concurrently(
        spark,
        partial(materialize, get_distinct_cluster_members(master)),
        partial(materialize, get_curated_standard_names(master)),
    )
    cluster_standards = materialize(
        skew_aware_join(members, curated_names, "crawled_name")
        .select("cluster_id", "standard_name")
        .distinct()
    )
    standard_counts = cluster_standards.groupBy("cluster_id").agg(
        count("*").alias("standards"), F.min("standard_name").alias("example")
    )
    origin_expr = """CASE WHEN standard_name IS NOT NULL THEN 'reviewed' WHEN standards = 1 THEN 'inherited'
                     WHEN standards > 1 THEN 'conflict' ELSE 'unreviewed' END"""
    lookup = (
        members.select("crawled_name")
        .distinct()
        .join(
            _count_cluster_standard_names(members, cluster_standards, standard_counts),
            "crawled_name",
            "left",
        )
        .join(curated_names, "crawled_name", "left")
        .selectExpr(
            "crawled_name",
            "nvl(standard_name, if(standards = 1, example, NULL)) AS standard_name",
            f"{origin_expr} AS origin",
            "nvl(standards, 0) AS standards",
        )
    )
    review_queue = skew_aware_join(
        cluster_standards,
        standard_counts.filter("standards > 1").drop("example"),
        "cluster_id",
    )
    folder = resolve_output_folder(spark, output_dir, "standard_name_inherit_job")
    outputs = {"standard_names": lookup, "review_queue": review_queue}
    write_tasks = (
        partial(replace_parquet, df, f"{folder}/{name}") for name, df in outputs.items()
    )
    return run_concurrently(spark, *write_tasks)[0]


def _count_cluster_standard_names(
    members: DataFrame, cluster_standards: DataFrame, standard_counts: DataFrame
) -> DataFrame:
    """Return the count of distinct standard names (`standards`) across each name's clusters, with one `example`.

    Enumerating them per name would be quadratic in cluster size. Instead, start from the count of the name's cluster
    with the most standard names (`richest`) and enumerate only the additional ones from its other clusters, once per
    group of names that belong to the same set of clusters.
    """
    memberships = materialize(skew_aware_join(members, standard_counts, "cluster_id"))
    hash_columns = ["upper", "lower"]
    name_summaries = materialize(
        memberships.groupBy("crawled_name").agg(
            F.max(struct("standards", "cluster_id", "example")).alias("richest"),
            *(
                bit_xor(xxhash64(lit(column), "cluster_id")).alias(column)
                for column in hash_columns
            ),
        )
    )
    representatives = name_summaries.groupBy(
        *hash_columns, col("richest.cluster_id").alias("richest_id")
    )
    representatives = representatives.agg(F.min("crawled_name").alias("crawled_name"))
    other_clusters = skew_aware_join(
        memberships, representatives, "crawled_name"
    ).filter("cluster_id != richest_id")
    candidates = skew_aware_join(other_clusters, cluster_standards, "cluster_id")
    candidates = candidates.selectExpr(
        *hash_columns, "richest_id AS cluster_id", "standard_name"
    )
    additional_counts = (
        candidates.distinct()
        .join(cluster_standards, ["cluster_id", "standard_name"], "anti")
        .groupBy(hash_columns)
        .count()
    )
    return skew_aware_join(
        name_summaries, additional_counts, hash_columns, "left"
    ).selectExpr(
        "crawled_name",
        "richest.standards + nvl(count, 0) AS standards",
        "richest.example",
    )
