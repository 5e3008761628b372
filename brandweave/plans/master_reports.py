"""Reports on the master table: data quality, agreement with curated names, and product coverage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    expr,
    isnotnull,
    lit,
    sort_array,
    try_divide,
    when,
)

from brandweave.entities.changes import get_effective_changes, with_validation_error
from brandweave.entities.master import (
    IS_CLUSTERED,
    IS_CURATED,
    get_master_names,
    get_distinct_cluster_members,
)
from brandweave.entities.products import get_products_by_brand_name
from brandweave.functions.keys import count_unordered_pairs
from brandweave.functions.text import unquoted
from brandweave.operators.relational import (
    skew_aware_join,
    first_row_per_key,
    with_group_size,
)
from brandweave.schemas import (
    BY_MATCH,
    BY_SPELLING,
    INSERT,
    NO_CLUSTER,
    UNCLUSTERED,
    UPDATE,
)
from brandweave.sources.tables import Data, read_table, read_tables
from brandweave.sources.text_formats import replace_csv
from brandweave.workspace import materialize, resolve_output_folder

IS_UNCLUSTERED = f"source = '{UNCLUSTERED}' AND cluster_id = {NO_CLUSTER}"
COVERAGE_CATEGORIES = (
    "no_brand",
    "match_clustered",
    "string_clustered",
    "unclustered",
    "not_in_master",
)


def cluster_report_export(
    spark: SparkSession,
    data: Data,
    *,
    output_dir: str | None = None,
    max_size: int = 19,
) -> DataFrame:
    """Export match clusters of at most `max_size` names to CSV, one row per cluster with its size and names."""
    members = with_group_size(
        get_distinct_cluster_members(read_table(spark, data, "brand_master")),
        "cluster_id",
        "set_length",
    )
    report = materialize(
        members.filter(col("set_length") <= max_size)
        .groupBy("cluster_id", "set_length")
        .agg(
            concat_ws(",", sort_array(collect_list("crawled_name"))).alias("brand_list")
        )
    )
    replace_csv(
        report,
        f"{resolve_output_folder(spark, output_dir, 'cluster_report_export')}/cluster_report",
    )
    return report


def cluster_size_distribution(spark: SparkSession, data: Data) -> DataFrame:
    """Count match clusters and spelling clusters by size, to help choose a maximum plausible cluster size."""
    clustered_rows = (
        read_table(spark, data, "brand_master")
        .filter(IS_CLUSTERED)
        .filter("crawled_name IS NOT NULL")
    )
    cluster_sizes = clustered_rows.groupBy("source", "cluster_id").agg(
        count_distinct("crawled_name").alias("cluster_size")
    )
    return cluster_sizes.groupBy("source", "cluster_size").agg(
        count("*").alias("clusters")
    )


def master_integrity_check(spark: SparkSession, data: Data) -> DataFrame:
    """List the integrity violations per name that would corrupt the next merge.

    Checks for duplicates, cluster id collisions, singleton clusters and invalid source or id codes.
    """
    named_rows = read_table(spark, data, "brand_master").filter(
        "crawled_name IS NOT NULL"
    )
    assignments = named_rows.groupBy("crawled_name", "source", "cluster_id").agg(
        count("*").alias("copies"),
        expr(f"coalesce({IS_CLUSTERED}, false) AS clustered"),
        expr(f"coalesce({IS_UNCLUSTERED}, false) AS unclustered"),
    )
    cluster_sizes = (
        assignments.filter("clustered")
        .groupBy("cluster_id")
        .agg(
            count("*").alias("names"),
            count_if(col("source") == BY_MATCH).alias("match_names"),
        )
    )
    checks = {
        "repeated_name": "sum(copies) > 1",
        "several_clusters": "count_if(clustered) > 1",
        "lone_member": f"bool_or(clustered AND if(source = '{BY_MATCH}', match_names, names - match_names) = 1)",
        "shared_id": "bool_or(clustered AND match_names NOT IN (0, names))",
        "bad_code": "bool_or(NOT clustered AND NOT unclustered)",
    }
    return (
        skew_aware_join(assignments, cluster_sizes, "cluster_id", "left")
        .groupBy("crawled_name")
        .agg(
            *(
                expr(condition).alias(check_name)
                for check_name, condition in checks.items()
            )
        )
        .unpivot("crawled_name", list(checks), "problem", "applies")
        .filter("applies")
        .drop("applies")
    )


def pending_change_effects(spark: SparkSession, data: Data) -> DataFrame:
    """Classify each pending change by the effect of applying it, or the reason it would be a no-op.

    The `effect` is the change's validation error, `superseded` if an earlier change has the same name and type,
    `name_exists` for an insert of an existing name, `name_unknown` for an update of a missing name, and otherwise
    `inserted` or `updated`.
    """
    master, changes = read_tables(spark, data, "brand_master", "pending_changes")
    known_names = get_master_names(master).withColumn("is_known", lit(True))
    is_insert = col("query_type") == INSERT
    is_known = isnotnull("is_known")
    # A name has at most one effective insert and one effective update.
    effect = (
        when(is_insert, when(is_known, "name_exists").otherwise("inserted"))
        .when(
            is_known | bool_or(is_insert).over(Window.partitionBy("crawled_name")),
            "updated",
        )
        .otherwise("name_unknown")
    )
    effects = (
        get_effective_changes(changes)
        .join(known_names, "crawled_name", "left")
        .select("change_no", effect.alias("effect"))
    )
    classified_changes = with_validation_error(changes).join(
        effects, "change_no", "left"
    )
    return classified_changes.selectExpr(
        "change_no", "crawled_name", "coalesce(defect, effect, 'superseded') AS effect"
    )


def review_overwrites(spark: SparkSession, data: Data) -> DataFrame:
    """Preview the curated rows whose standard name would be overwritten by pending updates.

    An update is `stale` if it was published before the row last changed.
    """
    master, changes = read_tables(spark, data, "brand_master", "pending_changes")
    updates = get_effective_changes(
        changes.filter(col("query_type") == UPDATE)
    ).selectExpr(
        "crawled_name",
        "change_no",
        "cluster_id AS new_cluster_id",
        "updated_date AS published",
    )
    return skew_aware_join(
        master.filter(IS_CURATED), updates, "crawled_name"
    ).selectExpr(
        "crawled_name",
        "standard_name",
        "user_id",
        "cluster_id AS old_cluster_id",
        "change_no",
        "new_cluster_id",
        "coalesce(published < updated_date, false) AS stale",
    )


def cluster_review_agreement(spark: SparkSession, data: Data) -> DataFrame:
    """Compute pairwise precision and recall of match clusters and spelling clusters against the standard names."""
    curated_rows = (
        read_table(spark, data, "brand_master").filter(IS_CLUSTERED).filter(IS_CURATED)
    )
    curated_rows = curated_rows.filter("crawled_name IS NOT NULL")
    deduplicated_rows = first_row_per_key(
        curated_rows, ["source", "crawled_name"], ["cluster_id", "standard_name"]
    )
    grouping_sets = [
        ["source", "cluster_id"],
        ["source", "standard_name"],
        ["source", "cluster_id", "standard_name"],
    ]
    group_sizes = deduplicated_rows.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
        count("*").alias("size")
    )
    totals = (
        group_sizes.withColumn("pairs", count_unordered_pairs("size"))
        .groupBy("source")
        .agg(
            expr("sum(size) FILTER (WHERE standard_name IS NULL) AS names"),
            expr("sum(pairs) FILTER (WHERE standard_name IS NULL) AS cluster_pairs"),
            expr("sum(pairs) FILTER (WHERE cluster_id IS NULL) AS standard_pairs"),
            expr(
                "sum(pairs) FILTER (WHERE cluster_id IS NOT NULL AND standard_name IS NOT NULL) AS agreeing_pairs"
            ),
        )
    )
    return totals.withColumns(
        {
            "pair_precision": try_divide("agreeing_pairs", "cluster_pairs"),
            "pair_recall": try_divide("agreeing_pairs", "standard_pairs"),
        }
    )


def cluster_standard_names(spark: SparkSession, data: Data) -> DataFrame:
    """Suggest a standard name for each match cluster: the spelling used by the most products."""
    master, products = read_tables(spark, data, "brand_master", "product_dim")
    members = get_distinct_cluster_members(master)
    # Avoid join fan-out when a common name belongs to many clusters: pre-aggregate each product under whichever of its
    # names is in the most clusters (`widest`), and count it individually only in clusters that lack that name.
    product_names = skew_aware_join(
        get_products_by_brand_name(products),
        members.groupBy("crawled_name").count(),
        "crawled_name",
    )
    primary_names = product_names.groupBy("uuid_n").agg(
        expr("max(struct(count, crawled_name)).crawled_name AS widest")
    )
    product_names = materialize(
        skew_aware_join(product_names.drop("count"), primary_names, "uuid_n")
    )
    counts_by_name = product_names.groupBy("crawled_name").agg(
        count("*").alias("products"), expr("count_if(crawled_name = widest) AS counted")
    )
    secondary_memberships = skew_aware_join(
        product_names.filter("crawled_name != widest"), members, "crawled_name"
    )
    additional_counts = (
        skew_aware_join(
            secondary_memberships,
            members.toDF("cluster_id", "widest"),
            ["cluster_id", "widest"],
            "anti",
        )
        .groupBy("cluster_id")
        .agg(count_distinct("uuid_n").alias("followed"))
    )
    return (
        skew_aware_join(members, counts_by_name, "crawled_name", "left")
        .fillna(0, ["products", "counted"])
        .groupBy("cluster_id")
        .agg(
            expr("min(struct(-products, crawled_name, products)) AS best"),
            F.sum("counted").alias("counted"),
            count("*").alias("names"),
        )
        .join(additional_counts, "cluster_id", "left")
        .selectExpr(
            "cluster_id",
            "best.crawled_name AS suggested_name",
            "best.products AS name_products",
            "counted + coalesce(followed, 0) AS cluster_products",
            "names",
        )
    )


def catalog_brand_resolve(spark: SparkSession, data: Data) -> DataFrame:
    """Enrich each product with the cluster and standard name from the latest master row for its brand."""
    products, master = read_tables(spark, data, "product_dim", "brand_master")
    latest_rows = first_row_per_key(
        master.selectExpr(
            "crawled_name",
            "cluster_id",
            "source AS cluster_source",
            "standard_name",
            "updated_date",
        ),
        ["crawled_name"],
        [
            desc_nulls_last("updated_date"),
            "cluster_id",
            "cluster_source",
            "standard_name",
        ],
    )
    enriched_products = skew_aware_join(
        products.withColumn("crawled_name", unquoted("brand")),
        latest_rows,
        "crawled_name",
        "left",
    )
    resolved_brand_expr = (
        f"if({IS_CURATED}, standard_name, crawled_name) AS resolved_brand"
    )
    return enriched_products.selectExpr(
        "uuid_n", "brand", "cluster_id", "cluster_source", resolved_brand_expr
    )


def store_brand_coverage(spark: SparkSession, data: Data) -> DataFrame:
    """Count each store's products by whether the brand is missing, clustered, unclustered or not in the master."""
    product_dim, master = read_tables(spark, data, "product_dim", "brand_master")
    product_counts = (
        product_dim.filter("uuid_n IS NOT NULL AND source IS NOT NULL")
        .groupBy(col("source").alias("store"), "uuid_n")
        .agg(unquoted(F.min("brand")).alias("crawled_name"))
        .groupBy("store", "crawled_name")
        .agg(count("*").alias("products"))
    )
    cluster_status = master.groupBy("crawled_name").agg(
        when(bool_or(col("source") == BY_MATCH), "match_clustered")
        .when(bool_or(col("source") == BY_SPELLING), "string_clustered")
        .otherwise("unclustered")
        .alias("standing")
    )
    category_expr = (
        "coalesce(standing, if(crawled_name IS NULL, 'no_brand', 'not_in_master'))"
    )
    category_counts = (
        expr(f"sum(if({category_expr} = '{category}', products, 0))").alias(category)
        for category in COVERAGE_CATEGORIES
    )
    counts_with_status = product_counts.join(cluster_status, "crawled_name", "left")
    return counts_with_status.groupBy("store").agg(
        F.sum("products").alias("products"), *category_counts
    )
