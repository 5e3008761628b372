"""Compare and merge new and stored clusters that are encoded as lists of brand ids.

Sets are compared as exploded (set, member) rows. The serialized set is joined back only at the end, to avoid
duplicating a long list on every member row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    sort_array,
)

from brandweave.functions.id_lists import format_id_list, parse_id_list
from brandweave.operators.merging import ADDED, MOVED, merge_sets
from brandweave.operators.numbering import number_rows
from brandweave.operators.relational import skew_aware_join, with_group_size
from brandweave.sources.tables import Data, read_table
from brandweave.workspace import materialize, measure

IS_STORED = "vintage = 'old' AND id IS NOT NULL"


def parse_id_sets(brand_id_sets: DataFrame) -> DataFrame:
    """Parse each set into `id`, `vintage` and `members` (sorted ascending), dropping empty sets."""
    sets = brand_id_sets.select(
        "id", "vintage", parse_id_list("brand_id_set").alias("members")
    )
    return sets.filter("size(members) > 0")


def id_set_compare_job(spark: SparkSession, data: Data) -> DataFrame:
    """For each new set with no identical old set, return its new members and its union with overlapping old sets."""
    sets = parse_id_sets(read_table(spark, data, "brand_id_sets")).filter(
        "vintage IN ('old', 'new')"
    )
    sets = materialize(
        _with_set_hash(
            sets.groupBy("members").agg(expr("bool_or(vintage = 'old') AS is_old"))
        )
    )
    changed_sets = sets.filter("NOT is_old")
    changed_members = changed_sets.selectExpr("key", "explode(members) AS member")
    old_members = sets.filter("is_old").selectExpr(
        "key AS old_key", "explode(members) AS member"
    )
    overlaps = (
        skew_aware_join(changed_members, old_members, "member")
        .select("key", "old_key")
        .distinct()
    )
    old_set_unions = (
        skew_aware_join(overlaps, old_members, "old_key")
        .groupBy("key")
        .agg(collect_set("member").alias("nearby"))
    )
    known_members = coalesce("nearby", array())
    return changed_sets.join(old_set_unions, "key", "left").select(
        format_id_list(col("members")).alias("new_set"),
        expr("if(nearby IS NULL, 'new', 'updated') AS kind"),
        format_id_list(array_union("members", known_members)).alias("merged_set"),
        format_id_list(array_except("members", known_members)).alias("new_members"),
    )


def id_set_merge_job(spark: SparkSession, data: Data) -> DataFrame:
    """Transitively merge new sets into the stored sets, keeping the lowest id and labeling each change."""
    sets = materialize(parse_id_sets(read_table(spark, data, "brand_id_sets")))
    max_id = measure(sets.filter(IS_STORED), id=F.max("id")).id or 0
    new_sets = sets.filter("vintage = 'new'").select("members").distinct()
    new_sets = number_rows(new_sets, ["members"], "id", max_id + 1)
    explode_exprs = ("id AS set_id", "explode(members) AS brand_id")
    old_sets = sets.filter(IS_STORED).selectExpr(*explode_exprs)
    new_sets = new_sets.selectExpr(*explode_exprs)
    return merge_sets(old_sets, new_sets, "set_id", "brand_id").members.replace(
        MOVED, ADDED, "change"
    )


def id_set_mapping(spark: SparkSession, data: Data) -> DataFrame:
    """Build a many-to-many mapping between changed sets and overlapping stored sets, with their shared members."""
    sets = materialize(parse_id_sets(read_table(spark, data, "brand_id_sets")))
    old_members = (
        sets.filter(IS_STORED)
        .selectExpr("id AS old_id", "explode(members) AS member")
        .distinct()
    )
    new_sets = _with_set_hash(
        sets.filter("vintage = 'new'").select("members").distinct()
    )
    new_members = new_sets.selectExpr(
        "key", "size(members) AS new_size", "explode(members) AS member"
    )
    overlaps = materialize(
        skew_aware_join(
            new_members, with_group_size(old_members, "old_id", "old_size"), "member"
        )
        .groupBy("key", "old_id", "new_size", "old_size")
        .agg(sort_array(collect_list("member")).alias("shared"))
    )
    changed_sets = (
        overlaps.groupBy("key")
        .agg(
            count("*").alias("old_sets"),
            expr("bool_or(size(shared) = greatest(new_size, old_size)) AS is_same"),
        )
        .filter("NOT is_same")
        .join(
            new_sets.select("key", format_id_list(col("members")).alias("new_set")),
            "key",
        )
    )
    mapping = with_group_size(
        skew_aware_join(overlaps, changed_sets, "key"), "old_id", "new_sets"
    )
    return mapping.select("new_set", "old_id", "shared", "old_sets", "new_sets")


def _with_set_hash(sets: DataFrame) -> DataFrame:
    """Add the SHA-256 hash of each set's members as `key`, a compact join key."""
    return sets.withColumn("key", expr("unhex(sha2(string(members), 256))"))
