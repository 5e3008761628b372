"""Build numbered sets from edges, and merge new sets into existing ones with stable ids."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, coalesce, col, count, lit, when

from brandweave.operators.components import connected_components
from brandweave.operators.numbering import number_rows
from brandweave.operators.relational import skew_aware_join

# Change types that record how a member was assigned to its set.
KEPT = "kept"
MOVED = "moved"
ADDED = "added"
FRESH = "fresh"


class MergeResult(NamedTuple):
    """The result of `merge_sets`.

    `members` has every resulting id and member, with its `change` type. `survivors` maps the id of each set involved
    in a merge to its `survivor_id`. `new` holds the new sets exactly as they were passed in.
    """

    members: DataFrame
    survivors: DataFrame
    new: DataFrame


def find_connected_sets(
    edges: DataFrame, src: str, dst: str, after_id: int, max_size: int | None = None
) -> DataFrame:
    """Return the connected components with two to `max_size` members as (`set_id`, `member`) rows.

    Ids are consecutive from `after_id + 1`, ordered by each component's minimum member, so they are deterministic.
    """
    components = connected_components(edges, src, dst).filter("size > 1")
    if max_size is not None:
        components = components.filter(col("size") <= max_size)
    roots = components.filter("vertex = component").select("component")
    numbered = skew_aware_join(
        components,
        number_rows(roots, ["component"], "set_id", after_id + 1),
        "component",
    )
    return numbered.select("set_id", col("vertex").alias("member"))


def merge_sets(
    old_sets: DataFrame, new_sets: DataFrame, id_column: str, member_column: str
) -> MergeResult:
    """Transitively merge each new set with the old sets that share a member with it, keeping the minimum id.

    Both DataFrames hold (`id_column`, `member_column`) rows, and every new id must exceed every old one. Old sets never
    split, and two old or two new sets merge only through a set of the other kind. A member's `change` is `KEPT` if it
    was in the old set with its final id, `MOVED` if it was in another old set, `FRESH` if its new set overlaps no old
    one, and `ADDED` otherwise.
    """
    memberships = old_sets.select(
        id_column, member_column, lit(True).alias("is_old")
    ).unionByName(new_sets.select(id_column, member_column, lit(False).alias("is_old")))
    # Linking the sets that share a member to their minimum id takes one edge per set instead of one per pair.
    anchors = (
        memberships.groupBy(member_column)
        .agg(
            F.min(id_column).alias("anchor"),
            (bool_or("is_old") & ~bool_and("is_old")).alias("is_shared"),
        )
        .filter("is_shared")
    )
    survivors = connected_components(
        skew_aware_join(memberships, anchors, member_column), id_column, "anchor"
    ).select(col("vertex").alias(id_column), col("component").alias("survivor_id"))
    remapped = skew_aware_join(memberships, survivors, id_column, "left").withColumn(
        "final_id", coalesce("survivor_id", id_column)
    )
    change_type = (
        when(bool_or(col("is_old") & (col(id_column) == col("final_id"))), KEPT)
        .when(bool_or("is_old"), MOVED)
        .when(count("survivor_id") > 0, ADDED)
        .otherwise(FRESH)
    )
    members = remapped.groupBy("final_id", member_column).agg(
        change_type.alias("change")
    )
    return MergeResult(
        members.withColumnRenamed("final_id", id_column), survivors, new_sets
    )
