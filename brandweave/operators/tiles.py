"""Partition the buckets of a similarity join into bounded-size tiles, pruning those that cannot contain a match.

Within a bucket, only a text's `usable` tokens can overlap: those from the bucket's token onwards. The similarity of two
texts is therefore at most twice the smaller usable count divided by their combined length. Texts with the same join
side, length and usable count form a class. The classes of a bucket are sorted and split into blocks, and a tile pairs a
block of names with a block of candidates. A text is replicated only to tiles whose opposite block could meet its
similarity threshold, so pairs that fail the length filter are never shuffled together.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from brandweave.operators.relational import skew_aware_join
from brandweave.workspace import materialize

# Large tiles reduce replication and small ones spread a skewed bucket better, so the tile side scales with the input.
TILE_SIDE_SETTING = "spark.brandweave.namesPerTile"
MIN_TILE_SIDE, MAX_TILE_SIDE = 1024, 131_072
TILES_ACROSS_INPUT = 16

# Bounds are relaxed by this tolerance so that floating-point error cannot drop a pair exactly at the cutoff.
FLOAT_TOLERANCE = 1e-4

CLASS_KEY = ["bucket", "is_name", "length", "usable"]
TILE_KEY = ["bucket", "row", "col"]


def get_tile_side(spark: SparkSession, pair_count: int) -> int:
    side = max(math.isqrt(pair_count) // TILES_ACROSS_INPUT, MIN_TILE_SIDE)
    return min(side, int(spark.conf.get(TILE_SIDE_SETTING, str(MAX_TILE_SIDE))))


class Tiling:
    """Tile layout for entries with a `bucket`, a `text`, a `usable` token count and the join side flag `is_name`."""

    def __init__(self, entries: DataFrame, cutoff: float, side: int):
        self.side = side
        self.classes = materialize(
            _plan_classes(_classify_entries(entries), cutoff, side)
        )

    def deal(self, entries: DataFrame) -> DataFrame:
        """Replicate any subset of the entries to the tiles where they could reach their `level`, adding `row` and `col`.

        A name and a candidate share at most one tile per bucket.
        """
        block_expr = f"(start + pmod(xxhash64(text), count)) DIV {self.side}"
        return (
            skew_aware_join(_classify_entries(entries), self.classes, CLASS_KEY)
            .selectExpr("*", "inline(partners)")
            .filter(f"best + {FLOAT_TOLERANCE} >= level")
            .selectExpr(
                *entries.columns,
                f"if(is_name, {block_expr}, block) AS row",
                f"if(is_name, block, {block_expr}) AS col",
            )
        )


def _classify_entries(entries: DataFrame) -> DataFrame:
    """Bin `length` and `usable`, erring towards more tiles. Wider bins for long texts limit the classes per bucket."""
    bin_width = "shiftleft(1, greatest(int(log2(length(text))) - 4, 0))"
    return entries.withColumns(
        {
            "length": expr(f"length(text) - length(text) % {bin_width}"),
            "usable": expr(f"usable + pmod(-usable, {bin_width})"),
        }
    )


def _plan_classes(entries: DataFrame, cutoff: float, side: int) -> DataFrame:
    """Compute each class's `count`, `start` offset and `partners`: opposite blocks and their `best` possible similarity."""
    max_length_expr = f"floor(2 * usable / {cutoff}D + {FLOAT_TOLERANCE}) - length"
    # A candidate's length cannot exceed the name's maximum match length, so these sort keys give the tightest bounds.
    window_spec = f"PARTITION BY bucket, is_name ORDER BY if(is_name, {max_length_expr}, length), length, usable"
    classes = entries.groupBy(CLASS_KEY).count().repartition("bucket")
    classes = classes.selectExpr(
        "*", f"sum(count) OVER ({window_spec}) - count AS start"
    )
    blocks = (
        classes.selectExpr(
            "*",
            f"explode(sequence(start DIV {side}, (start + count - 1) DIV {side})) AS block",
        )
        .groupBy("bucket", "is_name", "block")
        .agg(F.min("length"), F.max("usable"), expr(f"max({max_length_expr})"))
        .toDF("bucket", "of_names", "block", "shortest", "most_usable", "farthest")
    )
    max_overlap_expr = "least(usable, most_usable)"
    return (
        classes.join(blocks.hint("shuffle_hash"), "bucket")
        .selectExpr(
            "*",
            f"2 * {max_overlap_expr} / (length + greatest(shortest, {max_overlap_expr})) AS best",
        )
        .filter(
            f"is_name != of_names AND length <= farthest AND best + {FLOAT_TOLERANCE} >= {cutoff}D"
        )
        .groupBy(*CLASS_KEY, "start", "count")
        .agg(expr("collect_list(struct(block, best)) AS partners"))
    )
