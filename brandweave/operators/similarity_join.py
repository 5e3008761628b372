"""Exact string similarity joins.

The functions take DataFrames with a single column of distinct texts. Results have the columns `name`, `candidate` and
`similarity`, and exclude self-matches.

All-pairs joins use prefix filtering. With character tokens sorted from rare to common, two texts that reach the cutoff
must share a prefix token (Chaudhuri et al., 2006; Bayardo et al., 2007), so only the prefix is indexed. The top-k search
instead holds a block of names in each task and streams the candidates through it. The filters produce no false
negatives, and scores are computed on the full texts.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    length,
    lit,
    sort_array,
    transform,
    zeroifnull,
)

from brandweave.functions.tokens import (
    bucket_of,
    sort_tokens_by_rarity,
    unranked_tokens,
)
from brandweave.operators.comparison import TileComparator
from brandweave.operators.selections import MatchSelector, every_match, spanning_matches
from brandweave.operators.shortlists import candidate_blocks, find_top_matches
from brandweave.operators.tiles import FLOAT_TOLERANCE, TILE_KEY, Tiling, get_tile_side
from brandweave.workspace import (
    materialize,
    measure,
    release,
    run_concurrently,
    get_task_count,
)

RANKED_TOKENS = 256
COMPARISONS_PER_TASK = 250_000_000
MAX_TASKS = 100_000
MATCH_SCHEMA = "name string, candidate string, similarity double"

# Top-k search settings: block sizes in characters, and the maximum number of candidate partitions.
NAME_BLOCK, CANDIDATE_BLOCK = 1 << 17, 1 << 20
MAX_LANES = 4


def similar_pairs(names: DataFrame, cutoff: float) -> DataFrame:
    """Return all pairs with a similarity of at least `cutoff`, using the text that sorts later as the candidate."""
    plan = _SimilarityJoinPlan(names.toDF("text"), cutoff)
    return plan.matches(plan.entries, every_match, later_only=True)


def find_spanning_edges(names: DataFrame, cutoff: float) -> DataFrame:
    """Return a subset of the pairs that match in either direction, preserving their connected components.

    A cluster of near-duplicates yields a few edges per member instead of one per pair.
    """
    plan = _SimilarityJoinPlan(names.toDF("text"), cutoff)
    return plan.matches(plan.entries, spanning_matches, later_only=True)


def count_similar_pairs(
    labelled_names: DataFrame, cutoffs: Sequence[float]
) -> DataFrame:
    """Count `similar_pairs` among (text, label) rows without emitting them. Returns `cutoff`, `same_label`, `pairs`."""
    plan = _SimilarityJoinPlan(labelled_names.toDF("text", "label"), min(cutoffs))
    comparator = TileComparator(
        plan.commonest, min(cutoffs), every_match, later_only=True
    )

    def count_tile_pairs(tile: pa.Table) -> pa.Table:
        return comparator.tallies(tile, sorted(set(cutoffs)))

    counts = plan.tiles(plan.entries, "label").applyInArrow(
        count_tile_pairs, "cutoff double, same_label boolean, pairs long"
    )
    return counts.groupBy("cutoff", "same_label").agg(F.sum("pairs").alias("pairs"))


def best_matches(
    names: DataFrame,
    cutoff: float,
    limit: int,
    candidates: DataFrame | None = None,
    later_only: bool = False,
    numbered: bool = False,
) -> DataFrame:
    """Return each name's top `limit` candidates, ranked in `place` by similarity and then text, both descending.

    Candidates default to the other names; `later_only` restricts them to those that sort after the name.

    Use `numbered` for repeated searches over the same candidates. They must then be a scan of a stored table with a
    second column of numeric ids that sort like the texts, and are read directly without being materialized. The result
    is then one row per matched `name`, with the ids of its `candidates` in rank order.

    Each task holds one block of names and streams one partition of the stored candidates, block by block. Candidates
    are never shuffled, and a name yields one top-k list per candidate partition, however many texts match it.
    """
    _validate_cutoff(cutoff)
    spark = names.sparkSession
    names = materialize(names.toDF("text").filter("text != ''"))
    if not numbered:
        candidates = (
            names if candidates is None else materialize(candidates.toDF("text"))
        ).select("text", "text")
    candidates = candidates.toDF("text", "key").filter("text != ''")
    measure_names = partial(
        measure, names, texts=count("*"), characters=zeroifnull(F.sum(length("text")))
    )
    name_stats, candidate_count = run_concurrently(
        spark, measure_names, candidates.count
    )
    num_cores = spark.sparkContext.defaultParallelism
    num_blocks = max(
        min(
            num_cores * math.ceil(name_stats.characters / NAME_BLOCK / num_cores),
            name_stats.texts,
        ),
        1,
    )
    num_partitions = min(get_task_count(spark, candidate_count), MAX_LANES)
    keys_type = f"array<{candidates.schema['key'].dataType.simpleString()}>"
    pack_blocks = partial(candidate_blocks, characters=CANDIDATE_BLOCK)
    packed = candidates.coalesce(num_partitions).mapInArrow(
        pack_blocks, f"texts array<string>, keys {keys_type}"
    )
    name_blocks = (
        _pack_into_blocks(names, num_blocks)
        .selectExpr("block", "texts AS names")
        .hint("shuffle_replicate_nl")
    )

    def find_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return find_top_matches(batches, cutoff, max(limit, 1), later_only)

    top_k = packed.crossJoin(name_blocks).mapInArrow(
        find_top_k, f"name string, similarities array<double>, candidates {keys_type}"
    )
    if num_partitions > 1:
        ranked_expr = "sort_array(flatten(collect_list(arrays_zip(similarities, candidates))), false)"
        top_k = (
            top_k.repartition("name")
            .groupBy("name")
            .agg(expr(f"slice({ranked_expr}, 1, {max(limit, 1)}) AS best"))
        )
        top_k = top_k.select("name", "best.similarities", "best.candidates")
    if numbered:
        return top_k.select("name", "candidates")
    matches = top_k.selectExpr(
        "name", "similarities", "posexplode(candidates) AS (at, candidate)"
    )
    matches = matches.selectExpr(
        "name", "candidate", "similarities[at] AS similarity", "at + 1 AS place"
    )
    return matches.filter(col("place") <= limit)


def _pack_into_blocks(texts: DataFrame, blocks: int) -> DataFrame:
    """Hash-partition the texts into rows of a `block` id and its sorted `texts`, one block per partition."""
    partitioned = texts.selectExpr(
        f"int(pmod(xxhash64(text), {blocks})) AS block", "text"
    ).repartitionById(blocks, "block")
    return partitioned.groupBy("block").agg(
        sort_array(collect_list("text")).alias("texts")
    )


def _validate_cutoff(cutoff: float) -> None:
    if not 0 < cutoff <= 1:
        raise ValueError(f"the cutoff must be above 0 and at most 1, not {cutoff}")


class _SimilarityJoinPlan:
    """Prefix index and tiling for both sides of a self-join, computed once. Empty strings never match.

    `entries` has one row per text, join side and bucket. `bound` is the minimum similarity to return, and `level` is
    the minimum similarity for which the search must be exhaustive. Both equal the cutoff.
    """

    def __init__(self, names: DataFrame, cutoff: float):
        _validate_cutoff(cutoff)
        spark, self.cutoff = names.sparkSession, cutoff
        texts = materialize(
            names.filter("text != ''").withColumn("tokens", unranked_tokens("text"))
        )
        frequencies = (
            texts.select(explode("tokens").alias("token")).groupBy("token").count()
        )
        top_tokens = frequencies.orderBy(desc("count"), "token").limit(RANKED_TOKENS)
        top_token_rows, text_count = run_concurrently(
            spark, top_tokens.collect, texts.count
        )
        self.commonest = [row.token for row in top_token_rows]
        # The compute cost is far higher than the data size suggests, so AQE must not choose the partition count.
        self.tasks = max(
            min(text_count**2 // COMPARISONS_PER_TASK, MAX_TASKS),
            spark.sparkContext.defaultParallelism,
        )
        prefix_index = materialize(_build_prefix_index(texts, self.commonest, cutoff))
        release(texts)
        join_sides_expr = "explode(array(true, false)) AS is_name"
        self.entries = prefix_index.selectExpr(
            "*", join_sides_expr, f"{cutoff}D AS bound", f"{cutoff}D AS level"
        )
        self.tiling = Tiling(self.entries, cutoff, get_tile_side(spark, text_count**2))

    def matches(
        self, entries: DataFrame, selector: MatchSelector, later_only: bool
    ) -> DataFrame:
        comparator = TileComparator(self.commonest, self.cutoff, selector, later_only)

        def compare_tile(tile: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return comparator.matches(tile)

        return self.tiles(entries).applyInArrow(compare_tile, MATCH_SCHEMA)

    def tiles(self, entries: DataFrame, *extra_columns: str) -> GroupedData:
        """Group the entries by tile. Tokens are larger than their texts, so they are recomputed after the shuffle."""
        tiled = self.tiling.deal(entries).select(
            *TILE_KEY, "text", "is_name", "bound", *extra_columns
        )
        return tiled.repartition(self.tasks, *TILE_KEY).groupBy(TILE_KEY)


def _build_prefix_index(
    texts: DataFrame, frequent_tokens: Sequence[int], cutoff: float
) -> DataFrame:
    """Return one row per text and prefix `bucket`, with the text's `usable` token count in that bucket."""
    # Minimum token overlap, which holds even for the shortest text that can still reach the cutoff.
    min_overlap = greatest(
        ceil(length("text") * (cutoff / (2 - cutoff)) - FLOAT_TOLERANCE).cast("int"),
        lit(1),
    )
    buckets = transform(
        F.slice(
            sort_tokens_by_rarity("tokens", frequent_tokens),
            1,
            length("text") - min_overlap + 1,
        ),
        bucket_of,
    )
    entry_expr = "named_struct('bucket', bucket, 'usable', length(text) + 1 - int(array_position(buckets, bucket)))"
    # Each text is replicated to many tiles, so repartition even a small input across all cores first.
    repartitioned = texts.repartition(
        texts.sparkSession.sparkContext.defaultParallelism, "text"
    )
    entries_expr = (
        f"inline_outer(transform(array_distinct(buckets), bucket -> {entry_expr}))"
    )
    return (
        repartitioned.withColumn("buckets", buckets)
        .selectExpr("*", entries_expr)
        .drop("tokens", "buckets")
    )
