"""Exact, deterministic mixing of corpus sources to target weights.

Each source's documents are concatenated in a seeded order and split into blocks with a fixed word count. A splitting
tree distributes each source's block quota across the output shards. Planning uses only word counts; the text is not
shuffled until the mixture is rendered.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftright,
    struct,
    xxhash64,
)

from brandweave.llm.corpus import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    with_document_key,
    document_key,
    survivors,
)
from brandweave.llm.splitting_tree import (
    DRAW_SCHEMA,
    SplittingTree,
    compute_block_quotas,
)
from brandweave.operators.relational import skew_aware_join
from brandweave.session import SHUFFLE_PARTITIONS_SETTING
from brandweave.workspace import materialize, get_task_count

MAX_SOURCES = 100_000
MIN_SHARDS, BLOCKS_PER_SHARD = 64, 16_384
MIN_RANGE_BITS = 8
SEGMENT_COLUMNS = ("shard", "position", "offset", "epoch", "first_word", "words")


@dataclass(frozen=True)
class Mixture:
    """The plan for a weighted mixture of sources.

    `sources` holds each source's size and target, and `layout` holds each document's word offset within its source.
    `pieces` has one row per contiguous document segment: `words` words starting at `first_word` are placed at `offset`
    in the block at `position` of `shard`, during pass `epoch` over the source. All indexes are zero-based.
    """

    documents: DataFrame
    sources: DataFrame
    layout: DataFrame
    pieces: DataFrame
    shards: int

    def usage(self) -> DataFrame:
        """Return the number of words sampled from each input row.

        The columns are `doc_id`, `size`, `source_size`, `target`, `taken` (including repeats) and `source`.
        """
        join_keys = ["source_no", "start", "size"]
        sampled_counts = self.pieces.groupBy(join_keys).agg(
            F.sum("words").alias("taken")
        )
        usage_df = skew_aware_join(self.layout, sampled_counts, join_keys, "left").join(
            broadcast(self.sources), "source_no"
        )
        return usage_df.selectExpr(
            "doc_id.id AS doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0L) AS taken",
            "source",
        )

    def render(self) -> DataFrame:
        """Build the mixed corpus: each segment's `doc_id`, `source`, `text` and location, sorted within each shard."""
        segments = self.pieces.groupBy("doc_id", "source_no", "start").agg(
            collect_list(struct(*SEGMENT_COLUMNS)).alias("cuts")
        )
        all_documents = self.layout.withColumn("kept", lit(True))
        texts = with_document_key(
            survivors(self.documents.select("doc_id", "text"), all_documents)
        )
        num_partitions = int(texts.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING))
        words_with_whitespace = regexp_extract_all(
            "text",
            lit(f"{WHITESPACE_PATTERN}*+{WORD_PATTERN}{WHITESPACE_PATTERN}*+"),
            0,
        )
        segments_sql = "transform(cuts, cut -> struct(cut, array_join(slice(parts, cut.first_word + 1, cut.words), '') AS text))"
        return (
            texts.join(segments.hint("shuffle_hash"), "doc_id")
            .select(
                "doc_id",
                "source_no",
                "cuts",
                explode(array(words_with_whitespace)).alias("parts"),
            )
            .select("doc_id", "source_no", inline(expr(segments_sql)))
            .join(broadcast(self.sources), "source_no")
            .select(col("doc_id.id").alias("doc_id"), "source", "text", "cut.*")
            .repartitionById(
                min(self.shards, max(num_partitions, MIN_SHARDS)),
                col("shard").cast("int"),
            )
            .sortWithinPartitions("shard", "position", "offset")
        )


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float],
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shards: int | None = None,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of `share` times the corpus word count, sampling each `source` according to its weight.

    Each source is capped at `max_epochs` passes, and any shortfall is redistributed to the others by weight. Each
    source contributes its target, rounded to a whole word. A null source is treated as a regular source, and a source
    without a weight contributes nothing. Null and blank texts have size 0 and are never sampled. Every row is a
    separate document, even if it is a duplicate or has a null id. The result depends on the rows and the seed, not on
    input partitioning.
    """
    if (
        min(block_words, max_epochs, 1 if shards is None else shards) < 1
        or min([share, seed, *weights.values()]) < 0
    ):
        raise ValueError(
            "block_words, max_epochs and shards must be positive; share, seed and weights not negative"
        )
    spark = documents.sparkSession
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    document_sizes = materialize(
        documents.select(
            document_key().alias("doc_id"), "source", word_count.alias("size")
        )
    )
    source_stats = _collect_source_rows(
        document_sizes.groupBy("source").agg(
            F.sum("size").alias("size"), count("*").alias("documents")
        )
    )
    source_sizes = [row.size for row in source_stats]
    caps = [max_epochs * size for size in source_sizes]
    targets = allocate_capped_targets(
        Fraction(share) * sum(source_sizes),
        [weights.get(row.source, 0) for row in source_stats],
        caps,
    )
    source_columns = {
        "source_no": np.arange(len(source_stats)),
        "source": pa.array([row.source for row in source_stats], pa.string()),
        "source_size": np.array(source_sizes, np.int64),
        "target": np.array(targets, np.float64),
    }
    sources = spark.createDataFrame(pa.table(source_columns))
    layout = _assign_word_offsets(
        document_sizes, sources, sum(row.documents for row in source_stats), seed
    )

    quotas = np.array([round(target) for target in targets], np.int64)
    num_blocks = int(
        compute_block_quotas(source_columns["source_size"], quotas, block_words).sum()
    )
    shards = shards or max(MIN_SHARDS, math.ceil(num_blocks / BLOCKS_PER_SHARD))
    tree = SplittingTree(
        source_columns["source_size"], quotas, block_words, shards, seed
    )
    num_tasks = min(
        shards,
        max(get_task_count(spark, num_blocks), spark.sparkContext.defaultParallelism),
    )
    sampled_blocks = materialize(
        spark.range(shards, numPartitions=num_tasks).mapInArrow(
            tree.draw_shards, DRAW_SCHEMA
        )
    )
    return Mixture(
        documents,
        sources,
        layout,
        _build_segments(layout, sampled_blocks, block_words),
        shards,
    )


def get_source_names(documents: DataFrame) -> list[str | None]:
    """Return the distinct source names, sorted by code point with nulls last."""
    return [
        row.source
        for row in _collect_source_rows(documents.select("source").distinct())
    ]


def allocate_capped_targets(
    total: Fraction, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate `total` by weight, capping each target and redistributing the excess to the remaining sources."""
    targets = [Fraction(0)] * len(caps)
    nonzero_weights = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight
    }
    remaining_weight = sum(nonzero_weights.values())
    for source in sorted(
        nonzero_weights, key=lambda source: caps[source] / nonzero_weights[source]
    ):
        targets[source] = min(
            total * nonzero_weights[source] / remaining_weight, Fraction(caps[source])
        )
        total = total - targets[source]
        remaining_weight = remaining_weight - nonzero_weights[source]
    return targets


def _collect_source_rows(sources: DataFrame) -> list:
    rows = sources.orderBy(asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources; group them first")
    return rows


def _assign_word_offsets(
    document_sizes: DataFrame, sources: DataFrame, num_documents: int, seed: int
) -> DataFrame:
    """Compute each document's `start` word offset within its source.

    The cumulative sum is computed per hash range, so no window partition has to hold all of a source's documents.
    """
    range_bits = max(
        MIN_RANGE_BITS,
        get_task_count(document_sizes.sparkSession, num_documents).bit_length(),
    )
    hashed_df = (
        document_sizes.join(
            broadcast(sources), document_sizes.source.eqNullSafe(sources.source)
        )
        .select(
            "doc_id", "source_no", "size", xxhash64(lit(seed), "doc_id").alias("lot")
        )
        .withColumn("stretch", shiftright("lot", 64 - range_bits))
    )
    range_keys = ["source_no", "stretch"]
    source_window = (
        Window.partitionBy("source_no")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    range_window = (
        Window.partitionBy(range_keys)
        .orderBy("lot", "doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    range_sizes = hashed_df.groupBy(range_keys).agg(F.sum("size").alias("words"))
    range_offsets = range_sizes.select(
        *range_keys, (F.sum("words").over(source_window) - col("words")).alias("base")
    )
    start = col("base") + F.sum("size").over(range_window) - col("size")
    return materialize(
        hashed_df.join(range_offsets, range_keys).select(
            "doc_id", "source_no", "size", start.alias("start")
        )
    )


def _build_segments(
    layout: DataFrame, sampled_blocks: DataFrame, block_words: int
) -> DataFrame:
    """Intersect each document's word range with the sampled blocks."""
    block_ids = expr(
        f"sequence(start DIV {block_words}, (start + size - 1) DIV {block_words})"
    )
    block_start = col("block") * block_words
    segment_start = greatest("start", block_start)
    segment_end = least(col("start") + col("size"), block_start + col("block_size"))
    return (
        layout.filter("size > 0")
        .withColumn("block", explode(block_ids))
        .join(sampled_blocks, ["source_no", "block"])
        .withColumns(
            {
                "offset": segment_start - block_start,
                "first_word": segment_start - col("start"),
                "words": segment_end - segment_start,
            }
        )
        .filter("words > 0")
        .select(*layout.columns, *SEGMENT_COLUMNS)
    )
