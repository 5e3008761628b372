"""Detect benchmark items in documents, even when their numbers, names or units have been substituted.

Both sides are normalized to templates and joined on the hashes of their token windows. Matches at the same relative
offset form an alignment, whose slots must be filled consistently: a value that repeats in the item must repeat in the
document, and distinct names must stay distinct. A size-capped Bloom filter prunes non-matching windows before the join.

Capitalization may indicate a name or just be stylistic, so both sides are parsed twice: once with name detection and
once case-insensitively. The `reading` column records the parse mode.

A window that is mostly slots would match any list of numbers, so on its own it only matches verbatim. Its template is
used to extend alignments anchored by more selective windows.

A document's matching windows are hashed together into a signature, the `quote` column. Each distinct signature is
aligned only once, which avoids a many-to-many join when many documents and many items share a passage.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_xor,
    bool_and,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    flatten,
    lag,
    least,
    lit,
    posexplode,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from brandweave.llm.templates import CASELESS, FIXED, NAME, Templates
from brandweave.llm.words import iter_chunks
from brandweave.operators.relational import skew_aware_join
from brandweave.workspace import materialize, measure

WINDOW_SCHEMA = "key long, position long, tokens long, kinds array<tinyint>, values array<long>, reading int, role int"
WINDOWS_PER_BATCH = 1 << 16
# What a window's key hashes: a template that starts an alignment, the literal values, or a template that extends one.
ANCHOR, LITERAL, EXTENSION = range(3)

# The Bloom filter uses 64 bits per benchmark window, capped at 32 MB. Each probe uses a different bit range of the key.
FILTER_BITS_PER_WINDOW = 64
MAX_FILTER_BITS = 1 << 28
PROBE_SHIFTS = (36, 18, 0)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_item_tokens: int = 4,
    min_matched_tokens: int = 13,
    min_coverage: float = 0.6,
    slot_tolerance: float = 0.1,
) -> DataFrame:
    """Check each document for contamination against `benchmark`, a table of `item_id` and `text` of any size.

    A document is contaminated if its consistent or verbatim windows cover at least `min_matched_tokens` tokens of one
    item, or at least a `min_coverage` fraction of it. An alignment may have up to `slot_tolerance` conflicts per slot.
    Case and punctuation are ignored. Items shorter than `window` must match in full, and items shorter than
    `min_item_tokens` are skipped as uninformative. An alignment with less than half a window of fixed tokens in total,
    such as a list of numbers, only counts where it matches verbatim.

    Returns one row per input row: `doc_id`, `contaminated`, the number of matched `items`, and the `item_id`,
    `matched_tokens`, `coverage` and `reparameterised` flag of the best-covered item (ties go to the lowest id). Null
    and empty texts are never contaminated. Rows with the same id, including null, all get the result of the most
    contaminated one. Items are deduplicated by text, keeping the lowest id.
    """
    if not 1 <= min_item_tokens <= window:
        raise ValueError("min_item_tokens must be from 1 to window")
    items = _build_item_windows(benchmark, window, min_item_tokens)
    item_stats = measure(
        items,
        windows=count("*"),
        widths=collect_set(size("kinds")),
        longest=F.max("tokens"),
    )
    bloom_filter = _build_bloom_filter(items, item_stats.windows)
    texts = documents.select(
        struct("doc_id").alias("document"), xxhash64("text").alias("version"), "text"
    )
    candidates = _extract_windows(
        texts, item_stats.widths, bloom_filter, item_stats.longest or 0
    )
    hits = skew_aware_join(
        candidates, items.select("key").distinct(), "key", "left_semi"
    )
    document_windows = materialize(
        _group_matching_windows(hits, item_stats.longest or 0)
    )
    item_coverage = _covers(
        _match_windows(
            materialize(document_windows.drop("document").distinct()), items
        ),
        slot_tolerance,
    )

    leaked_items = item_coverage.filter(
        (col("matched_tokens") >= min_matched_tokens)
        | (col("coverage") >= min_coverage)
    )
    # AQE replans the query after each shuffle and retains every version's metrics. Materialize to keep plans small.
    leaked_items = materialize(leaked_items)
    match_columns = ["item_id", "reparameterised", "matched_tokens", "coverage"]
    signature_results = leaked_items.groupBy("quote").agg(
        count_distinct("item").alias("items"),
        F.min(struct(-col("coverage"), -col("matched_tokens"), *match_columns)).alias(
            "best"
        ),
    )
    document_matches = skew_aware_join(
        document_windows.select("document", "quote").distinct(),
        signature_results,
        "quote",
    )
    document_results = document_matches.groupBy("document").agg(
        F.max("items").alias("items"), F.min("best").alias("best")
    )
    return skew_aware_join(
        texts.select("document"), materialize(document_results), "document", "left"
    ).selectExpr(
        "document.doc_id",
        "best IS NOT NULL AS contaminated",
        "coalesce(items, 0L) AS items",
        "best.item_id",
        "coalesce(best.matched_tokens, 0) AS matched_tokens",
        "coalesce(best.coverage, 0D) AS coverage",
        "coalesce(best.reparameterised, false) AS reparameterised",
    )


def _build_item_windows(
    benchmark: DataFrame, window: int, min_item_tokens: int
) -> DataFrame:
    """Build the windows of each distinct benchmark text. Texts without names need only the case-insensitive parse."""
    distinct_items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    texts = distinct_items.select("item_id", xxhash64("text").alias("item"), "text")
    find_windows = partial(
        _find_item_windows, widths=range(min_item_tokens, window + 1)
    )
    return materialize(texts.mapInArrow(find_windows, _build_window_schema(texts)))


def _extract_windows(
    texts: DataFrame, widths: Sequence[int], sieve: np.ndarray, longest_item: int
) -> DataFrame:
    find_windows = partial(
        _find_candidates, widths=widths, sieve=sieve, longest_item=longest_item
    )
    return texts.mapInArrow(find_windows, _build_window_schema(texts))


def _build_window_schema(texts: DataFrame) -> StructType:
    return StructType([*texts.drop("text").schema, *StructType.fromDDL(WINDOW_SCHEMA)])


def _build_bloom_filter(items: DataFrame, windows: int) -> np.ndarray:
    num_bits = min(
        1 << (FILTER_BITS_PER_WINDOW * max(windows, 1)).bit_length(), MAX_FILTER_BITS
    )
    probes = array(
        *(shiftright("key", shift).bitwiseAND(num_bits - 1) for shift in PROBE_SHIFTS)
    )
    bits_by_word = items.select(explode(probes).alias("bit")).groupBy(
        expr("int(bit DIV 64)").alias("index")
    )
    bitmasks = bits_by_word.agg(
        expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits")
    ).toArrow()
    bloom_filter = np.zeros(num_bits // 64, np.int64)
    bloom_filter[bitmasks["index"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bloom_filter


def _group_matching_windows(hits: DataFrame, longest_item: int) -> DataFrame:
    """Return each document's matching windows, with their combined 128-bit signature as `quote`.

    The signature depends on the gaps between windows, not their absolute positions. Gaps are capped at the longest
    item's length, since no alignment can span one that long. The same gap separates the two parse modes.
    """
    document_spec = Window.partitionBy("document", "version")
    ordered_spec = document_spec.orderBy("position")
    gap = least(col("position") - lag("position").over(ordered_spec), lit(longest_item))
    hash_parts = (
        bit_xor(xxhash64(lit(seed), "key", "found_at", "found")).over(document_spec)
        for seed in range(2)
    )
    position_expr = "position + shiftleft(bigint(reading), 40) AS position"
    return (
        hits.selectExpr("document", "version", "key", position_expr, "values AS found")
        .distinct()
        .withColumn("gap", gap)
        .withColumn("found_at", F.sum("gap").over(ordered_spec))
        .select(
            "document", array(*hash_parts).alias("quote"), "key", "found_at", "found"
        )
    )


def _match_windows(document_windows: DataFrame, items: DataFrame) -> DataFrame:
    """Join document and item windows on their key. Extensions are only looked up at positions implied by an anchor."""
    anchors, extensions = (
        items.filter(col("role") == role) for role in (ANCHOR, EXTENSION)
    )
    shift = (col("found_at") - col("position")).alias("shift")
    extensible_anchors = anchors.join(
        extensions.select("item", "reading").distinct(),
        ["item", "reading"],
        "left_semi",
    )
    alignments = (
        skew_aware_join(document_windows, extensible_anchors, "key")
        .select("quote", "item", "reading", shift)
        .distinct()
    )
    expected_extensions = skew_aware_join(
        materialize(alignments), extensions, ["item", "reading"]
    )
    expected_extensions = expected_extensions.withColumn(
        "found_at", col("position") + col("shift")
    ).drop("shift")
    direct_matches = skew_aware_join(
        document_windows, items.filter(col("role") != EXTENSION), "key"
    )
    return direct_matches.unionByName(
        expected_extensions.join(document_windows, ["quote", "key", "found_at"])
    )


def _covers(matches: DataFrame, slot_tolerance: float) -> DataFrame:
    """Compute token coverage per signature and item. Each group is bounded by one item's size times one document's."""
    group_columns = ["quote", "item_id", "item", "reading", "tokens"]
    tokens = matches.select(
        *group_columns,
        "position",
        (col("found_at") - col("position")).alias("shift"),
        (col("values") == col("found")).alias("verbatim"),
        posexplode(arrays_zip("kinds", "values", "found")).alias("offset", "token"),
    )
    token_position = col("position") + col("offset")
    item_value = col("token.values")
    document_value = col("token.found")
    is_slot = col("token.kinds") != FIXED
    is_name = col("token.kinds") == NAME
    substitution = xxhash64(item_value, document_value)

    def count_distinct_if(value: Column, condition: Column) -> Column:
        return size(collect_set(when(condition, value)))

    value_conflicts = count_distinct_if(substitution, is_slot) - count_distinct_if(
        item_value, is_slot
    )
    name_conflicts = count_distinct_if(substitution, is_name) - count_distinct_if(
        document_value, is_name
    )
    has_enough_fixed_tokens = 2 * count_distinct_if(token_position, ~is_slot) > F.max(
        "offset"
    )
    is_consistent = has_enough_fixed_tokens & (
        value_conflicts + name_conflicts
        <= slot_tolerance * count_distinct_if(token_position, is_slot)
    )
    covered_positions = when(is_consistent, collect_set(token_position)).otherwise(
        collect_set(when(col("verbatim"), token_position))
    )
    alignments = tokens.groupBy(*group_columns, "shift").agg(
        covered_positions.alias("covered"),
        (is_consistent & ~bool_and("verbatim")).alias("reparameterised"),
    )
    item_coverage = alignments.groupBy(group_columns).agg(
        size(array_distinct(flatten(collect_set("covered")))).alias("matched_tokens"),
        bool_or("reparameterised").alias("reparameterised"),
    )
    return item_coverage.withColumn("coverage", col("matched_tokens") / col("tokens"))


def _find_item_windows(
    batches: Iterator[pa.RecordBatch], widths: range
) -> Iterator[pa.RecordBatch]:
    """Yield the anchor, literal and extension windows of each benchmark item.

    At least half of an anchor's tokens must be fixed. If an item's fixed tokens are too far apart for that, its
    windows with the most fixed tokens are used as anchors instead.
    """
    for rows, templates in _iter_templates(batches):
        row_indices = templates.owners
        is_needed = (templates.reading == CASELESS) | np.isin(
            row_indices, row_indices[templates.kinds == NAME]
        )
        item_widths = np.where(
            is_needed, np.minimum(np.bincount(row_indices), widths[-1])[row_indices], 0
        )
        total_fixed = np.bincount(
            row_indices[templates.kinds == FIXED], minlength=len(rows)
        )
        for width in widths:
            keys = templates.window_keys(width)
            starts = np.flatnonzero(
                (item_widths[: len(keys)] == width)
                & (row_indices[: len(keys)] == row_indices[width - 1 :])
            )
            item_indices = row_indices[starts]
            fixed_counts = templates.fixed_tokens(width)[starts]
            max_fixed = np.zeros(len(rows), np.int16)
            np.maximum.at(max_fixed, item_indices, fixed_counts)
            anchors = starts[
                (2 * fixed_counts >= width)
                | (fixed_counts == max_fixed[item_indices])
                & (2 * total_fixed[item_indices] >= width)
            ]
            slot_heavy_starts = starts[2 * fixed_counts < width]
            yield from _described(
                rows, templates, anchors, keys[anchors], width, ANCHOR
            )
            yield from _described(
                rows,
                templates,
                slot_heavy_starts,
                templates.literal_keys(slot_heavy_starts, width),
                width,
                LITERAL,
            )
            yield from _described(
                rows,
                templates,
                slot_heavy_starts,
                ~keys[slot_heavy_starts],
                width,
                EXTENSION,
            )


def _find_candidates(
    batches: Iterator[pa.RecordBatch],
    widths: Sequence[int],
    sieve: np.ndarray,
    longest_item: int,
) -> Iterator[pa.RecordBatch]:
    for rows, templates in _iter_templates(batches):
        for width in widths:
            keys = templates.window_keys(width)
            slot_heavy_starts = np.flatnonzero(
                2 * templates.fixed_tokens(width) < width
            )
            literal_keys = templates.literal_keys(slot_heavy_starts, width)
            anchors = _probe_bloom_filter(keys, sieve)
            literal_hits = _probe_bloom_filter(literal_keys, sieve)
            nearby_starts = slot_heavy_starts[
                anchors.searchsorted(slot_heavy_starts - longest_item)
                < anchors.searchsorted(slot_heavy_starts + longest_item)
            ]
            extensions = nearby_starts[_probe_bloom_filter(~keys[nearby_starts], sieve)]
            yield from _described(
                rows, templates, anchors, keys[anchors], width, ANCHOR
            )
            yield from _described(
                rows,
                templates,
                slot_heavy_starts[literal_hits],
                literal_keys[literal_hits],
                width,
                LITERAL,
            )
            yield from _described(
                rows, templates, extensions, ~keys[extensions], width, EXTENSION
            )


def _probe_bloom_filter(keys: np.ndarray, sieve: np.ndarray) -> np.ndarray:
    """Return the indices of the keys that may be present in the Bloom filter `sieve`."""
    indices = np.arange(len(keys))
    for shift in PROBE_SHIFTS:
        bit_positions = (keys >> shift) & (64 * len(sieve) - 1)
        hits = np.flatnonzero((sieve[bit_positions >> 6] >> (bit_positions & 63)) & 1)
        indices, keys = indices[hits], keys[hits]
    return indices


def _iter_templates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Templates]]:
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            for templates in Templates.readings(batch["text"][chunk]):
                yield batch[chunk].drop_columns("text"), templates


def _described(
    rows: pa.RecordBatch,
    templates: Templates,
    starts: np.ndarray,
    keys: np.ndarray,
    width: int,
    role: int,
) -> Iterator[pa.RecordBatch]:
    for offset in range(0, len(starts), WINDOWS_PER_BATCH):
        batch_slice = slice(offset, offset + WINDOWS_PER_BATCH)
        row_indices, windows = templates.windows(
            starts[batch_slice], keys[batch_slice], width
        )
        windows["role"] = pa.array(np.full(len(row_indices), role, np.int32))
        yield pa.record_batch(
            [*rows.take(row_indices).columns, *windows.values()],
            [*rows.column_names, *windows],
        )
