"""Near-duplicate detection using SimHash fingerprints, bucketed by the anchors of a covering code."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col

from brandweave.llm.covering import Anchors
from brandweave.operators.components import connected_components
from brandweave.operators.relational import skew_aware_join
from brandweave.workspace import materialize

HASH_SEED = 42
SHINGLES_PER_BATCH = 1 << 16
FINGERPRINTS_PER_BATCH = 1024


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Returns one row per input row: `doc_id`, `fingerprint` (a signed long) and `component_id`, the minimum id in its
    group. Null and blank texts have fingerprint zero and are matched like any other. Duplicate rows share a group, and
    `component_id` is null only if every id in the group is null. Fingerprints are deduplicated before the search, so
    any number of exact duplicates is processed as one row.
    """
    fingerprints = materialize(
        documents.select(
            "doc_id", simhash(col("text"), shingle_words).alias("fingerprint")
        )
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    )
    components = connected_components(
        find_similar_fingerprint_pairs(distinct_fingerprints, max_distance),
        "resident",
        "visitor",
    )
    members = distinct_fingerprints.join(
        components.selectExpr("vertex AS fingerprint", "component"), "fingerprint"
    )
    group_ids = members.groupBy("component").agg(F.min("least_id").alias("group_id"))
    matched_fingerprints = skew_aware_join(
        components, group_ids, "component"
    ).selectExpr("vertex AS fingerprint", "group_id")
    groups = distinct_fingerprints.join(
        materialize(matched_fingerprints), "fingerprint", "left"
    )
    return skew_aware_join(fingerprints, groups, "fingerprint").select(
        "doc_id", "fingerprint", coalesce("group_id", "least_id").alias("component_id")
    )


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the bitwise majority of the XXH64 hashes of a text's word shingles, including repeats. Ties give 0.

    Only A to Z are lowercased. A text with fewer than `shingle_words` words is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(value.as_py() or b"", shingle_words)
                for value in texts
            ],
            pa.int64(),
        )

    return compute_fingerprints(text.cast("binary"))


def find_similar_fingerprint_pairs(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return the pairs `resident` < `visitor` within Hamming distance `max_distance`, given distinct fingerprints.

    Each `fingerprint` is replicated to all anchors in range and compared with the fingerprints assigned to them. A
    pair can appear once per shared cell. The comparison is a plain join, so Spark can split skewed cells, and the
    number of matches per fingerprint is bounded by the number of ways to flip up to `max_distance` bits.
    """
    anchors = Anchors.for_distance(max_distance)
    # Replication grows the table about 100x, so the input size is a poor guide to the partition count.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    values = fingerprints.select("fingerprint")
    index_df = values.mapInArrow(
        partial(_replicate_to_cells, cells=anchors.home_cells),
        "cell long, fingerprint long",
    )
    probe_df = values.repartition(num_partitions).mapInArrow(
        partial(_replicate_to_cells, cells=anchors.visited_cells), index_df.schema
    )
    return (
        probe_df.toDF("cell", "visitor")
        .join(index_df.toDF("cell", "resident").hint("merge"), "cell")
        .filter(
            f"resident < visitor AND bit_count(resident ^ visitor) <= {max_distance}"
        )
        .select("resident", "visitor")
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _replicate_to_cells(
    batches: Iterator[pa.RecordBatch], cells: Callable
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        for start in range(0, len(fingerprints), FINGERPRINTS_PER_BATCH):
            yield pa.record_batch(
                list(cells(fingerprints[start : start + FINGERPRINTS_PER_BATCH])),
                ["cell", "fingerprint"],
            )
