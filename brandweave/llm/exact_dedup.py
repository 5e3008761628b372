"""Exact deduplication using a sharded cuckoo-filter index of text digests.

Texts are duplicates if they are identical after removing all whitespace. Only short hash keys are shuffled to the
filters. A miss guarantees that a text is new; only hits are fetched and compared with the content in their shard.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    explode,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    sha2,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, IntegerType, StructType

from brandweave.llm.corpus import WHITESPACE_PATTERN, broadcast_if_small
from brandweave.llm.cuckoo import KEY_BITS, CuckooFilter, ResizableCuckooFilter
from brandweave.operators.relational import skew_aware_join
from brandweave.schemas import LONG, TEXT, build_schema
from brandweave.sources.files import (
    read_completion_metadata,
    mark_finished,
    create_empty_df,
)
from brandweave.workspace import materialize, rows_per_task

MIN_SHARDS = 128
FILTER_SCHEMA = build_schema(shard=IntegerType(), slots=BinaryType(), keys=BinaryType())
UPDATED_FILTER_SCHEMA = StructType(
    [*FILTER_SCHEMA, *build_schema(found=ArrayType(LONG))]
)
KEY_SCHEMA = build_schema(shard=IntegerType(), key=LONG)
CONTENT_COLUMNS = ["text_sha256", "content"]


def find_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Insert all documents into an empty index and return the deduplication results; see `DigestIndex.insert`."""
    spark = documents.sparkSession
    shards = max(MIN_SHARDS, math.ceil(documents.count() / rows_per_task(spark)))
    return DigestIndex.empty(
        spark, shards, documents.select("doc_id").schema[0].dataType
    ).insert(documents)[0]


@dataclass(frozen=True)
class DigestIndex:
    """Immutable index of the distinct texts in a changing corpus. Every update returns a new index.

    `filters` has one row per shard, with its filter and stored keys. `entries` has one row per indexed text, with its
    content and the id of the retained document, partitioned by shard.
    """

    shards: int
    filters: DataFrame
    entries: DataFrame

    @staticmethod
    def empty(
        spark: SparkSession, shards: int, id_type: DataType = LONG
    ) -> "DigestIndex":
        """Create an empty index. A task loads a whole shard, so plan for up to a few million texts per shard."""
        entries = create_empty_df(
            spark,
            StructType(
                [
                    *KEY_SCHEMA,
                    *build_schema(text_sha256=TEXT, content=TEXT, keep_id=id_type),
                ]
            ),
        )
        return DigestIndex(shards, create_empty_df(spark, FILTER_SCHEMA), entries)

    @staticmethod
    def load(spark: SparkSession, folder: str) -> "DigestIndex":
        if (metadata := read_completion_metadata(spark, folder)) is None:
            raise FileNotFoundError(f"{folder} holds no finished index")
        entries = spark.read.schema(StructType.fromJson(metadata["entries"])).parquet(
            f"{folder}/entries"
        )
        return DigestIndex(
            metadata["shards"],
            spark.read.schema(FILTER_SCHEMA).parquet(f"{folder}/filters"),
            entries,
        )

    def save(self, folder: str) -> "DigestIndex":
        """Write the index to a new folder and return the reloaded index."""
        spark = self.filters.sparkSession
        self.filters.write.parquet(f"{folder}/filters")
        sorted_entries = self.entries.repartition("shard").sortWithinPartitions(
            "shard", "key"
        )
        sorted_entries.write.partitionBy("shard").parquet(f"{folder}/entries")
        mark_finished(
            spark, folder, shards=self.shards, entries=self.entries.schema.jsonValue()
        )
        return DigestIndex.load(spark, folder)

    def insert(self, documents: DataFrame) -> tuple[DataFrame, "DigestIndex"]:
        """Insert documents and return their deduplication results and the updated index.

        There is one result per input row: `doc_id`, `keep_id` (the retained document), `group_size` (rows with this
        text, including any existing entry), `kept` and `text_sha256` (of the text without whitespace). An already
        indexed document is always retained. Otherwise the longest original text is preferred, then the smallest id,
        with nulls last. Exactly one of several identical rows is kept. Null, empty and blank texts are equal.
        """
        documents = documents.select(struct("doc_id").alias("tag"), "doc_id", "text")
        digests = materialize(
            self._described(documents).select(
                "doc_id", "text_sha256", *KEY_SCHEMA.names
            )
        )
        filters = self._changed(
            digests.select(KEY_SCHEMA.names).mapInArrow(
                _cap_duplicate_keys, KEY_SCHEMA
            ),
            ResizableCuckooFilter.add,
        )
        hits = filters.select("shard", explode("found").alias("key"))
        digests = digests.withColumn("tag", struct("doc_id"))
        candidate_ids = broadcast_if_small(
            materialize(
                skew_aware_join(digests, hits, "key", "left_semi")
                .select("tag")
                .distinct()
            )
        )
        verified = self._verified(
            self._described(documents.join(candidate_ids, "tag", "left_semi")), hits
        )

        singleton_columns = {
            "keep_id": col("doc_id"),
            "group_size": lit(1).cast(LONG),
            "kept": lit(True),
        }
        misses = digests.join(candidate_ids, "tag", "left_anti").withColumns(
            singleton_columns
        )
        result_columns = ["doc_id", *singleton_columns, "text_sha256"]
        entry_columns = self.entries.columns
        new_entries = (
            self._described(documents.join(candidate_ids, "tag", "left_anti"))
            .withColumns(singleton_columns)
            .select(entry_columns)
        )
        entries = self.entries.union(new_entries).union(
            verified.filter("kept").select(entry_columns)
        )
        results = misses.select(result_columns).union(verified.select(result_columns))
        return results, DigestIndex(self.shards, filters.drop("found"), entries)

    def lookup(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id` and `keep_id` for each row whose text is already indexed, without updating the index."""
        hashed_documents = self._described(documents.select("doc_id", "text"))
        keys_by_shard = (
            hashed_documents.select(KEY_SCHEMA.names).distinct().groupBy("shard")
        )
        hits = materialize(
            keys_by_shard.cogroup(
                self.filters.drop("keys").groupBy("shard")
            ).applyInArrow(_probe_shard, KEY_SCHEMA)
        )
        return skew_aware_join(
            hashed_documents, materialize(self._stored(hits)), CONTENT_COLUMNS
        ).select("doc_id", "keep_id")

    def delete(self, digests: DataFrame) -> "DigestIndex":
        """Delete entries by `text_sha256`, so their texts count as new again. Unknown digests are ignored."""
        digests = materialize(digests.select("text_sha256").distinct())
        remaining_entries = self.entries.join(
            digests, "text_sha256", "left_anti"
        ).select(self.entries.columns)
        keys_to_remove = self.entries.join(digests, "text_sha256", "left_semi").join(
            remaining_entries, "key", "left_anti"
        )
        filters = self._changed(
            keys_to_remove.select(KEY_SCHEMA.names), ResizableCuckooFilter.remove
        )
        return DigestIndex(self.shards, filters.drop("found"), remaining_entries)

    def _described(self, documents: DataFrame) -> DataFrame:
        text = coalesce("text", lit(""))
        return (
            documents.withColumns(
                {
                    "length": length(text),
                    "content": regexp_replace(text, WHITESPACE_PATTERN, ""),
                }
            )
            .select("doc_id", "length", "content")
            .withColumn("text_sha256", sha2("content", 256))
            .withColumn(
                "key",
                conv(substring("text_sha256", 1, KEY_BITS // 4), 16, 10).cast(LONG),
            )
            .withColumn("shard", pmod(xxhash64("key"), lit(self.shards)).cast("int"))
        )

    def _changed(self, keys: DataFrame, change: Callable) -> DataFrame:
        """Apply `change` to each shard's filter and return the updated filters, with the matched keys in `found`."""
        update_shard = partial(_update_shard, change=change)
        cogrouped = keys.groupBy("shard").cogroup(self.filters.groupBy("shard"))
        return materialize(
            cogrouped.applyInArrow(
                lambda shard, shard_keys, stored: update_shard(
                    shard, shard_keys, stored
                ),
                UPDATED_FILTER_SCHEMA,
            )
        )

    def _stored(self, hits: DataFrame) -> DataFrame:
        """Return the entries whose keys are in `hits`. Shards without a hit are pruned from the scan."""
        hit_shards = [row.shard for row in hits.select("shard").distinct().collect()]
        entries = self.entries.filter(col("shard").isin(hit_shards))
        return entries.join(hits, "key", "left_semi").select(
            *CONTENT_COLUMNS, "keep_id"
        )

    def _verified(self, candidates: DataFrame, hits: DataFrame) -> DataFrame:
        """Verify candidate duplicates by content and select the document to keep in each group."""
        candidates = materialize(
            candidates.withColumn("serial", monotonically_increasing_id())
        )
        incoming = candidates.selectExpr(
            *CONTENT_COLUMNS, "doc_id", "true AS new", "length", "serial"
        )
        existing = self._stored(hits).selectExpr(
            *CONTENT_COLUMNS, "keep_id", "false", "0", "-1L"
        )
        sort_key = struct("new", -col("length"), isnull("doc_id"), "doc_id", "serial")
        groups = incoming.union(existing).groupBy(CONTENT_COLUMNS)
        groups = groups.agg(
            F.min(sort_key).alias("first"), count("*").alias("group_size")
        )
        return skew_aware_join(candidates, groups, CONTENT_COLUMNS).withColumns(
            {
                "keep_id": col("first.doc_id"),
                "kept": col("serial") == col("first.serial"),
            }
        )


def _cap_duplicate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep at most two copies of each key per batch to limit shard skew. Two are enough to trigger a filter hit."""
    for batch in batches:
        _, first_indices, counts = np.unique(
            batch["key"].to_numpy(), return_index=True, return_counts=True
        )
        yield batch.take(np.repeat(first_indices, np.minimum(counts, 2)))


def _update_shard(
    shard: tuple, keys: pa.Table, stored: pa.Table, change: Callable
) -> pa.Table:
    shard_filter = ResizableCuckooFilter()
    for row in stored.to_pylist():
        shard_filter = ResizableCuckooFilter(
            CuckooFilter.from_bytes(row["slots"]), np.frombuffer(row["keys"], "<i8")
        )
    found_keys = change(shard_filter, keys["key"].to_numpy())
    return pa.table(
        {
            "shard": pa.array([shard[0].as_py()], pa.int32()),
            "slots": [shard_filter.filter.slots.tobytes()],
            "keys": [shard_filter.keys.astype("<i8").tobytes()],
            "found": pa.array([found_keys], pa.list_(pa.int64())),
        }
    )


def _probe_shard(keys: pa.Table, stored: pa.Table) -> pa.Table:
    shard_filter = (
        CuckooFilter.from_bytes(stored["slots"][0].as_py())
        if len(stored)
        else CuckooFilter.empty()
    )
    return keys.filter(shard_filter.contains(keys["key"].to_numpy()))
