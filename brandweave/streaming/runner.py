"""Exactly-once streaming sinks for output folders and incremental tables."""

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from brandweave.operators.relational import first_row_per_key
from brandweave.session import SHUFFLE_PARTITIONS_SETTING
from brandweave.sources.files import (
    exists,
    is_finished,
    mark_finished,
    create_empty_df,
    replace_parquet,
)
from brandweave.sources.versions import IncrementalTable
from brandweave.workspace import is_local, materialize, scratch_scope

STATE_PARTITIONS_SETTING = "spark.brandweave.statePartitions"

# Approximate input size of each micro-batch when processing a backlog.
BATCH_BYTES = 64 << 30

# Called with the 1-based batch number and the batch DataFrame.
BatchHandler = Callable[[int, DataFrame], None]

# State that retains every match outgrows the heap; RocksDB keeps it on disk.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def append_to_folder(
    stream: DataFrame,
    name: str,
    output_dir: str,
    poll_seconds: int | None,
    filter_batch: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Append each batch to Parquet folder `name`, applying `filter_batch` if given, and return the folder's contents.

    Each batch is written to its own partition. A replayed batch is skipped if its partition is already committed.
    """
    spark = stream.sparkSession
    folder = f"{output_dir}/{name}"

    def append_batch(batch_number: int, batch: DataFrame) -> None:
        if not is_finished(spark, partition_path := f"{folder}/batch={batch_number}"):
            replace_parquet(
                filter_batch(batch) if filter_batch else batch, partition_path
            )
            mark_finished(spark, partition_path)

    _run(stream, "append", output_dir, poll_seconds, append_batch)
    if not exists(spark, folder):
        return create_empty_df(spark, stream.schema)
    return spark.read.schema(stream.schema).parquet(folder).drop("batch")


def update_table(
    stream: DataFrame,
    table: IncrementalTable,
    output_dir: str,
    poll_seconds: int | None,
    write_batch: BatchHandler | None = None,
) -> DataFrame:
    """Commit each micro-batch as the next version of `table`, and return the table's contents.

    Version 0 is reserved for the initial state. `write_batch` must append the batch's version as its final step; by
    default the batch is appended as is. A replayed batch is skipped if its version is already committed.
    """

    def commit_batch(version: int, batch: DataFrame) -> None:
        if not table.changes.has(version):
            (write_batch or table.append)(version, batch)

    _run(stream, "update", output_dir, poll_seconds, commit_batch)
    return table.read()


def make_upsert_reducer(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a reducer that applies upserts by keeping the latest version of each key."""
    return lambda df: first_row_per_key(df, keys, [desc("version")])


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows from the stream, however late they arrive.

    Streaming deduplication has no map-side combine, so all duplicates of a row would be shuffled to one task.
    Deduplicating within each Arrow batch first provides that step.
    """
    return stream.mapInArrow(
        _deduplicate_batches, stream.schema.toNullable()
    ).dropDuplicates()


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def _run(
    stream: DataFrame,
    output_mode: str,
    output_dir: str,
    poll_seconds: int | None,
    handler: BatchHandler,
) -> None:
    spark = stream.sparkSession

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            # Even a replayed batch must be computed so that Spark commits its state. Materializing also moves it out
            # of the stream's session, where adaptive query execution is disabled and skewed keys would not be split.
            handler(batch_id + 1, materialize(batch, spark))

    trigger = (
        {"availableNow": True}
        if poll_seconds is None
        else {"processingTime": f"{poll_seconds} seconds"}
    )
    writer = (
        _with_isolated_session(stream)
        .writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .trigger(**trigger)
    )
    query = writer.option("checkpointLocation", f"{output_dir}/progress").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _with_isolated_session(stream: DataFrame) -> DataFrame:
    """Bind the stream to a copy of its session, so that its settings do not affect other jobs.

    The state store is RocksDB unless the caller configured another. A new stream permanently takes its state partition
    count from the shuffle setting, and each partition adds overhead to every batch. A value tuned for large batch jobs,
    which coalesce excess partitions, would be far too high.
    """
    spark = stream.sparkSession
    stream_session = stream.sparkSession.newSession()
    shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))
    default = (
        min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else shuffle_partitions
    )
    state_partitions = spark.conf.get(STATE_PARTITIONS_SETTING, str(default))
    stream_conf = {
        **STATE_SETTINGS,
        **spark.conf.getAll,
        SHUFFLE_PARTITIONS_SETTING: state_partitions,
    }
    for key, value in stream_conf.items() - stream_session.conf.getAll.items():
        stream_session.conf.set(key, value)
    view_name = f"stream_{uuid.uuid4().hex}"
    stream.createGlobalTempView(view_name)
    try:
        return stream_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
