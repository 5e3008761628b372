"""Count the tokens per document in flat, unindexed token files.

Each file contains only fixed-width token ids, with a separator id after each document. Files are split into blocks
that are scanned for separators independently. A prefix scan over per-block summaries then gives each block the
number of documents that ended before it and the start offset of the document it continues.
"""

import re
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
)

from brandweave.workspace import materialize

BLOCK_SCHEMA = "file string, first long, ends array<int>, open_end boolean"
BLOCKS_PER_TASK = 32


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = 1 << 22,
    ranged_reads: bool = True,
) -> DataFrame:
    """Return one row per document in the files at `path`, whose token ids have the NumPy type `dtype`.

    The columns are `file`, the document's `ordinal` and `start` token offset in that file (both 0-based), the number
    of `tokens` excluding the separator, and whether it is `terminated` by one. Adjacent separators yield a document of
    0 tokens. Tokens after the last separator form an unterminated document, empty files yield no rows, and trailing
    bytes that do not form a complete token are ignored. A document may span any number of blocks.

    Tasks read their blocks as byte ranges through Arrow, so file size is unlimited. Disable `ranged_reads` for
    filesystems that only Spark can access: Spark then reads each file in full, which limits files to 2 GB.
    """
    token_dtype = np.dtype(dtype)
    if (
        block_tokens < 1
        or not np.iinfo(token_dtype).min <= separator <= np.iinfo(token_dtype).max
    ):
        raise ValueError(
            f"block_tokens must be positive and the separator must fit {dtype}"
        )
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    files = files.selectExpr(
        "_metadata.file_path AS file",
        f"length DIV {token_dtype.itemsize} AS total",
        "content",
    )
    files = files.filter("total > 0")
    scan = partial(
        _scan_blocks, separator=separator, kind=token_dtype, block_tokens=block_tokens
    )
    if not ranged_reads:
        return _merge_block_boundaries(
            materialize(
                files.mapInArrow(partial(scan, read=_split_file_contents), BLOCK_SCHEMA)
            )
        )
    block_starts = explode(sequence(lit(0), col("total") - 1, lit(block_tokens)))
    ranges = materialize(files.select("file", "total", block_starts.alias("first")))
    num_partitions = max(
        spark.sparkContext.defaultParallelism, ranges.count() // BLOCKS_PER_TASK
    )
    return _merge_block_boundaries(
        materialize(
            ranges.repartition(num_partitions).mapInArrow(
                partial(scan, read=_read_ranges), BLOCK_SCHEMA
            )
        )
    )


def summarize_token_counts(counts: DataFrame) -> DataFrame:
    """Aggregate the output of `count_tokens` by `file` into document count, total tokens and max document length."""
    return counts.groupBy("file").agg(
        count("*").alias("documents"),
        F.sum("tokens").alias("tokens"),
        F.max("tokens").alias("longest"),
    )


def _merge_block_boundaries(blocks: DataFrame) -> DataFrame:
    """Convert per-block end offsets into one row per document.

    The window runs over one small summary row per block, so a large file's documents stay distributed across tasks.
    """
    preceding_blocks = (
        Window.partitionBy("file")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = blocks.selectExpr(
        "file",
        "first",
        "size(ends) AS ended",
        "first + try_element_at(ends, -1) AS last",
    )
    block_offsets = summaries.select(
        "file",
        "first",
        coalesce(F.sum("ended").over(preceding_blocks), lit(0)).alias("earlier"),
        coalesce(F.max("last").over(preceding_blocks) + 1, lit(0)).alias("begun"),
    )
    document_start = expr("if(index = 0, begun, first + ends[index - 1] + 1)")
    return (
        blocks.join(block_offsets, ["file", "first"])
        .select("*", posexplode("ends").alias("index", "end"))
        .select(
            "file",
            (col("earlier") + col("index")).alias("ordinal"),
            document_start.alias("start"),
            (col("first") + col("end") - document_start).alias("tokens"),
            expr("NOT open_end OR index < size(ends) - 1").alias("terminated"),
        )
    )


def _scan_blocks(
    batches: Iterator[pa.RecordBatch],
    read: Callable,
    separator: int,
    kind: np.dtype,
    block_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the document end offsets in each block, adding one at EOF if the file's last document is unterminated."""
    for batch in batches:
        for file, total_tokens, block_start, content in read(
            batch, kind.itemsize, block_tokens
        ):
            tokens = np.frombuffer(
                content, kind, min(block_tokens, total_tokens - block_start)
            )
            unterminated = bool(
                block_start + len(tokens) == total_tokens and tokens[-1] != separator
            )
            ends = np.flatnonzero(np.append(tokens == separator, unterminated)).astype(
                np.int32
            )
            yield pa.record_batch(
                {
                    "file": [file],
                    "first": [block_start],
                    "ends": [ends],
                    "open_end": [unterminated],
                }
            )


def _read_ranges(
    ranges: pa.RecordBatch, width: int, block_tokens: int
) -> Iterator[tuple]:
    for row in ranges.to_pylist():
        filesystem, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", row["file"]))
        with filesystem.open_input_file(path) as file:
            yield row["file"], row["total"], row["first"], file.read_at(
                block_tokens * width, row["first"] * width
            )


def _split_file_contents(
    files: pa.RecordBatch, width: int, block_tokens: int
) -> Iterator[tuple]:
    for file, total_tokens, content in zip(
        files["file"].to_pylist(), files["total"].to_pylist(), files["content"]
    ):
        for block_start in range(0, total_tokens, block_tokens):
            yield file, total_tokens, block_start, content.as_buffer()[
                block_start * width :
            ]
