"""Corpus table schemas, and helpers for reading documents and filtering them by an operator's results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from brandweave.operators.relational import first_row_per_key
from brandweave.schemas import LONG, TEXT, build_schema, texts
from brandweave.sources.tables import read_parquet
from brandweave.workspace import materialize, rows_per_task

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BATCH_BYTES = 4 << 20

CORPUS_SCHEMAS = {
    "documents": build_schema(
        doc_id=LONG, **texts("text", "lang", "source"), n_chars=LONG
    ),
    "labels": build_schema(doc_id=LONG, quality=LONG, toxic=LONG),
    "pages": build_schema(page_id=LONG, **texts("url", "html")),
    "benchmark": build_schema(item_id=LONG, text=TEXT),
}


def read_corpus(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read `<folder>/<table_name>.parquet` with its declared schema."""
    return read_parquet(
        spark,
        f"{str(folder).rstrip('/')}/{table_name}.parquet",
        CORPUS_SCHEMAS[table_name],
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to a few megabytes, unless a size is already configured.

    Several copies of each batch are held off-heap. A text that exceeds the limit is still sent whole. The setting
    is not restored, because the DataFrames that need it are evaluated lazily.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, TEXT_BATCH_BYTES)


def document_key() -> Column:
    """Build a key that distinguishes documents even with null or duplicate ids. Sorts by `doc_id`, nulls last."""
    return expr(
        "named_struct('missing', doc_id IS NULL, 'id', doc_id, 'text_hash', xxhash64(text))"
    )


def with_document_key(documents: DataFrame) -> DataFrame:
    """Replace `doc_id` with `document_key()` so that operator results can be joined back to the documents."""
    return documents.withColumn("doc_id", document_key())


def pack_documents(documents: DataFrame) -> DataFrame:
    """Select `document_key()` as `doc_id` and nest all columns in a `row` struct to avoid name collisions."""
    return documents.select(document_key().alias("doc_id"), struct("*").alias("row"))


def deduplicate_documents(packed_documents: DataFrame) -> DataFrame:
    """Keep one row per document key, chosen deterministically."""
    return first_row_per_key(
        packed_documents, ["doc_id"], [col("row").dropFields("text").cast("string")]
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a join hint to a narrow, materialized DataFrame that will be joined with full document texts.

    Broadcast it if its row count is within the per-task limit, which avoids shuffling the texts. Otherwise use a
    shuffle hash join, which holds only the narrow rows in memory and avoids sorting the texts.
    """
    return df.hint(
        "broadcast" if df.count() <= rows_per_task(df.sparkSession) else "shuffle_hash"
    )


def sample_by_hash(df: DataFrame, row_count: int, limit: int) -> DataFrame:
    """Deterministically sample `limit` of `row_count` rows by taking the smallest `lot`, which must be a 64-bit hash.

    Rows are prefiltered by a hash threshold; otherwise every partition would send `limit` rows to a single task.
    """
    fraction = min((1.25 * limit + 100) / max(row_count, 1), 1)
    return (
        df.filter(col("lot") <= (2 * fraction - 1) * 2.0**63)
        .orderBy("lot", *df.columns)
        .limit(limit)
    )


def without(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Remove the documents whose document key appears in the `doc_id` column of `excluded`."""
    excluded = broadcast_if_small(materialize(excluded.select("doc_id").distinct()))
    return (
        pack_documents(documents).join(excluded, "doc_id", "left_anti").select("row.*")
    )


def survivors(documents: DataFrame, filter_results: DataFrame) -> DataFrame:
    """Return one row per document key marked `kept`, given one result per row of `with_document_key(documents)`."""
    key_stats = filter_results.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), count("*").alias("copies")
    )
    affected_keys = materialize(key_stats.filter("NOT kept OR copies > 1"))
    retained = pack_documents(documents).join(
        broadcast_if_small(affected_keys), "doc_id", "left_anti"
    )
    if not (duplicate_keys := affected_keys.filter("kept")).isEmpty():
        retained = retained.unionByName(
            deduplicate_documents(
                pack_documents(documents).join(
                    broadcast_if_small(duplicate_keys), "doc_id", "left_semi"
                )
            )
        )
    return retained.select("row.*")
