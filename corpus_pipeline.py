"""Build a training mixture from raw documents: filter by quality, deduplicate, decontaminate, then mix the sources.

Each stage takes a session, the previous stage's output, and the corpus folder, from which it reads `labels` or
`benchmark` if needed. The four filter stages return retained rows unchanged, preserving all columns regardless of
their names. Null and empty texts are treated as having no words, any other column may be null, and empty input
produces empty output. Documents are keyed by both id and text, so rows with a null or duplicate id are still
evaluated on their own text.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from brandweave.llm.corpus import (
    with_document_key,
    limit_arrow_batch_size,
    read_corpus,
    survivors,
    without,
)
from brandweave.llm.decontamination import find_contamination
from brandweave.llm.exact_dedup import find_exact_duplicates
from brandweave.llm.queries import (
    MAX_BIT_DISTANCE,
    SHINGLE_WORDS,
    THRESHOLD,
    build_default_mixture,
    train_default_quality_model,
)
from brandweave.llm.simhash import find_near_duplicates
from brandweave.workspace import materialize_with_cleanup, release


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose quality score is at or above the threshold. If there are no labels, keep all documents.

    Duplicate rows are either all kept or all dropped.
    """
    return docs.filter(
        train_default_quality_model(docs, sf_dir).score(col("text")) >= THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest id (nulls last)."""
    return survivors(docs, find_exact_duplicates(with_document_key(docs)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each connected component of SimHash near-duplicates."""
    limit_arrow_batch_size(spark)
    components = find_near_duplicates(
        with_document_key(docs), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return survivors(
        docs, components.withColumn("kept", col("doc_id") == col("component_id"))
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item, verbatim or re-parameterised. Duplicate rows get the same result."""
    limit_arrow_batch_size(spark)
    contamination = find_contamination(
        with_document_key(docs), read_corpus(spark, sf_dir, "benchmark")
    )
    return without(docs, contamination.filter("contaminated"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the shuffled mixture, with one row per document chunk in a block. Duplicate rows count separately."""
    return build_default_mixture(docs).render()


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing intermediate results as Parquet in the shared folder.

    A stage's output is deleted once the next one is written, so at most two copies of the corpus exist at a time.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs, previous_docs = (
            materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir)),
            docs,
        )
        release(previous_docs)
    return STAGES[-1][1](spark, docs, sf_dir)
