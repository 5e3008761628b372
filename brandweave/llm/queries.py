"""Queries that run each operator on a full table of a corpus folder, using the production settings."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad

from brandweave.llm.corpus import read_corpus
from brandweave.llm.decontamination import find_contamination
from brandweave.llm.exact_dedup import find_exact_duplicates
from brandweave.llm.html_text import extract_text
from brandweave.llm.mixing import Mixture, mix_sources, get_source_names
from brandweave.llm.quality import QualityModel, train_quality_model
from brandweave.llm.simhash import find_near_duplicates
from brandweave.llm.toxicity import train_toxicity_model
from brandweave.llm.url_rules import ALLOW, BLOCK, build_host_rules, apply_url_rules

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
SOURCE_WEIGHTS, MAX_EPOCHS = (1, 2, 3), 3
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)
# Held-out folds, as (number of folds, fold index), and the minimum score for predicting label 1.
TOXICITY_FOLD, QUALITY_FOLD = (5, 0), (3, 1)
THRESHOLD = 0.5


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract plain text from every page."""
    return extract_text(read_corpus(spark, folder, "pages"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicates(
        read_corpus(spark, folder, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using the longest host and path rule that matches its URL."""
    return apply_url_rules(
        read_corpus(spark, folder, "pages"), build_host_rules(spark, URL_RULES)
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words the weighted source mixture samples from each document."""
    return build_default_mixture(read_corpus(spark, folder, "documents")).usage()


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace differences."""
    return find_exact_duplicates(read_corpus(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or with different numbers, names or units."""
    return find_contamination(
        read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a toxicity model on the labels outside the held-out fold and score every document."""
    documents = read_corpus(spark, folder, "documents")
    model = train_toxicity_model(
        documents, _read_training_labels(spark, folder, "toxic", TOXICITY_FOLD)
    )
    return _predict_held_out(documents, model.score(col("text")), TOXICITY_FOLD)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a quality model on the labels outside the held-out fold and score every document."""
    documents = read_corpus(spark, folder, "documents")
    return _predict_held_out(
        documents,
        train_default_quality_model(documents, folder).score(col("text")),
        QUALITY_FOLD,
    )


def train_default_quality_model(documents: DataFrame, folder: str) -> QualityModel:
    return train_quality_model(
        documents,
        _read_training_labels(documents.sparkSession, folder, "quality", QUALITY_FOLD),
    )


def build_default_mixture(documents: DataFrame) -> Mixture:
    """Plan a mixture the size of the corpus, assigning the weights round-robin to the sources in name order."""
    return mix_sources(
        documents,
        dict(zip(get_source_names(documents), cycle(SOURCE_WEIGHTS))),
        max_epochs=MAX_EPOCHS,
    )


def _is_held_out(fold: tuple[int, int]) -> Column:
    return crc32(col("doc_id").cast("string")) % fold[0] == fold[1]


def _read_training_labels(
    spark: SparkSession, folder: str, column: str, fold: tuple[int, int]
) -> DataFrame:
    return (
        read_corpus(spark, folder, "labels")
        .filter(~_is_held_out(fold))
        .select("doc_id", col(column).alias("label"))
    )


def _predict_held_out(
    documents: DataFrame, score: Column, fold: tuple[int, int]
) -> DataFrame:
    scored_df = documents.select(
        "doc_id", _is_held_out(fold).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))
