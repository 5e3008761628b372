"""Size-bounded sampling of labelled texts for classifier training."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from brandweave.llm.corpus import sample_by_hash
from brandweave.operators.relational import union_all
from brandweave.workspace import materialize, release

CLASSES = (0, 1)


@dataclass(frozen=True)
class Sample:
    """Texts with binary labels, and the positive-class prior estimated from all labelled documents."""

    texts: pa.Array
    labels: np.ndarray
    prior: float

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.labels.sum() < len(self.labels)


@dataclass(frozen=True)
class DistributedSample:
    """A sample backed by a DataFrame. `rows` has `label` and `text` columns, plus a `key` column for sorting."""

    rows: DataFrame
    has_both_classes: bool
    prior: float


def collect_labelled_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> Sample:
    """Collect the texts and labels selected by `stored_sample` to the driver."""
    with stored_sample(documents, labels, max_rows, max_bytes) as sample:
        table = sample.rows.toArrow().sort_by("key")
    return Sample(
        table["text"].combine_chunks(), table["label"].to_numpy(), sample.prior
    )


@contextmanager
def stored_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> Iterator[DistributedSample]:
    """Yield a stratified sample of untruncated texts, allowing each class half of `max_rows` and `max_bytes`.

    Documents are sampled in `doc_id` hash order, so the sample does not depend on partitioning.
    Null ids and labels other than 0 and 1 are ignored, and texts are deduplicated within each label.
    Only ids are joined in full; texts are read in one scan without a shuffle and materialized until the context exits.
    """
    labels = labels.select("doc_id", col("label").cast("int")).filter(
        col("label").isin(*CLASSES)
    )
    matched_labels = materialize(
        labels.join(documents.select("doc_id"), "doc_id", "left_semi").distinct()
    )
    class_counts = dict(matched_labels.groupBy("label").count().collect())
    hashed_labels = matched_labels.withColumn("lot", xxhash64("doc_id"))
    sampled_labels = union_all(
        sample_by_hash(
            hashed_labels.filter(col("label") == label),
            class_counts.get(label, 0),
            max_rows // 2,
        )
        for label in CLASSES
    )

    texts = documents.selectExpr("doc_id", "nvl(text, '') AS text").join(
        broadcast(sampled_labels), "doc_id"
    )
    texts = materialize(
        texts.selectExpr(
            "*", "xxhash64(label, text) AS key", "octet_length(text) AS size"
        )
    )
    candidates = (
        texts.groupBy("key", "label", "size")
        .agg(F.min("lot").alias("lot"))
        .orderBy("lot", "key")
        .take(max_rows)
    )
    selected_keys = []
    sampled_classes = set()
    remaining_bytes = dict.fromkeys(CLASSES, max_bytes // 2)
    for key, label, size, _ in candidates:
        if size <= remaining_bytes[label]:
            selected_keys.append(key)
            sampled_classes.add(label)
            remaining_bytes[label] -= size
    release(matched_labels)
    selected_keys_df = documents.sparkSession.createDataFrame(
        pa.table({"key": pa.array(selected_keys, pa.int64())})
    )
    sample_df = (
        texts.join(broadcast(selected_keys_df), "key")
        .select("key", "label", "text")
        .distinct()
    )
    prior = (class_counts.get(1, 0) + 1) / (sum(class_counts.values()) + 2)
    try:
        yield DistributedSample(sample_df, sampled_classes == set(CLASSES), prior)
    finally:
        release(texts)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
