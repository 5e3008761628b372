"""A quality classifier: random-indexing word vectors, pooled per document, and a small calibrated network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit

from brandweave.llm.corpus import limit_arrow_batch_size
from brandweave.llm.labelled import CLASSES, stored_sample
from brandweave.llm.network import Network
from brandweave.llm.random_indexing import (
    FEATURE_WEIGHTS,
    find_frequent_words,
    pool,
    train_word_vectors,
)

CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier. If it has no network, every text is scored with the `prior`.

    The model uses 4 MB plus 264 bytes per `frequent` word.
    """

    prior: float
    vectors: np.ndarray | None = None
    network: Network | None = None
    frequent: np.ndarray | None = None

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is high quality. Null and blank texts are scored as empty."""
        if self.network is None:
            return lit(self.prior)
        # Broadcast the model; capturing it in the UDF closure would copy the vector table several times.
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)

        @arrow_udf("double")
        def predict_probabilities(texts: pa.Array) -> pa.Array:
            model = broadcast_model.value
            return pa.array(
                model.network.probabilities(pool(texts, model.vectors, model.frequent)),
                pa.float64(),
            )

        return predict_probabilities(text)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 8_000,
    max_bytes: int = 24 << 20,
    hidden_units: int = 32,
    seed: int = 0,
    max_words: int = 1 << 16,
) -> QualityModel:
    """Train word vectors on all `documents`, and the network on those that `labels` marks as good (1) or bad (0).

    The network is fitted on a sample of at most `max_rows` texts and `max_bytes`, reweighted to the original class
    distribution; a fifth of the sample is held out for temperature calibration. Rows with a null id or label are
    excluded from the sample, and texts are deduplicated. If either class has no examples, the model scores every text
    with the smoothed fraction of good labels, which is 0.5 if there are no labels at all. Up to `max_words` frequent
    words get dedicated vectors.
    """
    limit_arrow_batch_size(documents.sparkSession)
    with stored_sample(documents, labels, max_rows, max_bytes) as sample:
        if not sample.has_both_classes:
            return QualityModel(sample.prior)
        frequent = find_frequent_words(documents, max_words)
        vectors = train_word_vectors(documents, seed, frequent)
        inputs, targets = _build_examples(sample.rows, vectors, frequent)
    sample_weights = np.where(
        targets == 1,
        sample.prior / targets.mean(),
        (1 - sample.prior) / (1 - targets.mean()),
    )
    is_held_out = np.zeros(len(targets), bool)
    for label in CLASSES:
        is_held_out[
            np.flatnonzero(targets == label)[
                CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE
            ]
        ] = True
    network = Network.fit(
        inputs[~is_held_out],
        targets[~is_held_out],
        sample_weights[~is_held_out],
        FEATURE_WEIGHTS,
        hidden_units,
        seed,
    )
    network = network.calibrated(
        inputs[is_held_out], targets[is_held_out], sample_weights[is_held_out]
    )
    return QualityModel(sample.prior, vectors, network, frequent)


def _build_examples(
    sample: DataFrame, vectors: np.ndarray, frequent: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the network's inputs and targets, sorted by sample key.

    Pooling runs on the executors, so no text is collected to the driver.
    """
    sc = sample.sparkSession.sparkContext
    broadcast_embeddings = sc.broadcast((vectors, frequent))

    @arrow_udf("binary")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                features.tobytes()
                for features in pool(texts, *broadcast_embeddings.value)
            ],
            pa.binary(),
        )

    examples = sample.coalesce(sc.defaultParallelism).select(
        "key", "label", extract_features("text")
    )
    _, targets, inputs = zip(*sorted(examples.collect()))
    broadcast_embeddings.destroy()
    return np.stack(
        [np.frombuffer(feature_bytes, np.float32) for feature_bytes in inputs]
    ), np.array(targets, np.int32)
