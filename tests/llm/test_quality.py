import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from brandweave.llm.labelled import sigmoid
from brandweave.llm.network import Network, compute_loss_gradients
from brandweave.llm.quality import train_quality_model
from brandweave.llm.queries import quality_scores
from brandweave.llm.random_indexing import (
    DIMENSIONS,
    NUM_HASHED_ROWS,
    sum_context_vectors,
    get_nonzero_dimensions,
    pool,
    get_word_row_indexes,
    train_word_vectors,
)
from tests.llm.corpora import create_df_with_clashing_columns, generate_text
from tests.support import create_df, records


def test_context_vector_is_sum_of_neighbour_index_vectors():
    texts = ["a b c d a", None, " One ", "e, f"]
    expected = np.zeros((NUM_HASHED_ROWS, DIMENSIONS))
    for text in filter(None, texts):
        row_indexes = get_word_row_indexes(pa.array(text.split()))
        for word_pos, context_pos in np.ndindex(len(row_indexes), len(row_indexes)):
            for i, dimensions in enumerate(get_nonzero_dimensions(0)):
                expected[
                    row_indexes[word_pos], dimensions[row_indexes[context_pos]]
                ] += (-1) ** i * (abs(word_pos - context_pos) in (1, 2))
    assert (sum_context_vectors(pa.array(texts), 0) == expected).all()


def test_words_in_similar_contexts_get_similar_vectors_regardless_of_partitioning(
    spark,
):
    texts = [
        f"{generate_text(i % 9, 2)} {word} {generate_text(-i % 7, 2)}"
        for i in range(60)
        for word in ("cat", "dog")
    ]
    texts += [
        f"{generate_text(100 + i, 2)} tax {generate_text(200 + i, 2)}"
        for i in range(60)
    ]
    documents_df = create_df_with_clashing_columns(spark, enumerate(texts))
    vectors = train_word_vectors(documents_df)
    cat, dog, tax = vectors[get_word_row_indexes(pa.array(["cat", "dog", "tax"]))]
    assert cat @ dog > 0.9 and cat @ tax < 0.5
    assert (train_word_vectors(documents_df.repartition(3)) == vectors).all()
    assert pool(pa.array([None, "cat tax tax"]), vectors)[
        :, :DIMENSIONS
    ] == pytest.approx(np.array([0 * cat, (cat + 2 * tax) / 3]), abs=1e-6)


def test_frequent_words_get_dedicated_vectors(spark):
    frequent_words = sorted(set(generate_text(1, 3000).split()))
    rare_words = [f"{word}x" for word in frequent_words]
    texts = [
        " ".join(frequent_words[i:] + frequent_words[:i] + rare_words * (i % 2))
        for i in range(12)
    ]
    labels_df = create_df(
        spark, [(i, i % 2) for i in range(12)], "doc_id long, label int"
    )
    model = train_quality_model(
        create_df_with_clashing_columns(spark, enumerate(texts)),
        labels_df,
        max_words=len(frequent_words) + 1,
    )
    frequent_indexes, rare_indexes = (
        get_word_row_indexes(pa.array(words), model.frequent)
        for words in (frequent_words, [*rare_words, "zzqzz"])
    )
    assert (
        len(np.unique(model.vectors[frequent_indexes], axis=0))
        == len(frequent_words)
        > 2000
    )
    assert set(frequent_indexes).isdisjoint(rare_indexes)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_params = [rng.normal(size=shape) for shape in ((3, 4), 4, 4, 1)]
    inputs = rng.normal(size=(9, 3))
    labels = rng.integers(2, size=9)
    weights = rng.random(9)
    perturbations = [rng.normal(size=param.shape) * 1e-6 for param in initial_params]

    def compute_loss(params):
        logits = Network((-9, 9), 0, 1, *params).logits(inputs)
        return np.mean(weights * (np.logaddexp(0, logits) - labels * logits))

    predicted_delta = sum(
        np.vdot(*pair)
        for pair in zip(
            compute_loss_gradients(initial_params, inputs, labels, weights),
            perturbations,
        )
    )
    assert compute_loss(map(np.add, initial_params, perturbations)) - compute_loss(
        initial_params
    ) == pytest.approx(predicted_delta, rel=1e-3)


def test_network_learns_xor_and_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    sample_weights = np.ones(4000)
    inputs = rng.normal(size=(4000, 2))
    network = Network.fit(
        inputs, inputs.prod(axis=1) > 0, sample_weights, np.ones(2), hidden=16, seed=0
    )
    assert (
        np.mean((network.probabilities(inputs) > 0.5) == (inputs.prod(axis=1) > 0))
        > 0.97
    )
    noisy_labels = rng.random(4000) < sigmoid(network.logits(inputs) / 3)
    assert network.calibrated(
        inputs, noisy_labels, sample_weights
    ).temperature == pytest.approx(3, rel=0.15)


def test_training_ignores_invalid_rows_and_scoring_penalises_trailing_spam(spark):
    documents = [
        (
            i,
            (
                generate_text(i, 60)
                if i % 2
                else generate_text(i, 60).upper().replace(" ", "!! ")
            ),
        )
        for i in range(120)
    ]
    labels = [*((i, i % 2) for i in range(130)), (None, 0), (3, None), (5, 1)]
    labels = create_df(spark, labels, "doc_id long, label int")
    model = train_quality_model(
        create_df_with_clashing_columns(
            spark, [*documents, *documents[:9], (None, "x"), (120, None)]
        ),
        labels,
    )
    unseen_texts = [
        generate_text(500, 60),
        generate_text(500, 60) + " BUY!! NOW!!" * 100_000,
        None,
        "",
        " ",
    ]
    scored_df = create_df_with_clashing_columns(spark, enumerate(unseen_texts)).select(
        "doc_id", model.score(col("text"))
    )
    clean_score, spam_score, *blank_scores = (
        score for _, score in sorted(scored_df.collect())
    )
    assert clean_score > 0.5 > spam_score and len(set(blank_scores)) == 1


def test_held_out_accuracy_and_calibration(spark, large_sample):
    labels = {row.doc_id: row.quality for row in records(large_sample, "labels")}
    result = quality_scores(spark, large_sample).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in result
    )
    held_out_rows = [
        (labels[row.doc_id], row.score, row.predicted)
        for row in result
        if row.held_out and row.doc_id in labels
    ]
    y_true, scores, y_pred = np.array(held_out_rows).T
    assert np.mean(y_true == y_pred) > 0.99 and np.mean((y_true - scores) ** 2) < 0.01
    assert scores.mean() == pytest.approx(y_true.mean(), abs=0.01)
