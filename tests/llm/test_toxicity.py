"""Tests for toxicity scoring. All insulting sentences are synthetic test data."""

import math
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from brandweave.llm import string_kernel
from brandweave.llm.queries import toxicity_scores
from brandweave.llm.spans import MAX_LETTERS, Spans
from brandweave.llm.string_kernel import DECAY, Landmarks, compute_linear_scores
from brandweave.llm.toxicity import (
    ToxicityModel,
    fit_sentences,
    fit_svm,
    extract_labelled_sentences,
    train_toxicity_model,
)
from tests.llm.corpora import create_df_with_clashing_columns, generate_text
from tests.support import create_df, records, rows

INSULTS = ["idiot", "stupid", "worthless", "dummkopf"]
LOOK_ALIKES = ["idiom", "studio", "worthy", "dummy"]


def kernel(a, b):
    def embed(text):
        text, weights = f" {text} ", Counter()
        for indices in combinations(range(len(text)), 3):
            weights[tuple(text[i] for i in indices)] += DECAY ** (
                indices[2] - indices[0] - 2
            )
        return {
            key: weight / math.hypot(*weights.values())
            for key, weight in weights.items()
        }

    return sum(weight * embed(b).get(key, 0) for key, weight in embed(a).items())


def test_kernel_features_and_linear_scores_match_reference():
    landmark_texts = ["cat", "cart", "a", "größe", "banana"]
    other_texts = ["chat", "aaaa", "猫cat", "grösse", "x1"]
    landmarks = Landmarks.of(pa.array(landmark_texts))
    strings = pa.array(["skipped", *landmark_texts, *other_texts])[1:]
    expected = np.array(
        [
            [kernel(text, landmark) for landmark in landmark_texts]
            for text in landmark_texts + other_texts
        ]
    )
    features = landmarks.features(strings)
    weights = np.arange(5.0) - 2
    assert landmarks.kernel(strings) == pytest.approx(expected, abs=1e-5)
    assert features @ features[:5].T == pytest.approx(expected, abs=1e-5)
    assert compute_linear_scores(strings, landmarks.folded(weights)) == pytest.approx(
        features @ weights, abs=1e-5
    )


def test_svm_finds_maximum_margin_hyperplane():
    points = np.array([[3, 0], [5, 2], [1, 0], [0, -3]], np.float32)
    weights, bias = fit_svm(points, np.array([1, 1, -1, -1]), np.full(4, 1000.0))
    assert [*weights, bias] == pytest.approx([1, 0, -2], abs=0.01)


def test_spans_join_fragments_within_one_text_only():
    spans = Spans.of(pa.array(["A-b c", None, "d e f, word", "x" * 20 + "y" * 5]))
    actual = set(
        zip(spans.owners.tolist(), spans.vocabulary.take(spans.codes).to_pylist())
    )
    expected = {
        0: "ab c abc",
        2: "d e f de ef def word",
        3: f"{'x' * 20} {'x' * 10}{'y' * 5}",
    }
    assert actual == {
        (text_index, span)
        for text_index, text in expected.items()
        for span in text.split()
    }


def test_labels_only_insulting_sentences_as_toxic():
    texts = [
        f"{generate_text(i, 8)}. {generate_text(-i, 4)} {'idiot' if i % 2 else 'friend'}! the end"
        for i in range(60)
    ]
    sentences, labels = extract_labelled_sentences(pa.array(texts), np.arange(60) % 2)
    assert (
        labels.tolist() == [int("idiot" in text) for text in sentences.to_pylist()]
        and labels.sum() == 30
    )


def test_fit_converges_with_large_non_toxic_vocabulary():
    rng = random.Random(2)
    insults = ["".join(rng.choices("aeiourstnlkm", k=10)) for _ in range(100)]
    sentences = [
        f"{generate_text(i, 12)} {insults[i % 100] if i < 1000 else ''}"
        for i in range(9000)
    ]
    labels = (np.arange(9000) < 1000).astype(int)
    misclassified = (
        fit_sentences(pa.array(sentences), labels).margins(pa.array(sentences)) >= 0
    ) != labels
    assert misclassified.sum() <= 9


def test_detects_obfuscated_insults_at_any_position_and_scores_edge_cases(spark):
    rng = random.Random(1)
    words = [rng.choice(LOOK_ALIKES if i % 4 else INSULTS) for i in range(800)]
    sentences = [
        (i, f"{generate_text(i, 5)} {word} {generate_text(-i, 3)}")
        for i, word in enumerate(words)
    ]
    labels = [*((i, int(i % 4 == 0)) for i in range(900)), (None, 1), (1, None)]
    documents = create_df_with_clashing_columns(
        spark, [*sentences, *sentences[:9], (None, "x"), (801, None)]
    )
    model = train_toxicity_model(
        documents, create_df(spark, labels, "doc_id long, label int"), landmarks=200
    )
    toxic = [
        "IDIOT!",
        "i.d.i.o.t",
        "so s t u p i d",
        "stu pid",
        "stuupid",
        "idxiot",
        "worth-less",
        "wortthless",
    ]
    toxic += ["dummkoopf", *[f"{generate_text(1, 5) * 20_000} idiot"] * 2]
    non_toxic = [
        None,
        "",
        "?!",
        "the studio is quiet",
        "nice work",
        "x" * 100_000,
        generate_text(5000, 100),
    ]
    scored_df = create_df_with_clashing_columns(
        spark, enumerate(toxic + non_toxic)
    ).select("doc_id", model.score(col("text")).alias("score"))
    assert [row.score >= 0.5 for row in sorted(scored_df.collect())] == [True] * len(
        toxic
    ) + [False] * len(non_toxic)


def test_detects_insults_split_by_whitespace():
    # The insults and their split variants are synthetic test data.
    insults = ["pathetic", "disgusting", "stupid", "idiot"]
    split_insults = ["pat hetic", "dis gus ting", "stup id", "id i ot"]
    sentences = [
        f"{generate_text(i, 8)} {insults[i % 4] if i < 200 else ''}" for i in range(800)
    ]
    sentences += [*" ".join(split_insults).split(), "disgus", "idi", "iot"]
    model = fit_sentences(
        pa.array(sentences),
        (np.arange(len(sentences)) < 200).astype(int),
        landmarks=200,
    )
    intact_margins, split_margins = (
        model.margins(pa.array([f"how {word} that was" for word in words]))
        for words in (insults, split_insults)
    )
    assert (intact_margins > 0).all() and (split_margins > 0).all()
    assert (model.margins(pa.array(["dis", "gus", "ting"])) < 0).all()


@pytest.mark.parametrize("mean", [-1, 0, 1])
def test_margins_match_brute_force_scoring_of_word_ngrams(monkeypatch, mean):
    monkeypatch.setattr(string_kernel, "LETTERS_AT_ONCE", 50)
    weights = (
        np.random.default_rng(0)
        .normal(mean / 20, 0.5, string_kernel.NUM_SYMBOLS**3)
        .astype(np.float32)
    )
    texts = [*(generate_text(i, 1 + i % 15) for i in range(100)), "grö ße 猫 aaaa aaaa"]
    expected = []
    for words in map(str.split, texts):
        ngrams = (
            "".join(words[start:end])
            for start, end in combinations(range(len(words) + 1), 2)
        )
        expected.append(
            compute_linear_scores(
                pa.array([ngram for ngram in ngrams if len(ngram) <= MAX_LETTERS]),
                weights,
            ).max()
        )
    model = ToxicityModel(0.0, weights, runs=ToxicityModel(0.0, weights))
    assert model.margins(pa.array(texts)) == pytest.approx(expected, abs=1e-4)


def test_held_out_accuracy(spark, large_sample):
    labels = {row.doc_id: row.toxic for row in records(large_sample, "labels")}
    result = rows(
        toxicity_scores(spark, large_sample), "doc_id", "held_out", "predicted"
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, _ in result
    )
    confusion_matrix = Counter(
        (labels[doc_id], predicted)
        for doc_id, held_out, predicted in result
        if held_out and doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] > 7 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 40 * confusion_matrix[0, 1]
    )
