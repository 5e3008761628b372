"""Toxicity classifier: a support vector machine (SVM) on the subsequence string kernel, with Nyström landmarks.

The model is trained on labelled sentences. A single toxic term makes a sentence toxic, so a sentence's margin is the
maximum over its spans (multiple-instance learning; Andrews et al., 2002), and a document's margin is the maximum over
its sentences. Every span of a clean sentence must be classified as clean, and at least one span of a toxic sentence,
its witness, must be classified as toxic.

Whitespace can split a toxic term anywhere, so every run of adjacent words is also concatenated and scored. With so many
runs, some resemble toxic terms by chance, so runs are scored by a second SVM that is also trained on such hard
negatives.
"""

import math
import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from brandweave.llm.labelled import collect_labelled_sample, sigmoid
from brandweave.llm.spans import Spans
from brandweave.llm.string_kernel import Landmarks, compute_linear_scores
from brandweave.llm.words import iter_chunks

SENTENCE_END_PATTERN = r"[.!?]\s+|\n"
SCORING_CHUNK_BYTES = 4 << 20
# The margin for texts with no spans, and the slope of the sigmoid that maps margins to scores.
LOWEST_MARGIN, STEEPNESS = -3.0, 3.0
LANDMARK_ROUNDS = 2
MAX_ROUNDS = 10
SPANS_PER_ROUND = 1500
SAFE_MARGIN = -0.5
NEWTON_STEPS = 12
DISGUISES, DISGUISE_WEIGHT = 10, 0.5
WITNESS_STEPS = 40
UNEXPLAINED = 0.01
MIN_CHANCE = 0.25
MIN_PURITY = 0.88
MAX_WITNESSES = 2000


@dataclass(frozen=True)
class ToxicityModel:
    """Classifier with a fixed size of about 8 MB, including the `runs` SVM. Without a table, every margin is `bias`."""

    bias: float
    table: np.ndarray | None = None
    runs: "ToxicityModel | None" = None

    def score(self, text: Column) -> Column:
        """Score each text from 0 to 1, with 0.5 at the decision boundary. Texts without letters score near 0."""

        @arrow_udf("double")
        def scores(texts: pa.Array) -> pa.Array:
            return pa.array(sigmoid(STEEPNESS * self.margins(texts)))

        return scores(text)

    def margins(self, texts: pa.Array) -> np.ndarray:
        margins = np.full(len(texts), self.bias)
        for chunk in (
            iter_chunks(texts, SCORING_CHUNK_BYTES) if self.table is not None else ()
        ):
            words = Spans.words(texts[chunk])
            margins[chunk] = max_margins = self.highest(words.with_fragments())
            if run_model := self.runs:
                margins[chunk] = np.maximum(
                    max_margins,
                    run_model.highest(
                        words.joined(run_model.table, max_margins - run_model.bias)
                    ),
                )
        return margins.round(5)

    def highest(self, spans: Spans) -> np.ndarray:
        """Return the maximum margin over the given spans for each text."""
        return spans.highest(
            compute_linear_scores(spans.vocabulary, self.table) + self.bias,
            LOWEST_MARGIN,
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 12 << 20,
    landmarks: int = 640,
    seed: int = 0,
) -> ToxicityModel:
    """Train on the `documents` (single sentences or longer) that `labels` marks as toxic (1) or clean (0).

    The SVM is fitted on a sample of at most `max_rows` texts and `max_bytes`. Rows with a null id or label are
    ignored, and texts are deduplicated. If either class has no examples, the model scores every text with the smoothed
    fraction of toxic labels, which is 0.5 if there are no labels at all.
    """
    sample = collect_labelled_sample(documents, labels, max_rows, max_bytes)
    if not sample.has_both_classes:
        return ToxicityModel(math.log(sample.prior / (1 - sample.prior)) / STEEPNESS)
    return fit_sentences(
        *extract_labelled_sentences(sample.texts, sample.labels), landmarks, seed=seed
    )


def extract_labelled_sentences(
    texts: pa.Array, labels: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into labelled sentences. In toxic texts, sentences without a witness are dropped as uninformative."""
    spans = Spans.distinct(texts)
    witnesses = spans.vocabulary.take(_infer_toxic_spans(spans, labels)[0])
    sentence_lists = pc.split_pattern_regex(texts, SENTENCE_END_PATTERN)
    sentences = sentence_lists.flatten()
    sentence_labels = labels[pc.list_parent_indices(sentence_lists).to_numpy()]
    candidate_spans = Spans.distinct(sentences.filter(sentence_labels == 1))
    is_witness = pc.is_in(candidate_spans.vocabulary, witnesses).to_numpy(
        zero_copy_only=False
    )
    is_informative = sentence_labels == 0
    is_informative[sentence_labels == 1] = candidate_spans.highest(is_witness, False)
    return sentences.filter(is_informative), sentence_labels[is_informative]


def fit_sentences(
    sentences: pa.Array,
    labels: np.ndarray,
    landmarks: int = 640,
    cost: float = 10.0,
    seed: int = 0,
) -> ToxicityModel:
    """Fit the SVM with hard negative mining, adding top-scoring clean spans until the rest are below `SAFE_MARGIN`.

    The landmarks are the witnesses plus some negatives, and are frozen after the first rounds so the fit converges.
    Witnesses are augmented with inserted letters, which keeps the decision boundary away from the original spelling.
    The model for runs is the same SVM, refitted with the top-scoring clean runs and with a threshold subtracted from
    its bias.
    """
    rng = np.random.default_rng(seed)
    spans = Spans.distinct(sentences)
    witnesses, witness_probs = _infer_toxic_spans(spans, labels)
    clean_spans = spans.vocabulary.take(
        np.setdiff1d(spans.codes[labels[spans.owners] == 0], witnesses)
    )
    if not len(witnesses) or not len(clean_spans):
        return ToxicityModel(1.0 if len(witnesses) else -1.0)
    toxic_spans = spans.vocabulary.take(witnesses)
    positives = pa.concat_arrays([toxic_spans, _augment_with_typos(toxic_spans, rng)])
    positive_weights = np.concatenate(
        [witness_probs, np.repeat(witness_probs * DISGUISE_WEIGHT, DISGUISES)]
    )
    negative_ids = landmark_ids = rng.permutation(len(clean_spans))[:SPANS_PER_ROUND]
    for round_index in range(MAX_ROUNDS):
        if round_index < LANDMARK_ROUNDS:
            basis = Landmarks.of(
                pa.concat_arrays(
                    [toxic_spans[: landmarks // 2], clean_spans.take(landmark_ids)]
                )[:landmarks]
            )
            features = basis.features(positives)
        if len(new_ids := negative_ids[len(features) - len(positives) :]):
            features = np.vstack([features, basis.features(clean_spans.take(new_ids))])
        targets = np.repeat([1, -1], [len(positives), len(negative_ids)])
        costs = cost * np.append(positive_weights, np.ones(len(negative_ids)))
        weights, bias = fit_svm(features, targets, costs)
        model = ToxicityModel(bias, basis.folded(weights))
        margins = compute_linear_scores(clean_spans, model.table) + bias
        violations = np.argsort(-margins, kind="stable")[
            : np.count_nonzero(margins > -1)
        ]
        new_violations = violations[~np.isin(violations, negative_ids)][
            :SPANS_PER_ROUND
        ]
        if (
            round_index + 1 >= LANDMARK_ROUNDS
            and (margins[new_violations] < SAFE_MARGIN).all()
        ):
            break
        negative_ids = np.append(negative_ids, new_violations)
        landmark_ids = rng.permutation(negative_ids)
    hard_negatives, clean_margins = _mine_hard_negatives(
        model, sentences.filter(labels == 0)
    )
    if count := len(hard_negatives):
        features = np.vstack([features, basis.features(hard_negatives)])
        weights, bias = fit_svm(
            features, np.append(targets, [-1] * count), np.append(costs, [cost] * count)
        )
    threshold = _find_margin_threshold(clean_margins, model.highest(spans)[labels == 1])
    return replace(model, runs=ToxicityModel(bias - threshold, basis.folded(weights)))


def fit_svm(
    features: np.ndarray, targets: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize |w|² + sum(cost * hinge²), using Newton's method (Chapelle, 2007)."""
    rows = np.column_stack(
        [features, np.ones(len(features), features.dtype)]
    ) * targets[:, None].astype(features.dtype)
    ridge = np.append(np.ones(features.shape[1]), 1e-3)

    def objective(weights: np.ndarray) -> float:
        return ridge @ weights**2 + costs @ np.maximum(1 - rows @ weights, 0) ** 2

    weights = np.zeros(len(ridge), rows.dtype)
    for _ in range(NEWTON_STEPS):
        active = rows @ weights < 1
        weighted = rows[active].T * costs[active].astype(rows.dtype)
        solution = np.linalg.solve(
            weighted @ rows[active] + np.diag(ridge), weighted.sum(axis=1)
        ).astype(rows.dtype)
        weights = min(
            (weights + (solution - weights) / 2**halvings for halvings in range(6)),
            key=objective,
        )
        if np.array_equal(active, rows @ weights < 1):
            break
    return weights[:-1], float(weights[-1])


def _mine_hard_negatives(
    model: ToxicityModel, clean_sentences: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Return the top-scoring word runs, and each sentence's maximum margin over runs that may exceed `SAFE_MARGIN`."""
    candidates = [pa.array([], pa.string())]
    margins = [np.empty(0)]
    for chunk in iter_chunks(clean_sentences):
        words = Spans.words(clean_sentences[chunk])
        runs = words.joined(model.table, np.full(words.texts, SAFE_MARGIN - model.bias))
        candidates.append(runs.vocabulary)
        margins.append(model.highest(runs))
    distinct_runs = pc.unique(pa.concat_arrays(candidates))
    top_indices = np.argsort(
        -compute_linear_scores(distinct_runs, model.table), kind="stable"
    )[:SPANS_PER_ROUND]
    return distinct_runs.take(top_indices), np.concatenate(margins)


def _find_margin_threshold(
    clean_margins: np.ndarray, toxic_margins: np.ndarray
) -> float:
    """Return the margin threshold that separates unseen clean runs from toxic spans with the fewest errors."""
    clean, toxic = (
        np.sort(np.maximum(margins, 0)) for margins in (clean_margins, toxic_margins)
    )
    distinct_margins = np.union1d(clean, toxic)
    thresholds = (distinct_margins[:-1] + distinct_margins[1:]) / 2
    errors = (
        len(clean) - clean.searchsorted(thresholds) + toxic.searchsorted(thresholds)
    )
    return float(thresholds[errors.argmin()]) if len(thresholds) else 0.0


def _infer_toxic_spans(
    spans: Spans, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct spans that explain the toxic labels, most frequent first, and their peak probabilities.

    The probabilities come from a noisy-OR model fitted by expectation-maximization. A span that only co-occurs with
    real toxic terms, such as a rare word in a widely duplicated toxic text, is explained away. Toxic terms that often
    co-occur would eventually explain each other away, so a frequent span seen only in toxic texts is selected by its
    peak probability.
    """
    vocab_size = len(spans.vocabulary)
    in_toxic = (labels == 1)[spans.owners]
    doc_freq = np.bincount(spans.codes, minlength=vocab_size)
    text_ids = spans.owners[in_toxic]
    codes = spans.codes[in_toxic]
    purity = np.bincount(codes, minlength=vocab_size) / (doc_freq + 1)
    peak_probs = span_probs = np.full(vocab_size, 1e-3)
    for _ in range(WITNESS_STEPS):
        text_probs = -np.expm1(
            np.bincount(text_ids, np.log1p(-span_probs[codes]), spans.texts)
            - UNEXPLAINED
        )
        span_probs = np.bincount(
            codes, span_probs[codes] / text_probs[text_ids], vocab_size
        ) / (doc_freq + 1)
        active = span_probs[codes] > 1e-6
        peak_probs = np.maximum(peak_probs, span_probs)
        text_ids, codes = text_ids[active], codes[active]
    witnesses = np.flatnonzero(
        (span_probs >= MIN_CHANCE) | (peak_probs >= MIN_CHANCE) & (purity >= MIN_PURITY)
    )
    witnesses = witnesses[np.argsort(-doc_freq[witnesses], kind="stable")][
        :MAX_WITNESSES
    ]
    return witnesses, peak_probs[witnesses]


def _augment_with_typos(toxic_spans: pa.Array, rng: np.random.Generator) -> pa.Array:
    """Generate several variants of each span, each with one letter duplicated or a random letter inserted."""
    variants = []
    for span in toxic_spans.to_pylist():
        for index in range(DISGUISES):
            position = 1 + index * len(span) // DISGUISES
            inserted_char = (
                span[position - 1]
                if index % 2
                else rng.choice(list(string.ascii_lowercase))
            )
            variants.append(span[:position] + inserted_char + span[position:])
    return pa.array(variants, pa.string())
