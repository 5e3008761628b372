"""Tests for the quality model's memory usage in tasks and on the driver. All texts are synthetic."""

import tracemalloc
from contextlib import contextmanager

import numpy as np
import pyarrow as pa

from brandweave.llm.corpus import (
    BATCH_BYTES_SETTING,
    TEXT_BATCH_BYTES,
    limit_arrow_batch_size,
)
from brandweave.llm.covering import Anchors
from brandweave.llm.decontamination import find_contamination
from brandweave.llm.quality import train_quality_model
from brandweave.llm.random_indexing import (
    DIMENSION_COLUMNS,
    sum_context_vectors,
    partial_counts,
    partial_sums,
    train_word_vectors,
)
from brandweave.llm.words import hash_strings
from tests.support import create_df


def test_partial_sums_does_not_copy_accumulator():
    words = [f"w{i}" for i in range(1 << 16)]
    frequent_hashes = np.sort(hash_strings(pa.array(words)))
    batch = pa.record_batch({"text": [" ".join(words), None]})
    residual = 2 * sum_context_vectors(batch["text"], 0, frequent_hashes)
    tracemalloc.start()
    try:
        for output_batch in partial_sums([batch, batch], 0, frequent_hashes):
            assert output_batch.nbytes < residual.nbytes / 20
            residual[output_batch["row"].to_numpy()] -= np.column_stack(
                [output_batch[name] for name in DIMENSION_COLUMNS]
            )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert not residual.any() and peak_bytes < 1.5 * residual.nbytes


def test_partial_word_counts_sum_to_correct_totals(monkeypatch):
    monkeypatch.setattr("brandweave.llm.random_indexing.COUNTS_AT_ONCE", 3)
    batches = [
        pa.record_batch({"text": [text, None]})
        for text in ("", "a b a", "b c", " ", "a")
    ]
    counts = pa.Table.from_batches(partial_counts(batches))
    totals = counts.group_by("word").aggregate([("uses", "sum")]).to_pydict()
    hashes = hash_strings(pa.array(["a", "b", "c"])).view(np.int64).tolist()
    assert len(counts) == 4 and dict(zip(totals["word"], totals["uses_sum"])) == dict(
        zip(hashes, [3, 2, 1])
    )


def test_arrow_batch_limit_respects_user_setting_and_does_not_truncate_text(
    spark, configure
):
    configure({BATCH_BYTES_SETTING: 1 << 25})
    limit_arrow_batch_size(spark)
    assert spark.conf.get(BATCH_BYTES_SETTING) == str(1 << 25)

    def measure_batch_sizes(batches):
        return (
            pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})
            for batch in batches
        )

    spark.conf.unset(BATCH_BYTES_SETTING)
    documents_df = spark.range(0, 400, 1, 1).selectExpr(
        "id AS doc_id", "repeat('word ', 10000) AS text"
    )
    train_quality_model(documents_df, create_df(spark, [], "doc_id long, label int"))
    batch_sizes = [
        row.size
        for row in documents_df.mapInArrow(measure_batch_sizes, "size long").collect()
    ]
    assert (
        sum(batch_sizes) == 400 * 50_000
        and max(batch_sizes) <= TEXT_BATCH_BYTES + 50_000
    )


@contextmanager
def at_most(megabytes):
    tracemalloc.start()
    try:
        yield
        assert tracemalloc.get_traced_memory()[1] < megabytes << 20
    finally:
        tracemalloc.stop()


def test_driver_holds_single_copy_of_word_vectors(spark):
    words = [f"w{i}" for i in range(1 << 16)]
    documents_df = create_df(spark, [(" ".join(words),)], "text string")
    frequent_hashes = np.sort(hash_strings(pa.array(words)))
    with at_most(30):
        vectors = train_word_vectors(documents_df, 0, frequent_hashes)
    assert vectors.nbytes == 20 << 20 and np.allclose(
        np.linalg.norm(vectors[-len(words) :], axis=1), 1
    )


def test_training_does_not_collect_text_to_driver(spark):
    text_expr = "concat(id, repeat(if(id % 2 = 1, ' a fine sentence.', ' ### $$$ %%% &&&'), 6000)) AS text"
    documents_df = spark.range(0, 200, 1, 2).selectExpr(
        "id AS doc_id", text_expr, "id % 2 AS label"
    )
    with at_most(12):
        model = train_quality_model(documents_df, documents_df.drop("text"))
    assert all(
        (score >= 0.5) == label
        for label, score in documents_df.select("label", model.score("text")).collect()
    )


def test_anchors_are_built_without_materialising_all_blocks():
    with at_most(30):
        assert Anchors.for_distance(2).within[:, 3].tolist() == [1] * 2048


def test_contamination_result_plan_does_not_recompute_alignment(spark):
    text = "which river runs through the old town before it meets the sea"
    documents_df = create_df(
        spark, [(1, text), (2, "nothing of the kind")], "doc_id long, text string"
    )
    result_df = find_contamination(
        documents_df, create_df(spark, [(7, text)], "item_id long, text string")
    )
    assert dict(result_df.select("doc_id", "item_id").collect()) == {1: 7, 2: None}
    assert (
        result_df._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
    )
