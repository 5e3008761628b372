"""Tests common to both classifiers: bounded sampling, scoring of every row, and no leakage of held-out labels."""

import zlib

import pytest

from brandweave.llm.labelled import collect_labelled_sample
from brandweave.llm.queries import (
    QUALITY_FOLD,
    TOXICITY_FOLD,
    quality_scores,
    toxicity_scores,
)
from brandweave.workspace import run_concurrently
from tests.llm.corpora import create_df_with_clashing_columns, odd_corpus, write_corpus
from tests.support import create_df


def test_sample_respects_limits_regardless_of_partitioning(spark):
    documents_df = create_df_with_clashing_columns(
        spark,
        [(i, f"{i:03d}" + "x" * (10_000 if i % 5 == 0 else 7)) for i in range(300)] * 2,
    )
    labels_df = create_df(
        spark, [(i, int(i < 75)) for i in range(400)], "doc_id long, label int"
    )
    byte_limited_sample = collect_labelled_sample(
        documents_df, labels_df, max_rows=100, max_bytes=400
    )
    assert sorted(byte_limited_sample.labels) == [0] * 20 + [
        1
    ] * 20 and byte_limited_sample.prior == pytest.approx(0.25, abs=0.01)
    assert (
        collect_labelled_sample(documents_df.repartition(5), labels_df, 100, 400).texts
        == byte_limited_sample.texts
    )
    assert (
        sorted(
            collect_labelled_sample(
                documents_df, labels_df, max_rows=6, max_bytes=10**6
            ).labels
        )
        == [0] * 3 + [1] * 3
    )


@pytest.mark.parametrize(
    "query, fold", [(toxicity_scores, TOXICITY_FOLD), (quality_scores, QUALITY_FOLD)]
)
def test_scores_depend_only_on_texts_and_training_labels(
    spark, odd, empty, tmp_path_factory, query, fold
):
    tables = odd_corpus()
    for row in tables["labels"]:
        if zlib.crc32(str(row["doc_id"]).encode()) % fold[0] == fold[1]:
            row.update(quality=int(not row["quality"]), toxic=int(not row["toxic"]))
    tables["documents"] = [
        {**row, "lang": "xx", "source": "other"} for row in tables["documents"]
    ]
    altered_folder = write_corpus(tmp_path_factory.mktemp("altered"), **tables)
    unlabelled_folder = write_corpus(
        tmp_path_factory.mktemp("unlabelled"), documents=tables["documents"]
    )
    jobs = (
        lambda folder=folder: sorted(query(spark, folder).collect())
        for folder in (odd, altered_folder, unlabelled_folder, empty)
    )
    baseline_rows, altered_rows, unlabelled_rows, empty_rows = run_concurrently(
        spark, *jobs
    )
    assert (
        baseline_rows == altered_rows
        and len(baseline_rows) == len(tables["documents"])
        and not empty_rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in baseline_rows
    )
    assert {row.score for row in unlabelled_rows} == {0.5}
