import pytest

import corpus_pipeline
from brandweave.workspace import ROWS_PER_TASK_SETTING, run_concurrently
from tests.llm.corpora import (
    create_df_with_clashing_columns,
    fingerprint,
    generate_text,
    split_words,
    write_corpus,
)
from tests.support import bag, rows

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
STAGES = dict(corpus_pipeline.STAGES)
ARTICLE = generate_text(1, 4000)
QUESTION = generate_text(2, 30)


def junk(seed):
    return generate_text(seed, 200).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    """Write a test corpus and return its path and texts.

    Documents 0-39 are high quality and 40-79 are low quality. The last four are an article,
    its exact duplicate, its near duplicate and a document contaminated with a benchmark question.
    """
    texts = [*(generate_text(100 + i, 200) for i in range(40)), *map(junk, range(40))]
    texts += [
        ARTICLE,
        f"{ARTICLE}\n",
        f"{ARTICLE} again",
        f"{generate_text(3, 200)} {QUESTION}",
    ]
    assert (fingerprint(texts[81]) ^ fingerprint(texts[82])).bit_count() <= 2
    tables = {
        "documents": [
            {"doc_id": i, "text": text, "source": "web"} for i, text in enumerate(texts)
        ],
        "labels": [{"doc_id": i, "quality": int(i < 40)} for i in range(80)],
        "benchmark": [{"item_id": 1, "text": QUESTION}],
    }
    return write_corpus(tmp_path_factory.mktemp("corpus"), **tables), texts


def test_pipeline_applies_all_stages_and_handles_edge_case_corpora(
    spark, corpus, odd, empty
):
    folder, texts = corpus
    jobs = (
        lambda path=path: corpus_pipeline.run(spark, path).collect()
        for path in (folder, odd, empty)
    )
    mix, edge_case_mix, empty_mix = run_concurrently(spark, *jobs)
    chunks = sorted((row.doc_id, row.first_word, row.text) for row in mix)
    assert "".join(text for *_, text in chunks) == "".join(
        texts[i] for i in (*range(40), 81)
    )
    assert (
        edge_case_mix
        and all(len(split_words(row.text)) == row.words for row in edge_case_mix)
        and not empty_mix
    )


@pytest.mark.parametrize("rows_per_task", [1000, 2], ids=["broadcast", "shuffled"])
def test_filters_use_row_text_for_null_ids_duplicate_ids_and_duplicate_rows(
    spark, configure, corpus, rows_per_task
):
    configure({ROWS_PER_TASK_SETTING: rows_per_task})
    documents = [
        (None, "a b c"),
        *[(5, "a b c")] * 2,
        (None, "d e"),
        (6, "D  E"),
        (6, QUESTION),
        (8, None),
        (9, " "),
    ]
    documents_df = create_df_with_clashing_columns(
        spark, [(*row, None) for row in documents], DOCUMENT_SCHEMA
    )
    expected_indexes = {
        "exact_dedup": [1, 3, 4, 5, 7],
        "near_dedup": [1, 4, 5, 6],
        "decontamination": [0, 1, 2, 3, 4, 6, 7],
    }

    def check_stage(stage):
        result_df = STAGES[stage](spark, documents_df, corpus[0])
        assert result_df.columns == documents_df.columns
        assert rows(result_df, "doc_id", "text", "row") == bag(
            (*documents[i], "clutter") for i in expected_indexes[stage]
        )

    run_concurrently(
        spark, *(lambda stage=stage: check_stage(stage) for stage in expected_indexes)
    )


def test_quality_and_mixing_stages_handle_null_ids_and_duplicate_rows(spark, corpus):
    folder, texts = corpus
    edge_case_rows = [(None, texts[0]), (0, texts[0]), (None, junk(99))]
    documents_df = create_df_with_clashing_columns(
        spark,
        [(*row, None) for row in (*enumerate(texts[:80]), *edge_case_rows)],
        DOCUMENT_SCHEMA,
    )
    high_quality_df = STAGES["quality"](spark, documents_df, folder)
    assert high_quality_df.columns == documents_df.columns
    assert rows(high_quality_df, "doc_id", "text") == bag(
        [*enumerate(texts[:40]), *edge_case_rows[:2]]
    )
    assert (
        sum(
            row.words for row in STAGES["mixing"](spark, documents_df, folder).collect()
        )
        == 83 * 200
    )
