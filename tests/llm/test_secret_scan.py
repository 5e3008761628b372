"""Tests for secret scanning. All credentials in this module are fake."""

import dataclasses
import json
import random
import re
import string

import pytest

from brandweave.llm.secret_scan import (
    DICTIONARY,
    SecretModel,
    find_candidates,
    scan_secrets,
    train_secret_model,
)
from tests.llm.corpora import create_df_with_clashing_columns, generate_text
from tests.support import bag, create_df, rows

DOCUMENT_SCHEMA = "doc_id long, path string, text string"
FINDING_SCHEMA = "label int, path string, before string, candidate string, after string"
FAKE_SECRET = "q7Zp2LmX9vKd4RtY8wBn"


def findings(seed, count):
    """Yield labelled findings in which each false positive differs from a secret in only one feature group."""
    rng = random.Random(seed)
    for i in range(count):
        key = "7" + "".join(rng.choices(string.ascii_letters + string.digits, k=23))
        true_positive = {
            "path": "app/config.py",
            "before": "token = '",
            "candidate": key,
            "after": "' # live",
        }
        identifier = "".join(word.title() for word in rng.choices(DICTIONARY, k=9))[:24]
        false_positive_overrides = [
            {"path": "tests/config.py"},
            {"before": "commit = '"},
            {"after": "' # revoked"},
        ]
        false_positive_overrides += [
            {"candidate": value}
            for value in (
                identifier,
                key * 5,
                "".join(rng.choices(string.digits, k=24)),
            )
        ]
        yield i % 2, *{
            **true_positive,
            **({} if i % 2 else rng.choice(false_positive_overrides)),
        }.values()


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, "a", "b", FAKE_SECRET, "c"),
        (1, None, None, None, None),
        (0, None, None, "x", None),
        (7, "a", "b", FAKE_SECRET, "c"),
    ]
    return train_secret_model(
        create_df(spark, [*findings(1, 1200), *edge_case_rows], FINDING_SCHEMA)
    )


def test_random_forest_filters_false_positives_in_unseen_documents(
    spark, model, capsys
):
    unseen_findings = list(findings(2, 400))
    documents_df = create_df_with_clashing_columns(
        spark,
        [
            (i, path, "".join(parts))
            for i, (_, path, *parts) in enumerate(unseen_findings)
        ],
        DOCUMENT_SCHEMA,
    )
    restored_model = SecretModel(**json.loads(json.dumps(dataclasses.asdict(model))))
    result_df = scan_secrets(documents_df, restored_model)
    predictions = rows(result_df, "doc_id", "is_secret")
    assert (
        predictions.total() == 400
        and sum(
            unseen_findings[doc_id][0] == is_secret for doc_id, is_secret in predictions
        )
        >= 392
    )
    result_df.explain()
    assert not re.search("Python|Pandas|InArrow|UDF", capsys.readouterr().out)


def test_finds_candidates_and_their_offsets(spark):
    values = ["hunter2!", "s3cr:et", f"{FAKE_SECRET}==", "pa55word", "0123456789abcdef"]
    template = '😀 password: {} "Secret"="{}", x {} db://me:{}@host a={} short1 averyveryverylongword key = abc'
    text = template.format(*values)
    candidates_df = find_candidates(
        create_df_with_clashing_columns(spark, [(1, "a", text)], DOCUMENT_SCHEMA)
    )
    assert rows(candidates_df, "candidate", "start") == bag(
        (value, text.index(value)) for value in values
    )


def test_finds_short_values_after_any_whitespace_and_assignment_operator(spark):
    # The password is a fake test value.
    prefixes = [
        "password    = ",
        "pwd\t\t:\t\t'",
        "'secret' => '",
        "token := ",
        "key:=",
        "key=>",
    ]
    prefixes += [
        f"passwd{' ' * 5000}={' ' * 5000}",
        "DATABASE_ROOT_PASSWORD=   ",
        "DATABASE_ROOT_PASSWORD=> ",
    ]
    texts = [
        f"{prefix}hunter2!"
        for prefix in [*prefixes, "password  == ", "colour  => ", "password    "]
    ]
    candidates_df = find_candidates(
        create_df_with_clashing_columns(
            spark, [(i, "a", text) for i, text in enumerate(texts)], DOCUMENT_SCHEMA
        )
    )
    passwords_df = candidates_df.where("candidate = 'hunter2!'")
    assert rows(passwords_df, "doc_id", "start") == bag(
        (i, len(prefix)) for i, prefix in enumerate(prefixes)
    )
    assert rows(passwords_df.where("start > 5000"), "before") == bag([("passwd = ",)])


def test_handles_edge_case_rows_and_long_texts(spark, model):
    long_text = (
        f"{generate_text(1, 100_000)} {'a' * 200_000} " + f"{FAKE_SECRET} " * 3000
    )
    documents = [
        (1, "a", None),
        (2, None, ""),
        *[(None, None, f"- {FAKE_SECRET} {FAKE_SECRET}")] * 2,
        (None, "b", FAKE_SECRET),
        (3, "c", long_text),
    ]
    expected_offsets = [
        *[(None, 2), (None, 23)] * 2,
        (None, 0),
        *((3, match.start()) for match in re.finditer(FAKE_SECRET, long_text)),
    ]
    result_df = scan_secrets(
        create_df_with_clashing_columns(spark, documents, DOCUMENT_SCHEMA), model
    )
    assert rows(result_df, "doc_id", "start", "length", "preview") == bag(
        (*row, 20, "q7...") for row in expected_offsets
    )
    assert scan_secrets(
        create_df_with_clashing_columns(spark, [], DOCUMENT_SCHEMA), model
    ).isEmpty()


def test_model_without_training_data_flags_all_candidates(spark):
    model = train_secret_model(create_df(spark, [], FINDING_SCHEMA))
    assert rows(
        scan_secrets(
            create_df_with_clashing_columns(
                spark, [(1, "a", FAKE_SECRET)], DOCUMENT_SCHEMA
            ),
            model,
        ),
        "is_secret",
    ) == bag([(True,)])


def test_handles_many_candidates_and_duplicate_rows_without_shuffle(spark, capsys):
    # The candidate values are synthetic.
    texts = [
        "".join(f"{i:016d} {'é😀' * (i % 5)} " for i in range(count))
        for count in (*range(30), 20_000)
    ]
    documents = [*enumerate(texts), *[(None, texts[3])] * 50]
    candidates_df = find_candidates(
        create_df_with_clashing_columns(
            spark, [(doc_id, None, text) for doc_id, text in documents], DOCUMENT_SCHEMA
        )
    )
    expected = [
        (doc_id, match.start(), match[0])
        for doc_id, text in documents
        for match in re.finditer(r"\d+", text)
    ]
    assert rows(candidates_df, "doc_id", "start", "candidate") == bag(expected)
    candidates_df.explain()
    assert "Exchange" not in capsys.readouterr().out
