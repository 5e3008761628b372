"""The key filter allows false positives, but must never drop or duplicate a row."""

import pytest

from brandweave.operators import key_filter
from brandweave.operators.key_filter import KeyFilter
from tests.support import rows


@pytest.mark.parametrize(
    "keys, max_words, most_strays",
    [(0, 1000, 0), (1000, 1000, 1000), (1000, 1, 18_000)],
)
def test_splits_rows_without_false_negatives(
    spark, monkeypatch, keys, max_words, most_strays
):
    monkeypatch.setattr(key_filter, "MAX_WORDS", max_words)
    df = spark.range(20_000).selectExpr(
        "id % 10000 AS number", "concat('Brand ', nullif(id % 10000, 5)) AS name"
    )
    matching_df = df.filter(f"number < {keys}")
    name_filter = KeyFilter(matching_df.select("name").distinct())
    passing = rows(name_filter.passing(df))
    rejected = rows(name_filter.rejected(df))
    assert passing + rejected == rows(df) and passing.keys().isdisjoint(rejected)
    assert rows(matching_df) <= passing and passing.total() <= 2 * keys + most_strays
