from datetime import date, datetime, timedelta, timezone

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from brandweave.functions.aggregates import collect_set_in_domain
from brandweave.functions.dates import change_time, format_change_time, to_utc_date
from brandweave.functions.id_lists import format_id_list, parse_id_list
from brandweave.functions.keys import sku_uuid
from brandweave.functions.similarity import compute_lcs_lengths, similarity
from brandweave.functions.text import clean_brand, plain_decimal, unquoted
from tests import brute_force
from tests.support import create_df

spellings = st.text("ab c\0😀", min_size=1, max_size=90)


def assert_function_results(spark, function, expected):
    results = (
        create_df(spark, [(text,) for text in expected], "text string")
        .select("text", function("text"))
        .toArrow()
    )
    assert dict(zip(*(column.to_pylist() for column in results.columns))) == expected


def test_only_straight_quotes_are_removed(spark):
    assert_function_results(
        spark,
        unquoted,
        {
            'Marl\'s "Old Mill"': "Marls Old Mill",
            "“Curly’s”": "“Curly’s”",
            "'": "",
            None: None,
        },
    )


def test_clean_brand_removes_noise_then_normalizes_whitespace(spark):
    # Synthetic, deliberately malformed strings.
    expected = {
        "AcmeÂ® (Pets), Inc.™": "Acme Pets Inc.",
        "猫 ネコー ねこ Neko": "Neko",
        "¼½¾ Zoë?^Σ≤": "¼½¾ Zo",
        "\u3000\t a" + " " * 23 + "b\tc\x85\n": "a b\tc",
        "\x1f'Kept'\u200b": "\x1f'Kept'\u200b",
        "®": "",
        None: None,
    }
    assert_function_results(spark, clean_brand, expected)
    assert_function_results(
        spark, lambda text: clean_brand(clean_brand(text)), expected
    )


def test_product_key_drops_only_the_prefix(spark):
    assert_function_results(
        spark,
        sku_uuid,
        {
            "a<>b<>c": "b<>c",
            "😀<>b": "b",
            "<><>": "<>",
            "a<>": "",
            "abc": "",
            None: None,
        },
    )


def test_scores_must_be_plain_decimals(spark):
    invalid_cases = dict.fromkeys(
        [" 0.9", "0.9\n", ".9", "9.", "1e3", "-1", "NaN", "٣", "", None]
    )
    assert_function_results(
        spark, plain_decimal, {"0.90": 0.9, "007": 7.0, **invalid_cases}
    )


def test_id_lists_skip_invalid_tokens(spark):
    assert_function_results(
        spark,
        parse_id_list,
        {"10, 7 ,007,,x,-3,1 2,4\n": [7, 10], "9" * 19 + ",1": [1], "": [], None: None},
    )
    assert_function_results(
        spark,
        lambda text: format_id_list(parse_id_list(text)),
        {"7,8,10": "10,7,8", "x": ""},
    )


def test_change_times_are_utc_regardless_of_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    end_of_day_utc = datetime(2024, 2, 29, 23, 59, 59, 500_000, timezone.utc)
    invalid_cases = dict.fromkeys(
        [
            "2023-02-29",
            "2024-1-2",
            "2024-01-02 24:00:00",
            "2024-01-02 1:02:03",
            "0000-01-01",
            None,
        ]
    )
    formatted_time = format_change_time(
        end_of_day_utc.astimezone(timezone(timedelta(hours=9)))
    )
    assert_function_results(
        spark,
        change_time,
        {
            "2024-01-02": datetime(2024, 1, 2, tzinfo=timezone.utc),
            formatted_time: end_of_day_utc,
            **invalid_cases,
        },
    )
    expected_dates = {
        "2024-02-29 23:59:59.5": date(2024, 2, 29),
        "1969-12-31 23:59:59.5": date(1969, 12, 31),
    }
    assert_function_results(
        spark, lambda text: to_utc_date(change_time(text)), expected_dates
    )


def test_collect_set_in_domain_spans_multiple_bitmask_words(spark):
    df = spark.range(400).selectExpr("id % 3 AS key", "nullif(id DIV 2, 5) AS value")
    actual = df.groupBy("key").agg(collect_set_in_domain(df.value, range(130, -1, -1)))
    expected = {
        key: sorted({i // 2 for i in range(key, 262, 3)} - {5}, reverse=True)
        for key in range(3)
    }
    assert dict(actual.collect()) == expected


def test_similarity_is_asymmetric():
    assert (similarity("diet", "tide"), similarity("tide", "diet")) == (0.25, 0.5)
    assert (similarity("", ""), similarity("", "a")) == (1.0, 0.0)


@given(spellings, spellings)
def test_similarity_matches_standard_library(name, candidate):
    assert similarity(name, candidate) == brute_force.similarity(name, candidate)
    assert similarity(name * 4, candidate * 4) == brute_force.similarity(
        name * 4, candidate * 4
    )


@given(
    st.lists(spellings, min_size=1, max_size=3),
    st.lists(spellings, min_size=1, max_size=3),
    st.integers(1, 8),
)
def test_lcs_lengths_match_dynamic_programming_reference(
    names, candidates, repeat_count
):
    def reference_lcs_length(first, second):
        row = [0] * (len(second) + 1)
        for char in first:
            previous_row, row = row, [0]
            for i, other_char in enumerate(second):
                row.append(
                    previous_row[i] + 1
                    if char == other_char
                    else max(previous_row[i + 1], row[i])
                )
        return row[-1]

    names, candidates = [name * repeat_count for name in names], sorted(
        candidates, key=len
    )
    candidate_indices, name_indices = np.divmod(
        np.arange(len(names) * len(candidates)), len(names)
    )
    expected = [
        reference_lcs_length(name, candidate)
        for candidate in candidates
        for name in names
    ]
    assert (
        compute_lcs_lengths(names, candidates, name_indices, candidate_indices).tolist()
        == expected
    )
