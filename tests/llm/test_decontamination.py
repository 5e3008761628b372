import re

from brandweave.llm import decontamination
from brandweave.llm.decontamination import find_contamination
from brandweave.llm.queries import benchmark_leaks
from tests.llm.corpora import create_df_with_clashing_columns, generate_text
from tests.support import bag, records, rows

# Synthetic questions written for these tests.
QUESTION_TEMPLATE = "{} walks {} {} to meet {} and then the same {} {} back. How far does {} walk in {} days?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", 3, "miles", "Bob", 3, "miles", "Alice", "five"
)
BENCHMARK = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (9, ORIGINAL_QUESTION),
    (2, "12 + 30 + 7 = 49 ? 1 2 3 4 5 6"),
]
BENCHMARK += [(None, "why do cats purr"), (3, None), (4, ""), (5, "too short")]


def run_decontamination(spark, texts, *columns, items=BENCHMARK):
    benchmark_df = create_df_with_clashing_columns(
        spark, items, "item_id long, text string"
    )
    result_df = find_contamination(
        create_df_with_clashing_columns(spark, enumerate(texts)), benchmark_df
    )
    return [row[1:] for row in sorted(rows(result_df, "doc_id", *columns))]


def test_reparameterised_questions_match_only_with_consistent_slots(spark):
    cases = {
        f"{generate_text(1, 50)}. {ORIGINAL_QUESTION} {generate_text(2, 50)}": (
            True,
            1,
            False,
        ),
        ORIGINAL_QUESTION.lower(): (True, 1, False),
        ORIGINAL_QUESTION.upper().replace(" ", "!! "): (True, 1, False),
        QUESTION_TEMPLATE.format(
            "Mary Jane", "1,250.5", "km", "Émile", "1,250.5", "km", "Mary Jane", 7
        ): (True, 1, True),
        QUESTION_TEMPLATE.format("Carol", 8, "km", "Dan", 8, "km", "Carol", 8).replace(
            " km", "km"
        ): (True, 1, True),
        QUESTION_TEMPLATE.format("Carol", 8, "km", "Dan", 8, "km", "Erin", 2): (
            False,
            None,
            False,
        ),
        QUESTION_TEMPLATE.format("Carol", 8, "km", "Carol", 8, "km", "Carol", 2): (
            False,
            None,
            False,
        ),
        QUESTION_TEMPLATE.format("Carol", 8, "km", "Dan", 9, "km", "Carol", 2): (
            False,
            None,
            False,
        ),
        QUESTION_TEMPLATE.format("Carol", 8, "km", "Dan", 8, "hours", "Carol", 2): (
            False,
            None,
            False,
        ),
        "Alice walks 3 miles to meet Bob and buys a cake": (False, None, False),
        "12+30+7=49: 1, 2, 3, 4, 5, 6": (True, 2, False),
        "11 + 31 + 8 = 50 ? 9 8 7 6 5 4": (False, None, False),
        "so why do cats purr, then": (True, None, False),
        "too short": (False, None, False),
    }
    assert run_decontamination(
        spark, cases, "contaminated", "item_id", "reparameterised"
    ) == list(cases.values())


def test_questions_with_many_slots_match_in_full(spark):
    # Synthetic questions written for this test.
    speed_template = "{0} drove {1} {2} in {3} hours and {4} {2} in {5} hours. Find his average speed."
    race_template = (
        "{} ran {} km in {} minutes and {} ran {} km in {} minutes. Who was faster?"
    )
    trip_template = "{} rowed {} km in {} days, {} hours and {} km in {} days"
    items = [
        speed_template.format("Sam", 120, "miles", 2, 90, 3),
        race_template.format("Tom", 5, 30, "Ann", 7, 45),
    ]
    items += [
        trip_template.format("Ida", 80, 2, 3, 90, 4),
        "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16",
    ]
    cases = {
        f"{generate_text(1, 30)} {speed_template.format('Leo', 200, 'km', 4, 150, 5)} {generate_text(2, 30)}": (
            0,
            17,
            True,
        ),
        race_template.format("Max", 8, 50, "Eva", 9, 55): (1, 18, True),
        trip_template.format("Ole", 60, 5, 6, 70, 7): (2, 15, True),
        race_template.format("Max", 8, 50, "Max", 9, 55).replace("9 km", "9 miles"): (
            None,
            0,
            False,
        ),
        "Ole rowed 60 km in 5 days, 6 hours and": (None, 0, False),
        "1 2 3 4 5 6 7 8 29 30 31 32 33 34 35 36": (None, 0, False),
    }
    actual = run_decontamination(
        spark,
        cases,
        "item_id",
        "matched_tokens",
        "reparameterised",
        items=enumerate(items),
    )
    assert actual == list(cases.values())


def test_capitalised_copies_match_in_full(spark):
    # Synthetic questions written for this test.
    film_question = "who played the role of albus dumbledore in the first harry potter film released in london"
    cake_template = (
        "a baker cuts {} cakes into equal slices and sells them all before noon"
    )
    cases = {
        "Who played the role of Albus Dumbledore in the first Harry Potter film released in London?": (
            0,
            16,
            False,
        ),
        f"Quiz Night {film_question.title()} Answers Below": (0, 16, False),
        cake_template.format(9).title(): (1, 14, True),
        "Albus Dumbledore And Harry Potter In London": (None, 0, False),
    }
    actual = run_decontamination(
        spark,
        cases,
        "item_id",
        "matched_tokens",
        "reparameterised",
        items=[(0, film_question), (1, cake_template.format(4))],
    )
    assert actual == list(cases.values())


def test_long_texts_are_fully_scanned_and_windows_do_not_span_documents(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 1024)
    two_variants = " ".join(
        QUESTION_TEMPLATE.format(name, 8, "km", "Dan", 8, "km", name, 2)
        for name in ("Carol", "Erin")
    )
    texts = [
        None,
        "",
        "why do",
        "cats purr",
        f"{generate_text(3, 400_000)} {ORIGINAL_QUESTION}",
        two_variants,
    ]
    assert (
        run_decontamination(spark, texts, "items", "coverage")
        == [(0, "0")] * 4 + [(1, "1")] * 2
    )


def test_handles_null_ids_and_duplicate_rows(spark):
    documents_df = create_df_with_clashing_columns(
        spark, [(None, ORIGINAL_QUESTION), *[(1, ORIGINAL_QUESTION), (2, "clean")] * 2]
    )
    result_df = find_contamination(
        documents_df,
        create_df_with_clashing_columns(spark, BENCHMARK, "item_id long, text string"),
    )
    assert rows(result_df, "doc_id", "contaminated") == bag(
        [(None, True), *[(1, True), (2, False)] * 2]
    )


def test_shared_passage_is_aligned_once_per_item(spark, monkeypatch):
    alignment_inputs = []
    original_covers = decontamination._covers
    monkeypatch.setattr(
        decontamination,
        "_covers",
        lambda *args: alignment_inputs.append(args[0]) or original_covers(*args),
    )
    preamble = generate_text(999, 14)
    items = [
        f"{preamble} item{'x' * i} {generate_text(1000 + i, 15)}" for i in range(200)
    ]
    texts = [
        f"{generate_text(i, i % 40)} {preamble} gap {generate_text(i, 30 + i)} {preamble} end"
        for i in range(300)
    ]
    documents_df = create_df_with_clashing_columns(spark, enumerate([items[7], *texts]))
    result_df = find_contamination(
        documents_df,
        create_df_with_clashing_columns(
            spark, enumerate(items), "item_id long, text string"
        ),
    )
    expected = [(0, 200, 7, 30), *((doc_id, 200, 0, 14) for doc_id in range(1, 301))]
    assert rows(result_df, "doc_id", "items", "item_id", "matched_tokens") == bag(
        expected
    )
    assert alignment_inputs[0].select("quote", "item").distinct().count() == 2 * 200


def test_quotes_with_same_windows_but_different_gaps_are_evaluated_separately(spark):
    prefix = "Carol walks 8 km to meet Dan and"
    suffix = "how far does Erin walk in 2 days"
    texts = [f"{prefix} {'filler ' * gap} {suffix}" for gap in (6, 7, 100)]
    assert run_decontamination(spark, texts, "matched_tokens") == [(0,), (16,), (16,)]


def test_contamination_flags_match_ngram_overlap_reference(spark, on_all_tables):
    def extract_ngrams(text):
        words = re.findall(r"\w+", (text or "").lower())
        return set(zip(*(words[i:] for i in range(13))))

    @on_all_tables
    def check(folder, _):
        benchmark_ngrams = set().union(
            *(extract_ngrams(item.text) for item in records(folder, "benchmark"))
        )
        expected = [
            (row.doc_id, bool(extract_ngrams(row.text) & benchmark_ngrams))
            for row in records(folder, "documents")
        ]
        assert rows(benchmark_leaks(spark, folder), "doc_id", "contaminated") == bag(
            expected
        )
