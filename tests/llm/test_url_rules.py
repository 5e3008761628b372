import random
import re

from brandweave.llm.queries import url_verdicts
from brandweave.llm.url_rules import build_host_rules, index_rules, apply_url_rules
from tests.llm.corpora import create_df_with_clashing_columns, run_reference_sql
from tests.support import bag, create_df, rows

PAGES = "page_id long, url string"
RULES = "rule string, pattern string, verdict string"


def matches_url_pattern(pattern, url):
    start, body, end = re.fullmatch(r"(\|{0,2})(.*?)(\|?)", pattern).groups()
    parts = (
        {"*": ".*", "^": r"([^\w.%-]|$)"}.get(char, re.escape(char)) for char in body
    )
    return re.search(
        {"||": r"^([^/?]*\.)?", "|": "^", "": ""}[start]
        + "".join(parts)
        + "$" * len(end),
        url,
    )


def test_url_verdicts_match_reference_sql(spark, on_all_tables):
    @on_all_tables
    def check(data_dir, _):
        result = url_verdicts(spark, data_dir)
        expected = run_reference_sql(url_verdicts, data_dir)
        assert result.columns == expected.column_names and rows(result) == rows(
            expected
        )


def test_indexed_rule_lookup_matches_brute_force(spark, capsys):
    rng = random.Random(3)
    words = ["ad", "ads", "news", "x1", "com"]

    def generate_url_part(separators, count):
        return "".join(rng.choice(words) + rng.choice(separators) for _ in range(count))

    urls = [
        f"{generate_url_part('.-', 2)}com/{generate_url_part('/.?=(', 3)}{rng.choice(words)}"
        for _ in range(300)
    ]
    patterns = {
        rng.choice(["", "|", "||", "/"])
        + generate_url_part("./^*?(", 2)
        + rng.choice(["", "com|"])
        for _ in range(300)
    }
    rules = [
        (f"rule {pattern}", pattern, rng.choice(["allow", "block"]))
        for pattern in sorted(patterns)
    ]
    expected = []
    for page_id, url in enumerate(urls):
        matching_rules = [
            (-len(pattern), verdict != "block", rule, verdict)
            for rule, pattern, verdict in rules
            if matches_url_pattern(pattern, url)
        ]
        expected.append((page_id, *min(matching_rules, default=(None, "unknown"))[-2:]))
    pages = create_df_with_clashing_columns(
        spark,
        [(page_id, f"https://{url}#x1") for page_id, url in enumerate(urls)],
        PAGES,
    )
    verdicts_df = apply_url_rules(
        pages, create_df(spark, rules, RULES), default="unknown"
    )
    assert rows(verdicts_df, "page_id", "rule", "verdict") == bag(expected)
    assert {verdict for *_, verdict in expected} == {"allow", "block", "unknown"}
    verdicts_df.explain()
    assert not re.search("Python|Pandas|InArrow", capsys.readouterr().out)


def test_rules_are_indexed_by_rarest_complete_token(spark):
    patterns = ["||shop.com/cart^", "/com/rare*", "*ad*", None, ""]
    rules = create_df(
        spark, [(pattern, pattern, "block") for pattern in patterns], RULES
    )
    tokens = create_df(
        spark, zip(["com"] * 9 + ["shop"] * 2 + ["cart"] * 3), "token string"
    )
    expected = [("shop", "||shop.com/cart^"), ("com", "/com/rare*"), ("", "*ad*")]
    assert rows(index_rules(rules, tokens), "token", "pattern") == bag(expected)


def test_handles_edge_case_rows_ties_and_empty_rules(spark):
    pages = create_df_with_clashing_columns(
        spark,
        [*[(None, "a://b.c")] * 2, (1, f"a://{'x.' * 100_000}b.c/"), (2, "a://b.cd")],
        PAGES,
    )
    rules = build_host_rules(
        spark,
        [
            ("allow", "B.c", ""),
            ("block", "b.c", ""),
            ("block", "b.c", ""),
            (None, "cd", ""),
        ],
    )
    expected = [*[(None, "block")] * 2, (1, "block"), (2, "allow")]
    assert rows(apply_url_rules(pages, rules), "page_id", "verdict") == bag(expected)
    assert rows(
        apply_url_rules(pages, build_host_rules(spark, [])), "rule", "verdict"
    ) == bag([(None, "allow")] * 4)
