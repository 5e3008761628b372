"""Allow or block URLs with pattern rules, using only built-in DataFrame functions.

Patterns use Adblock filter syntax and are matched against a URL's address: its lowercased host, path and query.
`*` matches any text and `^` matches a separator or the end. A leading `||` anchors to the start of the host or of one
of its labels, and `|` at either end anchors to the start or end of the address. Everything else is literal.

Each rule is indexed by its literal token that occurs in the fewest URLs. URLs are joined to candidate rules on their
tokens, and only those candidates are evaluated as regular expressions.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    asc_nulls_first,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    split,
    struct,
    translate,
    when,
)

from brandweave.operators.relational import skew_aware_join, first_row_per_key
from brandweave.workspace import materialize

ALLOW, BLOCK = "allow", "block"
RULE_COLUMNS = ["rule", "pattern", "verdict"]
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

# A pattern token must be a complete token in every match, so it cannot be adjacent to a wildcard or an unanchored end.
LITERAL_TOKEN_PATTERN = r"(?<=[^A-Za-z0-9*])[A-Za-z0-9]++(?=[^A-Za-z0-9*])"
# Added to every URL's tokens as the join key for rules that have no literal token.
WILDCARD_TOKEN = ""


def build_host_rules(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build rules from (verdict, host, path) tuples. Each matches the path prefix on the host and all subdomains."""
    rule_arrays = [
        array(*map(lit, (verdict, host, path))) for verdict, host, path in rules
    ]
    rules_df = spark.range(1).select(
        explode(array(*rule_arrays).cast("array<array<string>>")).alias("cells")
    )
    verdict, host, path = (col("cells")[index] for index in range(3))
    name = concat(_ascii_lower(host), path)
    pattern = concat(lit("||"), name, when(path == "", "^").otherwise(""))
    return rules_df.select(
        name.alias("rule"), pattern.alias("pattern"), verdict.alias("verdict")
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Match each `url` against `rules`, a table of any size with the columns `rule` (a name), `pattern` and `verdict`.

    Returns one row per input row, preserving duplicates: `page_id`, `host`, `path`, the applied `rule`, and `verdict`,
    which is `default` if no rule matches. The longest pattern takes precedence; ties go to block rules, then to the
    first name in sort order. A URL that is null or lacks `://` has an empty host and path. Rules without a pattern or
    a verdict are ignored.
    """
    host, path, query = (
        regexp_extract(coalesce("url", lit("")), URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    urls = pages.select(
        "page_id",
        _ascii_lower(host).alias("host"),
        path.alias("path"),
        query.alias("query"),
    )
    urls = urls.withColumn("address", concat("host", "path", "query"))
    token_array = array_union(
        split("address", "[^A-Za-z0-9]+"), array(lit(WILDCARD_TOKEN))
    )
    tokens = urls.select("address", explode(token_array).alias("token"))

    matches = skew_aware_join(tokens, index_rules(rules, tokens), "token").filter(
        regexp_like("address", "expression")
    )
    precedence = struct(-length("pattern"), col("verdict") != BLOCK, "rule", "verdict")
    best_matches = matches.groupBy("address").agg(F.min(precedence).alias("winner"))
    return skew_aware_join(urls, best_matches, "address", "left").select(
        "page_id",
        "host",
        "path",
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each rule with its regex `expression` and its rarest `token` in `url_tokens` (longest on ties)."""
    rules = rules.select(RULE_COLUMNS).filter("pattern != '' AND verdict IS NOT NULL")
    literals = explode_outer(
        regexp_extract_all("pattern", lit(LITERAL_TOKEN_PATTERN), 0)
    )
    rule_tokens = materialize(
        rules.withColumn("token", literals).fillna(WILDCARD_TOKEN, ["token"])
    )
    matched = skew_aware_join(
        url_tokens.select("token"),
        rule_tokens.select("token").distinct(),
        "token",
        "left_semi",
    )
    token_counts = skew_aware_join(
        rule_tokens, matched.groupBy("token").count(), "token", "left"
    )
    rarest = first_row_per_key(
        token_counts,
        RULE_COLUMNS,
        [asc_nulls_first("count"), length("token").desc(), "token"],
    )
    return materialize(
        rarest.select(
            "token",
            *RULE_COLUMNS,
            _pattern_to_regex(col("pattern")).alias("expression")
        )
    )


def _pattern_to_regex(pattern: Column) -> Column:
    body = regexp_replace(pattern, r"\A\|\|?|\|\z", "")
    body = regexp_replace(body, r"[\\.+?$|()\[\]{}]", r"\\$0")
    body = replace(body, lit("^"), lit(r"(?:[^\w.%-]|\z)"))
    body = regexp_replace(body, r"\*+", ".*")
    anchor = (
        when(pattern.startswith("||"), r"\A(?:[^/?#]*\.)?")
        .when(pattern.startswith("|"), r"\A")
        .otherwise("")
    )
    return concat(
        lit("(?s)"), anchor, body, when(pattern.endswith("|"), r"\z").otherwise("")
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
