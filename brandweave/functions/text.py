"""Column expressions for cleaning and normalizing brand text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    when,
)

# Characters removed during cleaning: CJK ideographs, katakana and its long-vowel mark, hiragana, Latin-1 symbols
# and accented letters (except the three fractions), sigma, less-or-equal, the trademark sign, and , ( ) ? ^
NOISE_CHARS_PATTERN = r"[\u4E00-\u9FA0\u30A1-\u30F4\u30FC\u3041-\u3094\u009A-\u00BB\u00BF-\u00FF\u03A3\u2264\u2122,()?^]"
OUTER_WHITESPACE_PATTERN = (
    r"\A\p{IsWhite_Space}++|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"
)


def unquoted(text: Column | str) -> Column:
    """Strip straight single and double quotes from `text`, matching how the master table stores names."""
    return replace(replace(text, lit('"')), lit("'"))


def normalize_master_text(text: Column | str) -> Column:
    """Normalize `text` for the master table by stripping quotes and replacing null with ''."""
    return coalesce(unquoted(text), lit(""))


def clean_brand(brand: Column | str) -> Column:
    """Remove noise characters, trim whitespace and collapse repeated spaces. Case and quotes are preserved."""
    trimmed = regexp_replace(
        regexp_replace(brand, NOISE_CHARS_PATTERN, ""), OUTER_WHITESPACE_PATTERN, ""
    )
    return regexp_replace(trimmed, " {2,}", " ")


def to_lower_alphanumeric(text: Column | str) -> Column:
    """Lowercase `text` and keep only letters and digits, so variant spellings of a brand tend to match."""
    return regexp_replace(lower(text), r"[^\p{L}\p{Nd}]", "")


def words(text: Column | str) -> Column:
    """Split `text` into lowercase words, preserving their order."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{Nd}]+"), 0)


def plain_decimal(text: Column | str) -> Column:
    """Parse digits with an optional fractional part as a double, returning null for any other format."""
    is_decimal = regexp_like(text, lit(r"\A[0-9]+(\.[0-9]+)?\z"))
    return when(
        is_decimal, (col(text) if isinstance(text, str) else text).try_cast("double")
    )
