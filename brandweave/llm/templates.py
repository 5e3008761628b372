"""Convert texts to templates by replacing numbers, names and units with typed slots, and hash their token windows."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from brandweave.llm.words import (
    Words,
    hash_strings,
    contains_pattern,
    splitmix64_mix,
    expand_counts,
)

FIXED, NUMBER, NAME, UNIT, PUNCTUATION = range(5)
CASELESS, WITH_NAMES = range(2)

# A token is a number, a run of letters, or any other single character. Scripts without spaces are split by character.
TOKEN_PATTERN = (
    r"\p{Nd}+(?:[.,]\p{Nd}+)*|[^\P{L}\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]+|."
)

# English numerals, common measurement and currency units, and words capitalized only at the start of a sentence.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
UNIT_SYMBOLS = """
    mm cm m km ft yd mi mg g kg oz lb lbs ml l sec min h hr hrs mph kph feet inches percent % $ € £ ¥
""".split()
UNIT_NOUNS = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch foot yard mile acre hectare
    milligram gram kilogram ton tonne ounce pound milliliter liter millilitre litre cup pint quart gallon
    second minute hour day week month year dollar cent euro yen rupee degree watt volt joule calorie byte
""".split()
UNITS = [*UNIT_SYMBOLS, *UNIT_NOUNS, *(f"{noun}s" for noun in UNIT_NOUNS)]
SENTENCE_OPENERS = """
    a an the this that these those each every all some any no there here i you he she it we they my your his her its
    our their and but or so if then when while after before because since although as at by for from in of on to with
    how what which who whose where why is are was were do does did has have had can could would should
    assume calculate compute consider determine explain find given let show solve suppose write
""".split()

PLACEHOLDERS = splitmix64_mix(np.arange(1, PUNCTUATION + 1, dtype=np.uint64))
WINDOW_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Templates:
    """Flattened tokens for a batch of texts: each token's text index, kind, and the hash of its lowercase form."""

    owners: np.ndarray
    kinds: np.ndarray
    values: np.ndarray
    reading: int

    @staticmethod
    def readings(texts: pa.Array) -> tuple["Templates", "Templates"]:
        """Return two tokenizations: one case-insensitive, and one treating each run of capitalized words as a name.

        Punctuation is dropped. Keys from one tokenization never match keys from the other.
        """
        words = Words.of(texts)
        subwords = Words.of(_separate_tokens(words.vocabulary))
        word_ids, offsets = expand_counts(np.diff(subwords.offsets)[words.codes])
        tokens = subwords.codes[subwords.offsets[words.codes][word_ids] + offsets]
        text_ids = words.owners[word_ids]
        lowercased = pc.utf8_lower(subwords.vocabulary)
        kinds = _classify_tokens(subwords.vocabulary, lowercased)[tokens]
        hashes = hash_strings(lowercased)[tokens]
        mask = kinds != PUNCTUATION
        caseless = Templates(
            text_ids[mask],
            np.where(kinds == NAME, FIXED, kinds)[mask],
            hashes[mask],
            CASELESS,
        )

        is_start = np.ones(len(kinds), bool)
        is_start[1:] = (
            (kinds[1:] != NAME) | (kinds[:-1] != NAME) | (text_ids[1:] != text_ids[:-1])
        )
        starts = np.flatnonzero(is_start)
        name_continuations = np.flatnonzero(~is_start)
        np.add.at(
            hashes,
            starts[np.searchsorted(starts, name_continuations) - 1],
            hashes[name_continuations],
        )
        mask &= is_start
        return caseless, Templates(
            text_ids[mask], kinds[mask], hashes[mask], WITH_NAMES
        )

    def window_keys(self, width: int) -> np.ndarray:
        """Compute the template hash of each sliding window of `width` tokens."""
        num_windows = max(len(self.kinds) - width + 1, 0)
        token_hashes = np.where(
            self.kinds == FIXED, self.values, PLACEHOLDERS[self.kinds]
        )
        keys = np.full(num_windows, self.reading, np.uint64)
        for offset in range(width):
            keys *= WINDOW_HASH_BASE
            keys += token_hashes[offset : offset + num_windows]
        return keys.view(np.int64)

    def literal_keys(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Hash the windows at `starts` using their actual slot values instead of placeholders."""
        keys = np.full(len(starts), self.reading, np.uint64)
        for offset in range(width):
            keys = keys * WINDOW_HASH_BASE + self.values[starts + offset]
        return keys.view(np.int64)

    def fixed_tokens(self, width: int) -> np.ndarray:
        """Count the fixed (non-slot) tokens in each sliding window of `width` tokens."""
        is_fixed = self.kinds == FIXED
        counts = np.zeros(max(len(self.kinds) - width + 1, 0), np.int16)
        for offset in range(width):
            counts += is_fixed[offset : offset + len(counts)]
        return counts

    def windows(
        self, starts: np.ndarray, keys: np.ndarray, width: int
    ) -> tuple[np.ndarray, dict[str, pa.Array]]:
        """Return text indices and columns for the windows at `starts`, one per key, dropping any that cross texts."""
        is_within_text = self.owners[starts] == self.owners[starts + width - 1]
        starts = starts[is_within_text]
        keys = keys[is_within_text]
        text_ids = self.owners[starts]
        text_starts, text_ends = (
            np.searchsorted(self.owners, text_ids, side) for side in ("left", "right")
        )
        token_indices = (starts[:, None] + np.arange(width)).ravel()
        offsets = pa.array(np.arange(len(starts) + 1) * width, pa.int32())
        return text_ids, {
            "key": pa.array(keys),
            "position": pa.array(starts - text_starts),
            "tokens": pa.array(text_ends - text_starts),
            "kinds": pa.ListArray.from_arrays(offsets, self.kinds[token_indices]),
            "values": pa.ListArray.from_arrays(
                offsets, self.values[token_indices].view(np.int64)
            ),
            "reading": pa.array(np.full(len(starts), self.reading, np.int32)),
        }


def _separate_tokens(words: pa.Array) -> pa.Array:
    """Insert spaces between the tokens of each word. Most words contain only ASCII letters and are skipped."""
    needs_split = pc.invert(pc.ascii_is_alpha(words))
    return pc.replace_with_mask(
        words,
        needs_split,
        pc.replace_substring_regex(words.filter(needs_split), TOKEN_PATTERN, r"\0 "),
    )


def _classify_tokens(tokens: pa.Array, lowercased: pa.Array) -> np.ndarray:
    def is_in(words: list[str]) -> np.ndarray:
        return pc.is_in(lowercased, pa.array(words, lowercased.type)).to_numpy(
            zero_copy_only=False
        )

    masks_by_kind = {
        UNIT: is_in(UNITS),
        NUMBER: contains_pattern(tokens, r"^\p{Nd}") | is_in(NUMBER_WORDS),
        NAME: contains_pattern(tokens, r"^\p{Lu}\p{Ll}") & ~is_in(SENTENCE_OPENERS),
        FIXED: contains_pattern(tokens, r"^[\p{L}\p{N}+=<>×÷]"),
    }
    return np.select(
        list(masks_by_kind.values()), list(masks_by_kind), PUNCTUATION
    ).astype(np.int8)
