"""Extract candidate text spans for toxicity detection, including terms obfuscated by spaces or punctuation."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from brandweave.llm.string_kernel import find_candidate_spans
from brandweave.llm.words import Words, iter_chunks, expand_counts

# Two adjacent words of up to this length each are always concatenated, even before a model is trained.
FRAGMENT_LETTERS = 3
# Longer spans are split into sliding windows of this length with 50% overlap.
MAX_LETTERS = 20


@dataclass(frozen=True)
class Spans:
    """Dictionary-encoded lowercase alphanumeric spans: text `owners[i]` contains `vocabulary[codes[i]]`.

    Spans are words ("i.d.i.o.t"), pairs of fragments ("id iot") and runs of single letters ("i d i o t").
    Given a model, `joined` searches all other runs of adjacent words ("dis gus ting").
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    texts: int

    @staticmethod
    def of(texts: pa.Array) -> "Spans":
        return Spans.words(texts).with_fragments()

    @staticmethod
    def words(texts: pa.Array) -> "Spans":
        """Return one normalized span per word, in text order."""
        words = Words.of(texts.cast(pa.string()))
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(words.vocabulary), r"[^\p{L}\p{N}]+", ""
        ).dictionary_encode()
        vocabulary = normalized.dictionary
        codes = normalized.indices.to_numpy()[words.codes]
        lengths = pc.utf8_length(vocabulary).to_numpy()[codes]
        return Spans(
            vocabulary, codes[lengths > 0], words.owners[lengths > 0], len(texts)
        )

    @staticmethod
    def distinct(texts: pa.Array) -> "Spans":
        """Return the deduplicated spans of each text, processing in chunks to limit memory usage."""
        vocabularies = [pa.array([], pa.string())]
        codes = [np.empty(0, np.int32)]
        text_ids = [np.empty(0, np.int32)]
        for chunk in iter_chunks(texts):
            spans = Spans.of(texts[chunk])
            packed_pairs = pc.unique(
                spans.owners.astype(np.int64) << 32 | spans.codes
            ).to_numpy()
            codes.append(packed_pairs.astype(np.int32) + sum(map(len, vocabularies)))
            text_ids.append((packed_pairs >> 32).astype(np.int32) + chunk.start)
            vocabularies.append(spans.vocabulary)
        merged = pa.concat_arrays(vocabularies).dictionary_encode()
        codes = merged.indices.to_numpy()[np.concatenate(codes)]
        return Spans(merged.dictionary, codes, np.concatenate(text_ids), len(texts))

    def with_fragments(self) -> "Spans":
        """Add fragment pairs and single-letter runs to the output of `words`, splitting long spans into windows."""
        lengths = pc.utf8_length(self.vocabulary).to_numpy()[self.codes]
        text_ids = self.owners
        max_lengths = np.where(
            text_ids[:-1] == text_ids[1:],
            np.maximum(lengths[:-1], lengths[1:]),
            MAX_LETTERS,
        )
        return (
            self._plus(self._pairs(max_lengths <= FRAGMENT_LETTERS))
            ._plus(self._runs(max_lengths == 1))
            ._in_windows()
        )

    def joined(self, table: np.ndarray, thresholds: np.ndarray) -> "Spans":
        """Join each run of `words`, up to `MAX_LETTERS` long, that `table` may score above its text's threshold."""
        return self._joined(
            *find_candidate_spans(
                self.vocabulary.take(self.codes),
                self.owners,
                table,
                thresholds,
                MAX_LETTERS,
            )
        )

    def highest(self, scores: np.ndarray, default: float) -> np.ndarray:
        """Return the maximum span score for each text, with `default` as a lower bound."""
        max_scores = np.full(self.texts, default, scores.dtype)
        np.maximum.at(max_scores, self.owners, scores[self.codes])
        return max_scores

    def _pairs(self, joinable: np.ndarray) -> "Spans":
        starts = np.flatnonzero(joinable)
        vocab_size = max(len(self.vocabulary), 1)
        pairs = pa.array(
            self.codes[starts].astype(np.int64) * vocab_size + self.codes[starts + 1]
        ).dictionary_encode()
        fragments = (
            self.vocabulary.take(codes)
            for codes in np.divmod(pairs.dictionary.to_numpy(), vocab_size)
        )
        return Spans(
            pc.binary_join_element_wise(*fragments, ""),
            pairs.indices.to_numpy(),
            self.owners[starts],
            self.texts,
        )

    def _runs(self, joinable: np.ndarray) -> "Spans":
        starts, ends = (
            np.flatnonzero(np.diff(joinable, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        return self._joined(starts, ends - starts + 1)

    def _joined(self, starts: np.ndarray, word_counts: np.ndarray) -> "Spans":
        run_ids, offsets = expand_counts(word_counts)
        words = self.vocabulary.take(self.codes[starts[run_ids] + offsets])
        runs = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(word_counts)).astype(np.int32), words
        )
        joined = pc.binary_join(runs, "").dictionary_encode()
        return Spans(
            joined.dictionary,
            joined.indices.to_numpy(),
            self.owners[starts],
            self.texts,
        )

    def _in_windows(self) -> "Spans":
        is_too_long = pc.greater(pc.utf8_length(self.vocabulary), MAX_LETTERS).to_numpy(
            zero_copy_only=False
        )
        windows = []
        text_ids = []
        stride = MAX_LETTERS // 2
        for index in np.flatnonzero(is_too_long[self.codes]):
            span = self.vocabulary[self.codes[index]].as_py()
            starts = range(stride, len(span) - stride, stride)
            windows += [span[start : start + MAX_LETTERS] for start in starts]
            text_ids += [self.owners[index]] * len(starts)
        prefixes = pc.utf8_slice_codeunits(self.vocabulary, 0, MAX_LETTERS)
        merged = pa.concat_arrays(
            [prefixes, pa.array(windows, pa.string())]
        ).dictionary_encode()
        prefix_codes, window_codes = np.split(
            merged.indices.to_numpy(), [len(prefixes)]
        )
        text_ids = np.append(self.owners, np.array(text_ids, np.int32))
        return Spans(
            merged.dictionary,
            np.append(prefix_codes[self.codes], window_codes),
            text_ids,
            self.texts,
        )

    def _plus(self, other: "Spans") -> "Spans":
        vocabulary = pa.concat_arrays([self.vocabulary, other.vocabulary])
        codes = np.append(self.codes, other.codes + len(self.vocabulary))
        return Spans(
            vocabulary, codes, np.append(self.owners, other.owners), self.texts
        )
