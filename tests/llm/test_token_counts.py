import random
from urllib.parse import unquote

import numpy as np
import pytest

from brandweave.llm.token_counts import count_tokens, summarize_token_counts
from tests.support import bag, rows


@pytest.mark.parametrize(
    "dtype, block_tokens, ranged_reads",
    [("<u2", 7, True), ("<u4", 1, True), (">u2", 10_000, True), ("<u2", 7, False)],
)
def test_counts_document_tokens_across_block_boundaries(
    spark, tmp_path, dtype, block_tokens, ranged_reads
):
    rng = random.Random(1)
    separator = 0x0101
    expected = []
    mixed_lengths = [0, 0, 6, 7, 8, 150, *rng.choices(range(20), k=30)]
    lengths_by_file = {
        "a.bin": mixed_lengths,
        "b 100%.bin": [3, 40],
        "c.bin": [9],
        "d.bin": [],
    }
    for name, lengths in lengths_by_file.items():
        tokens = []
        for ordinal, length in enumerate(lengths):
            is_terminated = name == "a.bin" or ordinal < len(lengths) - 1
            expected.append((name, ordinal, len(tokens), length, is_terminated))
            # When adjacent, these token IDs can form the separator's bytes at an unaligned offset.
            tokens += (
                rng.choices([0x0100, 0x0001], k=length) + [separator] * is_terminated
            )
        (tmp_path / name).write_bytes(
            np.array(tokens, dtype).tobytes() + b"\x01" * (name == "c.bin")
        )
    counts = count_tokens(
        spark, str(tmp_path), separator, dtype, block_tokens, ranged_reads
    )
    assert bag(
        (unquote(file.rpartition("/")[2]), *rest) for file, *rest in counts.collect()
    ) == bag(expected)
    assert (2, 43, 40) in rows(
        summarize_token_counts(counts), "documents", "tokens", "longest"
    )


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), 0).isEmpty()


def test_rejects_separator_outside_dtype_range(spark, tmp_path):
    with pytest.raises(ValueError, match="separator"):
        count_tokens(spark, str(tmp_path), 70_000)
